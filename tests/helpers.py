"""Comparison helpers for Spark results against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["price_paid", "price_paid_updates", "ppd_feed_lines", "postcode_directory", "market_events"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 10.0 ** -places:
            return 0.0
        return float(f"{v:.{places + 5}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def _order(row: tuple) -> tuple:
    """Sort by everything but fractions first, so that their last digits can't change the order."""
    exact = tuple((x is None, repr(x)) for x in row if not isinstance(x, float))
    return exact, tuple((x is None, x if isinstance(x, float) else 0.0) for x in row)


def same(a, b) -> bool:
    """Equal values; fractions may differ in the last digits, which depend on the order of addition."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9) or math.isnan(a) and math.isnan(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str):
    """Assert that a Spark frame and a DuckDB statement give the same multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert spark_df.columns == cols, f"columns differ:\n{spark_df.columns}\n{cols}"
    got, expected = (sorted((tuple(r) for r in rows), key=_order) for rows in (spark_df.collect(), expected))
    differ = [(x, y) for x, y in zip(got, expected) if not same(x, y)]
    assert len(got) == len(expected) and not differ, f"{len(got)} rows vs {len(expected)} expected; first that differ: {differ[:5]}"
