"""Sketch-based jobs stay within their error bounds; core plans stay on the JVM and push filters down."""

from __future__ import annotations

import math

import duckdb
import pytest

from terrace.jobs import analysis, marts
from terrace.jobs.marts_sql import ENRICHED_SALES_SQL, STREET_YEARLY_PRICES_SQL
from terrace.operators.cleaning import ENRICHED_COLUMNS
from terrace.operators.changes import current_sales_snapshot
from terrace.plans.holding import home_holding_times
from terrace.plans.repeat_sales import repeat_sales_pairs
from terrace.sources.merge import write_partitions
from terrace.sources.tables import read_table

from helpers import TABLES, assert_same_rows, normalise


def _con(data_dir):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _prices(con, key, where):
    rows = con.execute(
        f"WITH e AS ({ENRICHED_SALES_SQL}) SELECT {key}, sale_year, list(sale_price_gbp ORDER BY sale_price_gbp) "
        f"FROM e WHERE {where} AND sale_price_gbp IS NOT NULL GROUP BY ALL"
    ).fetchall()
    return {(r[0], r[1]): r[2] for r in rows}


def _rank_ok(sorted_prices, value, q):
    n = len(sorted_prices)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, p in enumerate(sorted_prices) if p == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_approx_district_medians_within_rank_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    prices = _prices(_con(data_dir), "district", "district IS NOT NULL")
    rows = analysis.approx_district_medians(spark, data_dir).collect()
    assert {(r.district, r.sale_year) for r in rows} == set(prices)
    for r in rows:
        p = prices[(r.district, r.sale_year)]
        assert r.transaction_count == len(p)
        assert _rank_ok(p, r.median_price_gbp, 0.5)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_approx_price_deciles_within_rank_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    prices = _prices(_con(data_dir), "county", "county IS NOT NULL")
    rows = analysis.approx_price_deciles(spark, data_dir).collect()
    assert {(r.county, r.sale_year) for r in rows} == set(prices)
    for r in rows:
        p = prices[(r.county, r.sale_year)]
        assert len(r.deciles) == 9 and list(r.deciles) == sorted(r.deciles)
        for k, v in enumerate(r.deciles, start=1):
            assert _rank_ok(p, v, k / 10)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_approx_distinct_streets_within_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in _con(data_dir).execute(
            f"WITH e AS ({ENRICHED_SALES_SQL}) SELECT county, sale_year, count(*), "
            "count(DISTINCT (street, coalesce(town_city, chr(0)))) FROM e "
            "WHERE street IS NOT NULL AND county IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    rows = analysis.approx_distinct_streets(spark, data_dir).collect()
    assert {(r.county, r.sale_year) for r in rows} == set(exact)
    within5 = 0
    for r in rows:
        n, d = exact[(r.county, r.sale_year)]
        assert r.transaction_count == n
        err = abs(r.distinct_streets - d) / d
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(rows)


def test_street_yearly_approx_equals_exact_apart_from_medians(spark, odd_dir):
    approx = marts.street_yearly_prices_approx(spark, odd_dir)
    exact = _con(odd_dir).execute(STREET_YEARLY_PRICES_SQL).fetchall()
    cols = [c for c in approx.columns if "median" not in c]
    idx = [approx.columns.index(c) for c in cols]
    got = normalise([tuple(r[c] for c in cols) for r in approx.collect()])
    want = normalise([tuple(r[i] for i in idx) for r in exact])
    assert got == want


def test_street_medians_are_exact_where_the_sketch_holds_all_prices(spark, tiny_dir):
    assert_same_rows(marts.street_yearly_prices_approx(spark, tiny_dir), STREET_YEARLY_PRICES_SQL, tiny_dir)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    marts.stage_sales, marts.street_yearly_prices_sector, analysis.london_vs_rest,
    analysis.event_impact, analysis.price_outliers, analysis.rolling_12m_district_prices,
])
def test_core_plans_have_no_python_or_cartesian_steps(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be sent to all tasks."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_whole_records_are_shuffled_once_for_the_snapshot(spark, tiny_dir, large_tables):
    # One shuffle of the records that share their id, and one of the few ids with changes.
    # The three places that tell these records apart plan two shuffles of hashes each.
    assert _plan(current_sales_snapshot(read_table(spark, tiny_dir, "price_paid"))).count("Exchange hashpartitioning") == 8


def test_repeat_sales_are_shuffled_twice(spark, tiny_dir, large_tables):
    assert _plan(repeat_sales_pairs(read_table(spark, tiny_dir, "price_paid"))).count("Exchange hashpartitioning") == 2


def test_holding_times_read_the_sales_once(spark, tiny_dir):
    plan = _plan(home_holding_times(read_table(spark, tiny_dir, "price_paid")))
    assert plan.count("FileScan") == 1 and "Subquery" not in plan


def test_rows_of_one_partition_are_written_where_they_are(spark, tmp_path):
    write_partitions(spark.range(9).selectExpr("id", "'one' AS part").repartition(3), f"{tmp_path}/t", ["part"], together=True)
    assert len(list(tmp_path.glob("t/part=one/*.parquet"))) == 3
