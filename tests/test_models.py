"""Repeat sales, the price index, the hedonic model and the growth forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.jobs import models as jobs
from terrace.jobs import models_sql as sql
from terrace.jobs.marts import enriched
from terrace.plans import models as MO
from terrace.plans import repeat_sales as RS

from helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("job,statement", [
    (jobs.repeat_sales_pairs, sql.REPEAT_SALES_PAIRS_SQL),
    (jobs.address_sale_history, sql.ADDRESS_SALE_HISTORY_SQL),
], ids=["pairs", "history"])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_repeat_sales_match_sql(spark, request, which, job, statement):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), statement, data_dir)


def _brute_force_index(pairs):
    """Least squares over the explicit design matrix, one area (the last field) at a time."""
    out = {}
    by_county = {}
    for row in pairs:
        fid, sid, d1, d2, p1, p2, days, growth, county = row
        if county is None or d1.year == d2.year:
            continue
        by_county.setdefault(county, []).append((d1.year, d2.year, np.log(p2 / p1)))
    for county, rows in by_county.items():
        years = sorted({y for r in rows for y in r[:2]})
        base = years[0]
        adj = {y: set() for y in years}
        for y1, y2, _ in rows:
            adj[y1].add(y2)
            adj[y2].add(y1)
        seen, todo = {base}, [base]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        free = [y for y in sorted(seen) if y != base]
        pos = {y: k for k, y in enumerate(free)}
        used = [r for r in rows if r[0] in seen]
        x = np.zeros((len(used), len(free)))
        target = np.array([r[2] for r in used])
        for k, (y1, y2, _) in enumerate(used):
            if y2 in pos:
                x[k, pos[y2]] += 1
            if y1 in pos:
                x[k, pos[y1]] -= 1
        b = np.linalg.lstsq(x, target, rcond=None)[0] if free else np.zeros(0)
        for y in sorted(seen):
            touching = sum(1 for r in used if y in r[:2])
            out[(county, y)] = (100.0 * np.exp(b[pos[y]] if y in pos else 0.0), touching)
    return out


def test_repeat_sales_index_matches_least_squares(spark, odd_dir):
    _, pairs = duckdb_rows(sql.REPEAT_SALES_PAIRS_WITH_COUNTY_SQL, odd_dir)
    expected = _brute_force_index(pairs)
    got = {(r.county, r.sale_year): (r.index_value, r.pairs) for r in jobs.repeat_sales_index(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for key, (value, n) in expected.items():
        assert got[key][1] == n
        assert abs(got[key][0] - value) <= 1e-6 * max(1.0, value)


def _regions_by_key(data_dir):
    """Directory region per normalised postcode, the smallest raw postcode winning a clash."""
    _, rows = duckdb_rows(
        "SELECT upper(regexp_replace(postcode, '\\s', '', 'g')) AS k, postcode, region "
        "FROM postcode_directory WHERE postcode IS NOT NULL",
        data_dir,
    )
    best = {}
    for key, postcode, region in rows:
        if key not in best or postcode < best[key][0]:
            best[key] = (postcode, region)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_region_repeat_sales_index_matches_least_squares(spark, request, which):
    data_dir = request.getfixturevalue(which)
    statement = sql.REPEAT_SALES_PAIRS_SQL.replace(
        "FROM l WHERE p_date IS NOT NULL", ", postcode_key FROM l WHERE p_date IS NOT NULL"
    )
    _, pairs = duckdb_rows(statement, data_dir)
    regions = _regions_by_key(data_dir)
    tagged = [r[:-1] + (regions[r[-1]] if r[-1] in regions else "Unknown",) for r in pairs]
    expected = _brute_force_index(tagged)
    result = jobs.region_repeat_sales_index(spark, data_dir)
    assert result.columns == ["region", "sale_year", "index_value", "pairs"]
    got = {(r.region, r.sale_year): (r.index_value, r.pairs) for r in result.collect()}
    assert set(got) == set(expected)
    for key, (value, n) in expected.items():
        assert got[key][1] == n
        assert abs(got[key][0] - value) <= 1e-6 * max(1.0, value)


def test_hedonic_model_beats_a_flat_guess_on_held_out_sales(spark, odd_dir):
    sales = enriched(spark, odd_dir).filter(F.col("sale_price_gbp") > 0)
    train, test = sales.randomSplit([0.8, 0.2], seed=11)
    model = MO.fit_hedonic(train)
    scored = MO.value_sales(model, test).select(
        F.abs(F.log("sale_price_gbp") - F.log("model_value_gbp")).alias("err")
    )
    model_err = scored.agg(F.expr("percentile(err, 0.5)")).first()[0]
    median_log = train.agg(F.expr("percentile(ln(sale_price_gbp), 0.5)")).first()[0]
    flat_err = test.select(F.abs(F.log("sale_price_gbp") - F.lit(median_log)).alias("e")).agg(
        F.expr("percentile(e, 0.5)")
    ).first()[0]
    assert model_err < 0.85 * flat_err


def test_growth_forecast_recovers_a_steady_trend(spark):
    # Made-up sales: district A grows exactly 5% a year, district B falls 2% a year.
    rows = []
    for year in range(2016, 2024):
        for district, rate in (("A", 1.05), ("B", 0.98)):
            price = 200000 * rate ** (year - 2016)
            rows += [(district, year, price * 0.9), (district, year, price * 1.1)]
    df = spark.createDataFrame(rows, "district string, sale_year int, sale_price_gbp double")
    got = {r.district: r for r in MO.district_growth_forecast(df).collect()}
    assert abs(got["A"].forecast_growth_pct - 5.0) < 1e-6
    assert abs(got["B"].forecast_growth_pct + 2.0) < 1e-6
    assert got["A"].forecast_year == 2024
    assert abs(got["A"].last_growth_pct - 5.0) < 1e-6


def _lag_pairs(rows):
    """Brute force: sort each address's sales and pair every sale with the one before it."""
    by_address = {}
    for r in rows:
        key = (r["paon"], r["saon"], r["street"], r["postcode"].replace(" ", "").upper())
        date = dt.date.fromisoformat(r["transfer_date"][:10])
        by_address.setdefault(key, []).append((date, r["transaction_id"], r["price"], r["county"]))
    out = []
    for sales in by_address.values():
        sales.sort(key=lambda s: (s[0], s[1], s[2], (s[3] is not None, s[3] or "")))
        for a, b in zip(sales, sales[1:]):
            out.append((a[1], b[1], a[0], b[0], a[2], b[2], (b[0] - a[0]).days))
    return sorted(out)


def test_pairs_split_a_hot_address_and_its_copies(spark, monkeypatch):
    # Made-up sales: one address holds most rows, with several sales a day,
    # groups of identical copies larger than the copy chunk, and a NULL saon.
    monkeypatch.setattr(RS, "COPY_CHUNK", 3)
    base = dict(saon=None, street="ASH ROAD", postcode="ab1 2cd", county="KENT")
    rows = []
    for d in range(12):
        day = f"2019-0{1 + d % 9}-1{d % 10} 00:00"
        for k in range(3):
            rows.append({**base, "paon": "1", "transaction_id": f"t{d}-{k}", "price": 100000 + 1000 * d + k,
                         "transfer_date": day})
    rows += [{**base, "paon": "1", "transaction_id": "copy", "price": 150000, "transfer_date": "2019-03-13 00:00"}] * 8
    rows += [{**base, "paon": "1", "transaction_id": "t0-0", "price": 100000, "transfer_date": "2019-01-10 00:00"}] * 4
    rows += [{**base, "paon": "2", "saon": "FLAT A", "transaction_id": "x1", "price": 90000,
              "transfer_date": "2018-05-01 00:00"},
             {**base, "paon": "2", "saon": "FLAT A", "transaction_id": "x0", "price": 95000,
              "transfer_date": "2018-05-01 00:00"},
             {**base, "paon": "2", "saon": "FLAT B", "transaction_id": "y0", "price": 80000,
              "transfer_date": "2020-05-01 00:00"}]
    frame = spark.createDataFrame(
        [(r["transaction_id"], r["price"], r["transfer_date"], r["postcode"], r["paon"], r["saon"], r["street"],
          r["county"]) for r in rows],
        "transaction_id string, price long, transfer_date string, postcode string, paon string, saon string, "
        "street string, county string",
    )
    got = sorted(
        tuple(r)[:7] for r in RS.repeat_sales_pairs(frame).collect()
    )
    assert got == _lag_pairs(rows)
