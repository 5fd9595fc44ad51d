"""Prices in today's money and price phases against plain lookups and all possible splits."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from terrace.jobs import outlook
from terrace.plans import price_levels as P


def test_sales_in_todays_money_match_a_lookup(spark):
    # Made-up index with gaps; the second district has one month only.
    months = {"N": {(2020, 3): 100.0, (2020, 6): 110.0, (2021, 1): 130.0}, "S": {(2020, 5): 90.0}}
    index = spark.createDataFrame([(d, y, m, v) for d, known in months.items() for (y, m), v in known.items()], "district string, sale_year int, sale_month int, index_value double")
    sales = [(f"{d}{y}{m}", dt.date(y, m, 15), d, 1000) for d in ("N", "S", "X", None) for y in (2020, 2021) for m in range(1, 13)] + [("null", dt.date(2020, 7, 1), "N", None)]
    rows = P.in_todays_money(spark.createDataFrame(sales, "transaction_id string, sale_date date, district string, sale_price_gbp long"), index).collect()
    assert len(rows) == len(sales)
    for r in rows:
        known = months.get(r["district"], {})
        used = max((k for k in known if k <= (r["sale_date"].year, r["sale_date"].month)), default=None)
        assert r["index_month"] == (used and dt.date(*used, 1))
        assert r["latest_month"] == (dt.date(*max(known), 1) if known else None)
        if used and r["sale_price_gbp"]:
            assert r["price_today_gbp"] == pytest.approx(1000 * known[max(known)] / known[used])
        else:
            assert r["price_today_gbp"] is None


def error_of(month, level, weight):
    if len(month) < 2:
        return 0.0
    fit = np.polyfit(month, level, 1, w=np.sqrt(weight))
    return float(np.sum(weight * (level - np.polyval(fit, month)) ** 2))


@pytest.mark.parametrize("n", [1, 2, 23, 24, 37, 50])
def test_the_best_of_all_splits_is_found(n):
    source = random.Random(n)
    month = np.cumsum([source.choice([1, 1, 2]) for _ in range(n)]).astype(float)
    level = np.abs(month - month.mean()) / 30 + np.array([source.gauss(0, 0.05) for _ in range(n)]) + 4
    weight = np.array([source.randint(1, 40) for _ in range(n)], float)
    whole = error_of(month, level, weight)

    def cost(cuts):
        ends = [0, *cuts, n]
        return sum(error_of(month[a:b], level[a:b], weight[a:b]) for a, b in zip(ends, ends[1:])) + P.PHASE_COST * whole * (len(ends) - 1)

    cuts = [c for k in range(4) for c in itertools.combinations(range(12, n - 11), k) if all(b - a >= 12 for a, b in zip((0, *c), (*c, n)))] if n >= 24 else [()]
    phases, _ = P.split_phases(month, level, weight)
    assert phases[0][0] == 0 and phases[-1][1] == n - 1
    assert cost([a for a, _ in phases[1:]]) == pytest.approx(min(map(cost, cuts)), rel=1e-6, abs=1e-12)


def test_an_exact_line_is_one_phase(spark):
    rows = [("N", 2000 + k // 12, k % 12 + 1, 3, 100 * 1.01 ** k) for k in range(60)] + [("S", 2020, 1, 2, 100.0)]
    index = spark.createDataFrame(rows, "district string, sale_year int, sale_month int, sales long, index_value double")
    found = {r["district"]: r for r in P.price_phases(index).collect()}
    assert len(found) == 2 and found["S"]["annual_growth_pct"] is None
    assert found["N"]["annual_growth_pct"] == pytest.approx((1.01 ** 12 - 1) * 100) and found["N"]["sales"] == 180


def test_phases_cover_each_district(spark, odd_dir):
    phases = outlook.district_price_phases(spark, odd_dir).collect()
    index = outlook.monthly_district_price_index(spark, odd_dir).groupBy("district").sum("sales").collect()
    totals = {}
    for r in phases:
        totals[r["district"]] = totals.get(r["district"], 0) + r["sales"]
    assert totals == {r[0]: r[1] for r in index}
