"""District groups against all possible groupings, and period statistics against the sales themselves."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from terrace.jobs import outlook
from terrace.plans import price_groups as G
from terrace.sources import summaries as S


def squared_error(paths, groups):
    members = [[p for p, g in zip(paths, groups) if g == k] for k in set(groups)]
    return sum(((np.array(m) - np.mean(m, axis=0)) ** 2).sum() for m in members)


def test_groups_are_as_close_as_the_best_grouping(spark):
    random.seed(3)
    paths = {f"D{k}": [random.gauss(0, 1) for _ in range(3)] for k in range(9)}
    rows = G.district_price_groups(spark.createDataFrame([*paths.items(), ("LACKING", None)], "district string, path array<double>"), 3).collect()
    found = {r["district"]: r for r in rows}
    assert len(rows) == 10 and found.pop("LACKING")[1:] == (None, None, None)
    best = min(squared_error(list(paths.values()), g) for g in itertools.product(range(3), repeat=9) if len(set(g)) == 3)
    groups = [found[d]["price_group"] for d in paths]
    assert set(groups) == {1, 2, 3}
    assert squared_error(list(paths.values()), groups) <= 1.1 * best
    assert sum(r["distance"] ** 2 for r in found.values()) == pytest.approx(squared_error(list(paths.values()), groups))
    assert all(r["group_districts"] == groups.count(r["price_group"]) for r in found.values())


@pytest.mark.parametrize("districts", [0, 4, 8])
def test_no_group_is_empty(spark, districts):
    same = spark.createDataFrame([(f"D{k}", [0.5, -0.5]) for k in range(districts)], "district string, path array<double>")
    rows = G.district_price_groups(same).collect()
    assert len(rows) == districts and {r["price_group"] for r in rows} == set(range(1, min(districts, 6) + 1))


def test_paths_use_the_years_of_most_districts(spark):
    # Made-up mean prices: 2019 is known for one district of three only, and C lacks 2021.
    prices = [("A", 2019, 5.0), ("A", 2020, 100.0), ("A", 2021, 200.0), ("B", 2020, 10.0), ("B", 2021, 20.0), ("C", 2020, 7.0), ("C", 2021, 0.0)]
    rows = G.district_paths(spark.createDataFrame(prices, "district string, sale_year int, avg_price_gbp double")).collect()
    found = {r["district"]: r["path"] for r in rows}
    half = math.log(2) / 2
    assert found["A"] == pytest.approx([-half, half]) and found["B"] == pytest.approx([-half, half]) and found["C"] is None


SALES = "county string, sale_date date, sale_price_gbp long, street string, town_city string"


def check_periods(sales, periods, rows):
    last = max(s[1] for s in sales if s[0] and s[2] is not None)
    expected = {}
    for event, start, end in periods:
        for county, day, price, street, town in sales:
            if county and price is not None and start <= day and (day < end if end else day <= last):
                expected.setdefault((event, county), []).append((price, street, town))
    assert {(r["event"], r["county"]) for r in rows} == set(expected)
    for r in rows:
        hit = expected[r["event"], r["county"]]
        prices, streets = sorted(p for p, _, _ in hit), {(s, t) for _, s, t in hit if s is not None}
        middle, slack = math.ceil(len(prices) / 2), 0.01 * len(prices)
        ranks = [k for k, p in enumerate(prices, 1) if p == r["median_price_gbp"]]
        assert r["sales"] == len(prices) and min(abs(k - middle) for k in ranks) <= slack
        assert abs(r["distinct_streets"] - len(streets)) <= 0.05 * len(streets)


def test_periods_are_answered_from_days_and_only_new_days_are_added(spark):
    random.seed(5)
    day = dt.date(2024, 1, 1)
    sales = [(random.choice(["N", "N", "N", "S", None]), day + dt.timedelta(random.randrange(60)), random.choice([None, *range(1, 9000)]),
              random.choice([None, *(f"S{k}" for k in range(900))]), random.choice([None, "T", "U"])) for _ in range(20000)]
    sales += [("E", day, 5, None, "T"), ("E", day + dt.timedelta(1), 7, None, None), ("E", day + dt.timedelta(2), 9, "S", None), ("E", day + dt.timedelta(2), 11, "S", "")]
    periods = [("all", dt.date(2023, 1, 1), None), ("day", day, day + dt.timedelta(1)), ("week", day, day + dt.timedelta(7)), ("none", day, day), ("later", dt.date(2030, 1, 1), None)]
    asked = spark.createDataFrame(periods, "event string, start_date date, end_date date")
    S.update_summaries(spark.createDataFrame(sales, SALES), "made_up_days", "first")
    check_periods(sales, periods, S.answer_periods(S.read_summaries(spark, "made_up_days"), asked).collect())

    # One day altered, one without its sales, one new.
    sales = [s for s in sales if s[:2] != ("E", day)] + [("S", day, 1, "S1", "T"), ("N", day + dt.timedelta(80), 3, "S1", "T")]
    S.update_summaries(spark.createDataFrame(sales, SALES), "made_up_days", "second")
    check_periods(sales, periods, S.answer_periods(S.read_summaries(spark, "made_up_days"), asked).collect())
    parts = S.stored_parts(spark, "made_up_days")
    added = {(r[0], r[1]) for r in spark.read.parquet(parts[1]).select("county", "sale_date").collect()}
    assert len(parts) == 2 and added == {("E", day), ("S", day), ("N", day + dt.timedelta(80))}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_period_job_matches_the_sales(spark, request, which):
    data_dir = request.getfixturevalue(which)
    sales = [tuple(r) for r in outlook._current_sales(spark, data_dir).select("county", "sale_date", "sale_price_gbp", "street", "town_city").collect()]
    periods = [tuple(r) for r in spark.read.parquet(f"{data_dir}/market_events.parquet").select("event", "start_date", "end_date").collect()]
    check_periods([s for s in sales if s[1]], periods, outlook.statistics_for_any_period(spark, data_dir).collect())


def test_group_job_covers_every_district(spark, odd_dir):
    rows = outlook.district_price_groups(spark, odd_dir).collect()
    assert len({r["district"] for r in rows}) == len(rows) > 0
