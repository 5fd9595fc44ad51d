"""Sector-matched street prices and trends against a plain Python evaluation of their definition."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from terrace.jobs import marts as jobs

from helpers import normalise


def by_definition(sales) -> dict[tuple, list[tuple]]:
    """Rows of each street, sector and county in their order: place, year, statistics, filled mean and median."""
    prices, groups = defaultdict(list), defaultdict(set)
    for r in sales:
        code = (r.postcode or "").strip(" ")
        sector = code[:-2] if len(code) > 2 else None
        place = (r.street, r.county, r.district, r.town_city, sector, len(code) > 2)
        prices[r.sale_year, place].append(r.sale_price_gbp)
        groups[r.street, sector, r.county].add(place)
    years = {y for y, _ in prices}

    def numbers(found):
        known = sorted(p for p in found if p is not None)
        if not known:
            return (len(found), None, None, None, None, None)
        return (len(found), sum(known) / len(known), known[(len(known) - 1) // 2], known[0], known[-1], sum(known))

    def order(row):
        return tuple((v is not None, v) if v is not None else (False,) for v in (row[0], row[3], row[4], row[8], row[9], row[7]))

    out = {}
    for group, places in groups.items():
        rows = [(y, *place, *stats) for y in years for place in places
                for stats in [numbers(prices[y, p]) for p in places if (y, p) in prices] or [(0, *[None] * 5)]]
        mean = median = None
        out[group] = []
        for row in sorted(rows, key=order):
            mean, median = (row[8], row[9]) if row[8] is not None else (mean, median)
            if mean is not None:
                out[group].append((*row, mean, median))
    return out


def rounded(x: float, places: int) -> float:
    scale = 10 ** places
    return float(Decimal(x * scale).quantize(Decimal(1), ROUND_HALF_UP)) / scale


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_sector_prices_and_trends(spark, request, which):
    data_dir = request.getfixturevalue(which)
    groups = by_definition(r for r in jobs.enrich_sales(spark, data_dir).collect() if r.street is not None)
    assert normalise(jobs.street_yearly_prices_sector(spark, data_dir).collect()) == normalise([r for rows in groups.values() for r in rows])
    trends = []
    for rows in groups.values():
        filled = [r[-2] for r in rows]
        for i, r in enumerate(rows):
            before, frame = filled[i - 1] if i else None, filled[max(0, i - 2):i + 1]
            change = rounded((filled[i] - before) / before * 100, 2) if before else None
            trends.append((*r[:8], r[8], r[13], r[9], r[14], before, change, rounded(sum(frame) / len(frame), 0)))
    assert normalise(jobs.price_trends_sector(spark, data_dir).collect()) == normalise(trends)
