"""Outlook and release jobs against their SQL statements, a full regression, and a plain rebuild."""

from __future__ import annotations

import math

import numpy as np
import pytest

from terrace.jobs import outlook
from terrace.jobs import outlook_sql as sql
from terrace.operators.cleaning import enrich_sales, stage_sales

from helpers import assert_same_rows


def test_month_index_equals_full_regression(spark, tiny_dir):
    traits = ["property_type", "build_status", "tenure"]
    sales = outlook._current_open_market(spark, tiny_dir).dropna(subset=["district", *traits]).where("sale_price_gbp > 0")
    rows = sales.select("district", "sale_year", "sale_month", *traits, "sale_price_gbp").collect()
    months = sorted({tuple(r[:3]) for r in rows})
    labels = sorted({(k, r[k]) for r in rows for k in traits})
    place = {key: i for i, key in enumerate([*months, *labels])}
    design = np.zeros((len(rows), len(place)))
    for i, r in enumerate(rows):
        design[i, [place[tuple(r[:3])], *[place[k, r[k]] for k in traits]]] = 1
    fitted = design @ np.linalg.lstsq(design, np.log([r.sale_price_gbp for r in rows]), rcond=None)[0]
    residual = np.log([r.sale_price_gbp for r in rows]) - fitted

    got = {tuple(r[:3]): r for r in outlook.monthly_district_price_index(spark, tiny_dir).collect()}
    assert sorted(got) == months
    assert all(math.isclose(got[m].index_value, 100) for i, m in enumerate(months) if i == 0 or months[i - 1][0] != m[0])
    # With the index taken off, the traits alone must explain the prices as well as the full fit does.
    districts = sorted({m[0] for m in months})
    place = {key: i for i, key in enumerate([*districts, *labels])}
    design = np.zeros((len(rows), len(place)))
    for i, r in enumerate(rows):
        design[i, [place[r.district], *[place[k, r[k]] for k in traits]]] = 1
    left = np.log([r.sale_price_gbp for r in rows]) - np.log([got[tuple(r[:3])].index_value / 100 for r in rows])
    own = left - design @ np.linalg.lstsq(design, left, rcond=None)[0]
    assert math.isclose(float(own @ own), float(residual @ residual), rel_tol=1e-6, abs_tol=1e-9)
