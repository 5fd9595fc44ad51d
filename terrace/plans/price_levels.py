"""Price levels over time: sales restated in today's money, and the phases of a district's prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A phase has at least so many months, and each one costs this share of the error of a single line.
PHASE_MONTHS = 12
PHASE_COST = 0.05
PHASES = "district string, phase int, first_month date, last_month date, sales bigint, annual_growth_pct double"


def _index_months(index: DataFrame) -> DataFrame:
    return index.withColumn("month", F.make_date("sale_year", "sale_month", F.lit(1)))


def in_todays_money(sales: DataFrame, index: DataFrame) -> DataFrame:
    """Every sale's price at the latest level of its district's monthly ``index``.

    A month without index takes the level of the one before.  The index is
    spread over those months, one row each, so sales find theirs by equality.
    """
    known = _index_months(index).select("district", "month", "index_value")
    after = F.lead("month").over(Window.partitionBy("district").orderBy("month"))
    held = F.sequence("month", F.coalesce(F.add_months(after, -1), "month"), F.expr("INTERVAL 1 MONTH"))
    levels = known.withColumn("held", held).select(
        "district", F.explode("held").alias("level_month"), F.col("month").alias("index_month"), "index_value")
    latest = known.groupBy("district").agg(F.max("month").alias("latest_month"), F.max_by("index_value", "month").alias("latest_value"))

    dated = sales.select("transaction_id", "sale_date", "district", "sale_price_gbp").join(latest, "district", "left")
    dated = dated.withColumn("level_month", F.when(F.col("latest_month").isNotNull(), F.least(F.trunc("sale_date", "month"), "latest_month")))
    found = dated.join(levels, ["district", "level_month"], "left")
    return found.select("transaction_id", "sale_date", "district", "sale_price_gbp", "index_month", "latest_month",
                        (F.col("sale_price_gbp") * (F.col("latest_value") / F.col("index_value"))).alias("price_today_gbp"))


def line_errors(month: np.ndarray, level: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted squared error and slope of the best line through the rows i to j, for all i <= j."""
    month, level = month - np.average(month, weights=weight), level - np.average(level, weights=weight)
    sums = [np.concatenate([[0.0], np.cumsum(weight * x)]) for x in (np.ones_like(month), month, level, month ** 2, month * level, level ** 2)]
    w, x, y, xx, xy, yy = (s[None, 1:] - s[:-1, None] for s in sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread, shared = xx - x * x / w, xy - x * y / w
        slope = np.where(np.tri(len(month), dtype=bool), np.nan, shared / spread)
        error = yy - y * y / w - np.nan_to_num(slope) * shared
    return np.maximum(error, 0.0), slope


def split_phases(month: np.ndarray, level: np.ndarray, weight: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """First and last row of each phase of the best split, and the slopes of all lines."""
    n = len(month)
    error, slope = line_errors(month, level, weight)
    whole = error[0, n - 1]
    if n < 2 * PHASE_MONTHS or whole <= 1e-14 * np.sum(weight * level ** 2):
        return [(0, n - 1)], slope
    best, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(PHASE_MONTHS, n + 1):
        totals = best[:end - PHASE_MONTHS + 1] + error[:end - PHASE_MONTHS + 1, end - 1] + PHASE_COST * whole
        begin[end] = np.argmin(totals)
        best[end] = totals[begin[end]]
    phases, end = [], n
    while end:
        phases.append((int(begin[end]), end - 1))
        end = int(begin[end])
    return phases[::-1], slope


def price_phases(index: DataFrame) -> DataFrame:
    """Booms, shocks and corrections of each district, from its monthly price index.

    A district's months are few, so one task finds the best of all its splits.
    """
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        place = pd.to_datetime(rows["month"])
        phases, slope = split_phases((place.dt.year * 12 + place.dt.month).to_numpy(float), np.log(rows["index_value"].to_numpy()), rows["sales"].to_numpy(float))
        growth = [(np.exp(12 * slope[a, b]) - 1) * 100 if b > a else None for a, b in phases]
        return pd.DataFrame({
            "district": rows["district"][0], "phase": range(1, len(phases) + 1), "first_month": [rows["month"][a] for a, _ in phases],
            "last_month": [rows["month"][b] for _, b in phases], "sales": [int(rows["sales"][a:b + 1].sum()) for a, b in phases],
            "annual_growth_pct": pd.array(growth, "Float64")})

    return _index_months(index).select("district", "month", "index_value", "sales").groupBy("district").applyInPandas(split, PHASES)
