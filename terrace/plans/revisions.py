"""How each monthly publication revised the figures of earlier months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.changes import ID
from terrace.schema import RECORD_STATUS_CODES

#: Stands for the state before the first release.
BEFORE = dt.date(1000, 1, 1)
SERIES = ["county", "sale_year", "sale_month"]


def releases(updates: DataFrame) -> list[dt.date]:
    """First days of the months with publications: one value per calendar month."""
    return sorted(r.release for r in updates.select(F.trunc("published", "month").alias("release")).distinct().collect())


def _figures(rows: DataFrame) -> DataFrame:
    """The columns that the report counts by, beside those that say when a row holds."""
    day = C.parse_sale_date("transfer_date")
    return rows.select(
        C.blank_to_null("county").alias("county"), F.year(day).alias("sale_year"), F.month(day).alias("sale_month"), "price", "since", "until")


def price_revisions(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Sales and mean price per release, county and sale month, with their change since the release before.

    Every version of a sale adds to its month in the release that brings it
    and is taken off in the one that replaces it, so all states follow from
    running sums over one small row per series and release.
    """
    changes = updates.filter(F.col("record_status").isin(RECORD_STATUS_CODES))
    changes = changes.withColumn("since", F.trunc("published", "month"))
    columns = ["seq", "record_status", "county", "transfer_date", "price"]
    latest = changes.groupBy(ID, "since").agg(F.max_by(F.struct(*columns), "seq").alias("c")).select(ID, "since", "c.*")
    # A release that brings only changes older than those known leaves the sale as it is.
    by_release = Window.partitionBy(ID).orderBy("since")
    known = F.max("seq").over(by_release.rowsBetween(Window.unboundedPreceding, -1))
    latest = latest.withColumn("known", known).filter(F.col("known").isNull() | (F.col("seq") > F.col("known")))
    latest = latest.withColumn("until", F.lead("since").over(by_release))

    first = latest.groupBy(ID).agg(F.min("since").alias("until"))
    before = snapshot.join(first, ID, "left").withColumn("since", F.lit(BEFORE))
    versions = _figures(before).unionByName(_figures(latest.filter(F.col("record_status") != "D")))

    step = lambda when, sign: F.struct(F.col(when).alias("release"), F.lit(sign).cast("long").alias("sign"))
    steps = versions.select(*SERIES, "price", F.inline(F.array(step("since", 1), step("until", -1)))).filter("release IS NOT NULL")
    sign = F.col("sign")
    steps = steps.groupBy(*SERIES, "release").agg(
        F.sum(sign).alias("sales"),
        F.sum(F.when(F.col("price").isNotNull(), sign).otherwise(0)).alias("priced"),
        F.sum(F.coalesce(sign * F.col("price"), F.lit(0))).alias("total"),
    )

    in_order = Window.partitionBy(*SERIES).orderBy("release")
    running = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = steps.select(
        *SERIES, "release", F.lead("release").over(in_order).alias("next"),
        *[F.sum(c).over(running).alias(c) for c in ("sales", "priced", "total")])
    # A state holds in all releases up to the next step.
    calendar = F.array(*[F.lit(day) for day in [BEFORE, *releases(updates)]])
    holds = F.filter(calendar, lambda day: (day >= F.col("release")) & (F.col("next").isNull() | (day < F.col("next"))))
    states = states.select(
        *SERIES, "sales", F.try_divide("total", "priced").alias("avg_price_gbp"), F.explode(holds).alias("release_month"))

    by_month = Window.partitionBy(*SERIES).orderBy("release_month")
    states = states.withColumns({
        "sales_before": F.coalesce(F.lag("sales").over(by_month), F.lit(0)),
        "avg_before": F.lag("avg_price_gbp").over(by_month),
    })
    shown = (F.col("release_month") != F.lit(BEFORE)) & ((F.col("sales") > 0) | (F.col("sales_before") > 0))
    return states.filter(shown).select(
        "release_month", *SERIES, "sales", "avg_price_gbp",
        (F.col("sales") - F.col("sales_before")).alias("sales_revision"),
        C.percent_change("avg_price_gbp", "avg_before").alias("avg_price_revision_pct"),
    )
