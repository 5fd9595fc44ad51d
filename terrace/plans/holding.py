"""How long homes are held before they are sold again, counting homes that aren't yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.columns import blank_to_null
from terrace.plans.repeat_sales import ADDRESS, addressed_sales

YEAR_DAYS = 365


def holdings(current_raw: DataFrame) -> DataFrame:
    """``county``, ``days``, ``resold`` and number ``n`` of the holdings of at least a day.

    Of the sales of one address on one day only the last starts such a
    holding, so the windows hold one row per address and day.
    """
    sales = addressed_sales(current_raw)
    last = F.max(F.struct("transaction_id", "price", "county"))["county"]
    days = sales.groupBy(*ADDRESS, "sale_date").agg(last.alias("county"))
    following = F.lead("sale_date").over(Window.partitionBy(*ADDRESS).orderBy("sale_date"))
    held = days.select(
        blank_to_null("county").alias("county"), F.datediff(following, "sale_date").alias("days"),
        F.when(following.isNull(), F.col("sale_date")).alias("since"))
    # One row per county and length or first day. The latest sale of all is among the homes still held.
    counted = held.groupBy("county", "days", "since").agg(F.count("*").alias("n"))
    observed = F.max("since").over(Window.partitionBy())
    counted = counted.select("county", F.coalesce("days", F.datediff(observed, "since")).alias("days"), F.col("since").isNull().alias("resold"), "n")
    return counted.where("days > 0")


def home_holding_times(current_raw: DataFrame) -> DataFrame:
    """Per county and year held: the share of homes not yet sold again.

    The share falls on each day by the part of the homes still held that are
    sold after exactly so many days.  Windows run over one row per county and
    length in days.
    """
    by_days = holdings(current_raw).groupBy("county", "days").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("resold"), F.col("n")).otherwise(0)).alias("ended"))
    county = Window.partitionBy("county")
    curve = by_days.withColumn("held", F.sum("n").over(county.orderBy(F.col("days").desc())))
    curve = curve.withColumns({"unsold": F.product(1 - F.col("ended") / F.col("held")).over(county.orderBy("days")), "longest": F.max("days").over(county)})
    years = curve.where(F.col("longest") >= YEAR_DAYS).withColumn("years_held", F.explode(F.sequence(F.lit(1), F.floor(F.col("longest") / YEAR_DAYS).cast("int"))))
    limit = F.col("years_held") * YEAR_DAYS
    within = F.col("days") <= limit
    return years.groupBy("county", "years_held").agg(
        F.sum(F.when(F.col("days") >= limit, F.col("n")).otherwise(0)).alias("still_observed"),
        F.sum(F.when(within, F.col("ended")).otherwise(0)).alias("resold"),
        F.coalesce(F.min(F.when(within, F.col("unsold"))), F.lit(1.0)).alias("share_unsold"))
