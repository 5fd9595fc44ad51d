"""Alerts on newly published prices, kept right while change records arrive.

Every micro-batch stores its new changes, sums up the publication months it
touches anew, and replaces the alerts that these sums can alter: those of the
same months and of the months after them.  All steps can be repeated, so a
restarted batch gives the same alerts, and records that arrive late raise,
alter or withdraw alerts as if they had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import percent_change
from terrace.sources import merge
from terrace.streaming.changes import read_updates_stream, run_stream, store_new_changes, stored_changes, stream_folders

#: Prices are compared with those of so many months before.
PRIOR_MONTHS = 3
#: An alert needs so many sales on both sides, and a change of so many percent.
MIN_SALES = 10
MIN_CHANGE_PCT = 10
SUMS = "county string, sales bigint, total_gbp decimal(38,0), release_month date"
ALERTS = ("county string, sales bigint, avg_price_gbp double, prior_sales bigint, prior_avg_price_gbp double, "
          "change_pct double, release_month date")
COLUMNS = ["county", "release_month", "sales", "avg_price_gbp", "prior_sales", "prior_avg_price_gbp", "change_pct"]


def release_sums(changes: DataFrame) -> DataFrame:
    """Number and total price of new open-market sales per county and publication month."""
    counted = changes.where("record_status = 'A' and ppd_category = 'A' and price > 0 and county <> ''")
    return counted.groupBy("county", "release_month").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("price").cast("decimal(28,0)")).alias("total_gbp"))


def _with_later_months(months: DataFrame) -> DataFrame:
    """Every row for its own month (``later`` is 0) and for the months whose comparison it enters."""
    spread = months.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(PRIOR_MONTHS))))
    return spread.withColumn("release_month", F.add_months("release_month", F.col("later")))


def price_alerts(sums: DataFrame) -> DataFrame:
    """County months whose mean price lies far from that of the months before."""
    own, total = F.col("later") == 0, F.col("total_gbp").cast("double")
    seen = _with_later_months(sums).groupBy("county", "release_month").agg(
        F.sum(F.when(own, F.col("sales"))).alias("sales"), F.sum(F.when(own, total)).alias("total"),
        F.sum(F.when(~own, F.col("sales"))).alias("prior_sales"), F.sum(F.when(~own, total)).alias("prior_total"))
    seen = seen.where((F.col("sales") >= MIN_SALES) & (F.col("prior_sales") >= MIN_SALES))
    seen = seen.withColumns({"avg_price_gbp": F.col("total") / F.col("sales"), "prior_avg_price_gbp": F.col("prior_total") / F.col("prior_sales")})
    seen = seen.withColumn("change_pct", percent_change("avg_price_gbp", "prior_avg_price_gbp"))
    return seen.where(F.abs("change_pct") >= MIN_CHANGE_PCT).select(*COLUMNS)


def refresh_alerts(spark: SparkSession, months: DataFrame, out: str) -> None:
    """Replace the stored alerts of ``months`` and of those after them; months left without alerts are emptied."""
    path = f"{out}/alerts"
    months = _with_later_months(months).select("release_month").distinct()
    alerts = price_alerts(spark.read.schema(SUMS).parquet(f"{out}/sums")).join(months, "release_month", "left_semi")
    merge.write_partitions(alerts, path, ["release_month"])
    held = spark.read.schema(ALERTS).parquet(path)
    refuted = held.join(months, "release_month", "left_semi").join(alerts, "release_month", "left_anti").select("release_month").distinct()
    # Listed before any of them is replaced: at most one row per calendar month.
    merge.clear_partitions(path, held.schema, spark.createDataFrame(refuted.collect(), refuted.schema))


def county_price_alerts_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Alerts for counties whose newly published prices jump or drop against the months before."""
    checkpoint, out = stream_folders(spark, "county_price_alerts", source)
    month = F.trunc("published", "month").alias("release_month")

    def update(batch: DataFrame, batch_id: int) -> None:
        store_new_changes(batch, batch_id, f"{out}/changes")
        months = batch.select(month).distinct()
        known = stored_changes(spark, f"{out}/changes", batch).select("*", month).join(months, "release_month", "left_semi")
        merge.write_partitions(release_sums(known), f"{out}/sums", ["release_month"])
        refresh_alerts(spark, months, out)

    run_stream(read_updates_stream(spark, source, files_per_batch).writeStream.foreachBatch(update), checkpoint)
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts").select(*COLUMNS)
