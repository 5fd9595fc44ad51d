"""Stored summaries of each county's days, which answer questions about any span of days.

A summary holds the number of sales, a quantile sketch of their prices and a
distinct-count sketch of their streets.  Sketches can be merged, so the days of
a period give its median and its number of streets without the sales.

The table grows by numbered parts.  A part holds only the county days whose sales
differ from what is stored, and the latest summary of a county day counts.  The name
of a part carries a mark of the files it was made from, so sales that are the same
as before aren't even read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.warehouse import hadoop_path, stored_path

DAY = ["county", "sale_date"]
#: Accuracy of the sketches: ranks within about 0.3 %, distinct counts within about 1 % (one deviation).
PRICE_SKETCH_K = 2048
STREET_SKETCH_LG_K = 14


def _day_mark():
    """A sum of row hashes: it differs when a sale of the day is added, removed or altered."""
    row = F.xxhash64("sale_price_gbp", "street", "town_city", F.isnull("street"))
    return F.sum(row.cast("decimal(20,0)")).alias("mark")


def summarise_days(sales: DataFrame) -> DataFrame:
    """One summary per county and day of priced sales; a sale without a street counts for no street."""
    street = F.when(F.col("street").isNotNull(), F.xxhash64("street", "town_city"))
    return sales.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("sales"),
        _day_mark(),
        F.kll_sketch_agg_bigint(F.col("sale_price_gbp").cast("long"), PRICE_SKETCH_K).alias("prices"),
        F.hll_sketch_agg(street, STREET_SKETCH_LG_K).alias("streets"),
    )


def stored_parts(spark: SparkSession, name: str) -> list[str]:
    """Folders of the complete parts, oldest first."""
    root = stored_path(spark, name)
    fs, jpath = hadoop_path(spark, root)
    found = sorted(f.getPath().getName() for f in fs.listStatus(jpath)) if fs.exists(jpath) else []
    return [f"{root}/{part}" for part in found if fs.exists(hadoop_path(spark, f"{root}/{part}/_SUCCESS")[1])]


def read_summaries(spark: SparkSession, name: str) -> DataFrame:
    """The latest summary of every county day that has sales."""
    rows = spark.read.parquet(*stored_parts(spark, name))
    kept = F.max_by(F.struct("sales", "mark", "prices", "streets"), "part").alias("kept")
    return rows.groupBy(*DAY).agg(kept).select(*DAY, "kept.*").where("sales > 0")


def update_summaries(sales: DataFrame, name: str, source: str) -> None:
    """Bring the stored summaries in line with ``sales``, which were read from files marked ``source``.

    Days that are stored with the same sales stay as they are.  A day whose
    sales are gone gets an empty summary.
    """
    spark = sales.sparkSession
    parts = stored_parts(spark, name)
    if parts and parts[-1].endswith(f"-{source}"):
        return
    sales = sales.dropna(subset=["county", "sale_price_gbp"])
    if parts:
        stored = read_summaries(spark, name).select(*DAY, F.col("mark").alias("stored_mark"))
        days = sales.groupBy(*DAY).agg(_day_mark()).join(stored, DAY, "full").where(~F.col("mark").eqNullSafe(F.col("stored_mark")))
        gone = days.where("mark is null").select(*DAY, F.lit(0).cast("long").alias("sales"))
        rows = summarise_days(sales.join(days, DAY, "left_semi")).unionByName(gone, allowMissingColumns=True)
    else:
        rows = summarise_days(sales)
    number = int(parts[-1].rpartition("/")[2].split("-")[1]) + 1 if parts else 0
    rows.withColumn("part", F.lit(number)).write.mode("overwrite").parquet(f"{stored_path(spark, name)}/part-{number:08d}-{source}")


def answer_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Sales, median price and number of streets per period and county, from the summaries alone.

    ``periods`` has ``event``, ``start_date`` and ``end_date``, which is not part
    of the period; one without an end runs to the latest summarised day.
    A period is spread over its days, so that it finds them by equality.
    """
    last = F.coalesce(F.date_sub("end_date", 1), summaries.agg(F.max("sale_date")).scalar())
    days = periods.withColumn("last", last).where("last >= start_date")
    days = days.select("event", F.explode(F.sequence("start_date", "last")).alias("sale_date")).distinct()
    merged = summaries.join(days, "sale_date").groupBy("event", "county").agg(
        F.sum("sales").alias("sales"), F.kll_merge_agg_bigint("prices", PRICE_SKETCH_K).alias("prices"), F.hll_union_agg("streets").alias("streets"))
    return merged.select("event", "county", "sales", F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)).alias("median_price_gbp"),
                         F.hll_sketch_estimate("streets").alias("distinct_streets"))
