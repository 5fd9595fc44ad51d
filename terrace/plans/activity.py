"""Market activity over current sales and publication lag of change files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions import columns as C
from terrace.operators.changes import ID, dedupe_by_seq, with_ids, without_ids

MONTH = ["sale_year", "sale_month"]
ACTIVITY_KEYS = [*MONTH, "county", "district"]
ACTIVITY_COLUMNS = [*ACTIVITY_KEYS, "transaction_count", "total_value_gbp", "avg_price_gbp"]


def with_sale_month(raw: DataFrame) -> DataFrame:
    """Add calendar ``sale_year`` and ``sale_month`` from the raw transfer date."""
    d = C.parse_sale_date("transfer_date")
    return raw.withColumns({"sale_year": F.year(d), "sale_month": F.month(d)})


def market_activity(current_raw: DataFrame) -> DataFrame:
    """Monthly count, total and mean price per county and district over current sales."""
    rows = with_sale_month(current_raw).select(
        "sale_year", "sale_month", C.blank_to_null("county").alias("county"),
        C.blank_to_null("district").alias("district"), "price",
    )
    return rows.groupBy(*ACTIVITY_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("price").alias("total_value_gbp"),
        F.avg("price").alias("avg_price_gbp"),
    )


def activity_input(current_raw: DataFrame) -> DataFrame:
    """What the activity needs of current sales, with their months."""
    return with_sale_month(current_raw).select(ID, "transfer_date", "price", "county", "district", *MONTH)


def activity_changes(changes: DataFrame) -> DataFrame:
    """What the activity needs of change records, with their months."""
    return with_sale_month(changes).select("seq", "record_status", ID, "transfer_date", "price", "county", "district", *MONTH)


def new_versions(known: DataFrame, batch: DataFrame) -> DataFrame:
    """Per id whose change in ``batch`` is later than all ``known`` ones: this ``latest`` change, and the one ``before``."""
    change = F.struct(*known.columns)
    before = with_ids(known, batch).groupBy(ID).agg(F.max_by(change, "seq").alias("before"))
    versions = batch.select(ID, change.alias("latest")).join(before, ID, "left")
    return versions.where(F.col("before").isNull() | (F.col("latest.seq") > F.col("before.seq")))


def touched_months(sales: DataFrame, new: DataFrame) -> DataFrame:
    """The sale months in which a ``new`` change takes a sale away or puts one."""
    first = with_ids(sales.select(ID, *MONTH), new.where("before is null")).select(*MONTH)
    moved = new.select(F.explode(F.array("before", "latest")).alias("_c")).where("_c.record_status <> 'D'")
    return first.unionByName(moved.select("_c.sale_year", "_c.sale_month")).distinct()


def sales_of_months(sales: DataFrame, changes: DataFrame, months: DataFrame) -> DataFrame:
    """Sales of the given months after all ``changes``."""
    kept = without_ids(sales.join(F.broadcast(months), MONTH, "left_semi"), changes)
    latest = changes.groupBy(ID).agg(F.max_by(F.struct(*[c for c in changes.columns if c != ID]), "seq").alias("_c")).select(ID, "_c.*")
    put = latest.where("record_status <> 'D'").join(F.broadcast(months), MONTH, "left_semi")
    return kept.unionByName(put.select(*kept.columns))


def late_arrival_report(updates: DataFrame) -> DataFrame:
    """Per publication month: new sales published, how many were over 90 and 365 days late, max and lower median lag."""
    added = dedupe_by_seq(updates.filter(F.col("record_status") == F.lit("A")))
    lagged = added.select(
        F.year("published").alias("pub_year"),
        F.month("published").alias("pub_month"),
        F.datediff(F.to_date("published"), C.parse_sale_date("transfer_date")).alias("lag_days"),
    )
    return lagged.groupBy("pub_year", "pub_month").agg(
        F.count(F.lit(1)).alias("new_sales"),
        F.count_if(F.col("lag_days") > 90).alias("late_90"),
        F.count_if(F.col("lag_days") > 365).alias("late_365"),
        F.max("lag_days").alias("max_lag_days"),
        C.lower_median("lag_days").cast("int").alias("median_lag_days"),
    )
