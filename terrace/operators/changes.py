"""Change records: collapsing published records and merging change files.

Published records carry a status: A (added), C (changed) or D (deleted).
Change files add a ``seq``; a larger seq is a later change, and rows that
share a seq are identical copies (replayed deliveries).

Changes are reduced to one per id by aggregations with a map-side phase
(``max_by``, ``max``) before any shuffle.  Most published records have an id of
their own and no change; those are not shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.id_split import id_hash, split_by_ids
from terrace.schema import RAW_COLUMNS, RECORD_STATUS_CODES

ID = "transaction_id"
ID_BUCKETS = 64


def _status():
    return F.col("record_status")


def current_sales_snapshot(raw: DataFrame) -> DataFrame:
    """Collapse published records to the current version of each sale.

    Only statuses A, C and D count.  An id with any D yields nothing; else its
    distinct C rows if it has any; else its distinct A rows.
    """
    status = _status()
    published = raw.filter(status.isin(RECORD_STATUS_CODES))
    # Most sales have one record, which is their current version. Only hashes of ids are shuffled to tell them apart.
    weight = F.sum(F.when(status == F.lit("A"), 1).otherwise(2))
    several = published.groupBy(id_hash(ID).alias("_hash")).agg(weight.alias("_n")).filter(F.col("_n") > 1)
    single, others = split_by_ids(published, ID, several.select("_hash"))
    changed = others.filter(status.isin("C", "D")).groupBy(ID).agg(F.max(status == F.lit("D")).alias("_deleted"))
    # Copies are dropped, and changes looked up without sorting, where a sale's records meet.
    records = others.filter(status.isin("A", "C")).repartition(ID).dropDuplicates()
    rows = records.join(changed.hint("shuffle_hash"), ID, "left")
    rows = rows.filter(F.col("_deleted").isNull() | (~F.col("_deleted") & (status == F.lit("C"))))
    return single.select(*RAW_COLUMNS).unionByName(rows.select(*RAW_COLUMNS))


def latest_changes(updates: DataFrame) -> DataFrame:
    """One row per id: its change with the greatest seq, as ``seq`` plus the 16 raw columns."""
    valid = updates.filter(_status().isin(RECORD_STATUS_CODES))
    latest = valid.groupBy(ID).agg(F.max_by(F.struct("seq", *RAW_COLUMNS), F.col("seq")).alias("_c"))
    return latest.select("_c.*")


def apply_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge change records into current sales.

    Per id only the latest change counts: D removes the id, A or C replaces
    all its rows (adding it if absent).  Ids without changes keep their rows.
    """
    latest = latest_changes(updates)
    status = _status()
    kept = without_ids(current, latest)
    added = latest.filter(status != F.lit("D")).select(*RAW_COLUMNS)
    return kept.unionByName(added)


def without_ids(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` whose id has none of the ``changes``; only those that may have one are shuffled."""
    unchanged, others = split_by_ids(rows, ID, changes.select(id_hash(ID).alias("_hash")))
    return unchanged.unionByName(others.join(changes.select(ID), ID, "left_anti").select(*rows.columns))


def with_ids(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` whose id has one of the ``changes``."""
    others = split_by_ids(rows, ID, changes.select(id_hash(ID).alias("_hash")))[1]
    return others.join(changes.select(ID), ID, "left_semi").select(*rows.columns)


def dedupe_by_seq(updates: DataFrame) -> DataFrame:
    """One row per seq: rows that share a seq are copies, so any one may be kept."""
    return updates.dropDuplicates(["seq"])


def with_id_bucket(rows: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """Add ``id_bucket``, a stable hash bucket of the id used to partition the current sales table."""
    return rows.withColumn("id_bucket", F.pmod(F.xxhash64(ID), F.lit(buckets)).cast("int"))
