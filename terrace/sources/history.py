"""A stored history of versions that grows by appending.

Each run that finds new changes adds one numbered part with the new versions
and with the ends that the changes set to versions.  Nothing stored is ever
rewritten.  An older change that arrives late cuts a version short by adding an
earlier end for it, and the earliest end counts.

The versions of a part are written after its ends, and a part exists once they
are complete, so a stopped run leaves nothing that is read and is done again
under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.operators.changes import with_ids
from terrace.operators.id_split import id_hash, split_by_ids
from terrace.schema import RAW_COLUMNS
from terrace.sources.merge import path_exists
from terrace.sources.warehouse import stored_path

ID = "transaction_id"
END_COLUMNS = [ID, "valid_from_seq", "valid_to_seq", "valid_to"]


def stored_parts(spark: SparkSession, name: str) -> int:
    """How many complete parts the history has; they are numbered from 0."""
    n = 0
    while path_exists(spark, f"{stored_path(spark, name)}/versions-{n}/_SUCCESS"):
        n += 1
    return n


def _read(spark: SparkSession, name: str, kind: str, parts: int) -> DataFrame:
    return spark.read.parquet(*[f"{stored_path(spark, name)}/{kind}-{k}" for k in range(parts)])


def _append(versions: DataFrame, ends: DataFrame, name: str, part: int) -> None:
    path = stored_path(versions.sparkSession, name)
    ends.write.mode("overwrite").parquet(f"{path}/ends-{part}")
    versions.write.mode("overwrite").parquet(f"{path}/versions-{part}")


def _as_versions(rows: DataFrame, seq, published) -> DataFrame:
    return rows.select(*RAW_COLUMNS, seq.cast("long").alias("valid_from_seq"), published.cast("timestamp_ntz").alias("valid_from"))


def start_history(current: DataFrame, name: str) -> None:
    """Begin the history with the current rows, as open versions without a known beginning."""
    versions = _as_versions(current, F.lit(None), F.lit(None))
    ends = versions.where("false").select(ID, "valid_from_seq", F.col("valid_from_seq").alias("valid_to_seq"), F.col("valid_from").alias("valid_to"))
    _append(versions, ends, name, 0)


def add_changes(changes: DataFrame, name: str) -> bool:
    """Append the changes that the history doesn't hold yet; returns whether there were any.

    ``changes`` has ``seq``, ``published`` and the raw columns, each ``seq``
    once.  Deletions are stored too, since an older change may still arrive
    before them, but they are no versions.
    """
    spark = changes.sparkSession
    parts = stored_parts(spark, name)
    known = _read(spark, name, "versions", parts)
    new = changes.join(known.select(F.col("valid_from_seq").alias("seq")).where("seq is not null"), "seq", "left_anti")
    if new.isEmpty():
        return False
    new = _as_versions(new, F.col("seq"), F.col("published"))
    # Only what concerns the changed sales is read back, in a few columns.
    steps = with_ids(known.select(ID, "valid_from_seq", "valid_from"), new).withColumn("new", F.lit(False))
    steps = steps.unionByName(new.select(ID, "valid_from_seq", "valid_from", F.lit(True).alias("new"))).distinct()
    order = Window.partitionBy(ID).orderBy("valid_from_seq")
    ends = steps.withColumns({"valid_to_seq": F.lead("valid_from_seq").over(order), "valid_to": F.lead("valid_from").over(order), "by_new": F.lead("new").over(order)})
    ends = ends.where("valid_to_seq is not null and (new or by_new)").select(*END_COLUMNS)
    _append(new, ends, name, parts)
    return True


def read_history(spark: SparkSession, name: str) -> DataFrame:
    """All versions with the period in which each was current."""
    parts = stored_parts(spark, name)
    versions = _read(spark, name, "versions", parts).where("valid_from_seq is null or record_status <> 'D'")
    # A version without a known beginning is looked up under a seq that no change has.
    start = F.coalesce("valid_from_seq", F.lit(-(1 << 63)))
    ends = _read(spark, name, "ends", parts).groupBy(ID, start.alias("start")).agg(F.min(F.struct("valid_to_seq", "valid_to")).alias("end"))
    # Most versions belong to sales that never changed. They have no end, and need not be looked up.
    unchanged, others = split_by_ids(versions.withColumn("start", start), ID, ends.select(id_hash(ID).alias("_hash")))
    found = others.join(ends, [ID, "start"], "left")
    found = found.unionByName(unchanged.withColumn("end", F.lit(None).cast(ends.schema["end"].dataType)))
    return found.select(*RAW_COLUMNS, "valid_from_seq", "valid_from", "end.valid_to_seq", "end.valid_to", F.col("end").isNull().alias("is_current"))
