"""Upserts into stored partitioned tables without rebuilding them.

A companion table ``NAME__applied`` logs the id and seq of every change whose
merge has finished.  A change applies only when its seq is greater than any
logged for its id, so replaying a file, or receiving an older change after a
newer one, changes nothing.  The log is written last: a merge that was stopped
anywhere before is simply done again, and finds both the old and the new copy
of a sale that it had begun to move.

A merge rewrites only the partitions it touches: those holding an affected
id's rows and those receiving its new rows.  Rows that stay are written by the
tasks that read them, so they are neither shuffled nor staged.  Dynamic partition
overwrite replaces a partition's files only once all new ones are complete;
touched partitions left without rows are replaced by empty ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import uuid

from terrace.operators.changes import with_ids, without_ids
from terrace.session import ensure_checkpoint_dir
from terrace.sources.warehouse import hadoop_path, rebalance_for_write, stored_path

ID = "transaction_id"
SEQ = "_seq"
APPLIED = T.StructType([T.StructField(ID, T.StringType()), T.StructField(SEQ, T.LongType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def _partition_dir(spark: SparkSession, path: str, cols: list[str], values: tuple) -> str:
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return "/".join([path, *(f"{c}={escape(str(v))}" for c, v in zip(cols, values))])


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder: the configured root, stable across sessions."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (root or ensure_checkpoint_dir(spark)).rstrip("/")


class Staging:
    """Parquet staging tables under the checkpoint folder, removed when the merge is done.

    Writing a frame and reading it back cuts its lineage in one job, where
    ``Dataset.checkpoint`` computes it once to count and again to save.
    Only folders made by this object are removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/staging/{uuid.uuid4().hex}"
        self.made = False

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        self.made = True
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove one table that nothing reads any more."""
        fs, jpath = hadoop_path(self.spark, f"{self.root}/{name}")
        fs.delete(jpath, True)

    def remove(self) -> None:
        if self.made:
            fs, jpath = hadoop_path(self.spark, self.root)
            fs.delete(jpath, True)


def write_partitions(rows: DataFrame, path: str, partition_cols: list[str], together: bool = False) -> None:
    """Replace the partitions that ``rows`` fall in. Rows ``together`` in one partition are written where they are."""
    (
        (rows if together else rebalance_for_write(rows, partition_cols)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def clear_partitions(path: str, schema: T.StructType, emptied: DataFrame) -> None:
    """Replace the partitions listed in ``emptied`` (few: those a change took the last row from) by empty ones."""
    spark, cols = emptied.sparkSession, emptied.columns
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in cols]))
    for values in emptied.toLocalIterator():
        empty.write.mode("overwrite").parquet(_partition_dir(spark, path, cols, tuple(values)))


def is_stored(spark: SparkSession, name: str, warehouse: str | None = None) -> bool:
    """True once ``create_stored`` has finished: its log of changes is written last."""
    return path_exists(spark, f"{stored_path(spark, name, warehouse)}__applied/_SUCCESS")


def create_stored(rows: DataFrame, name: str, partition_cols: list[str], warehouse: str | None = None) -> DataFrame:
    """(Re)build the stored table from ``rows`` with every ``_seq`` NULL and no change applied.

    Each task writes its rows where they are, so it makes a file for each partition it holds.
    """
    spark = rows.sparkSession
    path = stored_path(spark, name, warehouse)
    out = rows.withColumn(SEQ, F.lit(None).cast("long"))
    out.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    spark.createDataFrame([], APPLIED).write.mode("overwrite").parquet(f"{path}__applied")
    return read_stored_rows(spark, name, out.schema, warehouse)


def read_stored_rows(spark: SparkSession, name: str, schema: T.StructType, warehouse: str | None = None) -> DataFrame:
    return spark.read.schema(schema).parquet(stored_path(spark, name, warehouse)).select(*schema.fieldNames())


def upsert_changes(
    spark: SparkSession,
    name: str,
    latest: DataFrame,
    shape: Callable[[DataFrame], DataFrame],
    partition_cols: list[str],
    refresh: Callable[[DataFrame], None] | None = None,
    warehouse: str | None = None,
) -> bool:
    """Apply the latest change per id (``seq`` plus raw columns) to stored table ``name``.

    ``shape`` turns raw change rows into stored rows (without ``_seq``), its
    output including ``partition_cols``.  ``refresh`` gets the touched
    partitions, to bring tables derived from them up to date before the
    changes count as applied.  Returns whether any change applied.
    """
    staging = Staging(spark)
    try:
        return _upsert(spark, name, latest, shape, partition_cols, refresh, warehouse, staging)
    finally:
        staging.remove()


def _upsert(spark, name, latest, shape, partition_cols, refresh, warehouse, staging: Staging) -> bool:
    path = stored_path(spark, name, warehouse)
    stored = spark.read.parquet(path)
    schema = stored.schema
    # The log grows with every merge, so only the part about these ids is grouped.
    applied = spark.read.schema(APPLIED).parquet(f"{path}__applied").join(latest.select(ID), ID, "left_semi")
    applied = applied.groupBy(ID).agg(F.max(SEQ).alias("_prior"))
    # The changes that still apply, pinned before any stored file is replaced.
    effective = staging.materialize(
        latest.join(applied, ID, "left").filter(F.col("_prior").isNull() | (F.col("seq") > F.col("_prior"))).drop("_prior"),
        "effective",
    )
    if effective.isEmpty():
        return False

    new_rows = shape(effective.filter(F.col("record_status") != F.lit("D")))
    new_rows = new_rows.join(effective.select(ID, F.col("seq").alias(SEQ)), ID)
    new_rows = new_rows.select(*schema.fieldNames())

    # How many rows each touched partition loses and gains, and so has in the end.
    moved = with_ids(stored.select(ID, *partition_cols), effective).select(*partition_cols, F.lit(-1).alias("_n"))
    moved = moved.unionByName(new_rows.select(*partition_cols, F.lit(1).alias("_n"))).groupBy(*partition_cols).agg(F.sum("_n").alias("_more"))
    held = stored.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_held"))
    left = staging.materialize(moved.join(held, partition_cols, "left").withColumn("_left", F.coalesce("_held", F.lit(0)) + F.col("_more")), "touched")
    touched = left.select(*partition_cols)
    # A join on the partition columns: the scan is pruned to the touched partitions at run time.
    affected = stored.join(F.broadcast(touched), partition_cols, "left_semi").select(*schema.fieldNames())
    # Kept rows are written by the tasks that read them; only the new ones are gathered by partition.
    merged = without_ids(affected, effective).unionByName(rebalance_for_write(new_rows, partition_cols))
    write_partitions(merged, path, partition_cols, True)
    clear_partitions(path, schema, left.where(F.col("_left") == 0).select(*partition_cols))
    if refresh:
        refresh(touched)
    effective.select(ID, F.col("seq").alias(SEQ)).write.mode("append").parquet(f"{path}__applied")
    return True
