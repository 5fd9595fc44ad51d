"""Sinks: named views and stored tables.

A stored table is a folder under the warehouse root with one Parquet folder for
each build.  A build is complete once its ``_SUCCESS`` file is there, and the
latest complete one is the table.  So a build never disturbs a job that reads
an earlier one, and a stopped build is never read.  Earlier builds stay until
the warehouse's own retention removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from terrace.session import warehouse_dir


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def rebalance_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint lets adaptive execution put each partition value in
    as few tasks as possible, splitting values that are too big for one
    task, so a write makes few files per partition without a skewed task.
    """
    return df.hint("rebalance", *partition_by)


def stored_path(spark: SparkSession, name: str, warehouse: str | None = None) -> str:
    return f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/{name}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def source_mark(spark: SparkSession, *paths: str) -> str:
    """A short mark of the files at ``paths`` that changes when they are replaced, extended or removed."""
    seen = []
    for path in paths:
        fs, jpath = hadoop_path(spark, path)
        held = fs.getContentSummary(jpath)
        seen.append((path.rstrip("/"), held.getLength(), held.getFileCount(), fs.getFileStatus(jpath).getModificationTime()))
    return hashlib.sha1(repr(seen).encode()).hexdigest()[:12]


def current_build(spark: SparkSession, name: str, source: str | None = None, warehouse: str | None = None) -> str | None:
    """Folder of the latest complete build of table ``name``, or only of those built from ``source``."""
    root = stored_path(spark, name, warehouse)
    fs, jpath = hadoop_path(spark, root)
    if not fs.exists(jpath):
        return None
    builds = sorted((f.getPath().getName() for f in fs.listStatus(jpath)), reverse=True)
    for build in builds:
        if build.startswith("build-") and (source is None or build.endswith(f"-{source}")):
            if fs.exists(hadoop_path(spark, f"{root}/{build}/_SUCCESS")[1]):
                return f"{root}/{build}"
    return None


def publish_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    warehouse: str | None = None,
    source: str = "",
    in_place: bool = False,
) -> DataFrame:
    """Store ``df`` as the new build of table ``name`` and return it read back.

    The returned frame reads the stored files, in the column order of ``df``,
    and is registered as a view of the same name.  ``source`` marks what the
    table was built from, so that later jobs can tell whether it still holds.
    Rows written ``in_place`` are not gathered by partition first: that suits
    large tables with few partitions.
    """
    spark = df.sparkSession
    path = f"{stored_path(spark, name, warehouse)}/build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{source}"
    writer = (rebalance_for_write(df, partition_by) if partition_by and not in_place else df).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return publish_view(spark.read.schema(df.schema).parquet(path).select(*df.columns), name)
