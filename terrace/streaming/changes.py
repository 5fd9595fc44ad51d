"""Streaming jobs over change records and feed lines.

Each stream keeps its progress in a checkpoint under the cluster's
``spark.checkpoint.dir`` and writes its results so that a restart neither
loses nor repeats work:

- every micro-batch stores its new changes in its own ``batch_id=N`` folder
  with overwrite, so a replayed batch replaces its own output; a change is new
  if no other batch has stored its seq, however late its file arrives;
- change counts are recomputed for whole days from those stored changes;
- the current sales table is upserted with merges that log what they have
  applied, so replays and out-of-order changes are no-ops.

A stream's folders are named after the stream, its source path and its
output warehouse, so the same stream resumes where it stopped and a
different source or warehouse starts fresh.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.operators.changes import latest_changes, with_id_bucket
from terrace.schema import FEED_LINE_SCHEMA, RAW_COLUMNS, UPDATE_SCHEMA
from terrace.session import warehouse_dir
from terrace.sources import feed, merge
from terrace.sources.merge import checkpoint_root

UPDATE_COLUMNS = ["seq", "published", *RAW_COLUMNS]


def stream_folders(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(checkpoint location, output folder) of stream ``name`` reading ``source``."""
    warehouse = warehouse_dir(spark)
    sid = f"{name}-{hashlib.sha1(f'{source}|{warehouse}'.encode()).hexdigest()[:12]}"
    return f"{checkpoint_root(spark)}/streams/{sid}", f"{warehouse}/streams/{sid}"


def read_parquet_stream(spark: SparkSession, schema, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``source``; a single file is streamed from its folder by name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if merge.is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def read_updates_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return read_parquet_stream(spark, UPDATE_SCHEMA, source, files_per_batch)


def run_stream(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _month() -> Column:
    """Publication month as YYYYMM, 0 without a publication time."""
    return F.coalesce(F.year("published") * 100 + F.month("published"), F.lit(0))


def stored_changes(spark: SparkSession, out: str, batch: DataFrame) -> DataFrame:
    """Changes stored under ``out`` in the publication months that ``batch`` spans."""
    schema = T.StructType([*UPDATE_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("month", T.IntegerType())])
    span = batch.agg(F.min(_month()).alias("first"), F.max(_month()).alias("last")).first()
    if span["first"] is None or not merge.path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).where(F.col("month").between(span["first"], span["last"]))


def store_new_changes(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store each change of the batch whose seq no other batch has stored.

    Copies share their publication time, so only its months are looked up.
    """
    others = stored_changes(batch.sparkSession, out, batch).where(F.col("batch_id") != batch_id)
    new = batch.dropDuplicates(["seq"]).join(others.select("seq"), "seq", "left_anti").withColumn("month", _month())
    new.write.mode("overwrite").partitionBy("month").parquet(f"{out}/batch_id={batch_id}")


def dedupe_updates_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Drop replayed deliveries from a stream of change records; returns the stored deduplicated table."""
    checkpoint, out = stream_folders(spark, "update_dedup", source)
    stream = read_updates_stream(spark, source, files_per_batch)
    run_stream(stream.writeStream.foreachBatch(lambda batch, batch_id: store_new_changes(batch, batch_id, out)), checkpoint)
    return spark.read.schema(UPDATE_SCHEMA).parquet(out).select(*UPDATE_COLUMNS)


def change_volume_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Running count of distinct changes per publication day, county and status.

    Each micro-batch stores its new changes, then counts the days it touches
    anew and replaces only those days in the stored result.
    """
    checkpoint, out = stream_folders(spark, "change_volume", source)
    day = F.to_date("published")

    def count_days(batch: DataFrame, batch_id: int) -> None:
        store_new_changes(batch, batch_id, f"{out}/changes")
        days = batch.select(day.alias("day")).distinct()
        known = stored_changes(spark, f"{out}/changes", batch).withColumn("pub_date", day)
        known = known.join(days, F.col("pub_date").eqNullSafe(F.col("day")), "left_semi")
        counts = known.groupBy("pub_date", "county", "record_status").agg(F.count(F.lit(1)).alias("changes"))
        merge.write_partitions(counts, f"{out}/counts", ["pub_date"])

    stream = read_updates_stream(spark, source, files_per_batch)
    run_stream(stream.writeStream.foreachBatch(count_days), checkpoint)
    schema = "pub_date date, county string, record_status string, changes bigint"
    return spark.read.schema(schema).parquet(f"{out}/counts").select("pub_date", "county", "record_status", "changes")


def apply_changes_stream(spark: SparkSession, source: str, snapshot: DataFrame, buckets: int = 64,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep a stored current sales table up to date from a stream of change records.

    The table starts as ``snapshot`` on the stream's first run.  Each
    micro-batch is reduced to the latest change per id and merged with a
    seq guard, so batch boundaries, replays and late arrivals of older
    changes do not change the outcome.
    """
    checkpoint, out = stream_folders(spark, "apply_changes", source)
    name = out.removeprefix(warehouse_dir(spark) + "/")
    if not merge.is_stored(spark, name):
        merge.create_stored(with_id_bucket(snapshot, buckets), name, ["id_bucket"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.upsert_changes(spark, name, latest_changes(batch), lambda r: with_id_bucket(r, buckets), ["id_bucket"])

    stream = read_updates_stream(spark, source, files_per_batch)
    run_stream(stream.writeStream.foreachBatch(upsert), checkpoint)
    return spark.read.parquet(out).select(*RAW_COLUMNS)


def feed_stream_ingest(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Load feed lines continuously into the tables of the batch load, with its validation.

    A micro-batch replaces its own lines in the partitions of their files and
    leaves the files' other lines in place, so batches can cut a file anywhere
    and be replayed.  Returns the loaded rows of the source's lines.
    """
    checkpoint, _ = stream_folders(spark, "feed_ingest", source)
    lines = read_parquet_stream(spark, FEED_LINE_SCHEMA, source, files_per_batch)
    run_stream(lines.writeStream.foreachBatch(lambda batch, batch_id: feed.store_lines(batch, whole_files=False)), checkpoint)
    own = spark.read.schema(FEED_LINE_SCHEMA).parquet(source).select("file_name", "line_id")
    return feed.loaded_lines(spark).join(own, ["file_name", "line_id"], "left_semi").select("line_id", "file_name", "line_no", *RAW_COLUMNS)
