"""Jobs that load downloaded CSV feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.operators import cleaning
from terrace.schema import RAW_COLUMNS
from terrace.sources import feed
from terrace.sources.tables import read_table
from terrace.sources.warehouse import publish_table


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_feed_lines(read_table(spark, data_dir, "ppd_feed_lines"))


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw records from the good feed lines, stored in the raw sales table; bad lines are quarantined.

    A rerun of the same files replaces their partitions, so every line is
    loaded once however often a load is repeated or restarted.
    """
    lines = read_table(spark, data_dir, "ppd_feed_lines")
    feed.store_lines(lines)
    files = lines.select("file_name").distinct()
    return feed.loaded_lines(spark).join(files, "file_name", "left_semi").select("line_id", "file_name", "line_no", *RAW_COLUMNS)


def load_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load what is new or changed in a folder of downloaded CSV files; returns all good lines of its files.

    Good lines go into the raw sales table and bad ones into the quarantine.
    """
    feed.load_folder(spark, folder)
    names = feed.files_in(spark, folder).select("file_name")
    return feed.loaded_lines(spark).join(names, "file_name", "left_semi").select("file_name", "line_no", *RAW_COLUMNS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed lines that cannot be loaded, with the first reason each fails, stored per file."""
    bad = feed.quarantined(parsed_lines(spark, data_dir))
    feed.store_by_file(bad, read_table(spark, data_dir, "ppd_feed_lines").select("file_name", "line_id"), feed.QUARANTINE)
    return bad


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file load audit, stored as ``feed_load_audit``."""
    return publish_table(feed.file_summary(parsed_lines(spark, data_dir)), "feed_load_audit")


def stage_loaded_sales(spark: SparkSession) -> DataFrame:
    """Staged sales from everything in the raw sales table: published records and feed files."""
    return cleaning.stage_sales(feed.loaded_lines(spark).select(*RAW_COLUMNS))
