"""Streaming jobs: the change and feed tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs.changes import snapshot
from terrace.sources.tables import table_path
from terrace.streaming import alerts
from terrace.streaming import changes as S


def update_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records read as a stream with replayed deliveries dropped."""
    return S.dedupe_updates_stream(spark, table_path(data_dir, "price_paid_updates"))


def change_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes per publication day, county and status, counted from the change stream."""
    return S.change_volume_stream(spark, table_path(data_dir, "price_paid_updates"))


def apply_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sales table kept up to date from the change stream."""
    return S.apply_changes_stream(spark, table_path(data_dir, "price_paid_updates"), snapshot(spark, data_dir))


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines loaded continuously, with the batch load's validation."""
    return S.feed_stream_ingest(spark, table_path(data_dir, "ppd_feed_lines"))


def county_price_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose newly published prices jump or drop against the months before, from the change stream."""
    return alerts.county_price_alerts_stream(spark, table_path(data_dir, "price_paid_updates"))
