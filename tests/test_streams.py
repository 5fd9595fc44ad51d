"""Streaming jobs end with the same tables as their batch counterparts, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from terrace.jobs import feed as feed_jobs
from terrace.jobs import streams as jobs
from terrace.jobs import streams_sql as sql
from terrace.schema import UPDATE_SCHEMA
from terrace.streaming import alerts
from terrace.streaming import changes as S

from helpers import assert_same_rows, normalise

CASES = [
    (jobs.update_stream_dedup, sql.UPDATE_STREAM_DEDUP_SQL),
    (jobs.change_volume_stream, sql.CHANGE_VOLUME_STREAM_SQL),
    (jobs.apply_changes_stream, sql.APPLY_CHANGES_STREAM_SQL),
    (jobs.county_price_alerts_stream, sql.COUNTY_PRICE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_stream_matches_sql(spark, request, which, job, statement):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), statement, data_dir)


def test_rerun_resumes_without_repeating(spark, tiny_dir):
    first = normalise(jobs.apply_changes_stream(spark, tiny_dir).collect())
    again = normalise(jobs.apply_changes_stream(spark, tiny_dir).collect())
    assert first == again


def test_feed_stream_equals_batch_load(spark, odd_dir):
    streamed = normalise(jobs.feed_stream_ingest(spark, odd_dir).collect())
    batch = normalise(feed_jobs.ingest_feed_files(spark, odd_dir).collect())
    assert streamed == batch


def test_late_files_lose_no_change(spark, odd_dir, scratch):
    # One publication month per file, the newest first, one file per micro-batch.
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(f"{odd_dir}/price_paid_updates.parquet")
    months = sorted({(r[0].year, r[0].month) for r in updates.select("published").distinct().collect()}, reverse=True)[:5]
    folder, taken = f"{scratch}/late-updates", None
    for year, month in months:
        rows = updates.where((F.year("published") == year) & (F.month("published") == month))
        rows.coalesce(1).write.mode("append").parquet(folder)
        taken = rows if taken is None else taken.union(rows)
    deduped = S.dedupe_updates_stream(spark, folder, files_per_batch=1)
    assert normalise(deduped.collect()) == normalise(taken.distinct().select(*deduped.columns).collect())
    counts = taken.groupBy(F.to_date("published"), "county", "record_status").agg(F.countDistinct("seq"))
    assert normalise(S.change_volume_stream(spark, folder, files_per_batch=1).collect()) == normalise(counts.collect())


def test_late_records_raise_and_withdraw_alerts(spark, scratch):
    # Made-up changes: steady prices, then a month that doubles them.
    folder = f"{scratch}/alert-updates"

    def publish(first_seq, month, price, sales, **fields):
        row = dict.fromkeys(UPDATE_SCHEMA.fieldNames()) | {"record_status": "A", "ppd_category": "A", "county": "NORTH", "price": price,
                                                           "published": dt.datetime(2025, month, 28, 12), "transfer_date": "2025-01-01 00:00"} | fields
        rows = [row | {"seq": first_seq + k, "transaction_id": str(first_seq + k)} for k in range(sales)]
        spark.createDataFrame([[r[c] for c in UPDATE_SCHEMA.fieldNames()] for r in rows], UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    def found():
        rows = alerts.county_price_alerts_stream(spark, folder, files_per_batch=1).collect()
        return {(r["county"], r["release_month"].month): (r["sales"], r["prior_sales"], round(r["change_pct"], 6)) for r in rows}

    publish(0, 4, 200, 12)
    publish(100, 1, 100, 9)
    publish(200, 4, 1, 50, record_status="C")
    publish(300, 4, 1, 50, county="")
    assert found() == {}
    publish(400, 2, 100, 3)
    publish(0, 4, 200, 12)
    assert found() == {("NORTH", 4): (12, 12, 100.0)}
    assert found() == {("NORTH", 4): (12, 12, 100.0)}
    publish(500, 4, 100, 228)
    publish(600, 8, 50, 10)
    assert found() == {}
    publish(700, 7, 100, 10)
    assert found() == {("NORTH", 8): (10, 10, -50.0)}
