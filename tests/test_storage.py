"""Stored tables: rebuilds beside running readers, replaced inputs, and the version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from terrace.jobs import analysis, marts
from terrace.operators.cleaning import enrich_sales, stage_sales, transactions
from terrace.plans import quality as Q
from terrace.schema import UPDATE_SCHEMA
from terrace.sources import history
from terrace.sources.warehouse import current_build, publish_table

from helpers import assert_same_rows, normalise
from test_worked_cases import raw


def test_a_reader_survives_rebuilds(spark):
    first = publish_table(spark.range(5).withColumn("part", F.col("id") % 2), "numbers", partition_by=["part"])
    before = current_build(spark, "numbers")
    publish_table(spark.range(7), "numbers")
    assert first.count() == 5 and current_build(spark, "numbers") > before
    assert spark.table("numbers").count() == 7 == spark.read.parquet(current_build(spark, "numbers")).count()
    assert current_build(spark, "nothing") is None


def test_only_complete_builds_of_the_source_count(spark):
    publish_table(spark.range(3), "marked", source="a")
    publish_table(spark.range(4), "marked", source="b")
    stopped = f"{current_build(spark, 'marked').rsplit('/', 1)[0]}/build-99999999999999999999-stopped-b"
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    counts = [spark.read.parquet(current_build(spark, "marked", s)).count() for s in ("a", "b", None)]
    assert counts == [3, 4, 4] and current_build(spark, "marked", "c") is None


def test_marts_outlive_a_rebuild_and_checks_do_not_rebuild(spark, tiny_dir):
    counts = marts.build_all_marts(spark, tiny_dir)
    built = current_build(spark, "street_yearly_prices")
    analysis.quality_report(spark, tiny_dir).collect()
    assert current_build(spark, "street_yearly_prices") == built
    marts.build_all_marts(spark, tiny_dir)
    assert current_build(spark, "street_yearly_prices") > built
    assert {r["table_name"] for r in counts.collect()} == set(marts.MART_TABLES)


def test_quality_report_counts_known_faults(spark):
    staged = stage_sales(raw(spark, [{}, {"transaction_id": "id0"}, {"price": 0}, {"price": None}, {"property_type": "X"},
                                     {"transfer_date": "1994-01-01 00:00"}, {"street": ""}]))
    enriched = enrich_sales(staged)
    tables = {"staged_sales": staged, "enriched_sales": enriched, "transactions": transactions(enriched)}
    found = {(r["model"], r["check"]): (r["failures"], r["status"]) for r in Q.quality_report(tables).collect() if r["failures"]}
    assert found == {
        ("staged_sales", "not_null:sale_price_gbp"): (1, "fail"), ("staged_sales", "unique:transaction_id"): (1, "fail"),
        ("enriched_sales", "not_null:sale_price_gbp"): (1, "fail"), ("enriched_sales", "unique:transaction_id"): (1, "fail"),
        ("transactions", "not_null:sale_price_gbp"): (1, "fail"), ("transactions", "not_null:property_type"): (1, "fail"),
        ("transactions", "range:sale_year>=1995"): (1, "fail"), ("transactions", "range:sale_price_gbp>0"): (1, "fail"),
        ("transactions", "unique:transaction_id"): (1, "fail")}


def test_history_is_the_same_in_any_portions_and_after_a_stop(spark, monkeypatch):
    # Made-up changes of two sales; the deletion arrives before an older correction.
    rows = [(k, dt.datetime(2025, k, 1), sale, k * 10, "2020-01-01 00:00", *["x"] * 12, status)
            for k, sale, status in [(1, "a", "C"), (2, "b", "A"), (3, "b", "D"), (4, "a", "D"), (5, "a", "A"), (6, "c", "D"), (7, "c", "A")]]
    table = spark.createDataFrame(rows, UPDATE_SCHEMA)
    current = raw(spark, [{"transaction_id": "a"}, {"transaction_id": "a", "price": 5}, {"transaction_id": "z"}])

    def run(name, portions):
        history.start_history(current, name)
        for seqs in portions:
            history.add_changes(table.where(F.col("seq").isin(seqs)), name)
        return normalise(history.read_history(spark, name).collect())

    whole = run("versions_whole", [[1, 2, 3, 4, 5, 6, 7]])
    assert len(whole) == 7 and sum(r[-1] for r in whole) == 3
    assert run("versions_late", [[4, 3], [1, 7], [2, 5, 1], [6]]) == whole

    def stopped(*_):
        raise RuntimeError("stopped")

    history.start_history(current, "versions_stopped")
    with monkeypatch.context() as m:
        m.setattr(history, "_append", lambda versions, ends, name, part: ends.write.parquet(f"{history.stored_path(spark, name)}/ends-{part}") or stopped())
        try:
            history.add_changes(table, "versions_stopped")
        except RuntimeError:
            pass
    assert sum(r[-1] for r in normalise(history.read_history(spark, "versions_stopped").collect())) == 3
    assert history.add_changes(table, "versions_stopped") and not history.add_changes(table, "versions_stopped")
    assert normalise(history.read_history(spark, "versions_stopped").collect()) == whole
