"""Stored-table merges: replaying change files, moving sales and emptying partitions."""

from __future__ import annotations

import pytest

from terrace.operators import changes as CH
from terrace.plans.activity import with_sale_month
from terrace.schema import RAW_COLUMNS, RAW_SCHEMA, UPDATE_SCHEMA
from terrace.sources import merge

from helpers import normalise

BASE = dict(price=100, transfer_date="2020-01-10 00:00", postcode="AB1 2CD", property_type="T", old_new="N",
            duration="F", paon="1", saon="", street="ASH ROAD", locality="", town="T", district="D",
            county="C", ppd_category="A", record_status="A")


def _raw(spark, rows):
    return spark.createDataFrame([tuple({**BASE, **r}[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def _changes(spark, rows):
    import datetime as dt

    out = []
    for r in rows:
        v = {**BASE, "published": dt.datetime(2025, 1, 1), **r}
        out.append((v["seq"], v["published"], *[v[c] for c in RAW_COLUMNS]))
    return spark.createDataFrame(out, UPDATE_SCHEMA)


def _stored(spark, name, parts):
    return normalise(spark.read.parquet(f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}").select(*RAW_COLUMNS, *parts).collect())


def test_moves_deletes_replays_and_late_older_changes(spark):
    # Made-up sales: "a" moves from January to March, "b" (alone in February) is deleted.
    parts = ["sale_year", "sale_month"]
    snapshot = _raw(spark, [
        {"transaction_id": "a"},
        {"transaction_id": "b", "transfer_date": "2020-02-05 00:00"},
        {"transaction_id": "c"},
    ])
    merge.create_stored(with_sale_month(snapshot), "replay_sales", parts)
    changes = _changes(spark, [
        {"seq": 10, "transaction_id": "a", "transfer_date": "2020-03-01 00:00", "record_status": "C"},
        {"seq": 11, "transaction_id": "b", "record_status": "D"},
        {"seq": 12, "transaction_id": "n", "price": 7, "record_status": "A"},
    ])
    touched = []
    assert merge.upsert_changes(spark, "replay_sales", CH.latest_changes(changes), with_sale_month, parts, lambda t: touched.extend(t.collect()))
    assert {tuple(r) for r in touched} == {(2020, 1), (2020, 2), (2020, 3)}
    after = _stored(spark, "replay_sales", parts)
    months = {(r[0], r[-2], r[-1]) for r in after}
    assert months == {("a", 2020, 3), ("c", 2020, 1), ("n", 2020, 1)}

    assert not merge.upsert_changes(spark, "replay_sales", CH.latest_changes(changes), with_sale_month, parts)
    assert _stored(spark, "replay_sales", parts) == after

    older = _changes(spark, [
        {"seq": 5, "transaction_id": "a", "price": 1, "record_status": "C"},
        {"seq": 6, "transaction_id": "b", "record_status": "A"},
    ])
    merge.upsert_changes(spark, "replay_sales", CH.latest_changes(older), with_sale_month, parts)
    assert _stored(spark, "replay_sales", parts) == after


@pytest.mark.parametrize("stop", ["write_partitions", "clear_partitions", "refresh"])
def test_a_stopped_merge_is_done_again(spark, monkeypatch, stop):
    # Made-up sales: "a" moves to another month and "b" goes; the first attempt stops at one of its steps.
    parts, name = ["sale_year", "sale_month"], f"stopped_{stop}"
    merge.create_stored(with_sale_month(_raw(spark, [{"transaction_id": "a"}, {"transaction_id": "b", "transfer_date": "2020-02-05 00:00"}])), name, parts)
    changes = CH.latest_changes(_changes(spark, [
        {"seq": 1, "transaction_id": "a", "transfer_date": "2020-03-01 00:00", "record_status": "C"},
        {"seq": 2, "transaction_id": "b", "record_status": "D"},
    ]))

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        if stop != "refresh":
            m.setattr(merge, stop, fail)
        with pytest.raises(RuntimeError):
            merge.upsert_changes(spark, name, changes, with_sale_month, parts, fail)
    assert merge.upsert_changes(spark, name, changes, with_sale_month, parts)
    assert [(r[0], r[-2], r[-1]) for r in _stored(spark, name, parts)] == [("a", 2020, 3)]
    assert not merge.upsert_changes(spark, name, changes, with_sale_month, parts, fail)
