"""Changes reach the sales they concern without moving the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from terrace.operators import changes as CH
from terrace.operators.id_split import id_hash, shared_ids, split_by_ids
from terrace.plans import activity as ACT
from terrace.schema import RAW_COLUMNS
from terrace.sources import merge, warehouse

from helpers import normalise


def _sales(spark, n):
    """Made-up sales with the ids 0 to n - 1."""
    values = {"transaction_id": F.col("id").cast("string"), "price": F.col("id"), "transfer_date": F.lit("2020-01-10 00:00"), "record_status": F.lit("A")}
    return spark.range(n).select(*[values.get(c, F.lit("x")).alias(c) for c in RAW_COLUMNS])


def test_rows_without_the_ids_are_told_apart(spark):
    sales = _sales(spark, 20_000)
    ids = sales.where("price % 10 = 0").select(id_hash("transaction_id").alias("_hash"))
    without, others = split_by_ids(sales, "transaction_id", ids)
    assert without.where("price % 10 = 0").isEmpty()
    assert without.count() > 17_900
    assert normalise(without.unionByName(others).collect()) == normalise(sales.collect())


def test_a_merge_stages_only_what_changes(spark, monkeypatch):
    merge.create_stored(CH.with_id_bucket(_sales(spark, 5_000)), "staged_sales", ["id_bucket"])
    changes = _sales(spark, 100).withColumns({"seq": F.col("price") + 1, "price": F.lit(7).cast("long")})
    staged, materialize = [], merge.Staging.materialize

    def count(self, df, name):
        out = materialize(self, df, name)
        staged.append(out.count())
        return out

    monkeypatch.setattr(merge.Staging, "materialize", count)
    assert merge.upsert_changes(spark, "staged_sales", CH.latest_changes(changes), CH.with_id_bucket, ["id_bucket"])
    assert max(staged) <= 100
    stored = spark.read.parquet(merge.stored_path(spark, "staged_sales"))
    assert stored.count() == 5_000 and stored.where("_seq is not null and price = 7").count() == 100


def test_rows_that_share_their_id_are_found_among_few(spark):
    sales = _sales(spark, 20_000).unionByName(_sales(spark, 50))
    found = shared_ids(sales, "transaction_id")
    assert found.where("price < 50").count() == 100
    assert found.count() < 200


def test_facts_are_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "rebalance_for_write", None)
    rows = spark.range(100).selectExpr("id", "id % 3 AS sale_year")
    stored = warehouse.publish_table(rows, "facts_in_place", ["sale_year"], str(tmp_path), in_place=True)
    assert normalise(stored.collect()) == normalise(rows.collect())


def test_a_publication_month_leaves_the_stored_sales_as_they_are(spark):
    # Made-up sales: "1" moves to March, "2" goes, and an older change of "1" comes late.
    sales = ACT.activity_input(_sales(spark, 4))
    month = F.when(F.col("seq") == 9, "2020-03-01 00:00").otherwise("2020-02-01 00:00")
    record = _sales(spark, 3).where("price > 0")
    first = ACT.activity_changes(record.withColumn("seq", F.lit(9).cast("long")).withColumns(
        {"transfer_date": month, "record_status": F.when(F.col("price") == 2, "D").otherwise("C")}))
    new = ACT.new_versions(first.where("false"), first)
    assert {tuple(r) for r in ACT.touched_months(sales, new).collect()} == {(2020, 1), (2020, 3)}
    late = ACT.activity_changes(record.withColumn("seq", F.lit(5).cast("long")))
    assert ACT.new_versions(first, late).isEmpty()
    after = ACT.sales_of_months(sales, first, ACT.touched_months(sales, new))
    assert {(r.transaction_id, r.sale_month) for r in after.collect()} == {("0", 1), ("1", 3), ("3", 1)}
