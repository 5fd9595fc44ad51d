"""Recognising all sales of one home despite differing spellings and missing postcodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import postcode_key
from terrace.operators.components import connected_groups
from terrace.sources.merge import Staging
from terrace.sources.warehouse import publish_table

ADDRESS = ["paon", "saon", "street", "town", "district"]
SHORTEST_POSTCODE = 5


def address_text(name: str) -> Column:
    """Upper case, with one space for anything but letters and digits; NULL is empty."""
    return F.trim(F.regexp_replace(F.upper(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{Nd}]+", " "))


def usable_postcode(name: str) -> Column:
    """The postcode in upper case without white space, NULL if too much of it is missing."""
    key = postcode_key(name)
    return F.when(F.length(key) >= SHORTEST_POSTCODE, key)


def _node(kind: str, *columns: str | Column) -> Column:
    """A name for a value that links sales, of a fixed length."""
    return F.unhex(F.md5(F.to_json(F.struct(F.lit(kind), *columns))))


def with_places(sales: DataFrame) -> DataFrame:
    """Add ``node``, where each sale is found: its door if it has a postcode, else its full address, else only itself.

    A full address without a postcode counts if all its sales share at most
    one; it is then that one's door.
    """
    addressed = (F.col("paon") != "") & (F.col("street") != "")
    door, alone = _node("door", "paon", "saon", "key", "street"), _node("sale", "transaction_id")
    at_door = sales.withColumn("node", F.when(addressed, door).otherwise(alone)).where(F.col("key").isNotNull() | ~addressed)
    codes = sales.where(addressed).groupBy(*ADDRESS).agg(
        F.min("key").alias("low"), F.max("key").alias("high"), F.max(F.col("key").isNull()).alias("lacking"))
    found = sales.where(addressed & F.col("key").isNull()).join(codes.where("lacking"), ADDRESS)
    of_one_code = F.when(F.col("low").isNull(), _node("whole", *ADDRESS)).when(
        F.col("low") == F.col("high"), _node("door", "paon", "saon", F.col("low").alias("key"), "street")).otherwise(alone)
    return at_door.unionByName(found.withColumn("node", of_one_code).select(*at_door.columns))


def home_links(placed: DataFrame, edits: int) -> DataFrame:
    """Links between places whose streets are spelled alike, and between those of one sale id.

    Sales of one place need no links, so only few places have any.
    """
    doors = placed.where("paon <> '' and street <> '' and key is not null").groupBy("paon", "saon", "key").agg(F.collect_set("street").alias("streets"))
    streets = doors.where(F.size("streets") > 1).withColumn("street", F.explode("streets")).withColumn("other", F.explode("streets"))
    alike = streets.where((F.col("street") < F.col("other")) & (F.levenshtein("street", "other", edits) >= 0))
    alike = alike.select(_node("door", "paon", "saon", "key", "street"), _node("door", "paon", "saon", "key", F.col("other").alias("street")))
    ids = placed.groupBy("transaction_id").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    moved = ids.select(F.col("nodes")[0].alias("a"), F.explode("nodes").alias("b")).where("a <> b")
    return alike.union(moved).toDF("a", "b").distinct()


def link_homes(current_raw: DataFrame, edits: int = 2) -> DataFrame:
    """Each sale with its home: the home's smallest sale id, its number of sales, and its postcode if it has just one.

    Sales of one id belong together.  So do those of one house number, flat and
    postcode on streets at most ``edits`` letters apart, and those of one
    full address that is known under at most one postcode.  The groups are
    stored as ``sale_homes``.
    """
    staging = Staging(current_raw.sparkSession)
    try:
        sales = current_raw.select("transaction_id", "postcode", *[address_text(c).alias(c) for c in ADDRESS], usable_postcode("postcode").alias("key"))
        placed = staging.materialize(with_places(staging.materialize(sales, "sales")).drop("town", "district"), "placed")
        staging.drop("sales")
        groups = connected_groups(home_links(placed, edits), staging)
        grouped = placed.join(groups, "node", "left").select(
            "transaction_id", "postcode", "key", F.coalesce("group", "node").alias("home"))
        stored = publish_table(grouped, "sale_homes")
    finally:
        staging.remove()
    ids = stored.groupBy("home", "transaction_id").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    homes = ids.groupBy("home").agg(
        F.min("transaction_id").alias("home_id"), F.count("*").alias("home_sales"),
        F.when(F.min("low") == F.max("high"), F.min("low")).alias("home_postcode"))
    return stored.join(homes, "home").select("transaction_id", "postcode", "home_id", "home_sales", "home_postcode")
