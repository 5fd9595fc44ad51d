"""Splitting a large table by a set of ids without shuffling it.

Each id of the set turns on one bit of a bitmap, found by the id's hash.  Rows
whose bit is off have none of these ids, so they need no join and stay where
they are.  Rows whose bit is on are those with such an id and a few others;
only they go on to an exact join.  The bitmap has a fixed greatest size, so
however many ids there are, it can be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most 2 ** 18 pages of 16 words of 64 bits: 32 MB.
PAGE_BITS = 18
WORDS = 16


def id_hash(column: str) -> Column:
    return F.xxhash64(column)


def _place(hashed: str) -> tuple[Column, Column, Column]:
    """Page, word in the page and bit in the word of a hash."""
    page = F.col(hashed).bitwiseAND(F.lit((1 << PAGE_BITS) - 1))
    word = F.shiftrightunsigned(hashed, PAGE_BITS).bitwiseAND(F.lit(WORDS - 1)).cast("int")
    return page, word, F.shiftrightunsigned(hashed, PAGE_BITS + 4).bitwiseAND(F.lit(63)).cast("int")


def _bitmap(hashes: DataFrame) -> DataFrame:
    page, word, bit = _place("_hash")
    # Hashes travel alone; the wider pages are made where those of a page have met.
    placed = hashes.select(page.alias("_page"), word.alias("_word"), bit.alias("_bit")).repartition("_page")
    words = [F.coalesce(F.bit_or(F.expr(f"if(_word = {k}, shiftleft(1L, _bit), 0L)")), F.lit(0)) for k in range(WORDS)]
    return placed.groupBy("_page").agg(F.array(*words).alias("_words"))


def split_by_ids(rows: DataFrame, column: str, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that surely have none of the ids in ``column``, and all others.

    ``hashes`` has the ids' ``id_hash`` in its column ``_hash``.
    """
    page, word, bit = _place("_hash")
    placed = rows.withColumn("_hash", id_hash(column)).withColumn("_page", page)
    found = placed.join(F.broadcast(_bitmap(hashes)), "_page", "left")
    on = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return found.where(~on).select(*rows.columns), found.where(on).select(*rows.columns)


def shared_ids(rows: DataFrame, column: str) -> DataFrame:
    """The few ``rows`` that may share their id with another one: all that do, and some others."""
    hashes = rows.groupBy(id_hash(column).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return split_by_ids(rows, column, hashes.select("_hash"))[1]
