"""Column helpers shared by the operators that run entirely inside Spark's expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The breaks between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAK = "[ \\t-\\r]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body``.

    A column used inside a lambda can be inlined there by the optimizer and
    then runs once per element; a lambda's own variable never is.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def total(values: Column) -> Column:
    """Sum of an array of numbers, 0 when empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x.cast("long"))


def small_table(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """A short table, bounded by a parameter, written into the plan itself."""
    records = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1).select(F.explode(records).alias("r")).select("r.*")
