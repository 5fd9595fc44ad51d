"""Reports: marts in a fixed reading order, with numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.plans.marts import report_order
from terrace.sources.merge import Staging
from terrace.sources.warehouse import publish_table

_PART_BITS = 33


def publish_report(mart: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Store ``mart`` as table ``name``, sorted by ``order`` across its files, with ``row_number`` from 1.

    A row's number is its place in its sorted part plus the sizes of the
    parts before, so no task sees more than its own part.
    """
    staging = Staging(mart.sparkSession)
    try:
        placed = report_order(mart, order).withColumn("_place", F.monotonically_increasing_id())
        placed = staging.materialize(placed, "sorted").withColumn("_part", F.shiftright("_place", _PART_BITS))
        # One row for each part of the sort.
        before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
        parts = placed.groupBy("_part").agg(F.count("*").alias("n")).select("_part", before.alias("_before"))
        within = F.col("_place").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
        numbered = placed.join(F.broadcast(parts), "_part").withColumn("row_number", F.col("_before") + within + 1)
        return publish_table(numbered.select("row_number", *mart.columns).orderBy("row_number"), name)
    finally:
        staging.remove()
