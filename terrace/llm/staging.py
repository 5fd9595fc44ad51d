"""Intermediate tables in the folder that the cluster shares, and keys for rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir

#: A table of at most so many rows of a few numbers is sent to all executors.
BROADCAST_ROWS = 1 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    The table is computed a single time, its lineage ends there, and a lost
    executor costs nothing that was staged.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded(df: DataFrame, name: str) -> DataFrame:
    """Stage a narrow table and mark it for broadcasting if its row count allows; else joins shuffle."""
    staged = stage(df, name)
    return F.broadcast(staged) if staged.count() <= BROADCAST_ROWS else staged


def row_key(docs: DataFrame) -> Column:
    """A number for the content of a document's row; only repeated rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])
