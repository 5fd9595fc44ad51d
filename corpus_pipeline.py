"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with
the columns of ``documents``; the last one returns the packed token pieces.
``data_dir`` holds ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.decontamination import remove_contaminated
from terrace.llm.near_duplicates import drop_near_duplicates
from terrace.llm.packing import default_ranks_file, pack_documents
from terrace.llm.quality_rules import judge_documents
from terrace.llm.repeated_lines import drop_repeated_lines
from terrace.llm.staging import stage


def _with_length(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length that the text has now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    kept = judge_documents(docs).where("kept")
    return _with_length(kept.withColumn("text", F.col("clean_text"))).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, save in copies of whole documents."""
    return _with_length(drop_repeated_lines(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of the remaining documents into sequences."""
    return pack_documents(docs, default_ranks_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", clean),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
