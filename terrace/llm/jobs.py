"""The operators with production settings, each over the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.decontamination import find_contamination, words_hit
from terrace.llm.language_id import identify_languages, learn_languages
from terrace.llm.near_duplicates import near_duplicates
from terrace.llm.packing import default_ranks_file, pack_documents
from terrace.llm.personal_data import KINDS, find_personal_data
from terrace.llm.quality_rules import judge_documents
from terrace.llm.repeated_lines import repeated_lines
from terrace.llm.sharding import assign_shards
from terrace.llm.toxicity import learn_toxicity, score_toxicity
from terrace.llm.url_filters import Rule, judge_urls

SHARDS = 40
URL_RULES = [
    Rule("com/", "allow", site=True),
    Rule("example.com/en/", "block", site=True),
    Rule("www.example.com/en/", "allow", site=True),
    Rule("net/es/", "block", site=True),
    Rule("net/fr/", "block", site=True),
    *[Rule(f"^{word}^", "block") for word in (
        "casino", "poker", "bets", "betting", "pills", "viagra", "porn", "xxx", "escort", "warez",
        "torrent", "ads", "adserver", "doubleclick", "tracker", "popunder", "clickbait", "payday")],
    Rule("^login^*redirect=", "block"),
    Rule("^wp-login.php^", "block"),
]


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", *columns)


def _held_out(parts: int, part: int):
    """True for documents that training must not see, told by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of the base and line rules for every document."""
    return judge_documents(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "pattern")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = documents(spark, data_dir, "lang").withColumn("held_out", _held_out(4, 2))
    known = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), known).select("doc_id", "held_out", "lang_pred", "score")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, and which one of each class stays."""
    return near_duplicates(documents(spark, data_dir)).select("doc_id", "class_id", F.col("first").alias("kept"), "n_words")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every line, its links to lines a few edits away, and whether it stays."""
    return repeated_lines(documents(spark, data_dir)).drop("row_key")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 40, with row counts at most one apart."""
    data = F.col("text").cast("binary")
    items = documents(spark, data_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).alias("text_crc32"))
    return assign_shards(items, ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, data_dir), default_ranks_file())


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in verbatim passages of benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_contamination(documents(spark, data_dir), benchmark)
    hit = words_hit(F.col("matches"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that aren't held out."""
    docs = documents(spark, data_dir).withColumn("held_out", _held_out(5, 0))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out(5, 0))
    model = learn_toxicity(docs.where("not held_out"), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(documents(spark, data_dir))
    base = [kind.name for kind in KINDS[:4]]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
