"""Packing token sequences by minimum bin slack.

Documents are tokenised and cut into full windows and a rest.  Windows are
then filled by lengths alone: for the longest rest that is left, a bitset
subset-sum finds the multiset of remaining lengths that comes closest to the
capacity, and backtracking gives how many of each length it takes.  The same
filling is applied as often as the counts allow, so the plan needs only the
number of rests by length (at most one count per length, whatever the input).
Pieces find their window by their rank among pieces of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from terrace.llm.columns import small_table
from terrace.llm.staging import stage

PIECES = "struct<doc_tokens:bigint,pieces:array<struct<start:bigint,length:int,ids_crc32:bigint>>>"
#: How byte-level BPE cuts text into the parts that it encodes one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 1


def load_encoding(ranks: bytes):
    """The byte-level BPE encoding of a rank file's lines (token in base64, rank)."""
    import tiktoken

    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)


_loaded: dict[int, object] = {}


def cut_tokens(texts: pa.Array, ranks: bytes, capacity: int) -> pa.Array:
    """Tokenise every text, end it with ``END_ID``, and describe its pieces of at most ``capacity`` ids."""
    key = zlib.crc32(ranks)
    encoding = _loaded.get(key) or _loaded.setdefault(key, load_encoding(ranks))
    sizes, pieces = [], []
    for text in texts:
        ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
        sizes.append(len(ids))
        pieces.append([{"start": k, "length": min(capacity, len(ids) - k), "ids_crc32": zlib.crc32(ids[k:k + capacity])}
                       for k in range(0, len(ids), capacity)])
    fields = pa.struct([("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(pieces, pa.list_(fields))], ["doc_tokens", "pieces"])


def tokenised(ranks_file: str, spark, capacity: int) -> Column:
    """Pieces of the ``text`` column; the rank file is read once and sent to the tasks."""
    with open(ranks_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        return cut_tokens(texts, shared.value, capacity)

    return cut("text")


def closest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, with how many of each, that fill a window closest to ``capacity``; the longest one is in."""
    longest = max(counts)
    goal = capacity - longest
    left = {n: c - (n == longest) for n, c in counts.items()}
    reach, steps = 1, []
    for length in sorted((n for n, c in left.items() if c and n <= goal), reverse=True):
        before, copies, block = reach, min(left[length], goal // length), 1
        while copies:
            block = min(block, copies)
            reach |= reach << length * block
            copies -= block
            block *= 2
        reach &= (1 << goal + 1) - 1
        steps.append((length, before))
        if reach >> goal & 1:
            break
    at, used = reach.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> at & 1:
            at -= length
            used[length] = used.get(length, 0) + 1
    return used


def fill_windows(counts: dict[int, int], capacity: int) -> list[dict]:
    """For each length, ranges of ranks with their windows: ``first`` window, pieces ``each`` window, their ``offset``."""
    counts, rank, window, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while counts:
        used = closest_filling(counts, capacity)
        times = min(counts[n] // k for n, k in used.items())
        offset = 0
        for length, k in sorted(used.items(), reverse=True):
            plan.append({"length": length, "low": rank[length], "high": rank[length] + k * times - 1, "window": window, "each": k, "offset": offset})
            offset += k * length
            rank[length] += k * times
            counts[length] -= k * times
            if not counts[length]:
                del counts[length]
        window += times
    return plan


def rank_equal(rows: DataFrame, group: str, keys: list[str], spread: int = 256) -> DataFrame:
    """Add ``__rank``: 0, 1, 2, ... among rows of equal ``group``.

    Each group is ranked in ``spread`` cells whose sizes are added up, so a
    group with a large share of all rows is no single task.
    """
    rows = rows.withColumn("__cell", F.pmod(F.xxhash64(*keys), F.lit(spread)))
    before = Window.partitionBy(group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(group, "__cell").agg(F.count("*").alias("__n"))
    cells = cells.select(group, "__cell", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(group, "__cell").orderBy(*keys)
    ranked = rows.withColumn("__in_cell", F.row_number().over(within) - 1)
    return ranked.join(cells, [group, "__cell"]).withColumn("__rank", F.col("__before") + F.col("__in_cell")).drop("__cell", "__before", "__in_cell")


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    Every document ends with ``END_ID``, so a NULL or empty text is one token.
    Each token lies in exactly one piece.  Repeated rows are packed each.
    """
    found = docs.select("doc_id", tokenised(ranks_file, docs.sparkSession, capacity).alias("t"))
    pieces = stage(found.select("doc_id", F.col("t.doc_tokens").alias("doc_tokens"), F.explode("t.pieces").alias("p"))
                   .select("doc_id", "doc_tokens", "p.*"), "token-pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = small_table(docs.sparkSession, fill_windows(counts, capacity), "length int, low long, high long, window long, each long, offset long")
    plan = plan.withColumnRenamed("length", "__length")
    ranked = rank_equal(pieces, "length", ["doc_id", "start", "ids_crc32"])
    at = F.col("__rank") - F.col("low")
    return ranked.join(plan, (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("low"), F.col("high"))).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("window") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + at % F.col("each") * F.col("length")).alias("offset"))


def default_ranks_file() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
