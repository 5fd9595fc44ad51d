"""Language identification with one bit-sliced Bloom filter for all languages.

Each slot of the filter holds a bitmask of languages.  A language's frequent
n-grams set its bit in their slots; looking an n-gram up combines its slots
with AND, which returns all languages that contain it at once.  A text's hits
are counted per language, corrected for the share of false positives that a
language's filling causes, and the highest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from terrace.llm.word_hashes import ALPHABET, BLOCK, scramble, text_bytes

UNKNOWN = "und"
GRAM = 5
PROBES = 2
_CODES = np.where((ALPHABET >= 0x61) | (ALPHABET == 0), ALPHABET, 0)
_MIX = np.random.default_rng(11).integers(0, 1 << 63, (GRAM, 256), dtype=np.uint64)


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hashes of all ``GRAM``-byte windows, letters lower-cased and all else a break."""
    code = _CODES[raw]
    n = max(0, len(code) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for k in range(GRAM):
        out ^= _MIX[k][code[k:k + n]]
    return out


def blocks_of(texts: pa.Array):
    """(text, bytes) in pieces of at most ``BLOCK`` bytes that overlap by a window."""
    raw, at = text_bytes(texts)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
        for k in range(a, b, BLOCK):
            yield i, raw[k:min(k + BLOCK + GRAM - 1, b)]


@dataclass
class LanguageFilter:
    """``slots`` has a row of masks for every 64 languages; ``false_hits`` is each language's rate of chance hits."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    def places(self, grams: np.ndarray) -> list[np.ndarray]:
        mixed, bits = scramble(grams), np.uint64(self.slots.shape[1] - 1)
        return [(mixed >> np.uint64(20 * k)) & bits for k in range(PROBES)]

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """The masks of languages that contain each n-gram, a row for every 64 languages."""
        masks = [self.slots[:, p] for p in self.places(grams)]
        return np.bitwise_and.reduce(masks)

    def bit(self, language: int) -> tuple[int, np.unsignedinteger]:
        """The row of masks and the bit that stand for a language."""
        kind = self.slots.dtype.type
        return language // 64, kind(1 << language % 64)


def build_filter(grams: dict[str, np.ndarray], bits: int = 19) -> LanguageFilter:
    """A filter of ``2 ** bits`` slots over the n-grams of all languages."""
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if min(len(grams), 64) <= 8 * np.dtype(t).itemsize)
    found = LanguageFilter(sorted(grams), np.zeros((max(1, -(-len(grams) // 64)), 1 << bits), kind), np.zeros(len(grams)))
    for k, language in enumerate(found.languages):
        row, bit = found.bit(k)
        for places in found.places(grams[language]):
            found.slots[row, places] |= bit
        found.false_hits[k] = np.mean(found.slots[row] & bit > 0) ** PROBES
    return found


def learn_languages(docs: DataFrame, sample: int = 600, least_share: float = 0.02) -> LanguageFilter:
    """Learn from ``text`` and ``lang``, at most ``sample`` documents of each language.

    An n-gram belongs to a language if at least ``least_share`` of its sampled
    documents hold it.  Rows without a text or language teach nothing.
    """
    known = docs.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= sample)

    @arrow_udf("array<bigint>")
    def grams(texts: pa.Array) -> pa.Array:
        found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
        for i, raw in blocks_of(texts):
            found[i].append(np.unique(gram_hashes(raw)))
        return pa.array([np.unique(np.concatenate(x)).view(np.int64) if x else [] for x in found], pa.list_(pa.int64()))

    taught = known.join(chosen.select("doc_id", "lang"), ["doc_id", "lang"], "left_semi")
    sizes = {r[0]: r[1] for r in chosen.groupBy("lang").count().collect()}
    counts = taught.select("lang", F.explode(grams("text")).alias("gram")).groupBy("lang", "gram").count()
    least = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, least_share * n)]) if sizes else F.lit(None).cast("map<string,double>")
    rows = counts.where(F.col("count") >= least[F.col("lang")]).groupBy("lang").agg(F.collect_list("gram")).collect()
    return build_filter({r[0]: np.array(r[1], np.int64).view(np.uint64) for r in rows})


def identify_texts(texts: pa.Array, known: LanguageFilter) -> pa.Array:
    hits, total = np.zeros((len(texts), len(known.languages))), np.zeros(len(texts))
    for i, raw in blocks_of(texts):
        masks = known.containing(gram_hashes(np.concatenate([[32], raw, [32]]).astype(np.uint8)))
        total[i] += masks.shape[1]
        for k in range(len(known.languages)):
            row, bit = known.bit(k)
            hits[i, k] += np.count_nonzero(masks[row] & bit)
    share = np.clip((hits / np.maximum(total, 1)[:, None] - known.false_hits) / (1 - known.false_hits), 0, 1)
    best = np.argmax(share, axis=1) if known.languages else np.zeros(len(texts), int)
    # Shares are close for related languages; the square widens the gap without changing the order.
    weight = share ** 2 + 1e-12
    score = (weight.max(axis=1) / weight.sum(axis=1)) if known.languages else np.zeros(len(texts))
    names = [known.languages[k] for k in best] if known.languages else [UNKNOWN] * len(texts)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from the whole text only.

    A NULL text or one without a letter is ``und`` with score 0.  Texts that
    match no language, and ties, go to the first one by name; without a match
    the score is near an even share.  Repeated rows are judged alike, and
    columns named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        return identify_texts(texts, shared.value)

    lettered: Column = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    out = docs.withColumn("__found", identify("text"))
    return out.withColumns({
        "lang_pred": F.when(lettered, F.col("__found.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(lettered, F.col("__found.score")).otherwise(0.0)}).drop("__found")
