"""Toxicity scoring by weak supervision.

Many weak voters each look for the terms of one lexicon or for a pattern of
terms.  Every lexicon is learned without one part of the labelled documents and
from one form of words, so the voters know different things and can disagree.
A generative model sees only the votes: it estimates how accurate each voter is
and which of them err together, and turns the votes into a probability for each
document of a bounded sample.  A linear classifier learns from those
probabilities and scores every whole text.

A term is a word or the beginning of a word, so that inflected and compound
forms count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from terrace.llm.word_hashes import hash_words

#: Bytes of a word's beginning that make a term; None is the whole word.
CUTS = (None, 5, 7, 9)
#: Parts of the labelled documents of which each lexicon misses one.
PARTS = 3
#: How unlikely a term's uses in toxic documents must be by chance, as a negative natural logarithm.
LEAST_EVIDENCE = 12
_FILTER_BITS = 20


def terms_of(texts: pa.Array, cut: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of all words, told apart by ``cut``, and the text limits."""
    words = hash_words(texts, cut)
    return words.hashes ^ np.uint64((cut or 0) * 0x9E3779B1), words.first


@dataclass
class Terms:
    """Sorted term hashes with a bitmap that dismisses most other words at once."""

    hashes: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Terms:
        hashes = np.sort(hashes)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(hashes, seen)

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, count) of all terms that occur, and the number of words of each text."""
        keys, sizes = [], np.zeros(len(texts), np.int64)
        for cut in CUTS:
            hashes, first = terms_of(texts, cut)
            sizes = np.diff(first)
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
            if len(self.hashes) and len(maybe):
                near = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
                same = self.hashes[near] == hashes[maybe]
                text = np.searchsorted(first, maybe[same], "right") - 1
                keys.append(text * len(self.hashes) + near[same])
        found, count = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.int64), return_counts=True)
        width = max(1, len(self.hashes))
        return found // width, found % width, count, sizes


def density(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A term's share of the words in percent, on a logarithmic scale so that short texts don't outweigh all others."""
    return np.log1p(100.0 * count / np.maximum(words, 1))


@dataclass
class ToxicityModel:
    """Weights of a term's ``density`` among the words and of its presence."""

    terms: Terms
    by_density: np.ndarray
    by_presence: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, term, count, sizes = self.terms.found(texts)
        value = self.by_density[term] * density(count, sizes[text]) + self.by_presence[term]
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(text, value, len(texts)), -30, 30)))


def voters(present: np.ndarray, lexicons: np.ndarray, prior: float) -> np.ndarray:
    """Votes (1 toxic, 0 clean, -1 abstain) of all lexicons and patterns on each row.

    ``lexicons`` has a row of term weights for each lexicon, the logarithms of
    how much likelier a term is in toxic documents.  A lexicon votes toxic if
    its terms outweigh the ``prior`` odds, and clean if none occurs.  The
    patterns are two and three different terms of any lexicons.
    """
    signals = present @ lexicons.T
    votes = [np.where(signal + prior > 0, 1, np.where(signal > 0, -1, 0)) for signal in signals.T]
    different = present[:, lexicons.any(axis=0)].sum(axis=1)
    votes += [np.where(different >= least, 1, np.where(different > 0, -1, 0)) for least in (2, 3)]
    return np.stack(votes, axis=1)


def label_model(votes: np.ndarray, share: float, rounds: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from a generative model of the votes alone.

    ``share`` is the expected share of toxic rows.  The model starts from the
    mean of the votes.  Expectation-maximisation estimates each voter's rates of
    every vote given the true class, beside some rows on which it is trusted.
    Voters whose errors go together count for less: each one's evidence is
    divided by the root of the sum of its error correlations.  No vote counts
    against what it says.
    """
    trusted = np.array([[0.1, 0.1], [0.8, 0.1], [0.1, 0.8]])
    belief = 0.05 + 0.9 * (votes == 1).sum(axis=1) / np.maximum((votes >= 0).sum(axis=1), 1)
    for _ in range(rounds):
        classes = np.stack([1 - belief, belief], axis=1)
        evidence = np.zeros((votes.shape[1], len(votes)))
        errors = np.zeros((votes.shape[1], len(votes)))
        for k, vote in enumerate(votes.T):
            rates = np.stack([classes[vote == v].sum(axis=0) for v in (-1, 0, 1)]) + trusted * (0.1 * classes.sum(axis=0) + 1)
            odds = np.log(rates / rates.sum(axis=0)) @ [-1, 1]
            odds[1], odds[2] = min(odds[1], 0), max(odds[2], 0)
            evidence[k] = odds[vote + 1]
            errors[k] = np.where(vote >= 0, vote - belief, 0)
        spread = errors.std(axis=1) + 1e-9
        centred = (errors - errors.mean(axis=1, keepdims=True)) / spread[:, None]
        together = np.clip(centred @ centred.T / len(votes), 0, 1)
        np.fill_diagonal(together, 1)
        odds = np.log(share / (1 - share)) + (evidence / np.sqrt(together.sum(axis=1))[:, None]).sum(axis=0)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by gradient steps with momentum and adaptive sizes."""
    weights, bias = np.zeros(features.shape[1], np.float32), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    speed, size, bias_speed = np.zeros_like(weights), np.zeros_like(weights), 0.0
    for k in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(features @ weights + bias, -30, 30))) - target).astype(np.float32)
        slope = features.T @ error / len(target) + penalty * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        weights -= 0.05 * (speed / (1 - 0.9 ** k)) / (np.sqrt(size / (1 - 0.99 ** k)) + 1e-8)
        bias_speed = 0.9 * bias_speed + 0.1 * float(error.mean())
        bias -= bias_speed
    return weights, bias


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, terms: int = 100) -> ToxicityModel:
    """Fit the lexicons, the label model and the classifier on at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with NULLs teach
    nothing, and repeated rows count each.  A lexicon keeps up to ``terms``
    terms that set its toxic documents apart most clearly, ties by hash.  Without any labelled toxic document every score is near 0.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(order, "doc_id", "toxic").limit(sample)
    taught = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").withColumn("part", F.pmod(order, F.lit(PARTS)).cast("int"))

    @arrow_udf("array<struct<form:int,term:bigint>>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        forms, found, sizes = [], [], np.zeros(len(texts), np.int64)
        by_cut = [terms_of(texts, cut) for cut in CUTS]
        for i in range(len(texts)):
            for form, (hashes, first) in enumerate(by_cut):
                own = np.unique(hashes[first[i]:first[i + 1]])
                found.append(own)
                forms.append(np.full(len(own), form))
                sizes[i] += len(own)
        at = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (forms, found)]
        return pa.ListArray.from_arrays(at, pa.StructArray.from_arrays([pa.array(flat[0], pa.int32()), pa.array(flat[1].view(np.int64))], ["form", "term"]))

    sizes = {r["part"]: (r["t"], r["n"]) for r in taught.groupBy("part").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).collect()}
    toxic, total = (sum(x[i] for x in sizes.values()) for i in (0, 1))
    uses = taught.select("part", "toxic", F.explode(distinct_terms("text")).alias("u")).groupBy("u.form", "u.term").agg(
        F.array(*[F.struct(F.lit(k).alias("part"), F.sum(F.when(F.col("part") != k, F.col("toxic"))).alias("t"), F.count_if(F.col("part") != k).alias("n"))
                  for k in range(PARTS)]).alias("by_part"), F.sum("toxic").alias("all")).where("all >= 3")
    seen = [(max(toxic - t, 1), max(total - n - toxic + t, 1)) for t, n in (sizes.get(k, (0, 0)) for k in range(PARTS))]
    size = F.element_at(F.array(*[F.struct(F.lit(float(t)).alias("t"), F.lit(float(c)).alias("c")) for t, c in seen]), F.col("part") + 1)
    uses = uses.select("form", "term", F.explode("by_part").alias("p")).select("form", "term", "p.*").where("t > 0").withColumn("size", size)
    # The chance of so many toxic ones among a term's documents is below exp(-evidence).
    share, usual = F.col("t") / F.col("n"), F.col("size.t") / (F.col("size.t") + F.col("size.c"))
    clean = F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = F.when(share > usual, F.col("n") * (share * F.ln(share / usual) + clean))
    weight = F.ln((F.col("t") + 0.5) / (F.col("size.t") + 1)) - F.ln((F.col("n") - F.col("t") + 0.5) / (F.col("size.c") + 1))
    uses = uses.withColumns({"evidence": evidence, "weight": weight}).where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") > 0))
    place = F.row_number().over(Window.partitionBy("part", "form").orderBy(F.col("evidence").desc(), "term"))
    best = uses.withColumn("place", place).where(F.col("place") <= terms).select("part", "form", "term", "weight").collect()
    known = Terms.of(np.unique(np.array([r["term"] for r in best], np.int64).view(np.uint64)))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @arrow_udf("struct<words:bigint,terms:array<int>,counts:array<int>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        text, term, count, sizes = shared.value.found(texts)
        at = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        return pa.StructArray.from_arrays([pa.array(sizes), *(pa.ListArray.from_arrays(at, pa.array(x, pa.int32())) for x in (term, count))],
                                          ["words", "terms", "counts"])

    width = len(known.hashes)
    if not width:
        return ToxicityModel(known, np.zeros(0), np.zeros(0), -5.0)
    rows = taught.select(count_terms("text").alias("c")).select("c.*").collect()
    dense = np.zeros((len(rows), width), np.float32)
    for i, r in enumerate(rows):
        dense[i, r["terms"]] = density(np.array(r["counts"]), np.array(r["words"]))
    lexicons = np.zeros((PARTS * len(CUTS), width), np.float32)
    for r in best:
        lexicons[r["part"] * len(CUTS) + r["form"], np.searchsorted(known.hashes, np.uint64(r["term"] % (1 << 64)))] = r["weight"]
    share = toxic / (total + 1)
    votes = voters((dense > 0).astype(np.float32), lexicons[lexicons.any(axis=1)], float(np.log(share / (1 - share))))
    target = label_model(votes, share)
    weights, bias = fit_linear(np.hstack([dense, dense > 0]).astype(np.float32), target)
    return ToxicityModel(known, weights[:width], weights[width:], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic; a column of that name is replaced.

    A NULL or empty text gets the score of a text without known terms, and
    repeated rows get the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return docs.withColumn("score", score("text"))
