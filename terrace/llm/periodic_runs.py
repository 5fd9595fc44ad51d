"""Stretches of words that repeat with a fixed period, such as a generator that got stuck.

The places of a text are sorted by the words that follow them, and an
LCP-interval tree over that order is walked from its leaves up.  An interval
holds the places at which some passage occurs, in lists by the word to their
left.  Where two intervals join, each pair of places from different lists is a
maximal pair: the passage extends neither to the left nor to the right.  If the
places lie close enough together, the pair is exactly a run, with nothing left
to extend.

Only places near the next occurrence of their following words can begin such a
pair, and few texts have any, so the tree is built for those stretches alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from terrace.llm.word_hashes import text_chunks

#: A run has at least so many words, and repeats its period at least so often.
LEAST_WORDS = 6
LEAST_REPEATS = 4
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the n + 1 places where the texts' words begin and end; NULL has none."""
    parts = pc.split_pattern_regex(texts.fill_null(""), "[ \\t-\\r]+")
    words = parts.flatten()
    used = pc.not_equal(words, "")
    at = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    before = np.concatenate([[0], np.cumsum(used.to_numpy(zero_copy_only=False))])
    return words.filter(used), before[at]


def suffix_ranks(codes: np.ndarray, first: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all places by their following 1, 2, 4, ... words, and which places recur close by.

    Places of one text have the same rank where that many words agree.  The
    last ranks are all different.  A place recurs close by if some number of its
    following words occurs again fewer places later than that number.
    """
    n = len(codes)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end, near = first[1:][text], np.zeros(n, bool)
    open_places, rank, ranks, size = np.arange(n), text, [], 1
    second = codes.astype(np.int64)
    while len(open_places):
        old = rank[open_places]
        key = old * np.int64(n + 1) + second
        order = np.argsort(key, kind="stable")
        place, key, old = open_places[order], key[order], old[order]
        run = np.arange(len(place))
        fresh, other_old = np.ones((2, len(place)), bool)
        fresh[1:], other_old[1:] = key[1:] != key[:-1], old[1:] != old[:-1]
        begin = np.maximum.accumulate(np.where(fresh, run, 0))
        rank = rank.copy()
        # The first ranks count from the start of the text's places.
        base = first[old] if not ranks else old
        rank[place] = base + begin - np.maximum.accumulate(np.where(other_old, run, 0))
        ranks.append(rank)
        if size >= LEAST_REPEATS:
            near[place[:-1][~fresh[1:] & (np.diff(place) < size)]] = True
        alone = fresh & np.append(fresh[1:], True)
        open_places = np.sort(place[~alone])
        follow = open_places + size
        inside = follow < end[open_places]
        second = np.where(inside, rank[np.where(inside, follow, 0)] + 1, 0)
        size *= 2
    return ranks, near


def common_words(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words agree from each place of ``one`` and ``other``, pairs of places of the same text."""
    found, n = np.zeros(len(one), np.int64), len(ranks[0])
    for k in range(len(ranks) - 1, -1, -1):
        a, b = one + found, other + found
        inside = np.maximum(a, b) < n
        same = inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])
        found += same.astype(np.int64) << k
    return found


def _join(one: tuple[int, dict], other: tuple[int, dict], words: int, found: dict) -> tuple[int, dict]:
    """Unite the lists of two intervals under a passage of so many ``words``, noting the runs between them."""
    if one[0] < other[0]:
        one, other = other, one
    reach = words // (LEAST_REPEATS - 1)
    pairs = ((places, known) for left, places in other[1].items() for word, known in one[1].items() if word != left)
    for places, known in pairs if reach else ():
        for p in places:
            for q in known[bisect_left(known, p - reach):bisect_left(known, p + reach + 1)]:
                start, period = min(p, q), abs(p - q)
                if period + words >= LEAST_WORDS:
                    run = start, start + period + words
                    found[run] = min(period, found.get(run, period))
    for left, places in other[1].items():
        mine = one[1].setdefault(left, [])
        for p in places:
            insort(mine, p)
    return one[0] + other[0], one[1]


def maximal_runs(places: list[int], common: list[int], left: list[int]) -> dict[tuple[int, int], int]:
    """Start and end of every run, with its smallest period.

    ``places`` are sorted by the words that follow, ``common`` counts the words
    that each shares with the next one, and ``left`` tells the word before.
    """
    found: dict[tuple[int, int], int] = {}
    open_intervals: list[list] = []
    for place, words, word in zip(places, common, left):
        node = (1, {word: [place]})
        while open_intervals and open_intervals[-1][0] > words:
            inner, before = open_intervals.pop()
            node = _join(before, node, inner, found)
        if open_intervals and open_intervals[-1][0] == words:
            open_intervals[-1][1] = _join(open_intervals[-1][1], node, words, found) if words else node
        else:
            open_intervals.append([words, node])
    return found


def find_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of start, end and period of all runs, by start, then period; places count over all texts."""
    ranks, near = suffix_ranks(codes, first)
    places = np.flatnonzero(near)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    starts = np.zeros(len(codes), bool)
    starts[first[:-1][np.diff(first) > 0]] = True
    stretch = np.cumsum(np.append(True, np.diff(places) > 1) | starts[places])
    order = np.lexsort((ranks[-1][places], stretch))
    places, stretch = places[order], stretch[order]
    together = np.append(stretch[1:] == stretch[:-1], False)
    common = np.zeros(len(places), np.int64)
    common[together] = common_words(ranks, places[:-1][together[:-1]], places[1:][together[:-1]])
    left = np.where(starts[places], -1, codes[places - 1])
    found = maximal_runs(places.tolist(), common.tolist(), left.tolist())
    return np.array(sorted((a, q, b) for (a, b), q in found.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(texts: pa.Array) -> pa.Array:
    """Number of words, runs, and the text without the repeats, for every text."""
    words, first = split_texts(texts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    runs = find_runs(codes, first)
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    at = np.concatenate([[0], np.cumsum(kept)])[first]
    rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(at, pa.int32()), words.filter(pa.array(kept))), " ")
    text = np.searchsorted(first, runs[:, 0], "right") - 1
    columns = runs[:, 0] - first[text], runs[:, 1] - runs[:, 0], runs[:, 2]
    listed = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    limits = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first)), pa.ListArray.from_arrays(limits, listed), rest], ["n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every document; columns of these names are replaced.

    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period``
    of every longest stretch in which words so far apart are equal, with at
    least ``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words, by start, then
    period.  ``collapsed`` is the text without the words after a run's first
    period, joined by single spaces.  A NULL or empty text has no words, no runs
    and an empty ``collapsed``.  Repeated rows are treated alike.
    """
    @arrow_udf(f"struct<n_words:bigint,runs:array<{RUN}>,collapsed:string>")
    def collapse(texts: pa.Array) -> pa.Array:
        parts = [_collapse(chunk) for chunk in text_chunks(texts)]
        return pa.concat_arrays(parts) if parts else _collapse(texts)

    found = docs.withColumn("__found", collapse("text"))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("n_words", "runs", "collapsed")}).drop("__found")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Among runs of the greatest length, the one of the smallest start, then
    period, is reported; without a run these columns are NULL.
    """
    found = collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("__longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("__longest.s").alias("start"), (-F.col("__longest.l")).alias("length"),
        F.col("__longest.p").alias("period"), F.floor(F.lit(-1000) * F.col("__longest.l") / F.col("__longest.p")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
