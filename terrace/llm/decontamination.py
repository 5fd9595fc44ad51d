"""Benchmark decontamination with suffix arrays over the training text.

Every batch of documents is a shard with a suffix array of its own: the word
positions at which a benchmark passage could start, sorted by the words that
follow.  Every suffix of every benchmark item is looked up there by binary
search, which yields all places where at least a window of its words occurs
verbatim.  Each place is then followed along the item, in both directions, to
the longest match.

Positions followed by a word that no item contains before a window is full
can't match and are left out of the array, which keeps it small.  The
benchmark is searched in blocks of bounded size, one after the other, so that
neither the driver nor a task ever holds more than one.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from terrace.llm.staging import stage
from terrace.llm.word_hashes import hash_words

MATCH = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())])
MATCHES = "array<struct<start:bigint,length:bigint,item:string,item_start:bigint>>"
FOUND = f"struct<n_words:bigint,matches:{MATCHES},items:array<string>>"
_FILTER_BITS = 20


@dataclass
class TestSuffixes:
    """The distinct windows of a block of items, as numbers of a vocabulary of word hashes.

    Window k stands at ``places[at[k]:at[k + 1]]``.  Places count the words of all
    items, with a gap after each item; item i begins at ``begins[i]``.
    """

    vocabulary: np.ndarray
    window: int
    keys: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    at: np.ndarray
    names: list[str]
    begins: np.ndarray
    shortest: np.ndarray
    seen: np.ndarray

    def places_of(self, key: int) -> set[int]:
        return set(self.places[self.at[key]:self.at[key + 1]].tolist())

    def items_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, places, "right") - 1


def test_suffixes(ids: list[str], texts: list[str | None], window: int) -> TestSuffixes:
    """Every suffix of every item, cut after ``window`` words; an item of fewer words is one window."""
    words = hash_words(pa.array(texts, pa.string()))
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    numbers = (numbers + 1).astype(">u4")
    found: dict[bytes, list[int]] = {}
    for item, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        for k in range(a, max(b - window, a) + 1 if b > a else a):
            found.setdefault(numbers[k:min(k + window, b)].tobytes(), []).append(k + item)
    shortest = np.full(len(vocabulary) + 1, 1 << 30)
    for key in found:
        first = int.from_bytes(key[:4], "big")
        shortest[first] = min(shortest[first], len(key) // 4)
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[vocabulary >> np.uint64(64 - _FILTER_BITS)] = True
    return TestSuffixes(
        vocabulary, window, np.array(list(found), f"S{4 * window}"), np.array([len(k) // 4 for k in found], int),
        np.array([p for places in found.values() for p in places], int), np.cumsum([0, *map(len, found.values())]),
        ids, words.first[:-1] + np.arange(len(ids)), shortest, seen)


def vocabulary_numbers(hashes: np.ndarray, tests: TestSuffixes) -> np.ndarray:
    """The number of each word in the vocabulary, 0 for words outside."""
    numbers = np.zeros(len(hashes), np.uint32)
    maybe = np.flatnonzero(tests.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
    near = np.minimum(np.searchsorted(tests.vocabulary, hashes[maybe]), len(tests.vocabulary) - 1)
    numbers[maybe] = np.where(tests.vocabulary[near] == hashes[maybe], near + 1, 0)
    return numbers


def follow(keys: list[int], tests: TestSuffixes) -> list[tuple[int, int, int]]:
    """The longest matches in a text's row of windows: first and last window, and the place in the items.

    A match ends where no item goes on like the text.  The next one holds the
    window after it, and begins as far to the left as some item allows.
    """
    found, end = [], -1
    while end + 1 < len(keys):
        begin = end = end + 1
        places = tests.places_of(keys[begin])
        while begin and (more := {p - 1 for p in places} & tests.places_of(keys[begin - 1])):
            places, begin = more, begin - 1
        places = {p + end - begin for p in places}
        while end + 1 < len(keys) and (more := {p + 1 for p in places} & tests.places_of(keys[end + 1])):
            places, end = more, end + 1
        found.append((begin, end, min(places) - (end - begin)))
    return found


def longest_matches(starts: np.ndarray, keys: np.ndarray, texts: np.ndarray, tests: TestSuffixes) -> list[tuple[int, int, int]]:
    """First word, length and place in the items of all longest matches; window ``keys[k]`` was found at ``starts[k]``."""
    short = tests.lengths[keys] < tests.window
    matches = [(int(p), int(tests.lengths[k]), int(tests.places[tests.at[k]])) for p, k in zip(starts[short], keys[short])]
    order = np.argsort(starts[~short])
    starts, keys, texts = (x[~short][order] for x in (starts, keys, texts))
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(texts) != 0)) + 1
    for first, row in zip(starts[np.concatenate([[0], breaks])] if len(starts) else [], np.split(keys, breaks)):
        matches += [(int(first) + a, b - a + tests.window, place) for a, b, place in follow(row.tolist(), tests)]
    return matches


def search_shard(texts: pa.Array, tests: TestSuffixes) -> pa.Array:
    """Build the shard's suffix array, search all test suffixes, and report matches by text."""
    words = hash_words(texts)
    size = tests.window
    matches: list[list[dict]] = [[] for _ in range(len(texts))]
    items: list[set[str]] = [set() for _ in range(len(texts))]
    if len(tests.keys) and len(words.hashes):
        numbers = vocabulary_numbers(words.hashes, tests)
        # A run of known words ends at an unknown word or where the text ends.
        stops = np.union1d(np.flatnonzero(numbers == 0), words.first[1:])
        starts = np.flatnonzero(tests.shortest[numbers] <= size)
        run = stops[np.searchsorted(stops, starts, "right")] - starts if len(starts) else starts
        ok = run >= tests.shortest[numbers[starts]]
        starts, run = starts[ok], run[ok]
        padded = np.concatenate([numbers, np.zeros(size, np.uint32)])
        table = padded[starts[:, None] + np.arange(size)]
        table[np.arange(size) >= run[:, None]] = 0
        suffixes = np.ascontiguousarray(table.astype(">u4")).view(f"S{4 * size}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        ends = np.array([k.ljust(4 * m, b"\0").ljust(4 * size, b"\xff") for k, m in zip(tests.keys.tolist(), tests.lengths.tolist())], f"S{4 * size}")
        low, high = np.searchsorted(suffixes, tests.keys), np.searchsorted(suffixes, ends, "right")
        hit = np.flatnonzero(high > low)
        places = np.concatenate([starts[low[k]:high[k]] for k in hit]) if len(hit) else starts[:0]
        keys, owner = np.repeat(hit, (high - low)[hit]), np.searchsorted(words.first, places, "right") - 1
        for k in hit:
            names = {tests.names[i] for i in np.unique(tests.items_of(tests.places[tests.at[k]:tests.at[k + 1]]))}
            for text in np.unique(owner[keys == k]):
                items[text] |= names
        for start, length, place in longest_matches(places, keys, owner, tests):
            text, item = np.searchsorted(words.first, start, "right") - 1, tests.items_of(place)
            matches[text].append({"start": start - words.first[text], "length": length, "item": tests.names[item], "item_start": place - tests.begins[item]})
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)), pa.array(matches, pa.list_(MATCH)), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        ["n_words", "matches", "items"])


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into blocks of about ``block_bytes`` of text, at least one."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) for k in range(n)]


def _searcher(block: DataFrame, window: int):
    """The search for a block's items in the ``text`` column, and the broadcast that it reads."""
    rows = block.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").collect()
    shared = block.sparkSession.sparkContext.broadcast(test_suffixes([r[0] for r in rows], [r[1] for r in rows], window))

    @arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return search_shard(texts, shared.value)

    return search("text"), shared


def outermost(matches: Column) -> Column:
    """Matches in text order, without those that lie inside another."""
    def step(done: Column, x: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        inside = F.coalesce(x["start"] + x["length"] <= last["start"] + last["length"], F.lit(False))
        return F.when(inside, done).otherwise(F.concat(done, F.array(x)))

    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (-m["length"]).alias("rest"), m.alias("m"))))
    return F.aggregate(F.transform(ordered, lambda o: o["m"]), F.array().cast(MATCHES), step)


def words_hit(matches: Column) -> Column:
    """How many words lie in any of the ``outermost`` matches, which may overlap."""
    def new_words(m: Column, i: Column) -> Column:
        before = F.get(matches, i - 1)
        return m["length"] - F.when(i > 0, F.greatest(before["start"] + before["length"] - m["start"], F.lit(0))).otherwise(0)

    return F.aggregate(F.transform(matches, new_words), F.lit(0).cast("long"), lambda a, n: a + n)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``items`` to every document.

    ``matches`` lists the longest passages of at least ``window`` words that stand
    verbatim in one item: start and length in words, the item, and where in it
    the passage starts.  Passages of different items may overlap, but none lies
    inside another.  ``items`` lists all items with a window in the text.
    A NULL or empty text has no words and no matches; an item without words
    matches nothing, and one without an id is listed as an empty string.
    Repeated documents and items are treated alike.
    """
    first, *others = benchmark_blocks(benchmark, block_bytes)
    found = docs.withColumn("__found", _searcher(first, window)[0])
    matches, items = F.col("__found.matches"), F.col("__found.items")
    if others:
        # Only texts with matches are stored for the other blocks.
        key, hits = F.sha2("text", 256), None
        for block in others:
            search, shared = _searcher(block, window)
            part = docs.select(key.alias("__key"), search.alias("f")).where(F.size("f.items") > 0)
            part = stage(part.dropDuplicates(["__key"]).select("__key", "f.matches", "f.items"), "benchmark-matches")
            shared.destroy()
            hits = part if hits is None else hits.unionByName(part)
        hits = hits.groupBy("__key").agg(F.flatten(F.collect_list("matches")).alias("__matches"), F.flatten(F.collect_list("items")).alias("__items"))
        found = found.withColumn("__key", key).join(hits, "__key", "left").drop("__key")
        matches = F.concat(matches, F.coalesce("__matches", F.array().cast(MATCHES)))
        items = F.array_sort(F.array_distinct(F.concat(items, F.coalesce("__items", F.array().cast("array<string>")))))
    return found.withColumns({"n_words": F.col("__found.n_words"), "matches": outermost(matches), "items": items}).drop("__found", "__matches", "__items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Keep the documents without a benchmark match, with their own columns."""
    columns = docs.columns
    kept = docs.withColumn("__text", F.struct(*columns))
    found = find_contamination(kept.select("__text", "text"), benchmark, window)
    return found.where(F.size("matches") == 0).select("__text.*")


def digest(values: list[str]) -> str:
    """SHA-256 of comma-joined values, as reports carry it."""
    return hashlib.sha256(",".join(sorted(values)).encode()).hexdigest()
