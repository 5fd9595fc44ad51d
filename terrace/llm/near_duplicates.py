"""Near-duplicate documents by Order MinHash and banded alignment.

A document's five-word k-mers are labelled with their occurrence number, and
each sketch picks the few that are smallest in its own random order and hashes
them in text order.  Two documents share a sketch about as often as their
k-mers agree in content and order.  Documents that share one are candidates;
an alignment in a band that widens with the number of edits decides.

Equal word sequences are one node from the start.  In each bucket all nodes are
compared with its lead, the node that shares the most sketches overall, such as
the original of many edited copies.  What aligns becomes one class, so a large
group of copies costs a few comparisons for each member, not one for each pair.
Buckets that still hold several classes follow.  In small ones, nodes of
different classes are compared each with each.  The nodes of large ones, such as
pages built on one template, are matched by their rarest k-mers: two texts as
similar as asked must share one among those few, while the template's k-mers are
common and seldom belong to them.  So no similar pair of these nodes is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from terrace.llm.components import connected_classes
from terrace.llm.staging import bounded, row_key, stage
from terrace.llm.word_hashes import BASE, hash_words, powers, text_chunks, window_hashes

SHINGLE = 5
SKETCHES = 24
PICKS = 4
#: Nodes in a bucket that are compared each with each.
SMALL_BUCKET = 32
#: Nodes of a k-mer that one task compares with the others of that k-mer.
BLOCK_NODES = 256
#: Bits of the slots in which k-mers are counted; k-mers of one slot count as equally common.
SLOT_BITS = 20
_LOW = np.uint64((1 << 32) - 1)
_NONE = np.uint64((1 << 64) - 1)
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def labelled_shingles(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-mers with their occurrence number, and the limits of each text's k-mers."""
    counts = np.maximum(np.diff(first) - SHINGLE + 1, 0)
    limits = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(limits[-1]) - limits[text] + first[text]
    grams = window_hashes(hashes, SHINGLE)[place]
    keyed = grams ^ (text.astype(np.uint64) * BASE)
    order = np.argsort(keyed, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = keyed[order][1:] != keyed[order][:-1]
    run = np.arange(len(order))
    label = np.empty(len(order), np.uint64)
    label[order] = run - np.maximum.accumulate(np.where(fresh, run, 0))
    return grams + label * BASE, limits


def order_sketches(grams: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes for each text with k-mers: its smallest ones in the order of the text."""
    starts = limits[:-1][np.diff(limits) > 0]
    place = (np.arange(len(grams)) - np.repeat(starts, np.diff(np.append(starts, len(grams))))).astype(np.uint64)
    found = np.zeros((len(starts), SKETCHES), np.uint64)
    for k, factor in enumerate(_FACTORS):
        rank = ((grams * factor) & ~_LOW) | place
        picked = np.empty((PICKS, len(starts)), np.uint64)
        for j in range(PICKS):
            low = np.minimum.reduceat(rank, starts)
            picked[j] = np.where(low == _NONE, _NONE, low & _LOW)
            there = low != _NONE
            rank[starts[there] + (low[there] & _LOW).astype(np.int64)] = _NONE
        for at in np.sort(picked, axis=0):
            there = at != _NONE
            gram = np.zeros(len(starts), np.uint64)
            gram[there] = grams[starts[there] + at[there].astype(np.int64)]
            found[:, k] = (found[:, k] + gram) * BASE + np.uint64(k)
    return found


def describe_texts(texts: pa.Array) -> pa.Array:
    """A digest of each text's words, their number, and its sketches."""
    nodes, sizes, sketches = [], [], []
    for chunk in text_chunks(texts):
        words = hash_words(chunk)
        grams, limits = labelled_shingles(words.hashes, words.first)
        rows = iter(order_sketches(grams, limits).view(np.int64)) if len(grams) else iter(())
        for text, a, b, n in zip(chunk, words.first[:-1], words.first[1:], np.diff(limits)):
            content = words.hashes[a:b].tobytes() if b > a else (text.as_py() or "").encode()
            nodes.append(hashlib.blake2b(content, digest_size=16, person=b"words" if b > a else b"text").digest())
            sizes.append(int(b - a))
            sketches.append(next(rows) if n else [])
    kinds = pa.binary(), pa.int32(), pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip((nodes, sizes, sketches), kinds)], ["node", "n_words", "sketches"])


def _described() -> Column:
    return arrow_udf(describe_texts, "struct<node:binary,n_words:int,sketches:array<bigint>>")("text")


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * _FACTORS[0]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many k-mers of all ``text`` fall into each slot."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            words = hash_words(chunk)
            counts += np.bincount(_slots(labelled_shingles(words.hashes, words.first)[0]), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def rarest_shingles(texts: pa.Array, counts: np.ndarray, least: float) -> pa.Array:
    """The k-mers of each text, rarest first, of which every text that is similar enough shares one.

    Similar texts of a and b k-mers share at least ``least / (1 + least) * (a + b)``.
    So one of the shared k-mers is among the first ``n_short`` of the shorter text
    and among all that are returned for the longer one.
    """
    grams_of, n_short = [], []
    for chunk in text_chunks(texts):
        words = hash_words(chunk)
        grams, limits = labelled_shingles(words.hashes, words.first)
        common = counts[_slots(grams)]
        for a, b in zip(limits[:-1], limits[1:]):
            order, n = np.lexsort((grams[a:b], common[a:b])), int(b - a)
            longer, shorter = (n - int(np.ceil(share * n - 1e-6)) + 1 for share in (least, 2 * least / (1 + least)))
            grams_of.append(grams[a:b][order[:longer]].view(np.int64))
            n_short.append(shorter)
    return pa.StructArray.from_arrays([pa.array(grams_of, pa.list_(pa.int64())), pa.array(n_short, pa.int32())], ["grams", "n_short"])


def _common_length(a: np.ndarray, b: np.ndarray, up: np.ndarray, x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """How many words agree from places x of one text and y of the other; ``a`` and ``b`` are prefix sums."""
    length = np.zeros(len(x), np.int64)
    step = 1 << max(0, most.bit_length() - 1)
    while step:
        i, j = x + length, y + length
        fits = (i + step < len(a)) & (j + step < len(b))
        i, j = np.where(fits, i, 0), np.where(fits, j, 0)
        n = step if step < min(len(a), len(b)) else 0
        same = fits & (a[i + n] - a[i] * up[n] == b[j + n] - b[j] * up[n])
        length += np.where(same, step, 0)
        step >>= 1
    return length


def _prefix_sums(words: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    return np.concatenate([[np.uint64(0)], np.cumsum(words * down[1:len(words) + 1])]) * up[:len(words) + 1]


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared k-mers of the best alignment over all k-mers of both texts; 0 if it stays under ``least``.

    The alignment follows the furthest places that each number of edits can
    reach on each diagonal, so its band is as wide as the edits need.
    """
    if len(a) == len(b) and (a == b).all():
        return 1.0
    total = len(a) + len(b) - 2 * (SHINGLE - 1)
    if min(len(a), len(b)) < SHINGLE:
        return 0.0
    needed = least / (1 + least) * total
    both = [labelled_shingles(x, np.array([0, len(x)]))[0] for x in (a, b)]
    if len(np.intersect1d(*both, assume_unique=True)) < needed:
        return 0.0
    up, down = powers(max(len(a), len(b)) + 2)
    sums_a, sums_b, most = _prefix_sums(a, up, down), _prefix_sums(b, up, down), min(len(a), len(b))
    band = int(len(a) + len(b) - 2 * needed) + 2
    # Places in ``a`` and k-mers so far, by diagonal; the middle is the diagonal of equal places.
    reach, shared = np.array([0]), np.array([0])
    for edits in range(band + 1):
        diagonal = np.arange(-edits, edits + 1, 2)
        if edits:
            down_x, right_x = np.append(-1, reach + 1), np.append(reach, -1)
            from_left = down_x > right_x
            reach = np.where(from_left, down_x, right_x)
            shared = np.where(from_left, np.append(0, shared), np.append(shared, 0))
        x, y = reach, reach - diagonal
        inside = (x >= 0) & (x <= len(a)) & (y <= len(b))
        run = _common_length(sums_a, sums_b, up, np.where(inside, x, len(a)), np.where(inside, y, len(b)), most)
        reach, shared = np.where(inside, x + run, -len(a) - len(b)), shared + np.maximum(run - SHINGLE + 1, 0)
        done = inside & (reach == len(a)) & (reach - diagonal == len(b))
        if done.any():
            found = int(shared[done][0])
            return found / (total - found) if found >= needed else 0.0
    return 0.0


def _aligned(least: float) -> Column:
    @arrow_udf("double")
    def align(one: pa.Array, other: pa.Array) -> pa.Array:
        found, done = [], 0
        for chunk in text_chunks(one):
            a, b = hash_words(chunk), hash_words(other.slice(done, len(chunk)))
            done += len(chunk)
            found += [aligned_similarity(a.hashes[i:j], b.hashes[k:m], least)
                      for i, j, k, m in zip(a.first[:-1], a.first[1:], b.first[:-1], b.first[1:])]
        return pa.array(found, pa.float64())

    return align("text_a", "text_b")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``row_key``, ``class_id``, ``first`` and ``n_words`` for every row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` of all documents connected by
    alignments of at least ``least``, and ``first`` marks that document.  A
    text of fewer than five words is a copy only of the same words, a text
    without words only of the same text, and NULL of nothing.  Repeated rows
    have the same ``row_key`` and may both be ``first``.
    """
    rows = docs.select("doc_id", row_key(docs).alias("row_key"), F.col("text").isNull().alias("unknown"), _described().alias("d"))
    rows = stage(rows.select("doc_id", "row_key", "unknown", "d.*"), "sketches")
    known = rows.where("not unknown")
    # One row stands for all rows of its node.
    nodes = known.where(F.size("sketches") > 0).groupBy("node").agg(F.min("row_key").alias("row_key"), F.first("n_words").alias("n_words"), F.first("sketches").alias("sketches"))
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    links = similar_nodes(nodes, texts, least)
    classes = connected_classes(links)
    out = rows.join(classes, "node", "left").withColumn(
        "class", F.when(F.col("unknown"), F.col("row_key").cast("string").cast("binary")).otherwise(F.coalesce("class", "node")))
    lead = out.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("lead"))
    return out.join(lead, "class").select(
        "doc_id", "row_key", F.col("lead.doc_id").alias("class_id"), (F.col("row_key") == F.col("lead.row_key")).alias("first"), "n_words")


def similar_nodes(nodes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes found similar through shared sketches."""
    buckets = nodes.select("node", "n_words", F.explode("sketches").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stage(buckets.join(sizes, "bucket"), "buckets")
    weights = buckets.groupBy("node").agg(F.sum("n").alias("weight"))
    best = F.max(F.struct("weight", "node", "n_words"))
    buckets = stage(buckets.join(weights, "node"), "weighted-buckets")
    led = buckets.join(buckets.groupBy("bucket").agg(best.alias("lead")), "bucket").where(F.col("node") != F.col("lead.node"))
    tried = stage(led.where(_similar_length("n_words", "lead.n_words", least)).select(*_pair("node", "lead.node")).distinct(), "candidates")
    classes = stage(connected_classes(verified(tried, nodes, texts, least)), "first-classes")

    named = buckets.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    mixed = named.groupBy("bucket").agg((F.min("class") != F.max("class")).alias("mixed")).where("mixed").drop("mixed")
    mixed = stage(named.join(mixed, "bucket").select("bucket", "n", "node", "class", "n_words"), "mixed-buckets")
    small = mixed.where(F.col("n") <= SMALL_BUCKET)
    other = small.select("bucket", F.struct("node", "class", "n_words").alias("other"))
    each = small.join(other, "bucket").where((F.col("class") != F.col("other.class")) & (F.col("node") < F.col("other.node")))
    each = each.where(_similar_length("n_words", "other.n_words", least)).select(*_pair("node", "other.node"))
    large = stage(mixed.where(F.col("n") > SMALL_BUCKET).select("node", "class", "n_words").distinct(), "large-buckets")
    if not large.isEmpty():
        each = each.union(pairs_by_rare_shingles(large, node_texts(large, nodes, texts), least))
    pairs = stage(each.distinct().join(tried, ["a", "b"], "left_anti"), "candidates")
    return classes.select(F.col("node").alias("a"), F.col("class").alias("b")).union(verified(pairs, nodes, texts, least))


def _similar_length(one: str, other: str, least: float) -> Column:
    """Whether texts of so many words can be similar enough."""
    return F.least(one, other) + SHINGLE >= least * F.greatest(one, other)


def _pair(one: str, other: str) -> tuple[Column, Column]:
    return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")


def pairs_by_rare_shingles(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """All pairs of ``members`` of different classes that can be similar enough, by their rarest k-mers."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    found = texts.select("text").mapInArrow(count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    shared = members.sparkSession.sparkContext.broadcast(counts)

    @arrow_udf("struct<grams:array<bigint>,n_short:int>")
    def rarest(text: pa.Array) -> pa.Array:
        return rarest_shingles(text, shared.value, least)

    rows = texts.select("node", rarest("text").alias("r")).select("node", "r.n_short", F.posexplode("r.grams").alias("place", "gram"))
    rows = stage(rows.select("gram", "node", "place", (F.col("place") < F.col("n_short")).alias("short")).join(members, "node"), "rare-shingles")
    # The members of a k-mer's largest class needn't meet each other.
    sizes = rows.groupBy("gram", "class").agg(F.count("*").alias("n"), F.max("short").alias("short"))
    sizes = sizes.groupBy("gram").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("classes"), F.max("short").alias("short"))
    sizes = sizes.where("classes > 1 and short").select("gram", F.col("main.class").alias("main"), F.ceil(F.col("n") / BLOCK_NODES).cast("int").alias("blocks"))
    rows = stage(rows.join(sizes, "gram"), "shared-shingles")
    one = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    one = one.select("gram", "block", F.struct("node", "class", "n_words", "place").alias("one"))
    other = rows.where(F.col("class") != F.col("main")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    other = other.select("gram", "block", F.struct("node", "class", "n_words", "place").alias("other"))
    # Neither text has a shared k-mer before its first one, so enough must follow in both.
    total = F.col("one.n_words") + F.col("other.n_words") - 2 * (SHINGLE - 1)
    needed = F.ceil(total * (least / (1 + least)) - 1e-6) + SHINGLE - 1
    fits = (F.col("one.class") != F.col("other.class")) & (F.col("one.n_words") - F.col("one.place") >= needed) & (
        F.col("other.n_words") - F.col("other.place") >= needed)
    return one.join(other, ["gram", "block"]).where(fits).select(*_pair("one.node", "other.node")).distinct()


def node_texts(wanted: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the wanted nodes."""
    keys = bounded(nodes.select("node", "row_key").join(wanted.select("node"), "node"), "wanted")
    return stage(texts.join(keys, "row_key").dropDuplicates(["node"]).select("node", "text"), "candidate-texts")


def verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those pairs of nodes whose texts align well enough."""
    found = node_texts(pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct(), nodes, texts)
    sided = pairs.join(found.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    sided = sided.join(found.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return stage(sided.select("a", "b", _aligned(least).alias("similarity")).where(F.col("similarity") >= least).select("a", "b"), "links")


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Keep one document of each class, with its own columns: the one of the smallest ``doc_id``."""
    found = near_duplicates(docs, least).select("row_key", "first")
    found = stage(found.groupBy("row_key").agg(F.first("first").alias("first"), F.count("*").alias("n")), "kept-rows")
    keyed = docs.withColumn("__row", row_key(docs))
    drop = bounded(found.where("not first").select(F.col("row_key").alias("__row")), "dropped")
    twice = bounded(found.where("first and n > 1").select(F.col("row_key").alias("__row")), "repeated")
    rest = keyed.join(drop, "__row", "left_anti")
    once = rest.join(twice, "__row", "left_anti")
    return once.unionByName(rest.join(twice, "__row", "left_semi").dropDuplicates(["__row"])).select(*docs.columns)
