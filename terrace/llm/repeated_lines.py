"""Lines that repeat across documents, equal or within a few edits.

A line is cut into one segment more than the edits allowed, so at least one
segment survives in every line within that distance.  Each line files its
segments under its length and looks up, for every length in reach, just those
substrings that a surviving segment can have moved to.  Segments that only one
text has are dropped by an aggregation before anything is joined, and an edit
distance inside a band as wide as the threshold decides about the rest.

Everything is a DataFrame expression.  Copies of a line are combined before
the shuffle and never compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import bind
from terrace.llm.staging import bounded, row_key, stage


def document_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """Every non-blank line with its document's ``row_key``, its number from 0 and a ``key`` for its text.

    A line of fewer than ``shortest`` characters is ``short``: others come within a few edits of it by chance.
    """
    lines = docs.select("doc_id", row_key(docs).alias("row_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike("\\S")).withColumns({"key": F.xxhash64("line"), "short": F.length("line") < shortest})


def segment_probes(line: Column, edits: int) -> Column:
    """Hashes under which ``line`` finds others; ``filed`` marks the line's own segments.

    For a line that is ``longer`` by some characters than the filed one, a
    segment can have moved by at most the edits before it, and what follows it
    by at most the edits after it.
    """
    parts, probes = edits + 1, []
    for longer in range(parts):
        length = F.length(line) - longer
        for i in range(parts):
            start, end = F.floor(length * i / parts).cast("int"), F.floor(length * (i + 1) / parts).cast("int")
            for moved in range(-i, i + 1):
                if abs(longer - moved) <= edits - i and abs(moved) + abs(longer - moved) <= edits:
                    piece = F.substring(line, start + moved + 1, end - start)
                    probes.append(F.struct(F.xxhash64(F.lit(i), length, piece).alias("segment"), F.lit(longer == 0 and moved == 0).alias("filed")))
    return F.array(*probes)


def near_equal_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of keys of different lines at most ``edits`` apart, each pair once; short lines have none."""
    known = lines.where("not short").select("key", "line")
    probes = known.select("key", F.explode(segment_probes(F.col("line"), edits)).alias("p")).select("key", "p.*")
    shared = probes.groupBy("segment").agg(F.min("key").alias("least"), F.max("key").alias("most"), F.max("filed").alias("filed"))
    shared = bounded(shared.where("filed and least <> most").select("segment"), "shared-segments")
    hits = stage(probes.join(shared, "segment").distinct(), "segment-hits")
    texts = stage(known.join(bounded(hits.select("key").distinct(), "similar-lines"), "key").distinct(), "similar-texts")
    rows = hits.join(texts, "key")
    one = rows.where("filed").select("segment", F.col("key").alias("a"), F.col("line").alias("one"))
    other = rows.select("segment", F.col("key").alias("b"), F.col("line").alias("other"), F.col("filed").alias("both_filed"))
    near = (F.col("a") != F.col("b")) & (~F.col("both_filed") | (F.col("a") < F.col("b"))) & (F.levenshtein("one", "other", edits) >= 0)
    pairs = one.join(other, (one["segment"] == other["segment"]) & near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def repeated_lines(docs: DataFrame, edits: int = 2, shortest: int = 20) -> DataFrame:
    """The class of every non-blank line: ``doc_id``, ``row_key``, ``line_no``, ``first_doc_id``, ``first_line_no``, ``n_links``, ``kept``.

    Equal lines are a class, named by the place of its first line (by
    ``doc_id``, NULL first, then line number).  ``n_links`` counts the other
    classes within ``edits`` edits.  A line is kept if it is the first of its
    class and no linked class begins earlier.  Lines shorter than ``shortest``
    have no links, only equal lines.  Repeated rows hold the same places and are
    kept or not alike.  NULL and empty texts have no lines.
    """
    return _judged_lines(docs, edits, shortest).drop("source", "short")


def _judged_lines(docs: DataFrame, edits: int, shortest: int) -> DataFrame:
    """``repeated_lines`` with ``short`` and ``source``, the ``row_key`` of the earliest document that has the line or one linked to it."""
    lines = document_lines(docs, shortest)
    links = stage(near_equal_lines(lines, edits), "line-links")
    places = stage(lines.select("doc_id", "row_key", "line_no", "key", "short"), "lines")
    place = F.struct("doc_id", "line_no", "row_key")
    first = places.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    ends = links.select("a", "b").union(links.select("b", "a")).toDF("key", "near")
    linked = bounded(ends.select("key").distinct().withColumn("linked", F.lit(True)), "linked-lines")
    first = bounded(first.join(linked, "key", "left").where("n > 1 or linked").select("key", "first"), "first-lines")
    nearest = ends.join(first.select(F.col("key").alias("near"), F.col("first").alias("other")), "near")
    nearest = nearest.groupBy("key").agg(F.count("*").alias("n_links"), F.min("other").alias("other"))
    classes = bounded(first.join(nearest, "key", "left"), "line-classes")
    begins = F.coalesce("first", place)
    opens = F.coalesce(begins <= F.col("other"), F.lit(True))
    return places.join(classes, "key", "left").select(
        "doc_id", "row_key", "line_no", begins["doc_id"].alias("first_doc_id"), begins["line_no"].alias("first_line_no"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (begins.eqNullSafe(place) & opens).alias("kept"), F.when(opens, begins["row_key"]).otherwise(F.col("other.row_key")).alias("source"), "short")


def _shingles(text: Column, size: int = 5) -> Column:
    """Hashes of all windows of ``size`` words; NULL for a shorter text."""
    found = F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return bind(found, lambda words: F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, shortest: int = 20, most: float = 0.25, least: float = 0.8) -> DataFrame:
    """Remove every line that isn't kept, and return the columns of ``docs``.

    Lines shorter than ``shortest`` stay: headings and list items recur by chance.
    A near copy of a whole document stays whole, for a deduplication of
    documents to judge.  It would lose more than the share ``most`` of its text,
    and it shares at least ``least`` of all five-word shingles, in the same
    order, with what remains of the document that most of its repeated lines
    come from.  Any other document loses its repeated lines even if little or
    nothing is left.
    """
    found = _judged_lines(docs, edits, shortest).where("not kept and not short").groupBy(F.col("row_key").alias("__row"), "source")
    # Repeated rows hold the same lines, so a set of numbers serves them all.
    found = found.agg(F.collect_set("line_no").alias("lines")).groupBy("__row")
    gone = bounded(found.agg(F.flatten(F.collect_list("lines")).alias("__gone"), F.max(F.struct(F.size("lines"), "source"))["source"].alias("__source")), "lines-to-drop")
    out = docs.withColumn("__row", row_key(docs)).join(gone, "__row", "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__gone", i)), "\n")
    out = out.withColumn("__rest", F.when(F.col("__gone").isNotNull(), rest).otherwise(F.col("text")))

    losing = out.where(F.length("__rest") < (1 - most) * F.length("text"))
    losing = stage(losing.select("__row", "__source", _shingles(F.col("text")).alias("own")).dropDuplicates(["__row"]), "mostly-repeated")
    sources = out.join(losing.select(F.col("__source").alias("__row")).distinct(), "__row", "left_semi").dropDuplicates(["__row"])
    sources = stage(sources.select(F.col("__row").alias("__source"), _shingles(F.col("__rest")).alias("others")), "line-sources")
    shared = F.array_intersect("own", "others")
    copies = losing.join(sources, "__source").where(
        (F.size(shared) >= least * F.size(F.array_union("own", "others"))) & (shared == F.array_intersect("others", "own")))
    copies = bounded(copies.select("__row", F.lit(True).alias("__copy")), "whole-copies")
    return out.join(copies, "__row", "left").withColumn("text", F.when(F.col("__copy"), F.col("text")).otherwise(F.col("__rest"))).select(*docs.columns)
