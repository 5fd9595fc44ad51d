"""Line-first quality rules.

Every line of a document is judged on its own by punctuation, navigation and
boilerplate rules.  Failing lines are removed, and a document that loses too
much of its text that way is rejected as a whole.  Counts over the whole text
(words, symbols, repeated lines, repeated phrases) are kept beside it.
Everything is a built-in expression on one row, so there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import bind, split_words, total

SYMBOLS = "#*$%&|<>"
#: A sentence end, possibly closed by quotes or brackets, in the last signs of a line.
SENTENCE_END = "[.!?:;…。！？][\"'”’»)\\]}]*$"
#: A menu separator standing alone between its items.
SEPARATOR = "\\s[|>»›·•](?=\\s|$)"
#: Longer lines are prose, even if they mention a licence or a privacy policy.
LONGEST_BOILERPLATE = 300
BOILERPLATE = (
    "(?i)\\b(?:all rights reserved|licensed under|released under the|this work is licensed"
    "|accept (?:all )?cookies|we use cookies|enable javascript|terms of (?:use|service)|privacy policy"
    "|subscribe to our newsletter|sign in|log in to)\\b"
)


def line_passes(line: Column) -> Column:
    """True for a blank line and for one that no rule rejects."""
    length = F.length(line)
    symbols = length - F.length(F.translate(line, SYMBOLS, ""))
    shouts = length - F.length(F.translate(line, "!?", ""))
    return ~line.rlike("\\S") | (
        F.right(F.rtrim(line), F.lit(6)).rlike(SENTENCE_END)
        & (symbols * 60 <= length + 60)
        & (shouts * 12 <= length + 24)
        & (F.regexp_count(line, F.lit(SEPARATOR)) < 2)
        & ((length > LONGEST_BOILERPLATE) | ~line.rlike(BOILERPLATE))
    )


def clean_lines(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """Add ``clean_text`` (the passing lines), ``lost_share`` and ``lines_kept``.

    ``lines_kept`` is false when the removed lines hold more than ``max_lost``
    of the characters.  A NULL or empty text loses nothing and stays as it is.
    Columns of these names are replaced; all others pass through.
    """
    clean = F.array_join(F.filter(F.split("text", "\n"), line_passes), "\n")
    out = docs.withColumn("clean_text", clean)
    lost = 1 - F.length("clean_text") / F.length("text")
    out = out.withColumn("lost_share", F.when(F.length("text") > 0, lost).otherwise(0.0))
    return out.withColumn("lines_kept", F.col("lost_share") <= max_lost)


def repeated_phrase_words(words: Column) -> Column:
    """Words lying in three-word windows that occur twice or more, the first one included."""
    windows = bind(words, lambda ws: F.transform(
        F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2))))

    def covered(places: Column) -> Column:
        return total(F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))))

    def repeats(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = bind(ordered, lambda o: F.filter(o, lambda s, k: (
            (F.get(o, k + 1)["h"] == s["h"]) | F.when(k > 0, F.get(o, k - 1)["h"] == s["h"]).otherwise(False))))
        return bind(F.sort_array(F.transform(same, lambda s: s["i"])), covered)

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeats(h)).otherwise(F.lit(0).cast("long")))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add word, character, symbol, repeated-line and repeated-phrase counts of the whole text.

    A NULL text has no words and counts 0 everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    numbers = bind(split_words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        total(F.transform(ws, lambda w: F.length(w))).alias("word_chars"),
        repeated_phrase_words(ws).alias("n_repeat_words")))
    return (
        docs.withColumn("__numbers", numbers)
        .withColumns({
            "n_words": F.col("__numbers.n_words"),
            "word_chars": F.col("__numbers.word_chars"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": bind(worded, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"),
            "n_repeat_words": F.col("__numbers.n_repeat_words"),
        })
        .drop("__numbers")
    )


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3) -> DataFrame:
    """Add all counts, the cleaned text and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeated`` of them in repeated phrases; the line rules decide
    the rest.  Repeated rows are judged alike, each on its own.
    """
    out = clean_lines(text_counts(docs), max_lost)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("lines_kept"))
