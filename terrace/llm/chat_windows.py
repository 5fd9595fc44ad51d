"""Chat conversations as training windows within a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each later span is preceded by the system turn and by a limited history: the
last turns before it, repeated as context.  Only the assistant's texts that are
new in a window are targets of training, so each is learned once.

Texts can't imitate the template.  A backslash goes into every control string
that occurs in a text, and one more into those that have some already, so that
the original is restored by taking one away.

Everything is a DataFrame expression.  A conversation is handled in blocks of
turns, so its length doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import bind

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first sign of a control string: of this template, and of others that tokenizers know.
_REST = r"(?=\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>)"
#: Turns of a conversation that are cut into windows together, and turns before them that may be repeated.
BLOCK_TURNS = 256
HISTORY_TURNS = 8
#: Tokens of a turn beside its text: three control strings and the role.
_FRAME_TOKENS = 4


def escaped(text: Column) -> Column:
    """The text with one more backslash in each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _REST, r"$1\\$2")


def restored(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _REST, "$1$2")


def estimated_tokens(text: Column) -> Column:
    """Pieces of up to four letters, three digits or one other sign, about the tokens of usual vocabularies."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,4}|\p{N}{1,3}|[^\p{L}\p{M}\p{N}\s]"))


def _context(turns: DataFrame) -> DataFrame:
    """The turns that later blocks of a conversation need: its system turn, and those just before the block."""
    spans = turns.groupBy("conv_id").agg(F.min("block").alias("low"), F.max("block").alias("high"), F.min("turn").alias("opening")).where("low < high")
    spans = spans.withColumnRenamed("conv_id", "conv")
    long_ones = turns.join(spans, F.col("conv_id") == F.col("conv"))
    system = long_ones.where("role = 'system' and turn = opening and block < high").withColumn("block", F.explode(F.sequence(F.col("low") + 1, F.col("high"))))
    recent = long_ones.where((F.col("turn") >= (F.col("block") + 1) * BLOCK_TURNS - HISTORY_TURNS) & (F.col("block") < F.col("high")))
    recent = recent.where("not (role = 'system' and turn = opening)").withColumn("block", F.col("block") + 1)
    return system.unionByName(recent).select(*turns.columns).withColumn("old", F.lit(True))


def _windows(turns: Column, budget: int, history: int) -> Column:
    """Cut sorted turns into windows: arrays of turns in which ``old`` marks the repeated ones."""
    def cut(t: Column) -> Column:
        sums = F.aggregate(t, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x["tokens"])))
        leads = (t[0]["role"] == "system") & (t[0]["tokens"] <= budget // 4)
        return bind(F.struct(sums.alias("sums"), leads.alias("leads"), F.size(F.filter(t, lambda x: x["old"])).alias("new")), lambda p: place(t, p))

    def place(t: Column, p: Column) -> Column:
        sums, system = p["sums"], F.when(p["leads"], t[0]["tokens"]).otherwise(0)
        room = F.lit(budget - history) - system

        def step(starts: Column, i: Column) -> Column:
            # The first window of a conversation has no history, and its system turn counts among its turns.
            here = F.element_at(starts, -1)
            most = F.when(here == 0, budget).otherwise(room)
            return F.when((sums[i + 1] - sums[here] > most) & (i > here), F.concat(starts, F.array(i))).otherwise(starts)

        starts = F.aggregate(F.sequence(p["new"], F.size(t) - 1), F.array(p["new"]), step)
        return bind(starts, lambda s: F.transform(s, lambda a, k: window(t, p, a, F.coalesce(F.get(s, k + 1), F.size(t)))))

    def window(t: Column, p: Column, start: Column, end: Column) -> Column:
        repeated = F.filter(F.slice(t, 1, start), lambda x, i: (p["leads"] & (i == 0)) | (p["sums"][start] - p["sums"][i] <= history))
        context = F.transform(repeated, lambda x: x.withField("old", F.lit(True)))
        return F.concat(context, F.transform(F.slice(t, start + 1, end - start), lambda x: x.withField("old", F.lit(False))))

    return bind(turns, cut)


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows: ``conv_id``, ``block``, ``window``, ``text``, ``targets``, ``repeated``, ``tokens``.

    The rows of a conversation are its turns, in the order of ``turn``, then
    role and text, NULL first; a NULL role or text is empty.  Windows are
    ordered by ``block``, then ``window``.  The first ``repeated`` turns of a
    window stand in an earlier one too: a system turn that opens the
    conversation, unless it takes over a quarter of the ``budget``, and as many
    of the last turns as ``history`` tokens hold.  ``targets`` has start and end,
    in characters, of the assistant's new texts.

    A turn is never cut or left out.  One too long for the budget has a window
    of its own, which is longer.  Repeated rows are turns of their own, and an
    empty table has no windows.
    """
    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumns({"tokens": estimated_tokens(F.col("text")) + _FRAME_TOKENS, "block": F.floor(F.greatest("turn", F.lit(0)) / BLOCK_TURNS)})
    turns = turns.withColumn("old", F.lit(False)).unionByName(_context(turns))
    blocks = turns.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "tokens", "old"))).alias("turns"))
    found = blocks.select("conv_id", "block", F.posexplode(_windows(F.col("turns"), budget, history)).alias("window", "turns"))

    piece = F.transform("turns", lambda x: F.concat(F.lit(TURN), x["role"], F.lit(TEXT), x["text"], F.lit(END)))
    ends = F.aggregate("pieces", F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + F.length(x))))
    last = len(END)
    spans = F.transform("turns", lambda x, i: F.when(~x["old"] & (x["role"] == "assistant"), F.struct(
        (F.col("ends")[i + 1] - last - F.length(x["text"])).alias("start"), (F.col("ends")[i + 1] - last).alias("end"))))
    found = found.withColumn("pieces", piece).withColumn("ends", ends)
    return found.select(
        "conv_id", "block", "window", F.array_join("pieces", "").alias("text"), F.filter(spans, lambda s: s.isNotNull()).alias("targets"),
        F.size(F.filter("turns", lambda x: x["old"])).alias("repeated"),
        F.aggregate("turns", F.lit(0), lambda n, x: n + x["tokens"]).alias("tokens"))


def read_turns(text: str | Column) -> Column:
    """Role and text of every turn of a window."""
    turns = F.split(text, END.replace("|", r"\|"))
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), TEXT.replace("|", r"\|")))
    return F.transform(parts, lambda p: F.struct(restored(p[0]).alias("role"), restored(p[1]).alias("text")))


def window_digests(conversations: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and targets, read back from the windows."""
    windows = chat_windows(conversations).withColumn("new", F.slice(read_turns("text"), F.col("repeated") + 1, F.lit(1 << 30)))
    turns = F.array_join(F.transform("new", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.array_join(F.transform("targets", lambda s: restored(F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"]))), "")
    parts = windows.select("conv_id", F.struct("block", "window", F.size("new").alias("n"), turns.alias("turns"), targets.alias("targets"),
                                               F.length("text").alias("chars")).alias("part"))
    parts = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    parts = parts.select("conv_id", "parts", F.array_join("parts.turns", "").alias("turns"), F.array_join("parts.targets", "").alias("targets"))

    def total(field: str) -> Column:
        return F.aggregate(F.col(f"parts.{field}"), F.lit(0).cast("long"), lambda n, x: n + x)

    return parts.select(
        "conv_id", total("n").alias("n_turns"), F.sha2("turns", 256).alias("turns_sha256"), F.length("targets").cast("long").alias("loss_chars"),
        F.sha2("targets", 256).alias("loss_sha256"), total("chars").alias("formatted_chars"))
