"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  The leaves of a group, such as a source, are ordered, and
every ``FANOUT`` consecutive nodes get a parent until one node is left; the
groups' last nodes form a tree in the same way, which ends in the root.

Conditional aggregates spread the children of a parent into ``FANOUT`` columns.
All columns together are hashed to the parent's digest, and all but a child's
own are its siblings.  A proof lists the siblings from the leaf up to the root,
so a row can be checked without the other rows.

A group may hold any share of the rows: they are numbered by range and grouped
by parent, never by group alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.staging import bounded, stage

FANOUT = 16
PATH = "array<struct<before:string,after:string>>"
_ROW_BITS = 33


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each told apart from its neighbours by its length; NULL is ``-``."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[told(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def folded(digest: Column, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(path: str = "path") -> Column:
    """All siblings on a path, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``__row``: 0, 1, 2, ... in ``order``, NULL first, without a sort of all rows in one task."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage(ranged.withColumn("__id", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("__id", _ROW_BITS).alias("__part")
    # One row per partition of the sort.
    sizes = placed.groupBy(part).agg(F.count("*").alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    found = placed.withColumn("__part", part).join(F.broadcast(sizes), "__part")
    return found.withColumn("__row", F.col("__before") + F.col("__id").bitwiseAND((1 << _ROW_BITS) - 1)).drop("__id", "__part", "__before")


def _slot_digest(k: int) -> Column:
    return F.coalesce(F.col(f"__slot_{k}.digest"), F.lit(""))


def _parents(nodes: DataFrame, name: str) -> DataFrame:
    """One row per parent with its children in slots, from ``group``, ``place``, ``n``, ``child``."""
    slot = F.col("place") % FANOUT
    slots = [F.first(F.when(slot == k, F.col("child")), ignorenulls=True).alias(f"__slot_{k}") for k in range(FANOUT)]
    grouped = nodes.groupBy("group", F.floor(F.col("place") / FANOUT).alias("place"))
    found = grouped.agg(F.ceil(F.first("n") / FANOUT).alias("n"), *slots)
    return stage(found.withColumn("digest", F.sha2(F.concat(*[_slot_digest(k) for k in range(FANOUT)]), 256)), name)


def _children(parents: DataFrame, above: DataFrame) -> DataFrame:
    """The children of all parents with their paths; ``above`` has the parents' paths."""
    def child(k: int) -> Column:
        before, after = ([_slot_digest(j) for j in r] for r in (range(k), range(k + 1, FANOUT)))
        own = F.struct(F.concat(F.lit(""), *before).alias("before"), F.concat(F.lit(""), *after).alias("after"))
        return F.struct((F.col("place") * FANOUT + k).alias("place"), F.col(f"__slot_{k}").alias("child"), own.alias("own"))

    rows = parents.join(above, ["group", "place"]).select("group", "path", "top", F.explode(F.array(*[child(k) for k in range(FANOUT)])).alias("c"))
    rows = rows.where("c.child is not null")
    return rows.select("group", "c.place", "c.child", F.concat(F.array("c.own"), "path").alias("path"), "top")


def _tree(leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the ``leaves``, and the last node of every group."""
    levels, tops, nodes = [], leaves.where("n = 1"), leaves
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(_parents(nodes.where("n > 1"), f"{name}-nodes"))
        nodes = levels[-1].select("group", "place", "n", F.struct("digest").alias("child"))
        tops = tops.select("group", F.struct("child.digest").alias("child")).union(nodes.where("n = 1").select("group", "child"))
        most = -(-most // FANOUT)
    return levels, tops.select("group", "child.digest")


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``child``, ``path`` and ``top`` of every leaf; ``tops`` has the paths of the groups' last nodes."""
    above = None
    for parents in reversed(levels):
        last = parents.where("n = 1").select("group", "place").join(tops, "group")
        above = last if above is None else above.unionByName(last)
        found = _children(parents, above)
        above = found.select("group", "place", "path", "top")
    alone = leaves.where("n = 1").join(tops, "group").select("child", "path", "top")
    return found.select("child", "path", "top").unionByName(alone) if levels else alone


def prove_rows(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row; columns of these names are replaced.

    ``leaves`` is read once and should be narrow: each row's ``digest`` stands
    for its content.  Groups are ordered by their value and the rows of a group
    by ``order``, then digest, NULL first, strings by their bytes.  ``subroot``
    is the last node of the row's group, and ``path`` has the siblings ``before``
    and ``after`` the row's own branch at each step up to ``root``.  Repeated rows are
    leaves of their own.  An empty table gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select(F.col(group).alias("group"), *[F.col(c).alias(f"__by_{k}") for k, c in enumerate(order)],
                         F.struct(F.col(digest).alias("digest"), F.struct(*kept).alias("row")).alias("child"))
    rows = stage(rows, "leaves").withColumn("__digest", F.col("child.digest"))
    rows = stage(_numbered(rows, ["group", *[f"__by_{k}" for k in range(len(order))], "__digest"]).select("group", "child", "__row"), "leaves")
    groups = _numbered(rows.groupBy("group").agg(F.min("__row").alias("first"), F.count("*").alias("n")), ["group"])
    groups = bounded(groups.withColumnsRenamed({"group": "value", "__row": "number"}), "groups")
    rows = rows.join(groups, F.col("group").eqNullSafe(F.col("value"))).select(
        F.col("number").alias("group"), (F.col("__row") - F.col("first")).alias("place"), "n", "child")

    levels, subroots = _tree(rows, "leaf")
    subroots = stage(subroots, "subroots")
    n_groups = subroots.count()
    group_leaves = subroots.select(F.lit(0).alias("group"), F.col("group").alias("place"), F.lit(n_groups).cast("long").alias("n"),
                                   F.struct("digest", F.col("group").alias("number")).alias("child"))
    upper, root = _tree(group_leaves, "group")
    root = root.select("group", F.array().cast(PATH).alias("path"), F.struct(F.col("digest").alias("root")).alias("top"))
    tops = _with_paths(group_leaves, upper, root)
    tops = bounded(tops.select(F.col("child.number").alias("group"), "path", F.struct(F.col("child.digest").alias("subroot"), "top.root").alias("top")), "group-paths")
    return _with_paths(rows, levels, tops).select("child.row.*", "top.subroot", "top.root", "path")


def audit_documents(docs: DataFrame, received: str | Column) -> DataFrame:
    """Check the ``received`` text of every document against the manifest of the originals.

    Returns each document's ``leaf``, ``subroot`` and ``root``, a digest of its
    proof, the root that follows from what was received, and whether that is
    the true root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", row_digest(*fields, "text").alias("leaf"), row_digest(*fields, received).alias("received_leaf"))
    found = prove_rows(leaves, "source", ["doc_id"]).withColumn("folded_root", folded(F.col("received_leaf")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
