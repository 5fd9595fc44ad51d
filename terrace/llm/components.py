"""Connected classes of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.staging import stage


def connected_classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` for every node in the links ``a``, ``b``; a class is named by one of its nodes.

    Each node points to its smallest neighbour, pointers are doubled until
    they end, and links between the nodes they end in go on to the next
    pass, which has at most half as many classes left.
    """
    passes = []
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        parents = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("class")), "parents")
        moved = True
        while moved:
            above = parents.select(F.col("node").alias("class"), F.col("class").alias("above"))
            jumped = parents.join(above, "class").select("node", F.col("above").alias("class"), (F.col("above") != F.col("class")).alias("moved"))
            jumped = stage(jumped, "parents")
            moved = not jumped.where("moved").isEmpty()
            parents = jumped.drop("moved")
        passes.append(parents)
        one, other = (parents.select(F.col("node").alias(x), F.col("class").alias(f"class_{x}")) for x in "ab")
        links = links.join(one, "a").join(other, "b").where("class_a <> class_b")
        links = stage(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct(), "links-left")
        if links.isEmpty():
            break
    found = passes[0]
    for later in passes[1:]:
        found = found.join(later.select(F.col("node").alias("class"), F.col("class").alias("later")), "class", "left")
        found = found.select("node", F.coalesce("later", "class").alias("class"))
    return found
