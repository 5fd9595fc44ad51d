"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Rows hash to cells of a ring, and each cell belongs to the next virtual node
clockwise.  A shard takes rows until it holds its share; what overflows
continues clockwise to the next shard with room.  Shares differ by at most one
row, so balance is exact, while most rows stay with their home shard when the
shard count changes.

Only the number of rows per cell (a fixed count of numbers, whatever the
input) reaches the driver; it returns ranges of ranks, and the rows find
their shard by joining those ranges.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.columns import small_table
from terrace.llm.staging import stage

CELL_BITS = 13


def ring_nodes(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order."""
    return sorted((zlib.crc32(f"{s}/{v}".encode()) >> (32 - CELL_BITS), s) for s in range(shards) for v in range(virtual_nodes))


def fill_ring(cell_rows: dict[int, int], shards: int, virtual_nodes: int) -> list[dict]:
    """Ranges of ranks within cells, with the shard and first slot that each range gets."""
    nodes = ring_nodes(shards, virtual_nodes)
    rows = sum(cell_rows.values())
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    used = [0] * shards
    ranges: list[dict] = []

    def take(cell: int, first: int, left: int, shard: int) -> int:
        n = min(left, room[shard] - used[shard])
        if n:
            ranges.append({"cell": cell, "first": first, "last": first + n - 1, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return n

    def owner(ring: list[tuple[int, int]], cell: int) -> int:
        return ring[bisect.bisect_left(ring, (cell, -1)) % len(ring)][1]

    overflow = []
    for cell in sorted(cell_rows):
        n = take(cell, 0, cell_rows[cell], owner(nodes, cell))
        if n < cell_rows[cell]:
            overflow.append((cell, n, cell_rows[cell] - n))
    open_nodes = [x for x in nodes if used[x[1]] < room[x[1]]]
    for cell, first, left in overflow:
        while left:
            shard = owner(open_nodes, cell)
            n = take(cell, first, left, shard)
            first, left = first + n, left - n
            if used[shard] == room[shard]:
                open_nodes = [x for x in open_nodes if x[1] != shard]
    return ranges


def assign_shards(items: DataFrame, keys: list[str], shards: int, virtual_nodes: int = 64) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, 2, ... within the shard) to every row.

    ``keys`` place a row on the ring; NULLs hash like any value, and rows
    equal in all keys are neighbours that take successive slots.  An empty
    table gives an empty result.  ``items`` is read once and should be narrow:
    keep texts out and join them later.
    """
    spark = items.sparkSession
    place = F.xxhash64(*keys)
    placed = stage(
        items.drop("shard", "slot").withColumns({"__place": place, "__cell": F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")}),
        "ring-items")
    counts = {r[0]: r[1] for r in placed.groupBy("__cell").count().collect()}
    ranges = small_table(spark, fill_ring(counts, shards, virtual_nodes), "cell int, first long, last long, shard int, slot long")
    ranges = ranges.select(*[F.col(c).alias(f"__r_{c}") for c in ranges.columns])
    within = Window.partitionBy("__cell").orderBy("__place", *keys)
    ranked = placed.withColumn("__rank", F.row_number().over(within).cast("long") - 1)
    fits = (ranked["__cell"] == F.col("__r_cell")) & ranked["__rank"].between(F.col("__r_first"), F.col("__r_last"))
    found = ranked.join(ranges, fits).withColumns({
        "shard": F.col("__r_shard"), "slot": F.col("__r_slot") + F.col("__rank") - F.col("__r_first")})
    return found.select(*[c for c in items.columns if c not in ("shard", "slot")], "shard", "slot")
