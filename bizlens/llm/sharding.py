"""Balanced shards from a consistent-hash ring with bounded loads.

Documents and the shards' virtual nodes lie on a ring of ``CELLS`` cells. A
document belongs to the first virtual node clockwise whose shard has room, so
a full shard's overflow continues to its neighbours and no shard exceeds its
bound. When the number of shards changes, most documents meet the same node
as before.

Only the number of documents per cell decides how cells are shared out. The
plan is therefore made from ``CELLS`` counts, whatever the size of the corpus,
and each document looks up its place by its cell and its rank there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
VIRTUAL_NODES = 128


def bounds(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows of each shard; without slack the bounds add up to all rows and differ by at most one."""
    if slack:
        return [-int(-rows * (1 + slack) // shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def ring_plan(counts: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, last rank, shard, slot of the first) for every cell with rows.

    ``nodes`` holds (cell, shard) of the virtual nodes in clockwise order.
    """
    room, used = list(room), [0] * len(room)
    following = list(range(len(nodes) + 1))
    plan, at = [], 0

    def open_node(node: int) -> int:
        """The first node from here on whose shard has room; len(nodes) if the ring's end comes first."""
        path = []
        while node < len(nodes) and (following[node] != node or not room[nodes[node][1]]):
            path.append(node)
            node = following[node] if following[node] != node else node + 1
        for passed in path:
            following[passed] = node
        return node

    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        rank, left, node = 1, counts[cell], at
        while left:
            node = open_node(node)
            if node == len(nodes):
                node = open_node(0)
            shard = nodes[node][1]
            taken = min(left, room[shard])
            plan.append((cell, rank, rank + taken - 1, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
            rank, left = rank + taken, left - taken
    return plan


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", slack: float = 0.0) -> DataFrame:
    """``docs`` with the columns shard (0 to ``shards`` - 1) and slot (gapless from 0 in each shard).

    No shard holds more than (1 + ``slack``) times the mean, rounded up; with
    no slack, shard sizes differ by at most one row. Documents are placed by
    their id; rows that repeat an id, or have none, are separate rows in one
    cell. Input columns named shard or slot are replaced, others stay.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be positive and slack must not be negative")
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    point = F.xxhash64(F.col(id_col))
    placed = docs.select(F.struct(*columns).alias("doc"), F.pmod(point, F.lit(CELLS)).cast("int").alias("cell"), point.alias("point"))
    counts = dict(placed.groupBy("cell").count().collect())
    node = F.xxhash64(F.lit("node"), F.expr(f"id div {VIRTUAL_NODES}"), F.expr(f"id % {VIRTUAL_NODES}"))
    nodes = spark.range(shards * VIRTUAL_NODES).select(F.pmod(node, F.lit(CELLS)).cast("int"), F.expr(f"int(id div {VIRTUAL_NODES})"))
    plan = ring_plan(counts, sorted(map(tuple, nodes.collect())), bounds(sum(counts.values()), shards, slack))
    # At most CELLS + shards ranges: a further range starts only where a shard becomes full.
    ranges = spark.createDataFrame(plan, "cell int, first long, last long, shard int, base long")
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("point", F.col(f"doc.{id_col}"))))
    found = ranked.join(F.broadcast(ranges), (ranked["cell"] == ranges["cell"]) & F.col("rank").between(F.col("first"), F.col("last")))
    return found.select("doc.*", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))
