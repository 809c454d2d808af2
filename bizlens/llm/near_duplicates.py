"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint is 64 bits; two documents are linked when their fingerprints
differ in at most ``max_distance`` bits. Distinct fingerprints are partitioned
by their Hamming distance to vantage points. A pair that close has, by the
triangle inequality, nearly equal distances to any vantage point, so a shard
needs only its own fingerprints and the visitors whose ball reaches over its
boundary.

Distances between unrelated 64-bit fingerprints crowd around 32, where a ball
of radius 4 crosses most boundaries and nothing can be pruned. The 64 bits are
therefore cut into three sections with one tree each: of at most 5 differing
bits, at least one section holds at most one, and a ball of radius 1 crosses
few boundaries. The final comparison always takes all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bizlens.operators.components import connected_components
from bizlens.session import shared_dir

ALL_BITS = (1 << 64) - 1
SECTIONS = tuple(((1 << high) - (1 << low)) for low, high in ((0, 21), (21, 42), (42, 64)))

# Shingles hashed at a time, so that a very long text needs bounded memory.
HASH_BLOCK = 1 << 16
# Home fingerprints a shard should hold, and the most that one task compares at once.
SHARD_ROWS = 16_384
TASK_ROWS = 65_536
# Fingerprints sampled for the vantage points, and sampled ones a shard needs at least.
TREE_SAMPLE = 65_536
LEAF_SAMPLE = 16
# Shards are searched by further vantage points down to this many fingerprints.
SCAN_ROWS = 128


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as an unsigned integer; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends, starts = ends[size - 1:], starts[: len(words) - size + 1]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASH_BLOCK):
        spans = zip(starts[at: at + HASH_BLOCK].tolist(), ends[at: at + HASH_BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=[id_col, "fingerprint"])

    schema = StructType([docs.schema[id_col], StructField("fingerprint", LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask))


def choose_split(points: np.ndarray, section: int, max_distance: int) -> tuple[int, int, int, int] | None:
    """(vantage point, mask, radius, threshold) that halves the points best, or None if nothing splits them.

    Points that agree in the whole section are split by the distance over all
    bits, where the radius is ``max_distance``.
    """
    vantage = int(points[len(points) // 2])
    for mask, radius in ((SECTIONS[section], max_distance // len(SECTIONS)), (ALL_BITS, max_distance)):
        within = np.cumsum(np.bincount(distances(points, vantage, mask), minlength=2))[:-1]
        threshold = int(np.argmin(np.abs(within - len(points) / 2)))
        if len(points) / 8 <= within[threshold] <= len(points) * 7 / 8:
            return vantage, mask, radius, threshold
    return None


def divide(split, homes: np.ndarray, visitors: np.ndarray, among_homes: bool = True):
    """Homes and visitors of the inner and of the outer side.

    A home belongs to one side; a visitor goes to each side that its ball
    reaches. Pairs of homes on different sides meet on the outer side, where
    the inner one near the boundary comes as a visitor.
    """
    vantage, mask, radius, threshold = split
    home_at = distances(homes, vantage, mask).astype(np.int16)
    visitor_at = distances(visitors, vantage, mask).astype(np.int16)
    inner = home_at <= threshold
    outer_visitors = visitors[visitor_at > threshold - radius]
    if among_homes:
        outer_visitors = np.concatenate([outer_visitors, homes[inner & (home_at > threshold - radius)]])
    return (homes[inner], visitors[visitor_at <= threshold + radius]), (homes[~inner], outer_visitors)


def grow_tree(sample: np.ndarray, section: int, leaf_size: int, max_distance: int, leaves: list[int]):
    """Nested (split, inner, outer); a leaf is its shard's number."""
    split = choose_split(sample, section, max_distance) if len(sample) > leaf_size else None
    if split is None:
        leaves.append(len(leaves))
        return leaves[-1]
    (inner, _), (outer, _) = divide(split, sample, sample[:0], among_homes=False)
    return (split, *(grow_tree(side, section, leaf_size, max_distance, leaves) for side in (inner, outer)))


def shards_of(tree, homes: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    if len(homes) or len(visitors):
        if isinstance(tree, int):
            yield tree, homes, visitors
        else:
            for side, (own, foreign) in zip(tree[1:], divide(tree[0], homes, visitors)):
                yield from shards_of(side, own, foreign)


class Forest:
    """Joins linked fingerprints into groups; keeps one link per joined fingerprint, never all pairs."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.root = np.arange(len(self.values))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        a = self.root[np.searchsorted(self.values, left)]
        b = self.root[np.searchsorted(self.values, right)]
        apart = a != b
        if not apart.any():
            return
        parent = {}

        def find(x):
            while x in parent:
                x = parent[x]
            return x

        for x, y in np.unique(np.stack([a[apart], b[apart]], axis=1), axis=0).tolist():
            x, y = find(x), find(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        top = np.arange(len(self.root))
        for x in parent:
            top[x] = find(x)
        self.root = top[self.root]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        joined = self.root != np.arange(len(self.root))
        return self.values[joined], self.values[self.root[joined]]


def link_shard(homes, visitors, section: int, max_distance: int, among_homes: bool, forest: Forest) -> None:
    """Link every home to the visitors (and to the other homes) within ``max_distance`` bits."""
    if not len(homes) or not (among_homes or len(visitors)):
        return
    split = choose_split(homes, section, max_distance) if len(homes) > SCAN_ROWS else None
    if split is not None:
        for own, foreign in divide(split, homes, visitors, among_homes):
            link_shard(own, foreign, section, max_distance, among_homes, forest)
        return
    others = np.concatenate([homes, visitors]) if among_homes else visitors
    step = max(1, (1 << 21) // len(others))
    for at in range(0, len(homes), step):
        block = homes[at: at + step]
        row, col = np.nonzero(np.bitwise_count(block[:, None] ^ others[None, :]) <= max_distance)
        forest.link(block[row], others[col])


def near_links(points: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints connected by steps of at most ``max_distance`` bits.

    ``points`` holds distinct fingerprints in the column ``fingerprint``. The
    result has the same connected groups as all close pairs, with at most one
    link per fingerprint and shard.

    Vantage points come from a sample of ``TREE_SAMPLE`` fingerprints; every
    fingerprint is then placed. A shard that turns out too large for one task
    is cut into blocks, each compared with each.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    count = points.count()
    sample = points.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(TREE_SAMPLE)
    sample = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    leaf_size = max(LEAF_SAMPLE, len(sample) * SHARD_ROWS // max(count, 1))
    trees, shard_count = [], 0
    for section in range(len(SECTIONS)):
        leaves: list[int] = []
        trees.append((section, shard_count, grow_tree(sample, section, leaf_size, max_distance, leaves)))
        shard_count += len(leaves)

    def placed(batch: pa.RecordBatch):
        values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for _, first, tree in trees:
            for leaf, homes, visitors in shards_of(tree, values, values[:0]):
                yield first + leaf, homes, visitors

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(shard_count, np.int64)
        for batch in batches:
            for shard, homes, visitors in placed(batch):
                rows[shard] += len(homes) + len(visitors)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shard_count)), pa.array(rows)], names=["shard", "rows"])

    # One number per shard, and the sample bounds the shards.
    counted = points.mapInArrow(count_rows, "shard long, rows long").groupBy("shard").agg(F.sum("rows").alias("rows"))
    blocks = np.ones(shard_count, np.int64)
    for shard, rows in counted.collect():
        blocks[shard] = -(-rows // TASK_ROWS) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, homes, visitors in placed(batch):
                n = int(blocks[shard])
                for at_home, rows in ((True, homes), (False, visitors)):
                    own = (rows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(n)
                    for block in range(n):
                        values = rows[own == block]
                        tasks = [(block, other, at_home) for other in range(n)] if at_home else []
                        tasks += [(other, block, False) for other in range(block if at_home else n)]
                        for left, right, home in tasks if len(values) else ():
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(values), x)) for x in (shard, left, right)]
                                + [pa.array(np.full(len(values), home)), pa.array(values.view(np.int64))],
                                names=["shard", "left", "right", "home", "fingerprint"])

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        home = rows["home"].to_numpy(dtype=bool)
        section = max(s for s, first, _ in trees if first <= key[0])
        forest = Forest(values)
        link_shard(values[home], values[~home], section, max_distance, key[1] == key[2], forest)
        a, b = forest.links()
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = points.mapInArrow(deal, "shard long, left long, right long, home boolean, fingerprint long")
    return dealt.groupBy("shard", "left", "right").applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, fingerprint in hexadecimal, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the document,
    itself included; a document alone has its own. Texts without words share
    fingerprint zero and are linked like any others. Rows that repeat an id
    each get a row; a null id never becomes a component's id unless the whole
    component has none. Other columns of ``docs`` are ignored.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).toDF("id", "fingerprint").checkpoint()
    smallest = marked.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(near_links(smallest.select("fingerprint"), max_distance))
    group = F.coalesce("component", "fingerprint")
    grouped = smallest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", group)
    first = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    by_fingerprint = grouped.join(first, "component").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
