"""Hard negatives for contrastive training, mined exactly with cover trees.

An anchor's positives are the vectors of its own label with the highest inner
products. Its hard negatives carry another label and score nearly as high as the
positive, but no higher. Vectors are dealt into shards by their id, and each
shard's cover tree is asked for all anchors: once for positives, then for the
negatives in each positive's range of scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as Over
from pyspark.sql import functions as F

from bizlens.llm import cover_tree
from bizlens.session import shared_dir

# Vectors of one shard, which one task holds in memory, and anchors it is asked for at a time.
SHARD_ROWS = 1 << 18
ANCHOR_ROWS = 1 << 20

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def usable_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) in whole steps of 1/``scale``, without rows that lack an id, a label or a finite number."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite
    return rows.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    lists = column.combine_chunks()
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def _tree(rows: pa.Table) -> cover_tree.CoverTree:
    # Ascending ids, of which repeated ones count once.
    ids, first = np.unique(np.asarray(rows["id"]), return_index=True)
    if not len(ids):
        return cover_tree.CoverTree(ids, ids, np.zeros((0, 1), np.int64))
    return cover_tree.CoverTree(ids, np.asarray(rows["label"])[first], _matrix(rows["vector"])[first])


def _ask(vectors: DataFrame, anchors: DataFrame, shards: int, answer: Callable, schema: str) -> DataFrame:
    """Rows that ``answer(tree, anchor's id, label, vector, asked)`` yields for every shard and anchor.

    Anchors come in parts, each for a task of its own, so no task holds more than ``ANCHOR_ROWS`` or so.
    """
    parts = -(-anchors.count() // ANCHOR_ROWS)
    if not parts:
        return vectors.sparkSession.createDataFrame([], schema)
    keys = ["size", "shard", "part"]
    dealt = vectors.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    sent = anchors.select("*", F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                          F.pmod(F.hash("id"), F.lit(parts)).alias("part"))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return pa.Table.from_arrays([pa.array([], pa.int64())] * len(names), names=names)
        tree, queries = _tree(rows), _matrix(asked["vector"])
        ids, labels = asked["id"].to_pylist(), asked["label"].to_pylist()
        extra = asked["positives"].to_pylist() if "positives" in asked.column_names else [None] * len(ids)
        found = [row for at in range(len(ids)) for row in answer(tree, ids[at], labels[at], queries[at], extra[at])]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names=names)

    return dealt.groupBy(keys).cogroup(sent.groupBy(keys)).applyInArrow(run, schema)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    For each anchor (rows where ``is_anchor`` holds) and each of its best
    ``positives``, the ``negatives`` best rows of other labels whose score is at
    least ``least_percent`` percent of the positive's and at most equal. Scores
    are inner products of the components in whole steps of 1/``scale``, and must
    fit a long; equal scores go by the smaller id. Rows without an id or a
    label, or with a missing or non-finite number, take no part; rows that share
    an id count once; vectors of different lengths are never compared.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    vectors = usable_vectors(rows, id_col, label_col, vector_col, scale)
    anchors = usable_vectors(rows.where(is_anchor), id_col, label_col, vector_col, scale).dropDuplicates(["id"]).checkpoint()
    shards = max(-(-vectors.count() // SHARD_ROWS), spark.sparkContext.defaultParallelism)

    def nearest_alike(tree, anchor, label, query, _) -> Iterator[tuple]:
        window = cover_tree.Window(positives)
        tree.search(query, lambda labels, ids: (labels == label) & (ids != anchor), [window])
        return ((anchor, other, -score) for score, other in window.best)

    def nearest_others(tree, anchor, label, query, asked) -> Iterator[tuple]:
        # 100 x score >= percent x positive, in whole numbers.
        windows = [cover_tree.Window(negatives, -(-least_percent * p["score"] // 100), p["score"]) for p in asked]
        tree.search(query, lambda labels, ids: labels != label, windows)
        return ((anchor, p["id"], p["score"], other, -score) for p, w in zip(asked, windows) for score, other in w.best)

    order = Over.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = _ask(vectors, anchors, shards, nearest_alike, POSITIVES).withColumn("place", F.row_number().over(order))
    best = best.where(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    found = _ask(vectors, anchors.join(best, "id").checkpoint(), shards, nearest_others, NEGATIVES)
    order = Over.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
