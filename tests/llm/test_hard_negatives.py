"""Hard negatives against all pairs, on made-up vectors: scattered, crowded and equal ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import hard_negatives
from bizlens.llm.cover_tree import CoverTree, Window

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute_force(ids, labels, vectors, anchors) -> set[tuple]:
    found = set()
    for i in anchors:
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        alike = [j for j in order if labels[j] == labels[i] and ids[j] != ids[i]][:5]
        for p in alike:
            others = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found |= {(ids[i], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(others[:5], 1)}
    return found


def made_up_vectors(kind: str) -> np.ndarray:
    draw = np.random.default_rng(3)
    if kind == "scattered":
        return draw.normal(size=(900, 24)) / 5
    if kind == "crowded":
        return np.repeat(draw.normal(size=(9, 8)), 100, axis=0) + draw.normal(size=(900, 8)) / 50
    equal = np.tile(draw.normal(size=(1, 8)), (900, 1))
    equal[::5] = draw.normal(size=(180, 8))
    return equal


@pytest.mark.parametrize("kind", ["scattered", "crowded", "equal"])
def test_negatives_match_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 40)
    vectors = made_up_vectors(kind).astype(np.float32)
    ids, labels = np.arange(900), np.random.default_rng(4).integers(0, 3, 900)
    rows = [(int(i), int(k), v.tolist(), "x") for i, k, v in zip(ids, labels, vectors)]
    odd = [(None, 1, [0.5] * 8, "x"), (2000, None, [0.5] * 8, "x"), (2001, 1, None, "x"), (2002, 1, [None] * 8, "x"),
           (2003, 1, [float("nan")] * 8, "x"), (2004, 1, [float("inf")] * 8, "x"), (2005, 1, [], "x"), (2010, 1, [9.0], "x")]
    table = spark.createDataFrame(rows + odd + rows[:20], SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    whole = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    want = brute_force(ids, labels, whole, range(0, 900, 10))
    assert len(found) == len(set(found)) and set(found) == want and want


def test_a_table_without_anchors_has_no_negatives(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_the_tree_rules_out_distant_groups():
    """Far groups of vectors are skipped without looking at their members."""
    draw = np.random.default_rng(1)
    centres = np.eye(16)[draw.integers(0, 16, 8000)]
    vectors = np.floor(1000 * (centres + draw.normal(size=(8000, 16)) / 100)).astype(np.int64)
    tree = CoverTree(np.arange(8000), np.zeros(8000), vectors)
    looked_at = []

    def wanted(labels, ids):
        looked_at.append(len(ids))
        return ids >= 0

    window = Window(5)
    tree.search(vectors[0], wanted, [window])
    scores = vectors @ vectors[0]
    order = np.lexsort((np.arange(8000), -scores))[:5]
    assert window.best == [(-int(scores[i]), int(i)) for i in order]
    assert sum(looked_at) < 1000
