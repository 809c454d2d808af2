"""The vector index against exact search, on made-up groups of related vectors."""

from __future__ import annotations

import numpy as np
import pytest

from bizlens.operators import vector_index
from bizlens.operators.search import vector_search
from bizlens.sources import store


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    # One group holds a third of all vectors.
    centres = draw.normal(size=(120, 16))
    groups = np.where(draw.random(3000) < 0.33, 0, draw.integers(0, 120, 3000))
    points = centres[groups] + draw.normal(size=(3000, 16)) / 3
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    return spark.createDataFrame([*rows, (9000, None), (9001, [0.0] * 16)], "vec_id long, embedding array<double>").repartition(4)


def test_most_true_neighbours_are_found_in_part_of_the_index(spark, vectors, monkeypatch, scratch_dir):
    monkeypatch.setattr(vector_index, "STORED_ROWS", 300)
    monkeypatch.setattr(vector_index, "QUERY_ROWS", 500)
    index = vector_index.VectorIndex(spark, scratch_dir)
    with pytest.raises(FileNotFoundError):
        index.centres()
    index.create(vectors.where("vec_id < 1500"))
    centres = index.centres()
    before = store.committed_versions(spark, f"{scratch_dir}/vectors")
    index.add(vectors.where("vec_id >= 1500"))
    assert (index.centres() == centres).all()
    assert store.committed_versions(spark, f"{scratch_dir}/vectors")[:-1] == before
    assert index.vectors().count() == 3000
    exact = {(r.vec_id, r.neighbor_id): r.score for r in vector_search(vectors).collect()}
    found = index.search(vectors, probes=8).collect()
    assert len(centres) > 30 and len(found) == 15_000
    assert sum((r.vec_id, r.neighbor_id) in exact for r in found) >= 0.9 * len(exact)
    for r in found:
        assert r.vec_id != r.neighbor_id and r.score == pytest.approx(exact.get((r.vec_id, r.neighbor_id), r.score))
    # Visiting every cluster is exact.
    assert {(r.vec_id, r.neighbor_id) for r in index.search(vectors.where("vec_id < 40"), probes=len(centres)).collect()} == {p for p in exact if p[0] < 40}
