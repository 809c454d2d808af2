"""A lasting vector index that answers a query from the part of it that is near the query.

Vectors are stored by their nearest cluster centre. Centres are fitted once, on a
bounded sample, and cover every vector, also those added later. A query visits
the clusters of its nearest centres only; ``search.vector_search`` and
``search.search_by_vector`` stay the exact way.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.search import _nearest, _neighbor_schema, _ranked, _unit_vectors
from bizlens.sources import store

# Most centres, and the most vectors that they are fitted on.
MAX_CENTRES = 4096
SAMPLE_ROWS = 65_536
FIT_ROUNDS = 12
# Clusters that a query visits.
PROBES = 10
# Stored vectors and queries that one task compares.
STORED_ROWS = 16_384
QUERY_ROWS = 8_192


def fit_centres(units: np.ndarray, count: int, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Unit-length centres of ``count`` clusters by k-means on the angles between vectors."""
    centres = units[np.random.default_rng(0).permutation(len(units))[:count]]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(units, -(-len(units) // 4096))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        # A centre that no vector is nearest to stays where it is.
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return centres


def _nearest_centres(centres: np.ndarray, count: int) -> Callable:
    """A column function: the numbers of the ``count`` centres nearest to a unit vector."""

    @F.pandas_udf("array<int>")
    def clusters(units: pd.Series) -> pd.Series:
        if not len(units):
            return pd.Series([], dtype=object)
        scores = np.stack(units.to_numpy()) @ centres.T
        return pd.Series(list(np.argsort(-scores, axis=1, kind="stable")[:, :count].astype(np.int32)))

    return clusters


class VectorIndex:
    """An index below one folder: its centres, and the vectors in one committed version per addition."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def centres(self) -> np.ndarray:
        stored = store.read_latest(self.spark, f"{self.root}/centres")
        if stored is None:
            raise FileNotFoundError(f"no vector index below {self.root}")
        return np.array([row.centre for row in stored.orderBy("cluster").collect()])

    def create(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> None:
        """Fit the centres on a sample of ``vectors`` and store them all."""
        units = _unit_vectors(vectors, id_col, vector_col)
        rows = units.count()
        if not rows:
            raise ValueError("an index needs at least one vector to start with")
        # Drawn by hash, so that tasks send the driver little more than the sample.
        share = min(1.0, 1.1 * SAMPLE_ROWS / rows)
        drawn = units.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("unit").limit(SAMPLE_ROWS)
        sample = np.array([row.unit for row in drawn.collect()])
        centres = fit_centres(sample, min(MAX_CENTRES, int(np.ceil(rows**0.5)), len(sample)))
        table = self.spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "cluster int, centre array<double>")
        store.write_version(table, f"{self.root}/centres")
        self.add(vectors, id_col, vector_col)

    def add(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> None:
        """Store further vectors with the centres as they are; vectors stored before are not read."""
        nearest = _nearest_centres(self.centres(), 1)
        placed = _unit_vectors(vectors, id_col, vector_col).select("vec_id", "unit", nearest("unit")[0].alias("cluster"))
        # Sorted by cluster, so that a reader skips the parts of files that hold other clusters.
        store.write_version(placed.repartitionByRange("cluster", "vec_id").sortWithinPartitions("cluster"), f"{self.root}/vectors")

    def vectors(self) -> DataFrame:
        stored = store.read_all_versions(self.spark, f"{self.root}/vectors")
        if stored is None:
            raise FileNotFoundError(f"no vector index below {self.root}")
        return stored.drop("version")

    def search(
        self, queries: DataFrame, k: int = 5, probes: int = PROBES, id_col: str = "vec_id", vector_col: str = "embedding",
    ) -> DataFrame:
        """(vec_id, rank, neighbor_id, score): up to ``k`` near vectors by cosine similarity for each query.

        A vector with the query's own id is no answer. Scores are exact; only
        which vectors are looked at is not. Large clusters are cut into slices and
        the queries that visit them into parts, so no task holds a whole hot cluster.
        """
        centres = self.centres()
        asked = _unit_vectors(queries, id_col, vector_col).withColumn("cluster", F.explode(_nearest_centres(centres, probes)("unit")))
        stored = self.vectors()
        visited = [row[0] for row in asked.select("cluster").distinct().collect()]
        stored = stored.where(F.col("cluster").isin(visited)) if len(visited) < len(centres) else stored

        def sizes(table: DataFrame, rows: int, name: str) -> DataFrame:
            # One row per cluster, of which there are at most MAX_CENTRES.
            return F.broadcast(table.groupBy("cluster").agg(F.ceil(F.count("*") / rows).cast("int").alias(name)))

        def everywhere(count: str):
            return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

        counts = sizes(stored, STORED_ROWS, "slices").join(sizes(asked, QUERY_ROWS, "parts"), "cluster")
        counts = F.broadcast(counts)
        left = stored.join(counts, "cluster").withColumn("slice", F.pmod(F.hash("vec_id"), "slices")).withColumn("part", everywhere("parts"))
        right = asked.join(counts, "cluster").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).withColumn("slice", everywhere("slices"))
        nearest, _ = _nearest(k)

        def compare(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            if not len(candidates) or not len(asking):
                return pd.DataFrame({"vec_id": [], "neighbor_id": [], "score": []})
            return nearest(asking["vec_id"].to_numpy(), np.stack(asking["unit"].to_numpy()),
                           candidates["vec_id"].to_numpy(), np.stack(candidates["unit"].to_numpy()), True)

        keys, columns = ["cluster", "slice", "part"], ["vec_id", "unit"]
        schema = _neighbor_schema(queries.schema[id_col].dataType, stored.schema["vec_id"].dataType)
        found = left.select(*keys, *columns).groupBy(keys).cogroup(right.select(*keys, *columns).groupBy(keys)).applyInPandas(compare, schema)
        return _ranked(found, k)
