"""Ranked keyword search, embeddings and nearest-neighbour search over documents.

Keyword search is BM25 (Robertson and Zaragoza, 2009): each document counts the
query's words in its own text and scores itself. Corpus statistics are taken
over all documents before any filter, so a filter never changes a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.arguments import at_least_one
from bizlens.functions.text import search_tokens

SEARCH_FIELDS = (
    "display_name", "description", "business_context", "column_names_text",
    "common_queries_text", "relationships_text",
)
# BM25 term-frequency saturation and length normalisation.
K1 = 1.2
B = 0.75


def document_text() -> Column:
    """The searchable fields of a document, joined by newlines."""
    return F.concat_ws("\n", *[F.coalesce(F.col(c), F.lit("")) for c in SEARCH_FIELDS])


def _occurrences(tokens: str, term: str) -> Column:
    return F.size(F.filter(tokens, lambda token: token == term))


def search_documents(
    docs: DataFrame,
    query: str,
    k: int = 5,
    table_name: str | None = None,
    has_pii: bool | None = None,
) -> DataFrame:
    """The ``k`` best documents for ``query`` by BM25, as (rank, id, score).

    Only the query's words are counted, inside each document's row. Scores are
    rounded to six places after documents without a positive one are dropped,
    so a word found in nearly every document still ranks them; ties go to the
    smaller id.
    """
    spark = docs.sparkSession
    at_least_one("k", k)
    query_tokens = spark.createDataFrame([(query,)], "q string").select(F.array_distinct(search_tokens("q")))
    terms = query_tokens.first()[0] or []
    wanted = F.lit(True)
    if table_name:
        wanted = wanted & (F.col("table_name") == table_name)
    if has_pii is not None:
        wanted = wanted & (F.col("has_pii") == bool(has_pii))
    tokens = docs.select("id", document_text().alias("text"), F.coalesce(wanted, F.lit(False)).alias("wanted")).select(
        "id", "wanted", search_tokens("text").alias("tokens"))
    counts = {f"f{i}": _occurrences("tokens", term) for i, term in enumerate(terms)}
    counted = tokens.select("id", "wanted", F.size("tokens").alias("dl"), *[c.alias(name) for name, c in counts.items()])
    stats = counted.select(F.struct(
        F.count(F.lit(1)).alias("docs"), F.avg("dl").alias("avgdl"), *[F.count_if(F.col(f) > 0).alias(f) for f in counts]
    )).scalar()

    def part(f: str) -> Column:
        n, frequency = stats.getField(f), F.col(f)
        idf = F.log(1 + (stats.getField("docs") - n + 0.5) / (n + 0.5))
        length = K1 * (1 - B + B * F.col("dl") / stats.getField("avgdl"))
        return F.when(frequency > 0, idf * frequency * (K1 + 1) / (frequency + length)).otherwise(0.0)

    score = reduce(Column.__add__, [part(f) for f in counts], F.lit(0.0))
    scored = counted.where("wanted").select("id", score.alias("exact")).where("exact > 0").select("id", F.round("exact", 6).alias("score"))
    top = scored.orderBy(F.col("score").desc(), "id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("score").desc(), "id")).cast("int").alias("rank"),
        "id",
        "score",
    )


# Width of the hashed document embedding.
EMBEDDING_WIDTH = 1536


def embed_documents(docs: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """A ``width``-wide unit vector per document from signed feature hashing.

    Each search token adds +1 or -1 (by a second hash) at position
    ``hash(token) mod width``; the vector is then L2-normalised. The result
    depends only on the document's own text, so documents embed in parallel
    and a document's vector never changes when others are added.
    """
    # explode_outer keeps documents without tokens (one row with a NULL
    # token), so they come out as zero vectors from the same single pass.
    tokens = docs.select("id", document_text().alias("text")).select("id", F.explode_outer(search_tokens("text")).alias("token"))
    present = F.col("token").isNotNull()
    slots = tokens.select(
        "id",
        F.when(present, F.pmod(F.xxhash64("token"), F.lit(width))).cast("int").alias("slot"),
        F.when(F.pmod(F.hash("token"), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"),
    )
    weights = slots.groupBy("id", "slot").agg(F.sum("sign").alias("w"))
    kept = F.col("slot").isNotNull() & (F.col("w") != 0)
    per_doc = weights.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.when(kept, F.struct("slot", "w")))).alias("m"),
        F.sqrt(F.sum(F.when(kept, F.col("w") * F.col("w")))).alias("norm"),
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.coalesce(F.try_divide(F.element_at("m", i), F.col("norm")), F.lit(0.0)).cast("float"),
    )
    return per_doc.select("id", dense.alias("embedding"))


# Scores that a task holds at a time.
TILE_SCORES = 1 << 22
# Scores equal to this many places tie, so that equal vectors do whatever the order of additions.
TIE_DIGITS = 12


def _nearest(k: int):
    """A function that finds the ``k`` best candidates of every query vector, tile by tile.

    Everything a task runs is defined inside this closure, so it is shipped to
    the Python workers by value and needs no import of this package there.

    A tile's columns are dealt into groups. The ``k``-th best of the groups' best
    scores is a score that ``k`` candidates reach, so only the few scores from
    there on are ranked.
    """
    tile_scores, digits = TILE_SCORES, TIE_DIGITS

    def leading(found: pd.DataFrame) -> pd.DataFrame:
        ordered = found.assign(rounded=found["score"].round(digits)).sort_values(
            ["vec_id", "rounded", "neighbor_id"], ascending=[True, False, True])
        return ordered.groupby("vec_id", sort=False).head(k).drop(columns="rounded")

    def nearest(qid: np.ndarray, queries: np.ndarray, cid: np.ndarray, candidates: np.ndarray, skip_same: bool) -> pd.DataFrame:
        parts = [pd.DataFrame({"vec_id": qid[:0], "neighbor_id": cid[:0], "score": np.zeros(0)})]
        take = min(k, len(cid))
        groups = min(64 * k, len(cid))
        tile_rows = max(1, tile_scores // max(1, len(cid)))
        for at in range(0, len(qid) if take else 0, tile_rows):
            ids = qid[at: at + tile_rows]
            sims = queries[at: at + tile_rows] @ candidates.T
            if skip_same:
                sims[ids[:, None] == cid[None, :]] = -np.inf
            # A group takes every groups-th column, so that alike vectors stored side by side fall into different ones.
            best = sims[:, :len(cid) // groups * groups].reshape(len(ids), -1, groups).max(axis=1)
            reached = np.partition(best, -take, axis=1)[:, -take] - 2 * 10.0**-digits
            row, col = np.divmod(np.flatnonzero(sims >= reached[:, None]), len(cid))
            found = pd.DataFrame({"vec_id": ids[row], "neighbor_id": cid[col], "score": sims[row, col]})
            parts.append(leading(found[np.isfinite(found["score"])]))
        return pd.concat(parts, ignore_index=True)

    return nearest, leading


def _unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector, norm, unit) of the vectors that have a direction: not NULL, not all zero and of finite numbers only.

    ``unit`` is ``vector``, as stored, divided by its length ``norm``.
    """
    squares = F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v")).where("v IS NOT NULL")
    # The norm stands beside the lambda, not in it, where it would be computed again for every number of the vector.
    norms = F.array_repeat("norm", F.size("v"))
    return usable.withColumn("norm", F.sqrt(squares)).where("norm > 0 AND norm < double('Infinity')").select(
        "vec_id", F.col("v").alias("vector"), "norm", F.zip_with("v", norms, lambda x, norm: x.cast("double") / norm).alias("unit"))


def _neighbor_schema(query_id: T.DataType, neighbor_id: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("vec_id", query_id), T.StructField("neighbor_id", neighbor_id), T.StructField("score", T.DoubleType())])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("vec_id").orderBy(F.round("score", TIE_DIGITS).desc(), "neighbor_id")
    return found.withColumn("rank", F.row_number().over(best_first).cast("int")).where(F.col("rank") <= k).select(
        "vec_id", "rank", "neighbor_id", "score")


def vector_search(
    vectors: DataFrame, k: int = 5, block_rows: int = 16_384, id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Exact top-``k`` cosine neighbours of every vector among all the others.

    Vectors are dealt into blocks of about ``block_rows``. Similarity is
    symmetric, so each unordered pair of blocks is one task that serves both
    directions: it multiplies the blocks in tiles and keeps the ``k`` best of
    every vector. A task holds two bounded blocks, and each vector is sent to
    as many tasks as there are blocks: as stored, which for floats is half the
    size of its unit vector. NULL and all-zero vectors are neither queries nor
    candidates. Ties go to the smaller neighbour id.
    """
    at_least_one("k", k)
    usable = _unit_vectors(vectors, id_col, vector_col)
    blocks = max(1, -(-usable.count() // block_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    placed = usable.select(
        "vec_id", "vector", "norm", block.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    )
    pairs = placed.select(
        "vec_id", "vector", "norm",
        F.least("own", "other").alias("lo"),
        F.greatest("own", "other").alias("hi"),
        (F.col("own") > F.col("other")).alias("second"),
    )
    nearest, _ = _nearest(k)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        second = pdf["second"].to_numpy(dtype=bool)
        ids = pdf["vec_id"].to_numpy()
        units = np.stack(pdf["vector"].to_numpy()).astype(float) / pdf["norm"].to_numpy()[:, None]
        if pdf["lo"].iloc[0] == pdf["hi"].iloc[0]:
            return nearest(ids, units, ids, units, True)
        sides = (ids[~second], units[~second]), (ids[second], units[second])
        if not second.any() or second.all():
            return nearest(ids[:0], units[:0], ids, units, True)
        return pd.concat([nearest(*sides[0], *sides[1], True), nearest(*sides[1], *sides[0], True)], ignore_index=True)

    id_type = vectors.schema[id_col].dataType
    return _ranked(pairs.groupBy("lo", "hi").applyInPandas(compare, _neighbor_schema(id_type, id_type)), k)


# Query vectors sent to the tasks at a time.
QUERY_BLOCK = 1024


def search_by_vector(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "id", vector_col: str = "embedding",
    query_id_col: str = "query_id", query_vector_col: str = "embedding",
) -> DataFrame:
    """Exact top-``k`` vectors by cosine similarity for each supplied query vector.

    Columns: the query's id under its own name, rank, the vector's id under
    its own name, and score. Ids may be numbers or text. Queries go to the
    tasks in blocks of ``QUERY_BLOCK``; the searched vectors stay where they
    lie, and each task returns its ``k`` best per query. NULL and all-zero
    vectors are neither queries nor results. Ties go to the smaller id.
    """
    at_least_one("k", k)
    stored = _unit_vectors(vectors, id_col, vector_col).select("vec_id", "unit")
    schema = _neighbor_schema(queries.schema[query_id_col].dataType, vectors.schema[id_col].dataType)
    nearest, leading = _nearest(k)

    def search(block: list) -> DataFrame:
        qid = pd.Series([row.vec_id for row in block]).to_numpy()
        asked = np.array([row.unit for row in block])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = None
            for pdf in batches:
                if len(pdf):
                    found = nearest(qid, asked, pdf["vec_id"].to_numpy(), np.stack(pdf["unit"].to_numpy()), False)
                    best = found if best is None else leading(pd.concat([best, found], ignore_index=True))
            if best is not None:
                yield best

        return stored.mapInPandas(run, schema)

    asked = _unit_vectors(queries, query_id_col, query_vector_col).select("vec_id", "unit").toLocalIterator()
    found = [search(block) for block in iter(lambda: list(islice(asked, QUERY_BLOCK)), [])]
    ranked = _ranked(reduce(DataFrame.unionAll, found or [stored.sparkSession.createDataFrame([], schema)]), k)
    return ranked.select(F.col("vec_id").alias(query_id_col), "rank", F.col("neighbor_id").alias(id_col), "score")


def upsert_documents(index: DataFrame, batch: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into ``index`` by ``key``.

    Returns (new_index, counts). Batch documents with a NULL or empty key
    fail and are not stored; the others replace any indexed document with the
    same key or are added. counts has one row: succeeded, failed.
    """
    valid = F.col(key).isNotNull() & (F.col(key) != F.lit(""))
    good = batch.filter(valid).dropDuplicates([key])
    counts = batch.agg(
        F.count_if(valid).alias("succeeded"), F.count_if(~valid).alias("failed")
    )
    kept = index.join(good.select(key), key, "left_anti")
    return kept.unionByName(good.select(*index.columns)), counts
