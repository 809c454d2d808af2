"""BM25 ranking and nearest-neighbour search against direct Python computations."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
import regex

from bizlens.operators import catalog as ca
from bizlens.operators import search as se
from bizlens.sources.tables import Tables

from .conftest import data_root

def _kind(ch: str) -> str:
    """'j' for Han, Hiragana and Katakana script (and the prolonged sound mark), 'w' for other letters and digits."""
    if ch == "ー" or regex.match(r"[\p{Script=Han}\p{Script=Hiragana}\p{Script=Katakana}]", ch):
        return "j"
    return "w" if ch.isalnum() else " "


def tokens(text: str) -> list[str]:
    out, run, kind = [], "", " "
    for ch in text.lower() + " ":
        k = _kind(ch)
        if k != kind and run:
            out += [run[i:i + 2] for i in range(len(run) - 1)] if kind == "j" and len(run) > 1 else [run]
            run = ""
        if k != " ":
            run += ch
        kind = k
    return out


def bm25(docs: dict[str, str], query: str, k: int = 5):
    toks = {d: tokens(t) for d, t in docs.items()}
    n_docs = len(docs)
    avgdl = sum(len(t) for t in toks.values()) / n_docs
    terms = set(tokens(query))
    df = {t: sum(1 for d in toks.values() if t in d) for t in terms}
    scores = {}
    for d, ts in toks.items():
        counts = Counter(ts)
        s = 0.0
        for t in terms:
            f = counts.get(t, 0)
            if f:
                idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(ts) / avgdl))
        if s > 0:
            scores[d] = round(s, 6)
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, d, s) for i, (d, s) in enumerate(ranked)]


def test_tokens_match_python(spark):
    from bizlens.functions.text import search_tokens

    samples = ["在庫スナップショット snapshot_date", "ABC 12x 在 ー", "注文明細の行。行金額は数量×単価", ""]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(search_tokens("t")).collect()]
    assert got == [tokens(s) for s in samples]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("query", ["在庫 スナップショット snapshot", "顧客 メール", "order_items discount"])
def test_bm25_matches_direct_computation(spark, folder, query):
    docs = ca.build_search_documents(Tables(spark, os.path.join(data_root(), folder)).dictionary_files())
    texts = {r.id: r.text for r in docs.select("id", se.document_text().alias("text")).collect()}
    got = [tuple(r) for r in se.search_documents(docs, query, k=5).collect()]
    want = bm25(texts, query)
    assert [(r, d) for r, d, _ in got] == [(r, d) for r, d, _ in want]
    assert all(abs(a[2] - b[2]) < 1e-6 for a, b in zip(got, want))


def test_vector_search_blocks_agree_with_brute_force(spark):
    # Small vectors made up for the test, with a duplicate, a zero vector and a NULL.
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(60, 8)).astype("float32")
    vecs[5] = vecs[4]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    rows.append((100, [0.0] * 8))
    rows.append((101, None))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.vec_id, r.rank): (r.neighbor_id, r.score) for r in se.vector_search(df, k=5, block_rows=16).collect()}
    unit = vecs.astype("float64") / np.linalg.norm(vecs.astype("float64"), axis=1, keepdims=True)
    sims = unit @ unit.T
    for q in range(60):
        order = sorted((c for c in range(60) if c != q), key=lambda c: (-sims[q, c], c))[:5]
        for rank, c in enumerate(order, start=1):
            n, s = got[(q, rank)]
            assert n == c and abs(s - sims[q, c]) < 1e-9
    assert not any(q in (100, 101) or n in (100, 101) for (q, _), (n, _) in got.items())


@pytest.mark.parametrize("kind", ["float", "decimal(9,2)"])
def test_vectors_are_sent_as_stored(spark, kind):
    # Vectors made up for the test, one under a repeated id and one without an id.
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (None, [0.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("vec_id", f"CAST(embedding AS array<{kind}>) AS embedding")
    near = se.vector_search(vectors, k=2, block_rows=2)
    # No array of doubles is made for the exchange.
    assert "zip_with" not in near._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.vec_id, r.rank): (r.neighbor_id, round(r.score, 6)) for r in near.collect()}
    assert found[1, 1] == found[1, 2] == (2, 0.894427) and found[2, 1] == found[2, 2] == (1, 0.894427)


def test_only_the_best_scores_of_a_tile_are_ranked(monkeypatch):
    # Vectors made up for the test: a fifth are equal, some stand beside near copies, and two ids come twice.
    rng = np.random.default_rng(5)
    vecs = rng.normal(size=(900, 8))
    vecs[100:200] = vecs[100] + rng.normal(size=(100, 8)) / 100
    vecs[rng.random(900) < 0.2] = vecs[0]
    units, ids = vecs / np.linalg.norm(vecs, axis=1, keepdims=True), np.arange(900)
    ids[[300, 500]] = 7
    monkeypatch.setattr(se, "TILE_SCORES", 50_000)
    widths, partition = [], np.partition
    monkeypatch.setattr(np, "partition", lambda a, *args, **named: widths.append(a.shape[1]) or partition(a, *args, **named))
    found = se._nearest(3)[0](ids, units, ids, units, True)
    assert len(widths) > 10 and max(widths) < 200
    scores = (units @ units.T).round(12)
    for q in np.flatnonzero(ids != 7):
        want = sorted((-scores[q, c], ids[c]) for c in range(900) if ids[c] != ids[q])[:3]
        assert found["neighbor_id"][found["vec_id"] == ids[q]].tolist() == [c for _, c in want]


def test_a_vector_is_measured_once_not_for_each_of_its_numbers(spark):
    # Small vectors made up for the test; those without a direction are left out, a repeated id is kept.
    rows = [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (None, [0.0, -2.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, []), (6, [math.inf, 1.0])]
    units = se._unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding").select("vec_id", "unit")
    assert sorted(map(tuple, units.collect()), key=str) == [(1, [0.6, 0.8]), (1, [0.6, 0.8]), (None, [0.0, -1.0])]
    # A lambda runs for every number: no measuring of the whole vector may stand in it.
    plan = units._jdf.queryExecution().optimizedPlan().toString()
    assert "/ lambda" in plan and "/ SQRT" not in plan


def test_embeddings_are_unit_vectors(spark):
    docs = ca.build_search_documents(Tables(spark, os.path.join(data_root(), "sf0.01")).dictionary_files())
    rows = se.embed_documents(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert len(r.embedding) == se.EMBEDDING_WIDTH
        assert abs(math.sqrt(sum(x * x for x in r.embedding)) - 1) < 1e-5


def test_embedding_depends_only_on_the_document(spark):
    docs = ca.build_search_documents(Tables(spark, os.path.join(data_root(), "sf0.01")).dictionary_files())
    some = sorted(r.id for r in docs.select("id").collect())[:3]
    alone = {r.id: r.embedding for r in se.embed_documents(docs.filter(F.col("id").isin(some))).collect()}
    together = {r.id: r.embedding for r in se.embed_documents(docs).collect()}
    assert set(alone) == set(some) and all(together[i] == v for i, v in alone.items())
    one = docs.filter(F.col("id") == some[0])
    twin = one.withColumn("id", F.concat(F.col("id"), F.lit("-copy")))
    pair = {r.id: r.embedding for r in se.embed_documents(one.unionByName(twin)).collect()}
    assert pair[some[0]] == pair[some[0] + "-copy"]


def test_document_without_tokens_embeds_as_zero(spark):
    # A made-up document whose text has no letters or digits.
    docs = spark.createDataFrame([("blank", "-- ..", "", "", "", "", "")], ", ".join(
        f"{c} string" for c in ["id", *se.SEARCH_FIELDS]))
    (row,) = se.embed_documents(docs).collect()
    assert row.id == "blank" and len(row.embedding) == se.EMBEDDING_WIDTH and not any(row.embedding)


def test_documents_are_found_by_supplied_vectors(spark):
    docs = ca.build_search_documents(Tables(spark, os.path.join(data_root(), "sf0.01")).dictionary_files())
    stored = se.embed_documents(docs).persist()
    ids = sorted(r.id for r in stored.select("id").collect())
    # The same text under a greater id ties with the original, which comes first.
    twin = stored.where(F.col("id") == ids[0]).withColumn("id", F.lit("\U0010ffff-copy"))
    queries = stored.where(F.col("id").isin(ids[:3])).withColumnRenamed("id", "query_id")
    got = se.search_by_vector(stored.unionByName(twin), queries, k=2).collect()
    assert {r.query_id: r.id for r in got if r.rank == 1} == {i: i for i in ids[:3]}
    assert [r.id for r in got if r.query_id == ids[0] and r.rank == 2] == ["\U0010ffff-copy"]
    assert all(abs(r.score - 1) < 1e-6 for r in got if r.rank == 1)


def test_supplied_vectors_match_brute_force(spark, monkeypatch):
    # Vectors made up for the test; blocks of four queries force several passes.
    monkeypatch.setattr(se, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(3)
    stored, asked = rng.normal(size=(80, 6)), rng.normal(size=(10, 6))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(stored)] + [(80, None), (81, [0.0] * 6)], "id long, embedding array<double>")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(asked)] + [(10, None)], "query_id int, embedding array<double>")
    sims = (asked / np.linalg.norm(asked, axis=1, keepdims=True)) @ (stored / np.linalg.norm(stored, axis=1, keepdims=True)).T
    got = {(r.query_id, r.rank): r.id for r in se.search_by_vector(vectors.repartition(3), queries, k=7).collect()}
    assert got == {(q, n + 1): c for q in range(10) for n, c in enumerate(np.argsort(-sims[q])[:7])}
    assert se.search_by_vector(vectors, queries.limit(0)).count() == 0
