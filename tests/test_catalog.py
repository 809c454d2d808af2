"""Dictionary jobs compared with plain-Python parsing of the same files."""

from __future__ import annotations

import json
import os
from collections import deque

import pyarrow.parquet as pq
import pytest

from bizlens.operators import catalog as ca
from bizlens.sources.tables import Tables

from .conftest import data_root


def _files(folder):
    return pq.read_table(os.path.join(data_root(), folder, "dictionary_files.parquet")).to_pylist()


def _entries(folder):
    out = []
    for f in _files(folder):
        try:
            doc = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("tables"), list):
            continue
        for i, e in enumerate(doc["tables"]):
            name = e.get("name") or e.get("table_name") if isinstance(e, dict) else None
            if name:
                out.append((f, i, name, e))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_read_dictionary(spark, folder):
    got = ca.read_dictionary(Tables(spark, os.path.join(data_root(), folder)).dictionary_files()).collect()
    want = {
        (f["file_name"], i, name, e.get("display_name"), e.get("description"), e.get("business_context"),
         len(e.get("columns") or []))
        for f, i, name, e in _entries(folder)
    }
    assert {(r.file_name, r.entry_index, r.name, r.display_name, r.description, r.business_context,
             r.column_count) for r in got} == want
    for r in got:
        assert json.loads(r.entry_json) == next(e for f, i, n, e in _entries(folder)
                                                if f["file_name"] == r.file_name and i == r.entry_index)


def _document(e):
    def line_column(c):
        return f"{c.get('name') or ''} ({c.get('type') or ''}): {c.get('description') or ''}"

    def line_rel(r):
        return f"{r.get('to_table') or r.get('related_table') or ''} - {r.get('description') or ''}"

    def line_query(q):
        if isinstance(q, str):
            return q
        return f"{q.get('description') or ''}: {q.get('sql_pattern') or q.get('example_natural_language') or ''}"

    cols = e.get("columns") or []
    return (
        e.get("display_name") or "", e.get("description") or "", e.get("business_context") or "",
        any(c.get("is_pii") is True for c in cols),
        "\n".join(map(line_column, cols)),
        "\n".join(map(line_rel, e.get("relationships") or [])),
        "\n".join(map(line_query, e.get("common_queries") or [])),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_build_search_documents(spark, folder):
    got = ca.build_search_documents(Tables(spark, os.path.join(data_root(), folder)).dictionary_files()).collect()
    best = {}
    for f, i, name, e in _entries(folder):
        rank = (f["modified_at"], f["file_name"], i)
        if name not in best or rank > best[name][0]:
            best[name] = (rank, e)
    want = {name: _document(e) for name, (rank, e) in best.items()}
    assert {r.id: (r.display_name, r.description, r.business_context, r.has_pii, r.column_names_text,
                   r.relationships_text, r.common_queries_text) for r in got} == want
    for r in got:
        assert json.loads(r.full_content) == best[r.id][1]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_pii_column_inventory(spark, folder):
    got = ca.pii_column_inventory(Tables(spark, os.path.join(data_root(), folder)).dictionary_files()).collect()
    want = {}
    for f, i, name, e in _entries(folder):
        cols = e.get("columns") or []
        flagged = {c.get("name") for c in cols if c.get("is_pii") is True}
        listed = set(e.get("pii_fields") or [])
        names = {c.get("name") for c in cols}
        for col in (flagged | listed) - {None}:
            key = (f["file_name"], name, col)
            old = want.get(key, (False, False, False))
            want[key] = (old[0] or col in flagged, old[1] or col in listed, old[2] or col in names)
    assert {(r.file_name, r.table_name, r.column_name): (r.by_flag, r.by_list, r.documented) for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_dictionary_join_paths(spark, folder):
    got = ca.dictionary_join_paths(Tables(spark, os.path.join(data_root(), folder)).dictionary_files()).collect()
    graph, names = {}, set()
    for f, i, name, e in _entries(folder):
        names.add(name)
        for r in e.get("relationships") or []:
            target = r.get("to_table") or r.get("related_table")
            if target:
                graph.setdefault(name, set()).add(target)
                graph.setdefault(target, set()).add(name)
    want = {}
    for target in ca.BUSINESS_TABLE_NAMES:
        dist = {target: 0}
        queue = deque([target])
        while queue:
            node = queue.popleft()
            for nxt in graph.get(node, ()):
                if nxt not in dist:
                    dist[nxt] = dist[node] + 1
                    queue.append(nxt)
        for node, hops in dist.items():
            if node in names and node != target:
                want[(node, target)] = hops
    assert {(r.table_name, r.target_table): r.hops for r in got} == want


def test_get_metadata_defaults(spark):
    # Made-up dictionary bodies: one entry per accepted name key, one nameless, one invalid file.
    files = spark.createDataFrame(
        [
            ("a.json", "2025-01-01 00:00:00", json.dumps({"tables": [{"name": "x"}, {"table_name": "y", "name": ""},
                                                                     {"display_name": "nameless"}],
                                                          "entity_relationships": {"key_joins": []}})),
            ("b.json", "2025-01-02 00:00:00", '{"tables": [{"name": "z"'),
        ],
        "file_name string, modified_at string, body string",
    ).selectExpr("file_name", "CAST(modified_at AS TIMESTAMP) AS modified_at", "body")
    meta = ca.get_metadata(files)
    rows = {r.name: r for r in meta.tables.collect()}
    assert set(rows) == {"x", "y"}
    assert rows["x"].relationships == "[]" and rows["x"].display_name == "" and rows["x"].source == "local_dictionary"
    assert [r.file_name for r in meta.entity_relationships.collect()] == ["a.json"]
    assert [r.file_name for r in ca.invalid_files(files).collect()] == ["b.json"]


def test_get_metadata_answers_queries_with_search_hits(spark):
    files = Tables(spark, os.path.join(data_root(), "sf0.01")).dictionary_files()
    hits = ca.get_metadata(files, query="在庫 snapshot").tables.collect()
    assert hits and all(r.source == "search" for r in hits) and hits[0].rank == 1
    fallback = ca.get_metadata(files, query="zzzz-no-such-term").tables
    assert fallback.count() == ca.read_dictionary(files).count()
    one = ca.get_metadata(files, table_name="orders").tables.collect()
    assert [r.name for r in one] == ["orders"] and json.loads(one[0].columns)
