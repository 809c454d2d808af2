"""Periodic runs against a search over all periods and places, on made-up word sequences."""

from __future__ import annotations

import random

import numpy as np

from bizlens.llm.periodic_runs import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Compares the words with themselves at every distance."""
    codes = np.unique(np.array(words, object).astype(str), return_inverse=True)[1] if words else np.zeros(0, int)
    found = []
    for period in range(1, len(codes) // 4 + 1):
        equal = np.concatenate(([False], codes[period:] == codes[:-period], [False]))
        edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] + period >= max(6, 4 * period)]:
            run = codes[start: end + period]
            if not any((run[p:] == run[:-p]).all() for p in range(1, period)):
                found.append((int(start), len(run), period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences() -> list[list[str]]:
    """Random texts of few words, many of them periodic in parts."""
    draw = random.Random(5)
    texts = []
    for _ in range(300):
        words: list[str] = []
        variety = draw.choice([1, 2, 3, 40])
        for _ in range(draw.randint(1, 9)):
            part = [f"w{draw.randrange(variety)}é" for _ in range(draw.choice([1, 2, 3, 4, 5, 8, 9, 17, 33]))]
            words += (part * 9)[: draw.randint(1, 8 * len(part))]
        texts.append(words)
    return texts


def test_runs_and_collapsed_texts_match_all_periods(spark):
    texts = sequences() + [["same"] * 5000, ["a", "b", "c"] * 3000 + ["end"]]
    rows = [(i, " \n"[i % 2].join(words) + " " * (i % 3), "kept") for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    total = 0
    for i, words in enumerate(texts):
        want = all_runs(words) if i < 300 else [(0, 5000, 1)] if i == 300 else [(0, 9000, 3)]
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == want
        assert found[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i].n_words == len(words)
        total += len(want)
    assert total > 300


def test_texts_without_words_have_no_runs(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, " \n\t "), (1, "")], "doc_id long, text string")
    found = periodic_runs(docs).collect()
    assert [(r.n_words, r.runs, r.collapsed_text) for r in found] == [(0, [], "")] * 4
    assert periodic_runs(docs.limit(0)).count() == 0
