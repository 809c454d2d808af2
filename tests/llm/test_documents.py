"""Document operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from bizlens.llm import near_duplicates, quality_rules, repeated_passages, sharding

from .texts import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def simhash(text: str | None) -> int:
    found = [w.encode().lower() for w in WORD.findall(text or "")]
    size = min(4, len(found))
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i: i + size]), 42) for i in range(len(found) - size + 1)] if found else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: list[int], distance: int) -> list[int]:
    """Position of the first fingerprint that each one reaches."""
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = documents()
    prints = [simhash(row[1]) for row in rows]
    groups = components(prints, 4)
    smallest = defaultdict(lambda: 1 << 60)
    for row, group in zip(rows, groups):
        if row[0] is not None:
            smallest[group] = min(smallest[group], row[0])
    want = Counter((row[0], f"{p:016x}", smallest[g]) for row, p, g in zip(rows, prints, groups))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_vantage_trees_lose_no_link(spark, monkeypatch, distance):
    monkeypatch.setattr(near_duplicates, "SHARD_ROWS", 60)
    monkeypatch.setattr(near_duplicates, "TASK_ROWS", 50)
    monkeypatch.setattr(near_duplicates, "SCAN_ROWS", 8)
    draw = np.random.default_rng(distance)
    prints = set()
    for base in draw.integers(0, 1 << 63, 150).tolist():
        for _ in range(4):
            prints.add(base)
            for bit in draw.integers(0, 64, 4).tolist():
                base ^= 1 << bit
    # A dense cluster in one section, and the extreme values.
    prints = sorted(prints | {(1 << 63) | i for i in range(200)} | {0, (1 << 64) - 1})
    points = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    at = {p: i for i, p in enumerate(prints)}
    links = near_duplicates.near_links(points, distance).collect()
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = find(at[a % (1 << 64)]), find(at[b % (1 << 64)])
        root[max(x, y)] = min(x, y)
    assert [find(i) for i in range(len(prints))] == components(prints, distance)


def test_repeated_passages_match_all_windows(docs, empty):
    rows, size = documents(), 35
    texts = [WORD.findall(row[1] or "") for row in rows]
    seen = Counter(tuple(t[i: i + size]) for t in texts for i in range(len(t) - size + 1))
    want = Counter()
    for row, text in zip(rows, texts):
        gone = set()
        for i in range(len(text) - size + 1):
            if seen[tuple(text[i: i + size])] > 1:
                gone.update(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(text) if i not in gone)
        want[row[0], len(text), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    cut = repeated_passages.cut_repeated_passages(docs, size)
    assert set(cut.columns) == set(docs.columns) | {"n_removed"}
    got = Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(" ".join(WORD.findall(r.text or "")).encode()).hexdigest()) for r in cut.collect())
    assert got == want and sum(n for (_, _, n, _), _ in want.items()) > 0
    assert repeated_passages.cut_repeated_passages(empty).count() == 0


def test_cutting_keeps_other_white_space():
    assert repeated_passages.cut_words("a  b\nc\td ", np.array([False, True, True, False])) == "a  d "


def test_difference_covers_pick_both_ends_of_any_shift():
    for period, cover in repeated_passages.DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_quality_measures_and_verdicts(docs, empty):
    got = {(r.doc_id, r.n_words): r for r in quality_rules.judge_quality(docs).collect()}
    for row in documents():
        text = row[1] or ""
        found = WORD.findall(text)
        triples = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i, t in enumerate(zip(found, found[1:], found[2:])) if triples[t] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = got[row[0], len(found)]
        assert (r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(found) < 50 or 2 * len(repeated) > len(found))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(empty).count() == 0


def test_only_hosts_with_enough_evidence_fail(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "short"
    rows = [(i, good, f"good{i % 20}") for i in range(400)] + [(1000 + i, bad, "spam") for i in range(100)] + [
        (2000, good, "spam"), (3000, bad, "new"), (3001, good, "new"), (4000, good, None)]
    kept = {r.doc_id for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(400)) | {3001, 4000}


def test_one_large_bad_host_condemns_no_other(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good, f"good{i % 30}") for i in range(600)] + [(1000 + i, "short", "spam") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality_rules.judge_quality(docs)
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(600))
    # The prior, calculated directly: each host's rate counts once.
    rates = np.array([1.0] + [0.0] * 30)
    sizes = np.array([900] + [20] * 30)
    mean = rates.mean()
    between = rates.var() - mean * (1 - mean) * (1 / sizes).mean()
    weight = mean * (1 - mean) / between - 1
    want = dict(zip(["spam", *(f"good{i}" for i in range(30))], (rates * sizes + weight * mean) / (sizes + weight)))
    found = {r.source: r.host_failure_rate for r in judged.join(docs, "doc_id").select("source", "host_failure_rate").distinct().collect()}
    assert found == pytest.approx(want)


def test_quality_filter_judges_rows_whatever_their_ids(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good, "host", "good") for i in range(20)] + [(1, "short", "host", "bad"), (None, "short", "host", "bad"), (None, good, "host", "null")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert Counter(r.lang for r in kept.collect()) == {"good": 20, "null": 1}


def test_shards_are_balanced_and_gapless(docs, empty):
    placed = sharding.assign_shards(docs, 7)
    assert set(placed.columns) == set(docs.columns) | {"slot"}
    by_shard = defaultdict(list)
    for r in placed.collect():
        by_shard[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    sizes = [len(by_shard[s]) for s in range(7)]
    assert sum(sizes) == len(documents()) and max(sizes) - min(sizes) <= 1
    assert sharding.assign_shards(empty, 7).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0)


def test_a_further_shard_moves_few_rows_when_bounds_are_loose(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = dict(sharding.assign_shards(ids, 10, slack=0.25).select("doc_id", "shard").collect())
    after = dict(sharding.assign_shards(ids, 11, slack=0.25).select("doc_id", "shard").collect())
    assert max(Counter(after.values()).values()) <= 1.25 * 20_000 / 11 + 1
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)
