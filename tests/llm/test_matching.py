"""Benchmark, URL list and revisit matching on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from bizlens.llm import decontamination, revisits, url_lists

from .texts import SCHEMA, documents, words


def test_benchmark_passages_are_found_reordered_and_in_other_case(spark):
    item = words(500, 40)
    texts = {
        1: " ".join([*words(1, 200), *item, *words(2, 200)]),
        2: " ".join([*item[20:], *words(3, 30), *item[:20]]).upper().replace(" ", " - "),
        3: " ".join([*words(4, 50), *item[:12], *words(5, 50)]),
        4: None, 5: "", 6: "a " * 5_000, 7: " ".join(words(6, 20_000)),
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")
    suite = spark.createDataFrame([(10, " ".join(item)), (11, "too short"), (12, None), (13, "a " * 30)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.coverage, r.matched_words) for r in decontamination.contaminated(docs, suite).collect())
    assert found == [(1, 10, 1.0, 40), (1, 10, 1.0, 40), (2, 10, 1.0, 40), (6, 13, 1.0, 30)]
    kept = decontamination.remove_contaminated(docs, suite)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 7}
    # Null and repeated ids decide nothing: each row is judged by its own text.
    mixed = spark.createDataFrame([(None, texts[1], "a"), (3, texts[1], "b"), (3, texts[3], "c"), (None, texts[3], "d")], "doc_id long, text string, lang string")
    assert {r.lang for r in decontamination.remove_contaminated(mixed, suite).collect()} == {"c", "d"}
    assert decontamination.contaminated(docs.limit(0), suite).count() == 0
    assert decontamination.contaminated(docs, suite.limit(0)).count() == 0


def tile(item, text, size):
    return decontamination.tiles(np.array(item, np.uint64), np.array(text, np.uint64), np.zeros(len(text), bool), size)


def test_tiles_never_overlap_and_take_the_longest_first():
    # Two runs share item words 4 to 7; the shorter one keeps its free part.
    item = list(range(1, 15))
    text = [*item[:8], *[0] * 92, *item[4:]]
    assert tile(item, text, 3) == [(10, 4, 100), (4, 0, 0)]
    assert tile(item, text, 5) == [(10, 4, 100)]


def plain_tiles(item, text, size):
    """Greedy tiling by comparing every pair of places for every tile."""
    in_item, in_text, chosen = set(), set(), []
    while True:
        best = (size - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                k = 0
                while i + k < len(item) and j + k < len(text) and item[i + k] == text[j + k] and i + k not in in_item and j + k not in in_text:
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        length, i, j = best
        if length < size:
            return chosen
        chosen.append(best)
        in_item.update(range(i, i + length))
        in_text.update(range(j, j + length))


def test_tiles_equal_those_of_plain_comparison():
    draw = random.Random(5)
    for case in range(150):
        kinds = draw.choice([1, 2, 3, 6])
        item, text = ([draw.randint(1, kinds) for _ in range(draw.randint(0, 30))] for _ in range(2))
        size = draw.randint(2, 4)
        assert tile(item, text, size) == plain_tiles(item, text, size), (item, text, size)


def test_matches_equal_those_of_plain_comparison():
    draw = random.Random(6)
    for case in range(60):
        texts = [[draw.choice("abcd") for _ in range(draw.randint(0, 40))] for _ in range(6)]
        suite = decontamination.Suite([(n, " ".join(t)) for n, t in enumerate(texts[1:])], 3)
        got = {m[0]: m[2:] for m in suite.matches(" ".join(texts[0]), 0.5)}
        want = {}
        for n, item in enumerate(texts[1:]):
            chosen = plain_tiles(item, texts[0], 3)
            covered = sum(t[0] for t in chosen)
            if covered and covered >= 0.5 * len(item):
                want[n] = (covered, chosen[0][0], sorted([j, j + length] for length, _, j in chosen))
        assert got == want


def test_repeated_words_need_memory_in_proportion_to_the_text():
    suite = decontamination.Suite([(1, "a " * 3_000)], 5)
    text = "a " * 300_000
    tracemalloc.start()
    try:
        assert [m[:4] for m in suite.matches(text, 0.6)] == [(1, 1.0, 3_000, 3_000)]
        assert tracemalloc.get_traced_memory()[1] < 300 * len(text)
    finally:
        tracemalloc.stop()


def test_benchmark_with_extra_columns_and_odd_documents(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    suite = docs.where("doc_id = 7").select(F.lit("x").alias("item_id"), "text", "places")
    assert {r.doc_id for r in decontamination.contaminated(docs, suite).collect()} == {7}


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n, hours=hour)


def test_urls_are_checked_against_the_list_of_their_day(spark):
    entries = [("Example.org", day(2), True), ("example.org", day(5), False), ("news.example.com/ads", day(1), True),
               ("tied.net", day(1), True), ("tied.net", day(1), False), (None, day(1), True), ("late.org", None, True)]
    captures = [
        (1, "http://www.example.org/a", day(1)), (2, "http://www.example.org/a", day(2)), (3, "https://EXAMPLE.org:443", day(4, 23)),
        (4, "http://example.org", day(5)), (5, "http://news.example.com/ads/1?x=/y", day(400)), (6, "http://news.example.com/adsense", day(9)),
        (7, "http://notexample.org", day(3)), (8, "http://tied.net/", day(1)), (9, None, day(3)), (10, "http://example.org", None),
        (11, "", day(3)), (2, "http://www.example.org/a", day(2)), (None, "http://user@sub.example.org./", day(3)),
    ]
    schema = "record_id long, url string, fetched_at timestamp, blocked string, key int"
    captures = spark.createDataFrame([(*c, "clash", 1) for c in captures], schema)
    entries = spark.createDataFrame(entries, "pattern string, changed_at timestamp, listed boolean")
    checked = url_lists.check_urls(captures, entries)
    got = sorted(((r.record_id or 0, r.blocked) for r in checked.collect()), key=str)
    want = [(1, False), (2, True), (2, True), (3, True), (4, False), (5, True), (6, False), (7, False), (8, True), (9, None), (10, None), (11, False), (0, True)]
    assert got == sorted(want, key=str)
    assert url_lists.check_urls(captures.limit(0), entries).count() == 0
    assert checked.where("record_id = 5").first().listed_as == ["news.example.com/ads"]
    assert url_lists.check_urls(captures, entries.limit(0)).where("blocked").count() == 0


def test_case_counts_in_the_path_of_a_pattern_only(spark):
    entries = spark.createDataFrame([("Example.com/Docs", day(1), True)], "pattern string, changed_at timestamp, listed boolean")
    urls = ["http://example.com/Docs/1", "http://EXAMPLE.com/Docs", "http://example.com/docs/1"]
    captures = spark.createDataFrame([(url, day(2)) for url in urls], "url string, fetched_at timestamp")
    checked = {r.url: (r.blocked, r.listed_as) for r in url_lists.check_urls(captures, entries).collect()}
    listed = (True, ["example.com/Docs"])
    assert checked == dict(zip(urls, [listed, listed, (False, [])]))


def test_entries_may_be_written_as_urls(spark):
    entries = ["example.com/ads/", "http://Site.org/", "https://user@shop.net:443//Deals//x", "*.wild.com", "//bare.io", "one.org/?id=3", " padded.org ", "dot.org."]
    table = spark.createDataFrame([(e, day(1), True) for e in entries], "pattern string, changed_at timestamp, listed boolean")
    blocked = ["http://example.com/ads/1", "https://www.site.org/a", "http://shop.net/Deals/x/y", "http://a.wild.com", "http://bare.io/", "http://padded.org", "http://dot.org/z"]
    free = ["http://example.com/adsense", "http://example.com/", "http://shop.net/deals/x", "http://one.org/", "http://one.org/?id=3"]
    captures = spark.createDataFrame([(url, day(2)) for url in blocked + free], "url string, fetched_at timestamp")
    assert {r.url for r in url_lists.check_urls(captures, table).where("blocked").collect()} == set(blocked)


def test_a_host_crawled_in_one_go_is_checked_in_many_places(spark):
    # Listed again every day, off the list for day 5 only.
    entries = [("example.com", day(n), n != 5) for n in range(1, 9)]
    entries = spark.createDataFrame(entries, "pattern string, changed_at timestamp, listed boolean")
    intervals = url_lists.validity_intervals(entries).orderBy("since").select(F.dayofyear("since"), F.dayofyear("until"), "listed")
    assert [tuple(r) for r in intervals.collect()] == [(2, 6, True), (6, 7, False), (7, None, True)]
    captures = spark.createDataFrame([(f"http://example.com/{i}", day(4 + i % 3)) for i in range(300)], "url string, fetched_at timestamp")
    checked = url_lists.check_urls(captures, entries)
    assert checked.where("blocked").count() == 200
    # Windows hold a pattern's entries, never the captures of a host.
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("[pattern#" in line and "url#" not in line and "slice" not in line for line in windows)


def test_revisits_take_the_latest_earlier_response(spark):
    def headers(**values):
        return [(k.replace("_", "-"), v) for k, v in values.items()]

    rows = [
        (1, "http://www.a.org/x/", day(1), 200, headers(ETag='"1"', Content_Length="10", Server="old")),
        (2, "https://A.org/x#top", day(2), 304, headers(etag='W/"1"', Content_Length="0", SERVER="new", Age="3")),
        (3, "http://a.org/x", day(3), 200, headers(ETag='"2"', Last_Modified="Mon")),
        (4, "http://a.org/x", day(3), 304, headers(ETag='"1"')),
        (5, "http://a.org/x", day(40), 304, headers(ETag='"1"')),
        (6, "http://a.org/x", day(41), 304, headers(Last_Modified="Mon")),
        (7, "http://a.org/x", day(42), 304, None),
        (8, "http://a.org/y", day(42), 304, headers(ETag='"1"')),
        (9, None, day(42), 304, None), (10, "http://a.org/x", None, 304, None), (11, "http://a.org/x", day(50), None, None),
        (7, "http://a.org/x", day(42), 304, None),
    ]
    schema = f"record_id long, url string, fetched_at timestamp, status int, headers {revisits.HEADERS}, event string"
    captures = spark.createDataFrame([(*r, "clash") for r in rows], schema)
    result = revisits.resolve_revisits(captures).collect()
    got = sorted((r.record_id, r.outcome, r.response_id) for r in result if r.record_id != 5)
    assert got == [(2, "resolved", 1), (4, "resolved", 1), (6, "resolved", 3), (7, "resolved", 3), (7, "resolved", 3),
                   (8, "no response", None), (9, "no response", None), (10, "no response", None)]
    assert [(r.outcome, r.headers) for r in result if r.record_id == 5] == [("changed", None)]
    (merged,) = [r.headers for r in result if r.record_id == 2]
    assert {(h.name.lower(), h.value) for h in merged} == {("content-length", "10"), ("etag", 'W/"1"'), ("server", "new"), ("age", "3")}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = ["HTTP://WWW2.Example.org:80/A/?b=1#c", "https://example.org/A/?b=1", "example.org", "http://example.org/", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(revisits.canonical_url(F.col("u"))).collect()]
    assert got == ["example.org/A/?b=1", "example.org/A/?b=1", "example.org", "example.org", None]
