"""Name search against the distances of all pairs, on made-up names."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from bizlens.operators.name_search import _within, match_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_nearest_name_within_two_errors_is_found(spark):
    draw = random.Random(8)

    def text(least, most):
        return "".join(draw.choice("abc株é𠮷") for _ in range(draw.randint(least, most)))

    names = [text(1, 7) for _ in range(150)] + ["  ＡＢＣ　", "abc", "", "a" * 40]
    accounts = [(i, name) for i, name in enumerate(names)] + [(500, None)]
    searches = [(i, text(0, 8)) for i in range(150)] + [(900, "a" * 39 + "b"), (901, "a" * 37), (902, None), (903, "abc"), (903, "abc")]
    compared = {i: "abc" if "Ａ" in name else name for i, name in accounts if name is not None}
    want = []
    for search, typed in searches:
        if typed is not None:
            near = {i: distance(typed, name) for i, name in compared.items()}
            best = min(near.values())
            want += [(search, i, d) for i, d in near.items() if d == best <= 2]
    found = match_names(spark.createDataFrame(searches, "search_id long, text string"), spark.createDataFrame(accounts, "customer_id long, company_name string"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert {d for _, _, d in want} == {0, 1, 2}


def test_more_tasks_share_the_shortened_texts_of_more_names(spark):
    def tasks(names):
        rows = spark.range(names).select(F.lpad(F.col("id").cast("string"), 60, "x").alias("name"))
        plan = _within(rows.select(F.col("name").alias("text")), rows, 2)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        return {int(n) for n in re.findall(r"hashpartitioning\(\w+#\d+L?, (\d+)\)", plan)}

    few, many = tasks(10_000), tasks(40_000)
    assert len(few) == len(many) == 1 and 3.9 < many.pop() / few.pop() < 4.1
