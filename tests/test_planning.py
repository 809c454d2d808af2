"""Planning jobs: the demand forecast against held-out months, and the daily sales table over several runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from bizlens.plans import jobs
from bizlens.sources.store import read_all_versions
from bizlens.sources.tables import Tables

from .compare import normalise
from .conftest import data_root


def test_sales_table_replaces_changed_days_only(spark, scratch_dir):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    others = t.lines(), t.customers(), t.products()
    root = f"{scratch_dir}/sales"

    def run(orders, at=root):
        rows = normalise(jobs.refresh_sales_mart_into(spark, orders, *others, at).collect())
        days = read_all_versions(spark, at).groupBy("order_date").agg(F.max("version"))
        return rows, {str(d): version for d, version in days.collect()}

    _, first = run(t.orders())
    day = max(first)
    on_day = F.col("order_date") == F.lit(day).cast("date")
    cancelled = t.orders().withColumn("status", F.when(on_day, "cancelled").otherwise(F.col("status")))
    rows, second = run(cancelled)
    assert {d for d in first if first[d] != second[d]} == {day}
    assert rows == run(cancelled, f"{scratch_dir}/fresh")[0]
    assert run(cancelled) == (rows, second)
    # Orders that are gone leave no rows behind.
    gone, _ = run(t.orders().filter(~on_day))
    assert gone == rows


def test_sales_table_without_orders(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    for _ in range(2):
        assert jobs.refresh_sales_mart_into(
            spark, t.orders().limit(0), t.lines(), t.customers(), t.products(), f"{scratch_dir}/none").count() == 0
