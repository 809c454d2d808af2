"""Physical plans: core reports stay in the JVM and read only the columns they use."""

from __future__ import annotations

import os

import pytest

from bizlens.plans import reports

from .conftest import data_root

# Reports that run Python in tasks by design: Unicode normalisation for
# keyword matching and duplicate detection, block products for exact kNN.
USES_PYTHON = {"customer_keyword_search", "product_keyword_search", "customer_duplicate_groups", "vector_search"}
CORE = [
    "query_inventory", "low_stock", "sales_by_customer", "sales_by_category", "sales_by_month",
    "query_customer_orders_summary", "customer_overview", "check_rows", "error_rate_alerts",
    "latency_p95_alerts", "quota_audit", "client_usage_daily", "customer_order_history",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_reports(spark, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root(), "sf0.01")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_latest_snapshot_filter_reaches_the_scan(spark):
    df = reports.inventory_snapshot(spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,ScalarSubquery" in plan


def test_sales_scan_prunes_columns(spark):
    plan = _plan(reports.sales_by_month(spark, os.path.join(data_root(), "sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_orders" in line][0]
    assert "notes" not in scan and "order_number" not in scan


# Reports whose single-partition windows run over small derived lists only:
# distinct snapshot dates, the k best search hits, alerting windows per rule.
SMALL_ORDERED_LISTS = {"snapshot_coverage", "search_documents", "alert_incidents"}


def _report_names():
    import inspect

    return [
        name for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    ]


def _is_partitioned(window: str) -> bool:
    """Whether a window's plan line, [expressions], [partition], [order], has a partition; either of the last two may be missing."""
    depth, groups = 0, []
    for ch in window:
        depth -= ch == "]"
        if depth:
            groups[-1] += ch
        elif ch == "[":
            groups.append("")
        depth += ch == "["
    return len(groups) > 1 and " ASC" not in groups[1] and " DESC" not in groups[1]


def test_window_detection_on_made_up_lines():
    # Plan lines written for the test: windows with and without a partition and an order.
    assert _is_partitioned("[sum(x) windowspecdefinition(a, b ASC) AS s], [a], [b ASC]")
    assert _is_partitioned("[sum(x) windowspecdefinition(a) AS s], [a]")
    assert not _is_partitioned("[lead(d, 1, null) windowspecdefinition(d ASC) AS n], [d ASC]")
    assert not _is_partitioned("[sum(x[0]) windowspecdefinition() AS s]")


@pytest.mark.parametrize("name", _report_names())
def test_windows_are_partitioned(spark, name):
    df = getattr(reports, name)(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    windows = [line.split("Window ", 1)[1] for line in plan.splitlines() if "Window [" in line]
    unpartitioned = [w for w in windows if not _is_partitioned(w)]
    if name not in SMALL_ORDERED_LISTS:
        assert not unpartitioned, unpartitioned


def test_customer_and_month_totals_agree(spark):
    from pyspark.sql import functions as F

    from bizlens.operators import sales
    from bizlens.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root(), "odd"))
    for start, end in [("2026-04-01", "2026-06-15"), ("2024-01-01", "2026-12-31")]:
        by_customer = sales.sales_by_customer(t.orders(), t.customers(), end, start, end, top_n=None)
        by_month = sales.sales_by_month(t.orders(), end, start, end, top_n=None)
        orphans = sales.sales_orders_in_range(t.orders(), F.lit(start).cast("date"), F.lit(end).cast("date")).join(
            t.customers(), "customer_id", "left_anti"
        )
        total = by_customer.agg(F.sum("total_amount")).first()[0] or 0
        lost = orphans.agg(F.sum("total_amount")).first()[0] or 0
        assert total + lost == (by_month.agg(F.sum("total_amount")).first()[0] or 0)
        count = by_customer.agg(F.sum("order_count")).first()[0] + orphans.count()
        assert count == by_month.agg(F.sum("order_count")).first()[0]


@pytest.mark.parametrize("name", ["client_usage_daily", "tool_latency_by_operation", "daily_active_clients_approx",
                                  "apply_log_policy"])
def test_day_reports_ignore_the_session_time_zone(spark, name):
    from bizlens.plans import jobs

    from .compare import normalise

    report = getattr(reports, name, None) or getattr(jobs, name)
    base = os.path.join(data_root(), "sf0.01")

    def run():
        df = report(spark, base)
        days = [c for c in df.columns if c in ("day", "event_date")]
        keep = [c for c in df.columns if c not in ("ts", "ingested_at")]
        return normalise(df.select(*keep).collect()), days

    zone = spark.conf.get("spark.sql.session.timeZone")
    utc, _ = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo, _ = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tokyo == utc


@pytest.mark.parametrize("name", _report_names())
def test_python_only_where_needed(spark, name):
    if name in USES_PYTHON:
        return
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root(), "sf0.01")))
    assert not any(marker in plan for marker in ("PythonUDF", "EvalPython", "InPandas", "MapInArrow")), name
