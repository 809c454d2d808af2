"""Write jobs: counts add up, reruns replace rather than append, stops resume cleanly."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bizlens.operators import catalog as ca
from bizlens.operators import monitoring as mo
from bizlens.operators import quality as qu
from bizlens.plans import jobs
from bizlens.sources import store
from bizlens.sources.tables import Tables

from .compare import normalise
from .conftest import data_root


def test_ingest_counts_and_rerun(spark, scratch_dir):
    base = os.path.join(data_root(), "odd")
    out = os.path.join(scratch_dir, "ingest")
    first_version, first = jobs.ingest_business_tables_into(spark, base, out)
    second_version, second = jobs.ingest_business_tables_into(spark, base, out)
    assert first_version != second_version
    assert normalise(first.collect()) == normalise(second.collect())
    for r in first.collect():
        assert r.rows_read == r.repeats_dropped + r.rows_quarantined + r.rows_written
        table = Tables(spark, base).load(r.table_name)
        assert r.rows_read == table.count()
        assert r.rows_read - r.repeats_dropped == table.distinct().count()
        written = spark.read.parquet(f"{second_version}/{r.table_name}")
        assert r.rows_written == written.filter("quality = 'clean'").count()
        assert r.rows_quarantined == written.filter("quality = 'quarantined'").count()
    assert store.latest_version(spark, out) == second_version
    # Quarantined rows are exactly those the row checks report.
    tables = {name: Tables(spark, base).load(name) for name in ["order_lines"]}
    flagged = {int(r.row_key) for r in qu.check_rows(tables).collect()}
    quarantined = {r.item_id for r in spark.read.parquet(f"{second_version}/order_lines")
                   .filter("quality = 'quarantined'").select("item_id").collect()}
    assert flagged == quarantined
    clean = jobs.clean_table(spark, out, "stock_snapshots")
    assert clean.filter("quantity_available != quantity_on_hand - quantity_reserved").count() == 0


def test_nightly_load_resume_and_reload(spark, scratch_dir):
    stock = Tables(spark, os.path.join(data_root(), "odd")).stock()
    root = os.path.join(scratch_dir, "stock")
    days = sorted(r[0].isoformat() for r in stock.select("snapshot_date").distinct().collect())
    for day in days[:3]:
        jobs.load_stock_day(stock, root, day)
    # The job stopped after three dates; a resumed run loads the rest, a full rerun replaces all.
    resumed = jobs.nightly_stock_load_into(spark, stock, root, resume=True)
    rerun = jobs.nightly_stock_load_into(spark, stock, root, resume=False)
    want = stock.distinct().withColumn("quantity_available", F.col("quantity_on_hand") - F.col("quantity_reserved"))
    for table in (resumed, rerun):
        assert normalise(table.select(*want.columns).collect()) == normalise(want.collect())


def test_upsert_is_idempotent_and_empty_batch_changes_nothing(spark, scratch_dir):
    files = Tables(spark, os.path.join(data_root(), "sf0.01")).dictionary_files()
    docs = ca.build_search_documents(files)
    root = os.path.join(scratch_dir, "index")
    once = jobs.upsert_into_index(spark, root, docs)
    twice = jobs.upsert_into_index(spark, root, docs)
    assert normalise(once.index.collect()) == normalise(twice.index.collect())
    empty = jobs.upsert_into_index(spark, root, docs.limit(0))
    assert normalise(empty.index.collect()) == normalise(twice.index.collect())
    # A made-up document with an empty id is rejected and counted as failed.
    bad = docs.limit(1).withColumn("id", F.lit(""))
    result = jobs.upsert_into_index(spark, root, bad)
    assert result.counts.first().asDict() == {"succeeded": 0, "failed": 1}
    assert result.index.count() == docs.count()


def test_refresh_counts_add_up(spark, scratch_dir):
    files = Tables(spark, os.path.join(data_root(), "sf0.1")).dictionary_files()
    counts, result = jobs.refresh_search_index_into(spark, files, os.path.join(scratch_dir, "index"))
    row = counts.first()
    assert row.documents_built == row.documents_succeeded + row.documents_failed
    assert row.files_read == files.count()
    assert result.index.count() == ca.build_search_documents(files).count()
    invalid = skipped = named = 0
    for body in pq.read_table(os.path.join(data_root(), "sf0.1", "dictionary_files.parquet")).column("body").to_pylist():
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            invalid += 1
            continue
        for entry in doc.get("tables") if isinstance(doc.get("tables"), list) else []:
            has_name = isinstance(entry, dict) and bool(entry.get("name") or entry.get("table_name"))
            named += has_name
            skipped += not has_name
    assert (row.files_invalid, row.entries_skipped, row.documents_built) == (invalid, skipped, named)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_clients_within_five_percent(spark, folder):
    logs = Tables(spark, os.path.join(data_root(), folder)).logs()
    exact = {r.day: r.n for r in logs.groupBy(F.to_date("ts").alias("day"))
             .agg(F.count_distinct(mo.client_key(logs)).alias("n")).collect()}
    approx = {r.day: r.approx_clients for r in mo.daily_active_clients_approx(logs).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_p95_rank_tolerance(spark, folder):
    logs = Tables(spark, os.path.join(data_root(), folder)).logs()
    approx = {r.window_start: r for r in mo.latency_p95_alerts_approx(logs).collect()}
    durations = {}
    for r in mo.gateway_durations(logs).select(F.window("ts", "5 minutes").start.alias("s"), "duration_ms").collect():
        durations.setdefault(r.s, []).append(r.duration_ms)
    assert approx.keys() == durations.keys()
    for start, values in durations.items():
        values.sort()
        n = len(values)
        row = approx[start]
        assert row.requests == n and row.p95_ms in values
        positions = [i + 1 for i, v in enumerate(values) if v == row.p95_ms]
        target, slack = math.ceil(0.95 * n), math.ceil(0.01 * n)
        assert any(abs(p - target) <= slack for p in positions)
        assert row.alert == (row.p95_ms > 5000)


@pytest.mark.parametrize("job", [
    jobs.ingest_business_tables, jobs.nightly_stock_load, jobs.mask_pii, jobs.apply_status_changes,
    jobs.apply_log_policy, jobs.read_dictionary, jobs.refresh_search_index], ids=lambda job: job.__name__)
def test_second_run_on_the_same_target_replaces_the_first(spark, scratch_dir, job):
    base = os.path.join(data_root(), "odd")
    first = normalise(job(spark, base, scratch_dir).collect())
    assert first and normalise(job(spark, base, scratch_dir).collect()) == first


def test_corrected_stock_date_replaces_the_old_one(spark, scratch_dir):
    stock = Tables(spark, os.path.join(data_root(), "odd")).stock().where("quantity_on_hand IS NOT NULL")
    day = stock.agg(F.max("snapshot_date")).first()[0]
    jobs.nightly_stock_load_into(spark, stock, scratch_dir)
    # Made up for the test: the newest count was one too low.
    corrected = stock.where(F.col("snapshot_date") == day).withColumn("quantity_on_hand", F.col("quantity_on_hand") + 1)
    stored = jobs.nightly_stock_load_into(spark, corrected, scratch_dir)
    want = stock.where(F.col("snapshot_date") != day).unionByName(corrected).distinct()
    assert normalise(stored.select(*want.columns).collect()) == normalise(want.collect())


def test_sales_table_takes_in_lines_that_arrive_after_their_order(spark, scratch_dir):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    tables = (t.customers(), t.products())
    early = t.lines().where("item_id % 3 = 0")
    jobs.refresh_sales_mart_into(spark, t.orders(), early, *tables, f"{scratch_dir}/mart")
    late = jobs.refresh_sales_mart_into(spark, t.orders(), t.lines(), *tables, f"{scratch_dir}/mart")
    fresh = jobs.refresh_sales_mart_into(spark, t.orders(), t.lines(), *tables, f"{scratch_dir}/fresh")
    assert normalise(late.select(fresh.columns).collect()) == normalise(fresh.collect())
    versions = store.committed_versions(spark, f"{scratch_dir}/mart")
    jobs.refresh_sales_mart_into(spark, t.orders(), t.lines(), *tables, f"{scratch_dir}/mart")
    assert len(versions) == 2 and store.committed_versions(spark, f"{scratch_dir}/mart") == versions
