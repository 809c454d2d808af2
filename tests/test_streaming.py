"""Streaming jobs: stop and restart from the checkpoint, late rows, equality with batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bizlens.operators import monitoring as mo
from bizlens.plans import jobs
from bizlens.sources import store
from bizlens.sources.tables import Tables
from bizlens.streaming import jobs as streams

from .compare import normalise
from .conftest import data_root


def _land(table: str, folder: str, landing: str, start: int, stop: int, parts: int) -> None:
    """Write rows [start, stop) of a stored table, in stored order, as ``parts`` new files."""
    rows = pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet"))
    os.makedirs(landing, exist_ok=True)
    step = max(1, -(-(stop - start) // parts))
    for i, lo in enumerate(range(start, stop, step)):
        pq.write_table(rows.slice(lo, min(step, stop - lo)), os.path.join(landing, f"part-{start + i:05d}.parquet"))


def _count(folder: str, table: str) -> int:
    return pq.read_metadata(os.path.join(data_root(), folder, f"{table}.parquet")).num_rows


@pytest.mark.parametrize("kind", ["error_rate", "cpu", "quota"])
def test_alert_stream_restart_equals_batch(spark, scratch_dir, kind):
    table = "metric_samples" if kind == "cpu" else "service_logs"
    n = _count("sf0.01", table)
    landing = os.path.join(scratch_dir, "landing")
    work = dict(result_root=os.path.join(scratch_dir, "result"), checkpoint=os.path.join(scratch_dir, "ckpt"))
    _land(table, "sf0.01", landing, 0, n // 2, 3)
    first = streams.start_alert_stream(spark, kind, landing, max_files_per_trigger=1, **work)
    first.query.awaitTermination()
    # The stream stops; the rest of the table arrives, and it restarts from its checkpoint.
    _land(table, "sf0.01", landing, n // 2, n, 3)
    second = streams.start_alert_stream(spark, kind, landing, max_files_per_trigger=2, **work)
    second.query.awaitTermination()
    got = streams.alert_result(spark, kind, second.result)
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    want = {"error_rate": lambda: mo.error_rate_alerts(t.logs()), "cpu": lambda: mo.cpu_alerts(t.metrics()),
            "quota": lambda: mo.quota_audit(t.logs())}[kind]()
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_late_row_is_counted(spark, scratch_dir):
    logs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "service_logs.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    work = dict(result_root=os.path.join(scratch_dir, "result"), checkpoint=os.path.join(scratch_dir, "ckpt"))
    early = logs.filter("category = 'AppRequests'").orderBy("ts").limit(50)
    early.write.parquet(os.path.join(landing, "a"))
    streams.start_alert_stream(spark, "error_rate", os.path.join(landing, "*"), **work).query.awaitTermination()
    # A failed request, made up for the test, stamped two days before the newest row, arriving last.
    late = early.orderBy("ts").limit(1).selectExpr(
        "'late-row-for-test' AS log_id", "ts", "ingested_at", "layer", "category", "operation", "client_id",
        "client_ip", "status_code", "false AS success", "duration_ms", "content_length", "message", "dimensions")
    late.write.parquet(os.path.join(landing, "b"))
    run = streams.start_alert_stream(spark, "error_rate", os.path.join(landing, "*"), **work)
    run.query.awaitTermination()
    got = streams.alert_result(spark, "error_rate", run.result)
    want = mo.error_rate_alerts(early.unionByName(late))
    assert normalise(got.collect()) == normalise(want.collect())


def test_log_ingest_restart_has_no_duplicates(spark, scratch_dir):
    n = _count("odd", "service_logs")
    landing = os.path.join(scratch_dir, "landing")
    root, ckpt = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "ckpt")
    _land("service_logs", "odd", landing, 0, n // 3, 2)
    query, _ = streams.start_log_ingest(spark, landing, root, ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    _land("service_logs", "odd", landing, n // 3, n, 3)
    query, writer = streams.start_log_ingest(spark, landing, root, ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    table = writer.table(spark)
    source = spark.read.parquet(os.path.join(data_root(), "odd", "service_logs.parquet"))
    assert table.count() == source.select("log_id").distinct().count()
    assert table.groupBy("log_id").count().filter("count > 1").count() == 0
    assert normalise(table.drop("event_date").collect()) == normalise(source.distinct().collect())


def test_status_stream_keeps_orders_current(spark, scratch_dir):
    n = _count("odd", "order_status_log")
    landing = os.path.join(scratch_dir, "landing")
    t = Tables(spark, os.path.join(data_root(), "odd"))
    args = (t.orders(), os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "ckpt"))
    log = pq.read_table(os.path.join(data_root(), "odd", "order_status_log.parquet"))
    for start, stop in [(0, n // 2), (n // 2, n)]:
        _land("order_status_log", "odd", landing, start, stop, 2)
        run = streams.start_status_stream(spark, landing, *args, max_files_per_trigger=1)
        run.query.awaitTermination()
        # The table is current after each run, not only at the end of the log.
        seen = spark.createDataFrame(log.slice(0, stop).to_pandas(), t.status_log().schema)
        want = jobs.merge_status(t.orders(), jobs.latest_changes(seen.distinct()))
        assert normalise(run.result.table(spark).collect()) == normalise(want.collect())
    # Changes applied again, as after a lost commit, leave everything as it is.
    run.result.apply(jobs.latest_changes(t.status_log().limit(50).distinct()))
    assert normalise(run.result.table(spark).collect()) == normalise(want.collect())


def test_streams_resume_on_a_lasting_target(spark, scratch_dir):
    base = os.path.join(data_root(), "odd")
    for job in (streams.status_changes_stream, streams.log_stream_ingest, streams.error_rate_alerts_stream):
        target = os.path.join(scratch_dir, job.__name__)
        first = normalise(job(spark, base, target).collect())
        assert first and normalise(job(spark, base, target).collect()) == first


def test_new_orders_of_a_stored_month_are_added(spark, scratch_dir):
    orders = Tables(spark, os.path.join(data_root(), "odd")).orders()
    table = streams.OrdersTable(os.path.join(scratch_dir, "orders"))
    for part in (orders.where("order_id % 5 != 0"), orders, orders):
        table.add_orders(part)
        assert normalise(table.table(spark).collect()) == normalise(part.distinct().collect())


def test_small_writes_are_merged_and_hide_nothing(spark, scratch_dir):
    merged = []

    def newest(versions):
        merged.append(versions.select("version").distinct().count())
        last = versions.groupBy("id").agg(F.max("version").alias("version"))
        return versions.join(last, ["id", "version"]).drop("version")

    for value in range(11):
        # Every write replaces id 0 and adds an id of its own.
        store.write_version(spark.createDataFrame([(0, value), (value + 1, value)], "id long, value long"), scratch_dir)
        store.merge_versions(spark, scratch_dir, newest, every=3)
    # Eleven writes are nine and two single ones; nine came from three merged threes.
    assert merged == [3, 3, 3, 3] and len(store.committed_versions(spark, scratch_dir)) == 3
    rows = newest(store.read_all_versions(spark, scratch_dir))
    assert {tuple(r) for r in rows.collect()} == {(0, 10), *((value + 1, value) for value in range(11))}


def test_alert_stream_with_many_batches_merges_its_tables(spark, scratch_dir, monkeypatch):
    # Merge after two writes instead of sixteen, so that a short stream merges often.
    monkeypatch.setattr(store.merge_versions, "__defaults__", (2,))
    landing = os.path.join(scratch_dir, "landing")
    _land("service_logs", "odd", landing, 0, _count("odd", "service_logs"), 5)
    work = dict(result_root=os.path.join(scratch_dir, "result"), checkpoint=os.path.join(scratch_dir, "ckpt"))
    run = streams.start_alert_stream(spark, "quota", landing, max_files_per_trigger=1, **work)
    run.query.awaitTermination()
    assert len(store.committed_versions(spark, f"{work['result_root']}/rows")) == 2
    want = mo.quota_audit(Tables(spark, os.path.join(data_root(), "odd")).logs())
    assert normalise(streams.alert_result(spark, "quota", run.result).collect()) == normalise(want.collect())
