"""Streaming jobs over service logs, metric samples and the order status log.

Sources are folders (or files) of Parquet read with ``readStream`` in
arrival order. Each job runs with a checkpoint folder, so a stopped job
restarted on the same folders resumes where it stopped, and writes through
an idempotent sink, so a replayed micro-batch never counts twice.

Alert streams keep no state in memory and use no watermark: rows go to a table,
and the alerts of the hours a batch touches are computed anew from it. A row
that arrives days late therefore still counts, as in the batch reports, and
work per batch follows the hours touched, not the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizlens import schemas
from bizlens.functions.time import utc_date
from bizlens.operators import monitoring as mo
from bizlens.plans.jobs import latest_changes, merge_status
from bizlens.session import job_dir
from bizlens.sources import store
from bizlens.sources.tables import Tables, distinct_rows, table_path
from bizlens.streaming.sink import EPOCH, WindowTable, epoch_label, start_stream


def read_stream(
    spark: SparkSession,
    path: str,
    spec: schemas.TableSpec,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a landing folder, or one table file, in arrival order.

    A streaming file source watches a folder; a single table file is read by
    watching its folder with a filter on the file's name.
    """
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if store.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


@dataclass
class StreamRun:
    """A started streaming job and the table it keeps current."""

    query: StreamingQuery
    result: WindowTable | OrdersTable


@dataclass(frozen=True)
class AlertRule:
    """A batch alert rule and the stored rows it needs."""

    spec: schemas.TableSpec
    alerts: Callable[[DataFrame], DataFrame]
    time: str
    columns: tuple[str, ...]
    rows: str = "true"
    # Sliding windows may begin in the hour before the rows they hold.
    slides: bool = False


ALERT_RULES = {
    "error_rate": AlertRule(
        schemas.SERVICE_LOGS, mo.error_rate_alerts, "window_start", ("log_id", "ts", "category", "success"),
        "category = 'AppRequests'"),
    "latency_p95": AlertRule(
        schemas.SERVICE_LOGS, mo.latency_p95_alerts_approx, "window_start", ("log_id", "ts", "category", "duration_ms"),
        "category = 'GatewayLogs'"),
    "cpu": AlertRule(
        schemas.METRICS, mo.cpu_alerts, "window_start", ("ts", "resource_name", "cpu_percent", "memory_percent"),
        "cpu_percent IS NOT NULL", slides=True),
    "quota": AlertRule(
        schemas.SERVICE_LOGS, mo.quota_audit, "period_start",
        ("log_id", "ts", "layer", "client_id", "client_ip", "status_code", "content_length"), "layer = 'gateway'"),
}


def start_alert_stream(
    spark: SparkSession,
    kind: str,
    source: str,
    result_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamRun:
    """Keep the alerts of one rule (error_rate, latency_p95, cpu or quota) current over a source folder.

    Each batch appends its rows to a table, without a shuffle, and applies the
    batch rule to the hours it touches. The rules count copies once, so a
    replayed batch changes nothing.
    """
    rule = ALERT_RULES[kind]
    root, result = f"{result_root}/rows", WindowTable(f"{result_root}/alerts", rule.time)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        added = session.read.parquet(store.write_version(batch.where(rule.rows).select(*rule.columns), root))
        first, last = added.agg(F.min(hour_of("ts")), F.max(hour_of("ts"))).first()
        if first is None:
            return
        reach = int(rule.slides)
        touched = added.select(F.explode(F.sequence(hour_of("ts") - reach, hour_of("ts"))).alias("hour")).distinct()
        needed = touched.select(F.explode(F.sequence("hour", F.col("hour") + reach)).alias("hour")).distinct()
        # The limits reach the scan; the hours between them that the batch leaves alone fall out in the join.
        stored = store.read_all_versions(session, root).where(F.col("ts").between(*(
            F.timestamp_seconds(F.lit(3600 * hour)) for hour in (first - reach, last + reach + 1))))
        rows = stored.withColumn("hour", hour_of("ts")).join(needed, "hour", "left_semi").select(*rule.columns)
        alerts = rule.alerts(rows).withColumn("hour", hour_of(rule.time)).join(touched, "hour", "left_semi")
        result.write(alerts.drop("hour"))
        store.merge_versions(session, root, lambda versions: versions.drop("version").distinct())

    query = start_stream(read_stream(spark, source, rule.spec, max_files_per_trigger), handle, checkpoint, "append", available_now)
    return StreamRun(query, result)


def hour_of(time: str) -> Column:
    """Number of the hour since the epoch."""
    return F.floor(F.unix_seconds(time) / 3600)


def alert_result(spark: SparkSession, kind: str, result: WindowTable) -> DataFrame:
    """Current alert table of a stream, in the batch rule's columns; empty before any row arrived."""
    rule = ALERT_RULES[kind]
    found, empty = result.table(spark), rule.alerts(spark.createDataFrame([], rule.spec.schema))
    return empty if found is None else found.select(*empty.columns)


def run_alert_stream(spark: SparkSession, kind: str, source: str, work: str, **options) -> DataFrame:
    run = start_alert_stream(spark, kind, source, f"{work}/result", f"{work}/checkpoint", **options)
    run.query.awaitTermination()
    return alert_result(spark, kind, run.result)


def error_rate_alerts_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Error-rate alerting over the service-log stream."""
    source = table_path(base_dir, schemas.SERVICE_LOGS.name)
    return run_alert_stream(spark, "error_rate", source, target or job_dir(spark, "error_rate_alerts_stream"))


def latency_p95_alerts_approx(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Approximate p95 latency alerting over the service-log stream, with bounded state."""
    source = table_path(base_dir, schemas.SERVICE_LOGS.name)
    return run_alert_stream(spark, "latency_p95", source, target or job_dir(spark, "latency_p95_alerts_approx"))


def cpu_alerts_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """CPU alerting over the metric-sample stream."""
    source = table_path(base_dir, schemas.METRICS.name)
    return run_alert_stream(spark, "cpu", source, target or job_dir(spark, "cpu_alerts_stream"))


def quota_audit_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Quota and request-size audit over the service-log stream."""
    source = table_path(base_dir, schemas.SERVICE_LOGS.name)
    return run_alert_stream(spark, "quota", source, target or job_dir(spark, "quota_audit_stream"))


# Log ingestion --------------------------------------------------------------

class LogTableWriter:
    """foreachBatch handler that appends only rows whose key the table does not hold yet.

    Copies share their ``ts`` and so their event date: a batch is compared
    only with the partitions of the dates it touches, and only their folders
    are listed. The anti-join against committed rows also makes a replayed
    batch a no-op.
    """

    def __init__(self, root: str, key: tuple[str, ...] = ("log_id",)):
        self.root = root.rstrip("/")
        self.key = key

    def read(self, spark: SparkSession, dates: Iterable[date]) -> DataFrame | None:
        """Stored rows of some dates, or None if there are none."""
        folders = [f"{self.root}/event_date={day.isoformat()}" for day in sorted(dates)]
        folders = [folder for folder in folders if store.list_folders(spark, folder)]
        return spark.read.option("basePath", self.root).parquet(*folders) if folders else None

    def __call__(self, batch: DataFrame, epoch_id: int) -> list[date]:
        """Append the batch's new rows; returns the dates it touches."""
        dated = batch.withColumn("event_date", utc_date("ts"))
        # The batch is read twice (its dates, then its rows) rather than cached:
        # a micro-batch re-reads the same files.
        dates = [r[0] for r in dated.select("event_date").distinct().collect()]
        if not dates:
            return dates
        # Range partitioning on (date, key) keeps copies together for the
        # distinct, gives each task a contiguous run of dates (few files per
        # date partition) and still splits a date that holds most of a batch.
        rows = dated.repartitionByRange("event_date", *self.key).distinct()
        old = self.read(batch.sparkSession, dates)
        keys = ["event_date", *self.key]
        new = rows if old is None else rows.join(old.select(*keys), keys, "left_anti")
        new.withColumn(EPOCH, F.lit(epoch_label(epoch_id))).write.mode("append").partitionBy(
            "event_date", EPOCH
        ).parquet(self.root)
        return dates

    def table(self, spark: SparkSession) -> DataFrame | None:
        """Everything stored, or None before the first row."""
        return spark.read.parquet(self.root).drop(EPOCH) if store.list_folders(spark, self.root) else None


def start_log_ingest(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, LogTableWriter]:
    """Stream service logs into a de-duplicated table partitioned by event date."""
    writer = LogTableWriter(table_root)
    stream = read_stream(spark, source, schemas.SERVICE_LOGS, max_files_per_trigger)
    query = start_stream(stream, writer, checkpoint, "append", available_now)
    return query, writer


def log_stream_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream service logs into a de-duplicated table partitioned by event date."""
    work = target or job_dir(spark, "log_stream_ingest")
    query, writer = start_log_ingest(
        spark, table_path(base_dir, schemas.SERVICE_LOGS.name), f"{work}/logs", f"{work}/checkpoint"
    )
    query.awaitTermination()
    stored = writer.table(spark)
    if stored is None:
        stored = spark.createDataFrame([], schemas.SERVICE_LOGS.schema).withColumn("event_date", utc_date("ts"))
    return stored.select(*schemas.SERVICE_LOGS.schema.fieldNames(), "event_date")


# Order status ---------------------------------------------------------------

class OrdersTable:
    """The orders table, kept current by status changes that are merged when it is read.

    A batch writes only the latest change of each order it names. The greatest
    (changed_at, change_id) counts, so a change that arrives late never
    overrides a newer one, and a replayed batch changes nothing. From time to
    time the stored changes are merged into one per order.
    """

    def __init__(self, root: str):
        self.orders = f"{root.rstrip('/')}/orders"
        self.changes = f"{root.rstrip('/')}/changes"

    def add_orders(self, orders: DataFrame) -> None:
        """Store the orders that the table does not hold yet."""
        spark = orders.sparkSession
        stored = store.read_all_versions(spark, self.orders)
        if stored is not None:
            orders = orders.join(stored.select("order_id"), "order_id", "left_anti").select(*orders.columns)
            if orders.isEmpty():
                return
        store.write_version(distinct_rows(orders, schemas.ORDERS), self.orders)
        store.merge_versions(spark, self.orders, lambda versions: versions.drop("version"))

    def apply(self, changes: DataFrame) -> None:
        """Store one change per order (order_id, changed_at, change_id, new_status); one of an unknown order waits for it."""
        store.write_version(changes, self.changes)
        store.merge_versions(changes.sparkSession, self.changes, self._latest)

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        return latest_changes(versions.withColumnRenamed("new_status", "status"))

    def table(self, spark: SparkSession) -> DataFrame:
        stored, changes = (store.read_all_versions(spark, root) for root in (self.orders, self.changes))
        if stored is None:
            return spark.createDataFrame([], schemas.ORDERS.schema)
        orders = stored.select(*schemas.ORDERS.schema.fieldNames())
        return orders if changes is None else merge_status(orders, self._latest(changes))


def start_status_stream(
    spark: SparkSession,
    source: str,
    orders: DataFrame,
    orders_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamRun:
    """Keep a stored orders table current from a stream of status changes, batch by batch.

    ``orders`` adds the orders that the table does not hold yet. An order's
    status is that of its change with the greatest (changed_at, change_id).
    """
    table = OrdersTable(orders_root)
    table.add_orders(orders)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        table.apply(latest_changes(
            distinct_rows(batch, schemas.STATUS_LOG, "order_id", "changed_at", "status", by="order_id")))

    stream = read_stream(spark, source, schemas.STATUS_LOG, max_files_per_trigger)
    return StreamRun(start_stream(stream, handle, checkpoint, "append", available_now), table)


def status_changes_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Keep the orders table current from the status stream."""
    work = target or job_dir(spark, "status_changes_stream")
    run = start_status_stream(
        spark, table_path(base_dir, schemas.STATUS_LOG.name), Tables(spark, base_dir).orders(), f"{work}/orders", f"{work}/checkpoint"
    )
    run.query.awaitTermination()
    return run.result.table(spark).select("order_id", "status", "updated_at")
