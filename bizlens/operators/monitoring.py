"""Service-log and metric analytics: alert windows, usage, latency and retention.

Every function accepts a batch or a streaming DataFrame of the log schema
unless it says otherwise. Windows are event-time windows on ``ts`` aligned to
the UTC epoch, so a row counts in its window however late it was ingested.
Log rows that share a ``log_id`` are exact copies: each function keeps one,
after projecting to the few columns it needs so the de-duplication shuffle
moves little data. Aggregations are partial (map-side) before the shuffle,
which keeps a hot client or a burst window from landing whole on one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.arguments import at_least_one
from bizlens.functions.json import accept_repeated_keys, json_object
from bizlens.functions.masking import redact_text
from bizlens.functions.time import utc_date, utc_instant

# Alert rules: window length and threshold of each rule (strictly above alerts).
ERROR_RATE_WINDOW = "5 minutes"
ERROR_RATE_THRESHOLD = 5.0
LATENCY_WINDOW = "5 minutes"
LATENCY_THRESHOLD_MS = 5000
CPU_WINDOW = "5 minutes"
CPU_SLIDE = "1 minute"
CPU_THRESHOLD = 80.0
# Gateway quota: calls per client and period, and the request-size limit.
QUOTA_CALLS = 100
QUOTA_PERIOD = "60 seconds"
MAX_REQUEST_BYTES = 1048576
THROTTLED_STATUS = 429
# Retention in days per log layer; SQL entries are also kept only when failed or slow.
RETENTION_DAYS = {"agent": 30, "tool": 30, "gateway": 90, "sql": 14}
SLOW_SQL_MS = 1000


def unique_logs(logs: DataFrame, *columns: str) -> DataFrame:
    """Project to ``columns`` (plus log_id) and keep one row per log_id.

    Rows sharing a log_id are exact copies, so a hash distinct over the
    projection (which keeps log_id) removes exactly the copies.
    """
    cols = ["log_id", *[c for c in columns if c != "log_id"]]
    return logs.select(*cols).distinct()


def client_key(df: DataFrame) -> Column:
    """client_id, or the client IP when the id is NULL or empty."""
    return F.coalesce(F.when(F.col("client_id") != F.lit(""), F.col("client_id")), F.col("client_ip"))


def error_rate_windows(logs: DataFrame, window: str = ERROR_RATE_WINDOW) -> DataFrame:
    """Request totals and failures per tumbling window of AppRequests rows."""
    rows = unique_logs(logs.filter(F.col("category") == F.lit("AppRequests")), "ts", "success")
    return rows.groupBy(F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success") == F.lit(False)).alias("failed"),
    )


def error_rate_alerts(
    logs: DataFrame, window: str = ERROR_RATE_WINDOW, threshold: float = ERROR_RATE_THRESHOLD
) -> DataFrame:
    """Error rate per window; ``alert`` when failed x 100 / total exceeds ``threshold``."""
    return finish_error_rate(error_rate_windows(logs, window), threshold)


def finish_error_rate(windows: DataFrame, threshold: float = ERROR_RATE_THRESHOLD) -> DataFrame:
    rate = F.col("failed") * 100 / F.col("total")
    return windows.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "total",
        "failed",
        rate.cast("double").alias("error_rate"),
        (rate > threshold).alias("alert"),
    )


def gateway_durations(logs: DataFrame) -> DataFrame:
    rows = logs.filter((F.col("category") == F.lit("GatewayLogs")) & F.col("duration_ms").isNotNull())
    return unique_logs(rows, "ts", "duration_ms")


def percentile_disc(col: str, p: float) -> Column:
    """Smallest value v with at least a share ``p`` of the values <= v (no interpolation)."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def latency_p95_alerts(
    logs: DataFrame, window: str = LATENCY_WINDOW, threshold_ms: int = LATENCY_THRESHOLD_MS
) -> DataFrame:
    """Exact 95th-percentile gateway latency per tumbling window.

    The exact percentile keeps a value-to-count map per window, bounded by
    the number of distinct durations rather than by rows, and merges the
    maps of partial aggregates.
    """
    p95 = percentile_disc("duration_ms", 0.95).cast("long")
    return _latency_output(
        gateway_durations(logs).groupBy(F.window("ts", window).alias("w")).agg(
            F.count(F.lit(1)).alias("requests"), p95.alias("p95_ms")
        ),
        threshold_ms,
    )


def latency_p95_alerts_approx(
    logs: DataFrame,
    window: str = LATENCY_WINDOW,
    threshold_ms: int = LATENCY_THRESHOLD_MS,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate p95 latency per window with bounded state (for streams).

    ``percentile_approx`` with ``accuracy`` a keeps a sketch whose rank error
    is at most n / a, well inside a rank tolerance of one percent.
    """
    p95 = F.percentile_approx("duration_ms", 0.95, accuracy).cast("long")
    return _latency_output(
        gateway_durations(logs).groupBy(F.window("ts", window).alias("w")).agg(
            F.count(F.lit(1)).alias("requests"), p95.alias("p95_ms")
        ),
        threshold_ms,
    )


def _latency_output(windows: DataFrame, threshold_ms: int) -> DataFrame:
    return windows.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        "p95_ms",
        (F.col("p95_ms") > threshold_ms).alias("alert"),
    )


def cpu_alerts(
    metrics: DataFrame,
    window: str = CPU_WINDOW,
    slide: str = CPU_SLIDE,
    threshold: float = CPU_THRESHOLD,
) -> DataFrame:
    """Mean CPU per resource over sliding windows; each sample counts in every window it falls in."""
    samples = metrics.filter(F.col("cpu_percent").isNotNull()).select(
        "ts", "resource_name", "cpu_percent", "memory_percent"
    ).dropDuplicates()
    return finish_cpu(
        samples.groupBy("resource_name", F.window("ts", window, slide).alias("w")).agg(
            F.count(F.lit(1)).alias("samples"), F.avg("cpu_percent").alias("avg_cpu")
        ),
        threshold,
    )


def finish_cpu(windows: DataFrame, threshold: float = CPU_THRESHOLD) -> DataFrame:
    return windows.select(
        "resource_name",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "samples",
        "avg_cpu",
        (F.col("avg_cpu") > threshold).alias("alert"),
    )


def quota_periods(logs: DataFrame, period: str = QUOTA_PERIOD) -> DataFrame:
    """Gateway requests per client key and tumbling period (raw counts)."""
    rows = unique_logs(
        logs.filter(F.col("layer") == F.lit("gateway")),
        "ts", "client_id", "client_ip", "status_code", "content_length",
    )
    return rows.groupBy(client_key(rows).alias("client_key"), F.window("ts", period).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") != F.lit(THROTTLED_STATUS)).alias("counted"),
        F.count_if(F.col("content_length") > F.lit(MAX_REQUEST_BYTES)).alias("oversized"),
    )


def finish_quota(periods: DataFrame, calls: int = QUOTA_CALLS) -> DataFrame:
    return periods.select(
        "client_key",
        F.col("w.start").alias("period_start"),
        "requests",
        "counted",
        F.greatest(F.col("counted") - F.lit(calls), F.lit(0)).cast("long").alias("over_quota"),
        "oversized",
    )


def quota_audit(logs: DataFrame, calls: int = QUOTA_CALLS, period: str = QUOTA_PERIOD) -> DataFrame:
    """Per client and period: requests, quota-counted requests, excess and oversized requests.

    Throttled (429) responses use no quota.
    """
    return finish_quota(quota_periods(logs, period), calls)


def recent_traces(logs: DataFrame, terms: list[str], n: int = 20) -> DataFrame:
    """The ``n`` newest rows whose message contains any term, ignoring case.

    Only the narrow (log_id, ts) pairs of matching rows are de-duplicated
    (map-side first, so even a huge group of copies shrinks before the
    shuffle); each partition then keeps its own ``n`` newest pairs before the
    merge. The text of the ``n`` winners is then fetched with a semi-join.
    """
    lowered = F.lower(F.col("message"))
    match = F.lit(False)
    for term in terms:
        match = match | F.contains(lowered, F.lit(term.lower()))
    matching = logs.filter(match)
    newest = (
        matching.select("log_id", "ts").distinct().orderBy(F.col("ts").desc(), "log_id").limit(at_least_one("n", n))
    )
    rows = unique_logs(matching.join(newest.select("log_id"), "log_id", "left_semi"),
                       "ts", "message", "dimensions")
    return rows.orderBy(F.col("ts").desc(), "log_id").select("log_id", "ts", "message", "dimensions")


def retention_kept(as_of: datetime | str) -> Column:
    """True for log rows the retention policy keeps at ``as_of``."""
    now = utc_instant(as_of)
    keep = F.lit(False)
    for layer, days in RETENTION_DAYS.items():
        fresh = F.col("ts") >= now - F.expr(f"INTERVAL {days} DAYS")
        if layer == "sql":
            fresh = fresh & (
                (F.col("success") == F.lit(False)) | (F.col("duration_ms") > F.lit(SLOW_SQL_MS))
            )
        keep = keep | ((F.col("layer") == F.lit(layer)) & fresh)
    return F.coalesce(keep, F.lit(False))


def apply_log_policy(logs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Rows the retention policy keeps, one per log_id, all columns."""
    return logs.filter(retention_kept(as_of)).distinct()


def alert_incidents(error_windows: DataFrame, latency_windows: DataFrame) -> DataFrame:
    """Runs of back-to-back alerting windows per rule, with start, end and peak.

    Only alerting windows take part, at most one per rule and five-minute
    window, so the per-rule ordering runs over a list bounded by the time
    span, not by log volume.
    """
    alerting = error_windows.filter("alert").select(
        F.lit("error_rate").alias("rule"), "window_start", "window_end",
        F.col("error_rate").cast("double").alias("measure"),
    ).unionByName(
        latency_windows.filter("alert").select(
            F.lit("latency_p95").alias("rule"), "window_start", "window_end",
            F.col("p95_ms").cast("double").alias("measure"),
        )
    )
    by_time = Window.partitionBy("rule").orderBy("window_start")
    starts = alerting.withColumn(
        "new_run",
        F.coalesce(F.lag("window_end").over(by_time) != F.col("window_start"), F.lit(True)).cast("int"),
    ).withColumn("run", F.sum("new_run").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("rule", "run").agg(
        F.min("window_start").alias("incident_start"),
        F.max("window_end").alias("incident_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("measure").alias("peak"),
    ).drop("run")


def tool_latency_by_operation(logs: DataFrame) -> DataFrame:
    """Daily calls, failures, median and p95 latency per tool operation."""
    rows = unique_logs(logs.filter(F.col("layer") == F.lit("tool")), "ts", "operation", "success", "duration_ms")
    return rows.groupBy("operation", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("success") == F.lit(False)).alias("failures"),
        percentile_disc("duration_ms", 0.5).cast("long").alias("p50_ms"),
        percentile_disc("duration_ms", 0.95).cast("long").alias("p95_ms"),
    )


def client_usage_daily(logs: DataFrame) -> DataFrame:
    """Daily gateway requests, failures, throttling, bytes and source IPs per client."""
    rows = unique_logs(
        logs.filter(F.col("layer") == F.lit("gateway")),
        "ts", "client_id", "client_ip", "status_code", "content_length",
    )
    return rows.groupBy(client_key(rows).alias("client_key"), utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("failures"),
        F.count_if(F.col("status_code") == THROTTLED_STATUS).alias("throttled"),
        F.coalesce(F.sum("content_length"), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("client_ip").alias("distinct_ips"),
    )


def _session_events(logs: DataFrame, *columns: str) -> DataFrame:
    """Distinct log rows whose dimensions name a session, with its session_id and ``columns``."""
    accept_repeated_keys(logs.sparkSession)
    # Only the session id of the dimensions is kept, before copies are removed; it must be a non-empty JSON string.
    # Exploding one element binds it, so that the text is parsed once a row however often the id is used.
    found = logs.filter(F.col("dimensions").isNotNull()).withColumn(
        "sid", F.explode(F.array(F.try_variant_get(json_object(F.col("dimensions")), "$.session_id", "variant"))))
    text = F.try_variant_get("sid", "$", "string")
    named = found.withColumn("session_id", F.when((F.schema_of_variant("sid") == "STRING") & (text != ""), text))
    return unique_logs(named.filter(F.col("session_id").isNotNull()), *columns, "session_id")


def agent_sessions(logs: DataFrame) -> DataFrame:
    """Per session id found in the log dimensions: span, events, failures and tools."""
    return _session_events(logs, "ts", "success", "operation").groupBy("session_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("success") == F.lit(False)).alias("failures"),
        F.array_sort(F.collect_set("operation")).alias("tools"),
    )


# The tool that reads the data dictionary; agents must call it before any other.
DICTIONARY_TOOL = "get_metadata"


def metadata_first_audit(logs: DataFrame) -> DataFrame:
    """Per agent session with data calls: how many came before it had consulted the data dictionary.

    A call is early if the session has no dictionary call at a strictly
    earlier time. Calls are counted per session and time before they meet
    the session's first dictionary call.
    """
    calls = _session_events(logs.filter(F.col("layer") == "tool"), "ts", "operation").groupBy("session_id", "ts").agg(
        F.count_if(F.col("operation") == DICTIONARY_TOOL).alias("lookups"),
        F.count_if(~F.col("operation").eqNullSafe(DICTIONARY_TOOL)).alias("calls"))
    first = calls.where("lookups > 0").groupBy("session_id").agg(F.min("ts").alias("first_metadata_ts"))
    early = F.col("first_metadata_ts").isNull() | (F.col("ts") <= F.col("first_metadata_ts"))
    return calls.where("calls > 0").join(first, "session_id", "left").groupBy("session_id").agg(
        F.min("ts").alias("first_data_ts"), F.min("first_metadata_ts").alias("first_metadata_ts"),
        F.sum("calls").alias("data_calls"), F.sum(F.when(early, F.col("calls")).otherwise(0)).alias("early_calls"),
    ).withColumn("compliant", F.col("early_calls") == 0)


def daily_active_clients_approx(logs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client keys per UTC day.

    The sketch is a fixed-size register array per day, so memory does not
    grow with traffic, and repeated rows cannot change it.
    """
    return logs.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct(client_key(logs), relative_sd).alias("approx_clients")
    )


def redact_log_messages(logs: DataFrame) -> DataFrame:
    """Message and dimensions with e-mail addresses and phone numbers replaced."""
    rows = unique_logs(logs, "message", "dimensions")
    return rows.select("log_id", redact_text("message").alias("message"), redact_text("dimensions").alias("dimensions"))
