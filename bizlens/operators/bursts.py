"""Traffic that is unusual for its minute or its hour: quota bursts and failure anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.time import MICROS_PER_DAY
from bizlens.operators.monitoring import QUOTA_CALLS, THROTTLED_STATUS, client_key, error_rate_windows, unique_logs

BURST_SECONDS = 60
# A client's calls are counted in slices of this length, so that a busy client is shared by many tasks.
SLICE_SECONDS = 300

HOURS_PER_WEEK = 168
LEAST_WEEKS = 3
SPREADS = 5


def quota_bursts(logs: DataFrame, calls: int = QUOTA_CALLS, seconds: int = BURST_SECONDS) -> DataFrame:
    """Per client and UTC day: calls, the highest load, when it was first reached, and calls made above the quota.

    A call's load is the number of its client's gateway calls in the ``seconds``
    up to and including its own instant, whatever minute they fall in. Throttled
    responses use no quota. Each slice of time also gets the calls of the last
    ``seconds`` before it, so every load is complete within one slice.
    """
    span, slice_ = seconds * 1_000_000, SLICE_SECONDS * 1_000_000
    used = logs.where((F.col("layer") == "gateway") & (F.col("status_code") != THROTTLED_STATUS))
    rows = unique_logs(used, "ts", "client_id", "client_ip")
    rows = rows.select(client_key(rows).alias("client_key"), F.unix_micros("ts").alias("at"))
    home = F.floor(F.col("at") / slice_)
    counted = rows.select("*", home.alias("home"), F.explode(F.sequence(home, F.floor((F.col("at") + span - 1) / slice_))).alias("slice"))
    recent = Window.partitionBy("client_key", "slice").orderBy("at").rangeBetween(1 - span, 0)
    loads = counted.withColumn("load", F.count("*").over(recent)).where("slice = home")
    day = F.date_from_unix_date(F.floor(F.col("at") / MICROS_PER_DAY).cast("int"))
    peak = F.max(F.struct("load", (-F.col("at")).alias("before")))
    return loads.groupBy("client_key", day.alias("day")).agg(
        F.count("*").alias("calls"), peak.alias("peak"), F.count_if(F.col("load") > calls).alias("over_quota")).select(
        "client_key", "day", "calls", F.col("peak.load").alias("peak_load"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"), "over_quota")


def median(values: Column) -> Column:
    """The median of an array of numbers; null if it is empty."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / F.lit(2.0)


def failure_anomalies(logs: DataFrame, spreads: float = SPREADS, least_weeks: int = LEAST_WEEKS) -> DataFrame:
    """Every hour's requests and failures against what is normal for that hour of the week.

    Normal is the median number of failures in the same hour of all earlier
    weeks, and the spread their median distance from it. An hour alerts when it
    exceeds normal by more than ``spreads`` times the spread (at least one) and
    ``least_weeks`` earlier weeks are known. Only hourly totals are windowed:
    one row an hour, whatever the traffic.
    """
    hours = error_rate_windows(logs, "1 hour").select(
        F.floor(F.unix_seconds("w.start") / 3600).alias("hour"), F.col("total").alias("requests"), F.col("failed").alias("failures"))
    span = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    every = span.select(F.explode(F.sequence("first", "last")).alias("hour"))
    filled = every.join(hours, "hour", "left").na.fill(0, ["requests", "failures"])
    earlier = Window.partitionBy(F.col("hour") % HOURS_PER_WEEK).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    judged = filled.withColumn("history", F.collect_list("failures").over(earlier)).withColumn("normal", median(F.col("history")))
    judged = judged.withColumn("spread", median(F.transform("history", lambda x: F.abs(x - F.col("normal")))))
    weeks = F.size("history").cast("long")
    unusual = F.col("failures") > F.col("normal") + spreads * F.greatest("spread", F.lit(1.0))
    return judged.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "requests", "failures", weeks.alias("weeks"), "normal", "spread",
        F.coalesce((weeks >= least_weeks) & unusual, F.lit(False)).alias("alert"))
