"""Lasting tables that grow with every load: price history and latency summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.time import utc_date, utc_instant
from bizlens.sources import store

# Prices -------------------------------------------------------------------

PRICE_HISTORY = "product_id long, valid_from date, valid_to date, unit_price decimal(14,2), seen_on array<date>"


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per product and validity period; ``valid_to`` is the first day of the next price, null for the current one.

    ``seen_on`` holds the days of the loads that had this price.
    """
    stored = store.read_latest(spark, root)
    return spark.createDataFrame([], PRICE_HISTORY) if stored is None else stored


def add_catalogue_loads(spark: SparkSession, loads: DataFrame, root: str) -> DataFrame:
    """Add catalogue loads (product_id, loaded_on, unit_price) to the history below ``root`` and return it.

    A price holds from its load's day until a load with another price. Loads may
    come in any order, also between earlier ones, because each period remembers
    the days it was seen on; a repeated load changes nothing. If one day has
    several prices of a product, the last one added counts, and the highest of
    one load.
    """
    old = price_history(spark, root)
    known = old.select("product_id", F.explode("seen_on").alias("loaded_on"), "unit_price", F.lit(False).alias("new"))
    prices = loads.where("product_id IS NOT NULL AND loaded_on IS NOT NULL AND unit_price IS NOT NULL").select(
        "product_id", "loaded_on", F.col("unit_price").cast("decimal(14,2)").alias("unit_price"), F.lit(True).alias("new"))
    if prices.drop("new").join(known.drop("new"), ["product_id", "loaded_on", "unit_price"], "left_anti").isEmpty():
        return old
    daily = known.union(prices).groupBy("product_id", "loaded_on").agg(F.max(F.struct("new", "unit_price")).alias("last"))
    days = Window.partitionBy("product_id").orderBy("loaded_on")
    priced = daily.select("product_id", "loaded_on", F.col("last.unit_price").alias("unit_price"))
    changed = F.coalesce(F.col("unit_price") != F.lag("unit_price").over(days), F.lit(True))
    periods = priced.withColumn("changed", changed).withColumn("period", F.sum(F.col("changed").cast("int")).over(days))
    history = periods.groupBy("product_id", "period").agg(
        F.min("loaded_on").alias("valid_from"), F.min("unit_price").alias("unit_price"), F.sort_array(F.collect_list("loaded_on")).alias("seen_on"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    store.write_version(history.withColumn("valid_to", following).select(*(c.split()[0] for c in PRICE_HISTORY.split(", "))), root)
    return price_history(spark, root)


def prices_when_ordered(orders: DataFrame, lines: DataFrame, history: DataFrame) -> DataFrame:
    """(item_id, order_date, valid_price, valid_from, differs) of every line of a known order, copies counted once.

    ``differs`` compares the line's own price with the one valid on its order
    date. A product has few periods, so even a product on many lines adds few
    rows to the join.
    """
    dated = lines.select("item_id", "order_id", "product_id", F.col("unit_price").alias("line_price")).distinct().join(
        orders.select("order_id", "order_date").distinct(), "order_id")
    valid = history.select("product_id", "valid_from", "valid_to", F.col("unit_price").alias("valid_price")).alias("h")
    found = dated.alias("l").join(valid, (F.col("l.product_id") == F.col("h.product_id")) & (F.col("valid_from") <= F.col("order_date")) & (
        F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))), "left")
    return found.select("item_id", "order_date", "valid_price", "valid_from", (F.col("line_price") != F.col("valid_price")).alias("differs"))


# Latency ------------------------------------------------------------------

# Size of the quantile sketches: their rank error is about 1 / 400 of the requests.
SKETCH_SIZE = 800


def add_latency_summaries(spark: SparkSession, logs: DataFrame, root: str, until: datetime | str | None = None) -> None:
    """Summarise the gateway requests that arrived since the last call, one row per tool and hour.

    Only rows ingested after those already summarised are read, up to ``until``
    if given. Copies of a row arrive together. An hour whose requests arrive in
    several loads has a row in each; readers merge them.
    """
    stored = store.read_all_versions(spark, root)
    last = None if stored is None else stored.agg(F.max("ingested_until")).first()[0]
    rows = logs.where("category = 'GatewayLogs' AND duration_ms IS NOT NULL")
    if last is not None:
        rows = rows.where(F.col("ingested_at") > F.lit(last))
    if until is not None:
        rows = rows.where(F.col("ingested_at") <= utc_instant(until))
    unique = rows.select("log_id", "operation", "ts", "duration_ms", "ingested_at").distinct()
    hourly = unique.groupBy("operation", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour")).agg(
        F.count("*").alias("requests"), F.kll_sketch_agg_bigint("duration_ms", SKETCH_SIZE).alias("durations"), F.max("ingested_at").alias("ingested_until"))
    store.write_version(hourly, root)


def latency_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Requests and approximate median and 95th percentile per tool and hour, day and month, from the summaries alone."""
    stored = store.read_all_versions(spark, root)
    if stored is None:
        return spark.createDataFrame([], "operation string, grain string, period_start timestamp, requests long, p50_ms long, p95_ms long")
    day = utc_date("hour")

    def period(grain, start):
        return F.struct(F.lit(grain).alias("grain"), start.alias("start"))

    def midnight(date):
        return F.timestamp_seconds(F.unix_date(date).cast("long") * 86400)

    periods = F.explode(F.array(period("hour", F.col("hour")), period("day", midnight(day)), period("month", midnight(F.trunc(day, "month").cast("date")))))
    merged = stored.select("operation", "requests", "durations", periods.alias("p")).groupBy("operation", "p.grain", "p.start").agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations"))
    return merged.select(
        "operation", "grain", F.col("start").alias("period_start"), "requests",
        F.kll_sketch_get_quantile_bigint("durations", F.lit(0.5)).alias("p50_ms"), F.kll_sketch_get_quantile_bigint("durations", F.lit(0.95)).alias("p95_ms"))
