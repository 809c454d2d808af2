"""The latest earlier event of a key, for keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = "6 hours"


def latest_before(points: DataFrame, events: DataFrame, inclusive: bool = True, slice_length: str = SLICE) -> DataFrame:
    """Attach to each point the latest event of its key that is not later (or, unless ``inclusive``, earlier).

    ``points`` has the columns key, at and point; ``events`` has key, at and
    event (a struct; of simultaneous events the greatest counts). The result
    has key, at, point and event, which is null where none is found. Points
    with a null key or time find none.

    The history of a key is cut into slices of time. A slice is searched on its
    own and takes the last event of earlier slices from a table with one row
    per key and slice, so a key that holds much of the data is spread over
    tasks.
    """
    slice_start = F.window("at", slice_length)["start"]
    found = points.where("key IS NOT NULL AND at IS NOT NULL")
    nothing = F.lit(None)
    rows = found.select(
        "key", "at", "point", nothing.cast(events.schema["event"].dataType).alias("event"), F.lit(True).alias("asks")
    ).unionAll(events.where("key IS NOT NULL AND at IS NOT NULL").select(
        "key", "at", nothing.cast(points.schema["point"].dataType).alias("point"), "event", F.lit(False).alias("asks"))
    ).withColumn("slice", slice_start)

    order = ["at", F.col("asks") == F.lit(inclusive), "event"]
    own = F.last("event", ignorenulls=True).over(Window.partitionBy("key", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    searched = rows.withColumn("own", own).where("asks")

    newest = rows.groupBy("key", "slice").agg(F.max(F.when(~F.col("asks"), F.struct("at", "event"))).alias("newest"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select("key", "slice", F.last("newest", ignorenulls=True).over(earlier)["event"].alias("carried"))
    answered = searched.join(carried.where("carried IS NOT NULL"), ["key", "slice"], "left").select(
        "key", "at", "point", F.coalesce("own", "carried").alias("event"))
    unasked = points.where("key IS NULL OR at IS NULL").select(
        "key", "at", "point", nothing.cast(events.schema["event"].dataType).alias("event"))
    return answered.unionAll(unasked)
