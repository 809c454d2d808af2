"""Idempotent sinks for ``foreachBatch``.

Plain Parquet has no MERGE, so a stream that keeps a result current writes the
time windows a micro-batch touches anew, as one more version of the table, and
readers take each window's newest rows. A batch replayed after a restart writes
rows equal to the ones it wrote before. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.sources import store

EPOCH = "epoch"


def epoch_label(epoch_id: int) -> str:
    """Sortable label of one attempt at one micro-batch."""
    return f"e{epoch_id:012d}-{uuid.uuid4().hex[:8]}"


class WindowTable:
    """A result table in which a stream replaces time windows as more of their rows arrive.

    A batch writes all rows of the windows it touches as one version; readers
    take each window from the newest version that holds it.
    """

    def __init__(self, root: str, time: str):
        self.root = root.rstrip("/")
        self.time = time

    def _newest(self, versions: DataFrame) -> DataFrame:
        newest = versions.groupBy(self.time).agg(F.max("version").alias("version"))
        return versions.join(newest, [self.time, "version"]).drop("version")

    def write(self, rows: DataFrame) -> None:
        store.write_version(rows, self.root)
        store.merge_versions(rows.sparkSession, self.root, self._newest)

    def table(self, spark: SparkSession) -> DataFrame | None:
        versions = store.read_all_versions(spark, self.root)
        return None if versions is None else self._newest(versions)


def start_stream(
    frame: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
):
    """Start ``frame`` with a foreachBatch handler and a checkpoint folder."""
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
