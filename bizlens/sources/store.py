"""Versioned table folders on any Hadoop-compatible file system.

A job that writes a table never overwrites or deletes earlier output.
Each run writes a new folder ``<root>/version=<run id>``; Spark's commit
protocol writes ``_SUCCESS`` only once every task has committed, and readers
take the newest committed version. A rerun therefore replaces the table for
readers, a run that dies half-way is invisible, and the version being read
is never touched while a new one is written.

Tables that are replaced one partition at a time (one snapshot date per
nightly load) use the same idea one level down:
``<root>/<column>=<value>/load=<run id>``, and readers take the newest
committed load of every partition.

Tables that grow by small writes keep every version, and readers take all of
them. ``merge_versions`` writes several of the same weight as one, so their
number grows with the logarithm of the writes and a row is copied as rarely.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.session import run_id

VERSION = "version="
LOAD = "load="
SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _committed(spark: SparkSession, path: str) -> bool:
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS}"))


def mark_committed(spark: SparkSession, path: str) -> None:
    """Write the commit marker of a folder filled by several Spark writes."""
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS}"), True).close()


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run.

    Only for folders a job made for itself (such as a staging copy); never
    for paths that came from arguments, settings or data.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/{VERSION}{run_id()}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its folder."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None if there is none."""
    names = sorted(n for n in list_folders(spark, root) if n.startswith(VERSION))
    for name in reversed(names):
        path = f"{root.rstrip('/')}/{name}"
        if _committed(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all committed versions, oldest first; a merged one stands for those it was made from."""
    found = []
    for name in list_folders(spark, root):
        if name.startswith(VERSION) and _committed(spark, f"{root.rstrip('/')}/{name}"):
            found.append((*_span(name)[:2], name))
    live, oldest = [], None
    # Spans are nested or apart. Newest first, and of those that end together the widest: it hides what it holds.
    for first, last, name in sorted(sorted(found), key=lambda span: span[1], reverse=True):
        if oldest is None or last < oldest:
            live.append(f"{root.rstrip('/')}/{name}")
            oldest = first
    return live[::-1]


def _span(name: str) -> tuple[str, str, int]:
    """(first run, last run, number of writes) that a version folder holds, from ``version=<last>[~<first>~<writes>~<id>]``."""
    last, *merged = name.rsplit("/", 1)[-1].removeprefix(VERSION).split("~")
    return (merged[0], last, int(merged[1])) if merged else (last, last, 1)


def merge_versions(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], every: int = 16) -> None:
    """Write the last ``every`` versions as one if they stand for equally many writes, and so on with the result.

    ``merge`` gets their rows as ``read_all_versions`` returns them and gives
    back those to keep, without the column ``version``. A merged version takes
    the place of its parts in one step, when it is committed; their folders stay.
    For tables with one writer at a time.
    """
    while True:
        last = committed_versions(spark, root)[-every:]
        spans = [_span(path) for path in last]
        if len(last) < every or len({writes for *_, writes in spans}) > 1:
            return
        name = f"{spans[-1][1]}~{spans[0][0]}~{every * spans[0][2]}~{uuid.uuid4().hex[:8]}"
        rows = merge(spark.read.option("basePath", root).parquet(*last))
        rows.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{VERSION}{name}")


def read_all_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of every committed version, with the column ``version`` to tell them apart; later versions are greater."""
    paths = committed_versions(spark, root)
    return spark.read.option("basePath", root).parquet(*paths) if paths else None


def write_partition_load(df: DataFrame, root: str, column: str, value: str) -> str:
    """Write one partition's rows as a new load; the partition column is taken from the path."""
    path = f"{root.rstrip('/')}/{column}={value}/{LOAD}{run_id()}"
    df.drop(column).write.mode("errorifexists").parquet(path)
    return path


def write_partition_loads(df: DataFrame, root: str, column: str) -> None:
    """Write the rows of several partitions in one job, each partition as a new load.

    The loads are committed once all are written, so readers never see part of one.
    """
    spark, root, load = df.sparkSession, root.rstrip("/"), run_id()
    df.withColumn("load", F.lit(load)).write.mode("append").partitionBy(column, "load").parquet(root)
    for partition in list_folders(spark, root):
        if f"{LOAD}{load}" in list_folders(spark, f"{root}/{partition}"):
            mark_committed(spark, f"{root}/{partition}/{LOAD}{load}")


def committed_partitions(spark: SparkSession, root: str, column: str) -> dict[str, str]:
    """Newest committed load folder of every partition value."""
    found = {}
    prefix = f"{column}="
    for part in list_folders(spark, root):
        if not part.startswith(prefix):
            continue
        part_path = f"{root.rstrip('/')}/{part}"
        loads = sorted(n for n in list_folders(spark, part_path) if n.startswith(LOAD))
        for name in reversed(loads):
            if _committed(spark, f"{part_path}/{name}"):
                found[part[len(prefix):]] = f"{part_path}/{name}"
                break
    return found


def read_partitioned(spark: SparkSession, root: str, column: str) -> DataFrame | None:
    """The newest committed load of every partition, with the partition column restored."""
    paths = list(committed_partitions(spark, root, column).values())
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths).drop("load")
