"""Bulk inserts into business tables stored as Parquet folders."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens import schemas


def with_defaults(batch: DataFrame, spec: schemas.TableSpec, loaded_at: datetime) -> DataFrame:
    """Fill the columns the batch omits with their declared defaults.

    Only omitted columns are filled: a column the batch supplies keeps its
    values, NULLs included. Timestamps default to ``loaded_at``.
    """
    fill = {}
    for name, value in schemas.DEFAULTS.get(spec.name, {}).items():
        if name in batch.columns:
            continue
        literal = F.lit(loaded_at) if value == schemas.NOW else F.lit(value)
        fill[name] = literal.cast(spec.schema[name].dataType)
    return batch.withColumns(fill) if fill else batch


def append_rows(
    spark: SparkSession,
    table_root: str,
    batch: DataFrame,
    spec: schemas.TableSpec = schemas.PRODUCTS,
) -> DataFrame:
    """Append ``batch`` to the table folder with fresh ids and defaults; returns the table.

    New ids are the table's current largest id plus one plus
    ``monotonically_increasing_id()``: distinct, increasing within each task
    and above every existing id, without a global ordering step. Existing
    files are never rewritten: the new rows are added as new files.
    """
    current = spark.read.schema(spec.schema).parquet(table_root)
    top = current.agg(F.max(spec.key)).first()[0] or 0
    loaded_at = datetime.now(timezone.utc).replace(microsecond=0)
    rows = with_defaults(batch, spec, loaded_at).withColumn(
        spec.key, F.lit(top + 1) + F.monotonically_increasing_id()
    )
    missing = [f.name for f in spec.schema.fields if f.name not in rows.columns]
    rows = rows.withColumns({name: F.lit(None).cast(spec.schema[name].dataType) for name in missing})
    rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields]).write.mode("append").parquet(
        table_root
    )
    return spark.read.schema(spec.schema).parquet(table_root)
