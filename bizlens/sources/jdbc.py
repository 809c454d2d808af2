"""Parallel reads of business tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens import schemas


def load_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    dbtable: str | None = None,
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one business table in ``partitions`` parallel ranges of its primary key.

    The key range comes from ``bounds`` or from a MIN/MAX query pushed to the
    database; rows outside it still land in the first or last partition, so
    the partition count never changes the result. Columns are cast to the
    declared schema.
    """
    spec = schemas.ALL_TABLES[name]
    options = dict(properties or {})
    table = dbtable or name
    if bounds is None:
        query = f"(SELECT MIN({spec.key}) AS lo, MAX({spec.key}) AS hi FROM {table}) key_range"
        found = spark.read.jdbc(url, query, properties=options).first().asDict()
        # Databases differ in the case they return column names in.
        limits = {name.lower(): value for name, value in found.items()}
        bounds = (int(limits["lo"] or 0), int(limits["hi"] or 0))
    low, high = bounds
    raw = spark.read.jdbc(
        url,
        table,
        column=spec.key,
        lowerBound=low,
        upperBound=max(high, low + 1),
        numPartitions=max(1, partitions),
        properties=options,
    )
    columns = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(columns[f.name.lower()]).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
