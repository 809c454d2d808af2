"""Typed scans of the business tables, logs and dictionary files.

Every table lives in one Parquet dataset named after it below a base folder
(``<base>/<table>.parquet``). Scans use the declared schema rather than
inference, so a drifted file fails loudly instead of changing types, and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens import schemas
from bizlens.schemas import TableSpec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    spec = schemas.ALL_TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(base_dir, name))


def distinct_rows(df: DataFrame, spec: TableSpec, *columns: str, by: str | None = None) -> DataFrame:
    """Keep exactly repeated rows once, optionally narrowed to ``columns``.

    With ``columns`` the rows are first projected to the table's key plus
    those columns, so the de-duplication shuffle moves only what the caller
    uses; keeping the key makes the narrowed distinct equal to the
    projection of the full one.

    Copies share the table's key, so the rows are hash-partitioned on that
    key (or on ``by``, another column copies share and that no large group
    of rows shares) and the distinct runs as a hash aggregate inside each
    partition: one shuffle, no sort, and the result stays partitioned for
    the joins and windows on that key that follow. (``dropDuplicates(key)``
    would need ``first()`` over text columns, which Spark can only run as a
    sort-based aggregate.) Filters belong before this call: the removed rows
    are exact copies, so filtering first returns the same rows and shuffles
    fewer.
    """
    key = spec.copy_key or spec.key
    if columns:
        df = df.select(key, *[c for c in dict.fromkeys([*columns, *([by] if by else [])]) if c != key])
    spread = by or spec.copy_key
    if spread:
        df = df.repartition(spread)
    return df.distinct()


class Tables:
    """Named access to the tables below one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base_dir, name)

    def products(self) -> DataFrame:
        return self.load(schemas.PRODUCTS.name)

    def warehouses(self) -> DataFrame:
        return self.load(schemas.WAREHOUSES.name)

    def stock(self) -> DataFrame:
        return self.load(schemas.STOCK.name)

    def customers(self) -> DataFrame:
        return self.load(schemas.CUSTOMERS.name)

    def orders(self) -> DataFrame:
        return self.load(schemas.ORDERS.name)

    def lines(self) -> DataFrame:
        return self.load(schemas.LINES.name)

    def status_log(self) -> DataFrame:
        return self.load(schemas.STATUS_LOG.name)

    def logs(self) -> DataFrame:
        return self.load(schemas.SERVICE_LOGS.name)

    def metrics(self) -> DataFrame:
        return self.load(schemas.METRICS.name)

    def dictionary_files(self) -> DataFrame:
        return self.load(schemas.DICTIONARY_FILES.name)

    def embeddings(self) -> DataFrame:
        return self.load(schemas.EMBEDDINGS.name)
