"""Import of customers' order files into the order tables.

Headers and lines live below one root folder. An import writes both, and the
orders it rejected, into one new version folder that readers see only once it is
committed, so an order never appears without its lines. Every stored header
remembers the customer's own order id, which is how a second import of the same
file knows what is there.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens import schemas
from bizlens.functions.status import STATUSES
from bizlens.operators.sales import line_amount
from bizlens.session import job_dir
from bizlens.sources import store

MAX_DISCOUNT = 0.5
FEED = "source_order_id long, customer_code string, product_code string, quantity int, discount_rate decimal(5,4)"
PROBLEMS = ("customer", "discount", "product", "quantity")


class OrderTables:
    """Order headers and lines that grow together, with the quarantine of rejected orders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, part: str, schema: str) -> DataFrame:
        """One part of all committed versions; versions without that part are left out."""
        folders = [f"{path}/{part}" for path in store.committed_versions(self.spark, self.root)
                   if part in store.list_folders(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def headers(self) -> DataFrame:
        """Orders with ``source_order_id``, which is null for those that were not imported."""
        return self._read("orders", f"{ddl(schemas.ORDERS)}, source_order_id long")

    def orders(self) -> DataFrame:
        return self.headers().drop("source_order_id")

    def lines(self) -> DataFrame:
        return self._read("lines", ddl(schemas.LINES))

    def rejected(self) -> DataFrame:
        return self._read("rejected", "source_order_id long, problems array<string>, line_count long")

    def start_with(self, orders: DataFrame, lines: DataFrame) -> None:
        """Take over existing tables as the first version."""
        version = store.new_version_path(self.root)
        orders.withColumn("source_order_id", F.lit(None).cast("long")).write.parquet(f"{version}/orders")
        lines.write.parquet(f"{version}/lines")
        store.mark_committed(self.spark, version)


def ddl(spec: schemas.TableSpec) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in spec.schema.fields)


def _code(column: str) -> Column:
    """A code as customers may write it: letter case and trailing spaces do not count."""
    return F.lower(F.rtrim(column))


def _known(table: DataFrame, code: str, key: str, *values: str) -> DataFrame:
    """(code, key, values) of every code that belongs to exactly one row."""
    unique = table.select(_code(code).alias(code), key, *values).distinct().groupBy(code).agg(
        F.count("*").alias("rows"), F.min(key).alias(key), *(F.min(v).alias(v) for v in values))
    return unique.where("rows = 1").drop("rows")


def check_feed(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The feed's records with their account, product, catalogue price and amount, and a flag for each of ``PROBLEMS``.

    A code that matches no row or several is a problem, as are a missing or
    non-positive quantity and a discount outside 0 to ``MAX_DISCOUNT``.
    """
    found = feed.withColumns({"customer_code": _code("customer_code"), "product_code": _code("product_code")}).join(
        _known(customers, "customer_code", "customer_id"), "customer_code", "left").join(
        _known(products, "product_code", "product_id", "unit_price"), "product_code", "left")
    return found.withColumns({
        "customer_problem": F.col("customer_id").isNull(),
        "product_problem": F.col("product_id").isNull(),
        "quantity_problem": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
        "discount_problem": ~F.coalesce(F.col("discount_rate").between(0, MAX_DISCOUNT), F.lit(False)),
        "amount": line_amount(found),
    })


def judge_orders(checked: DataFrame) -> DataFrame:
    """(source_order_id, customer_id, line_count, problems, total_amount) per order; one problem rejects the whole order.

    Records of one order that name different accounts are a customer problem.
    """
    flags = {name: F.max(f"{name}_problem") for name in PROBLEMS}
    flags["customer"] |= F.min("customer_id") != F.max("customer_id")
    problems = F.array_compact(F.array(*(F.when(F.coalesce(flags[name], F.lit(False)), name) for name in PROBLEMS)))
    orders = checked.groupBy("source_order_id").agg(
        F.min("customer_id").alias("customer_id"), F.count("*").alias("line_count"), problems.alias("problems"),
        F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("total"))
    return orders.withColumn("total_amount", F.when(F.size("problems") == 0, F.col("total"))).drop("total")


def import_orders(tables: OrderTables, feed: DataFrame, customers: DataFrame, products: DataFrame, received: datetime | None = None) -> DataFrame:
    """Import a feed (columns ``FEED``) and return one row per order in it.

    Valid orders that are not in the tables yet are appended with new order ids
    above all existing ones, the catalogue's prices and status pending; orders
    with a problem go to the quarantine, once for each set of problems. Orders
    imported before are left as they are, also if the feed's records changed.

    Returns source_order_id, line_count, imported (whether the order is in the
    tables now), problems (empty if imported) and total_amount.
    """
    spark = tables.spark
    received = received or datetime.now(timezone.utc).replace(microsecond=0)
    folder = job_dir(spark, "order_import")
    # Both outputs come from one reading of the feed, which may have changed by the next.
    check_feed(feed, customers, products).write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    judge_orders(checked).write.parquet(f"{folder}/orders")
    judged = spark.read.parquet(f"{folder}/orders")

    headers = tables.headers()
    known = headers.where("source_order_id IS NOT NULL").select("source_order_id")
    valid = F.size("problems") == 0
    new = judged.where(valid).join(known, "source_order_id", "left_anti")
    rejected = judged.where(~valid).select("source_order_id", "problems", "line_count").join(known, "source_order_id", "left_anti").join(
        tables.rejected().select("source_order_id", "problems").distinct(), ["source_order_id", "problems"], "left_anti")
    if not new.isEmpty() or not rejected.isEmpty():
        _append(tables, new, rejected, checked, headers, received)
    stored = tables.headers().where("source_order_id IS NOT NULL").select("source_order_id", F.lit(True).alias("stored"))
    imported = F.coalesce("stored", F.lit(False))
    return judged.join(stored, "source_order_id", "left").select(
        "source_order_id", "line_count", imported.alias("imported"),
        F.when(imported, F.array().cast("array<string>")).otherwise(F.col("problems")).alias("problems"), "total_amount")


def _append(tables: OrderTables, new: DataFrame, rejected: DataFrame, checked: DataFrame, headers: DataFrame, received: datetime) -> None:
    """Write new orders, their lines and the rejected orders as one version."""
    spark, version = tables.spark, store.new_version_path(tables.root)
    last_order = headers.agg(F.max("order_id")).first()[0] or 0
    last_item = tables.lines().agg(F.max("item_id")).first()[0] or 0
    at = F.lit(received)
    made = new.withColumn("order_id", F.lit(last_order + 1) + F.monotonically_increasing_id()).withColumns({
        "order_number": F.concat(F.lit(f"ORD-{received:%Y%m%d}-"), F.col("order_id").cast("string")),
        "order_date": F.lit(received.date()), "required_date": F.lit(None), "shipped_date": F.lit(None),
        "status": F.lit(STATUSES["pending"]), "notes": F.lit(None), "created_at": at, "updated_at": at,
    })
    columns = [F.col(f.name).cast(f.dataType) for f in schemas.ORDERS.schema.fields]
    made.select(*columns, "source_order_id").write.parquet(f"{version}/orders")
    # The ids are read back: computed again, they could differ.
    ids = spark.read.parquet(f"{version}/orders").select("source_order_id", "order_id")
    lines = checked.join(ids, "source_order_id").withColumns({
        "item_id": F.lit(last_item + 1) + F.monotonically_increasing_id(),
        "line_number": F.expr("row_number() OVER (PARTITION BY order_id ORDER BY product_id, quantity, discount_rate)"),
    })
    lines.select(*[F.col(f.name).cast(f.dataType) for f in schemas.LINES.schema.fields]).write.parquet(f"{version}/lines")
    rejected.write.parquet(f"{version}/rejected")
    store.mark_committed(spark, version)
