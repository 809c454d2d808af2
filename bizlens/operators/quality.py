"""Data-quality checks that the relational database used to enforce on write.

Parquet accepts any row, so each declared constraint becomes a job that
returns the violating rows. Row rules are evaluated in one pass per table:
every rule is a conditional literal in one array, and the array is exploded,
so a table is scanned once however many rules it has.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens import schemas
from bizlens.functions import status as st
from bizlens.functions.masking import REDACTED_EMAIL, TEXT_EMAIL, TEXT_PHONE
from bizlens.operators.sales import line_amount
from bizlens.schemas import TableSpec
from bizlens.sources.tables import distinct_rows

ROW_KEY = "row_key"


def _value_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Value CHECK constraints of one table, as (rule, failing condition)."""
    c = F.col
    if spec.name == schemas.PRODUCTS.name:
        return [("price_nonnegative", c("unit_price") < 0)]
    if spec.name == schemas.STOCK.name:
        return [("stock_nonnegative", (c("quantity_on_hand") < 0) | (c("quantity_reserved") < 0))]
    if spec.name == schemas.ORDERS.name:
        return [("status_known", c("status").isNotNull() & ~st.is_known("status"))]
    if spec.name == schemas.LINES.name:
        return [
            ("quantity_positive", c("quantity") <= 0),
            ("discount_range", (c("discount_rate") < 0) | (c("discount_rate") > F.lit(0.5).cast("decimal(5,4)"))),
        ]
    return []


def row_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Every row rule of a table: not-null, maximum length and value checks."""
    rules = [(f"not_null:{name}", F.col(name).isNull()) for name in spec.not_null]
    rules += [
        (f"max_length:{name}", F.length(name) > limit) for name, limit in spec.max_length.items()
    ]
    return rules + _value_rules(spec)


def failed_rules(spec: TableSpec) -> Column:
    """Array of the names of the rules a row breaks (empty when it passes)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in row_rules(spec)]),
        lambda r: r.isNotNull(),
    )


def check_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table, broken rule and distinct failing row.

    ``tables`` maps business-table names to their DataFrames; ``row_key`` is
    the row's first column as text. Exact copies of a row break the same
    rules under the same key, so the rows are not de-duplicated first: only
    the (usually few) violations are, in the final distinct.
    """
    parts = []
    for spec in schemas.BUSINESS_TABLES:
        if spec.name not in tables:
            continue
        rows = tables[spec.name]
        parts.append(
            rows.select(
                F.lit(spec.name).alias("table_name"),
                F.explode(failed_rules(spec)).alias("rule"),
                F.col(spec.key).cast("string").alias(ROW_KEY),
            )
        )
    return _union(parts).distinct()


# Primary and unique keys of the business tables, as lists of columns.
UNIQUE_KEYS = {
    schemas.PRODUCTS.name: [["product_id"], ["product_code"]],
    schemas.WAREHOUSES.name: [["warehouse_id"], ["warehouse_code"]],
    schemas.STOCK.name: [["inventory_id"], ["product_id", "warehouse_id", "snapshot_date"]],
    schemas.CUSTOMERS.name: [["customer_id"], ["customer_code"]],
    schemas.ORDERS.name: [["order_id"], ["order_number"]],
    schemas.LINES.name: [["item_id"], ["order_id", "line_number"]],
}


def _key_text(df: DataFrame, column: str) -> Column:
    """A key part as comparable text: strings ignore case and trailing spaces."""
    dtype = df.schema[column].dataType.simpleString()
    if dtype == "string":
        return F.lower(F.rtrim(F.col(column)))
    if dtype == "date":
        return F.date_format(column, "yyyy-MM-dd")
    return F.col(column).cast("string")


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values shared by two or more distinct rows, per table and key.

    All keys of a table are checked in one pass: every distinct row emits
    one (key name, key value) pair per key, and a single partially
    aggregated count finds the values that occur more than once.
    """
    parts = []
    for spec in schemas.BUSINESS_TABLES:
        if spec.name not in tables:
            continue
        rows = distinct_rows(tables[spec.name], spec)
        pairs = []
        for key in UNIQUE_KEYS[spec.name]:
            complete = F.lit(True)
            for k in key:
                complete = complete & F.col(k).isNotNull()
            value = F.when(complete, F.concat_ws("|", *[_key_text(rows, k) for k in key]))
            pairs.append(F.struct(F.lit("|".join(key)).alias("key_name"), value.alias("key_value")))
        parts.append(
            rows.select(F.explode(F.array(*pairs)).alias("k"))
            .filter(F.col("k.key_value").isNotNull())
            .groupBy("k.key_name", "k.key_value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") >= 2)
            .select(F.lit(spec.name).alias("table_name"), "key_name", "key_value", "row_count")
        )
    return _union(parts)


# Foreign keys: child table, column, parent table and parent column.
REFERENCES = (
    (schemas.STOCK.name, "product_id", schemas.PRODUCTS.name, "product_id"),
    (schemas.STOCK.name, "warehouse_id", schemas.WAREHOUSES.name, "warehouse_id"),
    (schemas.ORDERS.name, "customer_id", schemas.CUSTOMERS.name, "customer_id"),
    (schemas.LINES.name, "order_id", schemas.ORDERS.name, "order_id"),
    (schemas.LINES.name, "product_id", schemas.PRODUCTS.name, "product_id"),
)


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key has no parent row (parent flags ignored).

    Copies of a child row report the same key, so the final distinct over the
    orphans replaces a de-duplication of the whole child table.
    """
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        spec = schemas.ALL_TABLES[child]
        parents = tables[parent].select(F.col(parent_column).alias(column))
        orphans = tables[child].select(spec.key, column).join(parents, column, "left_anti")
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(f"{child}.{column}").alias("rule"),
                F.col(spec.key).cast("string").alias(ROW_KEY),
            )
        )
    return _union(parts).distinct()


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored order totals that differ from their lines, and orders without lines.

    Lines are summed per order (unrounded, NULL amounts adding nothing), the
    sum is rounded half up to cents, and the small per-order aggregate is
    joined back to the orders on the key both sides are partitioned by.
    """
    rows = distinct_rows(lines, schemas.LINES, "quantity", "unit_price", "discount_rate", by="order_id")
    totals = rows.groupBy("order_id").agg(
        F.round(F.coalesce(F.sum(line_amount(rows)), F.lit(0)), 2).cast("decimal(38,2)").alias("lines_total")
    )
    heads = distinct_rows(orders, schemas.ORDERS, "order_number", "total_amount")
    joined = heads.join(totals, "order_id", "left")
    issue = F.when(F.col("lines_total").isNull(), F.lit("no_lines")).when(
        F.col("total_amount") != F.col("lines_total"), F.lit("mismatch")
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "order_id", "order_number", "total_amount", "lines_total",
        (F.col("total_amount") - F.col("lines_total")).cast("decimal(38,2)").alias("difference"),
        "issue",
    )


def check_status_transitions(history: DataFrame) -> DataFrame:
    """Status changes that leave the allowed path, one row per flagged change.

    Changes are ordered per order by time, then change id, and each is
    compared with the one before it. The window is partitioned by order, and
    an order has only a handful of changes.
    """
    rows = distinct_rows(history, schemas.STATUS_LOG, "order_id", "changed_at", "status", by="order_id")
    order = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    pairs = rows.select(
        "order_id", "change_id", "changed_at",
        F.lag("status").over(order).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(order).alias("position"),
    ).filter(F.col("position") > 1)
    step = F.concat_ws(">", st.status_key("from_status"), st.status_key("to_status"))
    allowed = step.isin(*[f"{before}>{after}" for before, after in st.ALLOWED_TRANSITIONS])
    return pairs.filter(~allowed).select("order_id", "change_id", "from_status", "to_status", "changed_at")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def scan_for_pii(tables: Mapping[str, DataFrame], declared: tuple[str, ...] = ("contact_name", "contact_email", "phone")) -> DataFrame:
    """E-mail addresses and phone numbers found in text columns that are not ``declared`` as personal data.

    One row per table, column and row with a find, named by the row's first
    column; the text found is never returned.
    """
    found = []
    for name, df in tables.items():
        texts = [f.name for f in df.schema if f.dataType == T.StringType() and f.name not in declared]
        values = df.select(F.col(df.columns[0]).cast("string").alias(ROW_KEY), F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("text")) for column in texts])).alias("v"))
        # The e-mail pattern reads a word again from each of its letters, so only texts with an @ or a phone number go through the counts.
        values = values.where(F.col("v.text").contains("@") | F.col("v.text").rlike(TEXT_PHONE))
        without_emails = F.regexp_replace("v.text", TEXT_EMAIL, REDACTED_EMAIL)
        found.append(values.select(
            F.lit(name).alias("table_name"), "v.column_name", ROW_KEY,
            F.regexp_count("v.text", F.lit(TEXT_EMAIL)).cast("long").alias("emails"),
            F.regexp_count(without_emails, F.lit(TEXT_PHONE)).cast("long").alias("phones")))
    return reduce(DataFrame.unionAll, found).where("emails > 0 OR phones > 0").distinct()


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row, NULL, empty and distinct counts and the longest text of every column.

    Each table is read once. Its rows become (column, value) pairs that are
    counted per value before they are counted per column, so a value that most
    rows hold is no obstacle to exact distinct counts.
    """
    def as_text(field: T.StructField) -> Column:
        # Instants as numbers: their text depends on the session time zone and may repeat when clocks change.
        return (F.unix_micros(field.name) if field.dataType == T.TimestampType() else F.col(field.name)).cast("string")

    pairs, columns = [], []
    for name, df in tables.items():
        columns += [(name, field.name, field.dataType == T.StringType()) for field in df.schema]
        pairs.append(distinct_rows(df, schemas.ALL_TABLES[name]).select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(field.name).alias("column_name"), as_text(field).alias("value")) for field in df.schema])).alias("v")))
    values = reduce(DataFrame.unionAll, pairs).groupBy("table_name", "v.column_name", "v.value").agg(F.count("*").alias("n"))
    counts = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_count"), F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("longest"))
    listed = df.sparkSession.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    totals = [F.coalesce(name, F.lit(0)).alias(name) for name in ("row_count", "null_count", "empty_count", "distinct_count")]
    return listed.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *totals, F.when(F.col("is_text"), F.col("longest")).alias("max_length"))
