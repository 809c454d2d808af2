"""Relationships between tables, found from the values their columns hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 0.95


def column_values(table: DataFrame, places: dict[str, int]) -> DataFrame:
    """(number, text, holders) of every distinct value in the long and string columns that ``places`` numbers; nulls included.

    ``holders`` has the place of each column that holds the value, and in how many
    rows. Repeated rows count once.
    """
    types = dict(table.dtypes)
    cells = F.explode(F.array(*(F.struct(
        (F.col(c) if types[c] == "bigint" else F.lit(None).cast("long")).alias("number"),
        (F.col(c) if types[c] == "string" else F.lit(None).cast("string")).alias("text"), F.lit(place).alias("place")) for c, place in places.items()))).alias("cell")
    rows = F.array(*(F.struct(F.lit(place).alias("place"), F.count_if(F.col("place") == place).alias("rows")) for place in places.values()))
    values = table.distinct().select(cells).select("cell.*").groupBy("number", "text").agg(rows.alias("holders"))
    return values.withColumn("holders", F.filter("holders", lambda held: held.rows > 0))


def discover_relationships(tables: dict[str, DataFrame], least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a column and a key of another table that holds nearly all its values.

    A key is a column without nulls and repeated values. All values are grouped
    once, each with the few columns that hold it, so columns are never compared
    pair by pair, and a value in many rows is one row by then. Each table's values
    are dealt out by value alone, so grouping them across tables moves none.
    """
    named = [(name, column) for name, table in tables.items() for column, kind in table.dtypes if kind in ("bigint", "string")]
    found = reduce(DataFrame.unionAll, (
        column_values(table, {column: place for place, (owner, column) in enumerate(named) if owner == name}) for name, table in tables.items()))
    values = found.groupBy("number", "text").agg(F.flatten(F.collect_list("holders")).alias("holders")).select(
        (F.col("number").isNull() & F.col("text").isNull()).alias("empty"), "holders").checkpoint()
    columns = values.select("empty", F.inline("holders")).groupBy("place").agg(
        F.count_if(~F.col("empty")).alias("distinct_values"), F.coalesce(F.sum(F.when(~F.col("empty"), F.col("rows"))), F.lit(0)).alias("filled_rows"),
        (F.max("rows") == 1).alias("unrepeated"), F.max("empty").alias("has_nulls"))
    keys = columns.where("unrepeated AND NOT has_nulls").select(F.col("place").alias("key"), F.col("distinct_values").alias("key_values"))
    pairs = values.where("NOT empty AND size(holders) > 1").select("holders", F.explode("holders.place").alias("key")).join(
        F.broadcast(keys.select("key")), "key").select("key", F.inline("holders"))
    shared = pairs.groupBy("key", "place").agg(F.count("*").alias("shared_values"), F.sum("rows").alias("shared_rows"))
    names = F.array(*(F.struct(F.lit(name).alias("table"), F.lit(column).alias("column")) for name, column in named))
    related = shared.join(keys, "key").join(columns, "place").where(F.col("shared_values") >= least_share * F.col("distinct_values")).withColumns(
        {"column": F.get(names, F.col("place")), "key": F.get(names, F.col("key"))}).where("column.table != key.table")
    return related.select(
        F.col("column.table").alias("table_name"), F.col("column.column").alias("column_name"), F.col("key.table").alias("key_table"),
        F.col("key.column").alias("key_column"), "distinct_values", (F.col("distinct_values") - F.col("shared_values")).alias("missing_values"),
        (F.col("filled_rows") - F.col("shared_rows")).alias("missing_rows"), (F.col("shared_values") / F.col("key_values")).alias("key_share"))
