"""Strict parsing of JSON objects stored as text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Follows the text in the array that is parsed: it is only reached if the text is one whole JSON value.
END = "end of text"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, as JSON does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(text: Column) -> Column:
    """The VARIANT of a text that is exactly one JSON object, else NULL.

    ``try_parse_json`` alone stops after the first value and ignores what
    follows it.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    items = F.try_variant_get(parsed, "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(parsed, "$[1]", "string") == END)
    return F.when(whole & F.schema_of_variant(items[0]).startswith("OBJECT"), items[0])
