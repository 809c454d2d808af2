"""Data-dictionary jobs over nested, loosely shaped JSON.

Dictionary files are JSON documents whose entries accept alternative key
names and mixed element shapes. Bodies are parsed once into Spark's VARIANT
type (``try_parse_json``), which keeps every shape, returns NULL for invalid
text, and lets each field be read with the type it should have. Everything
stays in JVM expressions; one row per file is the unit of parallelism, and
entries fan out with ``posexplode``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.json import accept_repeated_keys, json_object
from bizlens.operators.search import search_documents

# Business tables described by the dictionary, under their dictionary names.
BUSINESS_TABLE_NAMES = ("products", "warehouses", "inventory", "customers", "orders", "order_items")


def _get(v: str, path: str, dtype: str = "string") -> Column:
    return F.expr(f"try_variant_get({v}, '{path}', '{dtype}')")


def _nonempty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


# Bodies beyond this size may be refused by the parser although they are valid.
MAX_BODY_BYTES = 64 << 20


def parsed_files(files: DataFrame, max_body_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Files with their parsed body and whether it is a valid JSON object.

    A body that does not parse and is larger than ``max_body_bytes`` may be
    valid but too large, so the job stops with an error that names the file.
    """
    accept_repeated_keys(files.sparkSession)
    parsed = files.select("file_name", "modified_at", F.octet_length("body").alias("size"), json_object(F.col("body")).alias("doc"))
    too_large = F.raise_error(F.concat(F.lit("dictionary file too large to parse: "), F.col("file_name"))).cast("boolean")
    refused = F.col("doc").isNull() & (F.col("size") > max_body_bytes)
    return parsed.select("file_name", "modified_at", "doc", F.when(refused, too_large).otherwise(F.col("doc").isNotNull()).alias("valid"))


def invalid_files(files: DataFrame) -> DataFrame:
    """Files whose body is not a valid JSON object."""
    return parsed_files(files).filter(~F.col("valid")).select("file_name", "modified_at")


def dictionary_entries(files: DataFrame) -> DataFrame:
    """Every element of every valid file's ``tables`` array, named or not.

    Columns: file_name, modified_at, entry_index (zero-based), entry (VARIANT),
    name (``name`` if non-empty, else ``table_name``) and alt_name
    (``table_name`` if non-empty, else ``name``).
    """
    entries = parsed_files(files).filter("valid").select(
        "file_name", "modified_at",
        F.posexplode(_get("doc", "$.tables", "array<variant>")).alias("entry_index", "entry"),
    )
    name = _nonempty(_get("entry", "$.name"))
    table_name = _nonempty(_get("entry", "$.table_name"))
    return entries.withColumns(
        {"name": F.coalesce(name, table_name), "alt_name": F.coalesce(table_name, name)}
    )


def read_dictionary(files: DataFrame) -> DataFrame:
    """One row per named dictionary entry; invalid files and nameless entries are skipped."""
    return (
        dictionary_entries(files)
        .filter(F.col("name").isNotNull())
        .select(
            "file_name",
            F.col("entry_index").cast("int").alias("entry_index"),
            "name",
            _get("entry", "$.display_name").alias("display_name"),
            _get("entry", "$.description").alias("description"),
            _get("entry", "$.business_context").alias("business_context"),
            F.coalesce(F.size(_get("entry", "$.columns", "array<variant>")), F.lit(0))
            .cast("int")
            .alias("column_count"),
            F.to_json("entry").alias("entry_json"),
        )
    )


@dataclass
class Metadata:
    """Answer of ``get_metadata``: table summaries plus the files' join recipes."""

    tables: DataFrame
    entity_relationships: DataFrame


def get_metadata(
    files: DataFrame, table_name: str | None = None, query: str | None = None, k: int = 5
) -> Metadata:
    """Summaries of documented tables, for choosing how to query and join.

    With ``query``, the ``k`` best search hits answer (source 'search', with rank
    and score) when there are any. Otherwise, with ``table_name`` only that
    table (case-sensitive) is returned, with its column list as JSON text;
    without it every named entry is. Missing text fields are '' and missing
    lists '[]'.
    """
    if query:
        docs = build_search_documents(files)
        hits = search_documents(docs, query, k=k, table_name=table_name)
        if not hits.isEmpty():
            summary = docs.select("id", "display_name", "description", "business_context")
            answer = hits.join(summary, "id").select(
                F.col("id").alias("name"), "display_name", "description", "business_context", "rank", "score",
                F.lit("search").alias("source"),
            )
            return Metadata(answer, _entity_relationships(files))
    entries = dictionary_entries(files).filter(F.col("alt_name").isNotNull())
    if table_name:
        entries = entries.filter(F.col("alt_name") == F.lit(table_name))
    cols = {
        "name": F.col("alt_name"),
        "display_name": F.coalesce(_get("entry", "$.display_name"), F.lit("")),
        "description": F.coalesce(_get("entry", "$.description"), F.lit("")),
        "business_context": F.coalesce(_get("entry", "$.business_context"), F.lit("")),
        "relationships": F.coalesce(F.to_json(_get("entry", "$.relationships", "variant")), F.lit("[]")),
        "common_queries": F.coalesce(F.to_json(_get("entry", "$.common_queries", "variant")), F.lit("[]")),
    }
    if table_name:
        cols["columns"] = F.coalesce(F.to_json(_get("entry", "$.columns", "variant")), F.lit("[]"))
    cols["source"] = F.lit("local_dictionary")
    tables = entries.select(*[c.alias(n) for n, c in cols.items()])
    return Metadata(tables, _entity_relationships(files))


def _entity_relationships(files: DataFrame) -> DataFrame:
    """The join recipes (``entity_relationships``) of every valid file, as JSON text."""
    return (
        parsed_files(files)
        .filter("valid")
        .select("file_name", F.to_json(_get("doc", "$.entity_relationships", "variant")).alias("entity_relationships"))
        .filter(F.col("entity_relationships").isNotNull())
    )


def _lines(array: Column, render) -> Column:
    return F.coalesce(F.array_join(F.transform(array, render), "\n"), F.lit(""))


def search_documents_of(entries: DataFrame) -> DataFrame:
    """Flatten named entries into search documents (one per entry, not yet unique)."""

    def column_line(c: Column) -> Column:
        def part(path: str) -> Column:
            return F.coalesce(F.try_variant_get(c, path, "string"), F.lit(""))

        return F.concat(part("$.name"), F.lit(" ("), part("$.type"), F.lit("): "), part("$.description"))

    def relationship_line(r: Column) -> Column:
        target = F.coalesce(
            F.try_variant_get(r, "$.to_table", "string"),
            F.try_variant_get(r, "$.related_table", "string"),
            F.lit(""),
        )
        desc = F.coalesce(F.try_variant_get(r, "$.description", "string"), F.lit(""))
        return F.concat(target, F.lit(" - "), desc)

    def query_line(q: Column) -> Column:
        pattern = F.coalesce(
            F.try_variant_get(q, "$.sql_pattern", "string"),
            F.try_variant_get(q, "$.example_natural_language", "string"),
            F.lit(""),
        )
        desc = F.coalesce(F.try_variant_get(q, "$.description", "string"), F.lit(""))
        return F.when(
            F.schema_of_variant(q) == F.lit("STRING"), F.try_variant_get(q, "$", "string")
        ).otherwise(F.concat(desc, F.lit(": "), pattern))

    columns = _get("entry", "$.columns", "array<variant>")
    return entries.filter(F.col("name").isNotNull()).select(
        "file_name", "modified_at", "entry_index",
        F.col("name").alias("id"),
        F.col("name").alias("table_name"),
        F.coalesce(_get("entry", "$.display_name"), F.lit("")).alias("display_name"),
        F.coalesce(_get("entry", "$.description"), F.lit("")).alias("description"),
        F.coalesce(_get("entry", "$.business_context"), F.lit("")).alias("business_context"),
        F.coalesce(
            F.exists(columns, lambda c: F.coalesce(F.try_variant_get(c, "$.is_pii", "boolean"), F.lit(False))),
            F.lit(False),
        ).alias("has_pii"),
        _lines(columns, column_line).alias("column_names_text"),
        _lines(_get("entry", "$.relationships", "array<variant>"), relationship_line).alias("relationships_text"),
        _lines(_get("entry", "$.common_queries", "array<variant>"), query_line).alias("common_queries_text"),
        F.to_json("entry").alias("full_content"),
    )


DOCUMENT_COLUMNS = [
    "id", "table_name", "display_name", "description", "business_context", "has_pii",
    "column_names_text", "relationships_text", "common_queries_text", "full_content",
]


def latest_per_id(docs: DataFrame) -> DataFrame:
    """One document per id: the later-modified file, then larger file name, then later position."""
    newest = F.max(F.struct("modified_at", "file_name", "entry_index", *DOCUMENT_COLUMNS[1:]))
    return docs.groupBy("id").agg(newest.alias("d")).select("id", *[f"d.{c}" for c in DOCUMENT_COLUMNS[1:]])


def build_search_documents(files: DataFrame) -> DataFrame:
    """One searchable document per named table entry."""
    return latest_per_id(search_documents_of(dictionary_entries(files)))


def pii_column_inventory(files: DataFrame) -> DataFrame:
    """Columns marked as personal data, by their is_pii flag or the entry's pii_fields list."""
    entries = dictionary_entries(files).filter(F.col("name").isNotNull())
    by_column = entries.select(
        "file_name", F.col("name").alias("table_name"),
        F.explode(_get("entry", "$.columns", "array<variant>")).alias("c"),
    ).select(
        "file_name", "table_name",
        F.try_variant_get("c", "$.name", "string").alias("column_name"),
        F.coalesce(F.try_variant_get("c", "$.is_pii", "boolean"), F.lit(False)).alias("flag"),
        F.lit(False).alias("listed"),
        F.lit(True).alias("documented"),
    )
    by_list = entries.select(
        "file_name", F.col("name").alias("table_name"),
        F.explode(_get("entry", "$.pii_fields", "array<string>")).alias("column_name"),
        F.lit(False).alias("flag"),
        F.lit(True).alias("listed"),
        F.lit(False).alias("documented"),
    )
    return (
        by_column.unionByName(by_list)
        .filter(F.col("column_name").isNotNull())
        .groupBy("file_name", "table_name", "column_name")
        .agg(
            F.bool_or("flag").alias("by_flag"),
            F.bool_or("listed").alias("by_list"),
            F.bool_or("documented").alias("documented"),
        )
        .filter(F.col("by_flag") | F.col("by_list"))
    )


def relationship_edges(files: DataFrame) -> DataFrame:
    """Undirected (a, b) edges between an entry and each relationship target."""
    entries = dictionary_entries(files).filter(F.col("name").isNotNull())
    rel = entries.select("name", F.explode(_get("entry", "$.relationships", "array<variant>")).alias("r"))
    target = F.coalesce(
        _nonempty(F.try_variant_get("r", "$.to_table", "string")),
        _nonempty(F.try_variant_get("r", "$.related_table", "string")),
    )
    edges = rel.select(F.col("name").alias("a"), target.alias("b")).filter(F.col("b").isNotNull())
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def dictionary_join_paths(files: DataFrame, targets: tuple[str, ...] = BUSINESS_TABLE_NAMES) -> DataFrame:
    """Fewest relationship hops from each documented table to each business table.

    A breadth-first search runs from the business tables outward over the
    undirected edges, one join per hop, until no new table is reached. The
    visited set is checkpointed every hop so lineage stays one hop long.
    """
    spark = files.sparkSession
    edges = relationship_edges(files).checkpoint()
    names = dictionary_entries(files).filter(F.col("name").isNotNull()).select("name").distinct()
    visited = spark.createDataFrame([(t, t, 0) for t in targets], "target_table string, node string, hops int")
    frontier = visited
    hops = 0
    while True:
        hops += 1
        reached = (
            frontier.join(edges, frontier["node"] == edges["a"])
            .select("target_table", F.col("b").alias("node"))
            .distinct()
            .join(visited.select("target_table", "node"), ["target_table", "node"], "left_anti")
            .withColumn("hops", F.lit(hops))
            .checkpoint()
        )
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    return (
        visited.join(names, visited["node"] == names["name"])
        .filter(F.col("node") != F.col("target_table"))
        .select(F.col("node").alias("table_name"), "target_table", F.col("hops").cast("int"))
    )
