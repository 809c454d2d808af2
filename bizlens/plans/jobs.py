"""Jobs that write tables: ingestion, loads, masking, merges, retention, search index.

The ``*_into`` functions take their input DataFrames and an output folder;
the functions named like the jobs take ``(spark, base_dir)``, write below
``target``, or else a fresh folder inside the cluster's shared checkpoint
folder, and return the job's result. A second run on the same target replaces
or resumes what the first one wrote. Every output is a new version (see ``sources.store``), so a
rerun replaces the previous result without deleting anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from bizlens import schemas
from bizlens.functions.time import utc_date
from bizlens.operators import catalog as ca
from bizlens.operators import monitoring as mo
from bizlens.operators import planning as pl
from bizlens.operators import quality as qu
from bizlens.operators import search as se
from bizlens.operators.customers import mask_accounts
from bizlens.operators.inventory import with_available
from bizlens.operators.sales import daily_sales, line_amount, order_digests
from bizlens.plans.reports import RETENTION_AS_OF
from bizlens.session import job_dir, run_id
from bizlens.sources import store
from bizlens.sources.tables import Tables, distinct_rows

# Ingestion ----------------------------------------------------------------

INGEST_COUNTS = "table_name string, rows_read long, repeats_dropped long, rows_quarantined long, rows_written long"


def _derived(spec: schemas.TableSpec, df: DataFrame) -> DataFrame:
    if spec.name == schemas.STOCK.name:
        return with_available(df)
    if spec.name == schemas.LINES.name:
        return df.withColumn("line_amount", line_amount(df))
    return df


def ingest_business_tables_into(spark: SparkSession, base_dir: str, out_root: str) -> tuple[str, DataFrame]:
    """Validate the six business tables and write them as one new version.

    Per table: exact repeats are dropped, every row is checked against the
    declared rules, and the rows are written once, partitioned by
    ``quality`` ('clean' or 'quarantined', the latter with the rules they
    break) and, for stock, by snapshot date. Clean stock rows gain
    ``quantity_available`` and clean lines ``line_amount``. Returns the
    version folder and the per-table counts.
    """
    tables = Tables(spark, base_dir)
    version = store.new_version_path(out_root)
    counts = []
    for spec in schemas.BUSINESS_TABLES:
        raw = tables.load(spec.name)
        rows_read = raw.count()
        # Clean and quarantined counts are observed while the write runs. (The
        # read count is a plain count: range partitioning samples its input in
        # a separate pass, which an observation of the raw rows would count too.)
        kept = Observation(f"kept_{spec.name}")
        if spec.name == schemas.STOCK.name:
            # Written by date: range partitioning keeps each task on a run of dates.
            unique = raw.repartitionByRange("snapshot_date", spec.key).distinct()
        else:
            unique = distinct_rows(raw, spec)
        flagged = _derived(spec, unique).withColumn("failed_rules", qu.failed_rules(spec))
        flagged = flagged.withColumn(
            "quality", F.when(F.size("failed_rules") > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
        )
        flagged = flagged.observe(
            kept,
            F.count_if(F.col("quality") == "clean").alias("clean"),
            F.count_if(F.col("quality") == "quarantined").alias("quarantined"),
        )
        parts = ["quality"] + (["snapshot_date"] if spec.name == schemas.STOCK.name else [])
        flagged.write.mode("errorifexists").partitionBy(*parts).parquet(f"{version}/{spec.name}")
        clean, bad = kept.get["clean"], kept.get["quarantined"]
        counts.append((spec.name, rows_read, rows_read - clean - bad, bad, clean))
    store.mark_committed(spark, version)
    return version, spark.createDataFrame(counts, INGEST_COUNTS)


def clean_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Clean rows of one ingested table from the newest committed version."""
    version = store.latest_version(spark, out_root)
    if version is None:
        raise FileNotFoundError(f"no committed ingestion below {out_root}")
    return spark.read.parquet(f"{version}/{name}").filter(F.col("quality") == "clean").drop("quality", "failed_rules")


def ingest_business_tables(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Validate the six business tables, quarantine failing rows and write clean typed tables."""
    return ingest_business_tables_into(spark, base_dir, target or job_dir(spark, "ingest_business_tables"))[1]


# Nightly stock load -------------------------------------------------------

def load_stock_day(stock: DataFrame, table_root: str, day: str) -> str:
    """Load one snapshot date: distinct rows plus available quantity, as a new load of that partition."""
    rows = with_available(distinct_rows(stock.filter(F.col("snapshot_date") == F.lit(day).cast("date")), schemas.STOCK))
    return store.write_partition_load(rows, table_root, "snapshot_date", day)


def nightly_stock_load_into(
    spark: SparkSession, stock: DataFrame, table_root: str, resume: bool = False
) -> DataFrame:
    """Load every snapshot date, oldest first, into a table partitioned by date.

    Every date is loaded, and each new load replaces the date for readers, so
    corrected counts take effect. With ``resume``, for a job restarted after a
    stop, dates that already have a committed load are skipped.
    Rows are never duplicated either way. Returns the stored table.

    When more than one date is to be loaded, the source is first copied once,
    partitioned by date, into a hidden ``_staging`` folder of this run; each
    date's load then reads only its own partition, so loading D dates costs
    two passes over the source instead of D. The staging copy is removed
    once every date is loaded.
    """
    days = [r[0].isoformat() for r in stock.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    done = store.committed_partitions(spark, table_root, "snapshot_date") if resume else {}
    todo = [day for day in days if day not in done]
    if len(todo) <= 1:
        for day in todo:
            load_stock_day(stock, table_root, day)
        stored = store.read_partitioned(spark, table_root, "snapshot_date")
        return with_available(stock.limit(0)) if stored is None else stored
    staging = f"{table_root.rstrip('/')}/_staging/{run_id()}"
    # Range partitioning keeps each task on a run of dates, with few files per date.
    stock.repartitionByRange("snapshot_date", schemas.STOCK.key).write.partitionBy("snapshot_date").parquet(staging)
    source = spark.read.schema(schemas.STOCK.schema).parquet(staging)
    for day in todo:
        load_stock_day(source, table_root, day)
    store.remove_run_folder(spark, staging)
    return store.read_partitioned(spark, table_root, "snapshot_date")


def stock_load_summary(stored: DataFrame) -> DataFrame:
    return stored.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("quantity_on_hand").cast("long")).alias("total_on_hand"),
        F.sum(F.col("quantity_reserved").cast("long")).alias("total_reserved"),
        F.sum(F.col("quantity_available").cast("long")).alias("total_available"),
    )


def nightly_stock_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load stock date by date into a table partitioned by snapshot date; per-date totals."""
    stored = nightly_stock_load_into(spark, Tables(spark, base_dir).stock(), target or job_dir(spark, "nightly_stock_load"))
    return stock_load_summary(stored)


# Daily sales table --------------------------------------------------------

def _newest_days(versions: DataFrame) -> DataFrame:
    """The rows of every day from the last version that holds the day."""
    newest = versions.where("digest IS NOT NULL").groupBy("order_date").agg(F.max("version").alias("version"))
    return versions.join(newest, ["order_date", "version"]).drop("version")


def refresh_sales_mart_into(
    spark: SparkSession, orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame, table_root: str
) -> DataFrame:
    """Bring the daily sales table at ``table_root`` up to date and return it.

    Every stored day has one more row, without sales, that keeps a digest of
    the day's orders and their lines. Only days whose digest differs are computed; they are
    written as one new version, which replaces those days for readers, also
    when no order is left on them. A repeated run writes nothing.
    A change of accounts or products alone takes effect when an order of that
    day changes.
    """
    digests = order_digests(orders, lines)
    versions = store.read_all_versions(spark, table_root)
    if versions is not None:
        known = _newest_days(versions).where("digest IS NOT NULL").select("order_date", F.col("digest").alias("stored"))
        digests = digests.join(known, "order_date", "full").withColumn("digest", F.coalesce("digest", F.lit("")))
        digests = digests.where("NOT digest <=> stored").drop("stored")
    changed = digests.checkpoint()
    if versions is None or not changed.isEmpty():
        sales = daily_sales(orders.join(changed, "order_date", "left_semi"), lines, customers, products)
        store.write_version(sales.unionByName(changed, allowMissingColumns=True), table_root)
        store.merge_versions(spark, table_root, _newest_days)
        versions = store.read_all_versions(spark, table_root)
    return _newest_days(versions).where("digest IS NULL").drop("digest")


def refresh_sales_mart(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Bring the daily sales table by region and category up to date, replacing changed days only."""
    t = Tables(spark, base_dir)
    root = target or job_dir(spark, "refresh_sales_mart")
    return refresh_sales_mart_into(spark, t.orders(), t.lines(), t.customers(), t.products(), root)


# Demand forecast ----------------------------------------------------------

# First day of the sales history that forecasts use, the months they are tried on and those they are made for.
HISTORY_START = "2024-01-01"
TRIAL_MONTH, TRIAL_END = "2026-03-01", "2026-05-31"
FORECAST_MONTH = "2026-06-01"


def forecast_product_demand(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write each product's expected units for the next three months; return a trial on the last three."""
    t = Tables(spark, base_dir)
    units = pl.monthly_units(t.orders(), t.lines(), HISTORY_START, TRIAL_END)
    store.write_version(pl.forecast_units(units, FORECAST_MONTH), target or job_dir(spark, "forecast_product_demand"))
    return pl.forecast_units(units, TRIAL_MONTH).join(units, ["product_id", "month"], "left").select(
        "product_id", "month", "forecast_units", F.coalesce("units", F.lit(0)).alias("actual_units"))


# Masked accounts ----------------------------------------------------------

def mask_pii_into(spark: SparkSession, customers: DataFrame, table_root: str) -> DataFrame:
    """Write the masked account table as a new version and return it."""
    path = store.write_version(mask_accounts(customers), table_root)
    return spark.read.parquet(path)


def mask_pii(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the customer table with contact names, e-mails and phones masked."""
    return mask_pii_into(spark, Tables(spark, base_dir).customers(), target or job_dir(spark, "mask_pii"))


# Order status merge -------------------------------------------------------

def latest_changes(history: DataFrame) -> DataFrame:
    """Per order, the change with the greatest changed_at, then the greatest change id.

    A ranking window per order: an order has a handful of changes, and when
    the history was de-duplicated by order the window needs no new shuffle.
    """
    newest_first = Window.partitionBy("order_id").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    return (
        history.withColumn("position", F.row_number().over(newest_first))
        .filter(F.col("position") == 1)
        .select("order_id", "changed_at", "change_id", F.col("status").alias("new_status"))
    )


def merge_status(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with the status of their latest change; updated_at becomes the later time.

    Both sides come out of steps partitioned by order_id (the orders'
    de-duplication and the per-order ranking), so the join adds no shuffle.
    Changes of unknown orders are ignored.
    """
    merged = distinct_rows(orders, schemas.ORDERS).join(changes, "order_id", "left")
    return merged.withColumns(
        {
            "status": F.coalesce("new_status", "status"),
            "updated_at": F.greatest("updated_at", "changed_at"),
        }
    ).select(*schemas.ORDERS.schema.fieldNames())


def apply_status_changes_into(spark: SparkSession, orders: DataFrame, history: DataFrame, table_root: str) -> DataFrame:
    """Rewrite the orders table, as a new version, with every order's latest status."""
    changes = latest_changes(
        distinct_rows(history, schemas.STATUS_LOG, "order_id", "changed_at", "status", by="order_id")
    )
    path = store.write_version(merge_status(orders, changes), table_root)
    return spark.read.parquet(path)


def apply_status_changes(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the orders table with each order's latest logged status."""
    t = Tables(spark, base_dir)
    merged = apply_status_changes_into(spark, t.orders(), t.status_log(), target or job_dir(spark, "apply_status_changes"))
    return merged.select("order_id", "status", "updated_at")


# Log retention ------------------------------------------------------------

def apply_log_policy_into(spark: SparkSession, logs: DataFrame, as_of: str, table_root: str) -> DataFrame:
    """Rewrite the log store, as a new version partitioned by event date, with retained rows only.

    Rows are range-partitioned on (event_date, log_id) before copies are
    removed, so each task writes a contiguous run of dates (few files per
    date) and a busy date is still spread over several tasks.
    """
    kept = (
        logs.filter(mo.retention_kept(as_of))
        .withColumn("event_date", utc_date("ts"))
        .repartitionByRange("event_date", "log_id")
        .distinct()
    )
    path = store.write_version(kept, table_root, ["event_date"])
    return spark.read.parquet(path)


def apply_log_policy(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the log store keeping only what the retention policy keeps."""
    kept = apply_log_policy_into(
        spark, Tables(spark, base_dir).logs(), RETENTION_AS_OF, target or job_dir(spark, "apply_log_policy")
    )
    return kept.select(*schemas.SERVICE_LOGS.schema.fieldNames())


# Data dictionary and search index -----------------------------------------

def read_dictionary(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Dictionary entries; the files that are not valid JSON objects are written as a report."""
    files = Tables(spark, base_dir).dictionary_files()
    folder = target or job_dir(spark, "read_dictionary")
    store.write_version(ca.invalid_files(files), f"{folder}/invalid_files")
    return ca.read_dictionary(files)


@dataclass
class UpsertResult:
    index: DataFrame
    counts: DataFrame
    version: str


def upsert_into_index(spark: SparkSession, index_root: str, batch: DataFrame) -> UpsertResult:
    """Upsert documents into the newest index version and write the result as the next version.

    ``batch`` may hold several documents per id; the later-modified file,
    then the larger file name, then the later position wins when the batch
    carries those columns. An empty batch writes an unchanged copy.
    """
    current = store.read_latest(spark, index_root)
    docs = batch
    if {"modified_at", "file_name", "entry_index"} <= set(batch.columns):
        valid = F.col("id").isNotNull() & (F.col("id") != F.lit(""))
        docs = ca.latest_per_id(batch.filter(valid)).unionByName(
            batch.filter(~valid).select(*ca.DOCUMENT_COLUMNS)
        )
        counts = batch.agg(
            F.count_if(valid).alias("succeeded"), F.count_if(~valid).alias("failed")
        )
    else:
        counts = None
    if current is None:
        current = spark.createDataFrame([], docs.select(*ca.DOCUMENT_COLUMNS).schema)
    new_index, upsert_counts = se.upsert_documents(current.select(*ca.DOCUMENT_COLUMNS), docs.select(*ca.DOCUMENT_COLUMNS))
    version = store.write_version(new_index, index_root)
    return UpsertResult(spark.read.parquet(version), counts if counts is not None else upsert_counts, version)


REFRESH_COUNTS = (
    "files_read long, files_invalid long, entries_skipped long, documents_built long, "
    "documents_succeeded long, documents_failed long"
)


def refresh_search_index_into(spark: SparkSession, files: DataFrame, index_root: str) -> tuple[DataFrame, UpsertResult]:
    """Read dictionary files, build documents and upsert them; returns the counts row and the upsert."""
    parsed = ca.parsed_files(files)
    file_counts = parsed.agg(
        F.count(F.lit(1)).alias("files_read"), F.count_if(~F.col("valid")).alias("files_invalid")
    )
    entries = ca.dictionary_entries(files)
    entry_counts = entries.agg(
        F.count_if(F.col("name").isNull()).alias("entries_skipped"),
        F.count_if(F.col("name").isNotNull()).alias("documents_built"),
    )
    batch = ca.search_documents_of(entries)
    result = upsert_into_index(spark, index_root, batch)
    one_row = [
        file_counts.select("files_read").scalar().alias("files_read"),
        file_counts.select("files_invalid").scalar().alias("files_invalid"),
        entry_counts.select("entries_skipped").scalar().alias("entries_skipped"),
        entry_counts.select("documents_built").scalar().alias("documents_built"),
        result.counts.select("succeeded").scalar().alias("documents_succeeded"),
        result.counts.select("failed").scalar().alias("documents_failed"),
    ]
    return spark.range(1).select(*one_row), result


def refresh_search_index(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the dictionary search index and report file and document counts."""
    files = Tables(spark, base_dir).dictionary_files()
    counts, _ = refresh_search_index_into(spark, files, target or job_dir(spark, "refresh_search_index"))
    return counts


def embed_search_documents_into(spark: SparkSession, files: DataFrame, index_root: str) -> DataFrame:
    """Build the documents, embed each one and store the vectors in a new index version."""
    docs = ca.build_search_documents(files)
    indexed = docs.join(se.embed_documents(docs), "id")
    path = store.write_version(indexed, index_root)
    return spark.read.parquet(path).select("id", "embedding")


def embed_search_documents(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Embed every dictionary document and store the vectors in the index."""
    files = Tables(spark, base_dir).dictionary_files()
    return embed_search_documents_into(spark, files, target or job_dir(spark, "embed_search_documents"))
