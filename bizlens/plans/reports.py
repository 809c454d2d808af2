"""The standard report set, run against one folder of business tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame with the report's standard
parameters. The operators behind them take every parameter explicitly; this
module only fixes the values a scheduled run uses. Where a report takes
``filters``, these are its operator's parameters and replace the standard ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bizlens import schemas
from bizlens.functions.masking import redact_text
from bizlens.operators import bursts as bu
from bizlens.operators import catalog as ca
from bizlens.operators import customers as cu
from bizlens.operators import inventory as inv
from bizlens.operators import log_templates as lt
from bizlens.operators import monitoring as mo
from bizlens.operators import planning as pl
from bizlens.operators import purchasing as pu
from bizlens.operators import quality as qu
from bizlens.operators import relationships as rl
from bizlens.operators import sales as sa
from bizlens.operators import search as se
from bizlens.session import job_dir, shared_dir
from bizlens.sources.tables import Tables, distinct_rows, table_path

# Business date the scheduled reports are produced for; the sales quarter,
# the twelve-month customer window and the overdue check count from it.
REPORT_DATE = date(2026, 6, 15)
# Sales-representative report range: the quarter to date.
REP_RANGE = (date(2026, 4, 1), date(2026, 6, 15))
# Standard period and length of the sales reports.
SALES_PERIOD = {"as_of": REPORT_DATE, "top_n": 10}
# Saved searches run by the scheduled keyword reports.
CUSTOMER_KEYWORD = "trading"
PRODUCT_KEYWORD = "ＰＬＵＳ"
# Product finder defaults: category and inclusive price band.
FINDER_CATEGORY = "電子機器"
FINDER_PRICE_BAND = (10000, 100000)


# Inventory -----------------------------------------------------------------

def inventory_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock row of the latest snapshot date, with available quantity."""
    return inv.inventory_snapshot(Tables(spark, base_dir).stock())


def query_inventory(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Shippable stock (available above zero) of active products per warehouse at the latest snapshot."""
    t = Tables(spark, base_dir)
    return inv.query_inventory(t.stock(), t.products(), t.warehouses(), **filters)


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-category totals of the shippable stock rows."""
    t = Tables(spark, base_dir)
    return inv.category_summary(inv.query_inventory(t.stock(), t.products(), t.warehouses()))


def low_stock(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Active products with at most 10 units available at the latest snapshot, zero and negative included."""
    t = Tables(spark, base_dir)
    return inv.low_stock(t.stock(), t.products(), t.warehouses(), **{"threshold": 10} | filters)


def query_inventory_trend(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Stock totals per date, category and product name over the last three months of snapshots."""
    t = Tables(spark, base_dir)
    return inv.query_inventory_trend(t.stock(), t.products(), **{"months": 3} | filters)


def product_keyword_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shippable stock of active products whose name contains the saved keyword, ignoring case and width."""
    t = Tables(spark, base_dir)
    return inv.query_inventory(
        t.stock(), t.products(), t.warehouses(), product_name_keyword=PRODUCT_KEYWORD
    )


def stock_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-hand stock per category at the latest snapshot, any product status."""
    t = Tables(spark, base_dir)
    return inv.stock_by_category(t.stock(), t.products())


def stock_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and quantity totals per warehouse at the latest snapshot."""
    t = Tables(spark, base_dir)
    return inv.stock_by_warehouse(t.stock(), t.warehouses())


def stock_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per category and month with the change from the previous month."""
    t = Tables(spark, base_dir)
    return inv.stock_month_over_month(t.stock(), t.products())


def snapshot_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-warehouse pairs present, dropped and added at each snapshot date."""
    return inv.snapshot_coverage(Tables(spark, base_dir).stock())


def computed_columns_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available quantity of every stock row."""
    return inv.computed_columns_stock(Tables(spark, base_dir).stock())


# Customers -----------------------------------------------------------------

def query_customers(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Active customer accounts with contact data masked."""
    return cu.query_customers(Tables(spark, base_dir).customers(), **filters)


def customer_keyword_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers whose company name contains the saved keyword, contacts masked."""
    return cu.query_customers(
        Tables(spark, base_dir).customers(), company_name_keyword=CUSTOMER_KEYWORD
    )


def query_customer_orders_summary(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Per account: non-cancelled orders of the last twelve months and open orders among them."""
    t = Tables(spark, base_dir)
    return cu.query_customer_orders_summary(t.customers(), t.orders(), **{"as_of": REPORT_DATE} | filters)


def credit_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit limit against open orders per account, with headroom and an over-limit flag."""
    t = Tables(spark, base_dir)
    return cu.credit_exposure(t.customers(), t.orders())


def latest_order_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's newest order, its status and the sales representative."""
    t = Tables(spark, base_dir)
    return cu.latest_order_per_customer(t.customers(), t.orders())


def customer_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account: masked contact, latest order and open exposure against credit."""
    t = Tables(spark, base_dir)
    return cu.customer_overview(t.customers(), t.orders())


def customers_by_prefecture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of accounts per prefecture."""
    return cu.customers_by_prefecture(Tables(spark, base_dir).customers())


def customer_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts linked through a shared code, e-mail or phone, grouped transitively."""
    return cu.customer_duplicate_groups(Tables(spark, base_dir).customers())


# Orders and sales ----------------------------------------------------------

def query_orders(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Order headers with customer attributes, newest first."""
    t = Tables(spark, base_dir)
    return sa.query_orders(t.orders(), t.customers(), **filters)


def sales_by_customer(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """This quarter's top ten customers by stored order totals."""
    t = Tables(spark, base_dir)
    return sa.sales_by_customer(t.orders(), t.customers(), **SALES_PERIOD | filters)


def sales_by_category(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """This quarter's line-amount sales per product category."""
    t = Tables(spark, base_dir)
    return sa.sales_by_category(t.orders(), t.lines(), t.products(), **SALES_PERIOD | filters)


def sales_by_month(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """This quarter's sales per calendar month, latest first."""
    return sa.sales_by_month(Tables(spark, base_dir).orders(), **SALES_PERIOD | filters)


def top_customer_trend(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Monthly sales of this quarter's top ten customers."""
    t = Tables(spark, base_dir)
    return sa.top_customer_trend(t.orders(), t.customers(), **SALES_PERIOD | filters)


def lifetime_sales_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time stored order totals per company name."""
    t = Tables(spark, base_dir)
    return sa.lifetime_sales_by_company(t.orders(), t.customers())


def sales_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity and line amount sold per product name."""
    t = Tables(spark, base_dir)
    return sa.sales_by_product(t.lines(), t.products())


def sales_by_rep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts, orders and sales per sales representative this quarter."""
    t = Tables(spark, base_dir)
    return sa.sales_by_rep(t.customers(), t.orders(), *REP_RANGE)


def orders_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and stored amount per status."""
    return sa.orders_by_status(Tables(spark, base_dir).orders())


def overdue_orders(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Unshipped orders past their required date."""
    return sa.overdue_orders(Tables(spark, base_dir).orders(), **{"as_of": REPORT_DATE} | filters)


def order_lines_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with order number, product and computed amount."""
    t = Tables(spark, base_dir)
    return sa.order_lines_detail(t.lines(), t.orders(), t.products())


def price_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with missing prices filled from the catalogue and amounts recomputed."""
    t = Tables(spark, base_dir)
    return sa.price_order_lines(t.lines(), t.products())


def computed_columns_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed amount of every order line."""
    return sa.computed_columns_lines(Tables(spark, base_dir).lines())


def find_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active products of the saved category within the saved price band."""
    low, high = FINDER_PRICE_BAND
    return sa.find_products(
        Tables(spark, base_dir).products(), FINDER_CATEGORY, low, high, active_only=True
    )


def products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of products per category."""
    return sa.products_by_category(Tables(spark, base_dir).products())


def customer_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's non-cancelled orders with a running total."""
    return sa.customer_order_history(Tables(spark, base_dir).orders())


# Data quality ----------------------------------------------------------------

def _business_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {spec.name: t.load(spec.name) for spec in schemas.BUSINESS_TABLES}


def check_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking a not-null, length or value rule of the business tables."""
    return qu.check_rows(_business_tables(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated primary-key and unique-key values of the business tables."""
    return qu.check_unique(_business_tables(spark, base_dir))


def check_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose foreign key has no parent row."""
    return qu.check_references(_business_tables(spark, base_dir))


def reconcile_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose stored total differs from their lines, and orders without lines."""
    t = Tables(spark, base_dir)
    return qu.reconcile_order_totals(t.orders(), t.lines())


def check_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order status changes that leave the allowed path."""
    return qu.check_status_transitions(Tables(spark, base_dir).status_log())


# Personal data -------------------------------------------------------------

def redact_order_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order notes with e-mail addresses and phone numbers replaced."""
    orders = distinct_rows(Tables(spark, base_dir).orders(), schemas.ORDERS, "notes")
    return orders.select("order_id", redact_text("notes").alias("notes"))


def redact_log_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log messages and dimensions with e-mail addresses and phone numbers replaced."""
    return mo.redact_log_messages(Tables(spark, base_dir).logs())


# Data dictionary and search ------------------------------------------------

# Saved catalogue search run by the scheduled search report.
CATALOG_QUERY = "在庫 スナップショット snapshot"


def get_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of every documented table; the files' join recipes are written as a table beside it."""
    metadata = ca.get_metadata(Tables(spark, base_dir).dictionary_files())
    metadata.entity_relationships.write.parquet(f"{job_dir(spark, 'get_metadata')}/entity_relationships")
    return metadata.tables


def build_search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One searchable document per documented table."""
    return ca.build_search_documents(Tables(spark, base_dir).dictionary_files())


def search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best dictionary documents for the saved search by BM25."""
    docs = ca.build_search_documents(Tables(spark, base_dir).dictionary_files())
    return se.search_documents(docs, CATALOG_QUERY, k=5)


def pii_column_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documented columns marked as personal data."""
    return ca.pii_column_inventory(Tables(spark, base_dir).dictionary_files())


def dictionary_join_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest relationship hops from each documented table to each business table."""
    shared_dir(spark)
    return ca.dictionary_join_paths(Tables(spark, base_dir).dictionary_files())


def vector_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other embeddings of every embedding by cosine similarity."""
    return se.vector_search(Tables(spark, base_dir).embeddings(), k=5)


# Service logs and metrics --------------------------------------------------

# Search term of the scheduled troubleshooting report and the number of rows it shows.
TRACE_TERMS = ["tool_call"]
TRACE_ROWS = 20
# Retention is applied as of the start of the report date.
RETENTION_AS_OF = "2026-06-15 00:00:00"


def error_rate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request error rate per five-minute window, alerting above five percent."""
    return mo.error_rate_alerts(Tables(spark, base_dir).logs())


def latency_p95_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p95 gateway latency per five-minute window, alerting above 5,000 ms."""
    return mo.latency_p95_alerts(Tables(spark, base_dir).logs())


def cpu_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean CPU per resource over sliding five-minute windows, alerting above eighty percent."""
    return mo.cpu_alerts(Tables(spark, base_dir).metrics())


def quota_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gateway requests per client and minute against the call quota and request-size limit."""
    return mo.quota_audit(Tables(spark, base_dir).logs())


def recent_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty newest log rows mentioning the saved search term."""
    return mo.recent_traces(Tables(spark, base_dir).logs(), TRACE_TERMS, TRACE_ROWS)


def alert_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of back-to-back alerting windows merged into incidents."""
    logs = Tables(spark, base_dir).logs()
    return mo.alert_incidents(mo.error_rate_alerts(logs), mo.latency_p95_alerts(logs))


def quota_bursts(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Clients' highest number of calls within any 60 seconds, per day."""
    return bu.quota_bursts(Tables(spark, base_dir).logs(), **filters)


def failure_anomalies(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Hours with more failed requests than is normal for that hour of the week."""
    return bu.failure_anomalies(Tables(spark, base_dir).logs(), **filters)


def log_message_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the services report and how often, with the variable words of messages left out."""
    return lt.message_templates(Tables(spark, base_dir).logs())


def tool_latency_by_operation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily calls, failures and p50/p95 latency per tool."""
    return mo.tool_latency_by_operation(Tables(spark, base_dir).logs())


def client_usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gateway usage per client."""
    return mo.client_usage_daily(Tables(spark, base_dir).logs())


def agent_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, events, failures and tools of each agent session found in log dimensions."""
    return mo.agent_sessions(Tables(spark, base_dir).logs())


def daily_active_clients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct gateway clients per day."""
    return mo.daily_active_clients_approx(Tables(spark, base_dir).logs())


# Operations reports -------------------------------------------------------

# Products without sales for this many days before the report date count as inactive.
INACTIVE_DAYS = 90


def order_fulfilment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from order to shipment per order month."""
    return sa.order_fulfilment_times(Tables(spark, base_dir).orders())


def status_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours orders stay in each status."""
    return sa.status_dwell_times(Tables(spark, base_dir).status_log())


def inactive_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active products in stock that sold nothing in the last 90 days."""
    t = Tables(spark, base_dir)
    return inv.inactive_stock(t.stock(), t.products(), t.orders(), t.lines(), REPORT_DATE, INACTIVE_DAYS)


# Stock planning: days of sales looked back on, and the supplier lead time in days.
DEMAND_WINDOW_DAYS = 30
LEAD_TIME_DAYS = 14


def stock_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold against average stock per product and month."""
    t = Tables(spark, base_dir)
    return inv.stock_turnover(t.stock(), t.orders(), t.lines())


def reorder_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active products whose stock will not cover the lead time at the current sales rate."""
    t = Tables(spark, base_dir)
    return inv.reorder_suggestions(
        t.stock(), t.products(), t.orders(), t.lines(), REPORT_DATE, DEMAND_WINDOW_DAYS, LEAD_TIME_DAYS
    )


# Planning --------------------------------------------------------------------

def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-order month who order again in later months."""
    return sa.customer_cohort_retention(Tables(spark, base_dir).orders(), REPORT_DATE)


def customer_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and value scores of the last twelve months' customers."""
    shared_dir(spark)
    return sa.customer_value_scores(Tables(spark, base_dir).orders(), REPORT_DATE)


def supplier_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of ordered units shipped by the promised date, per supplier and month."""
    purchases, shipments = (spark.read.parquet(table_path(base_dir, t)) for t in ("purchase_lines", "supplier_shipments"))
    return pu.supplier_fill_rates(purchases, shipments, REPORT_DATE)


# Sales period of the ABC classes: the twelve months up to the report date.
ABC_START = date(2025, 6, 15)
# First day of the backlog report.
BACKLOG_START = date(2024, 1, 1)


def project_stockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each product will run out, given stock, orders still to ship and promised deliveries."""
    t = Tables(spark, base_dir)
    purchases, shipments = (spark.read.parquet(table_path(base_dir, name)) for name in ("purchase_lines", "supplier_shipments"))
    return pl.project_stockouts(t.products(), t.stock(), t.orders(), t.lines(), purchases, shipments)


def allocate_open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock on hand assigned to open order lines, most urgent first."""
    t = Tables(spark, base_dir)
    return pl.allocate_open_orders(t.orders(), t.lines(), t.stock())


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs in the same orders, with how much more often than by chance."""
    t = Tables(spark, base_dir)
    return pl.products_bought_together(t.orders(), t.lines())


def stock_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products classed A, B or C by their share of the last twelve months' sales, with their stock."""
    shared_dir(spark)
    t = Tables(spark, base_dir)
    return pl.stock_abc_classes(t.products(), t.orders(), t.lines(), t.stock(), ABC_START, REPORT_DATE)


def order_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open orders and their value at the end of every day since the start of 2024."""
    t = Tables(spark, base_dir)
    return pl.order_backlog_daily(t.orders(), t.status_log(), BACKLOG_START, REPORT_DATE)


# Audits ------------------------------------------------------------------------

def metadata_first_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agent sessions with data calls, and how many came before the data dictionary was consulted."""
    return mo.metadata_first_audit(Tables(spark, base_dir).logs())


def pii_leak_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses and phone numbers in columns that are not meant to hold any."""
    t = Tables(spark, base_dir)
    scanned = (schemas.PRODUCTS, schemas.WAREHOUSES, schemas.CUSTOMERS, schemas.ORDERS, schemas.STATUS_LOG, schemas.SERVICE_LOGS)
    return qu.scan_for_pii({spec.name: t.load(spec.name) for spec in scanned})


def profile_business_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, NULL, empty and distinct counts and the longest text of every business column."""
    return qu.profile_tables(_business_tables(spark, base_dir))


# Tables whose columns may refer to each other.
RELATED_TABLES = (
    "catalog_products", "warehouse_sites", "stock_snapshots", "customer_accounts", "sales_orders", "order_lines", "order_status_log",
    "purchase_lines", "supplier_shipments",
)


def discover_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose values nearly all occur in a key of another table, whatever the columns are called."""
    shared_dir(spark)
    return rl.discover_relationships({name: spark.read.parquet(table_path(base_dir, name)) for name in RELATED_TABLES})
