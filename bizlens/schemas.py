"""Declared schemas of the business tables, logs and dictionary files.

Each business table mirrors the relational DDL it was exported from: column
types, which columns are declared NOT NULL, and the maximum length of text
columns. The data-quality jobs read these declarations, so a change here
changes what counts as a bad row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A business table: file name, declared columns and constraints."""

    name: str
    schema: T.StructType
    key: str
    not_null: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    # Columns whose equal values mark rows that are exact copies of each other.
    copy_key: str | None = None


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LONG, INT, STR, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
DATE, TS, DOUBLE = T.DateType(), T.TimestampType(), T.DoubleType()
PRICE = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(14, 2)
RATE = T.DecimalType(5, 4)

PRODUCTS = TableSpec(
    name="catalog_products",
    schema=_schema(
        ("product_id", LONG), ("product_code", STR), ("product_name", STR),
        ("category", STR), ("unit_price", PRICE), ("unit", STR),
        ("supplier_name", STR), ("is_active", BOOL), ("created_at", TS),
        ("updated_at", TS),
    ),
    key="product_id",
    not_null=("product_id", "product_code", "product_name", "category", "unit_price",
              "unit", "is_active", "created_at", "updated_at"),
    # Maximum text lengths in characters, as declared by the table DDL.
    max_length={"product_code": 50, "product_name": 200, "category": 100, "unit": 20,
                "supplier_name": 200},
)

WAREHOUSES = TableSpec(
    name="warehouse_sites",
    schema=_schema(
        ("warehouse_id", LONG), ("warehouse_code", STR), ("warehouse_name", STR),
        ("location", STR), ("is_active", BOOL), ("created_at", TS),
    ),
    key="warehouse_id",
    not_null=("warehouse_id", "warehouse_code", "warehouse_name", "location", "is_active",
              "created_at"),
    max_length={"warehouse_code": 20, "warehouse_name": 200, "location": 200},
)

STOCK = TableSpec(
    name="stock_snapshots",
    schema=_schema(
        ("inventory_id", LONG), ("product_id", LONG), ("warehouse_id", LONG),
        ("snapshot_date", DATE), ("quantity_on_hand", INT), ("quantity_reserved", INT),
        ("last_updated_at", TS),
    ),
    key="inventory_id",
    not_null=("inventory_id", "product_id", "warehouse_id", "snapshot_date",
              "quantity_on_hand", "quantity_reserved", "last_updated_at"),
    copy_key="inventory_id",
)

CUSTOMERS = TableSpec(
    name="customer_accounts",
    schema=_schema(
        ("customer_id", LONG), ("customer_code", STR), ("company_name", STR),
        ("contact_name", STR), ("contact_email", STR), ("phone", STR),
        ("prefecture", STR), ("sales_rep_name", STR), ("credit_limit", AMOUNT),
        ("is_active", BOOL), ("created_at", TS), ("updated_at", TS),
    ),
    key="customer_id",
    not_null=("customer_id", "customer_code", "company_name", "credit_limit", "is_active",
              "created_at", "updated_at"),
    max_length={"customer_code": 20, "company_name": 200, "contact_name": 100,
                "contact_email": 254, "phone": 20, "prefecture": 10, "sales_rep_name": 100},
)

ORDERS = TableSpec(
    name="sales_orders",
    schema=_schema(
        ("order_id", LONG), ("order_number", STR), ("customer_id", LONG),
        ("order_date", DATE), ("required_date", DATE), ("shipped_date", DATE),
        ("status", STR), ("total_amount", AMOUNT), ("notes", STR),
        ("created_at", TS), ("updated_at", TS),
    ),
    key="order_id",
    not_null=("order_id", "order_number", "customer_id", "order_date", "status",
              "total_amount", "created_at", "updated_at"),
    max_length={"order_number": 30, "status": 20, "notes": 500},
    copy_key="order_id",
)

LINES = TableSpec(
    name="order_lines",
    schema=_schema(
        ("item_id", LONG), ("order_id", LONG), ("line_number", INT), ("product_id", LONG),
        ("quantity", INT), ("unit_price", PRICE), ("discount_rate", RATE),
    ),
    key="item_id",
    not_null=("item_id", "order_id", "line_number", "product_id", "quantity", "unit_price",
              "discount_rate"),
    copy_key="item_id",
)

STATUS_LOG = TableSpec(
    name="order_status_log",
    schema=_schema(
        ("change_id", LONG), ("order_id", LONG), ("status", STR), ("changed_at", TS),
        ("recorded_at", TS), ("changed_by", STR),
    ),
    key="change_id",
    not_null=("change_id", "order_id", "status", "changed_at", "recorded_at", "changed_by"),
    copy_key="change_id",
)

SERVICE_LOGS = TableSpec(
    name="service_logs",
    schema=_schema(
        ("log_id", STR), ("ts", TS), ("ingested_at", TS), ("layer", STR), ("category", STR),
        ("operation", STR), ("client_id", STR), ("client_ip", STR), ("status_code", INT),
        ("success", BOOL), ("duration_ms", LONG), ("content_length", LONG),
        ("message", STR), ("dimensions", STR),
    ),
    key="log_id",
    not_null=("log_id", "ts", "ingested_at", "layer", "category", "operation", "client_ip",
              "status_code", "message"),
    copy_key="log_id",
)

METRICS = TableSpec(
    name="metric_samples",
    schema=_schema(("ts", TS), ("resource_name", STR), ("cpu_percent", DOUBLE),
                   ("memory_percent", DOUBLE)),
    key="ts",
    not_null=("ts", "resource_name", "memory_percent"),
)

DICTIONARY_FILES = TableSpec(
    name="dictionary_files",
    schema=_schema(("file_name", STR), ("modified_at", TS), ("body", STR)),
    key="file_name",
    not_null=("file_name", "modified_at", "body"),
)

EMBEDDINGS = TableSpec(
    name="embeddings",
    schema=_schema(("vec_id", LONG), ("embedding", T.ArrayType(T.FloatType())),
                   ("label", INT)),
    key="vec_id",
    not_null=("vec_id",),
)

BUSINESS_TABLES = (PRODUCTS, WAREHOUSES, STOCK, CUSTOMERS, ORDERS, LINES)

# Column defaults declared by the table DDL, applied to columns a bulk insert
# omits. "now" is the load time in whole UTC seconds; ids are generated.
NOW = "now"
DEFAULTS = {
    PRODUCTS.name: {"unit": "個", "is_active": True, "created_at": NOW, "updated_at": NOW},
    WAREHOUSES.name: {"is_active": True, "created_at": NOW},
    STOCK.name: {"quantity_on_hand": 0, "quantity_reserved": 0, "last_updated_at": NOW},
    CUSTOMERS.name: {"credit_limit": 0, "is_active": True, "created_at": NOW, "updated_at": NOW},
    ORDERS.name: {"status": "受付", "total_amount": 0, "created_at": NOW, "updated_at": NOW},
    LINES.name: {"discount_rate": 0},
}
ALL_TABLES = {t.name: t for t in (*BUSINESS_TABLES, STATUS_LOG, SERVICE_LOGS, METRICS,
                                  DICTIONARY_FILES, EMBEDDINGS)}
