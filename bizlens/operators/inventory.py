"""Stock snapshot queries.

Stock is a snapshot series: one row per product, warehouse and snapshot date.
Quantities must never be summed across dates, so every query first picks the
dates it reports on. The table-wide latest date is a scalar subquery that
Catalyst pushes into the Parquet scan (and that becomes partition pruning once
the table is partitioned by ``snapshot_date``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.arguments import at_least_one
from bizlens.functions.text import contains_folded, same_text
from bizlens.functions.status import is_cancelled
from bizlens.schemas import LINES, ORDERS, STOCK
from bizlens.sources.tables import distinct_rows

INVENTORY_COLUMNS = [
    "product_code", "product_name", "category", "unit", "unit_price", "warehouse_name",
    "warehouse_location", "snapshot_date", "quantity_on_hand", "quantity_reserved",
    "quantity_available",
]


def available(df: DataFrame) -> Column:
    """On hand minus reserved; negative when more is reserved than held."""
    return (df["quantity_on_hand"] - df["quantity_reserved"]).cast("int")


def with_available(stock: DataFrame) -> DataFrame:
    return stock.withColumn("quantity_available", available(stock))


def latest_date(stock: DataFrame) -> Column:
    """The greatest snapshot date of the whole table, as a scalar subquery."""
    return stock.select(F.max("snapshot_date")).scalar()


QUANTITIES = ("product_id", "warehouse_id", "snapshot_date", "quantity_on_hand", "quantity_reserved")


def snapshot_rows(
    stock: DataFrame, snapshot_date: date | str | None = None, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct stock rows of one date, by default the table-wide latest date.

    The latest date is found before any other filter, and rows of earlier
    dates are never carried forward. ``columns`` narrows the rows (see
    ``distinct_rows``); by default every column is kept.
    """
    day = F.lit(snapshot_date).cast("date") if snapshot_date else latest_date(stock)
    return distinct_rows(stock.filter(F.col("snapshot_date") == day), STOCK, *columns)


def inventory_snapshot(stock: DataFrame, snapshot_date: date | str | None = None) -> DataFrame:
    rows = with_available(snapshot_rows(stock, snapshot_date))
    return rows.select(
        "inventory_id", "product_id", "warehouse_id", "snapshot_date", "quantity_on_hand",
        "quantity_reserved", "quantity_available", "last_updated_at",
    )


def _stock_with_attributes(
    rows: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    category: str | None,
    product_name_keyword: str | None,
) -> DataFrame:
    prods = products.filter(F.col("is_active")).select(
        "product_id", "product_code", "product_name", "category", "unit", "unit_price"
    )
    if category:
        prods = prods.filter(F.col("category") == F.lit(category))
    if product_name_keyword:
        prods = prods.filter(contains_folded("product_name", product_name_keyword))
    sites = warehouses.select(
        "warehouse_id", "warehouse_code", "warehouse_name",
        F.col("location").alias("warehouse_location"),
    )
    return rows.join(prods, "product_id").join(sites, "warehouse_id")


def query_inventory(
    stock: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    category: str | None = None,
    warehouse_code: str | None = None,
    snapshot_date: date | str | None = None,
    product_name_keyword: str | None = None,
    include_zero_stock: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Shippable stock of active products per warehouse on one snapshot.

    Products must exist and be active; warehouses must exist, whatever their
    active flag. Rows need availability above zero unless
    ``include_zero_stock``, which also admits negative availability.
    ``limit`` keeps that many rows of the sorted result; ``None`` keeps all.
    """
    rows = with_available(snapshot_rows(stock, snapshot_date, QUANTITIES))
    if not include_zero_stock:
        rows = rows.filter(F.col("quantity_available") > 0)
    out = _stock_with_attributes(rows, products, warehouses, category, product_name_keyword)
    if warehouse_code:
        out = out.filter(same_text("warehouse_code", warehouse_code))
    out = out.select(*INVENTORY_COLUMNS).orderBy(
        "category", "product_name", "warehouse_name", "product_code"
    )
    if limit is not None:
        out = out.limit(at_least_one("limit", limit))
    return out


def category_summary(stock_rows: DataFrame) -> DataFrame:
    """Totals per category of rows shaped like ``query_inventory``'s output.

    ``item_count`` counts product-warehouse rows, not distinct products.
    """
    return stock_rows.groupBy("category").agg(
        F.sum(F.coalesce(F.col("quantity_on_hand").cast("long"), F.lit(0))).alias("total_on_hand"),
        F.sum(F.coalesce(F.col("quantity_available").cast("long"), F.lit(0))).alias("total_available"),
        F.count(F.lit(1)).alias("item_count"),
    )


def low_stock(
    stock: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    threshold: int = 10,
    category: str | None = None,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Active products with availability at or below ``threshold`` at the latest snapshot."""
    rows = with_available(snapshot_rows(stock, None, QUANTITIES)).filter(F.col("quantity_available") <= threshold)
    if warehouse_id is not None:
        rows = rows.filter(F.col("warehouse_id") == F.lit(warehouse_id))
    out = _stock_with_attributes(rows, products, warehouses, category, None)
    cols = [c for c in INVENTORY_COLUMNS if c != "warehouse_location"]
    return out.select(*cols).orderBy("category", "product_name", "warehouse_name", "product_code")


def query_inventory_trend(
    stock: DataFrame,
    products: DataFrame,
    months: int = 3,
    category: str | None = None,
    product_code: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Stock totals per date, category and product name over recent snapshots.

    The window starts ``months`` calendar months before the table-wide latest
    date (day clamped to the month end) and includes that start. Products that
    share a name and category are reported together.
    """
    at_least_one("months", months)
    start = F.add_months(latest_date(stock), -months)
    rows = distinct_rows(stock.filter(F.col("snapshot_date") >= start), STOCK, *QUANTITIES)
    prods = products.filter(F.col("is_active")).select(
        "product_id", "product_code", "product_name", "category"
    )
    if category:
        prods = prods.filter(F.col("category") == F.lit(category))
    if product_code:
        prods = prods.filter(same_text("product_code", product_code))
    out = (
        rows.join(prods, "product_id")
        .groupBy("snapshot_date", "category", "product_name")
        .agg(
            F.sum(F.col("quantity_on_hand").cast("long")).alias("total_on_hand"),
            F.sum((F.col("quantity_on_hand") - F.col("quantity_reserved")).cast("long")).alias(
                "total_available"
            ),
        )
        .orderBy(F.col("snapshot_date").desc(), "category", "product_name")
    )
    if limit is not None:
        out = out.limit(at_least_one("limit", limit))
    return out


def stock_by_category(stock: DataFrame, products: DataFrame) -> DataFrame:
    """On-hand stock per category at the latest snapshot, any product status."""
    rows = snapshot_rows(stock, None, ("product_id", "quantity_on_hand")).groupBy("product_id").agg(
        F.sum(F.col("quantity_on_hand").cast("long")).alias("on_hand")
    )
    return (
        rows.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("on_hand").alias("total_on_hand"))
    )


def stock_by_warehouse(
    stock: DataFrame, warehouses: DataFrame, snapshot_date: date | str | None = None
) -> DataFrame:
    """Row count and quantity totals per warehouse on one snapshot.

    Stock is aggregated per warehouse before the join, so only one row per
    warehouse meets the warehouse attributes.
    """
    totals = snapshot_rows(stock, snapshot_date, QUANTITIES).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("quantity_on_hand").cast("long")).alias("total_on_hand"),
        F.sum(F.col("quantity_reserved").cast("long")).alias("total_reserved"),
        F.sum((F.col("quantity_on_hand") - F.col("quantity_reserved")).cast("long")).alias(
            "total_available"
        ),
    )
    sites = warehouses.select("warehouse_id", "warehouse_code", "warehouse_name")
    return totals.join(sites, "warehouse_id").select(
        "warehouse_id", "warehouse_code", "warehouse_name", "rows", "total_on_hand",
        "total_reserved", "total_available",
    )


def month_end_dates(stock: DataFrame) -> DataFrame:
    """Each calendar month's latest snapshot date (one row per month)."""
    return stock.groupBy(F.trunc("snapshot_date", "month").alias("month")).agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def stock_month_over_month(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Stock per category and month, with change from the previous calendar month.

    A month is represented by its latest snapshot. Change is NULL when the
    previous calendar month has no row for the category; the percentage is
    also NULL from a base of zero. The comparison is a join on
    (category, previous month) over the small monthly aggregate, so gaps in
    the series need no ordering step.
    """
    dates = month_end_dates(stock).select("snapshot_date")
    rows = distinct_rows(
        stock.join(dates, "snapshot_date", "left_semi"), STOCK, "snapshot_date", "product_id", "quantity_on_hand"
    )
    per_product = rows.groupBy(
        F.trunc("snapshot_date", "month").alias("month"), "product_id"
    ).agg(
        F.sum(F.col("quantity_on_hand").cast("long")).alias("on_hand")
    )
    monthly = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg(F.sum("on_hand").alias("total_on_hand"))
    )
    previous = monthly.select(
        "category",
        F.add_months("month", 1).alias("month"),
        F.col("total_on_hand").alias("previous_total"),
    )
    change = F.col("total_on_hand") - F.col("previous_total")
    return (
        monthly.join(previous, ["category", "month"], "left")
        .withColumn("change", change)
        .withColumn(
            "change_pct",
            F.when(F.col("previous_total") != 0, F.col("change") * 100 / F.col("previous_total")),
        )
        .select("category", "month", "total_on_hand", "change", "change_pct")
    )


def snapshot_coverage(stock: DataFrame) -> DataFrame:
    """Per snapshot date: product-warehouse pairs present, dropped and added.

    Each date is compared with the preceding snapshot date. Pairs of the
    preceding date are shifted onto the next date and matched with a full
    outer join on (date, product, warehouse), so no date's pairs are ever
    gathered in one task. Only the list of distinct dates (one row per
    snapshot day) is ordered in a single window.
    """
    pairs = stock.select("snapshot_date", "product_id", "warehouse_id").distinct()
    dates = stock.select("snapshot_date").distinct()
    following = dates.withColumn(
        "next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    ).filter(F.col("next_date").isNotNull())
    shifted = pairs.join(following, "snapshot_date").select(
        F.col("next_date").alias("snapshot_date"), "product_id", "warehouse_id",
        F.lit(True).alias("before"),
    )
    now = pairs.withColumn("now", F.lit(True))
    both = now.join(shifted, ["snapshot_date", "product_id", "warehouse_id"], "full")
    return (
        both.groupBy("snapshot_date")
        .agg(
            F.count_if(F.col("now").isNotNull()).alias("pairs_present"),
            F.count_if(F.col("now").isNull()).alias("pairs_dropped"),
            F.count_if(F.col("before").isNull()).alias("pairs_added"),
        )
    )


def computed_columns_stock(stock: DataFrame) -> DataFrame:
    """Available quantity of every distinct stock row, unclamped."""
    rows = distinct_rows(stock, STOCK, "quantity_on_hand", "quantity_reserved")
    return rows.select("inventory_id", available(rows).alias("quantity_available"))


def inactive_stock(
    stock: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame, as_of: date | str, days: int = 90
) -> DataFrame:
    """Active products holding stock at the latest snapshot that sold nothing recently.

    A product sold if a line of a non-cancelled order dated within ``days``
    days up to ``as_of`` names it. Stock is summed per product over all
    warehouses first; sold products are found with a semi-join on the small
    set of recently ordered product ids.
    """
    today = F.lit(str(as_of)).cast("date")
    recent = distinct_rows(
        orders.filter(F.col("order_date").between(F.date_sub(today, days), today) & ~is_cancelled("status")),
        ORDERS,
        "order_id",
    )
    sold = lines.select("order_id", "product_id").join(recent, "order_id", "left_semi").select("product_id").distinct()
    held = (
        snapshot_rows(stock, None, QUANTITIES)
        .groupBy("product_id", "snapshot_date")
        .agg(F.sum(F.col("quantity_on_hand").cast("long")).alias("on_hand"))
        .filter(F.col("on_hand") > 0)
    )
    return (
        held.join(sold, "product_id", "left_anti")
        .join(products.filter(F.col("is_active")).select("product_id", "product_code", "product_name", "category"),
              "product_id")
        .select("product_id", "product_code", "product_name", "category", "snapshot_date", "on_hand")
    )


def _units_sold(orders: DataFrame, lines: DataFrame, start: Column, end: Column) -> DataFrame:
    """(product_id, order_date, quantity) of lines on non-cancelled orders dated in [start, end]."""
    kept = distinct_rows(
        orders.filter(F.col("order_date").between(start, end) & ~is_cancelled("status")), ORDERS, "order_date"
    )
    return distinct_rows(lines, LINES, "order_id", "product_id", "quantity").join(kept, "order_id").select(
        "product_id", "order_date", "quantity"
    )


def stock_turnover(stock: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units sold against average stock on hand, per product and calendar month.

    Average stock is the mean, over the month's snapshot dates on which the
    product is stocked, of its on-hand total across warehouses. Units sold
    are line quantities of non-cancelled orders dated in the month (0 when
    none). Turnover is units sold / average stock, NULL when that average is
    not positive. Both sides are aggregated to (product, month) before the
    join.
    """
    daily = distinct_rows(stock, STOCK, "product_id", "snapshot_date", "quantity_on_hand").groupBy(
        "product_id", "snapshot_date"
    ).agg(F.sum(F.col("quantity_on_hand").cast("long")).alias("on_hand"))
    held = daily.groupBy("product_id", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.avg("on_hand").alias("avg_on_hand")
    )
    bounds = stock.select(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    start = F.trunc(bounds.select("lo").scalar(), "month")
    end = F.last_day(bounds.select("hi").scalar())
    sold = (
        _units_sold(orders, lines, start, end)
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum(F.col("quantity").cast("long")).alias("units_sold"))
    )
    return (
        held.join(sold, ["product_id", "month"], "left")
        .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("long"))
        .withColumn("turnover", F.when(F.col("avg_on_hand") > 0, F.col("units_sold") / F.col("avg_on_hand")))
        .select("product_id", "month", "avg_on_hand", "units_sold", "turnover")
    )


def reorder_suggestions(
    stock: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: date | str,
    window_days: int = 30,
    lead_time_days: int = 14,
) -> DataFrame:
    """Active products whose available stock will not last the supplier lead time.

    Available stock is summed over warehouses at the latest snapshot; demand
    is units sold on non-cancelled orders in the ``window_days`` days up to
    ``as_of``, as a daily rate. Days of cover = available / daily rate. A
    product is listed when it sold something in the window and its cover is
    below ``lead_time_days`` (zero or negative availability included); the
    suggested quantity brings cover back to twice the lead time. A product
    that sells but is missing from the latest snapshot counts as sold out.
    """
    today = F.lit(str(as_of)).cast("date")
    available_now = snapshot_rows(stock, None, QUANTITIES).groupBy("product_id").agg(
        F.sum((F.col("quantity_on_hand") - F.col("quantity_reserved")).cast("long")).alias("available")
    )
    sold = _units_sold(orders, lines, F.date_sub(today, window_days - 1), today).groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units_sold")
    )
    rate = F.col("units_sold") / F.lit(float(window_days))
    cover = F.col("available") / rate
    return (
        sold.filter(F.col("units_sold") > 0)
        .join(available_now, "product_id", "left")
        .withColumn("available", F.coalesce("available", F.lit(0)).cast("long"))
        .join(products.filter(F.col("is_active")).select("product_id", "product_code", "product_name", "category"),
              "product_id")
        .withColumn("daily_rate", rate)
        .withColumn("days_of_cover", cover)
        .filter(F.col("days_of_cover") < lead_time_days)
        .withColumn(
            "suggested_quantity",
            F.ceil(F.col("daily_rate") * (2 * lead_time_days) - F.col("available")).cast("long"),
        )
        .select("product_id", "product_code", "product_name", "category", "available", "units_sold", "daily_rate",
                "days_of_cover", "suggested_quantity")
    )
