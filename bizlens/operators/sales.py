"""Order, order-line and sales queries.

Two revenue measures exist and are never derived from one another: header
totals (``total_amount`` stored on each order) and line amounts
(quantity x unit price x (1 - discount), unrounded). Orders and lines are
de-duplicated on their keys after filtering, and facts are aggregated to the
customer or product grain before they meet a dimension table, so the join
sees one row per key rather than one per order line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import status as st
from bizlens.functions.arguments import at_least_one
from bizlens.functions.text import same_text
from bizlens.operators.ranking import total_before
from bizlens.schemas import LINES, ORDERS, STATUS_LOG
from bizlens.sources.tables import distinct_rows

AMOUNT_SUM = "decimal(24,2)"
LINE_AMOUNT = "decimal(30,6)"
LINE_SUM = "decimal(38,6)"
MICROS_PER_HOUR = 3_600_000_000


def _day(value: date | str) -> Column:
    return F.lit(str(value)).cast("date")


def line_amount(df: DataFrame) -> Column:
    """quantity x unit_price x (1 - discount_rate), exact to six places; NULL without a price."""
    return (
        F.col("quantity").cast("decimal(10,0)")
        * F.col("unit_price")
        * (F.lit(1).cast("decimal(1,0)") - F.col("discount_rate"))
    ).cast(LINE_AMOUNT)


def quarter_range(
    as_of: date | str, date_from: date | str | None, date_to: date | str | None
) -> tuple[Column, Column]:
    """Inclusive date bounds: from the start of as_of's quarter to as_of by default."""
    start = _day(date_from) if date_from else F.trunc(_day(as_of), "quarter")
    end = _day(date_to) if date_to else _day(as_of)
    return start, end


def sales_orders_in_range(orders: DataFrame, start: Column, end: Column) -> DataFrame:
    """Distinct non-cancelled orders dated within [start, end]."""
    kept = orders.filter(F.col("order_date").between(start, end) & ~st.is_cancelled("status"))
    return distinct_rows(kept, ORDERS, "customer_id", "order_date", "total_amount")


def sales_by_customer(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date | str,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    top_n: int | None = 10,
) -> DataFrame:
    """Largest customers by stored order totals over a date range.

    Orders are summed per customer id first (partial aggregation absorbs a
    customer holding a large share of orders), then joined to the accounts
    and regrouped by company name and code. Ties go to the smaller code,
    then company name.
    """
    start, end = quarter_range(as_of, date_from, date_to)
    per_customer = sales_orders_in_range(orders, start, end).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_amount")
    )
    out = (
        per_customer.join(customers.select("customer_id", "company_name", "customer_code"), "customer_id")
        .groupBy("company_name", "customer_code")
        .agg(
            F.sum("order_count").cast("long").alias("order_count"),
            F.sum("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
        )
        .orderBy(F.col("total_amount").desc(), "customer_code", "company_name")
    )
    if top_n is not None:
        out = out.limit(at_least_one("top_n", top_n))
    return out


def sales_by_category(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    as_of: date | str,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    top_n: int | None = 10,
) -> DataFrame:
    """Line-amount sales per product category over a date range.

    An order counts once in each category it touches. Lines are first
    reduced to one row per (order, product) and then per (order, category),
    so the distinct-order count is a plain count after two partial
    aggregations.
    """
    start, end = quarter_range(as_of, date_from, date_to)
    kept = sales_orders_in_range(orders, start, end).select("order_id")
    order_lines = distinct_rows(
        lines, LINES, "product_id", "quantity", "unit_price", "discount_rate", by="order_id"
    ).join(
        kept, "order_id", "left_semi"
    )
    per_product = order_lines.groupBy("order_id", "product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(line_amount(order_lines)).alias("amount"),
    )
    per_order = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "order_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    )
    out = (
        per_order.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            F.sum("amount").cast(LINE_SUM).alias("total_amount"),
        )
        .orderBy(F.col("total_amount").desc(), "category")
    )
    if top_n is not None:
        out = out.limit(at_least_one("top_n", top_n))
    return out


def sales_by_month(
    orders: DataFrame,
    as_of: date | str,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    top_n: int | None = 10,
) -> DataFrame:
    """Header-total sales per calendar month, latest months first; empty months absent."""
    start, end = quarter_range(as_of, date_from, date_to)
    out = (
        sales_orders_in_range(orders, start, end)
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
        )
        .orderBy(F.col("year_month").desc())
    )
    if top_n is not None:
        out = out.limit(at_least_one("top_n", top_n))
    return out


def sales_summary(
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    as_of: date | str,
    group_by: str = "customer",
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    top_n: int | None = 10,
) -> DataFrame:
    """One entry point for the three sales views: customer, category or month."""
    if group_by == "customer":
        return sales_by_customer(orders, customers, as_of, date_from, date_to, top_n)
    if group_by == "category":
        return sales_by_category(orders, lines, products, as_of, date_from, date_to, top_n)
    if group_by == "month":
        return sales_by_month(orders, as_of, date_from, date_to, top_n)
    raise ValueError(f"group_by must be customer, category or month, not {group_by!r}")


def query_orders(
    orders: DataFrame,
    customers: DataFrame,
    customer_code: str | None = None,
    status: str | None = None,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    order_number: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Order headers with customer attributes, newest first.

    Cancelled orders and inactive customers are included; orders of unknown
    customers drop out. ``status`` accepts the stored Japanese value or its
    English alias; anything else is an error.
    """
    wanted = st.parse_status(status)
    kept = orders
    if wanted:
        kept = kept.filter(st.status_key("status") == F.lit(wanted))
    if date_from:
        kept = kept.filter(F.col("order_date") >= _day(date_from))
    if date_to:
        kept = kept.filter(F.col("order_date") <= _day(date_to))
    if order_number:
        kept = kept.filter(same_text("order_number", order_number))
    accounts = customers.select(
        "customer_id", "customer_code", "company_name", "prefecture", "sales_rep_name"
    )
    if customer_code:
        accounts = accounts.filter(same_text("customer_code", customer_code))
    out = (
        distinct_rows(
            kept, ORDERS, "order_number", "customer_id", "order_date", "required_date", "shipped_date", "status",
            "total_amount",
        )
        .join(accounts, "customer_id")
        .select(
            "order_number", "customer_code", "company_name", "prefecture", "sales_rep_name",
            "order_date", "required_date", "shipped_date", "status", "total_amount",
        )
        .orderBy(F.col("order_date").desc(), F.col("order_number").desc())
    )
    if limit is not None:
        out = out.limit(at_least_one("limit", limit))
    return out


def lifetime_sales_by_company(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """All-time header totals per company name as stored, any status."""
    per_customer = distinct_rows(orders, ORDERS, "customer_id", "total_amount").groupBy("customer_id").agg(
        F.sum("total_amount").alias("amount")
    )
    return (
        per_customer.join(customers.select("customer_id", "company_name"), "customer_id")
        .groupBy("company_name")
        .agg(F.sum("amount").cast(AMOUNT_SUM).alias("total_amount"))
        .orderBy(F.col("total_amount").desc(), "company_name")
    )


def sales_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity and line amount per product name over all lines, largest quantity first."""
    rows = distinct_rows(lines, LINES, "product_id", "quantity", "unit_price", "discount_rate")
    per_product = rows.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("qty"),
        F.sum(line_amount(rows)).alias("amount"),
    )
    return (
        per_product.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(
            F.sum("qty").cast("long").alias("total_qty"),
            F.sum("amount").cast(LINE_SUM).alias("total_amount"),
        )
        .orderBy(F.col("total_qty").desc(), "product_name")
    )


def sales_by_rep(
    customers: DataFrame,
    orders: DataFrame,
    date_from: date | str,
    date_to: date | str,
) -> DataFrame:
    """Accounts, non-cancelled orders and sales per sales representative.

    Every account counts toward its representative (NULL is its own group);
    orders are pre-aggregated per account and attached with a left join.
    """
    per_customer = sales_orders_in_range(orders, _day(date_from), _day(date_to)).groupBy(
        "customer_id"
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    return (
        customers.select("customer_id", "sales_rep_name")
        .join(per_customer, "customer_id", "left")
        .groupBy("sales_rep_name")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("order_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_SUM).alias("sales_amount"),
        )
    )


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Order count and stored amount per status; aliases count under the stored value."""
    return (
        distinct_rows(orders, ORDERS, "status", "total_amount")
        .groupBy(st.canonical_status("status").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
        )
    )


def overdue_orders(orders: DataFrame, as_of: date | str) -> DataFrame:
    """Unshipped orders whose required date is on or before as_of, any status."""
    today = _day(as_of)
    late = orders.filter((F.col("required_date") <= today) & F.col("shipped_date").isNull())
    return distinct_rows(late, ORDERS, "order_number", "customer_id", "required_date", "status").select(
        "order_id", "order_number", "customer_id", "required_date", "status",
        F.datediff(today, F.col("required_date")).alias("days_overdue"),
    )


def order_lines_detail(
    lines: DataFrame, orders: DataFrame, products: DataFrame, order_number: str | None = None
) -> DataFrame:
    """Lines with order number, product and computed amount; orphan lines drop out."""
    heads = distinct_rows(orders, ORDERS, "order_number")
    if order_number:
        heads = heads.filter(same_text("order_number", order_number))
    rows = distinct_rows(lines, LINES, "order_id", "line_number", "product_id", "quantity", "unit_price", "discount_rate")
    return (
        rows.join(heads, "order_id")
        .join(products.select("product_id", "product_code", "product_name"), "product_id")
        .select(
            "item_id", "order_number", "line_number", "product_code", "product_name",
            "quantity", "unit_price", "discount_rate", line_amount(rows).alias("line_amount"),
        )
    )


def price_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fill missing line prices from the catalogue and recompute amounts.

    A line keeps its own price; otherwise it takes its product's current
    price, or stays NULL when the product is unknown.
    """
    catalogue = products.select("product_id", F.col("unit_price").alias("catalog_price"))
    rows = distinct_rows(lines, LINES, "product_id", "quantity", "unit_price", "discount_rate").join(
        catalogue, "product_id", "left"
    )
    priced = rows.withColumns(
        {
            "priced_from_catalog": F.col("unit_price").isNull() & F.col("catalog_price").isNotNull(),
            "unit_price": F.coalesce("unit_price", "catalog_price"),
        }
    )
    return priced.select(
        "item_id", "unit_price", "priced_from_catalog", line_amount(priced).alias("line_amount")
    )


def computed_columns_lines(lines: DataFrame) -> DataFrame:
    rows = distinct_rows(lines, LINES, "quantity", "unit_price", "discount_rate")
    return rows.select("item_id", line_amount(rows).alias("line_amount"))


def find_products(
    products: DataFrame,
    category: str | None = None,
    min_price: float | int | None = None,
    max_price: float | int | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Products by category and inclusive price band."""
    out = products
    if category:
        out = out.filter(F.col("category") == F.lit(category))
    if min_price is not None:
        out = out.filter(F.col("unit_price") >= F.lit(min_price).cast("decimal(14,2)"))
    if max_price is not None:
        out = out.filter(F.col("unit_price") <= F.lit(max_price).cast("decimal(14,2)"))
    if active_only:
        out = out.filter(F.col("is_active"))
    return out.select("product_id", "product_code", "product_name", "category", "unit_price", "unit")


def products_by_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Non-cancelled orders per customer with a running total of stored amounts.

    A running total is a prefix sum, and one customer may hold a large share
    of all orders. The sum is therefore split in two levels: a window inside
    each (customer, order date) chunk, plus the total of all earlier dates of
    that customer, taken from the small per-day aggregate. No task ever holds
    more than one customer-day of orders.
    """
    kept = distinct_rows(orders.filter(~st.is_cancelled("status")), ORDERS, "customer_id", "order_date", "total_amount")
    daily = kept.groupBy("customer_id", "order_date").agg(F.sum("total_amount").alias("day_total"))
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = daily.select(
        "customer_id", "order_date",
        F.coalesce(F.sum("day_total").over(earlier), F.lit(0)).alias("before_day"),
    )
    within = Window.partitionBy("customer_id", "order_date").orderBy("order_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        kept.withColumn("in_day", F.sum("total_amount").over(within))
        .join(offsets, ["customer_id", "order_date"])
        .select(
            "customer_id", "order_id", "order_date", "total_amount",
            (F.col("before_day") + F.col("in_day")).cast(AMOUNT_SUM).alias("running_total"),
        )
    )


def top_customer_trend(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date | str,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Monthly sales of the period's top customers, to show each one's trend.

    """
    start, end = quarter_range(as_of, date_from, date_to)
    top = sales_by_customer(orders, customers, as_of, date_from, date_to, top_n).select(
        "company_name", "customer_code"
    )
    accounts = customers.select("customer_id", "company_name", "customer_code").join(
        top, ["company_name", "customer_code"], "left_semi"
    )
    return (
        sales_orders_in_range(orders, start, end)
        .join(accounts, "customer_id")
        .groupBy("customer_code", "company_name", F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
        )
    )


def order_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Days from order to shipment per order month, for shipped and completed orders.

    Orders need a shipped date. Median and 95th percentile are exact (the
    smallest value with at least that share of orders at or below it), kept
    as a value-to-count map per month, so memory follows distinct day counts.
    """
    kept = distinct_rows(
        orders.filter(st.status_key("status").isin("shipped", "completed") & F.col("shipped_date").isNotNull()),
        ORDERS, "order_date", "shipped_date",
    )
    days = F.datediff("shipped_date", "order_date").alias("days")
    return (
        kept.select(F.date_format("order_date", "yyyy-MM").alias("year_month"), days)
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY days)").cast("int").alias("p95_days"),
            F.max("days").alias("max_days"),
        )
    )


def status_dwell_times(history: DataFrame) -> DataFrame:
    """Hours orders stay in each status before their next change, per status.

    Changes are ordered per order by time, then change id; the stay in a
    status ends at the order's next change. The last status of an order has
    no end and is not counted. Statuses are reported under their stored
    Japanese value. The ordering window is per order, a handful of rows.
    """
    rows = distinct_rows(history, STATUS_LOG, "order_id", "changed_at", "status", by="order_id")
    order = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    stays = rows.select(
        st.canonical_status("status").alias("status"),
        (F.unix_micros(F.lead("changed_at").over(order)) - F.unix_micros("changed_at")).alias("micros"),
    ).filter(F.col("micros").isNotNull())
    values = stays.groupBy("status", "micros").agg(F.count(F.lit(1)).alias("n"))
    ranked = _values_at_percent(values, {"median_hours": 50, "p95_hours": 95})
    hours = {name: F.max(F.when(F.col("name") == name, F.col("micros"))) / MICROS_PER_HOUR for name in ("median_hours", "p95_hours")}
    return ranked.groupBy("status").agg(F.max("stays").alias("stays"), *[c.alias(name) for name, c in hours.items()])


def _values_at_percent(values: DataFrame, percents: dict[str, int]) -> DataFrame:
    """(status, stays, name, micros): the smallest duration with at least that percentage at or below it.

    ``values`` holds each distinct duration with its count n. Counts per hour
    tell which hour holds each rank; only the durations of that hour are
    ordered, so no task sees all durations of a status.
    """
    hour = F.floor(F.col("micros") / MICROS_PER_HOUR).alias("hour")
    upto = Window.partitionBy("status").orderBy("hour")
    hours = values.groupBy("status", hour).agg(F.sum("n").alias("n")).select(
        "status", "hour", F.sum("n").over(upto).alias("upto"), (F.sum("n").over(upto) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("status")).alias("stays"))
    wanted = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(p).alias("percent")) for n, p in percents.items()]))
    ranks = hours.select("*", wanted.alias("w")).select(
        "status", "hour", "before", "upto", "stays", "w.name", F.expr("(stays * w.percent + 99) div 100").alias("rank"))
    holding = ranks.where("rank > before AND rank <= upto")
    inside = Window.partitionBy("status", "hour", "name").orderBy("micros")
    found = values.select("*", hour).join(holding, ["status", "hour"]).withColumn("at", F.col("before") + F.sum("n").over(inside))
    return found.where("at >= rank").groupBy("status", "stays", "name").agg(F.min("micros").alias("micros"))


def customer_cohort_retention(orders: DataFrame, as_of: date | str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month.

    Non-cancelled orders up to ``as_of`` are reduced to one row per customer
    and month first, so a customer with many orders weighs no more than others.
    """
    kept = orders.filter((F.col("order_date") <= _day(as_of)) & ~st.is_cancelled("status"))
    active = kept.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = active.join(first, "customer_id").groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count("*").alias("active_customers"))
    return months.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def customer_value_scores(orders: DataFrame, as_of: date | str, months: int = 12) -> DataFrame:
    """Recency, frequency and value scores from 1 to 5 of the customers who ordered in the last ``months`` months.

    A score counts the customers with a strictly worse measure. They are
    counted per distinct value of the measure, so no task orders all customers.
    """
    start = F.add_months(_day(as_of), -at_least_one("months", months))
    scored = sales_orders_in_range(orders, start, _day(as_of)).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("*").alias("order_count"),
        F.sum("total_amount").cast(AMOUNT_SUM).alias("total_amount"))
    customers = scored.agg(F.count("*").alias("n")).scalar()
    for measure, score in (("last_order_date", "recency_score"), ("order_count", "frequency_score"), ("total_amount", "value_score")):
        scored = scored.join(_worse(scored, measure), measure).withColumn(
            score, (1 + F.floor(5 * F.col("worse") / customers)).cast("int")).drop("worse")
    return scored.select(
        "customer_id", "last_order_date", "order_count", "total_amount", "recency_score", "frequency_score", "value_score")


def _worse(rows: DataFrame, measure: str) -> DataFrame:
    """(measure, worse): rows with a smaller value, for every distinct value."""
    counts = rows.groupBy(measure).agg(F.count("*").alias("n"))
    return total_before(counts, "n", F.asc(measure)).select(measure, F.col("before").alias("worse"))


def order_digests(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_date, digest) that changes when an order of that date is added, removed, cancelled or updated, or its lines change."""
    rows = distinct_rows(orders, ORDERS, "customer_id", "order_date", "status", "updated_at")
    values = ["product_id", "quantity", "unit_price", "discount_rate"]
    line = F.xxhash64("item_id", *values).cast("decimal(38,0)")
    of_order = distinct_rows(lines, LINES, *values, by="order_id").groupBy("order_id").agg(F.sum(line).alias("lines"))
    rows = rows.join(of_order, "order_id", "left")
    content = F.xxhash64("order_id", "customer_id", st.is_cancelled("status"), "updated_at", "lines")
    return rows.groupBy("order_date").agg(
        F.concat_ws(":", F.count("*"), F.sum(content.cast("decimal(38,0)"))).alias("digest"))


def daily_sales(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Non-cancelled orders, units and line amounts per order date, prefecture and category.

    Lines are added up per order and product, then per order and category, so
    that an order counts once in each category it touches. Unknown accounts
    and products fall under NULL.
    """
    kept = distinct_rows(orders.filter(~st.is_cancelled("status")), ORDERS, "customer_id", "order_date")
    rows = distinct_rows(lines, LINES, "product_id", "quantity", "unit_price", "discount_rate", by="order_id").join(kept, "order_id")
    sums = {"units": F.sum(F.col("quantity").cast("long")), "amount": F.coalesce(F.sum(line_amount(rows)), F.lit(0))}
    per_product = rows.groupBy("order_id", "order_date", "customer_id", "product_id").agg(*[c.alias(name) for name, c in sums.items()])
    per_order = per_product.join(products.select("product_id", "category"), "product_id", "left").groupBy(
        "order_id", "order_date", "customer_id", "category").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    per_customer = per_order.groupBy("order_date", "customer_id", "category").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    return per_customer.join(customers.select("customer_id", "prefecture"), "customer_id", "left").groupBy(
        "order_date", "prefecture", "category").agg(
            F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("amount").cast(LINE_SUM).alias("amount"))
