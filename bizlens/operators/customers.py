"""Customer account queries: lookups, summaries, exposure and duplicates.

Contact fields are personal data and always leave these functions masked.
Order facts are aggregated per customer id before they meet the account
table, and "latest order" is a ``max`` over a (date, id) struct, which Spark
computes with partial aggregation instead of ranking every order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions import status as st
from bizlens.functions.arguments import at_least_one
from bizlens.functions.masking import mask_pii
from bizlens.functions.text import contains_folded, nfkc, same_text
from bizlens.operators.components import connected_components
from bizlens.schemas import ORDERS
from bizlens.session import shared_dir
from bizlens.sources.tables import distinct_rows

CUSTOMER_COLUMNS = [
    "customer_code", "company_name", "contact_name", "contact_email", "phone", "prefecture",
    "sales_rep_name", "credit_limit", "is_active", "created_at",
]
AMOUNT_SUM = "decimal(24,2)"


def query_customers(
    customers: DataFrame,
    company_name_keyword: str | None = None,
    prefecture: str | None = None,
    customer_code: str | None = None,
    sales_rep_name: str | None = None,
    active_only: bool = True,
    limit: int | None = None,
) -> DataFrame:
    """Customer accounts with contacts masked, sorted by company name.

    The keyword matches company names literally, ignoring case and character
    width; the other filters are equality. ``limit`` keeps that many first rows.
    """
    out = customers
    if active_only:
        out = out.filter(F.col("is_active"))
    if prefecture:
        out = out.filter(same_text("prefecture", prefecture))
    if customer_code:
        out = out.filter(same_text("customer_code", customer_code))
    if sales_rep_name:
        out = out.filter(same_text("sales_rep_name", sales_rep_name))
    if company_name_keyword:
        out = out.filter(contains_folded("company_name", company_name_keyword))
    out = mask_pii(out.select("customer_id", *CUSTOMER_COLUMNS)).orderBy("company_name", "customer_id")
    out = out.select(*CUSTOMER_COLUMNS)
    if limit is not None:
        out = out.limit(at_least_one("limit", limit))
    return out


def mask_accounts(customers: DataFrame) -> DataFrame:
    """Every account with masked contact name, e-mail and phone."""
    return mask_pii(customers).select(
        "customer_id", "customer_code", "contact_name", "contact_email", "phone", "prefecture",
        "sales_rep_name",
    )


def query_customer_orders_summary(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date | str,
    customer_code: str | None = None,
    months: int = 12,
) -> DataFrame:
    """Per account: non-cancelled orders of the last ``months`` months and open ones among them.

    Orders are filtered before the outer join, so an account without orders
    still gets a row of zeros with a NULL latest date.
    """
    at_least_one("months", months)
    today = F.lit(str(as_of)).cast("date")
    kept = orders.filter(
        F.col("order_date").between(F.add_months(today, -months), today)
        & ~st.is_cancelled("status")
    )
    is_open = st.is_open("status")
    per_customer = distinct_rows(kept, ORDERS, "customer_id", "order_date", "status", "total_amount").groupBy(
        "customer_id"
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max("order_date").alias("latest_order_date"),
        F.count_if(is_open).alias("pending_orders"),
        F.sum(F.when(is_open, F.col("total_amount"))).alias("pending_amount"),
    )
    accounts = customers.select(
        "customer_id", "customer_code", "company_name", "prefecture", "sales_rep_name"
    )
    if customer_code:
        accounts = accounts.filter(same_text("customer_code", customer_code))
    return accounts.join(per_customer, "customer_id", "left").select(
        "customer_id", "customer_code", "company_name", "prefecture", "sales_rep_name",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("total_amount", F.lit(0)).cast(AMOUNT_SUM).alias("total_amount"),
        "latest_order_date",
        F.coalesce("pending_orders", F.lit(0)).cast("long").alias("pending_orders"),
        F.coalesce("pending_amount", F.lit(0)).cast(AMOUNT_SUM).alias("pending_amount"),
    )


def open_amounts(orders: DataFrame) -> DataFrame:
    """Count and stored total of open (pending or processing) orders per customer."""
    return distinct_rows(orders.filter(st.is_open("status")), ORDERS, "customer_id", "total_amount").groupBy(
        "customer_id"
    ).agg(
        F.count(F.lit(1)).alias("open_orders"), F.sum("total_amount").alias("open_amount")
    )


def credit_exposure(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Credit limit against open orders, with headroom and a strict over-limit flag."""
    joined = customers.select("customer_id", "customer_code", "credit_limit").join(
        open_amounts(orders), "customer_id", "left"
    )
    open_amount = F.coalesce("open_amount", F.lit(0)).cast(AMOUNT_SUM)
    return joined.select(
        "customer_id", "customer_code", "credit_limit", open_amount.alias("open_amount")
    ).select(
        "customer_id", "customer_code", "credit_limit", "open_amount",
        (F.col("credit_limit") - F.col("open_amount")).cast("decimal(25,2)").alias("headroom"),
        (F.col("open_amount") > F.col("credit_limit")).alias("over_limit"),
    )


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each customer's newest order: greatest date, then greatest order id.

    Two numeric hash aggregations find it — the largest id per customer and
    day, then the id of the latest day per customer — so a customer with a
    huge share of orders is reduced map-side like any other. The winning ids
    are joined back on ``order_id``, the key the de-duplicated orders are
    already partitioned by.
    """
    rows = distinct_rows(orders, ORDERS, "customer_id", "order_date", "order_number", "status")
    per_day = rows.groupBy("customer_id", "order_date").agg(F.max("order_id").alias("order_id"))
    newest = per_day.groupBy("customer_id").agg(F.max_by("order_id", "order_date").alias("order_id"))
    return newest.join(rows.select("order_id", "order_number", "order_date", "status"), "order_id").select(
        "customer_id", "order_id", "order_number", "order_date", "status"
    )


def latest_order_per_customer(
    customers: DataFrame, orders: DataFrame, customer_code: str | None = None
) -> DataFrame:
    accounts = customers.select("customer_id", "customer_code", "company_name", "sales_rep_name")
    if customer_code:
        accounts = accounts.filter(same_text("customer_code", customer_code))
    return accounts.join(latest_orders(orders), "customer_id").select(
        "customer_id", "customer_code", "company_name", "sales_rep_name", "order_number",
        "order_date", "status",
    )


def customer_overview(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per account: masked contact, latest order and open exposure."""
    masked = mask_pii(
        customers.select(
            "customer_id", "customer_code", "company_name", "sales_rep_name", "contact_name",
            "contact_email", "phone", "credit_limit",
        )
    )
    latest = latest_orders(orders).select(
        "customer_id",
        F.col("order_number").alias("latest_order_number"),
        F.col("order_date").alias("latest_order_date"),
        F.col("status").alias("latest_status"),
    )
    open_amount = F.coalesce("open_amount", F.lit(0)).cast(AMOUNT_SUM)
    return (
        masked.join(latest, "customer_id", "left")
        .join(open_amounts(orders), "customer_id", "left")
        .select(
            "customer_id", "customer_code", "company_name", "sales_rep_name", "contact_name",
            "contact_email", "phone", "latest_order_number", "latest_order_date", "latest_status",
            F.coalesce("open_orders", F.lit(0)).cast("long").alias("open_orders"),
            open_amount.alias("open_amount"),
            (F.col("credit_limit") - open_amount).cast("decimal(25,2)").alias("headroom"),
        )
    )


def customers_by_prefecture(customers: DataFrame) -> DataFrame:
    return customers.groupBy("prefecture").agg(F.count(F.lit(1)).alias("customer_count"))


# A normalised e-mail: one '@', no white space, and a dot in the domain.
EMAIL_FORM = r"(?U)^[^@\s]+@[^@\s]*\.[^@\s]*$"
TRIM = r"(?U)^\s+|\s+$"


def account_links(customers: DataFrame) -> DataFrame:
    """(customer_id, kind, value) for every normalised code, e-mail and phone.

    Codes are trimmed and lower-cased; e-mails are NFKC-normalised, trimmed,
    lower-cased and must look like local@domain.tld; phones keep their digits
    after NFKC and need at least ten. NULL, empty or malformed values link
    nothing.
    """
    code = F.lower(F.regexp_replace("customer_code", TRIM, ""))
    email = F.lower(F.regexp_replace(nfkc(F.col("contact_email")), TRIM, ""))
    phone = F.regexp_replace(nfkc(F.col("phone")), r"(?U)\D", "")
    values = F.array(
        F.struct(F.lit("code").alias("kind"), F.when(code != "", code).alias("value")),
        F.struct(F.lit("email").alias("kind"), F.when(email.rlike(EMAIL_FORM), email).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.when(F.length(phone) >= 10, phone).alias("value")),
    )
    return (
        customers.select("customer_id", F.explode(values).alias("link"))
        .select("customer_id", "link.kind", "link.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def customer_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Accounts that share a normalised code, e-mail or phone, grouped transitively.

    One row per account in a group of two or more, labelled with the group's
    smallest customer id. Each account is linked to the smallest one with the
    same value, never to all others.
    """
    shared_dir(customers.sparkSession)
    links = account_links(customers).checkpoint()
    smallest = links.groupBy("kind", "value").agg(F.min("customer_id").alias("first_id"))
    components = connected_components(links.join(smallest, ["kind", "value"]).select("customer_id", "first_id"))
    labels = components.select(F.col("node").alias("customer_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes.filter(F.col("group_size") >= 2), "label")
        .select("customer_id", F.col("label").alias("group_id"), "group_size")
    )
