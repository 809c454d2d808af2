"""Filters, row limits and periods of the query functions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from bizlens.functions.json import accept_repeated_keys, json_object
from bizlens.operators import catalog, customers, inventory, sales, search
from bizlens.operators.components import connected_components
from bizlens.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_asked_row_counts_are_honoured(t):
    assert sales.sales_by_customer(t.orders(), t.customers(), "2026-06-15", "2024-01-01", top_n=200).count() == 200
    assert sales.query_orders(t.orders(), t.customers(), limit=2000).count() == 2000
    assert customers.query_customers(t.customers(), active_only=False, limit=250).count() == 250
    stock = (t.stock(), t.products(), t.warehouses())
    everything = inventory.query_inventory(*stock, include_zero_stock=True).count()
    assert inventory.query_inventory(*stock, include_zero_stock=True, limit=10_000).count() == everything
    assert inventory.query_inventory(*stock, limit=7).count() == 7


def test_asked_periods_are_honoured(t):
    trend = inventory.query_inventory_trend(t.stock(), t.products(), months=36)
    first = trend.agg(F.min("snapshot_date")).first()[0]
    assert first == t.stock().agg(F.min("snapshot_date")).first()[0]
    longer, shorter = (
        customers.query_customer_orders_summary(t.customers(), t.orders(), "2026-06-15", months=m).agg(F.sum("order_count")).first()[0]
        for m in (36, 24))
    assert longer > shorter


def test_values_below_one_and_unknown_choices_are_errors(t):
    with pytest.raises(ValueError):
        sales.query_orders(t.orders(), t.customers(), limit=0)
    with pytest.raises(ValueError):
        customers.query_customer_orders_summary(t.customers(), t.orders(), "2026-06-15", months=0)
    with pytest.raises(ValueError):
        sales.query_orders(t.orders(), t.customers(), status="nonsense")
    with pytest.raises(ValueError):
        sales.sales_summary(t.orders(), t.customers(), t.lines(), t.products(), "2026-06-15", group_by="planet")


def test_filters_keep_exactly_the_matching_rows(t):
    orders = sales.query_orders(t.orders(), t.customers())
    one = orders.first()
    by_code = sales.query_orders(t.orders(), t.customers(), customer_code=one.customer_code.lower())
    assert by_code.count() == orders.where(F.lower("customer_code") == one.customer_code.lower()).count() > 0
    assert sales.query_orders(t.orders(), t.customers(), order_number=one.order_number.lower()).count() == 1
    dated = sales.query_orders(t.orders(), t.customers(), status="completed", date_from="2025-01-01", date_to="2025-03-31")
    assert dated.count() == orders.where("order_date BETWEEN '2025-01-01' AND '2025-03-31' AND (status = '完了' OR lower(status) = 'completed')").count() > 0
    stock = (t.stock(), t.products(), t.warehouses())
    rows = inventory.query_inventory(*stock)
    some = rows.first()
    code = t.warehouses().where(F.col("warehouse_name") == some.warehouse_name).first().warehouse_code.lower()
    names = [r.warehouse_name for r in t.warehouses().where(F.lower("warehouse_code") == code).collect()]
    found = inventory.query_inventory(*stock, category=some.category, warehouse_code=code)
    assert found.count() == rows.where((F.col("category") == some.category) & F.col("warehouse_name").isin(names)).count() > 0


def test_only_whole_json_objects_are_accepted(spark):
    # Made-up bodies, some deliberately damaged.
    cases = {'{"a": 1}': True, ' {"a": 1, "a": 2}\n': True, '{"a": 1} rest': False, '{"a": 1}{"b": 2}': False, '{"a": 1}, {"b": 2}': False,
             '{"a": "open': False, "[1]": False, "1": False, "": False, "{}] rest": False}
    accept_repeated_keys(spark)
    rows = spark.createDataFrame([(c,) for c in cases], "body string").select("body", json_object(F.col("body")).isNotNull())
    assert dict(map(tuple, rows.collect())) == cases


def test_a_refused_large_dictionary_is_named(spark):
    # A made-up body that cannot be parsed.
    files = spark.createDataFrame([("big.json", None, '{"tables": [' * 20)], "file_name string, modified_at timestamp, body string")
    assert catalog.parsed_files(files).first().valid is False
    with pytest.raises(Exception, match="big.json"):
        catalog.parsed_files(files, max_body_bytes=100).collect()


def test_a_word_in_every_document_still_ranks(spark):
    text = {"description": "stock", "business_context": "", "column_names_text": "", "common_queries_text": "", "relationships_text": ""}
    docs = spark.range(300_000).select(
        F.col("id").cast("string").alias("id"), F.lit("x").alias("display_name"), *[F.lit(v).alias(c) for c, v in text.items()])
    assert [r.id for r in search.search_documents(docs.repartition(8), "stock").collect()] == ["0", "1", "10", "100", "1000"]
    assert json.dumps(search.search_documents(docs, "absent").collect()) == "[]"


def test_long_chains_are_joined_in_few_rounds(spark):
    links = spark.range(2000).select("id", F.col("id") + 1)
    found = connected_components(links).collect()
    assert len(found) == 2001 and {r.component for r in found} == {0}
