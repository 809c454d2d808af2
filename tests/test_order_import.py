"""Order import on a small made-up feed."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from bizlens import schemas
from bizlens.plans.order_import import FEED, OrderTables, ddl, import_orders

NOW = datetime(2026, 6, 15, 9, tzinfo=timezone.utc)


def account(i: int, code: str) -> dict:
    return {"customer_id": i, "customer_code": code}


def rows(spark, spec, values):
    names = spec.schema.fieldNames()
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], ddl(spec))


def test_orders_arrive_whole_and_once(spark, scratch_dir):
    customers = rows(spark, schemas.CUSTOMERS, [account(1, "C-1"), account(2, "C-2"), account(3, "c-2 ")])
    products = rows(spark, schemas.PRODUCTS, [
        {"product_id": 7, "product_code": "P-7", "unit_price": Decimal("10.05")}, {"product_id": 8, "product_code": "P-8", "unit_price": Decimal("3")}])
    tables = OrderTables(spark, f"{scratch_dir}/tables")
    old = {"order_id": 500, "customer_id": 1, "status": "完了"}
    tables.start_with(rows(spark, schemas.ORDERS, [old]), rows(spark, schemas.LINES, [{"item_id": 90, "order_id": 500, "line_number": 1}]))

    def feed(*records):
        return spark.createDataFrame([(o, c, p, q, None if d is None else Decimal(d)) for o, c, p, q, d in records], FEED)

    first = feed(
        (1, "c-1  ", "p-7", 3, "0.5"), (1, "C-1", "P-8", 1, "0"), (2, "c-2", "p-7", 1, "0"), (3, "c-1", "p-9", 0, "0.6"),
        (3, "c-1", "p-8", 1, "0"), (4, None, None, None, None), (5, "c-1", "p-8", 2, "0"), (5, "c-1", "p-8", 2, "0"))
    want = {1: (2, True, [], Decimal("18.08")), 2: (1, False, ["customer"], None), 3: (2, False, ["discount", "product", "quantity"], None),
            4: (1, False, ["customer", "discount", "product", "quantity"], None), 5: (2, True, [], Decimal("12.00"))}

    def outcome(found):
        return {r[0]: tuple(r[1:]) for r in found.collect()}

    for _ in range(2):
        assert outcome(import_orders(tables, first, customers, products, NOW)) == want
        headers = {r.source_order_id: r for r in tables.headers().collect()}
        assert set(headers) == {None, 1, 5} and tables.orders().count() == 3
        assert headers[None].order_id == 500 < min(headers[1].order_id, headers[5].order_id)
        assert (headers[1].status, headers[1].customer_id, headers[1].total_amount, headers[1].order_date) == ("受付", 1, Decimal("18.08"), NOW.date())
        lines = tables.lines().where("order_id != 500").collect()
        assert sorted((r.product_id, r.quantity, r.unit_price, r.line_number) for r in lines if r.order_id == headers[1].order_id) == [
            (7, 3, Decimal("10.05"), 1), (8, 1, Decimal("3.00"), 2)]
        assert len(lines) == 4 == len({r.item_id for r in lines} - {90})
        assert {r.source_order_id for r in tables.rejected().collect()} == {2, 3, 4} and tables.rejected().count() == 3

    # A corrected order gets in; one that was imported before stays as it was.
    second = feed((3, "c-1", "p-8", 4, "0.25"), (1, "c-1", "p-7", 0, "0"))
    assert outcome(import_orders(tables, second, customers, products, NOW))[3] == (1, True, [], Decimal("9.00"))
    assert tables.orders().count() == 4 and tables.rejected().count() == 3
    assert tables.orders().select("order_id").distinct().count() == 4


def test_an_import_that_stopped_half_way_is_invisible(spark, scratch_dir):
    tables = OrderTables(spark, f"{scratch_dir}/tables")
    tables.start_with(rows(spark, schemas.ORDERS, [{"order_id": 1}]), rows(spark, schemas.LINES, []))
    # Headers written, lines and commit missing.
    tables.headers().write.parquet(f"{scratch_dir}/tables/version=9999/orders")
    assert tables.orders().count() == 1
