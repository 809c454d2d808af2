"""Price history and latency summaries on small made-up loads."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import permutations

from bizlens import schemas
from bizlens.plans import history
from bizlens.plans.order_import import ddl
from bizlens.sources import store


def test_prices_do_not_depend_on_the_order_of_loads(spark, scratch_dir):
    days = [date(2026, m, 1) for m in (1, 2, 3, 4)]
    # Product 1 goes up and comes back; product 2 appears late and stays; product 3 is missing from one load.
    prices = {(1, 0): 10, (1, 1): 12, (1, 2): 12, (1, 3): 10, (2, 2): 5, (2, 3): 5, (3, 0): 7, (3, 2): 7, (3, 3): 8}
    want = {(1, days[0], days[1], 10), (1, days[1], days[3], 12), (1, days[3], None, 10), (2, days[2], None, 5), (3, days[0], days[3], 7), (3, days[3], None, 8)}

    def load(k):
        return spark.createDataFrame([(p, days[k], Decimal(v)) for (p, at), v in prices.items() if at == k],
                                     "product_id long, loaded_on date, unit_price decimal(12,2)")

    for number, order in enumerate([*permutations(range(4))][5::17]):
        root = f"{scratch_dir}/{number}"
        for k in order:
            stored = history.add_catalogue_loads(spark, load(k), root)
        assert {(r.product_id, r.valid_from, r.valid_to, int(r.unit_price)) for r in stored.collect()} == want
        versions = store.committed_versions(spark, root)
        history.add_catalogue_loads(spark, load(order[0]), root)
        assert store.committed_versions(spark, root) == versions

    def line(i, order, product, price):
        return (i, order, 1, product, 1, price and Decimal(price), Decimal(0))

    orders = spark.createDataFrame([(i, days[i]) for i in range(4)] + [(0, days[0])], "order_id long, order_date date")
    lines = spark.createDataFrame([line(1, 0, 1, 10), line(1, 0, 1, 10), line(2, 2, 1, 10), line(3, 1, 2, 5), line(4, 3, 3, None), line(5, 9, 1, 1)], ddl(schemas.LINES))
    found = {tuple(r) for r in history.prices_when_ordered(orders, lines, stored).collect()}
    assert found == {(1, days[0], Decimal(10), days[0], False), (2, days[2], Decimal(12), days[1], True), (3, days[1], None, None, None), (4, days[3], Decimal(8), days[3], None)}


def test_long_periods_come_from_hourly_summaries(spark, scratch_dir):
    draw, start = random.Random(3), datetime(2026, 4, 29, 22, tzinfo=timezone.utc)
    rows = []
    for i in range(20_000):
        ts = start + timedelta(minutes=draw.randrange(4 * 1440))
        rows.append((f"l{i}", ts, ts + timedelta(hours=draw.choice([0, 0, 0, 30])), "GatewayLogs", draw.choice(["a", "b"]), int(draw.lognormvariate(5, 1))))
    schema = "log_id string, ts timestamp, ingested_at timestamp, category string, operation string, duration_ms long"
    logs = spark.createDataFrame(rows + rows[:50] + [("x", start, start, "SqlLogs", "a", 1), ("y", start, start, "GatewayLogs", "a", None)], schema)
    for day in (1, 2, None):
        history.add_latency_summaries(spark, logs, scratch_dir, day and (start + timedelta(days=day)).isoformat())
    # A load without new rows adds no requests.
    history.add_latency_summaries(spark, logs, scratch_dir)
    durations = defaultdict(list)
    for _, ts, _, _, operation, ms in rows:
        hour = ts.replace(minute=0)
        for grain, at in (("hour", hour), ("day", hour.replace(hour=0)), ("month", hour.replace(hour=0, day=1))):
            durations[operation, grain, at].append(ms)
    found = history.latency_by_period(spark, scratch_dir).collect()
    assert len(found) == len(durations)
    for r in found:
        values = sorted(durations[r.operation, r.grain, r.period_start.astimezone(timezone.utc)])
        assert r.requests == len(values)
        for share, got in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            allowed = math.ceil(0.02 * len(values))
            assert positions and min(abs(p - math.ceil(share * len(values))) for p in positions) <= allowed
