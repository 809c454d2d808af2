"""Bursts, anomalies, templates and relationships on made-up rows with known answers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from bizlens.operators.bursts import failure_anomalies, quota_bursts
from bizlens.operators.log_templates import message_templates
from bizlens.operators.relationships import column_values, discover_relationships

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_a_burst_across_two_minutes_is_found(spark):
    # 80 calls at the end of one minute and 80 at the start of the next, across a slice's end and midnight.
    midnight = START + timedelta(days=1)
    times = [midnight + timedelta(seconds=s / 4) for s in range(-80, 80)] + [midnight - timedelta(seconds=80.0), midnight + timedelta(hours=3)]
    rows = [(f"{i}", t, "gateway", "busy", "ip", 200) for i, t in enumerate(times)]
    rows += [("t", midnight, "gateway", "busy", "ip", 429), ("s", midnight, "sql", "busy", "ip", 200), ("e", midnight, "gateway", "", "ip", 200)]
    logs = spark.createDataFrame(rows + rows[:9], "log_id string, ts timestamp, layer string, client_id string, client_ip string, status_code int")
    found = {(r.client_key, r.day.day): (r.calls, r.peak_load, r.peak_at.astimezone(timezone.utc), r.over_quota) for r in quota_bursts(logs).collect()}
    # A call exactly 60 seconds earlier no longer counts.
    assert found == {("busy", 2): (81, 80, midnight - timedelta(seconds=0.25), 0), ("busy", 3): (81, 160, times[159], 60), ("ip", 3): (1, 1, midnight, 0)}


def test_a_spike_alerts_and_a_busy_monday_does_not(spark):
    rows = []
    for week in range(6):
        for hour, failures in ((9, 40 + week % 2), (33, 1), (34, 12 if week == 4 else 0)):
            at = START + timedelta(weeks=week, hours=hour)
            rows += [(f"{week}-{hour}-{i}", at, "AppRequests", i >= failures) for i in range(60)]
    logs = spark.createDataFrame(rows + [("null", START + timedelta(hours=9), "AppRequests", None)], "log_id string, ts timestamp, category string, success boolean")
    found = failure_anomalies(logs).collect()
    assert [r.hour_start.astimezone(timezone.utc) for r in found if r.alert] == [START + timedelta(weeks=4, hours=34)]
    assert len(found) == 5 * 168 + 26
    assert failure_anomalies(logs.limit(0)).count() == 0


def test_planted_templates_are_recovered(spark):
    rows = [(f"a{i}", START + timedelta(seconds=i), i % 2 == 0, f"user u{i} logged in") for i in range(300)]
    rows += [(f"b{i}", START, True, f"disk full  at {i}%") for i in range(200)] + [("c", START, None, "one strange message")]
    logs = spark.createDataFrame(rows + rows[:20], "log_id string, ts timestamp, success boolean, message string")
    found = {r.template: (r.messages, r.failures) for r in message_templates(logs).collect()}
    assert found == {"user <*> logged in": (300, 150), "disk full  at <*>": (200, 0), "<*> <*> <*>": (1, 0)}


def test_references_are_found_with_their_near_misses(spark):
    parents = spark.createDataFrame([(i, f"c{i}", None) for i in range(100, 200)], "id long, code string, empty string")
    children = [(i, 100 + i % 80, f"c{100 + i % 3}", "X") for i in range(400)] + [(900, 7, "c100", "Y"), (901, 7, None, "Y")]
    tables = {"parents": parents, "children": spark.createDataFrame(children + children[:30], "n long, parent long, code string, other string")}
    found = {(r.table_name, r.column_name, r.key_table, r.key_column): (r.distinct_values, r.missing_values, r.missing_rows, r.key_share)
             for r in discover_relationships(tables).collect()}
    assert found == {("children", "parent", "parents", "id"): (81, 1, 2, 0.8), ("children", "code", "parents", "code"): (3, 0, 0, 0.03),
                     ("parents", "id", "children", "n"): (100, 0, 0, 100 / 402)}


def test_values_are_grouped_across_tables_where_they_lie(spark):
    # Made-up tables: a fifth of the rows refer to one parent, rows come twice, and a column has nulls only.
    parents = spark.range(50).selectExpr("id", "concat('p', id) AS code", "CAST(NULL AS string) AS note")
    children = spark.range(500).selectExpr("id + 1000 AS n", "IF(id % 5 = 0, 7, id % 50) AS parent", "IF(id % 9 = 0, NULL, concat('p', id % 50)) AS code")
    none = spark.range(0).selectExpr("id AS nothing", "'' AS text")
    found = discover_relationships({"parents": parents, "children": children.unionAll(children.limit(90)), "none": none}).collect()
    assert {tuple(r)[:7] for r in found} == {("children", "parent", "parents", "id", 40, 0, 0), ("children", "code", "parents", "code", 50, 0, 0)}
    values = column_values(parents, {"id": 0, "code": 1}).unionAll(column_values(children, {"n": 2, "parent": 3, "code": 4}))
    plan = values.groupBy("number", "text").count()._jdf.queryExecution().executedPlan().toString()
    # Values are moved below the union only.
    assert "Exchange" not in plan[:plan.index("Union")] and "Exchange" in plan
