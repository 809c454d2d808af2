"""Duplicate-account grouping against a union-find over the same normalised values."""

from __future__ import annotations

import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from bizlens.operators.customers import customer_duplicate_groups, query_customers

from .conftest import data_root


def _keys(row):
    out = []
    code = (row["customer_code"] or "").strip().lower()
    if code:
        out.append(("code", code))
    if row["contact_email"]:
        email = unicodedata.normalize("NFKC", row["contact_email"]).strip().lower()
        if re.fullmatch(r"[^@\s]+@[^@\s]*\.[^@\s]*", email):
            out.append(("email", email))
    if row["phone"]:
        digits = re.sub(r"\D", "", unicodedata.normalize("NFKC", row["phone"]))
        if len(digits) >= 10:
            out.append(("phone", digits))
    return out


def groups_by_union_find(rows):
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        for key in _keys(r):
            if key in first:
                a, b = find(first[key]), find(r["customer_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[key] = r["customer_id"]
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    return {c: (min(m), len(m)) for m in members.values() if len(m) > 1 for c in m}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_duplicate_groups(spark, folder):
    path = os.path.join(data_root(), folder, "customer_accounts.parquet")
    rows = pq.read_table(path).to_pylist()
    got = customer_duplicate_groups(spark.read.parquet(path)).collect()
    assert {r.customer_id: (r.group_id, r.group_size) for r in got} == groups_by_union_find(rows)


def test_duplicate_groups_chain(spark):
    # Made-up accounts: 1-2 share a code, 2-3 an e-mail, 3-4 a phone; 5 has malformed values only.
    rows = [
        (1, "C-1", "a@x.example", None),
        (2, " c-1 ", "ＢＢ＠ｙ．ｅｘａｍｐｌｅ", None),
        (3, "C-3", "bb@y.example", "03-1111-2222"),
        (4, "C-4", None, "０３１１１１２２２２"),
        (5, "C-5", "no-at-sign", "1234"),
    ]
    df = spark.createDataFrame(rows, "customer_id long, customer_code string, contact_email string, phone string")
    got = {r.customer_id: (r.group_id, r.group_size) for r in customer_duplicate_groups(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}


def test_keyword_is_literal_and_width_insensitive(spark):
    # Made-up company names for the test.
    rows = [(1, "C1", "ＡＢＣ Trading", True), (2, "C2", "abc_trading", True), (3, "C3", "100% Ｔｒａｄｉｎｇ", True),
            (4, "C4", "Trading Old", False)]
    df = spark.createDataFrame(rows, "customer_id long, customer_code string, company_name string, is_active boolean")
    for col in ["contact_name", "contact_email", "phone", "prefecture", "sales_rep_name", "credit_limit", "created_at"]:
        df = df.withColumn(col, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    assert {r.customer_code for r in query_customers(df, company_name_keyword="ｔｒａｄｉｎｇ").collect()} == {"C1", "C2", "C3"}
    assert {r.customer_code for r in query_customers(df, company_name_keyword="c_t").collect()} == {"C2"}
    assert {r.customer_code for r in query_customers(df, company_name_keyword="%").collect()} == {"C3"}
