"""Masking and redaction rules on hand-made values, including odd ones."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bizlens.functions.masking import mask_email, mask_name, mask_phone, redact_text
from bizlens.operators.quality import scan_for_pii

# Made-up contact values for the tests; none belongs to a real person.
EMAILS = [
    ("mori.ken@example.org", "m*****@example.org"),
    ("ab@example.org (work)", "a*****@example.org"),
    ("see ab@example.org", "***@***.***"),
    ("nobody", "***@***.***"),
    ("", ""),
    (None, None),
    ("ＡＢ＠example.org", "***@***.***"),
]
PHONES = [
    ("03-5550-0142", "**-****-0142"),
    ("+1 (555) 010-0199", "+* (***) ***-0199"),
    ("1234", "1234"),
    ("０３－５５５０－０１４２", "**－****－０１４２"),
    ("", None),
    (None, None),
]
NAMES = [
    ("森田 健", "森田 ***"),
    ("森田　健", "森田 ***"),
    ("森田健", "森 ***"),
    ("森", "***"),
    ("", None),
    (None, None),
    (" 森田", "  ***"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


@pytest.mark.parametrize("rule,cases", [(mask_email, EMAILS), (mask_phone, PHONES), (mask_name, NAMES)])
def test_mask_rules(spark, rule, cases):
    assert _apply(spark, rule, [c[0] for c in cases]) == [c[1] for c in cases]


def test_redaction(spark):
    # Made-up note text containing an address and a phone number.
    text = "call 03-1234-5678 or mail a.b@example.co.jp; keep 090-1234"
    out = _apply(spark, redact_text, [text, None, "plain"])
    assert out == ["call ***-****-**** or mail ***@***.***; keep 090-1234", None, "plain"]
    again = _apply(spark, redact_text, out)
    assert again == out


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789０１２３-() +x", max_size=18), min_size=1, max_size=8))
def test_phone_mask_keeps_at_most_four_digits(spark, values):
    for original, masked in zip(values, _apply(spark, mask_phone, values)):
        if original == "":
            assert masked is None
            continue
        digits = re.findall(r"\d", original)
        kept = re.findall(r"\d", masked)
        assert len(masked) == len(original)
        assert kept == (digits[-4:] if len(digits) > 4 else digits)


def test_pii_is_counted_only_in_texts_that_may_hold_some(spark):
    # Addresses and numbers made up for the test.
    rows = [
        (1, "ask a@b.example or c@d.example, 03-1234-5678", None), (1, "ask a@b.example or c@d.example, 03-1234-5678", None),
        (2, "03-1234-5678@b.example", "0120-444-1234"), (3, "a@b", "１２３-4567"), (4, None, ""), (None, "@ 090-1234-5678", "x" * 50),
    ]
    found = scan_for_pii({"notes": spark.createDataFrame(rows, "id long, note string, other string")})
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("notes", "note", "1", 2, 1), ("notes", "note", "2", 1, 0), ("notes", "note", None, 0, 1), ("notes", "other", "2", 0, 1)]
    (condition,) = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter " in line]
    assert condition.index("Contains(") < condition.index("regexp_extract_all(")
