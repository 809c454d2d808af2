"""The command line passes filters and targets on to reports and jobs."""

from __future__ import annotations

import json
import os

import pytest

from bizlens.__main__ import main
from bizlens.operators import sales
from bizlens.sources import store
from bizlens.sources.tables import Tables

from .compare import normalise
from .conftest import data_root


def test_filters_reach_the_report(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.01")
    filters = {"status": "shipped", "date_from": "2026-01-01", "limit": 700}
    main(["query_orders", base, "--with", json.dumps(filters), "--output", scratch_dir])
    t = Tables(spark, base)
    want = sales.query_orders(t.orders(), t.customers(), **filters)
    got = store.read_latest(spark, scratch_dir)
    assert 0 < got.count() < sales.query_orders(t.orders(), t.customers()).count()
    assert normalise(got.collect()) == normalise(want.collect())


def test_unknown_filter_is_an_error(spark):
    with pytest.raises(TypeError):
        main(["query_orders", os.path.join(data_root(), "odd"), "--with", '{"colour": "red"}'])
