"""Every report with an SQL statement of its result must match DuckDB running it."""

from __future__ import annotations

import pytest

from bizlens.plans import jobs, reports
from bizlens.streaming import jobs as streams
from bizlens.plans.oracles import oracle_sql

from .compare import diff, duckdb_rows, normalise

NAMES = sorted(oracle_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, folder):
    import os

    from .conftest import data_root

    base = os.path.join(data_root(), folder)
    report = getattr(reports, name, None) or getattr(jobs, name, None) or getattr(streams, name)
    actual = normalise(report(spark, base).collect())
    expected = normalise(duckdb_rows(base, oracle_sql()[name]))
    assert actual == expected, diff(expected, actual)
