"""Independent SQL statements of report results, for cross-checking in DuckDB.

Each ``operators/sql/<report>.sql`` file states a report's full result in
plain SQL over the raw tables (registered as views under their table
names). They are written separately from the DataFrame code and serve as an
independent check of it in tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


# Streaming jobs whose final result must equal a batch report's.
SAME_RESULT = {
    "error_rate_alerts_stream": "error_rate_alerts",
    "cpu_alerts_stream": "cpu_alerts",
    "quota_audit_stream": "quota_audit",
    "status_changes_stream": "apply_status_changes",
}


def oracle_sql() -> dict[str, str]:
    found = {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_DIR.glob("*.sql"))}
    for name, same in SAME_RESULT.items():
        found[name] = found[same]
    return dict(sorted(found.items()))
