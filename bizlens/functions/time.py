"""Time helpers that do not depend on the session time zone.

Logs are stamped in UTC and their reports count UTC days. ``to_date`` and
string-to-timestamp casts follow ``spark.sql.session.timeZone``, so these
helpers work from epoch microseconds and UTC-aware literals instead.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def utc_instant(value: datetime | date | str) -> Column:
    """A timestamp literal for a UTC wall-clock time (naive values are read as UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc)).cast("timestamp")
