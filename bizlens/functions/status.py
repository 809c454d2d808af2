"""Order status values.

Statuses are stored in Japanese; English aliases in any letter case are
accepted as the same status. Anything else is an unknown status, which is
neither open nor cancelled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English alias and stored Japanese value of each order status, in workflow order.
STATUSES = {
    "pending": "受付",
    "processing": "処理中",
    "shipped": "出荷済",
    "completed": "完了",
    "cancelled": "キャンセル",
}

OPEN_STATUSES = ("pending", "processing")

# Status changes an order may make, as (from, to) pairs of English aliases.
ALLOWED_TRANSITIONS = (
    ("pending", "processing"),
    ("processing", "shipped"),
    ("shipped", "completed"),
    ("pending", "cancelled"),
    ("processing", "cancelled"),
)


def _lookup(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])


def status_key(col: Column | str) -> Column:
    """English alias of a stored status, or NULL for an unknown value.

    Two literal-map lookups: the stored Japanese value as is, else the
    lower-cased text among the aliases.
    """
    c = F.col(col) if isinstance(col, str) else col
    by_japanese = _lookup({japanese: alias for alias, japanese in STATUSES.items()})
    by_alias = _lookup({alias: alias for alias in STATUSES})
    return F.coalesce(F.element_at(by_japanese, c), F.element_at(by_alias, F.lower(c)))


def canonical_status(col: Column | str) -> Column:
    """The Japanese value for known statuses, the stored text otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.element_at(_lookup(STATUSES), status_key(c)), c)


def is_cancelled(col: Column | str) -> Column:
    return F.coalesce(status_key(col) == F.lit("cancelled"), F.lit(False))


def is_open(col: Column | str) -> Column:
    return F.coalesce(status_key(col).isin(*OPEN_STATUSES), F.lit(False))


def is_known(col: Column | str) -> Column:
    return status_key(col).isNotNull()


def parse_status(value: str | None) -> str | None:
    """Validate a status argument given by a caller; returns its English alias."""
    if value is None or value == "":
        return None
    lowered = value.lower()
    for alias, japanese in STATUSES.items():
        if value == japanese or lowered == alias:
            return alias
    raise ValueError(f"unknown order status: {value!r}")
