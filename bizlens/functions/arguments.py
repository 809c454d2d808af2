"""Checks of report arguments."""

from __future__ import annotations


def at_least_one(name: str, value: int) -> int:
    """``value`` as given; anything below 1 is an error rather than silently changed."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")
    return value
