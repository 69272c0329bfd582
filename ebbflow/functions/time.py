"""Epoch-time helpers; all calendar arithmetic is in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_to(col: Column | str, size: int) -> Column:
    """Start of the epoch-aligned bucket of length ``size`` holding ``col``."""
    c = _c(col)
    return (F.floor(c / F.lit(size)) * F.lit(size)).cast("long")


def day_of_seconds(col: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value.

    Computed from whole days since the epoch, so it does not depend on the
    session time zone.
    """
    return F.date_from_unix_date(F.floor(_c(col) / F.lit(86400)).cast("int"))


def day_of_millis(col: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(
        F.floor(_c(col) / F.lit(86400000)).cast("int"))


def is_exactly(col: Column | str, value: str) -> Column:
    """Null-safe exact string test: null is never equal to ``value``."""
    return F.coalesce(_c(col) == F.lit(value), F.lit(False))
