"""Flight outcome predicates and arithmetic helpers shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Industry standard: a flight is late if it is delayed by at least this many minutes.
DELAY_THRESHOLD_MINUTES = 15


def is_late(
    delay_col: str = "arr_delay_new", minutes: float = DELAY_THRESHOLD_MINUTES
) -> Column:
    """Return true if the delay is at least ``minutes``. A null delay yields false."""
    return F.expr(f"coalesce({delay_col} >= {minutes}, false)")


def is_cancelled() -> Column:
    """Return true if the cancelled flag is 1. A null flag yields false."""
    return F.expr("cancelled <=> 1")


def is_diverted() -> Column:
    """Return true if the diverted flag is 1. A null flag yields false."""
    return F.expr("diverted <=> 1")


def all_not_null(*columns: str) -> Column:
    """Return true if all of the columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def to_int_flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
