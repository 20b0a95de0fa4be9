"""Column expressions for dates and local times.

Local timestamps are represented as *epoch minutes*: whole minutes since 1970-01-01 00:00 local time. As plain
integers, they are cheap to group, join and subtract, and are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def flight_date(
    year: str = "year", month: str = "month", day: str = "day_of_month"
) -> Column:
    """Build a date from three integer columns, or null if they do not form a valid date."""
    return F.expr(
        f"""CASE WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 AND {day} >= 1 THEN
              CASE WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
                   THEN make_date({year}, {month}, {day}) END
            END"""
    )


def year_month(year: str = "year", month: str = "month") -> Column:
    """Format integer year and month columns as ``yyyy-MM``, regardless of the day.

    Invalid months pass through. A null part is omitted along with the hyphen; if both are null, the result is null.
    """
    return F.expr(
        f"nullif(concat_ws('-', string({year}), concat(if({month} < 10, '0', ''), string({month}))), '')"
    )


def month_number(year: str = "year", month: str = "month") -> Column:
    """Return a sequential month index in which consecutive calendar months differ by 1."""
    return F.expr(f"{year} * 12 + {month} - 1")


def is_weekend(date_col: str) -> Column:
    """Return true on Saturdays and Sundays."""
    return F.expr(f"dayofweek({date_col}) IN (1, 7)")


def minute_of_day(hhmm_col: str) -> Column:
    """Convert an integer ``hhmm`` column to minutes since midnight (2400 becomes 1440), or null if invalid."""
    return F.expr(f"""CASE WHEN {hhmm_col} BETWEEN 0 AND 2400 AND {hhmm_col} % 100 < 60
                 THEN int({hhmm_col} div 100) * 60 + {hhmm_col} % 100 END""")


def epoch_minute(date_col: Column | str, hhmm_col: str) -> Column:
    """Convert a date and an ``hhmm`` time to epoch minutes, or null if either is null or invalid."""
    return F.unix_date(date_col).cast("bigint") * MINUTES_PER_DAY + minute_of_day(
        hhmm_col
    )


def epoch_day(epoch_minutes: Column) -> Column:
    """Convert epoch minutes to days since 1970-01-01."""
    return F.floor(epoch_minutes / MINUTES_PER_DAY).cast("int")


def timestamp_to_epoch_minute(ts_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch minutes, truncating seconds."""
    return F.expr(
        f"bigint(unix_date(date({ts_col}))) * {MINUTES_PER_DAY} + hour({ts_col}) * 60 + minute({ts_col})"
    )


def epoch_minute_to_timestamp(epoch_minutes: Column) -> Column:
    """Convert epoch minutes to ``timestamp_ntz``."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 MINUTE") * epoch_minutes
    )
