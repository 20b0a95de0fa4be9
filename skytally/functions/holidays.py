"""US federal holidays, computed from their statutory rules."""

from __future__ import annotations

from calendar import MONDAY, SATURDAY, SUNDAY, THURSDAY
from collections.abc import Iterator
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class HolidayRule(NamedTuple):
    """A holiday on a fixed date or, if ``weekday`` is set, on the first such weekday on or after that date."""

    name: str
    month: int
    day: int
    weekday: int | None
    since: int


# The eleven federal holidays, each with the year its current date rule took effect.
FEDERAL_HOLIDAYS = (
    HolidayRule("New Year's Day", 1, 1, None, 1871),
    HolidayRule("Martin Luther King Jr. Day", 1, 15, MONDAY, 1986),
    HolidayRule("Washington's Birthday", 2, 15, MONDAY, 1971),
    HolidayRule("Memorial Day", 5, 25, MONDAY, 1971),
    HolidayRule("Juneteenth National Independence Day", 6, 19, None, 2021),
    HolidayRule("Independence Day", 7, 4, None, 1871),
    HolidayRule("Labor Day", 9, 1, MONDAY, 1894),
    HolidayRule("Columbus Day", 10, 8, MONDAY, 1971),
    HolidayRule("Veterans Day", 11, 11, None, 1978),
    HolidayRule("Thanksgiving", 11, 22, THURSDAY, 1942),
    HolidayRule("Christmas Day", 12, 25, None, 1871),
)

# A holiday on a weekend is also observed on the nearest weekday.
OBSERVED_SHIFT = {SATURDAY: timedelta(days=-1), SUNDAY: timedelta(days=1)}


class Holiday(NamedTuple):
    """A holiday on its actual or observed date."""

    day: date
    name: str


def get_federal_holidays(years: range) -> list[Holiday]:
    """Return the actual and observed holidays in ``years``, sorted by date."""
    # New Year's Day of the following year can be observed on 31 December.
    candidates = (
        holiday
        for year in range(years.start, years.stop + 1)
        for rule in FEDERAL_HOLIDAYS
        if year >= rule.since
        for holiday in _iter_occurrences(rule, year)
    )
    return sorted(holiday for holiday in candidates if holiday.day.year in years)


def is_holiday(date_col: str, years: range, within_days: int = 0) -> Column:
    """Return true if the date is at most ``within_days`` days from a holiday in ``years``.

    With about a dozen holidays a year, the dates fit in a small ``IN`` list, which avoids a join or UDF.
    """
    return F.expr(f"{date_col} IN ({_date_literals(years, within_days)})")


def days_from_holiday(date_col: str, years: range) -> Column:
    """Return the date minus the nearest holiday in ``years``, in days. Ties go to the earlier holiday."""
    return F.expr(f"""datediff({date_col}, array_min(transform(
              array({_date_literals(years)}), holiday -> struct(abs(datediff({date_col}, holiday)), holiday)
            )).holiday)""")


def _iter_occurrences(rule: HolidayRule, year: int) -> Iterator[Holiday]:
    holiday_date = date(year, rule.month, rule.day)
    if rule.weekday is not None:
        holiday_date += timedelta(days=(rule.weekday - holiday_date.weekday()) % 7)
    yield Holiday(holiday_date, rule.name)
    if holiday_date.weekday() in OBSERVED_SHIFT:
        yield Holiday(
            holiday_date + OBSERVED_SHIFT[holiday_date.weekday()],
            f"{rule.name} (observed)",
        )


def _date_literals(years: range, within_days: int = 0) -> str:
    offsets = [timedelta(days=days) for days in range(-within_days, within_days + 1)]
    dates = {
        holiday.day + offset
        for holiday in get_federal_holidays(years)
        for offset in offsets
    }
    return ", ".join(f"DATE '{day}'" for day in sorted(dates))
