"""Tests for month ranges, source file names, federal holidays and related configuration."""

from __future__ import annotations

from datetime import date

import pytest

from skytally import DEFAULT, Config, Month, months_between
from skytally.functions.holidays import get_federal_holidays


def test_months_between_is_inclusive_and_crosses_year_boundary():
    months = months_between(Month(2023, 11), Month(2024, 2))
    assert [month.label for month in months] == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    assert months_between(Month(2024, 2), Month(2024, 1)) == []


def test_file_name_has_two_digit_month_and_year():
    assert Month(2023, 1).file_name == "T_ONTIME_REPORTING-01_23.csv"
    assert Month.parse("2005-12").file_name == "T_ONTIME_REPORTING-12_05.csv"


def test_new_months_are_contiguous_with_history():
    assert DEFAULT.new_months == months_between(Month(2025, 1), Month(2025, 12))
    assert Config(last_month=Month(2023, 6)).all_months == months_between(
        Month(2023, 1), Month(2024, 12)
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Month(2023, 13),
        lambda: Config(airports=()),
        lambda: Config(first_month=Month(2025, 1)),
        lambda: Config(extra_columns=(("dayofweek", "int"),)),
        lambda: Config(extra_columns=(("AIR TIME", "int"),)),
        lambda: Config(extra_columns=(("AIR_TIME", "number"),)),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()


def test_weekend_holidays_include_actual_and_observed_dates():
    days = " ".join(
        f"{holiday.day:%m-%d}" for holiday in get_federal_holidays(range(2023, 2024))
    )
    assert (
        days
        == "01-01 01-02 01-16 02-20 05-29 06-19 07-04 09-04 10-09 11-10 11-11 11-23 12-25"
    )


def test_saturday_new_year_is_observed_in_previous_year():
    assert get_federal_holidays(range(2021, 2022))[-1] == (
        date(2021, 12, 31),
        "New Year's Day (observed)",
    )
    assert get_federal_holidays(range(2022, 2023))[0] == (
        date(2022, 1, 1),
        "New Year's Day",
    )


@pytest.mark.parametrize(
    ("year", "days"),
    [(1996, 10), (1999, 13), (2020, 11), (2021, 15), (2024, 11), (2025, 11)],
)
def test_holidays_per_year(year, days):
    assert len(get_federal_holidays(range(year, year + 1))) == days
