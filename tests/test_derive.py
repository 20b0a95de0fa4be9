"""Tests for the airport scope filter and the derived bronze columns."""

from __future__ import annotations

from datetime import date

import pytest

from skytally import DEFAULT, Config
from skytally.bronze.derive import to_bronze
from skytally.plans.bronze.rows import keep_latest
from skytally.schema import DERIVED_COLUMNS, RAW_COLUMNS
from skytally.sources.tables import read_table
from tests.tables import make_flight, make_flights_df


def derive_bronze_row(spark, config=DEFAULT, **overrides):
    return to_bronze(make_flights_df(spark, [make_flight(**overrides)]), config).first()


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ({"arr_delay_new": 15}, {"is_delayed_15": 1}),
        ({"arr_delay_new": 14.99}, {"is_delayed_15": 0}),
        ({"arr_delay_new": None, "cancelled": 1}, {"is_delayed_15": 0}),
        ({"dest": "LGA"}, {"sort_time": 800}),
        ({"origin": "AAA", "dest": "EWR"}, {"sort_time": 1100}),
        ({"origin": None, "dest": "EWR"}, {"sort_time": 1100}),
        (
            {"day_of_month": 1},
            {
                "FlightDate": date(2023, 1, 1),
                "DayOfWeek": 1,
                "IsWeekend": 1,
                "IsPublicHoliday": 1,
            },
        ),
        ({"day_of_month": 2}, {"DayOfWeek": 2, "IsWeekend": 0, "IsPublicHoliday": 1}),
        (
            {"month": 10, "day_of_month": 14},
            {"year_month": "2023-10", "DayOfWeek": 7, "IsWeekend": 1},
        ),
        (
            {"month": 2, "day_of_month": 30},
            {
                "FlightDate": None,
                "year_month": "2023-02",
                "DayOfWeek": None,
                "IsWeekend": 0,
                "IsPublicHoliday": 0,
            },
        ),
    ],
)
def test_derived_values(spark, values, expected):
    row = derive_bronze_row(spark, **values)
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("origin", ["BBB", "jfk", "JFK ", None])
def test_out_of_scope_airport_codes_are_filtered_out(spark, origin):
    assert derive_bronze_row(spark, origin=origin) is None


def test_raw_values_pass_through_unchanged(spark):
    row = derive_bronze_row(spark).asDict()
    assert list(row) == ["record_id", *RAW_COLUMNS, "source_file", *DERIVED_COLUMNS]
    assert all(row[name] == make_flight().get(name.lower()) for name in RAW_COLUMNS)


def test_airports_and_delay_threshold_are_configurable(spark):
    row = derive_bronze_row(
        spark, Config(airports=("AAA",), label_minutes=30), arr_delay_new=20
    )
    assert (row.sort_time, row.is_delayed_15) == (1100, 0)


def test_keep_latest_counts_all_versions_and_is_idempotent(spark, awkward_dir):
    flights_df = read_table(spark, awkward_dir, "flights")
    latest_df = keep_latest(flights_df)
    assert (
        sum(row.versions for row in latest_df.select("versions").collect())
        == flights_df.count()
    )
    assert keep_latest(latest_df.drop("versions")).count() == latest_df.count()
