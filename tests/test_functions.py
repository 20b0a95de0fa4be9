"""Edge-case tests for column expressions."""

from __future__ import annotations

import csv
import itertools
from datetime import date, datetime

from pyspark.sql import functions as F

from skytally.functions.csv_fields import (
    WELL_FORMED_LINE_PATTERN,
    split_fields,
    build_safe_cast_sql,
)
from skytally.functions.dates import (
    epoch_minute_to_timestamp,
    epoch_minute,
    flight_date,
    minute_of_day,
    year_month,
)
from skytally.functions.holidays import days_from_holiday
from skytally.sources.tables import create_small_df
from tests.tables import csv_line, make_flight


def evaluate(spark, column, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in create_small_df(spark, rows, schema).select(column).collect()
    ]


def assert_maps(spark, column, schema, cases):
    assert dict(zip(cases, evaluate(spark, column, schema, cases))) == cases


def test_flight_date_is_null_for_invalid_dates(spark):
    def try_make_date(*parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    inputs = itertools.product(
        (None, 2023, 2024, 2100), (None, *range(-1, 14)), (None, 0, 1, *range(28, 33))
    )
    assert_maps(
        spark,
        flight_date(),
        "year int, month int, day_of_month int",
        {ymd: try_make_date(*ymd) for ymd in inputs},
    )


def test_year_month_keeps_out_of_range_months_and_skips_nulls(spark):
    cases = {
        (2023, 9): "2023-09",
        (2023, 13): "2023-13",
        (2023, None): "2023",
        (None, 5): "05",
        (None, None): None,
    }
    assert_maps(spark, year_month(), "year int, month int", cases)


def test_minute_of_day_is_null_for_invalid_times(spark):
    cases = {
        0: 0,
        59: 59,
        60: None,
        1275: None,
        2359: 1439,
        2400: 1440,
        2401: None,
        -1: None,
        None: None,
    }
    assert_maps(spark, minute_of_day("clock"), "clock int", cases)


def test_local_timestamps_ignore_session_timezone_dst(spark):
    cases = {
        (date(2023, 3, 12), 230): datetime(2023, 3, 12, 2, 30),
        (date(2023, 12, 31), 2400): datetime(2024, 1, 1),
        (date(1969, 12, 31), 1): datetime(1969, 12, 31, 0, 1),
    }
    assert_maps(
        spark,
        epoch_minute_to_timestamp(epoch_minute("day", "clock")),
        "day date, clock int",
        cases,
    )


def test_days_from_holiday_breaks_ties_by_earlier_holiday(spark):
    cases = {date(2023, 1, 9): 7, date(2023, 1, 10): -6, date(2023, 7, 4): 0}
    assert_maps(spark, days_from_holiday("day", range(2023, 2024)), "day date", cases)


def test_split_fields_matches_csv_reader(spark):
    values = ("", "a", " ", ",", '"', '""', 'a,"b"', "\\")
    lines = [
        csv_line(dict(zip("abc", fields)), "abc", quoting)
        for fields in itertools.product(values, repeat=3)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    lines.append(csv_line({"a": '"é,' * 30_000}, "ab"))
    assert evaluate(spark, split_fields("line"), "line string", lines) == list(
        csv.reader(lines)
    )


def test_safe_cast_parses_numbers_strictly(spark):
    # Synthetic malformed values.
    malformed = dict.fromkeys(
        ("", " 5", "5 ", "1e3", "12d", "NaN", "Infinity", "N/A", "-", ".", "9" * 400)
    )
    integers = {
        "0800": 800,
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "5.": None,
        "5.0": None,
    }
    doubles = {"0800": 800.0, "5.": 5.0, "-.5": -0.5, "1.2.3": None}
    assert_maps(
        spark,
        F.expr(build_safe_cast_sql("text", "int")),
        "text string",
        malformed | integers,
    )
    assert_maps(
        spark,
        F.expr(build_safe_cast_sql("text", "double")),
        "text string",
        malformed | doubles,
    )


def test_well_formed_line_pattern_matches_only_valid_lines(spark):
    valid_record = make_flight(origin_city_name="Town, XA")
    cases = {
        csv_line(valid_record): True,
        csv_line(valid_record, quoting=csv.QUOTE_ALL): True,
        csv_line(valid_record) + ",": False,
        csv_line(valid_record)[:-1]: False,
        csv_line(valid_record | {"crs_dep_time": "800.0"}): False,
        csv_line(valid_record | {"crs_dep_time": 2**31}): False,
        csv_line(valid_record | {"distance": "."}): False,
        csv_line(valid_record | {"distance": "9" * 400}): False,
    }
    assert_maps(
        spark, F.col("line").rlike(WELL_FORMED_LINE_PATTERN), "line string", cases
    )
