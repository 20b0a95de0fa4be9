"""Tests for preflight checks on source files and post-build validation of the bronze table."""

from __future__ import annotations

from dataclasses import replace

import pytest

from skytally import Config, Month
from skytally.bronze.derive import with_derived_columns
from skytally.bronze.preflight import PreflightReport, run_preflight
from skytally.bronze.table import with_processing_timestamp
from skytally.bronze.validate import validate
from skytally.schema import RAW_COLUMNS
from tests.tables import make_flight, make_flights_df, write_csv

CONFIG = Config(
    first_month=Month(2023, 1), last_month=Month(2023, 3), min_rows=3, max_rows=4
)
VALID_FLIGHTS = [make_flight(month=1), make_flight(month=2), make_flight(month=3)]


def make_bronze_df(spark, flights):
    return with_processing_timestamp(
        with_derived_columns(make_flights_df(spark, flights), CONFIG)
    )


def get_non_passing_checks(df, config=CONFIG):
    return {
        name: (status, observed)
        for name, status, observed in validate(df, config).checks
        if status != "PASS"
    }


def test_row_count_bounds_are_inclusive(spark):
    assert get_non_passing_checks(make_bronze_df(spark, VALID_FLIGHTS)) == {}
    assert (
        get_non_passing_checks(make_bronze_df(spark, [*VALID_FLIGHTS, make_flight()]))
        == {}
    )
    assert get_non_passing_checks(
        make_bronze_df(spark, [*VALID_FLIGHTS, make_flight(), make_flight()])
    ) == {"row_count": ("WARNING", "5")}


def test_missing_month_warns_and_is_logged(spark, caplog):
    assert get_non_passing_checks(
        make_bronze_df(spark, [make_flight(), make_flight(), make_flight(month=3)])
    ) == {"month_coverage": ("WARNING", "2")}
    assert "rows per month: 2023-01: 2, 2023-03: 1" in caplog.text
    assert "months without rows: 2023-02" in caplog.text


def test_date_range_mismatch_warns(spark):
    shifted_flights = [*VALID_FLIGHTS[1:], make_flight(month=4)]
    assert get_non_passing_checks(make_bronze_df(spark, shifted_flights)) == {
        "date_range": ("WARNING", "2023-02-10/2023-04-10")
    }


def test_out_of_scope_row_fails(spark):
    assert get_non_passing_checks(
        make_bronze_df(spark, [*VALID_FLIGHTS, make_flight(origin=None)])
    ) == {"scope_coverage": ("FAIL", "3")}


def test_missing_columns_fail_and_are_logged(spark, caplog):
    incomplete_df = make_bronze_df(spark, VALID_FLIGHTS).drop(
        "IsPublicHoliday", "processing_timestamp"
    )
    assert get_non_passing_checks(incomplete_df) == {"derived_columns": ("FAIL", "7")}
    assert "missing columns: IsPublicHoliday, processing_timestamp" in caplog.text


def test_empty_table_warns(spark):
    expected = {
        "row_count": ("WARNING", "0"),
        "date_range": ("WARNING", None),
        "month_coverage": ("WARNING", "0"),
    }
    assert get_non_passing_checks(make_bronze_df(spark, [])) == expected


def test_preflight_fails_for_missing_directory(spark, tmp_path):
    assert run_preflight(spark, str(tmp_path / "absent")) == PreflightReport(
        0, "FAIL", sample_status="FAIL"
    )


@pytest.mark.parametrize(
    ("records", "names", "expected"),
    [
        ([make_flight(), make_flight(origin="BBB")], RAW_COLUMNS, ("PASS", "", 50.0)),
        ([make_flight(origin="BBB")], RAW_COLUMNS, ("WARNING", "", 0.0)),
        ([], RAW_COLUMNS, ("WARNING", "", None)),
        ([make_flight()], RAW_COLUMNS[2:], ("FAIL", "YEAR,MONTH", 100.0)),
    ],
)
def test_preflight_validates_first_file(spark, tmp_path, records, names, expected):
    write_csv(tmp_path / "B.csv", records, names)
    write_csv(tmp_path / "a.csv", [])
    write_csv(tmp_path / "A.CSV", [])
    report = run_preflight(spark, str(tmp_path), CONFIG)
    assert (report.first_files, report.files_status) == ("B.csv,a.csv", "PARTIAL")
    assert (report.sample_status, report.missing_columns, report.scope_pct) == expected


def test_preflight_file_check_passes_with_one_file_per_month(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [make_flight()])
    assert (
        run_preflight(
            spark, str(tmp_path), replace(CONFIG, last_month=Month(2023, 1))
        ).files_status
        == "PASS"
    )
