"""End-to-end CLI tests covering the table lifecycle."""

from __future__ import annotations

from datetime import datetime

import pytest

from skytally import Month
from skytally.bronze.table import get_bronze_table
from skytally.catalog import QUERIES
from skytally.cli import main
from tests.tables import make_flight, write_csv, write_tables


@pytest.fixture
def skytally(spark, capsys):
    """Provide a CLI runner that uses a one-month history and returns the exit code and stdout."""

    def run_cli(*args):
        exit_code = main(
            ["--last-month", "2023-01", "--min-rows", "1", *map(str, args)]
        )
        return exit_code, capsys.readouterr().out

    return run_cli


def test_table_build_append_reload_merge_and_compact(spark, skytally, tmp_path):
    landing_dir = tmp_path / "drop"
    resend_dir = tmp_path / "again"
    table_dir = tmp_path / "bronze"
    assert skytally("preflight", landing_dir)[0] == 1
    write_csv(
        landing_dir / Month(2023, 1).file_name,
        [make_flight(), make_flight(origin="BBB")],
    )
    assert skytally("preflight", landing_dir)[0] == 0

    exit_code, summary = skytally("run", landing_dir, table_dir)
    assert (
        exit_code == 0 and "total_rows: 1" in summary and "checks_passed: 5" in summary
    )
    assert skytally("run", landing_dir, table_dir) == (exit_code, summary)
    assert skytally("--airports", "CCC", "validate", table_dir)[0] == 1

    write_csv(landing_dir / Month(2023, 2).file_name, [make_flight(month=2)])
    write_csv(resend_dir / Month(2023, 1).file_name, [make_flight(arr_delay_new=30)])
    assert skytally("append", landing_dir, table_dir)[0] == 0
    exit_code, report = skytally("reconcile", table_dir, landing_dir, resend_dir)
    assert exit_code == 1 and "differs" in report
    assert skytally("reload", resend_dir, table_dir)[0] == 0
    assert skytally("reconcile", table_dir, landing_dir, resend_dir)[0] == 0

    correction = make_flight(
        month=2, arr_delay_new=5, issued_at=datetime(2023, 3, 1), change_kind="upsert"
    )
    data_dir = write_tables(tmp_path / "tables", flight_corrections=[correction])
    assert (
        skytally("merge", f"{data_dir}/flight_corrections.parquet", table_dir)[0] == 0
    )
    assert skytally("compact", table_dir)[0] == 0
    rows = (
        get_bronze_table(spark, str(table_dir))
        .read()
        .select("year_month", "ARR_DELAY_NEW")
        .collect()
    )
    assert sorted(rows) == [("2023-01", 30), ("2023-02", 5)]


def test_load_retains_extra_columns_and_validate_reports_all_findings(
    spark, skytally, tmp_path
):
    columns = [
        "Year",
        "Month",
        "DayofMonth",
        "Origin",
        "dest",
        "ArrDelayMinutes",
        "Cancelled",
        "AirTime",
    ]
    write_csv(
        tmp_path / "extract",
        [
            "2023,1,16,JFK,AAA,15,0,95",
            "2023,1,17,AAA,LGA,,1,",
            "2023,1,17,JFK,EWR,0,0,9",
        ],
        columns,
    )
    assert (
        skytally(
            "--publisher-headers",
            "--keep-all",
            "load",
            tmp_path / "bronze",
            tmp_path / "extract",
        )[0]
        == 0
    )
    assert ["AirTime=95"] in [
        row.other_fields
        for row in spark.read.parquet(str(tmp_path / "bronze")).collect()
    ]
    assert skytally("recover", tmp_path / "bronze")[0] == 0
    assert skytally("validate", tmp_path / "bronze")[1].splitlines()[5:] == [
        "columns: 41",
        "from the scope: 2 flights (66.67%)",
        "to the scope: 2 flights (66.67%)",
        "cancelled: 1 flights (33.33%)",
        "on holidays: 1 flights (33.33%)",
        "holiday 2023-01-16: 1 flights (33.33%)",
        "label 0: 2 flights (66.67%)",
        "label 1: 1 flights (33.33%)",
        "origin JFK: 2 flights (66.67%)",
        "origin AAA: 1 flights (33.33%)",
    ]


def test_watch_train_and_score_new_months(spark, skytally, tmp_path):
    landing_dir, table_dir, model_dir, scores_dir = (
        tmp_path / name for name in ("drop", "bronze", "model", "scores")
    )
    write_csv(
        landing_dir / Month(2023, 1).file_name,
        [make_flight(), make_flight(arr_delay_new=30)],
    )
    assert skytally("watch", table_dir, tmp_path / "progress", landing_dir)[0] == 0
    assert skytally("train", table_dir, model_dir)[0] == 0
    write_csv(landing_dir / Month(2023, 2).file_name, [make_flight(month=2)])
    exit_code, report = skytally("score", model_dir, landing_dir, scores_dir)
    assert exit_code == 0 and Month(2023, 2).file_name in report


def test_run_fails_before_writing_when_input_dir_is_missing(skytally, tmp_path, caplog):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        skytally("run", tmp_path / "absent", tmp_path / "bronze")
    assert "the bronze run failed" in caplog.text
    assert not (tmp_path / "bronze").exists()


def test_query_applies_config_and_writes_output(spark, skytally, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", flights=[make_flight(), make_flight(origin="BBB")]
    )
    assert (
        skytally(
            "--airports",
            "BBB",
            "query",
            "top_origins",
            data_dir,
            "--output",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(1, "BBB", 1)]


def test_queries_and_holidays_are_listed(skytally):
    assert [
        line.partition(":")[0] for line in skytally("queries")[1].splitlines()
    ] == list(QUERIES)
    assert "2023-11-10: Veterans Day (observed)" in skytally("holidays")[1]
