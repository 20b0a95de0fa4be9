"""Tests for bronze table builds, incremental loads, reloads, corrections and failure recovery."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally import Config, Month
from skytally.bronze.corrections import merge_corrections
from skytally.bronze.loader import BronzeLoader, FileRowCounts, load_file, load_month
from skytally.bronze.reconcile import reconcile
from skytally.bronze.table import get_bronze_table
from skytally.schema import FLIGHT_KEY
from skytally.sources import workspace
from skytally.sources.ledger import LoadLog
from skytally.sources.tables import read_table
from tests.tables import (
    list_partition_files,
    make_flight,
    make_flights_df,
    write_csv,
    write_tables,
)

CONFIG = Config(first_month=Month(2023, 1), last_month=Month(2023, 3))
JANUARY, FEBRUARY, MARCH = (month.file_name for month in CONFIG.months)


def make_numbered_flight(flight_number, month, **overrides):
    return make_flight(op_carrier_fl_num=flight_number, month=month, **overrides)


def read_flight_numbers(loader):
    return sorted(
        row.OP_CARRIER_FL_NUM
        for row in loader.table.read().select("OP_CARRIER_FL_NUM").collect()
    )


@pytest.fixture
def folder(tmp_path):
    """Create January and February source files. February's includes a late-arriving January record."""
    write_csv(
        tmp_path / "drop" / JANUARY,
        [
            make_numbered_flight(1, 1),
            make_numbered_flight(1, 1),
            make_numbered_flight(2, 1, origin="BBB"),
        ],
    )
    write_csv(
        tmp_path / "drop" / FEBRUARY,
        [make_numbered_flight(3, 2), make_numbered_flight(4, 1)],
    )
    return tmp_path / "drop"


@pytest.fixture
def loader(spark, tmp_path):
    return BronzeLoader(
        get_bronze_table(spark, str(tmp_path / "bronze"), rows_per_file=100), CONFIG
    )


def test_build_skips_missing_months_and_reports_row_counts(loader, folder, caplog):
    assert loader.build(str(folder)) == [
        FileRowCounts(JANUARY, 3, 2),
        FileRowCounts(FEBRUARY, 2, 2),
    ]
    assert f"{MARCH} is missing" in caplog.text
    assert read_flight_numbers(loader) == [1, 1, 3, 4]
    assert (
        loader.table.read().select("processing_timestamp").dropna().distinct().count()
        == 1
    )


@pytest.mark.parametrize("spelling", ["file://{}", "file:{}/", "{}/../a 100% [drop]"])
def test_build_accepts_file_uris_and_unnormalized_paths(loader, tmp_path, spelling):
    write_csv(tmp_path / "a 100% [drop]" / JANUARY, [make_flight()])
    assert loader.build(spelling.format(tmp_path / "a 100% [drop]")) == [
        FileRowCounts(JANUARY, 1, 1)
    ]


def test_build_stores_configured_extra_columns(loader, folder):
    config = replace(
        CONFIG,
        header_aliases=(("Air Time", "AIR_TIME"),),
        extra_columns=(("AIR_TIME", "double"),),
    )
    write_csv(
        folder / MARCH,
        ["95.5,x,JFK,2023,3"],
        ["Air Time", "NOTE", "ORIGIN", "YEAR", "MONTH"],
    )
    BronzeLoader(loader.table, config).build(str(folder))
    stored_df = loader.table.read()
    assert "NOTE" not in stored_df.columns
    assert dict(stored_df.select("MONTH", "AIR_TIME").collect()) == {
        1: None,
        2: None,
        3: 95.5,
    }


def test_undeclared_columns_are_logged_when_dropped_or_kept_in_other_fields(
    loader, folder, caplog
):
    write_csv(
        folder / MARCH,
        ['0095,"a, b",JFK,3,,surplus', ",,JFK,4,x"],
        ["AIR_TIME", "A note", "ORIGIN", "MONTH", ""],
    )
    loader.build(str(folder))
    assert "dropping the undeclared columns AIR_TIME, A note" in caplog.messages
    BronzeLoader(loader.table, replace(CONFIG, keep_other_fields=True)).build(
        str(folder)
    )
    other_fields_by_month = dict(
        loader.table.read().select("MONTH", "other_fields").collect()
    )
    assert other_fields_by_month == {
        1: [],
        2: [],
        3: ["A note=a, b", "AIR_TIME=0095"],
        4: [],
    }


def test_loads_arbitrarily_named_files_by_path(spark, loader, tmp_path):
    paths = [tmp_path / "a" / "extract.txt", tmp_path / "b" / "deeper" / "extract.txt"]
    for flight_number, path in enumerate(paths):
        write_csv(
            path,
            [
                make_numbered_flight(flight_number, 1),
                make_numbered_flight(9, 1, origin="BBB"),
            ],
        )
    assert load_file(spark, str(paths[1])).select(
        "OP_CARRIER_FL_NUM", "source_file"
    ).collect() == [(1, "extract.txt")]
    assert loader.build_from(list(map(str, paths))) == [
        FileRowCounts("extract.txt", 4, 2)
    ]
    assert read_flight_numbers(loader) == [0, 1]
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        load_file(spark, str(tmp_path / "absent.csv"))


def test_build_without_any_expected_file_fails_before_writing(loader, tmp_path):
    write_csv(tmp_path / "strays" / "other.csv", [make_flight()])
    with pytest.raises(FileNotFoundError, match="none of the 3 expected"):
        loader.build(str(tmp_path / "strays"))
    assert not (tmp_path / "bronze").exists()


def test_rebuild_overwrites_table_and_resets_load_log(loader, folder, tmp_path):
    loader.build(str(folder))
    write_csv(tmp_path / "other" / MARCH, [make_numbered_flight(5, 3)])
    loader.build(str(tmp_path / "other"))
    assert read_flight_numbers(loader) == [5]
    loader.add_new(str(folder), CONFIG.months)
    assert read_flight_numbers(loader) == [1, 1, 3, 4, 5]


@pytest.mark.parametrize(
    "cache_bytes", [workspace.MAX_CACHED_BYTES_PER_CORE, 0], ids=["cached", "staged"]
)
def test_duplicate_rows_are_distributed_across_tasks(
    loader, folder, monkeypatch, cache_bytes
):
    monkeypatch.setattr(workspace, "MAX_CACHED_BYTES_PER_CORE", cache_bytes)
    write_csv(folder / MARCH, [make_numbered_flight(5, 3)] * 500)
    assert loader.build(str(folder))[::2] == [
        FileRowCounts(JANUARY, 3, 2),
        FileRowCounts(MARCH, 500, 500),
    ]
    row_counts = [
        pq.ParquetFile(file).metadata.num_rows
        for file in list_partition_files(loader.table.path)["2023-03"]
    ]
    assert sum(row_counts) == 500 and max(row_counts) <= loader.table.rows_per_file


def test_incremental_load_is_idempotent_and_preserves_other_partitions(loader, folder):
    loader.build(str(folder))
    files_before = list_partition_files(loader.table.path)
    write_csv(folder / MARCH, [make_numbered_flight(5, 3), make_numbered_flight(6, 1)])
    assert loader.add_new(str(folder), CONFIG.months) == [FileRowCounts(MARCH, 2, 2)]
    assert loader.add_new(str(folder), CONFIG.months) == []
    assert read_flight_numbers(loader) == [1, 1, 3, 4, 5, 6]
    assert list_partition_files(loader.table.path)["2023-02"] == files_before["2023-02"]


def test_restart_removes_rows_from_incomplete_load(loader, folder, monkeypatch):
    def fail(*_):
        raise OSError("stopped by the test")

    loader.add_new(str(folder), CONFIG.months[:1])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LoadLog, "record", fail)
        loader.add_new(str(folder), CONFIG.months)
    assert read_flight_numbers(loader) == [1, 1, 3, 4]

    write_csv(
        folder / FEBRUARY, [make_numbered_flight(3, 2), make_numbered_flight(7, 2)]
    )
    assert BronzeLoader(loader.table, CONFIG).add_new(str(folder), CONFIG.months) == [
        FileRowCounts(FEBRUARY, 2, 2)
    ]
    assert read_flight_numbers(loader) == [1, 1, 3, 7]


def test_reload_replaces_source_file_rows_in_all_partitions(loader, folder, tmp_path):
    loader.build(str(folder))
    write_csv(tmp_path / "again" / FEBRUARY, [make_numbered_flight(8, 2)])
    loader.reload(str(tmp_path / "again"), CONFIG.months)
    files_after_reload = list_partition_files(loader.table.path)
    assert read_flight_numbers(loader) == [1, 1, 8]
    assert loader.reload(str(tmp_path / "again"), CONFIG.months) == []
    assert list_partition_files(loader.table.path) == files_after_reload


def make_correction(day, change_kind, record):
    return record | {"issued_at": datetime(2023, 4, day), "change_kind": change_kind}


def test_corrections_take_precedence_over_later_loads_and_older_corrections(
    spark, loader, folder, tmp_path
):
    def merge_batch(batch_name, *changes):
        tables_dir = write_tables(tmp_path / batch_name, flight_corrections=changes)
        merge_corrections(
            loader.table, read_table(spark, tables_dir, "flight_corrections"), CONFIG
        )

    loader.build(str(folder))
    upsert_records = (
        make_numbered_flight(3, 2, arr_delay_new=99),
        make_numbered_flight(5, 3, arr_delay_new=77),
    )
    merge_batch(
        "first",
        make_correction(2, "delete", make_numbered_flight(4, 1)),
        *(make_correction(2, "upsert", record) for record in upsert_records),
    )
    write_csv(
        tmp_path / "again" / FEBRUARY,
        [
            make_numbered_flight(3, 2),
            make_numbered_flight(4, 1),
            make_numbered_flight(6, 2),
        ],
    )
    loader.reload(str(tmp_path / "again"), CONFIG.months)
    write_csv(folder / MARCH, [make_numbered_flight(5, 3)])
    loader.add_new(str(folder), CONFIG.months)
    merge_batch("second", make_correction(1, "upsert", make_numbered_flight(4, 1)))
    rows = loader.table.read().select("OP_CARRIER_FL_NUM", "ARR_DELAY_NEW").collect()
    assert sorted(rows) == [(1, 0), (1, 0), (3, 99), (5, 77), (6, 0)]


def test_merge_corrections_is_idempotent(spark, loader, folder, tmp_path):
    changes = [
        make_correction(2, "upsert", make_numbered_flight(1, 1, arr_delay_new=40)),
        make_correction(1, "upsert", make_numbered_flight(1, 1, arr_delay_new=5)),
        make_correction(
            1,
            "delete",
            {column: make_numbered_flight(4, 1)[column] for column in FLIGHT_KEY},
        ),
        make_correction(1, "upsert", make_numbered_flight(9, 3)),
    ]
    corrections_df = read_table(
        spark,
        write_tables(tmp_path / "in", flight_corrections=changes),
        "flight_corrections",
    )
    loader.build(str(folder))
    files_before = list_partition_files(loader.table.path)
    for _ in range(2):
        merge_corrections(loader.table, corrections_df, CONFIG)
        rows = (
            loader.table.read().select("OP_CARRIER_FL_NUM", "is_delayed_15").collect()
        )
        assert sorted(rows) == [(1, 1), (3, 0), (9, 0)]
    assert list_partition_files(loader.table.path)["2023-02"] == files_before["2023-02"]


def test_load_month_returns_rows_and_logs_retention_rate(spark, folder, caplog):
    caplog.set_level(logging.INFO, "skytally")
    assert load_month(spark, str(folder), Month(2023, 1)).count() == 2
    assert "3 rows read, 2 kept (66.7%)" in caplog.text
    assert load_month(spark, str(folder), Month(2023, 3)).isEmpty()


def test_reconcile_detects_missing_changed_and_extra_rows(spark):
    def rows(**records_by_file):
        return make_flights_df(
            spark,
            [
                record | {"source_file": file_name}
                for file_name in records_by_file
                for record in records_by_file[file_name]
            ],
        )

    flight = make_flight()
    out_of_scope_flight = make_flight(origin="BBB")
    source_df = rows(
        same=[flight, flight, out_of_scope_flight],
        short=[flight, flight],
        moved=[make_flight(taxi_out=9)],
        new=[flight],
    )
    stored_df = rows(
        same=[flight, flight],
        short=[flight],
        moved=[make_flight(taxi_in=9)],
        old=[flight],
    )
    report_df = reconcile(source_df, stored_df).select(
        "source_file", F.struct("rows_delivered", "rows_stored", "status")
    )
    assert dict(report_df.collect()) == {
        "same": (2, 2, "match"),
        "short": (2, 1, "differs"),
        "moved": (1, 1, "differs"),
        "new": (1, 0, "not_loaded"),
        "old": (0, 1, "not_delivered"),
    }
