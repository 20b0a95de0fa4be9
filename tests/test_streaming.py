"""Tests that streaming results are unaffected by arrival order or a crash between a batch's write and its commit."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.dataset
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally import Config, Month, streaming
from skytally.bronze.loader import BronzeLoader
from skytally.bronze.table import get_bronze_table
from skytally.plain_sql import load_query_sql
from skytally.schema import FLIGHT_COLUMNS
from skytally.sources import tables
from skytally.sources.day_table import DayTable
from skytally.sources.ledger import LoadLog
from skytally.sources.month_table import MonthTable
from skytally.sources.tables import read_table
from skytally.streaming import corrections, monitors, records, runner
from skytally.streaming.batch_log import BatchLog
from skytally.streaming.drops import start_file_ingest
from tests.compare import assert_matches_sql
from tests.tables import (
    list_partition_files,
    make_flight,
    make_flights_df,
    write_csv,
    write_tables,
)


class ReversedFeed(runner.Feed):
    """A feed that delivers its batches in reverse order."""

    def deliver(self, batch_index):
        super().deliver(self.waves - 1 - batch_index)


@pytest.fixture
def crashes(monkeypatch):
    """Reverse the feeds and fail each job once after it writes its second batch. Return the failed batch IDs."""
    failed_batch_ids = []

    def start_with_failure(stream_df, process_batch, *args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("stopped by the test")

        try:
            runner.start(stream_df, process_then_fail, *args).awaitTermination()
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
        return runner.start(stream_df, process_then_fail, *args)

    for module in (corrections, monitors, records):
        monkeypatch.setattr(module, "start", start_with_failure)
        monkeypatch.setattr(module, "Feed", ReversedFeed)
    return failed_batch_ids


@pytest.mark.parametrize(
    "name", sorted(set(streaming.__all__) - {"stream_drop_ingest"})
)
def test_results_are_unaffected_by_crash_and_reversed_feed(
    spark, awkward_dir, crashes, name
):
    query = getattr(streaming, name)
    assert_matches_sql(query(spark, awkward_dir), load_query_sql(query), awkward_dir)
    assert crashes == [1]


def test_deduplicates_batches_too_large_to_broadcast(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    query = streaming.stream_distinct_records
    assert_matches_sql(query(spark, awkward_dir), load_query_sql(query), awkward_dir)


def test_running_counts_are_published_after_each_batch(spark, awkward_dir, tmp_path):
    flights_df = read_table(spark, awkward_dir, "flights")
    feed = runner.Feed(flights_df, "record_id", str(tmp_path), waves=4)
    counts_df = monitors.file_quality_counts(feed.stream())
    batch_log = BatchLog(spark, str(tmp_path / "log"), counts_df.schema)
    runner.replay(
        lambda: monitors.start_snapshot_writer(
            counts_df, batch_log, str(tmp_path / "progress")
        ),
        feed,
    )
    totals = [
        total
        for _, total in sorted(
            batch_log.read().groupBy("batch").sum("rows_read").collect()
        )
    ]
    assert totals == pytest.approx(
        [flights_df.count() * num_batches / 4 for num_batches in (1, 2, 3, 4)], rel=0.1
    )


def test_hourly_table_is_updated_after_each_batch(spark, tmp_path):
    events = [
        make_flight(crs_dep_time=dep_time, dep_delay_new=delay)
        for dep_time, delay in ((800, 0), (900, 0), (859, 30), (1000, 0))
    ]
    feed = runner.Feed(
        make_flights_df(spark, events), "record_id", str(tmp_path), waves=2
    )
    table = MonthTable(spark, str(tmp_path / "hours"), ["hour_start", "origin"])
    for batch_index, expected in enumerate(
        ([(8, 1, 0), (9, 1, 0)], [(8, 2, 15), (9, 1, 0), (10, 1, 0)])
    ):
        feed.deliver(batch_index)
        monitors.start_upserts(
            monitors.hourly_delays(feed.stream()), table, str(tmp_path / "progress")
        ).awaitTermination()
        stored_rows = pyarrow.dataset.dataset(table.path).to_table().to_pylist()
        assert [
            (row["hour_start"].hour, row["departures"], row["mean_delay"])
            for row in stored_rows
        ] == expected


def test_late_event_merges_two_sessions(spark, tmp_path):
    events_df = make_flights_df(
        spark,
        [
            make_flight(crs_dep_time=dep_time, cancelled=1)
            for dep_time in (600, 1200, 900, 1501)
        ],
    )
    feed = runner.Feed(events_df, "record_id", str(tmp_path), waves=2)
    windows_df = monitors.disruption_windows(feed.stream())
    table = MonthTable(
        spark, str(tmp_path / "slots"), ["slot_start", "origin", "carrier"]
    )
    for batch_index, expected in enumerate(
        ([(6, 6, 1), (12, 12, 1)], [(6, 12, 3), (15, 15, 1)])
    ):
        feed.deliver(batch_index)
        monitors.start_upserts(
            windows_df, table, str(tmp_path / "progress")
        ).awaitTermination()
        sessions_df = monitors.sessionize_disruptions(table.read())
        assert (
            sorted(
                sessions_df.select(
                    F.hour("first_at"), F.hour("last_at"), "flights"
                ).collect()
            )
            == expected
        )


def make_january_flights():
    return [
        make_flight(day_of_month=day, op_carrier_fl_num=flight_number)
        for day in (10, 11)
        for flight_number in range(8)
    ]


def correction(record, hour=0, **values):
    return (
        record
        | {"issued_at": datetime(2023, 1, 20, hour), "change_kind": "upsert"}
        | values
    )


class FileStreamSource:
    """A file stream with an input table's schema that tests can append rows to."""

    def __init__(self, spark, folder, table_name):
        self._spark = spark
        self._folder = folder / table_name
        self._table = table_name
        self._added = 0
        self.add([])
        self.stream = spark.readStream.schema(tables.SCHEMAS[table_name]).parquet(
            str(self._folder / "landed")
        )

    def add(self, rows):
        self._added += 1
        batch_dir = write_tables(self._folder / str(self._added), **{self._table: rows})
        read_table(self._spark, batch_dir, self._table).write.parquet(
            str(self._folder / "landed"), "append"
        )


def corrupt_other_partitions(record, table):
    """Corrupt the files that a batch containing only this record must not read. Return the record's partition."""
    target_partition = (
        table.placed(make_flights_df(table.spark, [record])).first().day_bucket
    )
    other_partitions = {
        folder: files
        for folder, files in list_partition_files(table.path).items()
        if folder != target_partition and folder[0] != "_"
    }
    assert any(folder[:10] == target_partition[:10] for folder in other_partitions)
    for file in (file for files in other_partitions.values() for file in files):
        file.write_text("not Parquet")
    return target_partition


def test_late_duplicate_reads_only_its_partition(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "flights")
    table = DayTable(spark, str(tmp_path / "seen"), 4)
    late_record = make_january_flights()[0]

    def run_deduplication():
        records.start_deduplication(
            source.stream.select(*FLIGHT_COLUMNS), table, str(tmp_path / "p")
        ).awaitTermination()

    source.add(make_january_flights())
    run_deduplication()
    target_partition = corrupt_other_partitions(late_record, table)
    source.add([late_record, late_record | {"arr_delay_new": 9.0}])
    run_deduplication()
    assert sorted(
        table.read([target_partition])
        .where("op_carrier_fl_num = 0")
        .select("arr_delay_new")
        .collect()
    ) == [(0,), (9,)]


def test_late_correction_rewrites_only_its_partition(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "flight_corrections")
    table = DayTable(spark, str(tmp_path / "current"), 4)
    source.add(map(correction, make_january_flights()))
    corrections.start_corrections_merge(
        source.stream, table, str(tmp_path / "p")
    ).awaitTermination()
    target_partition = corrupt_other_partitions(make_january_flights()[0], table)
    files_before = list_partition_files(table.path)
    source.add([correction(make_january_flights()[0], hour=1, arr_delay_new=9.0)])
    corrections.start_corrections_merge(
        source.stream, table, str(tmp_path / "p")
    ).awaitTermination()
    assert [
        folder
        for folder, files in list_partition_files(table.path).items()
        if files != files_before[folder]
    ] == [target_partition]
    assert table.read([target_partition]).where("op_carrier_fl_num = 0").select(
        "arr_delay_new"
    ).collect() == [(9,)]


def test_late_label_flip_reads_only_its_partition_and_uses_configured_threshold(
    spark, tmp_path
):
    flights_source = FileStreamSource(spark, tmp_path, "flights")
    corrections_source = FileStreamSource(spark, tmp_path, "flight_corrections")
    flip_log = BatchLog(
        spark, str(tmp_path / "flips"), StructType.fromDDL(corrections.FLIP_COLUMNS)
    )

    def run_label_flips():
        args = (
            flights_source.stream,
            corrections_source.stream,
            flip_log,
            str(tmp_path / "p"),
            Config(label_minutes=30),
        )
        corrections.start_label_flips(*args, buckets=4).awaitTermination()

    flights_source.add(make_january_flights())
    run_label_flips()
    corrupt_other_partitions(
        make_january_flights()[0], DayTable(spark, str(tmp_path / "p" / "claims"))
    )
    corrections_source.add(
        [
            correction(make_january_flights()[0], arr_delay_new=delay)
            for delay in (29.0, 30.0)
        ]
    )
    run_label_flips()
    assert flip_log.read().drop("batch").collect() == [(1, 2, 0, 1, 10)]


def test_day_table_persists_bucket_count_and_supports_compaction(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), 3)
    for _ in range(2):
        table.append(
            table.placed(
                make_flights_df(spark, [*make_january_flights(), make_flight(month=13)])
            )
        )
    reopened_table = DayTable(spark, table.path, 50)
    reopened_table.compact()
    assert reopened_table.buckets == 3 and reopened_table.read().count() == 34
    assert {len(files) for files in list_partition_files(table.path).values()} == {1}


@pytest.mark.parametrize("noted", [False, True])
def test_file_is_ingested_exactly_once_after_crash(spark, tmp_path, monkeypatch, noted):
    table = get_bronze_table(spark, str(tmp_path / "bronze"))
    landing_dir = tmp_path / "landing"
    original_record = LoadLog.record

    def ingest():
        start_file_ingest(
            [str(landing_dir)], table, str(tmp_path / "progress")
        ).awaitTermination()

    def fail_on_record(load_log, files):
        if noted:
            original_record(load_log, files)
        raise OSError("stopped by the test")

    write_csv(landing_dir / Month(2023, 1).file_name, [make_flight(), make_flight()])
    write_csv(landing_dir / "stray.csv", [make_flight()])
    ingest()
    write_csv(
        landing_dir / Month(2023, 2).file_name,
        [make_flight(month=2), make_flight()],
        ["ORIGIN", "MONTH", "YEAR"],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(LoadLog, "record", fail_on_record)
        ingest()
    ingest()
    assert sorted(table.read().groupBy("year_month").count().collect()) == [
        ("2023-01", 3),
        ("2023-02", 1),
    ]


def test_ingest_skips_files_loaded_by_batch_build(spark, tmp_path):
    table = get_bronze_table(spark, str(tmp_path / "bronze"))
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / Month(2023, 1).file_name, [make_flight()])
    BronzeLoader(table).build(str(landing_dir))
    write_csv(landing_dir / Month(2023, 2).file_name, [make_flight(month=2)])
    start_file_ingest(
        [str(landing_dir)], table, str(tmp_path / "progress")
    ).awaitTermination()
    assert sorted(table.read().groupBy("year_month").count().collect()) == [
        ("2023-01", 1),
        ("2023-02", 1),
    ]


def test_file_is_not_reloaded_when_only_mtime_changes(spark, tmp_path, caplog):
    table = get_bronze_table(spark, str(tmp_path / "bronze"))
    file = tmp_path / "train" / Month(2023, 1).file_name
    write_csv(file, [make_flight(), make_flight()])
    BronzeLoader(table).build(str(file.parent))
    os.utime(file, (1e9, 1e9))
    write_csv(tmp_path / "oot" / file.name, [make_flight(dest="BBB")])
    start_file_ingest(
        [str(file.parent), str(tmp_path / "oot")], table, str(tmp_path / "progress")
    ).awaitTermination()
    assert sorted(table.read().groupBy("DEST").count().collect()) == [
        ("AAA", 2),
        ("BBB", 1),
    ]
    assert "has changed since it was loaded" in caplog.text


def test_new_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    table = get_bronze_table(spark, str(tmp_path / "bronze"))
    landing_dir = tmp_path / "landing"
    for month, modified_at in (
        (Month(2023, 2), datetime(2024, 1, 1)),
        (Month(2023, 1), datetime(2023, 2, 1)),
    ):
        write_csv(landing_dir / month.file_name, [make_flight(month=month.month)])
        os.utime(
            landing_dir / month.file_name,
            (modified_at.timestamp(), modified_at.timestamp()),
        )
        start_file_ingest(
            [str(landing_dir)], table, str(tmp_path / "progress")
        ).awaitTermination()
    assert table.partitions() == {"2023-01", "2023-02"}
