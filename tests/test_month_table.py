"""Tests for the month-partitioned table's file layout and the data each write operation preserves."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.bronze.audit import summarize_sort_order
from skytally.bronze.compaction import compact
from skytally.bronze.derive import to_bronze
from skytally.bronze.table import get_bronze_table
from skytally.sources.month_table import MAX_MONTHS, MonthTable, count_rows_by_month
from skytally.sources.partitioned_table import NULL_PARTITION
from skytally.sources.tables import read_table, create_small_df
from tests.compare import assert_same_rows
from tests.tables import list_partition_files

ROWS = [
    (1, 9, "2023-01"),
    (2, None, "2023-01"),
    (3, 4, "2023-01"),
    (4, 1, "2023-02"),
    (5, 1, None),
]


def make_df(spark, rows):
    return create_small_df(spark, rows, "id int, clock int, year_month string")


def read_clock_values(files):
    return [
        clock
        for file in files
        for clock in pq.ParquetFile(file).read()["clock"].to_pylist()
    ]


@pytest.fixture
def table(spark, tmp_path):
    table = MonthTable(spark, str(tmp_path / "a [table]"), ["clock"], rows_per_file=100)
    table.overwrite(make_df(spark, ROWS))
    return table


def test_writes_one_sorted_snappy_file_per_partition(table):
    files_by_month = list_partition_files(table.path)
    assert {month: len(files) for month, files in files_by_month.items()} == {
        "2023-01": 1,
        "2023-02": 1,
        NULL_PARTITION: 1,
    }
    assert read_clock_values(files_by_month["2023-01"]) == [None, 4, 9]
    assert (
        pq.ParquetFile(files_by_month["2023-01"][0])
        .metadata.row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )
    assert_same_rows(table.read().collect(), ROWS)


def test_large_partition_is_split_into_sorted_ranges_despite_skewed_sort_key(
    spark, table
):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice((500, rng.randrange(1000))), "2023-03")
        for row_id in range(900)
    ] + ROWS
    table.overwrite(make_df(spark, rows))
    files_by_month = list_partition_files(table.path)
    assert read_clock_values(files_by_month["2023-03"]) == sorted(
        clock for _, clock, _ in rows[:900]
    )
    assert (
        max(
            pq.ParquetFile(file).metadata.num_rows for file in files_by_month["2023-03"]
        )
        <= table.rows_per_file
    )
    assert len(files_by_month["2023-01"]) == 1
    assert_same_rows(table.read().collect(), rows)


def test_compaction_splits_duplicate_rows_across_files(spark, table):
    make_df(spark, [(7, 7, "2023-02")] * 600).coalesce(1).write.parquet(
        table.path, "append", "year_month"
    )
    table.compact()
    row_counts = [
        pq.ParquetFile(file).metadata.num_rows
        for file in list_partition_files(table.path)["2023-02"]
    ]
    assert sum(row_counts) == 601 and max(row_counts) <= table.rows_per_file


def test_numeric_looking_partition_values_remain_strings(spark, table):
    table.overwrite(make_df(spark, [(1, 1, "05")]))
    assert MonthTable(spark, table.path).read().collect() == [(1, 1, "05")]


def test_empty_table_preserves_schema(spark, table):
    table.overwrite(make_df(spark, []))
    df = MonthTable(spark, table.path).read()
    assert (df.columns, df.count()) == (["id", "clock", "year_month"], 0)


def test_read_prunes_unrequested_partitions(spark, table):
    # Corrupt a file so that any read that opens it fails.
    list_partition_files(table.path)["2023-01"][0].write_text("not Parquet")
    assert_same_rows(
        MonthTable(spark, table.path).read(["2023-02", None, "2030-01"]).collect(),
        ROWS[3:],
    )
    assert table.read(["2030-01"]).isEmpty()


def test_append_preserves_existing_files(spark, table):
    files_before = list_partition_files(table.path)
    table.append(make_df(spark, [(6, 0, "2023-01")]))
    assert all(
        set(files) <= set(list_partition_files(table.path)[month])
        for month, files in files_before.items()
    )
    assert_same_rows(table.read().collect(), [*ROWS, (6, 0, "2023-01")])


def test_replace_rows_rewrites_only_affected_partitions(spark, table):
    files_before = list_partition_files(table.path)
    table.replace_rows(F.col("id") == 4, make_df(spark, [(6, 5, "2023-01")]))
    files_after = list_partition_files(table.path)
    assert files_after[NULL_PARTITION] == files_before[NULL_PARTITION]
    assert read_clock_values(files_after["2023-01"]) == [None, 4, 5, 9]
    assert read_clock_values(files_after["2023-02"]) == []


def test_writes_reject_schema_mismatch(spark, table):
    extra_column_df = make_df(spark, ROWS).withColumn("note", F.lit("x"))
    with pytest.raises(ValueError, match="differ in note:string"):
        table.append(extra_column_df)
    with pytest.raises(ValueError, match="differ in note:string"):
        MonthTable(spark, table.path).replace_rows(F.col("id") == 1, extra_column_df)


def test_failed_rewrite_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn("id", F.expr("int(1 / (id - 4))"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, count_rows_by_month(failing_df))
    assert_same_rows(table.read().collect(), ROWS)


@pytest.mark.parametrize("next_change", ["recover", "compact"])
def test_crash_during_partition_swap_loses_no_data(
    spark, table, monkeypatch, caplog, next_change
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(f"{table.path}/year_month=2023-01")
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MonthTable, "_write", delete_partition_and_fail)
        table.replace_rows(F.col("id").isin(1, 4), make_df(spark, [(6, 5, "2023-01")]))

    reopened_table = MonthTable(spark, table.path, ["clock"])
    with pytest.raises(RuntimeError, match="recovered first"):
        reopened_table.replace(reopened_table.read(["2023-01"]), ["2023-01"])
    assert "may lack rows" in caplog.text
    getattr(reopened_table, next_change)()
    assert_same_rows(
        reopened_table.read().collect(), [*ROWS[1:3], ROWS[4], (6, 5, "2023-01")]
    )
    assert read_clock_values(list_partition_files(table.path)["2023-01"]) == [
        None,
        4,
        5,
    ]


def test_upsert_replaces_rows_by_key_and_cleans_up_staging(spark, table):
    files_before = list_partition_files(table.path)
    table.upsert(make_df(spark, [(1, 0, "2023-01"), (9, 9, "2023-03")]), ["id"])
    assert_same_rows(
        table.read().collect(), [(1, 0, "2023-01"), *ROWS[1:], (9, 9, "2023-03")]
    )
    assert list_partition_files(table.path)["2023-02"] == files_before["2023-02"]
    assert not list(Path(table.path, "_staged").iterdir())


def test_append_rejects_too_many_partitions(spark, table):
    too_many_months_df = spark.range(MAX_MONTHS + 1).selectExpr(
        "int(id) AS id", "1 AS clock", "'2023-' || id AS year_month"
    )
    with pytest.raises(ValueError, match="is a date column shifted"):
        table.append(too_many_months_df)


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        MonthTable(spark, str(tmp_path)).overwrite(make_df(spark, ROWS))
    assert (tmp_path / "notes.txt").exists()


def test_missing_table_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        MonthTable(spark, str(tmp_path / "nowhere")).read()


def test_compaction_sorts_fragmented_table_and_preserves_rows(
    spark, awkward_dir, tmp_path
):
    bronze_df = to_bronze(read_table(spark, awkward_dir, "flights"))
    table = get_bronze_table(spark, str(tmp_path / "bronze"), rows_per_file=200)
    bronze_df.repartition(8).write.partitionBy("year_month").parquet(table.path)
    assert (
        sum(month.unordered_rows for month in summarize_sort_order(table).collect()) > 0
    )

    report = compact(table).collect()
    assert all(
        month.rows_before == month.rows_after and month.unordered_rows == 0
        for month in report
    )
    assert all(1 <= month.files_after <= month.files_before for month in report)
    assert_same_rows(
        table.read().select(*bronze_df.columns).collect(), bronze_df.collect()
    )
