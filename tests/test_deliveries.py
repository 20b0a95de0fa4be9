"""Tests for reading CSV source files and restoring them from the archive."""

from __future__ import annotations

import gzip

import pytest

from skytally import Config, Month
from skytally.schema import PUBLISHER_ALIASES
from skytally.sources.archive import Archive
from skytally.sources.drop import LandingZone, read_latest_records
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import make_flight, write_csv

JANUARY, FEBRUARY = Month(2023, 1), Month(2023, 2)


def read(landing_zone, *columns):
    return [
        tuple(row)
        for row in landing_zone.records(landing_zone.files()).select(*columns).collect()
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, caplog):
    # Synthetic lines with missing, extra and unparsable fields.
    write_csv(
        tmp_path / "a.csv",
        ["JFK,0800", "", "  ", "LGA", "EWR,N/A,surplus"],
        ["ORIGIN", "CRS_DEP_TIME"],
    )
    write_csv(
        tmp_path / "b.csv",
        ['900,x,"A ""B"", C"', ',,""'],
        ['"CRS_DEP_TIME"', "NOTE", "ORIGIN"],
    )
    assert_same_rows(
        read(
            LandingZone(spark, str(tmp_path)),
            "source_file",
            "ORIGIN",
            "CRS_DEP_TIME",
            "YEAR",
        ),
        [
            ("a.csv", "JFK", 800, None),
            ("a.csv", "LGA", None, None),
            ("a.csv", "EWR", None, None),
            ("b.csv", 'A "B", C', 900, None),
            ("b.csv", None, None, None),
        ],
    )
    assert "a.csv lacks the required columns YEAR, MONTH" in caplog.text


def test_bom_and_crlf_line_endings_are_stripped(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '"YEAR",ORIGIN\r\n2023,JFK\r\n'.encode("utf-8-sig")
    )
    assert read(LandingZone(spark, str(tmp_path)), "YEAR", "ORIGIN") == [(2023, "JFK")]


def test_publisher_column_names_require_header_aliases(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["9,20.0"], ["DayofMonth", "ArrDelayMinutes"])
    columns = ("DAY_OF_MONTH", "ARR_DELAY_NEW")
    assert read(LandingZone(spark, str(tmp_path)), *columns) == [(None, None)]
    assert read(
        LandingZone(spark, str(tmp_path), Config(header_aliases=PUBLISHER_ALIASES)),
        *columns,
    ) == [(9, 20.0)]


def test_reads_directory_of_compressed_parts_as_one_source_file(spark, tmp_path):
    (tmp_path / "a.csv").mkdir()
    for airport in ("JFK", "LGA"):
        (tmp_path / "a.csv" / f"{airport}.csv.gz").write_bytes(
            gzip.compress(f"ORIGIN\n{airport}\n".encode())
        )
    landing_zone = LandingZone(spark, str(tmp_path))
    assert_same_rows(
        read(landing_zone, "source_file", "ORIGIN"),
        [("a.csv", "JFK"), ("a.csv", "LGA")],
    )
    assert landing_zone.data_lines(landing_zone.files()).collect() == [("a.csv", 2)]


def test_last_landing_zone_containing_file_takes_precedence(spark, tmp_path):
    for folder, month in (("first", JANUARY), ("first", FEBRUARY), ("again", JANUARY)):
        write_csv(
            tmp_path / folder / month.file_name,
            [make_flight(month=month.month, dest=folder)],
        )
    landing_zones = [
        LandingZone(spark, str(tmp_path / folder))
        for folder in ("first", "again", "absent")
    ]
    latest_df = read_latest_records(landing_zones, [JANUARY, FEBRUARY])
    assert_same_rows(
        latest_df.select("MONTH", "DEST").collect(), [(1, "again"), (2, "first")]
    )


def test_restored_files_match_original_content(spark, sample_dir, tmp_path):
    Archive.open(spark, sample_dir).restore(str(tmp_path))
    query = """SELECT folder, file_name,
                      concat(header_line, chr(10), string_agg(line_text || chr(10), '' ORDER BY line_id))
               FROM drop_files LEFT JOIN drop_lines USING (file_id) GROUP BY folder, file_name, header_line"""
    for folder, name, text in fetch_sql_rows(query, sample_dir):
        assert (tmp_path / folder / name).read_bytes() == text.encode()


def test_large_files_are_restored_as_parts_with_same_records(
    spark, awkward_dir, tmp_path
):
    archive = Archive.open(spark, awkward_dir).in_folders("train")
    archive.restore(str(tmp_path), lines_per_part=40)
    assert len(list((tmp_path / "train" / JANUARY.file_name).glob("part-*"))) > 5

    landing_zone = LandingZone(spark, str(tmp_path / "train"))
    assert_same_rows(
        landing_zone.records(landing_zone.files_of([JANUARY]))
        .where("YEAR IS NOT NULL")
        .collect(),
        archive.records()
        .where(f"file_name = '{JANUARY.file_name}' AND YEAR IS NOT NULL")
        .drop("file_id", "folder")
        .collect(),
    )
    line_counts_df = landing_zone.data_lines(landing_zone.files()).where(
        "data_lines > 0"
    )
    assert_same_rows(
        line_counts_df.collect(),
        archive.records().groupBy("file_name").count().collect(),
    )


def test_restored_part_files_preserve_line_order(spark, sample_dir, tmp_path):
    archive = Archive.open(spark, sample_dir).in_folders("resend")
    archive.restore(str(tmp_path / "whole"))
    for file in archive.restore(str(tmp_path / "parts"), lines_per_part=50):
        header, *lines = (
            (tmp_path / "whole" / "resend" / file.file_name).read_bytes().splitlines()
        )
        parts = [
            part.read_bytes().splitlines()
            for part in sorted((tmp_path / "parts/resend" / file.file_name).glob("p*"))
        ]
        assert len(parts) > 1 and all(
            part[0] == header and len(part) < 60 for part in parts
        )
        assert [line for part in parts for line in part[1:]] == lines


def test_restore_does_not_overwrite_existing_files(spark, sample_dir, tmp_path):
    write_csv(tmp_path / "train" / JANUARY.file_name, [])
    with pytest.raises(FileExistsError):
        Archive.open(spark, sample_dir).in_folders("train").restore(str(tmp_path))
