"""Helpers for building small test input tables. All records, names and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skytally.schema import FLIGHT_COLUMNS, RAW_COLUMNS, RAW_FIELDS
from skytally.sources.tables import SCHEMAS, create_small_df

HEADER = ",".join(RAW_COLUMNS)

WIDE_SCHEMA = ", ".join(
    [
        "wide_id bigint, quarter int, dayofweek int, flightdate string, distancegroup int",
        "depdelay double, depdel15 double, departuredelaygroups int",
        "arrdelay double, arrdel15 double, arrivaldelaygroups int",
        *(f"{field.publisher_name.lower()} {field.type}" for field in RAW_FIELDS),
        *(
            f"div{n}airport string, div{n}airportid bigint, div{n}wheelson double, div{n}totalgtime double, "
            f"div{n}wheelsoff double, div{n}tailnum string"
            for n in range(1, 6)
        ),
    ]
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_flight(**overrides) -> dict:
    """Return a valid, on-time flight record departing JFK, with ``overrides`` applied."""
    return {
        "year": 2023,
        "month": 1,
        "day_of_month": 10,
        "op_unique_carrier": "X1",
        "tail_num": "T-1",
        "op_carrier_fl_num": 100,
        "origin_airport_id": 1,
        "origin": "JFK",
        "dest_airport_id": 4,
        "dest": "AAA",
        "crs_dep_time": 800,
        "dep_delay_new": 0.0,
        "crs_arr_time": 1100,
        "arr_delay_new": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "source_file": "T_ONTIME_REPORTING-01_23.csv",
    } | overrides


def make_flights_df(spark: SparkSession, flights: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the flights schema, assigning sequential record IDs from 1."""
    columns = (*FLIGHT_COLUMNS, "source_file")
    rows = [
        (record_id, *map(record.get, columns))
        for record_id, record in enumerate(flights, start=1)
    ]
    return create_small_df(spark, rows, SCHEMAS["flights"])


def list_partition_files(table_path: str | Path) -> dict[str, list[Path]]:
    """Map each partition value of a table to its Parquet files, sorted by name."""
    return {
        folder.name.partition("=")[2]: sorted(folder.glob("*.parquet"))
        for folder in Path(table_path).glob("*=*")
    }


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, empty unless provided. The first (ID) column defaults to the 1-based row number."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in {**SCHEMAS, "wide_records": WIDE_SCHEMA}.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            {schema.names[0]: row_id, **row}
            for row_id, row in enumerate(tables.pop(name, ()), start=1)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def csv_line(
    record: Mapping,
    names: Sequence[str] = RAW_COLUMNS,
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    """Serialize a record with lowercase keys as a CSV line, in the column order of ``names``."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        record.get(name.lower()) for name in names
    )
    return buffer.getvalue()


def write_csv(
    path: Path, records: Iterable[Mapping | str], names: Sequence[str] = RAW_COLUMNS
) -> None:
    """Write a CSV source file with a header. String records are written verbatim."""
    lines = [
        ",".join(names),
        *(
            record if isinstance(record, str) else csv_line(record, names)
            for record in records
        ),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_archive_tables(
    source_files: Mapping[tuple[str, str], Sequence[str]], archive: str = "drop"
) -> dict[str, list[dict]]:
    """Build an archive's files and lines tables from a mapping of (folder, file name) to CSV lines, header first."""
    files, lines = [], []
    for file_id, ((folder, name), (header, *data_lines)) in enumerate(
        source_files.items()
    ):
        received_at = datetime(2025, 1, 1) + timedelta(days=file_id)
        files.append(
            dict(
                file_id=file_id,
                folder=folder,
                file_name=name,
                header_line=header,
                received_at=received_at,
            )
        )
        lines.extend({"file_id": file_id, "line_text": text} for text in data_lines)
    return {f"{archive}_files": files, f"{archive}_lines": lines}
