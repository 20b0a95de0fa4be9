"""Read input tables from ``<data_dir>/<name>.parquet`` and create small DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.schema import RAW_FIELDS

# About 10 MB of narrow rows.
MAX_BROADCAST_ROWS = 250_000

_RAW_SCHEMA = ", ".join(f"{field.name.lower()} {field.type}" for field in RAW_FIELDS)
_FILES_SCHEMA = "file_id bigint, folder string, file_name string, header_line string, received_at timestamp_ntz"
_LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"

SCHEMAS = {
    "flights": f"record_id bigint, {_RAW_SCHEMA}, source_file string",
    "flight_corrections": f"correction_id bigint, issued_at timestamp_ntz, change_kind string, {_RAW_SCHEMA}",
    "bronze_snapshot": f"row_id bigint, {_RAW_SCHEMA}, source_file string",
    "drop_files": _FILES_SCHEMA,
    "drop_lines": _LINES_SCHEMA,
    "wide_drop_files": _FILES_SCHEMA,
    "wide_drop_lines": _LINES_SCHEMA,
    "airports": (
        "airport_seq_id bigint, airport_id bigint, airport_code string, airport_name string, city_name string, "
        "state_code string, city_market_id bigint, time_zone string, valid_from date"
    ),
    "carriers": "carrier_code string, dot_id bigint, iata_code string, carrier_name string",
    "weather_readings": (
        "reading_id bigint, airport_code string, observed_at timestamp_ntz, temp_f double, wind_kt double, "
        "visibility_mi double, precip_in double, conditions array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or its Parquet schema if none is declared (``wide_records``)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def count_scan_tasks(rows: DataFrame) -> int:
    """Return the number of file scan tasks for ``rows``, which must not have been shuffled or joined."""
    return rows.rdd.getNumPartitions()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Using Arrow makes it a local relation of known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame for joins, with a broadcast hint if it is small enough."""
    return broadcast_if_small(create_small_df(spark, rows, schema), len(rows))


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame of up to ``MAX_BROADCAST_ROWS`` rows; otherwise let Spark pick the join strategy."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows
