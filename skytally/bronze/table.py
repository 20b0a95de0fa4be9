"""Storage layout of the bronze table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.month_table import ROWS_PER_FILE, MonthTable

BRONZE_SORT_COLUMNS = ("FlightDate", "sort_time")


def get_bronze_table(
    spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
) -> MonthTable:
    """Return the bronze table, partitioned by month and sorted by date and scheduled time at the in-scope airport."""
    return MonthTable(spark, path, BRONZE_SORT_COLUMNS, rows_per_file)


def with_processing_timestamp(
    df: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add ``processing_timestamp``. It is a literal, so it is the same in every action and every retried task."""
    return df.withColumn(
        "processing_timestamp", F.lit(processed_at or datetime.now(UTC))
    )
