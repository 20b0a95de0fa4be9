"""Lineage, file layout and sort order metrics for a bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.neighbours import with_previous_value
from skytally.sources.month_table import MONTH, MonthTable

ROWS_PER_CHUNK = 100_000


def summarize_lineage(bronze_df: DataFrame) -> DataFrame:
    """Aggregate flights, delays and holiday flights by source file and month."""
    return bronze_df.groupBy("source_file", MONTH).agg(
        F.count("*").alias("flights"),
        F.sum("is_delayed_15").alias("delayed"),
        F.sum("IsPublicHoliday").alias("holiday_flights"),
        F.expr("coalesce(sum(ARR_DELAY_NEW), 0)").alias("delay_minutes"),
    )


def summarize_storage(table: MonthTable) -> DataFrame:
    """Count ``rows`` and ``files`` per month partition without reading any data columns."""
    file_counts_df = table.read().groupBy(MONTH, "_metadata.file_name").count()
    return file_counts_df.groupBy(MONTH).agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )


def summarize_sort_order(table: MonthTable) -> DataFrame:
    """Return the ``summarize_storage`` metrics plus each month's date range and out-of-order row count."""
    sort_keys_df = table.read().select(
        MONTH,
        "_metadata.file_name",
        "_metadata.row_index",
        F.struct(*table.order).alias("sort_key"),
    )
    lagged_df = with_previous_value(
        sort_keys_df,
        keys=[MONTH, "file_name"],
        chunk=F.expr(f"row_index div {ROWS_PER_CHUNK}"),
        order=["row_index"],
        value=F.col("sort_key"),
    )
    return lagged_df.groupBy(MONTH).agg(
        F.count("*").alias("rows"),
        F.count_distinct("file_name").alias("files"),
        F.min("sort_key.FlightDate").alias("first_date"),
        F.max("sort_key.FlightDate").alias("last_date"),
        F.expr("count_if(sort_key < previous)").alias("unordered_rows"),
    )
