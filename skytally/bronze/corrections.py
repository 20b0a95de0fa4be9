"""Merge flight corrections (upserts and deletes) into a stored bronze table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from skytally.bronze.derive import to_bronze
from skytally.bronze.table import with_processing_timestamp
from skytally.config import DEFAULT, Config
from skytally.functions.dates import year_month
from skytally.functions.measures import all_not_null
from skytally.operators.latest import latest_per_key
from skytally.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from skytally.sources.month_table import MONTH, MonthTable, count_rows_by_month

NON_DELETE_FILTER = "change_kind != 'delete'"


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction or delete per fully non-null flight key, breaking ties by highest id."""
    return latest_per_key(
        corrections_df.where(all_not_null(*FLIGHT_KEY)),
        FLIGHT_KEY,
        ["issued_at", "correction_id"],
    )


def apply_corrections(
    bronze_df: DataFrame, latest_df: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Upsert the latest corrections into ``bronze_df``, replacing all rows with a matching flight key.

    Deletes and out-of-scope corrections only remove rows. Inserted rows keep their ``correction_id`` if
    ``bronze_df`` has that column. Columns missing from the corrections are filled with nulls.
    """
    unchanged_df = bronze_df.join(latest_df, list(FLIGHT_KEY), "left_anti")
    upserts_df = with_processing_timestamp(
        to_bronze(
            latest_df.where(NON_DELETE_FILTER).select("correction_id", *FLIGHT_COLUMNS),
            config,
        )
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True).select(
        *bronze_df.columns
    )


def merge_corrections(
    table: MonthTable, corrections_df: DataFrame, config: Config = DEFAULT
) -> None:
    """Merge corrections into the stored table, rewriting only the affected month partitions.

    The latest correction per flight is stored with the table, so neither a late-arriving older correction nor a
    redelivered flight can overwrite it. The merge is idempotent: rerun it with the same corrections to complete an
    interrupted merge.
    """
    valid_df = corrections_df.where(all_not_null(*FLIGHT_KEY))
    incoming_df = valid_df.select(
        "correction_id",
        "issued_at",
        "change_kind",
        *FLIGHT_COLUMNS,
        year_month().alias(MONTH),
    )
    months = count_rows_by_month(incoming_df)
    table.recover()
    existing_df = table.read(months)

    corrections_table = _get_corrections_table(table)
    corrections_table.create(incoming_df.schema)
    corrections_table.replace(
        get_latest_corrections(incoming_df.unionByName(corrections_table.read(months))),
        months,
    )
    # Stored corrections have size statistics, so Spark broadcasts them if small and splits skewed keys otherwise.
    table.replace(
        apply_corrections(existing_df, corrections_table.read(months), config), months
    )


def exclude_corrected_flights(
    table: MonthTable, df: DataFrame, months: Collection[str | None]
) -> DataFrame:
    """Drop rows of ``df`` whose flight was replaced or deleted by a correction stored in ``table`` for ``months``."""
    corrections_table = _get_corrections_table(table)
    corrections_table.recover()
    if corrections_table.partitions().isdisjoint(months):
        return df
    return df.join(
        corrections_table.read(months), list(FLIGHT_KEY), "left_anti"
    ).select(*df.columns)


def _get_corrections_table(table: MonthTable) -> MonthTable:
    """Return the corrections table. Its underscore prefix hides it from Parquet readers of the bronze table."""
    return MonthTable(
        table.spark, f"{table.path}/_corrections", rows_per_file=table.rows_per_file
    )
