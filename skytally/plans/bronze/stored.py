"""Jobs that write a bronze table from the typed flights and then operate on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.bronze.corrections import merge_corrections
from skytally.bronze.table import get_bronze_table, with_processing_timestamp
from skytally.bronze.validate import compute_distributions, profile, validate
from skytally.config import DEFAULT, Config
from skytally.months import Month, months_between
from skytally.plans.bronze.rows import bronze_derive
from skytally.schema import BRONZE_COLUMNS, DERIVED_COLUMNS, RAW_COLUMNS
from skytally.sources.month_table import MonthTable
from skytally.sources.tables import read_table, create_small_df
from skytally.sources.workspace import ScratchFolder, checkpoint, new_work_path

SUMMER_2024 = (Month(2024, 6), Month(2024, 8))


def bronze_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Profile the bronze table: size, dates, months, scope, labels, cancellations and holidays."""
    with ScratchFolder(spark, "bronze") as path:
        table = _write_bronze_table(bronze_derive(spark, data_dir, config), path)
        return checkpoint(profile(table.read(), config).drop("month_rows"))


def bronze_validate(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Validate the bronze table's row count, date range, month coverage, scope and columns."""
    with ScratchFolder(spark, "bronze") as path:
        checks = validate(
            _write_bronze_table(bronze_derive(spark, data_dir, config), path).read(),
            config,
        ).checks
    return create_small_df(
        spark, checks, "check_name string, status string, observed string"
    )


def bronze_overview(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Summarise the bronze table for manual review after a build: top origins, label counts and first holidays."""
    with ScratchFolder(spark, "bronze") as path:
        return checkpoint(
            compute_distributions(
                _write_bronze_table(bronze_derive(spark, data_dir, config), path).read()
            )
        )


def bronze_read_months(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT,
    month_range: tuple[Month, Month] = SUMMER_2024,
) -> DataFrame:
    """Read only the bronze table's partitions within ``month_range`` (inclusive)."""
    table = _write_bronze_table(
        bronze_derive(spark, data_dir, config), new_work_path(spark, "bronze")
    )
    return table.read([month.label for month in months_between(*month_range)]).select(
        "record_id", *BRONZE_COLUMNS
    )


def bronze_merge_corrections(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Merge flight corrections (updates, inserts and deletes) into the bronze table and return its contents.

    Unchanged rows keep their ``record_id``; upserted rows have a ``correction_id`` instead.
    """
    base_df = bronze_derive(spark, data_dir, config).withColumn(
        "correction_id", F.expr("bigint(NULL)")
    )
    table = _write_bronze_table(base_df, new_work_path(spark, "bronze"))
    merge_corrections(table, read_table(spark, data_dir, "flight_corrections"), config)
    return table.read().select(
        "record_id", "correction_id", *RAW_COLUMNS, *DERIVED_COLUMNS
    )


def _write_bronze_table(df: DataFrame, path: str) -> MonthTable:
    """Write a new bronze table and reopen it, so that its schema is also read from the stored files."""
    get_bronze_table(df.sparkSession, path).overwrite(with_processing_timestamp(df))
    return get_bronze_table(df.sparkSession, path)
