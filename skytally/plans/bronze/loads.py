"""Bronze jobs that restore CSV files from the source archive and ingest them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.bronze.audit import summarize_lineage
from skytally.bronze.loader import BronzeLoader, load_month
from skytally.bronze.reconcile import audit_rows, reconcile
from skytally.bronze.run import run
from skytally.bronze.table import get_bronze_table
from skytally.bronze.validate import build_validation_report
from skytally.config import DEFAULT, Config
from skytally.months import Month
from skytally.schema import BRONZE_COLUMNS, OTHER_FIELDS, PUBLISHER_ALIASES
from skytally.sources.archive import HISTORY, NEW_MONTHS, RESENT, Archive, restored
from skytally.sources.drop import LandingZone, read_latest_records
from skytally.sources.tables import read_table, create_small_df
from skytally.sources.workspace import ScratchFolder, checkpoint, new_work_path

# When a file name appears in several of these folders, the last folder takes precedence.
ALL_FOLDERS = (HISTORY, RESENT, NEW_MONTHS)


def bronze_build(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Build a sorted, month-partitioned table of in-scope flights from the monthly CSV files and read it back."""
    table = get_bronze_table(spark, new_work_path(spark, "bronze"))
    with restored(spark, data_dir, HISTORY) as landing_dir:
        BronzeLoader(table, config).build(f"{landing_dir}/{HISTORY}")
    return table.read().select(*BRONZE_COLUMNS)


def wide_drop_build(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Build and validate a bronze table from CSV files with any name and either header format, keeping all columns."""
    aliases = (*config.header_aliases, *PUBLISHER_ALIASES)
    config = replace(
        config, header_aliases=aliases, ignore_header_case=True, keep_other_fields=True
    )
    table = get_bronze_table(spark, new_work_path(spark, "bronze"))
    with ScratchFolder(spark, "drop") as landing_dir:
        source_files = Archive.open(spark, data_dir, "wide_drop").restore(landing_dir)
        BronzeLoader(table, config).build_from(
            [f"{landing_dir}/{file.folder}/{file.file_name}" for file in source_files]
        )
    bronze_df = table.read()
    build_validation_report(bronze_df, config)
    return bronze_df.select(*BRONZE_COLUMNS, OTHER_FIELDS)


def bronze_run(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Run the batch job that builds and validates the bronze table, and return a one-row summary."""
    with restored(spark, data_dir, HISTORY) as landing_dir, ScratchFolder(
        spark, "run"
    ) as output_dir:
        summary = run(spark, f"{landing_dir}/{HISTORY}", f"{output_dir}/bronze", config)
    return create_small_df(
        spark,
        [summary],
        "files_read int, files_missing int, total_rows bigint, min_date date, max_date date, "
        "checks_passed int, checks_warned int, checks_failed int",
    )


def month_file_load(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT,
    month: Month | None = None,
) -> DataFrame:
    """Load one month (by default the first historical one) as typed, in-scope rows with date and source file name."""
    month = month or config.first_month
    with ScratchFolder(spark, "drop") as landing_dir:
        Archive.open(spark, data_dir).in_folders(HISTORY).where(
            F.col("file_name") == month.file_name
        ).restore(landing_dir)
        return load_month(spark, f"{landing_dir}/{HISTORY}", month, config)


def bronze_append_months(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Incrementally append new months to the historical table and summarize lineage by file and month."""
    loader = BronzeLoader(
        get_bronze_table(spark, new_work_path(spark, "bronze")), config
    )
    with restored(spark, data_dir, HISTORY, NEW_MONTHS) as landing_dir:
        loader.build(f"{landing_dir}/{HISTORY}")
        loader.add_new(f"{landing_dir}/{NEW_MONTHS}", config.new_months)
    return summarize_lineage(loader.table.read())


def bronze_reload_resent(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Replace only the rows from resent files and summarize lineage by file and month."""
    loader = BronzeLoader(
        get_bronze_table(spark, new_work_path(spark, "bronze")), config
    )
    with restored(spark, data_dir, HISTORY, RESENT) as landing_dir:
        loader.build(f"{landing_dir}/{HISTORY}")
        loader.reload(f"{landing_dir}/{RESENT}", config.months)
    return summarize_lineage(loader.table.read())


def bronze_reconcile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Reconcile the historical table against all source files to find which files are missing or stale in it."""
    with restored(spark, data_dir, *ALL_FOLDERS) as landing_dir, ScratchFolder(
        spark, "bronze"
    ) as output_dir:
        table = get_bronze_table(spark, output_dir)
        BronzeLoader(table, config).build(f"{landing_dir}/{HISTORY}")
        return checkpoint(
            reconcile(
                _read_latest_records(spark, landing_dir, config), table.read(), config
            )
        )


def snapshot_row_audit(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Count the missing and extra rows per source file in an existing bronze snapshot."""
    with restored(spark, data_dir, *ALL_FOLDERS) as landing_dir:
        snapshot_df = read_table(spark, data_dir, "bronze_snapshot")
        return checkpoint(
            audit_rows(
                _read_latest_records(spark, landing_dir, config), snapshot_df, config
            )
        )


def _read_latest_records(
    spark: SparkSession, landing_dir: str, config: Config
) -> DataFrame:
    return read_latest_records(
        [
            LandingZone(spark, f"{landing_dir}/{folder}", config)
            for folder in ALL_FOLDERS
        ],
        config.all_months,
    )
