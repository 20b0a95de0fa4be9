"""File-level delivery checks: preflight, completeness and header drift."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.bronze.preflight import run_preflight
from skytally.config import DEFAULT, Config
from skytally.months import Month
from skytally.schema import RAW_COLUMNS, REQUIRED_COLUMNS
from skytally.sources.archive import HISTORY, Archive, restored
from skytally.sources.drop import LandingZone
from skytally.sources.tables import create_small_df
from skytally.sources.workspace import checkpoint


def drop_preflight(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Before a build, count the CSV files and check the first for required columns and in-scope flights."""
    with restored(spark, data_dir, HISTORY) as landing_dir:
        report = run_preflight(spark, f"{landing_dir}/{HISTORY}", config)
    return create_small_df(
        spark,
        [report],
        "csv_files int, files_status string, first_files string, sample_file string, sample_rows bigint, "
        "sample_columns int, missing_columns string, scope_rows bigint, scope_pct double, sample_status string",
    )


def drop_manifest(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Compare the expected and delivered monthly files, marking each as present, missing or unexpected."""
    with restored(spark, data_dir, HISTORY) as landing_dir:
        return checkpoint(
            build_manifest(
                LandingZone(spark, f"{landing_dir}/{HISTORY}"), config.months
            )
        )


def build_manifest(landing_zone: LandingZone, months: Iterable[Month]) -> DataFrame:
    """Return the status and data line count of each file expected for ``months`` or found in the landing zone."""
    expected_df = create_small_df(
        landing_zone.spark,
        [(month.file_name, month.label) for month in months],
        "file_name string, year_month string",
    )
    return expected_df.join(
        landing_zone.data_lines(landing_zone.files()), "file_name", "full"
    ).selectExpr(
        "file_name",
        "year_month",
        """CASE WHEN year_month IS NULL THEN 'unexpected'
                WHEN data_lines IS NULL THEN 'missing'
                ELSE 'present' END AS status""",
        "data_lines",
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, extra or reordered header columns, which would corrupt a positional union of monthly files."""
    actual_cols = F.col("header_names")
    expected_cols = F.lit(list(RAW_COLUMNS))
    required_cols = F.lit(list(REQUIRED_COLUMNS))
    diffs = {
        "missing_required": F.array_except(required_cols, actual_cols),
        "missing_other": F.array_except(
            F.array_except(expected_cols, required_cols), actual_cols
        ),
        "extra_columns": F.array_except(actual_cols, expected_cols),
    }
    # array_intersect preserves the order of its first argument.
    is_reordered = F.array_intersect(actual_cols, expected_cols) != F.array_intersect(
        expected_cols, actual_cols
    )
    status = F.when(F.size(diffs["missing_required"]) > 0, "FAIL").when(
        actual_cols != expected_cols, "WARNING"
    )
    headers_df = Archive.open(spark, data_dir).headers()
    return headers_df.select(
        "folder",
        "file_name",
        F.size(actual_cols).alias("column_count"),
        *(
            F.array_join(F.sort_array(columns), ",").alias(name)
            for name, columns in diffs.items()
        ),
        is_reordered.alias("reordered"),
        status.otherwise("PASS").alias("status"),
    )
