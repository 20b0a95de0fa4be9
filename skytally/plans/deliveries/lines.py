"""Line-level delivery checks. Lines are pre-aggregated before any shuffle by file, so large files cause no skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.csv_fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    WELL_FORMED_LINE_PATTERN,
    find_first_invalid_number,
)
from skytally.functions.measures import percent
from skytally.functions.scope import is_in_scope
from skytally.schema import RAW_COLUMNS, RAW_TYPES
from skytally.sources.archive import HISTORY, RESENT, Archive
from skytally.sources.workspace import materialize, new_work_path

# Ordered from narrowest to widest; a column takes the widest type required by any of its values.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def file_retention(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Count the total and in-scope rows of each CSV file in the archive."""
    archive = Archive.open(spark, data_dir).where(F.col("file_name").endswith(".csv"))
    counts_df = (
        archive.text_fields("ORIGIN", "DEST")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(is_in_scope(config.airports)).alias("rows_kept"),
        )
    )
    per_file_df = archive.files.join(counts_df, "file_id", "left").fillna(
        0, ["rows_read", "rows_kept"]
    )
    return per_file_df.select(
        "folder",
        "file_name",
        "rows_read",
        "rows_kept",
        percent("rows_kept", "rows_read").alias("kept_pct"),
    )


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per file from all its values, and flag columns whose type differs between files.

    These columns would change type from month to month if the schema were inferred on read.
    """
    archive = Archive.open(spark, data_dir)
    values_df = (
        archive.split_lines()
        .where("line_text != header_line")
        .selectExpr(
            "file_id",
            "posexplode(slice(fields, 1, size(header_names))) AS (position, value)",
        )
        .where("value != ''")
    )
    type_rank = F.expr(
        f"CASE WHEN value RLIKE r'{INTEGER_PATTERN}' THEN 1 WHEN value RLIKE r'{DECIMAL_PATTERN}' THEN 2 ELSE 3 END"
    )
    column_stats_df = values_df.groupBy("file_id", "position").agg(
        F.count("*").alias("filled_values"), F.max(type_rank).alias("width")
    )
    columns_df = archive.headers().selectExpr(
        "*", "posexplode(header_names) AS (position, column_name)"
    )
    column_window = Window.partitionBy("column_name")
    return columns_df.join(column_stats_df, ["file_id", "position"], "left").select(
        "folder",
        "file_name",
        "column_name",
        F.zeroifnull("filled_values").alias("filled_values"),
        F.get(F.lit(list(INFERRED_TYPES)), F.zeroifnull("width")).alias(
            "inferred_type"
        ),
        (
            ~F.min("width")
            .over(column_window)
            .eqNullSafe(F.max("width").over(column_window))
        ).alias("drifts"),
    )


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that a permissive read would silently corrupt to a quarantine folder and return them."""
    return materialize(
        find_malformed_lines(Archive.open(spark, data_dir)),
        new_work_path(spark, "quarantined-lines"),
    )


def find_malformed_lines(archive: Archive) -> DataFrame:
    """Return malformed lines with the first matching ``reason`` and, for invalid numbers, the first affected column."""
    # Fast path: one regex match validates most lines with the standard header, so only the rest are split into fields.
    is_valid = (F.col("header_names") == F.lit(list(RAW_COLUMNS))) & F.col(
        "line_text"
    ).rlike(WELL_FORMED_LINE_PATTERN)
    candidates_df = archive.split_lines().where(~is_valid)
    checked_df = candidates_df.withColumn(
        "bad_position", find_first_invalid_number(RAW_TYPES)
    )
    # explode emits no row for valid lines. A filter in its place would be pushed down through the projections above
    # and re-split every line for each column that it checks.
    reasons_sql = """CASE WHEN line_text = header_line THEN array('repeated_header')
                      WHEN size(fields) < size(header_names) THEN array('too_few_fields')
                      WHEN size(fields) > size(header_names) THEN array('too_many_fields')
                      WHEN bad_position IS NOT NULL THEN array('bad_number') END"""
    return checked_df.selectExpr("*", f"explode({reasons_sql}) AS reason").selectExpr(
        "line_id",
        "folder",
        "file_name",
        "reason",
        "if(reason = 'bad_number', get(header_names, bad_position), NULL) AS column_name",
        "line_text",
    )


def resent_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed records in each resent file relative to its original.

    Records are compared as multisets of typed values, so column order, line order, quoting and number format are
    ignored. A missing original is treated as empty.
    """
    archive = Archive.open(spark, data_dir).in_folders(HISTORY, RESENT)
    count_exprs = [
        F.count_if(F.col("folder") == HISTORY).alias("original"),
        F.count_if(F.col("folder") == RESENT).alias("resent"),
    ]
    resent_df = archive.files.groupBy("file_name").agg(*count_exprs).where("resent > 0")
    both_versions = archive.only(
        archive.files.join(resent_df, "file_name", "left_semi")
    )
    diff_df = (
        both_versions.records()
        .groupBy("file_name", *RAW_COLUMNS)
        .agg(*count_exprs)
        .groupBy("file_name")
        .agg(
            F.expr("sum(least(original, resent)) AS unchanged"),
            F.expr("sum(greatest(resent - original, 0)) AS added"),
            F.expr("sum(greatest(original - resent, 0)) AS removed"),
        )
    )
    return (
        resent_df.selectExpr("file_name", "original > 0 AS had_original")
        .join(diff_df, "file_name", "left")
        .fillna(0)
    )
