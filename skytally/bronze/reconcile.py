"""Reconcile a bronze table against its source files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.scope import is_in_scope

MATCH = "match"


def reconcile(
    records: DataFrame, bronze_df: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compare the in-scope source ``records`` with ``bronze_df`` per ``source_file``.

    ``status`` is ``match``, ``not_loaded``, ``not_delivered`` or ``differs``. Each input is aggregated map-side to a
    count and a sum of row hashes, so no records are shuffled, and neither row order nor file layout matters.
    Corrections that were merged into the table count as differences.
    """
    source_checksums_df = _compute_file_checksums(
        records.where(is_in_scope(config.airports)), config.raw_types, "delivered"
    )
    joined_df = source_checksums_df.join(
        _compute_file_checksums(bronze_df, config.raw_types, "stored"),
        "source_file",
        "full",
    ).fillna(0)
    status = _reconciliation_status(
        F.expr("rows_delivered = rows_stored AND sum_delivered = sum_stored")
    )
    return joined_df.select(
        "source_file", "rows_delivered", "rows_stored", status.alias("status")
    )


def audit_rows(
    records: DataFrame, bronze_df: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Like ``reconcile``, but also count ``rows_lost`` and ``rows_surplus`` per file; a modified row counts as both.

    This shuffles a 128-bit hash per distinct row, so it costs more than ``reconcile``, but shuffles no full records.
    """
    hash_cols = [
        _row_hash(config.raw_types, salt).alias(f"hash_{salt}") for salt in (0, 1)
    ]
    source_hashes_df = records.where(is_in_scope(config.airports)).select(
        "source_file", *hash_cols, F.lit(False)
    )
    all_hashes_df = bronze_df.select(
        "source_file", *hash_cols, F.lit(True).alias("is_stored")
    ).union(source_hashes_df)
    hash_counts_df = all_hashes_df.groupBy("source_file", "hash_0", "hash_1").agg(
        F.count_if(~F.col("is_stored")).alias("delivered"),
        F.count_if("is_stored").alias("stored"),
    )
    file_counts_df = hash_counts_df.groupBy("source_file").agg(
        F.expr("sum(delivered) AS rows_delivered"),
        F.expr("sum(stored) AS rows_stored"),
        F.expr("sum(greatest(delivered - stored, 0)) AS rows_lost"),
        F.expr("sum(greatest(stored - delivered, 0)) AS rows_surplus"),
    )
    return file_counts_df.withColumn(
        "status", _reconciliation_status(F.expr("rows_lost + rows_surplus = 0"))
    )


def _reconciliation_status(rows_match: Column) -> Column:
    return (
        F.when(F.col("rows_stored") == 0, "not_loaded")
        .when(F.col("rows_delivered") == 0, "not_delivered")
        .when(rows_match, MATCH)
        .otherwise("differs")
    )


def _row_hash(columns: Iterable[str], salt: int = 0) -> Column:
    # xxhash64 skips nulls, so the null flags are needed to detect a value shifting into an adjacent null column.
    return F.expr(
        f"xxhash64({salt}, {', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def _compute_file_checksums(
    df: DataFrame, columns: Iterable[str], suffix: str
) -> DataFrame:
    return df.groupBy("source_file").agg(
        F.count("*").alias(f"rows_{suffix}"),
        F.sum(_row_hash(columns).cast("decimal(38, 0)")).alias(f"sum_{suffix}"),
    )
