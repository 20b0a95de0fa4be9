"""Profiling and data quality checks for a stored bronze table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.measures import is_cancelled, percent
from skytally.functions.scope import is_dest_in_scope, is_origin_in_scope, is_in_scope
from skytally.months import Month
from skytally.schema import DERIVED_COLUMNS, LINEAGE_COLUMNS

log = logging.getLogger(__name__)

PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"

_PROFILED_COLUMN_TYPES = {
    "FlightDate": "date",
    "year_month": "string",
    "is_delayed_15": "int",
    "IsPublicHoliday": "int",
}


class CheckResult(NamedTuple):
    """The result of a single data quality check."""

    check_name: str
    status: str
    observed: str | None


@dataclass(frozen=True)
class ValidationResult:
    """The metrics row from ``profile`` and the check results derived from it."""

    figures: Row
    checks: list[CheckResult]

    def count(self, status: str) -> int:
        return sum(check.status == status for check in self.checks)


def missing_columns(bronze_df: DataFrame) -> list[str]:
    """Return the derived and lineage columns missing from the table."""
    return [
        name
        for name in (*DERIVED_COLUMNS, *LINEAGE_COLUMNS)
        if name not in bronze_df.columns
    ]


def profile(bronze_df: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Compute one row of size, date, month, scope, label, cancellation and holiday metrics in a single scan.

    ``month_rows`` lists the row count per month, including unexpected and null months.
    """
    conditions = {
        "from_scope": is_origin_in_scope(config.airports),
        "to_scope": is_dest_in_scope(config.airports),
        "scope_coverage": is_in_scope(config.airports),
        "delay_0": F.expr("is_delayed_15 = 0"),
        "delay_1": F.expr("is_delayed_15 = 1"),
        "cancelled": is_cancelled(),
        "holiday_flights": F.expr("IsPublicHoliday = 1"),
    }
    monthly_df = (
        _add_missing_columns(bronze_df)
        .groupBy("year_month")
        .agg(
            F.count("*").alias("total_rows"),
            F.min("FlightDate").alias("min_date"),
            F.max("FlightDate").alias("max_date"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    totals_df = monthly_df.selectExpr(
        "min(min_date) AS min_date",
        "max(max_date) AS max_date",
        "count(*) AS unique_months",
        "sort_array(collect_list(struct(year_month, total_rows))) AS month_rows",
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("total_rows", *conditions)
        ),
    )
    return totals_df.select(
        "total_rows",
        "min_date",
        "max_date",
        "unique_months",
        "from_scope",
        "to_scope",
        "scope_coverage",
        "delay_0",
        "delay_1",
        "cancelled",
        percent("cancelled", "total_rows").alias("cancelled_pct"),
        "holiday_flights",
        F.lit(not missing_columns(bronze_df)).alias("schema_valid"),
        "month_rows",
    )


def validate(bronze_df: DataFrame, config: Config = DEFAULT) -> ValidationResult:
    """Check row count, date range, month coverage, scope and columns, and log each result with its details."""
    metrics = profile(bronze_df, config).first()
    missing_cols = missing_columns(bronze_df)
    date_bounds = [
        day for day in (metrics.min_date, metrics.max_date) if day is not None
    ]
    has_expected_range = [Month(day.year, day.month) for day in date_bounds] == [
        config.first_month,
        config.last_month,
    ]
    has_all_months = metrics.unique_months == len(config.months)
    checks = [
        _make_check_result(
            "row_count",
            config.min_rows <= metrics.total_rows <= config.max_rows,
            WARNING,
            metrics.total_rows,
        ),
        _make_check_result(
            "date_range",
            has_expected_range,
            WARNING,
            "/".join(map(str, date_bounds)) or None,
        ),
        _make_check_result(
            "month_coverage", has_all_months, WARNING, metrics.unique_months
        ),
        _make_check_result(
            "scope_coverage",
            metrics.scope_coverage == metrics.total_rows,
            FAIL,
            metrics.scope_coverage,
        ),
        _make_check_result(
            "derived_columns",
            not missing_cols,
            FAIL,
            len(DERIVED_COLUMNS + LINEAGE_COLUMNS) - len(missing_cols),
        ),
    ]
    for check in checks:
        log.log(
            logging.INFO if check.status == PASS else logging.WARNING,
            "%s: %s (%s)",
            *check,
        )
    rows_per_month = dict(metrics.month_rows)
    if not has_all_months:
        log.warning(
            "rows per month: %s",
            ", ".join(
                f"{month}: {row_count}" for month, row_count in rows_per_month.items()
            ),
        )
    if missing_months := [
        month.label for month in config.months if month.label not in rows_per_month
    ]:
        log.warning("months without rows: %s", ", ".join(missing_months))
    if missing_cols:
        log.warning("missing columns: %s", ", ".join(missing_cols))
    return ValidationResult(metrics, checks)


def build_validation_report(
    bronze_df: DataFrame, config: Config = DEFAULT
) -> tuple[ValidationResult, dict[str, str]]:
    """Log and return the ``validate`` results and informational metrics keyed by name.

    The metrics cover flights from and to in-scope airports, cancellations, holidays and ``compute_distributions``.
    """
    validation = validate(bronze_df, config)
    metrics = validation.figures
    counts = {
        "from the scope": metrics.from_scope,
        "to the scope": metrics.to_scope,
        "cancelled": metrics.cancelled,
        "on holidays": metrics.holiday_flights,
        **{
            f"{dimension} {value}": flight_count
            for dimension, _, value, flight_count in sorted(
                compute_distributions(bronze_df).collect()
            )
        },
    }
    summary = {"columns": str(len(bronze_df.columns))}
    summary |= {
        name: f"{n:,} flights ({n / max(metrics.total_rows, 1):.2%})"
        for name, n in counts.items()
    }
    for name, formatted_value in summary.items():
        log.info("%s: %s", name, formatted_value)
    return validation, summary


def compute_distributions(bronze_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Count flights for the top origins, both labels and the earliest holidays in one scan, for post-build review.

    Returns ``dimension`` (origin, label or holiday), ``place`` (rank), ``value`` and ``flights``.
    """
    counts_df = (
        _add_missing_columns(bronze_df)
        .selectExpr(
            "ORIGIN AS origin",
            "string(is_delayed_15) AS label",
            "string(if(IsPublicHoliday = 1, FlightDate, NULL)) AS holiday",
        )
        .groupBy("origin", "label", "holiday")
        .count()
        .unpivot("count", None, "dimension", "value")
        .where("dimension != 'holiday' OR value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(F.sum("count").alias("flights"))
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        F.expr("if(dimension = 'origin', -flights, 0)"), F.asc_nulls_last("value")
    )
    ranked_df = counts_df.select(
        "dimension", F.row_number().over(rank_window).alias("place"), "value", "flights"
    )
    return ranked_df.where(F.col("place") <= top_n)


def _make_check_result(
    name: str, passed: bool, failure_status: str, observed: object
) -> CheckResult:
    return CheckResult(
        name,
        PASS if passed else failure_status,
        None if observed is None else str(observed),
    )


def _add_missing_columns(bronze_df: DataFrame) -> DataFrame:
    """Add missing profiled columns as typed nulls, so an incomplete schema fails validation instead of raising."""
    missing_cols = [
        name for name in missing_columns(bronze_df) if name in _PROFILED_COLUMN_TYPES
    ]
    return bronze_df.withColumns(
        {name: F.lit(None).cast(_PROFILED_COLUMN_TYPES[name]) for name in missing_cols}
    )
