"""Batch job that builds and validates the bronze table from a folder of monthly files."""

from __future__ import annotations

import logging
import time
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from skytally.bronze.loader import BronzeLoader
from skytally.bronze.table import get_bronze_table
from skytally.bronze.validate import FAIL, PASS, WARNING, build_validation_report
from skytally.config import DEFAULT, Config
from skytally.functions.holidays import get_federal_holidays

log = logging.getLogger(__name__)


class RunSummary(NamedTuple):
    """File counts, table metrics and validation results for a run."""

    files_read: int
    files_missing: int
    total_rows: int
    min_date: date | None
    max_date: date | None
    checks_passed: int
    checks_warned: int
    checks_failed: int


def run(
    spark: SparkSession, input_folder: str, output_path: str, config: Config = DEFAULT
) -> RunSummary:
    """Build the bronze table at ``output_path`` from ``input_folder`` and validate the written table.

    Failed checks do not abort the run. Exceptions are logged and re-raised so that a scheduler sees the failure.
    """
    start_time = time.monotonic()
    try:
        summary = _build_and_validate(spark, input_folder, output_path, config)
    except Exception:
        log.exception(
            "the bronze run failed after %.1f s", time.monotonic() - start_time
        )
        raise
    log.info(
        "stored %s rows in %s in %.1f s",
        f"{summary.total_rows:,}",
        output_path,
        time.monotonic() - start_time,
    )
    return summary


def _build_and_validate(
    spark: SparkSession, input_folder: str, output_path: str, config: Config
) -> RunSummary:
    loader = BronzeLoader(get_bronze_table(spark, output_path), config)
    if not loader.drop(input_folder).exists():
        raise FileNotFoundError(
            f"input folder {input_folder} does not exist; it should hold "
            f"{config.first_month.file_name} to {config.last_month.file_name}"
        )
    for holiday in get_federal_holidays(config.holiday_years):
        log.info("holiday %s: %s", *holiday)

    files_read = len(loader.build(input_folder))

    validation, _ = build_validation_report(
        get_bronze_table(spark, output_path).read(), config
    )
    return RunSummary(
        files_read=files_read,
        files_missing=len(config.months) - files_read,
        total_rows=validation.figures.total_rows,
        min_date=validation.figures.min_date,
        max_date=validation.figures.max_date,
        checks_passed=validation.count(PASS),
        checks_warned=validation.count(WARNING),
        checks_failed=validation.count(FAIL),
    )
