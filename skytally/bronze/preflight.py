"""Preflight checks on the landing zone: verify that source files exist and that the first one can be loaded."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from skytally.bronze.validate import FAIL, PASS, WARNING
from skytally.config import DEFAULT, Config
from skytally.functions.scope import is_in_scope
from skytally.schema import REQUIRED_COLUMNS
from skytally.sources.drop import LandingZone

log = logging.getLogger(__name__)

PARTIAL = "PARTIAL"
MAX_LISTED_FILES = 5
SAMPLE_ROW_COUNT = 3
SAMPLE_COLUMNS = ("YEAR", "MONTH", "DAY_OF_MONTH", "ORIGIN", "DEST", "ARR_DELAY_NEW")


class PreflightReport(NamedTuple):
    """Preflight check results. The sample is the first CSV file by name; lists of names are comma-separated."""

    csv_files: int = 0
    files_status: str = FAIL
    first_files: str | None = None
    sample_file: str | None = None
    sample_rows: int | None = None
    sample_columns: int | None = None
    missing_columns: str | None = None
    scope_rows: int | None = None
    scope_pct: float | None = None
    sample_status: str = FAIL


def run_preflight(
    spark: SparkSession, folder: str, config: Config = DEFAULT
) -> PreflightReport:
    """Count the CSV files in ``folder``, and check the first for required columns and in-scope flights."""
    landing_zone = LandingZone(spark, folder, config)
    files = [file for file in landing_zone.files() if file.name.endswith(".csv")]
    if not files:
        log.warning("no CSV files in %s", folder)
        return PreflightReport()

    sample_file = files[0]
    header = landing_zone.header(sample_file)
    missing_cols = [name for name in REQUIRED_COLUMNS if name not in header]
    records = landing_zone.records([sample_file])
    row_count = landing_zone.data_lines([sample_file]).first().data_lines
    in_scope_count = records.where(is_in_scope(config.airports)).count()
    for record in records.select(*SAMPLE_COLUMNS).take(SAMPLE_ROW_COUNT):
        log.info("sample record: %s", record.asDict())

    return PreflightReport(
        csv_files=len(files),
        files_status=PASS if len(files) >= len(config.months) else PARTIAL,
        first_files=",".join(file.name for file in files[:MAX_LISTED_FILES]),
        sample_file=sample_file.name,
        sample_rows=row_count,
        sample_columns=len(header),
        missing_columns=",".join(missing_cols),
        scope_rows=in_scope_count,
        scope_pct=100.0 * in_scope_count / row_count if row_count else None,
        sample_status=FAIL if missing_cols else PASS if in_scope_count else WARNING,
    )
