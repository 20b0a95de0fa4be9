"""Load monthly CSV files into the bronze table."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.bronze.corrections import exclude_corrected_flights
from skytally.bronze.derive import with_derived_columns
from skytally.bronze.table import with_processing_timestamp
from skytally.config import DEFAULT, Config
from skytally.functions.dates import flight_date, year_month
from skytally.functions.scope import is_in_scope
from skytally.months import Month
from skytally.session import WIDE_ROW_SETTINGS, sql_settings
from skytally.sources.drop import LandingZone, read_records
from skytally.sources.ledger import LoadLog
from skytally.sources.month_table import MAX_MONTHS, MonthTable
from skytally.sources.partitioned_table import ROW_ORIGIN, PartitionSizes
from skytally.sources.storage import FileEntry
from skytally.sources.workspace import computed_once, materialize, new_work_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileRowCounts:
    """Total and in-scope row counts for a source file."""

    file_name: str
    rows_read: int
    rows_kept: int

    def __str__(self) -> str:
        pct_suffix = (
            f" ({self.rows_kept / self.rows_read:.1%})" if self.rows_read else ""
        )
        return f"{self.file_name}: {self.rows_read:,} rows read, {self.rows_kept:,} kept{pct_suffix}"


@dataclass(frozen=True)
class ParsedBatch:
    """Bronze rows ready to be written, with row counts per month partition and per source file."""

    rows: DataFrame
    sizes: PartitionSizes
    retention: list[FileRowCounts]


class BronzeLoader:
    """Loads source files into ``table`` and records completed files in its load log.

    Each method is safe to retry after a failure: it first removes any rows an earlier attempt wrote for its files.
    Updates and deletes from corrections are preserved until the table is rebuilt. All load methods return the row
    counts of the files they read.
    """

    def __init__(
        self,
        table: MonthTable,
        config: Config = DEFAULT,
        processed_at: datetime | None = None,
    ) -> None:
        self.table = table
        self.config = config
        self.ledger = LoadLog(table.spark, table.path)
        self._processed_at = processed_at

    def drop(self, folder: str) -> LandingZone:
        return LandingZone(self.table.spark, folder, self.config)

    def create_table(self) -> None:
        """Create an empty bronze table if none exists."""
        if not self.table.partitions():
            records = self.drop(self.table.path).records([])
            self.table.create(
                with_processing_timestamp(
                    with_derived_columns(records, self.config)
                ).schema
            )

    def build(self, folder: str) -> list[FileRowCounts]:
        """Overwrite the table with the configured months. Skip missing months, but raise if all are missing."""
        landing_zone = self.drop(folder)
        files = landing_zone.files_of(self.config.months)
        file_names = {file.name for file in files}
        for month in self.config.months:
            if month.file_name not in file_names:
                log.warning("%s is missing; skipping %s", month.file_name, month.label)
        if not files:
            raise FileNotFoundError(
                f"none of the {len(self.config.months)} expected monthly files is in {folder}"
            )
        return self._overwrite(landing_zone.records(files), files)

    def build_from(self, paths: Sequence[str]) -> list[FileRowCounts]:
        """Overwrite the table with the files at ``paths``, regardless of their names and folders."""
        if not paths:
            raise FileNotFoundError("there are no files to build the table from")
        return self._overwrite(*read_records(self.table.spark, paths, self.config))

    def add_new(self, folder: str, months: Iterable[Month]) -> list[FileRowCounts]:
        """Incrementally load new files for ``months``. This also resumes an interrupted load."""
        landing_zone = self.drop(folder)
        files = self.ledger.unknown_names(landing_zone.files_of(months))
        if not files:
            log.info("no new files in %s", folder)
            return []
        file_row_counts = self.write(landing_zone.records(files), files)
        self.ledger.record(files)
        return file_row_counts

    def reload(self, folder: str, months: Iterable[Month]) -> list[FileRowCounts]:
        """Reload reissued files, replacing the rows from their earlier versions across all month partitions."""
        landing_zone = self.drop(folder)
        files = self.ledger.unknown_issues(landing_zone.files_of(months))
        if not files:
            log.info("no re-issued files in %s", folder)
            return []
        with parsed_deliveries(
            landing_zone.records(files), files, self.config, self._processed_at
        ) as batch:
            incoming_df = exclude_corrected_flights(self.table, batch.rows, batch.sizes)
            self.table.replace_rows(is_from_files(files), incoming_df, batch.sizes)
        self.ledger.record(files)
        return batch.retention

    def write(
        self,
        records: DataFrame,
        files: Sequence[FileEntry],
        replace_where: Column | None = None,
    ) -> list[FileRowCounts]:
        """Write the records of pending files exactly once. Files stay pending until recorded in the load log.

        Late-arriving records are appended to their month partition as an extra file. A partition is rewritten only if
        it has rows from a failed attempt, identified by ``replace_where`` (by default, a match on source file name).
        """
        replace_where = is_from_files(files) if replace_where is None else replace_where
        self.table.recover()
        with parsed_deliveries(
            records, files, self.config, self._processed_at
        ) as batch:
            incoming_df = exclude_corrected_flights(self.table, batch.rows, batch.sizes)
            if self.table.months_with(replace_where):
                log.warning("replacing the rows of an unfinished load")
                self.table.replace_rows(replace_where, incoming_df, batch.sizes)
            else:
                self.table.append(incoming_df, batch.sizes)
        return batch.retention

    def _overwrite(
        self, records: DataFrame, files: Sequence[FileEntry]
    ) -> list[FileRowCounts]:
        with parsed_deliveries(
            records, files, self.config, self._processed_at
        ) as batch:
            self.table.overwrite(batch.rows, batch.sizes)
        self.ledger.record(files)
        return batch.retention


@contextmanager
def parsed_deliveries(
    records: DataFrame,
    files: Sequence[FileEntry],
    config: Config = DEFAULT,
    processed_at: datetime | None = None,
) -> Iterator[ParsedBatch]:
    """Yield in-scope bronze rows and row counts. ``records`` must come directly from the scan of ``files``.

    Text parsing is the expensive step, so its result is persisted for the duration of the ``with`` block.
    """
    masked_df = _nullify_out_of_scope(records, config).withColumn(
        ROW_ORIGIN, F.monotonically_increasing_id()
    )
    input_bytes = sum(file.size for file in files)
    with sql_settings(records.sparkSession, WIDE_ROW_SETTINGS), computed_once(
        masked_df, input_bytes
    ) as parsed_df:
        partition_sizes, file_row_counts = _collect_row_counts(parsed_df, files)
        in_scope_df = parsed_df.where("record IS NOT NULL").select(
            "record.*", "source_file", ROW_ORIGIN
        )
        yield ParsedBatch(
            with_processing_timestamp(
                with_derived_columns(in_scope_df, config), processed_at
            ),
            partition_sizes,
            file_row_counts,
        )


def _nullify_out_of_scope(records: DataFrame, config: Config) -> DataFrame:
    """Return ``source_file`` and a ``record`` struct. Out-of-scope rows get a null struct and skip numeric casts."""
    record = F.expr(f"struct({', '.join(records.drop('source_file').columns)})")
    return records.select(
        "source_file", F.when(is_in_scope(config.airports), record).alias("record")
    )


def _collect_row_counts(
    parsed_df: DataFrame, files: Sequence[FileEntry]
) -> tuple[PartitionSizes, list[FileRowCounts]]:
    """Count in-scope rows per month, and count and log the rows read and kept per file name, in one pass."""
    file_names = list(dict.fromkeys(file.name for file in files))
    counts_df = parsed_df.groupBy(
        "source_file", F.isnotnull("record"), year_month("record.YEAR", "record.MONTH")
    ).count()
    rows_read = Counter()
    rows_kept = Counter()
    partition_sizes = Counter()
    # Each file has one group per month plus one out-of-scope group, so exceeding this limit implies too many months.
    for name, in_scope, month, row_count in counts_df.take(
        len(file_names) * (MAX_MONTHS + 1) + 1
    ):
        rows_read[name] += row_count
        if in_scope:
            rows_kept[name] += row_count
            partition_sizes[month] += row_count
    if len(partition_sizes) > MAX_MONTHS:
        raise ValueError(
            f"the records name over {MAX_MONTHS:,} months; is a date column shifted?"
        )
    file_row_counts = [
        FileRowCounts(name, rows_read[name], rows_kept[name]) for name in file_names
    ]
    for counts in file_row_counts:
        log.info("%s", counts)
    return partition_sizes, file_row_counts


def load_file(spark: SparkSession, path: str, config: Config = DEFAULT) -> DataFrame:
    """Load the typed, in-scope records of the file at ``path``, with ``FlightDate`` and ``source_file``.

    The file is parsed once and materialized in the shared folder. Row counts are logged from that table.
    """
    records, files = read_records(spark, [path], config)
    with sql_settings(spark, WIDE_ROW_SETTINGS):
        parsed_df = materialize(
            _nullify_out_of_scope(records, config), new_work_path(spark, "records")
        )
    _collect_row_counts(parsed_df, files)
    return _with_flight_date(
        parsed_df.where("record IS NOT NULL").select("record.*", "source_file")
    )


def load_month(
    spark: SparkSession, folder: str, month: Month, config: Config = DEFAULT
) -> DataFrame:
    """Load one month's file from ``folder`` with ``load_file``. Return an empty DataFrame if it is missing."""
    landing_zone = LandingZone(spark, folder, config)
    if files := landing_zone.files_of([month]):
        return load_file(spark, files[0].path, config)
    log.warning("%s is missing", month.file_name)
    return _with_flight_date(landing_zone.records([]))


def _with_flight_date(records: DataFrame) -> DataFrame:
    return records.select(
        *records.drop("source_file").columns,
        flight_date().alias("FlightDate"),
        "source_file",
    )


def is_from_files(files: Iterable[FileEntry]) -> Column:
    """Return a predicate matching rows whose ``source_file`` is the name of one of ``files``."""
    return F.col("source_file").isin(*[file.name for file in files])
