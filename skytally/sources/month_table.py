"""A table partitioned by ``year_month`` and sorted within each partition."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.partitioned_table import (
    ROW_ORIGIN,
    PartitionedTable,
    PartitionSizes,
    count_by,
)

MONTH = "year_month"
ROWS_PER_FILE = 1_000_000

# The limit is generous because malformed months count too. Above it, a job fails instead of creating the partitions.
MAX_MONTHS = 10_000

# Writes that would need more tasks than this produce larger files instead of more files.
MAX_WRITE_TASKS = 50_000


class MonthTable(PartitionedTable):
    """A month-partitioned table at ``path``, with each month sorted by the ``order`` columns ascending, nulls first.

    The ``None`` partition holds rows with no year and month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        super().__init__(spark, path, MONTH)
        self.order = tuple(order)
        self.rows_per_file = rows_per_file

    def months_with(self, condition: Column) -> set[str | None]:
        """Return the months with rows matching ``condition``. Parquet statistics let the scan skip most others."""
        return (
            set(count_rows_by_month(self.read().where(condition)))
            if self.partitions()
            else set()
        )

    def overwrite(
        self, df: DataFrame, row_counts: PartitionSizes | None = None
    ) -> None:
        """Overwrite the whole table with ``df``. Pass per-month ``row_counts``, if known, to skip a counting pass.

        Reject a directory that contains anything other than a month table, so a mistyped path cannot cause data loss.
        """
        if unexpected := [
            name
            for name in self._storage.names(self.path)
            if not name.startswith((f"{MONTH}=", "_", "."))
        ]:
            raise FileExistsError(
                f"{self.path} is not a month-partitioned table: it holds {unexpected[0]}"
            )
        row_counts = count_rows_by_month(df) if row_counts is None else row_counts
        self._write(df, row_counts, "overwrite", {"partitionOverwriteMode": "static"})
        self._file_schema = self._file_columns(df.schema)
        if not row_counts:
            self.create(df.schema)

    def replace_rows(
        self, condition: Column, df: DataFrame, row_counts: PartitionSizes | None = None
    ) -> None:
        """Replace existing rows that match ``condition`` with ``df``, rewriting only the affected months."""
        self.recover()
        self._require_stored_columns(df)
        incoming_counts = count_rows_by_month(df) if row_counts is None else row_counts
        affected_months = self.months_with(condition) | (
            self.partitions() & set(incoming_counts)
        )
        if not affected_months:
            self.append(df, incoming_counts)
            return
        retained_df = self._traceable(affected_months).where(
            ~condition.eqNullSafe(True)
        )
        self.replace(
            retained_df.unionByName(df, allowMissingColumns=True),
            affected_months | set(incoming_counts),
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, which must be non-null and determine the month partition."""
        self.recover()
        months = count_rows_by_month(df)
        self.replace(
            df.unionByName(self.read(months).join(df, list(keys), "left_anti")), months
        )

    def compact(self) -> None:
        """Compact every month into a small number of sorted files."""
        self.recover()
        if months := self.partitions():
            self.replace(self._traceable(months), months)

    def sizes_of(self, df: DataFrame) -> PartitionSizes:
        return count_rows_by_month(df)

    def _arranged(self, df: DataFrame, row_counts: PartitionSizes) -> DataFrame:
        return (
            self._spread(df, row_counts)
            .drop(ROW_ORIGIN)
            .sortWithinPartitions(MONTH, *self.order)
        )

    def _spread(self, df: DataFrame, row_counts: PartitionSizes) -> DataFrame:
        """Repartition in a single shuffle, keeping each small month in one task and range-partitioning large ones."""
        # Range boundaries are estimated by sampling, so target half the per-file row limit for each task.
        num_tasks = min(
            math.ceil(2 * row_counts.total() / self.rows_per_file), MAX_WRITE_TASKS
        )
        if large_months := [
            month for month, count in row_counts.items() if count > self.rows_per_file
        ]:
            # The hash is a tiebreaker that lets rows with equal sort keys span ranges. It is deterministic, so a
            # recomputed row goes to the same task.
            range_key = F.when(
                in_months(large_months), F.struct(*self.order, F.xxhash64(*df.columns))
            )
            return df.repartitionByRange(num_tasks, MONTH, range_key)
        # Hash partitioning so few months would cause skew, so assign them round-robin, largest first.
        months_by_size = sorted(
            filter(None, row_counts), key=row_counts.get, reverse=True
        )
        month_rank = F.array_position(
            F.lit(months_by_size).cast("array<string>"), F.col(MONTH)
        ).cast("int")
        parallelism = self.spark.sparkContext.defaultParallelism
        return df.repartitionById(
            max(min(len(row_counts), max(num_tasks, parallelism)), 1), month_rank
        )

    def _traceable(self, months: Collection[str | None]) -> DataFrame:
        return self.read(months).withColumn(ROW_ORIGIN, F.col("_metadata.row_index"))


def count_rows_by_month(df: DataFrame) -> PartitionSizes:
    """Count rows per month, with one entry for each partition that writing ``df`` would create."""
    return count_by(df, MONTH, MAX_MONTHS)


def in_months(months: Collection[str | None]) -> Column:
    """Return a predicate matching rows in ``months``, where ``None`` matches a null month."""
    condition = F.col(MONTH).isin(*[month for month in months if month is not None])
    return condition | F.col(MONTH).isNull() if None in months else condition
