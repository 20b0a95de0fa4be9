"""A finely partitioned flight table for streaming lookups and small updates on rows of any age."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import flight_date
from skytally.schema import FLIGHT_KEY
from skytally.sources.partitioned_table import (
    PartitionedTable,
    PartitionSizes,
    count_by,
)

DAY_BUCKET = "day_bucket"
ROWS_PER_BUCKET = 1_000_000

# A batch with more distinct flight dates than this is treated as corrupt.
MAX_DAYS = 40_000


class DayTable(PartitionedTable):
    """A table partitioned by flight date and hash bucket of the flight key, such as ``2023-01-10_0`` or ``undated_3``.

    All rows for a flight share a partition, so a late-arriving row touches one partition instead of a whole month.
    ``buckets`` applies only to new tables; existing tables use their stored bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1) -> None:
        super().__init__(spark, path, DAY_BUCKET)
        metadata_path = f"{self.path}/_buckets"
        if not self._storage.exists(metadata_path):
            self._storage.write_line(metadata_path, str(buckets))
        self.buckets = int(self._storage.first_line(metadata_path))

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``, which must contain the flight key columns."""
        day = F.coalesce(flight_date().cast("string"), F.lit("undated"))
        return df.withColumn(
            DAY_BUCKET,
            F.concat_ws("_", day, F.pmod(F.xxhash64(*FLIGHT_KEY), F.lit(self.buckets))),
        )

    def compact(self, partitions: set[str] | None = None) -> None:
        """Compact the small files left by appends in ``partitions`` (default: all). Stop the stream first."""
        self.recover()
        partitions = self.partitions() if partitions is None else partitions
        self.replace(self.read(partitions), partitions)

    def sizes_of(self, df: DataFrame) -> PartitionSizes:
        return count_by(df, DAY_BUCKET, MAX_DAYS * self.buckets)

    def _arranged(self, df: DataFrame, row_counts: PartitionSizes) -> DataFrame:
        """Repartition and sort by day bucket, salting buckets above ``ROWS_PER_BUCKET`` to split them across tasks."""
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            row_counts.total() // ROWS_PER_BUCKET,
        )
        is_oversized = F.col(DAY_BUCKET).isin(
            [bucket for bucket, count in row_counts.items() if count > ROWS_PER_BUCKET]
        )
        salt = F.pmod(
            F.xxhash64(*df.columns),
            F.lit(math.ceil(max(row_counts.values()) / ROWS_PER_BUCKET)),
        )
        return df.repartition(
            num_tasks, DAY_BUCKET, F.when(is_oversized, salt)
        ).sortWithinPartitions(DAY_BUCKET)


def estimate_bucket_count(history_df: DataFrame) -> int:
    """Estimate the bucket count needed to keep partitions small at the peak daily volume in ``history_df``."""
    max_daily_rows = (
        history_df.groupBy(flight_date()).count().agg(F.max("count")).first()[0]
    )
    return math.ceil((max_daily_rows or 1) / ROWS_PER_BUCKET)
