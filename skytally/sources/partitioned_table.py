"""A plain Snappy-compressed Parquet table partitioned by a string column, readable by any Parquet reader.

All data is written by Spark, so losing an executor only requires task retries. Partition overwrites are not atomic,
so replacement rows are first staged in the table's ``_staged`` directory. If the application crashes during the swap,
the next write completes it from the staged data. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import secrets
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from skytally.session import WIDE_ROW_SETTINGS, sql_settings
from skytally.sources.storage import ManagedFolder, Storage, literal_path
from skytally.sources.tables import create_small_df

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Optional column that distinguishes exact duplicates so they can be distributed across tasks. Not stored in the table.
ROW_ORIGIN = "_row_origin"

# Row count per partition value.
PartitionSizes = Counter[str | None]


class PartitionedTable(ABC):
    """A table at ``path``, partitioned by ``partition_column``. Subclasses define how writes are split across tasks."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._column = partition_column
        self._storage = Storage(spark, path)
        self._file_schema: StructType | None = None

    def partitions(self) -> set[str | None]:
        """Return the partition values that have a directory in the table."""
        split_names = (name.partition("=") for name in self._storage.names(self.path))
        return {
            None if value == NULL_PARTITION else value
            for column, _, value in split_names
            if column == self._column
        }

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the other partition directories.

        The partition column is declared as a string; type inference would turn malformed months like ``05`` numeric.
        """
        if self._interrupted_swaps():
            log.warning(
                "%s may lack rows until an unfinished rewrite of it is recovered",
                self.path,
            )
        partition_paths = list(
            filter(self._storage.exists, map(self._folder, partitions or ()))
        )
        schema = StructType([*self._stored_schema(partition_paths)]).add(
            self._column, StringType()
        )
        paths = [self.path] if partitions is None else partition_paths
        if not paths:
            return create_small_df(self.spark, [], schema.toDDL())
        # Listing a few years of monthly partitions on the driver is faster than launching a parallel listing job.
        discovery_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        with sql_settings(self.spark, discovery_settings):
            return reader.parquet(*sorted(map(literal_path, paths)))

    def create(self, schema: StructType) -> None:
        """Create an empty, readable table if it does not already exist."""
        self.recover()
        if not self.partitions():
            self._file_schema = self._file_columns(schema)
            self._write_empty(None)

    def append(self, df: DataFrame, row_counts: PartitionSizes | None = None) -> None:
        """Append ``df`` as new files without reading existing rows. Pass ``row_counts`` to skip a counting pass."""
        self.recover()
        self._require_stored_columns(df)
        row_counts = self.sizes_of(df) if row_counts is None else row_counts
        if row_counts:
            # A fresh attempt ID prevents the commit from picking up task output left behind by a killed job.
            self._write(
                df,
                row_counts,
                "append",
                {"mapreduce.job.application.attempt.id": secrets.randbits(30) + 1},
            )
        else:
            self.create(df.schema)

    def replace(self, df: DataFrame, partitions: Collection[str | None]) -> None:
        """Overwrite ``partitions`` with ``df``, leaving other partitions unchanged.

        ``df`` may be derived from this table; if so, call ``recover`` before reading it.
        """
        if self._interrupted_swaps():
            raise RuntimeError(
                f"an unfinished rewrite of {self.path} has to be recovered first"
            )
        if not partitions:
            return
        staging = ManagedFolder(self.spark, f"{self.path}/_staged", "swap")
        with sql_settings(df.sparkSession, WIDE_ROW_SETTINGS):
            df.write.parquet(f"{staging.path}/rows")
        manifest = {
            "partitions": list(partitions),
            "schema": df.schema.toNullable().toDDL(),
        }
        self._storage.write_line(f"{staging.path}/draft", json.dumps(manifest))
        self._storage.rename(f"{staging.path}/draft", f"{staging.path}/pending")
        self._swap_in(staging.path)
        staging.remove()

    def recover(self) -> None:
        """Complete any interrupted partition overwrite from its staged data."""
        for staging_dir in self._interrupted_swaps():
            self._swap_in(staging_dir)
            log.warning(
                "finished an interrupted rewrite from %s, which is no longer needed",
                staging_dir,
            )

    @abstractmethod
    def sizes_of(self, df: DataFrame) -> PartitionSizes:
        """Count the rows in ``df`` per target partition."""

    @abstractmethod
    def _arranged(self, df: DataFrame, row_counts: PartitionSizes) -> DataFrame:
        """Repartition ``df`` for writing and sort within each task, with the partition column as the leading key."""

    def _interrupted_swaps(self) -> list[str]:
        staging_dirs = (
            f"{self.path}/_staged/{name}"
            for name in self._storage.names(f"{self.path}/_staged")
        )
        return [
            staging_dir
            for staging_dir in staging_dirs
            if self._storage.exists(f"{staging_dir}/pending")
        ]

    def _swap_in(self, staging_dir: str) -> None:
        manifest = json.loads(self._storage.first_line(f"{staging_dir}/pending"))
        staged_df = self.spark.read.schema(manifest["schema"]).parquet(
            literal_path(f"{staging_dir}/rows")
        )
        self._file_schema = self._file_columns(staged_df.schema)
        if row_counts := self.sizes_of(staged_df):
            self._write(
                staged_df,
                row_counts,
                "overwrite",
                {"partitionOverwriteMode": "dynamic"},
            )
        # Dynamic overwrite only replaces partitions that receive rows, so truncate the rest explicitly.
        for partition in manifest["partitions"]:
            if partition not in row_counts and self._storage.exists(
                self._folder(partition)
            ):
                self._write_empty(partition)
        self._storage.rename(f"{staging_dir}/pending", f"{staging_dir}/done")

    def _require_stored_columns(self, df: DataFrame) -> None:
        """Reject schema mismatches. Readers infer the schema from one file and would miss columns that it lacks."""
        if self._file_schema is not None or self.partitions():
            incoming = self._file_columns(df.schema)
            stored = self._stored_schema([])
            if mismatched := {field.simpleString() for field in incoming} ^ {
                field.simpleString() for field in stored
            }:
                raise ValueError(
                    f"the rows and the table at {self.path} differ in {', '.join(sorted(mismatched))}"
                )

    def _write(
        self,
        df: DataFrame,
        row_counts: PartitionSizes,
        mode: str,
        options: Mapping[str, str | int],
    ) -> None:
        writer = self._arranged(df, row_counts).write.options(**options)
        with sql_settings(df.sparkSession, WIDE_ROW_SETTINGS):
            writer.parquet(
                self.path, mode, partitionBy=self._column, compression="snappy"
            )

    def _write_empty(self, partition: str | None) -> None:
        """Overwrite a partition with a single empty Parquet file that preserves the schema."""
        empty_df = create_small_df(self.spark, [], self._file_schema.toDDL())
        empty_df.write.mode("overwrite").parquet(
            self._folder(partition), compression="snappy"
        )

    def _stored_schema(self, preferred_paths: Sequence[str]) -> StructType:
        if self._file_schema is None:
            partition_paths = preferred_paths or sorted(
                map(self._folder, self.partitions())
            )
            data_file = next(
                filter(None, map(self._storage.any_data_file, partition_paths)), None
            )
            if data_file is None:
                raise FileNotFoundError(
                    f"no table partitioned by {self._column} at {self.path}"
                )
            self._file_schema = self.spark.read.parquet(literal_path(data_file)).schema
        return self._file_schema

    def _file_columns(self, schema: StructType) -> StructType:
        return StructType(
            [field for field in schema if field.name not in (self._column, ROW_ORIGIN)]
        ).toNullable()

    def _folder(self, partition: str | None) -> str:
        return f"{self.path}/{self._column}={NULL_PARTITION if partition is None else partition}"


def count_by(df: DataFrame, column: str, max_distinct: int) -> PartitionSizes:
    """Count rows per value of ``column``. Raise above ``max_distinct`` values, which suggests corrupt data."""
    counts = df.groupBy(column).count().take(max_distinct + 1)
    if len(counts) > max_distinct:
        examples = ", ".join(str(value) for value, _ in counts[:3])
        raise ValueError(
            f"{column} has over {max_distinct:,} values, such as {examples}; is a date column shifted?"
        )
    return Counter(dict(counts))
