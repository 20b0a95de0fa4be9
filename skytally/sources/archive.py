"""The delivery archive: every CSV file as received, stored in the ``drop_files`` and ``drop_lines`` tables."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skytally.functions.csv_fields import (
    field_pattern,
    raw_column_positions,
    split_fields,
    parse_typed_records,
)
from skytally.functions.search import find_bucket_index, literal_array
from skytally.schema import RAW_TYPES
from skytally.sources.storage import Storage
from skytally.sources.tables import create_lookup_df, read_table, count_scan_tasks
from skytally.sources.workspace import ScratchFolder

# Archive folders for historical data, redelivered months, and months after the historical period.
HISTORY = "train"
RESENT = "resend"
NEW_MONTHS = "oot"

# About 100 MB of CSV text. The part size grows if the archive would otherwise need more than MAX_PARTS parts.
LINES_PER_PART = 500_000
MAX_PARTS = 50_000

# Spark skips hidden files and infers the codec from the extension, and Hadoop rejects colons in file names. A
# directory of part files avoids all three issues, so deliveries with non-matching names are restored as directories.
_PLAIN_FILE_NAME = re.compile(r"[^_.:][^:]*\.(csv|tmp|txt)")


@dataclass(frozen=True)
class Archive:
    """Archived CSV files. ``files`` has one row per delivery, with its header; ``lines`` has one per data line."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, table_prefix: str = "drop"
    ) -> Archive:
        """Load the archive from the ``<table_prefix>_files`` and ``<table_prefix>_lines`` tables."""
        return cls(
            read_table(spark, data_dir, f"{table_prefix}_files"),
            read_table(spark, data_dir, f"{table_prefix}_lines"),
        )

    def only(self, files_df: DataFrame) -> Archive:
        """Restrict the archive to the deliveries in ``files_df``, pushing an ID filter down to the ``lines`` scan."""
        file_ids = ", ".join(
            f"{file_id}L" for (file_id,) in files_df.select("file_id").collect()
        )
        return Archive(files_df, self.lines.where(f"file_id IN ({file_ids or 'NULL'})"))

    def where(self, condition: Column) -> Archive:
        """Filter deliveries by a condition on ``files``."""
        return Archive(self.files.where(condition), self.lines)

    def in_folders(self, *folders: str) -> Archive:
        return self.where(F.col("folder").isin(*folders))

    def headers(self) -> DataFrame:
        """Return ``files`` with the unquoted column names of each header added as ``header_names``."""
        return self.files.withColumn("header_names", split_fields("header_line"))

    def split_lines(self) -> DataFrame:
        """Split non-blank lines into unquoted ``fields``, adding file metadata and the raw column ``positions``."""
        layouts_df = self.headers().withColumn(
            "positions", raw_column_positions("header_names")
        )
        lines_df = self.lines.where("trim(line_text) != ''")
        # Splitting a line costs ten times as much as shuffling it, so repartition if the scan would leave cores idle.
        parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
        if count_scan_tasks(lines_df) <= parallelism:
            lines_df = lines_df.repartition(parallelism, "line_id")
        return lines_df.join(layouts_df, "file_id").withColumn(
            "fields", split_fields("line_text")
        )

    def records(self) -> DataFrame:
        """Parse non-blank lines into the 31 typed raw columns plus ``file_id``, ``folder`` and ``file_name``."""
        return parse_typed_records(
            self.split_lines(), RAW_TYPES, "file_id", "folder", "file_name"
        )

    def text_fields(self, *names: str) -> DataFrame:
        """Return ``file_id`` and the named fields as strings for each non-blank line, without parsing other fields."""
        patterns = (
            field_pattern(F.array_position("header_names", name)).alias(name)
            for name in names
        )
        lines_df = self.lines.where("trim(line_text) != ''").join(
            self.headers().select("file_id", *patterns), "file_id"
        )
        fields = {
            name: F.expr(f"regexp_extract(line_text || ',', {name}, 1)")
            for name in names
        }
        unquoted = (
            F.replace(field, F.lit('""'), F.lit('"')).alias(name)
            for name, field in fields.items()
        )
        return lines_df.select("file_id", *unquoted)

    def restore(
        self, output_dir: str, lines_per_part: int = LINES_PER_PART
    ) -> list[Row]:
        """Restore deliveries to ``output_dir/<folder>/<file_name>`` and return their metadata rows in arrival order.

        A delivery of up to ``lines_per_part`` lines is restored exactly as received. A larger one is written as a
        directory of part files, so that no task has to write a whole month. Each part contains the header and a
        contiguous range of lines, and sorting the parts by name preserves the original line order.
        """
        storage = Storage(self.files.sparkSession, output_dir)
        deliveries = sorted(
            self.files.collect(), key=lambda file: (file.received_at, file.file_id)
        )
        if not deliveries:
            return deliveries
        staging_dir = f"{output_dir}/_parts"
        part_counts = self._write_parts(deliveries, staging_dir, lines_per_part)
        for folder in {file.folder for file in deliveries}:
            storage.make_folder(f"{output_dir}/{folder}")
        for file, num_parts in zip(deliveries, part_counts):
            staged_path = f"{staging_dir}/file_id={file.file_id}"
            if num_parts == 1 and _PLAIN_FILE_NAME.fullmatch(file.file_name):
                staged_path = storage.any_data_file(staged_path)
            storage.rename(staged_path, f"{output_dir}/{file.folder}/{file.file_name}")
        return deliveries

    def _write_parts(
        self, deliveries: list[Row], staging_dir: str, lines_per_part: int
    ) -> list[int]:
        """Write one part file per task and return the part count for each delivery."""
        lines_df = self.lines.where(
            f"file_id IN ({', '.join(f'{file.file_id}L' for file in deliveries)})"
        )
        line_counts = dict(lines_df.groupBy("file_id").count().collect())
        part_size = max(lines_per_part, sum(line_counts.values()) / MAX_PARTS)
        part_counts = [
            math.ceil(line_counts.get(file.file_id, 1) / part_size)
            for file in deliveries
        ]
        plan_df = create_lookup_df(
            lines_df.sparkSession,
            [
                (file.file_id, file.header_line, first_task, num_parts)
                for file, first_task, num_parts in zip(
                    deliveries, accumulate(part_counts, initial=0), part_counts
                )
            ],
            "file_id bigint, header_line string, first_task int, parts int",
        )
        headers_df = plan_df.selectExpr(
            "file_id",
            "bigint(NULL) AS line_id",
            "header_line AS line_text",
            "explode(sequence(first_task, first_task + parts - 1)) AS task",
        )
        start_ids = _first_line_ids(
            lines_df,
            {
                file.file_id: num_parts
                for file, num_parts in zip(deliveries, part_counts)
            },
        )
        task_id = find_bucket_index(
            start_ids, F.col("line_id"), F.col("first_task"), F.col("parts")
        )
        body_df = lines_df.join(plan_df, "file_id").select(
            "file_id", "line_id", "line_text", task_id.alias("task")
        )
        (
            headers_df.unionByName(body_df)
            .repartitionById(sum(part_counts), "task")
            .sortWithinPartitions("file_id", "line_id")
            .select("file_id", "line_text")
            .write.partitionBy("file_id")
            .option("maxRecordsPerFile", 0)
            .text(staging_dir, compression="none")
        )
        return part_counts


def _first_line_ids(lines_df: DataFrame, part_counts: dict[int, int]) -> list[int]:
    """Return the starting ``line_id`` of each part, in delivery order. Each delivery's first value is unused."""
    quantiles = {}
    num_quantiles = 4 * max(part_counts.values())
    if multipart_ids := [
        file_id for file_id, num_parts in part_counts.items() if num_parts > 1
    ]:
        probabilities = literal_array(
            [i / num_quantiles for i in range(num_quantiles)]
        ).cast("array<double>")
        lines_by_file = lines_df.where(F.col("file_id").isin(multipart_ids)).groupBy(
            "file_id"
        )
        quantiles = dict(
            lines_by_file.agg(
                F.percentile_approx("line_id", probabilities, 4 * num_quantiles)
            ).collect()
        )
    return [
        quantiles[file_id][part_index * num_quantiles // num_parts] if part_index else 0
        for file_id, num_parts in part_counts.items()
        for part_index in range(num_parts)
    ]


@contextmanager
def restored(spark: SparkSession, data_dir: str, *folders: str) -> Iterator[str]:
    """Restore archive ``folders`` as CSV files in a temporary directory and yield its path. Clean up on exit."""
    with ScratchFolder(spark, "drop") as temp_dir:
        Archive.open(spark, data_dir).in_folders(*folders).restore(temp_dir)
        yield temp_dir
