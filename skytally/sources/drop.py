"""Read monthly CSV deliveries from a landing zone directory.

A delivery is a CSV file with a header line. A very large one may instead be a directory with the same name whose part
files all start with the same header. Headers differ between months, so fields are matched by name, per delivery.
"""

from __future__ import annotations

import csv
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.csv_fields import parse_typed_records
from skytally.months import Month
from skytally.schema import OTHER_FIELDS, RAW_COLUMNS, REQUIRED_COLUMNS
from skytally.sources.storage import FileEntry, Storage, literal_path
from skytally.sources.tables import create_lookup_df, create_small_df

log = logging.getLogger(__name__)

# Embedded quotes are escaped by doubling; backslashes are literal.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


class LandingZone:
    """A directory of CSV deliveries. Only file listings and header lines are read on the driver."""

    def __init__(
        self, spark: SparkSession, folder: str, config: Config = DEFAULT
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._config = config
        self._storage = Storage(spark, folder)

    def exists(self) -> bool:
        return self._storage.exists(self.folder)

    def files(self) -> list[FileEntry]:
        """List all entries in the directory, sorted by name in code point order."""
        return self._storage.entries(self.folder)

    def files_of(self, months: Iterable[Month]) -> list[FileEntry]:
        """List the deliveries that exactly match the expected file name for one of ``months``."""
        expected_names = {month.file_name for month in months}
        return [file for file in self.files() if file.name in expected_names]

    def delivery_uri(self) -> Column:
        """Return a ``uri`` column identifying each row's source delivery in a scan of this landing zone."""
        depth = self._storage.uri(self.folder).rstrip("/").count("/") + 2
        # Using _metadata.file_path would double the cost of a CSV scan.
        path = F.replace(F.input_file_name(), F.lit(":///"), F.lit(":/"))
        return F.substring_index(path, "/", depth).alias("uri")

    def header(self, file: FileEntry) -> list[str]:
        """Return the column names in a delivery's header, unquoted and with aliases resolved."""
        names = next(csv.reader([self._header_line(file)])) or [""]
        return list(map(self._config.column_for, names))

    def records(self, files: Sequence[FileEntry]) -> DataFrame:
        """Parse each non-blank data line into the typed raw columns plus ``source_file``.

        Missing, empty and unparsable fields become null. Fields beyond the header are dropped, as are undeclared
        columns unless the config retains them. All files are read by position in a single scan, and each row is
        then mapped to columns using its own file's header.
        """
        headers = {file: self.header(file) for file in files}
        schema = _positional_schema(headers.values())
        if files:
            reader = self.spark.read.schema(schema).options(header=True, **CSV_OPTIONS)
            raw_df = reader.csv([literal_path(file.path) for file in files])
            lines_df = raw_df.select(F.array("*").alias("fields"), self.delivery_uri())
        else:
            lines_df = create_small_df(
                self.spark, [], "fields array<string>, uri string"
            )
        return self._typed(lines_df, headers)

    def data_lines(self, files: Sequence[FileEntry]) -> DataFrame:
        """Count non-blank lines per delivery, excluding headers, and return ``file_name`` and ``data_lines``."""
        files_df = create_small_df(
            self.spark,
            [
                (file.uri, file.name, int(bool(self._header_line(file).strip(" "))))
                for file in files
            ],
            "uri string, file_name string, header_lines int",
        )
        if not files:
            return files_df.selectExpr("file_name", "0L AS data_lines")
        text_df = self.spark.read.text(
            [literal_path(file.path) for file in files], recursiveFileLookup=True
        )
        lines_df = text_df.where("trim(value) != ''").select(
            self.delivery_uri(), F.input_file_name().alias("part")
        )
        line_counts_df = lines_df.groupBy("uri", "part").count()
        return (
            files_df.join(line_counts_df.select("uri", "count"), "uri", "left")
            .groupBy("file_name")
            .agg(F.expr("coalesce(sum(count - header_lines), 0) AS data_lines"))
        )

    def _header_line(self, file: FileEntry) -> str:
        if not file.is_folder:
            return self._storage.first_line(file.path)
        part_path = self._storage.any_data_file(file.path)
        return self._storage.first_line(part_path) if part_path else ""

    def _typed(
        self, lines_df: DataFrame, headers: dict[FileEntry, list[str]]
    ) -> DataFrame:
        types, layouts = self._config.raw_types, []
        for file, names in headers.items():
            if missing := [name for name in REQUIRED_COLUMNS if name not in names]:
                log.warning(
                    "%s lacks the required columns %s, which are read as null",
                    file.name,
                    ", ".join(missing),
                )
            positions = [
                names.index(column) if column in names else -1 for column in types
            ]
            extra_names = [
                name if name and position not in positions else None
                for position, name in enumerate(names)
            ]
            layouts.append((file.uri, file.name, positions, extra_names))
        schema = "uri string, source_file string, positions array<int>, other_names array<string>"
        joined_df = lines_df.join(create_lookup_df(self.spark, layouts, schema), "uri")

        extra_columns = ", ".join(
            dict.fromkeys(
                name for *_, extra_names in layouts for name in extra_names if name
            )
        )
        if not self._config.keep_other_fields:
            if extra_columns:
                log.warning("dropping the undeclared columns %s", extra_columns)
            return parse_typed_records(joined_df, types, "source_file")
        log.info("keeping as text in %s: %s", OTHER_FIELDS, extra_columns or "nothing")
        entries_sql = "zip_with(other_names, fields, (name, field) -> concat(name, '=', nullif(field, '')))"
        return parse_typed_records(
            joined_df,
            types,
            f"sort_array(array_compact({entries_sql})) AS {OTHER_FIELDS}",
            "source_file",
        )


def read_records(
    spark: SparkSession, paths: Sequence[str], config: Config = DEFAULT
) -> tuple[DataFrame, list[FileEntry]]:
    """Return the records and file entries for one or more deliveries, regardless of name or directory."""
    files = list(dict.fromkeys(Storage(spark, path).entry(path) for path in paths))
    files_by_folder = defaultdict(list)
    for file in files:
        files_by_folder[file.path.rpartition("/")[0]].append(file)
    dfs = (
        LandingZone(spark, folder, config).records(entries)
        for folder, entries in files_by_folder.items()
    )
    return reduce(DataFrame.unionByName, dfs), files


def read_latest_records(
    zones: Sequence[LandingZone], months: Sequence[Month]
) -> DataFrame:
    """Read ``months`` from several landing zones. For duplicate file names, the last zone takes precedence."""
    latest_by_name = {
        file.name: (zone, file) for zone in zones for file in zone.files_of(months)
    }
    dfs = (
        zone.records(
            [file for source, file in latest_by_name.values() if source is zone]
        )
        for zone in zones
    )
    return reduce(DataFrame.unionByName, dfs)


def _positional_schema(headers: Iterable[list[str]]) -> str:
    """Build an all-string schema for the widest header. Standard names avoid header warnings on standard files."""
    num_columns = max(map(len, headers), default=1)
    names = [
        *RAW_COLUMNS[:num_columns],
        *(f"field_{position}" for position in range(len(RAW_COLUMNS), num_columns)),
    ]
    return ", ".join(f"{name} string" for name in names)
