"""A persistent log of the deliveries that have been fully loaded into a table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from skytally.sources.storage import FileEntry, Storage


class _DeliveryVersion(NamedTuple):
    """File metadata that identifies a delivery version without reading its contents."""

    name: str
    uri: str
    size: int
    modified: int

    @classmethod
    def of(cls, file: FileEntry) -> _DeliveryVersion:
        return cls(file.name, file.uri, file.size, file.modified)


class LoadLog:
    """Stores one JSON manifest per completed load in the table's ``_loads`` directory, which Parquet readers skip."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._folder = f"{table_path}/_loads"
        self._storage = Storage(spark, table_path)

    def unknown_names(self, files: Iterable[FileEntry]) -> list[FileEntry]:
        """Return the files whose name is not in the load log."""
        loaded_names = {version.name for version in self._issues()}
        return [file for file in files if file.name not in loaded_names]

    def unknown_paths(self, files: Iterable[FileEntry]) -> list[FileEntry]:
        """Return the files whose URI is not in the load log."""
        loaded_uris = {version.uri for version in self._issues()}
        return [file for file in files if file.uri not in loaded_uris]

    def unknown_issues(self, files: Iterable[FileEntry]) -> list[FileEntry]:
        """Return the files whose current version has not been loaded, even if an earlier version has."""
        loaded_versions = self._issues()
        return [
            file for file in files if _DeliveryVersion.of(file) not in loaded_versions
        ]

    def record(self, files: Iterable[FileEntry]) -> None:
        """Mark ``files`` as fully loaded. The manifest is committed atomically with a rename."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        self._storage.write_line(
            temp_path,
            json.dumps([_DeliveryVersion.of(file)._asdict() for file in files]),
        )
        self._storage.rename(temp_path, f"{self._folder}/{len(self._loads()):08d}.json")

    def _issues(self) -> set[_DeliveryVersion]:
        manifests = (
            self._storage.first_line(f"{self._folder}/{name}") for name in self._loads()
        )
        return {
            _DeliveryVersion(**entry)
            for manifest in manifests
            for entry in json.loads(manifest)
        }

    def _loads(self) -> list[str]:
        return [
            name for name in self._storage.names(self._folder) if name.endswith(".json")
        ]
