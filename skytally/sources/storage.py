"""Directory listing, renaming and small text file I/O on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or directory. A directory's ``size`` is the total size of its contents."""

    name: str
    path: str
    uri: str
    is_folder: bool
    size: int
    modified: int


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._java = cache(partial(getattr, spark._jvm))
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI for ``path``, with a single slash after the scheme if there is no host."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def names(self, folder: str) -> list[str]:
        """List the names in a directory in code point order. Return an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses(folder))

    def entries(self, folder: str) -> list[FileEntry]:
        """List the entries in a directory, sorted by name."""
        return sorted(
            map(self._entry, self._statuses(folder)), key=lambda entry: entry.name
        )

    def entry(self, path: str) -> FileEntry:
        """Return metadata for the file or directory at ``path``, which must exist."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        return self._entry(self._fs.getFileStatus(self._path(path)))

    def any_data_file(self, folder: str) -> str | None:
        """Return the path of any data file visible to Spark, or ``None``, without listing more files than needed."""
        statuses = self._fs.listStatusIterator(self._path(folder))
        while statuses.hasNext():
            status = statuses.next()
            if status.isFile() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                return status.getPath().toString()
        return None

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def first_line(self, path: str) -> str:
        """Read the first line of an optionally compressed UTF-8 file, stripping the line ending and byte order mark."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = self._fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            reader = self._java("java.io.BufferedReader")(
                self._java("java.io.InputStreamReader")(stream, "UTF-8")
            )
            return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")
        finally:
            stream.close()

    def write_line(self, path: str, line: str) -> None:
        """Write a single line to a new file."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    @cached_property
    def _codecs(self):
        return self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._fs.getConf()
        )

    def _statuses(self, folder: str) -> list:
        return (
            list(self._fs.listStatus(self._path(folder))) if self.exists(folder) else []
        )

    def _entry(self, status) -> FileEntry:
        path = status.getPath().toString()
        is_folder = status.isDirectory()
        return FileEntry(
            name=path.rpartition("/")[2],
            path=path,
            uri=self.uri(path),
            is_folder=is_folder,
            size=(
                self._fs.getContentSummary(status.getPath()).getLength()
                if is_folder
                else status.getLen()
            ),
            modified=status.getModificationTime(),
        )


class ManagedFolder(Storage):
    """Creates and owns a uniquely named directory under ``parent_dir``. Only managed directories can be deleted."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        super().__init__(spark, parent_dir)
        self.path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(self.path)

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
