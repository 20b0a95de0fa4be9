"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytally.session import CODEGEN_SETTINGS, sql_settings
from skytally.sources.storage import ManagedFolder

MAX_CACHED_BYTES_PER_CORE = 256 * 2**20

# Delete shuffle files once a table is written. Otherwise they accumulate in long jobs until garbage collection runs.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skytally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory. It is not cleaned up, since returned DataFrames read it."""
    return f"{get_checkpoint_dir(spark)}/skytally/{purpose}-{uuid.uuid4().hex}"


class ScratchFolder(ManagedFolder):
    """Context manager that provides the path of a new temporary directory and removes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/skytally", purpose)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    with sql_settings(rows.sparkSession, CODEGEN_SETTINGS):
        return rows.checkpoint()


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back, which also gives the planner accurate size statistics."""
    with sql_settings(rows.sparkSession, CODEGEN_SETTINGS | SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def computed_once(rows: DataFrame, input_bytes: int) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block. ``input_bytes`` is the size of their source data.

    The rows are cached if they fit on the executors, and otherwise written to a far smaller temporary Parquet table.
    """
    spark = rows.sparkSession
    if input_bytes > MAX_CACHED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism:
        with ScratchFolder(spark, "staging") as scratch_dir:
            yield materialize(rows, f"{scratch_dir}/rows")
    else:
        with cached(rows):
            yield rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
