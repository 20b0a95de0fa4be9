"""An idempotent streaming sink that makes micro-batches safe to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from skytally.sources.storage import Storage


class BatchLog:
    """A Parquet table partitioned by micro-batch ID. A retried batch overwrites only its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._storage = Storage(spark, path)
        self._storage.make_folder(path)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{self._path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Return the rows of all batches, with the batch ID in the ``batch`` column."""
        schema_with_batch = StructType([*self._schema]).add("batch", LongType())
        return self._spark.read.schema(schema_with_batch).parquet(self._path)

    def last_batch(self) -> DataFrame:
        """Return the rows of the latest batch, for logs where each batch is a full snapshot."""
        batch_ids = [
            int(name.partition("=")[2])
            for name in self._storage.names(self._path)
            if name.startswith("batch=")
        ]
        return self.read().where(f"batch = {max(batch_ids, default=0)}").drop("batch")
