"""Start streaming jobs and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.session import WIDE_ROW_SETTINGS, sql_settings
from skytally.sources.storage import Storage

REPLAY_ROUNDS = 3

BatchHandler = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed streaming query that passes each micro-batch and its ID to ``batch_handler``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes the available data and
    then stops. A failed batch is retried with the same batch ID.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", checkpoint_dir)
    )
    with sql_settings(stream_df.sparkSession, WIDE_ROW_SETTINGS):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


class Feed:
    """A table replayed as a file stream in ``waves`` rounds of similar size, ordered by a numeric ``arrival`` column."""

    def __init__(
        self, df: DataFrame, arrival: str, folder: str, waves: int = REPLAY_ROUNDS
    ) -> None:
        self.waves = waves
        self._rows = df
        self._waiting = f"{folder}/waiting"
        self._landing = f"{folder}/landing"
        self._storage = Storage(df.sparkSession, folder)
        upper_bounds = df.agg(
            F.percentile_approx(
                arrival,
                [(round_index + 1) / waves for round_index in range(waves)],
                100,
            )
        ).first()[0]
        round_index = sum(
            (
                (F.col(arrival) > bound).cast("int")
                for bound in (upper_bounds or [])[:-1]
            ),
            F.lit(0),
        )
        with sql_settings(df.sparkSession, WIDE_ROW_SETTINGS):
            df.withColumn("wave", round_index).write.partitionBy("wave").parquet(
                self._waiting
            )
        self._storage.make_folder(self._landing)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over existing and future files in the landing directory."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(self._landing, recursiveFileLookup=True)

    def deliver(self, round_index: int) -> None:
        """Move one round's files into the landing directory. ``round_index`` is zero-based."""
        if self._storage.exists(f"{self._waiting}/wave={round_index}"):
            self._storage.rename(
                f"{self._waiting}/wave={round_index}",
                f"{self._landing}/wave-{round_index}",
            )


def replay(start_job: Callable[[], StreamingQuery], *feeds: Feed) -> None:
    """Deliver the feeds one round at a time. After each, resume the job from its checkpoint and wait for it to stop."""
    for round_index in range(max(feed.waves for feed in feeds)):
        for feed in feeds:
            feed.deliver(round_index)
        start_job().awaitTermination()
