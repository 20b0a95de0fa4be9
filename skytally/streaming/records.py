"""Streaming deduplication of flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.config import DEFAULT, Config
from skytally.plans.views import filter_in_scope
from skytally.schema import FLIGHT_COLUMNS
from skytally.sources.day_table import DAY_BUCKET, DayTable, estimate_bucket_count
from skytally.sources.tables import broadcast_if_small, read_table
from skytally.sources.workspace import ScratchFolder, cached, new_work_path
from skytally.streaming.runner import Feed, replay, start

FINGERPRINT = "fingerprint"


def start_deduplication(
    records: DataFrame, table: DayTable, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate ``records``, appending only the first occurrence of each to ``table``.

    Duplicates can arrive at any time, so rows are checked against the table itself rather than a state store; this
    also makes batch retries idempotent. Each batch scans only the partitions that it affects. It reads their
    fingerprint column first, and full rows only where a fingerprint matches.
    """

    def append_new_records(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.select(DAY_BUCKET, FINGERPRINT)) as batch_fingerprints:
            partition_sizes = table.sizes_of(batch_fingerprints)
            stored_fingerprints = table.read(partition_sizes).select(
                DAY_BUCKET, FINGERPRINT
            )
            with cached(
                _filter_by_fingerprint(
                    stored_fingerprints, batch_fingerprints, partition_sizes.total()
                )
            ) as matches:
                match_sizes = table.sizes_of(matches)
                duplicate_candidates = _filter_by_fingerprint(
                    table.read(match_sizes), matches, match_sizes.total()
                )
                table.append(
                    batch_df.subtract(duplicate_candidates.select(*batch_df.columns)),
                    partition_sizes,
                )

    bucketed_df = table.placed(
        records.withColumn(FINGERPRINT, F.xxhash64(*records.columns))
    )
    table.create(bucketed_df.schema)
    return start(bucketed_df, append_new_records, checkpoint_dir, every)


def stream_distinct_records(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Deduplicate the stream of in-scope records. Duplicates arrive with new IDs, sometimes months later."""
    flights = read_table(spark, data_dir, "flights")
    table = DayTable(
        spark, new_work_path(spark, "distinct-records"), estimate_bucket_count(flights)
    )
    with ScratchFolder(spark, "feed") as scratch_dir:
        feed = Feed(flights, "record_id", scratch_dir)
        records = filter_in_scope(feed.stream(), config).select(*FLIGHT_COLUMNS)
        replay(
            lambda: start_deduplication(records, table, f"{scratch_dir}/progress"), feed
        )
    return table.read().select(*FLIGHT_COLUMNS)


def _filter_by_fingerprint(
    stored_df: DataFrame, lookup_df: DataFrame, lookup_count: int
) -> DataFrame:
    return stored_df.join(
        broadcast_if_small(lookup_df.select(FINGERPRINT), lookup_count),
        FINGERPRINT,
        "left_semi",
    )
