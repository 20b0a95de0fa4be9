"""Streaming jobs for flight corrections, which can arrive duplicated and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytally.bronze.corrections import NON_DELETE_FILTER, get_latest_corrections
from skytally.config import DEFAULT, Config
from skytally.functions.dates import flight_date
from skytally.functions.measures import all_not_null, to_int_flag, is_late
from skytally.plans.views import filter_valid_dates, filter_in_scope
from skytally.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from skytally.sources.day_table import DayTable, estimate_bucket_count
from skytally.sources.tables import read_table
from skytally.sources.workspace import ScratchFolder, cached, new_work_path
from skytally.streaming.batch_log import BatchLog
from skytally.streaming.runner import Feed, replay, start

CORRECTION_DAYS = (0, 60)
FLIP_COLUMNS = "record_id bigint, correction_id bigint, old_label int, new_label int, days_after int"


def start_corrections_merge(
    corrections: DataFrame,
    table: DayTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each flight's latest correction into ``table``, rewriting only the partitions that a batch affects.

    Deletes are retained as tombstones, so that an older correction cannot restore a deleted flight. The merge is
    idempotent and independent of batch order.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        partition_sizes = table.sizes_of(batch_df)
        table.replace(
            get_latest_corrections(batch_df.unionByName(table.read(partition_sizes))),
            partition_sizes,
        )

    bucketed_df = table.placed(corrections.where(all_not_null(*FLIGHT_KEY)))
    table.create(bucketed_df.schema)
    return start(bucketed_df, merge_batch, checkpoint_dir, every)


def stream_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections stream into a table and return the latest correction for each non-deleted flight."""
    corrections = read_table(spark, data_dir, "flight_corrections")
    table = DayTable(
        spark,
        new_work_path(spark, "current-corrections"),
        estimate_bucket_count(corrections),
    )
    with ScratchFolder(spark, "feed") as scratch_dir:
        feed = Feed(corrections, "correction_id", scratch_dir)
        replay(
            lambda: start_corrections_merge(
                feed.stream(), table, f"{scratch_dir}/progress"
            ),
            feed,
        )
    return (
        table.read()
        .where(NON_DELETE_FILTER)
        .select("correction_id", "issued_at", *FLIGHT_COLUMNS)
    )


def start_label_flips(
    flights: DataFrame,
    corrections: DataFrame,
    sink: BatchLog,
    checkpoint_dir: str,
    config: Config = DEFAULT,
    every: str | None = None,
    buckets: int = 1,
) -> StreamingQuery:
    """Join in-scope flights to the corrections that flip their delay label, and append the pairs to ``sink``.

    Either side may arrive first, with an unbounded delay. That is too much for a state store, so a few columns from
    both sides are kept under ``checkpoint_dir`` in a ``DayTable`` with the given number of ``buckets``. A pair is
    emitted by the batch in which its second row arrives, and each batch reads only the partitions that it affects.
    The label is part of the join key, so the join produces only pairs whose label flips.
    """
    state_table = DayTable(flights.sparkSession, f"{checkpoint_dir}/claims", buckets)
    candidates = state_table.placed(
        _label_flip_candidates(flights, corrections, config)
    )
    state_table.create(candidates.withColumn("batch", F.expr("0L")).schema)
    join_keys = [*FLIGHT_KEY, "old_label"]

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("batch", F.expr(f"{batch_id}L"))
        ) as incoming_df:
            partition_sizes = state_table.sizes_of(incoming_df)
            is_new = F.col("batch") == batch_id
            # Keep each candidate's first batch ID to deduplicate redeliveries and rows stored by a failed attempt.
            deduplicated_df = (
                incoming_df.unionByName(state_table.read(partition_sizes))
                .groupBy(*join_keys, "record_id", "correction_id", "days_after")
                .agg(F.min("batch").alias("batch"))
            )
            flight_rows = deduplicated_df.where(all_not_null("record_id")).select(
                *join_keys, "record_id", "batch"
            )
            correction_rows = deduplicated_df.where(all_not_null("correction_id")).drop(
                "record_id"
            )
            new_flight_pairs = flight_rows.where(is_new).join(
                correction_rows.drop("batch"), join_keys
            )
            old_flight_pairs = flight_rows.where(~is_new).join(
                correction_rows.where(is_new).drop("batch"), join_keys
            )
            pairs = new_flight_pairs.unionByName(old_flight_pairs).withColumn(
                "new_label", 1 - F.col("old_label")
            )
            sink.write(
                pairs.select(
                    "record_id", "correction_id", "old_label", "new_label", "days_after"
                ),
                batch_id,
            )
            state_table.append(incoming_df, partition_sizes)

    return start(candidates, join_batch, f"{checkpoint_dir}/stream", every)


def _label_flip_candidates(
    flights: DataFrame, corrections: DataFrame, config: Config
) -> DataFrame:
    """Union flights, keyed by their label, with corrections in ``CORRECTION_DAYS``, keyed by the label they flip."""
    is_delayed = is_late(minutes=config.label_minutes)
    flight_rows = filter_valid_dates(filter_in_scope(flights, config)).select(
        *FLIGHT_KEY, to_int_flag(is_delayed).alias("old_label"), "record_id"
    )
    correction_rows = (
        corrections.where(NON_DELETE_FILTER)
        .withColumn("days_after", F.datediff(F.expr("date(issued_at)"), flight_date()))
        .where(F.col("days_after").between(*CORRECTION_DAYS))
        .select(
            *FLIGHT_KEY,
            to_int_flag(~is_delayed).alias("old_label"),
            "correction_id",
            "days_after",
        )
    )
    candidates = flight_rows.unionByName(correction_rows, allowMissingColumns=True)
    return candidates.where(all_not_null(*FLIGHT_KEY))


def stream_label_flips(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Stream flights and corrections, and return corrections that flip a delay label within 60 days of the flight."""
    shared_columns = (*FLIGHT_KEY, "arr_delay_new")
    flights = read_table(spark, data_dir, "flights").select(
        "record_id", "dest", *shared_columns
    )
    corrections = read_table(spark, data_dir, "flight_corrections").select(
        "correction_id", "issued_at", "change_kind", *shared_columns
    )
    with ScratchFolder(spark, "feed") as scratch_dir:
        feeds = Feed(flights, "record_id", f"{scratch_dir}/flights"), Feed(
            corrections, "correction_id", f"{scratch_dir}/changes"
        )
        sink = BatchLog(
            spark, new_work_path(spark, "label-flips"), StructType.fromDDL(FLIP_COLUMNS)
        )
        streams = [feed.stream() for feed in feeds]
        buckets = estimate_bucket_count(flights)
        replay(
            lambda: start_label_flips(
                *streams, sink, f"{scratch_dir}/progress", config, buckets=buckets
            ),
            *feeds,
        )
    return sink.read().drop("batch")
