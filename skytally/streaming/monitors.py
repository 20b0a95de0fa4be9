"""Streaming aggregations over flights. State grows with the date range covered, not with the number of flights."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.config import DEFAULT, Config
from skytally.functions.dates import epoch_minute_to_timestamp, flight_date, year_month
from skytally.functions.measures import all_not_null, is_cancelled, is_late
from skytally.functions.scope import is_in_scope
from skytally.plans.views import get_departures
from skytally.sources.month_table import MONTH, MonthTable
from skytally.sources.tables import read_table
from skytally.sources.workspace import ScratchFolder, cached, new_work_path
from skytally.streaming.batch_log import BatchLog
from skytally.streaming.runner import Feed, replay, start

SESSION_GAP_MINUTES = 180

# The flight columns that the monitors use.
MONITORED_COLUMNS = (
    "record_id",
    "source_file",
    "year",
    "month",
    "day_of_month",
    "op_unique_carrier",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_delay_new",
    "arr_delay_new",
    "cancelled",
)


def file_quality_counts(flights: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Compute quality counts per source file. Flag files with no in-scope rows, or with any that lack a valid date."""
    in_scope = is_in_scope(config.airports)
    return (
        flights.withColumn("kept_date", F.when(in_scope, flight_date()))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(in_scope).alias("rows_kept"),
            F.count_if(in_scope & F.isnull("kept_date")).alias("undated"),
            F.count_if(in_scope & is_late()).alias("delayed"),
            F.count_if(in_scope & is_cancelled()).alias("cancelled"),
            F.min("kept_date").alias("min_date"),
            F.max("kept_date").alias("max_date"),
        )
        .withColumn(
            "status", F.expr("if(rows_kept = 0 OR undated > 0, 'WARNING', 'PASS')")
        )
    )


def hourly_delays(flights: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Aggregate departures, delays and cancellations by in-scope airport and scheduled departure hour."""
    return (
        get_departures(flights, config)
        .where(all_not_null("scheduled"))
        .groupBy(
            "origin",
            epoch_minute_to_timestamp(F.expr("scheduled - pmod(scheduled, 60)")).alias(
                "hour_start"
            ),
        )
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_late("dep_delay_new")).alias("delayed"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.avg("dep_delay_new").alias("mean_delay"),
        )
    )


def disruption_windows(flights: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Aggregate late and cancelled departures by in-scope airport, carrier and three-hour tumbling window.

    A window is too short to contain a gap that ends a session, so all of its events belong to the same session.
    """
    window_start = epoch_minute_to_timestamp(
        F.expr(f"scheduled - pmod(scheduled, {SESSION_GAP_MINUTES})")
    ).alias("slot_start")
    return (
        get_departures(flights, config)
        .where(
            all_not_null("scheduled", "op_unique_carrier")
            & (is_late("dep_delay_new") | is_cancelled())
        )
        .groupBy("origin", F.col("op_unique_carrier").alias("carrier"), window_start)
        .agg(
            epoch_minute_to_timestamp(F.min("scheduled")).alias("first_at"),
            epoch_minute_to_timestamp(F.max("scheduled")).alias("last_at"),
            F.count("*").alias("flights"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
    )


def sessionize_disruptions(windows_df: DataFrame) -> DataFrame:
    """Merge stored windows into sessions, splitting on gaps over three hours. A key has at most eight windows a day."""
    window_spec = Window.partitionBy("origin", "carrier").orderBy("slot_start")
    session_cutoff = F.lag("last_at").over(window_spec) + F.expr(
        f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    return (
        windows_df.withColumn("after_pause", F.col("first_at") > session_cutoff)
        .withColumn("spell", F.count_if("after_pause").over(window_spec))
        .groupBy("origin", "carrier", "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("flights").alias("flights"),
            F.sum("cancelled").alias("cancelled"),
        )
        .drop("spell")
    )


def start_snapshot_writer(
    metrics_df: DataFrame, sink: BatchLog, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write a full snapshot of a small streaming aggregate after each batch."""
    return start(metrics_df, sink.write, checkpoint_dir, every, "complete")


def start_upserts(
    metrics_df: DataFrame,
    table: MonthTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, rewriting the month partitions that each batch changes.

    ``table.order`` is the upsert key, and its first column is the timestamp that determines a row's month partition.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(batch_df, table.order)

    with_month_df = metrics_df.withColumn(
        MONTH, year_month(f"year({table.order[0]})", f"month({table.order[0]})")
    )
    table.create(with_month_df.schema)
    return start(with_month_df, upsert_batch, checkpoint_dir, every, "update")


def stream_file_monitor(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Write running quality counts per source file as rows stream in, and return the final snapshot."""
    with ScratchFolder(spark, "feed") as scratch_dir:
        feed = _create_flight_feed(spark, data_dir, scratch_dir)
        counts_df = file_quality_counts(feed.stream(), config)
        sink = BatchLog(spark, new_work_path(spark, "monitor"), counts_df.schema)
        replay(
            lambda: start_snapshot_writer(counts_df, sink, f"{scratch_dir}/progress"),
            feed,
        )
    return sink.last_batch()


def stream_hourly_delays(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Maintain a table of hourly departure metrics as records stream in, however late they arrive."""
    return _replay_with_upserts(
        spark,
        data_dir,
        lambda flights: hourly_delays(flights, config),
        ["hour_start", "origin"],
    )


def stream_disruption_spells(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Sessionize disruptions from the flight stream. A late event updates one window, which can merge two sessions."""
    key = ["slot_start", "origin", "carrier"]
    return sessionize_disruptions(
        _replay_with_upserts(
            spark, data_dir, lambda flights: disruption_windows(flights, config), key
        )
    )


def _create_flight_feed(spark: SparkSession, data_dir: str, folder: str) -> Feed:
    return Feed(
        read_table(spark, data_dir, "flights").select(*MONITORED_COLUMNS),
        "record_id",
        folder,
    )


def _replay_with_upserts(
    spark: SparkSession,
    data_dir: str,
    monitor: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> DataFrame:
    table = MonthTable(spark, new_work_path(spark, "monitor"), key)
    with ScratchFolder(spark, "feed") as scratch_dir:
        feed = _create_flight_feed(spark, data_dir, scratch_dir)
        metrics_df = monitor(feed.stream())
        replay(
            lambda: start_upserts(metrics_df, table, f"{scratch_dir}/progress"), feed
        )
    return table.read().select(*metrics_df.columns)
