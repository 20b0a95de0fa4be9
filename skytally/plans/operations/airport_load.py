"""Load at in-scope airports: departure congestion, taxi queues and connections, computed without pairwise joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.dates import (
    MINUTES_PER_DAY,
    epoch_minute_to_timestamp,
    minute_of_day,
)
from skytally.functions.measures import all_not_null, is_cancelled, is_diverted, is_late
from skytally.functions.scope import is_dest_in_scope, is_origin_in_scope
from skytally.operators.pair_counts import count_pairs
from skytally.operators.timeline import RangeSum, open_intervals, with_range_sums
from skytally.plans.views import filter_valid_dates, get_departures
from skytally.sources.tables import read_table

NEARBY_MINUTES = (-30, 30)
EARLIER_MINUTES = (-180, -60)

MAX_DEPARTURE_DELAY = 7 * MINUTES_PER_DAY

SHORTEST_CONNECTION, LONGEST_CONNECTION = 45, 180
TRANSFER_MINUTES = 30


def airport_congestion(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """For each departure, count the others at its airport scheduled within 30 minutes and 1 to 3 hours earlier."""
    departures_df = get_departures(
        read_table(spark, data_dir, "flights"), config
    ).where(all_not_null("scheduled"))
    per_minute_df = departures_df.groupBy("scheduled", "origin").agg(
        F.count("*").alias("planned"),
        F.count_if(is_late("dep_delay_new")).alias("delayed"),
    )
    sums = {
        "around": RangeSum("planned", *NEARBY_MINUTES),
        "earlier": RangeSum("planned", *EARLIER_MINUTES),
        "earlier_delayed": RangeSum("delayed", *EARLIER_MINUTES),
    }
    return departures_df.join(
        with_range_sums(per_minute_df, ["origin"], "scheduled", sums),
        ["scheduled", "origin"],
    ).select(
        "record_id",
        "origin",
        epoch_minute_to_timestamp(F.col("scheduled")).alias("scheduled_at"),
        F.expr("around - 1 AS nearby"),
        "earlier",
        "earlier_delayed",
    )


def taxi_queue_peaks(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Find the daily peak taxi-out queue length at each in-scope airport, and when it was first reached."""
    taxi_intervals_df = (
        get_departures(read_table(spark, data_dir, "flights"), config)
        .where(all_not_null("scheduled"))
        .where(
            f"dep_delay_new BETWEEN 0 AND {MAX_DEPARTURE_DELAY} AND taxi_out BETWEEN 1 AND {MINUTES_PER_DAY}"
        )
        .selectExpr(
            "origin",
            "scheduled + floor(dep_delay_new) AS off_gate",
            "off_gate + floor(taxi_out) AS airborne",
        )
    )
    return (
        open_intervals(taxi_intervals_df, ["origin"], "off_gate", "airborne")
        .groupBy("day", "origin")
        .agg(
            F.sum("started").alias("taxis"),
            F.expr("max(struct(open, -minute AS earliness)) AS peak"),
        )
        .select(
            "origin",
            F.date_from_unix_date("day").alias("taxi_date"),
            "taxis",
            F.col("peak.open").alias("peak_queue"),
            epoch_minute_to_timestamp(-F.col("peak.earliness")).alias("peak_at"),
        )
    )


def missed_connections(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Count the scheduled and missed same-day, same-carrier connections at each in-scope airport.

    A connection departs 45 to 180 minutes after the inbound's scheduled arrival. It is missed if either flight is
    cancelled, the inbound is diverted, or delays leave less than 30 minutes to transfer. Overnight inbound flights are
    excluded, which also prevents a flight from connecting with itself.
    """
    flights_df = filter_valid_dates(read_table(spark, data_dir, "flights")).where(
        all_not_null("op_unique_carrier")
    )

    def prepare_pair_input(
        df: DataFrame, airport_col: str, slot: Column, level: Column
    ) -> DataFrame:
        columns = {
            "airport": F.col(airport_col),
            "carrier": F.col("op_unique_carrier"),
            "slot": slot,
            "level": level,
        }
        return df.withColumns(columns).where(all_not_null("slot"))

    def actual_minute(time_col: str, delay_col: str) -> Column:
        return minute_of_day(time_col) + F.floor(F.zeroifnull(delay_col)).cast("double")

    infinity = float("inf")
    ready_minute = actual_minute("crs_arr_time", "arr_delay_new") + TRANSFER_MINUTES
    inbound_df = prepare_pair_input(
        flights_df.where(is_dest_in_scope(config.airports)).where(
            "crs_dep_time IS NULL OR crs_dep_time <= crs_arr_time"
        ),
        "dest",
        slot=minute_of_day("crs_arr_time") + SHORTEST_CONNECTION,
        level=F.when(is_cancelled() | is_diverted(), infinity).otherwise(ready_minute),
    )
    outbound_df = prepare_pair_input(
        flights_df.where(is_origin_in_scope(config.airports)),
        "origin",
        slot=minute_of_day("crs_dep_time"),
        level=F.when(is_cancelled(), -infinity).otherwise(
            actual_minute("crs_dep_time", "dep_delay_new")
        ),
    )
    keys = ["airport", "carrier", "flight_date"]
    pair_counts_df = count_pairs(
        inbound_df,
        outbound_df,
        keys,
        width=LONGEST_CONNECTION - SHORTEST_CONNECTION + 1,
    )
    return pair_counts_df.selectExpr(
        *keys, "in_range AS connections", "in_range - reaching AS missed"
    )
