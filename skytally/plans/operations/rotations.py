"""Aircraft rotations: turnarounds and delay propagation between consecutive legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.dates import minute_of_day
from skytally.functions.measures import all_not_null, is_cancelled, is_late
from skytally.operators.latest import latest_per_key
from skytally.operators.neighbours import with_previous_value
from skytally.plans.views import filter_valid_dates
from skytally.sources.tables import read_table

LEG_KEY = ("tail_num", "flight_date", "crs_dep_time")


def aircraft_legs(flights_df: DataFrame) -> DataFrame:
    """Return the latest record per leg among uncancelled flights with a valid date, tail number and departure time.

    Deduplication leaves at most one leg per aircraft and scheduled minute, regardless of the number of input records.
    """
    operated_df = filter_valid_dates(flights_df).where(
        all_not_null("tail_num", "crs_dep_time") & ~is_cancelled()
    )
    return latest_per_key(operated_df, LEG_KEY, ["record_id"])


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each leg to the same aircraft's previous leg, with no lookback limit.

    The legs are ``connected`` if they share a flight date and the previous destination matches the current origin.
    Scheduled ground time and inbound delay are null otherwise.
    """
    legs_df = aircraft_legs(read_table(spark, data_dir, "flights")).select(
        "record_id",
        *LEG_KEY,
        "origin",
        "dest",
        "arr_delay_new",
        minute_of_day("crs_arr_time").alias("arrival"),
    )
    with_previous_df = with_previous_value(
        legs_df,
        keys=["tail_num"],
        chunk=F.trunc("flight_date", "month"),
        order=["flight_date", "crs_dep_time"],
        value=F.struct("record_id", "flight_date", "dest", "arr_delay_new", "arrival"),
    )
    is_connected = F.expr(
        "coalesce(previous.flight_date = flight_date AND previous.dest = origin, false)"
    )
    return with_previous_df.select(
        "record_id",
        "tail_num",
        F.col("previous.record_id").alias("prev_record_id"),
        is_connected.alias("connected"),
        F.when(is_connected, F.col("previous.arr_delay_new")).alias("inbound_delay"),
        F.when(
            is_connected, minute_of_day("crs_dep_time") - F.col("previous.arrival")
        ).alias("ground_minutes"),
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays to their root leg, and sum the delay propagated to that day's later legs.

    A leg inherits a delay if it reports late-aircraft minutes and the previous leg arrived late at its origin.
    """
    window = Window.partitionBy("tail_num", "flight_date").orderBy("crs_dep_time")
    is_inbound_late = F.lag(F.when(is_late(), F.col("dest"))).over(window) == F.col(
        "origin"
    )
    inherits_delay = (is_inbound_late & (F.col("late_aircraft_delay") > 0)).eqNullSafe(
        True
    )
    root_leg = F.when(
        ~F.col("inherits"), F.struct("record_id", "origin", "arr_delay_new")
    )
    return (
        aircraft_legs(read_table(spark, data_dir, "flights"))
        .withColumn("inherits", inherits_delay)
        .withColumn(
            "root",
            F.last(root_leg, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .where("inherits")
        .groupBy(
            "tail_num",
            "flight_date",
            "root.record_id",
            "root.origin",
            "root.arr_delay_new",
        )
        .agg(
            F.count("*").alias("later_legs"),
            F.sum("late_aircraft_delay").alias("knock_on_minutes"),
        )
        .select(
            "record_id",
            "tail_num",
            "flight_date",
            "origin",
            "arr_delay_new",
            "later_legs",
            "knock_on_minutes",
        )
    )
