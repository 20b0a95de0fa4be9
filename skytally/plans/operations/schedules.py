"""Scheduled flight times in UTC and diversion landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import (
    MINUTES_PER_DAY,
    epoch_minute_to_timestamp,
    epoch_minute,
    flight_date,
)
from skytally.plans.views import get_current_airports
from skytally.sources.tables import read_table

LANDINGS = range(1, 6)

# Maps each diversion landing output column to its source column suffix (prefixed with div1 to div5).
LANDING_FIELDS = {
    "airport": "airport",
    "airport_id": "airportid",
    "wheels_on": "wheelson",
    "ground_minutes": "totalgtime",
    "wheels_off": "wheelsoff",
    "onward_tail": "tailnum",
}


def utc_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local ``hhmm`` schedules to UTC timestamps, handling time zones, DST and date rollover."""
    utc_flights = with_utc_times(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    )
    day_shift = F.datediff(F.expr("date(sched_arr_local)"), flight_date()).alias(
        "day_shift"
    )
    return utc_flights.select(
        "record_id", "sched_dep_utc", "sched_arr_utc", "sched_arr_local", day_shift
    )


def with_utc_times(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``sched_dep_utc``, ``sched_arr_utc`` and ``sched_arr_local`` using each airport's latest time zone.

    Arrival is departure plus the scheduled duration in whole minutes, or null unless that is between 1 minute and
    1 day. Local times in a DST gap or overlap use the offset before the transition. Results do not depend on the
    session time zone.
    """
    time_zones = get_current_airports(airports).select("airport_id", "time_zone")
    joined = flights
    for endpoint in ("origin", "dest"):
        joined = joined.join(
            time_zones.toDF(f"{endpoint}_airport_id", f"{endpoint}_zone"),
            f"{endpoint}_airport_id",
            "left",
        )
    return (
        joined.withColumn(
            "sched_dep_local",
            epoch_minute_to_timestamp(epoch_minute(flight_date(), "crs_dep_time")),
        )
        .withColumn("minutes", F.floor("crs_elapsed_time"))
        .selectExpr(
            *flights.columns,
            "convert_timezone(origin_zone, 'UTC', sched_dep_local) AS sched_dep_utc",
            f"""sched_dep_utc + if(minutes BETWEEN 1 AND {MINUTES_PER_DAY}, minutes, NULL) * INTERVAL 1 MINUTE
                AS sched_arr_utc""",
            "convert_timezone('UTC', dest_zone, sched_arr_utc) AS sched_arr_local",
        )
    )


def diversion_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the five diversion column groups into one row per diversion landing, with the previous airport."""
    landing_structs = ", ".join(
        f"struct({landing_no} AS landing_no, "
        + ", ".join(
            f"div{landing_no}{suffix} AS {name}"
            for name, suffix in LANDING_FIELDS.items()
        )
        + ")"
        for landing_no in LANDINGS
    )
    return (
        read_table(spark, data_dir, "wide_records")
        .where(
            " OR ".join(
                f"div{landing_no}airport IS NOT NULL" for landing_no in LANDINGS
            )
        )
        .selectExpr(
            "wide_id",
            "origin",
            f"filter(array({landing_structs}), group -> group.airport IS NOT NULL) AS landings",
        )
        .selectExpr("*", "posexplode(landings) AS (earlier, landing)")
        .selectExpr(
            "wide_id",
            "landing.*",
            "if(earlier = 0, origin, get(landings, earlier - 1).airport) AS came_from",
            "earlier + 1 = size(landings) AS is_last",
        )
    )
