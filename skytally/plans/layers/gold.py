"""The gold table: each flight's label and the point-in-time features known before departure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.bronze.derive import with_derived_columns
from skytally.config import DEFAULT, Config
from skytally.functions.dates import (
    epoch_minute_to_timestamp,
    epoch_minute,
    timestamp_to_epoch_minute,
)
from skytally.functions.measures import all_not_null
from skytally.functions.scope import scope_airport
from skytally.operators.timeline import with_trailing_aggregates
from skytally.plans.bronze.rows import keep_latest
from skytally.plans.layers.weather import weather_extremes
from skytally.plans.views import filter_in_scope
from skytally.schema import FLIGHT_KEY
from skytally.sources.month_table import MonthTable, count_rows_by_month
from skytally.sources.tables import read_table
from skytally.sources.workspace import ScratchFolder, materialize, new_work_path

HISTORY_DAYS = 28
WEATHER_MINUTES = 180

# Grouping keys for each historical delay feature.
DELAY_SHARE_KEYS = {
    "carrier_delay_share": ("op_unique_carrier",),
    "route_delay_share": ("origin", "dest"),
    "aircraft_delay_share": ("tail_num",),
}
GOLD_COLUMNS = (
    *(
        "record_id",
        "op_unique_carrier",
        "origin",
        "dest",
        "crs_dep_time",
        "crs_arr_time",
        "distance",
    ),
    *(
        "FlightDate",
        "year_month",
        "DayOfWeek",
        "IsWeekend",
        "IsPublicHoliday",
        "is_delayed_15",
    ),
    *DELAY_SHARE_KEYS,
    *(
        "airport",
        "readings",
        "mean_temp_f",
        "max_wind_kt",
        "min_visibility_mi",
        "max_precip_in",
    ),
)


def gold_build(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Write and return the gold table: the label and calendar, delay and weather features of each flight with a date.

    Delay shares cover the 28 days before the flight date. Weather covers the three hours up to the scheduled departure,
    at the flight's in-scope airport. This prevents same-day or later outcomes from leaking into the features.
    """
    input_cols = (
        "record_id",
        *FLIGHT_KEY,
        "dest",
        "tail_num",
        "crs_dep_time",
        "crs_arr_time",
        "distance",
        "arr_delay_new",
    )
    latest_df = keep_latest(
        filter_in_scope(read_table(spark, data_dir, "flights"), config).select(
            *input_cols
        )
    )
    weather_keys = {
        "airport": scope_airport(config.airports),
        "cutoff": epoch_minute("FlightDate", "crs_dep_time"),
    }
    dated_df = (
        with_derived_columns(latest_df, config)
        .where(all_not_null("FlightDate"))
        .withColumns(weather_keys)
    )

    table = MonthTable(
        spark, output or new_work_path(spark, "gold"), ["FlightDate", "crs_dep_time"]
    )
    with ScratchFolder(spark, "gold") as scratch_dir:
        flights_df = materialize(dated_df, f"{scratch_dir}/flights")
        # Materialize the lookups so Spark knows their size: flights are shuffled only for those too large to broadcast.
        weather_df = _weather_before_cutoff(
            flights_df, read_table(spark, data_dir, "weather_readings"), config
        )
        features_df = flights_df.join(
            materialize(weather_df, f"{scratch_dir}/weather"),
            ["airport", "cutoff"],
            "left",
        )
        for name, keys in DELAY_SHARE_KEYS.items():
            delay_share_df = materialize(
                _recent_delay_share(flights_df, keys, name), f"{scratch_dir}/{name}"
            )
            features_df = features_df.join(
                delay_share_df, [*keys, "FlightDate"], "left"
            )
        table.overwrite(
            features_df.fillna(0, "readings").select(*GOLD_COLUMNS),
            count_rows_by_month(flights_df),
        )
    return table.read().select(*GOLD_COLUMNS)


def _recent_delay_share(
    flights_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the trailing delay share per key and flight date. Pre-aggregating limits hot keys to one row per day."""
    grouped = flights_df.where(all_not_null(*keys)).groupBy(*keys, "FlightDate")
    daily_df = grouped.agg(
        F.sum("is_delayed_15").alias("delayed"), F.count("*").alias("flights")
    )
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("FlightDate"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    delay_share = F.sum("delayed").over(lookback_window) / F.sum("flights").over(
        lookback_window
    )
    return daily_df.select(*keys, "FlightDate", delay_share.alias(output_col))


def _weather_before_cutoff(
    flights_df: DataFrame, readings_df: DataFrame, config: Config
) -> DataFrame:
    """Compute trailing weather features per ``airport`` and ``cutoff`` from readings pre-aggregated by minute."""
    # Readings strictly between two whole minutes fall in the same windows, so bucket them at the half minute.
    whole_minute = timestamp_to_epoch_minute("observed_at")
    time_bucket = whole_minute + F.when(
        F.col("observed_at") > epoch_minute_to_timestamp(whole_minute), 0.5
    ).otherwise(0.0)
    observations_df = (
        readings_df.where(
            F.col("airport_code").isin(*config.airports) & all_not_null("observed_at")
        )
        .drop("conditions")
        .distinct()
        .withColumns({"airport": F.col("airport_code"), "moment": time_bucket})
    )
    cutoffs_df = flights_df.where(all_not_null("cutoff")).selectExpr(
        "airport", "double(cutoff) AS moment", "true AS asked"
    )
    timeline_df = (
        observations_df.unionByName(cutoffs_df.distinct(), allowMissingColumns=True)
        .groupBy("airport", "moment")
        .agg(
            F.max("asked").alias("asked"),
            F.count("reading_id").alias("readings"),
            F.sum("temp_f").alias("degrees"),
            F.count("temp_f").alias("temperatures"),
            *weather_extremes(),
        )
    )
    agg_exprs = {
        **{name: F.sum(name) for name in ("readings", "degrees", "temperatures")},
        **{name: F.max(name) for name in ("max_wind_kt", "max_precip_in")},
        "min_visibility_mi": F.min("min_visibility_mi"),
    }
    trailing_df = with_trailing_aggregates(
        timeline_df, ["airport"], "moment", WEATHER_MINUTES, agg_exprs
    ).where("asked")
    return trailing_df.selectExpr(
        "airport",
        "bigint(moment) AS cutoff",
        "try_divide(degrees, temperatures) AS mean_temp_f",
        *agg_exprs,
    )
