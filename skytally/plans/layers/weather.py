"""The bronze weather table and its hourly time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.bronze.table import with_processing_timestamp
from skytally.config import DEFAULT, Config
from skytally.functions.dates import (
    epoch_minute_to_timestamp,
    timestamp_to_epoch_minute,
    year_month,
)
from skytally.sources.month_table import MONTH, MonthTable, count_rows_by_month
from skytally.sources.tables import read_table, create_small_df
from skytally.sources.workspace import new_work_path


def weather_bronze_build(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Write deduplicated readings to time-sorted monthly partitions and return the gap-free in-scope hourly series."""
    month = year_month("year(observed_at)", "month(observed_at)")
    raw_df = read_table(spark, data_dir, "weather_readings").withColumn(MONTH, month)
    table = MonthTable(
        spark, output or new_work_path(spark, "weather"), ["observed_at"]
    )
    table.overwrite(
        with_processing_timestamp(raw_df.distinct()), count_rows_by_month(raw_df)
    )
    return hourly_weather(table.read([month.label for month in config.months]), config)


def weather_extremes() -> list[Column]:
    """Return aggregate expressions for maximum wind, minimum visibility and maximum precipitation."""
    return [
        F.max("wind_kt").alias("max_wind_kt"),
        F.min("visibility_mi").alias("min_visibility_mi"),
        F.max("precip_in").alias("max_precip_in"),
    ]


def hourly_weather(readings_df: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return one row per in-scope airport and hour of the configured months, including hours without readings.

    ``silent_hours`` indicates outages: it counts hours since the last hour with readings, and is null before the first.
    """
    conditions = F.array_distinct(
        F.array_compact(F.flatten(F.collect_set("conditions")))
    ).alias("conditions")
    hourly_df = (
        readings_df.where(F.col("airport_code").isin(*config.airports))
        .groupBy(
            "airport_code",
            F.floor(timestamp_to_epoch_minute("observed_at") / 60).alias("hour"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("temp_f").alias("mean_temp_f"),
            *weather_extremes(),
            conditions,
        )
    )
    # Each airport has one row per hour here, so the date range bounds the size of each window partition.
    last_observed_hour = F.max(F.when(F.col("readings") > 0, F.col("hour"))).over(
        Window.partitionBy("airport_code").orderBy("hour")
    )
    return (
        _airport_hours(readings_df.sparkSession, config)
        .join(hourly_df, ["airport_code", "hour"], "left")
        .select(
            "airport_code",
            epoch_minute_to_timestamp(F.col("hour") * 60).alias("hour_start"),
            F.zeroifnull("readings").alias("readings"),
            "mean_temp_f",
            "max_wind_kt",
            "min_visibility_mi",
            "max_precip_in",
            F.sort_array(F.coalesce("conditions", F.array())).alias("conditions"),
            (F.col("hour") - last_observed_hour).cast("int").alias("silent_hours"),
        )
    )


def _airport_hours(spark: SparkSession, config: Config) -> DataFrame:
    """Build a time spine with one row per in-scope airport and epoch ``hour`` in the configured months."""
    airport_months = [
        (code, month.year, month.month)
        for code in set(config.airports)
        for month in config.months
    ]
    first_day_sql = "make_date(year, month, 1)"
    hours_sql = f"sequence(24L * unix_date({first_day_sql}), 24L * unix_date(last_day({first_day_sql})) + 23)"
    airport_months_df = create_small_df(
        spark, airport_months, "airport_code string, year int, month int"
    )
    return airport_months_df.selectExpr("airport_code", f"explode({hours_sql}) AS hour")
