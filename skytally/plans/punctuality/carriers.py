"""On-time performance of carriers and their scheduled services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.dates import month_number, year_month
from skytally.functions.measures import (
    DELAY_THRESHOLD_MINUTES,
    all_not_null,
    is_cancelled,
    is_diverted,
    is_late,
    percent,
)
from skytally.plans.views import filter_valid_dates, filter_in_scope
from skytally.schema import SERVICE_KEY
from skytally.sources.tables import read_table

WEATHER_CANCELLATION = "B"
MIN_MONTHLY_FLIGHTS = 5


def carrier_monthly_ranking(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Rank carriers by monthly on-time rate, with cancellation counts and the previous month's rank.

    Cancelled and diverted flights are included in the total but never count as on time.
    """
    is_on_time = (
        (F.col("arr_delay_new") < DELAY_THRESHOLD_MINUTES)
        & ~is_cancelled()
        & ~is_diverted()
    )
    is_weather_cancelled = is_cancelled() & (
        F.col("cancellation_code") == WEATHER_CANCELLATION
    )
    monthly = (
        filter_valid_dates(
            filter_in_scope(read_table(spark, data_dir, "flights"), config)
        )
        .where(all_not_null("op_unique_carrier"))
        .groupBy("year", "month", F.col("op_unique_carrier").alias("carrier"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_on_time).alias("on_time"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.count_if(is_weather_cancelled).alias("weather_cancelled"),
        )
    )
    rank_window = Window.partitionBy("year", "month").orderBy(
        F.expr("on_time / flights").desc()
    )
    prev_month_window = (
        Window.partitionBy("carrier").orderBy(month_number()).rangeBetween(-1, -1)
    )
    carrier_names = read_table(spark, data_dir, "carriers").selectExpr(
        "carrier_code AS carrier", "carrier_name"
    )
    return (
        monthly.withColumn("place", F.rank().over(rank_window))
        .withColumn("previous_place", F.max("place").over(prev_month_window))
        .join(carrier_names, "carrier", "left")
        .select(
            year_month().alias("year_month"),
            "carrier",
            "carrier_name",
            "flights",
            "on_time",
            "cancelled",
            "weather_cancelled",
            percent("on_time", "flights").alias("on_time_pct"),
            "place",
            "previous_place",
        )
    )


def chronically_late_flights(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Find runs of consecutive months in which a service had at least five flights and more than half were late."""
    late_months = (
        filter_valid_dates(
            filter_in_scope(read_table(spark, data_dir, "flights"), config)
        )
        .where(all_not_null(*SERVICE_KEY))
        .groupBy(*SERVICE_KEY, "year", "month")
        .agg(F.count("*").alias("flights"), F.count_if(is_late()).alias("delayed"))
        .where(f"flights >= {MIN_MONTHLY_FLIGHTS} AND 2 * delayed > flights")
    )
    # Gaps and islands: month number minus row number is constant within a run of consecutive months.
    run_id = month_number() - F.row_number().over(
        Window.partitionBy(*SERVICE_KEY).orderBy("year", "month")
    )
    return (
        late_months.withColumn("run", run_id)
        .groupBy(*SERVICE_KEY, "run")
        .agg(
            F.min(year_month()).alias("first_month"),
            F.max(year_month()).alias("last_month"),
            F.count("*").cast("int").alias("run_months"),
            F.sum("flights").alias("flights"),
            F.sum("delayed").alias("delayed"),
        )
        .drop("run")
    )
