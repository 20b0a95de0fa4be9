"""Distributions of in-scope flights by origin, delay label and holiday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.bronze.derive import to_bronze
from skytally.config import DEFAULT, Config
from skytally.functions.measures import is_cancelled, is_diverted, is_late, percent
from skytally.plans.views import filter_in_scope
from skytally.sources.tables import read_table


def top_origins(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` origins by in-scope flight count. Ties are broken by airport code, so ranks are unique."""
    sort_order = (F.desc("flights"), F.asc_nulls_last("origin"))
    counts = (
        filter_in_scope(read_table(spark, data_dir, "flights"), config)
        .groupBy("origin")
        .agg(F.count("*").alias("flights"))
    )
    top_counts = counts.orderBy(*sort_order).limit(top_n)
    return top_counts.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "origin",
        "flights",
    )


def delay_label_distribution(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Report the class balance of the delay label, including how many flights labelled on time never arrived."""
    label_counts = (
        to_bronze(read_table(spark, data_dir, "flights"), config)
        .groupBy("is_delayed_15")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.isnull("ARR_DELAY_NEW")).alias("null_delay"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.count_if(is_diverted()).alias("diverted"),
        )
    )
    total_flights = F.sum("flights").over(Window.partitionBy())
    return label_counts.select(
        "is_delayed_15",
        "flights",
        percent("flights", total_flights).alias("pct"),
        "null_delay",
        "cancelled",
        "diverted",
    )


def holiday_flight_dates(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """List holiday dates with their in-scope flight counts, numbered in date order, to verify the holiday flag."""
    holidays = (
        to_bronze(read_table(spark, data_dir, "flights"), config)
        .where("IsPublicHoliday = 1")
        .groupBy(F.col("FlightDate").alias("flight_date"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_late()).alias("delayed"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
    )
    # An unpartitioned window is safe here: there is one row per holiday, about a dozen a year.
    date_number = F.row_number().over(Window.orderBy("flight_date"))
    return holidays.select(
        "flight_date",
        date_number.alias("date_number"),
        "flights",
        "delayed",
        "cancelled",
    )
