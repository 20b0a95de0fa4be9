"""On-time performance at in-scope airports, by time period and delay cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.dates import flight_date, is_weekend, minute_of_day, year_month
from skytally.functions.holidays import days_from_holiday
from skytally.functions.measures import (
    DELAY_THRESHOLD_MINUTES,
    clamp,
    to_int_flag,
    is_cancelled,
    is_late,
    percent,
)
from skytally.functions.scope import scope_airport, scope_scheduled_time
from skytally.plans.views import filter_valid_dates, filter_in_scope
from skytally.schema import DELAY_CAUSES
from skytally.sources.tables import read_table

HOLIDAY_REACH_DAYS = 7
BIN_MINUTES = 15
LAST_BIN = 12
NO_ARRIVAL_BIN = -1


def _read_airport_flights(
    spark: SparkSession, data_dir: str, config: Config
) -> DataFrame:
    return filter_in_scope(read_table(spark, data_dir, "flights"), config).withColumn(
        "airport", scope_airport(config.airports)
    )


def delay_cube(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Aggregate delay and cancellation metrics by in-scope airport, carrier, weekday and hour, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (8, 4, 2 and 1 in dimension order), which distinguishes subtotals from
    null dimension values. Flights are pre-aggregated at the finest grain, so only aggregated rows are expanded into
    the 16 grouping sets.
    """
    dimensions = ("airport", "carrier", "day_of_week", "hour_of_day")
    pre_aggregated = (
        _read_airport_flights(spark, data_dir, config)
        .withColumn("clock", scope_scheduled_time(config.airports))
        .groupBy(
            "airport",
            F.col("op_unique_carrier").alias("carrier"),
            F.dayofweek(flight_date()).alias("day_of_week"),
            (F.floor(minute_of_day("clock") / 60) % 24)
            .cast("int")
            .alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_late()).alias("delayed"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.count("arr_delay_new").alias("arrivals"),
            F.sum("arr_delay_new").alias("delay_minutes"),
        )
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(
            F.sum(name).alias(name)
            for name in pre_aggregated.columns
            if name not in dimensions
        ),
    )
    return totals.select(
        "rolled_up",
        *dimensions,
        "flights",
        "delayed",
        "cancelled",
        percent("delayed", "flights").alias("delayed_pct"),
        F.try_divide("delay_minutes", "arrivals").alias("mean_delay"),
    )


def holiday_proximity_delays(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Aggregate flights and delays in the week before and after a public holiday, split by weekday and weekend.

    ``days_from_holiday`` is negative before the holiday, and null for baseline days outside that window.
    """
    daily = (
        filter_valid_dates(_read_airport_flights(spark, data_dir, config))
        .groupBy("flight_date")
        .agg(F.count("*").alias("flights"), F.count_if(is_late()).alias("delayed"))
        .withColumn("offset", days_from_holiday("flight_date", config.holiday_years))
    )
    return (
        daily.groupBy(
            F.when(F.abs("offset") <= HOLIDAY_REACH_DAYS, F.col("offset")).alias(
                "days_from_holiday"
            ),
            to_int_flag(is_weekend("flight_date")).alias("is_weekend"),
        )
        .agg(
            F.count("*").alias("dates"),
            F.sum("flights").alias("flights"),
            F.sum("delayed").alias("delayed"),
        )
        .withColumn("delayed_pct", percent("delayed", "flights"))
    )


def delay_cause_shares(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Break down monthly delay minutes per in-scope airport by the five reported causes, using positive values only."""
    cause_structs = ", ".join(
        f"""struct('{cause}' AS cause, count_if({cause} > 0) AS flights, sum(greatest({cause}, 0)) AS delay_minutes)"""
        for cause in DELAY_CAUSES
    )
    return (
        filter_valid_dates(_read_airport_flights(spark, data_dir, config))
        .where(F.col("arr_delay_new") >= DELAY_THRESHOLD_MINUTES)
        .groupBy("airport", "year", "month")
        .agg(F.expr(f"array({cause_structs}) AS causes"))
        .withColumn(
            "total",
            F.expr(
                "aggregate(causes.delay_minutes, 0D, (total, minutes) -> total + minutes)"
            ),
        )
        .select(
            "airport", year_month().alias("year_month"), F.inline("causes"), "total"
        )
        .withColumn("share_pct", percent("delay_minutes", "total"))
        .drop("total")
    )


def delay_distribution_drift(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Measure monthly arrival delay drift per in-scope airport, using the first configured year as the baseline.

    The metric is the population stability index (PSI) over 15-minute bins, plus one bin for flights that never
    arrived. Add-one smoothing keeps the logarithm defined for empty bins.
    """
    baseline_year = config.first_month.year
    last_year = config.last_month.year
    bins = range(NO_ARRIVAL_BIN, LAST_BIN + 1)
    share_exprs = ", ".join(
        f"(count_if(bin = {bin_id}) + 1) / (count(*) + {len(bins)})" for bin_id in bins
    )
    delay_bin = clamp(F.floor(F.col("arr_delay_new") / BIN_MINUTES), 0, LAST_BIN)
    distributions = (
        filter_valid_dates(
            _read_airport_flights(spark, data_dir, config).where(
                F.col("year").between(baseline_year, last_year)
            )
        )
        .withColumn("bin", F.coalesce(delay_bin, F.lit(NO_ARRIVAL_BIN)))
        .groupBy(
            "airport",
            "year",
            F.expr(f"if(year = {baseline_year}, NULL, month)").alias("month"),
        )
        .agg(F.count("*").alias("flights"), F.expr(f"array({share_exprs}) AS shares"))
    )
    baseline = F.expr("max(if(month IS NULL, struct(flights, shares), NULL))").over(
        Window.partitionBy("airport")
    )
    uniform_baseline = F.expr(
        f"struct(0L AS flights, array_repeat(1 / {len(bins)}, {len(bins)}) AS shares)"
    )
    return (
        distributions.withColumn("baseline", F.coalesce(baseline, uniform_baseline))
        .where("month IS NOT NULL")
        .select(
            "airport",
            year_month().alias("year_month"),
            "flights",
            F.col("baseline.flights").alias("baseline_flights"),
            F.expr(
                """aggregate(zip_with(shares, baseline.shares, (p, q) -> (p - q) * ln(p / q)),
                             0D, (total, term) -> total + term) AS stability_index"""
            ),
        )
    )
