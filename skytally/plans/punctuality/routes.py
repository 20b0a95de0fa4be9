"""On-time performance by route. Routes can be heavily skewed, so rows are always reduced before shuffling by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.dates import flight_date, year_month
from skytally.functions.measures import (
    DELAY_THRESHOLD_MINUTES,
    all_not_null,
    is_late,
    percent,
)
from skytally.operators.percentiles import exact_percentiles
from skytally.plans.views import filter_valid_dates, filter_in_scope, with_markets
from skytally.schema import DELAY_CAUSES
from skytally.sources.tables import read_table

ROUTE = ("origin", "dest")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TRAILING_DAYS = (7, 28)


def _read_route_flights(
    spark: SparkSession, data_dir: str, config: Config
) -> DataFrame:
    return filter_in_scope(read_table(spark, data_dir, "flights"), config).where(
        all_not_null(*ROUTE)
    )


def route_delay_percentiles(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Compute exact median and tail percentiles of arrival delay for each route."""
    summary = exact_percentiles(
        _read_route_flights(spark, data_dir, config),
        ROUTE,
        "arr_delay_new",
        PERCENTILES,
    )
    return summary.selectExpr(
        *ROUTE,
        "count AS arrivals",
        "mean AS mean_delay",
        *PERCENTILES,
        "max AS max_delay",
    )


def route_rolling_delays(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Count daily flights and delays per route, with rolling metrics over the trailing 7 and 28 calendar days."""
    daily = (
        filter_valid_dates(_read_route_flights(spark, data_dir, config))
        .groupBy(*ROUTE, "flight_date")
        .agg(F.count("*").alias("flights"), F.count_if(is_late()).alias("delayed"))
        .withColumn("day", F.unix_date("flight_date"))
    )
    rolling_cols = {}
    for days in TRAILING_DAYS:
        window = Window.partitionBy(*ROUTE).orderBy("day").rangeBetween(1 - days, 0)
        rolling_cols[f"flights_{days}d"] = F.sum("flights").over(window)
        rolling_cols[f"delayed_pct_{days}d"] = percent(
            F.sum("delayed").over(window), F.sum("flights").over(window)
        )
    return daily.withColumns(rolling_cols).drop("day")


def route_year_over_year(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Compare the last configured year with the prior year by route and month, including opened and dropped routes."""
    years = prior_year, last_year = config.last_month.year - 1, config.last_month.year
    flights = {year: F.count_if(F.col("year") == year) for year in years}
    delayed = {year: F.count_if((F.col("year") == year) & is_late()) for year in years}
    status = (
        F.when(flights[prior_year] == 0, "opened")
        .when(flights[last_year] == 0, "dropped")
        .otherwise("continued")
    )
    return (
        filter_valid_dates(
            _read_route_flights(spark, data_dir, config).where(
                F.col("year").isin(*years)
            )
        )
        .groupBy(*ROUTE, "month")
        .agg(
            *(flights[year].alias(f"flights_{year}") for year in years),
            *(
                percent(delayed[year], flights[year]).alias(f"delayed_pct_{year}")
                for year in years
            ),
            status.alias("status"),
        )
    )


def worst_delays_per_route(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` longest arrival delays per route, each with its main cause.

    Spark also applies the limit before the shuffle, so each task shuffles only its local top rows per route.
    """
    rank_window = Window.partitionBy(*ROUTE).orderBy(
        F.desc("arr_delay_new"), "record_id"
    )
    max_cause_delay = f"greatest({', '.join(DELAY_CAUSES)})"
    when_clauses = " ".join(
        f"WHEN {cause} > 0 AND {cause} = {max_cause_delay} THEN '{cause}'"
        for cause in DELAY_CAUSES
    )
    return (
        _read_route_flights(spark, data_dir, config)
        .where(F.col("arr_delay_new") >= DELAY_THRESHOLD_MINUTES)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            *ROUTE,
            "place",
            "record_id",
            flight_date().alias("flight_date"),
            F.col("op_unique_carrier").alias("carrier"),
            "arr_delay_new",
            F.expr(f"CASE {when_clauses} END AS main_cause"),
        )
    )


def city_market_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly flights and delays between city markets, using each airport's market as of the flight date."""
    airports = read_table(spark, data_dir, "airports")
    flights = with_markets(
        filter_valid_dates(read_table(spark, data_dir, "flights")),
        airports,
        "flight_date",
    )
    return (
        flights.groupBy("year", "month", "origin_market_id", "dest_market_id")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_late()).alias("delayed"),
            F.count_distinct("op_unique_carrier").alias("carriers"),
        )
        .withColumn("year_month", year_month())
        .select(
            "year_month",
            "origin_market_id",
            "dest_market_id",
            "flights",
            "delayed",
            "carriers",
        )
    )
