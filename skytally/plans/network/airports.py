"""PageRank and shortest paths on the graph of airports connected by operated flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.dates import MINUTES_PER_DAY, minute_of_day, year_month
from skytally.functions.measures import all_not_null, is_cancelled
from skytally.functions.scope import is_dest_in_scope, is_origin_in_scope
from skytally.operators.pagerank import pagerank
from skytally.operators.paths import find_shortest_paths
from skytally.plans.views import filter_valid_dates
from skytally.sources.tables import read_table
from skytally.sources.workspace import checkpoint

CONNECTION_MINUTES = 45

# Time zones can put a local arrival up to this many minutes before its departure; more implies a next-day arrival.
MAX_ZONE_GAIN = 180


def _read_uncancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_dates(read_table(spark, data_dir, "flights")).where(
        ~is_cancelled()
    )


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in each month's flight network, with edges weighted by flight count."""
    route_counts_df = (
        _read_uncancelled_flights(spark, data_dir)
        .where("origin_airport_id != dest_airport_id")
        .groupBy("year", "month", "origin_airport_id", "dest_airport_id")
        .count()
    )
    edges_df = route_counts_df.select(
        year_month(), "origin_airport_id", "dest_airport_id", "count"
    )
    return pagerank(edges_df.toDF("network", "source", "target", "weight")).toDF(
        "year_month", "airport_id", "score"
    )


def fewest_legs_from_scope(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Compute the minimum number of legs from each in-scope airport to every reachable airport, per month."""
    routes_df = checkpoint(
        _read_uncancelled_flights(spark, data_dir)
        .where("origin != dest")
        .select("year", "month", "origin", "dest")
        .distinct()
    )
    source_keys = ["year", "month", "start_airport"]

    def expand_frontier(frontier_df: DataFrame) -> DataFrame:
        next_legs_df = frontier_df.withColumnRenamed("airport", "origin").join(
            routes_df, ["year", "month", "origin"]
        )
        return next_legs_df.where("dest != start_airport").selectExpr(
            *source_keys, "dest AS airport", "cost"
        )

    direct_routes_df = routes_df.where(is_origin_in_scope(config.airports)).selectExpr(
        "year", "month", "origin AS start_airport", "dest AS airport", "0 AS cost"
    )
    return find_shortest_paths(
        direct_routes_df, [*source_keys, "airport"], expand_frontier
    ).select(
        year_month().alias("year_month"),
        "start_airport",
        "airport",
        F.col("steps").alias("legs"),
    )


def earliest_arrivals(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Find the earliest scheduled arrival per day and airport, starting from any in-scope airport.

    An itinerary can use any number of that day's legs, with at least 45 minutes between them. Times are local minutes
    after midnight, and ``legs`` is the minimum number of legs that achieves the earliest arrival.
    """
    # An itinerary can start with any leg from an in-scope airport, so returning to one never improves it.
    scheduled_df = (
        _read_uncancelled_flights(spark, data_dir)
        .where(~is_dest_in_scope(config.airports))
        .withColumns(
            {
                "departure": minute_of_day("crs_dep_time"),
                "arrival": minute_of_day("crs_arr_time"),
            }
        )
        .where(all_not_null("origin", "departure", "arrival"))
    )
    # Origin and departure time are irrelevant for first legs, so null them to leave one per day and destination.
    masked_cols = {
        name: F.when(~is_origin_in_scope(config.airports), F.col(name))
        for name in ("origin", "departure")
    }
    legs_df = checkpoint(
        scheduled_df.withColumn(
            "lands",
            F.expr(
                f"arrival + if(departure - arrival > {MAX_ZONE_GAIN}, {MINUTES_PER_DAY}, 0)"
            ),
        )
        .withColumns(masked_cols)
        .groupBy("flight_date", "origin", "departure", "dest")
        .agg(F.min("lands").alias("lands"))
    )

    def select_arrivals(df: DataFrame) -> DataFrame:
        return df.selectExpr("flight_date", "dest AS airport", "lands AS cost")

    def expand_frontier(frontier_df: DataFrame) -> DataFrame:
        next_legs_df = frontier_df.withColumnRenamed("airport", "origin").join(
            legs_df, ["flight_date", "origin"]
        )
        return select_arrivals(
            next_legs_df.where(f"departure >= cost + {CONNECTION_MINUTES}")
        )

    paths_df = find_shortest_paths(
        select_arrivals(legs_df.where("origin IS NULL")),
        ["flight_date", "airport"],
        expand_frontier,
    )
    return paths_df.toDF("flight_date", "airport", "arrival_minute", "legs")
