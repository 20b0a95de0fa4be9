"""Bronze transformations over records that are already typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.bronze.derive import from_publisher_layout, to_bronze
from skytally.bronze.table import BRONZE_SORT_COLUMNS
from skytally.config import DEFAULT, Config
from skytally.functions.dates import flight_date
from skytally.functions.measures import all_not_null, to_int_flag, is_late
from skytally.operators.ordering import with_global_row_number
from skytally.plans.views import get_current_airports, filter_in_scope
from skytally.schema import FLIGHT_KEY
from skytally.sources.tables import read_table
from skytally.sources.workspace import new_work_path


def bronze_derive(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Filter to in-scope flights and add date, month, sort time, delay label, weekday, weekend and holiday columns."""
    return to_bronze(read_table(spark, data_dir, "flights"), config)


def wide_to_bronze(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Convert records from the publisher's full schema to the bronze schema, recomputing date and weekday."""
    return to_bronze(
        from_publisher_layout(read_table(spark, data_dir, "wide_records"), "wide_id"),
        config,
    )


def bronze_global_order(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Assign a 1-based global row number to in-scope flights, ordered by date, sort time and ingestion order."""
    sort_keys_df = bronze_derive(spark, data_dir, config).select(
        "record_id", *BRONZE_SORT_COLUMNS
    )
    return with_global_row_number(sort_keys_df, [*BRONZE_SORT_COLUMNS, "record_id"])


def bronze_keep_latest(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Deduplicate in-scope records, keeping the latest version of each flight."""
    return keep_latest(filter_in_scope(read_table(spark, data_dir, "flights"), config))


def keep_latest(flights: DataFrame) -> DataFrame:
    """Return the record with the highest ``record_id`` for each flight key, along with its number of ``versions``.

    A record with a null in its key is treated as a distinct flight. Using an aggregate lets each task partially
    deduplicate its rows before the shuffle.
    """
    null_key_id = F.when(~all_not_null(*FLIGHT_KEY), F.col("record_id"))
    non_key_cols_sql = ", ".join(
        name for name in flights.columns if name.lower() not in FLIGHT_KEY
    )
    latest_df = flights.groupBy(*FLIGHT_KEY, null_key_id).agg(
        F.expr(f"max_by(struct({non_key_cols_sql}), record_id)").alias("rest"),
        F.count("*").alias("versions"),
    )
    return latest_df.select(*FLIGHT_KEY, "rest.*", "versions").select(
        *flights.columns, "versions"
    )


def market_scope_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights of every multi-airport city market, partitioned by market, and read them back."""
    market_flights = scope_by_market(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    )
    path = new_work_path(spark, "markets")
    # Rebalancing coalesces a small market into one file and splits a large one across many tasks.
    market_flights.hint("rebalance", "city_market_id").write.partitionBy(
        "city_market_id"
    ).parquet(path)
    return (
        spark.read.schema(market_flights.schema)
        .parquet(path)
        .select(*market_flights.columns)
    )


def scope_by_market(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per flight and multi-airport market it serves, with the direction relative to that market."""
    airport_markets = get_current_airports(airports).select(
        "airport_id", "city_market_id"
    )
    multi_airport_markets = (
        airport_markets.groupBy("city_market_id").count().where("count >= 2")
    )
    in_scope_airports = airport_markets.join(
        multi_airport_markets, "city_market_id", "left_semi"
    )
    for endpoint in ("origin", "dest"):
        market_lookup = in_scope_airports.selectExpr(
            f"airport_id AS {endpoint}_airport_id",
            f"city_market_id AS {endpoint}_market",
        )
        flights = flights.join(market_lookup, f"{endpoint}_airport_id", "left")
    market_directions = F.expr(
        """inline(array(
             struct(origin_market AS city_market_id, if(origin_market <=> dest_market, 'within', 'out') AS direction),
             struct(nullif(dest_market, origin_market) AS city_market_id, 'in' AS direction)))"""
    )
    return (
        flights.select("*", market_directions)
        .where("city_market_id IS NOT NULL")
        .select(
            "city_market_id",
            "record_id",
            "direction",
            flight_date().alias("FlightDate"),
            F.expr("if(direction = 'in', crs_arr_time, crs_dep_time)").alias(
                "sort_time"
            ),
            to_int_flag(is_late()).alias("is_delayed_15"),
        )
    )
