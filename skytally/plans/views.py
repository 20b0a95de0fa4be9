"""Shared views over the input tables. None of them deduplicate flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.config import Config
from skytally.functions.dates import epoch_minute, flight_date
from skytally.functions.scope import is_origin_in_scope, is_in_scope
from skytally.operators.latest import latest_per_key


def filter_in_scope(flights: DataFrame, config: Config) -> DataFrame:
    """Return flights whose origin or destination is an in-scope airport."""
    return flights.where(is_in_scope(config.airports))


def filter_valid_dates(flights: DataFrame) -> DataFrame:
    """Add ``flight_date`` and drop flights without a valid date."""
    return flights.withColumn("flight_date", flight_date()).where(
        "flight_date IS NOT NULL"
    )


def get_departures(flights: DataFrame, config: Config) -> DataFrame:
    """Return departures from in-scope airports, adding ``scheduled`` (departure epoch minute, null if invalid)."""
    return flights.where(is_origin_in_scope(config.airports)).withColumn(
        "scheduled", epoch_minute(flight_date(), "crs_dep_time")
    )


def get_current_airports(airports: DataFrame) -> DataFrame:
    """Return the latest version of each airport."""
    return latest_per_key(airports, ["airport_id"], ["valid_from", "airport_seq_id"])


def with_markets(flights: DataFrame, airports: DataFrame, date_col: str) -> DataFrame:
    """Add ``origin_market_id`` and ``dest_market_id`` using a point-in-time join on ``date_col``."""
    version_window = Window.partitionBy("airport_id").orderBy(
        "valid_from", "airport_seq_id"
    )
    # A version superseded on its start date has an empty validity interval, so a flight matches at most one version.
    intervals = airports.select(
        "airport_id",
        "city_market_id",
        "valid_from",
        F.lead("valid_from").over(version_window),
    )
    for endpoint in ("origin", "dest"):
        join_condition = F.expr(
            f"{endpoint}_airport_id = _id AND _from <= {date_col} AND (_until IS NULL OR {date_col} < _until)"
        )
        endpoint_intervals = intervals.toDF(
            "_id", f"{endpoint}_market_id", "_from", "_until"
        )
        flights = flights.join(endpoint_intervals, join_condition, "left").drop(
            "_id", "_from", "_until"
        )
    return flights
