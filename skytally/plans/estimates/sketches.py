"""Approximate quantiles, distinct counts and heavy hitters. Only per-task sketches are shuffled, not rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.dates import year_month
from skytally.functions.measures import all_not_null
from skytally.functions.scope import scope_airport
from skytally.plans.views import filter_valid_dates, filter_in_scope
from skytally.sources.tables import read_table
from skytally.sources.workspace import materialize, new_work_path

ALL_MONTHS = "all"

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KB.
HLL_PRECISION = 14

# Tracking this many routes limits each count's error to 0.05% of all flights.
TRACKED_ROUTES = 6_000
BUSY_SHARE = 0.009

# Each scan task builds one route sketch, and a single task merges them all.
MAX_SUMMARIES = 10_000


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delays per in-scope airport, by month and overall, within 0.05% rank error."""
    arrivals_df = filter_valid_dates(
        filter_in_scope(read_table(spark, data_dir, "flights"), config)
    ).where(all_not_null("arr_delay_new"))
    return (
        arrivals_df.withColumn("airport", scope_airport(config.airports))
        .groupingSets(
            [["airport", "year", "month"], ["airport"]], "airport", "year", "month"
        )
        .agg(
            F.count("*").alias("arrivals"),
            F.percentile_approx(
                "arr_delay_new", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumn("year_month", F.coalesce(year_month(), F.lit(ALL_MONTHS)))
        .selectExpr(
            "airport",
            "year_month",
            "arrivals",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per origin by month, by year and overall, from materialized monthly sketches."""
    sketches_df = monthly_aircraft_sketches(read_table(spark, data_dir, "flights"))
    return aircraft_by_period(
        materialize(sketches_df, new_work_path(spark, "aircraft-summaries"))
    )


def monthly_aircraft_sketches(flights_df: DataFrame) -> DataFrame:
    """Return the exact flight count and a HyperLogLog ``sketch`` of tail numbers per origin and month."""
    # Hash the tail number because the sketch would otherwise skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tail_num"), HLL_PRECISION)
    return (
        filter_valid_dates(flights_df)
        .where(all_not_null("origin", "tail_num"))
        .groupBy("origin", "year", "month")
        .agg(F.count("*").alias("flights"), sketch.alias("sketch"))
    )


def aircraft_by_period(sketches_df: DataFrame) -> DataFrame:
    """Roll up monthly sketches into counts per month (``yyyy-MM``), per year (``yyyy``) and overall (``all``)."""
    return (
        sketches_df.withColumn(
            "period",
            F.explode(F.array(year_month(), F.expr("string(year)"), F.lit(ALL_MONTHS))),
        )
        .groupBy("origin", "period")
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
        )
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys with a frequent-items sketch: routes with about 0.9% or more of all flights."""
    routes_df = (
        read_table(spark, data_dir, "flights")
        .where(all_not_null("origin", "dest"))
        .coalesce(MAX_SUMMARIES)
    )
    # Prefix the key with the origin's length, so that airport codes can contain any character.
    route_key_sql = "concat(string(length(origin)), ' ', origin, dest)"
    top_k_sql = (
        f"approx_top_k({route_key_sql}, {math.ceil(2 / BUSY_SHARE)}, {TRACKED_ROUTES})"
    )
    return (
        routes_df.selectExpr(f"{top_k_sql} AS top", "count(*) AS total_flights")
        .selectExpr("inline(top)", "total_flights")
        .where(f"count >= {BUSY_SHARE} * total_flights")
        .selectExpr(
            "*",
            "int(substring_index(item, ' ', 1)) AS cut",
            "substr(item, instr(item, ' ') + 1) AS codes",
        )
        .selectExpr(
            "left(codes, cut) AS origin",
            "substr(codes, cut + 1) AS dest",
            "count AS flights",
            "total_flights",
        )
    )
