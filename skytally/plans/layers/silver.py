"""The silver table: one corrected, validated and enriched row per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.bronze.corrections import apply_corrections, get_latest_corrections
from skytally.bronze.derive import to_bronze
from skytally.bronze.table import BRONZE_SORT_COLUMNS
from skytally.config import DEFAULT, Config
from skytally.functions.measures import is_cancelled, is_diverted, is_late
from skytally.plans.bronze.rows import keep_latest
from skytally.plans.operations.schedules import with_utc_times
from skytally.plans.quality.records import violates_any_rule, violated_rules
from skytally.plans.views import filter_in_scope, with_markets
from skytally.sources.month_table import MonthTable, count_rows_by_month
from skytally.sources.tables import read_table
from skytally.sources.workspace import ScratchFolder, materialize, new_work_path

ADDED_COLUMNS = (
    "outcome",
    "carrier_name",
    "origin_market_id",
    "dest_market_id",
    "sched_dep_utc",
    "sched_arr_utc",
)


def silver_build(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Write and return one corrected, validated row per flight, with its outcome, carrier name, markets and UTC times.

    Valid rows go to ``<output>/flights``. If a flight's current version violates a record rule or has an incomplete
    key, the full row goes to ``<output>/quarantine`` with its ``reasons``; there is no fallback to an older version.
    """
    output = output or new_work_path(spark, "silver")
    table = MonthTable(spark, f"{output}/flights", BRONZE_SORT_COLUMNS)
    flights_df, corrections_df, airports_df, carriers_df = (
        read_table(spark, data_dir, name)
        for name in ("flights", "flight_corrections", "airports", "carriers")
    )
    with ScratchFolder(spark, "silver") as scratch_dir:
        # The record rules already cover the remaining key columns, date and origin.
        has_null_key = F.expr("op_unique_carrier IS NULL OR op_carrier_fl_num IS NULL")
        current_df = get_current_flights(flights_df, corrections_df, config).withColumn(
            "faulty", has_null_key | violates_any_rule()
        )
        checked_df = materialize(current_df, f"{scratch_dir}/checked")

        reasons = F.array_compact(
            F.array_append(violated_rules(), F.when(has_null_key, "no_flight_key"))
        )
        invalid_df = (
            checked_df.where("faulty").drop("faulty").withColumn("reasons", reasons)
        )
        MonthTable(spark, f"{output}/quarantine").overwrite(invalid_df)
        valid_df = checked_df.where("NOT faulty").drop("faulty")
        table.overwrite(
            enrich_flights(valid_df, airports_df, carriers_df, config),
            count_rows_by_month(valid_df),
        )
    return table.read().select(*valid_df.columns, *ADDED_COLUMNS)


def get_current_flights(
    flights_df: DataFrame, corrections_df: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Return one bronze row per in-scope flight: its latest correction if it has one, otherwise its latest record."""
    latest_df = keep_latest(
        filter_in_scope(flights_df, config).drop("source_file")
    ).drop("versions")
    base_df = latest_df.select(
        "record_id",
        F.expr("bigint(NULL) AS correction_id"),
        *latest_df.drop("record_id").columns,
    )
    return apply_corrections(
        to_bronze(base_df, config), get_latest_corrections(corrections_df), config
    )


def enrich_flights(
    flights_df: DataFrame,
    airports_df: DataFrame,
    carriers_df: DataFrame,
    config: Config = DEFAULT,
) -> DataFrame:
    """Add ``ADDED_COLUMNS`` to bronze rows. Flights with no match in a lookup table are kept, with null values."""
    outcome = (
        F.when(is_cancelled(), "cancelled")
        .when(is_diverted(), "diverted")
        .when(is_late(minutes=config.label_minutes), "delayed")
        .otherwise("on_time")
    )
    carrier_names_df = carriers_df.selectExpr(
        "carrier_code AS OP_UNIQUE_CARRIER", "carrier_name"
    )
    with_carrier_df = flights_df.withColumn("outcome", outcome).join(
        carrier_names_df, "OP_UNIQUE_CARRIER", "left"
    )
    with_markets_df = with_markets(with_carrier_df, airports_df, "FlightDate")
    return with_utc_times(with_markets_df, airports_df).select(
        *flights_df.columns, *ADDED_COLUMNS
    )
