"""Completeness checks for the expected months, days and airports."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.bronze.derive import build_holiday_calendar
from skytally.config import DEFAULT, Config
from skytally.functions.dates import year_month
from skytally.functions.measures import is_cancelled, is_late, percent
from skytally.functions.scope import is_dest_in_scope, is_origin_in_scope
from skytally.months import FILE_NAME_PATTERN
from skytally.plans.views import filter_valid_dates, filter_in_scope
from skytally.sources.tables import read_table, create_small_df

# Expected ranges for the monthly percentages of delayed and cancelled flights.
DELAYED_PCT_RANGE = (22, 25)
CANCELLED_PCT_RANGE = (1, 2)


def month_calendar(spark: SparkSession, config: Config = DEFAULT) -> DataFrame:
    """Return one row per configured month, with its label, number of days and source file name."""
    return create_small_df(
        spark,
        [
            (month.year, month.month, month.label, month.last_day.day, month.file_name)
            for month in config.months
        ],
        "year int, month int, year_month string, days int, file_name string",
    )


def month_distribution(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Count in-scope flights per month and flag missing or unexpected months."""
    actual = (
        filter_in_scope(read_table(spark, data_dir, "flights"), config)
        .groupBy("year", "month")
        .count()
    )
    expected = month_calendar(spark, config).selectExpr(
        "year_month", "0L AS count", "true AS expected"
    )
    return (
        actual.select(
            year_month().alias("year_month"), "count", F.lit(False).alias("expected")
        )
        .unionByName(expected)
        .groupBy("year_month")
        .agg(
            F.sum("count").alias("flights"),
            F.expr("""CASE WHEN NOT bool_or(expected) THEN 'unexpected'
                        WHEN sum(count) = 0 THEN 'missing'
                        ELSE 'present' END AS status"""),
        )
    )


def day_gaps(spark: SparkSession, data_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Find runs of consecutive days in the configured date range on which an in-scope airport has no flights."""
    first_day = F.lit(config.first_month.first_day)
    last_day = F.lit(config.last_month.last_day)
    covered_days = (
        filter_valid_dates(
            filter_in_scope(read_table(spark, data_dir, "flights"), config)
        )
        .select(
            F.explode(F.array("origin", "dest")).alias("airport"),
            F.col("flight_date").alias("day"),
        )
        .where(
            F.col("airport").isin(*config.airports)
            & F.col("day").between(first_day, last_day)
        )
    )
    # Add sentinel dates just outside the range so leading and trailing gaps need no special handling.
    sentinels = create_small_df(
        spark, [(code,) for code in config.airports], "airport string"
    ).select("airport", F.explode(F.array(first_day - 1, last_day + 1)).alias("day"))
    # After distinct(), each airport partition has at most one row per calendar day.
    next_day = F.lead("day").over(Window.partitionBy("airport").orderBy("day"))
    return (
        covered_days.unionByName(sentinels)
        .distinct()
        .select(
            "airport",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub(next_day, 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.expr("datediff(gap_end, gap_start) + 1"))
        .where("gap_days > 0")
    )


def holiday_coverage(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Count in-scope flights for each holiday to identify holidays absent from the training data.

    A holiday with no flights is ``missing`` if it falls within the configured date range, and ``outside`` otherwise.
    """
    daily = (
        filter_valid_dates(
            filter_in_scope(read_table(spark, data_dir, "flights"), config)
        )
        .groupBy(F.col("flight_date").alias("holiday_date"))
        .count()
    )
    in_date_range = F.col("holiday_date").between(
        config.first_month.first_day, config.last_month.last_day
    )
    status = (
        F.when(F.isnotnull("count"), "present")
        .when(in_date_range, "missing")
        .otherwise("outside")
    )
    return (
        build_holiday_calendar(spark, config.holiday_years)
        .join(daily, "holiday_date", "left")
        .select(
            "holiday_date",
            "holiday_name",
            F.zeroifnull("count").alias("flights"),
            status.alias("status"),
        )
    )


def monthly_quality_gates(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Check each configured month for missing days and out-of-range delay and cancellation rates."""
    monthly = (
        filter_valid_dates(
            filter_in_scope(read_table(spark, data_dir, "flights"), config)
        )
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("flights"),
            F.expr("bit_count(bit_or(shiftleft(1L, day_of_month))) AS covered_days"),
            F.count_if(is_late()).alias("delayed"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
    )

    def build_range_check(count_col: str, bounds: tuple[int, int]) -> str:
        # Compare integers so floating-point error cannot exclude a rate that is exactly on a bound.
        return f"flights > 0 AND 100 * {count_col} BETWEEN {bounds[0]} * flights AND {bounds[1]} * flights"

    return (
        month_calendar(spark, config)
        .join(monthly, ["year", "month"], "left")
        .fillna(0)
        .select(
            "year_month",
            "flights",
            F.expr("days - covered_days AS missing_days"),
            percent("delayed", "flights").alias("delayed_pct"),
            percent("cancelled", "flights").alias("cancelled_pct"),
            F.expr(build_range_check("delayed", DELAYED_PCT_RANGE)).alias("delayed_ok"),
            F.expr(build_range_check("cancelled", CANCELLED_PCT_RANGE)).alias(
                "cancelled_ok"
            ),
        )
        .withColumn(
            "status",
            F.expr(
                "if(delayed_ok AND cancelled_ok AND missing_days = 0, 'PASS', 'WARNING')"
            ),
        )
    )


def scope_coverage(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Count monthly in-scope flights by direction, and flights excluded because of malformed airport codes.

    A near miss is an excluded flight that would be in scope if its codes were trimmed and uppercased.
    """
    outbound = is_origin_in_scope(config.airports)
    inbound = is_dest_in_scope(config.airports)
    normalized_outbound, normalized_inbound = (
        F.translate(
            F.trim(endpoint), string.ascii_lowercase, string.ascii_uppercase
        ).isin(*config.airports)
        for endpoint in ("origin", "dest")
    )
    in_scope_count = F.count_if(outbound | inbound)
    return (
        read_table(spark, data_dir, "flights")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(outbound).alias("from_scope"),
            F.count_if(inbound).alias("to_scope"),
            F.count_if(outbound & inbound).alias("both_ends"),
            in_scope_count.alias("either_end"),
            percent(in_scope_count, F.count("*")).alias("either_pct"),
            F.count_if(
                ~(outbound | inbound).eqNullSafe(True)
                & (normalized_outbound | normalized_inbound)
            ).alias("near_misses"),
        )
    )


def misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows delivered in another month's file and report how many months late they arrived.

    If a file name does not match the publisher's pattern, its month is unknown and all its rows count as misfiled.
    """
    file_month, short_year = (
        F.regexp_extract("source_file", FILE_NAME_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return (
        read_table(spark, data_dir, "flights")
        .groupBy("source_file", "year", "month")
        .agg(F.count("*").alias("flights"))
        .withColumns({"file_year": short_year + 2000, "file_month": file_month})
        # Referencing the count prevents predicate pushdown, so file names are parsed per group instead of per row.
        .where("if(year = file_year AND month = file_month, 0, flights) > 0")
        .selectExpr(
            "source_file",
            "year",
            "month",
            "flights",
            "if(month BETWEEN 1 AND 12, (file_year - year) * 12 + file_month - month, NULL) AS months_late",
        )
    )
