"""Transform typed records into bronze rows. No step shuffles, so all work in both batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.dates import flight_date, is_weekend, year_month
from skytally.functions.holidays import get_federal_holidays, is_holiday
from skytally.functions.measures import to_int_flag, is_late
from skytally.functions.scope import scope_scheduled_time, is_in_scope
from skytally.schema import RAW_COLUMNS, RAW_FIELDS
from skytally.sources.tables import create_small_df


def to_bronze(records: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Filter to in-scope records and add the derived columns. Duplicate and cancelled flights are kept."""
    normalized_df = records.toDF(
        *(
            name.upper() if name.upper() in RAW_COLUMNS else name
            for name in records.columns
        )
    )
    return with_derived_columns(
        normalized_df.where(is_in_scope(config.airports)), config
    )


def with_derived_columns(records: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Add date, month, sort time, delay label, weekday (1 is Sunday), weekend flag and holiday flag.

    A record with an invalid day keeps its ``year_month`` but gets a null date and weekday. The label is 0 for a
    flight that never arrived, and the three flags are never null.
    """
    return records.withColumn("FlightDate", flight_date()).withColumns(
        {
            "year_month": year_month(),
            "sort_time": scope_scheduled_time(config.airports),
            "is_delayed_15": to_int_flag(is_late(minutes=config.label_minutes)),
            "DayOfWeek": F.dayofweek("FlightDate"),
            "IsWeekend": to_int_flag(is_weekend("FlightDate")),
            "IsPublicHoliday": to_int_flag(
                is_holiday("FlightDate", config.holiday_years)
            ),
        }
    )


def from_publisher_layout(publisher_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the raw columns from the publisher's 109-field schema.

    The publisher's date and weekday (1 is Monday) are renamed so that the derived columns do not overwrite them.
    """
    raw_exprs = [f"{field.publisher_name} AS {field.name}" for field in RAW_FIELDS]
    return publisher_df.selectExpr(
        *passthrough_cols,
        *raw_exprs,
        "FlightDate AS SRC_FLIGHT_DATE",
        "DayOfWeek AS SRC_DAY_OF_WEEK",
    )


def build_holiday_calendar(
    spark: SparkSession, years: range = DEFAULT.holiday_years
) -> DataFrame:
    """Return the days flagged by ``IsPublicHoliday``, in date order, as ``holiday_date`` and ``holiday_name``."""
    return create_small_df(
        spark, get_federal_holidays(years), "holiday_date date, holiday_name string"
    )
