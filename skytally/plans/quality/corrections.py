"""Impact analysis of pending corrections to the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.bronze.corrections import NON_DELETE_FILTER, get_latest_corrections
from skytally.config import DEFAULT, Config
from skytally.functions.dates import year_month
from skytally.functions.measures import is_late
from skytally.functions.scope import is_in_scope
from skytally.plans.views import filter_in_scope
from skytally.schema import FLIGHT_KEY
from skytally.sources.tables import read_table


def correction_impact(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Preview the monthly impact of merging the corrections, without rewriting any partitions.

    A corrected flight is ``replaced``, ``added`` or ``withdrawn``, or ``ignored`` if it is absent both before and after
    the merge. ``row_change`` and ``delayed_change`` are the net changes in total and delayed row counts.
    """
    is_delayed = is_late(minutes=config.label_minutes)
    existing_counts = (
        filter_in_scope(read_table(spark, data_dir, "flights"), config)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("old_rows"), F.count_if(is_delayed).alias("old_delayed")
        )
    )
    exists_before = F.isnotnull("old_rows")
    exists_after = (
        F.expr(NON_DELETE_FILTER) & is_in_scope(config.airports)
    ).eqNullSafe(True)
    return (
        get_latest_corrections(read_table(spark, data_dir, "flight_corrections"))
        .join(existing_counts, list(FLIGHT_KEY), "left")
        .groupBy(year_month().alias("year_month"))
        .agg(
            F.count_if(exists_before & exists_after).alias("replaced"),
            F.count_if(~exists_before & exists_after).alias("added"),
            F.count_if(exists_before & ~exists_after).alias("withdrawn"),
            F.count_if(~exists_before & ~exists_after).alias("ignored"),
            (F.count_if(exists_after) - F.zeroifnull(F.sum("old_rows"))).alias(
                "row_change"
            ),
            (
                F.count_if(exists_after & is_delayed)
                - F.zeroifnull(F.sum("old_delayed"))
            ).alias("delayed_change"),
        )
    )
