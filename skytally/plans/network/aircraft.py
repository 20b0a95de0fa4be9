"""Connected components of aircraft that operate the same services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import all_not_null
from skytally.operators.components import component_roots
from skytally.operators.totals import aggregate_for_skew_join
from skytally.schema import SERVICE_KEY
from skytally.sources.tables import read_table
from skytally.sources.workspace import checkpoint


def aircraft_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pools (connected components) of aircraft linked by shared services, through which delays can propagate.

    A pool is identified by its minimum tail number. Linking each aircraft to its service's minimum tail number gives
    the same components as linking all pairs, with only one edge per aircraft and service.
    """
    flights_df = read_table(spark, data_dir, "flights").where(all_not_null("tail_num"))
    assignments_df = checkpoint(flights_df.select(*SERVICE_KEY, "tail_num").distinct())
    valid_assignments_df = assignments_df.where(all_not_null(*SERVICE_KEY))
    min_tail_df = aggregate_for_skew_join(
        valid_assignments_df, SERVICE_KEY, F.min("tail_num").alias("leader")
    )
    edges_df = valid_assignments_df.join(min_tail_df, list(SERVICE_KEY)).select(
        "tail_num", "leader"
    )

    non_roots_df = component_roots(edges_df).toDF("tail_num", "pool")
    non_root_counts_df = aggregate_for_skew_join(
        non_roots_df, ["pool"], F.count("*").alias("followers")
    )
    return (
        assignments_df.select("tail_num")
        .distinct()
        .join(non_roots_df, "tail_num", "left")
        .selectExpr("tail_num", "coalesce(pool, tail_num) AS pool")
        .join(non_root_counts_df, "pool", "left")
        .selectExpr("tail_num", "pool", "1 + coalesce(followers, 0) AS pool_size")
    )
