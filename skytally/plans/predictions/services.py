"""Reliability profiles of scheduled services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import DEFAULT, Config
from skytally.functions.measures import all_not_null
from skytally.models.clustering import fit_centroids, nearest_centre
from skytally.plans.views import filter_in_scope
from skytally.schema import SERVICE_KEY
from skytally.sources.tables import read_table
from skytally.sources.workspace import checkpoint

MIN_FLIGHTS = 10
OUTCOMES = {
    "on_time_share": "arr_delay_new < 15",
    "late_share": "arr_delay_new >= 15 AND arr_delay_new < 60",
    "very_late_share": "arr_delay_new >= 60",
    "no_arrival_share": "arr_delay_new IS NULL",
}


def service_delay_clusters(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT, num_clusters: int = 5
) -> DataFrame:
    """Cluster services with at least ten flights by outcome shares. Cluster 0 has the highest on-time share."""
    services = checkpoint(
        filter_in_scope(read_table(spark, data_dir, "flights"), config)
        .where(all_not_null(*SERVICE_KEY))
        .groupBy(*SERVICE_KEY)
        .agg(
            F.count("*").alias("flights"),
            *(
                F.expr(f"count_if({condition}) / count(*) AS {name}")
                for name, condition in OUTCOMES.items()
            ),
        )
        .where(F.col("flights") >= MIN_FLIGHTS)
    )
    centroids = sorted(
        fit_centroids(services, list(OUTCOMES), num_clusters), reverse=True
    )
    return services.withColumn(
        "cluster_id", nearest_centre(list(OUTCOMES), centroids)["number"]
    )
