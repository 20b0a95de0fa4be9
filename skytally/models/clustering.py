"""k-means clustering that guarantees no empty clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, ...]

# k-means converges to a local optimum, so fit once per seed and keep the model with the lowest cost.
SEEDS = (17, 29)


def fit_centroids(df: DataFrame, feature_cols: Sequence[str], k: int) -> list[Centroid]:
    """Return the centroids of ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct points."""
    points = df.groupBy(*feature_cols).agg(F.count("*").alias("weight")).persist()
    try:
        first_points = points.select(*feature_cols).take(k + 1)
        if len(first_points) <= k:
            return [tuple(point) for point in first_points]
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(points)
        models = (
            KMeans(k=k, weightCol="weight", tol=1e-3, seed=seed).fit(vectors)
            for seed in SEEDS
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return _reseed_empty_clusters(
            points,
            feature_cols,
            [tuple(map(float, centroid)) for centroid in best_model.clusterCenters()],
            k,
        )
    finally:
        points.unpersist()


def nearest_centre(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``number``; ties use the lowest number."""
    distance_exprs = [
        f"struct({' + '.join(f'pow({name} - {value!r}D, 2)' for name, value in zip(feature_cols, centroid))}, {cluster_id})"
        for cluster_id, centroid in enumerate(centroids)
    ]
    return F.expr(
        f"array_min(CAST(array({', '.join(distance_exprs)}) AS array<struct<distance: double, number: int>>))"
    )


def _reseed_empty_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Reseed each empty cluster at the point farthest from its nearest centroid, which can only lower the cost."""
    while True:
        by_cluster = points.withColumn(
            "nearest", nearest_centre(feature_cols, centroids)
        ).groupBy("nearest.number")
        farthest_points = dict(
            by_cluster.agg(F.max(F.struct("nearest.distance", *feature_cols))).collect()
        )
        if len(farthest_points) == k:
            return centroids
        centroids = [
            *(centroids[cluster_id] for cluster_id in sorted(farthest_points)),
            tuple(max(farthest_points.values())[1:]),
        ]
