"""Weighted k-means over a few numeric columns."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, floor, lit, struct

from shiplens.concurrency import run_concurrently
from shiplens.sources.scratch import checkpoint

Centroid = tuple[float, ...]


def nearest_centroid(columns: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and 1-based ``cluster``."""
    distances = [
        sum((col(name) - value) ** 2 for name, value in zip(columns, centroid))
        for centroid in centroids
    ]
    candidates = [
        struct(distance, lit(index + 1)) for index, distance in enumerate(distances)
    ]
    return array_min(
        array(*candidates).cast("array<struct<distance: double, cluster: bigint>>")
    )


def fit_k_means(
    points: DataFrame,
    columns: Sequence[str],
    weight: Column,
    k: int,
    resolution: float,
    restarts: int = 4,
) -> list[Centroid]:
    """Return ``k`` sorted centroids, or one per distinct point if fewer. No cluster is empty.

    K-means takes many iterations and can converge to a poor local optimum, so it is restarted
    several times on a grid with cell size ``resolution``, whose row count is bounded by the area
    covered. The best result is then refined on all ``points`` until every centroid is within
    ``resolution / 50`` of its cluster mean, which rarely takes more than two iterations.
    """
    weighted_means = [
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name) for name in columns
    ]
    cell = struct(*[floor(col(name) / resolution) for name in columns]).alias("cell")
    features = array_to_vector(array(*weighted_means)).alias("features")
    cells = checkpoint(
        points.groupBy(cell).agg(features, F.sum(weight).alias("weight"))
    )
    centroids = _fit_best_centroids(cells, k, resolution / 100, restarts)

    while centroids:
        clusters = (
            points.withColumn("_nearest", nearest_centroid(columns, centroids))
            .groupBy("_nearest.cluster")
            .agg(
                array(*weighted_means).alias("mean"),
                F.max(struct("_nearest.distance", *columns)).alias("farthest"),
                (F.min(struct(*columns)) < F.max(struct(*columns))).alias("can_split"),
            )
            .collect()
        )
        max_shift = max(
            math.dist(row.mean, centroids[row.cluster - 1]) for row in clusters
        )
        farthest_points = sorted(
            (row.farthest for row in clusters if row.can_split), reverse=True
        )
        reseeded_centroids = [
            point[1:] for point in farthest_points[: k - len(clusters)]
        ]
        if not reseeded_centroids and max_shift <= resolution / 50:
            return sorted(centroids[row.cluster - 1] for row in clusters)
        centroids = [tuple(row.mean) for row in clusters] + reseeded_centroids
    return []


def _fit_best_centroids(
    cells: DataFrame, k: int, tolerance: float, restarts: int
) -> list[Centroid]:
    first_cells = cells.take(k + 1)
    if len(first_cells) <= k or k == 1:
        return [tuple(cell.features.toArray().tolist()) for cell in first_cells[:k]]
    estimators = (
        KMeans(k=k, weightCol="weight", seed=seed, tol=tolerance, maxIter=100)
        for seed in range(restarts)
    )
    models = run_concurrently(
        cells.sparkSession, (partial(estimator.fit, cells) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]
