"""Cluster businesses into compact geographic zones with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions.geometry import point_distance
from curbledger.operators.proximity import POINT_COLUMNS
from curbledger.storage.scratch import materialize

Centroid = tuple[float, float]

# Clustering has converged once a centroid update reduces the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005
MAX_REFINEMENTS = 100


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    centroid_exprs = [
        (f"double({x!r})", f"double({y!r})") for x, y in centroids or [(0.0, 0.0)]
    ]
    candidates_sql = ", ".join(
        f"({point_distance(*POINT_COLUMNS, x, y)} AS distance, {zone} AS zone,"
        f" {x} AS centre_x, {y} AS centre_y)"
        for zone, (x, y) in enumerate(centroid_exprs)
    )
    nearest = points.selectExpr("*", f"array_min(array({candidates_sql})) AS nearest")
    return nearest.select(*points.columns, "nearest.*")


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Iterate until all clusters are non-empty and converged, which KMeans does not guarantee."""
    for _ in range(MAX_REFINEMENTS):
        cluster_stats = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("centre_x", "centre_y")
            .agg(
                expr("sum(count) AS weight"),
                expr("sum(count * x_coord) / sum(count) AS x"),
                expr("sum(count * y_coord) / sum(count) AS y"),
                expr("sum(count * distance * distance) AS cost"),
                expr("max(struct(distance, x_coord, y_coord)) AS farthest"),
            )
        )
        gain_sql = (
            f"weight * pow({point_distance('x', 'y', 'centre_x', 'centre_y')}, 2)"
        )
        clusters = cluster_stats.selectExpr("*", f"{gain_sql} AS gain").collect()
        can_improve = sum(c.gain for c in clusters) > CONVERGENCE_TOLERANCE * sum(
            c.cost for c in clusters
        )
        if len(clusters) == k and not can_improve:
            return centroids
        outliers = sorted(
            (c.farthest for c in clusters if c.farthest.distance > 0), reverse=True
        )
        centroids = [
            *((c.x, c.y) for c in clusters),
            *((x, y) for _, x, y in outliers),
        ][:k]
    raise RuntimeError(f"the zones did not settle in {MAX_REFINEMENTS} refinements")


def assign_zones(
    businesses: DataFrame, num_zones: int = 12, seed: int = 0
) -> DataFrame:
    """Return the ``zone`` and zone centroid for each business with non-null coordinates."""
    geocoded = materialize(businesses.select("business_id", *POINT_COLUMNS).na.drop())
    points = materialize(geocoded.groupBy(*POINT_COLUMNS).count())
    centroids = sorted((x, y) for x, y, _ in points.take(num_zones + 1))
    if len(centroids) > num_zones:
        vectors = VectorAssembler(
            inputCols=list(POINT_COLUMNS), outputCol="features"
        ).transform(points)
        model = KMeans(k=num_zones, weightCol="count", seed=seed, tol=10.0).fit(vectors)
        centroids = _refine_centroids(
            points, sorted(tuple(c.tolist()) for c in model.clusterCenters()), num_zones
        )
    return _assign_nearest_centroid(geocoded, centroids).drop("distance")
