"""Weighted k-means over plain numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, lit

Centroid = tuple[float, ...]


def _squared_distances_sql(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> str:
    def build_distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow({feature} - ({value}D), 2)"
            for feature, value in zip(features, centroid, strict=True)
        )

    return f"array({', '.join(map(build_distance_sql, centroids))})"


def with_nearest_centroid(
    df: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Centroid],
    output_col: str,
) -> DataFrame:
    """Add the 1-based index of the nearest centroid as ``output_col``. Ties go to the lowest index."""
    if not centroids:
        return df.withColumn(output_col, lit(None).cast("int"))
    distances_df = df.withColumn(
        "to_centres", expr(_squared_distances_sql(features, centroids))
    )
    return distances_df.selectExpr(
        *df.columns,
        f"int(array_position(to_centres, array_min(to_centres))) AS {output_col}",
    )


def fit_centroids(
    df: DataFrame, features: Sequence[str], k: int, weight: Column | None = None
) -> list[Centroid]:
    """Return ``k`` sorted centroids with non-empty clusters, or fewer if there are fewer distinct feature vectors.

    ``df`` is read repeatedly, so pass a staged table.
    """
    distinct_rows = df.select(*features).distinct().limit(k + 1).collect()
    if len(distinct_rows) <= k or k == 0:
        return sorted(tuple(row) for row in distinct_rows[:k])

    weighted_df = df.select(
        *features, (lit(1) if weight is None else weight).cast("double").alias("weight")
    )
    if k == 1:
        return [
            tuple(
                weighted_df.selectExpr(
                    *(f"sum({feature} * weight) / sum(weight)" for feature in features)
                ).first()
            )
        ]
    vectors_df = weighted_df.select(
        array_to_vector(array(*features)).alias("features"), "weight"
    )
    model = KMeans(k=k, seed=0, weightCol="weight").fit(vectors_df)
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
    centroids = [tuple(centroid.tolist()) for centroid, size in clusters if size]

    # Initialisation may find too few centroids, and clusters may end up empty. Reseed each from the highest-cost row.
    while len(centroids) < k:
        by_cost_df = weighted_df.orderBy(
            expr(f"-array_min({_squared_distances_sql(features, centroids)}) * weight"),
            *features,
        )
        centroids.append(tuple(by_cost_df.select(*features).first()))
        cluster_ids = (
            with_nearest_centroid(df, features, centroids, "centre")
            .select("centre")
            .distinct()
            .collect()
        )
        centroids = [centroids[cluster_id - 1] for (cluster_id,) in sorted(cluster_ids)]
    return sorted(centroids)


def refine_centroids(
    df: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Centroid],
    k: int,
    weight: str,
    tolerance: float,
) -> list[Centroid]:
    """Run Lloyd iterations over all rows until the relative cost reduction is at most ``tolerance``.

    If there are fewer than ``k`` non-empty clusters, the missing centroids are reseeded from the highest-cost rows.
    The result is sorted. ``df`` must have distinct feature vectors, and is read once per iteration.
    """
    best_centroids, best_cost = [], math.inf
    while centroids:
        cost_df = df.withColumn(
            "cost",
            expr(
                f"{weight} * array_min({_squared_distances_sql(features, centroids)})"
            ),
        )
        means = [
            expr(f"sum({feature} * {weight}) / sum({weight})") for feature in features
        ]
        clusters = with_nearest_centroid(
            cost_df, features, centroids, "centre"
        ).groupBy("centre")
        cluster_stats = sorted(clusters.agg(F.sum("cost"), *means).collect())
        active_centroids, cost = [
            centroids[row.centre - 1] for row in cluster_stats
        ], sum(row[1] for row in cluster_stats)
        by_cost_df = (
            cost_df.filter("cost > 0")
            .orderBy(desc("cost"), *features)
            .select(*features)
        )
        if len(active_centroids) < k and cost > 0:
            centroids = active_centroids + [
                tuple(row) for row in by_cost_df.take(k - len(active_centroids))
            ]
        elif cost >= (1 - tolerance) * best_cost:
            break
        else:
            best_centroids, best_cost, centroids = (
                active_centroids,
                cost,
                [tuple(row[2:]) for row in cluster_stats],
            )
    return sorted(best_centroids)
