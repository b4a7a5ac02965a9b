"""Planning reports: taxi stand placement and dispatch zone clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from kerbside.datasets import Datasets
from kerbside.functions.geo import POINT, SINGAPORE, Point, map_cell, within_distance
from kerbside.operators.kmeans import fit_centroids, refine_centroids
from kerbside.operators.spatial import (
    TARGET,
    nearest_distance,
    nearest_points,
    radius_counts,
)
from kerbside.operators.staging import create_small_dataframe, stage, stage_columnar
from kerbside.reports.service import SERVICE_RADIUS_M

# Initial centroids are fitted on grid cells of about 200 m, so the cost is independent of data volume.
_SEED_CELLS_PER_DEGREE = 512
# Centroids are then refined on all positions until the relative improvement falls below this tolerance.
_CONVERGENCE_TOLERANCE = 0.02


def taxi_stand_placement(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    stands: int = 10,
    reach_m: float = 1000,
) -> DataFrame:
    """Select sites for new taxi stands by greedy maximum coverage of the sites with no taxi nearby."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, taxi_points = data.together(data.sites, data.current_spots)
    site_points = stage(
        sites.groupBy(*POINT).agg(
            expr("min(location_id) AS location_id"), expr("count(*) AS sites")
        )
    )
    covered_points = nearest_distance(
        site_points.select(*POINT), taxi_points, limit_m=SERVICE_RADIUS_M
    ).dropna()
    uncovered_points = stage(
        site_points.join(covered_points, list(POINT), "left_anti").select(
            *POINT, "sites"
        )
    )
    num_uncovered = uncovered_points.agg(F.sum("sites")).first()[0] or 0

    placements = []
    while num_uncovered and len(placements) < stands:
        gains = radius_counts(
            site_points.drop("sites"),
            uncovered_points,
            {"gain": reach_m},
            weight="sites",
        )
        best = gains.orderBy(desc("gain"), "location_id").first()
        num_uncovered -= best.gain
        placements.append(
            (len(placements) + 1, best.location_id, best.gain, num_uncovered)
        )
        uncovered_points = uncovered_points.filter(
            ~within_distance(Point(f"{best.lon}D", f"{best.lat}D"), POINT, reach_m)
        )
    return create_small_dataframe(
        spark,
        placements,
        "pick_order int, location_id string, newly_covered bigint, still_uncovered bigint",
    )


def taxi_zone_centres(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster taxi positions inside Singapore into dispatch zones using k-means, with k set to the district count."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    positions = data.positions().filter(SINGAPORE.contains())
    taxi_points, num_zones = data.together(
        lambda: stage_columnar(
            positions.groupBy(*POINT).agg(expr("count(*) AS taxis"))
        ),
        data.districts.count,
    )
    seed_cells = stage(
        taxi_points.groupBy(*map_cell(per_degree=_SEED_CELLS_PER_DEGREE)).agg(
            *(expr(f"sum({axis} * taxis) / sum(taxis) AS {axis}") for axis in POINT),
            expr("sum(taxis) AS taxis"),
        )
    )
    # This close to the equator, degrees of longitude and latitude differ in length by at most 0.04%.
    initial_centroids = fit_centroids(seed_cells, POINT, num_zones, col("taxis"))
    centroids = refine_centroids(
        taxi_points,
        POINT,
        initial_centroids,
        num_zones,
        "taxis",
        _CONVERGENCE_TOLERANCE,
    )
    zone_rows = [
        (zone_id, *centroid) for zone_id, centroid in enumerate(centroids, start=1)
    ]
    return (
        nearest_points(
            taxi_points,
            create_small_dataframe(
                spark, zone_rows, "zone_id int, lon double, lat double"
            ),
        )
        .groupBy("zone_id", col(TARGET.lon).alias("lon"), col(TARGET.lat).alias("lat"))
        .agg(
            expr("sum(taxis) AS positions"),
            expr(
                "sqrt(sum(taxis * distance_m * distance_m) / sum(taxis)) AS rms_distance_m"
            ),
        )
    )
