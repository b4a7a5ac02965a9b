"""Clustering reports for taxis, locations and grid cells."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from kerbside.datasets import Datasets
from kerbside.functions.geo import POINT, map_cell
from kerbside.models.places import MRT_STATION_EXIT
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import union_all, with_group_aggregates
from kerbside.operators.components import cluster_by_distance
from kerbside.operators.kmeans import fit_centroids, with_nearest_centroid
from kerbside.operators.spatial import groups_within, radius_counts
from kerbside.operators.staging import stage

# A core point's neighbourhood must meet both a minimum taxi count and a minimum share of all current taxis.
MIN_CORE_TAXIS = 4
CORE_SHARE_DENOMINATOR = 500

_HOURS_PER_DAYPART = 4


def taxi_hotspot_clusters(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    reach_m: float = 200,
) -> DataFrame:
    """Find dense, arbitrarily shaped clusters of current taxis using DBSCAN (Ester et al., 1996).

    Every point is ``core``, ``border`` or ``noise``. A cluster is labelled with its westernmost core point,
    and a border point within ``reach_m`` of several clusters is assigned to the one with the smallest label.
    """
    points_df = (
        Datasets(spark, raw_dir, warehouse_dir).current_spots().drop(TIME_COLUMN)
    )
    core_threshold = max(
        MIN_CORE_TAXIS,
        math.ceil(
            (points_df.agg(F.sum("taxis")).first()[0] or 0) / CORE_SHARE_DENOMINATOR
        ),
    )
    density_df = radius_counts(
        points_df.select(*POINT), points_df, {"in_reach": reach_m}, weight="taxis"
    )
    classified_df = stage(
        points_df.join(density_df, list(POINT)).selectExpr(
            *points_df.columns, f"in_reach >= {core_threshold} AS is_core"
        )
    )

    core_df = stage(
        cluster_by_distance(classified_df.filter("is_core").select(*POINT), reach_m)
    )
    border_df = groups_within(
        classified_df.filter("NOT is_core").select(*POINT), core_df, reach_m, "group"
    )
    members_df = stage(
        union_all([core_df.withColumn("core", struct(*POINT)), border_df])
    )
    labels_df = (
        with_group_aggregates(
            members_df, ["group"], "min(core) AS label", spread_by=POINT
        )
        .groupBy(*POINT)
        .agg(F.min("label").alias("label"))
    )
    return classified_df.join(labels_df, list(POINT), "left").selectExpr(
        *POINT,
        "taxis",
        "CASE WHEN is_core THEN 'core' WHEN label IS NOT NULL THEN 'border' ELSE 'noise' END AS role",
        "label.lon AS cluster_lon",
        "label.lat AS cluster_lat",
    )


def walkable_location_clusters(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    walk_m: float = 300,
) -> DataFrame:
    """Link sites within ``walk_m`` into connected components, each labelled with its smallest location ID."""
    sites_df = (
        Datasets(spark, raw_dir, warehouse_dir)
        .sites()
        .select("location_id", "location_type", *POINT)
    )
    clustered_df = with_group_aggregates(
        cluster_by_distance(sites_df, walk_m),
        ["group"],
        "min(location_id) AS cluster_id",
        "count(*) AS cluster_size",
        f"bool_or(location_type = '{MRT_STATION_EXIT}') AS has_mrt_exit",
        spread_by=["location_id"],
    )
    return clustered_df.drop("group", *POINT)


def area_supply_segments(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 4,
    min_positions: int = 20,
) -> DataFrame:
    """Segment grid cells with k-means, based on how their taxi positions are distributed across six dayparts."""
    share_columns = {
        f"share_{hour:02d}": hour for hour in range(0, 24, _HOURS_PER_DAYPART)
    }
    profiles_df = stage(
        Datasets(spark, raw_dir, warehouse_dir)
        .positions()
        .select(
            *map_cell(),
            expr(
                f"hour({TIME_COLUMN}) div {_HOURS_PER_DAYPART} * {_HOURS_PER_DAYPART} AS part"
            ),
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            expr("count(*) AS positions"),
            *(
                expr(f"count_if(part = {hour}) / count(*) AS {name}")
                for name, hour in share_columns.items()
            ),
        )
        .filter(f"positions >= {min_positions}")
    )
    return with_nearest_centroid(
        profiles_df,
        list(share_columns),
        fit_centroids(profiles_df, list(share_columns), segments),
        "segment",
    )
