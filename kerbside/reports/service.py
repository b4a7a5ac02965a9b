"""Taxi availability and service level reports by site and area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, row_number

from kerbside.datasets import Datasets
from kerbside.functions.clock import hour_start
from kerbside.functions.geo import POINT, map_cell, map_cell_centre
from kerbside.functions.numbers import percentage
from kerbside.models.places import (
    HAWKER_CENTRE,
    LOCATION_TYPES,
    MRT_STATION_EXIT,
    TOURIST_ATTRACTION,
    join_to_sites,
    filter_by_type,
    select_distinct_points,
)
from kerbside.models.proximity import MRT_BANDS, TAXI_BANDS
from kerbside.models.taxis import POLL_INTERVAL, TIME_COLUMN, count_snapshots
from kerbside.operators.balance import skew_join, cross_join_lookup, lookup_join
from kerbside.operators.spatial import nearest_distance, radius_totals
from kerbside.operators.staging import stage
from kerbside.operators.timeline import Timeline, with_session_id

# A site counts as served when an available taxi is within this many metres.
SERVICE_RADIUS_M = 500
_SERVICE_LEVELS_M = {"served_100m": 100, "served_500m": 500, "served_1km": 1000}


def accessibility_scores(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish an accessibility score from 0 to 100 for each hawker centre and tourist attraction.

    A site earns one point per distance band containing its nearest taxi (averaged over all snapshots) and one
    per band containing its nearest MRT exit. Taxi and MRT access each make up half of the score.
    """
    datasets = Datasets(spark, raw_dir, warehouse_dir)
    sites, positions = datasets.together(datasets.sites, datasets.history)
    target_sites = filter_by_type(sites, HAWKER_CENTRE, TOURIST_ATTRACTION)
    bands = {
        f"band_{index}": radius_m
        for index, radius_m in enumerate(TAXI_BANDS.thresholds)
    }
    taxi_hits, exit_distances, snapshot_count, site_count = datasets.together(
        lambda: radius_totals(
            select_distinct_points(target_sites), positions, bands, over=TIME_COLUMN
        ),
        lambda: nearest_distance(
            select_distinct_points(target_sites),
            select_distinct_points(filter_by_type(sites, MRT_STATION_EXIT)),
            limit_m=MRT_BANDS.reach_m,
        ),
        lambda: count_snapshots(positions),
        sites.count,
    )
    total_hits_sql = " + ".join(f"{band}_hits" for band in bands)
    score_sql = f"50 * taxi_points / {len(TAXI_BANDS.thresholds)} + 50 * mrt_points / {len(MRT_BANDS.thresholds)}"
    report = (
        lookup_join(
            target_sites,
            site_count,
            taxi_hits.join(exit_distances, list(POINT), "full"),
            POINT,
        )
        .select(
            "location_id",
            "location_type",
            expr(
                f"coalesce(try_divide({total_hits_sql}, {snapshot_count}), 0) AS taxi_points"
            ),
            MRT_BANDS.points("distance_m").alias("mrt_points"),
        )
        .withColumn("score", expr(score_sql))
    )
    return datasets.publish("accessibility_scores", report)


def service_level_by_location_type(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish how often sites had a taxi within 100 m, 500 m and 1 km, by location type and hour."""
    datasets = Datasets(spark, raw_dir, warehouse_dir)
    sites, positions = datasets.together(datasets.sites, datasets.history)
    positions_with_hour = positions.withColumn("hour_start", hour_start(TIME_COLUMN))
    group_keys = ["location_type", "hour_start"]
    taxi_hits = radius_totals(
        select_distinct_points(sites),
        positions_with_hour,
        _SERVICE_LEVELS_M,
        over=TIME_COLUMN,
        by=["hour_start"],
    )
    served_counts = (
        skew_join(
            taxi_hits,
            sites.groupBy("location_type", *POINT).agg(expr("count(*) AS sites")),
            POINT,
        )
        .groupBy(*group_keys)
        .agg(
            *(expr(f"sum(sites * {name}_hits) AS {name}") for name in _SERVICE_LEVELS_M)
        )
    )
    snapshots_per_hour = positions_with_hour.groupBy("hour_start").agg(
        count_distinct(TIME_COLUMN).alias("snapshots")
    )
    report = (
        cross_join_lookup(
            snapshots_per_hour,
            sites.groupBy("location_type").agg(expr("count(*) AS sites")),
            len(LOCATION_TYPES),
        )
        .join(served_counts, group_keys, "left")
        .selectExpr(
            *group_keys, "sites * snapshots AS observations", *_SERVICE_LEVELS_M
        )
        .fillna(0)
        .withColumn("pct_served_500m", percentage("served_500m", "observations"))
    )
    return datasets.publish("service_level_by_location_type", report)


def underserved_areas(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the grid cells that contain sites and whose centre is served in fewer than half of all snapshots."""
    datasets = Datasets(spark, raw_dir, warehouse_dir)
    sites, positions = datasets.together(datasets.sites, datasets.history)
    cells = stage(
        sites.groupBy(*map_cell())
        .agg(expr("count(*) AS sites"))
        .select("*", *map_cell_centre())
    )
    taxi_hits, exit_distances, snapshot_count = datasets.together(
        lambda: radius_totals(
            cells.select(*POINT),
            positions,
            {"served": SERVICE_RADIUS_M},
            over=TIME_COLUMN,
        ),
        lambda: nearest_distance(
            cells.select(*POINT),
            select_distinct_points(filter_by_type(sites, MRT_STATION_EXIT)),
        ),
        lambda: count_snapshots(positions),
    )
    report = (
        cells.join(taxi_hits, list(POINT), "left")
        .withColumns(
            {
                "served_snapshots": expr("coalesce(served_hits, 0)"),
                "snapshots": lit(snapshot_count),
            }
        )
        .filter("2 * served_snapshots < snapshots")
        .join(exit_distances, list(POINT), "left")
        .withColumn("pct_served", percentage("served_snapshots", "snapshots"))
        .selectExpr(
            "cell_x",
            "cell_y",
            "sites",
            "served_snapshots",
            "pct_served",
            "distance_m AS nearest_exit_m",
        )
    )
    return datasets.publish("underserved_areas", report)


def location_dry_spells(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    min_snapshots: int = 3,
) -> DataFrame:
    """Find runs of consecutive snapshots in which a site was unserved. A nearby taxi or a data gap ends a run."""
    datasets = Datasets(spark, raw_dir, warehouse_dir)
    sites, positions = datasets.together(datasets.sites, datasets.history)
    taxi_distances, timeline = datasets.together(
        lambda: nearest_distance(
            select_distinct_points(sites),
            positions,
            limit_m=SERVICE_RADIUS_M,
            by=[TIME_COLUMN],
        ),
        lambda: Timeline(positions, TIME_COLUMN),
    )
    unserved_snapshots = timeline.with_tick(taxi_distances.filter("distance_m IS NULL"))
    unserved_runs = (
        with_session_id(unserved_snapshots, POINT, TIME_COLUMN, POLL_INTERVAL)
        .withColumn(
            "served_before",
            col("tick")
            - row_number().over(Window.partitionBy(*POINT).orderBy(TIME_COLUMN)),
        )
        .groupBy(*POINT, "run", "served_before")
        .agg(
            F.min(TIME_COLUMN).alias("spell_start"),
            F.max(TIME_COLUMN).alias("spell_end"),
            expr("count(*) AS snapshots"),
            expr(f"max(tick) = {timeline.length - 1} AS is_ongoing"),
        )
        .filter(f"snapshots >= {min_snapshots}")
    )
    return join_to_sites(unserved_runs, sites).select(
        "location_id", "spell_start", "spell_end", "snapshots", "is_ongoing"
    )
