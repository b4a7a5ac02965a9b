"""Reports on currently available taxis near each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number

from kerbside.datasets import Datasets
from kerbside.functions.geo import POINT
from kerbside.functions.text import fingerprint
from kerbside.models.places import MRT_STATION_EXIT, select_distinct_points
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import choose_num_partitions
from kerbside.operators.spatial import (
    TARGET,
    nearest_points,
    pairs_within,
    radius_counts,
    sum_weight_near_groups,
)
from kerbside.operators.staging import stage


def location_taxi_pairs(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    radius_m: float = 500,
) -> DataFrame:
    """Return all site-taxi pairs within ``radius_m`` in the latest snapshot."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, snapshot = data.together(data.sites, data.newest_snapshot)
    # Repartition for parallelism: a snapshot spans few input splits, and the join fans out each taxi to many rows.
    taxis = stage(snapshot.repartition(choose_num_partitions(spark)))
    pairs = pairs_within(sites.select("location_id", *POINT), taxis, radius_m)
    return pairs.selectExpr(
        "location_id",
        TIME_COLUMN,
        "target_lon AS lon",
        "target_lat AS lat",
        "distance_m",
    )


def nearest_taxis(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Rank each site's ``k`` nearest current taxis at any distance, breaking ties by longitude, then latitude."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, taxi_points = data.together(data.sites, data.current_spots)
    ranked = (
        nearest_points(
            select_distinct_points(sites), taxi_points.drop(TIME_COLUMN), k=k
        )
        .withColumn("copy", expr(f"explode(sequence(1, least(taxis, {k})))"))
        .withColumn(
            "taxi_rank",
            row_number().over(
                Window.partitionBy(*POINT).orderBy("distance_m", *TARGET)
            ),
        )
        .filter(f"taxi_rank <= {k}")
    )
    return sites.join(ranked, list(POINT)).selectExpr(
        "location_id",
        "taxi_rank",
        "target_lon AS lon",
        "target_lat AS lat",
        "distance_m",
    )


def station_taxi_coverage(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count current taxis within 500 m of any exit of each metro station, and find the exit with the most."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, taxi_points = data.together(
        lambda: data.sites(MRT_STATION_EXIT), data.current_spots
    )
    exits = sites.withColumn("station", fingerprint("location_name"))
    station_counts, exit_counts = data.together(
        lambda: sum_weight_near_groups(
            taxi_points.drop(TIME_COLUMN), "taxis", exits, 500, "station"
        ),
        lambda: radius_counts(
            select_distinct_points(exits),
            taxi_points,
            {"exit_taxis": 500},
            weight="taxis",
        ),
    )
    stations = (
        exits.join(exit_counts, list(POINT), "left")
        .groupBy("station", "location_name")
        .agg(
            expr("count(*) AS exits"),
            expr("min(struct(-coalesce(exit_taxis, 0) AS lack, location_id)) AS best"),
        )
    )
    return stations.join(station_counts, "station", "left").selectExpr(
        "location_name AS station_name",
        "exits",
        "coalesce(taxis, 0) AS taxis_within_500m",
        "best.location_id AS best_exit_id",
        "-best.lack AS best_exit_taxis",
    )
