"""Approximate reports with documented error bounds, for histories too large for exact computation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hour, percentile_approx

from kerbside.datasets import DATE_COLUMN, Datasets, with_snapshot_date
from kerbside.functions.geo import POINT, map_cell
from kerbside.models import taxis
from kerbside.models.places import join_to_sites, select_distinct_points
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators import grid
from kerbside.operators.balance import broadcast_if_small
from kerbside.operators.spatial import nearest_distance, radius_counts
from kerbside.operators.staging import stage
from kerbside.sources.feeds import TAXIS

# A patch is a grid cell 1/4096 of a degree wide, about 27 m.
_PATCHES_PER_DEGREE = 4096
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of the quantile sketches is 1 / accuracy.
_QUANTILE_ACCURACY = 500
# Hash buckets per potentially frequent point; enough that collisions rarely push a bucket over the threshold.
_BUCKETS_PER_SPOT = 16


def approx_radius_counts(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    radius_m: float = 1000,
    blur_m: float = 100,
) -> DataFrame:
    """Estimate the daily number of taxi positions within ``radius_m`` of each site.

    Positions are first snapped to a grid, moving each by at most ``blur_m``, so the estimate lies
    between the exact counts for ``radius_m - blur_m`` and ``radius_m + blur_m``. Each site then joins to a few
    hundred grid points per day, regardless of the number of taxis.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)
    cell_size_m = 0.99 * 2 * blur_m / math.sqrt(3)

    def count_by_cell() -> DataFrame:
        grouped = grid.with_cell(
            with_snapshot_date(data.positions()), cell_size_m
        ).groupBy(DATE_COLUMN, "cell")
        return stage(
            grid.with_cell_centre(
                grouped.agg(expr("count(*) AS positions")), cell_size_m
            )
        )

    sites, cell_counts = data.together(data.sites, count_by_cell)
    counts = radius_counts(
        select_distinct_points(sites),
        cell_counts,
        {"taxi_sightings": radius_m},
        by=[DATE_COLUMN],
        weight="positions",
    )
    return join_to_sites(counts, sites).select(
        "location_id", DATE_COLUMN, "taxi_sightings"
    )


def approx_nearest_taxi_quantiles(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p95 distance to the nearest taxi, by location type and hour of day.

    The distances are exact; the quantiles have a rank error of about 0.2%.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, positions = data.together(data.sites, data.history)
    return (
        join_to_sites(
            nearest_distance(
                select_distinct_points(sites), positions, by=[TIME_COLUMN]
            ),
            sites,
            "location_type",
        )
        .groupBy("location_type", hour(TIME_COLUMN).alias("hour_of_day"))
        .agg(
            expr("count(*) AS observations"),
            percentile_approx("distance_m", [0.5, 0.9, 0.95], _QUANTILE_ACCURACY).alias(
                "metres"
            ),
        )
        .selectExpr(
            "* EXCEPT (metres)",
            "metres[0] AS p50_m",
            "metres[1] AS p90_m",
            "metres[2] AS p95_m",
        )
    )


def approx_feed_coverage(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct 27 m grid cells visited per feed and day. A null date rolls up all days.

    Only sketches are shuffled, and the totals are computed by merging the daily sketches.
    """
    raw = (
        Datasets(spark, raw_dir, warehouse_dir)
        .whole_feed(TAXIS)
        .filter("dataset_id IS NOT NULL")
    )
    positions = with_snapshot_date(
        taxis.positions(
            taxis.explode_taxi_positions(
                taxis.with_metadata_and_coordinates(raw), "dataset_id"
            )
        )
    )
    daily_sketches = (
        positions.select(
            "dataset_id",
            DATE_COLUMN,
            *map_cell(per_degree=_PATCHES_PER_DEGREE, name="patch"),
        )
        .groupBy("dataset_id", DATE_COLUMN)
        .agg(
            expr("count(*) AS positions"),
            expr(
                f"hll_sketch_agg(xxhash64(patch_x, patch_y), {_SKETCH_BITS}) AS sketch"
            ),
        )
    )
    return daily_sketches.groupingSets(
        [["dataset_id", DATE_COLUMN], ["dataset_id"]], "dataset_id", DATE_COLUMN
    ).agg(
        expr("sum(positions) AS positions"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS patches"),
    )


def approx_frequent_spots(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    one_in: int = 1000,
) -> DataFrame:
    """Find points that account for at least ``1 / one_in`` of all positions, such as taxi stands and stuck trackers.

    Most points occur once, so counting them all would shuffle the full history. The first pass counts hash
    buckets instead, and the second counts only points whose bucket meets the frequency threshold (Fang et al.,
    1998). There are no false negatives, and the counts are exact.
    """
    positions = Datasets(spark, raw_dir, warehouse_dir).history()
    hashed = positions.selectExpr(
        *POINT, f"pmod(xxhash64(lon, lat), {_BUCKETS_PER_SPOT * one_in}) AS bucket"
    )
    is_frequent = f"sightings * {one_in} >= {positions.count()}"
    frequent_buckets = (
        hashed.groupBy("bucket").agg(expr("count(*) AS sightings")).filter(is_frequent)
    )
    return (
        hashed.join(
            broadcast_if_small(frequent_buckets.select("bucket"), one_in),
            "bucket",
            "left_semi",
        )
        .groupBy(*POINT)
        .agg(expr("count(*) AS sightings"))
        .filter(is_frequent)
    )
