"""Historical reports on taxi availability near each site."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, hour, lit, row_number

from kerbside.datasets import DATE_COLUMN, Datasets, with_snapshot_date
from kerbside.functions.bands import DEFAULT_LABELS, DEFAULT_THRESHOLDS, DistanceBands
from kerbside.functions.geo import POINT
from kerbside.functions.numbers import percentage
from kerbside.models.places import (
    LOCATION_TYPES,
    Reloads,
    join_to_sites,
    select_distinct_points,
)
from kerbside.models.proximity import TAXI_RADII_M
from kerbside.models.taxis import (
    TIME_COLUMN,
    count_snapshots,
    count_taxis_per_snapshot,
    count_snapshots_by_hour_of_day,
)
from kerbside.operators.balance import (
    skew_join,
    cross_join_lookup,
    lookup_join,
    union_all,
)
from kerbside.operators.periods import asof_join
from kerbside.operators.spatial import (
    counts_and_nearest,
    radius_counts,
    radius_totals,
    with_nearest,
)
from kerbside.operators.staging import stage, stage_columnar
from kerbside.operators.timeline import with_preceding_total


def trailing_window(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    hours: float = 24,
) -> DataFrame:
    """Return nearby taxi counts and the nearest taxi's distance per site and snapshot in the last ``hours`` of data."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, recent_positions = data.together(
        data.sites, lambda: data.recent_positions(timedelta(hours=hours))
    )
    return (
        join_to_sites(
            counts_and_nearest(
                select_distinct_points(sites),
                recent_positions,
                TAXI_RADII_M,
                by=[TIME_COLUMN],
            ),
            sites,
        )
        .join(count_taxis_per_snapshot(recent_positions), TIME_COLUMN)
        .select(TIME_COLUMN, "location_id", *TAXI_RADII_M, "distance_m", "taxis")
        .withColumnsRenamed(
            {"distance_m": "distance_to_nearest_taxi_m", "taxis": "total_taxis"}
        )
    )


def get_reloads_asof(snapshots: DataFrame, reloads: Reloads) -> DataFrame:
    """Join each snapshot and location type to the latest reload at or before the snapshot time, if any."""
    snapshot_types = snapshots.withColumn(
        "location_type", explode(lit(list(LOCATION_TYPES)))
    )
    return asof_join(
        snapshot_types, TIME_COLUMN, reloads.times, "reload_time", ["location_type"]
    )


def asof_snapshot_join(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each snapshot to the location reloads in effect as of its timestamp."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    snapshots, reloads = data.together(
        lambda: stage(count_taxis_per_snapshot(data.positions())), data.reloads
    )
    return get_reloads_asof(snapshots, reloads).selectExpr(
        TIME_COLUMN,
        "location_type",
        "reload_time",
        "coalesce(locations, 0) AS locations",
        "taxis",
    )


def taxi_counts_by_location_asof(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish nearby taxi counts per site and snapshot, using each site's coordinates as of that snapshot."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    positions, reloads = data.together(data.history, data.reloads)
    reload_keys = ["location_type", "reload_time"]
    month = expr(f"trunc(date({TIME_COLUMN}), 'month') AS month")
    effective_reloads = stage(
        get_reloads_asof(
            stage(positions.select(TIME_COLUMN).distinct()), reloads
        ).select(TIME_COLUMN, *reload_keys)
    )
    sites = reloads.sites.select(*reload_keys, "location_id", *POINT)

    # Few sites move between reloads, so run the radius search once per point for each month in which it is active.
    active_sites = sites.join(
        effective_reloads.select(*reload_keys, month).distinct(), reload_keys
    )
    points = stage(active_sites.select("month", "location_type", *POINT).distinct())
    counts = radius_counts(
        points,
        positions.select("*", month),
        TAXI_RADII_M,
        on=["month"],
        by=[TIME_COLUMN],
    )

    # For the same reason, deduplicate each site by point, with a bitmask of the reloads that place it there. This
    # lookup is about the size of one reload, so it can be broadcast to the counts, which are as large as the report.
    reload_number = row_number().over(
        Window.partitionBy("location_type").orderBy("reload_time")
    )
    numbered_reloads = (
        effective_reloads.select(*reload_keys)
        .dropna()
        .distinct()
        .withColumn("number", reload_number)
    )
    reload_bits = stage(
        numbered_reloads.selectExpr(
            *reload_keys, "number div 64 AS word", "number % 64 AS bit"
        )
    )
    bitmask_keys = ["location_type", "word", *POINT]
    site_bitmasks = skew_join(sites, reload_bits, reload_keys).groupBy(
        *bitmask_keys, "location_id"
    )
    site_bitmasks = stage(
        site_bitmasks.agg(expr("bit_or(shiftleft(1L, bit)) AS reloads"))
    )
    counts_with_reloads = skew_join(
        counts,
        skew_join(effective_reloads, reload_bits, reload_keys),
        [TIME_COLUMN, "location_type"],
    )
    site_counts = skew_join(counts_with_reloads, site_bitmasks, bitmask_keys).filter(
        "bit_get(reloads, bit) = 1"
    )

    # Sort by location_id so that it compresses well; otherwise it takes more space than the rest of the row.
    report = site_counts.select(
        TIME_COLUMN, "location_id", "reload_time", *TAXI_RADII_M
    ).sortWithinPartitions("location_id")
    return data.publish("taxi_counts_by_location_asof", report)


def location_hourly_profile(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the mean, minimum and maximum number of taxis within 500 m of each site, by hour of day."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, positions = data.together(data.sites, data.history)
    positions_with_hour = positions.withColumn("hour_of_day", hour(TIME_COLUMN))
    nearby_totals = radius_totals(
        select_distinct_points(sites),
        positions_with_hour,
        {"taxis": 500},
        over=TIME_COLUMN,
        by=["hour_of_day"],
    )
    profiles = (
        cross_join_lookup(
            select_distinct_points(sites), count_snapshots_by_hour_of_day(positions), 24
        )
        .join(nearby_totals, [*POINT, "hour_of_day"], "left")
        .fillna(0)
        .selectExpr(
            *POINT,
            "hour_of_day",
            "snapshots",
            "taxis_total / snapshots AS avg_taxis",
            "if(taxis_hits = snapshots, taxis_least, 0) AS min_taxis",
            "taxis_most AS max_taxis",
        )
    )
    return join_to_sites(profiles, sites).select(
        "location_id", *profiles.drop(*POINT).columns
    )


def location_popularity_ranking(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a ranking of sites per location type by total taxi sightings within 100 m. Ties share a rank."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, positions = data.together(data.sites, data.history)
    nearby_totals, num_snapshots, num_sites = data.together(
        lambda: radius_totals(
            select_distinct_points(sites), positions, {"taxis": 100}, over=TIME_COLUMN
        ),
        lambda: count_snapshots(positions),
        sites.count,
    )
    site_stats = stage(
        lookup_join(sites, num_sites, nearby_totals, POINT).selectExpr(
            "location_id",
            "location_type",
            "location_name",
            "coalesce(taxis_total, 0) AS taxi_sightings",
            "coalesce(taxis_hits, 0) AS snapshots_with_taxi",
            f"try_divide(coalesce(taxis_total, 0), {num_snapshots}) AS avg_taxis",
        )
    )
    # Rank the distinct scores in buckets of 1000 to avoid sorting an entire location type in a single task.
    scores = with_preceding_total(
        site_stats.groupBy("location_type", "taxi_sightings").agg(
            expr("count(*) AS sites")
        ),
        "sites_ahead",
        "sites",
        order="-taxi_sightings",
        bucket="-taxi_sightings div 1000",
        within=["location_type"],
    )
    ranked = lookup_join(
        site_stats, num_sites, scores, ["location_type", "taxi_sightings"]
    )
    report = ranked.selectExpr(
        *site_stats.columns, "sites_ahead + 1 AS popularity_rank"
    )
    return data.publish("location_popularity_ranking", report)


def taxi_catchments(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    reach_m: float = 1000,
) -> DataFrame:
    """Aggregate positions by nearest site within ``reach_m``. Unmatched positions get a null ``location_id``."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, taxi_points = data.together(
        data.sites,
        lambda: stage_columnar(
            data.positions().groupBy(*POINT, TIME_COLUMN).agg(expr("count(*) AS taxis"))
        ),
    )
    deduplicated_sites = stage(
        sites.groupBy(*POINT).agg(F.min("location_id").alias("location_id"))
    )
    catchment_totals = (
        with_nearest(
            taxi_points, deduplicated_sites.select("location_id", *POINT), reach_m
        )
        .groupBy("location_id", TIME_COLUMN)
        .agg(expr("sum(taxis) AS taxis"), expr("sum(taxis * distance_m) AS metres"))
        .groupBy("location_id")
        .agg(
            expr("sum(taxis) AS positions"),
            expr("count(*) AS snapshots"),
            expr("sum(metres) AS metres"),
        )
    )
    unmatched_placeholder = spark.range(1).selectExpr("string(NULL) AS location_id")
    return (
        union_all(
            [
                sites.select("location_id", "location_type"),
                unmatched_placeholder,
                catchment_totals,
            ]
        )
        .groupBy("location_id")
        .agg(
            expr("max(location_type) AS location_type"),
            expr("coalesce(sum(positions), 0) AS positions"),
            expr("coalesce(sum(snapshots), 0) AS snapshots"),
            expr("sum(metres) / sum(positions) AS avg_distance_m"),
        )
    )


def distance_category(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    labels: Sequence[str] = DEFAULT_LABELS,
) -> DataFrame:
    """Count each day's taxi rows by band of distance to the nearest metro exit.

    Rows without coordinates fall in the farthest band, and rows without a timestamp are grouped under a null date.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)
    bands = DistanceBands(thresholds, labels)
    taxi_points, exits = data.together(
        lambda: stage_columnar(
            with_snapshot_date(data.table("taxi_availability"))
            .groupBy(*POINT, DATE_COLUMN)
            .agg(expr("count(*) AS taxis"))
        ),
        lambda: stage(select_distinct_points(data.table("mrt_station_exits"))),
    )
    return (
        with_nearest(taxi_points, exits, bands.reach_m)
        .groupBy(DATE_COLUMN, bands.category("distance_m").alias("category"))
        .agg(expr("sum(taxis) AS taxis"))
        .withColumn(
            "pct_of_day",
            percentage("taxis", f"sum(taxis) OVER (PARTITION BY {DATE_COLUMN})"),
        )
    )
