"""Views for inspecting the taxi rows, places and intermediate metrics used by the main report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from kerbside.datasets import DATE_COLUMN, Datasets, with_snapshot_date
from kerbside.functions.geo import POINT, SINGAPORE
from kerbside.functions.numbers import percentage
from kerbside.models.places import join_to_sites, select_distinct_points
from kerbside.models.proximity import PLACE_KEY, TAXI_RADII_M, in_report_order
from kerbside.models.taxis import HEALTHY, TIME_COLUMN
from kerbside.operators.spatial import nearest_distance, radius_counts
from kerbside.operators.staging import stage_columnar


def reported_counts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each document's reported taxi count and status, with chart-friendly column names."""
    metadata = Datasets(spark, raw_dir, warehouse_dir).table(
        "taxi_availability_metadata"
    )
    return metadata.selectExpr(
        f"{TIME_COLUMN} AS reported_at",
        "taxi_count AS free_taxis",
        "api_status AS feed_status",
    )


def document_health_flags(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return 0/1 flags per taxi document for a healthy status and a zero taxi count. Null inputs give 0."""
    return (
        Datasets(spark, raw_dir, warehouse_dir)
        .table("taxi_availability_metadata")
        .selectExpr(
            TIME_COLUMN,
            f"if(api_status = '{HEALTHY}', 1, 0) AS is_healthy",
            "if(taxi_count = 0, 1, 0) AS is_empty",
        )
    )


def newest_times(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show the latest document timestamp and the latest timestamp with taxi rows, which the report uses."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    latest_snapshot_ts = data.newest_snapshot().agg(F.max(TIME_COLUMN)).scalar()
    latest_document = data.table("taxi_availability_metadata").agg(
        F.max(TIME_COLUMN).alias("newest_document")
    )
    return latest_document.withColumn("newest_snapshot", latest_snapshot_ts)


def newest_taxi_rows(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the report's input taxi rows, including those without coordinates."""
    return Datasets(spark, raw_dir, warehouse_dir).newest_snapshot()


def positions_in_singapore(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Filter the position history to the Singapore bounding box."""
    return (
        Datasets(spark, raw_dir, warehouse_dir).positions().filter(SINGAPORE.contains())
    )


def snapshot_extents(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each snapshot's bounding box. Swapped or zeroed coordinates inflate it."""
    positions = Datasets(spark, raw_dir, warehouse_dir).positions()
    bounds = [
        expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in POINT
        for agg_func in ("min", "max")
    ]
    return positions.groupBy(TIME_COLUMN).agg(*bounds)


def _count_taxi_rows(taxis: DataFrame, key: str) -> DataFrame:
    return taxis.groupBy(key).agg(
        expr("count(*) AS taxi_rows"),
        count_if(POINT.exists()).alias("with_point"),
        count_if(SINGAPORE.contains()).alias("in_singapore"),
    )


def snapshot_tallies(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count taxi rows per snapshot: in total, with coordinates, and inside Singapore."""
    return _count_taxi_rows(
        Datasets(spark, raw_dir, warehouse_dir).table("taxi_availability"), TIME_COLUMN
    )


def daily_point_quality(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the daily percentage of taxi rows with coordinates, and of points inside Singapore."""
    taxis = with_snapshot_date(
        Datasets(spark, raw_dir, warehouse_dir).table("taxi_availability")
    )
    return _count_taxi_rows(taxis, DATE_COLUMN).select(
        DATE_COLUMN,
        percentage("with_point", "taxi_rows", 2).alias("pct_with_point"),
        percentage("in_singapore", "with_point", 2).alias("pct_in_singapore"),
    )


def place_multiplicities(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count location rows per place key. The report's taxi counts are multiplied by this fan-out factor."""
    locations = Datasets(spark, raw_dir, warehouse_dir).table("all_locations")
    return locations.groupBy(*PLACE_KEY).agg(expr("count(*) AS location_rows"))


def place_markers(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the report's representative point for each place, always the westernmost if there are several."""
    locations = Datasets(spark, raw_dir, warehouse_dir).table("all_locations")
    return (
        locations.groupBy(*PLACE_KEY)
        .agg(POINT.any_value().alias("point"))
        .select(*PLACE_KEY, "point.*")
    )


def site_taxi_counts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count current taxis around each site. Unlike in the report, duplicate locations do not inflate the counts."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, taxi_points = data.together(data.sites, data.current_spots)
    counts = radius_counts(
        select_distinct_points(sites), taxi_points, TAXI_RADII_M, weight="taxis"
    )
    site_cols = ["location_id", "location_type", "location_name"]
    return (
        sites.join(counts, list(POINT), "left")
        .select(*site_cols, *TAXI_RADII_M)
        .fillna(0)
    )


def best_served_sites(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return :func:`site_taxi_counts` in the report's sort order, for easy comparison."""
    return in_report_order(site_taxi_counts(spark, raw_dir, warehouse_dir))


def site_nearest_taxi(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the distance from each site to the nearest current taxi, with no distance limit."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, taxi_points = data.together(data.sites, data.current_spots)
    return join_to_sites(
        nearest_distance(select_distinct_points(sites), taxi_points.select(*POINT)),
        sites,
    ).select("location_id", "distance_m")


def site_closest_approach(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each site's minimum distance to any historical taxi position. Large values suggest bad coordinates."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, historical_points = data.together(
        data.sites, lambda: stage_columnar(select_distinct_points(data.positions()))
    )
    return join_to_sites(
        nearest_distance(select_distinct_points(sites), historical_points), sites
    ).select("location_id", "distance_m")


def locations_with_supply(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join report rows to sites on location id, adding the number of source rows that share the id."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    sites, report = data.together(
        data.sites, lambda: data.table("taxi_counts_by_location")
    )
    return report.join(
        sites.select("location_id", "source_rows"), "location_id"
    ).select(
        "location_id", "location_name", "address", "source_rows", "taxis_within_500m"
    )
