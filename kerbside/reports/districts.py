"""Taxi supply by district, region and weather forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from kerbside.datasets import DATE_COLUMN, Datasets, with_snapshot_date
from kerbside.functions.geo import POINT
from kerbside.functions.numbers import percentage
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import cross_join_lookup
from kerbside.operators.periods import join_periods
from kerbside.operators.polygons import AreaLookup
from kerbside.operators.staging import stage


def count_taxis_by_district(positions: DataFrame, lookup: AreaLookup) -> DataFrame:
    """Count ``taxis`` per snapshot and non-empty district. Taxis outside all districts get a null ``district_id``."""
    return (
        lookup.locate(positions)
        .groupBy(TIME_COLUMN, "district_id")
        .agg(expr("count(*) AS taxis"))
    )


def with_empty_districts(counts: DataFrame, districts: DataFrame) -> DataFrame:
    """Zero-fill districts missing from :func:`count_taxis_by_district` and add each snapshot's total as ``fleet``."""
    fleet_sizes = counts.groupBy(TIME_COLUMN).agg(expr("sum(taxis) AS fleet"))
    snapshot_districts = cross_join_lookup(fleet_sizes, districts.select("district_id"))
    return snapshot_districts.join(counts, [TIME_COLUMN, "district_id"], "left").fillna(
        0, "taxis"
    )


def district_supply(data: Datasets, lookup: AreaLookup | None = None) -> DataFrame:
    """Return ``taxis`` per district and snapshot, including zero counts, with the snapshot's total as ``fleet``."""
    counts = count_taxis_by_district(data.positions(), lookup or data.district_lookup())
    return with_empty_districts(stage(counts), data.districts)


def taxi_availability_by_district(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the count and percentage of available taxis in each district at each snapshot."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    report = (
        district_supply(data)
        .join(data.districts, "district_id")
        .withColumn("pct_of_fleet", percentage("taxis", "fleet"))
        .select(
            TIME_COLUMN,
            "district_id",
            "district_name",
            "region_name",
            "taxis",
            "pct_of_fleet",
        )
    )
    return data.publish("taxi_availability_by_district", report)


def taxi_availability_by_region(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily supply and taxis per site by region. Rows with a null region roll up all districts."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    lookup, sites = data.together(data.district_lookup, data.sites)
    # Emit each district twice: once for its region and once for the citywide rollup.
    district_regions = data.districts.selectExpr(
        "district_id", "explode(array(region_name, NULL)) AS region_name"
    )
    sites_per_district = (
        lookup.locate(sites.select(*POINT))
        .groupBy("district_id")
        .agg(expr("count(*) AS sites"))
    )
    supply = (
        district_supply(data, lookup)
        .join(
            district_regions.join(sites_per_district, "district_id", "left"),
            "district_id",
        )
        .groupBy(TIME_COLUMN, "region_name")
        .agg(expr("sum(taxis) AS taxis"), expr("coalesce(sum(sites), 0) AS sites"))
    )
    report = (
        with_snapshot_date(supply)
        .groupBy(DATE_COLUMN, "region_name")
        .agg(
            expr("avg(taxis) AS avg_taxis"),
            expr("min(taxis) AS min_taxis"),
            expr("max(taxis) AS peak_taxis"),
            expr(f"min_by({TIME_COLUMN}, struct(-taxis, {TIME_COLUMN})) AS peak_time"),
            expr("max(sites) AS sites"),
        )
        .withColumn("taxis_per_site", try_divide("avg_taxis", "sites"))
    )
    return data.publish("taxi_availability_by_region", report)


def taxi_supply_by_weather(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each district's mean supply under each forecast with its overall mean.

    When forecast periods overlap, a snapshot is matched to the one with the latest ``valid_from``.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)
    areas = data.districts.selectExpr("district_id", "district_name AS area")
    supply, forecasts = data.together(
        lambda: stage(district_supply(data)),
        lambda: stage(data.table("weather_forecasts").join(areas, "area")),
    )
    district_window = Window.partitionBy("district_id")
    overall_mean = F.sum("taxis").over(district_window) / F.sum("snapshots").over(
        district_window
    )
    return (
        join_periods(supply, TIME_COLUMN, forecasts, ["district_id"])
        .groupBy("district_id", TIME_COLUMN, "taxis")
        .agg(expr("max_by(forecast, valid_from) AS forecast"))
        .groupBy("district_id", "forecast")
        .agg(expr("count(*) AS snapshots"), expr("sum(taxis) AS taxis"))
        .withColumn("avg_taxis", expr("taxis / snapshots"))
        .withColumn("supply_ratio", try_divide("avg_taxis", overall_mean))
        .drop("taxis")
    )
