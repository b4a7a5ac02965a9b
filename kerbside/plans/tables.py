"""Jobs that rebuild and overwrite a single table, or return a view over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.datasets import Datasets
from kerbside.models import places, proximity, taxis
from kerbside.models.catalog import MODELS, SILVER_TABLES, all_upstream
from kerbside.plans.layers import run_in_dependency_order
from kerbside.sources import feeds
from kerbside.streaming.tables import refresh


def taxi_availability(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of reported taxi positions across all fetches."""
    return Datasets(spark, raw_dir, warehouse_dir).build("taxi_availability")


def taxi_availability_metadata(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of each taxi document's timestamp, reported count and feed status."""
    return Datasets(spark, raw_dir, warehouse_dir).build("taxi_availability_metadata")


def hawker_centres(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the hawker centres table from the latest valid reload."""
    return Datasets(spark, raw_dir, warehouse_dir).build("hawker_centres")


def mrt_station_exits(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the MRT station exits table from the latest valid reload."""
    return Datasets(spark, raw_dir, warehouse_dir).build("mrt_station_exits")


def tourist_attractions(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the tourist attractions table from the latest valid reload."""
    return Datasets(spark, raw_dir, warehouse_dir).build("tourist_attractions")


def all_locations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a single table of all three location types, with hashed IDs."""
    return Datasets(spark, raw_dir, warehouse_dir).build("all_locations")


def weather_forecasts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of two-hour forecasts per area, keeping the latest version of each."""
    return Datasets(spark, raw_dir, warehouse_dir).build("weather_forecasts")


def taxi_counts(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    refresh_silver: bool = True,
) -> DataFrame:
    """Build the time series of reported taxi counts."""
    return _build_report(
        Datasets(spark, raw_dir, warehouse_dir), "taxi_counts", refresh_silver
    )


def taxi_counts_by_location(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    refresh_silver: bool = True,
) -> DataFrame:
    """Build the main report: available taxis near each location in the latest snapshot."""
    report_df = _build_report(
        Datasets(spark, raw_dir, warehouse_dir),
        "taxi_counts_by_location",
        refresh_silver,
    )
    return proximity.in_report_order(report_df)


def tourist_attractions_proximity(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    refresh_silver: bool = True,
) -> DataFrame:
    """Build the report of each attraction's nearest MRT exit and hawker centre."""
    return _build_report(
        Datasets(spark, raw_dir, warehouse_dir),
        "tourist_attractions_proximity",
        refresh_silver,
    )


def _build_report(data: Datasets, name: str, refresh_silver: bool) -> DataFrame:
    """Build a gold table, optionally refreshing its stored upstream silver tables (streaming or batch) first."""

    def refresh_table(table: str) -> None:
        if data.warehouse.is_streamed(MODELS[table].layer, table):
            refresh(data, table)
        elif data.is_stored(table):
            data.build(table)

    if refresh_silver:
        list(
            run_in_dependency_order(
                data.spark,
                [table for table in SILVER_TABLES if table in all_upstream(name)],
                refresh_table,
            )
        )
    return data.build(name)


def hawker_taxi_ranking(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank hawker centres by available taxis within 500 m in the latest snapshot."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    locations_df, snapshot_df = data.together(data.locations, data.newest_snapshot)
    return proximity.hawker_taxi_ranking(
        locations_df, proximity.taxi_counts_by_location(locations_df, snapshot_df)
    )


def unique_locations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated locations (sites): one valid row per location ID."""
    return places.unique_locations(
        Datasets(spark, raw_dir, warehouse_dir).table("all_locations")
    )


def taxi_availability_latest_fetch(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the taxis from the latest fetch, for a live map."""
    return taxis.get_latest_fetch(
        Datasets(spark, raw_dir, warehouse_dir).raw(feeds.TAXIS)
    )
