"""Map datasets: heatmap tiles, GeoJSON exports, bounding-box lookups and sampled snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hour

from kerbside.datasets import DATE_COLUMN, Datasets, with_snapshot_date
from kerbside.functions.geo import POINT, SINGAPORE, BoundingBox, map_tile
from kerbside.models.catalog import MODELS
from kerbside.models.taxis import TIME_COLUMN, count_snapshots_by_hour_of_day
from kerbside.operators.sampling import sample_per_group
from kerbside.sources.geojson import read_features, write_features
from kerbside.sources.warehouse import EXPORTS, SILVER, Warehouse

CITY_CENTRE = BoundingBox(
    min_lon=103.82, max_lon=103.87, min_lat=1.28, max_lat=1.32, name="city centre"
)

_CLUSTERED_HISTORY = "taxi_history_by_area"
_STRIPS_PER_DEGREE = 64


def taxi_heatmap_tiles(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    min_zoom: int = 11,
    max_zoom: int = 16,
) -> DataFrame:
    """Publish counts of positions inside Singapore per map tile and hour of day, partitioned by zoom level.

    Positions are counted once, at ``max_zoom``; lower zoom levels are rolled up from those tiles.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)
    positions = data.history()
    max_zoom_counts = (
        positions.filter(SINGAPORE.contains())
        .groupBy(*map_tile(max_zoom), hour(TIME_COLUMN).alias("hour_of_day"))
        .agg(expr("count(*) AS positions"))
    )
    ancestor_tile = {
        axis: expr(f"shiftright({axis}, {max_zoom} - zoom)")
        for axis in ("tile_x", "tile_y")
    }
    tiles = (
        max_zoom_counts.withColumn(
            "zoom", expr(f"explode(sequence({min_zoom}, {max_zoom}))")
        )
        .withColumns(ancestor_tile)
        .groupBy("zoom", "tile_x", "tile_y", "hour_of_day")
        .agg(expr("sum(positions) AS positions"))
        .join(count_snapshots_by_hour_of_day(positions), "hour_of_day")
        .selectExpr(
            "zoom",
            "tile_x",
            "tile_y",
            "hour_of_day",
            "positions",
            "positions / snapshots AS avg_taxis",
        )
    )
    return data.publish("taxi_heatmap_tiles", tiles, "zoom")


def write_history_by_area(warehouse: Warehouse, taxis: DataFrame) -> None:
    """Write taxi rows partitioned by date and sorted by latitude strip, then longitude.

    Each Parquet page then covers a small bounding box, so its min/max statistics enable data skipping.
    """
    lat_strip = expr(f"floor(lat * {_STRIPS_PER_DEGREE})")
    rebalanced = (
        with_snapshot_date(taxis)
        .withColumn("strip", lat_strip)
        .hint("rebalance", DATE_COLUMN, "strip")
    )
    clustered = rebalanced.sortWithinPartitions(DATE_COLUMN, "strip", "lon").drop(
        "strip"
    )
    warehouse.write(SILVER, _CLUSTERED_HISTORY, clustered, [DATE_COLUMN])


def read_history_by_area(
    warehouse: Warehouse, box: BoundingBox, day: date | None = None
) -> DataFrame:
    """Read the output of :func:`write_history_by_area`, filtered to ``box`` and ``day`` (the latest by default)."""
    days = [day] if day else warehouse.dates(SILVER, _CLUSTERED_HISTORY)[-1:]
    history = warehouse.read(
        SILVER,
        _CLUSTERED_HISTORY,
        f"{MODELS['taxi_availability'].schema}, {DATE_COLUMN} date",
    )
    return history.filter(col(DATE_COLUMN).isin(days) & box.contains()).drop(
        DATE_COLUMN
    )


def taxi_history_area_lookup(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    box: BoundingBox = CITY_CENTRE,
    day: date | None = None,
) -> DataFrame:
    """Write the taxi history clustered by date and location, then return the taxis in a bounding box on one day."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    write_history_by_area(data.warehouse, data.table("taxi_availability"))
    return read_history_by_area(data.warehouse, box, day)


def proximity_geojson_export(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the proximity report as line-delimited GeoJSON, partitioned by location type, and read it back."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    features = data.table("taxi_counts_by_location").selectExpr(
        "location_id",
        "location_name",
        "location_type",
        "taxis_within_500m",
        "nearest_taxi_distance_category",
        f"concat(replace(left(string({TIME_COLUMN}), 19), ' ', 'T'), '+08:00') AS observed_at",
        *POINT,
    )
    path = data.warehouse.path(EXPORTS, "taxi_counts_by_location")
    write_features(features, path, partition_by=["location_type"])
    return read_features(spark, path, features.drop(*POINT).schema)


def taxi_map_sample(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, size: int = 50
) -> DataFrame:
    """Sample each snapshot uniformly for map animation. ``weight`` is the number of taxis each row represents."""
    return sample_per_group(
        Datasets(spark, raw_dir, warehouse_dir).positions(), [TIME_COLUMN], size
    )
