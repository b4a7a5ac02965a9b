"""Taxi availability tables.

The first feature of a taxi document lists one fleet's available taxis at one timestamp; later features are ignored.
Taxis have no id, so rows are not deduplicated: identical coordinates count as separate taxis.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, hour, isnull

from kerbside.functions.clock import parse_wall_clock, wall_clock_literal
from kerbside.functions.geo import POINT, BoundingBox, Point, is_finite_sql, make_point
from kerbside.functions.numbers import parse_integer
from kerbside.operators.balance import repartition_if_needed
from kerbside.operators.latest import (
    RECENT_TIMESTAMP_COUNT,
    filter_latest,
    filter_latest_valid,
)
from kerbside.operators.staging import stage
from kerbside.sources.documents import explode_once, with_first_feature

TIME_COLUMN = "timestamp_sgt"
POLL_INTERVAL = timedelta(minutes=1)
HEALTHY = "healthy"

_PROPERTIES_SCHEMA = "properties: struct<timestamp: string, taxi_count: string, api_info: struct<status: string>>"
_GEOMETRY_SCHEMA = "geometry: struct<coordinates: array<array<double>>>"


def _metadata_columns() -> list[Column]:
    return [
        parse_wall_clock("feature.properties.timestamp").alias(TIME_COLUMN),
        parse_integer("feature.properties.taxi_count").alias("taxi_count"),
        expr("feature.properties.api_info.status AS api_status"),
    ]


def with_metadata(raw: DataFrame) -> DataFrame:
    """Add each document's ``timestamp_sgt``, reported ``taxi_count`` and ``api_status`` without parsing coordinates."""
    return with_first_feature(raw, f"struct<{_PROPERTIES_SCHEMA}>").select(
        *raw.columns, *_metadata_columns()
    )


def with_metadata_and_coordinates(raw: DataFrame) -> DataFrame:
    """Add the :func:`with_metadata` columns and the ``coordinates`` array."""
    parsed = with_first_feature(
        raw, f"struct<{_PROPERTIES_SCHEMA}, {_GEOMETRY_SCHEMA}>"
    )
    return parsed.select(
        *raw.columns, *_metadata_columns(), "feature.geometry.coordinates"
    )


def count_valid_points(bbox: BoundingBox | None = None) -> Column:
    """Count the valid points in ``coordinates``, optionally restricted to a bounding box."""
    point = Point("get(element, 0)", "get(element, 1)")
    predicate = bbox.contains_sql(point) if bbox else is_finite_sql(point)
    return expr(
        f"bigint(coalesce(array_size(filter(coordinates, element -> {predicate})), 0))"
    )


def explode_taxi_positions(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``coordinates`` into one row per taxi, keeping rows with a null timestamp or point."""
    exploded = documents.select(
        *passthrough_cols, TIME_COLUMN, explode_once("coordinates").alias("element")
    )
    return exploded.select(
        *passthrough_cols,
        TIME_COLUMN,
        *make_point("get(element, 0)", "get(element, 1)"),
    )


def taxi_availability(raw: DataFrame) -> DataFrame:
    """Build the silver table with one row per reported taxi per fetch."""
    return explode_taxi_positions(with_metadata_and_coordinates(raw.select("data")))


def taxi_availability_metadata(raw: DataFrame) -> DataFrame:
    """Build the silver metadata table, with one row per raw row and nulls for unparseable fields."""
    return with_metadata(raw.select("data")).drop("data")


def taxi_counts(metadata: DataFrame) -> DataFrame:
    """Build the gold table of each document's reported taxi count, which may differ from its number of points."""
    return metadata.select(TIME_COLUMN, "taxi_count")


def positions(taxis: DataFrame) -> DataFrame:
    """Filter to taxi rows with both a timestamp and coordinates. Each distinct timestamp is a snapshot."""
    return taxis.filter(f"{TIME_COLUMN} IS NOT NULL").filter(POINT.exists())


def count_snapshots(positions: DataFrame) -> int:
    return positions.select(TIME_COLUMN).distinct().count()


def count_taxis_per_snapshot(positions: DataFrame) -> DataFrame:
    """Return one row per snapshot with its taxi count in ``taxis``."""
    return positions.groupBy(TIME_COLUMN).agg(expr("count(*) AS taxis"))


def count_snapshots_by_hour_of_day(positions: DataFrame) -> DataFrame:
    """Count ``snapshots`` per ``hour_of_day`` across all dates. Hours with no snapshots are omitted."""
    snapshots = positions.select(TIME_COLUMN).distinct()
    return snapshots.groupBy(hour(TIME_COLUMN).alias("hour_of_day")).agg(
        expr("count(*) AS snapshots")
    )


def newest_snapshot(raw: DataFrame) -> DataFrame:
    """Return the :func:`taxi_availability` rows at the latest timestamp without exploding the full history.

    A metadata-only pass finds the latest document timestamps and when they were first fetched. Only fetches from
    then on are exploded, falling back to the full history if none of those timestamps has a taxi.
    """
    recent_timestamps = (
        with_metadata(repartition_if_needed(raw.select("retrieved_at", "data")))
        .groupBy(TIME_COLUMN)
        .agg(F.min("retrieved_at").alias("first_fetch"))
        .orderBy(desc(TIME_COLUMN))
        .limit(RECENT_TIMESTAMP_COUNT)
    )
    min_timestamp, min_retrieved_at = recent_timestamps.agg(
        F.min(TIME_COLUMN), F.min("first_fetch")
    ).first()
    recent_fetches = raw.filter(
        isnull("retrieved_at")
        | (col("retrieved_at") >= wall_clock_literal(min_retrieved_at))
    )
    taxis = stage(
        taxi_availability(recent_fetches).filter(
            col(TIME_COLUMN) >= wall_clock_literal(min_timestamp)
        )
    )
    return (
        stage(filter_latest(taxi_availability(raw), TIME_COLUMN))
        if taxis.isEmpty()
        else filter_latest(taxis, TIME_COLUMN)
    )


def get_latest_fetch(raw: DataFrame) -> DataFrame:
    """Return the taxi rows from the latest non-empty fetch, regardless of its document timestamps."""
    return taxi_availability(
        filter_latest_valid(
            raw,
            "retrieved_at",
            lambda df: with_metadata_and_coordinates(df).filter(
                "array_size(coordinates) > 0"
            ),
        )
    )
