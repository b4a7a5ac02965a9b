"""Spark SQL registration of the distance functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kerbside.functions.bands import DistanceBands
from kerbside.functions.geo import Point, distance_sql


def register_functions(spark: SparkSession, bands: DistanceBands | None = None) -> None:
    """Register ``distance_m``, ``within_distance`` and ``distance_category`` in the session.

    They are SQL functions, which Spark inlines into the calling query.
    """
    point_params = "lon_a DOUBLE, lat_a DOUBLE, lon_b DOUBLE, lat_b DOUBLE"
    distance = distance_sql(Point("lon_a", "lat_a"), Point("lon_b", "lat_b"))
    category = (bands or DistanceBands()).category_sql("metres")
    for definition in (
        f"distance_m({point_params}) RETURNS DOUBLE RETURN {distance}",
        f"within_distance({point_params}, metres DOUBLE) RETURNS BOOLEAN RETURN {distance} <= metres",
        f"distance_category(metres DOUBLE) RETURNS STRING RETURN {category}",
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
