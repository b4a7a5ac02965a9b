"""Geospatial helpers for points, great-circle distances, bounding boxes and map grids."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_010

# Map cells are 1/128 of a degree wide, about 870 m at the equator.
CELLS_PER_DEGREE = 128


class Point(NamedTuple):
    """Names of a point's longitude and latitude columns, in degrees. Either both values are null or neither is.

    Two plain doubles keep Parquet statistics and filter pushdown working for spatial lookups.
    """

    lon: str = "lon"
    lat: str = "lat"

    def exists(self) -> Column:
        return expr(f"{self.lon} IS NOT NULL AND {self.lat} IS NOT NULL")

    def any_value(self) -> Column:
        """Return an aggregate that deterministically picks one point per group as a struct, or null if there is none."""
        return expr(
            f"min(if({self.lon} IS NULL, NULL, struct({self.lon} AS lon, {self.lat} AS lat)))"
        )


POINT = Point()


def is_finite_sql(point: Point) -> str:
    """Return a SQL predicate that checks that neither coordinate is NaN or infinite."""
    return f"abs({point.lon}) < double('inf') AND abs({point.lat}) < double('inf')"


def make_point(lon: str, lat: str) -> list[Column]:
    """Build the ``lon`` and ``lat`` columns. Both are null unless both inputs are finite."""
    is_finite = is_finite_sql(Point(lon, lat))
    return [
        expr(f"if({is_finite}, {lon}, NULL) AS lon"),
        expr(f"if({is_finite}, {lat}, NULL) AS lat"),
    ]


def distance_sql(a: Point, b: Point) -> str:
    """Return the haversine distance as a SQL expression. Out-of-range coordinates wrap around as ordinary angles."""
    haversine = (
        f"pow(sin(radians({b.lat} - ({a.lat})) / 2), 2)"
        f" + cos(radians({a.lat})) * cos(radians({b.lat})) * pow(sin(radians({b.lon} - ({a.lon})) / 2), 2)"
    )
    # least() and greatest() skip nulls, so check for null coordinates before clamping.
    any_null = " OR ".join(f"({coordinate}) IS NULL" for coordinate in (*a, *b))
    return f"if({any_null}, NULL, {2 * EARTH_RADIUS_M} * asin(sqrt(greatest(0D, least(1D, {haversine})))))"


def distance_m(a: Point, b: Point) -> Column:
    """Return the great-circle distance in metres, or null if either point is null."""
    return expr(distance_sql(a, b))


def within_distance(a: Point, b: Point, radius_m: float) -> Column:
    """Return whether two points are at most ``radius_m`` apart, or null if either point is null."""
    return expr(f"{distance_sql(a, b)} <= {radius_m}D")


@dataclass(frozen=True)
class BoundingBox:
    """A named longitude and latitude range with inclusive bounds."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float
    name: str = "the"

    def __post_init__(self) -> None:
        if self.min_lon > self.max_lon or self.min_lat > self.max_lat:
            raise ValueError(f"a minimum exceeds its maximum in {self}")

    def contains(self, point: Point = POINT) -> Column:
        return expr(self.contains_sql(point))

    def contains_sql(self, point: Point) -> str:
        return (
            f"{point.lon} >= {self.min_lon}D AND {point.lon} <= {self.max_lon}D"
            f" AND {point.lat} >= {self.min_lat}D AND {point.lat} <= {self.max_lat}D"
        )


# All valid points in the feeds fall within this bounding box.
SINGAPORE = BoundingBox(
    min_lon=103.59, max_lon=104.07, min_lat=1.13, max_lat=1.47, name="Singapore"
)


def map_cell(
    point: Point = POINT, per_degree: int = CELLS_PER_DEGREE, name: str = "cell"
) -> list[Column]:
    """Return the point's cell indices on a regular degree grid as ``<name>_x`` and ``<name>_y``."""
    return [
        expr(f"floor({point.lon} * {per_degree}) AS {name}_x"),
        expr(f"floor({point.lat} * {per_degree}) AS {name}_y"),
    ]


def map_cell_centre(per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """Return the centre of grid cell (``cell_x``, ``cell_y``) as ``lon`` and ``lat``."""
    return [
        expr(f"(cell_x + 0.5D) / {per_degree} AS lon"),
        expr(f"(cell_y + 0.5D) / {per_degree} AS lat"),
    ]


def map_tile(zoom: int, point: Point = POINT) -> list[Column]:
    """Return the point's Web Mercator tile at the given zoom level as ``tile_x`` and ``tile_y``."""
    phi = f"radians({point.lat})"
    return [
        expr(f"floor(({point.lon} + 180) / 360 * {2**zoom}) AS tile_x"),
        expr(
            f"floor((1 - ln(tan({phi}) + 1 / cos({phi})) / pi()) / 2 * {2**zoom}) AS tile_y"
        ),
    ]
