"""Point-in-polygon lookups against GeoJSON MultiPolygons."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.geo import Point, is_finite_sql
from kerbside.operators.balance import broadcast_if_small
from kerbside.operators.staging import stage
from kerbside.sources.documents import with_json_fields

# Target number of raster cells for an average-sized polygon.
_CELLS_PER_POLYGON = 1024

# Positive if the point is to the left of edge e, and zero if it is collinear.
_CROSS_PRODUCT = "(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
_ON_EDGE = (
    f"{_CROSS_PRODUCT} = 0 AND {{x}} >= least(e.x1, e.x2) AND {{x}} <= greatest(e.x1, e.x2)"
    " AND {y} >= least(e.y1, e.y2) AND {y} <= greatest(e.y1, e.y2)"
)
_CROSSES_EASTWARD_RAY = (
    f"(e.y1 > {{y}}) != (e.y2 > {{y}}) AND ({_CROSS_PRODUCT} > 0) = (e.y2 > e.y1)"
)


def _point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Build a ray-casting (even-odd rule) SQL predicate. Points on an edge count as inside."""
    crossings = f"size(filter({edges}, e -> {_CROSSES_EASTWARD_RAY.format(x=x, y=y)}))"
    return f"({crossings} % 2 = 1 OR exists({edges}, e -> {_ON_EDGE.format(x=x, y=y)}))"


class AreaLookup:
    """Finds the area containing a point with a single equi-join against a raster of the areas.

    Edges are straight in longitude and latitude and count as inside; holes do not. Overlaps resolve to the smallest
    key, and a malformed boundary matches no points. Most raster cells lie entirely inside one area and need no
    geometry test. The others store only the edges that a ray cast from the cell can cross.
    """

    def __init__(self, areas: DataFrame, key: str, boundary: str) -> None:
        self._key = key
        edges = stage(
            _extract_edges(areas.selectExpr(f"{key} AS area", f"{boundary} AS data"))
        )
        self._per_degree = _choose_resolution(edges)
        raster = stage(_raster(edges, self._per_degree))
        entry_count_sql = "1 + coalesce(aggregate(candidates, 0, (total, c) -> total + coalesce(array_size(c.edges), 1)), 0)"
        self._raster = broadcast_if_small(
            raster, raster.agg(expr(f"sum({entry_count_sql})")).first()[0] or 0
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the key of the area containing each point, or null if there is none."""
        points_with_cell = points.selectExpr(
            "*",
            f"floor(lon * {self._per_degree}D) AS square_x",
            f"floor(lat * {self._per_degree}D) AS square_y",
        )
        containing_areas_sql = f"filter(candidates, c -> c.edges IS NULL OR {_point_in_polygon_sql('c.edges', 'lon', 'lat')})"
        return points_with_cell.join(
            self._raster, ["square_x", "square_y"], "left"
        ).selectExpr(
            *points.columns,
            f"coalesce(sure_area, get({containing_areas_sql}, 0).area) AS {self._key}",
        )


def _extract_edges(areas: DataFrame) -> DataFrame:
    """Return one row per polygon edge ``e``, skipping malformed boundaries and closing any open rings."""
    parsed = with_json_fields(
        areas, polygons=("coordinates", "array<array<array<array<double>>>>")
    )
    is_finite = is_finite_sql(Point("get(v, 0)", "get(v, 1)"))
    next_vertex = "ring[(i + 1) % size(ring)]"
    edge_sql = f"named_struct('x1', v[0], 'y1', v[1], 'x2', {next_vertex}[0], 'y2', {next_vertex}[1])"
    return (
        parsed.selectExpr("area", "polygons")
        .selectExpr(
            "area",
            f"posexplode(if(forall(flatten(flatten(polygons)), v -> {is_finite}), polygons, NULL))",
        )
        .selectExpr("area", "pos AS polygon", "explode(col) AS ring")
        .selectExpr(
            "area", "polygon", f"explode(transform(ring, (v, i) -> {edge_sql})) AS e"
        )
    )


def _choose_resolution(edges: DataFrame) -> float:
    """Return the number of cells per degree, rounded to a power of two so that scaling a coordinate is exact."""
    extent_sql = "(max(e.x1) - min(e.x1) + max(e.y1) - min(e.y1)) / 2"
    extents = edges.groupBy("area", "polygon").agg(expr(f"{extent_sql} AS extent"))
    rms_extent = extents.agg(expr("sqrt(avg(extent * extent))")).first()[0] or 1.0
    return 2.0 ** round(math.log2(math.sqrt(_CELLS_PER_POLYGON) / rms_extent))


def _raster(edges: DataFrame, cells_per_degree: float) -> DataFrame:
    """Return one row per cell that intersects an area, with either its ``sure_area`` or its ``candidates``."""

    def cell_index_sql(bound_func: str, axis: str) -> str:
        return f"floor({bound_func}(e.{axis}1, e.{axis}2) * {cells_per_degree}D)"

    scanlines = (
        edges.selectExpr(
            "*",
            f"explode(sequence({cell_index_sql('least', 'y')}, {cell_index_sql('greatest', 'y')})) AS square_y",
        )
        .repartition(edges.sparkSession.sparkContext.defaultParallelism, "square_y")
        .groupBy("square_y", "area", "polygon")
        .agg(
            expr("collect_list(e) AS edges"),
            expr(
                f"sequence(min({cell_index_sql('least', 'x')}), max({cell_index_sql('greatest', 'x')})) AS span"
            ),
        )
    )
    is_centre_inside = _point_in_polygon_sql(
        "edges",
        f"((square_x + 0.5D) / {cells_per_degree}D)",
        f"((square_y + 0.5D) / {cells_per_degree}D)",
    )
    cells = (
        scanlines.selectExpr("area", "edges", "square_y", "explode(span) AS square_x")
        .withColumn(
            "edges",
            expr(f"filter(edges, e -> {cell_index_sql('greatest', 'x')} >= square_x)"),
        )
        .withColumn(
            "on_border",
            expr(f"exists(edges, e -> {cell_index_sql('least', 'x')} <= square_x)"),
        )
        .filter(f"on_border OR {is_centre_inside}")
    )
    candidates_sql = (
        "array_sort(collect_list(struct(area, if(on_border, edges, NULL) AS edges)))"
    )
    return (
        cells.groupBy("square_x", "square_y")
        .agg(expr(f"{candidates_sql} AS listed"))
        .selectExpr(
            "square_x",
            "square_y",
            "if(listed[0].edges IS NULL, listed[0].area, NULL) AS sure_area",
            "if(listed[0].edges IS NULL, NULL, listed) AS candidates",
        )
    )
