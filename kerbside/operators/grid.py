"""The grid that turns spatial searches into equi-joins.

Points are placed in space, as metres from the Earth's centre, and space is cut into cubes (the cell method of
Bentley, Stanat and Williams, 1977). A straight line is never longer than the great circle, so the cubes around
a point hold everything within a distance of it. Poles, the antimeridian and coordinates out of range need no
special case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from kerbside.functions.geo import EARTH_RADIUS_M

# One cube of this side holds the globe. With the smallest side, three indexes just fit one 64-bit key.
GLOBE_CELL_SIZE_M = 2**24
MIN_CELL_SIZE_M = 8
_INDEX_BITS = 21

# Added to every reach, so that floating-point error cannot lose a match.
TOLERANCE_M = 1e-6

_OCCUPANCY_SAMPLE_ROWS = 100_000

_CARTESIAN_EXPRS = {
    "x": f"{EARTH_RADIUS_M} * cos(radians(lat)) * cos(radians(lon))",
    "y": f"{EARTH_RADIUS_M} * cos(radians(lat)) * sin(radians(lon))",
    "z": f"{EARTH_RADIUS_M} * sin(radians(lat))",
}
_AXES = tuple(_CARTESIAN_EXPRS)


def with_cell(points: DataFrame, side: float) -> DataFrame:
    """Add ``cell``, the key of the cube that holds each point."""
    return points.selectExpr(
        "*",
        f"{_key([_cell_index_sql(place, side) for place in _CARTESIAN_EXPRS.values()])} AS cell",
    )


def explode_covering_cells(points: DataFrame, reach_m: float, side: float) -> DataFrame:
    """One row per point and ``cell`` that can hold something in reach: at most 8 if the side is over twice that."""
    cubes = _with_cartesian(points)
    padded = f"{reach_m + TOLERANCE_M}D"
    for axis in _AXES:
        span = f"sequence({_cell_index_sql(f'{axis} - {padded}', side)}, {_cell_index_sql(f'{axis} + {padded}', side)})"
        cubes = cubes.selectExpr("*", f"explode({span}) AS index_{axis}")
    return cubes.selectExpr(
        *points.columns, f"{_key([f'index_{axis}' for axis in _AXES])} AS cell"
    )


def with_cell_centre(cells: DataFrame, side: float) -> DataFrame:
    """Add the ``lon`` and ``lat`` beneath the middle of each ``cell``."""
    x, y, z = (
        f"((shiftright(cell, {_INDEX_BITS * place}) & {2**_INDEX_BITS - 1}) + 0.5D) * {side}D - {GLOBE_CELL_SIZE_M // 2}"
        for place in range(3)
    )
    return cells.selectExpr(
        "*",
        f"degrees(atan2({y}, {x})) AS lon",
        f"degrees(atan2({z}, hypot({x}, {y}))) AS lat",
    )


def estimate_cell_occupancy(
    points: DataFrame, rows: int, sides: Sequence[float], groups: Sequence[str] = ()
) -> dict[float, float]:
    """For each cube side, with how many points of its group the average point shares a cube.

    It is estimated from the collisions in a sample, and only steers how fine a grid gets, never a result.
    """
    fraction = min(1.0, _OCCUPANCY_SAMPLE_ROWS / max(rows, 1))
    by_level = (
        _with_cartesian(points.sample(fraction, seed=0))
        .select(
            "*", posexplode(lit([float(side) for side in sides])).alias("level", "side")
        )
        .groupBy(*groups, "level", *(expr(f"floor({axis} / side)") for axis in _AXES))
        .agg(expr("count(*) AS sampled"))
        .groupBy("level")
        .agg(expr("sum(sampled * (sampled - 1)) / sum(sampled)"))
    )
    companions = dict(by_level.collect())
    return {
        side: companions.get(level, 0) / fraction for level, side in enumerate(sides)
    }


def _with_cartesian(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*", *(f"{place} AS {axis}" for axis, place in _CARTESIAN_EXPRS.items())
    )


def _cell_index_sql(coordinate: str, side: float) -> str:
    return f"floor(({coordinate} + {GLOBE_CELL_SIZE_M // 2}) * {1 / side}D)"


def _key(indexes: Sequence[str]) -> str:
    packed = " | ".join(
        f"shiftleft({index}, {_INDEX_BITS * place})"
        for place, index in enumerate(indexes)
    )
    # A key that cannot be null spares each join a null filter, which would compute it a second time.
    return f"coalesce({packed}, -1L)"
