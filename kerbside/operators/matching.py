"""Greedy distance-based matching of surplus points to nearby deficit points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kerbside.functions.geo import EARTH_RADIUS_M, POINT
from kerbside.operators.balance import choose_num_partitions, union_all
from kerbside.operators.block_search import match_groups
from kerbside.operators.blocks import JoinSide
from kerbside.operators.spatial import TARGET
from kerbside.operators.staging import stage_columnar

# Groups too large for one task are partitioned into latitude strips by z coordinate, in whole metres from the
# equatorial plane. Anywhere on the globe, the z difference between two points is a lower bound on their distance.
_Z_COORDINATE_SQL = f"floor({EARTH_RADIUS_M}D * sin(radians(lat)))"

# Most groups are tiny, so they are hashed into buckets of about this many points for matching.
_POINTS_PER_BUCKET = 32_768


def match_surpluses(
    points: DataFrame, keys: Sequence[str], limit_m: float
) -> DataFrame:
    """Match points with positive ``surplus`` to points with negative ``surplus`` in each group, closest first.

    Returns a staged DataFrame with the keys, both points, ``distance_m`` and the matched ``amount``. No unmatched
    surplus remains within ``limit_m`` of a deficit. Distance ties are broken by coordinates.

    A group too large for one task is partitioned into overlapping strips. Each strip emits the matches that points
    beyond its overlap cannot affect, and the remainder is repartitioned. The result is independent of partitioning.
    """
    matches = []
    pending = JoinSide.of(points.filter("surplus != 0"), keys).split()
    while pending:
        side = pending.pop()
        if side.is_compact:
            single_strip = side.points.withColumns(
                {"strip": lit(0), "outside_m": lit(0)}
            )
            matches.append(_match_within_groups(single_strip, side.rows, keys, limit_m))
            continue
        matches.append(
            new_matches := _match_within_groups(
                _partition_into_strips(side, limit_m), side.rows, keys, limit_m
            )
        )
        # A group's closest pair is always matched, so a group with no new matches has converged.
        if not new_matches.isEmpty():
            deltas_sql = f"stack(2, lon, lat, -amount, {TARGET.lon}, {TARGET.lat}, amount) AS (lon, lat, surplus)"
            by_point = union_all(
                [side.points, new_matches.selectExpr(*keys, deltas_sql)]
            ).groupBy(*keys, *POINT)
            remaining = by_point.agg(expr("sum(surplus) AS surplus")).filter(
                "surplus != 0"
            )
            pending += JoinSide.of(stage_columnar(remaining), keys).split()
    return union_all(matches)


def _partition_into_strips(side: JoinSide, limit_m: float) -> DataFrame:
    """Assign each point to a ``strip`` and replicate it to every strip within twice the distance limit.

    ``outside_m`` is the point's distance outside the strip. Each strip thus contains all match candidates of its
    own points, plus all of their candidates. The limit is padded by one metre to allow for rounding.
    """
    keys = list(side.keys)
    parallel_keys = [*side.keys, "parallel"]
    points = side.points.withColumn("parallel", expr(_Z_COORDINATE_SQL))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("parallel")
    ) - col("count")
    assignments = (
        points.groupBy(*parallel_keys)
        .count()
        .select(
            *parallel_keys, floor(preceding_count / side.block_points).alias("strip")
        )
    )
    assignments = stage_columnar(assignments)
    strip_bounds = assignments.groupBy(*keys, "strip").agg(
        expr("min(parallel) AS south"), expr("max(parallel) AS north")
    )
    replicated = (
        assignments.drop("strip")
        .join(strip_bounds, keys or None)
        .select(
            *parallel_keys,
            "strip",
            expr("greatest(south - parallel, parallel - north, 0) AS outside_m"),
        )
        .filter(col("outside_m") <= 2 * (limit_m + 1))
    )
    return points.join(replicated, parallel_keys).drop("parallel")


def _match_within_groups(
    points: DataFrame, row_count: int, keys: Sequence[str], limit_m: float
) -> DataFrame:
    source_schema = points.select(*keys, *POINT).schema
    match_schema = StructType.fromDDL(
        f"{TARGET.lon} double, {TARGET.lat} double, distance_m double, amount bigint"
    )

    def match_bucket(table: pa.Table) -> pa.Table:
        group_ids = np.zeros(len(table), np.int64)
        for key in (*keys, "strip"):
            codes = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
            group_ids = (
                pa.array(group_ids * len(table) + codes)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        lon, lat, surplus, outside_m = (
            table[name].to_numpy() for name in ("lon", "lat", "surplus", "outside_m")
        )
        order = (lon + 1j * lat).argsort()
        coords = np.stack([lon[order], lat[order]])
        outside_m = outside_m[order]
        pairs = match_groups(
            coords, surplus[order], group_ids[order], limit_m, outside_m > limit_m + 1
        )
        # Deduplicate across overlapping strips: only the strip that owns the source point emits the pair.
        owns_source = outside_m[pairs[0]] == 0
        source, sink, distance, amount = (column[owns_source] for column in pairs)
        columns = [
            *table.select(source_schema.names).take(order[source]).columns,
            *coords.take(sink, axis=1),
            distance,
            amount,
        ]
        return pa.table(columns, names=source_schema.names + match_schema.names)

    num_partitions = choose_num_partitions(points.sparkSession, row_count)
    bucket_id = pmod(
        xxhash64(*keys, "strip"),
        lit(max(num_partitions, row_count // _POINTS_PER_BUCKET)),
    )
    buckets = (
        points.withColumn("bundle", bucket_id)
        .repartition(num_partitions, "bundle")
        .groupBy("bundle")
    )
    return stage_columnar(
        buckets.applyInArrow(
            match_bucket, StructType([*source_schema, *match_schema]).toNullable()
        )
    )
