"""Exact radius and nearest-neighbour spatial joins for any distance and point density.

Probes are the query points and targets are the points searched. Both need ``lon`` and ``lat``; rows without
coordinates never match. The ``on`` columns are equi-join keys. Each probe gets a separate result for each value of
the targets' ``by`` columns, such as each snapshot. All other column names must differ between the two sides.

Probes must be distinct rows, and both sides should contain only numbers and ids: join wider attributes back on the
coordinates afterwards. Both inputs are read more than once, so pass stored or staged tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, rank, struct
from pyspark.sql.types import StructType

from kerbside.functions.geo import POINT, Point, distance_m
from kerbside.operators import grid
from kerbside.operators.balance import (
    skew_join,
    broadcast_if_small,
    cross_join_lookup,
    repartition_if_needed,
    choose_num_partitions,
    union_all,
)
from kerbside.operators.block_search import (
    count_within,
    compute_group_coverage,
    nearest_distances,
    nearest_pairs,
)
from kerbside.operators.blocks import (
    PartialAggregation,
    Grid,
    JoinSide,
    choose_grid,
    coordinates,
    search_blocks,
)
from kerbside.operators.staging import stage
from kerbside.session import run_concurrently

TARGET = Point("target_lon", "target_lat")

# Minimum factor by which the radius grows between passes of an unbounded search.
_RADIUS_GROWTH_FACTOR = 8


def pairs_within(
    probes: DataFrame, targets: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return all probe-target pairs at most ``radius_m`` apart, using an equi-join on grid cells.

    The result has the columns of both sides, the target's coordinates as ``target_lon`` and ``target_lat``, and
    ``distance_m``.
    """
    cell_size_m = _cell_size_for_radius(radius_m)
    probe_cells = grid.explode_covering_cells(probes, radius_m, cell_size_m)
    target_cells = _as_target(
        grid.with_cell(
            repartition_if_needed(targets).where(POINT.exists()), cell_size_m
        )
    )
    return (
        skew_join(
            target_cells, probe_cells, [*on, "cell"], narrow_rows=8 * probes.count()
        )
        .withColumn("distance_m", distance_m(POINT, TARGET))
        .where(f"distance_m <= {radius_m}D")
        .drop("cell")
    )


def groups_within(
    probes: DataFrame, targets: DataFrame, radius_m: float, group_col: str
) -> DataFrame:
    """Return one row per probe and target group that has at least one member within the radius."""
    cell_size_m = _cell_size_for_radius(radius_m)
    group_cells = (
        grid.with_cell(targets, cell_size_m).select("cell", group_col).distinct()
    )
    candidates = (
        grid.explode_covering_cells(probes, radius_m, cell_size_m)
        .join(group_cells, "cell")
        .drop("cell")
        .distinct()
    )
    distances = nearest_distance(
        stage(candidates), targets, limit_m=radius_m, on=[group_col]
    )
    return distances.where("distance_m IS NOT NULL").drop("distance_m")


def radius_counts(
    probes: DataFrame,
    targets: DataFrame,
    radii_m: Mapping[str, float],
    *,
    on: Sequence[str] = (),
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the targets within each named radius, per probe and target group, including zero counts.

    If ``weight`` is given, each target is weighted by that column.
    """
    return _compute_proximity(probes, targets, radii_m, None, on, by, weight)


def radius_totals(
    probes: DataFrame,
    targets: DataFrame,
    radii_m: Mapping[str, float],
    *,
    over: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate :func:`radius_counts` across ``over``, such as all snapshots, without materialising each count.

    For each named radius, ``<name>_total`` is the sum of the counts, ``<name>_hits`` is the number of non-zero
    counts, and ``<name>_least`` and ``<name>_most`` are the minimum and maximum non-zero counts. A probe has a row
    for a ``by`` group only if at least one of its counts in that group is non-zero.
    """
    radii = list(radii_m.values())
    names = list(radii_m)
    keys = [over, *by]
    metrics = {"total": "sum", "hits": "sum", "least": "min", "most": "max"}
    aggregations = {
        f"{name}_{metric}": agg_func
        for name in names
        for metric, agg_func in metrics.items()
    }
    result_schema = StructType.fromDDL(
        ", ".join(f"{column} bigint" for column in aggregations)
    )

    def search(
        probe_block: pa.StructArray, target_block: pa.StructArray
    ) -> tuple[np.ndarray, list[pa.Array]]:
        weights = target_block.field("weight").to_numpy()
        counts = count_within(
            coordinates(probe_block), coordinates(target_block), weights, radii
        )
        probe_indices = np.flatnonzero(counts.any(axis=0))
        columns = []
        for count in counts[:, probe_indices]:
            columns += [
                pa.array(count),
                pa.array(np.sign(count)),
                *[pa.array(count, mask=count == 0)] * 2,
            ]
        return probe_indices, columns

    probe_side, target_side = _build_join_sides(
        probes, (), targets.selectExpr(*keys, *POINT, "1L AS weight"), keys
    )

    def compute_partial_totals(target_split: JoinSide) -> DataFrame:
        if target_split.is_compact:
            return search_blocks(
                probe_side,
                target_split,
                None,
                search,
                result_schema,
                PartialAggregation(over, aggregations),
            )
        # A group spanning several blocks yields partial counts, which must be summed before computing hits, min and max.
        target_split = replace(
            target_split,
            points=target_split.points.groupBy(*keys, *POINT).agg(
                expr("sum(weight) AS weight")
            ),
        )
        partial_counts = search_blocks(
            probe_side,
            target_split,
            _choose_grid_for_limit(probe_side, target_split, max(radii)),
            search,
            result_schema,
        )
        metric_templates = {
            "total": "{}",
            "hits": "least({}, 1)",
            "least": "nullif({}, 0)",
            "most": "nullif({}, 0)",
        }
        columns = [
            f"{metric_templates[metric].format(f'sum({name}_total)')} AS {name}_{metric}"
            for name in names
            for metric in metrics
        ]
        return (
            partial_counts.groupBy(*keys, *probes.columns)
            .agg(*map(expr, columns))
            .drop(over)
        )

    totals = union_all(map(compute_partial_totals, target_side.split())).groupBy(
        *by, *probes.columns
    )
    return totals.agg(
        *(
            expr(f"{agg_func}({column}) AS {column}")
            for column, agg_func in aggregations.items()
        )
    )


def count_groups_within(
    probes: DataFrame, targets: DataFrame, radius_m: float, group_col: str
) -> DataFrame:
    """Count the distinct ``groups`` with a target within the radius of each probe, omitting unmatched probes."""
    partial_sums = _aggregate_group_coverage(
        probes.withColumn("weight", lit(1)),
        targets,
        radius_m,
        group_col,
        per_group=False,
    )
    return partial_sums.groupBy(*probes.columns).agg(expr("sum(reached) AS groups"))


def sum_weight_near_groups(
    probes: DataFrame, weight: str, targets: DataFrame, radius_m: float, group_col: str
) -> DataFrame:
    """Sum the ``weight`` of the probes within the radius of any target in each group, omitting unmatched groups."""
    partial_sums = _aggregate_group_coverage(
        probes.withColumnRenamed(weight, "weight"),
        targets,
        radius_m,
        group_col,
        per_group=True,
    )
    return partial_sums.groupBy(group_col).agg(F.sum("reached").alias(weight))


def _aggregate_group_coverage(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    group_col: str,
    per_group: bool,
) -> DataFrame:
    """Compute partial sums, per group or per probe, over the probe-group pairs within the radius.

    A group's targets are co-located in one block, so each pair occurs once and can be aggregated locally. Pairs are
    materialised only for the few groups that are too large for one block.
    """
    members = stage(targets.select(group_col, *POINT).dropna().distinct())
    probe_side, target_side = _build_join_sides(probes, (), members, [group_col])
    result_schema = StructType(
        [
            *([members.schema[group_col]] if per_group else []),
            *StructType.fromDDL("reached bigint"),
        ]
    )

    def search(
        probe_block: pa.StructArray, target_block: pa.StructArray
    ) -> tuple[np.ndarray, list[pa.Array]]:
        groups = target_block.field(group_col).dictionary_encode()
        weights = probe_block.field("weight").to_numpy()
        probe_coords = coordinates(probe_block)
        target_coords = coordinates(target_block)
        probe_totals, group_totals = compute_group_coverage(
            probe_coords, weights, target_coords, groups.indices.to_numpy(), radius_m
        )
        if not per_group:
            return np.flatnonzero(probe_totals), [
                pa.array(probe_totals[probe_totals > 0])
            ]
        group_indices = np.flatnonzero(group_totals)
        return np.zeros_like(group_indices), [
            groups.dictionary.take(group_indices),
            pa.array(group_totals[group_indices]),
        ]

    def compute_partial_sums(target_split: JoinSide) -> DataFrame:
        if target_split.is_compact:
            colocated = replace(
                target_split,
                keys=(),
                groups=1,
                largest_group=target_split.rows,
                together=(group_col,),
            )
            return search_blocks(probe_side, colocated, None, search, result_schema)
        return groups_within(
            probe_side.points, target_split.points, radius_m, group_col
        ).withColumn("reached", col("weight"))

    return union_all(map(compute_partial_sums, target_side.split()))


def nearest_distance(
    probes: DataFrame,
    targets: DataFrame,
    *,
    limit_m: float = math.inf,
    on: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``distance_m`` to the nearest target per probe and target group, or null if it exceeds ``limit_m``."""
    return _compute_proximity(probes, targets, {}, limit_m, on, by, None)


def counts_and_nearest(
    probes: DataFrame,
    targets: DataFrame,
    radii_m: Mapping[str, float],
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute :func:`radius_counts` and an unbounded :func:`nearest_distance` in a single search."""
    return _compute_proximity(probes, targets, radii_m, math.inf, (), by, weight)


def nearest_points(
    probes: DataFrame,
    targets: DataFrame,
    *,
    k: int = 1,
    limit_m: float = math.inf,
    on: Sequence[str] = (),
    with_ties: bool = False,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return each probe's ``k`` nearest targets within ``limit_m``. Targets must also be distinct rows.

    The result has the columns of :func:`pairs_within` plus a 1-based ``closeness_rank``. Distance ties are broken by
    the columns of ``targets``, in order. If ``with_ties`` is set, tied targets share a rank so that the caller can
    break the tie; target coordinates must then be unique. If ``keep_unmatched`` is set, a probe whose targets are
    all beyond the limit gets one row of nulls.
    """
    renamed_targets = _as_target(targets.drop(*on))
    result_schema = StructType(
        [
            *renamed_targets.schema,
            *StructType.fromDDL("distance_m double, closeness_rank int"),
        ]
    ).toNullable()
    tie_breakers = [] if with_ties else map(asc_nulls_last, renamed_targets.columns)
    rank_window = Window.partitionBy(*probes.columns).orderBy(
        asc_nulls_last("distance_m"), *tie_breakers
    )

    def run_pass(
        probe_side: JoinSide, target_side: JoinSide, cells: Grid | None
    ) -> DataFrame:
        search_radius_m = cells.reach_m if cells else limit_m
        pad_unmatched = keep_unmatched and target_side.is_compact

        def search(
            probe_block: pa.StructArray, target_block: pa.StructArray
        ) -> tuple[np.ndarray, list[pa.Array]]:
            sorted_targets = target_block.sort()
            probe_coords = coordinates(probe_block)
            target_coords = coordinates(sorted_targets)
            probe_indices, target_indices, *metrics = nearest_pairs(
                probe_coords, target_coords, k, search_radius_m, with_ties
            )
            columns = [
                *sorted_targets.take(target_indices).flatten(),
                *map(pa.array, metrics),
            ]
            unmatched = (
                np.setdiff1d(np.arange(len(probe_block)), probe_indices)
                if pad_unmatched
                else probe_indices[:0]
            )
            padded = [
                pa.concat_arrays([column, pa.nulls(len(unmatched), column.type)])
                for column in columns
            ]
            return np.concatenate([probe_indices, unmatched]), padded

        results = search_blocks(probe_side, target_side, cells, search, result_schema)
        if target_side.is_compact:
            return results
        if keep_unmatched and search_radius_m == limit_m:
            results = union_all([results, probe_side.points]).withColumn(
                "closeness_rank", rank().over(rank_window)
            )
            return results.where(f"closeness_rank <= nvl2(distance_m, {k}, 1)")
        return results.withColumn("closeness_rank", rank().over(rank_window)).where(
            f"closeness_rank <= {k}"
        )

    return _run_search(
        *_build_join_sides(probes, on, targets, on), run_pass, limit_m, answers_wanted=k
    )


def with_nearest(probes: DataFrame, targets: DataFrame, limit_m: float) -> DataFrame:
    """Left-join each probe to its nearest target within ``limit_m``, as chosen by :func:`nearest_points`."""
    nearest = nearest_points(
        probes, targets, limit_m=limit_m, keep_unmatched=True
    ).drop("closeness_rank")
    skipped_probes = (
        probes
        if targets.where(POINT.exists()).isEmpty()
        else probes.where(~POINT.exists())
    )
    return nearest.unionByName(skipped_probes, allowMissingColumns=True)


def _compute_proximity(
    probes: DataFrame,
    targets: DataFrame,
    radii_m: Mapping[str, float],
    nearest_limit_m: float | None,
    on: Sequence[str],
    by: Sequence[str],
    weight: str | None,
) -> DataFrame:
    """Count the targets within each radius and, unless ``nearest_limit_m`` is None, compute the nearest distance."""
    group_keys = [*on, *by]
    max_radius_m = max(radii_m.values(), default=0)
    limit_m = max(max_radius_m, nearest_limit_m or 0)
    run_pass = partial(
        _run_proximity_pass, radii_m, nearest_limit_m is not None, limit_m
    )
    probe_side, target_side = _build_join_sides(
        probes,
        on,
        targets.selectExpr(*group_keys, *POINT, f"{weight or 1} AS weight"),
        group_keys,
    )

    def search_split(target_split: JoinSide) -> DataFrame:
        if not target_split.is_compact:
            target_split = replace(
                target_split,
                points=target_split.points.groupBy(*group_keys, *POINT).agg(
                    expr("sum(weight) AS weight")
                ),
            )
        return _run_search(
            probe_side,
            target_split,
            run_pass,
            limit_m,
            target_split.groups if by else 1,
            max_radius_m,
        )

    return union_all(map(search_split, target_side.split()))


def _run_proximity_pass(
    radii_m: Mapping[str, float],
    wants_nearest: bool,
    limit_m: float,
    probes: JoinSide,
    targets: JoinSide,
    cells: Grid | None,
) -> DataFrame:
    """Run one pass of :func:`_compute_proximity`. Unmatched probes get a row only if the pass searches to ``limit_m``."""
    radii = list(radii_m.values())
    search_radius_m = cells.reach_m if cells else limit_m
    uses_grid = cells is not None
    column_specs = [(name, "bigint", "sum") for name in radii_m] + [
        ("distance_m", "double", "min")
    ] * wants_nearest

    def search(
        probe_block: pa.StructArray, target_block: pa.StructArray
    ) -> tuple[np.ndarray, list[pa.Array]]:
        probe_coords = coordinates(probe_block)
        target_coords = coordinates(target_block)
        counts = count_within(
            probe_coords, target_coords, target_block.field("weight").to_numpy(), radii
        )
        distances = (
            [nearest_distances(probe_coords, target_coords, search_radius_m)]
            if wants_nearest
            else []
        )
        probe_indices = np.flatnonzero(
            (not uses_grid) | counts.any(axis=0) | np.isfinite(distances).any(axis=0)
        )
        return probe_indices, [
            pa.array(metric[probe_indices], from_pandas=True)
            for metric in (*counts, *distances)
        ]

    result_schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type, _ in column_specs)
    )
    results = search_blocks(probes, targets, cells, search, result_schema)
    if targets.is_compact:
        return results
    if uses_grid and search_radius_m == limit_m:
        results = union_all(
            [
                results,
                _expand_by_target_group(probes, targets).withColumns(
                    dict.fromkeys(radii_m, lit(0))
                ),
            ]
        )
    aggregations = [
        expr(f"{agg_func}({name}) AS {name}") for name, _, agg_func in column_specs
    ]
    return results.groupBy(*results.drop(*result_schema.names).columns).agg(
        *aggregations
    )


def _expand_by_target_group(probes: JoinSide, targets: JoinSide) -> DataFrame:
    """Return one row per probe and target group it joins to, with that group's keys."""
    if not targets.keys:
        return probes.points
    groups = targets.group_sizes.select(*targets.keys)
    repartitioned = probes.points.repartition(
        choose_num_partitions(groups.sparkSession)
    )
    if probes.keys:
        return skew_join(repartitioned, groups, probes.keys, targets.groups)
    return cross_join_lookup(repartitioned, groups, targets.groups)


def _run_search(
    probes: JoinSide,
    targets: JoinSide,
    run_pass: Callable[[JoinSide, JoinSide, Grid | None], DataFrame],
    limit_m: float,
    answers_wanted: int,
    min_radius_m: float = 0,
) -> DataFrame:
    """Run a spatial search, using a grid if both sides are large.

    A grid needs a finite search radius, so an unbounded search starts with one based on point density. Probes with
    fewer than ``answers_wanted`` result rows are retried with a larger radius until too few remain to need a grid.
    """
    if math.isfinite(limit_m):
        return run_pass(
            probes, targets, _choose_grid_for_limit(probes, targets, limit_m)
        )
    cells = choose_grid(probes, targets, min_radius_m)
    if cells is None:
        return run_pass(probes, targets, None)

    results = stage(run_pass(probes, targets, cells))
    probe_key = struct(*probes.points.columns).alias("probe")
    resolved = results.groupBy(probe_key).count().where(f"count >= {answers_wanted}")
    unresolved = stage(
        probes.points.select("*", probe_key).join(resolved, "probe", "left_anti")
    )
    retry_probes = JoinSide.of(unresolved.drop("probe"), probes.keys)
    retry_results = _run_search(
        retry_probes,
        targets,
        run_pass,
        limit_m,
        answers_wanted,
        _RADIUS_GROWTH_FACTOR * cells.reach_m,
    )
    resolved_results = results.select("*", probe_key).join(
        broadcast_if_small(unresolved, retry_probes.rows), "probe", "left_anti"
    )
    return resolved_results.drop("probe").unionByName(retry_results)


def _choose_grid_for_limit(
    probes: JoinSide, targets: JoinSide, limit_m: float
) -> Grid | None:
    cells = choose_grid(probes, targets, limit_m)
    return cells and cells._replace(reach_m=limit_m)


def _build_join_sides(
    probes: DataFrame,
    probe_keys: Sequence[str],
    targets: DataFrame,
    target_keys: Sequence[str],
) -> list[JoinSide]:
    builders = [
        partial(JoinSide.of, probes, probe_keys),
        partial(JoinSide.of, targets, target_keys),
    ]
    return run_concurrently(probes.sparkSession, builders)


def _cell_size_for_radius(radius_m: float) -> float:
    """Return a cell size just over the diameter, so that a search circle intersects at most eight cubic cells."""
    return max(2.01 * radius_m, grid.MIN_CELL_SIZE_M)


def _as_target(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed(dict(zip(POINT, TARGET, strict=True)))
