"""Partition a spatial search across tasks.

A search has two sides: probes (query points) and targets (points to search). Each side is counted, grouped by key
and packed into blocks of bounded size; a group that is too large for one block, such as a hot snapshot, is salted
into several. If both sides have such groups, they are also partitioned by grid cell. An equi-join then pairs blocks
on their keys and cell, and a task processes one block pair at a time. Point pairs are never materialised as rows.

When many probes search the same few targets, the targets are broadcast once and the probes are streamed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbside.functions.geo import POINT
from kerbside.operators import block_search, grid
from kerbside.operators.balance import (
    broadcast_if_small,
    can_broadcast,
    salted_join,
    choose_num_partitions,
)
from kerbside.operators.staging import stage

# Points per block: a few megabytes, and well under a second of work per block pair.
BLOCK_POINTS_SETTING = "spark.kerbside.blockPoints"
_BLOCK_POINTS = 65_536
# Unless the size is configured, blocks may scale up to eight times, as long as each core still gets four.
_MAX_BLOCK_SCALE = 8
_BLOCKS_PER_CORE = 4
# Up to this many full blocks may all be packed by one task.
_ROUND_ROBIN_BLOCKS = 16
# Minimum cell width in search radii, so that the average probe is replicated to few cells.
_RADII_PER_CELL = 4
_RESULT_BATCH_ROWS = 8192
# Maximum number of probes for which a task buffers partial aggregates.
_MAX_BUFFERED_PROBES = 8 * _BLOCK_POINTS
_REDUCERS = {
    "sum": (np.add, 0),
    "min": (np.minimum, 2**63 - 1),
    "max": (np.maximum, -(2**63)),
}

# Maps a probe block and a target block to each result row's probe index and the result columns.
BlockSearch = Callable[
    [pa.StructArray, pa.StructArray], tuple[np.ndarray, list[pa.Array]]
]
# (target key values, probe block ID, probe block, target block)
_BlockPair = tuple[dict[str, pa.Scalar], tuple, pa.StructArray, pa.StructArray]

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(block_search)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def coordinates(block: pa.StructArray) -> np.ndarray:
    """Return a block's longitudes and latitudes, shaped ``(2, n)``."""
    return np.stack([block.field(axis).to_numpy() for axis in ("lon", "lat")])


@dataclass(frozen=True)
class JoinSide:
    """One side of a spatial join: its points, grouping keys and upper bounds on their counts.

    Points with equal values in the ``together`` columns are kept in one block.

    Splitting a group produces partial results that must be shuffled and merged. That pays off for a straggler,
    but not when all groups are large. For a long history the block size is instead scaled by ``stretch``, up to a cap.
    """

    points: DataFrame
    keys: tuple[str, ...]
    group_sizes: DataFrame
    rows: int
    groups: int
    largest_group: int
    together: tuple[str, ...] = ()
    stretch: int = 1

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str] = ()) -> JoinSide:
        """Build a join side and its size statistics, dropping rows with null coordinates or keys."""
        points = df.dropna(subset=[*keys, *POINT])
        group_sizes = points.groupBy(*keys).agg(expr("count(*) AS size"))
        stats_df = group_sizes.filter("size > 0").selectExpr(
            "coalesce(sum(size), 0)", "count(*)", "coalesce(max(size), 0)"
        )
        side = cls(points, tuple(keys), group_sizes, *stats_df.first())
        max_block_rows = side.rows // (
            _BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        required_scale = math.ceil(side.largest_group / _BLOCK_POINTS) if keys else 1
        return replace(
            side,
            stretch=max(
                1,
                min(required_scale, max_block_rows // _BLOCK_POINTS, _MAX_BLOCK_SCALE),
            ),
        )

    @property
    def block_points(self) -> int:
        return int(
            self.points.sparkSession.conf.get(
                BLOCK_POINTS_SETTING, str(self.stretch * _BLOCK_POINTS)
            )
        )

    @property
    def most_salts(self) -> int:
        """Number of salt buckets (blocks) needed for the largest group."""
        return max(1, math.ceil(self.largest_group / self.block_points))

    @property
    def is_compact(self) -> bool:
        """Whether every group fits in one block."""
        return self.most_salts == 1

    @property
    def block_count(self) -> int:
        """Estimated number of blocks on this side."""
        return self.groups + self.rows // self.block_points

    def split(self) -> list[JoinSide]:
        """Isolate the groups that need several blocks, so that a few hot keys do not slow down the rest."""
        if self.is_compact or not self.keys:
            return [self]
        hot_groups = self._hot_groups()
        parts = [
            JoinSide.of(self.points.join(hot_groups, list(self.keys), how), self.keys)
            for how in ("anti", "semi")
        ]
        return [replace(part, stretch=self.stretch) for part in parts if part.rows]

    def blocks(self, name: str) -> DataFrame:
        """Return one row per block: the keys, ``<name>_salt``, and an array ``name`` of the points' other columns.

        Unless the side is compact its rows must be distinct, as duplicates would get the same salt.

        Large inputs are range-partitioned before packing. This bounds the rows per task regardless of compression,
        and gives each task adjacent groups in order, so that their results can be merged.
        """
        points = self.points
        num_salts = lit(self.most_salts)
        if self.keys and not self.is_compact:
            points = points.join(self._hot_groups(), list(self.keys), "left")
            num_salts = expr("coalesce(salts, 1)")
        salt = pmod(xxhash64(*self.together or self.points.columns), num_salts).alias(
            f"{name}_salt"
        )
        points_agg = collect_list(struct(*self.points.drop(*self.keys).columns)).alias(
            name
        )
        if not self.keys or self.rows <= _ROUND_ROBIN_BLOCKS * self.block_points:
            return points.groupBy(*self.keys, salt).agg(points_agg)
        block_keys = [*self.keys, f"{name}_salt"]
        partitioned_df = points.select("*", salt).repartitionByRange(
            choose_num_partitions(points.sparkSession, self.rows), *block_keys
        )
        return (
            partitioned_df.groupBy(*block_keys)
            .agg(points_agg)
            .sortWithinPartitions(*block_keys)
        )

    def _hot_groups(self) -> DataFrame:
        salt_counts = self.group_sizes.selectExpr(
            *self.keys, f"ceil(size / {self.block_points}) AS salts"
        )
        return broadcast_if_small(
            stage(salt_counts.filter("salts > 1")), self.rows // self.block_points
        )


class Grid(NamedTuple):
    """A uniform grid. Each target belongs to one cell; each probe is replicated to all cells within ``reach_m``."""

    side_m: float
    reach_m: float


def choose_grid(
    probes: JoinSide, targets: JoinSide, min_radius_m: float
) -> Grid | None:
    """Return the coarsest grid on which one side's cells each fit in a block, or None if no grid is needed or would help."""
    cell_sizes = [max(_RADII_PER_CELL * min_radius_m, grid.MIN_CELL_SIZE_M)]
    if (
        probes.is_compact
        or targets.is_compact
        or cell_sizes[0] >= grid.GLOBE_CELL_SIZE_M / 4
    ):
        return None
    while cell_sizes[-1] < grid.GLOBE_CELL_SIZE_M / 8:
        cell_sizes.append(2 * cell_sizes[-1])
    smaller_side = min(probes, targets, key=lambda side: side.largest_group)
    occupancy = grid.estimate_cell_occupancy(
        smaller_side.points, smaller_side.rows, cell_sizes, smaller_side.keys
    )
    cell_size_m = max(
        (
            size
            for size in cell_sizes
            if occupancy[size] <= smaller_side.block_points / 2
        ),
        default=cell_sizes[0],
    )
    return Grid(cell_size_m, cell_size_m / _RADII_PER_CELL)


class PartialAggregation(NamedTuple):
    """Aggregate rows that differ only in the key ``over``, using ``sum``, ``min`` or ``max`` per result column.

    Result columns must be integers, and a search must return at most one row per probe in a block.
    """

    over: str
    merges: Mapping[str, str]


def search_blocks(
    probes: JoinSide,
    targets: JoinSide,
    search_grid: Grid | None,
    search_fn: BlockSearch,
    result_schema: StructType,
    partial_agg: PartialAggregation | None = None,
) -> DataFrame:
    """Apply ``search_fn`` to each block pair that matches on the probe keys and, if a grid is given, on cell.

    The output has the target keys, the non-key probe columns and the ``result_schema`` columns. Unless the targets are
    compact, a probe may join several blocks and get a partial result from each, which the caller combines. With
    ``partial_agg``, each task aggregates its results before emitting rows, and the caller does the final aggregation.
    """
    keys = targets.keys
    if search_grid:
        probes = JoinSide.of(
            grid.explode_covering_cells(
                probes.points, search_grid.reach_m, search_grid.side_m
            ),
            [*probes.keys, "cell"],
        )
        targets = JoinSide.of(
            stage(grid.with_cell(targets.points, search_grid.side_m)), [*keys, "cell"]
        )
    schema = StructType(
        [
            *targets.points.select(*keys).schema,
            *probes.points.drop(*probes.keys).schema,
            *result_schema,
        ]
    )
    names = schema.names

    spark = probes.points.sparkSession
    block_points = probes.block_points
    if (
        not probes.keys
        and probes.block_count > targets.block_count
        and can_broadcast(spark, targets.rows)
    ):
        input_df = probes.points
        broadcast_targets = spark.sparkContext.broadcast(
            targets.blocks("targets").toArrow()
        )

        def iter_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockPair]:
            for salt, probe_batch in enumerate(
                _coalesce_batches(batches, block_points)
            ):
                for *key_values, target_block in zip(
                    *broadcast_targets.value.select([*keys, "targets"]).columns,
                    strict=True,
                ):
                    yield dict(zip(keys, key_values, strict=True)), (
                        salt,
                    ), probe_batch.to_struct_array(), target_block.values

    else:
        block_id_col = struct(*probes.keys, "probes_salt").alias("block")
        input_df = _join_blocks(probes, targets).select(
            *keys, block_id_col, "probes", "targets"
        )

        def iter_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockPair]:
            for batch in batches:
                for *key_values, block_id, probe_block, target_block in zip(
                    *batch.columns, strict=True
                ):
                    yield dict(zip(keys, key_values, strict=True)), tuple(
                        block_id.values()
                    ), probe_block.values, target_block.values

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_values, _, probe_block, target_block in iter_block_pairs(batches):
            yield pa.record_batch(
                _build_result_columns(
                    key_values.values(),
                    probe_block,
                    *search_fn(probe_block, target_block),
                ),
                names,
            )

    if partial_agg is None:
        return input_df.mapInArrow(
            lambda batches: _coalesce_batches(
                iter_results(batches), _RESULT_BATCH_ROWS
            ),
            schema,
        )
    agg_schema = StructType(
        [field for field in schema if field.name != partial_agg.over]
    )
    return input_df.mapInArrow(
        lambda batches: _search_and_aggregate(
            iter_block_pairs(batches), search_fn, partial_agg, agg_schema.names
        ),
        agg_schema,
    )


def _build_result_columns(
    key_values: Iterable[pa.Scalar],
    probe_block: pa.StructArray,
    probe_idx: np.ndarray,
    results: list[pa.Array],
) -> list[pa.Array]:
    return [
        *(pa.repeat(value, len(probe_idx)) for value in key_values),
        *probe_block.take(probe_idx).flatten(),
        *results,
    ]


def _join_blocks(probes: JoinSide, targets: JoinSide) -> DataFrame:
    sides = {"probes": probes, "targets": targets}
    keys = list(probes.keys)
    blocks = {name: side.blocks(name) for name, side in sides.items()}
    row_counts = {name: side.rows for name, side in sides.items()}
    if not keys:
        # The probes are a single group, so replicate each target block to every probe salt. Usually there is only one.
        keys = ["probes_salt"]
        all_salts = expr(f"explode(sequence(0L, {probes.most_salts - 1}L))")
        blocks["targets"] = blocks["targets"].withColumn("probes_salt", all_salts)
        row_counts["targets"] *= probes.most_salts

    # Prefer streaming the side with more blocks, as it offers more parallelism.
    smaller_side, larger_side = sorted(sides, key=lambda name: sides[name].block_count)
    for broadcast_side, streamed_side in (
        (smaller_side, larger_side),
        (larger_side, smaller_side),
    ):
        if can_broadcast(probes.points.sparkSession, row_counts[broadcast_side]):
            return blocks[streamed_side].join(broadcast(blocks[broadcast_side]), keys)
    if probes.keys == targets.keys and probes.is_compact and targets.is_compact:
        return blocks[larger_side].join(blocks[smaller_side].hint("merge"), keys)
    return salted_join(stage(blocks[larger_side]), stage(blocks[smaller_side]), keys)


class _BlockAccumulator:
    """Running aggregates for one probe block. Memory use is independent of the number of results added."""

    def __init__(
        self,
        key_values: Sequence[pa.Scalar],
        probe_block: pa.StructArray,
        partial_agg: PartialAggregation,
    ) -> None:
        # Copy the block, as a slice would keep its whole parent batch in memory.
        self.probes = probe_block.take(np.arange(len(probe_block)))
        self._key_values = key_values
        self._merges = [_REDUCERS[agg_name] for agg_name in partial_agg.merges.values()]
        self._values = [
            np.full(len(probe_block), identity, np.int64)
            for _, identity in self._merges
        ]
        self._known = np.zeros((len(self._merges), len(probe_block)), bool)

    def add(self, probe_idx: np.ndarray, results: list[pa.Array]) -> None:
        for (reducer, identity), values, has_value, new_values in zip(
            self._merges, self._values, self._known, results, strict=True
        ):
            values[probe_idx] = reducer(
                values[probe_idx], new_values.fill_null(identity).to_numpy()
            )
            has_value[probe_idx] |= new_values.is_valid().to_numpy(zero_copy_only=False)

    def columns(self) -> list[pa.Array]:
        probe_idx = np.flatnonzero(self._known.any(axis=0))
        aggregates = zip(self._values, self._known, strict=True)
        results = [
            pa.array(values[probe_idx], mask=~has_value[probe_idx])
            for values, has_value in aggregates
        ]
        return _build_result_columns(self._key_values, self.probes, probe_idx, results)


def _search_and_aggregate(
    block_pairs: Iterator[_BlockPair],
    search_fn: BlockSearch,
    partial_agg: PartialAggregation,
    names: list[str],
) -> Iterator[pa.RecordBatch]:
    """Aggregate search results incrementally, flushing the oldest accumulators when too many probes are buffered."""
    accumulators, buffered_probes = {}, 0
    for key_values, block_id, probe_block, target_block in block_pairs:
        group_key = tuple(
            value for key, value in key_values.items() if key != partial_agg.over
        )
        if (group_key, block_id) not in accumulators:
            buffered_probes += len(probe_block)
            while accumulators and buffered_probes > _MAX_BUFFERED_PROBES:
                oldest = accumulators.pop(next(iter(accumulators)))
                buffered_probes -= len(oldest.probes)
                yield pa.record_batch(oldest.columns(), names)
            accumulators[group_key, block_id] = _BlockAccumulator(
                group_key, probe_block, partial_agg
            )
        accumulators[group_key, block_id].add(*search_fn(probe_block, target_block))
    for accumulator in accumulators.values():
        yield pa.record_batch(accumulator.columns(), names)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to reduce per-batch overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows + 1
        if buffered_rows >= batch_size:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
