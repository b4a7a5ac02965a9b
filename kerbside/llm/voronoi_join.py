"""Exact top-k search by integer inner product, as a Voronoi k-nearest-neighbour join (Lu et al., 2012).

The inner product is not a metric, so vectors are first mapped onto a unit sphere with one extra dimension, where the
nearest entry is the one with the highest inner product (Bachrach et al., 2014). In that space:

1. Pivots partition queries and entries into Voronoi cells.
2. Each cell is represented by the few entries nearest its pivot. These give an upper bound on each query's search
   radius, and each cell records the largest bound among its queries.
3. Neighbouring cells form groups, and an entry is replicated only to the groups whose bounds it satisfies.
4. Each group is searched locally, in exact integer arithmetic.

The bounds only control replication, and include a tolerance for rounding error. On unstructured vectors they prune
nothing, and the cost is that of scoring all pairs in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    format_string,
    get,
    lit,
    raise_error,
    row_number,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from kerbside.llm.batches import (
    SLICE_SIZE,
    to_list_array,
    compute_arrow_columns,
    lengths_to_offsets,
)
from kerbside.llm.vectors import (
    fit_centroids,
    top_k_indices,
    kth_highest,
    to_padded_matrix,
    empty_neighbours,
    deduplicate_by_id,
    sample_vectors,
    search_groups,
    squared_distances,
    split_row_blocks,
    select_valid_vectors,
)
from kerbside.operators.staging import stage_columnar

_SAMPLE_PER_PIVOT = 32
# Upper bound on the rounding error of a distance on the unit sphere.
_ROUNDING_TOLERANCE = 1e-5
# Sentinel for any score that overflows 64 bits.
_SCORE_LIMIT = 2**63 - 1


def quantise(vector: Column, scale: float) -> Column:
    """Compute ``floor(scale * x)`` for each component, in double precision. Non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        return when(F.abs(component) < math.inf, floor(component * scale))

    return transform(vector.cast("array<double>"), quantise_component)


def top_k_by_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    max_pivots: int = 1024,
    group_queries: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` highest-scoring rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors must be integer arrays; see :func:`quantise`. Ties go to the smaller id, so a zero query matches the
    smallest ids. Components may have any magnitude: the search fails only if a score in the result overflows
    64 bits. Pivots are fitted on a sample of 32 queries per pivot, which affects only performance. See
    :mod:`~kerbside.llm.vectors` for how invalid and duplicate rows are handled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if not all(
        isinstance(side.schema[vector_col].dataType.elementType, IntegralType)
        for side in (queries, corpus)
    ):
        raise TypeError("the vectors must be arrays of integers")
    valid_queries = stage_columnar(
        deduplicate_by_id(select_valid_vectors(queries, id_col, vector_col, "bigint"))
    )
    entries = stage_columnar(select_valid_vectors(corpus, id_col, vector_col, "bigint"))
    query_stats = _compute_vector_stats(valid_queries)
    entry_stats = _compute_vector_stats(entries)
    if not query_stats.rows or not entry_stats.rows:
        return empty_neighbours(entries)

    width = max(query_stats.width, entry_stats.width, 1)
    sphere = _SphereTransform(width, entry_stats.longest or 1.0)
    num_pivots = min(math.isqrt(query_stats.rows), max_pivots)
    sample = sample_vectors(
        valid_queries, query_stats.rows, _SAMPLE_PER_PIVOT * num_pivots
    )
    pivots = fit_centroids(sphere.queries(sample["vector"]), num_pivots)
    grouped_queries, replicated_entries = _route_to_groups(
        valid_queries, entries, k, sphere, pivots, group_queries
    )
    neighbours = search_groups(
        grouped_queries, replicated_entries, partial(_best, k, width), k, width
    )
    overflow = raise_error(
        format_string(
            "the score of %d for query %d does not fit 64 bits", "vec_id", "query_id"
        )
    )
    return neighbours.withColumn(
        "score", when(F.abs("score") < _SCORE_LIMIT, col("score")).otherwise(overflow)
    )


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto a unit sphere so that squared distance decreases as the inner product increases."""

    width: int
    longest_entry: float

    def queries(self, batch: pa.Array | pa.ChunkedArray) -> np.ndarray:
        points = to_padded_matrix(batch, self.width + 1).astype(float)
        return points / np.linalg.norm(points, axis=1, keepdims=True).clip(1)

    def entries(self, batch: pa.Array | pa.ChunkedArray) -> np.ndarray:
        points = to_padded_matrix(batch, self.width + 1) / self.longest_entry
        points[:, -1] = np.sqrt((1 - (points**2).sum(axis=1)).clip(0))
        return points


def _route_to_groups(
    queries: DataFrame,
    entries: DataFrame,
    k: int,
    sphere: _SphereTransform,
    pivots: np.ndarray,
    group_queries: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each query to a ``group``, and replicate each entry to every ``group`` where it is a candidate."""
    broadcast = queries.sparkSession.sparkContext.broadcast
    slice_size = max(
        1, SLICE_SIZE * sphere.width // (sphere.width + (k + 1) * len(pivots))
    )

    def with_columns(side: DataFrame, compute, schema: str) -> DataFrame:
        return side.withColumns(
            compute_arrow_columns(
                compute, [col("vector"), col("id")], schema, slice_size
            )
        )

    def assign_cells(points: np.ndarray) -> list[np.ndarray]:
        sq_dists = squared_distances(points, pivots)
        return [sq_dists.argmin(axis=1), np.sqrt(sq_dists.min(axis=1))]

    assigned_entries = with_columns(
        entries,
        lambda batch, _: assign_cells(sphere.entries(batch)),
        "cell int, distance double",
    )
    distance_rank = row_number().over(
        Window.partitionBy("cell").orderBy("distance", "id")
    )
    representatives = (
        assigned_entries.withColumn("nearness", distance_rank)
        .filter(f"nearness <= {k + 1}")
        .toArrow()
    )
    representatives = broadcast(
        (representatives["id"].to_numpy(), sphere.entries(representatives["vector"]))
    )

    def compute_bounds(batch: pa.Array, ids: pa.Array) -> list[np.ndarray]:
        points, (representative_ids, representative_points) = (
            sphere.queries(batch),
            representatives.value,
        )
        sq_dists = squared_distances(points, representative_points)
        sq_dists[ids.to_numpy()[:, None] == representative_ids] = np.inf
        inf_padding = np.full((len(points), 1), np.inf)
        return [
            *assign_cells(points),
            np.sqrt(-kth_highest(-np.hstack([sq_dists, inf_padding]), k)[:, 0]),
        ]

    bounded_queries = stage_columnar(
        with_columns(
            queries, compute_bounds, "cell int, distance double, radius double"
        )
    )
    cell_stats = bounded_queries.groupBy("cell").agg(
        count("*"), F.max("radius"), expr("max(distance + radius)")
    )
    cells, counts, radius, max_dist = (
        column.to_numpy() for column in cell_stats.toArrow().sort_by("cell")
    )
    groups = _group_neighbouring_cells(pivots[cells], counts, group_queries)
    pivot_dists = broadcast(
        np.sqrt(squared_distances(pivots, pivots[cells])) + _ROUNDING_TOLERANCE
    )

    def find_candidate_groups(batch: pa.Array, _: pa.Array) -> list[pa.Array]:
        """Route an entry to a cell's group if within ``max_dist`` of its pivot and ``radius`` of their bisector."""
        sq_dists = squared_distances(sphere.entries(batch), pivots)
        bisector_dists = (sq_dists[:, cells] - sq_dists.min(axis=1, keepdims=True)) / (
            2 * pivot_dists.value[sq_dists.argmin(axis=1)]
        )
        entry, cell = np.nonzero(
            (np.sqrt(sq_dists[:, cells]) <= max_dist + _ROUNDING_TOLERANCE)
            & (bisector_dists <= radius + _ROUNDING_TOLERANCE)
        )
        is_candidate = np.zeros((len(batch), groups.max() + 1), bool)
        is_candidate[entry, groups[cell]] = True
        return [
            to_list_array(
                np.nonzero(is_candidate)[1],
                lengths_to_offsets(is_candidate.sum(axis=1)),
            )
        ]

    cell_to_group = np.bincount(cells, groups).astype(np.int32)
    routed_entries = stage_columnar(
        with_columns(entries, find_candidate_groups, "groups array<int>")
    )
    return (
        bounded_queries.select(
            "id", "vector", get(lit(cell_to_group), "cell").alias("group")
        ),
        routed_entries.select("id", "vector", explode("groups").alias("group")),
    )


def _group_neighbouring_cells(
    pivots: np.ndarray, counts: np.ndarray, group_queries: int
) -> np.ndarray:
    """Greedily group each seed cell with its nearest unassigned cells, up to about ``group_queries`` queries."""
    groups = np.full(len(pivots), -1)
    sq_dists = squared_distances(pivots, pivots)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            np.argsort(sq_dists[unassigned[0], unassigned], kind="stable")
        ]
        groups[nearest[lengths_to_offsets(counts[nearest])[:-1] < group_queries]] = (
            groups.max() + 1
        )
    return groups


def _compute_vector_stats(side: DataFrame) -> Row:
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return side.selectExpr(
        "count(*) AS rows", "max(size(vector)) AS width", f"max({norm_expr}) AS longest"
    ).first()


def _best(k: int, width: int, queries: pa.Table, entries: pa.Table) -> Iterator[tuple]:
    """Yield each query's top ``k``. Uses doubles if every sum fits 53 bits, as they are then exact and much faster."""
    query_matrix, entry_matrix = (
        to_padded_matrix(side["vector"], width) for side in (queries, entries)
    )
    fits_double = (
        _row_norms(query_matrix).max() * _row_norms(entry_matrix).max() < 2**52
    )
    sentinel = -(2**63)
    if fits_double:
        query_matrix = query_matrix.astype(float)
        entry_matrix = entry_matrix.astype(float)
    for block in split_row_blocks(len(query_matrix), len(entry_matrix)):
        scores = (
            query_matrix[block] @ entry_matrix.T
            if fits_double
            else _saturating_inner_products(query_matrix[block], entry_matrix)
        )
        scores[queries["id"].to_numpy()[block, None] == entries["id"].to_numpy()] = (
            sentinel
        )
        row, column = top_k_indices(scores, k, sentinel)
        yield block.start + row, column, scores[row, column].astype(np.int64)


def _saturating_inner_products(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Compute integer inner products. Any that may overflow are recomputed in arbitrary precision and clamped."""
    scores = queries @ entries.T
    row, column = np.nonzero(
        np.outer(_row_norms(queries), _row_norms(entries)) >= 2.0**62
    )
    exact = sum(
        left[row].astype(object) * right[column]
        for left, right in zip(queries.T, entries.T, strict=True)
    )
    scores[row, column] = exact.clip(-_SCORE_LIMIT, _SCORE_LIMIT)
    return scores


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix, axis=1)
