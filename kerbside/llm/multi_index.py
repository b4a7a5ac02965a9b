"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, so two codebooks of ``K`` centroids define ``K * K`` cells.
A query probes cells in order of the summed distance to their two centroids until it has enough candidates. A heap
yields that order without enumerating every cell. The candidates are then reranked by exact cosine similarity.

The fraction of the index to scan depends on the data: a few thousandths for clustered vectors, and over half for
unstructured ones. It is therefore estimated from the caller's target recall instead of being configured directly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from kerbside.llm.batches import (
    to_list_array,
    compute_arrow_columns,
    flatten_lists,
    lengths_to_offsets,
)
from kerbside.llm.vectors import (
    fit_centroids,
    top_k_indices,
    kth_highest,
    to_padded_matrix,
    deduplicate_by_id,
    sample_vectors,
    search_groups,
    squared_distances,
    split_row_blocks,
    select_valid_vectors,
)
from kerbside.operators.balance import choose_num_partitions
from kerbside.operators.staging import stage_columnar

_ENTRIES_PER_CELL = 8
# Caps the broadcast table of cell sizes at about a million values.
_MAX_CENTROIDS = 1024
_ENTRIES_PER_GROUP = 8192
_CALIBRATION_QUERIES = 400
_QUERIES_PER_BATCH = 64
# Upper bound on the floating-point error of a cosine similarity computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second vector halves. Cell ``i * K + j`` corresponds to centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.first.shape[1]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of the unit vectors to that half's centroids."""
        return list(
            map(squared_distances, np.hsplit(vectors, 2), (self.first, self.second))
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        blocks = split_row_blocks(len(vectors), len(self.first))
        first, second = np.concatenate(
            [np.argmin(self.distances(vectors[block]), axis=2) for block in blocks],
            axis=1,
        )
        return first * len(self.second) + second


@dataclass(frozen=True)
class MultiIndex:
    """The valid rows with their assigned ``cell``, the codebooks, the cell sizes, and the training sample."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    sample: np.ndarray


def build_index(
    df: DataFrame,
    *,
    sample_rows: int = 32_768,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> MultiIndex:
    """Fit the codebooks on at most ``sample_rows`` vectors, and index every valid row.

    Zero vectors are excluded, as their cosine is undefined. See :mod:`~kerbside.llm.vectors` for other edge cases.
    """
    valid_df = _select_nonzero_vectors(df, id_col, vector_col)
    count, width = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(vector) + size(vector) % 2), 2)"
    ).first()
    sample = (
        _normalise_vectors(
            sample_vectors(valid_df, count, sample_rows)["vector"], width
        )
        if count
        else np.ones((1, width))
    )
    num_centroids = min(
        math.isqrt(count // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS, len(sample)
    )
    codebooks = Codebooks(
        *(fit_centroids(half, num_centroids) for half in np.hsplit(sample, 2))
    )

    cell_columns = compute_arrow_columns(
        lambda batch: [codebooks.cells(_normalise_vectors(batch, width))],
        [col("vector")],
        "cell int",
    )
    entries = stage_columnar(valid_df.withColumns(cell_columns))
    cells, sizes = (
        column.to_numpy() for column in entries.groupBy("cell").count().toArrow()
    )
    return MultiIndex(
        entries,
        codebooks,
        np.bincount(cells, sizes, num_centroids**2).astype(np.int64),
        sample,
    )


def find_nearest_neighbours(
    queries: DataFrame,
    index: MultiIndex,
    k: int,
    *,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, and cosine ``score``.

    ``recall`` is the target fraction of true neighbours to find; 1 makes the search exact. A query gets fewer than
    ``k`` rows only if the index has too few entries, or other entries share its id. Ties go to the smaller id.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1")
    spark = queries.sparkSession
    codebooks = index.codebooks
    min_candidates = max(
        k + 1,
        math.ceil(estimate_scan_fraction(index, k, recall) * index.cell_sizes.sum()),
    )
    # Group adjacent cells to limit each query's fan-out.
    cell_groups = np.unique(
        lengths_to_offsets(index.cell_sizes)[:-1] // _ENTRIES_PER_GROUP,
        return_inverse=True,
    )[1]
    cell_lookups = spark.sparkContext.broadcast(
        (index.cell_sizes, cell_groups.astype(np.int32))
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_lookups.value[0].tolist()
        groups = cell_lookups.value[1]
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                yield _route_queries(
                    batch.slice(start, _QUERIES_PER_BATCH),
                    codebooks,
                    sizes,
                    groups,
                    min_candidates,
                )

    query_df = deduplicate_by_id(
        _select_nonzero_vectors(queries, id_col, vector_col).repartition(
            choose_num_partitions(spark), "id"
        )
    )
    routes = stage_columnar(
        query_df.mapInArrow(
            route_batches,
            "id bigint, vector array<double>, group int, cells array<int>",
        )
    )
    group = arrow_udf(
        lambda cells: pa.array(cell_lookups.value[1][cells.to_numpy()]), "int"
    )("cell")
    rerank = partial(_rerank, k, codebooks.width)
    return search_groups(
        routes, index.entries.withColumn("group", group), rerank, k, codebooks.width
    )


def estimate_scan_fraction(index: MultiIndex, k: int, recall: float) -> float:
    """Estimate, from the training sample, the fraction of entries a query must scan to reach the target recall.

    The estimate is conservative, because neighbours in the full table are closer than those in a sample.
    """
    sample, scan_fractions = index.sample, []
    if recall == 1 or len(sample) <= k + 1:
        return 1.0
    first_codes, second_codes = np.divmod(
        index.codebooks.cells(sample), len(index.codebooks.second)
    )
    queries = sample[-_CALIBRATION_QUERIES:]
    for query, first_dists, second_dists in zip(
        queries, *index.codebooks.distances(queries), strict=True
    ):
        neighbours = np.argsort(-(sample @ query), kind="stable")[1 : k + 1]
        cell_distance = first_dists[first_codes] + second_dists[second_codes]
        scan_fractions += [
            np.mean(cell_distance <= distance) for distance in cell_distance[neighbours]
        ]
    return float(np.quantile(scan_fractions, recall, method="higher"))


def select_probe_cells(
    first_dists: np.ndarray,
    second_dists: np.ndarray,
    cell_sizes: list[int],
    min_candidates: int,
) -> list[int]:
    """Select the nearest non-empty cells until they hold ``min_candidates`` entries (the multi-sequence algorithm)."""
    rows, columns = (
        np.argsort(distances, kind="stable")
        for distances in (first_dists, second_dists)
    )
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    row_offsets = (rows * len(columns)).tolist()
    columns = columns.tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    probe_cells = []
    while heap and min_candidates > 0:
        _, row, column = heapq.heappop(heap)
        if size := cell_sizes[cell := row_offsets[row] + columns[column]]:
            probe_cells.append(cell)
            min_candidates -= size
        if column + 1 < len(column_dists):
            heapq.heappush(
                heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_dists):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
    return probe_cells


def _route_queries(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    cell_sizes: list[int],
    cell_groups: np.ndarray,
    min_candidates: int,
) -> pa.RecordBatch:
    """Return one row per query and probed group, with the ``cells`` to probe in that group."""
    distances = zip(
        *codebooks.distances(_normalise_vectors(queries["vector"], codebooks.width)),
        strict=True,
    )
    probes = [
        np.array(
            sorted(select_probe_cells(*halves, cell_sizes, min_candidates)), np.int32
        )
        for halves in distances
    ]
    query_indices = np.repeat(np.arange(len(probes)), list(map(len, probes)))
    cells = np.concatenate(probes)
    starts = np.flatnonzero(
        np.diff(query_indices, prepend=-1) | np.diff(cell_groups[cells], prepend=-1)
    )
    routes = queries.take(query_indices[starts]).append_column(
        "group", pa.array(cell_groups[cells[starts]])
    )
    return routes.append_column(
        "cells", to_list_array(cells, np.append(starts, len(cells)))
    )


def _rerank(
    k: int, width: int, queries: pa.Table, entries: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's top ``k`` entries by exact cosine similarity, scoring only its probed cells."""
    query_vectors = _rescale_vectors(queries["vector"], width)
    entry_vectors = _rescale_vectors(entries["vector"], width)
    query_norms, entry_norms = (
        np.sqrt((matrix**2).cumsum(axis=1)[:, -1])
        for matrix in (query_vectors, entry_vectors)
    )
    entries_by_cell = _group_indices_by_value(entries["cell"].to_numpy())
    for block in split_row_blocks(len(query_vectors), len(entry_vectors)):
        cells, offsets = flatten_lists(queries["cells"][block].combine_chunks())
        query_indices = np.repeat(np.arange(block.start, block.stop), np.diff(offsets))
        scores = np.full((block.stop - block.start, len(entry_vectors)), -np.inf)
        for cell, probe_indices in _group_indices_by_value(cells).items():
            if cell in entries_by_cell:
                row, column = query_indices[probe_indices], entries_by_cell[cell]
                norms = np.outer(query_norms[row], entry_norms[column])
                scores[row[:, None] - block.start, column] = (
                    query_vectors[row, :width] @ entry_vectors[column].T / norms
                )
        scores[queries["id"].to_numpy()[block, None] == entries["id"].to_numpy()] = (
            -np.inf
        )

        # Matrix product rounding varies by position. Rescore the shortlist in a fixed order so equal vectors tie.
        row, column = np.nonzero(scores > kth_highest(scores, k) - _ROUNDING_TOLERANCE)
        dot_products = sum(
            query_vectors[block][row, axis] * entry_vectors[column, axis]
            for axis in range(width)
        )
        scores[row, column] = dot_products / (
            query_norms[block][row] * entry_norms[column]
        )
        row, column = top_k_indices(scores, k, -np.inf)
        yield block.start + row, column, scores[row, column]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:]), strict=True))


def _select_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return select_valid_vectors(df, id_col, vector_col, "double").filter(
        "exists(vector, x -> x != 0)"
    )


def _rescale_vectors(batch: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scale each vector by a power of two, which avoids overflow when squaring and preserves cosines exactly."""
    matrix = to_padded_matrix(batch, width)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_vectors(batch: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = _rescale_vectors(batch, width)
    return matrix[:, :width] / np.linalg.norm(matrix, axis=1, keepdims=True)
