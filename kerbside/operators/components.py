"""Connected components of a graph, and distance-based clustering of points."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from kerbside.functions import geo
from kerbside.functions.geo import POINT, Point
from kerbside.operators import grid
from kerbside.operators.balance import with_group_aggregates
from kerbside.operators.spatial import nearest_distance, pairs_within
from kerbside.operators.staging import stage

# Up to this size, a cell's diagonal is within 0.1% of the great-circle distance between its corners.
_MAX_CELL_SIZE_M = 500_000
# A task buffers at most this many Arrow batches of edges at once: a million edges by default.
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between numeric IDs ``a``, ``b``.

    Roots themselves are omitted. This alternates the large-star and small-star steps of Kiveris et al.
    (2014), which flatten even a long chain in a logarithmic number of iterations and never add edges.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    current_edges = stage(oriented_edges)
    # Stage before any shuffle: a retried task may produce different stars, and output from two attempts must not mix.
    current_edges = stage(
        _contract_per_partition(
            current_edges.coalesce(1 + current_edges.count() // links_per_task)
        )
    )
    while not _has_converged(current_edges):
        current_edges = stage(_small_star(_large_star(current_edges)))
    return current_edges


def _contract_per_partition(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars with the same connectivity, which saves most of the iterations."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            nodes, endpoints = np.unique(
                pa.concat_batches(chunk).to_tensor().to_numpy(), return_inverse=True
            )
            endpoints = endpoints.reshape(-1, 2)
            roots = np.arange(len(nodes))
            # Union-find: while an edge spans two stars, attach the larger root to the smaller and compress paths.
            while len(
                endpoints := endpoints[roots[endpoints[:, 0]] != roots[endpoints[:, 1]]]
            ):
                np.minimum.at(
                    roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes[non_root_idx], nodes[roots[non_root_idx]]], ["node", "root"]
            )

    return edges.mapInArrow(contract_batches, "node bigint, root bigint")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        "min(neighbour) AS root",
        spread_by=["neighbour"],
    )
    return edges_with_min.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(node, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], "min(root) AS least_root", spread_by=["root"]
    )
    return edges_with_min.selectExpr(
        "if(root = least_root, node, root) AS node", "least_root AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    node_status = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND min(neighbour) < node AS unsettled"))
    )
    return not node_status.agg(bool_or("unsettled")).first()[0]


def cluster_by_distance(points: DataFrame, distance_m: float) -> DataFrame:
    """Add ``group``, a cluster ID shared by points transitively connected by hops of at most ``distance_m``.

    Points are binned into cells small enough that all points in a cell are connected (Gunawan, 2013), and the cells
    become the graph's nodes. Graph size scales with the area covered, not the number of points or point pairs.
    ``points`` is read more than once, so pass a staged table.
    """
    cell_size_m = 0.999 * distance_m / math.sqrt(3)
    if not grid.MIN_CELL_SIZE_M <= cell_size_m <= _MAX_CELL_SIZE_M:
        raise ValueError(f"cannot link points over {distance_m} m")
    points_with_cell = grid.with_cell(points.filter(POINT.exists()), cell_size_m)
    roots = connected_components(
        _build_cell_edges(
            points_with_cell.select("cell", *POINT).distinct(), distance_m
        )
    )
    points_with_root = points_with_cell.join(roots, expr("cell = node"), "left")
    return points_with_root.selectExpr(*points.columns, "coalesce(root, cell) AS group")


def _build_cell_edges(points: DataFrame, distance_m: float) -> DataFrame:
    """Build enough edges ``a``, ``b`` to connect all cells that have points within ``distance_m`` of each other.

    One representative point per cell confirms most edges. Only neighbouring cells that remain disconnected are
    searched point by point, which is rare in dense areas.
    """
    neighbours = stage(_find_neighbouring_cells(points, distance_m))
    confirmed_components = connected_components(
        neighbours.filter(f"distance_m <= {distance_m}D")
    )
    unresolved_pairs = neighbours.select("a", "b")
    for endpoint in "ab":
        unresolved_pairs = unresolved_pairs.join(
            confirmed_components.toDF(endpoint, f"root_{endpoint}"), endpoint, "left"
        )
    unresolved_pairs = unresolved_pairs.filter(
        "coalesce(root_a, a) != coalesce(root_b, b)"
    ).select("a", "b")

    probes = stage(points.withColumnRenamed("cell", "a").join(unresolved_pairs, "a"))
    nearest_df = nearest_distance(
        probes, points.withColumnRenamed("cell", "b"), limit_m=distance_m, on=["b"]
    )
    return confirmed_components.toDF("a", "b").unionByName(
        nearest_df.dropna().select("a", "b")
    )


def _find_neighbouring_cells(points: DataFrame, distance_m: float) -> DataFrame:
    """Return candidate cell pairs ``a``, ``b`` with the ``distance_m`` between their representative points."""
    representatives = points.groupBy("cell").agg(POINT.any_value().alias("witness"))
    cells = stage(
        points.join(representatives, "cell")
        .groupBy("cell", "witness")
        .agg(
            F.max(geo.distance_m(POINT, Point("witness.lon", "witness.lat"))).alias(
                "extent"
            )
        )
        .select("cell", "witness.*", "extent")
    )
    cells_a, cells_b = (
        cells.withColumnsRenamed({"cell": endpoint, "extent": f"extent_{endpoint}"})
        for endpoint in "ab"
    )
    # Each point is within distance_m of its representative, so those of linked cells are at most 3 * distance_m apart.
    return (
        pairs_within(cells_a, cells_b, 3 * distance_m)
        .filter(
            f"a < b AND distance_m <= {distance_m + grid.TOLERANCE_M}D + extent_a + extent_b"
        )
        .select("a", "b", "distance_m")
    )
