"""NumPy kernels that search one block of probes against one block of targets inside a task.

Points are arrays of shape ``(2, n)``: longitudes and latitudes. Written as a join, this step would turn every
pair of nearby points into a row, and the row count would grow quadratically with density.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.operators.grid import GLOBE_CELL_SIZE_M, TOLERANCE_M

# Probes are bisected until their distance matrix to the remaining candidates fits in the CPU cache.
_MATRIX_CELLS = 64_000
# Up to this bounding radius, one matrix product gives all squared distances within the tolerance below (square metres).
_DOT_PRODUCT_MAX_SPREAD_M = 10_000
_DOT_PRODUCT_TOLERANCE = 1e-7

# Candidates per point. Above the typical count, short pairs are matched first; the maximum caps materialised pairs.
_TYPICAL_CANDIDATES = 3
_MAX_CANDIDATES = 12
# With these bounds, the group, grid row and offset in whole metres just fit in one 64-bit key.
_MIN_ROW_HEIGHT_M = 4
_MAX_GROUPS = 1 << 17


def count_within(
    probes: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    radii_m: Sequence[float],
) -> np.ndarray:
    """Return the total weight of the targets within each radius of each probe."""
    chord_limits = _arc_to_chord(np.array(radii_m))[:, None]
    weights, counts = weights.astype(float), np.zeros(
        (len(chord_limits), probes.shape[1]), dtype=np.int64
    )
    if not radii_m:
        return counts

    def count_and_prune(
        probe_idx: np.ndarray,
        candidates: np.ndarray,
        centre_dist: np.ndarray,
        spread: float,
    ) -> np.ndarray:
        """Bulk-count targets whose result is the same for all these probes, and return a mask of the rest."""
        ambiguous = (np.abs(centre_dist - chord_limits) <= spread).any(axis=0)
        counts[:, probe_idx] += (
            ((centre_dist <= chord_limits) & ~ambiguous) @ weights[candidates]
        ).astype(np.int64)[:, None]
        return ambiguous

    for probe_idx, candidates, sq_dist in _iter_neighbourhoods(
        probes, targets, count_and_prune
    ):
        for row, chord_limit in enumerate(chord_limits):
            counts[row, probe_idx] += (
                (sq_dist <= chord_limit**2 + _DOT_PRODUCT_TOLERANCE)
                @ weights[candidates]
            ).astype(np.int64)
    return counts


def nearest_distances(
    probes: np.ndarray, targets: np.ndarray, limit_m: float
) -> np.ndarray:
    """Return each probe's distance to its nearest target, or NaN if there is none within ``limit_m``."""
    # A probe with no candidates defaults to target 0, which is safe because all targets are then beyond the limit.
    nearest_idx = np.zeros(probes.shape[1], dtype=int)
    for probe_idx, candidates, sq_dist in _iter_neighbourhoods(
        probes, targets, _make_knn_filter(1, limit_m)
    ):
        nearest_idx[probe_idx] = candidates[sq_dist.argmin(axis=1)]
    distances = _haversine(probes, targets[:, nearest_idx])
    return np.where(distances <= limit_m, distances, np.nan)


def nearest_pairs(
    probes: np.ndarray,
    targets: np.ndarray,
    k: int,
    limit_m: float,
    with_ties: bool = False,
) -> list[np.ndarray]:
    """Return probe, target, distance and rank arrays for each probe's ``k`` nearest targets within ``limit_m``.

    Ties are broken by target index, or share a rank if ``with_ties`` is set.
    """
    pair_chunks = [np.empty((2, 0), dtype=int)]
    eligible = _limit_targets_per_point(targets, k)
    for probe_idx, candidates, sq_dist in _iter_neighbourhoods(
        probes, targets[:, eligible], _make_knn_filter(k, limit_m)
    ):
        cutoff = (
            np.sqrt(_kth_smallest(sq_dist, k) + 2 * _DOT_PRODUCT_TOLERANCE)
            + TOLERANCE_M
        )
        row, column = np.divmod(
            np.flatnonzero(sq_dist <= cutoff[:, None] ** 2), len(candidates)
        )
        pair_chunks.append(np.stack([probe_idx[row], eligible[candidates[column]]]))
    probe, target = np.concatenate(pair_chunks, axis=1)
    distance = _haversine(probes[:, probe], targets[:, target])
    order = np.lexsort((target, distance, probe))
    probe, target, distance = probe[order], target[order], distance[order]
    position = np.arange(len(probe))
    if with_ties:
        is_tied = (np.diff(probe, prepend=-1) == 0) & (
            np.diff(distance, prepend=0) == 0
        )
        position = np.maximum.accumulate(np.where(is_tied, 0, position))
    rank = (position - np.searchsorted(probe, probe) + 1).astype(np.int32)
    return [
        column[(rank <= k) & (distance <= limit_m)]
        for column in (probe, target, distance, rank)
    ]


def compute_group_coverage(
    probes: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    groups: np.ndarray,
    radius_m: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of target groups covering each probe, and the total probe weight covered per group ID."""
    chord_limit = _arc_to_chord(radius_m)
    order = np.argsort(groups)
    per_probe = np.zeros(probes.shape[1], np.int64)
    per_group = np.zeros(groups.max() + 1, np.int64)
    neighbourhoods = _iter_neighbourhoods(
        probes,
        targets[:, order],
        lambda probe_idx, candidates, centre_dist, spread: centre_dist
        <= chord_limit + spread,
    )
    for probe_idx, candidates, sq_dist in neighbourhoods:
        group_ids, starts = np.unique(groups[order[candidates]], return_index=True)
        covered = np.logical_or.reduceat(
            sq_dist <= chord_limit**2 + _DOT_PRODUCT_TOLERANCE, starts, axis=1
        )
        per_probe[probe_idx] += covered.sum(axis=1)
        per_group[group_ids] += weights[probe_idx] @ covered
    return per_probe, per_group


def match_groups(
    points: np.ndarray,
    surplus: np.ndarray,
    groups: np.ndarray,
    limit_m: float,
    is_open: np.ndarray,
) -> list[np.ndarray]:
    """Match like :func:`match_nearest` for many group IDs at once, returning source, sink, distance and amount arrays.

    Shorter matches never depend on longer ones. Dense groups are therefore matched within a few metres first, where
    each point has few candidates, and the radius grows as points are used up. Cost scales with the number of points.
    """
    remaining = np.abs(surplus)
    deferred = is_open.copy()
    is_source = surplus > 0
    projected = _project_to_plane(points, groups)
    group_sizes = np.bincount(groups)
    match_chunks = [np.empty((3, 0), np.int64)]

    def match_sparse(
        point_idx: np.ndarray, reach_m: float, max_pairs: np.ndarray
    ) -> np.ndarray:
        """Match within ``reach_m``, skipping groups with too many candidates. Return the skipped point indices."""
        sources = point_idx[is_source[point_idx]]
        sinks = point_idx[~is_source[point_idx]]
        # Skip pairs where both endpoints are deferred, as they cannot affect the result.
        sides = [
            (sources[~deferred[sources]], sinks),
            (sources[deferred[sources]], sinks[~deferred[sinks]]),
        ]
        ranges = [
            _find_candidate_ranges(projected, groups, source_idx, sink_idx, reach_m)
            for source_idx, sink_idx in sides
        ]
        is_dense = (
            sum(
                np.bincount(groups[source_idx], lengths, len(group_sizes))
                for source_idx, _, lengths, _ in ranges
            )
            > max_pairs
        )
        candidates = [
            _expand_ranges(
                source_idx, starts, lengths * ~is_dense[groups[source_idx]], sink_idx
            )
            for source_idx, starts, lengths, sink_idx in ranges
        ]
        source, sink = np.concatenate(candidates, axis=1)
        match_chunks.append(
            _match_greedily(
                *_sort_pairs_by_distance(points, source, sink, reach_m),
                remaining,
                deferred,
            )
        )
        return point_idx[is_dense[groups[point_idx]]]

    def match_recursively(point_idx: np.ndarray, reach_m: float) -> None:
        point_counts = np.bincount(groups[point_idx], minlength=len(group_sizes))
        dense_idx = match_sparse(point_idx, reach_m, _TYPICAL_CANDIDATES * point_counts)
        if not len(dense_idx):
            return
        if reach_m > _MIN_ROW_HEIGHT_M:
            match_recursively(dense_idx, min(reach_m, GLOBE_CELL_SIZE_M) / 3)
        # Groups that stay dense, e.g. a source cluster next to a sink cluster, are matched without listing all pairs.
        dense_idx = match_sparse(
            dense_idx[remaining[dense_idx] > 0], reach_m, _MAX_CANDIDATES * group_sizes
        )
        for member_idx in (
            dense_idx[groups[dense_idx] == group]
            for group in np.unique(groups[dense_idx])
        ):
            group_points = points[:, member_idx]
            deferred_idx = np.flatnonzero(deferred[member_idx]).tolist()
            supply = remaining[member_idx] * is_source[member_idx]
            demand = remaining[member_idx] * ~is_source[member_idx]
            pairs = np.array(
                match_nearest(
                    group_points,
                    supply,
                    group_points,
                    demand,
                    limit_m,
                    deferred_idx,
                    deferred_idx,
                ),
                "i8, i8, f8, i8",
            )
            match_chunks.append(
                np.stack(
                    [member_idx[pairs["f0"]], member_idx[pairs["f1"]], pairs["f3"]]
                )
            )
            remaining[member_idx] = 0

    for batch_idx in range(math.ceil(len(group_sizes) / _MAX_GROUPS)):
        match_recursively(
            np.flatnonzero((remaining > 0) & (groups // _MAX_GROUPS == batch_idx)),
            limit_m,
        )
    source, sink, amount = np.concatenate(match_chunks, axis=1)
    return [
        source,
        sink,
        _haversine(points.take(source, axis=1), points.take(sink, axis=1)),
        amount,
    ]


def _project_to_plane(points: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Project each group onto its best-aligned coordinate plane, in positive whole metres. Projection never increases distances."""
    xyz = _to_cartesian(points)
    normal_axis = np.argmax(
        [np.bincount(groups, np.abs(axis)) for axis in xyz], axis=0
    )[groups]
    projected = np.stack(
        [
            np.where(normal_axis == 0, xyz[1], xyz[0]),
            np.where(normal_axis == 2, xyz[1], xyz[2]),
        ]
    )
    return (projected + GLOBE_CELL_SIZE_M // 2).astype(np.int64)


def _find_candidate_ranges(
    projected: np.ndarray,
    groups: np.ndarray,
    sources: np.ndarray,
    sinks: np.ndarray,
    reach_m: float,
) -> tuple[np.ndarray, ...]:
    """Sort sinks into grid rows so that three index ranges cover all of a source's candidates in its group.

    Returns the source, start and length of each range, and the sorted sinks.
    """
    radius = max(
        math.ceil(min(reach_m + TOLERANCE_M, GLOBE_CELL_SIZE_M)), _MIN_ROW_HEIGHT_M
    )

    def sort_by_grid_key(point_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = (
            groups[point_idx] % _MAX_GROUPS * (GLOBE_CELL_SIZE_M // _MIN_ROW_HEIGHT_M)
            + projected[1][point_idx] // radius
        )
        sort_keys = row * GLOBE_CELL_SIZE_M + projected[0][point_idx]
        order = sort_keys.argsort()
        return point_idx[order], sort_keys[order]

    (sources, source_keys), (sinks, sink_keys) = sort_by_grid_key(
        sources
    ), sort_by_grid_key(sinks if len(sources) else sources)
    search_keys = source_keys + GLOBE_CELL_SIZE_M * np.arange(-1, 2)[:, None]
    row_offsets = projected[0][sources]
    starts = sink_keys.searchsorted(
        (search_keys - np.minimum(row_offsets, radius)).ravel()
    )
    stops = sink_keys.searchsorted(
        (search_keys + np.minimum(GLOBE_CELL_SIZE_M - 1 - row_offsets, radius)).ravel(),
        "right",
    )
    return np.tile(sources, 3), starts, stops - starts, sinks


def _expand_ranges(
    sources: np.ndarray, starts: np.ndarray, lengths: np.ndarray, sinks: np.ndarray
) -> np.ndarray:
    positions = np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )
    return np.stack([np.repeat(sources, lengths), sinks[positions]])


def _sort_pairs_by_distance(
    points: np.ndarray, source: np.ndarray, sink: np.ndarray, reach_m: float
) -> list[np.ndarray]:
    """Return the pairs within ``reach_m``, sorted by distance, source and sink."""
    distance = _haversine(points.take(source, axis=1), points.take(sink, axis=1))
    order = np.flatnonzero(distance <= reach_m)
    order = order[distance[order].argsort()]
    # Sorting by three keys is slow, and only the few ties need it.
    tied_with_next = np.flatnonzero(np.diff(distance[order]) == 0)
    tie_positions = np.union1d(tied_with_next, tied_with_next + 1)
    tied = order[tie_positions]
    order[tie_positions] = tied[np.lexsort((sink[tied], source[tied], distance[tied]))]
    return [source[order], sink[order]]


def _match_greedily(
    source: np.ndarray, sink: np.ndarray, remaining: np.ndarray, deferred: np.ndarray
) -> np.ndarray:
    """Match pairs in order and return each match's source, sink and amount. Mutates ``remaining`` and ``deferred``."""
    # Scalar access is faster through a memoryview than through NumPy indexing.
    remaining = memoryview(remaining)
    deferred = memoryview(deferred)
    matches = []
    for source_idx, sink_idx in zip(memoryview(source), memoryview(sink), strict=True):
        if not ((supply := remaining[source_idx]) and (demand := remaining[sink_idx])):
            continue
        if deferred[source_idx] or deferred[sink_idx]:
            deferred[source_idx] = deferred[sink_idx] = True
        else:
            amount = min(supply, demand)
            remaining[source_idx], remaining[sink_idx] = (
                supply - amount,
                demand - amount,
            )
            matches += source_idx, sink_idx, amount
    return np.array(matches, np.int64).reshape(-1, 3).T


def match_nearest(
    sources: np.ndarray,
    supply: np.ndarray,
    sinks: np.ndarray,
    demand: np.ndarray,
    limit_m: float,
    open_sources: Sequence[int] = (),
    open_sinks: Sequence[int] = (),
) -> list[tuple[int, int, float, int]]:
    """Greedily match supply to demand, closest first, until no remaining pair is within ``limit_m``.

    Returns the source, sink, distance and amount of each match. Ties are broken by source index, then sink index.
    A pair is matched only once its endpoints are mutual nearest neighbours among the remaining points, so the number
    of candidates per iteration affects performance only.

    Open sources and sinks may have matches outside this input. They stay unmatched, as do points that depend on them.
    """
    supply = supply.tolist()
    demand = demand.tolist()
    matches = []
    active_sources = np.flatnonzero(supply)
    active_sinks = np.flatnonzero(demand)
    while len(active_sources) and len(active_sinks):
        source, sink, distance, is_mutual = _candidate_pairs(
            sources[:, active_sources], sinks[:, active_sinks], limit_m
        )
        pairs = (active_sources[source], active_sinks[sink], distance, is_mutual)
        deferred_sources = set(open_sources)
        deferred_sinks = set(open_sinks)
        prev_match_count = len(matches)
        for source_idx, sink_idx, distance_m, mutual in zip(
            *(column.tolist() for column in pairs), strict=True
        ):
            if not (supply[source_idx] and demand[sink_idx]):
                continue
            if (
                mutual
                and source_idx not in deferred_sources
                and sink_idx not in deferred_sinks
            ):
                amount = min(supply[source_idx], demand[sink_idx])
                supply[source_idx] -= amount
                demand[sink_idx] -= amount
                matches.append((source_idx, sink_idx, distance_m, amount))
            else:
                # While this pair is unresolved, neither endpoint may take a more distant match.
                deferred_sources.add(source_idx)
                deferred_sinks.add(sink_idx)
        if len(matches) == prev_match_count:
            break
        active_sources = np.intersect1d(active_sources[source], np.flatnonzero(supply))
        active_sinks = np.intersect1d(active_sinks[sink], np.flatnonzero(demand))
    return matches


def _candidate_pairs(
    sources: np.ndarray, sinks: np.ndarray, limit_m: float
) -> list[np.ndarray]:
    """Return source, sink, distance and a mutual flag for nearest-neighbour pairs in either direction, closest first."""
    source_k, sink_k = (
        max(4, _MATRIX_CELLS // side.shape[1]) for side in (sources, sinks)
    )
    source, sink, distance, rank = nearest_pairs(sources, sinks, source_k, limit_m)
    is_mutual = np.ones(len(source), bool)
    # If no source reached its neighbour cap, these are already all the pairs within the limit.
    if (rank == source_k).any():
        reverse_sink, reverse_source, _, _ = nearest_pairs(
            sinks, sources, sink_k, limit_m
        )
        pair_keys = np.concatenate([source, reverse_source]) * sinks.shape[
            1
        ] + np.concatenate([sink, reverse_sink])
        pair_keys, pair_counts = np.unique(pair_keys, return_counts=True)
        source, sink = np.divmod(pair_keys, sinks.shape[1])
        distance, is_mutual = (
            _haversine(sources[:, source], sinks[:, sink]),
            pair_counts == 2,
        )
    order = np.argsort(distance, kind="stable")
    return [column[order] for column in (source, sink, distance, is_mutual)]


def _iter_neighbourhoods(
    probes: np.ndarray, targets: np.ndarray, candidate_filter: Callable
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probe indices, candidate target indices and squared chord distances for small groups of nearby probes.

    Probes are bisected repeatedly. At each step ``candidate_filter`` prunes the candidates, given their distances
    from the probes' bounding-box centre (``centre_dist``) and the probes' bounding radius (``spread``).
    """
    probes = _to_cartesian(probes)
    targets = _to_cartesian(targets)
    stack = [(np.arange(probes.shape[1]), np.arange(targets.shape[1]))]
    while stack:
        probe_idx, candidates = stack.pop()
        probe_xyz = probes.take(probe_idx, axis=1)
        bbox_min = probe_xyz.min(axis=1)
        bbox_max = probe_xyz.max(axis=1)
        centre = (bbox_min + bbox_max)[:, None] / 2
        spread = math.dist(bbox_min, bbox_max) / 2 + TOLERANCE_M
        target_offsets = targets.take(candidates, axis=1) - centre
        selected = np.flatnonzero(
            candidate_filter(
                probe_idx, candidates, np.sqrt(_squared_norms(target_offsets)), spread
            )
        )
        candidates = candidates[selected]
        if (
            len(probe_idx) * len(candidates) > _MATRIX_CELLS
            and spread > 2 * TOLERANCE_M
        ):
            split_axis = (bbox_max - bbox_min).argmax()
            in_lower_half = probe_xyz[split_axis] <= centre[split_axis]
            stack += [
                (probe_idx[in_lower_half], candidates),
                (probe_idx[~in_lower_half], candidates),
            ]
        elif len(candidates):
            yield probe_idx, candidates, _squared_chords(
                probe_xyz - centre, target_offsets[:, selected], spread
            )


def _make_knn_filter(k: int, limit_m: float) -> Callable:
    chord_limit = _arc_to_chord(limit_m)
    return (
        lambda probe_idx, candidates, centre_dist, spread: centre_dist
        <= min(_kth_smallest(centre_dist, k) + spread, chord_limit) + spread
    )


def _limit_targets_per_point(targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` targets at each location. Further duplicates would only add ties."""
    points = targets[0] + 1j * targets[1]
    order = points.argsort(kind="stable")
    return np.delete(order, k + np.flatnonzero(points[order[k:]] == points[order[:-k]]))


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    index = min(k, values.shape[-1]) - 1
    return np.partition(values, index)[..., index] if index else values.min(axis=-1)


def _to_cartesian(points: np.ndarray) -> np.ndarray:
    """Convert to Earth-centred coordinates in metres, shaped ``(3, n)``. Chord and arc distances rank pairs identically."""
    lon, lat = np.radians(points)
    return EARTH_RADIUS_M * np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("i...,i...->...", vectors, vectors)


def _squared_chords(a: np.ndarray, b: np.ndarray, spread: float) -> np.ndarray:
    """Return pairwise squared distances between ``a`` and ``b``. Norms in ``a`` must not exceed ``spread``."""
    if spread > _DOT_PRODUCT_MAX_SPREAD_M:
        return _squared_norms(a[:, :, None] - b[:, None, :])
    augmented_a = np.vstack([-2 * a, _squared_norms(a), np.ones(a.shape[1])])
    return augmented_a.T @ np.vstack([b, np.ones(b.shape[1]), _squared_norms(b)])


def _arc_to_chord(distance_m: float | np.ndarray) -> np.ndarray:
    return (
        2
        * EARTH_RADIUS_M
        * np.sin(np.minimum(distance_m / (2 * EARTH_RADIUS_M), np.pi / 2))
    )


def _haversine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    hav_lon, hav_lat = np.sin(np.radians(b - a) / 2) ** 2
    haversine = hav_lat + np.cos(np.radians(a[1])) * np.cos(np.radians(b[1])) * hav_lon
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))
