"""Test spatial joins against brute-force results on skewed data with duplicates and outliers."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbside.operators import block_search
from kerbside.operators.balance import BROADCAST_ROWS_SETTING
from kerbside.operators.blocks import BLOCK_POINTS_SETTING, JoinSide
from kerbside.operators.matching import match_surpluses
from kerbside.operators.spatial import (
    count_groups_within,
    counts_and_nearest,
    groups_within,
    nearest_distance,
    nearest_points,
    pairs_within,
    radius_counts,
    radius_totals,
    sum_weight_near_groups,
    with_nearest,
)
from kerbside.operators.staging import create_small_dataframe
from kerbside.plans.tables import tourist_attractions_proximity
from kerbside.streaming.tables import stream_attraction_proximity
from tests.awkward import FAR_POINTS
from tests.compare import assert_matches_sql, assert_same_rows, haversine
from tests.feeds import (
    make_attraction_feature,
    day,
    make_hawker_feature,
    write_raw_tables,
    make_raw_place_row,
    make_station_exit_feature,
)
from tests.golden import make_golden_rows
from tests.settings import configured

RADII = {"near": 100, "far": 700}


def generate_skewed_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate points with about a third in one dense cluster, plus a few distant outliers."""
    rng = random.Random(seed)
    widths = [rng.choice([0.001, 0.05, 0.05]) for _ in range(count)]
    city_points = [
        (103.85 + rng.uniform(-width, width), 1.3 + rng.uniform(-width, width))
        for width in widths
    ]
    outliers = [
        (lon + rng.uniform(0, 1e-3), lat - rng.uniform(0, 1e-4))
        for lon, lat in FAR_POINTS[seed % 3 :]
    ]
    return city_points + outliers


PROBES = [*generate_skewed_points(1, 150), (-76.15, -1.3)]
TARGETS = [
    (index % 5 % 3, *point, 1 + index % 2)
    for index, point in enumerate(generate_skewed_points(2, 400) + [PROBES[0]] * 90)
]
TARGETS += [(3, *point, 1) for point in generate_skewed_points(3, 10)]


@pytest.fixture(params=["compact", "gridded"])
def any_size(request, spark):
    """Run a test with default settings, then as if both sides exceeded the block size and broadcast threshold."""
    with configured(
        spark,
        (
            {}
            if request.param == "compact"
            else {BLOCK_POINTS_SETTING: 40, BROADCAST_ROWS_SETTING: 0}
        ),
    ):
        yield


@pytest.fixture
def probes(spark):
    return create_small_dataframe(
        spark, [*PROBES, (None, None)], "lon double, lat double"
    )


@pytest.fixture
def targets(spark):
    return create_small_dataframe(
        spark,
        [*TARGETS, (0, None, None, 1)],
        "time int, lon double, lat double, taxis bigint",
    )


def distances_by_time(probe) -> dict[int, list[tuple[float, int]]]:
    distances = defaultdict(list)
    for time, lon, lat, taxis in TARGETS:
        distances[time].append((haversine(probe, (lon, lat)), taxis))
    return distances


def counts(weighted_distances) -> list[int]:
    return [
        sum(taxis for distance_m, taxis in weighted_distances if distance_m <= radius)
        for radius in RADII.values()
    ]


def test_counts_and_nearest_without_distance_limit(any_size, probes, targets):
    result_df = counts_and_nearest(probes, targets, RADII, by=["time"], weight="taxis")
    expected = [
        (*probe, time, *counts(distances), min(distances)[0])
        for probe in PROBES
        for time, distances in distances_by_time(probe).items()
    ]
    assert_same_rows(
        result_df.select("lon", "lat", "time", *RADII, "distance_m"), expected
    )


def test_radius_counts_keeps_zeros_and_respects_join_keys(any_size, probes, targets):
    keyed_probes_df = probes.selectExpr("*", "explode(array(1, 3, 7)) AS time")
    result_df = radius_counts(
        keyed_probes_df, targets, RADII, on=["time"], weight="taxis"
    )
    expected = [
        (*probe, time, *counts(distances_by_time(probe)[time]))
        for probe in PROBES
        for time in (1, 3)
    ]
    assert_same_rows(result_df.select("lon", "lat", "time", *RADII), expected)


def test_nearest_distance_is_null_beyond_limit(any_size, probes, targets):
    nearest = [
        (*probe, time, min(distances)[0])
        for probe in PROBES
        for time, distances in distances_by_time(probe).items()
    ]
    assert_same_rows(
        nearest_distance(probes, targets, limit_m=300, by=["time"]).select(
            "lon", "lat", "time", "distance_m"
        ),
        [
            (*key, distance_m if distance_m <= 300 else None)
            for *key, distance_m in nearest
        ],
    )


def test_nearest_points_break_ties_by_target_columns(any_size, spark, probes):
    target_rows = [(-index, lon, lat) for index, (_, lon, lat, _) in enumerate(TARGETS)]
    result_df = nearest_points(
        probes,
        create_small_dataframe(spark, target_rows, "id int, lon double, lat double"),
        k=3,
    )
    ranked = {
        probe: sorted(
            (haversine(probe, point), target_id) for target_id, *point in target_rows
        )[:3]
        for probe in PROBES
    }
    assert_same_rows(
        result_df.select("lon", "lat", "closeness_rank", "distance_m", "id"),
        [
            (*probe, rank, *match)
            for probe, matches in ranked.items()
            for rank, match in enumerate(matches, start=1)
        ],
    )


def test_with_nearest_keeps_every_probe(spark, probes):
    target_df = create_small_dataframe(
        spark, [("only", 103.85, 1.3)], "name string, lon double, lat double"
    )
    expected = [
        (*probe, "only" if haversine(probe, (103.85, 1.3)) <= 2000 else None)
        for probe in PROBES
    ]
    assert_same_rows(
        with_nearest(probes, target_df, 2000).select("lon", "lat", "name"),
        [*expected, (None, None, None)],
    )
    assert (
        with_nearest(probes, target_df.limit(0), 2000).filter("name IS NULL").count()
        == len(PROBES) + 1
    )


def test_pairs_within(either_join, probes, targets):
    pairs = [
        (*probe, lon, lat, haversine(probe, (lon, lat)))
        for probe in PROBES
        for _, lon, lat, _ in TARGETS
    ]
    assert_same_rows(
        pairs_within(probes, targets, 400).select(
            "lon", "lat", "target_lon", "target_lat", "distance_m"
        ),
        [pair for pair in pairs if pair[-1] <= 400],
    )


def test_groups_within(probes, targets):
    expected = {
        (*probe, time)
        for probe in PROBES
        for time, *point, _ in TARGETS
        if haversine(probe, point) <= 400
    }
    assert_same_rows(
        groups_within(probes, targets, 400, "time").select("lon", "lat", "time"),
        expected,
    )


def test_skewed_group_is_split_into_bounded_blocks(spark):
    points_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS time", "id / 1e4 AS lon", "0D AS lat"
    )
    with configured(spark, {BLOCK_POINTS_SETTING: 500}):
        block_sizes = [
            size
            for (size,) in JoinSide.of(points_df, ["time"])
            .blocks("block")
            .selectExpr("size(block)")
            .collect()
        ]
    assert sum(block_sizes) == 9000
    assert max(block_sizes) < 600


@pytest.mark.parametrize("seed", range(4))
def test_block_search_with_pruning_matches_brute_force(seed):
    probe_coords = np.array(generate_skewed_points(seed, 700)).T
    target_coords = np.array(
        generate_skewed_points(seed + 7, 900) + [(103.85, 1.3)] * 50
    ).T
    weights = np.arange(target_coords.shape[1]) % 4
    distances = np.array(
        [
            [haversine(probe, target) for target in target_coords.T.tolist()]
            for probe in probe_coords.T.tolist()
        ]
    )

    radii = [0, 60, 500, 4000, 3e7]
    assert (
        block_search.count_within(probe_coords, target_coords, weights, radii)
        == [(distances <= r) @ weights for r in radii]
    ).all()
    assert block_search.nearest_distances(
        probe_coords, target_coords, math.inf
    ) == pytest.approx(distances.min(axis=1), abs=1e-6)
    _, target_indices, _, _ = block_search.nearest_pairs(
        probe_coords, target_coords, 4, math.inf
    )
    assert (
        target_indices.reshape(-1, 4) == distances.argsort(axis=1, kind="stable")[:, :4]
    ).all()


def test_radius_totals_match_aggregated_counts_over_time(any_size, probes, targets):
    expected = []
    for probe, parity in ((probe, parity) for probe in PROBES for parity in (0, 1)):
        aggregates = []
        for radius in RADII.values():
            times = [
                time
                for time, *point, _ in TARGETS
                if time % 2 == parity and haversine(probe, point) <= radius
            ]
            time_counts = Counter(times).values()
            aggregates += [
                len(times),
                len(time_counts),
                min(time_counts, default=None),
                max(time_counts, default=None),
            ]
        expected += [(parity, *probe, *aggregates)] * any(aggregates)
    keyed_targets_df = targets.selectExpr("*", "time % 2 AS parity")
    assert_same_rows(
        radius_totals(probes, keyed_targets_df, RADII, over="time", by=["parity"]),
        expected,
    )


def test_group_aggregations_count_each_probe_group_pair_once(any_size, spark, probes):
    station_rows = [
        (max(index % 90, 30), *point) for index, (_, *point, _) in enumerate(TARGETS)
    ]
    stations_df = create_small_dataframe(
        spark, station_rows, "station int, lon double, lat double"
    )
    pairs_in_radius = {
        (probe, station)
        for probe in PROBES
        for station, *point in station_rows
        if haversine(probe, point) <= 700
    }
    per_probe = Counter(probe for probe, _ in pairs_in_radius)
    per_station = Counter(station for _, station in pairs_in_radius)
    assert_same_rows(
        count_groups_within(probes, stations_df, 700, "station"),
        [(*probe, n) for probe, n in per_probe.items()],
    )
    weight_sums_df = sum_weight_near_groups(
        probes.selectExpr("*", "3L AS taxis"), "taxis", stations_df, 700, "station"
    )
    assert_same_rows(
        weight_sums_df, [(station, 3 * count) for station, count in per_station.items()]
    )


def test_targets_are_broadcast_once_regardless_of_probe_count(
    spark, monkeypatch, capsys
):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda table: (broadcast_sizes.append(table.nbytes), original_broadcast(table))[
            1
        ],
    )
    target_points = generate_skewed_points(4, 20)
    for count in (200, 2000):
        probe_points = generate_skewed_points(5, count)
        input_dfs = [
            create_small_dataframe(spark, rows, "lon double, lat double")
            for rows in (probe_points, target_points)
        ]
        with configured(spark, {BLOCK_POINTS_SETTING: 40}):
            result_df = with_nearest(*input_dfs, 900)
        result_df.explain()
        assert "Exchange" not in capsys.readouterr().out
        nearest = [
            (*probe, min(haversine(probe, target) for target in target_points))
            for probe in probe_points
        ]
        expected = [
            (lon, lat, distance_m if distance_m <= 900 else None)
            for lon, lat, distance_m in nearest
        ]
        assert_same_rows(result_df.select("lon", "lat", "distance_m"), expected)
    assert broadcast_sizes[0] == broadcast_sizes[1]


def brute_force_greedy_match(
    coords: np.ndarray, surplus: np.ndarray, limit_m: float
) -> list[tuple[int, int, int]]:
    """Return (source, sink, amount) matches from a greedy pass over all pairs, closest first."""
    sources, sinks = np.nonzero((surplus > 0)[:, None] & (surplus < 0))
    distances = block_search._haversine(coords[:, sources], coords[:, sinks])
    remaining = np.abs(surplus)
    matches = []
    for distance_m, source, sink in sorted(
        zip(distances.tolist(), sources.tolist(), sinks.tolist(), strict=True)
    ):
        if distance_m <= limit_m and (
            amount := int(min(remaining[source], remaining[sink]))
        ):
            remaining[[source, sink]] -= amount
            matches.append((source, sink, amount))
    return sorted(matches)


def changed_points(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted points and surpluses for a district, a dense cluster, a grid with distance ties and the date line."""
    rng = np.random.default_rng(seed)
    district, cluster = (
        [103.85, 1.3] + rng.uniform(-width, width, (300, 2)) for width in (0.03, 0.001)
    )
    grid = [
        (103.75 + east / 4096, 1.25 + north / 4096)
        for east in range(10)
        for north in range(10)
    ]
    date_line = [((-1) ** index * 179.999, index / 1000) for index in range(20)]
    coords = np.unique(np.concatenate([district, cluster, grid, date_line]), axis=0).T
    return coords, rng.choice([-9, -2, -1, -1, -1, 1, 1, 1, 2, 9], coords.shape[1])


@pytest.mark.parametrize("matrix_cells", [500, 64_000, 1_000_000])
@pytest.mark.parametrize("seed", range(3))
def test_matching_is_closest_first_regardless_of_candidate_limit(
    monkeypatch, seed, matrix_cells
):
    monkeypatch.setattr(block_search, "_MATRIX_CELLS", matrix_cells)
    coords, surplus = changed_points(seed)
    matches = block_search.match_nearest(
        coords, surplus.clip(0), coords, (-surplus).clip(0), 800
    )
    assert sorted(
        (source, sink, amount) for source, sink, _, amount in matches
    ) == brute_force_greedy_match(coords, surplus, 800)


def run_grouped_matching(
    coords: np.ndarray, surplus: np.ndarray, group_ids: np.ndarray, limit_m: float
) -> list[tuple]:
    sources, sinks, _, amounts = block_search.match_groups(
        coords, surplus, group_ids, limit_m, np.zeros(len(group_ids), bool)
    )
    return sorted(zip(sources.tolist(), sinks.tolist(), amounts.tolist(), strict=True))


@pytest.mark.parametrize("limit_m", [0, 3, 800, math.inf])
def test_grouped_matching_equals_matching_each_group_separately(limit_m):
    rng = np.random.default_rng(7)
    signs = np.repeat([1, -1], 150)
    adjacent_clusters = np.array(
        [103.85 + signs / 1000, np.full(300, 1.3)]
    ) + rng.uniform(0, 1e-4, (2, 300))
    one_metre_cluster = np.array([[45.0], [35.3]]) + rng.uniform(0, 1e-5, (2, 300))
    global_points = rng.uniform(-200, 200, (2, 300))
    groups = [
        *map(changed_points, (1, 2)),
        *(
            (points, signs)
            for points in (adjacent_clusters, one_metre_cluster, global_points)
        ),
    ]
    expected, group_ids = [], []
    for group_id, group in enumerate(groups):
        expected += [
            (len(group_ids) + source, len(group_ids) + sink, n)
            for source, sink, n in brute_force_greedy_match(*group, limit_m)
        ]
        group_ids += [group_id] * len(group[1])
    coords, surplus = map(np.hstack, zip(*groups, strict=True))
    assert (
        run_grouped_matching(coords, surplus, np.array(group_ids), limit_m) == expected
    )


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_distance_computations_per_point_stay_bounded_as_density_grows(
    monkeypatch, count
):
    pair_counts = []
    original_haversine = block_search._haversine
    monkeypatch.setattr(
        block_search,
        "_haversine",
        lambda a, b: (pair_counts.append(a.shape[1]), original_haversine(a, b))[1],
    )
    rng = np.random.default_rng(count)
    widths = np.where(np.arange(count) % 10, 0.1, 0.0015)
    coords = np.array([[103.85], [1.3]]) + widths * rng.uniform(-1, 1, (2, count))
    assert (
        len(
            run_grouped_matching(
                coords, rng.choice([-1, 1], count), np.zeros(count, int), 1000
            )
        )
        > count / 4
    )
    assert sum(pair_counts) < 6 * count


@pytest.mark.parametrize("block_points", [65_536, 60])
def test_matching_is_independent_of_block_size(spark, block_points):
    rows, expected = [], []
    for step in (1, 2):
        coords, surplus = changed_points(step)
        points = coords.T.tolist()
        rows += [
            (step, *point, change)
            for point, change in zip(points, surplus.tolist(), strict=True)
        ]
        expected += [
            (step, *points[source], *points[sink], n)
            for source, sink, n in brute_force_greedy_match(coords, surplus, 800)
        ]
    surplus_df = create_small_dataframe(
        spark, rows, "step int, lon double, lat double, surplus bigint"
    )
    with configured(spark, {BLOCK_POINTS_SETTING: block_points}):
        matches = (
            match_surpluses(surplus_df, ["step"], 800).drop("distance_m").collect()
        )
    assert sorted(map(tuple, matches)) == sorted(expected)


@pytest.mark.parametrize("block_points", [65_536, 120])
def test_matching_leaves_no_surplus_within_radius_of_deficit(spark, block_points):
    rng = random.Random(6)
    remaining = {
        (step, *point): rng.randint(-3, 3)
        for step, size in ((1, 300), (2, 9))
        for point in generate_skewed_points(step, size)
    }
    remaining[1, 103.85, 1.3] = 60
    surplus_df = create_small_dataframe(
        spark,
        [(*key, n) for key, n in remaining.items()],
        "step int, lon double, lat double, surplus bigint",
    )
    with configured(spark, {BLOCK_POINTS_SETTING: block_points}):
        matches = match_surpluses(surplus_df, ["step"], 800).collect()
    for step, lon, lat, *target, distance_m, amount in matches:
        assert distance_m == pytest.approx(haversine((lon, lat), target))
        assert distance_m <= 800
        remaining[step, lon, lat] -= amount
        remaining[(step, *target)] += amount
        assert remaining[step, lon, lat] >= 0 >= remaining[(step, *target)]
    sources, sinks = (
        [key for key, surplus in remaining.items() if sign * surplus > 0]
        for sign in (1, -1)
    )
    assert all(
        haversine(source[1:], sink[1:]) > 800
        for source in sources
        for sink in sinks
        if source[0] == sink[0]
    )


@pytest.mark.parametrize(
    ("job", "block_points"),
    [
        (tourist_attractions_proximity, 1000),
        (tourist_attractions_proximity, 2),
        (stream_attraction_proximity, 1000),
    ],
)
def test_equidistant_neighbours_break_ties_by_id_not_direction(
    spark, tmp_path, job, block_points
):
    west, east = ([103.75 + sign / 1024, 1.25] for sign in (-1, 1))
    attractions = [
        make_attraction_feature(f"Sight {index}", [103.75, 1.25 + index / 512])
        for index in range(3)
    ]
    rows = make_golden_rows(
        raw_tourist_attractions=[make_raw_place_row(day(0), *attractions)],
        raw_hawker_centres=[
            make_raw_place_row(
                day(0),
                make_hawker_feature("B", west),
                make_hawker_feature("A", east),
                make_hawker_feature("Far", [104, 1.3]),
            )
        ],
        raw_mrt_station_exits=[
            make_raw_place_row(
                day(0),
                make_station_exit_feature("WEST", None, west),
                make_station_exit_feature("EAST", "1", east),
            )
        ],
    )
    with configured(
        spark,
        {BLOCK_POINTS_SETTING: block_points, BROADCAST_ROWS_SETTING: block_points},
    ):
        report_df = job(spark, write_raw_tables(tmp_path, rows))
    assert_same_rows(
        report_df.select("nearest_hawker_name", "nearest_mrt_name"), [("A", "EAST")] * 3
    )
    assert_matches_sql(report_df, "tourist_attractions_proximity", str(tmp_path))
