"""Validate model and inference output against brute force, synthetic ground truth and holdout days."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from kerbside.operators.staging import create_small_dataframe
from kerbside.reports import clusters, forecasts, movement, planning
from kerbside.sources import feeds
from kerbside.sources.warehouse import LEARNED, Warehouse
from tests.compare import assert_same_rows, haversine, run_reference_sql
from tests.feeds import (
    box,
    day,
    make_district_row,
    write_raw_tables,
    minute,
    make_raw_taxi_row,
)
from tests.golden import METRES_PER_DEGREE, make_golden_rows

CITY_DISTRICTS = [make_district_row(1, "All", [[box(103, 1, 104, 2)]])]


def points(rows) -> list[tuple[float, float]]:
    return [(row["lon"], row["lat"]) for row in rows]


@pytest.mark.parametrize("feeds_dir", ["awkward_dir", "small_dir"])
def test_stand_placement_matches_greedy_max_coverage(request, spark, feeds_dir):
    raw_dir = request.getfixturevalue(feeds_dir)
    sites = {
        row["location_id"]: (row["lon"], row["lat"])
        for row in run_reference_sql("unique_locations", raw_dir)
    }
    underserved = {
        row["location_id"]
        for row in run_reference_sql("site_nearest_taxi", raw_dir)
        if row["distance_m"] > 500
    }
    expected = []
    while underserved and len(expected) < 10:
        coverage = {
            site: {
                target
                for target in underserved
                if haversine(sites[site], sites[target]) <= 1000
            }
            for site in sites
        }
        best_site = min(
            sites, key=lambda site, coverage=coverage: (-len(coverage[site]), site)
        )
        underserved -= coverage[best_site]
        expected.append(
            (len(expected) + 1, best_site, len(coverage[best_site]), len(underserved))
        )
    assert_same_rows(planning.taxi_stand_placement(spark, raw_dir), expected)


@pytest.mark.parametrize("feeds_dir", ["awkward_dir", "small_dir", "medium_dir"])
def test_zone_centroids_converge_and_outperform_district_centres(
    request, spark, feeds_dir
):
    raw_dir = request.getfixturevalue(feeds_dir)
    taxis = points(run_reference_sql("positions_in_singapore", raw_dir))
    districts = (
        feeds.read_districts(spark, raw_dir)
        .select("centre_lon", "centre_lat")
        .collect()
    )
    zones = sorted(planning.taxi_zone_centres(spark, raw_dir).collect())

    def compute_squared_distances(centroids) -> np.ndarray:
        return (
            np.array(
                [
                    [haversine(taxi, centroid) for centroid in centroids]
                    for taxi in taxis
                ]
            )
            ** 2
        )

    squared_distances = compute_squared_distances(points(zones))
    labels = squared_distances.argmin(axis=1)
    cost = squared_distances.min(axis=1)
    assert [zone.zone_id for zone in zones] == list(range(1, len(districts) + 1))
    assert [zone.positions for zone in zones] == np.bincount(labels).tolist()
    assert [zone.rms_distance_m**2 for zone in zones] == pytest.approx(
        np.bincount(labels, cost) / np.bincount(labels)
    )
    assert cost.sum() <= 0.75 * compute_squared_distances(districts).min(axis=1).sum()
    cluster_means = [
        np.array(taxis)[labels == index].mean(axis=0) for index in range(len(zones))
    ]
    assert (
        compute_squared_distances(cluster_means).min(axis=1).sum() >= 0.97 * cost.sum()
    )


def test_one_zone_per_distinct_point_when_fewer_points_than_districts(spark, tmp_path):
    taxi_rows = [
        make_raw_taxi_row(
            minute(0), [[103.85, 1.3], [103.85, 1.3], [103.85001, 1.3], [0, 0], None]
        )
    ]
    raw_dir = write_raw_tables(
        tmp_path,
        {
            feeds.TAXIS: taxi_rows,
            "districts": [
                make_district_row(district_id, "", []) for district_id in range(4)
            ],
        },
    )
    zones_df = planning.taxi_zone_centres(spark, raw_dir)
    assert_same_rows(zones_df, [(1, 103.85, 1.3, 2, 0.0), (2, 103.85001, 1.3, 1, 0.0)])


def test_segments_explain_variance_in_daily_supply_profiles(spark, medium_dir):
    time_buckets_by_cell = defaultdict(list)
    for row in run_reference_sql("positions", medium_dir):
        time_buckets_by_cell[row["lon"] * 128 // 1, row["lat"] * 128 // 1].append(
            row["timestamp_sgt"].hour // 4
        )
    rows = clusters.area_supply_segments(spark, medium_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (
                *map(int, cell),
                len(buckets),
                *(np.bincount(buckets, minlength=6) / len(buckets)).tolist(),
            )
            for cell, buckets in time_buckets_by_cell.items()
            if len(buckets) >= 20
        ],
    )
    profiles = np.array([row[3:-1] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {1, 2, 3, 4}
    within_variance = sum(
        profiles[labels == label].var(axis=0).sum() * (labels == label).mean()
        for label in set(labels)
    )
    assert within_variance <= 0.7 * profiles.var(axis=0).sum()


def test_supply_forecast_outperforms_mean_baseline_on_holdout_day(spark, medium_dir):
    rows = forecasts.taxi_supply_forecast(spark, medium_dir).collect()
    supply = run_reference_sql("taxi_availability_by_district", medium_dir)
    test_day = max(row["timestamp_sgt"] for row in supply).date()
    train_counts = defaultdict(list)
    test_counts = defaultdict(list)
    for row in supply:
        hour = row["timestamp_sgt"].replace(minute=0, second=0, microsecond=0)
        series = (
            test_counts[row["district_id"], hour]
            if hour.date() == test_day
            else train_counts[row["district_id"]]
        )
        series.append(row["taxis"])
    expected = [
        (*key, float(np.mean(counts)), float(np.mean(train_counts[key[0]])))
        for key, counts in test_counts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(baseline - actual).mean()


@pytest.mark.parametrize("feeds_dir", ["small_dir", "medium_dir"])
def test_nearby_probability_outperforms_base_rate_on_holdout_day(
    request, spark, feeds_dir
):
    """With at least 100 training snapshots, the Brier score must be more than 10% below the baseline."""
    raw_dir = request.getfixturevalue(feeds_dir)
    observations = run_reference_sql("observations", raw_dir)
    test_day = max(row["timestamp_sgt"] for row in observations).date()
    ground_truth = [
        (row["location_id"], row["timestamp_sgt"], row["nearest_m"] <= 300)
        for row in observations
    ]
    rows = forecasts.taxi_nearby_probability(spark, raw_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [row for row in ground_truth if row[1].date() == test_day],
    )
    has_taxi, probability = np.array([row[2:] for row in rows]).T
    base_rate = np.mean(
        [label for _, time, label in ground_truth if time.date() < test_day]
    )
    assert 0 <= probability.min() <= probability.max() <= 1
    max_error_ratio = (
        0.9
        if len({time for _, time, _ in ground_truth if time.date() < test_day}) >= 100
        else 1
    )
    assert ((probability - has_taxi) ** 2).mean() < max_error_ratio * (
        (base_rate - has_taxi) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (forecasts.taxi_supply_forecast, "district_supply"),
        (forecasts.taxi_nearby_probability, "taxi_nearby"),
    ],
)
def test_holdout_day_does_not_leak_into_saved_model(spark, tmp_path, job, model):
    raw_dir = write_raw_tables(
        tmp_path / "raw", make_golden_rows(districts=CITY_DISTRICTS)
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert job(spark, raw_dir).isEmpty()
    previous_day_rows = [
        make_raw_taxi_row(day(-1), [[103.85, 1.31]] * 9),
        make_raw_taxi_row(day(-0.9), [[103.85, 1.3]]),
    ]
    write_raw_tables(Path(raw_dir), {feeds.TAXIS: previous_day_rows})
    saved_models = []
    for taxis in ([[103.7, 1.4]], [[103.85, 1.31]] * 40):
        write_raw_tables(
            Path(raw_dir), {feeds.TAXIS: [make_raw_taxi_row(day(1), taxis)]}
        )
        job(spark, raw_dir, warehouse.root)
        saved_models.append(warehouse.read(LEARNED, model).collect())
    assert {"decay", "city_prior", "level_prior", "pattern_prior"} <= saved_models[0][
        0
    ].asDict().keys()
    assert_same_rows(*saved_models)


def test_movement_infers_known_events_despite_duplicates_and_outages(spark, tmp_path):
    parked = [103.70, 1.3]
    pickup = [103.80, 1.3]
    dropoff = [103.90, 1.3]
    start, end = [104.0, 1.3045], [104.0, 1.3085]
    first_row = make_raw_taxi_row(
        minute(0), [parked, parked, pickup, start, None, [0, 0]]
    )
    raw_rows = [
        first_row,
        first_row,
        make_raw_taxi_row(minute(1), [parked, parked, dropoff, end]),
        make_raw_taxi_row(minute(9), [pickup]),
    ]
    raw_dir = write_raw_tables(
        tmp_path,
        {
            feeds.TAXIS: [
                *raw_rows,
                make_raw_taxi_row(minute(1), [pickup], dataset_id="other fleet"),
            ]
        },
    )
    distance_m = 0.004 * METRES_PER_DEGREE
    event_columns = [
        "waiting",
        "cruising_from",
        "cruising_to",
        "pickups",
        "dropoffs",
        "avg_cruising_kmh",
    ]
    assert_same_rows(
        movement.taxi_movement_inference(spark, raw_dir).select(
            "cell_x", "cell_y", *event_columns
        ),
        [
            (0, 0, 0, 0, 0, 1, 0, None),
            (13273, 166, 2, 0, 0, 0, 0, None),
            (13286, 166, 0, 0, 0, 1, 0, None),
            (13299, 166, 0, 0, 0, 0, 1, None),
            (13312, 166, 0, 1, 0, 0, 0, distance_m * 0.06),
            (13312, 167, 0, 0, 1, 0, 0, None),
        ],
    )
    assert_same_rows(
        movement.taxi_cruising_routes(spark, raw_dir),
        [(13312, 166, 13312, 167, 1, distance_m)],
    )


def test_movement_accounts_for_every_taxi_once(spark, awkward_dir):
    cells = movement.taxi_movement_inference(spark, awkward_dir).collect()
    assert all(cell.pickups >= 0 and cell.dropoffs >= 0 for cell in cells)
    assert (
        sum(cell.cruising_from for cell in cells)
        == sum(cell.cruising_to for cell in cells)
        > 0
    )


def test_movement_matches_all_taxis_from_same_origin_with_null_dataset_id(
    spark, tmp_path
):
    snapshots = [
        [[103.85, 1.3]] * 3,
        [[103.85, 1.301], [103.85, 1.302], [103.85, 1.303]],
    ]
    raw_rows = [
        make_raw_taxi_row(minute(offset), taxis, dataset_id=None)
        for offset, taxis in enumerate(snapshots)
    ]
    raw_dir = write_raw_tables(tmp_path, {feeds.TAXIS: raw_rows})
    event_columns = ["positions", "cruising_from", "pickups", "dropoffs"]
    assert_same_rows(
        movement.taxi_movement_inference(spark, raw_dir).select(event_columns),
        [(6, 3, 0, 0)],
    )
    assert_same_rows(
        movement.taxi_movement_inference(spark, raw_dir, max_move_m=250).select(
            event_columns
        ),
        [(6, 2, 1, 1)],
    )


def test_hyperparameters_are_tuned_on_last_training_day(spark):
    def fit_pattern_prior(invert_last_day: bool) -> float:
        rows = [
            (
                key,
                day_number,
                hour,
                40 if (key + hour // 12 + day_number * invert_last_day) % 2 else 2,
                10,
            )
            for key in (0, 1)
            for day_number in (0, 1)
            for hour in (0, 12)
        ]
        daily_df = create_small_dataframe(
            spark,
            rows,
            "key int, day int, hour_of_day int, total bigint, snapshots bigint",
        )
        return forecasts.train_rates(daily_df, ["key"]).first().pattern_prior

    assert fit_pattern_prior(invert_last_day=False) < fit_pattern_prior(
        invert_last_day=True
    )
