"""Check that approximate results are within their stated error bounds of the exact values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbside.reports import estimates, maps
from tests.compare import haversine, run_reference_sql


@pytest.fixture(params=["awkward_dir", "small_dir"])
def raw_dir(request):
    return request.getfixturevalue(request.param)


def point(row) -> tuple[float, float]:
    return row["lon"], row["lat"]


def test_radius_counts_are_bounded_by_exact_inner_and_outer_counts(spark, raw_dir):
    positions_by_date = defaultdict(list)
    for position in run_reference_sql("positions", raw_dir):
        positions_by_date[position["timestamp_sgt"].date()].append(point(position))
    sites = {
        site["location_id"]: point(site)
        for site in run_reference_sql("unique_locations", raw_dir)
    }
    rows = estimates.approx_radius_counts(spark, raw_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (site, date) for site in sites for date in positions_by_date
    )
    for site, date, estimate in rows:
        distances_m = np.array(
            [haversine(sites[site], taxi) for taxi in positions_by_date[date]]
        )
        assert (distances_m <= 900).sum() <= estimate <= (distances_m <= 1100).sum()


def test_quantile_rank_error_is_within_one_percent(spark, raw_dir):
    distances_by_group = defaultdict(list)
    for row in run_reference_sql("observations", raw_dir):
        distances_by_group[row["location_type"], row["timestamp_sgt"].hour].append(
            row["nearest_m"]
        )
    rows = estimates.approx_nearest_taxi_quantiles(spark, raw_dir).collect()
    assert {row[:2]: row.observations for row in rows} == {
        key: len(distances_m) for key, distances_m in distances_by_group.items()
    }
    for row in rows:
        distances_m = np.array(distances_by_group[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.95), row[3:], strict=True):
            assert (distances_m < estimate - 1e-6).mean() <= quantile + 0.01
            assert (distances_m <= estimate + 1e-6).mean() >= quantile - 0.01


def test_feed_coverage_is_within_five_percent(spark, raw_dir):
    cells_by_group = defaultdict(list)
    for row in run_reference_sql("positions", raw_dir):
        for date in (
            (row["timestamp_sgt"].date(), None) if row["dataset_id"] is not None else ()
        ):
            cells_by_group[row["dataset_id"], date].append(
                (math.floor(row["lon"] * 4096), math.floor(row["lat"] * 4096))
            )
    rows = estimates.approx_feed_coverage(spark, raw_dir).collect()
    assert {row[:2]: row.positions for row in rows} == {
        key: len(cells) for key, cells in cells_by_group.items()
    }
    assert all(
        row.patches == pytest.approx(len(set(cells_by_group[row[:2]])), rel=0.05, abs=2)
        for row in rows
    )


def test_map_sample_is_stratified_by_snapshot_with_unbiased_weights(spark, raw_dir):
    positions = run_reference_sql("positions", raw_dir)
    snapshot_sizes = Counter(row["timestamp_sgt"] for row in positions)
    sample = maps.taxi_map_sample(spark, raw_dir).collect()
    expected = [
        (timestamp, n + 1, size / min(size, 50))
        for timestamp, size in snapshot_sizes.items()
        for n in range(min(size, 50))
    ]
    assert sorted(
        (row.timestamp_sgt, row.sample_number, row.weight) for row in sample
    ) == sorted(expected)
    sample_counts, population_counts = (
        Counter((row["timestamp_sgt"], *point(row)) for row in rows)
        for rows in (sample, positions)
    )
    assert sample_counts <= population_counts
    for axis in ("lon", "lat"):
        values = np.array([row[axis] for row in positions])
        for threshold in np.quantile(values, np.linspace(0.05, 0.95, 19)):
            weighted_fraction = sum(
                row.weight for row in sample if row[axis] < threshold
            ) / len(positions)
            assert weighted_fraction == pytest.approx(
                (values < threshold).mean(), abs=3.5 / math.sqrt(len(sample))
            )
