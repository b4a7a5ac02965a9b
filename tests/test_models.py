from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from kerbside.datasets import Datasets
from kerbside.explore.report import best_served_sites
from kerbside.models.catalog import MODELS
from kerbside.plans import tables
from tests.compare import assert_same_rows
from tests.feeds import (
    make_attraction_feature,
    make_feature_collection,
    day,
    make_hawker_feature,
    write_raw_tables,
    minute,
    make_raw_row,
    make_raw_place_row,
    make_station_exit_feature,
    make_raw_taxi_row,
)
from tests.golden import (
    CURRENT_TAXIS,
    HAWKER_FEATURE,
    METRES_PER_DEGREE,
    make_golden_rows,
)

COUNT_COLUMNS = [
    "taxis_within_100m",
    "taxis_within_500m",
    "taxis_within_1km",
    "total_taxis_in_dataset",
]


@pytest.fixture
def derive(spark, tmp_path):
    return lambda model, **overrides: Datasets(
        spark, write_raw_tables(tmp_path, make_golden_rows(**overrides))
    ).derive(model)


def test_models_match_declared_schemas(spark, tmp_path):
    datasets = Datasets(spark, write_raw_tables(tmp_path, make_golden_rows()))
    for model, df in zip(MODELS.values(), datasets.tables(*MODELS), strict=True):
        assert (
            df.schema.simpleString() == StructType.fromDDL(model.schema).simpleString()
        )


def test_locations_get_hashed_ids_and_descriptions(derive):
    assert_same_rows(
        derive("all_locations").select(
            "location_id", "postcode", "location_description"
        ),
        [
            (
                "HC_a6d4f266bfd353781ae2e42fa07da92c",
                "012345",
                "Singapore hawker centre with 40 food stalls",
            ),
            (
                "MRT_7c09871c71fa8c66918db3ed7d40e4a5",
                None,
                "MRT station exit: Exit A at BETA STATION",
            ),
            (
                "TA_2d9264cc79d5023768a04e238ef5f9c6",
                None,
                "Tourist attraction in Singapore",
            ),
        ],
    )


def test_main_report_matches_hand_calculated_values(spark, tmp_path):
    report_df = tables.taxi_counts_by_location(
        spark, write_raw_tables(tmp_path, make_golden_rows())
    )
    columns = [
        "location_name",
        *COUNT_COLUMNS,
        "pct_taxis_within_500m",
        "distance_to_nearest_taxi_m",
    ]
    assert_same_rows(
        report_df.select(*columns, "nearest_taxi_distance_category", "timestamp_sgt"),
        [
            (
                "Alpha Market",
                1,
                2,
                3,
                4,
                50.0,
                0.0004 * METRES_PER_DEGREE,
                "Very Close (≤50m)",
                minute(1),
            ),
            (
                "BETA STATION",
                0,
                1,
                2,
                4,
                25.0,
                0.002 * METRES_PER_DEGREE,
                "Moderate (≤300m)",
                minute(1),
            ),
            ("King's Garden", 1, 3, 3, 4, 75.0, 0.0, "Very Close (≤50m)", minute(1)),
        ],
    )


def test_main_report_and_ranking_are_sorted(spark, awkward_dir):
    report_rows = tables.taxi_counts_by_location(spark, awkward_dir).collect()
    sort_keys = [
        (
            row.location_type,
            -row.taxis_within_100m,
            row.location_name is None,
            row.location_name,
        )
        for row in report_rows
    ]
    assert sort_keys == sorted(sort_keys, key=lambda key: (*key[:3], key[3] or ""))
    ranking = [
        row.taxis_within_500m
        for row in tables.hawker_taxi_ranking(spark, awkward_dir).collect()
    ]
    assert ranking == sorted(ranking, reverse=True)


def test_duplicate_taxis_and_locations_multiply_counts_but_not_percentages(derive):
    report_df = derive(
        "taxi_counts_by_location",
        raw_taxi_availability=[make_raw_taxi_row(minute(1), CURRENT_TAXIS)] * 2,
        raw_hawker_centres=[
            make_raw_place_row(day(0), HAWKER_FEATURE, HAWKER_FEATURE, HAWKER_FEATURE)
        ],
    )
    hawker_df = report_df.filter("location_type = 'hawker_centre'").select(
        *COUNT_COLUMNS, "pct_taxis_within_1km"
    )
    assert_same_rows(hawker_df, [(6, 12, 18, 24, 75.0)])


def test_report_falls_back_to_latest_non_empty_snapshot(derive):
    taxi_rows = [
        make_raw_taxi_row(minute(0), CURRENT_TAXIS),
        *(make_raw_taxi_row(minute(offset), []) for offset in range(1, 9)),
    ]
    report_df = derive("taxi_counts_by_location", raw_taxi_availability=taxi_rows)
    assert_same_rows(
        report_df.select("timestamp_sgt", "total_taxis_in_dataset").distinct(),
        [(minute(0), 4)],
    )


def test_snapshot_without_valid_points_gives_zero_totals_and_null_percentages(derive):
    report_df = derive(
        "taxi_counts_by_location",
        raw_taxi_availability=[make_raw_taxi_row(minute(0), [[103.85], None])],
    )
    columns = [
        *COUNT_COLUMNS,
        "pct_taxis_within_1km",
        "distance_to_nearest_taxi_m",
        "nearest_taxi_distance_category",
    ]
    assert_same_rows(
        report_df.select(*columns), [(0, 0, 0, 0, None, None, "Very Far (>500m)")] * 3
    )


def test_report_is_empty_without_taxis(derive):
    assert derive("taxi_counts_by_location", raw_taxi_availability=[]).isEmpty()


def test_places_fall_back_to_latest_successful_fetch(derive):
    failed_fetches = [
        make_raw_row(payload, day(offset))
        for offset, payload in enumerate(
            [None, "", "{", make_feature_collection(), "[]"], start=1
        )
    ]
    reloads = [
        make_raw_place_row(day(-1), make_hawker_feature("Closed", [1, 1])),
        make_raw_place_row(None, make_hawker_feature("Undated", [1, 1])),
    ]
    centres_df = derive(
        "hawker_centres",
        raw_hawker_centres=[
            *reloads,
            make_raw_place_row(day(0), HAWKER_FEATURE),
            *failed_fetches,
        ],
    )
    assert_same_rows(centres_df.select("name"), [("Alpha Market",)])


def test_reload_with_null_timestamp_is_used_when_no_other_is_valid(derive):
    centres_df = derive(
        "hawker_centres",
        raw_hawker_centres=[
            make_raw_place_row(None, HAWKER_FEATURE),
            make_raw_row("{", day(0)),
        ],
    )
    assert_same_rows(centres_df.select("name"), [("Alpha Market",)])


def test_attraction_proximity_categories_use_unrounded_distance(derive):
    exit_over_threshold = make_station_exit_feature(
        "EDGE", "Exit A", [103.85, 1.304 + 500.4 / METRES_PER_DEGREE]
    )
    row = derive(
        "tourist_attractions_proximity",
        raw_mrt_station_exits=[make_raw_place_row(day(0), exit_over_threshold)],
    ).first()
    assert (row.distance_to_nearest_mrt_m_rounded, row.mrt_proximity_category) == (
        500,
        "Close (≤1000m)",
    )
    assert (
        row.distance_to_nearest_hawker_m_rounded,
        row.hawker_proximity_category,
    ) == (445, "Close (≤800m)")
    assert (row.nearest_hawker_name, row.nearest_hawker_address) == (
        "Alpha Market",
        "1 Alpha Road",
    )


def test_attractions_with_same_id_share_nearest_match_and_are_retained_without_exits(
    derive,
):
    far = make_attraction_feature("King's Garden", [103.85, 1.4])
    near = make_attraction_feature("Kings_Garden", [103.85, 1.3])
    name_variants_row = make_raw_place_row(day(0), far, near)
    report_df = derive(
        "tourist_attractions_proximity",
        raw_tourist_attractions=[name_variants_row],
        raw_mrt_station_exits=[],
    )
    actual_df = report_df.select(
        "distance_to_nearest_hawker_m", "nearest_mrt_name", "mrt_proximity_category"
    )
    assert_same_rows(actual_df, [(0.0, None, "Far (>2000m)")] * 2)


def test_sites_are_sorted_by_type_then_taxi_count_desc_then_name(spark, tmp_path):
    near, far = [103.85, 1.3], [103.9, 1.3]
    centres_row = make_raw_place_row(
        day(0),
        make_hawker_feature("C", far),
        make_hawker_feature("Z", near),
        make_hawker_feature("A", far),
        make_hawker_feature("B", near),
    )
    sorted_sites = best_served_sites(
        spark,
        write_raw_tables(tmp_path, make_golden_rows(raw_hawker_centres=[centres_row])),
    ).collect()
    assert [site.location_name for site in sorted_sites] == [
        "B",
        "Z",
        "A",
        "C",
        "BETA STATION",
        "King's Garden",
    ]
