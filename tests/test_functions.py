from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array

from kerbside.functions.bands import DistanceBands
from kerbside.functions.clock import hour_start, micros_between, parse_wall_clock
from kerbside.functions.geo import (
    EARTH_RADIUS_M,
    POINT,
    SINGAPORE,
    BoundingBox,
    Point,
    distance_m,
    make_point,
    map_tile,
)
from kerbside.functions.numbers import percentage, parse_integer
from kerbside.functions.sql import register_functions
from kerbside.functions.text import fingerprint, extract_html_field
from kerbside.operators.staging import create_small_dataframe
from tests.golden import METRES_PER_DEGREE


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input (a scalar or tuple) to its expected value."""

    def assert_cases(expression: Column, schema: str, cases: dict) -> None:
        inputs = [
            case_input if isinstance(case_input, tuple) else (case_input,)
            for case_input in cases
        ]
        actual = [
            value
            for (value,) in create_small_dataframe(spark, inputs, schema)
            .select(expression)
            .collect()
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_distance(check):
    check(
        distance_m(POINT, Point("x", "y")),
        "lon double, lat double, x double, y double",
        {
            (103.85, 1.3, 103.85, 1.3): 0,
            (103.85, 1.0, 103.85, 2.0): pytest.approx(METRES_PER_DEGREE),
            (179.5, 0.0, -179.5, 0.0): pytest.approx(METRES_PER_DEGREE),
            (0.0, 0.0, 180.0, 0.0): pytest.approx(math.pi * EARTH_RADIUS_M),
            (0.0, 100.0, 180.0, 79.0): pytest.approx(METRES_PER_DEGREE),
            (None, None, 1.0, 1.0): None,
        },
    )


def test_make_point_requires_two_finite_coordinates(check):
    cases = {
        (1.0, 200.0): [1.0, 200.0],
        (1.0, None): [None, None],
        (math.inf, 1.0): [None, None],
    }
    check(
        array(*make_point("x", "y")),
        "x double, y double",
        {**cases, (1.0, math.nan): [None, None]},
    )


def test_bounding_box_is_inclusive(check):
    cases = {
        (103.59, 1.13): True,
        (104.07, 1.47): True,
        (104.070001, 1.3): False,
        (None, None): None,
    }
    check(SINGAPORE.contains(), "lon double, lat double", cases)
    with pytest.raises(ValueError, match="minimum"):
        BoundingBox(2, 1, 0, 0)


def test_map_tiles(check):
    check(
        array(*map_tile(11)),
        "lon double, lat double",
        {(103.85, 1.3): [1614, 1016], (-0.01, 0.01): [1023, 1023]},
    )


def test_bands_are_inclusive_and_null_maps_to_farthest_band(check):
    bands = DistanceBands((50, 150.5), ("Here", "It's near", "Far", "Unused"))
    check(
        bands.category("m"),
        "m double",
        {50.0: "Here (≤50m)", 50.01: "It's near (≤150.5m)", None: "Far (>150.5m)"},
    )
    check(bands.points("m"), "m double", {0.0: 2, 150.5: 1, 151.0: 0, None: 0})


@pytest.mark.parametrize("arguments", [[()], [(5, 5)], [(9, 1)], [(1, 2), ("a", "b")]])
def test_bands_reject_invalid_arguments(arguments):
    with pytest.raises(ValueError, match="thresholds"):
        DistanceBands(*arguments)


def test_parse_wall_clock_ignores_utc_offset(check):
    expected = datetime(2024, 3, 10, 2, 30)
    valid_inputs = [
        "2024-03-10T02:30:00+08:00",
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30-0500",
        "2024-03-10 02:30:00",
    ]
    invalid_inputs = [
        "2024-02-31T25:00:00",
        "2024",
        "now",
        "",
        "2024-03-10T02:30:00 or so",
        None,
    ]
    check(
        parse_wall_clock("text"),
        "text string",
        {**dict.fromkeys(valid_inputs, expected), **dict.fromkeys(invalid_inputs)},
    )


def test_timestamp_arithmetic_ignores_daylight_saving(check):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 5)
    before_dst_gap = datetime(2024, 3, 10, 1, 30)
    check(
        hour_start("a"),
        "a timestamp_ntz",
        {in_dst_gap: datetime(2024, 3, 10, 2), None: None},
    )
    check(
        micros_between("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        {(before_dst_gap, in_dst_gap): 3_600_000_005},
    )


def test_parse_integer(check):
    cases = {
        "12": 12,
        "-3": -3,
        "4.0": 4,
        "1e2": 100,
        "2.5": None,
        "n/a": None,
        "true": None,
        "9" * 20: None,
    }
    check(parse_integer("text"), "text string", cases)


def test_percentage_rounds_half_up(check):
    check(
        percentage("n", "total", 2),
        "n bigint, total bigint",
        {(23, 160): 14.38, (1, 3): 33.33, (0, 0): None},
    )


def test_extract_html_field_matches_literally(check):
    cases = {
        "<th>A.B</th> \n<td> x &amp;\ny </td>": " x &amp;\ny ",
        "<th>A.B</th><td></td><th>A.B</th><td>second</td>": "second",
        "<th>A.B</th><td>a<br>b</td>": None,
        "<th>AxB</th><td>no</td>": None,
        "<th>a.b</th><td>no</td>": None,
        "<th>A.B</th>\u00a0<td>no</td>": None,
        None: None,
    }
    check(extract_html_field("html", "A.B"), "html string", cases)


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    df = create_small_dataframe(
        spark,
        [("ab", "c"), ("a", "bc"), (None, "a"), ("a", None), ("", "a")],
        "a string, b string",
    )
    assert df.select(fingerprint("a", "b")).distinct().count() == 5


def test_sql_functions(spark):
    register_functions(spark)
    query = "SELECT distance_category(distance_m(0, 0, 0, 0.001)), within_distance(0, 0, 0, 0.001, 100)"
    assert tuple(spark.sql(query).first()) == ("Close (≤500m)", False)
