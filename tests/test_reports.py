"""Validate reports against hand-calculated results.

The places and taxis in the golden dataset lie on one meridian, where 0.001 degrees is 111 m.
Distances from each place to the taxis:

======================  =========  ========================
place                   at 08:00   at 08:01
======================  =========  ========================
hawker centre (1.300)   0 m        44, 445, 890, 2,224 m
attraction (1.304)      445 m      0, 400, 445, 1,779 m
MRT exit (1.310)        1,112 m    222, 667, 1,067, 1,112 m
======================  =========  ========================

One more taxi at 08:00 is 39 km away.
"""

from __future__ import annotations

import pytest
from pyspark.sql.functions import substring_index

from kerbside.jobs import JOBS
from kerbside.plans.layers import build_silver_layer
from tests.compare import assert_same_rows
from tests.feeds import BASE_TIME, write_raw_tables, minute
from tests.golden import METRES_PER_DEGREE, make_golden_rows

METRES_PER_MILLIDEGREE = METRES_PER_DEGREE / 1000
COURT = "hawker_centre"
SIGHT = "tourist_attraction"
EXIT = "mrt_station_exit"

# IDs are truncated to their prefix.
EXPECTED = {
    "trailing_window": [
        (minute(0), "HC", 1, 1, 1, 0.0, 2),
        (minute(0), "TA", 0, 1, 1, 4 * METRES_PER_MILLIDEGREE, 2),
        (minute(0), "MRT", 0, 0, 0, 10 * METRES_PER_MILLIDEGREE, 2),
        (minute(1), "HC", 1, 2, 3, 0.4 * METRES_PER_MILLIDEGREE, 4),
        (minute(1), "TA", 1, 3, 3, 0.0, 4),
        (minute(1), "MRT", 0, 1, 2, 2 * METRES_PER_MILLIDEGREE, 4),
    ],
    "location_hourly_profile": [
        ("HC", 8, 2, 1.5, 1, 2),
        ("TA", 8, 2, 2.0, 1, 3),
        ("MRT", 8, 2, 0.5, 0, 1),
    ],
    "location_popularity_ranking": [
        ("HC", COURT, "Alpha Market", 2, 2, 1.0, 1),
        ("TA", SIGHT, "King's Garden", 1, 1, 0.5, 1),
        ("MRT", EXIT, "BETA STATION", 0, 0, 0.0, 1),
    ],
    "service_level_by_location_type": [
        (COURT, BASE_TIME, 2, 2, 2, 2, 100.0),
        (SIGHT, BASE_TIME, 2, 1, 2, 2, 100.0),
        (EXIT, BASE_TIME, 2, 0, 1, 1, 50.0),
    ],
    "accessibility_scores": [
        ("HC", COURT, 4.0, 1, 50 + 50 / 3),
        ("TA", SIGHT, 2.5, 2, 31.25 + 100 / 3),
    ],
    "taxi_catchments": [
        ("HC", COURT, 2, 2, 0.2 * METRES_PER_MILLIDEGREE),
        ("TA", SIGHT, 1, 1, 0.0),
        ("MRT", EXIT, 1, 1, 2 * METRES_PER_MILLIDEGREE),
        (None, None, 2, 2, None),
    ],
    "distance_category": [
        (BASE_TIME.date(), "Close (≤500m)", 1, 100 / 6),
        (BASE_TIME.date(), "Moderate (≤1000m)", 1, 100 / 6),
        (BASE_TIME.date(), "Far (≤2000m)", 3, 50.0),
        (BASE_TIME.date(), "Very Far (>2000m)", 1, 100 / 6),
    ],
    "station_taxi_coverage": [("BETA STATION", 1, 1, "MRT", 1)],
    "attraction_amenities": [("TA", "King's Garden", 1, 1, 1, 0)],
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    raw_dir = write_raw_tables(tmp_path_factory.mktemp("raw"), make_golden_rows())
    warehouse_dir = str(tmp_path_factory.mktemp("out"))
    build_silver_layer(spark, raw_dir, warehouse_dir)
    return raw_dir, warehouse_dir


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_calculated_values(spark, folders, job):
    report_df = JOBS[job](spark, *folders)
    id_prefixes = {
        name: substring_index(name, "_", 1)
        for name in report_df.columns
        if name.endswith("_id")
    }
    assert_same_rows(report_df.withColumns(id_prefixes), EXPECTED[job])
