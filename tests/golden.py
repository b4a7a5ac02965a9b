"""Golden dataset: three places and two snapshots on one meridian, so distances can be verified by hand."""

from __future__ import annotations

from kerbside.sources import feeds
from tests.feeds import (
    make_attraction_feature,
    day,
    make_hawker_feature,
    minute,
    make_raw_place_row,
    make_station_exit_feature,
    make_raw_taxi_row,
)

METRES_PER_DEGREE = 111_195.101177

CURRENT_TAXIS = [[103.85, 1.3004], [103.85, 1.304], [103.85, 1.308], [103.85, 1.32]]
HAWKER_FEATURE = make_hawker_feature(
    "Alpha Market",
    [103.85, 1.3],
    ADDRESS_MYENV="1 Alpha Road",
    ADDRESSPOSTALCODE="012345",
)
STATION_EXIT_FEATURE = make_station_exit_feature(
    "BETA STATION", "Exit A", [103.85, 1.31, 0.0]
)
ATTRACTION_FEATURE = make_attraction_feature(
    "King's Garden", [103.85, 1.304, 0.0], ADDRESS="2 Park Lane", OVERVIEW=""
)


def make_golden_rows(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Return rows by feed, all valid except one earlier taxi outside Singapore. Each override replaces a whole feed."""
    return {
        feeds.TAXIS: [
            make_raw_taxi_row(minute(0), [[103.85, 1.3], [104.2, 1.3]]),
            make_raw_taxi_row(minute(1), CURRENT_TAXIS),
        ],
        feeds.HAWKER_CENTRES: [make_raw_place_row(day(0), HAWKER_FEATURE)],
        feeds.MRT_STATION_EXITS: [make_raw_place_row(day(0), STATION_EXIT_FEATURE)],
        feeds.TOURIST_ATTRACTIONS: [make_raw_place_row(day(0), ATTRACTION_FEATURE)],
        **overrides,
    }
