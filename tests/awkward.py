"""A small edge-case dataset covering every feed. All data is synthetic, including the corrupt payloads."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from kerbside.sources import feeds
from tests.feeds import (
    make_attraction_feature,
    box,
    make_feature_collection,
    make_district_row,
    make_feature,
    make_hawker_feature,
    make_raw_row,
    make_raw_place_row,
    make_station_exit_feature,
    make_raw_taxi_row,
)

# Daylight saving starts on this date in the test session's time zone, skipping 02:00 to 03:00.
MIDNIGHT = datetime(2024, 3, 10)

# Polar points, both sides of the antimeridian, out-of-range angles, swapped coordinates and signed zeros.
FAR_POINTS = [
    [0.0, 0.0],
    [-0.0, 0.0],
    [179.9995, 10.0],
    [-179.9991, 10.0003],
    [40.0, 89.9997],
    [-130.0, 89.9991],
    [1.3, 103.85],
    [463.8507, 1.3004],
]
MALFORMED_POINTS = [
    None,
    [],
    [103.85],
    [None, 1.3],
    ["103.851", "1.301"],
    ["east", 1.3],
    [True, 1.3],
    ["NaN", 1.3],
    [103.852, 1.302, 7.0],
    [103.853, 1.303, "high"],
    [[103.85], [1.3]],
    {"lon": 103.85},
    103.85,
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        feeds.TAXIS: _make_taxi_rows(rng),
        feeds.HAWKER_CENTRES: _make_reload_rows(rng, _make_hawker_features(rng)),
        feeds.MRT_STATION_EXITS: _make_reload_rows(rng, _make_exit_features(rng)),
        feeds.TOURIST_ATTRACTIONS: _make_reload_rows(
            rng, _make_attraction_features(rng)
        ),
        feeds.WEATHER: _make_weather_rows(rng),
        "districts": [
            make_district_row(
                5,
                "West",
                [
                    [
                        box(103.8125, 1.28125, 103.84375, 1.3125),
                        box(103.83, 1.29, 103.835, 1.3),
                    ]
                ],
            ),
            make_district_row(
                2,
                "East",
                [[box(103.84375, 1.28125, 103.875, 1.3125)]],
                centre=(103.86, 1.29),
            ),
            make_district_row(
                9,
                "East",
                [
                    [
                        [
                            [103.85, 1.3],
                            [103.88, 1.33],
                            [103.86, 1.315],
                            [103.84, 1.33],
                            [103.85, 1.3],
                        ]
                    ]
                ],
            ),
            make_district_row(
                3,
                "Isles",
                [
                    [box(103.831, 1.292, 103.833, 1.294)],
                    [box(103.9, 1.2, 103.91, 1.21)],
                ],
            ),
            make_district_row(
                4, "Nowhere", '{"type": "MultiPolygon", "coordinates": [[[[103.8,'
            ),
        ],
    }


def _random_point(rng: random.Random, spread: float = 0.02) -> list[float]:
    return [
        round(103.85 + rng.uniform(-spread, spread), 6),
        round(1.3 + rng.uniform(-spread, spread), 6),
    ]


def _make_malformed_rows(valid_json: str, timestamp: datetime) -> list[dict]:
    payloads = [
        None,
        "",
        " ",
        valid_json[:-9],
        valid_json + " trailing",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "<html>502</html>",
        "null",
    ]
    payloads += [
        '{"message": "slow down"}',
        make_feature_collection(),
        '{"features": {"0": 1}}',
        valid_json.replace("features", "Features"),
    ]
    return [make_raw_row(payload, timestamp) for payload in payloads]


def _make_taxi_rows(rng: random.Random) -> list[dict]:
    minute_offsets = [
        -2880,
        -1441,
        -1440,
        -1439,
        -1438,
        -1290,
        -3,
        -2,
        -1,
        0,
        1,
        1.5,
        2.5001,
        7.5,
        13,
        148,
        149,
        150,
    ]
    boundary_points = [
        [103.84375, 1.3],
        [103.8125, 1.28125],
        [103.83, 1.295],
        [103.832, 1.293],
        [103.834, 1.298],
    ]
    symmetric_points = [[103.84375 + 2**-10, 1.296875], [103.84375 - 2**-10, 1.296875]]
    rows = []
    for offset in minute_offsets:
        timestamp = MIDNIGHT + timedelta(minutes=offset)
        scattered_points = [_random_point(rng) for _ in range(rng.choice([2, 30, 40]))]
        clustered_points = [_random_point(rng, 0.001) for _ in range(8)] + [
            [103.85, 1.3]
        ] * rng.randint(1, 3)
        rows.append(
            make_raw_taxi_row(
                timestamp, scattered_points + symmetric_points, dataset_id="fleet a"
            )
        )
        created_at = timestamp + timedelta(days=rng.randint(0, 1))
        rows.append(
            make_raw_taxi_row(
                timestamp, clustered_points, dataset_id="fleet a", created_at=created_at
            )
        )
        if offset == minute_offsets[-1] or rng.random() < 0.6:
            edge_case_points = boundary_points + FAR_POINTS + MALFORMED_POINTS
            rows.append(
                make_raw_taxi_row(
                    timestamp,
                    edge_case_points,
                    dataset_id=rng.choice(["fleet b", "fleet b", None]),
                )
            )

    points = [[103.86, 1.31]]
    overrides = {
        "timestamp": [
            "2024-03-10T00:01:00Z",
            "2024-03-10T00:01:00-05:00",
            "2024-03-10T00:01:00",
            "soon",
            "",
            None,
            5,
        ],
        "taxi_count": ["7", "n/a", None, 2.5, 4.0, [1], True],
        "api_info": [
            {"status": "Healthy"},
            {"status": ""},
            {"status": None},
            {},
            "down",
            {"status": 503},
        ],
    }
    rows += [
        make_raw_taxi_row(MIDNIGHT, points, properties={key: value})
        for key, values in overrides.items()
        for value in values
    ]
    timestamp = MIDNIGHT.isoformat()
    rows += [
        make_raw_row(
            make_feature_collection(
                make_feature(coords, timestamp=timestamp, taxi_count=1)
            ),
            MIDNIGHT,
        )
        for coords in (None, "x", {}, 3)
    ]
    rows += [
        make_raw_row(
            make_feature_collection(
                make_feature(points, timestamp=timestamp),
                make_feature([1, 2], timestamp="2030-01-01T00:00:00"),
            ),
            MIDNIGHT,
        ),
        make_raw_row(
            make_feature_collection(None, make_feature(points, timestamp=timestamp)),
            MIDNIGHT,
        ),
        make_raw_row(
            make_feature_collection(
                {"geometry": {"coordinates": points}, "properties": None}
            ),
            MIDNIGHT,
        ),
        make_raw_taxi_row(MIDNIGHT + timedelta(minutes=150), points, retrieved_at=None),
        make_raw_taxi_row(MIDNIGHT + timedelta(minutes=151), []),
        # The earliest timestamp whose sliding windows all start in a year that Python can represent.
        make_raw_taxi_row(
            MIDNIGHT, points, properties={"timestamp": "0001-01-01T00:10:00"}
        ),
        *_make_malformed_rows(rows[0]["data"], MIDNIGHT + timedelta(minutes=152)),
    ]
    refetched = [
        {**row, "retrieved_at": row["retrieved_at"] + timedelta(minutes=1)}
        for row in rows[3:6]
    ]
    return rows + rows[:3] + refetched


def _make_hawker_features(rng: random.Random) -> list[dict]:
    return [
        *(
            make_hawker_feature(
                f"Market {i}", _random_point(rng), OBJECTID=i, ADDRESS_MYENV="Road"
            )
            for i in range(14)
        ),
        *(
            make_hawker_feature(
                "Food Centre", _random_point(rng), ADDRESS_MYENV=address
            )
            for address in ("A", "A", "B", None)
        ),
        *(
            make_hawker_feature(name, [103.85, 1.3])
            for name in ("Café Río", "cafe_rio", "CAFÉ RÍO'S")
        ),
        *(
            make_hawker_feature(name, [103.85, 1.3])
            for name in ("A", "Bc", "🍜🍜 Hall", "🍜 Hall")
        ),
        *(
            make_hawker_feature(f"Far {i}", point)
            for i, point in enumerate(FAR_POINTS[2:])
        ),
        *(
            make_hawker_feature(f"Odd {i}", point, "12")
            for i, point in enumerate(MALFORMED_POINTS)
        ),
        make_hawker_feature(
            "Midway", [103.84375, 1.296875], None, ADDRESSPOSTALCODE="012345"
        ),
        make_hawker_feature(None, _random_point(rng), "n/a", ADDRESSPOSTALCODE=123456),
        make_hawker_feature(77, _random_point(rng), 2.5, OBJECTID=None),
        None,
    ]


def _make_exit_features(rng: random.Random) -> list[dict]:
    return [
        *(
            make_station_exit_feature(
                f"STATION {i // 3}", f"Exit {i % 3}", _random_point(rng, 0.012)
            )
            for i in range(15)
        ),
        make_station_exit_feature("TWIN", "Exit A", [103.859375 + 2**-12, 1.3125]),
        make_station_exit_feature("TWIN", "Exit B", [103.859375 - 2**-12, 1.3125]),
        make_station_exit_feature("TWIN", "Exit C", [103.859375 - 2**-12, 1.3125]),
        make_station_exit_feature("NO CODE", None, _random_point(rng)),
        make_station_exit_feature(" PADDED ", "<b>A</b>", _random_point(rng)),
        make_station_exit_feature("LOST", "Exit A", None),
    ]


def _make_attraction_features(rng: random.Random) -> list[dict]:
    multi_title_html = "<th>PAGETITLE</th><td></td><th>PAGETITLE</th>\t<td>Second\nTry</td><th>PAGETITLE</th><td>Third</td>"
    return [
        *(
            make_attraction_feature(
                f"Sight {i}", _random_point(rng), OVERVIEW='A "view" &amp; more'
            )
            for i in range(12)
        ),
        make_attraction_feature("King's Garden", _random_point(rng), OVERVIEW=""),
        make_attraction_feature("Kings_Garden", _random_point(rng), ADDRESS="公园路"),
        make_attraction_feature("Kings Garden", None),
        make_attraction_feature("Between Twins", [103.859375, 1.3125]),
        make_attraction_feature("Unplaced", [103.85]),
        make_attraction_feature("Swapped", [1.31, 103.86]),
        make_attraction_feature(None, _random_point(rng)),
        make_feature(_random_point(rng), Description=multi_title_html),
        make_feature(_random_point(rng), description=multi_title_html),
    ]


def _make_reload_rows(rng: random.Random, places: list[dict]) -> list[dict]:
    """Build five reloads with added, removed and moved places, plus late pages, duplicate pages and failed fetches."""
    rows = [make_raw_place_row(None, *places[:2])]
    for age_days in (1.9, 1.5, 1, 0.5, 0):
        timestamp = MIDNIGHT - timedelta(days=age_days)
        features = [place for place in places if age_days == 0 or rng.random() < 0.8]
        features[0] = {**features[0], "geometry": {"coordinates": _random_point(rng)}}
        features[1] = json.loads(
            json.dumps(features[1]).replace("Road", rng.choice(["Road", "Lane"]))
        )
        rows.append(
            make_raw_place_row(timestamp, *features[3 if age_days == 0 else 0 :: 2])
        )
        rows.append(
            make_raw_place_row(
                timestamp,
                *features[0 if age_days == 0 else 1 :: 2],
                created_at=timestamp + timedelta(days=age_days),
            )
        )
    return [
        *rows,
        rows[-1],
        *_make_malformed_rows(rows[-1]["data"], MIDNIGHT + timedelta(hours=1)),
    ]


def _make_weather_rows(rng: random.Random) -> list[dict]:
    def make_forecast_row(
        start: datetime, valid_hours: float | None, issued_at: datetime
    ) -> dict:
        end = (
            valid_hours
            and (start + timedelta(hours=valid_hours)).isoformat() + "+08:00"
        )
        areas = ["District 2", "District 5", "district 9", None]
        conditions = ["Fair", "Showers", "Windy", None]
        item = {
            "update_timestamp": issued_at.isoformat(),
            "valid_period": {"start": start.isoformat() + "+08:00", "end": end},
            "forecasts": [
                {"area": area, "forecast": rng.choice(conditions)} for area in areas
            ],
        }
        return make_raw_row(json.dumps({"items": [item, None]}), issued_at)

    starts = [
        MIDNIGHT + timedelta(minutes=offset) for offset in (-1500, -90, -60, -2, 0, 30)
    ]
    rows = [
        make_forecast_row(start, valid_hours, start)
        for start in starts
        for valid_hours in (2, 2, 0.02, None, -1)
    ]
    return [
        *rows,
        make_forecast_row(starts[0], 10_000, MIDNIGHT),
        make_forecast_row(starts[3], 0.01, MIDNIGHT),
        make_raw_row("{"),
        make_raw_row(None),
    ]
