"""Table and column descriptions. Column descriptions are persisted with the tables as column comments."""

from __future__ import annotations

TABLES = {
    "taxi_availability": "The whole history of free taxis: one row for each entry of each fetched document.",
    "taxi_availability_metadata": "What each fetched taxi document says about itself; nulls where it is unreadable.",
    "hawker_centres": "The food courts in the newest reload of their feed.",
    "mrt_station_exits": "The metro exits in the newest reload of their feed.",
    "tourist_attractions": "The sights in the newest reload of their feed, untitled ones included.",
    "all_locations": "Food courts, metro exits and titled sights under one schema.",
    "weather_forecasts": "The last issue of each two-hour forecast for each area.",
    "taxi_counts": "The series of taxi counts that the feeds reported, one row per fetched document.",
    "taxi_counts_by_location": "The free taxis around each place at the newest snapshot.",
    "tourist_attractions_proximity": "Each sight with the metro exit and the food court nearest to it.",
}

_DOCUMENT_TIME = (
    "The time that the document states, in Singapore wall-clock time (UTC+8)."
)
_REPORTED_COUNT = "The number of free taxis that the document claims, which can differ from the points in it."
_RAW_HTML = "The HTML table that the feed packs the attributes into, unaltered."


def _describe_point_columns(entity: str) -> dict[str, str]:
    return {
        "lon": f"Longitude of the {entity} in degrees east; null if it has no readable point.",
        "lat": f"Latitude of the {entity} in degrees north; null if it has no readable point.",
    }


def _describe_radius_columns(suffix: str, radius: str) -> dict[str, str]:
    return {
        f"taxis_within_{suffix}": f"Free taxis at most {radius} away, added up over the place's location rows.",
        f"pct_taxis_within_{suffix}": f"Per cent of all free taxis that are at most {radius} away, to two decimals.",
    }


def _describe_nearest_columns(alias: str, entity: str) -> dict[str, str]:
    return {
        f"nearest_{alias}_location_id": f"The id of the nearest {entity}; of equally near ones, the smallest.",
        f"nearest_{alias}_name": f"What the nearest {entity} is called.",
        f"nearest_{alias}_description": f"The one-line summary of the nearest {entity}.",
        f"nearest_{alias}_address": f"The postal address of the nearest {entity}.",
        f"distance_to_nearest_{alias}_m": f"Great-circle metres to the nearest {entity}, however far.",
        f"distance_to_nearest_{alias}_m_rounded": f"The distance to the nearest {entity} in whole metres.",
        f"{alias}_proximity_category": f"The distance band of the nearest {entity}; the farthest if unmeasured.",
    }


_LOCATION = {
    "location_id": "A prefix for the kind of place and a hash of its name. Places with one name share it.",
    "location_name": "What the place is called. For a metro exit, the name of its station.",
    "location_type": "The kind of place: hawker_centre, mrt_station_exit or tourist_attraction.",
    "address": "The postal address. Metro exits have none.",
    "street_name": "The street alone. Only food courts have it.",
    "postcode": "The postal code as text, with any leading zero. Only food courts have it.",
    "photo_url": "Where to find a picture of the place. Metro exits have none.",
    "location_description": "A summary: the number of stalls, the exit and its station, or the sight's overview.",
    **_describe_point_columns("place"),
}

COLUMNS = {
    "taxi_availability": {
        "timestamp_sgt": _DOCUMENT_TIME,
        **_describe_point_columns("free taxi"),
    },
    "taxi_availability_metadata": {
        "timestamp_sgt": _DOCUMENT_TIME,
        "taxi_count": _REPORTED_COUNT,
        "api_status": "How the feed rated its own state; healthy when all is well.",
    },
    "hawker_centres": {
        "objectid": "The feed's own number for the food court, as text.",
        "name": "What the food court is called.",
        "address": "The whole postal address on one line.",
        "street_name": "The street alone, without a number.",
        "postcode": "The postal code as text, with any leading zero.",
        "num_cooked_food_stalls": "How many stalls there sell cooked food.",
        "photo_url": "Where to find a picture of the food court.",
        **_describe_point_columns("food court"),
    },
    "mrt_station_exits": {
        "station_name": "The metro station that the exit belongs to.",
        "exit_code": "The letter or number that the exit is signposted with.",
        "raw_description_html": _RAW_HTML,
        **_describe_point_columns("exit"),
    },
    "tourist_attractions": {
        "url_path": "The sight's page on the publisher's web site.",
        "address": "The postal address of the sight.",
        "page_title": "What the sight is called. Without it, the row is left out of all_locations.",
        "image_path": "Where to find a picture of the sight.",
        "photo_credits": "Whom to credit for that picture.",
        "overview": "The publisher's introduction to the sight.",
        "external_link": "The sight's own web site.",
        "opening_hours": "When the sight is open, as free text in local time.",
        "raw_description_html": _RAW_HTML,
        **_describe_point_columns("sight"),
    },
    "all_locations": _LOCATION,
    "weather_forecasts": {
        "area": "The district that the forecast is for, as the feed spells it.",
        "valid_from": "The start of the forecast period, in Singapore wall-clock time (UTC+8).",
        "valid_to": "The end of the forecast period, in Singapore wall-clock time (UTC+8).",
        "issued_at": "When the forecast was last updated, in Singapore wall-clock time (UTC+8).",
        "forecast": "The expected weather in a word or two, such as Showers.",
    },
    "taxi_counts": {"timestamp_sgt": _DOCUMENT_TIME, "taxi_count": _REPORTED_COUNT},
    "taxi_counts_by_location": {
        **_LOCATION,
        "timestamp_sgt": "The moment that the report describes, in Singapore wall-clock time (UTC+8).",
        "taxi_data_timestamp": "The time of the snapshot that was counted, in Singapore wall-clock time (UTC+8).",
        **_describe_radius_columns("100m", "100 m"),
        **_describe_radius_columns("500m", "500 m"),
        **_describe_radius_columns("1km", "1 km"),
        "distance_to_nearest_taxi_m": "Great-circle metres to the nearest free taxi, however far.",
        "total_taxis_in_dataset": "The snapshot's taxis with a point, times the place's number of location rows.",
        "nearest_taxi_distance_category": "The distance band of the nearest free taxi; the farthest if unmeasured.",
    },
    "tourist_attractions_proximity": {
        **_LOCATION,
        **_describe_nearest_columns("mrt", "metro exit"),
        **_describe_nearest_columns("hawker", "food court"),
    },
}
