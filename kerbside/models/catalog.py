"""Catalog of persisted tables, with the layer, inputs and schema of each."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.models import descriptions, places, proximity, taxis, weather
from kerbside.sources import feeds
from kerbside.sources.warehouse import GOLD, SILVER

# Virtual input for the latest rows of ``taxi_availability``, which can be loaded without a full table scan.
NEWEST_SNAPSHOT = "newest_snapshot"


@dataclass(frozen=True)
class Model:
    """A table definition. ``transform`` receives ``inputs`` in order; ``by_date`` partitions by snapshot date."""

    layer: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    schema: str
    by_date: bool = False

    @property
    def name(self) -> str:
        return self.transform.__name__

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def described_schema(self) -> str:
        """The DDL schema with each column's description as a ``COMMENT`` clause."""
        comments = descriptions.COLUMNS[self.name]
        return ", ".join(
            f"{name} {dtype} COMMENT {_quote_sql_string(comments[name])}"
            for name, dtype in self.columns.items()
        )

    @property
    def upstream(self) -> set[str]:
        """The tables and feeds that this model depends on directly."""
        return {
            "taxi_availability" if name == NEWEST_SNAPSHOT else name
            for name in self.inputs
        }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


_LOCATION_SCHEMA = """
    location_id string, location_name string, location_type string, address string, street_name string,
    postcode string, photo_url string, lon double, lat double, location_description string"""

_ALL_MODELS = (
    Model(
        SILVER,
        taxis.taxi_availability,
        inputs=(feeds.TAXIS,),
        schema="timestamp_sgt timestamp_ntz, lon double, lat double",
        by_date=True,
    ),
    Model(
        SILVER,
        taxis.taxi_availability_metadata,
        inputs=(feeds.TAXIS,),
        schema="timestamp_sgt timestamp_ntz, taxi_count bigint, api_status string",
    ),
    Model(
        SILVER,
        places.hawker_centres,
        inputs=(feeds.HAWKER_CENTRES,),
        schema="""
            objectid string, name string, address string, street_name string, postcode string,
            num_cooked_food_stalls bigint, photo_url string, lon double, lat double""",
    ),
    Model(
        SILVER,
        places.mrt_station_exits,
        inputs=(feeds.MRT_STATION_EXITS,),
        schema="station_name string, exit_code string, lon double, lat double, raw_description_html string",
    ),
    Model(
        SILVER,
        places.tourist_attractions,
        inputs=(feeds.TOURIST_ATTRACTIONS,),
        schema="""
            url_path string, address string, page_title string, image_path string, photo_credits string,
            overview string, external_link string, opening_hours string, lon double, lat double,
            raw_description_html string""",
    ),
    Model(
        SILVER,
        places.all_locations,
        inputs=("hawker_centres", "mrt_station_exits", "tourist_attractions"),
        schema=_LOCATION_SCHEMA,
    ),
    Model(
        SILVER,
        weather.weather_forecasts,
        inputs=(feeds.WEATHER,),
        schema="""
            area string, valid_from timestamp_ntz, valid_to timestamp_ntz, issued_at timestamp_ntz,
            forecast string""",
    ),
    Model(
        GOLD,
        taxis.taxi_counts,
        inputs=("taxi_availability_metadata",),
        schema="timestamp_sgt timestamp_ntz, taxi_count bigint",
    ),
    Model(
        GOLD,
        proximity.taxi_counts_by_location,
        inputs=("all_locations", NEWEST_SNAPSHOT),
        schema="""
            timestamp_sgt timestamp_ntz, location_id string, location_name string, location_type string,
            address string, location_description string, lon double, lat double,
            taxi_data_timestamp timestamp_ntz, taxis_within_100m bigint, taxis_within_500m bigint,
            taxis_within_1km bigint, distance_to_nearest_taxi_m double, pct_taxis_within_100m double,
            pct_taxis_within_500m double, pct_taxis_within_1km double, total_taxis_in_dataset bigint,
            nearest_taxi_distance_category string""",
    ),
    Model(
        GOLD,
        proximity.tourist_attractions_proximity,
        inputs=("all_locations",),
        schema=f"""{_LOCATION_SCHEMA},
            nearest_mrt_location_id string, nearest_mrt_name string, nearest_mrt_description string,
            distance_to_nearest_mrt_m double, distance_to_nearest_mrt_m_rounded double,
            nearest_hawker_location_id string, nearest_hawker_name string, nearest_hawker_description string,
            nearest_hawker_address string, distance_to_nearest_hawker_m double,
            distance_to_nearest_hawker_m_rounded double, mrt_proximity_category string,
            hawker_proximity_category string""",
    ),
)

MODELS = {model.name: model for model in _ALL_MODELS}

# The nine tables of a full build, in dependency order. Weather forecasts are built separately.
SILVER_TABLES = (
    "taxi_availability",
    "taxi_availability_metadata",
    "hawker_centres",
    "mrt_station_exits",
    "tourist_attractions",
    "all_locations",
)
GOLD_TABLES = (
    "taxi_counts",
    "taxi_counts_by_location",
    "tourist_attractions_proximity",
)


def all_upstream(name: str) -> set[str]:
    """Return the tables and feeds that a table depends on, directly or transitively."""
    direct_deps = MODELS[name].upstream if name in MODELS else set()
    return direct_deps.union(*map(all_upstream, direct_deps))


def select_tables(tables: Sequence[str], model_name: str | None) -> Sequence[str]:
    """Return the tables a job should process: only ``model_name`` if given, otherwise all of ``tables``."""
    if model_name is not None and model_name not in tables:
        raise ValueError(
            f"unknown model {model_name!r}; choose from {', '.join(tables)}"
        )
    return tables if model_name is None else [model_name]
