"""Location tables: hawker centres, MRT station exits, tourist attractions and their union.

Each location feed is fully reloaded once a day. A reload consists of all pages with the same ``retrieved_at``.
Fetches that failed or contain no features do not count as reloads and are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, translate

from kerbside.functions.geo import POINT
from kerbside.functions.numbers import parse_integer
from kerbside.functions.ordering import nulls_last_sort_key, unpack_struct
from kerbside.functions.text import extract_html_field, surrogate_key
from kerbside.operators.balance import skew_join, union_all
from kerbside.operators.latest import filter_latest_valid
from kerbside.operators.staging import stage
from kerbside.sources.documents import (
    feature_property,
    explode_features,
    with_feature_point,
    with_has_features,
)

HAWKER_CENTRE = "hawker_centre"
MRT_STATION_EXIT = "mrt_station_exit"
TOURIST_ATTRACTION = "tourist_attraction"
LOCATION_TYPES = (HAWKER_CENTRE, MRT_STATION_EXIT, TOURIST_ATTRACTION)

# Mappings from output column to the source feed's property name or HTML table header.
HAWKER_PROPERTIES = {
    "objectid": "OBJECTID",
    "name": "NAME",
    "address": "ADDRESS_MYENV",
    "street_name": "ADDRESSSTREETNAME",
    "postcode": "ADDRESSPOSTALCODE",
    "num_cooked_food_stalls": "NUMBER_OF_COOKED_FOOD_STALLS",
    "photo_url": "PHOTOURL",
}
_EXIT_HEADERS = {"station_name": "STATION_NA", "exit_code": "EXIT_CODE"}
_ATTRACTION_HEADERS = {
    "url_path": "URL_PATH",
    "address": "ADDRESS",
    "page_title": "PAGETITLE",
    "image_path": "IMAGE_PATH",
    "photo_credits": "PHOTOCREDITS",
    "overview": "OVERVIEW",
    "external_link": "EXTERNAL_LINK",
    "opening_hours": "OPENING_HOURS",
}

LOCATION_COLUMNS = (
    "location_id",
    "location_name",
    "location_type",
    "address",
    "street_name",
    "postcode",
    "photo_url",
    "lon",
    "lat",
    "location_description",
)
SITE_ATTRIBUTES = ("location_name", "address", "location_description", "lon", "lat")
# Sort order for deduplication: the first row per location id is its canonical record, or "site".
SITE_ORDER = ("lon", "lat", "location_name", "location_description", "address")

_IS_LISTED = f"location_type != '{TOURIST_ATTRACTION}' OR location_name IS NOT NULL"
_HAS_ID_AND_POINT = "location_id IS NOT NULL AND lon IS NOT NULL"


def filter_latest_reload(raw: DataFrame) -> DataFrame:
    """Return the raw rows from a location feed's latest reload."""
    return filter_latest_valid(
        raw, "retrieved_at", lambda df: with_has_features(df).filter("has_features")
    )


def parse_hawker_centres(raw: DataFrame) -> DataFrame:
    """Parse raw documents into one row per hawker centre feature, keeping ``retrieved_at``."""
    property_cols = [
        feature_property(key).alias(column) for column, key in HAWKER_PROPERTIES.items()
    ]
    centres = with_feature_point(explode_features(raw)).select(
        "retrieved_at", *property_cols, "lon", "lat"
    )
    return centres.withColumn(
        "num_cooked_food_stalls", parse_integer("num_cooked_food_stalls")
    )


def parse_mrt_station_exits(raw: DataFrame) -> DataFrame:
    """Parse raw documents into one row per MRT exit feature, keeping ``retrieved_at``."""
    return _parse_described(raw, _EXIT_HEADERS)


def parse_tourist_attractions(raw: DataFrame) -> DataFrame:
    """Parse raw documents into one row per attraction feature, keeping ``retrieved_at``."""
    return _parse_described(raw, _ATTRACTION_HEADERS)


def _parse_described(raw: DataFrame, headers: dict[str, str]) -> DataFrame:
    html_col = "raw_description_html"
    features = with_feature_point(explode_features(raw)).withColumn(
        html_col, feature_property("Description")
    )
    fields = [
        extract_html_field(html_col, header).alias(column)
        for column, header in headers.items()
    ]
    return features.select("retrieved_at", *fields, "lon", "lat", html_col)


def hawker_centres(raw: DataFrame) -> DataFrame:
    """Build the silver table of hawker centres from the latest reload."""
    return parse_hawker_centres(filter_latest_reload(raw)).drop("retrieved_at")


def mrt_station_exits(raw: DataFrame) -> DataFrame:
    """Build the silver table of MRT station exits from the latest reload."""
    return parse_mrt_station_exits(filter_latest_reload(raw)).drop("retrieved_at")


def tourist_attractions(raw: DataFrame) -> DataFrame:
    """Build the silver table of attractions from the latest reload, including untitled ones."""
    return parse_tourist_attractions(filter_latest_reload(raw)).drop("retrieved_at")


def all_locations(
    hawkers: DataFrame, exits: DataFrame, attractions: DataFrame
) -> DataFrame:
    """Build the silver union of locations, excluding untitled attractions. Ids are name hashes, so can collide."""
    return (
        _union_as_locations(hawkers, exits, attractions)
        .filter(_IS_LISTED)
        .select(*LOCATION_COLUMNS)
    )


def locations_of_all_fetches(
    raw_hawkers: DataFrame, raw_exits: DataFrame, raw_attractions: DataFrame
) -> DataFrame:
    """Build :func:`all_locations` from the full raw history instead of only the latest reload."""
    return all_locations(*_parse_all(raw_hawkers, raw_exits, raw_attractions))


def _parse_all(
    hawkers: DataFrame, exits: DataFrame, attractions: DataFrame
) -> tuple[DataFrame, ...]:
    return (
        parse_hawker_centres(hawkers),
        parse_mrt_station_exits(exits),
        parse_tourist_attractions(attractions),
    )


def hawker_description() -> Column:
    return expr(
        "format_string('Singapore hawker centre with %d food stalls', coalesce(num_cooked_food_stalls, 0))"
    )


def exit_description() -> Column:
    """Return the MRT exit description, or null if the exit code or station name is null."""
    return expr("concat('MRT station exit: ', exit_code, ' at ', station_name)")


def attraction_slug() -> Column:
    """Replace spaces in the title with underscores and strip apostrophes, so those variants share an id."""
    return translate("page_title", " '", "_")


def _union_as_locations(
    hawkers: DataFrame, exits: DataFrame, attractions: DataFrame
) -> DataFrame:
    def conform_schema(
        df: DataFrame,
        location_type: str,
        key: Column,
        name_col: str,
        description: Column,
    ) -> DataFrame:
        common_cols = {
            "location_type": lit(location_type),
            "location_id": key,
            "location_description": description,
        }
        return df.withColumns(common_cols).withColumnRenamed(name_col, "location_name")

    exit_label = exit_description()
    overview = expr("coalesce(overview, 'Tourist attraction in Singapore')")
    renamed_attractions = attractions.withColumnRenamed("image_path", "photo_url")
    return union_all(
        [
            conform_schema(
                hawkers,
                HAWKER_CENTRE,
                surrogate_key("HC_", "name"),
                "name",
                hawker_description(),
            ),
            conform_schema(
                exits,
                MRT_STATION_EXIT,
                surrogate_key("MRT_", exit_label),
                "station_name",
                exit_label,
            ),
            conform_schema(
                renamed_attractions,
                TOURIST_ATTRACTION,
                surrogate_key("TA_", attraction_slug()),
                "page_title",
                overview,
            ),
        ]
    )


def filter_by_type(locations: DataFrame, *location_types: str) -> DataFrame:
    return locations.filter(col("location_type").isin(*location_types))


def select_distinct_points(locations: DataFrame) -> DataFrame:
    """Return distinct coordinates, so spatial searches run once per point rather than once per location."""
    return locations.select(*POINT).distinct()


def join_to_sites(
    point_metrics: DataFrame, sites: DataFrame, *columns: str
) -> DataFrame:
    """Join per-point metrics to every site with the same coordinates."""
    return skew_join(
        point_metrics, sites.select("location_id", *columns, *POINT), POINT
    )


def unique_locations(locations: DataFrame) -> DataFrame:
    """Deduplicate locations that have coordinates to one site per id, with the input row count in ``source_rows``."""
    return (
        locations.filter(_HAS_ID_AND_POINT)
        .groupBy("location_id", "location_type")
        .agg(
            F.min(nulls_last_sort_key(*SITE_ORDER)).alias("site"),
            expr("count(*) AS source_rows"),
        )
        .select(
            "location_id",
            "location_type",
            *unpack_struct("site", *SITE_ATTRIBUTES),
            "source_rows",
        )
    )


class Reloads:
    """Reload history of the location feeds, parsed once from the given raw rows.

    ``times`` has one row per ``location_type`` and ``reload_time``, with the location count in ``locations``.
    ``sites`` has the deduplicated locations of each reload.
    """

    def __init__(
        self, raw_hawkers: DataFrame, raw_exits: DataFrame, raw_attractions: DataFrame
    ) -> None:
        locations = _union_as_locations(
            *_parse_all(raw_hawkers, raw_exits, raw_attractions)
        )
        # Group rows missing an id or coordinates under a null id, so their reload still appears in ``times``.
        grouped = stage(
            locations.filter("retrieved_at IS NOT NULL")
            .withColumn(
                "location_id", expr(f"if({_HAS_ID_AND_POINT}, location_id, NULL)")
            )
            .groupBy(
                expr("retrieved_at AS reload_time"), "location_id", "location_type"
            )
            .agg(
                F.min(nulls_last_sort_key(*SITE_ORDER)).alias("site"),
                expr(f"count_if({_IS_LISTED}) AS locations"),
            )
        )
        self.times = grouped.groupBy("location_type", "reload_time").agg(
            F.sum("locations").alias("locations")
        )
        self.sites = grouped.filter("location_id IS NOT NULL").select(
            "reload_time",
            "location_id",
            "location_type",
            *unpack_struct("site", *SITE_ATTRIBUTES),
        )
