"""Views showing how place records are transformed into locations and what data is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from kerbside.datasets import Datasets
from kerbside.functions.geo import POINT, Point, distance_m, within_distance
from kerbside.models import places
from kerbside.models.places import (
    HAWKER_CENTRE,
    MRT_STATION_EXIT,
    TOURIST_ATTRACTION,
    filter_by_type,
    select_distinct_points,
)
from kerbside.operators.balance import union_all
from kerbside.operators.spatial import nearest_points
from kerbside.plans.layers import build_missing

_PLACE_TABLES = {
    "hawker_centres": "name",
    "mrt_station_exits": "station_name",
    "tourist_attractions": "page_title",
}


def stored_locations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the warehouse location table used by the gold reports, building it only if it is missing."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    build_missing(data, ["all_locations"])
    return data.stored("all_locations")


def published_sites(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sites to a gold table partitioned by location type, for tools that cannot derive them."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    return data.publish(
        "sites", places.unique_locations(data.table("all_locations")), "location_type"
    )


def place_names(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the name and coordinates of every row in the three place tables, including untitled attractions."""
    tables = Datasets(spark, raw_dir, warehouse_dir).tables(*_PLACE_TABLES)
    return union_all(
        table.selectExpr(f"'{model}' AS model", f"{name_col} AS place_name", *POINT)
        for (model, name_col), table in zip(_PLACE_TABLES.items(), tables, strict=True)
    )


def exit_locations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List MRT exit locations, tagged with their type and with nulls in columns that do not apply."""
    return filter_by_type(
        Datasets(spark, raw_dir, warehouse_dir).table("all_locations"), MRT_STATION_EXIT
    )


def hawker_locations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List hawker centre locations."""
    return filter_by_type(
        Datasets(spark, raw_dir, warehouse_dir).table("all_locations"), HAWKER_CENTRE
    )


def mappable_locations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List locations with a non-null id and coordinates, before deduplication by id."""
    return (
        Datasets(spark, raw_dir, warehouse_dir)
        .table("all_locations")
        .dropna(subset=["location_id", *POINT])
    )


def location_completeness(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the non-null values of each optional column by location type."""
    optional_cols = {
        "with_id": "location_id",
        "with_address": "address",
        "with_photo": "photo_url",
        "with_point": "lon",
    }
    return (
        Datasets(spark, raw_dir, warehouse_dir)
        .table("all_locations")
        .groupBy("location_type")
        .agg(
            expr("count(*) AS locations"),
            *(count(column).alias(name) for name, column in optional_cols.items()),
        )
    )


def exit_labels(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show the description that each exit's id is hashed from. A null description gives a null id."""
    exits = Datasets(spark, raw_dir, warehouse_dir).table("mrt_station_exits")
    return exits.select(
        "station_name",
        "exit_code",
        places.exit_description().alias("location_description"),
    )


def hawker_labels(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show each hawker centre's stall count and its description, which renders a null count as 0."""
    centres = Datasets(spark, raw_dir, warehouse_dir).table("hawker_centres")
    return centres.select(
        "name",
        "num_cooked_food_stalls",
        places.hawker_description().alias("location_description"),
    )


def attraction_slugs(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show the title slug that each attraction's id is hashed from."""
    attractions = Datasets(spark, raw_dir, warehouse_dir).table("tourist_attractions")
    return attractions.select("page_title", places.attraction_slug().alias("slug"))


def location_id_index(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map each hashed location id to its location names."""
    locations = Datasets(spark, raw_dir, warehouse_dir).table("all_locations")
    return locations.groupBy("location_id", "location_name").agg(
        expr("count(*) AS locations")
    )


def shared_points(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List sites with identical coordinates, along with the lowest id at each point, which wins ties."""
    sites = Datasets(spark, raw_dir, warehouse_dir).sites()
    point_stats = sites.groupBy(*POINT).agg(
        expr("count(*) AS sites"), expr("min(location_id) AS first_id")
    )
    return sites.join(point_stats.filter("sites > 1"), list(POINT)).select(
        "location_id", *POINT, "sites", "first_id"
    )


def _join_sites_to_districts(data: Datasets) -> DataFrame:
    lookup, sites = data.together(data.district_lookup, data.sites)
    return lookup.locate(sites).join(data.districts, "district_id")


def site_districts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each site's district and distance to the district centre, excluding unmatched sites."""
    distance_to_centre = distance_m(POINT, Point("centre_lon", "centre_lat"))
    sites = _join_sites_to_districts(Datasets(spark, raw_dir, warehouse_dir))
    return sites.select(
        "location_id", "district_id", distance_to_centre.alias("distance_to_centre_m")
    )


def central_sites(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    radius_m: float = 1000,
) -> DataFrame:
    """List sites within ``radius_m`` of their district's centre."""
    is_central = within_distance(POINT, Point("centre_lon", "centre_lat"), radius_m)
    sites = _join_sites_to_districts(Datasets(spark, raw_dir, warehouse_dir))
    return sites.filter(is_central).select(
        "district_id", "location_id", "location_type", "location_name"
    )


def _find_nearest_sites(
    sites: DataFrame, from_type: str, to_type: str, k: int
) -> DataFrame:
    origins = filter_by_type(sites, from_type)
    neighbours = filter_by_type(sites, to_type)
    ranked = nearest_points(
        select_distinct_points(origins),
        neighbours.selectExpr("location_id AS neighbour_id", *POINT),
        k=k,
    )
    return origins.join(ranked, list(POINT)).select(
        "location_id", "closeness_rank", "neighbour_id", "distance_m"
    )


def hawker_nearest_exit(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the nearest MRT exit to each hawker centre, with no distance limit. Ties are broken by lowest id."""
    sites = Datasets(spark, raw_dir, warehouse_dir).sites(
        HAWKER_CENTRE, MRT_STATION_EXIT
    )
    return _find_nearest_sites(sites, HAWKER_CENTRE, MRT_STATION_EXIT, 1).drop(
        "closeness_rank"
    )


def hawker_walkable_exit(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    walk_m: float = 500,
) -> DataFrame:
    """List every hawker centre site with its nearest exit, or nulls if no exit is within ``walk_m``."""
    sites = Datasets(spark, raw_dir, warehouse_dir).sites(
        HAWKER_CENTRE, MRT_STATION_EXIT
    )
    walkable_exits = _find_nearest_sites(
        sites, HAWKER_CENTRE, MRT_STATION_EXIT, 1
    ).filter(f"distance_m <= {walk_m}")
    joined = filter_by_type(sites, HAWKER_CENTRE).join(
        walkable_exits, "location_id", "left"
    )
    return joined.select("location_id", "location_name", "neighbour_id", "distance_m")


def attraction_nearest_exits(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Rank the ``k`` nearest MRT exits to each attraction. The gold report shows only the nearest."""
    sites = Datasets(spark, raw_dir, warehouse_dir).sites(
        TOURIST_ATTRACTION, MRT_STATION_EXIT
    )
    return _find_nearest_sites(sites, TOURIST_ATTRACTION, MRT_STATION_EXIT, k)


def attraction_signposts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per attraction with its nearest station and hawker centre, and distances in whole metres."""
    report = Datasets(spark, raw_dir, warehouse_dir).table(
        "tourist_attractions_proximity"
    )
    return report.selectExpr(
        "location_id",
        "nearest_mrt_name AS station",
        "bigint(distance_to_nearest_mrt_m_rounded) AS station_m",
        "nearest_hawker_name AS food_court",
        "bigint(distance_to_nearest_hawker_m_rounded) AS food_court_m",
    ).distinct()
