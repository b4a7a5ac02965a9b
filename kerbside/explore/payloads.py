"""Views for inspecting raw payloads before any model transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, expr, lit, nanvl

from kerbside.datasets import Datasets
from kerbside.functions.clock import parse_wall_clock
from kerbside.functions.numbers import parse_integer
from kerbside.functions.text import extract_html_headers, extract_html_values
from kerbside.models import places, taxis
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import union_all
from kerbside.sources.documents import (
    feature_property,
    explode_features,
    get_variant_string,
    with_feature_point,
    with_json_fields,
)
from kerbside.sources.feeds import (
    GEOJSON_FEEDS,
    HAWKER_CENTRES,
    MRT_STATION_EXITS,
    PLACE_FEEDS,
    TAXIS,
    TOURIST_ATTRACTIONS,
    WEATHER,
)


def feed_inventory(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show each feed's document count, size in bytes, and first and last fetch times."""
    return (
        Datasets(spark, raw_dir, warehouse_dir)
        .whole_feeds(*GEOJSON_FEEDS, WEATHER)
        .groupBy("source", "dataset_id")
        .agg(
            expr("count(*) AS documents"),
            expr("coalesce(sum(octet_length(data)), 0) AS data_bytes"),
            expr("min(retrieved_at) AS first_fetch"),
            expr("max(retrieved_at) AS last_fetch"),
        )
    )


def taxi_document_formats(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each taxi feed's documents by format version, geometry type and status."""
    fields = {
        "format_version": ("features[0].properties.format_version", "string"),
        "geometry_type": ("features[0].geometry.type", "string"),
        "api_status": ("features[0].properties.api_info.status", "string"),
    }
    raw = Datasets(spark, raw_dir, warehouse_dir).whole_feed(TAXIS)
    return (
        with_json_fields(raw, **fields)
        .groupBy("dataset_id", *fields)
        .agg(expr("count(*) AS documents"))
    )


def taxi_document_times(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show each raw timestamp string in the taxi documents with its parsed value."""
    raw = Datasets(spark, raw_dir, warehouse_dir).whole_feed(TAXIS)
    return (
        with_json_fields(raw, written=("features[0].properties.timestamp", "string"))
        .groupBy("written")
        .agg(
            parse_wall_clock("written").alias(TIME_COLUMN),
            expr("count(*) AS documents"),
        )
    )


def taxi_rows_by_fetch(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every taxi row with its source feed and fetch time."""
    raw = Datasets(spark, raw_dir, warehouse_dir).whole_feed(TAXIS)
    return taxis.explode_taxi_positions(
        taxis.with_metadata_and_coordinates(raw), "dataset_id", "retrieved_at"
    )


def features_per_fetch(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count place features by fetch and geometry type to detect incomplete or duplicated reloads."""
    return (
        explode_features(
            Datasets(spark, raw_dir, warehouse_dir).whole_feeds(*PLACE_FEEDS)
        )
        .groupBy(
            "source",
            "retrieved_at",
            get_variant_string("feature", "geometry.type").alias("geometry_type"),
        )
        .agg(expr("count(*) AS features"))
    )


def written_coordinates(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count place features by their first three coordinates, parsed independently to expose incomplete points."""
    coordinate_cols = [
        nanvl(
            get_variant_string("feature", f"geometry.coordinates[{index}]").try_cast(
                "double"
            ),
            lit(None),
        ).alias(name)
        for index, name in enumerate(["longitude", "latitude", "altitude"])
    ]
    raw = Datasets(spark, raw_dir, warehouse_dir).whole_feeds(*PLACE_FEEDS)
    return (
        explode_features(raw)
        .groupBy("source", *coordinate_cols)
        .agg(expr("count(*) AS features"))
    )


def place_points(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List all historical place coordinates with first and last seen times. Missing points are grouped under null."""
    return (
        with_feature_point(
            explode_features(
                Datasets(spark, raw_dir, warehouse_dir).whole_feeds(*PLACE_FEEDS)
            )
        )
        .groupBy("source", "lon", "lat")
        .agg(
            expr("count(*) AS features"),
            expr("min(retrieved_at) AS first_seen"),
            expr("max(retrieved_at) AS last_seen"),
        )
    )


def written_stall_counts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show each raw stall count in the hawker centre feed with its parsed value."""
    return (
        explode_features(
            Datasets(spark, raw_dir, warehouse_dir).whole_feed(HAWKER_CENTRES)
        )
        .select(
            feature_property(places.HAWKER_PROPERTIES["num_cooked_food_stalls"]).alias(
                "written"
            )
        )
        .groupBy("written")
        .agg(parse_integer("written").alias("stalls"), expr("count(*) AS features"))
    )


def newest_reload_pages(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the raw pages of the latest reloads, which are the input to the three silver place tables."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    return union_all(
        places.filter_latest_reload(data.raw(feed)).selectExpr(
            f"'{feed}' AS source",
            "dataset_id",
            "retrieved_at",
            "created_at",
            "octet_length(data) AS data_bytes",
        )
        for feed in PLACE_FEEDS
    )


def html_field_extract(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract each header and its first value from the exit and attraction HTML tables, across all fetches."""
    raw = Datasets(spark, raw_dir, warehouse_dir).whole_feeds(
        MRT_STATION_EXITS, TOURIST_ATTRACTIONS
    )
    lineage_cols = ["source", "retrieved_at", "feature_name"]
    return (
        explode_features(raw)
        .withColumns(
            {
                "feature_name": feature_property("Name"),
                "html": feature_property("Description"),
            }
        )
        .select(
            *lineage_cols,
            extract_html_headers("html").alias("headers"),
            extract_html_values("html").alias("field_values"),
        )
        .withColumn("header", explode(array_distinct("headers")))
        .selectExpr(
            *lineage_cols,
            "header",
            "field_values[array_position(headers, header) - 1] AS field_value",
        )
    )
