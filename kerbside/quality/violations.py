"""Jobs that list data quality violations for investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit, when

from kerbside.datasets import Datasets
from kerbside.models import places
from kerbside.models.taxis import HEALTHY, TIME_COLUMN
from kerbside.operators.balance import union_all
from kerbside.quality.checks import (
    AcceptedValues,
    GeoBounds,
    NotNull,
    find_orphan_keys,
    find_duplicate_values,
)
from kerbside.quality.suite import CHECKS
from kerbside.sources.feeds import PLACE_FEEDS


def check_not_null(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the taxi and location rows with nulls in required columns, once per failing column."""
    models = ("taxi_availability", "all_locations")
    checked_dfs = []
    for model, df in zip(
        models, Datasets(spark, raw_dir, warehouse_dir).tables(*models), strict=True
    ):
        not_null_checks = [
            check for check in CHECKS[model] if isinstance(check, NotNull)
        ]
        null_column_name = explode(
            array(*(when(check.broken(), check.column) for check in not_null_checks))
        )
        checked_dfs.append(
            df.withColumns({"model": lit(model), "column_name": null_column_name})
        )
    return (
        union_all(checked_dfs)
        .filter("column_name IS NOT NULL")
        .select(
            "model",
            "column_name",
            TIME_COLUMN,
            "location_id",
            "location_name",
            "location_type",
            "lon",
            "lat",
        )
    )


def check_accepted_values(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the feed statuses other than ``healthy``, with row counts and when they were first and last seen."""
    metadata_df = Datasets(spark, raw_dir, warehouse_dir).table(
        "taxi_availability_metadata"
    )
    return (
        AcceptedValues("api_status", (HEALTHY,))
        .violations(metadata_df)
        .groupBy("api_status")
        .agg(
            count("*").alias("row_count"),
            F.min(TIME_COLUMN).alias("first_seen"),
            F.max(TIME_COLUMN).alias("last_seen"),
        )
    )


def check_geo_bounds(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the taxi and location points outside Singapore's bounding box."""
    bounds_checks = {
        model: check
        for model, checks in CHECKS.items()
        for check in checks
        if isinstance(check, GeoBounds)
    }
    dfs = Datasets(spark, raw_dir, warehouse_dir).tables(*bounds_checks)
    return union_all(
        check.explained(df).selectExpr(f"'{model}' AS model", "*")
        for (model, check), df in zip(bounds_checks.items(), dfs, strict=True)
    )


def check_unique(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List duplicate hawker centre and location IDs."""
    key_columns = {"hawker_centres": "objectid", "all_locations": "location_id"}
    dfs = Datasets(spark, raw_dir, warehouse_dir).tables(*key_columns)
    return union_all(
        find_duplicate_values(df, key).selectExpr(
            f"'{model}' AS model", f"'{key}' AS column_name", "*"
        )
        for (model, key), df in zip(key_columns.items(), dfs, strict=True)
    )


def check_relationships(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List historical location IDs missing from the current table, and forecast areas with no matching district."""
    data = Datasets(spark, raw_dir, warehouse_dir)
    current_df, forecasts_df = data.tables("all_locations", "weather_forecasts")
    history_df = places.locations_of_all_fetches(*map(data.whole_feed, PLACE_FEEDS))
    orphans_by_relation = {
        "history_location": find_orphan_keys(
            history_df, "location_id", current_df, "location_id"
        ),
        "weather_area": find_orphan_keys(
            forecasts_df, "area", data.districts, "district_name"
        ),
    }
    return union_all(
        orphans_df.selectExpr(f"'{name}' AS relation", "*")
        for name, orphans_df in orphans_by_relation.items()
    )
