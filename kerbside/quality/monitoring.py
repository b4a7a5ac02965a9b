"""Jobs that monitor the raw feeds for freshness, completeness and schema drift."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, schema_of_variant

from kerbside.datasets import DATE_COLUMN, Datasets, with_snapshot_date
from kerbside.functions.clock import micros_between
from kerbside.functions.numbers import percentage
from kerbside.models import taxis
from kerbside.models.taxis import POLL_INTERVAL, TIME_COLUMN
from kerbside.operators.balance import union_all
from kerbside.operators.staging import stage
from kerbside.operators.timeline import Timeline
from kerbside.sources.documents import explode_features, with_has_features
from kerbside.sources.feeds import GEOJSON_FEEDS, PLACE_FEEDS, TAXIS

FETCH_INTERVALS = {
    TAXIS: POLL_INTERVAL,
    **dict.fromkeys(PLACE_FEEDS, timedelta(days=1)),
}
# A feed is fresh while its latest valid fetch is at most this many intervals old.
FRESHNESS_THRESHOLD_INTERVALS = 2


def source_freshness(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the freshness of each feed's latest valid fetch and the feed's count of late-arriving rows.

    Age is measured from the latest fetch across all feeds, so the result does not depend on wall-clock time.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)
    fetches_df = union_all(
        data.whole_feed(feed).withColumns(
            {"source": lit(feed), "expected": lit(interval)}
        )
        for feed, interval in FETCH_INTERVALS.items()
    )
    feed_stats_df = stage(
        with_has_features(fetches_df)
        .groupBy("source", "dataset_id", "expected")
        .agg(
            expr("max(retrieved_at) AS last_fetch"),
            expr("max(retrieved_at) FILTER (WHERE has_features) AS last_good_fetch"),
            expr("count_if(created_at - retrieved_at > expected) AS late_rows"),
        )
    )
    status_sql = f"""CASE
        WHEN last_good_fetch IS NULL THEN 'missing'
        WHEN checked_at - last_good_fetch <= {FRESHNESS_THRESHOLD_INTERVALS} * expected THEN 'fresh'
        ELSE 'stale'
    END"""
    return feed_stats_df.withColumn(
        "checked_at", feed_stats_df.agg(F.max("last_fetch")).scalar()
    ).select(
        "source",
        "dataset_id",
        "last_fetch",
        "last_good_fetch",
        (micros_between("last_good_fetch", "checked_at") / 1e6).alias("age_seconds"),
        expr(status_sql).alias("status"),
        "late_rows",
    )


def taxi_feed_gaps(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find polling gaps in each taxi feed. ``missed_reports`` is 0 if no other feed reported during the gap."""
    raw_df = Datasets(spark, raw_dir, warehouse_dir).whole_feed(TAXIS)
    report_times_df = stage(
        taxis.with_metadata(raw_df)
        .select("dataset_id", TIME_COLUMN)
        .dropna()
        .distinct()
    )
    feed_window = Window.partitionBy("dataset_id").orderBy(TIME_COLUMN)
    intervals_df = (
        Timeline(report_times_df, TIME_COLUMN)
        .with_tick(report_times_df)
        .select(
            "dataset_id",
            lag(TIME_COLUMN).over(feed_window).alias("gap_start"),
            col(TIME_COLUMN).alias("gap_end"),
            (col("tick") - lag("tick").over(feed_window) - 1).alias("missed_reports"),
        )
    )
    return intervals_df.filter(
        expr("gap_end - gap_start") > lit(POLL_INTERVAL)
    ).selectExpr(
        "dataset_id",
        "gap_start",
        "gap_end",
        "(gap_end - gap_start) div INTERVAL 1 SECOND AS gap_seconds",
        "missed_reports",
    )


def taxi_count_reconciliation(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile reported taxi counts with the number of valid points delivered, per feed and day."""
    raw_df = Datasets(spark, raw_dir, warehouse_dir).whole_feed(TAXIS)
    documents_df = with_snapshot_date(
        taxis.with_metadata_and_coordinates(raw_df)
    ).withColumn("delivered", taxis.count_valid_points())
    return documents_df.groupBy("dataset_id", DATE_COLUMN).agg(
        expr("count(*) AS documents"),
        expr("count(taxi_count) AS compared"),
        expr("count_if(taxi_count != delivered) AS mismatched"),
        expr("coalesce(sum(taxi_count), 0) AS reported_taxis"),
        expr("sum(if(taxi_count IS NULL, 0, delivered)) AS delivered_taxis"),
        expr("coalesce(max(abs(taxi_count - delivered)), 0) AS largest_difference"),
    )


def payload_schema_drift(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each feed's feature properties by JSON type, with their frequency and when they were first and last seen."""
    raw_df = Datasets(spark, raw_dir, warehouse_dir).whole_feeds(*GEOJSON_FEEDS)
    properties_sql = "try_variant_get(feature, '$.properties', 'map<string, variant>')"
    json_type_sql = """CASE substring_index(stored_type, '<', 1)
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VOID' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END"""
    # Also count each feature once, on its first property (or null row if it has none), to get totals in one pass.
    property_stats_df = stage(
        explode_features(raw_df)
        .selectExpr(
            "source",
            "retrieved_at",
            f"posexplode_outer({properties_sql}) AS (place, property, value)",
        )
        .withColumn("stored_type", schema_of_variant("value"))
        .groupBy("source", "property", "stored_type")
        .agg(
            expr("count(*) AS features"),
            expr("count_if(coalesce(place, 0) = 0) AS led_features"),
            expr("min(retrieved_at) AS first_seen"),
            expr("max(retrieved_at) AS last_seen"),
        )
    )
    totals_df = property_stats_df.groupBy("source").agg(
        expr("sum(led_features) AS all_features")
    )
    return (
        property_stats_df.filter("property IS NOT NULL")
        .groupBy("source", "property", expr(json_type_sql).alias("json_type"))
        .agg(
            expr("sum(features) AS features"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
        .join(totals_df, "source")
        .withColumn("pct_of_features", percentage("features", "all_features"))
        .select(
            "source",
            "property",
            "json_type",
            "features",
            "pct_of_features",
            "first_seen",
            "last_seen",
        )
    )
