"""Ingestion of the raw feeds into bronze tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kerbside.datasets import Datasets
from kerbside.operators.balance import union_all
from kerbside.sources.documents import with_json_fields
from kerbside.sources.feeds import GEOJSON_FEEDS, require_envelope
from kerbside.sources.warehouse import BRONZE, QUARANTINE


def with_validation_result(raw: DataFrame) -> DataFrame:
    """Add each document's ``features`` count and its ``verdict``: ``ok``, or the first validation failure."""
    verdict_sql = """CASE
        WHEN data IS NULL OR data = '' THEN 'no_data'
        WHEN NOT is_json THEN 'invalid_json'
        WHEN features = 0 THEN 'no_features'
        WHEN retrieved_at IS NULL THEN 'no_fetch_time'
        ELSE 'ok'
    END"""
    return (
        with_json_fields(raw, features=("features", "array<variant>"))
        .withColumn("features", expr("bigint(coalesce(array_size(features), 0))"))
        .selectExpr(*raw.columns, "features", f"{verdict_sql} AS verdict")
    )


def raw_ingest(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each feed's valid rows to the bronze layer and quarantine the rest, preserving the raw values.

    Nothing is written unless all four feeds have the declared columns. A rerun overwrites both tables. The bronze
    directory has the same layout as ``raw_dir``, so builds can read it instead.

    Returns the stored document and feature counts per feed, fetch date and verdict.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)
    data.together(
        *(partial(require_envelope, spark, raw_dir, feed) for feed in GEOJSON_FEEDS)
    )

    def ingest_feed(feed: str) -> DataFrame:
        # Validating each document twice is cheaper than materializing the whole feed.
        validated_df = with_validation_result(data.whole_feed(feed))
        valid_df = data.warehouse.write(
            BRONZE, f"{feed}.parquet", validated_df.filter("verdict = 'ok'")
        )
        invalid_df = data.warehouse.write(
            QUARANTINE, feed, validated_df.filter("verdict != 'ok'")
        )
        return valid_df.unionByName(invalid_df).withColumn("source", lit(feed))

    return (
        union_all(
            data.together(*(partial(ingest_feed, feed) for feed in GEOJSON_FEEDS))
        )
        .groupBy("source", expr("date(retrieved_at) AS fetch_date"), "verdict")
        .agg(expr("count(*) AS documents"), expr("sum(features) AS features"))
    )
