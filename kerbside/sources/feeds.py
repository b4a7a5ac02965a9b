"""Schemas and readers for the raw feeds, which have one row per fetched page with the response as JSON text.

Each table is ``<raw_dir>/<name>.parquet``, which may be a single file or a directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

TAXIS = "raw_taxi_availability"
HAWKER_CENTRES = "raw_hawker_centres"
MRT_STATION_EXITS = "raw_mrt_station_exits"
TOURIST_ATTRACTIONS = "raw_tourist_attractions"
WEATHER = "raw_weather_forecasts"

PLACE_FEEDS = (HAWKER_CENTRES, MRT_STATION_EXITS, TOURIST_ATTRACTIONS)
GEOJSON_FEEDS = (TAXIS, *PLACE_FEEDS)

ENVELOPE_SCHEMA = (
    StructType()
    .add("dataset_id", StringType())
    .add("retrieved_at", TimestampNTZType())
    .add("data", StringType())
    .add("created_at", TimestampNTZType())
)

DISTRICTS_SCHEMA = (
    StructType()
    .add("district_id", LongType())
    .add("district_name", StringType())
    .add("region_name", StringType())
    .add("centre_lon", DoubleType())
    .add("centre_lat", DoubleType())
    .add("boundary", StringType())
)

# Options for Spark's file source.
SourceOptions = Mapping[str, str] | None

# By default Spark skips files over a week older than the newest one, such as a backfill copied with mtimes preserved.
_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Process a backlog in bounded micro-batches so that a failure does not lose all progress.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 << 30)}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a feed's files or has the wrong type."""


def read_feed(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    """Read all rows of a feed with the declared schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{raw_dir}/{feed}.parquet")


def stream_feed(
    spark: SparkSession, raw_dir: str, feed: str, options: SourceOptions = None
) -> DataFrame:
    """Read a feed as a stream, regardless of file age. ``options`` are passed to the file source."""
    options = dict(options or {})
    # maxFilesPerTrigger and maxBytesPerTrigger are mutually exclusive.
    defaults = (
        _FILE_AGE_OPTIONS
        if "maxFilesPerTrigger" in options
        else _FILE_AGE_OPTIONS | _BATCH_LIMIT_OPTIONS
    )
    # The file source requires a directory unless the path is a glob; this glob matches only the table.
    return (
        spark.readStream.schema(ENVELOPE_SCHEMA)
        .options(**defaults | options)
        .parquet(f"{raw_dir}/{feed}[.]parquet")
    )


def read_districts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the curated district lookup table."""
    return spark.read.schema(DISTRICTS_SCHEMA).parquet(f"{raw_dir}/districts.parquet")


def require_envelope(spark: SparkSession, raw_dir: str, feed: str) -> None:
    """Raise :class:`SchemaMismatchError` unless the feed's files have the four declared columns.

    Reading with a declared schema would silently fill a missing column with nulls.
    """
    try:
        actual_types = dict(
            spark.read.option("mergeSchema", True)
            .parquet(f"{raw_dir}/{feed}.parquet")
            .dtypes
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    expected_types = {
        field.name: field.dataType.simpleString() for field in ENVELOPE_SCHEMA
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{feed}: {'; '.join(mismatches)}")
