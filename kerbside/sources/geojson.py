"""Read and write newline-delimited GeoJSON, which mapping tools can load directly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType


def write_features(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with one Point feature per row. All columns except ``lon`` and ``lat`` become properties."""
    features = df.select(
        expr("'Feature' AS type"),
        expr(
            "if(lon IS NULL, NULL, named_struct('type', 'Point', 'coordinates', array(lon, lat))) AS geometry"
        ),
        struct(*df.drop("lon", "lat").columns).alias("properties"),
        *partition_by,
    )
    writer = (
        features.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    writer.json(path, encoding="UTF-8", ignoreNullFields=False)


def read_features(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read one row per Point feature, with its declared properties, ``lon`` and ``lat``. Fail on malformed lines."""
    schema = StructType.fromDDL("geometry struct<coordinates: array<double>>").add(
        "properties", properties_schema
    )
    return spark.read.json(path, schema, mode="FAILFAST").selectExpr(
        "properties.*",
        "geometry.coordinates[0] AS lon",
        "geometry.coordinates[1] AS lat",
    )
