"""Weather forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from kerbside.functions.clock import parse_wall_clock
from kerbside.sources.documents import flatten, get_variant_string

_TIMESTAMP_PATHS = {
    "valid_from": "valid_period.start",
    "valid_to": "valid_period.end",
    "issued_at": "update_timestamp",
}


def weather_forecasts(raw: DataFrame) -> DataFrame:
    """Build the silver table of the latest complete forecast per area and period start.

    Ties on issue time are broken by longest period, then by forecast text in ascending order.
    """
    items = flatten(raw.select("data"), "items", "item").select(
        "item",
        *(
            get_variant_string("item", path).alias(name)
            for name, path in _TIMESTAMP_PATHS.items()
        ),
    )
    forecasts = (
        items.withColumns({name: parse_wall_clock(name) for name in _TIMESTAMP_PATHS})
        .selectExpr(
            *_TIMESTAMP_PATHS,
            "explode(try_variant_get(item, '$.forecasts', 'array<variant>')) AS entry",
        )
        .select(
            get_variant_string("entry", "area").alias("area"),
            *_TIMESTAMP_PATHS,
            get_variant_string("entry", "forecast").alias("forecast"),
        )
        .dropna()
    )
    dedup_window = Window.partitionBy("area", "valid_from").orderBy(
        desc("issued_at"), desc("valid_to"), "forecast"
    )
    return (
        forecasts.withColumn("issue", row_number().over(dedup_window))
        .filter("issue = 1")
        .drop("issue")
    )
