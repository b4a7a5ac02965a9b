"""Change detection between consecutive reloads of the location feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, struct

from kerbside.datasets import Datasets
from kerbside.functions.geo import Point, distance_sql
from kerbside.models.places import SITE_ATTRIBUTES


def location_changes(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the sites added, removed, moved or edited in each reload. A feed's initial load produces no changes."""
    reloads = Datasets(spark, raw_dir, warehouse_dir).reloads()
    previous_time = lag("reload_time").over(
        Window.partitionBy("location_type").orderBy("reload_time")
    )
    reload_pairs_df = reloads.times.select(
        "location_type", "reload_time", previous_time.alias("previous_time")
    ).dropna()
    new_sites_df = reloads.sites.select(
        "location_type",
        "reload_time",
        "location_id",
        struct(*SITE_ATTRIBUTES).alias("new"),
    )
    old_sites_df = new_sites_df.withColumnsRenamed(
        {"reload_time": "previous_time", "new": "old"}
    )
    joined_df = new_sites_df.join(
        reload_pairs_df, ["location_type", "reload_time"]
    ).join(
        old_sites_df.join(reload_pairs_df, ["location_type", "previous_time"]),
        ["location_id", "reload_time", "location_type"],
        "full",
    )
    change_type_sql = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old.lon != new.lon OR old.lat != new.lat THEN 'moved'
        ELSE 'edited'
    END"""
    moved_m_sql = distance_sql(Point("old.lon", "old.lat"), Point("new.lon", "new.lat"))
    return joined_df.filter("NOT old <=> new").selectExpr(
        "reload_time",
        "location_id",
        "location_type",
        f"{change_type_sql} AS change_type",
        f"if(change_type = 'moved', {moved_m_sql}, NULL) AS moved_m",
    )
