"""Persistent location tables built from the place feeds, which only provide current-state snapshots."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.clock import epoch_micros
from kerbside.functions.ordering import nulls_last_sort_key, unpack_struct
from kerbside.incremental.backfill import split_backlog_and_recent
from kerbside.models.places import LOCATION_TYPES, SITE_ATTRIBUTES, SITE_ORDER, Reloads
from kerbside.operators.balance import (
    broadcast_if_small,
    repartition_if_needed,
    union_all,
)
from kerbside.operators.periods import join_periods, merge_periods, with_validity_period
from kerbside.operators.staging import stage
from kerbside.sources.feeds import PLACE_FEEDS
from kerbside.sources.live_tables import VersionedTable
from kerbside.sources.warehouse import LIVE, Warehouse
from kerbside.streaming.job import StreamJob

_SITE_SCHEMA = """
    location_id string, location_type string, location_name string, address string, location_description string,
    lon double, lat double"""
_RELOAD_SCHEMA = "location_type string, reload_time timestamp_ntz"
_RELOAD_KEY = ["location_type", "reload_time"]


class _PlaceTable:
    """Base class for a place table and the log of reloads merged into it."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        path = warehouse.path(LIVE, name)
        self.table = VersionedTable(
            warehouse.spark, f"{path}/table", f"{_SITE_SCHEMA}, {schema}"
        )
        self.reloads = VersionedTable(
            warehouse.spark, f"{path}/reloads", _RELOAD_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _all_reloads(self, incoming: Reloads) -> DataFrame:
        """Stage and return the stored and incoming reloads with their validity periods.

        ``known`` flags reloads that were already logged. ``redo_from`` is the feed's earliest incoming reload time.
        """
        reload_times = union_all(
            [self.reloads.read().withColumn("known", lit(True)), incoming.times]
        )
        reloads = (
            reload_times.repartition("location_type")
            .groupBy(*_RELOAD_KEY)
            .agg(
                expr("bool_or(known) AS known"),
                expr("bool_or(known IS NULL) AS has_arrived"),
            )
        )
        redo_from = expr(
            "min(if(has_arrived, reload_time, NULL)) OVER (PARTITION BY location_type)"
        )
        return stage(
            with_validity_period(reloads, "reload_time", ["location_type"]).withColumn(
                "redo_from", redo_from
            )
        )


def _select_from_latest_reload(reloads: DataFrame, column: str) -> DataFrame:
    """Select ``column`` from each feed's latest reload, along with the join key ``location_type``."""
    return broadcast_if_small(
        reloads.filter("valid_to IS NULL").select("location_type", column),
        len(LOCATION_TYPES),
    )


class LocationsTable(_PlaceTable):
    """The latest record for every site ever loaded. A site is active if it appears in its feed's latest reload."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(
            warehouse,
            "locations",
            "first_seen timestamp_ntz, last_seen timestamp_ntz, is_active boolean",
        )

    def merge(self, incoming: Reloads) -> None:
        """Upsert the incoming sites, and mark sites missing from their feed's latest reload as inactive."""
        reloads = self._all_reloads(incoming)
        self.reloads.replace(reloads.select(*_RELOAD_KEY))
        updates = incoming.sites.withColumns(
            {"first_seen": col("reload_time"), "last_seen": col("reload_time")}
        )
        newest_first = struct(
            (-epoch_micros("last_seen")).alias("age"),
            nulls_last_sort_key(*SITE_ORDER).alias("site"),
        )
        self.table.replace(
            union_all([self.table.read(), updates])
            .groupBy("location_id", "location_type")
            .agg(
                F.min(newest_first).alias("latest"),
                expr("min(first_seen) AS first_seen"),
                expr("max(last_seen) AS last_seen"),
            )
            .join(_select_from_latest_reload(reloads, "reload_time"), "location_type")
            .select(
                "location_id",
                "location_type",
                *unpack_struct("latest.site", *SITE_ATTRIBUTES),
                "first_seen",
                "last_seen",
                expr("last_seen = reload_time AS is_active"),
            )
        )


class LocationHistory(_PlaceTable):
    """A type 2 slowly changing dimension that stores every version of each site with its validity period."""

    def __init__(self, warehouse: Warehouse) -> None:
        validity_schema = (
            "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
        )
        super().__init__(warehouse, "location_history", validity_schema)

    def merge(self, incoming: Reloads) -> None:
        """Close outdated versions and insert new ones from the incoming reloads.

        A late-arriving reload, or a late page of a known one, rebuilds the history from its reload time onwards.
        """
        reloads = self._all_reloads(incoming)
        existing = self.table.read().drop("is_current")
        versions = existing.join(
            _select_from_latest_reload(reloads, "redo_from"), "location_type", "left"
        )
        is_unaffected = expr("redo_from IS NULL OR (valid_to < redo_from) <=> true")
        versions_to_truncate = versions.filter(~is_unaffected).filter(
            "valid_from < redo_from"
        )
        periods = [
            versions_to_truncate.withColumn("valid_to", col("redo_from")),
            _reconstruct_reload_sites(
                versions.filter(~is_unaffected),
                incoming,
                reloads.filter("reload_time >= redo_from"),
            ),
        ]
        rebuilt_versions = merge_periods(
            union_all(periods), "location_id", ["location_type", *SITE_ATTRIBUTES]
        )
        history = union_all([versions.filter(is_unaffected), rebuilt_versions])
        self.table.replace(
            history.selectExpr(*existing.columns, "valid_to IS NULL AS is_current")
        )
        # Write the log last: after a crash, a logged but unapplied reload would appear to contain the old sites.
        self.reloads.replace(reloads.select(*_RELOAD_KEY))


def _reconstruct_reload_sites(
    versions: DataFrame, incoming: Reloads, reloads: DataFrame
) -> DataFrame:
    """Reconstruct each reload's sites from stored versions and incoming rows, with the reload's validity period."""
    known_reloads = reloads.filter("known").select(*_RELOAD_KEY)
    known_reloads = broadcast_if_small(known_reloads, known_reloads.count())
    existing_sites = join_periods(
        known_reloads, "reload_time", versions, ["location_type"], how="inner"
    )
    return (
        union_all([existing_sites, incoming.sites])
        .groupBy("location_id", *_RELOAD_KEY)
        .agg(F.min(nulls_last_sort_key(*SITE_ORDER)).alias("site"))
        .join(reloads, _RELOAD_KEY)
        .select(
            "location_id",
            "location_type",
            *unpack_struct("site", *SITE_ATTRIBUTES),
            "valid_from",
            "valid_to",
        )
    )


class _PlaceLoad(StreamJob):
    """Merges new place files into the table defined by ``record``. A run without new files parses nothing."""

    record: ClassVar[type[LocationsTable | LocationHistory]]
    refresh_every = "24 hours"

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "reloads": self.stream(*PLACE_FEEDS).writeStream.foreachBatch(self.apply)
        }

    def apply(self, raw: DataFrame, batch: int) -> None:
        for batch_df in split_backlog_and_recent(raw):
            feeds = (
                repartition_if_needed(batch_df.filter(col("source") == feed))
                for feed in PLACE_FEEDS
            )
            self.record(self.warehouse).merge(Reloads(*feeds))

    def result(self) -> DataFrame:
        return self.record(self.warehouse).read()


class LocationsLoad(_PlaceLoad):
    """Incrementally updates the :class:`LocationsTable`."""

    name, record = "locations", LocationsTable


class LocationHistoryLoad(_PlaceLoad):
    """Incrementally updates the :class:`LocationHistory`."""

    name, record = "location_history", LocationHistory


def locations_upsert(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the reloads received since the last run into the locations table, and return the table."""
    return LocationsLoad(spark, raw_dir, warehouse_dir).catch_up()


def location_history_scd2(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the reloads received since the last run to the SCD type 2 location history, and return the history."""
    return LocationHistoryLoad(spark, raw_dir, warehouse_dir).catch_up()
