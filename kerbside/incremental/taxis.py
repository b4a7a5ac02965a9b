"""Incremental loads of the taxi feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from kerbside.functions.clock import hour_start
from kerbside.functions.text import fingerprint
from kerbside.incremental.backfill import split_backlog_and_recent
from kerbside.models import taxis
from kerbside.models.catalog import MODELS
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.staging import stage
from kerbside.sources.live_tables import BatchLog, VersionedTable
from kerbside.sources.warehouse import LIVE, Warehouse
from kerbside.streaming.job import TaxiBatchJob, make_sum_combiner


class IncrementalTaxiLoad(TaxiBatchJob):
    """Appends new files to the taxi history and recomputes the hourly summary for the affected hours.

    Call :meth:`catch_up` on a schedule; each run is one batch, numbered from 1. The checkpoint tracks
    processed files, so rows are loaded even if their timestamps are old or null.
    """

    name = "incremental_taxi_load"
    refresh_every = "1 hour"

    @cached_property
    def history(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.path}/history",
            MODELS["taxi_availability"].schema,
            TIME_COLUMN,
        )

    @cached_property
    def snapshots(self) -> VersionedTable:
        """Taxi counts per snapshot, stored so that an hour can be recomputed without rereading its positions."""
        return self.versioned(
            "snapshots", f"{TIME_COLUMN} timestamp_ntz, taxis bigint", TIME_COLUMN
        )

    @cached_property
    def summary(self) -> VersionedTable:
        schema = "hour_start timestamp_ntz, positions bigint, snapshots bigint, peak_taxis bigint, last_batch int"
        return self.versioned("hourly_summary", schema, "hour_start")

    def apply(self, raw: DataFrame, batch: int) -> None:
        self.history.append(taxis.taxi_availability(raw), batch)
        incoming_counts = stage(
            taxis.count_taxis_per_snapshot(
                taxis.positions(self.history.read_batch(batch))
            )
        )
        affected_days = self.snapshots.merge(
            incoming_counts, make_sum_combiner(TIME_COLUMN), batch
        )
        if not affected_days:
            return
        hour = hour_start(TIME_COLUMN).alias("hour_start")
        affected_hours = incoming_counts.select(hour).distinct()
        recomputed_df = (
            self.snapshots.read(affected_days)
            .groupBy(hour)
            .agg(
                expr("sum(taxis) AS positions"),
                expr("count(*) AS snapshots"),
                expr("max(taxis) AS peak_taxis"),
            )
            .join(affected_hours, "hour_start", "left_semi")
            .withColumn("last_batch", lit(batch))
        )
        unchanged_df = self.summary.read(affected_days).join(
            affected_hours, "hour_start", "left_anti"
        )
        self.summary.replace(
            unchanged_df.unionByName(recomputed_df), affected_days, batch
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class TaxiCountsTable:
    """One reported count per feed and timestamp. A newer fetch fully replaces an older one, and duplicates are dropped.

    The pages of each key's latest fetch are stored alongside the counts, because they may arrive in different batches.
    """

    _KEY = ("dataset_id", TIME_COLUMN)

    def __init__(self, warehouse: Warehouse) -> None:
        spark = warehouse.spark
        path = warehouse.path(LIVE, "taxi_counts_by_feed")
        fetch_ddl = f"dataset_id string, {TIME_COLUMN} timestamp_ntz, retrieved_at timestamp_ntz"
        self.pages = VersionedTable(
            spark,
            f"{path}/pages",
            f"{fetch_ddl}, fingerprint binary, taxi_count bigint",
            TIME_COLUMN,
        )
        self.counts = VersionedTable(
            spark,
            f"{path}/counts",
            f"{fetch_ddl}, pages bigint, taxi_count bigint",
            TIME_COLUMN,
        )

    def merge(self, raw: DataFrame) -> None:
        """Upsert a batch of raw rows, rewriting only the affected daily partitions."""
        pages = (
            taxis.with_metadata(raw)
            .dropna(subset=[*self._KEY, "taxi_count"])
            .select(
                *self._KEY,
                "retrieved_at",
                fingerprint("data").alias("fingerprint"),
                "taxi_count",
            )
        )
        affected_days = self.pages.merge(stage(pages), self._newest_fetches)
        fetches = self.pages.read(affected_days).groupBy(*self._KEY, "retrieved_at")
        self.counts.replace(
            fetches.agg(
                expr("count(*) AS pages"), expr("sum(taxi_count) AS taxi_count")
            ),
            affected_days,
        )

    def read(self) -> DataFrame:
        return self.counts.read()

    def _newest_fetches(self, pages: DataFrame) -> DataFrame:
        # Wrap the timestamp in a struct for a null-safe join: a null field sorts first and equals itself.
        distinct_pages = pages.distinct().withColumn("fetch", struct("retrieved_at"))
        latest = distinct_pages.groupBy(*self._KEY).agg(
            struct(F.max("retrieved_at").alias("retrieved_at")).alias("fetch")
        )
        return distinct_pages.join(latest, [*self._KEY, "fetch"]).drop("fetch")


class TaxiCountsUpsert(TaxiBatchJob):
    """Merges new files into the :class:`TaxiCountsTable`."""

    name = "taxi_counts_by_feed"
    refresh_every = "1 hour"

    def apply(self, raw: DataFrame, batch: int) -> None:
        for batch_df in split_backlog_and_recent(raw):
            TaxiCountsTable(self.warehouse).merge(batch_df)

    def result(self) -> DataFrame:
        return TaxiCountsTable(self.warehouse).read()


def incremental_taxi_load(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the data received since the last run to the taxi history, and return the updated hourly summary."""
    return IncrementalTaxiLoad(spark, raw_dir, warehouse_dir).catch_up()


def taxi_counts_upsert(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the data received since the last run, and return the table of counts per feed and timestamp."""
    return TaxiCountsUpsert(spark, raw_dir, warehouse_dir).catch_up()
