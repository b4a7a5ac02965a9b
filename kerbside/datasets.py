"""Data access layer for raw feeds and warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kerbside.functions.clock import wall_clock_literal
from kerbside.functions.geo import POINT
from kerbside.models import descriptions, places, taxis
from kerbside.models.catalog import MODELS, NEWEST_SNAPSHOT
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import repartition_if_needed, union_all
from kerbside.operators.latest import filter_latest
from kerbside.operators.polygons import AreaLookup
from kerbside.operators.staging import stage, stage_columnar
from kerbside.session import run_concurrently
from kerbside.sources import feeds
from kerbside.sources.warehouse import DATE_COLUMN, GOLD, SILVER, Warehouse

_HISTORY_TABLE = "taxi_availability"


class Datasets:
    """Per-job access to the feeds in ``raw_dir`` and the tables in ``warehouse_dir``.

    A table is read from the warehouse if a build or stream has materialized it, and is otherwise derived from the
    raw feeds on demand. Every job can therefore run standalone, but runs faster after a build.
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.raw_dir = raw_dir
        self.warehouse = Warehouse(spark, warehouse_dir)

    def raw(self, feed: str) -> DataFrame:
        return feeds.read_feed(self.spark, self.raw_dir, feed)

    def whole_feed(self, feed: str) -> DataFrame:
        """Read a feed, repartitioning if needed to parse all of its documents in parallel."""
        return repartition_if_needed(self.raw(feed))

    def whole_feeds(self, *names: str) -> DataFrame:
        """Union several full feeds, adding each row's feed name as ``source``."""
        return union_all(
            self.whole_feed(feed).withColumn("source", lit(feed)) for feed in names
        )

    def table(self, name: str) -> DataFrame:
        """Read a model from the warehouse, or derive it if it is not stored."""
        return self.stored(name) if self.is_stored(name) else self.derive(name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Load several models concurrently."""
        return self.together(*(partial(self.table, name) for name in names))

    def derive(self, name: str) -> DataFrame:
        """Recompute a model from its inputs."""
        model = MODELS[name]
        return model.transform(
            *self.together(*(partial(self._input, source) for source in model.inputs))
        )

    def is_stored(self, name: str) -> bool:
        return self.warehouse.has(MODELS[name].layer, name)

    def stored(self, name: str) -> DataFrame:
        model = MODELS[name]
        return self.warehouse.read(model.layer, name, model.described_schema).drop(
            DATE_COLUMN
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a model's table with ``df`` and return the stored rows."""
        model = MODELS[name]
        comments = descriptions.COLUMNS[name]
        df = df.select(
            *(
                col(column).alias(column, metadata={"comment": comments[column]})
                for column in model.columns
            )
        )
        if model.by_date:
            return self.warehouse.write(
                model.layer, name, with_snapshot_date(df), [DATE_COLUMN]
            ).drop(DATE_COLUMN)
        return self.warehouse.write(model.layer, name, df)

    def build(self, name: str) -> DataFrame:
        return self.store(name, self.derive(name))

    def publish(self, name: str, report: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a gold table with a report and return the stored rows."""
        return self.warehouse.write(GOLD, name, report, partition_by)

    def newest_snapshot(self) -> DataFrame:
        """Return the latest ``taxi_availability`` snapshot. If the table is stored, read only its last partition."""
        if not self.is_stored(_HISTORY_TABLE):
            return taxis.newest_snapshot(self.raw(feeds.TAXIS))
        return filter_latest(
            self._stored_history(
                col(DATE_COLUMN).isin(self.warehouse.dates(SILVER, _HISTORY_TABLE)[-1:])
            ),
            TIME_COLUMN,
        )

    def recent_positions(self, lookback: timedelta) -> DataFrame:
        """Return positions within ``lookback`` of the latest one, for jobs that read them repeatedly.

        A stored history is pruned to the matching date partitions. From the raw feed, only matching rows are staged.
        """
        latest_ts = (
            taxis.positions(self.newest_snapshot()).agg(F.max(TIME_COLUMN)).first()[0]
        )
        latest_ts = (
            latest_ts
            or self.positions().agg(F.max(TIME_COLUMN)).first()[0]
            or datetime.min
        )
        cutoff = latest_ts - min(lookback, latest_ts - datetime.min)
        is_recent = col(TIME_COLUMN) >= wall_clock_literal(cutoff)
        if not self.is_stored(_HISTORY_TABLE):
            return stage_columnar(self.positions().filter(is_recent))
        return taxis.positions(
            self._stored_history(col(DATE_COLUMN) >= cutoff.date().isoformat())
        ).filter(is_recent)

    def positions(self) -> DataFrame:
        """Return all taxi rows with a timestamp and coordinates, for jobs that read them once."""
        return taxis.positions(self.table(_HISTORY_TABLE))

    def history(self) -> DataFrame:
        """Return :meth:`positions`, staged for repeated reads unless already stored."""
        return (
            self.positions()
            if self.is_stored(_HISTORY_TABLE)
            else stage_columnar(self.positions())
        )

    def current_spots(self) -> DataFrame:
        """Count the ``taxis`` at each distinct point in the latest snapshot and stage the result."""
        return stage(
            taxis.positions(self.newest_snapshot())
            .groupBy(TIME_COLUMN, *POINT)
            .agg(expr("count(*) AS taxis"))
        )

    def locations(self) -> DataFrame:
        """Return ``all_locations``, staged for repeated reads unless already stored."""
        return (
            self.stored("all_locations")
            if self.is_stored("all_locations")
            else stage(self.derive("all_locations"))
        )

    def sites(self, *location_types: str) -> DataFrame:
        """Stage and return one row with coordinates per location id, for the given types (all by default)."""
        locations = self.table("all_locations")
        return stage(
            places.unique_locations(
                places.filter_by_type(
                    locations, *location_types or places.LOCATION_TYPES
                )
            )
        )

    def reloads(self) -> places.Reloads:
        return places.Reloads(*map(self.whole_feed, feeds.PLACE_FEEDS))

    @cached_property
    def districts(self) -> DataFrame:
        return feeds.read_districts(self.spark, self.raw_dir)

    def district_lookup(self) -> AreaLookup:
        return AreaLookup(self.districts, "district_id", "boundary")

    def together(self, *loaders: Callable[[], Any]) -> list[Any]:
        """Run several loaders concurrently, e.g. ``data.together(data.sites, data.history)``."""
        return run_concurrently(self.spark, loaders)

    def _stored_history(self, partition_filter: Column) -> DataFrame:
        history = self.warehouse.read(
            SILVER,
            _HISTORY_TABLE,
            f"{MODELS[_HISTORY_TABLE].schema}, {DATE_COLUMN} date",
        )
        return history.filter(partition_filter).drop(DATE_COLUMN)

    def _input(self, name: str) -> DataFrame:
        if name == NEWEST_SNAPSHOT:
            return self.newest_snapshot()
        if name == feeds.TAXIS:
            return self.whole_feed(name)
        if name == "all_locations":
            return self.locations()
        return self.table(name) if name in MODELS else self.raw(name)


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Add ``snapshot_date``, the date of ``timestamp_sgt``."""
    return df.withColumn(DATE_COLUMN, expr(f"date({TIME_COLUMN})"))
