"""Streaming jobs that track taxi supply by district and by grid cell."""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lag,
    lit,
    window,
)

from kerbside.functions.clock import (
    add_days,
    epoch_hours,
    is_on_days,
    wall_clock_literal,
)
from kerbside.functions.geo import map_cell
from kerbside.models import taxis
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.polygons import AreaLookup
from kerbside.operators.staging import stage
from kerbside.reports.districts import count_taxis_by_district
from kerbside.sources.feeds import read_districts
from kerbside.sources.live_tables import Periods, VersionedTable
from kerbside.streaming.job import TaxiBatchJob, make_sum_combiner

WINDOW_LENGTH = "15 minutes"
WINDOW_SLIDE = "5 minutes"

# An alert requires a previous snapshot within the lookback, in which the district had at least this many taxis.
ALERT_LOOKBACK = timedelta(minutes=5)
ALERT_MIN_TAXIS = 5

HEATMAP_WINDOW = timedelta(hours=24)


def _include_adjacent_days(days: Periods, offset: int) -> Periods:
    """Return ``days`` together with each day shifted by ``offset`` days."""
    return {*days, *(add_days(day, offset) for day in days)}


class _DistrictCountsStream(TaxiBatchJob):
    """Maintains taxi counts per snapshot and district, and recomputes a downstream report for the changed days."""

    @cached_property
    def counts(self) -> VersionedTable:
        return self.versioned(
            "counts",
            f"{TIME_COLUMN} timestamp_ntz, district_id bigint, taxis bigint",
            TIME_COLUMN,
        )

    @cached_property
    def _lookup(self) -> AreaLookup:
        return AreaLookup(
            read_districts(self.spark, self.raw_dir), "district_id", "boundary"
        )

    def apply(self, raw: DataFrame, batch: int) -> None:
        new_counts = stage(
            count_taxis_by_district(
                taxis.positions(taxis.taxi_availability(raw)), self._lookup
            )
        )
        changed_days = self.counts.merge(
            new_counts, make_sum_combiner(TIME_COLUMN, "district_id"), batch
        )
        if changed_days:
            self.revise(changed_days, batch)

    @abstractmethod
    def revise(self, days: Periods, batch: int) -> None:
        """Recompute the output that depends on the counts for ``days``."""


class DistrictWindowsStream(_DistrictCountsStream):
    """Maintains sliding-window position counts per district. Positions outside every district get a null ID."""

    name = "district_windows"

    @cached_property
    def windows(self) -> VersionedTable:
        schema = """
            window_start timestamp_ntz, window_end timestamp_ntz, district_id bigint,
            positions bigint, snapshots bigint"""
        return self.versioned("windows", schema, "window_start")

    def revise(self, days: Periods, batch: int) -> None:
        # Windows can span midnight, so the previous day is also affected.
        affected_days = _include_adjacent_days(days, -1)
        windows = (
            self.counts.read(_include_adjacent_days(affected_days, 1))
            .groupBy(window(TIME_COLUMN, WINDOW_LENGTH, WINDOW_SLIDE), "district_id")
            .agg(expr("sum(taxis) AS positions"), expr("count(*) AS snapshots"))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "* EXCEPT (window)",
            )
        )
        self.windows.replace(
            windows.filter(is_on_days("window_start", affected_days)),
            affected_days,
            batch,
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class SupplyDropStream(_DistrictCountsStream):
    """Maintains alerts for districts whose taxi count drops by more than half between consecutive snapshots.

    Late rows can add, update or retract an alert.
    """

    name = "supply_drop_alerts"

    @cached_property
    def alerts(self) -> VersionedTable:
        schema = f"""
            district_id bigint, {TIME_COLUMN} timestamp_ntz, previous_time timestamp_ntz,
            previous_taxis bigint, taxis bigint"""
        return self.versioned("alerts", schema, TIME_COLUMN)

    def revise(self, days: Periods, batch: int) -> None:
        # A day's first snapshot is compared with the previous day's last, so the next day is also affected.
        affected_days = _include_adjacent_days(days, 1)
        alerts = detect_supply_drops(
            self.counts.read(_include_adjacent_days(affected_days, -1))
        )
        self.alerts.replace(
            alerts.filter(is_on_days(TIME_COLUMN, affected_days)), affected_days, batch
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def detect_supply_drops(counts: DataFrame) -> DataFrame:
    """Return supply drop alerts for the given district counts, treating a missing count as zero."""
    # Copy each day's last minutes into the next day's window partition, so its first snapshot can look back to them.
    days = array_distinct(
        array(col(TIME_COLUMN), col(TIME_COLUMN) + lit(ALERT_LOOKBACK)).cast(
            "array<date>"
        )
    )
    snapshot_pairs = (
        counts.select(TIME_COLUMN)
        .distinct()
        .withColumn("day", explode(days))
        .withColumn(
            "previous_time",
            lag(TIME_COLUMN).over(Window.partitionBy("day").orderBy(TIME_COLUMN)),
        )
        .filter(
            expr(f"day = date({TIME_COLUMN})")
            & (expr(f"{TIME_COLUMN} - previous_time") <= lit(ALERT_LOOKBACK))
        )
    )
    previous_counts = counts.withColumnsRenamed(
        {TIME_COLUMN: "previous_time", "taxis": "previous_taxis"}
    )
    return (
        previous_counts.filter(
            f"district_id IS NOT NULL AND previous_taxis >= {ALERT_MIN_TAXIS}"
        )
        .join(snapshot_pairs, "previous_time")
        .join(counts, [TIME_COLUMN, "district_id"], "left")
        .selectExpr(
            "district_id",
            TIME_COLUMN,
            "previous_time",
            "previous_taxis",
            "coalesce(taxis, 0) AS taxis",
        )
        .filter("2 * taxis < previous_taxis")
    )


class TrailingHeatmapStream(TaxiBatchJob):
    """Maintains position counts per grid cell over the last 24 hours of event time. Older data is evicted.

    Counts are partitioned by hour, so a batch rewrites only the hours with new positions and the partially expired one.
    """

    name = "trailing_heatmap"
    _CELLS = "cell_x bigint, cell_y bigint, positions bigint, last_seen timestamp_ntz"

    @cached_property
    def recent(self) -> VersionedTable:
        """Position counts with one row per cell and snapshot."""
        return self.versioned("recent", self._CELLS, "last_seen", hourly=True)

    @cached_property
    def hourly(self) -> VersionedTable:
        return self.versioned("hourly", self._CELLS, "last_seen", hourly=True)

    @cached_property
    def heatmap(self) -> VersionedTable:
        return self.versioned("heatmap", self._CELLS)

    def apply(self, raw: DataFrame, batch: int) -> None:
        grouped = taxis.positions(taxis.taxi_availability(raw)).groupBy(
            *map_cell(), col(TIME_COLUMN).alias("last_seen")
        )
        new_counts = stage(grouped.agg(expr("count(*) AS positions")))
        if new_counts.isEmpty():
            return
        latest = new_counts.unionByName(self.heatmap.read()).agg(
            F.max("last_seen").alias("newest")
        )
        latest, latest_hour = latest.select("newest", epoch_hours("newest")).first()
        cutoff = latest - min(HEATMAP_WINDOW, latest - datetime.min)
        in_window = col("last_seen") >= wall_clock_literal(cutoff)
        cutoff_hour = latest_hour - HEATMAP_WINDOW // timedelta(hours=1)

        changed_hours = {
            cutoff_hour,
            *self.recent.periods_in(new_counts.filter(in_window)),
        }
        hours_to_replace = changed_hours.union(
            hour for hour in self.hourly.periods() if hour < cutoff_hour
        )
        counts = (
            self.recent.read(changed_hours).unionByName(new_counts).filter(in_window)
        )
        self.recent.replace(
            make_sum_combiner("cell_x", "cell_y", "last_seen")(counts),
            hours_to_replace,
            batch,
        )
        self.hourly.replace(
            _aggregate_by_cell(self.recent.read(changed_hours), self.hourly.period),
            hours_to_replace,
            batch,
        )
        self.heatmap.replace(_aggregate_by_cell(self.hourly.read()), batch=batch)

    def result(self) -> DataFrame:
        return self.heatmap.read()


def _aggregate_by_cell(counts: DataFrame, *within: Column) -> DataFrame:
    totals = counts.groupBy("cell_x", "cell_y", *within).agg(
        expr("sum(positions) AS positions"), expr("max(last_seen) AS last_seen")
    )
    return totals.select("cell_x", "cell_y", "positions", "last_seen")


def stream_district_windows(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return the 15-minute sliding-window counts per district."""
    return DistrictWindowsStream(spark, raw_dir, warehouse_dir).catch_up()


def stream_supply_drop_alerts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return the alerts for sudden drops in a district's taxi supply."""
    return SupplyDropStream(spark, raw_dir, warehouse_dir).catch_up()


def stream_trailing_heatmap(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return the trailing 24-hour heatmap."""
    return TrailingHeatmapStream(spark, raw_dir, warehouse_dir).catch_up()
