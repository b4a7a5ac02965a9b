"""Streaming versions of the silver and gold tables, published under the same names as the batch builds.

Six tables are ingested directly from a raw feed, each by its own stream whose checkpoint is stored with the table.
Any job can therefore refresh such a table without duplicating rows, and a batch build resets the stream.
The other three are recomputed when an upstream table has changed. Tables are refreshed only on demand.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from kerbside.datasets import Datasets
from kerbside.models import places, taxis
from kerbside.models.catalog import (
    GOLD_TABLES,
    MODELS,
    NEWEST_SNAPSHOT,
    SILVER_TABLES,
    all_upstream,
)
from kerbside.models.taxis import TIME_COLUMN
from kerbside.operators.balance import repartition_if_needed, union_all
from kerbside.operators.staging import stage
from kerbside.quality.checks import run_checks
from kerbside.quality.suite import CHECKS
from kerbside.sources import feeds
from kerbside.sources.live_tables import VersionedTable
from kerbside.streaming.job import StreamJob, await_queries, make_sum_combiner

_APPEND_MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "taxi_availability": taxis.taxi_availability,
    "taxi_availability_metadata": taxis.taxi_availability_metadata,
    "taxi_counts": lambda raw: taxis.taxi_counts(taxis.taxi_availability_metadata(raw)),
}
_FULL_REFRESH_MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "hawker_centres": places.parse_hawker_centres,
    "mrt_station_exits": places.parse_mrt_station_exits,
    "tourist_attractions": places.parse_tourist_attractions,
}

# One write lock per table path, since two reports may trigger concurrently and refresh the same table.
WRITER_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


def get_streaming_table(data: Datasets, name: str) -> VersionedTable:
    """Return a model's streaming table, whether or not it has replaced the batch table yet."""
    model = MODELS[name]
    table_dir = data.warehouse.stream_folder(model.layer, name)
    return VersionedTable(
        data.spark,
        table_dir,
        model.described_schema,
        TIME_COLUMN if name in _APPEND_MODELS else None,
    )


def refresh(
    data: Datasets, name: str, source_options: feeds.SourceOptions = None
) -> None:
    """Refresh a table and its upstream tables from all available raw files."""
    model = MODELS[name]
    table = get_streaming_table(data, name)
    table_dir = data.warehouse.stream_folder(model.layer, name)
    upstream_models = model.upstream & MODELS.keys()

    def update_table() -> None:
        with WRITER_LOCKS[table_dir]:
            if name in _APPEND_MODELS or name in _FULL_REFRESH_MODELS:
                (feed,) = all_upstream(name) - MODELS.keys()
                writer = feeds.stream_feed(
                    data.spark, data.raw_dir, feed, source_options
                ).writeStream
                writer = writer.foreachBatch(
                    partial(_ingest_batch, name, table)
                ).trigger(availableNow=True)
                await_queries(
                    [
                        writer.option(
                            "checkpointLocation", f"{table_dir}/progress"
                        ).start()
                    ]
                )
            else:
                _recompute(data, name, table)
            data.warehouse.take_over(model.layer, name, table, model.by_date)

    upstream_tasks = [
        partial(refresh, data, source, source_options) for source in upstream_models
    ]
    if name in _APPEND_MODELS:
        data.together(*upstream_tasks, update_table)
    else:
        data.together(*upstream_tasks)
        update_table()


def _ingest_batch(name: str, table: VersionedTable, raw: DataFrame, batch: int) -> None:
    if name in _APPEND_MODELS:
        table.append(_APPEND_MODELS[name](repartition_if_needed(raw)), batch)
        return
    # A newer reload overwrites the table, further pages of the same reload are appended, and an older one is ignored.
    reload = stage(_FULL_REFRESH_MODELS[name](places.filter_latest_reload(raw)))
    has_rows, retrieved_at = reload.agg(
        expr("count(*) > 0"), F.max("retrieved_at")
    ).first()
    incoming_ts = (retrieved_at or datetime.min).isoformat()
    stored_ts = table.version().source
    if has_rows and incoming_ts >= stored_ts:
        table.replace(
            reload.drop("retrieved_at"),
            None if incoming_ts > stored_ts else [],
            batch,
            source=incoming_ts,
        )


def _recompute(data: Datasets, name: str, table: VersionedTable) -> None:
    """Recompute the table if its inputs changed. Compares committed versions, so it also recovers from a crashed run."""

    def read_with_version(source: str) -> tuple[str, DataFrame]:
        if source != NEWEST_SNAPSHOT:
            return get_streaming_table(data, source).version().commit, data.stored(
                source
            )
        # The history is append-only, so row count and time identify the version. Late rows of older snapshots don't change it.
        snapshot = data.newest_snapshot()
        return (
            "{} rows at {}".format(
                *snapshot.agg(count("*"), F.max(TIME_COLUMN)).first()
            ),
            snapshot,
        )

    input_versions, inputs = zip(
        *map(read_with_version, MODELS[name].inputs), strict=True
    )
    if table.version().source != ", ".join(input_versions):
        table.replace(MODELS[name].transform(*inputs), source=", ".join(input_versions))


class TableStream(StreamJob):
    """Keeps ``tables`` up to date. Each table has its own query, which can be stopped and resumed by name.

    The query only detects new raw files. When a trigger finds any, it calls :func:`refresh`.
    """

    tables: ClassVar[tuple[str, ...]]

    @cached_property
    def data(self) -> Datasets:
        return Datasets(self.spark, self.raw_dir, self.warehouse.root)

    def interval(self, query_name: str) -> str:
        return (
            "24 hours"
            if query_name == "tourist_attractions_proximity"
            else self.refresh_every
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        def build_refresh_writer(name: str) -> DataStreamWriter:
            writer = self.stream(
                *sorted(all_upstream(name) - MODELS.keys())
            ).writeStream.queryName(name)
            return writer.foreachBatch(
                lambda *_: refresh(self.data, name, self.source_options)
            )

        return {name: build_refresh_writer(name) for name in self.tables}

    def catch_up(self) -> DataFrame:
        self.data.together(
            *(
                partial(refresh, self.data, name, self.source_options)
                for name in self.tables
            )
        )
        return self.result()

    def result(self) -> DataFrame:
        return get_streaming_table(self.data, self.tables[0]).read()


class TaxiHistoryStream(TableStream):
    """Appends the taxi positions in each new document to ``taxi_availability``."""

    name, tables = "taxi_history", ("taxi_availability",)


class TaxiCountsStream(TableStream):
    """Appends each new document to ``taxi_availability_metadata`` and to ``taxi_counts``."""

    name, tables = "taxi_counts", ("taxi_counts",)


class LatestPlacesStream(TableStream):
    """Refreshes the three place tables from their latest reloads and keeps ``all_locations`` in sync."""

    name, tables = "latest_places", ("all_locations",)


class AttractionProximityStream(TableStream):
    """Refreshes ``tourist_attractions_proximity`` daily, if any of the place feeds has a newer reload."""

    name, tables = "attraction_proximity", ("tourist_attractions_proximity",)


class LiveProximityStream(TableStream):
    """Refreshes ``taxi_counts_by_location`` every minute, if the newest snapshot or the places have changed."""

    name, tables = "live_proximity", ("taxi_counts_by_location",)


class SilverAndGoldStream(TableStream):
    """Keeps all nine tables up to date, refreshing the two taxi reports every minute and the attraction report daily."""

    name, tables = "silver_and_gold", GOLD_TABLES


def stream_taxi_availability(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new data to the silver taxi history and return the table."""
    return TaxiHistoryStream(spark, raw_dir, warehouse_dir).catch_up()


def stream_taxi_counts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new data to the fetch metadata and the taxi count time series, and return the time series."""
    return TaxiCountsStream(spark, raw_dir, warehouse_dir).catch_up()


def stream_latest_dimension(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the silver place tables and return their union, ``all_locations``."""
    return LatestPlacesStream(spark, raw_dir, warehouse_dir).catch_up()


def stream_attraction_proximity(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return the report of each attraction's nearest MRT exit and hawker centre."""
    return AttractionProximityStream(spark, raw_dir, warehouse_dir).catch_up()


def stream_live_proximity(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return the report of taxi counts near each place."""
    return LiveProximityStream(spark, raw_dir, warehouse_dir).catch_up()


def refresh_silver_and_gold(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh all nine tables, replacing any batch-built versions, then run their data quality checks.

    Returns each table's row count, latest timestamp and check results. Failed checks do not block the refresh.
    """
    job = SilverAndGoldStream(spark, raw_dir, warehouse_dir)
    job.catch_up()
    return union_all(
        _summarize_table_health(name, job.data.stored(name))
        for name in SILVER_TABLES + GOLD_TABLES
    )


def _summarize_table_health(name: str, table: DataFrame) -> DataFrame:
    latest_ts = (
        table.agg(F.max(TIME_COLUMN)).scalar()
        if TIME_COLUMN in table.columns
        else lit(None).cast("timestamp_ntz")
    )
    status_columns = {
        "checks_passed": "PASS",
        "checks_warned": "WARN",
        "checks_failed": "ERROR",
    }
    summary = run_checks(table, CHECKS[name]).selectExpr(
        "max(row_count) AS row_count",
        *(
            f"count_if(status = '{status}') AS {column}"
            for column, status in status_columns.items()
        ),
        "sum(failures) AS failures",
    )
    return summary.select(
        lit(name).alias("model"),
        "row_count",
        latest_ts.alias("newest_time"),
        *status_columns,
        "failures",
    )


def resume_taxi_tables(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the taxi history and counts, or catch up from their checkpoints, then stop.

    Returns the number of rows this run appended per document timestamp, as ``fetches`` and ``position_rows``.
    """
    data = Datasets(spark, raw_dir, warehouse_dir)
    count_columns = {"taxi_counts": "fetches", "taxi_availability": "position_rows"}

    def ingest_new_rows(name: str) -> DataFrame:
        table = get_streaming_table(data, name)
        previous_version = table.version()
        refresh(data, name)
        return table.appended_since(previous_version).selectExpr(
            TIME_COLUMN, f"1L AS {count_columns[name]}"
        )

    return make_sum_combiner(TIME_COLUMN)(
        union_all(
            data.together(*(partial(ingest_new_rows, name) for name in count_columns))
        ).fillna(0)
    )
