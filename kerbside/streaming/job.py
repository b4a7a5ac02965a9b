"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.operators.balance import repartition_if_needed, union_all
from kerbside.sources.feeds import TAXIS, SourceOptions, stream_feed
from kerbside.sources.live_tables import VersionedTable
from kerbside.sources.warehouse import LIVE, Warehouse


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``<warehouse>/live/<name>``.

    The first run backfills all existing files. Later runs against the same directory resume from the
    checkpoint. ``source_options``, such as ``maxBytesPerTrigger``, limit the size of a micro-batch.
    """

    name: ClassVar[str]
    refresh_every: ClassVar[str] = "1 minute"

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        warehouse_dir: str | None = None,
        source_options: SourceOptions = None,
    ) -> None:
        self.spark = spark
        self.raw_dir = raw_dir
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.path = self.warehouse.path(LIVE, self.name)
        self.source_options = source_options

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def interval(self, query_name: str) -> str:
        """Return the default trigger interval for a query."""
        return self.refresh_every

    def start(
        self, refresh_every: str | None = None, only: Collection[str] | None = None
    ) -> list[StreamingQuery]:
        """Start the queries on a processing-time trigger. To resume a stopped query, pass its name in ``only``."""
        return [
            self._start(
                name, writer, processingTime=refresh_every or self.interval(name)
            )
            for name, writer in self.writers().items()
            if only is None or name in only
        ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return :meth:`result`."""
        await_queries(
            [
                self._start(name, writer, availableNow=True)
                for name, writer in self.writers().items()
            ]
        )
        return self.result()

    def stream(self, *feeds: str) -> DataFrame:
        """Union the feeds into one streaming DataFrame, with the feed name in a ``source`` column."""
        return union_all(
            stream_feed(self.spark, self.raw_dir, feed, self.source_options).withColumn(
                "source", lit(feed)
            )
            for feed in feeds
        )

    def versioned(
        self,
        table_name: str,
        schema: str,
        time_column: str | None = None,
        hourly: bool = False,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/{table_name}", schema, time_column, hourly
        )

    def _start(
        self, name: str, writer: DataStreamWriter, **trigger: str | bool
    ) -> StreamingQuery:
        return (
            writer.option("checkpointLocation", f"{self.path}/_progress/{name}")
            .trigger(**trigger)
            .start()
        )


class TaxiBatchJob(StreamJob):
    """A streaming job that merges each micro-batch of raw taxi rows into its tables."""

    @abstractmethod
    def apply(self, raw: DataFrame, batch: int) -> None:
        """Merge one micro-batch, numbered from 1. The same batch is replayed after a failure."""

    def writers(self) -> dict[str, DataStreamWriter]:
        def process_batch(raw: DataFrame, batch_id: int) -> None:
            self.apply(repartition_if_needed(raw), batch_id + 1)

        return {"batches": self.stream(TAXIS).writeStream.foreachBatch(process_batch)}


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that combines stored and new counts by grouping on ``keys`` and summing all other columns."""

    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in counts.drop(*keys).columns)
        )

    return combine
