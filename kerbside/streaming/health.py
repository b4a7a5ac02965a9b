"""Streaming jobs that monitor the uptime and data quality of the taxi feeds."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.clock import add_days, hour_start
from kerbside.functions.geo import SINGAPORE
from kerbside.models import taxis
from kerbside.models.taxis import HEALTHY, TIME_COLUMN
from kerbside.operators.staging import stage
from kerbside.operators.timeline import with_session_id
from kerbside.sources.feeds import TAXIS
from kerbside.sources.live_tables import VersionedTable
from kerbside.streaming.job import StreamJob, TaxiBatchJob

# A feed that is inactive for longer than this starts a new session.
SESSION_GAP = timedelta(minutes=5)

_HOURLY_COUNT_COLUMNS = (
    "documents",
    "missing_time",
    "missing_count",
    "missing_points",
    "outside_points",
)
_STATUS_SQL = """CASE
    WHEN missing_time + missing_count + missing_points > 0 THEN 'ERROR'
    WHEN outside_points > 0 THEN 'WARN'
    ELSE 'PASS'
END"""


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each feed's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    return (
        with_session_id(
            sessions, ["dataset_id"], "session_start", SESSION_GAP, end="session_end"
        )
        .groupBy("dataset_id", "run")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(documents) AS documents"),
            expr("sum(unhealthy_documents) AS unhealthy_documents"),
        )
        .drop("run")
    )


class FeedSessionsStream(TaxiBatchJob):
    """Maintains each feed's uptime sessions. The sessions are the only state; a late row can merge two of them."""

    name = "feed_sessions"

    @cached_property
    def sessions(self) -> VersionedTable:
        schema = """
            dataset_id string, session_start timestamp_ntz, session_end timestamp_ntz,
            documents bigint, unhealthy_documents bigint"""
        return self.versioned("sessions", schema, "session_end")

    def apply(self, raw: DataFrame, batch: int) -> None:
        new_sessions = stage(
            taxis.with_metadata(raw)
            .dropna(subset=["dataset_id", TIME_COLUMN])
            .groupBy(
                "dataset_id",
                col(TIME_COLUMN).alias("session_start"),
                col(TIME_COLUMN).alias("session_end"),
            )
            .agg(
                expr("count(*) AS documents"),
                expr(
                    f"count_if(NOT api_status <=> '{HEALTHY}') AS unhealthy_documents"
                ),
            )
        )
        earliest_start = new_sessions.agg(F.min("session_start")).first()[0]
        if earliest_start is None:
            return
        affected_days = [
            day
            for day in self.sessions.periods()
            if day >= add_days(earliest_start.date(), -1)
        ]
        self.sessions.replace(
            merge_sessions(self.sessions.read(affected_days).unionByName(new_sessions)),
            affected_days,
            batch,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class QualityMonitorStream(StreamJob):
    """Runs data quality checks on every taxi document and maintains a status per fetch hour.

    State is only one row per hour, so Spark's built-in streaming aggregation can keep every hour open for late rows.
    """

    name = "quality_monitor"

    @cached_property
    def statuses(self) -> VersionedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in _HOURLY_COUNT_COLUMNS)
        return self.versioned(
            "statuses",
            f"fetch_hour timestamp_ntz, {counts_ddl}, status string",
            "fetch_hour",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        documents = taxis.with_metadata_and_coordinates(self.stream(TAXIS)).withColumns(
            {
                "points": taxis.count_valid_points(),
                "points_inside": taxis.count_valid_points(SINGAPORE),
            }
        )
        hourly_counts = documents.groupBy(
            hour_start("retrieved_at").alias("fetch_hour")
        ).agg(
            expr("count(*) AS documents"),
            expr(f"count_if({TIME_COLUMN} IS NULL) AS missing_time"),
            expr("count_if(taxi_count IS NULL) AS missing_count"),
            expr(
                "sum(coalesce(array_size(coordinates), 0) - points) AS missing_points"
            ),
            expr("sum(points - points_inside) AS outside_points"),
        )
        hourly_statuses = hourly_counts.withColumn("status", expr(_STATUS_SQL))
        return {
            "statuses": hourly_statuses.writeStream.outputMode("update").foreachBatch(
                self._upsert
            )
        }

    def result(self) -> DataFrame:
        return self.statuses.read()

    def _upsert(self, updates: DataFrame, batch: int) -> None:
        def keep_latest(df: DataFrame) -> DataFrame:
            latest = max_by(struct(*_HOURLY_COUNT_COLUMNS, "status"), "documents")
            return (
                df.groupBy("fetch_hour")
                .agg(latest.alias("latest"))
                .select("fetch_hour", "latest.*")
            )

        self.statuses.merge(stage(updates), keep_latest, batch)


def stream_feed_sessions(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return the uptime sessions of the taxi feeds."""
    return FeedSessionsStream(spark, raw_dir, warehouse_dir).catch_up()


def stream_quality_monitor(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh and return the hourly quality status of the taxi data."""
    return QualityMonitorStream(spark, raw_dir, warehouse_dir).catch_up()
