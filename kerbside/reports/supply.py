"""Time series reports on taxi supply."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    hour,
    lag,
    lit,
    median,
    session_window,
    when,
)

from kerbside.datasets import Datasets
from kerbside.functions.clock import epoch_micros
from kerbside.functions.geo import POINT
from kerbside.models.taxis import POLL_INTERVAL, TIME_COLUMN, count_taxis_per_snapshot
from kerbside.operators.staging import stage

# An anomaly deviates from the median by more than both this many MADs and this fraction of the median.
ANOMALY_MAD_THRESHOLD = 5
ANOMALY_RELATIVE_THRESHOLD = 0.25


def taxi_supply_trend(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return reported city-wide supply, its change since the last poll, and rolling 15-minute mean and 24-hour range."""
    counts = Datasets(spark, raw_dir, warehouse_dir).table("taxi_counts")
    supply = counts.dropna().groupBy(TIME_COLUMN).agg(expr("sum(taxi_count) AS taxis"))

    # Partition the window by day. Each partition includes a copy of the previous day's rows for the lookback.
    day_window = Window.partitionBy("day").orderBy("micros")

    def trailing_window(duration: timedelta) -> WindowSpec:
        return day_window.rangeBetween(1 - duration // timedelta(microseconds=1), 0)

    is_consecutive = col(TIME_COLUMN) - lag(TIME_COLUMN).over(day_window) <= lit(
        POLL_INTERVAL
    )
    return (
        supply.withColumn("micros", epoch_micros(TIME_COLUMN))
        .withColumn(
            "day", expr(f"explode(array(date({TIME_COLUMN}), date({TIME_COLUMN}) + 1))")
        )
        .withColumns(
            {
                "taxis_change": when(
                    is_consecutive, col("taxis") - lag("taxis").over(day_window)
                ),
                "avg_15m": avg("taxis").over(trailing_window(timedelta(minutes=15))),
                "min_24h": F.min("taxis").over(trailing_window(timedelta(hours=24))),
                "max_24h": F.max("taxis").over(trailing_window(timedelta(hours=24))),
            }
        )
        .filter(f"day = date({TIME_COLUMN})")
        .drop("day", "micros")
    )


def taxi_supply_anomalies(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find snapshots whose taxi count is an outlier for the hour of day, using median absolute deviation (MAD)."""
    positions = Datasets(spark, raw_dir, warehouse_dir).positions()
    taxi_counts = stage(
        count_taxis_per_snapshot(positions).withColumn("hour_of_day", hour(TIME_COLUMN))
    )
    hourly_medians = taxi_counts.groupBy("hour_of_day").agg(
        median("taxis").alias("usual_taxis")
    )
    deviations = taxi_counts.join(hourly_medians, "hour_of_day").withColumn(
        "deviation", expr("abs(taxis - usual_taxis)")
    )
    hourly_mad = deviations.groupBy("hour_of_day").agg(
        median("deviation").alias("usual_deviation")
    )
    return (
        deviations.join(hourly_mad, "hour_of_day")
        .filter(
            f"deviation > {ANOMALY_MAD_THRESHOLD} * usual_deviation AND deviation > {ANOMALY_RELATIVE_THRESHOLD} * usual_taxis"
        )
        .select(TIME_COLUMN, "taxis", "usual_taxis", "usual_deviation")
        .withColumn("direction", expr("if(taxis > usual_taxis, 'surge', 'dip')"))
    )


def stationary_taxis(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    min_snapshots: int = 3,
) -> DataFrame:
    """Find exact coordinates occupied in consecutive snapshots, which indicate waiting taxis or stale GPS readings."""
    positions = Datasets(spark, raw_dir, warehouse_dir).positions()
    point_counts = positions.groupBy(*POINT, TIME_COLUMN).agg(expr("count(*) AS taxis"))
    return (
        point_counts.groupBy(
            *POINT, session_window(TIME_COLUMN, f"{POLL_INTERVAL.seconds} seconds")
        )
        .agg(
            F.min(TIME_COLUMN).alias("stay_start"),
            F.max(TIME_COLUMN).alias("stay_end"),
            expr("count(*) AS snapshots"),
            expr("max(taxis) AS max_taxis"),
        )
        .filter(f"snapshots >= {min_snapshots}")
        .drop("session_window")
    )
