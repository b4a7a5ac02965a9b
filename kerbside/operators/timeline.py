"""Time-series operators: running totals, sessionisation and timestamp indexing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, lit

from kerbside.operators.balance import broadcast_if_small
from kerbside.operators.staging import stage


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    amount_sql: str,
    *,
    order: str,
    bucket: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``amount_sql`` over all preceding rows, without sorting a whole group in one task.

    ``order`` must be unique within a group, and ``bucket`` must be a coarser value that is non-decreasing in it.
    Rows are summed within their bucket; only the bucket totals are summed across the group.
    """

    def sum_preceding(window: Window, value_sql: str) -> Column:
        return coalesce(
            F.sum(expr(value_sql)).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    keys = [*within, "bucket"]
    bucketed = df.withColumn("bucket", expr(bucket))
    totals = bucketed.groupBy(*keys).agg(expr(f"sum({amount_sql}) AS total"))
    offsets = totals.select(
        *keys,
        sum_preceding(Window.partitionBy(*within).orderBy("bucket"), "total").alias(
            "offset"
        ),
    )
    bucket_prefix_sum = sum_preceding(
        Window.partitionBy(*keys).orderBy(expr(order)), amount_sql
    )
    return bucketed.join(offsets, keys).select(
        *df.columns, (expr("offset") + bucket_prefix_sum).alias(output_col)
    )


def with_session_id(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    max_gap: timedelta,
    end: str | None = None,
) -> DataFrame:
    """Add a session id, ``run``, shared by a key's consecutive timestamps or periods at most ``max_gap`` apart.

    Aggregate to one row per key and timestamp first, so that the number of timestamps bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy(start, *([end] if end else []))
    max_previous_end = F.max(end or start).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        expr(start) - max_previous_end > lit(max_gap), lit(True)
    )
    return df.withColumn("run", is_session_start).withColumn(
        "run", count_if("run").over(window)
    )


class Timeline:
    """A zero-based index of a table's distinct non-null timestamps."""

    def __init__(self, df: DataFrame, time: str) -> None:
        timestamps = stage(df.select(time).filter(f"{time} IS NOT NULL").distinct())
        self._time = time
        self._ticks = with_preceding_total(
            timestamps, "tick", "1L", order=time, bucket=f"date({time})"
        )
        self.length = timestamps.count()

    def with_tick(self, df: DataFrame) -> DataFrame:
        """Add ``tick``, the index of each row's timestamp."""
        return df.join(broadcast_if_small(self._ticks, self.length), self._time)
