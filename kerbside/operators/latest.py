"""Filters for the latest rows of a table that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from kerbside.functions.clock import wall_clock_literal

# Number of recent timestamps to check before falling back to a full scan.
RECENT_TIMESTAMP_COUNT = 3


def filter_latest(df: DataFrame, time_col: str) -> DataFrame:
    """Return all rows with the latest timestamp. Rows with a null timestamp are excluded.

    The timestamp is computed eagerly, so every later use of the result is a literal filter pushed down to the scan.
    """
    return df.filter(
        expr(time_col) == wall_clock_literal(df.agg(F.max(time_col)).first()[0])
    )


def filter_trailing_window(
    df: DataFrame, time_col: str, duration: timedelta
) -> DataFrame:
    """Return the rows at most ``duration`` before the table's latest timestamp."""
    return df.filter(expr(time_col) >= df.agg(F.max(time_col) - lit(duration)).scalar())


def filter_latest_valid(
    df: DataFrame, time_col: str, filter_valid: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return all rows at the latest timestamp for which any row passes ``filter_valid``. Nulls sort as oldest.

    ``filter_valid`` may be expensive, so it is applied to the most recent timestamps first. Each timestamp filter
    is pushed down to the scan, and the full history is read only if none of those timestamps has a valid row.
    """
    recent_times = (
        df.select(time_col)
        .distinct()
        .orderBy(desc(time_col))
        .limit(RECENT_TIMESTAMP_COUNT)
    )
    recent_df = df.filter(expr(time_col) >= recent_times.agg(F.min(time_col)).scalar())
    for candidates in (recent_df, df):
        latest_time = filter_valid(candidates).agg(F.max(time_col)).first()[0]
        if latest_time is not None:
            return df.filter(expr(time_col) == wall_clock_literal(latest_time))
    return df.filter(f"{time_col} IS NULL")
