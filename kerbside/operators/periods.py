"""Range joins between events and validity periods, and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead


def with_validity_period(
    versions: DataFrame, time_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``valid_from`` and ``valid_to``. Each version of a key is valid until the next; the latest is open-ended."""
    next_time = lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    return versions.withColumns({"valid_from": expr(time_col), "valid_to": next_time})


def join_periods(
    events: DataFrame,
    time_col: str,
    periods: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each event to the periods with the same key where ``valid_from <= time_col < valid_to``.

    A null ``valid_to`` is open-ended. Periods are exploded to one row per event date they span, making this an
    equi-join on key and date that avoids comparing an event with its key's full history. Events are read twice.
    """
    event_days = events.agg(expr(f"collect_set(date({time_col}))")).scalar()
    spanned_days_sql = "filter(event_days, day -> day >= date(valid_from) AND (valid_to IS NULL OR day <= date(valid_to)))"
    periods_by_day = periods.withColumn("event_days", event_days).selectExpr(
        *periods.drop(*keys).columns,
        *(f"{key} AS period_{key}" for key in keys),
        f"explode({spanned_days_sql}) AS period_day",
    )
    join_conditions = [
        *(f"{key} = period_{key}" for key in keys),
        f"date({time_col}) = period_day",
        f"valid_from <= {time_col} AND (valid_to IS NULL OR {time_col} < valid_to)",
    ]
    joined = events.join(periods_by_day, expr(" AND ".join(join_conditions)), how)
    return joined.drop("period_day", *(f"period_{key}" for key in keys))


def asof_join(
    events: DataFrame,
    time_col: str,
    versions: DataFrame,
    version_time_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before the event time, with no lookback limit."""
    periods = with_validity_period(versions, version_time_col, keys)
    return join_periods(events, time_col, periods, keys).drop("valid_from", "valid_to")


def merge_periods(periods: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Merge contiguous periods of a key that have the same values, using null-safe equality."""
    window_sql = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    values_sql = f"struct({', '.join(value_cols)})"
    is_continuation = f"lag(valid_to) {window_sql} <=> valid_from AND lag({values_sql}) {window_sql} <=> {values_sql}"
    return (
        periods.selectExpr("*", f"NOT ({is_continuation}) AS opens")
        .selectExpr("*", f"count_if(opens) {window_sql} AS version")
        .groupBy(key, "version", *value_cols)
        .agg(
            expr("min(valid_from) AS first_from"),
            expr("max_by(valid_to, valid_from) AS valid_to"),
        )
        .selectExpr(key, *value_cols, "first_from AS valid_from", "valid_to")
    )
