"""Helpers for splitting a backlog of raw rows into batches by ingestion time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.functions.clock import wall_clock_literal

# A backfill commits the bulk of the history first, so that it is usable while the last day is still loading.
LAST_DAY = timedelta(hours=24)


def build_batch_filters(raw: DataFrame, *ages: timedelta) -> list[Column]:
    """Build filters that split the rows into batches at the given ages, oldest batch first.

    Ages are relative to the latest ``created_at``. Rows with a null ``created_at`` go into the oldest batch.
    """
    max_created_at = raw.agg(F.max("created_at")).first()[0]
    created_at = col("created_at")
    cutoffs = [
        wall_clock_literal(max_created_at and max_created_at - age)
        for age in sorted(ages, reverse=True)
    ]
    range_filters = [
        (created_at >= start) & (created_at < end)
        for start, end in zip(cutoffs, cutoffs[1:], strict=False)
    ]
    return [
        created_at.isNull() | (created_at < cutoffs[0]),
        *range_filters,
        created_at >= cutoffs[-1],
    ]


def split_backlog_and_recent(raw: DataFrame) -> list[DataFrame]:
    """Split the rows into the older backlog and the last day ingested, in that order. Omit empty batches."""
    batches = (
        raw.filter(batch_filter) for batch_filter in build_batch_filters(raw, LAST_DAY)
    )
    return [batch_df for batch_df in batches if not batch_df.isEmpty()]
