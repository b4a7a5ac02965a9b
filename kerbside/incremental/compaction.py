"""Compaction of the small files produced by frequent loads."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbside.operators.balance import choose_num_partitions, union_all
from kerbside.operators.staging import create_small_dataframe
from kerbside.sources.live_tables import PERIOD_COLUMN, VersionedTable
from kerbside.sources.warehouse import DATE_COLUMN, GOLD, SILVER, Warehouse
from kerbside.streaming.job import make_sum_combiner
from kerbside.streaming.tables import WRITER_LOCKS

_HISTORY_TABLE = "taxi_availability"


def compact(table: VersionedTable, file_bytes: int) -> None:
    """Rewrite only the daily partitions that have more files than needed for a target size of ``file_bytes``.

    Each pass is an atomic commit that preserves the table's load checkpoint, so it is safe to interrupt. Compaction
    reduces the total size, which can make a second pass necessary.
    """
    while target_file_counts := {
        day: max(1, total_bytes // file_bytes)
        for day, file_count, total_bytes in _get_daily_file_stats(table).collect()
        if file_count > math.ceil(total_bytes / file_bytes)
    }:
        table.rewrite(target_file_counts)


def compact_taxi_history(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Compact the streamed taxi history, and return row and file statistics per date.

    The two associated count tables are also compacted. No raw files are read. A stream in this application
    blocks until compaction finishes; a stream in another application must be paused first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.is_streamed(SILVER, _HISTORY_TABLE):
        raise ValueError(
            f"no loads have been appended to {_HISTORY_TABLE}, so there is nothing to merge"
        )
    history = warehouse.streamed(SILVER, _HISTORY_TABLE)
    file_counts_before = _get_daily_file_stats(history).drop("bytes").collect()
    for table in (
        (SILVER, _HISTORY_TABLE),
        (SILVER, "taxi_availability_metadata"),
        (GOLD, "taxi_counts"),
    ):
        if warehouse.is_streamed(*table):
            with WRITER_LOCKS[warehouse.stream_folder(*table)]:
                compact(warehouse.streamed(*table), file_bytes)

    history_df = history.read_with_period()
    # Repartition first: a compacted file has too many rows to deduplicate in one task's memory.
    row_stats = (
        history_df.repartition(
            choose_num_partitions(spark, history_df.count()), *history_df.columns
        )
        .groupBy(*history_df.columns)
        .agg(expr("count(*) AS row_count"))
        .selectExpr(
            PERIOD_COLUMN,
            "row_count",
            "1L AS distinct_rows",
            "nvl2(lon, row_count, 0) AS rows_with_point",
        )
    )
    file_stats = [
        create_small_dataframe(
            spark, file_counts_before, f"{PERIOD_COLUMN} date, files_before bigint"
        ),
        _get_daily_file_stats(history).toDF(
            PERIOD_COLUMN, "files_after", "bytes_after"
        ),
    ]
    return make_sum_combiner(PERIOD_COLUMN)(
        union_all([row_stats, *file_stats])
    ).withColumnRenamed(PERIOD_COLUMN, DATE_COLUMN)


def _get_daily_file_stats(table: VersionedTable) -> DataFrame:
    return (
        table.files()
        .groupBy(PERIOD_COLUMN)
        .agg(expr("count(*) AS files"), expr("sum(bytes) AS bytes"))
    )
