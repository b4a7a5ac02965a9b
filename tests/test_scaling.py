"""Check that partition sizes, task memory and shuffle volume grow no faster than the input data."""

from __future__ import annotations

import tracemalloc
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name, size

from kerbside.incremental.compaction import compact
from kerbside.operators import balance, blocks
from kerbside.operators.blocks import (
    BLOCK_POINTS_SETTING,
    PartialAggregation,
    JoinSide,
    _search_and_aggregate,
)
from kerbside.reports.history import taxi_counts_by_location_asof
from kerbside.reports.movement import count_positions_per_step
from kerbside.sources.live_tables import VersionedTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import (
    day,
    make_hawker_feature,
    write_raw_tables,
    make_raw_place_row,
    make_raw_taxi_row,
)
from tests.settings import configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_step_is_split_across_tasks_only_for_oversized_snapshots(either_join, spark):
    positions_df = spark.range(600).selectExpr(
        "id % 2 AS feed",
        "make_timestamp_ntz(2024, 3, 1, 8, id div 200, 0) AS timestamp_sgt",
        "double(id % 200 div 4 + id div 200) AS lon",
        "1D AS lat",
    )
    expected = [
        (
            feed,
            minute,
            float(minute + lon_offset),
            2 * (lon_offset < 50),
            2 * (lon_offset > 0),
        )
        for feed in (0, 1)
        for minute in (0, 1)
        for lon_offset in range(51)
    ]
    for block_points, expect_split in ((1000, False), (10, True)):
        with configured(
            spark, {BLOCK_POINTS_SETTING: block_points, **NO_COALESCE_CONF}
        ):
            counts_df = count_positions_per_step(positions_df)
        assert_same_rows(
            counts_df.selectExpr(
                "feed", "minute(step_start)", "lon", "before", "after"
            ),
            expected,
        )
        assert (
            counts_df.select("feed", "step_start", input_file_name()).distinct().count()
            > 4
        ) == expect_split


def test_partial_aggregation_memory_does_not_grow_with_snapshot_count():
    site_ids = np.arange(100_000)
    probes = pa.StructArray.from_arrays([site_ids], ["site"])

    def measure_peak_bytes(hours: int, snapshots: int) -> int:
        keys = (
            {"time": pa.scalar(n), "hour": pa.scalar(n // snapshots)}
            for n in range(hours * snapshots)
        )
        block_pairs = ((key_values, (0,), probes, probes) for key_values in keys)
        aggregation = PartialAggregation("time", {"total": "sum"})
        columns = ["hour", "site", "total"]
        tracemalloc.start()
        try:
            totals = _search_and_aggregate(
                block_pairs,
                lambda *blocks: (site_ids, [pa.array(site_ids)]),
                aggregation,
                columns,
            )
            assert [
                np.array_equal(batch["total"], snapshots * site_ids) for batch in totals
            ] == [True] * hours
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.1 * measure_peak_bytes(hours=8, snapshots=2) > measure_peak_bytes(
        hours=24, snapshots=30
    )


def test_partitions_hold_bounded_ranges_of_consecutive_snapshots(spark, monkeypatch):
    monkeypatch.setattr(balance, "_TASK_ROWS", 1000)
    points_df = spark.range(30_000).selectExpr(
        "id % 600 AS time", "id / 1e4 AS lon", "0D AS lat"
    )
    with configured(spark, {BLOCK_POINTS_SETTING: 100}):
        block_sizes_df = (
            JoinSide.of(points_df, ["time"])
            .blocks("block")
            .select("time", size("block"))
        )
    partitions = [
        partition for partition in block_sizes_df.rdd.glom().collect() if partition
    ]
    assert [tuple(block) for partition in partitions for block in partition] == [
        (time, 50) for time in range(600)
    ]
    assert 50 * max(map(len, partitions)) <= 2000


def test_only_skewed_snapshot_is_split_among_many_large_snapshots(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_BLOCK_POINTS", 100)
    num_snapshots = 20 * spark.sparkContext.defaultParallelism
    points_df = spark.range(-5000, 300 * num_snapshots).selectExpr(
        "if(id < 0, -1, id div 300) AS time", "id / 1e4 AS lon", "0D AS lat"
    )
    regular, skewed = JoinSide.of(points_df, ["time"]).split()
    assert (regular.groups, regular.is_compact) == (num_snapshots, True)
    assert (skewed.groups, skewed.is_compact, skewed.block_points) == (1, False, 800)


def capture_physical_plans(spark, action) -> str:
    """Run an action and return the physical plans of all the queries it executes."""

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [executions.apply(index) for index in range(executions.size())]

    last_execution_id = max(
        (query.executionId() for query in get_recent_executions()), default=-1
    )
    action()
    return "\n".join(
        query.physicalPlanDescription()
        for query in get_recent_executions()
        if query.executionId() > last_execution_id
    )


def test_compaction_rewrites_date_partitions_without_sorting(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, time timestamp_ntz", "time"
    )
    df = spark.range(0, 300, 1, 4).selectExpr(
        "id", "make_timestamp_ntz(2024, 3, nullif(id % 3, 0), 8, 0, 0) AS time"
    )
    table.append(df, batch=0)
    plans = capture_physical_plans(spark, lambda: compact(table, file_bytes=1 << 20))
    assert "WriteFiles" in plans
    assert "Sort" not in plans
    assert_same_rows(
        table.files().select("period"),
        [(None,), (date(2024, 3, 1),), (date(2024, 3, 2),)],
    )
    assert_same_rows(table.read(), df.collect())


def test_asof_site_join_does_not_shuffle_counts_with_many_reloads(
    spark, tmp_path, monkeypatch
):
    def make_features(day_number: int) -> list[dict]:
        moving_site = make_hawker_feature(
            "Moves and returns", [103.85 + day_number % 3 / 200, 1.3]
        )
        return [
            make_hawker_feature("Stays", [103.85, 1.3]),
            moving_site,
            *[make_hawker_feature("Closes at times", [103.85, 1.3])]
            * (day_number % 5 > 0),
        ]

    rows_by_table = {
        "raw_hawker_centres": [
            make_raw_place_row(day(day_number), *make_features(day_number))
            for day_number in range(70)
        ],
        "raw_taxi_availability": [
            make_raw_taxi_row(day(day_number + 0.1), [[103.85, 1.3]])
            for day_number in range(-1, 70)
        ],
    }
    raw_dir = write_raw_tables(tmp_path, rows_by_table)
    monkeypatch.setattr(
        balance, "salted_join", lambda *args: pytest.fail("the counts were shuffled")
    )
    with configured(spark, {balance.BROADCAST_ROWS_SETTING: 100}):
        report_df = taxi_counts_by_location_asof(spark, raw_dir)
    assert report_df.count() == 70 + 70 + 56
    assert_matches_sql(report_df, "taxi_counts_by_location_asof", raw_dir)
