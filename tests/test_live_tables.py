from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException

from kerbside.incremental.compaction import compact
from kerbside.operators.staging import create_small_dataframe
from kerbside.sources import live_tables
from kerbside.sources.live_tables import BatchLog, VersionedTable
from kerbside.streaming.job import make_sum_combiner
from tests.compare import assert_same_rows
from tests.feeds import day

SCHEMA = "at timestamp_ntz, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, SCHEMA)


def test_merge_rewrites_only_affected_partitions_and_skips_replayed_batch(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "at")
    assert table.read().isEmpty()
    table.merge(
        rows((day(0), 1), (day(1), 2), (None, 3)), make_sum_combiner("at"), batch=0
    )
    first_day_files = table.read([day(0).date()]).inputFiles()
    for _ in range(2):
        table.merge(rows((day(1), 10), (None, 10)), make_sum_combiner("at"), batch=1)
    assert_same_rows(table.read(), [(day(0), 1), (day(1), 12), (None, 13)])
    assert table.read([day(0).date()]).inputFiles() == first_day_files

    table.replace(rows(), [day(1).date()])
    assert table.periods() == [day(0).date()]


def test_readers_are_isolated_from_failed_and_later_writes(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows((day(0), 1)))
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            snapshot_df.selectExpr(
                "at", "if(amount = 1, raise_error('lost'), amount) AS amount"
            )
        )
    assert_same_rows(table.read(), [(day(0), 1)])
    table.replace(rows((day(0), 2)))
    assert_same_rows(snapshot_df, [(day(0), 1)])


def test_retention_bounds_storage_across_restarts_and_preserves_files_in_use(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(live_tables, "_VERSIONS_KEPT", 2)
    (tmp_path / "notes.txt").write_text("someone else's")
    VersionedTable(spark, str(tmp_path), SCHEMA, "at").replace(
        rows((day(1), 0), (day(0), -1))
    )
    for amount in range(15):
        table = VersionedTable(spark, str(tmp_path), SCHEMA, "at")
        snapshot_df = table.read()
        table.replace(rows((day(0), amount)), [day(0).date()])
    assert (
        len(list(tmp_path.glob("slot=*")))
        == len(list(tmp_path.rglob("_version-*")))
        == 4
    )
    assert (tmp_path / "notes.txt").exists()
    assert_same_rows(snapshot_df, [(day(0), 13), (day(1), 0)])
    assert_same_rows(table.read(), [(day(0), 14), (day(1), 0)])


def test_compaction_reaches_target_file_size_and_preserves_last_batch_id(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "at")
    records = [(day(0), n**3) for n in range(4000)]
    for batch_id in (0, 1, 2):
        table.append(rows(*records).repartition(10), batch_id)
    compact(table, file_bytes=12_000)
    table.append(rows(*records), batch=2)
    file_sizes = [file.bytes for file in table.files().collect()]
    assert 1 < len(file_sizes) <= math.ceil(sum(file_sizes) / 12_000)
    assert_same_rows(table.read(), records * 3)


def test_batch_log_append_is_idempotent(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA, "at")
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(rows((day(0), 5), (None, 6)), batch_id)
    assert_same_rows(log.read([None]), [(None, 6, 0), (None, 6, 1)])
    assert log.read().count() == 4
