"""Incremental merges match a full rebuild regardless of batch boundaries, order and replays."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from kerbside.datasets import Datasets
from kerbside.incremental.places import (
    LocationHistory,
    LocationsTable,
    location_history_scd2,
)
from kerbside.incremental.taxis import TaxiCountsTable
from kerbside.models.places import Reloads
from kerbside.sources.feeds import HAWKER_CENTRES, PLACE_FEEDS, TAXIS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import day, make_hawker_feature, write_raw_tables, make_raw_place_row

# Fetches and reloads are split across batches, and the first batch is replayed at the end.
BATCH_FILTERS = [
    f"pmod(xxhash64(data, retrieved_at, created_at), 3) = {bucket}"
    for bucket in (2, 0, 1, 2)
]


def test_counts_upsert(spark, awkward_dir):
    datasets = Datasets(spark, awkward_dir)
    for batch_filter in BATCH_FILTERS:
        TaxiCountsTable(datasets.warehouse).merge(
            datasets.raw(TAXIS).filter(batch_filter)
        )
    assert_matches_sql(
        TaxiCountsTable(datasets.warehouse).read(), "taxi_counts_upsert", awkward_dir
    )


@pytest.mark.parametrize(
    ("table", "equals"),
    [(LocationsTable, "locations_upsert"), (LocationHistory, "location_history_scd2")],
)
def test_location_merge_matches_full_rebuild(spark, awkward_dir, table, equals):
    datasets = Datasets(spark, awkward_dir)
    for batch_filter in BATCH_FILTERS:
        table(datasets.warehouse).merge(
            Reloads(*(datasets.raw(feed).filter(batch_filter) for feed in PLACE_FEEDS))
        )
    assert_matches_sql(table(datasets.warehouse).read(), equals, awkward_dir)


def test_late_reload_without_valid_sites_splits_scd2_version(spark, tmp_path):
    market = make_hawker_feature("Market", [103.85, 1.3])
    late_row = make_raw_place_row(
        day(1), make_hawker_feature(None, None), dataset_id="late"
    )
    raw_rows = [
        make_raw_place_row(day(0), market),
        make_raw_place_row(day(2), market),
        late_row,
    ]
    datasets = Datasets(spark, write_raw_tables(tmp_path, {HAWKER_CENTRES: raw_rows}))
    history = LocationHistory(datasets.warehouse)
    for dataset_id in ("feed", "late"):
        history.merge(
            Reloads(
                *(
                    datasets.raw(feed).filter(col("dataset_id") == dataset_id)
                    for feed in PLACE_FEEDS
                )
            )
        )
    periods_df = history.read().select("valid_from", "valid_to", "is_current")
    assert_same_rows(periods_df, [(day(0), day(1), False), (day(2), None, True)])


def test_incremental_run_parses_only_new_data(spark, tmp_path, monkeypatch):
    def run_job(*raw_rows):
        raw_dir = write_raw_tables(
            tmp_path / "raw", {HAWKER_CENTRES: raw_rows} if raw_rows else {}
        )
        return location_history_scd2(spark, raw_dir, str(tmp_path / "out")).select(
            "valid_from", "valid_to"
        )

    run_job(make_raw_place_row(day(0), make_hawker_feature("Market", [103.85, 1.3])))
    with monkeypatch.context() as patched:
        patched.setattr(
            Reloads, "__init__", Mock(side_effect=AssertionError("parsed again"))
        )
        assert_same_rows(run_job(), [(day(0), None)])
    assert_same_rows(
        run_job(
            make_raw_place_row(day(1), make_hawker_feature("Market", [103.9, 1.3]))
        ),
        [(day(0), day(1)), (day(1), None)],
    )
