"""Test that final streaming results match batch results regardless of arrival order, micro-batching and restarts."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.cli import main
from kerbside.datasets import Datasets
from kerbside.incremental.compaction import compact_taxi_history
from kerbside.incremental.taxis import IncrementalTaxiLoad
from kerbside.models.catalog import GOLD_TABLES, SILVER_TABLES
from kerbside.plans.environments import build_environment
from kerbside.plans.tables import taxi_availability, taxi_counts_by_location
from kerbside.quality.suite import quality_report
from kerbside.sources import feeds
from kerbside.sources.files import Folder
from kerbside.streaming.health import FeedSessionsStream, QualityMonitorStream
from kerbside.streaming.supply import (
    DistrictWindowsStream,
    SupplyDropStream,
    TrailingHeatmapStream,
)
from kerbside.streaming.tables import (
    AttractionProximityStream,
    LiveProximityStream,
    SilverAndGoldStream,
    TaxiCountsStream,
    TaxiHistoryStream,
    resume_taxi_tables,
)
from kerbside.streaming.taxis import FetchDedupStream
from tests.awkward import make_edge_case_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import (
    box,
    day,
    make_district_row,
    make_hawker_feature,
    write_raw_tables,
    minute,
    make_raw_row,
    make_raw_place_row,
    make_raw_taxi_row,
)
from tests.golden import make_golden_rows

DEFAULT_POINT = [103.85, 1.3]


@pytest.fixture
def crash_after_next_commit(monkeypatch):
    """Simulate a node failure by failing the micro-batch right after the next table commit succeeds."""
    original_publish = Folder.publish_text

    def publish_then_crash(folder, name, text):
        monkeypatch.setattr(Folder, "publish_text", original_publish)
        original_publish(folder, name, text)
        raise OSError("simulated crash")

    return lambda: monkeypatch.setattr(Folder, "publish_text", publish_then_crash)


@pytest.mark.parametrize(
    ("job", "equals"),
    [
        (TaxiHistoryStream, "taxi_availability"),
        (TaxiCountsStream, "taxi_counts"),
        (FetchDedupStream, "stream_fetch_dedup"),
        (LiveProximityStream, "taxi_counts_by_location"),
        (AttractionProximityStream, "tourist_attractions_proximity"),
        (DistrictWindowsStream, "stream_district_windows"),
        (SupplyDropStream, "stream_supply_drop_alerts"),
        (TrailingHeatmapStream, "stream_trailing_heatmap"),
        (FeedSessionsStream, "stream_feed_sessions"),
        (QualityMonitorStream, "stream_quality_monitor"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, tmp_path, crash_after_next_commit, job, equals
):
    """The second half of the input arrives in files backdated by a month to simulate a copied backfill."""
    rows = make_edge_case_rows()
    raw_dir = write_raw_tables(tmp_path / "raw", {"districts": rows.pop("districts")})
    shuffled = {
        feed: random.Random(1).sample(pages, len(pages)) for feed, pages in rows.items()
    }

    def catch_up():
        return job(spark, raw_dir, str(tmp_path / "warehouse")).catch_up()

    write_raw_tables(
        tmp_path / "raw", {feed: pages[::2] for feed, pages in shuffled.items()}
    )
    catch_up()
    write_raw_tables(
        tmp_path / "raw",
        {feed: pages[1::2] for feed, pages in shuffled.items()},
        days_old=30,
    )
    crash_after_next_commit()
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        catch_up()
    assert_matches_sql(catch_up(), equals, raw_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes raw rows, runs a job on all available input and returns the job."""

    def write_and_run(job_cls, *taxi_rows, days_old=0, **other_feeds):
        raw_dir = write_raw_tables(
            tmp_path / "raw", {feeds.TAXIS: taxi_rows, **other_feeds}, days_old
        )
        job = job_cls(spark, raw_dir, str(tmp_path / "warehouse"))
        job.catch_up()
        return job

    return write_and_run


def test_live_report_ignores_stale_data_and_applies_newer_places(deliver):
    files_before = (
        deliver(LiveProximityStream, **make_golden_rows()).result().inputFiles()
    )
    ignored_rows = [
        make_raw_place_row(day(-1), make_hawker_feature("Closed", DEFAULT_POINT)),
        make_raw_row("{", day(5)),
    ]
    job = deliver(
        LiveProximityStream,
        make_raw_taxi_row(minute(0), [DEFAULT_POINT]),
        make_raw_taxi_row(minute(9), []),
        raw_hawker_centres=ignored_rows,
    )
    assert job.result().inputFiles() == files_before

    report_df = deliver(
        LiveProximityStream,
        raw_hawker_centres=[
            make_raw_place_row(day(1), make_hawker_feature("New", DEFAULT_POINT))
        ],
    ).result()
    centres_df = report_df.filter("location_type = 'hawker_centre'")
    assert_same_rows(
        centres_df.select("location_name", "timestamp_sgt", "taxis_within_1km"),
        [("New", minute(1), 3)],
    )


def test_late_page_retracts_alert(deliver):
    district_rows = [make_district_row(1, "All", [[box(103, 1, 104, 2)]])]
    job = deliver(
        SupplyDropStream,
        make_raw_taxi_row(minute(0), [DEFAULT_POINT] * 6),
        make_raw_taxi_row(minute(5), [[0, 0]]),
        districts=district_rows,
    )
    assert_same_rows(job.result(), [(1, minute(5), minute(0), 6, 0)])
    assert (
        deliver(SupplyDropStream, make_raw_taxi_row(minute(5), [DEFAULT_POINT] * 3))
        .result()
        .isEmpty()
    )


def test_late_row_merges_two_sessions(deliver):
    assert (
        deliver(
            FeedSessionsStream,
            make_raw_taxi_row(minute(0), []),
            make_raw_taxi_row(minute(10), []),
        )
        .result()
        .count()
        == 2
    )
    merged_df = deliver(
        FeedSessionsStream,
        make_raw_taxi_row(minute(5), [], properties={"api_info": None}),
    ).result()
    assert_same_rows(merged_df, [("feed", minute(0), minute(10), 3, 1)])


def test_documents_are_deduplicated_regardless_of_arrival_delay(deliver):
    original = make_raw_taxi_row(minute(0), [DEFAULT_POINT])
    deliver(FetchDedupStream, original, original)
    job = deliver(
        FetchDedupStream,
        {**original, "retrieved_at": day(90)},
        {**original, "dataset_id": None},
    )
    assert Counter(row.dataset_id for row in job.documents.read().collect()) == {
        "feed": 1,
        None: 1,
    }
    assert_same_rows(job.result(), [(minute(0), 2, 2, 2)])


def test_incremental_load_recomputes_only_hours_affected_by_late_rows(
    deliver, crash_after_next_commit
):
    on_time_rows = [
        make_raw_taxi_row(minute(0), [DEFAULT_POINT] * 2),
        make_raw_taxi_row(minute(60), [DEFAULT_POINT]),
        make_raw_taxi_row(day(1), [DEFAULT_POINT]),
    ]
    deliver(IncrementalTaxiLoad, *on_time_rows)
    crash_after_next_commit()
    late_rows = [
        make_raw_taxi_row(minute(0), [DEFAULT_POINT] * 3, created_at=None),
        make_raw_taxi_row(minute(1), [DEFAULT_POINT]),
        make_raw_taxi_row(minute(61), [None]),
    ]
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        deliver(IncrementalTaxiLoad, *late_rows, days_old=30)
    job = deliver(IncrementalTaxiLoad)
    assert_same_rows(
        job.result(),
        [(minute(0), 6, 2, 5, 2), (minute(60), 1, 1, 1, 1), (day(1), 1, 1, 1, 1)],
    )
    assert job.history.read().count() == 9


def test_resume_processes_only_new_files(spark, tmp_path):
    def resume(*pages, days_old=0):
        raw_dir = write_raw_tables(
            tmp_path / "raw", {feeds.TAXIS: pages} if pages else {}, days_old
        )
        return resume_taxi_tables(spark, raw_dir, str(tmp_path / "out"))

    assert_same_rows(
        resume(make_raw_taxi_row(minute(0), [DEFAULT_POINT, None]), make_raw_row(None)),
        [(minute(0), 1, 2), (None, 1, 0)],
    )
    assert_same_rows(
        resume(make_raw_taxi_row(minute(0), [DEFAULT_POINT]), days_old=30),
        [(minute(0), 1, 1)],
    )
    files_before = set((tmp_path / "out").rglob("*.parquet"))
    assert resume().isEmpty()
    assert set((tmp_path / "out").rglob("*.parquet")) == files_before


def test_running_job_picks_up_new_files(spark, tmp_path):
    job = TaxiCountsStream(
        spark,
        write_raw_tables(tmp_path / "raw", {}),
        str(tmp_path / "out"),
        {"maxFilesPerTrigger": "1"},
    )
    queries = job.start("100 milliseconds")
    try:
        for count in (1, 2):
            write_raw_tables(
                tmp_path / "raw",
                {
                    feeds.TAXIS: [
                        make_raw_taxi_row(minute(count), [DEFAULT_POINT] * count)
                    ]
                },
            )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    metadata_df = job.data.stored("taxi_availability_metadata")
    assert_same_rows(
        metadata_df, [(minute(1), 1, "healthy"), (minute(2), 2, "healthy")]
    )
    assert job.result().count() == 2


def test_stream_after_batch_build_produces_tables_readable_downstream(
    spark, tmp_path, capsys
):
    rows = make_edge_case_rows()
    warehouse_dir = str(tmp_path / "warehouse")
    raw_dir = write_raw_tables(
        tmp_path / "raw", {feed: pages[::2] for feed, pages in rows.items()}
    )
    build_environment(spark, raw_dir, warehouse_dir, environment=None)
    write_raw_tables(
        tmp_path / "raw", {feed: pages[1::2] for feed, pages in rows.items()}
    )
    SilverAndGoldStream(
        spark, raw_dir, warehouse_dir, {"maxFilesPerTrigger": "1"}
    ).catch_up()

    datasets = Datasets(spark, "/no/raw/feeds", warehouse_dir)
    for name in SILVER_TABLES + GOLD_TABLES:
        assert_matches_sql(datasets.table(name), name, raw_dir)
    assert_matches_sql(
        quality_report(spark, datasets.raw_dir, warehouse_dir),
        "quality_report",
        raw_dir,
    )
    assert (
        main(
            [
                "sql",
                "SELECT concat('rows=', count(*)) FROM taxi_counts",
                "--warehouse",
                warehouse_dir,
            ]
        )
        == 0
    )
    assert f"rows={len(rows[feeds.TAXIS])}" in capsys.readouterr().out


def test_batch_and_streaming_writes_can_alternate_on_same_table(spark, deliver):
    job = deliver(TaxiHistoryStream, make_raw_taxi_row(minute(0), [DEFAULT_POINT]))
    write_raw_tables(
        Path(job.raw_dir),
        {feeds.TAXIS: [make_raw_taxi_row(minute(1), [DEFAULT_POINT])]},
    )
    assert taxi_availability(spark, job.raw_dir, job.warehouse.root).count() == 2
    deliver(TaxiHistoryStream, make_raw_taxi_row(minute(2), [DEFAULT_POINT]))
    job = deliver(LiveProximityStream, make_raw_taxi_row(minute(3), [DEFAULT_POINT]))
    assert_same_rows(
        job.data.stored("taxi_availability"),
        [(minute(offset), *DEFAULT_POINT) for offset in range(4)],
    )


def test_taxi_counts_by_location_refreshes_upstream_tables_first(spark, deliver):
    job = deliver(TaxiHistoryStream, **make_golden_rows())
    job.data.build("all_locations")
    write_raw_tables(
        Path(job.raw_dir),
        {feeds.TAXIS: [make_raw_taxi_row(minute(30), [DEFAULT_POINT])]},
    )
    write_raw_tables(
        Path(job.raw_dir),
        {
            feeds.HAWKER_CENTRES: [
                make_raw_place_row(day(1), make_hawker_feature("B", DEFAULT_POINT))
            ]
        },
    )
    report_row = taxi_counts_by_location(spark, job.raw_dir, job.warehouse.root).first()
    assert (report_row.timestamp_sgt, report_row.location_name) == (minute(30), "B")


def test_one_gold_table_can_be_suspended_while_another_runs(spark, tmp_path):
    job = SilverAndGoldStream(
        spark,
        write_raw_tables(tmp_path / "raw", make_golden_rows()),
        str(tmp_path / "out"),
    )
    assert [job.interval(name) for name in GOLD_TABLES] == [
        "1 minute",
        "1 minute",
        "24 hours",
    ]
    for fetch_count in (2, 3):
        (query,) = job.start("100 milliseconds", only=["taxi_counts"])
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        assert job.data.stored("taxi_counts").count() == fetch_count
        write_raw_tables(
            tmp_path / "raw",
            {feeds.TAXIS: [make_raw_taxi_row(minute(fetch_count), [DEFAULT_POINT])]},
        )
    assert job.warehouse.register_views() == [
        "taxi_availability_metadata",
        "taxi_counts",
    ]


def test_heatmap_rewrites_only_changed_hours_and_drops_expired_hours(deliver):
    job = deliver(
        TrailingHeatmapStream,
        *(
            make_raw_taxi_row(minute(offset), [DEFAULT_POINT])
            for offset in (0, 70, 80, 300)
        ),
    )
    *_, unchanged_hour = job.recent.periods()
    files_before = job.recent.read([unchanged_hour]).inputFiles()
    job = deliver(
        TrailingHeatmapStream, make_raw_taxi_row(minute(24 * 60 + 80), [DEFAULT_POINT])
    )
    assert job.recent.read([unchanged_hour]).inputFiles() == files_before
    assert job.recent.read().count() == job.result().first().positions == 3


def test_compaction_preserves_rows_recovers_from_crash_and_allows_later_loads(
    spark, deliver, monkeypatch
):
    job = deliver(TaxiHistoryStream, make_raw_taxi_row(day(-1), [DEFAULT_POINT]))
    (already_compact_file,) = job.result().inputFiles()
    for _ in range(2):
        null_timestamp_row = make_raw_taxi_row(
            day(0), [DEFAULT_POINT], properties={"timestamp": None}
        )
        deliver(
            TaxiHistoryStream,
            make_raw_taxi_row(day(0), [DEFAULT_POINT, None]),
            null_timestamp_row,
        )
    rows_before = job.result().collect()

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(
            Folder, "publish_text", Mock(side_effect=OSError("simulated crash"))
        )
        compact_taxi_history(spark, "/no/raw/feeds", job.warehouse.root)
    assert_same_rows(job.result(), rows_before)

    assert_same_rows(
        compact_taxi_history(spark, "/no/raw/feeds", job.warehouse.root).drop(
            "bytes_after"
        ),
        [
            (day(-1).date(), 1, 1, 1, 1, 1),
            (day(0).date(), 4, 2, 2, 2, 1),
            (None, 2, 1, 2, 2, 1),
        ],
    )
    assert already_compact_file in job.result().inputFiles()
    assert_same_rows(
        deliver(TaxiHistoryStream, make_raw_taxi_row(day(0), [DEFAULT_POINT])).result(),
        [*rows_before, (day(0), *DEFAULT_POINT)],
    )
