"""Check the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from kerbside.datasets import Datasets
from kerbside.functions.geo import SINGAPORE
from kerbside.jobs import JOBS
from kerbside.reports.maps import read_history_by_area, write_history_by_area
from kerbside.streaming.tables import refresh
from tests.awkward import MIDNIGHT


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, awkward_dir):
    return Datasets(spark, awkward_dir)


@pytest.mark.parametrize(
    "job",
    ["hawker_taxi_ranking", "trailing_window", "distance_matrix", "asof_snapshot_join"],
)
def test_plan_uses_equi_joins_and_no_row_wise_python_udfs(
    spark, awkward_dir, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython",
        plan_of(JOBS[job](spark, awkward_dir)),
    )


def test_filtered_positions_parse_json_once_and_prune_columns(data, plan_of):
    plan = plan_of(data.positions().filter(SINGAPORE.contains()))
    assert plan.count("from_json(") == plan.count("parseJson(") == 1
    assert "dataset_id" not in plan


def test_latest_reload_filter_is_pushed_down_without_shuffle(data, plan_of):
    plan = plan_of(data.derive("hawker_centres"))
    assert "EqualTo(retrieved_at," in plan
    assert "Exchange" not in plan


def test_latest_snapshot_scans_one_partition_of_stored_history(data, plan_of):
    data.build("taxi_availability")
    plan = plan_of(data.newest_snapshot())
    assert re.search(rf"PartitionFilters: .*= {MIDNIGHT.date()}", plan)
    assert "EqualTo(timestamp_sgt," in plan


def test_area_lookup_prunes_partitions_and_pushes_down_bounding_box(data, plan_of):
    write_history_by_area(data.warehouse, data.table("taxi_availability"))
    plan = plan_of(read_history_by_area(data.warehouse, SINGAPORE, MIDNIGHT.date()))
    assert re.search(rf"PartitionFilters: .*= {MIDNIGHT.date()}", plan)
    assert "GreaterThanOrEqual(lon,103.59)" in plan


@pytest.mark.parametrize("store", [Datasets.build, refresh])
def test_trailing_window_prunes_partitions_of_stored_history(data, plan_of, store):
    expected = data.recent_positions(timedelta(hours=24)).collect()
    store(data, "taxi_availability")
    recent_df = data.recent_positions(timedelta(hours=24))
    assert re.search(
        rf"PartitionFilters: .*>= {MIDNIGHT.date() - timedelta(days=1)}",
        plan_of(recent_df),
    )
    assert sorted(recent_df.collect()) == sorted(expected)


@pytest.mark.parametrize("job", ["taxi_cruising_routes", "stream_fetch_dedup"])
def test_hash_shuffles_exclude_raw_json_payload(
    spark, awkward_dir, plan_of, monkeypatch, job
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: (plans.append(plan_of(df)), original_write(df))[1]),
    )
    JOBS[job](spark, awkward_dir)
    shuffle_inputs = re.findall(
        r"\) Exchange\n(Input .*)\nArguments: hashpartitioning", "".join(plans)
    )
    assert shuffle_inputs
    assert not any(re.search(r"\bdata#", columns) for columns in shuffle_inputs)
