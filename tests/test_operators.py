from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, spark_partition_id, struct

from kerbside.operators.balance import (
    skew_join,
    cross_join_lookup,
    lookup_join,
    repeat_rows,
    salted_join,
    repartition_if_needed,
    with_group_aggregates,
)
from kerbside.operators.components import connected_components, cluster_by_distance
from kerbside.operators.kmeans import fit_centroids, with_nearest_centroid
from kerbside.operators.latest import filter_trailing_window
from kerbside.operators.periods import asof_join
from kerbside.operators.polygons import AreaLookup
from kerbside.operators.sampling import sample_per_group
from kerbside.operators.staging import create_small_dataframe
from kerbside.operators.timeline import Timeline
from tests.compare import assert_same_rows, haversine
from tests.feeds import box, day, make_district_row, minute
from tests.settings import configured


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    large_df = spark.range(6000).selectExpr("if(id % 2 = 0, 0, id % 50) AS key", "id")
    small_df = spark.range(150).selectExpr("id % 50 AS key", "id AS other")
    joined_rows = (
        salted_join(large_df, small_df, ["key"])
        .select("id", "other", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in joined_rows],
        large_df.join(small_df, "key").select("id", "other").collect(),
    )
    assert max(Counter(row[2] for row in joined_rows).values()) < 0.3 * len(joined_rows)


def test_skew_join_respects_broadcast_threshold(either_join, spark, capsys):
    joined_df = skew_join(spark.range(9), spark.range(5), ["id"])
    joined_df.explain()
    broadcast_enabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert ("SortMergeJoin" in capsys.readouterr().out) != broadcast_enabled
    assert joined_df.count() == 5


def test_repartition_if_needed_detects_empty_input_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    path = tmp_path / "one_row_group.parquet"
    pq.write_table(pa.table({"id": range(50_000)}), path)
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": path.stat().st_size // parallelism}
    ):
        repartitioned_df = repartition_if_needed(spark.read.parquet(str(path)))
        assert (
            repartitioned_df.select(spark_partition_id()).distinct().count()
            == parallelism
        )


def test_cross_join_lookup_returns_cartesian_product(either_join, spark):
    joined_df = cross_join_lookup(spark.range(3), spark.range(2500).toDF("entry"))
    assert_same_rows(
        joined_df, [(row_id, entry) for row_id in range(3) for entry in range(2500)]
    )


def test_repeat_rows_across_block_boundaries(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 1), ("b", 1024), ("c", 2049)], "name string, times bigint"
    )
    expected = [
        (name, copy)
        for name, times in counts_df.collect()
        for copy in range(1, times + 1)
    ]
    assert_same_rows(repeat_rows(counts_df, "times"), expected)


def test_connected_components_merges_long_chains_across_partitions(spark):
    nodes = random.Random(3).sample(range(10_000), 300)
    chains = [nodes[:250], nodes[250:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        components_df = connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint").repartition(8),
            links_per_task=30,
        )
    assert_same_rows(
        components_df,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_cluster_by_distance_matches_flood_fill(spark):
    rng = random.Random(5)
    points = [(179.98 + rng.uniform(0, 0.04), rng.uniform(0, 0.04)) for _ in range(500)]
    expected, unvisited = set(), set(points)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                point for point in unvisited if haversine(member, point) <= 200
            }
            cluster.extend(neighbours)
            unvisited -= neighbours
        expected.add(frozenset(cluster))
    clustered_df = cluster_by_distance(
        create_small_dataframe(spark, points + points[:9], "lon double, lat double"),
        200,
    )
    actual = (
        clustered_df.groupBy("group").agg(collect_list(struct("lon", "lat"))).collect()
    )
    assert {frozenset(map(tuple, members)) for _, members in actual} == expected


def test_area_lookup_edges_holes_islands_and_overlaps(either_join, spark):
    concave_ring = [[10, 0], [14, 0], [14, 4], [12, 1], [10, 4]]
    shapes = {
        7: [[box(0, 0, 4, 4), box(1, 1, 2, 2)], [box(-3, -3, -2, -2)]],
        3: [[box(3, 3, 6, 6)]],
        5: [[concave_ring]],
        1: "not json",
        2: [[[[0, 0], [9, None], [9, 9]]]],
    }
    areas = [
        (area_id, make_district_row(area_id, "", shape)["boundary"])
        for area_id, shape in shapes.items()
    ]
    expected = [
        *[
            (0.5, 0.5, 7),
            (0.0, 2.0, 7),
            (0.0, 4.0, 7),
            (-2.5, -2.5, 7),
            (-1.0, 0.0, None),
            (None, None, None),
        ],
        *[
            (1.5, 1.5, None),
            (1.0, 1.5, 7),
            (0.5, 2.0, 7),
            (3.5, 3.5, 3),
            (3.0, 3.0, 3),
            (6.0, 6.0, 3),
        ],
        *[
            (12.0, 1.0, 5),
            (12.0, 1.001, None),
            (10.5, 1.0, 5),
            (10.0, 2.0, 5),
            (11.0, 2.5, 5),
            (1e300, 0.0, None),
        ],
    ]
    lookup = AreaLookup(
        create_small_dataframe(spark, areas, "id bigint, shape string"), "id", "shape"
    )
    points_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "lon double, lat double"
    )
    assert_same_rows(lookup.locate(points_df), expected)


def test_asof_join_selects_version_effective_at_event_time(spark):
    changes = [("a", day(-400)), ("a", minute(5)), ("b", day(2))]
    versions_df = create_small_dataframe(
        spark, changes, "key string, since timestamp_ntz"
    )
    expected = [
        ("a", minute(4), day(-400)),
        ("a", minute(5), minute(5)),
        ("a", day(9), minute(5)),
        ("b", day(1), None),
    ]
    events_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "key string, at timestamp_ntz"
    )
    assert_same_rows(
        asof_join(events_df, "at", versions_df, "since", ["key"]), expected
    )


def test_timeline_ticks_span_days_and_trailing_window_start_is_inclusive(spark):
    timestamps = [
        day(-3),
        day(-1) - timedelta(microseconds=1),
        day(-1),
        minute(-1),
        minute(0),
    ]
    df = create_small_dataframe(
        spark, [(ts,) for ts in [*timestamps, *timestamps, None]], "at timestamp_ntz"
    )
    assert_same_rows(
        Timeline(df, "at").with_tick(df.distinct()),
        zip(timestamps, range(5), strict=True),
    )
    assert_same_rows(
        filter_trailing_window(df, "at", timedelta(hours=24)),
        [(ts,) for ts in timestamps[2:] * 2],
    )


def test_sampling_is_unbiased_for_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "id div 100 AS snapshot", "if(id % 100 < 40, -1, id % 100) AS spot"
    )
    sample = sample_per_group(df, ["snapshot"], 10).collect()
    assert_same_rows(sample_per_group(df.repartition(5), ["snapshot"], 10), sample)
    assert len(sample) == 4000
    assert {row.weight for row in sample} == {10.0}
    duplicate_counts = Counter(row.snapshot for row in sample if row.spot == -1)
    assert sum(duplicate_counts.values()) / len(sample) == pytest.approx(0.4, abs=0.03)
    assert len(duplicate_counts) > 380


@pytest.mark.parametrize(("different", "k"), [(0, 3), (2, 3), (5, 1), (7, 6)])
def test_kmeans_has_no_empty_clusters_on_skewed_data(spark, different, k):
    df = spark.range(400 if different else 0).selectExpr(
        f"double(if(id < {different}, id * id, 0)) AS x"
    )
    centroids = fit_centroids(df, ["x"], k)
    assert len(centroids) == min(different, k)
    assert with_nearest_centroid(df, ["x"], centroids, "centre").select(
        "centre"
    ).distinct().count() == len(centroids)


def test_lookup_join_and_group_aggregates_distribute_hot_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, nullif(id, 1)) AS key")
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    expected = [
        (row_id, *((row_id, 1) if row_id % 3 else (-1, 1000)))
        for row_id in range(3000)
        if row_id != 1
    ]
    with configured(spark, shuffle_conf):
        joined_df = lookup_join(df, 10**9, df.groupBy("key").count(), ["key"])
        aggregated_df = with_group_aggregates(
            df, ["key"], "count(*) AS count", spread_by=["id"]
        )
        for result_df, null_key_rows in (
            (joined_df, [(1, None, None)]),
            (aggregated_df, []),
        ):
            actual = result_df.select(
                "id", "key", "count", spark_partition_id()
            ).collect()
            assert_same_rows([row[:3] for row in actual], expected + null_key_rows)
            assert max(Counter(row[3] for row in actual).values()) < 600
