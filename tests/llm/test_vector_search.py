from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from kerbside.llm import vectors, voronoi_join
from kerbside.llm.multi_index import (
    build_index,
    find_nearest_neighbours,
    estimate_scan_fraction,
    select_probe_cells,
)
from kerbside.llm.voronoi_join import quantise, top_k_by_inner_product
from tests.compare import assert_same_rows
from tests.llm.corpus import make_embeddings_df

INVALID_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 0.0]),
]


def generate_clustered_vectors(count: int, dim: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    return rng.normal(size=(40, dim))[rng.integers(40, size=count)] + rng.normal(
        0, noise, (count, dim)
    )


def brute_force_top_k(matrix: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        ranked_ids = sorted(
            (vec_id for vec_id in range(len(matrix)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return results


def test_probes_cells_by_summed_distance_until_candidate_count_is_reached():
    rng = np.random.default_rng(0)
    first_distances = rng.random(9)
    second_distances = rng.random(9)
    cell_sizes = rng.integers(3, size=81)
    probe_order = [
        cell
        for cell in np.add.outer(first_distances, second_distances).ravel().argsort()
        if cell_sizes[cell]
    ]
    assert (
        select_probe_cells(first_distances, second_distances, cell_sizes.tolist(), 1000)
        == probe_order
    )
    num_probes = np.searchsorted(cell_sizes[probe_order].cumsum(), 20) + 1
    assert (
        select_probe_cells(first_distances, second_distances, cell_sizes.tolist(), 20)
        == probe_order[:num_probes]
    )


@pytest.mark.parametrize(("noise", "most_visited"), [(0.3, 0.1), (30, 0.8)])
def test_recall_and_exact_scores_with_and_without_clusters(spark, noise, most_visited):
    matrix = generate_clustered_vectors(10_000, 33, noise)
    df = make_embeddings_df(spark, enumerate(matrix.tolist()), "double")
    index = build_index(df, sample_rows=4000)
    assert index.cell_sizes.sum() == len(matrix)
    assert estimate_scan_fraction(index, 5, 0.97) < most_visited

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = brute_force_top_k(unit_vectors, 100, 5)
    actual = sorted(
        find_nearest_neighbours(df.filter("vec_id % 100 = 0"), index, 5).collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert [row.score for row in actual] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in actual], abs=1e-14
    )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)


def test_ties_among_many_duplicate_vectors_break_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_TILE_COMPONENTS", 16 * 100)
    matrix = generate_clustered_vectors(900, 16, 1)
    matrix[::3] = matrix[0]
    df = make_embeddings_df(spark, enumerate(matrix.tolist()), "double")
    result_df = find_nearest_neighbours(
        df.filter("vec_id % 4 = 0"), build_index(df), 5, recall=1
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(matrix / np.linalg.norm(matrix, axis=1, keepdims=True), 4, 5),
    )


def test_cosine_search_handles_edge_cases(spark):
    valid_rows = [
        (1, [1e200, 0.0]),
        (1, [1e200, 0.0]),
        (2, [3e-200, 4e-200]),
        (3, [-2.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, (4, [0.0, 0.0]), (5, []), *INVALID_ROWS], "double"
    )
    index = build_index(df)
    empty_df = df.filter("false")
    assert_same_rows(
        find_nearest_neighbours(df.filter("vec_id IS NULL OR vec_id != 3"), index, 5),
        [
            (1, 1, 2, 0.6),
            (1, 2, 3, -1.0),
            (2, 1, 1, 0.6),
            (2, 2, 1, 0.6),
            (2, 3, 3, -0.6),
        ],
    )
    higher_dim_query_df = make_embeddings_df(spark, [(7, [3.0, 0.0, 4.0])], "double")
    assert_same_rows(
        find_nearest_neighbours(higher_dim_query_df, index, 1), [(7, 1, 1, 0.6)]
    )
    assert find_nearest_neighbours(empty_df, index, 5).collect() == []
    assert find_nearest_neighbours(df, build_index(empty_df), 5).collect() == []


@pytest.mark.parametrize(
    ("scale", "noise"), [(1, 1), (100, 0.05), (100, 5), (10**8, 0.5)]
)
def test_top_k_matches_brute_force(spark, monkeypatch, scale, noise):
    monkeypatch.setattr(vectors, "_TILE_COMPONENTS", 6 * 400)
    matrix = np.floor(generate_clustered_vectors(1500, 6, noise) * scale).astype(
        np.int64
    )
    matrix[::3], matrix[5] = matrix[0], 0
    df = make_embeddings_df(spark, enumerate(matrix.tolist()), "bigint")
    result_df = top_k_by_inner_product(
        df.filter("vec_id % 5 = 0"), df, 5, group_queries=20
    )
    assert_same_rows(result_df, brute_force_top_k(matrix, 5, 5))


def test_clustered_entries_are_replicated_to_few_groups(spark, monkeypatch):
    avg_group_sizes = []

    def search_groups_spy(queries, entries, *args):
        avg_group_sizes.append(
            entries.count() / queries.select("group").distinct().count()
        )
        return vectors.search_groups(queries, entries, *args)

    monkeypatch.setattr(voronoi_join, "search_groups", search_groups_spy)
    matrix = generate_clustered_vectors(2000, 4, 0.02)
    matrix = np.floor(
        1000 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).astype(np.int64)
    df = make_embeddings_df(spark, enumerate(matrix.tolist()), "int")
    result_df = top_k_by_inner_product(
        df.filter("vec_id % 2 = 0"), df, 3, group_queries=1
    )
    assert_same_rows(result_df, brute_force_top_k(matrix, 2, 3))
    assert avg_group_sizes[0] < 0.3 * len(matrix)


def test_inner_product_search_handles_edge_cases(spark):
    float_df = make_embeddings_df(
        spark,
        [(1, [1.0, -0.3]), (1, [1.0, -0.3]), (2, [0.6]), (3, []), *INVALID_ROWS],
        "float",
    )
    quantised_df = float_df.withColumn("embedding", quantise(col("embedding"), 4))
    assert_same_rows(
        top_k_by_inner_product(
            quantised_df.filter("vec_id IS NULL OR vec_id != 2"), quantised_df, 5
        ),
        [(1, 1, 2, 8), (1, 2, 3, 0), (3, 1, 1, 0), (3, 2, 1, 0), (3, 3, 2, 0)],
    )
    assert (
        top_k_by_inner_product(quantised_df, quantised_df.filter("false"), 5).collect()
        == []
    )
    assert (
        top_k_by_inner_product(*[quantised_df.filter("vec_id = 1")] * 2, 5).collect()
        == []
    )
    with pytest.raises(TypeError):
        top_k_by_inner_product(float_df, float_df, 5)


def test_large_vectors_raise_only_if_returned_score_overflows(spark):
    large_vectors = [
        (1, [2**40 + 1, 2**40]),
        (2, [2**40, -(2**40)]),
        (3, [-(2**40), -1]),
    ]
    df = make_embeddings_df(
        spark, [*large_vectors, (4, [2**20 + 1, 0]), (5, [3, 1])], "bigint"
    )
    query_df = df.filter("vec_id = 1")
    assert_same_rows(
        top_k_by_inner_product(query_df, df, 3),
        [(1, 1, 4, (2**40 + 1) * (2**20 + 1)), (1, 2, 5, 2**42 + 3), (1, 3, 2, 2**40)],
    )
    with pytest.raises(
        SparkRuntimeException, match="the score of 3 for query 1 does not fit 64 bits"
    ):
        top_k_by_inner_product(query_df, df, 4).collect()
