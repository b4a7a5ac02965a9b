from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from kerbside.llm.parity_sketch import NUM_COUNTERS, Similarity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    documents,
    generate_text,
    generate_words,
)


def get_shingles(text: str, width: int) -> frozenset:
    tokens = text.encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(
    shingles: list[frozenset], threshold: float
) -> list[tuple[int, int, float]]:
    return [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= round(100 * threshold) * len(shingles[a] | shingles[b])
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of texts that differ by a few edits, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), ["", " \n"]
    for num_words, cluster_size in [
        (1, 3),
        (4, 10),
        (17, 30),
        (33, 30),
        (64, 150),
        (130, 60),
        (600, 10),
    ]:
        cluster = [generate_words(rng, num_words)]
        while len(cluster) < cluster_size:
            variant = list(rng.choice(cluster[: rng.choice([1, len(cluster)])]))
            for _ in range(rng.randint(0, 2 + num_words // 40)):
                position = rng.choice([len(variant), rng.randint(0, len(variant))])
                variant[position : position + rng.randint(0, 1)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "9/10", "1"])
def test_similar_sets_share_join_key_and_sketches_bound_symmetric_difference(threshold):
    texts = generate_near_duplicates(1)
    similarity = Similarity(3, Fraction(threshold))
    shingles = [get_shingles(text, 3) for text in texts]
    rarity = np.random.default_rng(0).integers(1, 9, NUM_COUNTERS)
    sketches = [{} for _ in texts]
    for index, size, _, band, sketch, keys in zip(
        *similarity.sketches(pa.array(texts), rarity), strict=True
    ):
        assert size == len(shingles[index])
        sketches[index][band] = int.from_bytes(sketch.tobytes()), set(keys)
    for a, b in combinations(range(len(texts)), 2):
        sketch_pairs = [
            (sketches[a][band], sketches[b][band])
            for band in sketches[a].keys() & sketches[b].keys()
        ]
        assert all(
            (left[0] ^ right[0]).bit_count() <= len(shingles[a] ^ shingles[b])
            for left, right in sketch_pairs
        )
        if len(shingles[a] & shingles[b]) >= similarity.threshold * len(
            shingles[a] | shingles[b]
        ):
            assert any(left[1] & right[1] for left, right in sketch_pairs)


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"), [(3, 0.9, 4096), (5, 0.8, 25)]
)
def test_similarity_classes_match_brute_force(spark, width, threshold, tile_rows):
    texts = generate_near_duplicates(width)
    shingles, roots = [get_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b, _ in brute_force_similar_pairs(shingles, threshold):
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    docs = documents(spark, enumerate(texts))
    classes_df = similarity_classes(
        docs, shingle_words=width, threshold=threshold, tile_rows=tile_rows
    )
    assert_same_rows(
        classes_df.drop("text"),
        zip(range(len(texts)), map(len, shingles), roots, strict=True),
    )


def test_similar_pairs_finds_all_near_and_exact_duplicates(spark):
    texts = generate_near_duplicates(7)
    shingles = [get_shingles(text, 5) for text in texts]
    duplicates = {
        doc_id: shingles.index(doc_shingles)
        for doc_id, doc_shingles in enumerate(shingles)
        if doc_shingles and shingles.index(doc_shingles) < doc_id
    }
    pairs_df, duplicates_df = similar_pairs(
        documents(spark, enumerate(texts)), tile_rows=40
    )
    assert_same_rows(duplicates_df, duplicates.items())
    assert_same_rows(
        pairs_df,
        [
            pair
            for pair in brute_force_similar_pairs(shingles, 0.8)
            if duplicates.keys().isdisjoint(pair[:2])
        ],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, expected shingle count, expected component ID) rows."""
    rng = random.Random(3)
    short_text = generate_text(rng, 8)
    other_text = generate_text(rng, 8)
    long_text = " ".join(map(str, range(150_004)))
    return [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, "", 0, 3),
        (4, "Two  Words", 1, 4),
        (5, "two\twords\n", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, short_text, 4, 8),
        (8, short_text, 4, 8),
        (9, f"{short_text} exactly-at-the-threshold", 5, 8),
        (10, f"two more {short_text}", 6, 10),
        (None, short_text, 4, 8),
        (None, other_text, 4, None),
        (11, long_text, 150_000, -1),
        (-1, f"{long_text} and more", 150_002, -1),
    ]


def test_similarity_classes_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [row[:2] for row in make_edge_case_rows()],
        "n_shingles",
        "component_id",
        *INTERNAL_COLUMN_NAMES,
    )
    assert_same_rows(
        similarity_classes(docs),
        [(*row, *INTERNAL_COLUMN_NAMES) for row in make_edge_case_rows()],
    )


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [row[:2] for row in make_edge_case_rows()], *INTERNAL_COLUMN_NAMES
        )
    )
    assert_same_rows(
        deduplicated_df,
        {
            (doc_id, text, *INTERNAL_COLUMN_NAMES)
            for doc_id, text, _, root in make_edge_case_rows()
            if doc_id == root
        },
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).collect() == []
