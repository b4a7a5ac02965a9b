from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.configuration_lp import plan_bins, solve_fractional
from kerbside.llm.packing import assemble_sequences, tokenize_and_split, pack
from kerbside.operators.staging import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    BYTE_BPE,
    INTERNAL_COLUMN_NAMES,
    generate_edge_case_texts,
    documents,
    get_reference_token_ids,
    generate_text,
)


def count_best_fit_decreasing_bins(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


def validate_and_count_sequences(pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_bin_plan_covers_histogram_exactly(histogram):
    planned_counts = Counter()
    for configuration, num_bins in plan_bins(histogram, 30).items():
        assert sum(length * count for length, count in configuration) <= 30
        planned_counts.update(
            {length: num_bins * count for length, count in configuration}
        )
    assert planned_counts == histogram


def test_lp_solver_finds_optimum_missed_by_greedy_packing():
    histogram = {51: 600, 27: 600, 26: 600, 22: 1200}
    assert sum(solve_fractional(histogram, 100).values()) == pytest.approx(900)
    assert sum(plan_bins(histogram, 100).values()) == 900


@pytest.mark.parametrize(
    ("shortest", "longest", "saving"), [(1, 100, 0), (1, 512, 0), (100, 280, 0.02)]
)
def test_plan_uses_no_more_bins_than_best_fit_decreasing(shortest, longest, saving):
    lengths = np.random.default_rng(0).integers(shortest, longest, 2000).tolist()
    assert sum(plan_bins(Counter(lengths), 512).values()) <= (
        1 - saving
    ) * count_best_fit_decreasing_bins(lengths, 512)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    texts = [
        *generate_edge_case_texts(200),
        None,
        "",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(random.Random(1), 20_000),
    ]
    rows = [
        *enumerate(texts),
        (7, "Repeated row " * 9),
        (7, "Repeated row " * 9),
        (None, "No id"),
    ]
    packed_df = pack(
        tokenize_and_split(
            documents(spark, rows, "length", *INTERNAL_COLUMN_NAMES), BYTE_BPE, 0, 16
        ),
        16,
    )
    pieces, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = np.array([*get_reference_token_ids(BYTE_BPE, text), 0], "<u4")
        starts = [0, *range((len(ids) - 1) % 16 + 1, len(ids), 16)]
        for piece, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]), strict=True)
        ):
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert validate_and_count_sequences(pieces, 16) <= count_best_fit_decreasing_bins(
        [piece.length for piece in pieces], 16
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.parametrize("capacity", [300, 10_000])
def test_packing_skewed_lengths_is_independent_of_partitioning(
    spark, either_join, capacity
):
    rng = random.Random(1)
    lengths = [capacity, *(rng.choice([7, rng.randint(1, 150)]) for _ in range(3000))]
    schema = "doc_id bigint, piece int, length int, size string, offset string"
    df = create_small_dataframe(
        spark,
        [
            (doc_id, 0, length, "size", "offset")
            for doc_id, length in enumerate(lengths)
        ],
        schema,
    )
    pieces = pack(df, capacity).collect()
    assert (
        validate_and_count_sequences(pieces, capacity)
        <= math.ceil(sum(lengths) / capacity) + 1
    )
    assert {piece.size for piece in pieces} == {"size"}
    assert_same_rows(pack(df.repartition(3), capacity), pieces)


def test_pack_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack(tokenize_and_split(documents(spark, []), BYTE_BPE, 0, 16), 16).collect()
        == []
    )
    invalid_df = create_small_dataframe(
        spark,
        [(1, 0, 17), (2, 0, 0), (3, 0, None)],
        "doc_id bigint, piece int, length int",
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(invalid_df, 16)
