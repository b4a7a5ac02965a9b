from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from kerbside.llm.patched_blocks import BLOCK_VALUES, decode_blocks, encode_blocks
from kerbside.llm.token_files import read_documents, read_token_range, write_token_files
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    WORD_BPE,
    INTERNAL_COLUMN_NAMES,
    generate_edge_case_texts,
    documents,
    get_reference_token_ids,
    generate_text,
)

VALUES = st.lists(
    st.integers(0, 9) | st.integers(0, 70_000) | st.sampled_from([2**31, 2**32 - 1]),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(VALUES, st.integers(1, 40), st.sampled_from([0.1, 50, 90, 100]))
def test_blocks_round_trip_and_decode_independently(pattern, repeats, percentile):
    values = np.random.default_rng(0).permutation(
        np.repeat(np.array(pattern, np.uint32), repeats)
    )
    data, offsets = encode_blocks(values, percentile)
    assert decode_blocks(data, offsets)[: len(values)].tolist() == values.tolist()
    last_block = values[BLOCK_VALUES * (len(offsets) - 1) :]
    assert (
        decode_blocks(data[offsets[-1] :], np.zeros(1, int))[: len(last_block)].tolist()
        == last_block.tolist()
    )


def test_byte_layout_of_block_with_one_outlier():
    values = np.tile(np.array([1000, 1001], np.uint32), 64)
    values[4] = 1000 + 2 * 0x0102
    data, _ = encode_blocks(values, percentile=90)
    assert data.tobytes() == bytes.fromhex(
        "e8030000" "01" "01" "02" + "aa" * 16 + "04" "0201"
    )


def unpack_token_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()


def test_store_contains_all_rows_ordered_by_id(spark, tmp_path):
    texts = [
        *generate_edge_case_texts(300),
        None,
        "",
        generate_text(random.Random(1), 2000) * 300,
        "After a long one",
    ]
    rows = [
        *enumerate(texts, start=-5),
        (7, "Same id"),
        (7, "Same id"),
        (None, "No id"),
    ]
    store_dir = str(tmp_path / "store")
    write_token_files(
        documents(
            spark, random.Random(2).sample(rows, len(rows)), *INTERNAL_COLUMN_NAMES
        ),
        store_dir,
        WORD_BPE,
        1,
    )

    stored_rows = sorted(
        read_documents(spark, store_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows[:-1]),
        None,
    ]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.token_ids)) for row in stored_rows],
        [
            (doc_id, [*get_reference_token_ids(WORD_BPE, text), 1])
            for doc_id, text in rows
        ],
    )
    stream = unpack_token_ids(b"".join(row.token_ids for row in stored_rows))
    assert all(
        stream[row.start : row.start + row.n_tokens] == unpack_token_ids(row.token_ids)
        for row in stored_rows
    )

    for start, stop in [
        (130, 131),
        (127, 3000),
        (len(stream) - 200, len(stream) + 5),
        (9, 9),
    ]:
        chunks = sorted(read_token_range(spark, store_dir, start, stop).collect())
        assert (
            unpack_token_ids(b"".join(chunk.token_ids for chunk in chunks))
            == stream[start:stop]
        )


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_files(documents(spark, []), store_dir, WORD_BPE, 1)
    assert read_documents(spark, store_dir).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, [(1, "Later")]), store_dir, WORD_BPE, 1)
