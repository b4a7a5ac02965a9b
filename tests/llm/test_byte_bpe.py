from __future__ import annotations

import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from kerbside.llm.byte_bpe import _PieceEncoder, decode, encode
from kerbside.llm.tokenizing import BYTE_LEVEL_PATTERN, read_tokenizer_definition
from kerbside.operators.staging import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    RANKS,
    INTERNAL_COLUMN_NAMES,
    generate_edge_case_texts,
    documents,
    generate_text,
)


def build_reference_encoding() -> tiktoken.Encoding:
    lines = map(str.split, read_tokenizer_definition(RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(spark, rows, **chunk_options) -> None:
    encoded_df = encode(
        documents(spark, rows, "token_ids", *INTERNAL_COLUMN_NAMES),
        RANKS,
        **chunk_options,
    )
    reference_encode = build_reference_encoding().encode_ordinary
    assert_same_rows(
        encoded_df.withColumn("decoded", decode(spark, col("token_ids"), RANKS)),
        [
            (
                doc_id,
                text,
                reference_encode(text or ""),
                *INTERNAL_COLUMN_NAMES,
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(4, 4), (7, 5), (16, 12), (50, 30)]
)
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, chunk_chars, overlap_chars
):
    unalignable_texts = [
        "z" * 200,
        "We're " * 20 + " " * 150 + "they'll " * 20,
        "'" * 99 + "re",
    ]
    texts = [
        *generate_edge_case_texts(400, 80),
        *unalignable_texts,
        *("x " * count for count in range(45)),
    ]
    assert_round_trip(
        spark,
        list(enumerate(texts)),
        chunk_chars=chunk_chars,
        overlap_chars=overlap_chars,
    )


def test_round_trip_handles_null_empty_and_duplicate_input(spark):
    first, second = (
        generate_text(random.Random(seed), 30_000).replace("ush", "😀")
        for seed in (1, 2)
    )
    assert_round_trip(
        spark,
        [
            (1, None),
            (2, ""),
            (3, first),
            (3, first),
            (3, second),
            (None, first),
            (None, second),
        ],
    )
    assert_round_trip(spark, [])


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark):
    def decode_ids(*id_lists):
        df = create_small_dataframe(
            spark, [(ids,) for ids in id_lists], "ids array<int>"
        )
        return [
            value for (value,) in df.select(decode(spark, col("ids"), RANKS)).collect()
        ]

    assert decode_ids(
        [build_reference_encoding().encode_single_token(b"\xf0")], [], None
    ) == [b"\xf0", b"", None]
    with pytest.raises(PythonException):
        decode_ids([60_000])


def test_ordinary_texts_skip_full_text_regex_pretokenization(monkeypatch):
    reference = build_reference_encoding()
    encoder = _PieceEncoder(reference._mergeable_ranks)
    monkeypatch.setattr(
        encoder,
        "boundaries",
        lambda text: pytest.fail("a whole text was split by the pattern"),
    )
    texts = [text or "" for text in generate_edge_case_texts(2000, 80)] + [
        generate_text(random.Random(3), 2000)
    ] * 3
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_very_long_words_in_short_texts(spark):
    assert_round_trip(
        spark,
        list(
            enumerate(["a" + " " * 9000 + "b", "x1'll-" * 2000, "é" * 40_000 + " end"])
        ),
    )
