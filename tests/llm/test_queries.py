"""Validate each job on the full test tables against reference SQL, tokenizer libraries or held-out labels."""

from __future__ import annotations

import math
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.llm import plain_sql, queries
from tests.compare import assert_matches_table, assert_same_rows
from tests.llm.corpus import BYTE_BPE, WORD_BPE, get_reference_token_ids
from tests.llm.test_byte_bpe import build_reference_encoding
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.llm.test_vector_search import brute_force_top_k


@pytest.fixture(scope="module")
def corpus(medium_dir) -> dict[str, list]:
    columns = (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    assert columns["doc_id"] == list(range(len(columns["doc_id"])))
    return columns


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.similar_document_classes, plain_sql.SIMILAR_DOCUMENT_CLASSES),
        (queries.highest_inner_products, plain_sql.HIGHEST_INNER_PRODUCTS),
    ],
    ids=["classes", "inner_products"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        assert_matches_table(
            job(spark, medium_dir).toArrow(), pa.table(connection.sql(sql))
        )


def test_approximate_neighbours_recall(spark, medium_dir):
    embeddings = np.array(
        pq.read_table(f"{medium_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    expected = brute_force_top_k(
        embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True), 50, 5
    )
    actual = queries.approximate_neighbours(spark, medium_dir).collect()
    assert len(actual) == len(expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)


def test_token_counts(spark, medium_dir, corpus):
    sizes = [
        (len(text.encode()), len(get_reference_token_ids(BYTE_BPE, text)))
        for text in corpus["text"]
    ]
    assert_same_rows(
        queries.document_token_counts(spark, medium_dir).drop("fitting_chars"),
        [
            (doc_id, n_bytes, n_tokens, n_tokens > 1024)
            for doc_id, (n_bytes, n_tokens) in enumerate(sizes)
        ],
    )


def test_line_and_substring_dedup_match_brute_force(spark, medium_dir, corpus):
    line_dedup_df = queries.documents_without_repeated_lines(spark, medium_dir)
    assert_same_rows(
        line_dedup_df.select("doc_id", "text"),
        [row[:2] for row in brute_force_line_dedup(corpus["text"], 3)],
    )
    substring_dedup_rows = sorted(
        queries.documents_without_repeated_passages(spark, medium_dir).collect()
    )
    assert [
        row.text.split() for row in substring_dedup_rows
    ] == brute_force_substring_dedup(corpus["text"], 20, 50)


def test_stored_tokens(spark, medium_dir, corpus):
    ids = [[*get_reference_token_ids(WORD_BPE, text), 1] for text in corpus["text"]]
    expected = zip(
        corpus["doc_id"],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert_same_rows(queries.stored_token_digests(spark, medium_dir), expected)


def test_byte_bpe_round_trip(spark, medium_dir, corpus):
    encoded = zip(
        corpus["text"],
        build_reference_encoding().encode_ordinary_batch(corpus["text"]),
        strict=True,
    )
    assert_same_rows(
        queries.byte_bpe_round_trip(spark, medium_dir),
        [
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids)).encode()).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
            for doc_id, (text, ids) in enumerate(encoded)
        ],
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir, corpus):
    rows = sorted(queries.predicted_languages(spark, medium_dir).collect())
    assert [row.held_out for row in rows] == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus["doc_id"]
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == corpus["lang"][row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_packing_uses_minimum_number_of_sequences(spark, medium_dir, corpus):
    ids = [[*get_reference_token_ids(BYTE_BPE, text), 0] for text in corpus["text"]]
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    total_tokens = sum(map(len, ids))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert all(
        piece.ids_crc32 == checksum(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert validate_and_count_sequences(pieces, 2048) == math.ceil(total_tokens / 2048)
