from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, explode, lit

from kerbside.llm.token_counts import (
    count_tokens,
    count_prefix_tokens,
    truncate_to_budget,
)
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    INTERNAL_COLUMN_NAMES,
    generate_edge_case_texts,
    documents,
    get_reference_token_ids,
    generate_text,
)


def count_tokens_per_prefix(text: str) -> list[int]:
    return [
        len(get_reference_token_ids(BYTE_BPE, text[:length]))
        for length in range(len(text) + 1)
    ]


def test_prefix_counts_match_reference_tokenizer(spark):
    texts = [
        *generate_edge_case_texts(1500),
        "a" * 300,
        "=" * 200 + " " * 70 + "x",
        generate_text(random.Random(1), 80),
    ]
    rows = count_tokens(
        documents(spark, enumerate(texts)), BYTE_BPE, budget=5, keep_table=True
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = count_tokens_per_prefix(row.text)
        assert row.prefix_tokens == expected
        assert row.n_tokens == expected[-1]
        assert row.fitting_chars == max(
            length for length, count in enumerate(expected) if count <= 5
        )


def test_stored_prefix_table_supports_other_budgets(spark):
    text = "An internationalization of 中文 texts"
    counts = count_tokens_per_prefix(text)
    assert counts != sorted(counts)
    counts_df = count_tokens(
        documents(spark, [(1, text)]), BYTE_BPE, budget=0, keep_table=True
    )
    prefix_tokens_col = col("prefix_tokens")
    limit_col = col("number")
    result_df = counts_df.withColumn(
        "number", explode(lit([None, -1, *range(40)]))
    ).select(
        limit_col,
        count_prefix_tokens(prefix_tokens_col, limit_col),
        truncate_to_budget(col("text"), prefix_tokens_col, limit_col),
    )
    for limit, token_count, truncated in result_df.collect():
        if limit in (None, -1):
            assert (token_count, truncated) == (None, None)
        else:
            assert token_count == len(get_reference_token_ids(BYTE_BPE, text[:limit]))
            assert (
                truncated
                == text[
                    : max(
                        length for length, count in enumerate(counts) if count <= limit
                    )
                ]
            )


def test_count_tokens_handles_edge_cases(spark):
    long_text = generate_text(random.Random(2), 300_000) + "x7" * 50_000
    rows = [(1, None), (None, ""), (2, "twice"), (2, "twice"), (3, long_text)]
    result = count_tokens(
        documents(spark, rows, "n_tokens", *INTERNAL_COLUMN_NAMES), BYTE_BPE, budget=0
    ).collect()
    assert [(row.doc_id, row.n_tokens, row.fitting_chars) for row in result] == [
        (doc_id, len(get_reference_token_ids(BYTE_BPE, text)), 0)
        for doc_id, text in rows
    ]
    assert all(row[name] == name for row in result for name in INTERNAL_COLUMN_NAMES)
    assert count_tokens(documents(spark, []), BYTE_BPE, budget=1).collect() == []


def test_rejects_normalising_tokenizer(spark):
    with pytest.raises(ValueError, match="not a byte-level"):
        count_tokens(documents(spark, []), WORD_BPE, budget=1)
