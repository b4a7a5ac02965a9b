"""Builders for documents and vectors. All texts in these tests, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from kerbside.llm.tokenizing import read_tokenizer_definition
from kerbside.operators.staging import create_small_dataframe

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"

# Column names the operators use internally, for testing name collisions.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "version",
    "row",
    "salt",
    "size",
    "band",
    "key",
    "runs",
    "start",
    "chunk",
    "ids",
    "a.b c",
)

_SYLLABLES = (
    "ba",
    "ko",
    "ri",
    "tem",
    "su",
    "lon",
    "ea",
    "Vi",
    "dré",
    "ush",
    "po",
    "nix",
)
_EDGE_CASE_FRAGMENTS = (
    *(
        "a",
        "the",
        "aaa",
        "re",
        "ll",
        "12",
        "é",
        "é",
        "İ",
        "Σ",
        "中",
        "😀",
        "\U000323b0",
    ),
    *(" ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "　", "\x00", "\x01", "\x1c"),
    *("'", "'s", "'r", ".", ",", "!", "<|", "<|endoftext|>"),
)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def generate_edge_case_texts(
    num_texts: int, max_fragments: int = 12, seed: int = 1
) -> list[str]:
    """Generate random texts from fragments that tokenizers treat specially."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(num_texts)
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows. Each extra column is filled with its own name."""
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_small_dataframe(
        spark, [(*row, *extra_columns) for row in rows], schema
    )


def make_embeddings_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, Sequence | None]],
    element_type: str,
) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding) rows, adding columns whose names vector search uses internally."""
    schema = f"vec_id bigint, embedding array<{element_type}>, id string, vector string, cell string, score string"
    return create_small_dataframe(
        spark, [(*row, "id", "vector", "cell", "score") for row in rows], schema
    )


@cache
def library_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition(file))


def get_reference_token_ids(file: str, text: str | None) -> list[int]:
    return library_tokenizer(file).encode(text or "", add_special_tokens=False).ids
