from __future__ import annotations

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerbside.llm.tokenizing import (
    PieceCache,
    WordEncoder,
    is_wordwise,
    read_tokenizer_definition,
)
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    generate_edge_case_texts,
    get_reference_token_ids,
)


def encode_texts(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE])
def test_wordwise_encoding_matches_full_text_encoding(file):
    assert is_wordwise(json.loads(read_tokenizer_definition(file)))
    encoder = WordEncoder(read_tokenizer_definition(file))
    for texts in (
        generate_edge_case_texts(3000),
        generate_edge_case_texts(3000),
        generate_edge_case_texts(500, 60, seed=2),
        [""],
        ["", "a", ""],
    ):
        assert encode_texts(encoder, texts) == [
            [*get_reference_token_ids(file, text), 7] for text in texts
        ]


def test_non_wordwise_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_definition(BYTE_BPE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert not is_wordwise(definition)
    reference_tokenizer = Tokenizer.from_str(json.dumps(definition))
    texts = generate_edge_case_texts(200)
    assert encode_texts(WordEncoder(json.dumps(definition)), texts) == [
        [*reference_tokenizer.encode(text).ids, 7] for text in texts
    ]


def test_cache_eviction_retains_most_frequently_used_pieces():
    cache = PieceCache(max_bytes=1000)
    cache_misses = []

    def compute_lengths(pieces: list[str]) -> pa.Array:
        cache_misses.extend(pieces)
        return pa.array([[len(piece)] for piece in pieces], pa.list_(pa.int32()))

    for i in [*range(200), 0]:
        lengths, _ = cache.lookup(
            pa.array(["common", f"rare {i}", "common"], pa.large_binary()),
            compute_lengths,
        )
        assert lengths.tolist() == [6, len(f"rare {i}"), 6]
    assert (cache_misses.count("common"), cache_misses.count("rare 0")) == (1, 2)
