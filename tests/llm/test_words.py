from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm.words import HashedWords
from tests.llm.corpus import generate_edge_case_texts


def hash_each_word(words: HashedWords) -> list[int]:
    positions = np.arange(words.offsets[-1])
    return words.digests(positions, positions + 1).tolist()


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [""],
        [" \n", ""],
        ["a", "", "a", "b\x0bc\x0ca\x0ea"],
        generate_edge_case_texts(2000),
    ],
)
def test_hashes_match_iff_words_are_equal(texts):
    words = HashedWords(pa.array(["sliced off", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    hashes = hash_each_word(words)
    assert [stop - start for start, stop in pairwise(words.offsets)] == list(
        map(len, expected)
    )
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_reordered_chunks_and_trailing_zero_bytes_do_not_collide():
    chunks = ["abcdefgh", "abcdefgi", "\x00" * 8, "\x00", "a"]
    words = {
        "".join(sequence)
        for count in range(1, 8)
        for sequence in product(chunks, repeat=count)
    }
    assert len(set(hash_each_word(HashedWords(pa.array(sorted(words)))))) == len(words)
