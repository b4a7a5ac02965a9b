from __future__ import annotations

import pyarrow as pa
import pytest

from kerbside.llm.cutting import cut_words

RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

# Each case is (text, word ranges to remove, expected text, removed character spans, removed word count).
CASES = [
    (None, None, None, [], 0),
    ("é 😀 c", [(1, 2)], "é c", [(2, 4)], 1),
    ("", [], "", [], 0),
    (" a b ", [(0, 1), (1, 2)], "", [(0, 5)], 2),
    ("a b c d e", [(0, 2), (1, 2), (4, 5)], "c d", [(0, 4), (7, 9)], 3),
    ("ä b\n\nc", [(1, 2)], "ä\n\nc", [(1, 3)], 1),
    ("a\n\nb\nc", [(1, 2)], "a\n\nc", [(3, 5)], 1),
    (" whole\n", None, " whole\n", [], 0),
]


@pytest.mark.parametrize("cases", [CASES, CASES[::-1], *([case] for case in CASES)])
def test_cut_words_processes_each_text_independently(cases):
    texts, ranges, *expected = map(list, zip(*cases, strict=True))
    remaining, spans, removed_word_counts = cut_words(
        pa.array(texts, pa.string()), pa.array(ranges, RANGES_TYPE)
    )
    spans = [
        [(span["start"], span["stop"]) for span in text_spans]
        for text_spans in spans.to_pylist()
    ]
    assert [
        remaining.cast(pa.string()).to_pylist(),
        spans,
        removed_word_counts.tolist(),
    ] == expected
