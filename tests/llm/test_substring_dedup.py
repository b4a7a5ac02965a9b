from __future__ import annotations

import random

import pytest

from kerbside.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, documents, generate_text


def brute_force_substring_dedup(
    texts: list[str], min_line_words: int, min_passage_words: int
) -> list[list[str]]:
    seen, results = set(), []
    for text in texts:
        words, spans, line_start = text.split(), [], 0
        for line in text.split("\n"):
            if len(line.split()) >= min_line_words:
                spans.append(("line", line_start, line_start + len(line.split())))
            line_start += len(line.split())
        spans += [
            ("window", start, start + min_passage_words)
            for start in range(len(words) - min_passage_words + 1)
        ]
        spans.append(("text", 0, len(words)))
        removed = set()
        for kind, start, stop in spans:
            if (dedup_key := (kind, " ".join(words[start:stop]).lower())) in seen:
                removed.update(range(start, stop))
            seen.add(dedup_key)
        results.append([word for i, word in enumerate(words) if i not in removed])
    return results


def assert_equals_brute_force(
    spark, texts: list[str], min_line_words: int, min_passage_words: int
) -> None:
    docs_df = documents(spark, enumerate(texts))
    rows = remove_repeated_passages(
        docs_df, min_line_words=min_line_words, min_passage_words=min_passage_words
    ).collect()
    expected = brute_force_substring_dedup(texts, min_line_words, min_passage_words)
    assert 0 < sum(row.removed_words for row in rows)
    for row, original, expected_words in zip(
        sorted(rows), texts, expected, strict=True
    ):
        assert row.text.split() == expected_words
        assert row.removed_words == len(original.split()) - len(expected_words)
        for start, stop in reversed(row.removed_spans):
            original = original[:start] + original[stop:]
        assert row.text == original


@pytest.mark.parametrize(
    ("min_line_words", "min_passage_words", "alphabet"),
    [(2, 1, 900), (3, 5, 5), (5, 12, 1)],
)
def test_dedup_matches_brute_force(spark, min_line_words, min_passage_words, alphabet):
    rng = random.Random(alphabet)
    words = ["É😀", "é😀", *(f"w{i}" for i in range(alphabet))]
    separators = [" "] * 6 + ["\n", "\t ", "\r\n\n"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(count % 70))
        for count in range(140)
    ]
    assert_equals_brute_force(
        spark, rng.sample(texts, len(texts)), min_line_words, min_passage_words
    )


def test_deduplicates_long_text_quoted_in_many_documents(spark):
    rng = random.Random(1)
    source_words = generate_text(rng, 200_000).split()
    starts = [rng.choice([77, rng.randrange(190_000)]) for _ in range(600)]
    quotes = [
        " ".join(source_words[start : start + rng.randint(45, 90)]) for start in starts
    ]
    texts = [
        f"{generate_text(rng, 30)} {quote} {generate_text(rng, 5)}" for quote in quotes
    ]
    assert_equals_brute_force(
        spark, [*texts[:300], " ".join(source_words), *texts[300:]], 20, 50
    )


def test_dedup_handles_known_examples_and_edge_cases(spark, either_join):
    rng = random.Random(2)
    passage = generate_text(rng, 50)
    line = generate_text(rng, 20)
    short_line = generate_text(rng, 19)
    first_text = f"{passage} end\n{line}\n{short_line}"
    rows = [
        (1, first_text),
        (1, first_text),
        (2, f"Ünë {passage.upper()} two"),
        (2, "Other"),
        (3, f"a\n{line}\n\n{short_line}"),
    ]
    docs_df = documents(
        spark,
        [*rows, (4, None), (5, ""), (None, f" {passage}\n")],
        "removed_words",
        *INTERNAL_COLUMN_NAMES,
    )
    result = remove_repeated_passages(docs_df).collect()
    assert all(row[name] == name for row in result for name in INTERNAL_COLUMN_NAMES)
    assert_same_rows(
        [
            (
                row.doc_id,
                row.text,
                list(map(tuple, row.removed_spans)),
                row.removed_words,
            )
            for row in result
        ],
        [
            (1, first_text, [], 0),
            (1, first_text, [], 0),
            (2, "Ünë two", [(4, 5 + len(passage))], 50),
            (2, "Other", [], 0),
            (3, f"a\n\n{short_line}", [(1, 2 + len(line))], 20),
            (4, None, [], 0),
            (5, "", [], 0),
            (None, "", [(0, 2 + len(passage))], 50),
        ],
    )


def test_full_duplicate_is_emptied_regardless_of_length(spark):
    rng = random.Random(3)
    line_word_counts = [[1], [19], [25, 4], [19, 19, 11], [19, 19, 12]]
    originals = [
        "\n".join(generate_text(rng, count) for count in counts)
        for counts in line_word_counts
    ]
    duplicates = [
        *originals,
        *(" ".join(text.upper().split()) + "\n" for text in originals),
    ]
    unaffected = [f"{originals[1]}\nmore", " \n", " \n"]
    rows = remove_repeated_passages(
        documents(spark, enumerate([*originals, *duplicates, *unaffected]))
    ).collect()
    assert [row.text for row in sorted(rows)] == [
        *originals,
        *[""] * len(duplicates),
        *unaffected,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
