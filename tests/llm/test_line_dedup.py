from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from kerbside.llm.line_dedup import remove_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, documents


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_chars: int = 50, min_copies: int = 5
) -> list[tuple]:
    seen_windows = set()
    seen_texts = set()
    results = []
    line_counts = Counter(line.strip() for text in texts for line in text.split("\n"))
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for window_size in range(1, min_lines + 1):
            for indices in zip(
                *(nonblank_indices[offset:] for offset in range(window_size))
            ):
                window = tuple(lines[index].strip() for index in indices)
                is_frequent = window_size == 1 and line_counts[window[0]] >= min_copies
                if window in seen_windows and (
                    window_size == min_lines
                    or len("".join(window)) >= min_chars
                    or is_frequent
                ):
                    removed.update(range(indices[0], indices[-1] + 1))
                seen_windows.add(window)
        normalized_lines = tuple(lines[index].strip() for index in nonblank_indices)
        if nonblank_indices and normalized_lines in seen_texts:
            removed.update(range(nonblank_indices[0], nonblank_indices[-1] + 1))
        seen_texts.add(normalized_lines)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(lines)), removed.__contains__)
            if is_removed
        ]
        remaining = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append(
            (doc_id, remaining, [(run[0], run[-1]) for run in runs], len(removed))
        )
    return results


def run_line_dedup(spark, rows, **options) -> list[tuple]:
    result = remove_repeated_lines(
        documents(spark, rows, "removed_lines", *INTERNAL_COLUMN_NAMES), **options
    ).collect()
    assert all(row[name] == name for row in result for name in INTERNAL_COLUMN_NAMES)
    return [
        (row.doc_id, row.text, list(map(tuple, row.removed_runs)), row.removed_lines)
        for row in result
    ]


@pytest.mark.parametrize(
    ("min_lines", "alphabet"), [(1, 500), (2, 40), (3, 12), (6, 3)]
)
def test_line_dedup_matches_brute_force(spark, min_lines, alphabet):
    rng = random.Random(min_lines)
    lines = ["", " \r", " line 0\t", *(f"line {n}" for n in range(alphabet))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(120)]
    assert_same_rows(
        run_line_dedup(spark, enumerate(texts), min_lines=min_lines),
        brute_force_line_dedup(texts, min_lines),
    )


@pytest.mark.parametrize(
    ("min_lines", "alphabet", "min_chars", "min_copies"),
    [(2, 40, 999, 999), (3, 12, 999, 999), (6, 3, 999, 999), (4, 14, 13, 95)],
)
def test_removes_duplicate_windows_when_single_lines_are_below_thresholds(
    spark, min_lines, alphabet, min_chars, min_copies
):
    rng = random.Random(min_lines)
    lines = ["", " \r", " line 0\t", *(f"line {n}" for n in range(alphabet))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(120)]
    options = {"min_lines": min_lines, "min_chars": min_chars, "min_copies": min_copies}
    assert_same_rows(
        run_line_dedup(spark, enumerate(texts), **options),
        brute_force_line_dedup(texts, **options),
    )


def test_removes_duplicates_below_min_lines_unless_short_and_rare(spark):
    long_line = "é" * 50
    short_line = "é" * 49
    line_pair = f"{'a' * 25}\n\n{'b' * 25}"
    first_text = f"{long_line}\n1\n{short_line}\n2\n{line_pair}"
    cases = [
        (first_text, first_text),
        (f"3\n{long_line}\n4\n{short_line}\n5\n{line_pair}", f"3\n4\n{short_line}\n5"),
        (long_line, ""),
        ("Hi\nthere", "Hi\nthere"),
        ("Hi\n\nthere ", ""),
        ("Hi", "Hi"),
        ("Hi", ""),
        ("own\nShare", "own\nShare"),
        *((f"own {index}\nShare", f"own {index}") for index in range(4)),
    ]
    texts, expected_texts = zip(*cases, strict=True)
    assert_same_rows(
        [row[:2] for row in run_line_dedup(spark, enumerate(texts))],
        list(enumerate(expected_texts)),
    )


def test_known_examples_and_edge_case_rows(spark, either_join):
    first_text = "a\nb\nc\nd"
    rows = [
        (5, "x\nb\n\nc \nd\ny\n"),
        (1, first_text),
        (1, first_text),
        (None, first_text),
        (6, "a\nb\nZ"),
        (7, None),
        (8, ""),
    ]
    assert_same_rows(
        run_line_dedup(
            spark, [*rows, (5, "Another text with that id"), (9, "\n".join(["ho"] * 6))]
        ),
        [
            (1, first_text, [], 0),
            (1, first_text, [], 0),
            (5, "x\ny\n", [(1, 4)], 4),
            (5, "Another text with that id", [], 0),
            (6, "a\nb\nZ", [], 0),
            (7, None, [], 0),
            (8, "", [], 0),
            (9, "ho", [(1, 5)], 5),
            (None, "", [(0, 3)], 4),
        ],
    )


def test_handles_very_long_text_and_common_boilerplate(spark):
    long_text = "\n".join(f"line {index % 70_000}" for index in range(100_000))
    texts = [
        long_text,
        *(f"own {index}\nHome\nAbout\nContact" for index in range(2000)),
    ]
    assert_same_rows(
        run_line_dedup(spark, enumerate(texts)), brute_force_line_dedup(texts, 3)
    )
    assert run_line_dedup(spark, []) == []


def test_physical_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys):
    def explain_before_write(write_property):
        return property(lambda df: (df.explain(), write_property.fget(df))[1])

    docs = documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc")])
    monkeypatch.setattr(type(docs), "write", explain_before_write(type(docs).write))
    remove_repeated_lines(docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
