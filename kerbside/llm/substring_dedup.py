"""Deduplicate lines and passages across the corpus by grouping the digests of normalised text units.

Texts are split into units, which are grouped by digest across the whole corpus. The first occurrence in each group
is kept and the others are removed. There are three kinds of unit:

- Lines, which in most corpora are paragraphs.
- Whole texts that are too short to contain a passage. Longer texts are fully covered by their anchored spans.
- Anchored spans. A passage quoted in the middle of a paragraph shares no line with its source, so paragraphs are also
  split at content-defined boundaries: each window of ``min_passage_words`` uses its minimum-hash word n-gram as its
  anchor, and consecutive windows with the same anchor form a span. Only about one word in sixteen starts a span.

Spans that share an anchor but differ, as at the two ends of a quoted passage, are expanded into individual windows
and grouped in the same way. This makes the result exact at the word level.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from kerbside.llm.batches import (
    compute_arrow_columns,
    flat_map_texts,
    find_run_indices,
    concat_ranges,
)
from kerbside.llm.cutting import CUT_RESULT_SCHEMA, cut_words
from kerbside.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_document_results,
)
from kerbside.llm.words import HashedWords
from kerbside.operators.balance import with_group_aggregates
from kerbside.operators.staging import scratch_tables, stage_columnar

# A unit covers the word range [`start`, `stop`). Its two hashes form a 128-bit composite key.
_UNIT_SCHEMA = "anchor bigint, digest bigint, start int, stop int"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_line_words: int = 20,
    min_passage_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines and passages that also start earlier in the same document or occur in one with a smaller id.

    Lines need at least ``min_line_words`` words, since shorter ones repeat naturally. A passage is a run of at least
    ``min_passage_words`` words, regardless of line breaks. A text that duplicates an earlier one is removed whatever
    its length. Case and whitespace between words are ignored.

    Returns every row with its remaining text, the ``removed_words`` count, and ``removed_spans``: 0-based character
    ranges [``start``, ``stop``) in the original text. Each span includes the whitespace on one side. Texts without
    duplicates are unchanged, null texts stay null, and fully duplicated texts become empty.
    """
    if min(min_line_words, min_passage_words) < 1:
        raise ValueError("a unit has at least one word")
    texts = select_keyed_texts(docs, id_col, text_col)
    with scratch_tables(docs.sparkSession) as stage:
        units = stage(
            flat_map_texts(
                texts,
                partial(_extract_units, min_line_words, min_passage_words),
                DOCUMENT_KEY,
                _UNIT_SCHEMA,
            )
        )
        candidates = with_group_aggregates(
            units,
            ["anchor"],
            "count(*) AS uses",
            spread_by=["doc", "start"],
            having="uses > 1",
        )
        flagged_units = stage(_flag_duplicates(stage(candidates), having="true"))

        partial_matches = flagged_units.filter(
            f"NOT is_repeat AND copies < uses AND stop - start >= {min_passage_words}"
        )
        spans_by_doc = partial_matches.groupBy(*DOCUMENT_KEY).agg(
            expr("collect_set(struct(anchor, start, stop)) AS stretches")
        )
        texts_with_spans = texts.join(stage(spans_by_doc), list(DOCUMENT_KEY))
        windows = stage(
            flat_map_texts(
                texts_with_spans,
                partial(_extract_windows, min_passage_words),
                DOCUMENT_KEY,
                _UNIT_SCHEMA,
            )
        )

        duplicates = (
            flagged_units.drop("uses")
            .unionByName(_flag_duplicates(windows, having="copies > 1"))
            .filter("is_repeat")
        )
        duplicates_by_doc = duplicates.groupBy(*DOCUMENT_KEY).agg(
            expr("sort_array(collect_set(struct(start, stop))) AS repeats")
        )
        duplicates_by_doc = stage_columnar(duplicates_by_doc)
    return join_document_results(
        docs,
        duplicates_by_doc,
        id_col,
        text_col,
        partial(_remove_duplicate_spans, text_col),
    )


def _flag_duplicates(units: DataFrame, having: str) -> DataFrame:
    """Add ``copies``, each unit's occurrence count, and ``is_repeat``, which is true after the first occurrence."""
    position = "struct(doc, version, start)"
    aggregates = (f"min({position}) AS earliest", "count(*) AS copies")
    grouped = with_group_aggregates(
        units,
        ["anchor", "digest"],
        *aggregates,
        spread_by=["doc", "start"],
        having=having,
    )
    return grouped.withColumn("is_repeat", expr(f"{position} > earliest")).drop(
        "earliest"
    )


def _extract_units(
    min_line_words: int, min_passage_words: int, batch: pa.RecordBatch
) -> list[np.ndarray]:
    lines = pc.split_pattern(pc.utf8_lower(batch["text"]), "\n")
    words = HashedWords(lines.flatten())
    offsets = words.offsets[lines.offsets.to_numpy()]

    long_lines = np.flatnonzero(np.diff(words.offsets) >= min_line_words)
    short_texts = np.flatnonzero(
        (np.diff(offsets) > 0) & (np.diff(offsets) < min_passage_words)
    )
    units_by_kind = (
        _hash_unanchored_units(
            words, words.offsets[long_lines], words.offsets[long_lines + 1], kind=0
        ),
        _hash_unanchored_units(
            words, offsets[short_texts], offsets[short_texts + 1], kind=1
        ),
        _find_anchored_spans(words, offsets, min_passage_words),
    )
    anchors, starts, stops = map(np.concatenate, zip(*units_by_kind))
    rows = find_run_indices(offsets, starts)
    digests = words.digests(starts, stops)
    return [
        rows,
        anchors.view(np.int64),
        digests.view(np.int64),
        starts - offsets[rows],
        stops - offsets[rows],
    ]


def _hash_unanchored_units(
    words: HashedWords, starts: np.ndarray, stops: np.ndarray, kind: int
) -> tuple[np.ndarray, ...]:
    """Compute a surrogate anchor for each line or whole text by hashing its two halves and its kind."""
    midpoints = (starts + stops) // 2
    return (
        words.digests(starts, midpoints) ^ 3 * words.digests(midpoints, stops) ^ kind,
        starts,
        stops,
    )


def _find_anchored_spans(
    words: HashedWords, offsets: np.ndarray, window_words: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, start and stop of each anchored span in the texts that begin at ``offsets``."""
    anchor_words = max(1, 2 * window_words // 5)
    positions = np.arange(max(0, offsets[-1] - anchor_words + 1))
    ngram_hashes = words.digests(positions, positions + anchor_words)
    # Pack the position into the low 32 bits so that each window's minimum also identifies its location.
    minima = _sliding_minimum(
        ngram_hashes >> 32 << 32 | positions.astype(np.uint64),
        window_words - anchor_words + 1,
    )
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_words + 1, 0)
    )
    anchors = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.flatnonzero(np.diff(anchors, append=-1))
    return (
        ngram_hashes[anchors[first]],
        window_starts[first],
        window_starts[last] + window_words,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_windows(window_words: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Expand the anchored spans in the ``stretches`` column into one unit per sliding window."""
    words = HashedWords(pc.utf8_lower(batch["text"]))
    spans = batch["stretches"]
    anchors, starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    counts = stops - starts - window_words + 1
    rows = np.repeat(
        np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy()), counts
    )
    starts = concat_ranges(starts, counts)
    digests = words.digests(
        words.offsets[rows] + starts, words.offsets[rows] + starts + window_words
    )
    return [
        rows,
        np.repeat(anchors, counts),
        digests.view(np.int64),
        starts,
        starts + window_words,
    ]


def _remove_duplicate_spans(text_col: str, found: Column) -> dict[str, Column]:
    text = col(text_col).cast("string")
    columns = compute_arrow_columns(
        cut_words, [when(found.isNotNull(), text), found["repeats"]], CUT_RESULT_SCHEMA
    )
    return {text_col: coalesce(columns.pop("text"), text), **columns}
