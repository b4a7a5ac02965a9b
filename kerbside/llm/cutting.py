"""Remove word ranges from a batch of texts and report the removed character spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    find_run_indices,
    is_char_start,
)
from kerbside.llm.words import find_word_bounds

CUT_RESULT_SCHEMA = (
    "text string, removed_spans array<struct<start: int, stop: int>>, removed_words int"
)


def cut_words(texts: pa.Array, word_ranges: pa.Array) -> list:
    """Remove each text's word ranges (``start``, ``stop``) and return the ``CUT_RESULT_SCHEMA`` columns.

    Ranges may overlap. The whitespace on the side of a cut with more line breaks is kept, or the preceding whitespace
    on a tie. Neither is kept at the start or end of a text. A null text stays null, and null ranges remove nothing.
    """
    utf8, offsets = flatten_bytes(texts.fill_null(""))
    gaps, gap_offsets = _find_whitespace_gaps(utf8, offsets)
    before, after = _merge_word_ranges(word_ranges, gap_offsets)
    row_indices = find_run_indices(gap_offsets, before)
    span_offsets = np.searchsorted(before, gap_offsets)

    line_breaks = np.flatnonzero(utf8 == ord("\n"))
    breaks_before, breaks_after = (
        np.ptp(np.searchsorted(line_breaks, gaps[side]), axis=1)
        for side in (before, after)
    )
    at_boundary = (before == gap_offsets[row_indices]) | (
        after == gap_offsets[row_indices + 1] - 1
    )
    edge = np.where(breaks_after > breaks_before, 0, 1)
    spans = np.column_stack(
        [
            gaps[before, np.where(at_boundary, 0, edge)],
            gaps[after, np.where(at_boundary, 1, edge)],
        ]
    )

    segment_lengths = np.diff(spans.ravel(), prepend=0, append=len(utf8))
    retained_bytes = utf8[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    remaining_texts = to_binary_array(
        retained_bytes,
        offsets - lengths_to_offsets(segment_lengths[1::2])[span_offsets],
    )
    return [
        pc.if_else(texts.is_valid(), remaining_texts, None),
        to_list_array(_to_char_spans(spans, offsets[row_indices], utf8), span_offsets),
        np.diff(lengths_to_offsets(after - before)[span_offsets]),
    ]


def _find_whitespace_gaps(
    utf8: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the whitespace before each word and at each text's end, plus per-text gap offsets."""
    starts, stops = find_word_bounds(utf8, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    bounds = [
        np.insert(stops, word_offsets[:-1], offsets[:-1]),
        np.insert(starts, word_offsets[1:], offsets[1:]),
    ]
    return np.column_stack(bounds), word_offsets + np.arange(len(offsets))


def _merge_word_ranges(word_ranges: pa.Array, gap_offsets: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent word ranges and return the indices of the gaps before and after each."""
    base_offsets = np.repeat(
        gap_offsets[:-1], word_ranges.value_lengths().fill_null(0).to_numpy()
    )
    bounds = word_ranges.flatten().flatten()
    opened, closed = (
        np.bincount(base_offsets + bound.to_numpy(), minlength=gap_offsets[-1])
        for bound in bounds
    )
    return (
        np.flatnonzero(np.diff((opened - closed).cumsum() > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )


def _to_char_spans(
    spans: np.ndarray, text_starts: np.ndarray, utf8: np.ndarray
) -> pa.StructArray:
    """Convert byte spans within the batch to character spans within each text."""
    continuation_indices = np.flatnonzero(~is_char_start(utf8))
    spans, text_starts = (
        offsets - np.searchsorted(continuation_indices, offsets)
        for offsets in (spans, text_starts)
    )
    return pa.StructArray.from_arrays(list(spans.T - text_starts), ["start", "stop"])
