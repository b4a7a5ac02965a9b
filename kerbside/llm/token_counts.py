"""Exact token counts for every prefix of a text, so that truncation and token budget queries become lookups.

Truncating a text changes the merges at its end, so a prefix's count cannot be derived from the full text's tokens and
may even decrease as the prefix grows. Dynamic programming computes all counts in one pass, using a property of
byte-pair encoding (van Antwerpen and Neubeck, 2024): a token sequence is the encoding of its text if and only if
every adjacent pair is the encoding of its own text. Exactly one of the tokens ending at a position is therefore
compatible with the last token of the preceding prefix, and the count at that position is that prefix's plus one.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, reverse, transform, when

from kerbside.llm.batches import (
    WorkerLocal,
    to_list_array,
    compute_arrow_columns,
    flatten_bytes,
    lengths_to_offsets,
    is_char_start,
)
from kerbside.llm.documents import text_or_empty
from kerbside.llm.tokenizing import (
    PieceCache,
    is_wordwise,
    load_tokenizer,
    read_tokenizer_definition,
    split_words,
)

_SLICE_BYTES = 2 << 20
_PAIR_CACHE_SIZE = 1 << 18


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    budget: int,
    *,
    keep_table: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the length of the longest prefix with at most ``budget`` tokens.

    With ``keep_table``, also add ``prefix_tokens``, where element ``n`` is the count for the first ``n`` characters.
    Store it for later lookups with :func:`count_prefix_tokens` and :func:`truncate_to_budget`.

    Counts match the ``tokenizers`` library with no special tokens added; a literal special token in a text counts as
    one. The tokenizer must be a byte-level BPE without a normaliser. A null or empty text has zero tokens and the
    prefix table ``[0]``. Rows are processed independently, without a shuffle.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE tokenizer without a normaliser"
        )
    counter = WorkerLocal(docs.sparkSession, PrefixCounter, definition)

    def count_batch(texts: pa.Array) -> list:
        counts, offsets = counter.get().tables(texts)
        within_budget = np.flatnonzero(counts <= budget)
        fitting_chars = (
            within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
            - offsets[:-1]
        )
        return [
            counts[offsets[1:] - 1],
            fitting_chars,
            *([to_list_array(counts, offsets)] if keep_table else []),
        ]

    schema = "n_tokens bigint, fitting_chars bigint" + (
        ", prefix_tokens array<int>" if keep_table else ""
    )
    return docs.withColumns(
        compute_arrow_columns(
            count_batch, [text_or_empty(text_col)], schema, _SLICE_BYTES
        )
    )


def count_prefix_tokens(prefix_counts: Column, num_chars: Column) -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the whole text if it is shorter."""
    return get(
        prefix_counts,
        when(num_chars >= F.size(prefix_counts), F.size(prefix_counts) - 1)
        .otherwise(num_chars)
        .cast("int"),
    )


def truncate_to_budget(text: Column, prefix_counts: Column, budget: Column) -> Column:
    """Return the longest prefix with at most ``budget`` tokens, or null if the budget is null or negative."""
    pos_from_end = array_position(
        reverse(transform(prefix_counts, lambda count: count <= budget)), True
    )
    return when(
        pos_from_end > 0,
        F.left(text, (F.size(prefix_counts) - pos_from_end).cast("int")),
    )


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    has_word_options = any(
        model.get(key)
        for key in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    )
    is_plain_bpe = (
        model["type"] == "BPE" and not has_word_options and not definition["normalizer"]
    )
    return (
        is_plain_bpe
        and is_wordwise(definition)
        and definition["pre_tokenizer"]["type"] == "ByteLevel"
    )


class PrefixCounter:
    """Computes prefix counts once per distinct word, then accumulates the per-character deltas over each text."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._split = load_tokenizer(definition).pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._cache = PieceCache()

        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._origins = {
            vocab[left + right]: (rank, vocab[left], vocab[right])
            for rank, (left, right) in enumerate(merges)
        }
        if len(self._origins) < len(merges):
            raise ValueError(
                "prefix counts need a vocabulary in which each token comes from one merge"
            )
        self._tokens = ahocorasick.Automaton()
        for token in (token for token in vocab if len(token) == 1):
            self._tokens.add_word(token, (vocab[token], 1))
        for rank, (left, right) in enumerate(merges):
            # A token is unreachable if an earlier merge would cross the boundary between its two parts.
            if (
                left in self._tokens
                and right in self._tokens
                and self._stay_apart(vocab[left], vocab[right], rank)
            ):
                self._tokens.add_word(
                    left + right, (vocab[left + right], len(left + right))
                )
        self._tokens.make_automaton()
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened prefix count tables (empty prefix through full text) and each table's offset."""
        words, first_word_indices = split_words(texts)
        deltas, offsets = self._cache.lookup(words, self._steps)
        offsets = offsets[first_word_indices]
        running_total = np.insert(deltas, offsets[:-1], 0).cumsum(dtype=np.int32)
        offsets += np.arange(len(offsets))
        return (
            running_total - np.repeat(running_total[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _steps(self, words: list[str]) -> pa.Array:
        """Return the token count delta for each character of each word."""
        counts = np.fromiter(
            chain.from_iterable(map(self._word_counts, words)), np.int32
        )
        utf8, _ = flatten_bytes(pa.array(words, pa.large_string()))
        counts = counts[np.roll(is_char_start(utf8), -1)]
        offsets = lengths_to_offsets(list(map(len, words)))
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(deltas, offsets)

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count after each byte. An incomplete special token is counted as ordinary text."""
        counts, start = [0], 0
        for match in self._specials.finditer(word):
            match_offset = len(counts) - 1 + len(word[start : match.start()].encode())
            self._extend_by_text(counts, word[start : match.end()])
            counts[-1], start = counts[match_offset] + 1, match.end()
        self._extend_by_text(counts, word[start:])
        return counts[1:]

    def _extend_by_text(self, counts: list[int], text: str) -> None:
        corrections, prev_start = [], 0
        for piece, (start, _) in self._split(text):
            # Two kinds of prefix pre-tokenize differently from the full text: a partial contraction such as 're, and
            # a whitespace run whose last character is not yet followed by a word.
            if piece in ("'re", "'ve", "'ll"):
                corrections.append((len(counts) + 1, counts[-1] + 2))
            elif start and text[start - 1 : start + 1].isspace():
                run_counts = [counts[-1 - len(text[prev_start:start].encode())]]
                for run_piece, _ in self._split(text[prev_start : start + 1]):
                    self._extend_by_piece(run_counts, run_piece)
                corrections.append(
                    (len(counts) - 1 + len(text[start].encode()), run_counts[-1])
                )
            self._extend_by_piece(counts, piece)
            prev_start = start
        for position, count in corrections:
            counts[position] = count

    def _extend_by_piece(self, counts: list[int], piece: str) -> None:
        """Run the dynamic programming pass over one pre-token, represented as one character per byte."""
        last_tokens, is_compatible = [], self._may_follow
        for end, (token, size) in self._tokens.iter(piece):
            if end == len(last_tokens) and (
                size > end or is_compatible(last_tokens[-size], token)
            ):
                last_tokens.append(token)
                counts.append(counts[-size] + 1)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check whether two tokens are the encoding of their concatenated text, using merges below ``rank_limit``.

        Undoes their merges in reverse order to see whether a merge across the boundary would have applied first.
        """
        byte_origin = (-1, None, None)
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins.get(left, byte_origin)
            right_rank, right_prefix, _ = self._origins.get(right, byte_origin)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # On equal ranks the leftmost merge applies first, which is the one across the boundary.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False
