"""Encode texts exactly as the ``tokenizers`` library does, caching the result for each distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbside.llm.batches import (
    WorkerLocal,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)

# Larger than the default slice size, because each slice requires a full scan of the cache.
ENCODING_SLICE_BYTES = 4 << 20

# Pre-tokenizer patterns of public vocabularies: byte-level, and lowercase with end-of-word suffixes.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Non-ASCII Unicode whitespace code points.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Inserted between words so that the tokenizer can encode many in one call.
_SEPARATOR = " \x01"
_WORDS_PER_CALL = 256


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> WorkerLocal:
    """Return a worker-local :class:`WordEncoder`. Only the machine that submits the job needs the file."""
    return WorkerLocal(spark, WordEncoder, read_tokenizer_definition(tokenizer_file))


class PieceCache:
    """Caches a list of integers per piece of text. Evicts the least frequently used half above ``max_bytes``."""

    def __init__(self, max_bytes: int = 64 << 20) -> None:
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._lists = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def lookup(
        self, pieces: pa.Array, compute: Callable[[list[str]], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened lists for ``pieces`` and their offsets, calling ``compute`` for cache misses."""
        encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        slots = np.full(len(encoded.dictionary), -1)
        slots[dict_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = encoded.dictionary.take(misses)
        computed = compute(
            new_pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._pieces, self._lists = pa.concat_arrays(
            [self._pieces, new_pieces]
        ), pa.concat_arrays([self._lists, computed])
        self._uses = np.pad(self._uses, (0, len(new_pieces)))
        self._uses[slots] += 1
        results = self._lists.take(slots).take(encoded.indices)

        if self._pieces.nbytes + self._lists.nbytes > self._max_bytes:
            retained_slots = np.argsort(self._uses, kind="stable")[
                (len(self._uses) + 1) // 2 :
            ]
            self._pieces, self._lists = self._pieces.take(
                retained_slots
            ), self._lists.take(retained_slots)
            self._uses = self._uses[retained_slots] // 2
        return flatten_lists(results)


class WordEncoder:
    """Encodes texts to the same ids as ``tokenizers``, with no special tokens added and no truncation or padding.

    If the tokenizer is known to encode words independently, it is called only for words missing from this worker's
    cache. Otherwise it is called on the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._cache = PieceCache()
        self._wordwise = is_wordwise(json.loads(definition))
        (self._separator,) = self._ids_of([_SEPARATOR])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        if self._wordwise:
            words, first_word_indices = split_words(texts)
            ids, offsets = self._cache.lookup(words, self._encode_words)
            offsets = offsets[first_word_indices]
        else:
            ids, offsets = flatten_lists(self._encode_each(texts.to_pylist()))
        return np.insert(ids.view("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        is_joinable = [
            word[0] in " \n" and not word[-1].isspace() and _SEPARATOR[-1] not in word
            for word in words
        ]
        joined_idx = np.flatnonzero(is_joinable)
        single_idx = np.flatnonzero(np.logical_not(is_joinable))
        encoded = [
            self._encode_joined([words[i] for i in joined_idx]),
            self._encode_each([words[i] for i in single_idx]),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([joined_idx, single_idx]))
        )

    def _encode_joined(self, words: list[str]) -> pa.Array:
        starts = range(0, len(words), _WORDS_PER_CALL)
        texts = [
            _SEPARATOR.join([*words[start : start + _WORDS_PER_CALL], ""])
            for start in starts
        ]
        ids = np.fromiter(chain.from_iterable(self._ids_of(texts)), np.int32)
        ends = np.flatnonzero(ids == self._separator[-1]) if self._separator else []
        if len(ends) != len(words) or not words:
            return self._encode_each(words)
        separator_idx = ends[:, None] - np.arange(len(self._separator))
        return to_list_array(
            np.delete(ids, separator_idx),
            lengths_to_offsets(np.diff(ends, prepend=-1) - len(self._separator)),
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(self._ids_of(texts), pa.list_(pa.int32()))

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]


def load_tokenizer(definition: str) -> Tokenizer:
    # A task has one core; the library would otherwise start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_wordwise(definition: dict) -> bool:
    """Check whether encoding each word from :func:`split_words` separately is guaranteed to match the full text."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition[component]
            else []
        )

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_context_independent(token: dict) -> bool:
        spans_words = any(
            character.isspace() or character in ".," for character in token["content"]
        )
        return not (
            spans_words or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            step == _WORDWISE_SPLIT or is_unprefixed_byte_level(step)
            for step in pre_tokenizers
        )
        and any(
            step == _WORDWISE_SPLIT or step.get("use_regex")
            for step in pre_tokenizers[:1]
        )
        and all(map(is_context_independent, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries common to the known patterns. Return the words and each text's first word index.

    Splits before a space or line feed that follows non-whitespace, and before a full stop or comma that follows a
    letter from a to z. Every byte is preserved.
    """
    data, offsets = flatten_bytes(texts)
    prev, curr = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (prev >= 0x80)) + 1
    space_suffixes = [
        int.from_bytes(chr(space).encode()[-2:], "big") for space in _WIDE_SPACES
    ]
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1],
        space_suffixes,
    )
    is_boundary[1:-1] |= (
        ((curr == ord(".")) | (curr == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)
