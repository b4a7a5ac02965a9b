"""Byte-level byte-pair encoding (BPE) from a merge ranks file, with long texts distributed across tasks.

A regex pre-tokenizes the text into pieces, and BPE merges are applied to each piece independently. Each piece boundary
depends on the previous one, so a chunk from the middle of a text may start misaligned. Once it shares a boundary with
the previous chunk, however, all later boundaries match. Chunks therefore overlap, are pre-tokenized in parallel, and
are stitched at the first common boundary in each overlap.

Regex matching dominates the cost, so a text that needs no stitching is only split into words, at positions where
the regex always splits. Each distinct word is then pre-tokenized and merged once.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    expr,
    lag,
    lead,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    when,
)

from kerbside.llm.batches import (
    WorkerLocal,
    to_binary_array,
    to_list_array,
    compute_arrow_columns,
    flatten_bytes,
    lengths_to_offsets,
    is_char_start,
)
from kerbside.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from kerbside.llm.tokenizing import (
    BYTE_LEVEL_PATTERN,
    PieceCache,
    read_tokenizer_definition,
    split_words,
)
from kerbside.operators.balance import choose_num_partitions

# A boundary this close to the end of a chunk may depend on truncated characters, as in the contraction 're.
_LOOKAHEAD_CHARS = 3

# Re-encoding a piece is cheap, so a small cache is enough.
_CACHE_BYTES = 16 << 20
_SLICE_BYTES = 2 << 20

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_LONG_WORD_CHARS = 4096


def encode(
    docs: DataFrame,
    ranks_file: str,
    *,
    chunk_chars: int = 65_536,
    overlap_chars: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids``, matching ``tiktoken`` output for the whole text with the standard byte-level split pattern.

    No special tokens are used, and null or empty text produces no ids. Texts that fit in one chunk are not shuffled.
    If a piece spans an entire overlap, so that two chunks share no boundary, the text after the last successful
    stitch is pre-tokenized in a single pass. The ids do not depend on the chunk sizes.
    """
    if not _LOOKAHEAD_CHARS < overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap must be over {_LOOKAHEAD_CHARS} characters and at most a chunk"
        )
    encoder = WorkerLocal(docs.sparkSession, _PieceEncoder, _read_ranks(ranks_file))

    def tokenize(text: Column, *boundaries: Column) -> Column:
        encoded = compute_arrow_columns(
            lambda *inputs: [encoder.get().encode(*inputs)],
            [text, *boundaries],
            "ids array<int>",
            _SLICE_BYTES,
        )
        return encoded["ids"]

    # Check the byte length first: it needs no scan of the text and rules out nearly all documents.
    text = text_or_empty(text_col)
    max_chars = chunk_chars + overlap_chars
    is_long = (octet_length(text) > max_chars) & (length(text) > max_chars)
    short_docs = docs.filter(~is_long).withColumn("token_ids", tokenize(text))

    chunks = _split_into_chunks(
        select_keyed_texts(docs.filter(is_long), id_col, text_col),
        chunk_chars,
        overlap_chars,
    )
    boundary_cols = compute_arrow_columns(
        lambda texts: [list(map(encoder.get().boundaries, texts.to_pylist()))],
        [col("text")],
        "boundaries array<int>",
    )
    spans = _stitch_chunks(
        chunks.withColumns(boundary_cols), chunk_chars, overlap_chars
    )
    encoded = spans.select(
        *DOCUMENT_KEY, "span", tokenize(col("text"), col("boundaries")).alias("ids")
    )
    doc_tokens = encoded.groupBy(*DOCUMENT_KEY).agg(
        expr("flatten(sort_array(collect_list(struct(span, ids))).ids) AS ids")
    )
    long_docs = join_document_results(
        docs.filter(is_long),
        doc_tokens,
        id_col,
        text_col,
        lambda result: {"token_ids": result["ids"]},
    )
    return short_docs.union(long_docs)


def decode(spark: SparkSession, token_ids: Column, ranks_file: str) -> Column:
    """Decode token ids to concatenated raw bytes. Null ids produce null, and ids missing from the file raise an error.

    The result is binary because a slice of a text's ids may begin or end inside a multi-byte character.
    """
    tokens_by_rank = {rank: token for token, rank in _read_ranks(ranks_file).items()}
    vocab = WorkerLocal(
        spark,
        pa.array,
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_bytes = vocab.get().take(ids)
        if token_bytes.null_count > ids.null_count:
            raise ValueError(f"some ids are not in {ranks_file}")
        return [
            pc.if_else(
                id_lists.is_valid(),
                pc.binary_join(to_list_array(token_bytes, offsets), b""),
                None,
            )
        ]

    return compute_arrow_columns(decode_batch, [token_ids], "bytes binary")["bytes"]


def _read_ranks(ranks_file: str) -> dict[bytes, int]:
    fields = read_tokenizer_definition(ranks_file).split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per ``chunk`` of each distinct document. Its ``text`` overlaps the next by ``overlap_chars``."""
    chunk_pattern = lit(
        f"(?s)(?=(.{{1,{chunk_chars + overlap_chars}}}+)).{{1,{chunk_chars}}}+"
    )
    chunks = texts.select(
        *DOCUMENT_KEY,
        posexplode(regexp_extract_all("text", chunk_pattern, 1)).alias("chunk", "text"),
    )
    return chunks.repartition(
        choose_num_partitions(texts.sparkSession), *DOCUMENT_KEY, "chunk"
    ).dropDuplicates([*DOCUMENT_KEY, "chunk"])


def _stitch_chunks(
    chunks: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Trim each document's chunks to contiguous, non-overlapping spans, each with its piece ``boundaries``.

    If an overlap has no common boundary, the span extends to the end of the document and has null boundaries.
    """
    chunk_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("chunk")
    overlap_sql = f"filter(boundaries, at -> at BETWEEN {chunk_chars} AND {chunk_chars + overlap_chars - _LOOKAHEAD_CHARS})"
    prev_boundaries = lag(
        expr(f"transform({overlap_sql}, at -> at - {chunk_chars})")
    ).over(chunk_window)
    common_boundary = when(col("chunk") == 0, 0).otherwise(
        array_min(array_intersect("boundaries", prev_boundaries))
    )
    return (
        chunks.withColumn("meeting", common_boundary)
        .withColumn(
            "start",
            when(count("meeting").over(chunk_window) > col("chunk"), col("meeting")),
        )
        .withColumn("stop", lead("start").over(chunk_window) + chunk_chars)
        .withColumn("span", count("start").over(chunk_window))
        .selectExpr(
            *DOCUMENT_KEY,
            "span",
            "chunk",
            f"substring(left(text, coalesce(stop, {chunk_chars})), coalesce(start, 0) + 1) AS text",
            "nvl2(stop, transform(filter(boundaries, at -> at BETWEEN start AND stop), at -> at - start), NULL) AS own",
        )
        # Repartition on a hash, or Spark would reuse the existing partitioning and leave a document's spans in one task.
        .withColumn("task", F.hash(*DOCUMENT_KEY, "span"))
        .repartition(choose_num_partitions(chunks.sparkSession), "task")
        .groupBy("task", *DOCUMENT_KEY, "span")
        .agg(
            expr(
                "concat_ws('', sort_array(collect_list(struct(chunk, text))).text) AS text"
            ),
            expr("min_by(own, chunk) AS boundaries"),
        )
    )


class _PreTokenizer:
    """Finds the same piece boundaries as ``tiktoken`` pre-tokenization."""

    def __init__(self) -> None:
        self._find_pieces = regex.compile(BYTE_LEVEL_PATTERN).findall
        self._newer = dict.fromkeys(map(ord, _find_chars_unknown_to_tiktoken()), "�")
        self._maybe_newer = re.compile(
            f"[{chr(min(self._newer, default=sys.maxunicode))}-{chr(sys.maxunicode)}]+"
        )

    def boundaries(self, text: str) -> np.ndarray:
        masked = self._maybe_newer.sub(
            lambda match: match[0].translate(self._newer), text
        )
        return lengths_to_offsets(
            np.fromiter(map(len, self._find_pieces(masked)), np.int64)
        )


class _PieceEncoder:
    """Splits texts into words or pieces, and encodes each distinct one with ``tiktoken``."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._cache = PieceCache(_CACHE_BYTES)
        self._split_and_merge = _build_encoding(
            BYTE_LEVEL_PATTERN, ranks
        ).encode_ordinary
        # Initialized lazily: these are slow to build and only needed for long texts and long words.
        self._splitter = self._merge = None

    def boundaries(self, text: str) -> np.ndarray:
        """Return the character offset of each piece, followed by the end offset of the text."""
        self._splitter = self._splitter or _PreTokenizer()
        return self._splitter.boundaries(text)

    def encode(self, texts: pa.Array, boundaries: pa.Array | None = None) -> pa.Array:
        """Return token ids for whole texts, or for spans with the given boundaries. Null boundaries are computed here."""
        pieces, text_offsets = (
            split_words(texts)
            if boundaries is None
            else self._pieces(texts, boundaries)
        )
        ids, token_offsets = self._cache.lookup(pieces, self._encoded)
        return to_list_array(ids, token_offsets[text_offsets])

    def _pieces(
        self, texts: pa.Array, boundaries: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        spans = zip(
            texts.to_pylist(), boundaries.to_numpy(zero_copy_only=False), strict=True
        )
        lengths = [
            np.diff(self.boundaries(text) if offsets is None else offsets)
            for text, offsets in spans
        ]
        utf8, _ = flatten_bytes(texts)
        char_to_byte_offset = np.append(np.flatnonzero(is_char_start(utf8)), len(utf8))
        pieces = to_binary_array(
            utf8, char_to_byte_offset[lengths_to_offsets(np.concatenate(lengths))]
        )
        return pieces, lengths_to_offsets(list(map(len, lengths)))

    def _encoded(self, words: Sequence[str]) -> pa.Array:
        ids = [
            (
                self._split_and_merge(word)
                if len(word) < _LONG_WORD_CHARS
                else self._long_word(word)
            )
            for word in words
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _long_word(self, word: str) -> list[int]:
        self._merge = (
            self._merge or _build_encoding("(?s).+", self._ranks).encode_ordinary
        )
        return [
            token
            for start, stop in pairwise(self.boundaries(word))
            for token in self._merge(word[start:stop])
        ]


def _find_chars_unknown_to_tiktoken() -> set[str]:
    """Return letters and digits found only in the newer Unicode tables of ``regex``. They must be split as symbols."""
    letter_or_digit = r"[\p{L}\p{N}]"
    regex_chars = "".join(
        regex.findall(letter_or_digit, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    filter_encoding = _build_encoding(
        letter_or_digit, {bytes([byte]): byte for byte in range(256)}
    )
    return set(regex_chars) - set(
        filter_encoding.decode(filter_encoding.encode_ordinary(regex_chars))
    )


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
