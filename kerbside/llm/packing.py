"""Pack documents into training sequences, splitting only those that exceed the capacity (Ding et al., 2024).

The bin-packing plan is computed from the length histogram, whose size is bounded by the capacity; see
:mod:`~kerbside.llm.configuration_lp`. The plan allocates slots for each length. Pieces are numbered within their
length and joined to the slot with the same number, so assignment needs no sequential pass and packing efficiency
does not depend on cluster size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, struct, xxhash64

from kerbside.llm.batches import (
    to_binary_array,
    flat_map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from kerbside.llm.configuration_lp import Configuration, plan_bins
from kerbside.llm.documents import text_or_empty
from kerbside.llm.tokenizing import ENCODING_SLICE_BYTES, broadcast_encoder
from kerbside.operators.balance import broadcast_if_small, choose_num_partitions
from kerbside.operators.staging import create_small_dataframe, stage_columnar

# Maximum number of distinct lengths in the plan. Larger capacities round lengths up to a coarser granularity.
_MAX_DISTINCT_SIZES = 4096
_BUCKETS_PER_TASK = 64


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, the 0-based ``piece``, its ``start`` in the document, its ``length``, and ``token_ids`` as
    little-endian unsigned 32-bit integers. A null or empty text encodes to just ``end_id``. Every row produces its
    own pieces, including duplicates and rows with a null id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def encode_pieces(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder.get().encode(batch["text"], end_id)
        counts = -(-np.diff(offsets) // capacity)
        row = np.repeat(np.arange(len(counts)), counts)
        piece = concat_ranges(np.zeros_like(counts), counts)
        lengths = np.where(
            piece == 0, (np.diff(offsets)[row] - 1) % capacity + 1, capacity
        )
        piece_offsets = lengths_to_offsets(lengths)
        return [
            row,
            piece,
            piece_offsets[:-1] - offsets[row],
            lengths,
            to_binary_array(ids, piece_offsets),
        ]

    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    schema = "piece int, start bigint, length bigint, token_ids binary"
    return flat_map_texts(
        texts, encode_pieces, ["doc_id"], schema, ENCODING_SLICE_BYTES
    )


def pack(
    pieces: DataFrame, capacity: int, *, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a 0-based ``sequence_id`` and an ``offset``, using as few sequences as possible without gaps.

    Each ``length`` must be between 1 and the capacity. Rows of equal length are assigned to slots deterministically
    by their ``keys``, and each duplicate row gets its own slot. Empty input produces no sequences.
    """
    granularity = math.ceil(capacity / _MAX_DISTINCT_SIZES)
    sort_cols = [col("row")[key] for key in keys]
    size = expr(
        f"if(length BETWEEN 1 AND {capacity}, least(ceil(length / {granularity}), {capacity // granularity}), NULL)"
    )
    sized_df = stage_columnar(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), size.alias("size")
        )
    )
    histogram = dict(sized_df.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = list(_iter_slots(plan_bins(histogram, capacity // granularity)))
    schema = "size bigint, first bigint, sequences bigint, copies bigint, first_sequence bigint, first_offset bigint"
    slots = broadcast_if_small(
        create_small_dataframe(pieces.sparkSession, slots, schema), len(slots)
    )
    assigned_df = (
        _number_rows_by_size(sized_df, histogram, sort_cols)
        .join(slots, "size")
        .filter("number >= first AND number < first + sequences * copies")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) DIV copies AS sequence_id",
            "first_offset + (number - first) % copies * size AS offset",
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("offset")
    )
    return (
        assigned_df
        if granularity == 1
        else assigned_df.withColumn("offset", cumulative_length - col("length"))
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _iter_slots(plan: dict[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield a slot range per configuration and size: its first slot number, repeat counts, and start position."""
    next_slot, first_sequence = Counter(), 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for size, copies in configuration:
            yield size, next_slot[size], num_sequences, copies, first_sequence, offset
            next_slot[size] += num_sequences * copies
            offset += size * copies
        first_sequence += num_sequences


def _number_rows_by_size(
    sized_df: DataFrame, histogram: dict[int, int], sort_cols: list[Column]
) -> DataFrame:
    """Add ``number``, a 0-based row number within each size.

    To avoid skew, each size is first hashed into buckets that each hold a small fraction of all rows and tokens.
    """
    row_counts = np.bincount([0, *histogram], [0, *histogram.values()])
    fractions = [
        counts / max(counts.sum(), 1)
        for counts in (row_counts, row_counts * np.arange(len(row_counts)))
    ]
    num_buckets = (
        np.maximum(*fractions)
        * _BUCKETS_PER_TASK
        * choose_num_partitions(sized_df.sparkSession)
    ).astype(np.int64) + 1
    bucketed_df = sized_df.withColumn(
        "lot", pmod(xxhash64(*sort_cols), lit(num_buckets)[col("size").cast("int")])
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("size").orderBy("lot"))
    offsets_df = (
        bucketed_df.groupBy("size", "lot")
        .count()
        .select("size", "lot", (cumulative_count - col("count")).alias("before"))
    )
    row_in_bucket = row_number().over(
        Window.partitionBy("size", "lot").orderBy(*sort_cols)
    )
    numbered_df = bucketed_df.withColumn("within", row_in_bucket).join(
        broadcast_if_small(offsets_df, num_buckets.sum()), ["size", "lot"]
    )
    return numbered_df.selectExpr("row", "size", "before + within - 1 AS number")
