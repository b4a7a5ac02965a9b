"""Store a corpus as one compressed stream of token ids in document order, with random access.

A store is a directory with two tables. Parquet is only the container: it lets Spark commit the files atomically on any
file system, so a lost executor leaves no partially written shard.

``segments``
    One row per few megabytes of consecutive documents: ``shard`` and ``segment`` are its sort key, ``blocks`` holds
    its token ids as :mod:`~kerbside.llm.patched_blocks`, ``block_starts`` holds the block offsets, and ``doc_ids``
    and ``doc_lengths`` map the token ids to documents.
``index``
    One row per segment, with the ``start`` offset of its ``n_tokens`` ids in the stream. It is written last, so it
    marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_record_batch,
    iter_text_slices,
)
from kerbside.llm.documents import text_or_empty
from kerbside.llm.patched_blocks import BLOCK_VALUES, decode_blocks, encode_blocks
from kerbside.llm.tokenizing import ENCODING_SLICE_BYTES, broadcast_encoder
from kerbside.operators.balance import broadcast_if_small, choose_num_partitions

_SEGMENT_SCHEMA = (
    "shard int, segment int, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,"
    " block_starts array<bigint>, blocks binary"
)
_INDEX_SCHEMA = "shard int, segment int, start bigint, n_tokens bigint"

# Each row holds megabytes of bit-packed data, so keep row groups small and skip recompression.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    *,
    percentile: float = 90,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each row, append ``end_id``, and write the token ids to a new store in ascending document id order.

    Each block's bit width fits ``percentile`` per cent of its token ids. A null or empty text yields only ``end_id``.
    Null document ids sort last, and rows with duplicate ids are all written, ordered by a hash of their text. Empty
    input produces an empty store. An existing store is never overwritten.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, batch in enumerate(
            iter_text_slices(batches, ENCODING_SLICE_BYTES)
        ):
            ids, offsets = encoder.get().encode(batch["text"], end_id)
            blocks, block_starts = encode_blocks(ids, percentile)
            doc_fields = [batch["doc_id"].to_pylist(), np.diff(offsets)]
            row = [
                TaskContext.get().partitionId(),
                segment_id,
                len(ids),
                *doc_fields,
                block_starts,
                blocks.tobytes(),
            ]
            yield to_record_batch([[value] for value in row], schema)

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), "version"]
    shards = texts.withColumn("version", xxhash64("text")).repartitionByRange(
        choose_num_partitions(spark), *sort_keys
    )
    encoded = shards.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_segments, _SEGMENT_SCHEMA
    )
    encoded.write.options(**_PARQUET_OPTIONS).parquet(f"{store_dir}/segments")
    _build_segment_index(_read_segments(spark, store_dir)).write.parquet(
        f"{store_dir}/index"
    )


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens``, and ``token_ids``.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    spark_schema = StructType.fromDDL(
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            lengths = segment["doc_lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            starts = segment["start"].as_py() + offsets[:-1]
            ids = _decode_token_range(segment, 0, offsets[-1])
            yield to_record_batch(
                [
                    segment["doc_ids"].values,
                    starts,
                    lengths,
                    to_binary_array(ids, offsets),
                ],
                arrow_schema,
            )

    index = _read_index(spark, store_dir)
    return _join_segment_offsets(
        _read_segments(spark, store_dir), index, index.count()
    ).mapInArrow(decode_documents, spark_schema)


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and binary ``token_ids`` per overlapping segment.

    Only the shards and blocks that overlap the range are read and decoded.
    """
    spark_schema = StructType.fromDDL("start bigint, token_ids binary")
    arrow_schema = to_arrow_schema(spark_schema)

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            offset = segment["start"].as_py()
            ids = _decode_token_range(
                segment,
                max(start - offset, 0),
                min(stop - offset, segment["n_tokens"].as_py()),
            )
            yield to_record_batch([[max(start, offset)], [ids.tobytes()]], arrow_schema)

    overlapping = _read_index(spark, store_dir).where(
        f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})"
    )
    num_segments, min_shard, max_shard = overlapping.selectExpr(
        "count(*)", "min(shard)", "max(shard)"
    ).first()
    segments = _read_segments(spark, store_dir).where(
        col("shard").between(min_shard, max_shard)
    )
    return _join_segment_offsets(segments, overlapping, num_segments).mapInArrow(
        decode_range, spark_schema
    )


def _decode_token_range(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    block_starts = segment["block_starts"].values.to_numpy()[
        start // BLOCK_VALUES : -(-stop // BLOCK_VALUES)
    ]
    ids = decode_blocks(
        np.frombuffer(segment["blocks"].as_buffer(), np.uint8), block_starts
    )
    return ids[start % BLOCK_VALUES :][: stop - start]


def _build_segment_index(segments: DataFrame) -> DataFrame:
    """Compute segment offsets with a two-level prefix sum, so the global window sees only one row per shard."""
    sizes = segments.select("shard", "segment", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias("before"),
    )
    offset_in_shard = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("segment")
    ) - col("n_tokens")
    return sizes.join(shards, "shard").select(
        "shard", "segment", (col("before") + offset_in_shard).alias("start"), "n_tokens"
    )


def _join_segment_offsets(
    segments: DataFrame, index: DataFrame, num_index_rows: int
) -> DataFrame:
    return segments.join(
        broadcast_if_small(index.drop("n_tokens"), num_index_rows), ["shard", "segment"]
    )


def _read_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{store_dir}/segments")


def _read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")
