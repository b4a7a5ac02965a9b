"""Helpers for processing Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes per slice. Working memory is a few tens of times this size or the longest text, whichever is larger.
SLICE_SIZE = 1 << 20


class WorkerLocal:
    """A value built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def compute_arrow_columns(
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> dict[str, Column]:
    """Apply ``compute`` as an Arrow UDF and return the columns of ``schema``, keyed by name.

    ``compute`` maps input arrays to output arrays of the same length. Each call receives about ``slice_size``
    bytes or list elements of the first input.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_slices(arrays[0], slice_size):
                yield to_record_batch(
                    compute(*(array[row_slice] for array in arrays)), arrow_schema
                ).to_struct_array()

    result = arrow_udf(compute_slices, spark_schema)(*inputs)
    return {name: result[name] for name in spark_schema.names}


def flat_map_texts(
    texts: DataFrame,
    expand: Callable[[pa.RecordBatch], Sequence],
    passthrough_cols: Sequence[str],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Map each ``text`` to zero or more rows containing ``passthrough_cols`` and the columns of ``schema``.

    ``expand`` returns the source row index of each output row, followed by the new columns.
    """
    spark_schema = StructType(
        [*texts.select(*passthrough_cols).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def expand_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_size):
            source_indices, *columns = expand(batch)
            passthrough = batch.select(list(passthrough_cols)).take(
                pa.array(source_indices, pa.int64())
            )
            yield to_record_batch([*passthrough.columns, *columns], arrow_schema)

    return texts.mapInArrow(expand_slices, spark_schema)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _iter_slices(batch["text"], slice_size)
        )


def _iter_slices(values: pa.Array, slice_size: int) -> Iterator[slice]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    split_indices = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(sizes.fill_null(0).to_numpy())[1:] // slice_size)
        )
        + 1
    )
    for start, stop in pairwise(
        [0, *split_indices.tolist(), len(values)] if len(values) else []
    ):
        yield slice(start, stop)
        # Arrow's pool would otherwise retain the slice's freed memory, even while the worker is idle between tasks.
        pa.default_memory_pool().release_unused()


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with the exact types Spark expects."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's concatenated bytes, and the string offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``values``, with one element per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_char_start(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80
