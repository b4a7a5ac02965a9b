"""Materialise intermediate results so that they are computed once and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.sources.files import Folder, new_scratch_dir, get_checkpoint_dir

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialise a DataFrame as a reliable checkpoint in the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_columnar(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet. Prefer this to :func:`stage` for large results that are scanned often."""
    path = new_scratch_dir(rows.sparkSession, "staged")
    staged = _write_and_reload(rows, path)
    Folder(rows.sparkSession, path).remove_on_exit()
    return staged


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a variant of :func:`stage_columnar` whose tables are deleted when the context exits.

    Within the context, Spark also cleans up each step's shuffle files once the step is written, so a multi-step job
    only needs enough disk space for its largest shuffle.
    """
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    scratch_name = f"scratch-{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda rows: _write_and_reload(
            rows, f"{checkpoint_dir.path}/{scratch_name}/{uuid.uuid4().hex}"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        checkpoint_dir.remove(scratch_name)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one created from a list, it starts no Python workers when read."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema) if records else [], schema
    )
