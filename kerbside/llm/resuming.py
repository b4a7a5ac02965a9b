"""Run pipeline stages with checkpoints, so that a later application can resume an interrupted run.

Each stage attempt writes to a new directory. Once the write completes, a marker file pointing to it is published in
the directory for the stage's input. A run follows the existing markers and computes the remaining stages, so partial
output is never read, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.files import Folder

NamedStage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_resumably(
    spark: SparkSession, stages: Sequence[NamedStage], data_dir: str, work_dir: str
) -> dict[str, str]:
    """Apply the stages to ``documents.parquet`` in ``data_dir``, and return the folder of each one's result.

    A result in ``work_dir`` is used again if the input files and the names of all stages up to it are the same; so
    rename a stage whose code or settings have changed. A ``work_dir`` has one run at a time.
    """
    source_path = f"{data_dir}/documents.parquet"
    output_paths = {}
    docs = spark.read.parquet(source_path)
    checkpoint = root = Folder(
        spark, f"{work_dir}/input-{_fingerprint_files(spark, source_path)}"
    )
    for name, stage in stages:
        if not checkpoint.has(marker := f"_next-{name}"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(f"{root.path}/{attempt_dir}")
            checkpoint.publish_text(marker, attempt_dir)
        checkpoint = Folder(spark, f"{root.path}/{checkpoint.read_text(marker)}")
        docs, output_paths[name] = spark.read.parquet(checkpoint.path), checkpoint.path
    return output_paths


def _fingerprint_files(spark: SparkSession, table_path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
