"""Storage for output tables, laid out as ``<root>/<layer>/<table>``.

A batch build writes plain Parquet. A stream stores its table versions and progress in the hidden ``_streamed``
subdirectory, and takes ownership of the table once it has caught up. The next batch build overwrites both, so a
table name always resolves to a single table, whichever job wrote it last.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.sources.files import Folder, get_checkpoint_dir
from kerbside.sources.live_tables import NULL_PARTITION, PERIOD_COLUMN, VersionedTable

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
EXPORTS = "exports"
LEARNED = "learned"
LIVE = "live"

# Date partition column for history tables.
DATE_COLUMN = "snapshot_date"

# Always overwrite the whole table and write a _SUCCESS marker, regardless of session defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_STREAMED_DIR = "_streamed"
_STREAM_OWNERSHIP_MARKER = f"{_STREAMED_DIR}/table.json"


class Warehouse:
    """Tables by layer and name. Without a root, they go to a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._root = root and root.rstrip("/")
        self._scratch_name = f"warehouse-{uuid.uuid4().hex}"

    @property
    def root(self) -> str:
        """The root directory, resolved lazily so that jobs that write nothing need no checkpoint directory."""
        self._root = (
            self._root or f"{get_checkpoint_dir(self.spark)}/{self._scratch_name}"
        )
        return self._root

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        return self._has_file(layer, name, "_SUCCESS") or self.is_streamed(layer, name)

    def is_streamed(self, layer: str, name: str) -> bool:
        return self._has_file(layer, name, _STREAM_OWNERSHIP_MARKER)

    def read(
        self, layer: str, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        if self.is_streamed(layer, name):
            df = self.streamed(layer, name).read_with_period()
            return (
                df.withColumnRenamed(PERIOD_COLUMN, DATE_COLUMN)
                if self._takeover(layer, name)["by_date"]
                else df.drop(PERIOD_COLUMN)
            )
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(layer, name))

    def write(
        self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
        writer.parquet(self.path(layer, name), partitionBy=list(partition_by) or None)
        return self.read(layer, name, df.schema).select(*df.columns)

    def stream_folder(self, layer: str, name: str) -> str:
        """Return the directory where a stream stores its table versions and progress."""
        return f"{self.path(layer, name)}/{_STREAMED_DIR}"

    def take_over(
        self, layer: str, name: str, table: VersionedTable, by_date: bool
    ) -> None:
        """Point ``name`` at the table in its :meth:`stream_folder`. If ``by_date``, reads include the date column."""
        if not self.is_streamed(layer, name):
            metadata_json = json.dumps(
                {"schema": table.schema, "time": table.time, "by_date": by_date}
            )
            Folder(self.spark, self.path(layer, name)).publish_text(
                _STREAM_OWNERSHIP_MARKER, metadata_json
            )

    def streamed(self, layer: str, name: str) -> VersionedTable:
        """Return the versioned table behind a stream-owned table name."""
        metadata = self._takeover(layer, name)
        return VersionedTable(
            self.spark,
            self.stream_folder(layer, name),
            metadata["schema"],
            metadata["time"],
        )

    def dates(self, layer: str, name: str) -> list[str]:
        """Return a history table's sorted partition dates without reading any data files."""
        if self.is_streamed(layer, name):
            return list(map(str, self.streamed(layer, name).periods()))
        values = (
            folder.partition("=")[2]
            for folder in Folder(self.spark, self.path(layer, name)).names(
                f"{DATE_COLUMN}=*"
            )
        )
        return [value for value in values if value != NULL_PARTITION]

    def register_views(self) -> list[str]:
        """Register the current snapshot of each silver and gold table as a temporary view and return the names."""
        folder = Folder(self.spark, self.root)
        tables = [
            (layer, name)
            for layer in (SILVER, GOLD)
            for name in folder.names(f"{layer}/*")
        ]
        committed_tables = [table for table in tables if self.has(*table)]
        for layer, name in committed_tables:
            self.read(layer, name).createOrReplaceTempView(name)
        return [name for _, name in committed_tables]

    def _takeover(self, layer: str, name: str) -> dict:
        return json.loads(
            Folder(self.spark, self.path(layer, name)).read_text(
                _STREAM_OWNERSHIP_MARKER
            )
        )

    def _has_file(self, layer: str, name: str, filename: str) -> bool:
        return bool(self._root) and Folder(self.spark, self.path(layer, name)).has(
            filename
        )
