"""Mutable Parquet tables for streaming jobs, merges and incremental loads.

Spark's built-in overwrite is not atomic and cannot replace a table that the job is reading. ``VersionedTable`` and
``BatchLog`` work around this using plain directories. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kerbside.functions.clock import epoch_hours
from kerbside.session import run_concurrently
from kerbside.sources.files import Folder

# Partition column, holding either a date or hours since the epoch.
PERIOD_COLUMN = "period"
Periods = Collection[date | int | None]

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of versions retained. A reader must finish within this many commits of the version it opened.
_VERSIONS_KEPT = 10


def _partition_dir_name(period: date | int | None) -> str:
    return f"{PERIOD_COLUMN}={NULL_PARTITION if period is None else period}"


def _read(spark: SparkSession, schema: str, root: str, folders: list[str]) -> DataFrame:
    reader = (
        spark.read.schema(schema).option("basePath", root)
        if folders
        else spark.read.schema(schema)
    )
    return reader.parquet(*(f"{root}/{folder}" for folder in folders))


@dataclass
class Version:
    """Manifest of a table version: each partition's slots, the last committed batch ID and the writer's source tag."""

    number: int = 0
    commit: str = "none"
    batch: int = -1
    source: str = ""
    slots: dict[str, list[int]] = field(default_factory=dict)

    def folders(self, periods: Periods | None = None) -> set[str]:
        selected_partitions = (
            self.slots.keys()
            if periods is None
            else self.slots.keys() & map(_partition_dir_name, periods)
        )
        return {
            f"slot={slot}/{partition}"
            for partition in selected_partitions
            for slot in self.slots[partition]
        }


class VersionedTable:
    """A partitioned Parquet table with atomic commits.

    A commit writes the affected partitions to an unused slot directory, then publishes a manifest there that maps
    each partition to its slots. Other partitions are not rewritten, and an interrupted commit is never visible.
    A slot can be overwritten once none of the last ten versions references it, so storage stays bounded however
    often the writer restarts.

    Rows are partitioned by period: the date of the ``time`` column, or its hour if ``hourly``. Without ``time``
    the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str | None = None,
        hourly: bool = False,
    ) -> None:
        self.schema, self.time = schema, time
        self._spark = spark
        self._folder = Folder(spark, path)
        self._hourly = hourly

    @property
    def period(self) -> Column:
        return (
            epoch_hours(self.time)
            if self._hourly
            else expr(f"date({self.time or 'NULL'})")
        ).alias(PERIOD_COLUMN)

    def version(self) -> Version:
        """Return the current version. Its ``batch`` is -1 until the first batch is committed."""
        return next(iter(self._recent(1).values()), Version())

    def periods(self) -> list:
        """Return the table's non-null partition values in sorted order."""
        values = (
            name.partition("=")[2]
            for name in self.version().slots
            if name != _partition_dir_name(None)
        )
        return sorted(map(int if self._hourly else date.fromisoformat, values))

    def periods_in(self, df: DataFrame) -> list:
        """Return the distinct partition values for the rows in ``df``."""
        return [period for (period,) in df.select(self.period).distinct().collect()]

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        return self._read(self.version().folders(periods)).drop(PERIOD_COLUMN)

    def read_with_period(self) -> DataFrame:
        """Read the current version with its ``period`` column, which supports partition pruning."""
        return self._read(self.version().folders())

    def appended_since(self, base_version: Version) -> DataFrame:
        return self._read(self.version().folders() - base_version.folders()).drop(
            PERIOD_COLUMN
        )

    def files(self) -> DataFrame:
        """List the ``period`` and ``bytes`` of each current data file without reading its contents."""
        paths = [f"{self._folder.path}/{folder}" for folder in self.version().folders()]
        file_listing = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        period_sql = f"try_cast(regexp_extract(path, '/{PERIOD_COLUMN}=([^/]+)/[^/]+$') AS {self._period_type}) AS {PERIOD_COLUMN}"
        return file_listing.selectExpr(period_sql, "length AS bytes")

    def replace(
        self,
        df: DataFrame,
        periods: Periods | None = None,
        batch: int | None = None,
        source: str = "",
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``. Already committed batches are skipped."""
        self._commit(partial(self._fill_slot, df), periods, batch, source)

    def rewrite(self, max_files: Mapping[date | int | None, int]) -> None:
        """Compact each given partition into at most ``max_files[period]`` files, in a single commit.

        Each partition is written directly to its directory, so tasks stream rows without sorting them.
        """

        def write_partition(slot_path: str, period: date | int | None) -> None:
            df = self.read([period])
            df.repartition(max_files[period], *df.columns).write.parquet(
                f"{slot_path}/{_partition_dir_name(period)}"
            )

        def write_slot(slot_path: str) -> None:
            self._fill_slot(self.read([]).limit(0), slot_path)
            run_concurrently(
                self._spark,
                [partial(write_partition, slot_path, period) for period in max_files],
            )

        self._commit(write_slot, max_files, None, "")

    def _fill_slot(self, df: DataFrame, slot_path: str) -> None:
        writer = (
            df.select("*", self.period)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(PERIOD_COLUMN).parquet(slot_path)

    def _commit(
        self,
        write_slot: Callable[[str], None],
        periods: Periods | None,
        batch: int | None,
        source: str,
    ) -> None:
        recent_versions = self._recent(_VERSIONS_KEPT)
        current = next(iter(recent_versions.values()), Version())
        if batch is not None and batch <= current.batch:
            return
        used_slots = {
            slot
            for version in recent_versions.values()
            for slots in version.slots.values()
            for slot in slots
        }
        slot = next(
            slot
            for slot in count()
            if slot not in used_slots and slot not in recent_versions
        )
        write_slot(f"{self._folder.path}/slot={slot}")

        retained_partitions = (
            set()
            if periods is None
            else current.slots.keys() - map(_partition_dir_name, periods)
        )
        slots = {
            partition: current.slots[partition] for partition in retained_partitions
        }
        for partition in self._folder.names(f"slot={slot}/{PERIOD_COLUMN}=*"):
            slots.setdefault(partition, []).append(slot)
        if self.version().number != current.number:
            raise FileExistsError(f"another writer has changed {self._folder.path}")
        last_batch = current.batch if batch is None else batch
        version = Version(
            current.number + 1, uuid.uuid4().hex, last_batch, source, slots
        )
        self._folder.publish_text(
            f"slot={slot}/_version-{version.number:012d}-{slot}",
            json.dumps(asdict(version)),
        )

    def append(self, df: DataFrame, batch: int) -> None:
        self.replace(df, periods=[], batch=batch)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> Periods:
        """Merge staged ``updates`` into their partitions using ``merge_fn`` and return the affected partition values."""
        periods = self.periods_in(updates)
        if periods:
            self.replace(
                merge_fn(self.read(periods).unionByName(updates)), periods, batch
            )
        return periods

    @property
    def _period_type(self) -> str:
        return "bigint" if self._hourly else "date"

    def _read(self, folders: set[str]) -> DataFrame:
        schema = f"{self.schema}, slot int, {PERIOD_COLUMN} {self._period_type}"
        return _read(self._spark, schema, self._folder.path, sorted(folders)).drop(
            "slot"
        )

    def _recent(self, limit: int) -> dict[int, Version]:
        """Return up to ``limit`` versions, newest first, keyed by the slot containing their manifest."""
        manifest_names = self._folder.names("slot=*/_version-*")[::-1][:limit]
        manifests_by_slot = {
            int(name.rpartition("-")[2]): name for name in manifest_names
        }
        return {
            slot: Version(**json.loads(self._folder.read_text(f"slot={slot}/{name}")))
            for slot, name in manifests_by_slot.items()
        }


class BatchLog:
    """An append-only table partitioned by date and batch ID. Replaying a batch overwrites its partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, {PERIOD_COLUMN} date, batch bigint"
        self._time = time

    def append(self, df: DataFrame, batch: int) -> None:
        with_partition_cols = df.withColumns(
            {PERIOD_COLUMN: expr(f"date({self._time})"), "batch": lit(batch)}
        )
        writer = with_partition_cols.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(PERIOD_COLUMN, "batch").parquet(self._folder.path)

    def read_batch(self, batch: int) -> DataFrame:
        """Read one batch without listing the files of other batches."""
        pattern = f"{PERIOD_COLUMN}=*/batch={batch}"
        folders = [pattern] if self._folder.names(pattern) else []
        return _read(self._spark, self._schema, self._folder.path, folders).drop(
            PERIOD_COLUMN, "batch"
        )

    def read(self, days: Periods | None = None) -> DataFrame:
        """Read the log with its ``batch`` column, optionally limited to the given days."""
        existing_partitions = set(self._folder.names(f"{PERIOD_COLUMN}=*"))
        selected_partitions = (
            existing_partitions
            if days is None
            else existing_partitions.intersection(map(_partition_dir_name, days))
        )
        return _read(
            self._spark, self._schema, self._folder.path, sorted(selected_partitions)
        ).drop(PERIOD_COLUMN)
