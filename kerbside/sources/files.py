"""Directory helpers for any Hadoop-compatible file system: HDFS, an object store or local disk."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_SETUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder that goes when Spark ends.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        existing_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or existing_dir
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="kerbside-")
            Folder(spark, checkpoint_dir).remove_on_exit()
        if existing_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A Hadoop FileSystem wrapper for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory does not exist."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another writer has published {self.path}/{name}")

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
