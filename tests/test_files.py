from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from kerbside.operators.staging import scratch_tables
from kerbside.sources.files import Folder, get_checkpoint_dir
from kerbside.sources.warehouse import SILVER, Warehouse


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_is_read_from_session_config():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first"


def test_warehouse_without_writes_does_not_require_checkpoint_dir():
    assert not Warehouse(mock_cluster_session({})).has(SILVER, "taxi_availability")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as stage:
        staged_df = stage(spark.range(3))
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3
    assert files
    assert not any(file.exists() for file in files)
