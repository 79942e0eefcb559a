"""Tests for output folders and the shared directory."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from offblock.operators.keyed import sum_by
from offblock.runtime import new_scratch_path, get_shared_dir
from offblock.sources import outputs
from offblock.sources.outputs import OutputFolder
from tests.helpers import make_df


def counts(spark, **counts_by_key):
    return make_df(spark, "key string, n long", counts_by_key.items())


def test_writes_are_invisible_to_readers_until_published(spark, tmp_path):
    first_writer = OutputFolder(spark, tmp_path)
    first_writer.write("table", counts(spark, a=1))
    first_writer.write_document("note", {"order": ["z", "a"]})
    with pytest.raises(FileNotFoundError, match="No finished job"):
        OutputFolder(spark, tmp_path).read("table")
    first_writer.publish()

    second_writer = OutputFolder.replacing(spark, tmp_path)
    second_writer.write("table", counts(spark, b=2))
    reader = OutputFolder(spark, tmp_path)
    assert reader.read("table").collect() == [("a", 1)]
    assert reader.read_document("note") == {"order": ["z", "a"]}
    assert reader.superseded() == []

    second_writer.publish()
    reader = OutputFolder(spark, tmp_path)
    assert reader.read("table").collect() == [("b", 2)] and "note" not in reader
    assert reader.superseded() == [
        first_writer.locate("note"),
        *first_writer.table_paths("table"),
    ]
    assert all(Path(path).exists() for path in reader.superseded())


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    merge = partial(
        output.merge, "table", part=col("key"), combine=partial(sum_by, keys=["key"])
    )
    merge(counts(spark, a=1, b=2))
    unaffected_paths = output.table_paths("table", ["a"])

    assert merge(counts(spark, b=3, c=4)) == {"b", "c"}
    assert merge(counts(spark)) == set()
    assert dict(output.read("table").collect()) == {"a": 1, "b": 5, "c": 4}
    assert output.table_paths("table", ["a"]) == unaffected_paths


def test_append_compacts_fragmented_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "_MOST_PIECES", 2)
    output = OutputFolder(spark, tmp_path)
    for n in range(3):
        output.append("table", counts(spark, a=n), col("key"))
    assert len(output.table_paths("table")) == 1
    assert sorted(row.n for row in output.read("table").collect()) == [0, 1, 2]


def test_concurrent_writer_cannot_overwrite_published_version(spark, tmp_path):
    first_writer = OutputFolder(spark, tmp_path)
    second_writer = OutputFolder(spark, tmp_path)
    first_writer.publish("delivery")
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert OutputFolder(spark, tmp_path).has_taken_in("delivery")


def mock_cluster_session(checkpoint_dir):
    """A stand-in for a cluster's session, with the given ``spark.checkpoint.dir`` setting."""
    session = Mock()
    sc = session.sparkContext
    sc.master, sc.getCheckpointDir.return_value = "yarn", None
    sc.setCheckpointDir = partial(setattr, sc.getCheckpointDir, "return_value")
    session.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return session


def test_scratch_path_is_under_configured_shared_dir(spark):
    assert new_scratch_path(spark, "anything").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(mock_cluster_session("/shared"), "anything").startswith(
        "/shared/anything-"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))
