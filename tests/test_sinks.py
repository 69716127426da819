"""Where jobs write: the shared checkpoint folder, and never a machine-local folder on a cluster."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import replace_table, run_folder, storage_root
from ledgerlens.streaming import store


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.checkpoint_dir = None

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master, checkpoint_dir=None):
        self.conf = _Conf(checkpoint_dir)
        self.sparkContext = _Context(master)


def test_uses_the_configured_shared_folder():
    assert storage_root(_Session("yarn", "hdfs://nn/shared/ckpt/")) == "hdfs://nn/shared/ckpt"


def test_cluster_without_a_shared_folder_refuses():
    with pytest.raises(RuntimeError):
        storage_root(_Session("spark://host:7077"))


def test_local_session_gets_a_folder_of_its_own():
    session = _Session("local[2]")
    root = storage_root(session)
    assert session.sparkContext.checkpoint_dir == root
    a, b = run_folder(session, "job"), run_folder(session, "job")
    assert a != b and a.startswith(root + "/ledgerlens/job/")


def test_a_failed_write_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert store.read_version(spark, path).count() == 3
    assert replace_table(spark.range(7), path).count() == store.read_version(spark, path).count() == 7
