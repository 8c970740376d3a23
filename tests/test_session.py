"""Shared-folder lookup: the session's setting wins; a private folder only when unset."""

import pytest

from tidewater import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.dir, self.master = None, master

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path + "/ctx"


class _Session:
    def __init__(self, value, master="local[2]"):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    assert session.shared_root(_Session("hdfs://shared/ckpt/")) == "hdfs://shared/ckpt"


def test_private_folder_when_unset():
    s = _Session(None)
    first = session.shared_root(s)
    assert first.startswith("file:") and session.shared_root(s) == first
    assert session.new_run_dir(s, "job").startswith(first + "/job-")


def test_cluster_must_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(_Session(None, "spark://cluster:7077"))
