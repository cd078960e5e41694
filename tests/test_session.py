from __future__ import annotations

import os

import pytest

from tidepool import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master, self.applicationId, self.dir = master, f"app-{master}", None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in with only what shared_dir reads."""

    def __init__(self, master, values=None):
        self.conf, self.sparkContext = _Conf(values or {}), _Context(master)


def test_shared_dir_prefers_the_cluster_setting():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/"})
    assert session.shared_dir(s) == "hdfs://nn/shared"
    assert s.sparkContext.dir == "hdfs://nn/shared/"


def test_shared_dir_local_fallback_is_stable():
    s = _Session("local[2]")
    first = session.shared_dir(s)
    assert os.path.isdir(first) and session.shared_dir(s) == first


def test_shared_dir_refuses_machine_local_folder_on_a_cluster():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session("yarn"))


def test_run_dirs_are_new_each_time():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "s3a://bucket/shared"})
    a, b = session.run_dir(s, "job"), session.run_dir(s, "job")
    assert a != b and a.startswith("s3a://bucket/shared/job/run-")
