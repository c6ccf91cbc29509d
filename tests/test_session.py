"""The shared working folder comes from the session, with a local fallback for tests."""

from __future__ import annotations

import pytest

from tallyline.session import workspace_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master="local[4]"):
        self.master = master
        self.checkpoint_dirs = []

    def setCheckpointDir(self, folder):
        self.checkpoint_dirs.append(folder)

    def getCheckpointDir(self):
        return self.checkpoint_dirs[-1] if self.checkpoint_dirs else None


class _Session:
    """A stand-in session exposing only what ``workspace_dir`` reads."""

    def __init__(self, value):
        self.conf = _Conf(value)
        self.sparkContext = _Context()


def test_named_folder_is_used_as_is():
    session = _Session("hdfs://cluster/shared/checkpoints/")
    assert workspace_dir(session) == "hdfs://cluster/shared/checkpoints"
    assert session.sparkContext.checkpoint_dirs == []


def test_unnamed_folder_falls_back_once_per_session():
    session = _Session(None)
    first = workspace_dir(session)
    assert workspace_dir(session) == first
    assert session.sparkContext.checkpoint_dirs == [first]


def test_folder_given_to_the_context_is_kept():
    session = _Session(None)
    session.sparkContext.setCheckpointDir("/shared/own")
    assert workspace_dir(session) == "/shared/own"
    assert session.sparkContext.checkpoint_dirs == ["/shared/own"]


def test_cluster_without_a_shared_folder_is_an_error():
    session = _Session(None)
    session.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace_dir(session)
