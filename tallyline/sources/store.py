"""A folder of named tables whose writes become visible all at once.

Every write of a table lands in a fresh version folder.  Spark's file committer creates the
``_SUCCESS`` marker only after every task of the job has committed, so a version without the
marker is an interrupted write and is never read.  Readers take the newest committed version.
A rerun after a stop therefore leaves each table equal to a clean run, and no reader ever sees
a half-written table.  Old versions are kept; pruning them is left to the folder's retention
policy, since this library only removes what it wrote in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class TableStore:
    """Named, versioned Parquet tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system access through Hadoop, so any cluster file system works ----------------
    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        """Version folders of ``name`` that carry the commit marker, oldest first."""
        fs, hpath = self._fs_and_path(self.table_dir(name))
        if not fs.exists(hpath):
            return []
        versions = []
        for status in fs.listStatus(hpath):
            if not status.isDirectory():
                continue
            child = status.getPath()
            marker = child.suffix("/" + SUCCESS_MARKER)
            if fs.exists(marker):
                versions.append(child.getName())
        return sorted(versions)

    def latest_path(self, name: str) -> str | None:
        """Newest committed version of ``name``; checks versions newest first, so usually one."""
        fs, hpath = self._fs_and_path(self.table_dir(name))
        if not fs.exists(hpath):
            return None
        children = sorted(
            (s.getPath() for s in fs.listStatus(hpath) if s.isDirectory()), key=lambda p: p.getName(), reverse=True
        )
        for child in children:
            if fs.exists(child.suffix("/" + SUCCESS_MARKER)):
                return child.toString()
        return None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def new_version_path(self, name: str) -> str:
        """A fresh, never used folder for the next version of ``name``."""
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        return f"{self.table_dir(name)}/{version}"

    def write_version(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name`` and return that version's folder."""
        path = self.new_version_path(name)
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
        return path

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return that version read back."""
        path = self.write_version(df, name, partition_by)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def child_tables(self, prefix: str) -> list[str]:
        """Names of the tables directly under ``prefix`` that have a committed version."""
        fs, hpath = self._fs_and_path(self.table_dir(prefix))
        if not fs.exists(hpath):
            return []
        names = []
        for status in fs.listStatus(hpath):
            if status.isDirectory():
                name = f"{prefix}/{status.getPath().getName()}"
                if self.exists(name):
                    names.append(name)
        return sorted(names)

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)
