"""Read the input tables of a data folder with declared schemas.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).  Reading with a
declared schema, instead of trusting what the files say, makes a changed upstream type fail the
read at once rather than surface as a wrong join or a silent cast further down.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyline import schemas


class SchemaMismatch(ValueError):
    """Raised when a table's stored schema differs from the declared one."""


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected {declared.simpleString()}, got {df.schema.simpleString()}")
    return df


def read_declared(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Read a Parquet dataset, verifying its footer schema against ``declared``."""
    return check_schema(spark.read.parquet(path), declared, name)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (name, length, modification time).

    Two calls give the same digest exactly when no file was added, removed or rewritten, so
    tables derived from the inputs can be reused while it holds.  Only the file listing is
    read, never the data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            entries.append(f"{path}|missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


class InputTables:
    """The raw tables of one data folder, each read lazily with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def fingerprint(self, *names: str) -> str:
        """Digest of the files of the named input tables (see ``input_fingerprint``)."""
        return input_fingerprint(self.spark, [self.path(n) for n in names])

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, declared: T.StructType) -> DataFrame:
        return read_declared(self.spark, self.path(name), declared, name)

    def web_events(self) -> DataFrame:
        return self._read("web_events", schemas.WEB_EVENTS)

    def opportunities(self) -> DataFrame:
        return self._read("opportunities", schemas.OPPORTUNITIES)

    def opportunity_changes(self) -> DataFrame:
        return self._read("opportunity_changes", schemas.OPPORTUNITY_CHANGES)

    def true_bookings(self) -> DataFrame:
        return self._read("true_bookings", schemas.TRUE_BOOKINGS)

    def properties(self) -> DataFrame:
        return self._read("properties", schemas.PROPERTIES)
