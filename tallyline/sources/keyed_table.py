"""A stored table cut into parts by a hash of its key, so that an update rewrites only the parts it touches.

Each part lives in the folder of the update that wrote it last.  The list of these folders is written
after the parts themselves: until then the table is as it was, and an update that stops half way is
simply done again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.sources.store import TableStore


class KeyedTable:
    """Table ``name`` in ``store``; ``parts`` is the number of parts if the table is new.

    More parts let a small update rewrite less of a large table, and cost more files.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType, key: str, parts: int = 16):
        self.store, self.name, self.schema, self.key = store, name, schema, key
        self.new_folders = (None,) * parts

    def exists(self) -> bool:
        return self.store.exists(f"{self.name}/folders")

    def _folders(self) -> tuple[str | None, ...]:
        return tuple(self.store.read(f"{self.name}/folders").first()["folders"]) if self.exists() else self.new_folders

    def _part(self, folders: tuple[str | None, ...]) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(len(folders))).cast("int")

    def read(self, parts: set[int] | None = None) -> DataFrame:
        """The given parts, or all of the table."""
        held: dict[str, list[int]] = {}
        for part, folder in enumerate(self._folders()):
            if folder is not None and (parts is None or part in parts):
                held.setdefault(folder, []).append(part)
        stored = T.StructType([*self.schema.fields, T.StructField("part", T.IntegerType())])
        rows = self.store.spark.createDataFrame([], self.schema)
        for folder, wanted in held.items():
            rows = rows.unionByName(self.store.spark.read.schema(stored).parquet(folder).where(F.col("part").isin(wanted)).drop("part"))
        return rows

    def merge(self, arrived: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Add rows, and keep of old and new ones what ``merged`` returns; returns the table.

        ``merged`` gets all rows of the touched keys' parts and must treat each key by itself.
        """
        folders = self._folders()
        touched = {row[0] for row in arrived.select(self._part(folders)).distinct().collect()}  # at most one row per part
        if touched:
            rows = merged(self.read(touched).unionByName(arrived.select(*self.schema.fieldNames())))
            dealt = rows.withColumn("part", self._part(folders)).hint("rebalance", "part")
            folder = self.store.write_version(dealt, f"{self.name}/rows", ["part"])
            now = [folder if part in touched else old for part, old in enumerate(folders)]
            self.store.write_version(self.store.spark.createDataFrame([(now,)], "folders array<string>").coalesce(1), f"{self.name}/folders")
        return self.read()
