"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyline.sources.store import TableStore


class BatchLog:
    """One committed table per micro-batch id under ``prefix``; reads return their union.

    Writing batch ``n`` again (a replay) supersedes the earlier version of batch ``n``.
    """

    def __init__(self, store: TableStore, prefix: str):
        self.store = store
        self.prefix = prefix

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> DataFrame:
        return self.store.write(df, f"{self.prefix}/b{batch_id:012d}", partition_by=partition_by)

    def paths(self) -> list[str]:
        return [self.store.latest_path(name) for name in self.store.child_tables(self.prefix)]

    def read_all(self, schema: T.StructType) -> DataFrame:
        paths = self.paths()
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir``, oldest first, a few files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str,
                        name: str) -> None:
    """Process everything available now in micro-batches through ``handle``, then stop.

    The checkpoint records which files each batch took; a restart resumes after the last
    committed batch.
    """
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
