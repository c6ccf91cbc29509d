"""Stage web purchase events continuously as export files arrive, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline import schemas
from tallyline.operators import staging
from tallyline.sources.store import TableStore
from tallyline.streaming.common import BatchLog, file_stream, run_until_caught_up


class WebStagingStream:
    """Staged purchases and quarantined rows, written per micro-batch."""

    def __init__(self, spark: SparkSession, store: TableStore, prefix: str = "stream/web_staging"):
        self.spark = spark
        self.staged_log = BatchLog(store, f"{prefix}/staged")
        self.quarantine_log = BatchLog(store, f"{prefix}/quarantine")
        self.checkpoint = f"{store.root}/{prefix}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the micro-batch once, then write its staged and its quarantined rows."""
        marked = staging.stage_and_quarantine(batch).persist()
        try:
            self.staged_log.write(staging.staged_rows(marked), batch_id)
            self.quarantine_log.write(staging.quarantined_rows(marked), batch_id)
        finally:
            marked.unpersist()

    def run(self, source_dir: str, files_per_batch: int = 1) -> None:
        events = file_stream(self.spark, source_dir, schemas.WEB_EVENTS, files_per_batch)
        run_until_caught_up(events, self.handle, self.checkpoint, "stage_web_purchases")

    def staged(self) -> DataFrame:
        return self.staged_log.read_all(schemas.STAGED_WEB_PURCHASES)

    def quarantine(self) -> DataFrame:
        return self.quarantine_log.read_all(schemas.WEB_EVENTS)


def stream_stage_web_purchases(spark: SparkSession, source_dir: str, store: TableStore, files_per_batch: int = 1) -> DataFrame:
    """Stage everything that has arrived in ``source_dir`` and return the staged table."""
    job = WebStagingStream(spark, store)
    job.run(source_dir, files_per_batch)
    return job.staged()
