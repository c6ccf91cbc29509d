"""Keep a stored table of current CRM records up to date with the change feed, at once or as a stream.

The stored state keeps each record's winning candidate with what decides between candidates, deletions
included.  Folding edits in takes the winner of state and edits, which depends on no order: an older
edit delivered late loses, and a re-delivered one changes nothing.  Only the parts of the table
that hold edited records are read and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline import schemas
from tallyline.operators import crm_history
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.store import TableStore
from tallyline.streaming.common import file_stream, run_until_caught_up

STATE = "stream/crm_state"


class CurrentOpportunities:
    """The stored current records of ``store``."""

    def __init__(self, spark: SparkSession, store: TableStore, name: str = STATE):
        self.state = KeyedTable(store, name, crm_history.RECORD_STATE, "opportunity_id")
        self.no_snapshot = spark.createDataFrame([], schemas.OPPORTUNITIES)
        self.no_changes = spark.createDataFrame([], schemas.OPPORTUNITY_CHANGES)

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Start from the snapshot, unless the table exists already."""
        if not self.state.exists():
            self.state.merge(crm_history.candidates(snapshot, self.no_changes), crm_history.latest_candidates)

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge the changes and return the current records, without deleted ones."""
        return crm_history.live_records(
            self.state.merge(crm_history.candidates(self.no_snapshot, changes), crm_history.latest_candidates))


class OpportunityUpsertStream:
    def __init__(self, spark: SparkSession, store: TableStore, state: str = STATE):
        self.spark = spark
        self.records = CurrentOpportunities(spark, store, state)
        self.checkpoint = f"{store.root}/{state}_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.records.apply(batch)

    def run(self, snapshot: DataFrame, changes_dir: str, files_per_batch: int = 1) -> DataFrame:
        self.records.load_snapshot(snapshot)
        changes = file_stream(self.spark, changes_dir, schemas.OPPORTUNITY_CHANGES, files_per_batch)
        run_until_caught_up(changes, self.handle, self.checkpoint, "opportunity_upserts")
        return self.current()

    def current(self) -> DataFrame:
        """Current records (deleted ones left out), 14 columns."""
        return crm_history.live_records(self.records.state.read())
