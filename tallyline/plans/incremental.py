"""Keep the reconciliation table current by reprocessing only the keys each arrival batch touches.

Inputs arrive in batches: web rows by ``ingested_at``, CRM changes by ``synced_at``; the CRM
snapshot belongs to the first batch.  For each batch the job

1. stages the batch's web purchases as that batch's own table;
2. folds the batch's CRM changes into the stored record state (deletions kept as tombstones);
3. collects the touched keys: keys of the new web rows, and the old and the new confirmation
   number of every changed CRM record (also of deleted or cancelled ones);
4. recomputes the reconciliation rows of exactly those keys from all staged web rows and the
   current CRM state;
5. records how far each input has been read and which folders now make up each table.

CRM state and reconciliation are cut into parts by a hash of their key, and a batch writes only
the parts it touches, into new folders.  Nothing counts until step 5, so a batch that stops
earlier has changed nothing and is done again from the same state.  Replaying a finished batch
replaces its staged rows, finds the same current records, and gives the same table.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import schemas
from tallyline.operators import crm_history, staging
from tallyline.operators.reconcile import reconcile
from tallyline.sources.store import TableStore

log = logging.getLogger(__name__)

PROGRESS = "progress"
PROGRESS_SCHEMA = ("batch int, web_through long, crm_through long, web array<string>, records array<string>, "
                   "matches array<string>")
CRM_STATE = T.StructType(
    list(schemas.OPPORTUNITIES.fields)
    + [T.StructField("_from_changes", T.IntegerType()), T.StructField("change_id", T.LongType()),
       T.StructField("is_deleted", T.BooleanType())]
)


@dataclass(frozen=True)
class Progress:
    """The last finished batch, the arrivals read so far, and the folders of the tables.

    Arrivals are microseconds since the epoch.  ``web`` has one folder per batch; ``records`` and
    ``matches`` have one per part, or None for a part never written.
    """

    batch: int = -1
    web_through: int | None = None
    crm_through: int | None = None
    web: tuple[str, ...] = ()
    records: tuple[str | None, ...] = ()
    matches: tuple[str | None, ...] = ()


@dataclass(frozen=True)
class Batch:
    """Web rows and CRM changes that arrived after one instant and up to another.

    No lower bound takes everything from the start, rows without an arrival time included.
    """

    index: int
    web_after: int | None
    web_through: int | None
    crm_after: int | None
    crm_through: int | None


def _arrived(column: str, after: int | None, through: int | None) -> Column:
    arrival = F.col(column)
    if after is None:
        return arrival.isNull() if through is None else arrival.isNull() | (arrival <= F.timestamp_micros(F.lit(through)))
    return (arrival > F.timestamp_micros(F.lit(after))) & (arrival <= F.timestamp_micros(F.lit(through)))


def arrival_batches(web_events: DataFrame, changes: DataFrame, interval: dt.timedelta,
                    done: Progress = Progress()) -> list[Batch]:
    """Consecutive arrival windows of ``interval`` over all that arrived after ``done``.

    A batch ends at the last arrival that is there, not at the planned end of its window, so rows
    that arrive later in the same window are read by the next run.
    """
    def span(rows: DataFrame, column: str, after: int | None) -> tuple[int | None, int | None]:
        new = rows if after is None else rows.where(F.col(column) > F.timestamp_micros(F.lit(after)))
        return tuple(new.agg(F.min(F.unix_micros(column)), F.max(F.unix_micros(column))).first())

    (web_first, web_last), (crm_first, crm_last) = (
        span(web_events, "ingested_at", done.web_through), span(changes, "synced_at", done.crm_through))
    batches, index, web, crm = [], done.batch + 1, done.web_through, done.crm_through
    if web_first is None and crm_first is None:
        return [Batch(index, web, web, crm, crm)] if index == 0 else []
    last = max(x for x in (web_last, crm_last) if x is not None)
    end = min(x for x in (web_first, crm_first) if x is not None)
    while not batches or end < last:
        end += interval // dt.timedelta(microseconds=1)
        batch = Batch(index, web, web if web_last is None else min(web_last, end),
                      crm, crm if crm_last is None else min(crm_last, end))
        batches.append(batch)
        index, web, crm = index + 1, batch.web_through, batch.crm_through
    return batches


class IncrementalReconciliation:
    """Apply arrival batches to the reconciliation tables kept in ``store``.

    ``parts`` is the number of parts of a new store's tables; an existing store keeps its own.
    More parts let a small batch rewrite less of a large table, and cost more files.
    """

    def __init__(self, spark: SparkSession, store: TableStore, parts: int = 16):
        self.spark = spark
        self.store = store
        self.parts = parts

    # -- state ---------------------------------------------------------------------------------
    def progress(self) -> Progress:
        path = self.store.latest_path(PROGRESS)
        if path is None:
            return Progress(records=(None,) * self.parts, matches=(None,) * self.parts)
        row = self.spark.read.schema(PROGRESS_SCHEMA).parquet(path).first().asDict()
        return Progress(**{name: tuple(value) if isinstance(value, list) else value for name, value in row.items()})

    def _read(self, folders: tuple[str | None, ...], schema: T.StructType, parts: set[int] | None = None) -> DataFrame:
        """The given parts (or all) of a table from the folders that hold them now."""
        held: dict[str, list[int]] = {}
        for part, folder in enumerate(folders):
            if folder is not None and (parts is None or part in parts):
                held.setdefault(folder, []).append(part)
        if not held:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
        return reduce(DataFrame.unionByName, (
            self.spark.read.schema(stored).parquet(folder).where(F.col("part").isin(wanted)).select(*schema.fieldNames())
            for folder, wanted in held.items()))

    def _replace(self, folders: tuple[str | None, ...], parts: set[int], rows: DataFrame, key: str,
                 name: str) -> tuple[str | None, ...]:
        """Write ``rows`` as the new content of ``parts``; returns where every part is now."""
        dealt = rows.withColumn("part", self._part(key, len(folders))).hint("rebalance", "part")
        folder = self.store.write_version(dealt, name, ["part"])
        return tuple(folder if part in parts else old for part, old in enumerate(folders))

    @staticmethod
    def _part(key: str, parts: int) -> Column:
        """The part of a key; rows without a key are in part 0."""
        return F.when(F.col(key).isNull(), 0).otherwise(F.pmod(F.xxhash64(key), F.lit(parts))).cast("int")

    def _parts_of(self, rows: DataFrame, key: str, parts: int) -> set[int]:
        return {row[0] for row in rows.select(self._part(key, parts)).distinct().collect()}  # at most ``parts`` numbers

    def reconciliation(self) -> DataFrame:
        return self._read(self.progress().matches, schemas.RECONCILIATION)

    # -- one batch -------------------------------------------------------------------------------
    def apply(self, batch: Batch, web_events: DataFrame, snapshot: DataFrame, changes: DataFrame) -> None:
        done = self.progress()

        # 1. stage this batch's web purchases
        arrived = web_events.where(_arrived("ingested_at", batch.web_after, batch.web_through))
        staged = staging.stage_web_purchases(arrived).select(*schemas.STAGED_WEB_PURCHASES.fieldNames())
        folder = self.store.write_version(staged, f"web_batches/b{batch.index:06d}")
        web = (*done.web[:batch.index], folder, *done.web[batch.index + 1:])
        read_web = self.spark.read.schema(schemas.STAGED_WEB_PURCHASES).parquet

        # 2. fold this batch's CRM changes (and, in batch 0, the snapshot) into the record state
        new_changes = changes.where(_arrived("synced_at", batch.crm_after, batch.crm_through))
        edits = crm_history.candidates(snapshot if batch.index == 0 else snapshot.limit(0), new_changes)
        changed_parts = self._parts_of(edits, "opportunity_id", len(done.records))
        before = self._read(done.records, CRM_STATE, changed_parts)
        current = crm_history.latest_candidates(before.unionByName(edits))
        records = self._replace(done.records, changed_parts, current, "opportunity_id", "crm_state")

        # 3. touched keys: new web keys; old and new keys of changed records
        changed = edits.select(F.col("opportunity_id").alias("changed_id")).distinct()
        versions = before.unionByName(self._read(records, CRM_STATE, changed_parts))
        crm_keys = versions.join(changed, F.col("opportunity_id").eqNullSafe(F.col("changed_id")), "left_semi")
        touched = self.store.write(
            read_web(folder).select(F.col("transaction_id").alias("touched_key")).unionByName(
                crm_keys.select(F.col("confirmation_number").alias("touched_key"))).distinct(), "touched_keys")

        # 4. recompute the touched keys, and with part 0 all records without a key
        touched_parts = self._parts_of(touched, "touched_key", len(done.matches))
        live = crm_history.live_records(self._read(records, CRM_STATE))
        crm = live.join(touched, F.col("confirmation_number") == F.col("touched_key"), "left_semi")
        kept = self._read(done.matches, schemas.RECONCILIATION, touched_parts)
        kept_keys = kept.join(touched, F.col("transaction_id") == F.col("touched_key"), "left_anti")
        if 0 in touched_parts:
            crm = crm.unionByName(live.where(F.col("confirmation_number").isNull()))
            kept_keys = kept_keys.where(F.col("transaction_id").isNotNull())
        purchases = read_web(*web).join(touched, F.col("transaction_id") == F.col("touched_key"), "left_semi")
        rows = kept_keys.unionByName(reconcile(purchases, crm).select(*schemas.RECONCILIATION.fieldNames()))
        matches = self._replace(done.matches, touched_parts, rows, "transaction_id", "reconciliation")

        # 5. record the progress last: until then, nothing above counts
        now = replace(done, batch=max(done.batch, batch.index), web=web, records=records, matches=matches,
                      web_through=max((x for x in (done.web_through, batch.web_through) if x is not None), default=None),
                      crm_through=max((x for x in (done.crm_through, batch.crm_through) if x is not None), default=None))
        self.store.write_version(self.spark.createDataFrame([tuple(vars(now).values())], PROGRESS_SCHEMA), PROGRESS)
        log.info("incremental reconciliation: batch %d applied", batch.index)

    def run(self, web_events: DataFrame, snapshot: DataFrame, changes: DataFrame,
            interval: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
        """Apply every batch not yet processed (resuming after a stop) and return the stored table."""
        for batch in arrival_batches(web_events, changes, interval, self.progress()):
            self.apply(batch, web_events, snapshot, changes)
        return self.reconciliation()
