"""CRM record state from a snapshot plus a change feed.

Each record's current state is the candidate with the greatest ``last_modified_date``; ties go
to change rows over snapshot rows, then to the greatest ``change_id``.  It is picked with
``max_by`` over that ordering, an aggregate with a map-side partial step, so a record with a
very long edit history is reduced before the shuffle instead of being sorted in one task.
Delivery order plays no part: an older edit delivered late never wins over a newer one, and
a change delivered twice is the same candidate twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import schemas
from tallyline.functions import columns as C
from tallyline.functions.sqltext import with_ctes

RECORD_COLUMNS = [f.name for f in schemas.OPPORTUNITIES.fields]
_LOWEST_CHANGE_ID = -(2**63)


def candidates(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot and change rows in one layout with their precedence columns."""
    snap = snapshot.select(
        *RECORD_COLUMNS,
        F.lit(0).alias("_from_changes"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(False).alias("is_deleted"),
    )
    feed = changes.select(*RECORD_COLUMNS, F.lit(1).alias("_from_changes"), "change_id", "is_deleted")
    return snap.unionByName(feed)


def precedence() -> Column:
    """Ordering of candidates of one record: later edit, then change over snapshot, then change id."""
    return F.struct(
        F.col("last_modified_date"),
        F.col("_from_changes"),
        F.coalesce(F.col("change_id"), F.lit(_LOWEST_CHANGE_ID)),
    )


CANDIDATE_COLUMNS = RECORD_COLUMNS + ["_from_changes", "change_id", "is_deleted"]
#: Stored record state: the current candidate of each record with what decides between candidates.
RECORD_STATE = T.StructType([*schemas.OPPORTUNITIES.fields, T.StructField("_from_changes", T.IntegerType()),
                             T.StructField("change_id", T.LongType()), T.StructField("is_deleted", T.BooleanType())])


def latest_candidates(cands: DataFrame) -> DataFrame:
    """The winning candidate of each record, deletions included, with its precedence columns.

    Kept as state by incremental jobs: a deletion stays as a tombstone, so an older edit
    delivered after it cannot bring the record back.
    """
    payload = F.struct(*CANDIDATE_COLUMNS)
    latest = cands.groupBy("opportunity_id").agg(F.max_by(payload, precedence()).alias("_cur"))
    return latest.select(*[F.col(f"_cur.{c}").alias(c) for c in CANDIDATE_COLUMNS])


def live_records(latest: DataFrame) -> DataFrame:
    """Records of a ``latest_candidates`` result that are not deleted, with the 14 record columns."""
    return latest.where(~F.col("is_deleted")).select(*RECORD_COLUMNS)


def current_state(cands: DataFrame) -> DataFrame:
    """One row per record that is not deleted in its current candidate, with the 14 record columns."""
    return live_records(latest_candidates(cands))


def apply_opportunity_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Current CRM records after applying the change feed to the snapshot; deletions removed."""
    return current_state(candidates(snapshot, changes))


def opportunities_as_of(snapshot: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """CRM records as they stood at naive instant ``as_of`` (edits after it are ignored)."""
    cutoff = C.utc_wall_time_literal(as_of)
    cands = candidates(snapshot, changes).where(F.col("last_modified_date") <= cutoff)
    return current_state(cands)


def opportunities_delivered_by(snapshot: DataFrame, changes: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """CRM records as a run at ``cutoff`` knew them: edits delivered later have no effect, whenever they were made.

    The snapshot has no delivery time; its rows count from their last edit on.
    """
    known = snapshot.where(F.col("last_modified_date") <= C.utc_wall_time_literal(cutoff))
    return apply_opportunity_changes(known, changes.where(F.col("synced_at") <= C.instant_literal(cutoff)))


def opportunity_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each record with its validity period; a deletion ends the version before it.

    Of rows edited at the same instant the one with the highest ``precedence`` is the version, and
    the same change applied twice is the same version.  The rows with ``valid_from <= T`` and
    ``valid_to`` NULL or after ``T`` are the records as they stood at ``T``.
    """
    versions = candidates(snapshot, changes).groupBy("opportunity_id", "last_modified_date").agg(
        F.max_by(F.struct(*CANDIDATE_COLUMNS), precedence()).alias("_version"))
    following = Window.partitionBy("opportunity_id").orderBy("last_modified_date")
    periods = versions.withColumn("valid_to", F.lead("last_modified_date").over(following)).where(~F.col("_version.is_deleted"))
    copied = [c for c in RECORD_COLUMNS if c != "last_modified_date"]
    return periods.select(*[f"_version.{c}" for c in copied], F.col("last_modified_date").alias("valid_from"), "valid_to")


def stage_transitions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Count of stage moves (from, to) between consecutive versions of each record.

    Identical repeated rows count once.  NULL is a stage value of its own, and case matters.
    """
    versions = candidates(snapshot, changes).distinct()
    order = Window.partitionBy("opportunity_id").orderBy(
        "last_modified_date", "_from_changes", F.coalesce(F.col("change_id"), F.lit(_LOWEST_CHANGE_ID))
    )
    moves = versions.select(
        F.lag("stage_name").over(order).alias("from_stage"),
        F.col("stage_name").alias("to_stage"),
        F.row_number().over(order).alias("_n"),
    )
    changed = moves.where((F.col("_n") > 1) & ~F.col("from_stage").eqNullSafe(F.col("to_stage")))
    return changed.groupBy("from_stage", "to_stage").agg(F.count(F.lit(1)).alias("transitions")).orderBy(
        F.desc("transitions"), "from_stage", "to_stage"
    )


# --- DuckDB reference statements -------------------------------------------------------------
CANDIDATES_SQL = """candidates AS (
  SELECT DISTINCT * FROM (
    SELECT opportunity_id, confirmation_number, created_date, property_name, check_in_date, check_out_date,
      nights, amount, stage_name, booking_source, gclid__c, utm_source__c, utm_campaign__c, last_modified_date,
      0 AS from_changes, NULL::BIGINT AS change_id, false AS is_deleted FROM opportunities
    UNION ALL
    SELECT opportunity_id, confirmation_number, created_date, property_name, check_in_date, check_out_date,
      nights, amount, stage_name, booking_source, gclid__c, utm_source__c, utm_campaign__c, last_modified_date,
      1, change_id, is_deleted FROM opportunity_changes
  )
)"""


def current_state_sql_body(as_of_literal: str | None = None) -> str:
    """Current record per id among the candidates (optionally only edits at or before a cut-off)."""
    cutoff = f"WHERE last_modified_date <= TIMESTAMP '{as_of_literal}'" if as_of_literal else ""
    return f"""SELECT opportunity_id, confirmation_number, created_date, property_name, check_in_date,
  check_out_date, nights, amount, stage_name, booking_source, gclid__c, utm_source__c, utm_campaign__c,
  last_modified_date
FROM (SELECT * FROM candidates {cutoff}
      QUALIFY row_number() OVER (PARTITION BY opportunity_id
        ORDER BY last_modified_date DESC, from_changes DESC, change_id DESC NULLS LAST) = 1)
WHERE NOT is_deleted"""


STAGE_TRANSITIONS_SQL_BODY = """SELECT from_stage, to_stage, count(*) AS transitions FROM (
  SELECT lag(stage_name) OVER w AS from_stage, stage_name AS to_stage, row_number() OVER w AS n
  FROM candidates
  WINDOW w AS (PARTITION BY opportunity_id ORDER BY last_modified_date, from_changes, change_id NULLS FIRST)
) WHERE n > 1 AND from_stage IS DISTINCT FROM to_stage GROUP BY from_stage, to_stage"""

OPPORTUNITY_HISTORY_SQL = with_ctes(CANDIDATES_SQL, body="""SELECT * EXCLUDE (last_modified_date, from_changes, change_id, is_deleted, next),
  last_modified_date AS valid_from, next AS valid_to
FROM (SELECT *, lead(last_modified_date) OVER (PARTITION BY opportunity_id ORDER BY last_modified_date) AS next
      FROM (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY opportunity_id, last_modified_date
              ORDER BY from_changes DESC, change_id DESC NULLS LAST) = 1))
WHERE NOT is_deleted""")
APPLY_OPPORTUNITY_CHANGES_SQL = with_ctes(CANDIDATES_SQL, body=current_state_sql_body())
STAGE_TRANSITIONS_SQL = with_ctes(CANDIDATES_SQL, body=STAGE_TRANSITIONS_SQL_BODY)


def opportunities_as_of_sql(as_of_literal: str) -> str:
    """Reference statement of the CRM state at a naive instant given as ``YYYY-MM-DD HH:MM:SS``."""
    return with_ctes(CANDIDATES_SQL, body=current_state_sql_body(as_of_literal))
