"""Point-in-time reconciliation: what a daily run at a cut-off would have built.

Web rows and CRM edits count from the instant at which they arrived, not from when they were made;
CRM state is rebuilt from the snapshot and the edits delivered by the cut-off.  Two cut-offs give the status
changes between two runs, the typical case being a late CRM record turning a web-only
booking into a match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.operators import staging
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.crm_history import CANDIDATES_SQL, current_state_sql_body, opportunities_delivered_by
from tallyline.operators.staging import STAGED_WEB_SQL, parsed_events_sql
from tallyline.operators.reconcile import reconcile, reconciliation_sql
from tallyline.plans.daily_run import default_store

ABSENT = "absent"


def arrived_by(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Web rows that had arrived in the export at ``cutoff`` (naive values are UTC)."""
    return events.where(F.col("ingested_at") <= C.instant_literal(cutoff))


def reconciliation_as_of(events: DataFrame, snapshot: DataFrame, changes: DataFrame,
                         cutoff: dt.datetime) -> DataFrame:
    """The 16-column reconciliation over the web rows and CRM state known at ``cutoff``.

    Both sides are stored first, because the match reads each of them several times.
    """
    store = default_store(events.sparkSession)
    staged = store.write(staging.stage_web_purchases(arrived_by(events, cutoff)), "as_of/web_purchases")
    return reconcile(staged, store.write(opportunities_delivered_by(snapshot, changes, cutoff), "as_of/opportunities"))


def key_statuses(recon: DataFrame) -> DataFrame:
    """One status per non-NULL key: matched if any row matched, else web-only or CRM-only."""
    status = F.col("match_status")
    per_key = recon.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.max((status == F.lit(C.MATCHED)).cast("int")).alias("_m"),
        F.max((status == F.lit(C.WEB_ONLY)).cast("int")).alias("_w"),
        F.max((status == F.lit(C.CRM_ONLY)).cast("int")).alias("_c"),
    )
    return per_key.select(
        "transaction_id",
        F.when(F.col("_m") == 1, F.lit(C.MATCHED))
        .when(F.col("_w") == 1, F.lit(C.WEB_ONLY))
        .when(F.col("_c") == 1, F.lit(C.CRM_ONLY))
        .otherwise(F.lit(ABSENT))
        .alias("status"),
    )


def status_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Keys per (status in the earlier run, status in the later run), absent keys included."""
    a = key_statuses(earlier).withColumnRenamed("status", "status_t1")
    b = key_statuses(later).withColumnRenamed("status", "status_t2")
    both = a.join(b, "transaction_id", "full_outer").select(
        F.coalesce(F.col("status_t1"), F.lit(ABSENT)).alias("status_t1"),
        F.coalesce(F.col("status_t2"), F.lit(ABSENT)).alias("status_t2"),
    )
    return both.groupBy("status_t1", "status_t2").agg(F.count(F.lit(1)).alias("keys")).orderBy(
        F.desc("keys"), "status_t1", "status_t2"
    )


# --- DuckDB reference statements -------------------------------------------------------------
def reconciliation_as_of_sql(cutoff: dt.datetime) -> str:
    """Reference statement of ``reconciliation_as_of`` at a UTC cut-off."""
    return with_ctes(*_as_of_ctes(cutoff, "run"), body="SELECT * FROM recon_run")


def _as_of_ctes(cutoff: dt.datetime, tag: str) -> list[str]:
    wall = cutoff.replace(tzinfo=None) if cutoff.tzinfo is None else cutoff.astimezone(dt.timezone.utc).replace(tzinfo=None)
    literal = wall.strftime("%Y-%m-%d %H:%M:%S")
    arrived = f"arrived_{tag} AS (SELECT * FROM web_events WHERE ingested_at <= TIMESTAMPTZ '{literal}+00:00')"
    delivered = CANDIDATES_SQL.replace("candidates AS (", f"candidates_{tag} AS (", 1).replace(
        "FROM opportunities\n", f"FROM opportunities WHERE last_modified_date <= TIMESTAMP '{literal}'\n").replace(
        "FROM opportunity_changes\n", f"FROM opportunity_changes WHERE synced_at <= TIMESTAMPTZ '{literal}+00:00'\n")
    crm = f"crm_{tag} AS ({current_state_sql_body().replace('FROM candidates', f'FROM candidates_{tag}')})"
    parsed = parsed_events_sql(f"arrived_{tag}").replace("parsed_events AS (", f"parsed_{tag} AS (", 1)
    staged = STAGED_WEB_SQL.replace("staged_web AS (", f"staged_{tag} AS (", 1).replace(
        "FROM parsed_events WHERE", f"FROM parsed_{tag} WHERE")
    recon = reconciliation_sql(f"crm_{tag}").replace("recon AS (", f"recon_{tag} AS (", 1).replace(
        "FROM staged_web WHERE", f"FROM staged_{tag} WHERE")
    return [arrived, delivered, crm, parsed, staged, recon]


def status_changes_sql(earlier: dt.datetime, later: dt.datetime) -> str:
    """Reference statement of ``status_changes`` between two cut-offs."""
    statuses = """SELECT transaction_id,
      CASE WHEN bool_or(match_status = 'matched') THEN 'matched'
           WHEN bool_or(match_status = 'ga4_only') THEN 'ga4_only'
           WHEN bool_or(match_status = 'sf_only') THEN 'sf_only' ELSE 'absent' END AS status
    FROM {recon} WHERE transaction_id IS NOT NULL GROUP BY transaction_id"""
    body = f"""SELECT coalesce(a.status, 'absent') AS status_t1, coalesce(b.status, 'absent') AS status_t2,
  count(*) AS keys
FROM ({statuses.format(recon="recon_t1")}) a
FULL OUTER JOIN ({statuses.format(recon="recon_t2")}) b ON a.transaction_id = b.transaction_id
GROUP BY 1, 2"""
    return with_ctes(*_as_of_ctes(earlier, "t1"), *_as_of_ctes(later, "t2"), body=body)
