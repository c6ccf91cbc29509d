"""Match conformed web purchases with conformed CRM rows by exact transaction id.

The result is a full outer join: every (web row, CRM row) pair sharing a key, plus each row
without a partner once.  A single key can hold a large share of the rows (a
placeholder id, a test id, a resent purchase), and adaptive execution does not split skewed full
outer joins.  So the match is an inner join plus, from each side, the rows whose key the other
side lacks: both kinds of join can be split, for the price of a second shuffle of each side.  CRM
rows without a key can never match and bypass the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.staging import PARSED_EVENTS_SQL, STAGED_WEB_SQL, conform_events, conform_opportunities

WEB_COLUMNS = ["w_date", "w_micros", "w_key", "w_value", "w_gclid", "w_utm_source", "w_is_test"]
CRM_COLUMNS = [
    "c_date", "c_created", "c_key", "c_value", "c_property_name", "c_stage_name",
    "c_booking_source", "c_gclid", "c_check_in_date", "c_nights",
]


def _null_side(df: DataFrame, columns: list[str]) -> list:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.lit(None).cast(types[c]).alias(c) for c in columns]


def match_pairs(web: DataFrame, crm: DataFrame) -> DataFrame:
    """Rows of the full outer join of conformed sides, with both sides' columns."""
    keyed = crm.where(F.col("c_key").isNotNull())
    same_key = F.col("w_key") == F.col("c_key")
    matched = web.join(keyed, same_key, "inner").select(*WEB_COLUMNS, *CRM_COLUMNS)
    web_only = web.join(keyed.select("c_key").distinct(), same_key, "left_anti").select(
        *WEB_COLUMNS, *_null_side(crm, CRM_COLUMNS))
    crm_only = keyed.join(web.select("w_key").distinct(), same_key, "left_anti").unionByName(
        crm.where(F.col("c_key").isNull())).select(*_null_side(web, WEB_COLUMNS), *CRM_COLUMNS)
    return matched.unionByName(web_only).unionByName(crm_only)


def reconciliation_columns(pairs: DataFrame) -> DataFrame:
    """The 16-column reconciliation table from joined pairs."""
    w_key, c_key = F.col("w_key"), F.col("c_key")
    return pairs.select(
        F.coalesce(F.col("w_date"), F.col("c_date")).alias("date"),
        F.coalesce(w_key, c_key).alias("transaction_id"),
        C.classify_match(w_key, c_key).alias("match_status"),
        F.col("w_value").alias("ga4_booking_value"),
        F.col("w_gclid").alias("ga4_gclid"),
        F.col("w_utm_source").alias("ga4_utm_source"),
        F.col("w_is_test").alias("is_test_booking"),
        F.col("c_value").alias("sf_booking_value"),
        F.col("c_property_name").alias("property_name"),
        F.col("c_stage_name").alias("stage_name"),
        F.col("c_booking_source").alias("booking_source"),
        F.col("c_gclid").alias("sf_gclid"),
        F.col("c_check_in_date").alias("check_in_date"),
        F.col("c_nights").alias("nights"),
        C.classify_click_id(F.col("w_gclid"), F.col("c_gclid")).alias("gclid_status"),
        C.sync_lag_minutes(F.col("w_micros"), F.col("c_created")).alias("time_diff_minutes"),
    )


def reconcile(staged_web: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Reconciliation table from staged web purchases and raw CRM opportunities."""
    return reconciliation_columns(
        match_pairs(conform_events(staged_web), conform_opportunities(opportunities))
    )


def reconcile_compact(staged_web: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Short form of the match with the simpler labels of the published query.

    A CRM row without a key counts as ``sf_only``; click ids are ``gclid_matched``,
    ``gclid_lost_in_sf`` (web id present, CRM id missing) or ``no_gclid`` for everything else.
    """
    pairs = match_pairs(conform_events(staged_web), conform_opportunities(opportunities))
    w_key, w_g, c_g = F.col("w_key"), F.col("w_gclid"), F.col("c_gclid")
    return pairs.select(
        F.coalesce(w_key, F.col("c_key")).alias("transaction_id"),
        F.when(w_key.isNotNull() & F.col("c_key").isNotNull(), F.lit(C.MATCHED))
        .when(w_key.isNotNull(), F.lit(C.WEB_ONLY))
        .otherwise(F.lit(C.CRM_ONLY))
        .alias("match_status"),
        F.when(w_g.isNotNull() & c_g.isNotNull() & (w_g == c_g), F.lit(C.GCLID_MATCHED))
        .when(w_g.isNotNull() & c_g.isNull(), F.lit(C.GCLID_LOST_IN_CRM))
        .otherwise(F.lit(C.NO_GCLID))
        .alias("gclid_status"),
    )


# --- DuckDB reference statements -------------------------------------------------------------
RECONCILIATION_SQL = """recon AS (
  SELECT
    coalesce(w.w_date, c.c_date) AS date,
    coalesce(w.w_key, c.c_key) AS transaction_id,
    CASE WHEN w.w_key IS NOT NULL AND c.c_key IS NOT NULL THEN 'matched'
         WHEN w.w_key IS NOT NULL THEN 'ga4_only'
         WHEN c.c_key IS NOT NULL THEN 'sf_only' END AS match_status,
    w.booking_value AS ga4_booking_value, w.gclid AS ga4_gclid, w.utm_source AS ga4_utm_source,
    w.is_test AS is_test_booking,
    c.amount AS sf_booking_value, c.property_name, c.stage_name, c.booking_source, c.gclid__c AS sf_gclid,
    c.check_in_date, c.nights,
    CASE WHEN w.gclid = c.gclid__c THEN 'gclid_matched'
         WHEN w.gclid IS NOT NULL AND c.gclid__c IS NULL THEN 'gclid_in_ga4_only'
         WHEN w.gclid IS NULL AND c.gclid__c IS NOT NULL THEN 'gclid_in_sf_only'
         WHEN w.gclid <> c.gclid__c THEN 'gclid_mismatch'
         ELSE 'no_gclid' END AS gclid_status,
    (epoch_us(c.created_date) // 60000000) - (w.event_timestamp // 60000000) AS time_diff_minutes
  FROM (SELECT *, strptime(event_date, '%Y%m%d')::DATE AS w_date, transaction_id AS w_key,
               user_pseudo_id IS NOT DISTINCT FROM 'test_user_internal' AS is_test
        FROM staged_web WHERE transaction_id IS NOT NULL) w
  FULL OUTER JOIN (SELECT *, created_date::DATE AS c_date, confirmation_number AS c_key
                   FROM opportunities WHERE stage_name <> 'Cancelled') c
  ON w.w_key = c.c_key
)"""

RECONCILE_COMPACT_SQL_BODY = """SELECT coalesce(w.transaction_id, c.confirmation_number) AS transaction_id,
  CASE WHEN w.transaction_id IS NOT NULL AND c.confirmation_number IS NOT NULL THEN 'matched'
       WHEN w.transaction_id IS NOT NULL THEN 'ga4_only' ELSE 'sf_only' END AS match_status,
  CASE WHEN w.gclid IS NOT NULL AND c.gclid__c IS NOT NULL AND w.gclid = c.gclid__c THEN 'gclid_matched'
       WHEN w.gclid IS NOT NULL AND c.gclid__c IS NULL THEN 'gclid_lost_in_sf' ELSE 'no_gclid' END AS gclid_status
FROM (SELECT * FROM staged_web WHERE transaction_id IS NOT NULL) w
FULL OUTER JOIN (SELECT * FROM opportunities WHERE stage_name <> 'Cancelled') c
ON w.transaction_id = c.confirmation_number"""

def reconciliation_sql(crm_source: str = "opportunities") -> str:
    """The ``recon`` CTE with CRM rows taken from the table or CTE named ``crm_source``."""
    return RECONCILIATION_SQL.replace("FROM opportunities WHERE stage_name", f"FROM {crm_source} WHERE stage_name")


RECON_CTES = (PARSED_EVENTS_SQL, STAGED_WEB_SQL, RECONCILIATION_SQL)
BUILD_RECONCILIATION_SQL = with_ctes(*RECON_CTES, body="SELECT * FROM recon")
RECONCILE_COMPACT_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=RECONCILE_COMPACT_SQL_BODY)


def match_pairs_within(web: DataFrame, crm: DataFrame, wait_micros: int) -> DataFrame:
    """Like ``match_pairs``, but a web and a CRM row pair up only when the CRM creation time
    lies within ``wait_micros`` of the web event instant (either order); rows without an
    in-bound partner appear once each, unmatched.
    """
    crm_keyed = crm.where(F.col("c_key").isNotNull()).withColumn(
        "_c_micros", C.epoch_micros_of_utc_wall_time(F.col("c_created"))
    )
    in_bound = (F.col("w_key") == F.col("c_key")) & (
        F.abs(F.col("_c_micros") - F.col("w_micros")) <= F.lit(wait_micros)
    )
    matched = web.join(crm_keyed, in_bound, "inner").select(*WEB_COLUMNS, *CRM_COLUMNS)
    web_only = web.join(crm_keyed.select("c_key", "_c_micros"), in_bound, "left_anti").select(
        *WEB_COLUMNS, *_null_side(crm, CRM_COLUMNS)
    )
    crm_only = crm_keyed.join(web.select("w_key", "w_micros"), in_bound, "left_anti").select(
        *_null_side(web, WEB_COLUMNS), *CRM_COLUMNS
    )
    crm_unkeyed = crm.where(F.col("c_key").isNull()).select(*_null_side(web, WEB_COLUMNS), *CRM_COLUMNS)
    return matched.unionByName(web_only).unionByName(crm_only).unionByName(crm_unkeyed)


def reconcile_within(staged_web: DataFrame, opportunities: DataFrame, wait_micros: int) -> DataFrame:
    """Reconciliation table where pairs must lie within a bounded wait of each other."""
    return reconciliation_columns(
        match_pairs_within(conform_events(staged_web), conform_opportunities(opportunities), wait_micros)
    )
