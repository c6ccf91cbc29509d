"""Row-level lists and categorizations of records that do not reconcile cleanly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.reconcile import RECON_CTES
from tallyline.operators.reports import filter_by_status, likely_reason
from tallyline.operators.staging import PARSED_EVENTS_SQL, STAGED_WEB_SQL

EXCLUDED_CANCELLED = "Cancelled"
EXCLUDED_NO_STAGE = "Missing Stage"


def unmatched_web_bookings(recon: DataFrame, threshold: float = C.LOW_VALUE_THRESHOLD) -> DataFrame:
    """Every web-only row with its likely reason."""
    web_only = filter_by_status(recon, C.WEB_ONLY)
    return web_only.select(
        "date", "transaction_id", "ga4_booking_value", "ga4_gclid", "ga4_utm_source", "is_test_booking",
        likely_reason(web_only, threshold).alias("likely_reason"),
    )


def unmatched_crm_records(recon: DataFrame) -> DataFrame:
    """Every CRM row without a web purchase, including rows without a confirmation number."""
    return recon.where(
        (F.col("match_status") == F.lit(C.CRM_ONLY)) | F.col("match_status").isNull()
    ).select(
        "match_status", "date", "transaction_id", "sf_booking_value", "property_name", "stage_name",
        "booking_source", "sf_gclid", "check_in_date", "nights",
    )


def click_id_lost_bookings(recon: DataFrame) -> DataFrame:
    """Matched rows whose click id was dropped or altered on the way to the CRM."""
    return filter_by_status(recon, C.MATCHED).where(
        F.col("gclid_status").isin(C.GCLID_WEB_ONLY, C.GCLID_MISMATCH)
    ).select("date", "transaction_id", "ga4_gclid", "sf_gclid", "gclid_status", "booking_source", "property_name")


def amount_mismatches(recon: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Matched rows whose web value and CRM amount disagree (one missing, or apart by >= a cent)."""
    web, crm = F.col("ga4_booking_value"), F.col("sf_booking_value")
    one_missing = web.isNull() != crm.isNull()
    # Round off 0.1 + 0.2 style float noise, which could decide a one-cent boundary.
    differ = F.round(F.abs(web - crm), 6) >= F.lit(tolerance)
    return filter_by_status(recon, C.MATCHED).where(one_missing | differ).select(
        "date", "transaction_id", "ga4_booking_value", "sf_booking_value", "booking_source",
        C.round_2(web - crm).alias("difference"),
    )


def excluded_crm_keys(opportunities: DataFrame, cancelled: str = C.CANCELLED_STAGE) -> DataFrame:
    """Per confirmation number, CRM rows the match left out (stage exactly ``cancelled`` or NULL).

    One row per key, so joining it never multiplies rows.
    """
    stage = F.col("stage_name")
    left_out = opportunities.where(
        F.col("confirmation_number").isNotNull() & (stage.isNull() | (stage == F.lit(cancelled)))
    )
    return left_out.groupBy(F.col("confirmation_number").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("crm_rows"),
        F.when(F.max((stage == F.lit(cancelled)).cast("int")) == 1, F.lit(EXCLUDED_CANCELLED))
        .otherwise(F.lit(EXCLUDED_NO_STAGE))
        .alias("crm_exclusion"),
    )


def cancellation_matches(recon: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Web-only rows whose key belongs to CRM rows left out as cancelled or stage-less."""
    return filter_by_status(recon, C.WEB_ONLY).join(excluded_crm_keys(opportunities), "transaction_id").select(
        "date", "transaction_id", "ga4_booking_value", "crm_exclusion", "crm_rows"
    )


CATEGORY_CANCELLED = "Cancelled in CRM"
CATEGORY_NO_STAGE = "CRM Stage Missing"
CATEGORY_MISSING_KEY = "Missing Key"
CATEGORY_PHONE = "Phone Booking"
CATEGORY_AGENT = "Agent Booking"


def discrepancy_categories(recon: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count every unmatched row by side and likely cause."""
    is_web = F.col("match_status") == F.lit(C.WEB_ONLY)
    excluded = excluded_crm_keys(opportunities).select("transaction_id", F.col("crm_exclusion").alias("_exclusion"))
    # Only web rows look up exclusions; CRM rows don't take part in the join.
    web = recon.where(is_web).join(excluded, "transaction_id", "left")
    crm = recon.where(F.col("match_status").isNull() | (F.col("match_status") == F.lit(C.CRM_ONLY)))
    exclusion = F.col("_exclusion")
    web_category = (
        F.when(F.col("is_test_booking"), F.lit(C.REASON_TEST))
        .when(exclusion == F.lit(EXCLUDED_CANCELLED), F.lit(CATEGORY_CANCELLED))
        .when(exclusion == F.lit(EXCLUDED_NO_STAGE), F.lit(CATEGORY_NO_STAGE))
        .when(F.col("ga4_booking_value") < F.lit(C.LOW_VALUE_THRESHOLD), F.lit(C.REASON_LOW_VALUE))
        .otherwise(F.lit(C.REASON_UNKNOWN))
    )
    crm_category = (
        F.when(F.col("transaction_id").isNull(), F.lit(CATEGORY_MISSING_KEY))
        .when(F.col("booking_source") == F.lit("phone"), F.lit(CATEGORY_PHONE))
        .when(F.col("booking_source") == F.lit("travel_agent"), F.lit(CATEGORY_AGENT))
        .otherwise(F.lit(C.REASON_UNKNOWN))
    )
    categorized = web.select(F.lit("web").alias("side"), web_category.alias("category")).unionByName(
        crm.select(F.lit("crm").alias("side"), crm_category.alias("category")))
    return categorized.groupBy("side", "category").agg(F.count(F.lit(1)).alias("count")).orderBy(
        "side", F.desc("count"), "category"
    )


def duplicate_keys_both_sides(staged_web: DataFrame, opportunities: DataFrame,
                              cancelled: str = C.CANCELLED_STAGE) -> DataFrame:
    """Keys repeating on either side, with row counts and the matched pairs they produce.

    Both sides are aggregated to one row per key before they meet, so the join sees unique
    keys on each side and a hot key costs no more than any other.
    """
    web = staged_web.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("web_rows")
    )
    stage = F.col("stage_name")
    crm = opportunities.where(F.col("confirmation_number").isNotNull()).groupBy(
        F.col("confirmation_number").alias("transaction_id")
    ).agg(
        F.count(F.lit(1)).alias("crm_rows"),
        F.count_if(stage.isNotNull() & (stage != F.lit(cancelled))).alias("_matchable"),
    )
    both = web.join(crm, "transaction_id", "full_outer").select(
        "transaction_id",
        F.coalesce(F.col("web_rows"), F.lit(0)).cast("long").alias("web_rows"),
        F.coalesce(F.col("crm_rows"), F.lit(0)).cast("long").alias("crm_rows"),
        F.coalesce(F.col("_matchable"), F.lit(0)).cast("long").alias("_matchable"),
    )
    return both.where((F.col("web_rows") > 1) | (F.col("crm_rows") > 1)).select(
        "transaction_id", "web_rows", "crm_rows", (F.col("web_rows") * F.col("_matchable")).alias("match_pairs")
    )


def normalized_key(col: Column) -> Column:
    """Key with blanks trimmed at both ends, then upper-cased."""
    return F.upper(F.trim(col))


def near_key_matches(recon: DataFrame) -> DataFrame:
    """Pairs of web-only and CRM-only rows whose keys agree after trimming and upper-casing."""
    web = filter_by_status(recon, C.WEB_ONLY).select(
        F.col("transaction_id").alias("web_transaction_id"), normalized_key(F.col("transaction_id")).alias("_wn")
    )
    crm = filter_by_status(recon, C.CRM_ONLY).select(
        F.col("transaction_id").alias("crm_transaction_id"), normalized_key(F.col("transaction_id")).alias("normalized_key")
    )
    return web.join(crm, F.col("_wn") == F.col("normalized_key")).where(
        F.col("web_transaction_id") != F.col("crm_transaction_id")
    ).select("web_transaction_id", "crm_transaction_id", "normalized_key")


# --- DuckDB reference statements (bodies over the ``recon`` CTE) ------------------------------
UNMATCHED_WEB_BOOKINGS_SQL_BODY = """SELECT date, transaction_id, ga4_booking_value, ga4_gclid, ga4_utm_source,
  is_test_booking, CASE WHEN is_test_booking THEN 'Test Booking'
    WHEN ga4_booking_value < 100 THEN 'Low Value (Possible Fraud)'
    ELSE 'Unknown - Needs Investigation' END AS likely_reason
FROM recon WHERE match_status = 'ga4_only'"""

UNMATCHED_CRM_RECORDS_SQL_BODY = """SELECT match_status, date, transaction_id, sf_booking_value, property_name,
  stage_name, booking_source, sf_gclid, check_in_date, nights
FROM recon WHERE match_status = 'sf_only' OR match_status IS NULL"""

CLICK_ID_LOST_BOOKINGS_SQL_BODY = """SELECT date, transaction_id, ga4_gclid, sf_gclid, gclid_status, booking_source,
  property_name FROM recon
WHERE match_status = 'matched' AND gclid_status IN ('gclid_in_ga4_only', 'gclid_mismatch')"""

AMOUNT_MISMATCHES_SQL_BODY = """SELECT date, transaction_id, ga4_booking_value, sf_booking_value, booking_source,
  round(ga4_booking_value - sf_booking_value, 2) AS difference
FROM recon WHERE match_status = 'matched'
  AND ((ga4_booking_value IS NULL) <> (sf_booking_value IS NULL)
       OR round(abs(ga4_booking_value - sf_booking_value), 6) >= 0.01::DOUBLE)"""

EXCLUDED_CRM_SQL = """excluded AS (
  SELECT confirmation_number AS transaction_id, count(*) AS crm_rows,
    CASE WHEN bool_or(stage_name = 'Cancelled') THEN 'Cancelled' ELSE 'Missing Stage' END AS crm_exclusion
  FROM opportunities
  WHERE confirmation_number IS NOT NULL AND (stage_name IS NULL OR stage_name = 'Cancelled')
  GROUP BY confirmation_number
)"""

CANCELLATION_MATCHES_SQL_BODY = """SELECT r.date, r.transaction_id, r.ga4_booking_value, x.crm_exclusion, x.crm_rows
FROM recon r JOIN excluded x ON r.transaction_id = x.transaction_id WHERE r.match_status = 'ga4_only'"""

DISCREPANCY_CATEGORIES_SQL_BODY = """SELECT side, category, count(*) AS count FROM (
  SELECT CASE WHEN r.match_status = 'ga4_only' THEN 'web' ELSE 'crm' END AS side,
    CASE WHEN r.match_status = 'ga4_only' THEN
      CASE WHEN r.is_test_booking THEN 'Test Booking'
           WHEN x.crm_exclusion = 'Cancelled' THEN 'Cancelled in CRM'
           WHEN x.crm_exclusion = 'Missing Stage' THEN 'CRM Stage Missing'
           WHEN r.ga4_booking_value < 100 THEN 'Low Value (Possible Fraud)'
           ELSE 'Unknown - Needs Investigation' END
    ELSE
      CASE WHEN r.transaction_id IS NULL THEN 'Missing Key'
           WHEN r.booking_source = 'phone' THEN 'Phone Booking'
           WHEN r.booking_source = 'travel_agent' THEN 'Agent Booking'
           ELSE 'Unknown - Needs Investigation' END
    END AS category
  FROM recon r LEFT JOIN excluded x
    ON r.match_status = 'ga4_only' AND r.transaction_id = x.transaction_id
  WHERE r.match_status IS DISTINCT FROM 'matched'
) GROUP BY side, category"""

DUPLICATE_KEYS_BOTH_SIDES_SQL_BODY = """SELECT coalesce(w.k, c.k) AS transaction_id,
  coalesce(w.n, 0) AS web_rows, coalesce(c.n, 0) AS crm_rows, coalesce(w.n, 0) * coalesce(c.m, 0) AS match_pairs
FROM (SELECT transaction_id AS k, count(*) AS n FROM staged_web WHERE transaction_id IS NOT NULL GROUP BY 1) w
FULL OUTER JOIN (SELECT confirmation_number AS k, count(*) AS n,
                        count(*) FILTER (WHERE stage_name <> 'Cancelled') AS m
                 FROM opportunities WHERE confirmation_number IS NOT NULL GROUP BY 1) c ON w.k = c.k
WHERE coalesce(w.n, 0) > 1 OR coalesce(c.n, 0) > 1"""

NEAR_KEY_MATCHES_SQL_BODY = """SELECT w.transaction_id AS web_transaction_id, c.transaction_id AS crm_transaction_id,
  upper(trim(c.transaction_id)) AS normalized_key
FROM (SELECT transaction_id FROM recon WHERE match_status = 'ga4_only') w
JOIN (SELECT transaction_id FROM recon WHERE match_status = 'sf_only') c
  ON upper(trim(w.transaction_id)) = upper(trim(c.transaction_id))
WHERE w.transaction_id <> c.transaction_id"""

UNMATCHED_WEB_BOOKINGS_SQL = with_ctes(*RECON_CTES, body=UNMATCHED_WEB_BOOKINGS_SQL_BODY)
UNMATCHED_CRM_RECORDS_SQL = with_ctes(*RECON_CTES, body=UNMATCHED_CRM_RECORDS_SQL_BODY)
CLICK_ID_LOST_BOOKINGS_SQL = with_ctes(*RECON_CTES, body=CLICK_ID_LOST_BOOKINGS_SQL_BODY)
AMOUNT_MISMATCHES_SQL = with_ctes(*RECON_CTES, body=AMOUNT_MISMATCHES_SQL_BODY)
CANCELLATION_MATCHES_SQL = with_ctes(*RECON_CTES, EXCLUDED_CRM_SQL, body=CANCELLATION_MATCHES_SQL_BODY)
DISCREPANCY_CATEGORIES_SQL = with_ctes(*RECON_CTES, EXCLUDED_CRM_SQL, body=DISCREPANCY_CATEGORIES_SQL_BODY)
DUPLICATE_KEYS_BOTH_SIDES_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=DUPLICATE_KEYS_BOTH_SIDES_SQL_BODY)
NEAR_KEY_MATCHES_SQL = with_ctes(*RECON_CTES, body=NEAR_KEY_MATCHES_SQL_BODY)
