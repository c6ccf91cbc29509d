"""Validate the reconciliation against ground-truth bookings.

Each side is reduced to distinct keys (or distinct key/click-id pairs) before it meets the
truth table, so every join has unique keys on at least one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.investigation import normalized_key
from tallyline.operators.reconcile import RECON_CTES
from tallyline.operators.staging import PARSED_EVENTS_SQL, STAGED_WEB_SQL


def web_keys(staged_web: DataFrame) -> DataFrame:
    return staged_web.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()


def crm_keys(opportunities: DataFrame) -> DataFrame:
    return (
        opportunities.where(F.col("confirmation_number").isNotNull())
        .select(F.col("confirmation_number").alias("transaction_id"))
        .distinct()
    )


def _flagged(keys: DataFrame, flag: str) -> DataFrame:
    return keys.select("transaction_id", F.lit(True).alias(flag))


def truth_validation_summary(truth: DataFrame, staged_web: DataFrame, opportunities: DataFrame,
                             recon: DataFrame) -> DataFrame:
    """Per booking channel: true bookings, and how many reached the web, the CRM and matched."""
    matched = recon.where(F.col("match_status") == F.lit(C.MATCHED)).select("transaction_id").distinct()
    joined = (
        truth.select("transaction_id", "booking_channel")
        .join(_flagged(web_keys(staged_web), "_web"), "transaction_id", "left")
        .join(_flagged(crm_keys(opportunities), "_crm"), "transaction_id", "left")
        .join(_flagged(matched, "_matched"), "transaction_id", "left")
    )
    return joined.groupBy("booking_channel").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count("_web").alias("on_web"),
        F.count("_crm").alias("in_crm"),
        F.count("_matched").alias("matched"),
    ).orderBy("booking_channel")


def missing_from_web(truth: DataFrame, staged_web: DataFrame, channel: str = "web") -> DataFrame:
    """True web bookings with no staged, keyed purchase event under their exact id."""
    return (
        truth.where(F.col("booking_channel") == F.lit(channel))
        .join(web_keys(staged_web), "transaction_id", "left_anti")
        .select("transaction_id", "booking_datetime", "hotel", "booking_value", "utm_source", "gclid")
    )


def missing_from_crm(truth: DataFrame, opportunities: DataFrame) -> DataFrame:
    """True bookings with no CRM row under their exact id; flags those found after key clean-up."""
    cleaned = (
        opportunities.where(F.col("confirmation_number").isNotNull())
        .select(normalized_key(F.col("confirmation_number")).alias("_norm"))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    missing = truth.join(crm_keys(opportunities), "transaction_id", "left_anti")
    return missing.join(cleaned, normalized_key(F.col("transaction_id")) == F.col("_norm"), "left").select(
        "transaction_id", "booking_datetime", "booking_channel", "hotel", "booking_value",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found_after_cleanup"),
    )


TRACE_NOT_ON_WEB = "not_on_web"
TRACE_LOST_ON_WEB = "lost_on_web"
TRACE_NOT_IN_CRM = "not_in_crm"
TRACE_LOST_IN_CRM = "lost_in_crm"
TRACE_KEPT = "kept"


def _id_presence(truth_ids: DataFrame, side: DataFrame, key: str, click_id: str, prefix: str) -> DataFrame:
    """Per true booking: whether the side has the key, and whether it carries the true click id."""
    pairs = side.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(click_id).alias("_id")
    ).distinct()
    joined = truth_ids.join(pairs, F.col("transaction_id") == F.col("_k"), "left")
    return joined.groupBy("transaction_id").agg(
        (F.count("_k") > 0).alias(f"{prefix}_has_key"),
        (F.count_if(F.col("_id") == F.col("true_gclid")) > 0).alias(f"{prefix}_kept"),
    )


def click_id_trace(truth: DataFrame, staged_web: DataFrame, opportunities: DataFrame) -> DataFrame:
    """For each true booking with a click id, the stage where the id was lost, or ``kept``."""
    ids = truth.where(F.col("gclid").isNotNull()).select(
        "transaction_id", "booking_datetime", F.col("gclid").alias("true_gclid")
    )
    keyed = ids.select("transaction_id", "true_gclid")
    web = _id_presence(keyed, staged_web, "transaction_id", "gclid", "web")
    crm = _id_presence(keyed, opportunities, "confirmation_number", "gclid__c", "crm")
    status = (
        F.when(~F.col("web_has_key"), F.lit(TRACE_NOT_ON_WEB))
        .when(~F.col("web_kept"), F.lit(TRACE_LOST_ON_WEB))
        .when(~F.col("crm_has_key"), F.lit(TRACE_NOT_IN_CRM))
        .when(~F.col("crm_kept"), F.lit(TRACE_LOST_IN_CRM))
        .otherwise(F.lit(TRACE_KEPT))
    )
    return ids.join(web, "transaction_id").join(crm, "transaction_id").select(
        "transaction_id", "booking_datetime", status.alias("trace_status")
    )


def web_keys_not_in_truth(staged_web: DataFrame, truth: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """Staged web keys that belong to no true booking, with their row and test-row counts."""
    per_key = staged_web.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_pseudo_id") == F.lit(test_user)).alias("test_rows"),
    )
    return per_key.join(truth.select("transaction_id"), "transaction_id", "left_anti")


def web_only_by_property(recon: DataFrame, truth: DataFrame, opportunities: DataFrame, changes: DataFrame) -> DataFrame:
    """Web bookings per true hotel, how many of them the match leaves web-only, and how many the CRM never held.

    Each key counts once.  Keys of no true booking (tests, placeholders) are one row without hotel.
    """
    web = recon.where(F.col("match_status").isin(C.MATCHED, C.WEB_ONLY)).groupBy("transaction_id").agg(
        F.max(F.col("match_status") == F.lit(C.WEB_ONLY)).alias("_web_only"))
    ever = opportunities.select("confirmation_number").unionByName(changes.select("confirmation_number")).distinct()
    hotels = truth.select(F.col("transaction_id").alias("_booked"), "hotel")
    placed = web.join(hotels, F.col("transaction_id") == F.col("_booked"), "left").join(
        ever, F.col("transaction_id") == F.col("confirmation_number"), "left")
    counted = placed.groupBy("hotel").agg(
        F.count("*").alias("web_bookings"), F.count_if("_web_only").alias("web_only"),
        F.count_if(F.col("_web_only") & F.col("confirmation_number").isNull()).alias("never_in_crm"))
    return counted.withColumn("web_only_pct", C.rounded_percent(F.col("web_only"), F.col("web_bookings")))


# --- DuckDB reference statements (bodies over the ``staged_web``/``recon`` CTEs) --------------
TRUTH_VALIDATION_SUMMARY_SQL_BODY = """SELECT booking_channel, count(*) AS bookings,
  count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM staged_web)) AS on_web,
  count(*) FILTER (WHERE transaction_id IN (SELECT confirmation_number FROM opportunities)) AS in_crm,
  count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM recon WHERE match_status = 'matched'))
    AS matched
FROM true_bookings GROUP BY booking_channel"""

MISSING_FROM_WEB_SQL_BODY = """SELECT transaction_id, booking_datetime, hotel, booking_value, utm_source, gclid
FROM true_bookings t WHERE booking_channel = 'web'
  AND NOT EXISTS (SELECT 1 FROM staged_web s WHERE s.transaction_id = t.transaction_id)"""

MISSING_FROM_CRM_SQL = """SELECT transaction_id, booking_datetime, booking_channel, hotel, booking_value,
  EXISTS (SELECT 1 FROM opportunities o
          WHERE upper(trim(o.confirmation_number)) = upper(trim(t.transaction_id))) AS found_after_cleanup
FROM true_bookings t
WHERE NOT EXISTS (SELECT 1 FROM opportunities o WHERE o.confirmation_number = t.transaction_id)"""

CLICK_ID_TRACE_SQL_BODY = """SELECT transaction_id, booking_datetime,
  CASE WHEN NOT EXISTS (SELECT 1 FROM staged_web s WHERE s.transaction_id = t.transaction_id) THEN 'not_on_web'
       WHEN NOT EXISTS (SELECT 1 FROM staged_web s WHERE s.transaction_id = t.transaction_id
                        AND s.gclid = t.gclid) THEN 'lost_on_web'
       WHEN NOT EXISTS (SELECT 1 FROM opportunities o WHERE o.confirmation_number = t.transaction_id)
         THEN 'not_in_crm'
       WHEN NOT EXISTS (SELECT 1 FROM opportunities o WHERE o.confirmation_number = t.transaction_id
                        AND o.gclid__c = t.gclid) THEN 'lost_in_crm'
       ELSE 'kept' END AS trace_status
FROM true_bookings t WHERE gclid IS NOT NULL"""

WEB_KEYS_NOT_IN_TRUTH_SQL_BODY = """SELECT transaction_id, count(*) AS rows,
  count(*) FILTER (WHERE user_pseudo_id = 'test_user_internal') AS test_rows
FROM staged_web s WHERE transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM true_bookings t WHERE t.transaction_id = s.transaction_id)
GROUP BY transaction_id"""

TRUTH_VALIDATION_SUMMARY_SQL = with_ctes(*RECON_CTES, body=TRUTH_VALIDATION_SUMMARY_SQL_BODY)
MISSING_FROM_WEB_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=MISSING_FROM_WEB_SQL_BODY)
CLICK_ID_TRACE_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=CLICK_ID_TRACE_SQL_BODY)
WEB_KEYS_NOT_IN_TRUTH_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=WEB_KEYS_NOT_IN_TRUTH_SQL_BODY)

WEB_ONLY_BY_PROPERTY_SQL = with_ctes(*RECON_CTES, body="""SELECT t.hotel, count(*) AS web_bookings, count(*) FILTER (web_only) AS web_only,
  count(*) FILTER (web_only AND r.transaction_id NOT IN (
    SELECT confirmation_number FROM opportunities WHERE confirmation_number IS NOT NULL
    UNION ALL SELECT confirmation_number FROM opportunity_changes WHERE confirmation_number IS NOT NULL)) AS never_in_crm,
  round(count(*) FILTER (web_only) * 100.0::DOUBLE / count(*) * 100) / 100 AS web_only_pct
FROM (SELECT transaction_id, bool_or(match_status = 'ga4_only') AS web_only FROM recon WHERE match_status IN ('matched', 'ga4_only') GROUP BY 1) r
LEFT JOIN true_bookings t USING (transaction_id) GROUP BY 1""")
