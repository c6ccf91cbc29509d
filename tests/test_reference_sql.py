"""Each job against its DuckDB reference statement, as multisets of rows.

The statements restate the queries in plain SQL over the input tables, with an independent
parser for the parameter text, so agreement checks the Spark plans end to end.
"""

from __future__ import annotations

import os

import pytest

from tallyline import jobs
from tallyline.operators import (
    bookings, browsing, crm_history, investigation, monitoring, param_profile, quality, reconcile, reports, reshape, staging, truth,
)
from tallyline.plans import daily_run
from tallyline.sources import csv_io
from tests.conftest import data_root
from tests.frames import duck_rows, duckdb_over, multiset_diff, spark_rows

CHECKED = {
    "stage_web_events": (jobs.run_stage_web_events, staging.STAGE_WEB_EVENTS_SQL),
    "stage_opportunities": (jobs.run_stage_opportunities, staging.STAGE_OPPORTUNITIES_SQL),
    "quality_checks": (jobs.run_quality_checks, quality.QUALITY_CHECKS_SQL),
    "build_reconciliation": (jobs.run_build_reconciliation, reconcile.BUILD_RECONCILIATION_SQL),
    "daily_reconciliation_run": (jobs.run_daily_reconciliation, reports.MATCH_SUMMARY_SQL),
    "apply_opportunity_changes": (jobs.run_apply_opportunity_changes, crm_history.APPLY_OPPORTUNITY_CHANGES_SQL),
    "match_summary": (jobs.run_match_summary, reports.MATCH_SUMMARY_SQL),
    "click_id_summary": (jobs.run_click_id_summary, reports.CLICK_ID_SUMMARY_SQL),
    "web_only_reasons": (jobs.run_web_only_reasons, reports.WEB_ONLY_REASONS_SQL),
    "crm_only_by_source": (jobs.run_crm_only_by_source, reports.CRM_ONLY_BY_SOURCE_SQL),
    "daily_match_rate": (jobs.run_daily_match_rate, reports.DAILY_MATCH_RATE_SQL),
    "revenue_variance": (jobs.run_revenue_variance, reports.REVENUE_VARIANCE_SQL),
    "reconcile_compact": (jobs.run_reconcile_compact, reconcile.RECONCILE_COMPACT_SQL),
    "unmatched_web_bookings": (jobs.run_unmatched_web_bookings, investigation.UNMATCHED_WEB_BOOKINGS_SQL),
    "unmatched_crm_records": (jobs.run_unmatched_crm_records, investigation.UNMATCHED_CRM_RECORDS_SQL),
    "click_id_lost_bookings": (jobs.run_click_id_lost_bookings, investigation.CLICK_ID_LOST_BOOKINGS_SQL),
    "click_id_coverage": (jobs.run_click_id_coverage, quality.CLICK_ID_COVERAGE_SQL),
    "duplicate_keys_both_sides": (jobs.run_duplicate_keys_both_sides, investigation.DUPLICATE_KEYS_BOTH_SIDES_SQL),
    "date_range_checks": (jobs.run_date_range_checks, quality.DATE_RANGE_CHECKS_SQL),
    "unparseable_event_params": (jobs.run_unparseable_event_params, quality.UNPARSEABLE_EVENT_PARAMS_SQL),
    "late_event_counts": (jobs.run_late_event_counts, quality.LATE_EVENT_COUNTS_SQL),
    "daily_quality_trend": (jobs.run_daily_quality_trend, quality.DAILY_QUALITY_TREND_SQL),
    "event_param_entries": (jobs.run_event_param_entries, param_profile.EVENT_PARAM_ENTRIES_SQL),
    "event_param_key_profile": (jobs.run_event_param_key_profile, param_profile.EVENT_PARAM_KEY_PROFILE_SQL),
    "derive_stay_facts": (jobs.run_derive_stay_facts, reshape.DERIVE_STAY_FACTS_SQL),
    "bookings_to_opportunities": (jobs.run_bookings_to_opportunities, reshape.BOOKINGS_TO_OPPORTUNITIES_SQL),
    "purchase_dedup": (jobs.run_purchase_dedup, staging.PURCHASE_DEDUP_SQL),
    "match_summary_excluding_tests": (jobs.run_match_summary_excluding_tests,
                                      reports.MATCH_SUMMARY_EXCLUDING_TESTS_SQL),
    "cancellation_matches": (jobs.run_cancellation_matches, investigation.CANCELLATION_MATCHES_SQL),
    "discrepancy_categories": (jobs.run_discrepancy_categories, investigation.DISCREPANCY_CATEGORIES_SQL),
    "click_id_population_rate": (jobs.run_click_id_population_rate, monitoring.CLICK_ID_POPULATION_RATE_SQL),
    "match_rate_alerts": (jobs.run_match_rate_alerts, reports.MATCH_RATE_ALERTS_SQL),
    "truth_validation_summary": (jobs.run_truth_validation_summary, truth.TRUTH_VALIDATION_SUMMARY_SQL),
    "missing_from_web": (jobs.run_missing_from_web, truth.MISSING_FROM_WEB_SQL),
    "missing_from_crm": (jobs.run_missing_from_crm, truth.MISSING_FROM_CRM_SQL),
    "click_id_trace": (jobs.run_click_id_trace, truth.CLICK_ID_TRACE_SQL),
    "match_rate_by_property": (jobs.run_match_rate_by_property, monitoring.MATCH_RATE_BY_PROPERTY_SQL),
    "match_rate_by_source": (jobs.run_match_rate_by_source, monitoring.MATCH_RATE_BY_SOURCE_SQL),
    "gclid_status_by_source": (jobs.run_gclid_status_by_source, monitoring.GCLID_STATUS_BY_SOURCE_SQL),
    "revenue_variance_by_day": (jobs.run_revenue_variance_by_day, reports.REVENUE_VARIANCE_BY_DAY_SQL),
    "revenue_variance_by_property": (jobs.run_revenue_variance_by_property, reports.REVENUE_VARIANCE_BY_PROPERTY_SQL),
    "revenue_variance_by_source": (jobs.run_revenue_variance_by_source, reports.REVENUE_VARIANCE_BY_SOURCE_SQL),
    "amount_mismatches": (jobs.run_amount_mismatches, investigation.AMOUNT_MISMATCHES_SQL),
    "near_key_matches": (jobs.run_near_key_matches, investigation.NEAR_KEY_MATCHES_SQL),
    "sync_lag_distribution": (jobs.run_sync_lag_distribution, monitoring.SYNC_LAG_DISTRIBUTION_SQL),
    "stage_transitions": (jobs.run_stage_transitions, crm_history.STAGE_TRANSITIONS_SQL),
    "property_name_mismatches": (jobs.run_property_name_mismatches, quality.PROPERTY_NAME_MISMATCHES_SQL),
    "heavy_purchasers": (jobs.run_heavy_purchasers, monitoring.HEAVY_PURCHASERS_SQL),
    "web_keys_not_in_truth": (jobs.run_web_keys_not_in_truth, truth.WEB_KEYS_NOT_IN_TRUTH_SQL),
    "opportunities_as_of": (jobs.run_opportunities_as_of, jobs.OPPORTUNITIES_AS_OF_SQL),
    "reconciliation_reports": (jobs.run_reconciliation_reports, daily_run.RECONCILIATION_REPORTS_SQL),
    "bookings_to_events": (jobs.run_bookings_to_events, reshape.BOOKINGS_TO_EVENTS_SQL),
    "export_raw_csv": (jobs.run_export_raw_csv, csv_io.EXPORT_RAW_CSV_SQL),
    "reconciliation_as_of": (jobs.run_reconciliation_as_of, jobs.RECONCILIATION_AS_OF_SQL),
    "status_changes_between_runs": (jobs.run_status_changes_between_runs, jobs.STATUS_CHANGES_BETWEEN_RUNS_SQL),
    "repair_click_ids": (jobs.run_repair_click_ids, browsing.REPAIR_CLICK_IDS_SQL),
    "channel_revenue": (jobs.run_channel_revenue, browsing.CHANNEL_REVENUE_SQL),
    "visit_funnel": (jobs.run_visit_funnel, browsing.VISIT_FUNNEL_SQL),
    "match_without_key": (jobs.run_match_without_key, bookings.MATCH_WITHOUT_KEY_SQL),
    "unified_bookings": (jobs.run_unified_bookings, bookings.UNIFIED_BOOKINGS_SQL),
    "occupancy_by_night": (jobs.run_occupancy_by_night, bookings.OCCUPANCY_BY_NIGHT_SQL),
    "conversion_uploads": (jobs.run_conversion_uploads, bookings.CONVERSION_UPLOADS_SQL),
    "revenue_bridge": (jobs.run_revenue_bridge, bookings.REVENUE_BRIDGE_SQL),
    "opportunity_history": (jobs.run_opportunity_history, crm_history.OPPORTUNITY_HISTORY_SQL),
    "export_anomalies": (jobs.run_export_anomalies, monitoring.EXPORT_ANOMALIES_SQL),
    "web_only_by_property": (jobs.run_web_only_by_property, truth.WEB_ONLY_BY_PROPERTY_SQL),
}

# The odd tables carry NULLs, repeated rows and repeated keys; check the core queries there too.
ODD_CHECKED = [
    "stage_web_events", "quality_checks", "build_reconciliation", "apply_opportunity_changes",
    "duplicate_keys_both_sides", "daily_quality_trend", "purchase_dedup", "discrepancy_categories",
    "stage_transitions", "event_param_key_profile", "cancellation_matches", "click_id_trace",
    "repair_click_ids", "channel_revenue", "visit_funnel", "match_without_key", "unified_bookings", "occupancy_by_night",
    "conversion_uploads", "revenue_bridge", "opportunity_history", "export_anomalies", "web_only_by_property",
]


def _compare(spark, data_dir, name):
    job, sql = CHECKED[name]
    df = job(spark, data_dir)
    cols, expected = duck_rows(duckdb_over(data_dir), sql)
    assert df.columns == cols
    got = spark_rows(df)
    only_spark, only_sql = multiset_diff(got, expected)
    assert not only_spark and not only_sql, f"spark-only {only_spark} sql-only {only_sql}"


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_against_reference_sql(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_against_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale-factor folders")
    _compare(spark, odd, name)


def test_heavy_key_on_each_side_keeps_all_pairs_and_lone_rows(spark):
    """One key holds most rows of both sides, others occur on one side only."""
    from tallyline.operators.reconcile import CRM_COLUMNS, WEB_COLUMNS, match_pairs

    web = spark.createDataFrame([("hot",)] * 300 + [("web",)] * 2, "w_key string").selectExpr(
        *(c if c == "w_key" else f"cast(null as string) {c}" for c in WEB_COLUMNS))
    crm = spark.createDataFrame([("hot",)] * 200 + [("crm",)] * 3 + [(None,)] * 4, "c_key string").selectExpr(
        *(c if c == "c_key" else f"cast(null as string) {c}" for c in CRM_COLUMNS))
    counts = {(r.w_key, r.c_key): r["count"] for r in match_pairs(web, crm).groupBy("w_key", "c_key").count().collect()}
    assert counts == {("hot", "hot"): 60_000, ("web", None): 2, (None, "crm"): 3, (None, None): 4}
