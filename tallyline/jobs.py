"""One callable per named query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  Jobs that store
tables write them to the committed table store under the session's shared working folder
(``spark.checkpoint.dir``).  Jobs over the reconciliation stage the web purchases first, so the
parameter text is parsed once, and then plan the match lazily from the staged table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import bookings, browsing, crm_history, investigation, monitoring, param_profile, quality, reports
from tallyline.operators import reshape, staging, truth
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.reconcile import reconcile, reconcile_compact, reconciliation_sql
from tallyline.plans import as_of
from tallyline.plans.daily_run import (
    DailyReconciliation, default_store, write_counted, write_small,
)
from tallyline import schemas
from tallyline.session import enable_adaptive_plans
from tallyline.sources import csv_io
from tallyline.sources.tables import InputTables
from tallyline.streaming.upsert_stream import CurrentOpportunities


def _inputs(spark: SparkSession, data_dir: str) -> InputTables:
    enable_adaptive_plans(spark)
    return InputTables(spark, data_dir)


def _built_once(spark: SparkSession, name: str, fingerprint: str, build) -> DataFrame:
    """The committed table ``name`` for this input fingerprint, building it on first use.

    Only tables of the running application are reused, never those that other code may have built.
    """
    store = default_store(spark)
    table = f"derived/{spark.sparkContext.applicationId}/{name}/{fingerprint}"
    if store.exists(table):
        return store.read(table)
    return store.write(build(), table)


def staged_web_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged purchase events of ``data_dir``: parsed once per version of the input files."""
    t = _inputs(spark, data_dir)
    return _built_once(spark, "web_purchases", t.fingerprint("web_events"),
                       lambda: staging.stage_web_purchases(t.web_events()))


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation table of ``data_dir``: matched once per version of the input files.

    Reports then aggregate a stored table instead of repeating the parse and the match.
    """
    t = _inputs(spark, data_dir)
    return _built_once(spark, "reconciliation", t.fingerprint("web_events", "opportunities"),
                       lambda: reconcile(staged_web_purchases(spark, data_dir), t.opportunities()))


def deduplicated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One purchase per key, worked out once per version of the input files."""
    return _built_once(spark, "purchase_dedup", _inputs(spark, data_dir).fingerprint("web_events"), lambda: run_purchase_dedup(spark, data_dir))


def current_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM records after all changes, worked out once per version of the input files."""
    t = _inputs(spark, data_dir)
    return _built_once(spark, "current_opportunities", t.fingerprint("opportunities", "opportunity_changes"),
                       lambda: crm_history.apply_opportunity_changes(t.opportunities(), t.opportunity_changes()))


def browser_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web events with traffic source and click ids, parsed once per version of the input files."""
    t = _inputs(spark, data_dir)
    return _built_once(spark, "browser_trail", t.fingerprint("web_events"), lambda: browsing.browser_trail(t.web_events()))


# --- staging and the daily run ---------------------------------------------------------------

def run_stage_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyReconciliation(spark, data_dir).stage_web_events()


def run_stage_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyReconciliation(spark, data_dir).stage_opportunities()


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    job = DailyReconciliation(spark, data_dir)
    return job.quality_checks(job.stage_web_events(), job.inputs.opportunities())


def run_build_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    job = DailyReconciliation(spark, data_dir)
    return job.build_reconciliation(job.stage_web_events(), job.inputs.opportunities())


def run_reconciliation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    job = DailyReconciliation(spark, data_dir)
    recon = job.build_reconciliation(job.stage_web_events(), job.inputs.opportunities())
    return job.write_reports(recon)


def run_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    _inputs(spark, data_dir)
    return DailyReconciliation(spark, data_dir).run()


# --- reports over the reconciliation -------------------------------------------------------

def run_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_summary(reconciliation(spark, data_dir))


def run_match_summary_excluding_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_summary_excluding_tests(reconciliation(spark, data_dir))


def run_click_id_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.click_id_summary(reconciliation(spark, data_dir))


def run_web_only_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.web_only_reasons(reconciliation(spark, data_dir))


def run_crm_only_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crm_only_by_source(reconciliation(spark, data_dir))


def run_daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_match_rate(reconciliation(spark, data_dir))


def run_match_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = reports.match_rate_alerts(reconciliation(spark, data_dir))
    return write_small(default_store(spark), alerts, "alerts/match_rate")


def run_revenue_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_variance(reconciliation(spark, data_dir))


def run_revenue_variance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_variance_by(reconciliation(spark, data_dir), "date")


def run_revenue_variance_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_variance_by(reconciliation(spark, data_dir), "property_name")


def run_reconcile_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return reconcile_compact(staged_web_purchases(spark, data_dir), t.opportunities())


def run_unmatched_web_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigation.unmatched_web_bookings(reconciliation(spark, data_dir))


def run_unmatched_crm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigation.unmatched_crm_records(reconciliation(spark, data_dir))


def run_click_id_lost_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigation.click_id_lost_bookings(reconciliation(spark, data_dir))


def run_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigation.amount_mismatches(reconciliation(spark, data_dir))


def run_near_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigation.near_key_matches(reconciliation(spark, data_dir))


def run_cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return investigation.cancellation_matches(reconciliation(spark, data_dir), t.opportunities())


def run_discrepancy_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return investigation.discrepancy_categories(reconciliation(spark, data_dir), t.opportunities())


def run_duplicate_keys_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return investigation.duplicate_keys_both_sides(staged_web_purchases(spark, data_dir), t.opportunities())


def run_match_rate_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return monitoring.match_rate_by_property(reconciliation(spark, data_dir), t.properties())


def run_match_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.match_rate_by_source(reconciliation(spark, data_dir))


def run_gclid_status_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.gclid_status_by_source(reconciliation(spark, data_dir))


def run_sync_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.sync_lag_distribution(reconciliation(spark, data_dir))


def run_sync_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.sync_lag_percentiles(reconciliation(spark, data_dir))


# --- browsing and bookings ----------------------------------------------------------------------

def run_repair_click_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return browsing.repair_click_ids(deduplicated_purchases(spark, data_dir), current_opportunities(spark, data_dir),
                                     browser_trail(spark, data_dir))


def run_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return browsing.channel_revenue(deduplicated_purchases(spark, data_dir), current_opportunities(spark, data_dir),
                                    browser_trail(spark, data_dir))


def run_visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return browsing.visit_funnel(browser_trail(spark, data_dir))


def run_match_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return bookings.match_without_key(staging.stage_web_purchases(t.web_events(), keep_ingested=True), t.opportunities())


def run_unified_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the booking table and, as a table of its own, the rows whose key can't be used."""
    t = _inputs(spark, data_dir)
    store = default_store(spark)
    staged = staging.stage_web_purchases(t.web_events(), keep_ingested=True)
    crm = current_opportunities(spark, data_dir)
    write_counted(store, bookings.rows_without_key(staged, crm), "bookings/without_key")
    return write_counted(store, bookings.unified_bookings(staged, crm, t.properties()), "bookings/unified")


def run_occupancy_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms sold per hotel and night; records whose stay can't be counted are stored beside it."""
    stays = bookings.stays(current_opportunities(spark, data_dir), _inputs(spark, data_dir).properties())
    write_counted(default_store(spark), stays.where("not countable"), "bookings/stays_set_aside")
    return bookings.occupancy_by_night(stays)


def run_conversion_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the changed conversions as an upload file with a header, and return them."""
    sent = bookings.conversion_uploads(deduplicated_purchases(spark, data_dir), _inputs(spark, data_dir).opportunities(),
                                       current_opportunities(spark, data_dir))
    rows = write_counted(default_store(spark), sent, "uploads/conversions")
    csv_io.export_csv(default_store(spark), rows, "uploads/conversions_csv")
    return rows


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return bookings.revenue_bridge(staging.stage_web_purchases(t.web_events(), keep_ingested=True), current_opportunities(spark, data_dir))


def run_opportunity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    history = crm_history.opportunity_history(t.opportunities(), t.opportunity_changes())
    return write_counted(default_store(spark), history, "crm/opportunity_history")


def run_export_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.export_anomalies(staged_web_purchases(spark, data_dir), _inputs(spark, data_dir).opportunities())


def run_web_only_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return truth.web_only_by_property(reconciliation(spark, data_dir), t.true_bookings(), t.opportunities(), t.opportunity_changes())


# --- data quality and parameters -------------------------------------------------------------

def run_click_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return quality.click_id_coverage(t.web_events(), t.opportunities())


def run_date_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    opps = t.opportunities()
    write_counted(default_store(spark), quality.date_range_violations(opps), "checks/date_range_violations")
    return quality.date_range_checks(opps)


def run_unparseable_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return write_counted(default_store(spark), quality.unreadable_events(t.web_events()), "quarantine/web_events")


def run_late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_event_counts(_inputs(spark, data_dir).web_events())


def run_daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_quality_trend(_inputs(spark, data_dir).web_events())


def run_event_param_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return param_profile.event_param_entries(_inputs(spark, data_dir).web_events())


def run_event_param_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return param_profile.event_param_key_profile(_inputs(spark, data_dir).web_events())


def run_purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return staging.dedup_purchases(staging.stage_web_purchases(t.web_events(), keep_ingested=True))


def run_approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_daily_distinct_users(_inputs(spark, data_dir).web_events())


def run_approx_keys_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_keys_by_source(staged_web_purchases(spark, data_dir))


def run_heavy_purchasers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.heavy_purchasers(_inputs(spark, data_dir).web_events())


def run_click_id_population_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return monitoring.click_id_population_rate(staged_web_purchases(spark, data_dir), t.opportunities())


# --- ground truth -----------------------------------------------------------------------------

def run_truth_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    staged = staged_web_purchases(spark, data_dir)
    return truth.truth_validation_summary(t.true_bookings(), staged, t.opportunities(), reconciliation(spark, data_dir))


def run_missing_from_web(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return truth.missing_from_web(t.true_bookings(), staged_web_purchases(spark, data_dir))


def run_missing_from_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return truth.missing_from_crm(t.true_bookings(), t.opportunities())


def run_click_id_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return truth.click_id_trace(t.true_bookings(), staged_web_purchases(spark, data_dir), t.opportunities())


def run_web_keys_not_in_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return truth.web_keys_not_in_truth(staged_web_purchases(spark, data_dir), t.true_bookings())


# --- reshaping bookings -----------------------------------------------------------------------

def run_derive_stay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.derive_stay_facts(_inputs(spark, data_dir).true_bookings())


def run_bookings_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.bookings_to_events(_inputs(spark, data_dir).true_bookings())


def run_bookings_to_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.bookings_to_opportunities(_inputs(spark, data_dir).true_bookings())


# --- CRM history --------------------------------------------------------------------------------

# Default point in time of the point-in-time queries (naive UTC wall time).
DEFAULT_AS_OF = dt.datetime(2026, 4, 15)


def run_apply_opportunity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored current records of this snapshot; a second run finds nothing to change."""
    t = _inputs(spark, data_dir)
    name = f"derived/{spark.sparkContext.applicationId}/crm_records/{t.fingerprint('opportunities')}"
    records = CurrentOpportunities(spark, default_store(spark), name)
    records.load_snapshot(t.opportunities())
    return records.apply(t.opportunity_changes())


def run_opportunities_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return crm_history.opportunities_as_of(t.opportunities(), t.opportunity_changes(), DEFAULT_AS_OF)


def run_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return crm_history.stage_transitions(t.opportunities(), t.opportunity_changes())


def run_property_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return quality.property_name_mismatches(t.opportunities(), t.properties())


# --- point in time --------------------------------------------------------------------------

# Default cut-offs of the point-in-time queries (UTC).
DEFAULT_CUTOFF = dt.datetime(2026, 4, 15)
DEFAULT_EARLIER_CUTOFF = dt.datetime(2026, 4, 8)


def run_reconciliation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    return as_of.reconciliation_as_of(t.web_events(), t.opportunities(), t.opportunity_changes(), DEFAULT_CUTOFF)


def run_status_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir)
    events, snap, changes = t.web_events(), t.opportunities(), t.opportunity_changes()
    earlier = as_of.reconciliation_as_of(events, snap, changes, DEFAULT_EARLIER_CUTOFF)
    later = as_of.reconciliation_as_of(events, snap, changes, DEFAULT_CUTOFF)
    return as_of.status_changes(earlier, later)


# --- CSV export ---------------------------------------------------------------------------------

def run_export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export web events and opportunities as CSV folders and read the web events back."""
    t = _inputs(spark, data_dir)
    store = default_store(spark)
    csv_io.export_csv(store, t.web_events(), "export/web_events_csv")
    csv_io.export_csv(store, t.opportunities(), "export/opportunities_csv")
    return csv_io.read_latest_csv(spark, store, "export/web_events_csv", schemas.WEB_EVENTS)


def run_incremental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-by-batch reconciliation with a state folder of its own per application and data folder."""
    import hashlib

    from tallyline.plans.incremental import IncrementalReconciliation
    from tallyline.sources.store import TableStore

    t = _inputs(spark, data_dir)
    tag = hashlib.sha1(f"{spark.sparkContext.applicationId} {data_dir.rstrip('/')}".encode()).hexdigest()[:12]
    store = TableStore(spark, f"{default_store(spark).root}/incremental/{tag}")
    job = IncrementalReconciliation(spark, store)
    return job.run(t.web_events(), t.opportunities(), t.opportunity_changes())


def run_crm_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival chance of every keyed web booking, from a model fitted on the earlier dates."""
    from tallyline.operators import arrival_model

    t = _inputs(spark, data_dir)
    return arrival_model.crm_arrival_model(staged_web_purchases(spark, data_dir), t.opportunities(), t.true_bookings())


def run_revenue_variance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web versus CRM revenue of matched bookings per CRM booking source."""
    return reports.revenue_variance_by(reconciliation(spark, data_dir), "booking_source")


# Reference statements of the point-in-time jobs at their default cut-offs.
OPPORTUNITIES_AS_OF_SQL = crm_history.opportunities_as_of_sql(DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S"))
RECONCILIATION_AS_OF_SQL = as_of.reconciliation_as_of_sql(DEFAULT_CUTOFF)
STATUS_CHANGES_BETWEEN_RUNS_SQL = as_of.status_changes_sql(DEFAULT_EARLIER_CUTOFF, DEFAULT_CUTOFF)
INCREMENTAL_RECONCILIATION_SQL = with_ctes(
    crm_history.CANDIDATES_SQL,
    f"current_crm AS ({crm_history.current_state_sql_body()})",
    staging.PARSED_EVENTS_SQL,
    staging.STAGED_WEB_SQL,
    reconciliation_sql("current_crm"),
    body="SELECT * FROM recon",
)
