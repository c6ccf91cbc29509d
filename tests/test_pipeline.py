"""The daily run, the table store, plan shapes and the reshape round trip."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tallyline import jobs, schemas
from tallyline.operators import reshape, staging
from tallyline.operators.reconcile import reconcile
from tallyline.plans import daily_run
from tallyline.plans.daily_run import DailyReconciliation
from tallyline.sources import csv_io
from tallyline.sources.store import TableStore
from tallyline.sources.tables import InputTables

TABLES = [daily_run.STAGED_WEB, daily_run.STAGED_CRM, daily_run.QUALITY, daily_run.RECONCILIATION,
          *[f"reports/{name}" for name in daily_run.REPORTS]]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_run_is_safe_to_repeat(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="daily-"))
    first = DailyReconciliation(spark, sf0001, store)
    summary = first.run()
    snapshot = {name: _rows(store.read(name)) for name in TABLES}
    recon_rows = sum(snapshot[daily_run.RECONCILIATION].values())
    assert sum(r.record_count for r in summary.collect()) == recon_rows
    assert first.row_counts[daily_run.RECONCILIATION] == recon_rows

    # a run stopped after staging, then a full rerun: every table equals the clean run
    DailyReconciliation(spark, sf0001, store).stage_web_events()
    DailyReconciliation(spark, sf0001, store).run()
    assert {name: _rows(store.read(name)) for name in TABLES} == snapshot


def test_report_order_is_kept(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="daily-"))
    DailyReconciliation(spark, sf0001, store).run()
    counts = [r.record_count for r in store.read("reports/match_summary").collect()]
    assert counts == sorted(counts, reverse=True)
    dates = [r.date for r in store.read("reports/daily_match_rate").collect()]
    assert dates == sorted(dates, reverse=True) and len(dates) <= 10


def test_uncommitted_versions_are_invisible(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.write(spark.range(3), "t")
    # a later write interrupted before its commit marker
    os.makedirs(os.path.join(root, "t", "v9999999999999-interrupted"))
    with open(os.path.join(root, "t", "v9999999999999-interrupted", "part-0.parquet"), "wb") as f:
        f.write(b"partial")
    assert store.read("t").count() == 3


def test_plans_stay_in_the_jvm_and_parse_once(spark, sf001):
    staged = staging.stage_web_purchases(InputTables(spark, sf001).web_events())
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    recon = reconcile(staged, InputTables(spark, sf001).opportunities())
    for df in (staged, recon, jobs.run_event_param_key_profile(spark, sf001), jobs.run_daily_quality_trend(spark, sf001)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text
    # heavy keys can be split: no full outer join, which adaptive execution leaves whole
    recon_plan = recon._jdf.queryExecution().optimizedPlan().toString()
    assert (recon_plan.count("Join FullOuter"), recon_plan.count("Join Inner"), recon_plan.count("Join LeftAnti")) == (0, 1, 2)


def test_bookings_survive_events_csv_and_staging(spark, sf001):
    t = InputTables(spark, sf001)
    events = reshape.nested_params_to_text(reshape.bookings_to_events(t.true_bookings()))
    raw = events.withColumn("ingested_at", F.timestamp_micros(F.col("event_timestamp")))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "events")
    csv_io.write_csv(raw.select(*schemas.WEB_EVENTS.fieldNames()), path)
    staged = staging.stage_web_purchases(csv_io.read_csv(spark, path, schemas.WEB_EVENTS))
    got = staged.select("transaction_id", "booking_value", "gclid", "utm_source", "utm_campaign")

    def blank_to_null(c):
        return F.when(F.col(c) != F.lit(""), F.col(c))

    web = t.true_bookings().where(F.col("booking_channel") == "web")
    expected = web.select("transaction_id", "booking_value", blank_to_null("gclid").alias("gclid"),
                          blank_to_null("utm_source").alias("utm_source"),
                          blank_to_null("utm_campaign").alias("utm_campaign"))
    assert _rows(got) == _rows(expected)


def test_match_row_count_invariant(spark, sf001):
    t = InputTables(spark, sf001)
    staged = staging.stage_web_purchases(t.web_events())
    recon = reconcile(staged, t.opportunities())
    web = staged.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").count()
    crm = t.opportunities().where("stage_name <> 'Cancelled'")
    crm_keyed = crm.where(F.col("confirmation_number").isNotNull()).groupBy(
        F.col("confirmation_number").alias("transaction_id")).count()
    joined = web.alias("w").join(crm_keyed.alias("c"), "transaction_id", "full_outer")
    expected = joined.select(
        F.when(F.col("w.count").isNotNull() & F.col("c.count").isNotNull(), F.col("w.count") * F.col("c.count"))
        .otherwise(F.coalesce(F.col("w.count"), F.col("c.count"))).alias("n")
    ).agg(F.sum("n")).first()[0] + crm.where(F.col("confirmation_number").isNull()).count()
    assert recon.count() == expected


def test_daily_run_from_csv_exports_equals_parquet_run(spark, sf0001):
    from tallyline.operators.reports import row_counts

    t = InputTables(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="exports-")
    csv_io.write_csv(t.web_events(), os.path.join(folder, "events"))
    csv_io.write_csv(t.opportunities(), os.path.join(folder, "opportunities"))
    source = csv_io.CsvInputs(spark, os.path.join(folder, "events"), os.path.join(folder, "opportunities"))
    from_csv = DailyReconciliation(spark, source, TableStore(spark, tempfile.mkdtemp(prefix="daily-"))).run()
    from_parquet = DailyReconciliation(spark, sf0001, TableStore(spark, tempfile.mkdtemp(prefix="daily-"))).run()
    assert _rows(from_csv) == _rows(from_parquet)
    counts = {r.table: r.rows for r in row_counts({"events": t.web_events(), "crm": t.opportunities()}).collect()}
    assert counts == {"events": t.web_events().count(), "crm": t.opportunities().count()}
