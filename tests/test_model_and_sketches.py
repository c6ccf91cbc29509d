"""Checks for queries without an exact SQL statement: the arrival model and the sketches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyline import jobs
from tallyline.functions import columns as C
from tallyline.operators import arrival_model
from tallyline.operators.staging import PARSED_EVENTS_SQL, STAGED_WEB_SQL
from tallyline.operators.reconcile import RECON_CTES
from tallyline.functions.sqltext import with_ctes
from tests.frames import duckdb_over


def test_arrival_model_beats_the_base_rate_on_held_out_dates(spark, sf001):
    scored = jobs.run_crm_arrival_model(spark, sf001)
    quality = arrival_model.held_out_quality(scored)
    assert quality["rows"] > 100
    assert quality["accuracy"] >= max(quality["base_rate"], 1 - quality["base_rate"])
    assert quality["auc"] > 0.5
    probs = scored.agg(F.min("arrival_probability"), F.max("arrival_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_arrival_examples_leave_out_tests_and_wait_for_late_records(spark):
    staged = "transaction_id string, user_pseudo_id string, event_date string, event_timestamp long, utm_source string, utm_campaign string, booking_value double, gclid string"
    web = spark.createDataFrame([("a", "u1", "20260401", 1, None, None, 5.0, None), ("b", "u2", "20260401", 1, None, None, 5.0, None),
                                 ("c", C.TEST_USER, "20260401", 1, None, None, 5.0, None), ("d", "u3", "20260408", 1, None, None, 5.0, None)], staged)
    crm = spark.sql("SELECT * FROM VALUES ('a', TIMESTAMP_NTZ'2026-04-01 10:00:00'), ('x', TIMESTAMP_NTZ'2026-04-10 09:00:00') t(confirmation_number, created_date)")
    hotels = spark.createDataFrame([("a", "h")], "transaction_id string, hotel string")
    examples = arrival_model.split_by_date(arrival_model.arrival_examples(web, crm, hotels))
    assert {(r.transaction_id, r.label, r.is_train) for r in examples.collect()} == {("a", 1.0, True), ("b", 0.0, True), ("d", None, False)}


def _exact(data_dir, sql):
    return {tuple(r[:-1]): r[-1] for r in duckdb_over(data_dir).sql(sql).fetchall()}


def _within(approx: dict, exact: dict, rel: float, share: float):
    assert set(approx) == set(exact)
    good = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= rel * max(v, 1))
    assert good >= share * len(exact)


def test_approx_daily_distinct_users(spark, sf001):
    got = jobs.run_approx_daily_distinct_users(spark, sf001).collect()
    users = _exact(sf001, "SELECT event_date, count(DISTINCT user_pseudo_id) FROM web_events GROUP BY 1")
    keys = _exact(sf001, with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL,
                                   body="SELECT event_date, count(DISTINCT transaction_id) FROM staged_web GROUP BY 1"))
    _within({(r.event_date,): r.users for r in got}, users, 0.05, 0.95)
    got_keys = {(r.event_date,): r.purchase_keys for r in got}
    _within({k: got_keys[k] for k in keys}, keys, 0.05, 0.95)


def test_approx_keys_by_source(spark, sf001):
    got = jobs.run_approx_keys_by_source(spark, sf001).collect()
    exact = _exact(sf001, with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body="""SELECT event_date, utm_source,
        count(DISTINCT transaction_id) FROM staged_web WHERE transaction_id IS NOT NULL GROUP BY 1, 2"""))
    _within({(r.event_date, r.utm_source): r.distinct_keys for r in got}, exact, 0.05, 0.95)
    rows = _exact(sf001, with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body="""SELECT event_date, utm_source,
        count(*) FROM staged_web WHERE transaction_id IS NOT NULL GROUP BY 1, 2"""))
    assert {(r.event_date, r.utm_source): r.rows for r in got} == rows


@pytest.mark.parametrize("q", [0.5, 0.9, 0.99])
def test_sync_lag_percentiles_rank_within_one_percent(spark, sf001, q):
    got = {r.booking_source: r for r in jobs.run_sync_lag_percentiles(spark, sf001).collect()}
    col = {0.5: "p50", 0.9: "p90", 0.99: "p99"}[q]
    lags = duckdb_over(sf001).sql(with_ctes(*RECON_CTES, body="""SELECT booking_source, list(time_diff_minutes)
        FROM recon WHERE match_status = 'matched' AND time_diff_minutes IS NOT NULL GROUP BY 1""")).fetchall()
    for source, values in lags:
        values = sorted(values)
        n = len(values)
        row = got[source]
        assert row.pairs == n
        value = row[col]
        assert value in values
        # rank positions occupied by the returned value vs the exact rank ceil(q * n)
        first = values.index(value) + 1
        last = n - values[::-1].index(value)
        exact_rank = max(1, -(-int(q * n * 1_000_000) // 1_000_000))
        distance = 0 if first <= exact_rank <= last else min(abs(first - exact_rank), abs(last - exact_rank))
        assert distance <= 0.01 * n + 1, (source, q, value)
