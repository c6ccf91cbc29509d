"""Hand-built staged rows that reach every branch of the match and its reports.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tallyline import schemas
from tallyline.operators import quality, reports
from tallyline.operators.reconcile import reconcile, reconcile_compact
from tallyline.plans.daily_run import compute_reports


def _micros(s: str) -> int:
    t = dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


WEB = [
    ("A", "2025-10-01 10:00:50", "u1", 200.0, "g1"),
    ("B", "2025-10-01 23:55:00", "u2", 300.0, "g2"),
    ("C", "2025-10-02 09:00:00", "u3", 400.0, None),
    ("D", "2025-10-02 12:00:00", "u4", 500.0, "g4"),
    ("E", "2025-10-02 13:00:00", "u5", 150.0, None),
    ("E", "2025-10-02 13:01:00", "u5", 150.0, None),
    ("T", "2025-10-02 14:00:00", "test_user_internal", 99.99, None),
    ("L", "2025-10-03 08:00:00", "u6", 99.0, None),
    ("X", "2025-10-03 09:00:00", "u7", 100.0, "g7"),
    ("N", "2025-10-03 10:00:00", "u8", None, None),
    (None, "2025-10-03 11:00:00", "test_user_internal", 50.0, None),
]

CRM = [
    ("A", "2025-10-01 10:01:10", 200.0, "Confirmed", "google", "g1"),
    ("B", "2025-10-02 00:05:00", 280.0, "Booked", "google", None),
    ("C", "2025-10-02 09:15:00", 400.0, "Confirmed", "google", "g3"),
    ("D", "2025-10-02 11:58:00", 500.0, "Confirmed", "google", "g9"),
    ("E", "2025-10-02 13:05:00", 150.0, "Confirmed", "email", None),
    ("X", "2025-10-03 09:05:00", 100.0, "Cancelled", "google", "g7"),
    ("N", "2025-10-03 10:05:00", 700.0, None, "direct", None),
    ("P", "2025-10-03 15:00:00", 900.0, "Confirmed", "phone", None),
    (None, "2025-10-03 16:00:00", 600.0, "Confirmed", "phone", None),
]


@pytest.fixture(scope="module")
def sides(spark):
    web = spark.createDataFrame(
        [
            (ts[:10].replace("-", ""), _micros(ts), "purchase", user, key, value, gclid, None, None)
            for key, ts, user, value, gclid in WEB
        ],
        schemas.STAGED_WEB_PURCHASES,
    )
    crm = spark.createDataFrame(
        [
            (f"OPP{i}", key, dt.datetime.fromisoformat(ts), "Hotel", dt.datetime(2025, 11, 1, 15), None, 2,
             amount, stage, source, gclid, None, None, dt.datetime.fromisoformat(ts))
            for i, (key, ts, amount, stage, source, gclid) in enumerate(CRM)
        ],
        schemas.OPPORTUNITIES,
    )
    return web, crm


@pytest.fixture(scope="module")
def recon(sides):
    web, crm = sides
    return reconcile(web, crm).cache()


EXPECTED = [
    ("A", "2025-10-01", "matched", "gclid_matched", 1, False),
    ("B", "2025-10-01", "matched", "gclid_in_ga4_only", 10, False),
    ("C", "2025-10-02", "matched", "gclid_in_sf_only", 15, False),
    ("D", "2025-10-02", "matched", "gclid_mismatch", -2, False),
    ("E", "2025-10-02", "matched", "no_gclid", 5, False),
    ("E", "2025-10-02", "matched", "no_gclid", 4, False),
    ("T", "2025-10-02", "ga4_only", "no_gclid", None, True),
    ("L", "2025-10-03", "ga4_only", "no_gclid", None, False),
    ("X", "2025-10-03", "ga4_only", "gclid_in_ga4_only", None, False),
    ("N", "2025-10-03", "ga4_only", "no_gclid", None, False),
    ("P", "2025-10-03", "sf_only", "no_gclid", None, None),
    (None, "2025-10-03", None, "no_gclid", None, None),
]


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


def test_join_rows(recon):
    got = [
        (r.transaction_id, r.date.isoformat(), r.match_status, r.gclid_status, r.time_diff_minutes, r.is_test_booking)
        for r in recon.collect()
    ]
    assert sorted(got, key=_key) == sorted(EXPECTED, key=_key)
    assert recon.schema.simpleString() == schemas.RECONCILIATION.simpleString()


def test_compact_labels(sides):
    web, crm = sides
    got = sorted(((r.transaction_id, r.match_status, r.gclid_status) for r in reconcile_compact(web, crm).collect()),
                 key=_key)
    expected = sorted([
        ("A", "matched", "gclid_matched"), ("B", "matched", "gclid_lost_in_sf"), ("C", "matched", "no_gclid"),
        ("D", "matched", "no_gclid"), ("E", "matched", "no_gclid"), ("E", "matched", "no_gclid"),
        ("T", "ga4_only", "no_gclid"), ("L", "ga4_only", "no_gclid"), ("X", "ga4_only", "gclid_lost_in_sf"),
        ("N", "ga4_only", "no_gclid"), ("P", "sf_only", "no_gclid"), (None, "sf_only", "no_gclid"),
    ], key=_key)
    assert got == expected


def test_quality_summary(sides):
    web, crm = sides
    row = quality.quality_summary(web, crm).first().asDict()
    assert row == {"ga4_nulls": 1, "sf_nulls": 1, "ga4_dupes": 1, "test_bookings": 2}


def test_match_summary_in_order(recon):
    rows = [tuple(r) for r in reports.match_summary(recon).collect()]
    assert rows == [("matched", 6, 50.0), ("ga4_only", 4, 33.33), ("sf_only", 1, 8.33), (None, 1, 8.33)]


def test_click_id_summary(recon):
    rows = {r.gclid_status: (r.record_count, r.percentage) for r in reports.click_id_summary(recon).collect()}
    assert rows == {"no_gclid": (2, 33.33), "gclid_matched": (1, 16.67), "gclid_in_ga4_only": (1, 16.67),
                    "gclid_in_sf_only": (1, 16.67), "gclid_mismatch": (1, 16.67)}
    assert reports.click_id_summary(recon).first().gclid_status == "no_gclid"


def test_web_only_reasons(recon):
    rows = {r.likely_reason: r["count"] for r in reports.web_only_reasons(recon).collect()}
    assert rows == {"Unknown - Needs Investigation": 2, "Test Booking": 1, "Low Value (Possible Fraud)": 1}


def test_crm_only_by_source(recon):
    assert [tuple(r) for r in reports.crm_only_by_source(recon).collect()] == [("phone", 1)]


def test_daily_match_rate_newest_first(recon):
    rows = [(r.date.isoformat(), r.total_bookings, r.matched, r.match_rate_pct)
            for r in reports.daily_match_rate(recon).collect()]
    assert rows == [("2025-10-03", 5, 0, 0.0), ("2025-10-02", 5, 4, 80.0), ("2025-10-01", 2, 2, 100.0)]


def test_revenue_variance(recon):
    row = reports.revenue_variance(recon).first()
    assert (row.total_ga4_revenue, row.total_sf_revenue, row.revenue_difference, row.diff_percentage) == (
        1700.0, 1680.0, 20.0, 1.18)


def test_revenue_variance_without_matches(recon):
    row = reports.revenue_variance(recon.where("match_status <> 'matched'")).collect()
    assert len(row) == 1 and all(v is None for v in row[0])


def test_reports_follow_from_one_set_of_groups(recon):
    direct, grouped = compute_reports(recon), compute_reports(reports.report_groups(recon))
    assert {name: report.collect() for name, report in grouped.items()} == {name: report.collect() for name, report in direct.items()}


def test_match_rate_alerts_strict(recon):
    dates = [r.date.isoformat() for r in reports.match_rate_alerts(recon).collect()]
    assert dates == ["2025-10-03"]
