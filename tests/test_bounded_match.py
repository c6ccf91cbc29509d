"""Pairing within a bounded wait (made-up rows): in bound either way, at the bound, beyond it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tallyline import schemas
from tallyline.operators.reconcile import reconcile, reconcile_within

HOUR = 3_600_000_000
WAIT = 2 * HOUR


def _micros(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


BASE = dt.datetime(2026, 3, 1, 12, 0, 0)
WEB = [
    ("A", BASE),                              # partner 1 h later: in bound
    ("B", BASE),                              # partner 1 h earlier: in bound
    ("C", BASE),                              # partner exactly 2 h later: in bound
    ("D", BASE),                              # partner 2 h 1 min later: out of bound
    ("E", BASE),                              # two partners, one in and one out of bound
]
CRM = [
    ("A", BASE + dt.timedelta(hours=1)),
    ("B", BASE - dt.timedelta(hours=1)),
    ("C", BASE + dt.timedelta(hours=2)),
    ("D", BASE + dt.timedelta(hours=2, minutes=1)),
    ("E", BASE + dt.timedelta(minutes=30)),
    ("E", BASE + dt.timedelta(days=1)),
    (None, BASE),
]


def _frames(spark):
    web = spark.createDataFrame(
        [(t.strftime("%Y%m%d"), _micros(t), "purchase", "u", k, 100.0, None, None, None) for k, t in WEB],
        schemas.STAGED_WEB_PURCHASES,
    )
    crm = spark.createDataFrame(
        [(f"O{i}", k, t, "Hotel", t, t, 1, 100.0, "Confirmed", "google", None, None, None, t)
         for i, (k, t) in enumerate(CRM)],
        schemas.OPPORTUNITIES,
    )
    return web, crm


def test_bounded_pairs(spark):
    web, crm = _frames(spark)
    got = Counter((r.transaction_id, r.match_status) for r in reconcile_within(web, crm, WAIT).collect())
    assert got == Counter({
        ("A", "matched"): 1, ("B", "matched"): 1, ("C", "matched"): 1,
        ("D", "ga4_only"): 1, ("D", "sf_only"): 1,
        ("E", "matched"): 1, ("E", "sf_only"): 1,
        (None, None): 1,
    })


def test_unbounded_wait_is_the_plain_match(spark):
    web, crm = _frames(spark)
    unbounded = Counter(tuple(r) for r in reconcile_within(web, crm, 10**15).collect())
    assert unbounded == Counter(tuple(r) for r in reconcile(web, crm).collect())
