"""CRM state from snapshot plus change feed, on made-up records with awkward deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyline import schemas
from tallyline.operators import crm_history

T = dt.datetime


def _record(oid, key, stage, lmd, amount=100.0):
    return (oid, key, T(2026, 2, 1), "Hotel", T(2026, 3, 1, 15), T(2026, 3, 2, 15), 1, amount, stage, "google",
            None, None, None, lmd)


SNAPSHOT = [
    _record("O1", "K1", "Booked", T(2026, 2, 1)),
    _record("O2", "K2", "Booked", T(2026, 2, 1)),
    _record("O3", "K3", "Booked", T(2026, 2, 5)),
    _record("O3", "K3", "Booked", T(2026, 2, 5)),  # exact repeat
]


def _change(cid, rec, deleted, synced):
    return (cid, *rec, deleted, synced)


UTC = dt.timezone.utc
CHANGES = [
    _change(1, _record("O1", "K1", "Confirmed", T(2026, 2, 10)), False, T(2026, 2, 10, tzinfo=UTC)),
    # an older edit delivered late must not win
    _change(2, _record("O1", "K1", "Cancelled", T(2026, 2, 8)), False, T(2026, 2, 12, tzinfo=UTC)),
    # the same change delivered twice
    _change(1, _record("O1", "K1", "Confirmed", T(2026, 2, 10)), False, T(2026, 2, 10, tzinfo=UTC)),
    _change(3, _record("O2", "K2", "Booked", T(2026, 2, 9)), True, T(2026, 2, 9, tzinfo=UTC)),
    # an edit older than the deletion, delivered after it
    _change(4, _record("O2", "K2", "Confirmed", T(2026, 2, 7)), False, T(2026, 2, 11, tzinfo=UTC)),
    # same time as the snapshot row: the change wins
    _change(5, _record("O3", " k3", "Confirmed", T(2026, 2, 5)), False, T(2026, 2, 6, tzinfo=UTC)),
    _change(6, _record("O4", "K4", "Booked", T(2026, 2, 3)), False, T(2026, 2, 4, tzinfo=UTC)),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(SNAPSHOT, schemas.OPPORTUNITIES),
            spark.createDataFrame(CHANGES, schemas.OPPORTUNITY_CHANGES))


def test_current_state(tables):
    snap, changes = tables
    rows = {r.opportunity_id: (r.confirmation_number, r.stage_name)
            for r in crm_history.apply_opportunity_changes(snap, changes).collect()}
    assert rows == {"O1": ("K1", "Confirmed"), "O3": (" k3", "Confirmed"), "O4": ("K4", "Booked")}


def test_state_as_of(tables):
    snap, changes = tables
    rows = {r.opportunity_id: r.stage_name
            for r in crm_history.opportunities_as_of(snap, changes, T(2026, 2, 8, 12)).collect()}
    assert rows == {"O1": "Cancelled", "O2": "Confirmed", "O3": "Confirmed", "O4": "Booked"}
    assert crm_history.opportunities_as_of(snap, changes, T(2026, 1, 1)).count() == 0


def test_stage_transitions(tables):
    snap, changes = tables
    got = {(r.from_stage, r.to_stage): r.transitions
           for r in crm_history.stage_transitions(snap, changes).collect()}
    # O1: Booked -> Cancelled -> Confirmed; O2: Booked -> Confirmed -> Booked; O3: Booked -> Confirmed
    assert got == {("Booked", "Cancelled"): 1, ("Cancelled", "Confirmed"): 1, ("Booked", "Confirmed"): 2,
                   ("Confirmed", "Booked"): 1}
