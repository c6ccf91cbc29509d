"""Incremental reconciliation equals a full rebuild whatever arrives late, stops or is replayed (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyline import schemas
from tallyline.operators import crm_history, staging
from tallyline.operators.reconcile import reconcile
from tallyline.plans.incremental import IncrementalReconciliation, arrival_batches
from tallyline.sources.store import TableStore
from tallyline.sources.tables import InputTables
from tests.frames import multiset_diff, spark_rows

UTC = dt.timezone.utc
WEEK = dt.timedelta(days=7)


def _event(key, arrived):
    params = f"[{{'key': 'transaction_id', 'value': {{'string_value': '{key}'}}}}]"
    return ("20260201", 1_769_940_000_000_000, "purchase", "u1", params, arrived)


def _record(oid, key, stage="Booked", modified=dt.datetime(2026, 2, 1)):
    day = dt.datetime(2026, 3, 1)
    return (oid, key, dt.datetime(2026, 2, 1), "Hotel", day, day, 1, 100.0, stage, "google", None, None, None, modified)


def _day(day, hour=0):
    return dt.datetime(2026, 2, day, hour, tzinfo=UTC)


EVENTS = [_event("k1", _day(1)), _event("k2", _day(2)), _event("k3", _day(9)), _event("k3", _day(9)), _event("k4", None)]
SNAPSHOT = [_record("O1", "k1"), _record("O2", "k2"), _record("O3", None), _record(None, "k9")]
CHANGES = [
    (1, *_record("O1", "k5", modified=dt.datetime(2026, 2, 9)), False, _day(9)),  # k1 is renamed to k5
    (2, *_record("O2", "k2", modified=dt.datetime(2026, 2, 9)), True, _day(10)),
    (3, *_record("O3", "k3", modified=dt.datetime(2026, 2, 9)), False, _day(10)),
]


def _tables(spark, events=EVENTS, changes=CHANGES):
    return (spark.createDataFrame(events, schemas.WEB_EVENTS), spark.createDataFrame(SNAPSHOT, schemas.OPPORTUNITIES),
            spark.createDataFrame(changes, schemas.OPPORTUNITY_CHANGES))


def _assert_current(job, tables):
    events, snapshot, changes = tables
    full = reconcile(staging.stage_web_purchases(events), crm_history.apply_opportunity_changes(snapshot, changes))
    assert multiset_diff(spark_rows(job.reconciliation()), spark_rows(full)) == ([], [])


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Stops the job before one of its writes."""

    writes_left = 0

    def write_version(self, *args, **kwargs):
        if self.writes_left == 0:
            raise Stopped
        self.writes_left -= 1
        return super().write_version(*args, **kwargs)


def test_stop_between_any_two_writes(spark, tmp_path):
    tables = _tables(spark)
    first, second = arrival_batches(tables[0], tables[2], WEEK)
    job = IncrementalReconciliation(spark, StoppingStore(spark, str(tmp_path)), parts=4)
    job.store.writes_left = 5
    job.apply(first, *tables)
    for writes in range(1, 5):
        job.store.writes_left = writes
        with pytest.raises(Stopped):
            job.apply(second, *tables)
    job = IncrementalReconciliation(spark, TableStore(spark, str(tmp_path)))
    job.run(*tables, WEEK)
    _assert_current(job, tables)
    job.apply(second, *tables)  # a replay changes nothing
    _assert_current(job, tables)


def test_rows_that_arrive_later_in_a_finished_window(spark, tmp_path):
    job = IncrementalReconciliation(spark, TableStore(spark, str(tmp_path)), parts=4)
    job.run(*_tables(spark), WEEK)
    before = job.progress()
    later = _tables(spark, EVENTS + [_event("k7", _day(9, 1))], CHANGES)
    job.run(*later, WEEK)
    _assert_current(job, later)
    kept = [a == b for a, b in zip(before.matches, job.progress().matches)]
    assert kept.count(False) == 1  # only the part of the new key is written again
    assert job.progress().records == before.records
    job.run(*later, WEEK)
    assert job.progress().batch == before.batch + 1  # nothing new, no further batch


def test_empty_exports(spark, tmp_path):
    tables = [table.limit(0) for table in _tables(spark)]
    assert IncrementalReconciliation(spark, TableStore(spark, str(tmp_path))).run(*tables).count() == 0


def test_all_batches_of_the_exports(spark, sf0001, tmp_path):
    t = InputTables(spark, sf0001)
    tables = (t.web_events(), t.opportunities(), t.opportunity_changes())
    job = IncrementalReconciliation(spark, TableStore(spark, str(tmp_path)))
    job.run(*tables, dt.timedelta(days=28))
    _assert_current(job, tables)
