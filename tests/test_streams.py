"""Streams over made-up files that arrive in two deliveries, with a restart between them."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from tallyline import schemas
from tallyline.operators import crm_history, quality, staging
from tallyline.operators.reconcile import reconcile_within
from tallyline.sources.store import TableStore
from tallyline.sources.tables import InputTables
from tallyline.streaming.quality_stream import QualityCountStream
from tallyline.streaming.reconcile_stream import DEFAULT_WAIT, StreamingReconciliation
from tallyline.streaming.upsert_stream import OpportunityUpsertStream

DAY = 86_400_000_000


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="streams-")


def test_a_late_partner_replaces_the_unmatched_row(spark, folder):
    event = lambda day, key: ("20260201", day * DAY, "purchase", "u", f"[{{'key': 'transaction_id', 'value': {{'string_value': '{key}'}}}}]", None)
    record = lambda day, key: (key or "none", key, dt.datetime(1970, 1, 1) + dt.timedelta(days=day), *[None] * 5, "Booked", *[None] * 4, dt.datetime(2026, 1, 1))
    land = lambda name, part, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}/{part}")
    store, seen = TableStore(spark, f"{folder}/tables"), []
    deliveries = [([event(1, "late"), event(1, "late"), event(1, "far"), event(9, "new")], [record(1, "crm"), record(5, "far"), record(5, None)]),
                  ([event(10, "crm")], [record(3, "late"), record(12, "new")])]
    for part, (events, records) in enumerate(deliveries):
        land("web", part, events, schemas.WEB_EVENTS)
        land("crm", part, records, schemas.OPPORTUNITIES)
        job = StreamingReconciliation(spark, store)  # a new object each time, as after a restart
        ended = job.run(f"{folder}/web/*", f"{folder}/crm/*")
        seen.append(Counter((r.transaction_id, r.match_status) for r in job.table().collect()))
    # "new" could still find a partner after the first delivery, and was held back.
    assert seen[0] == {("late", "ga4_only"): 2, ("far", "ga4_only"): 1, ("crm", "sf_only"): 1, ("far", "sf_only"): 1, (None, None): 1}
    assert seen[1] == {("late", "matched"): 2, ("far", "ga4_only"): 1, ("crm", "sf_only"): 1, ("far", "sf_only"): 1, (None, None): 1, ("new", "matched"): 1}
    whole = reconcile_within(staging.stage_web_purchases(spark.read.parquet(f"{folder}/web/*")), spark.read.parquet(f"{folder}/crm/*"), 3 * DAY)
    assert rows_of(ended) == rows_of(whole) and DEFAULT_WAIT == dt.timedelta(days=3)


def test_changes_and_quality_counts_end_as_the_batch_jobs(spark, sf0001, folder):
    t, store = InputTables(spark, sf0001), TableStore(spark, f"{folder}/tables")
    for part in range(2):
        t.opportunity_changes().where(f"change_id % 2 = {part}").coalesce(1).write.parquet(f"{folder}/changes/{part}")
        t.web_events().where(f"event_timestamp % 2 = {part}").coalesce(1).write.parquet(f"{folder}/web/{part}")
        current = OpportunityUpsertStream(spark, store).run(t.opportunities(), f"{folder}/changes/*")
        daily = QualityCountStream(spark, store).run(f"{folder}/web/*")
    assert rows_of(current) == rows_of(crm_history.apply_opportunity_changes(t.opportunities(), t.opportunity_changes()))
    assert rows_of(daily) == rows_of(quality.daily_quality_trend(t.web_events()))
