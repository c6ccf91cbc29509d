"""Click-id repair, channel revenue, bookings and their money, on made-up rows with one row for each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyline import schemas
from tallyline.operators import bookings, browsing, crm_history, monitoring, staging, truth
from tallyline.plans import as_of

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, 10)
MINUTE = 60_000_000


def micros(minute):
    return int(START.replace(tzinfo=UTC).timestamp()) * 1_000_000 + minute * MINUTE


@pytest.fixture(scope="module")
def make(spark):
    """Builders for the input tables from the few values a test cares about."""
    class Make:
        def events(self, *rows):
            """(minute, name, browser, {parameter: text or number})"""
            def text(params):
                return str([{"key": k, "value": {"string_value" if isinstance(v, str) else "double_value": v}} for k, v in params.items()])
            return spark.createDataFrame([(
                "20260301", micros(minute), name, user, params if isinstance(params, str) else text(params),
                START.replace(tzinfo=UTC)) for minute, name, user, params in rows], schemas.WEB_EVENTS)

        def crm(self, *rows):
            """(id, key, {column: value}); created ten minutes after the start"""
            base = dict(created_date=START + dt.timedelta(minutes=10), stage_name="Booked", last_modified_date=START, amount=100.0)
            return spark.createDataFrame([tuple(({"opportunity_id": i, "confirmation_number": key} | base | more).get(c)
                                                for c in schemas.OPPORTUNITIES.fieldNames()) for i, key, more in rows], schemas.OPPORTUNITIES)

        def changes(self, *rows):
            """(change id, record, key, {column: value}, deleted, delivered)"""
            crm = self.crm(*[(i, key, more) for _, i, key, more, *_ in rows]).collect()
            return spark.createDataFrame([(n, *record, deleted, at.replace(tzinfo=UTC)) for record, (n, _, _, _, deleted, at) in zip(crm, rows)],
                                         schemas.OPPORTUNITY_CHANGES)
    return Make()


def purchases_of(events):
    return staging.dedup_purchases(staging.stage_web_purchases(events, keep_ingested=True))


def test_click_id_of_a_page_address(spark):
    addresses = {"https://h/?a=1&gclid=X%20y&b=2#gclid=no": "X%20y", "https://h/?gclid=&gclid=second": "second", "https://h/?xgclid=no": None,
                 "https://h/#?gclid=no": None, "https://h/gclid=no": None, "https://h/?gclid=end#top": "end", "h?" + "p=1&" * 5000 + "gclid=far": "far"}
    frame = spark.createDataFrame([(a,) for a in addresses], "url string")
    assert {r.url: r.id for r in frame.select("url", browsing.page_click_id(frame.url).alias("id")).collect()} == addresses


def test_lost_click_ids_are_restored_once(make):
    view = lambda gclid: {"page_location": f"https://h/?gclid={gclid}"}
    google = {"utm_source": "google"}
    events = make.events(
        (100, "purchase", "u", {"transaction_id": "own", "gclid": "G1"}),
        (-100, "page_view", "u", view("old")), (90, "page_view", "u", view("a")), (90, "scroll", "u", view("b")), (101, "page_view", "u", view("late")),
        (100, "purchase", "u", {"transaction_id": "browsed", **google}), (100, "purchase", "u", {"transaction_id": "bing", "utm_source": "bing"}),
        (5, "purchase", "u", {"transaction_id": "carried", **google}), (100, "purchase", "v", {"transaction_id": "no view", **google}),
        (100, "purchase", "u", {"transaction_id": "kept", **google}), (100, "purchase", "u", {"transaction_id": "gone", "gclid": "G2"}))
    crm = make.crm(("1", "own", {"gclid__c": "g1"}), ("2", "own", {"gclid__c": "G1"}), ("3", "browsed", {}), ("4", "bing", {}), ("5", "carried", {}),
                   ("6", "no view", {}), ("7", "kept", {"gclid__c": "K"}), ("8", "gone", {"stage_name": "Cancelled"}), ("9", "gone", {"stage_name": None}))
    repair = lambda records: {r.opportunity_id: tuple(r)[2:] for r in browsing.repair_click_ids(
        purchases_of(events), records, browsing.browser_trail(events)).collect()}
    assert repair(crm) == {"1": ("g1", "G1", "purchase"), "3": (None, "b", "browsing"), "5": (None, "old", "browsing")}
    assert repair(make.crm(("1", "own", {"gclid__c": "G1"}), ("3", "browsed", {"gclid__c": "b"}), ("5", "carried", {"gclid__c": "old"}))) == {}


def test_revenue_is_credited_to_the_sources_since_the_purchase_before(make):
    source = lambda name: {"utm_source": name}
    events = make.events(
        (0, "page_view", "u", source("early")), (10, "purchase", "u", {"transaction_id": "A"}),
        (10, "page_view", "u", source("same instant")), (11, "page_view", "u", source("news")), (11, "page_view", "u", source("news")),
        (12, "page_view", "u", source("ads")), (2000, "page_view", "u", source("news")), (2000, "purchase", "u", {"transaction_id": "B", **source("mail")}),
        (2001, "page_view", "u", source("after")), (10, "purchase", "w", {"transaction_id": "C"}), (5, "page_view", "w", "cut off"))
    crm = make.crm(("1", "A", {"amount": 10.0}), ("2", "A", {"amount": None}), ("3", "B", {"amount": 90.0}), ("4", "C", {"amount": 7.0}),
                   ("5", "B", {"amount": 5.0, "stage_name": "Cancelled"}))
    got = {r.utm_source: tuple(r)[1:] for r in browsing.channel_revenue(purchases_of(events), crm, browsing.browser_trail(events)).collect()}
    assert got == {"early": (1, 10.0, 0.0, 5.0), "same instant": (1, 0.0, 10.0, 5.0), "news": (1, 90.0, 0.0, 30.0), "ads": (1, 0.0, 0.0, 30.0),
                   "mail": (1, 0.0, 90.0, 30.0), "direct": (1, 7.0, 7.0, 7.0)}


def test_visits_end_after_a_long_gap(make):
    events = make.events(
        (0, "page_view", "u", {}), (30, "view_item", "u", {"utm_source": "a"}), (30, "view_item", "u", {"utm_source": "b"}),
        (61, "purchase", "u", {"gclid": "G"}), (61, "purchase", "u", {"gclid": "G"}), (0, "purchase", "test_user_internal", {}), (0, "other", "v", "[cut"))
    funnel = {(r.utm_source, r.step): (r.step_name, r.visits, r.ad_visits) for r in browsing.visit_funnel(browsing.browser_trail(events)).collect()}
    assert [funnel["a", step][1:] for step in range(1, 6)] == [(1, 0), (1, 0), (0, 0), (0, 0), (0, 0)]
    assert [funnel["direct", step][1:] for step in range(1, 6)] == [(2, 1), (1, 1), (1, 1), (1, 1), (1, 1)]
    assert funnel["a", 4][0] == "add_payment_info" and len(funnel) == 10


def test_only_mutually_unique_pairs_match_without_a_key(make):
    buy = lambda key, value, **more: {"value": value, **({"transaction_id": key} if key else {}), **more}
    at = lambda minute, amount, **more: {"created_date": START + dt.timedelta(minutes=minute), "amount": amount, **more}
    events = make.events(
        (0, "purchase", "u", buy(None, 10.0)), (3, "purchase", "u", buy(None, 10.0)),  # one purchase sent twice
        (0, "purchase", "v", buy("(not set)", 20.0, utm_source="a")), (0, "purchase", "w", buy("K3", 30.0)), (0, "purchase", "w", buy(None, 40.0)),
        (0, "purchase", "x", buy(None, 50.0)), (1, "purchase", "y", buy(None, 50.0)), (0, "purchase", "z", buy("same", 60.0)),
        (0, "purchase", "z", buy("K7", 70.0)), (0, "purchase", "test_user_internal", buy(None, 80.0)))
    crm = make.crm(("1", "C1", at(15, 10.0)), ("2", "C2", at(5, 20.0, utm_source__c="a")), ("3", None, at(10, 30.0)), ("3", None, at(10, 30.0)),
                   ("4", "C4", at(16, 40.0)), ("5", "C5", at(8, 50.0)), ("6", "same", at(8, 60.0)), ("7", "C7", at(8, 70.0)), ("8", None, at(8, 80.0)),
                   ("9", None, at(8, 60.0)))
    staged = staging.stage_web_purchases(events, keep_ingested=True)
    got = {r.opportunity_id: (r.transaction_id, r.user_pseudo_id, r.event_timestamp) for r in bookings.match_without_key(staged, crm).collect()}
    assert got == {"1": (None, "u", micros(0)), "2": ("(not set)", "v", micros(0)), "3": ("K3", "w", micros(0))}


def test_one_row_per_booking(spark, make):
    events = make.events(
        (1, "purchase", "u", {"transaction_id": " ßk ", "value": 1.0, "gclid": "second"}), (0, "purchase", "u", {"transaction_id": "SSK", "value": 5.0}),
        (0, "purchase", "u", {"transaction_id": "web", "value": 2.0}), (0, "purchase", "u", {"transaction_id": "(Not Set)"}), (0, "purchase", "u", {}),
        (0, "purchase", "test_user_internal", {"transaction_id": "TEST1"}))
    later = {"created_date": START + dt.timedelta(days=1)}
    crm = make.crm(("1", "ssk", {"amount": 9.0}), ("2", "ssk", {**later, "amount": None, "gclid__c": "C", "property_name": " HÔTEL "}), ("3", " ", {}), ("4", None, {}),
                   ("5", "crm", {"stage_name": "Cancelled"}))
    hotels = spark.createDataFrame([(2, "Hôtel", "c", "FR", 3, None), (1, "hôtel", "c", "FR", 4, None)],
                                   "property_id long, property_name string, city string, country_code string, room_count long, opened_on date")
    staged = staging.stage_web_purchases(events, keep_ingested=True)
    got = {r.booking_key: r for r in bookings.unified_bookings(staged, crm, hotels).collect()}
    assert {k: r.match_status for k, r in got.items()} == {"SSK": "matched", "WEB": "ga4_only", "CRM": "sf_only"}
    assert tuple(got["SSK"])[2:5] == (START, 5.0, "C") and got["SSK"].property_id == 1 and got["CRM"].stage_name == "Cancelled"
    assert bookings.rows_without_key(staged, crm).count() == 4


def test_nights_and_money_add_up(spark, make):
    stay = lambda nights, days, **more: {"nights": nights, "check_in_date": dt.datetime(2026, 3, 1, 15), "property_name": "H",
                                         "check_out_date": dt.datetime(2026, 3, 1 + days, 11), **more}
    crm = make.crm(("1", "A", stay(2, 2)), ("2", "A", stay(1, 1, amount=None)), ("3", "B", stay(2, 1)), ("4", "B", stay(0, 0)), ("5", None, stay(None, 1)),
                   ("6", None, stay(1, 1, property_name="?")), ("7", "C", stay(1, 1, stage_name="Cancelled")))
    hotels = spark.createDataFrame([(1, "h", 3)], "property_id long, property_name string, room_count long")
    stays = bookings.stays(crm, hotels)
    assert {tuple(r) for r in bookings.occupancy_by_night(stays).collect()} == {
        (1, dt.date(2026, 3, 1), 2, 50.0, 66.67), (1, dt.date(2026, 3, 2), 1, 50.0, 33.33)}
    assert stays.where("not countable").count() == 4

    buy = lambda key, value: {"value": value, **({"transaction_id": key} if key else {})}
    events = make.events((0, "purchase", "test_user_internal", buy("A", 1.0)), (0, "purchase", "u", buy(None, 2.0)), (0, "purchase", "u", buy("(not set)", 3.0)),
                         (1, "purchase", "u", buy("A", 95.0)), (2, "purchase", "u", buy("A", 96.0)), (0, "purchase", "u", buy("C", 7.0)), (0, "purchase", "u", buy("D", 8.0)))
    lines = {r.item: (r.records, r.amount) for r in bookings.revenue_bridge(staging.stage_web_purchases(events, keep_ingested=True), crm).collect()}
    assert lines == {"web_total": (7, 212.0), "tests": (1, -1.0), "missing_key": (2, -5.0), "repeats": (1, -96.0), "cancelled": (1, -7.0), "not_in_crm": (1, -8.0),
                     "price_difference": (1, 5.0), "crm_repeats": (1, 0.0), "crm_only": (4, 400.0), "crm_total": (6, 500.0)}


def test_conversions_since_the_last_upload(make):
    events = make.events(*[(0, "purchase", "u", {"transaction_id": key, **({"gclid": "G"} if key != "no id" else {})}) for key in
                           ("new", "more", "same", "off", "no id")], (0, "purchase", "test_user_internal", {"transaction_id": "test", "gclid": "G"}))
    sent = make.crm(("1", "more", {}), ("1", "more", {}), ("2", "same", {}), ("3", "off", {}), ("4", "no id", {}))
    now = make.crm(("0", "new", {"amount": 5.0}), ("1", "more", {"amount": 120.0}), ("2", "same", {}), ("3", "off", {"stage_name": "Cancelled"}),
                   ("4", "no id", {}), ("5", "test", {}))
    got = {r.transaction_id: (r.action, r.conversion_value, r.previous_value) for r in bookings.conversion_uploads(purchases_of(events), sent, now).collect()}
    assert got == {"new": ("new", 5.0, None), "more": ("restate", 120.0, 100.0), "off": ("retract", 0.0, 100.0)}
    assert bookings.conversion_uploads(purchases_of(events), sent, sent.distinct()).count() == 0


def test_versions_and_what_a_past_run_knew(make):
    day = lambda n: {"last_modified_date": START + dt.timedelta(days=n)}
    snapshot = make.crm(("1", "A", day(0)), ("1", "A", day(0)))
    changes = make.changes((2, "1", "A", {**day(2), "amount": 2.0}, False, START + dt.timedelta(days=9)), (1, "1", "A", {**day(2), "amount": 1.0}, False, START),
                           (3, "1", "A", day(4), True, START + dt.timedelta(days=4)), (4, "1", "A", day(5), False, START + dt.timedelta(days=5)))
    history = crm_history.opportunity_history(snapshot, changes.union(changes))
    assert sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.amount) for r in history.collect()) == [(1, 3, 100.0), (3, 5, 2.0), (6, None, 100.0)]
    # The edit of day 2 that was delivered on day 9 has no effect on a run of day 3.
    known = crm_history.opportunities_delivered_by(snapshot, changes, START + dt.timedelta(days=3)).collect()
    assert [r.amount for r in known] == [1.0]
    events = make.events((0, "purchase", "u", {"transaction_id": "A"}))
    run = as_of.reconciliation_as_of(events, snapshot, changes, START + dt.timedelta(days=3)).collect()
    assert [(r.match_status, r.sf_booking_value) for r in run] == [("matched", 1.0)]


def test_a_missing_delivery_is_an_anomaly(spark, make):
    records = [(f"{n}-{i}", "K", {"created_date": START + dt.timedelta(days=n), "amount": 10.0}) for n in range(17) if n != 15 for i in range(5 + n % 2)]
    staged = staging.stage_web_purchases(make.events((0, "purchase", "u", {})))
    staged = staged.union(staged.selectExpr("'2026-3-1'", *staged.columns[1:]))
    rows = {(r.side, r.metric, r.date.day): r for r in monitoring.export_anomalies(staged, make.crm(*records)).collect()}
    assert len(rows) == 2 * 4 * 17
    assert [rows["crm", "rows", day].is_anomaly for day in (14, 15, 16)] == [None, False, True] and rows["crm", "revenue", 16].metric_value == 0
    assert rows["crm", "missing_key_pct", 16].metric_value is None and rows["web", "rows", 1].metric_value == 1
    assert rows["web", "missing_key_pct", 17].baseline_mean is None


def test_web_only_bookings_per_hotel(spark, make):
    recon = spark.createDataFrame([("A", "ga4_only"), ("A", "ga4_only"), ("B", "ga4_only"), ("C", "matched"), ("TEST", "ga4_only"), ("crm", "sf_only")],
                                  "transaction_id string, match_status string")
    hotels = spark.createDataFrame([("A", "H"), ("B", "H"), ("C", "H"), ("D", "H")], "transaction_id string, hotel string")
    changes = make.changes((1, "9", "B", {}, True, START))
    got = {r.hotel: tuple(r)[1:] for r in truth.web_only_by_property(recon, hotels, make.crm(("1", "C", {})), changes).collect()}
    assert got == {"H": (3, 2, 1, 66.67), None: (1, 1, 1, 100.0)}
