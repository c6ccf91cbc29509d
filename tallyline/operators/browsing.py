"""Follow browsers from their page views to their bookings.

Click ids lost on the way to the CRM are restored from earlier page views, CRM revenue is credited to
the traffic sources used before a booking, and visits are counted step by step.  All three
read one trail of events whose parameters were parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.functions.params import param_text, with_parsed_params
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.crm_history import CANDIDATES_SQL, current_state_sql_body
from tallyline.operators.staging import PARSED_EVENTS_SQL, PURCHASE, PURCHASE_DEDUP_SQL_BODY, STAGED_WEB_SQL, exclude_cancelled

HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = C.MICROS_PER_MINUTE
DIRECT = "direct"
PAID_SOURCE = "google"


def page_click_id(url: Column) -> Column:
    """The first non-empty ``gclid`` of an address's query, not decoded; NULL without one."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return F.nullif(F.regexp_extract(query, r"(?:^|&)gclid=([^&]+)", 1), F.lit(""))


def browser_trail(events: DataFrame) -> DataFrame:
    """Every event with its traffic source, click id parameter and the click id in its page address.

    Events with unreadable parameters are kept, without source or click ids.
    """
    parsed = with_parsed_params(events.select("user_pseudo_id", "event_timestamp", "event_name", "event_params"))
    p = F.col("params")
    return parsed.select(
        "user_pseudo_id", "event_timestamp", "event_name",
        param_text(p, "utm_source").alias("utm_source"), param_text(p, "gclid").alias("gclid"),
        page_click_id(param_text(p, "page_location")).alias("page_gclid"))


def with_latest(asks: DataFrame, marks: DataFrame, key: str, at: str, value: str, block: int = HOUR_MICROS) -> DataFrame:
    """Add to each row of ``asks`` the ``value`` of the latest mark of its key at or before its ``at``.

    Of marks at one instant the greatest value counts; without an earlier mark the value is NULL.  Each
    key's rows are ordered within blocks of time, and only one value per block is carried on to
    later blocks, so a key that holds much of the table is still spread over many tasks.
    """
    rows = asks.withColumn("_asks", F.lit(True)).unionByName(
        marks.select(key, at, value).withColumn("_asks", F.lit(False)), allowMissingColumns=True).withColumn(
        "_block", C.floor_div(F.col(at), block))
    within = Window.partitionBy(key, "_block").orderBy(at, "_asks", value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max_by(value, F.when(~F.col("_asks"), F.struct(at, value)))
    carried = rows.groupBy(key, "_block").agg(newest.alias("_newest")).select(
        key, "_block", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
    answered = rows.withColumn("_near", F.last(value, ignorenulls=True).over(within)).where("_asks").drop(value)
    return answered.join(carried, [key, "_block"]).select(*asks.columns, F.coalesce("_near", "_carried").alias(value))


def repair_click_ids(purchases: DataFrame, current_crm: DataFrame, trail: DataFrame) -> DataFrame:
    """CRM updates that restore lost or altered click ids.

    ``purchases`` has one row per key.  The purchase's own click id wins; a paid purchase for which neither side
    has one takes it from the browser's latest page view up to the purchase.  Records that
    already hold the id are left out, so once the updates are applied there are none.
    """
    records = exclude_cancelled(current_crm).select("opportunity_id", "confirmation_number", F.col("gclid__c").alias("old_gclid"))
    pairs = purchases.join(records, F.col("transaction_id") == F.col("confirmation_number"))
    own = pairs.where(F.col("gclid").isNotNull()).withColumns({"new_gclid": F.col("gclid"), "origin": F.lit("purchase")})
    without = pairs.where(F.col("gclid").isNull() & F.col("old_gclid").isNull() & (F.col("utm_source") == F.lit(PAID_SOURCE)))
    views = trail.where(F.col("page_gclid").isNotNull()).withColumnRenamed("page_gclid", "new_gclid")
    browsed = with_latest(without, views, "user_pseudo_id", "event_timestamp", "new_gclid").withColumn("origin", F.lit("browsing"))
    return own.unionByName(browsed, allowMissingColumns=True).where(
        F.col("new_gclid").isNotNull() & ~F.col("new_gclid").eqNullSafe(F.col("old_gclid"))).select(
        "opportunity_id", "transaction_id", "old_gclid", "new_gclid", "origin")


def booking_touches(purchases: DataFrame, bookings: DataFrame, trail: DataFrame) -> DataFrame:
    """One row per booking and traffic source touched since the browser's purchase before, with the first and last instant.

    A booking without any touch has the one source 'direct'.
    """
    who = "user_pseudo_id"
    # Read backwards in time, the latest purchase before a page view is the one it led to.
    backwards = purchases.select(who, "event_timestamp").distinct().select(
        who, (-F.col("event_timestamp")).alias("back"), F.col("event_timestamp").alias("purchased_at"))
    seen = trail.where((F.col("event_name") != F.lit(PURCHASE)) & F.col("utm_source").isNotNull()).select(
        who, "utm_source", "event_timestamp", (-F.col("event_timestamp")).alias("back")).distinct()
    led_to = with_latest(seen, backwards, who, "back", "purchased_at").where(F.col("purchased_at").isNotNull()).groupBy(
        who, "purchased_at", "utm_source").agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
    viewed = bookings.drop("utm_source").withColumnRenamed("event_timestamp", "purchased_at").join(led_to, [who, "purchased_at"])
    own = bookings.select("*", F.col("event_timestamp").alias("first"), F.col("event_timestamp").alias("last"))
    columns = ["transaction_id", "revenue", "utm_source", "first", "last"]
    merged = own.select(columns).unionByName(viewed.select(columns)).groupBy("transaction_id", "revenue", "utm_source").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    sources = F.count("utm_source").over(Window.partitionBy("transaction_id"))
    return merged.withColumn("sources", sources).where((F.col("sources") == 0) | F.col("utm_source").isNotNull()).select(
        "transaction_id", "revenue", F.coalesce("utm_source", F.lit(DIRECT)).alias("utm_source"), "first", "last")


def channel_revenue(purchases: DataFrame, current_crm: DataFrame, trail: DataFrame) -> DataFrame:
    """CRM revenue per traffic source, credited to the first, the last and in equal shares to all sources of a booking."""
    revenue = exclude_cancelled(current_crm).where(F.col("confirmation_number").isNotNull()).groupBy("confirmation_number").agg(
        C.exact_money_sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("revenue"))
    bookings = purchases.join(revenue, F.col("transaction_id") == F.col("confirmation_number")).select(
        "transaction_id", "user_pseudo_id", "event_timestamp", "utm_source", "revenue")
    touches = booking_touches(purchases, bookings, trail)
    of_booking = Window.partitionBy("transaction_id")
    ranked = touches.select(
        "utm_source", "revenue", F.count("*").over(of_booking).alias("sources"),
        F.row_number().over(of_booking.orderBy("first", "utm_source")).alias("from_first"),
        F.row_number().over(of_booking.orderBy(F.desc("last"), "utm_source")).alias("from_last"))
    credited = lambda condition: C.exact_money_sum(F.when(condition, F.col("revenue")).otherwise(0.0))
    return ranked.groupBy("utm_source").agg(
        F.count("*").alias("bookings"), credited(F.col("from_first") == 1).alias("first_touch_revenue"),
        credited(F.col("from_last") == 1).alias("last_touch_revenue"), F.sum(F.col("revenue") / F.col("sources")).alias("shared_revenue"))


FUNNEL_STEPS = ["visit", "view_item", "begin_checkout", "add_payment_info", "purchase"]


def visit_funnel(trail: DataFrame, gap_minutes: int = 30, test_user: str = C.TEST_USER) -> DataFrame:
    """Visits per traffic source that reach each step towards a purchase, in all and with an ad click.

    A visit is a run of one browser's events without a gap of more than ``gap_minutes``; it reaches a step
    through an event of that step or a later one.
    """
    step = F.coalesce(F.array_position(F.array(*map(F.lit, FUNNEL_STEPS[1:])), F.col("event_name")), F.lit(0)) + 1
    ad = F.coalesce(F.col("gclid") != F.lit(""), F.lit(False)) | F.col("page_gclid").isNotNull()
    # One row per browser and instant, so that repeated events are gone before the rows are put in order.
    instants = trail.where(F.col("user_pseudo_id") != F.lit(test_user)).groupBy("user_pseudo_id", "event_timestamp").agg(
        F.min("utm_source").alias("utm_source"), F.max(step).alias("step"), F.max(ad).alias("ad"))
    in_time = Window.partitionBy("user_pseudo_id").orderBy("event_timestamp")
    apart = F.col("event_timestamp") - F.lag("event_timestamp").over(in_time) > gap_minutes * MINUTE_MICROS
    numbered = instants.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("visit", F.sum("opens").over(in_time))
    source = F.min_by("utm_source", F.when(F.col("utm_source").isNotNull(), F.col("event_timestamp")))
    visits = numbered.groupBy("user_pseudo_id", "visit").agg(
        F.coalesce(source, F.lit(DIRECT)).alias("utm_source"), F.max("step").alias("reached"), F.max("ad").alias("ad"))
    steps = F.posexplode(F.array(*map(F.lit, FUNNEL_STEPS))).alias("at", "step_name")
    counted = visits.groupBy("utm_source", "reached").agg(F.count("*").alias("visits"), F.count_if("ad").alias("ad_visits"))
    reached = lambda name: F.sum(F.when(F.col("reached") > F.col("at"), F.col(name)).otherwise(0)).alias(name)
    return counted.select("*", steps).groupBy("utm_source", (F.col("at") + 1).alias("step"), "step_name").agg(
        reached("visits"), reached("ad_visits"))


# --- DuckDB reference statements -------------------------------------------------------------
TRAIL_SQL = r"""trail AS (
  SELECT user_pseudo_id, event_timestamp, event_name, _text('utm_source') AS utm_source, _text('gclid') AS gclid,
    nullif(regexp_extract(regexp_extract(_text('page_location'), '^[^?#]*\?([^#]*)', 1), '(?:^|&)gclid=([^&]+)', 1), '') AS page_gclid
  FROM parsed_events
)"""
_LAST = ("list_filter(params, lambda e: e.key = '{0}' AND (e.value.string_value IS NOT NULL OR e.value.double_value IS NOT NULL))[-1]")
for _key in ("utm_source", "gclid", "page_location"):
    TRAIL_SQL = TRAIL_SQL.replace(f"_text('{_key}')", "coalesce(({0}).value.string_value, CAST(({0}).value.double_value AS VARCHAR))".format(
        _LAST.format(_key)))
PURCHASES_SQL = f"purchases AS ({PURCHASE_DEDUP_SQL_BODY})"
ACTIVE_CRM_SQL = f"active_crm AS (SELECT * FROM ({current_state_sql_body()}) WHERE stage_name <> 'Cancelled')"
BROWSING_CTES = (PARSED_EVENTS_SQL, STAGED_WEB_SQL, PURCHASES_SQL, CANDIDATES_SQL, ACTIVE_CRM_SQL, TRAIL_SQL)

REPAIR_CLICK_IDS_SQL = with_ctes(*BROWSING_CTES, body="""SELECT opportunity_id, transaction_id, gclid__c AS old_gclid,
  coalesce(gclid, browsed) AS new_gclid, CASE WHEN gclid IS NOT NULL THEN 'purchase' ELSE 'browsing' END AS origin
FROM (
  SELECT p.*, c.opportunity_id, c.gclid__c,
    CASE WHEN p.gclid IS NULL AND c.gclid__c IS NULL AND p.utm_source = 'google' THEN
      (SELECT max_by(t.page_gclid, (t.event_timestamp, t.page_gclid)) FROM trail t
       WHERE t.page_gclid IS NOT NULL AND t.user_pseudo_id = p.user_pseudo_id AND t.event_timestamp <= p.event_timestamp) END AS browsed
  FROM purchases p JOIN active_crm c ON p.transaction_id = c.confirmation_number
) WHERE coalesce(gclid, browsed) IS NOT NULL AND coalesce(gclid, browsed) IS DISTINCT FROM gclid__c""")

CHANNEL_REVENUE_SQL = with_ctes(*BROWSING_CTES, """bookings AS (
  SELECT p.transaction_id, p.user_pseudo_id, p.event_timestamp, p.utm_source, c.revenue,
    (SELECT max(q.event_timestamp) FROM purchases q WHERE q.user_pseudo_id = p.user_pseudo_id
       AND q.event_timestamp < p.event_timestamp) AS since
  FROM purchases p JOIN (SELECT confirmation_number, CAST(sum(CAST(coalesce(amount, 0) AS DECIMAL(24, 2))) AS DOUBLE) AS revenue
                         FROM active_crm GROUP BY 1) c ON p.transaction_id = c.confirmation_number
)""", """touches AS (
  SELECT transaction_id, utm_source, min(event_timestamp) AS first, max(event_timestamp) AS last FROM (
    SELECT transaction_id, utm_source, event_timestamp FROM bookings
    UNION ALL
    SELECT b.transaction_id, t.utm_source, t.event_timestamp FROM bookings b JOIN trail t ON t.user_pseudo_id = b.user_pseudo_id
      AND t.event_timestamp <= b.event_timestamp AND t.event_timestamp > coalesce(b.since, -1) AND t.event_name <> 'purchase'
  ) WHERE utm_source IS NOT NULL GROUP BY 1, 2
)""", body="""SELECT coalesce(t.utm_source, 'direct') AS utm_source, count(*) AS bookings,
  sum(CASE WHEN n_first = 1 THEN revenue ELSE 0 END) AS first_touch_revenue,
  sum(CASE WHEN n_last = 1 THEN revenue ELSE 0 END) AS last_touch_revenue, sum(revenue / n) AS shared_revenue
FROM (SELECT b.transaction_id, b.revenue, t.utm_source, count(*) OVER (PARTITION BY b.transaction_id) AS n,
        row_number() OVER (PARTITION BY b.transaction_id ORDER BY first, t.utm_source) AS n_first,
        row_number() OVER (PARTITION BY b.transaction_id ORDER BY last DESC, t.utm_source) AS n_last
      FROM bookings b LEFT JOIN touches t USING (transaction_id)) t
GROUP BY 1""")

VISIT_FUNNEL_SQL = with_ctes(PARSED_EVENTS_SQL, TRAIL_SQL, """visits AS (
  SELECT user_pseudo_id, visit, coalesce(min_by(utm_source, (event_timestamp, utm_source)) FILTER (utm_source IS NOT NULL), 'direct') AS utm_source,
    max(CASE event_name WHEN 'purchase' THEN 5 WHEN 'add_payment_info' THEN 4 WHEN 'begin_checkout' THEN 3 WHEN 'view_item' THEN 2
        ELSE 1 END) AS reached,
    bool_or(coalesce(gclid, '') <> '' OR page_gclid IS NOT NULL) AS ad
  FROM (SELECT *, sum(opens) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit FROM (
    SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) <= 1800000000
              THEN 0 ELSE 1 END AS opens
    FROM trail WHERE user_pseudo_id <> 'test_user_internal'))
  GROUP BY 1, 2
)""", body="""SELECT utm_source, step, step_name, count(*) FILTER (reached >= step) AS visits,
  count(*) FILTER (reached >= step AND ad) AS ad_visits
FROM visits CROSS JOIN (VALUES (1, 'visit'), (2, 'view_item'), (3, 'begin_checkout'), (4, 'add_payment_info'), (5, 'purchase')) s(step, step_name)
GROUP BY 1, 2, 3""")
