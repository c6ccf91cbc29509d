"""Bookings as one record across both systems, and what follows from them: stays, money and uploads.

Each side is reduced to one row per key before it is joined, so repeated keys never multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import columns as C
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.browsing import ACTIVE_CRM_SQL, PURCHASES_SQL
from tallyline.operators.crm_history import CANDIDATES_SQL, current_state_sql_body
from tallyline.operators.investigation import normalized_key
from tallyline.operators.quality import folded_name
from tallyline.operators.staging import PARSED_EVENTS_SQL, STAGED_WEB_SQL, exclude_cancelled

PLACEHOLDER_KEY = "(not set)"
MINUTE = C.MICROS_PER_MINUTE


def _is_missing(key: Column) -> Column:
    return key.isNull() | (key == F.lit(PLACEHOLDER_KEY))


# --- matching rows that lost their key --------------------------------------------------------

def match_without_key(staged: DataFrame, opportunities: DataFrame, least_minutes: int = 5, most_minutes: int = 15,
                      test_user: str = C.TEST_USER) -> DataFrame:
    """Pairs of purchases and CRM records of which at least one has no key, found by amount, source and delay.

    A pair counts only if neither of its rows fits another one.  Rows meet by amount, source and a time block
    as long as the allowed delay varies, never all with all.  ``staged`` keeps the raw parameter text, by
    which repeated events are recognised.
    """
    web = staged.where(~C.is_test_user(F.col("user_pseudo_id"), test_user)).groupBy("user_pseudo_id", "event_params").agg(
        F.min("event_timestamp").alias("event_timestamp"),
        *[F.any_value(c).alias(c) for c in ("transaction_id", "booking_value", "utm_source")])
    crm = opportunities.select("opportunity_id", "confirmation_number", "created_date", "amount", "utm_source__c").distinct()
    same_key = F.col("transaction_id") == F.col("confirmation_number")
    web_left = web.join(crm.select("confirmation_number").distinct(), same_key, "left_anti")
    crm_left = crm.join(web.select("transaction_id").distinct(), same_key, "left_anti")

    block = (most_minutes - least_minutes) * MINUTE + 1
    created = C.epoch_micros_of_utc_wall_time(F.col("created_date"))
    earliest = C.floor_div(F.col("created") - most_minutes * MINUTE, block)
    w = web_left.withColumns({"cents": F.round(F.col("booking_value") * 100), "block": C.floor_div(F.col("event_timestamp"), block)})
    c = crm_left.withColumns({"crm_cents": F.round(F.col("amount") * 100), "created": created}).withColumn(
        "crm_block", F.explode(F.array(earliest, earliest + 1)))
    delay = F.col("created") - F.col("event_timestamp")
    pairs = w.join(c, (F.col("cents") == F.col("crm_cents")) & (F.col("block") == F.col("crm_block"))
                   & F.col("utm_source").eqNullSafe(F.col("utm_source__c")) & delay.between(least_minutes * MINUTE, most_minutes * MINUTE)
                   & (_is_missing(F.col("transaction_id")) | _is_missing(F.col("confirmation_number"))))
    purchase = F.struct("user_pseudo_id", F.sha2("event_params", 256).alias("params"))
    columns = ["confirmation_number", "transaction_id", "user_pseudo_id", "event_timestamp", "amount"]
    pairs = pairs.select("opportunity_id", purchase.alias("purchase"), *columns)
    # Counted with partial aggregates, so a row that fits very many others is never gathered in one task.
    one_purchase = pairs.groupBy("opportunity_id").agg(
        F.count("*").alias("fits"), F.any_value(F.struct("purchase", *columns)).alias("pair")).where("fits = 1")
    one_record = pairs.groupBy("purchase").count().where("count = 1").select(F.col("purchase").alias("lone"))
    return one_purchase.join(one_record, F.col("pair.purchase") == F.col("lone"), "left_semi").select(
        "opportunity_id", *[f"pair.{name}" for name in columns])


# --- one record per booking ---------------------------------------------------------------------

def _usable(key: Column) -> Column:
    return F.coalesce((key != F.lit("")) & (key != F.lit(PLACEHOLDER_KEY.upper())), F.lit(False))


def rows_without_key(staged: DataFrame, crm: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """Rows of both sides that belong to no booking, because their cleaned key is missing, empty or a placeholder."""
    web = staged.where(~C.is_test_user(F.col("user_pseudo_id"), test_user)).select(
        F.lit("web").alias("side"), F.col("transaction_id").alias("key"), "user_pseudo_id", "event_timestamp")
    records = crm.select(F.lit("crm").alias("side"), F.col("confirmation_number").alias("key"), "opportunity_id", "created_date")
    return web.unionByName(records, allowMissingColumns=True).where(~_usable(normalized_key(F.col("key"))))


def property_ids(properties: DataFrame) -> DataFrame:
    """Properties by folded name; of several with one name, the one with the smallest id."""
    return properties.groupBy(folded_name(F.col("property_name")).alias("folded")).agg(
        F.min("property_id").alias("property_id"), F.min_by("room_count", "property_id").alias("room_count"))


def with_property(crm: DataFrame, properties: DataFrame) -> DataFrame:
    """Add the id and room count of the property that ``property_name`` names, apart from outer blanks and case."""
    return crm.join(property_ids(properties), folded_name(F.col("property_name")) == F.col("folded"), "left").drop("folded")


def unified_bookings(staged: DataFrame, crm: DataFrame, properties: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """One row per cleaned booking key, from the first web purchase and the newest CRM record that carry it.

    The CRM decides on the amount, the web on click id, source and campaign; each fills in what the other lacks.
    ``staged`` keeps arrival time and raw text, which order events of the same instant.
    """
    web_columns = ["event_timestamp", "booking_value", "gclid", "utm_source", "utm_campaign"]
    order = F.struct("event_timestamp", "ingested_at", "event_params", *web_columns[1:])
    web = staged.where(~C.is_test_user(F.col("user_pseudo_id"), test_user)).groupBy(
        normalized_key(F.col("transaction_id")).alias("booking_key")).agg(F.min_by(F.struct(*web_columns), order).alias("web")).where(
        _usable(F.col("booking_key")))
    newest = F.max_by(F.struct(*schemas.OPPORTUNITIES.fieldNames()), F.struct("created_date", "opportunity_id"))
    records = crm.groupBy(normalized_key(F.col("confirmation_number")).alias("booking_key")).agg(newest.alias("crm")).where(
        _usable(F.col("booking_key")))
    merged = web.join(records, "booking_key", "full_outer").withColumn("property_name", F.col("crm.property_name"))
    status = F.when(F.col("web").isNull(), C.CRM_ONLY).when(F.col("crm").isNull(), C.WEB_ONLY).otherwise(C.MATCHED)
    return with_property(merged, properties).select(
        "booking_key", status.alias("match_status"),
        F.coalesce(C.utc_wall_time_of_epoch_micros(F.col("web.event_timestamp")), "crm.created_date").alias("booked_at"),
        F.coalesce("crm.amount", "web.booking_value").alias("booking_value"),
        F.coalesce("web.gclid", "crm.gclid__c").alias("gclid"), F.coalesce("web.utm_source", "crm.utm_source__c").alias("utm_source"),
        F.coalesce("web.utm_campaign", "crm.utm_campaign__c").alias("utm_campaign"),
        "property_id", "crm.stage_name", "crm.check_in_date", "crm.nights")


# --- stays --------------------------------------------------------------------------------------

def stays(crm: DataFrame, properties: DataFrame) -> DataFrame:
    """Current bookings with their property, each marked whether its nights can be counted.

    They can't without a property, dates or nights, or if the nights aren't those between the dates.
    """
    nights = F.datediff("check_out_date", "check_in_date")
    countable = F.col("property_id").isNotNull() & (F.col("nights") >= 1) & (F.col("nights") == nights)
    return with_property(exclude_cancelled(crm), properties).withColumn("countable", F.coalesce(countable, F.lit(False)))


def occupancy_by_night(stays: DataFrame) -> DataFrame:
    """Rooms sold, room revenue and occupancy per property and night; revenue is spread evenly over a stay."""
    night = F.explode(F.sequence(F.lit(0), F.col("nights").cast("int") - 1))
    nights = stays.where("countable").select(
        "property_id", "room_count", "check_in_date", (F.coalesce("amount", F.lit(0.0)) / F.col("nights")).alias("rate"), night.alias("night"))
    per_night = nights.groupBy("property_id", "room_count", F.date_add(F.to_date("check_in_date"), F.col("night")).alias("stay_date")).agg(
        F.count("*").alias("rooms_sold"), F.sum("rate").alias("room_revenue"))
    return per_night.select("property_id", "stay_date", "rooms_sold", "room_revenue",
                            C.rounded_percent(F.col("rooms_sold"), F.col("room_count")).alias("occupancy_pct"))


# --- money --------------------------------------------------------------------------------------

def click_conversions(purchases: DataFrame, crm: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """What each ad click earned: purchases with a click id on either side and live CRM records under their key."""
    value = exclude_cancelled(crm).groupBy("confirmation_number").agg(
        C.exact_money_sum(F.coalesce("amount", F.lit(0.0))).alias("value"), F.max("gclid__c").alias("crm_gclid"))
    return purchases.where(~C.is_test_user(F.col("user_pseudo_id"), test_user)).join(
        value, F.col("transaction_id") == F.col("confirmation_number")).select(
        "transaction_id", F.coalesce("gclid", "crm_gclid").alias("gclid"), "event_timestamp", "value").where("gclid is not null")


def conversion_uploads(purchases: DataFrame, sent_crm: DataFrame, current_crm: DataFrame) -> DataFrame:
    """New, restated and retracted conversions since the upload that was made from ``sent_crm``."""
    key = ["transaction_id", "gclid"]
    now = click_conversions(purchases, current_crm)
    before = click_conversions(purchases, sent_crm.distinct()).select(*key, F.col("event_timestamp").alias("sent_at"), F.col("value").alias("sent"))
    action = F.when(F.col("sent").isNull(), "new").when(F.col("value").isNull(), "retract").when(F.col("value") != F.col("sent"), "restate")
    return now.join(before, key, "full_outer").withColumn("action", action).where("action is not null").select(
        *key, "action", C.utc_wall_time_of_epoch_micros(F.coalesce("event_timestamp", "sent_at")).alias("conversion_time"),
        F.coalesce("value", F.lit(0.0)).alias("conversion_value"), F.col("sent").alias("previous_value"))


BRIDGE = ["web_total", "tests", "missing_key", "repeats", "cancelled", "not_in_crm", "price_difference", "crm_repeats", "crm_only", "crm_total"]


def revenue_bridge(staged: DataFrame, crm: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """How total web revenue turns into total CRM revenue, in ten lines of which the first nine add up to the last.

    Both sides are first summed per key, then all lines follow from one aggregate of the joined keys.
    """
    money = lambda column: F.coalesce(column, F.lit(0.0)).cast("decimal(28,2)")
    kind = F.when(C.is_test_user(F.col("user_pseudo_id"), test_user), "tests").when(_is_missing(F.col("transaction_id")), "missing_key")
    first = F.min_by(money(F.col("booking_value")), F.struct("event_timestamp", "ingested_at", "event_params"))
    web = staged.withColumn("kind", kind).groupBy("kind", F.when(F.col("kind").isNull(), F.col("transaction_id")).alias("web_key")).agg(
        F.count("*").alias("web_rows"), F.sum(money(F.col("booking_value"))).alias("web_sum"), first.alias("web_first"))
    live = F.coalesce(F.col("stage_name") != F.lit(C.CANCELLED_STAGE), F.lit(False))
    records = crm.groupBy(F.col("confirmation_number").alias("crm_key")).agg(
        F.count_if(live).alias("crm_rows"), F.coalesce(F.sum(F.when(live, money(F.col("amount")))), F.lit(0)).alias("crm_sum"),
        F.min_by(money(F.col("amount")), F.when(live, F.struct("created_date", "opportunity_id"))).alias("crm_first"))
    keys = web.join(records, F.col("web_key") == F.col("crm_key"), "full_outer")
    keyed, both = F.col("web_key").isNotNull(), F.col("web_key").isNotNull() & (F.col("crm_rows") > 0)
    none = F.lit(0)
    parts = {
        "web_total": (F.col("web_rows").isNotNull(), F.col("web_rows"), F.col("web_sum")),
        "tests": (F.col("kind") == "tests", F.col("web_rows"), -F.col("web_sum")),
        "missing_key": (F.col("kind") == "missing_key", F.col("web_rows"), -F.col("web_sum")),
        "repeats": (keyed, F.col("web_rows") - 1, F.col("web_first") - F.col("web_sum")),
        "cancelled": (keyed & (F.col("crm_rows") == 0), F.lit(1), -F.col("web_first")),
        "not_in_crm": (keyed & F.col("crm_rows").isNull(), F.lit(1), -F.col("web_first")),
        "price_difference": (both, F.lit(1), F.col("crm_first") - F.col("web_first")),
        "crm_repeats": (both, F.col("crm_rows") - 1, F.col("crm_sum") - F.col("crm_first")),
        "crm_only": (~keyed & F.col("crm_rows").isNotNull(), F.col("crm_rows"), F.col("crm_sum")),
        "crm_total": (F.col("crm_rows").isNotNull(), F.col("crm_rows"), F.col("crm_sum")),
    }
    sums = keys.agg(*[F.struct(F.lit(line).alias("line"), F.lit(item).alias("item"),
                               F.coalesce(F.sum(F.when(parts[item][0], parts[item][1])), none).cast("long").alias("records"),
                               F.coalesce(F.sum(F.when(parts[item][0], parts[item][2])), none).cast("double").alias("amount")).alias(item)
                      for line, item in enumerate(BRIDGE, 1)])
    return sums.select(F.inline(F.array(*BRIDGE)))


# --- DuckDB reference statements -------------------------------------------------------------
_CURRENT_CRM_SQL = f"current_crm AS ({current_state_sql_body()})"
_PROPERTY_SQL = """(SELECT min(p.property_id) FROM properties p WHERE lower(upper(trim(p.property_name))) = lower(upper(trim(c.property_name))))"""

MATCH_WITHOUT_KEY_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, """web AS (
  SELECT user_pseudo_id, event_params, min(event_timestamp) AS event_timestamp, any_value(transaction_id) AS transaction_id,
    any_value(booking_value) AS booking_value, any_value(utm_source) AS utm_source
  FROM staged_web WHERE user_pseudo_id <> 'test_user_internal' GROUP BY 1, 2
)""", "crm AS (SELECT DISTINCT * FROM opportunities)", """pairs AS (
  SELECT c.opportunity_id, c.confirmation_number, w.transaction_id, w.user_pseudo_id, w.event_timestamp, c.amount,
    count(*) OVER (PARTITION BY c.opportunity_id) AS n_crm, count(*) OVER (PARTITION BY w.user_pseudo_id, w.event_params) AS n_web
  FROM web w JOIN crm c ON round(w.booking_value * 100) = round(c.amount * 100) AND w.utm_source IS NOT DISTINCT FROM c.utm_source__c
    AND epoch_us(c.created_date) - w.event_timestamp BETWEEN 300000000 AND 900000000
  WHERE (coalesce(w.transaction_id, '(not set)') = '(not set)' OR coalesce(c.confirmation_number, '(not set)') = '(not set)')
    AND NOT EXISTS (FROM crm x WHERE x.confirmation_number = w.transaction_id)
    AND NOT EXISTS (FROM web x WHERE x.transaction_id = c.confirmation_number)
)""", body="""SELECT opportunity_id, confirmation_number, transaction_id, user_pseudo_id, event_timestamp, amount
FROM pairs WHERE n_crm = 1 AND n_web = 1""")

UNIFIED_BOOKINGS_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, CANDIDATES_SQL, _CURRENT_CRM_SQL, """web AS (
  SELECT *, upper(trim(transaction_id)) AS k FROM staged_web WHERE user_pseudo_id <> 'test_user_internal' AND k NOT IN ('', '(NOT SET)')
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_timestamp, ingested_at, event_params) = 1
)""", """crm AS (
  SELECT *, upper(trim(confirmation_number)) AS k FROM current_crm WHERE k NOT IN ('', '(NOT SET)')
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY created_date DESC, opportunity_id DESC) = 1
)""", body=f"""SELECT coalesce(w.k, c.k) AS booking_key,
  CASE WHEN w.k IS NULL THEN 'sf_only' WHEN c.k IS NULL THEN 'ga4_only' ELSE 'matched' END AS match_status,
  coalesce(make_timestamp(w.event_timestamp), c.created_date) AS booked_at, coalesce(c.amount, w.booking_value) AS booking_value,
  coalesce(w.gclid, c.gclid__c) AS gclid, coalesce(w.utm_source, c.utm_source__c) AS utm_source,
  coalesce(w.utm_campaign, c.utm_campaign__c) AS utm_campaign, {_PROPERTY_SQL} AS property_id, c.stage_name, c.check_in_date, c.nights
FROM web w FULL OUTER JOIN crm c ON w.k = c.k""")

OCCUPANCY_BY_NIGHT_SQL = with_ctes(CANDIDATES_SQL, ACTIVE_CRM_SQL, f"""stays AS (
  SELECT *, {_PROPERTY_SQL} AS property_id FROM active_crm c WHERE nights >= 1 AND nights = date_diff('day', check_in_date::DATE, check_out_date::DATE)
)""", body="""SELECT property_id, stay_date, count(*) AS rooms_sold, sum(rate) AS room_revenue,
  CASE WHEN any_value(room_count) > 0 THEN round(count(*) * 100.0::DOUBLE / any_value(room_count) * 100) / 100 END AS occupancy_pct
FROM (SELECT property_id, check_in_date::DATE + CAST(unnest(range(nights)) AS INTEGER) AS stay_date, coalesce(amount, 0) / nights AS rate FROM stays)
JOIN properties USING (property_id) GROUP BY 1, 2""")


def _conversions_sql(crm: str) -> str:
    return f"""SELECT p.transaction_id, coalesce(p.gclid, c.g) AS gclid, make_timestamp(p.event_timestamp) AS at, c.v
  FROM purchases p JOIN (SELECT confirmation_number, CAST(sum(CAST(coalesce(amount, 0) AS DECIMAL(24, 2))) AS DOUBLE) AS v, max(gclid__c) AS g
                         FROM {crm} GROUP BY 1) c ON p.transaction_id = c.confirmation_number
  WHERE p.user_pseudo_id <> 'test_user_internal' AND coalesce(p.gclid, c.g) IS NOT NULL"""


CONVERSION_UPLOADS_SQL = with_ctes(
    PARSED_EVENTS_SQL, STAGED_WEB_SQL, PURCHASES_SQL, CANDIDATES_SQL, ACTIVE_CRM_SQL,
    "sent_crm AS (SELECT DISTINCT * FROM opportunities WHERE stage_name <> 'Cancelled')",
    f"now_sent AS ({_conversions_sql('active_crm')})", f"then_sent AS ({_conversions_sql('sent_crm')})",
    body="""SELECT transaction_id, gclid, CASE WHEN b.v IS NULL THEN 'new' WHEN a.v IS NULL THEN 'retract' ELSE 'restate' END AS action,
  coalesce(a.at, b.at) AS conversion_time, coalesce(a.v, 0) AS conversion_value, b.v AS previous_value
FROM now_sent a FULL OUTER JOIN then_sent b USING (transaction_id, gclid) WHERE a.v IS DISTINCT FROM b.v""")

REVENUE_BRIDGE_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, CANDIDATES_SQL, _CURRENT_CRM_SQL, ACTIVE_CRM_SQL, """web AS (
  SELECT transaction_id AS k, CAST(coalesce(booking_value, 0) AS DECIMAL(28, 2)) AS v,
    CASE WHEN user_pseudo_id = 'test_user_internal' THEN 2 WHEN coalesce(transaction_id, '(not set)') = '(not set)' THEN 3
         WHEN row_number() OVER (PARTITION BY transaction_id, user_pseudo_id = 'test_user_internal'
                                 ORDER BY event_timestamp, ingested_at, event_params) > 1 THEN 4
         WHEN EXISTS (FROM active_crm a WHERE a.confirmation_number = transaction_id) THEN 7
         WHEN EXISTS (FROM current_crm a WHERE a.confirmation_number = transaction_id) THEN 5 ELSE 6 END AS line
  FROM staged_web
)""", """crm AS (
  SELECT CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS v, w.v AS web_v,
    CASE WHEN w.k IS NULL THEN 9 WHEN row_number() OVER (PARTITION BY confirmation_number ORDER BY created_date, opportunity_id) = 1 THEN 7
         ELSE 8 END AS line
  FROM active_crm a LEFT JOIN (SELECT * FROM web WHERE line = 7) w ON w.k = a.confirmation_number
)""", """amounts AS (
  SELECT 1 AS line, v FROM web UNION ALL SELECT line, -v FROM web WHERE line < 7
  UNION ALL SELECT line, CASE WHEN line = 7 THEN v - web_v ELSE v END FROM crm UNION ALL SELECT 10, v FROM crm
)""", body="""SELECT n.line, n.item, count(a.v) AS records, CAST(coalesce(sum(a.v), 0) AS DOUBLE) AS amount
FROM (VALUES (1, 'web_total'), (2, 'tests'), (3, 'missing_key'), (4, 'repeats'), (5, 'cancelled'), (6, 'not_in_crm'),
             (7, 'price_difference'), (8, 'crm_repeats'), (9, 'crm_only'), (10, 'crm_total')) n(line, item)
LEFT JOIN amounts a USING (line) GROUP BY 1, 2""")
