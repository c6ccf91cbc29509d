"""Reshape booking records into the analytics and CRM layouts, and derive stay facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import columns as C

GOOGLE = "google"
DEFAULT_SOURCE = "direct"


def derive_stay_facts(bookings: DataFrame, click_source: str = GOOGLE) -> DataFrame:
    """Lead time, check-out, value and attribution of each booking by the source rules."""
    source = F.col("utm_source")
    return bookings.select(
        "transaction_id",
        F.datediff(F.to_date("check_in_date"), F.to_date("booking_datetime")).cast("int").alias("lead_days"),
        "check_in_date",
        F.timestamp_add("DAY", F.col("nights"), F.col("check_in_date")).alias("check_out_date"),
        "nights",
        C.round_2(F.col("room_rate") * F.col("nights")).alias("booking_value"),
        F.when(source.isNotNull(), F.col("utm_campaign")).alias("utm_campaign"),
        F.when(source == F.lit(click_source), F.col("gclid")).alias("gclid"),
    )


def _string_entry(key: str, value: Column) -> Column:
    return F.struct(
        F.lit(key).alias("key"),
        F.struct(value.cast("string").alias("string_value"), F.lit(None).cast("double").alias("double_value")).alias("value"),
    )


def _optional_string_entry(key: str, value: Column) -> Column:
    return F.when(value.isNotNull() & (value != F.lit("")), _string_entry(key, value))


def bookings_to_events(bookings: DataFrame, channel: str = "web") -> DataFrame:
    """Web bookings as analytics purchase events with nested parameters (inverse of flattening)."""
    params = F.array_compact(
        F.array(
            _string_entry("transaction_id", F.col("transaction_id")),
            F.struct(
                F.lit("value").alias("key"),
                F.struct(
                    F.lit(None).cast("string").alias("string_value"),
                    F.col("booking_value").cast("double").alias("double_value"),
                ).alias("value"),
            ),
            _optional_string_entry("gclid", F.col("gclid")),
            _optional_string_entry("utm_source", F.col("utm_source")),
            _optional_string_entry("utm_campaign", F.col("utm_campaign")),
        )
    )
    return bookings.where(F.col("booking_channel") == F.lit(channel)).select(
        F.date_format(F.col("booking_datetime"), "yyyyMMdd").alias("event_date"),
        C.epoch_micros_of_utc_wall_time(F.col("booking_datetime")).alias("event_timestamp"),
        F.lit("purchase").alias("event_name"),
        F.col("user_id").alias("user_pseudo_id"),
        params.alias("event_params"),
    )


def nested_params_to_text(events: DataFrame) -> DataFrame:
    """Replace the nested parameter array by its JSON text, the layout of the raw export."""
    return events.withColumn("event_params", F.to_json(F.col("event_params")))


def bookings_to_opportunities(bookings: DataFrame, stage: str = "Confirmed") -> DataFrame:
    """Bookings in the CRM opportunity layout.

    Stand-ins replace what a CRM would assign: id ``OPP`` + transaction id, a sync lag of
    5 + (second of minute mod 11) minutes, and a fixed stage.
    """
    lag = F.lit(5) + F.pmod(F.second(F.col("booking_datetime")), F.lit(11))
    source = F.col("utm_source")
    return bookings.select(
        F.concat(F.lit("OPP"), F.col("transaction_id")).alias("opportunity_id"),
        F.col("transaction_id").alias("confirmation_number"),
        F.timestamp_add("MINUTE", lag, F.col("booking_datetime")).alias("created_date"),
        F.col("hotel").alias("property_name"),
        "check_in_date",
        "check_out_date",
        "nights",
        F.col("booking_value").cast("double").alias("amount"),
        F.lit(stage).alias("stage_name"),
        F.coalesce(F.nullif(source, F.lit("")), F.lit(DEFAULT_SOURCE)).alias("booking_source"),
        F.col("gclid").alias("gclid__c"),
        F.col("utm_source").alias("utm_source__c"),
        F.col("utm_campaign").alias("utm_campaign__c"),
    )


# --- DuckDB reference statements -------------------------------------------------------------
DERIVE_STAY_FACTS_SQL = """SELECT transaction_id,
  date_diff('day', booking_datetime::DATE, check_in_date::DATE)::INTEGER AS lead_days, check_in_date,
  check_in_date + nights * INTERVAL 1 DAY AS check_out_date, nights,
  round(room_rate * nights, 2) AS booking_value,
  CASE WHEN utm_source IS NOT NULL THEN utm_campaign END AS utm_campaign,
  CASE WHEN utm_source = 'google' THEN gclid END AS gclid
FROM true_bookings"""

BOOKINGS_TO_OPPORTUNITIES_SQL = """SELECT 'OPP' || transaction_id AS opportunity_id,
  transaction_id AS confirmation_number,
  booking_datetime + (5 + second(booking_datetime) % 11) * INTERVAL 1 MINUTE AS created_date,
  hotel AS property_name, check_in_date, check_out_date, nights, booking_value AS amount,
  'Confirmed' AS stage_name, coalesce(nullif(utm_source, ''), 'direct') AS booking_source,
  gclid AS gclid__c, utm_source AS utm_source__c, utm_campaign AS utm_campaign__c
FROM true_bookings"""

BOOKINGS_TO_EVENTS_SQL = """SELECT strftime(booking_datetime, '%Y%m%d') AS event_date,
  epoch_us(booking_datetime) AS event_timestamp, 'purchase' AS event_name, user_id AS user_pseudo_id,
  list_filter([
    {'key': 'transaction_id', 'value': {'string_value': transaction_id, 'double_value': NULL::DOUBLE}},
    {'key': 'value', 'value': {'string_value': NULL::VARCHAR, 'double_value': booking_value}},
    CASE WHEN gclid <> '' THEN {'key': 'gclid', 'value': {'string_value': gclid, 'double_value': NULL::DOUBLE}} END,
    CASE WHEN utm_source <> '' THEN {'key': 'utm_source', 'value': {'string_value': utm_source, 'double_value': NULL::DOUBLE}} END,
    CASE WHEN utm_campaign <> '' THEN
      {'key': 'utm_campaign', 'value': {'string_value': utm_campaign, 'double_value': NULL::DOUBLE}} END
  ], lambda e: e IS NOT NULL) AS event_params
FROM true_bookings WHERE booking_channel = 'web'"""
