"""Declared schemas of the inputs and of the tables this library produces."""

from __future__ import annotations

from pyspark.sql import types as T

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_params", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

OPPORTUNITIES = T.StructType(
    [
        T.StructField("opportunity_id", T.StringType()),
        T.StructField("confirmation_number", T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("check_in_date", T.TimestampNTZType()),
        T.StructField("check_out_date", T.TimestampNTZType()),
        T.StructField("nights", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("booking_source", T.StringType()),
        T.StructField("gclid__c", T.StringType()),
        T.StructField("utm_source__c", T.StringType()),
        T.StructField("utm_campaign__c", T.StringType()),
        T.StructField("last_modified_date", T.TimestampNTZType()),
    ]
)

OPPORTUNITY_CHANGES = T.StructType(
    [T.StructField("change_id", T.LongType())]
    + list(OPPORTUNITIES.fields)
    + [
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

TRUE_BOOKINGS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("booking_datetime", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("hotel", T.StringType()),
        T.StructField("check_in_date", T.TimestampNTZType()),
        T.StructField("check_out_date", T.TimestampNTZType()),
        T.StructField("nights", T.LongType()),
        T.StructField("room_rate", T.DoubleType()),
        T.StructField("booking_value", T.DoubleType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("gclid", T.StringType()),
        T.StructField("booking_channel", T.StringType()),
    ]
)

PROPERTIES = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("room_count", T.LongType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

# One parameter entry of an analytics event: a key and a value object holding one typed field.
PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("double_value", T.DoubleType()),
        T.StructField("int_value", T.LongType()),
    ]
)
PARAM_ENTRY = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
)
EVENT_PARAMS = T.ArrayType(PARAM_ENTRY)

# Nested parameters as written by the bookings-to-events reshape (no int_value field).
NESTED_PARAMS = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField(
                "value",
                T.StructType(
                    [
                        T.StructField("string_value", T.StringType()),
                        T.StructField("double_value", T.DoubleType()),
                    ]
                ),
            ),
        ]
    )
)

STAGED_WEB_PURCHASES = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("booking_value", T.DoubleType()),
        T.StructField("gclid", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
    ]
)

RECONCILIATION = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("match_status", T.StringType()),
        T.StructField("ga4_booking_value", T.DoubleType()),
        T.StructField("ga4_gclid", T.StringType()),
        T.StructField("ga4_utm_source", T.StringType()),
        T.StructField("is_test_booking", T.BooleanType()),
        T.StructField("sf_booking_value", T.DoubleType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("booking_source", T.StringType()),
        T.StructField("sf_gclid", T.StringType()),
        T.StructField("check_in_date", T.TimestampNTZType()),
        T.StructField("nights", T.LongType()),
        T.StructField("gclid_status", T.StringType()),
        T.StructField("time_diff_minutes", T.LongType()),
    ]
)
