"""Unnest and profile event parameters of any event type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.params import with_parsed_params
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.staging import PARSED_EVENTS_SQL

HEADER = ["event_date", "event_timestamp", "event_name", "user_pseudo_id"]


def event_param_entries(events: DataFrame) -> DataFrame:
    """One row per parameter entry of every readable event, in list order (position from 1)."""
    parsed = with_parsed_params(events.select(*HEADER, "event_params"))
    exploded = parsed.select(*HEADER, F.posexplode("params").alias("pos", "entry"))
    return exploded.select(
        *HEADER,
        (F.col("pos") + F.lit(1)).cast("int").alias("position"),
        F.col("entry.key").alias("param_key"),
        F.col("entry.value.string_value").alias("string_value"),
        F.col("entry.value.double_value").alias("double_value"),
        F.col("entry.value.int_value").alias("int_value"),
    )


def event_param_key_profile(events: DataFrame) -> DataFrame:
    """Per (event type, key): events carrying the key, entries, and entries per value field.

    An event counts once per key even when the key repeats in its list: only the entry at the
    first position of the key in that list adds to ``events``.  No row id or distinct count is
    needed, so the aggregation is a plain partial/final hash aggregate.
    """
    parsed = with_parsed_params(events.select("event_name", "event_params"))
    exploded = parsed.select(
        "event_name",
        F.transform("params", lambda e: e["key"]).alias("keys"),
        F.posexplode("params").alias("pos", "entry"),
    )
    key = F.col("entry.key")
    first_of_key = F.array_position(F.col("keys"), key) == (F.col("pos") + F.lit(1))
    profile = exploded.groupBy("event_name", key.alias("param_key")).agg(
        F.count_if(first_of_key).alias("events"),
        F.count(F.lit(1)).alias("entries"),
        F.count("entry.value.string_value").alias("string_entries"),
        F.count("entry.value.double_value").alias("double_entries"),
        F.count("entry.value.int_value").alias("int_entries"),
    )
    return profile.orderBy("event_name", "param_key")


# --- DuckDB reference statements (bodies over the ``parsed_events`` CTE) ----------------------
EVENT_PARAM_ENTRIES_SQL_BODY = """SELECT event_date, event_timestamp, event_name, user_pseudo_id,
  position::INTEGER AS position, e.key AS param_key, e.value.string_value AS string_value,
  e.value.double_value AS double_value, e.value.int_value AS int_value
FROM (SELECT *, unnest(generate_series(1, len(params))) AS position, unnest(params) AS e
      FROM parsed_events WHERE readable AND len(params) > 0)"""

EVENT_PARAM_KEY_PROFILE_SQL_BODY = """SELECT event_name, param_key, count(DISTINCT row_id) AS events,
  count(*) AS entries, count(string_value) AS string_entries, count(double_value) AS double_entries,
  count(int_value) AS int_entries
FROM (SELECT row_id, event_name, e.key AS param_key, e.value.string_value AS string_value,
             e.value.double_value AS double_value, e.value.int_value AS int_value
      FROM (SELECT *, row_number() OVER () AS row_id, unnest(params) AS e
            FROM parsed_events WHERE readable AND len(params) > 0))
GROUP BY event_name, param_key"""

EVENT_PARAM_ENTRIES_SQL = with_ctes(PARSED_EVENTS_SQL, body=EVENT_PARAM_ENTRIES_SQL_BODY)
EVENT_PARAM_KEY_PROFILE_SQL = with_ctes(PARSED_EVENTS_SQL, body=EVENT_PARAM_KEY_PROFILE_SQL_BODY)
