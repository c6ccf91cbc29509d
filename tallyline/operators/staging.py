"""Stage raw exports: flatten web purchase events and type CRM records.

Staging keeps rows as they are (repeats, odd keys, test traffic); filtering for the match
happens later, so that quality checks see exactly what arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import columns as C
from tallyline.functions import params as params_fn
from tallyline.functions.params import param_double, param_text
from tallyline.functions.sqltext import with_ctes

PURCHASE = "purchase"
EVENT_HEADER = ["event_date", "event_timestamp", "event_name", "user_pseudo_id"]
FLATTENED_KEYS = ["transaction_id", "gclid", "utm_source", "utm_campaign"]


def with_parsed_params(events: DataFrame, params_col: str = "params") -> DataFrame:
    """Add the parsed parameter array (NULL for unreadable text) next to the raw columns; one parse per row."""
    return params_fn.with_parsed_params(events, "event_params", params_col)


def flatten_event_params(parsed: DataFrame, params_col: str = "params", extra: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per event: header columns plus the five purchase parameters.

    ``booking_value`` comes from the ``value`` key as a double.  Only a projection: no explode
    and no shuffle, so it runs inside the scan's code-generated stage.
    """
    p = F.col(params_col)
    return parsed.select(
        *EVENT_HEADER,
        param_text(p, "transaction_id").alias("transaction_id"),
        param_double(p, "value").alias("booking_value"),
        param_text(p, "gclid").alias("gclid"),
        param_text(p, "utm_source").alias("utm_source"),
        param_text(p, "utm_campaign").alias("utm_campaign"),
        *extra,
    )


def purchase_events(events: DataFrame, event_name: str = PURCHASE) -> DataFrame:
    """Purchase rows only; the equality filter is pushed into the Parquet scan."""
    return events.where(F.col("event_name") == F.lit(event_name))


def stage_web_purchases(events: DataFrame, event_name: str = PURCHASE, keep_ingested: bool = False) -> DataFrame:
    """Flat staged purchase rows whose parameter text parses; unreadable rows are left out.

    With ``keep_ingested`` the arrival time and raw parameter text are kept as well, for
    steps that order copies of one purchase.
    """
    parsed = with_parsed_params(purchase_events(events, event_name))
    extra = ("ingested_at", "event_params") if keep_ingested else ()
    return flatten_event_params(parsed.where(F.col("params").isNotNull()), extra=extra)


def dedup_purchases(staged: DataFrame) -> DataFrame:
    """One row per transaction id: the first event (by time, then arrival, then text) and its copy count.

    Arrival time and raw text only break ties when ``staged`` carries them.

    ``min_by`` is an aggregate with a map-side partial step, so a key sent thousands of times
    is reduced before the shuffle rather than sorted in one task.
    """
    kept = ["event_date", "event_timestamp", "user_pseudo_id", "booking_value", "gclid", "utm_source", "utm_campaign"]
    # Rows equal in all three ordering columns are interchangeable copies; the remaining
    # columns only make the choice between such copies deterministic.
    ordering = [c for c in ("event_timestamp", "ingested_at", "event_params") if c in staged.columns]
    order = F.struct(*ordering, *kept)
    grouped = staged.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min_by(F.struct(*kept), order).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select("transaction_id", *[F.col(f"_first.{c}").alias(c) for c in kept], "copies")


STAGED_PART = "staged"
QUARANTINED_PART = "quarantined"


def stage_and_quarantine(events: DataFrame, event_name: str = PURCHASE) -> DataFrame:
    """Purchase rows parsed once, each marked for staging or for quarantine in ``_part``.

    Staged rows carry the flat columns; quarantined rows also keep their raw parameter text
    and arrival time (``_raw_*``).  Writing this frame partitioned by ``_part`` stores both
    tables with one scan and one parse; ``staged_rows`` and ``quarantined_rows`` read them back.
    """
    parsed = with_parsed_params(purchase_events(events, event_name))
    p = F.col("params")
    readable = p.isNotNull()
    return parsed.select(
        F.when(readable, F.lit(STAGED_PART)).otherwise(F.lit(QUARANTINED_PART)).alias("_part"),
        *EVENT_HEADER,
        param_text(p, "transaction_id").alias("transaction_id"),
        param_double(p, "value").alias("booking_value"),
        param_text(p, "gclid").alias("gclid"),
        param_text(p, "utm_source").alias("utm_source"),
        param_text(p, "utm_campaign").alias("utm_campaign"),
        F.when(~readable, F.col("event_params")).alias("_raw_event_params"),
        F.when(~readable, F.col("ingested_at")).alias("_raw_ingested_at"),
    )


def staged_rows(marked: DataFrame) -> DataFrame:
    """The staged purchase rows of a ``stage_and_quarantine`` result."""
    return marked.where(F.col("_part") == F.lit(STAGED_PART)).select(
        *[f.name for f in schemas.STAGED_WEB_PURCHASES.fields]
    )


def quarantined_rows(marked: DataFrame) -> DataFrame:
    """The quarantined purchase rows of a ``stage_and_quarantine`` result, raw columns unchanged."""
    return marked.where(F.col("_part") == F.lit(QUARANTINED_PART)).select(
        *EVENT_HEADER,
        F.col("_raw_event_params").alias("event_params"),
        F.col("_raw_ingested_at").alias("ingested_at"),
    )


def stage_opportunities(opportunities: DataFrame) -> DataFrame:
    """CRM rows unchanged in the declared column order: no filter, trim or time-zone shift."""
    return opportunities.select(*[f.name for f in schemas.OPPORTUNITIES.fields])


def drop_null_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows with a key; the web side of the match drops keyless events."""
    return df.where(F.col(key).isNotNull())


def exclude_cancelled(crm: DataFrame, stage: str = C.CANCELLED_STAGE) -> DataFrame:
    """CRM rows whose stage is not exactly ``stage``; a NULL stage is left out as well."""
    return crm.where(F.col("stage_name") != F.lit(stage))


def conform_events(staged: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """Web side of the match: keyed purchases with date, instant and test flag."""
    return drop_null_keys(staged).select(
        C.parse_compact_date(F.col("event_date")).alias("w_date"),
        F.col("event_timestamp").alias("w_micros"),
        F.col("transaction_id").alias("w_key"),
        F.col("booking_value").alias("w_value"),
        F.col("gclid").alias("w_gclid"),
        F.col("utm_source").alias("w_utm_source"),
        C.is_test_user(F.col("user_pseudo_id"), test_user).alias("w_is_test"),
    )


def conform_opportunities(crm: DataFrame, cancelled: str = C.CANCELLED_STAGE) -> DataFrame:
    """CRM side of the match: rows with a stage other than exactly ``cancelled``.

    A NULL stage is left out too, since NULL never compares unequal.  Rows without a
    confirmation number are kept; they cannot match and surface with a NULL status.
    """
    return exclude_cancelled(crm, cancelled).select(
        F.to_date(F.col("created_date")).alias("c_date"),
        F.col("created_date").alias("c_created"),
        F.col("confirmation_number").alias("c_key"),
        F.col("amount").cast("double").alias("c_value"),
        F.col("property_name").alias("c_property_name"),
        F.col("stage_name").alias("c_stage_name"),
        F.col("booking_source").alias("c_booking_source"),
        F.col("gclid__c").alias("c_gclid"),
        F.col("check_in_date").alias("c_check_in_date"),
        F.col("nights").alias("c_nights"),
    )


# --- DuckDB reference statements ------------------------------------------------------------
# Parameter text is tokenized into quoted strings and the text between them; single-quoted
# strings are rewritten as JSON strings, and DuckDB's JSON reader does the rest.  A text is
# readable when every character belongs to a token, the result is valid JSON, and it is an
# array of objects with a text key and an object value.
PARSED_EVENTS_SQL = r"""parsed_events AS (
  SELECT *,
    CASE WHEN readable THEN json_transform(_js,
      '[{"key":"VARCHAR","value":{"string_value":"VARCHAR","double_value":"DOUBLE","int_value":"BIGINT"}}]')
    END AS params
  FROM (
    SELECT *,
      CASE WHEN length(array_to_string(_toks, '')) = length(event_params) AND json_valid(_js)
        THEN json_type(_js) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(_js, '$[*]') AS JSON[]),
                lambda e: coalesce(json_type(e, '$.key') = 'VARCHAR' AND json_type(e, '$.value') = 'OBJECT', false))), true)
        ELSE false END AS readable
    FROM (
      SELECT *, array_to_string(list_transform(_toks, lambda t: CASE WHEN left(t, 1) = '''' THEN
               '"' || replace(replace(substr(t, 2, length(t) - 2), '"', '\"'), '\''', '''') || '"' ELSE t END), '') AS _js
      FROM (SELECT *, regexp_extract_all(event_params, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[^''"]+') AS _toks
            FROM web_events)
    )
  )
)"""


def parsed_events_sql(source: str = "web_events") -> str:
    """The ``parsed_events`` CTE over the event table or CTE named ``source``."""
    return PARSED_EVENTS_SQL.replace("FROM web_events)", f"FROM {source})")


def _sql_last_usable(key: str) -> str:
    return (f"list_filter(params, lambda e: e.key = '{key}' AND "
            f"(e.value.string_value IS NOT NULL OR e.value.double_value IS NOT NULL))[-1]")


def _sql_text(key: str) -> str:
    e = _sql_last_usable(key)
    return f"coalesce(({e}).value.string_value, CAST(({e}).value.double_value AS VARCHAR))"


def _sql_double(key: str) -> str:
    e = _sql_last_usable(key)
    return (f"CASE WHEN ({e}).value.string_value IS NOT NULL THEN TRY_CAST(({e}).value.string_value AS DOUBLE) "
            f"ELSE ({e}).value.double_value END")


STAGED_WEB_SQL = f"""staged_web AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id,
    {_sql_text("transaction_id")} AS transaction_id,
    {_sql_double("value")} AS booking_value,
    {_sql_text("gclid")} AS gclid,
    {_sql_text("utm_source")} AS utm_source,
    {_sql_text("utm_campaign")} AS utm_campaign,
    ingested_at, event_params
  FROM parsed_events WHERE event_name = 'purchase' AND readable
)"""

STAGE_WEB_EVENTS_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body="""SELECT event_date, event_timestamp,
  event_name, user_pseudo_id, transaction_id, booking_value, gclid, utm_source, utm_campaign FROM staged_web""")

STAGE_OPPORTUNITIES_SQL = """SELECT opportunity_id, confirmation_number, created_date, property_name, check_in_date,
  check_out_date, nights, amount, stage_name, booking_source, gclid__c, utm_source__c, utm_campaign__c,
  last_modified_date FROM opportunities"""

PURCHASE_DEDUP_SQL_BODY = """SELECT transaction_id, event_date,
  event_timestamp, user_pseudo_id, booking_value, gclid, utm_source, utm_campaign, copies
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM staged_web
      WHERE transaction_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY event_timestamp, ingested_at, event_params, event_date NULLS FIRST,
                                          user_pseudo_id NULLS FIRST, booking_value NULLS FIRST,
                                          gclid NULLS FIRST, utm_source NULLS FIRST,
                                          utm_campaign NULLS FIRST) = 1)"""
PURCHASE_DEDUP_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=PURCHASE_DEDUP_SQL_BODY)
