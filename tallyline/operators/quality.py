"""Data-quality profiles of the raw and staged inputs.

Duplicate counts are computed in two aggregation levels (per key, then per group) so that
partial aggregation collapses a hot key on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import columns as C
from tallyline.functions.params import has_param, param_text, with_parsed_params
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.staging import PARSED_EVENTS_SQL, STAGED_WEB_SQL

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_MICROS = 24 * MICROS_PER_HOUR


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates with disjoint columns into one row, without a cross join."""
    names = [c for f in frames for c in f.columns]
    aligned = []
    for f in frames:
        types = {fld.name: fld.dataType for fld in f.schema.fields}
        aligned.append(
            f.select(*[F.col(n) if n in types else F.lit(None).cast("long").alias(n) for n in names])
        )
    union = aligned[0]
    for f in aligned[1:]:
        union = union.unionByName(f)
    return union.agg(*[F.max(n).alias(n) for n in names])


def surplus_keys(df: DataFrame, key: str, group_cols: list[str] | None = None) -> DataFrame:
    """Per group: rows with a non-NULL ``key`` minus distinct keys (a key seen 3 times adds 2)."""
    group_cols = group_cols or []
    per_key = df.where(F.col(key).isNotNull()).groupBy(*group_cols, key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*group_cols).agg(F.sum(F.col("_n") - F.lit(1)).alias("dupes"))


def quality_summary(staged_web: DataFrame, opportunities: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """One row: NULL web keys, NULL CRM keys, surplus web duplicate keys and test-user rows.

    Counted over staged purchases before any key filter and over all CRM rows.  The counts
    describe the data; none of them fails the job.
    """
    web = staged_web.agg(
        F.count_if(F.col("transaction_id").isNull()).alias("ga4_nulls"),
        F.count_if(F.col("user_pseudo_id") == F.lit(test_user)).alias("test_bookings"),
    )
    dupes = surplus_keys(staged_web, "transaction_id").select(
        F.coalesce(F.col("dupes"), F.lit(0)).alias("ga4_dupes")
    )
    crm = opportunities.agg(F.count_if(F.col("confirmation_number").isNull()).alias("sf_nulls"))
    row = _one_row(web, crm, dupes)
    return row.select(
        *[F.col(c).cast("long").alias(c) for c in ["ga4_nulls", "sf_nulls", "ga4_dupes", "test_bookings"]]
    )


def click_id_coverage(events: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Events with a ``gclid`` parameter (any event type, readable text only) and CRM rows with a click id."""
    web = with_parsed_params(events.select("event_params")).agg(
        F.count_if(has_param(F.col("params"), "gclid")).alias("events_with_gclid"),
        F.count(F.lit(1)).alias("events_total"),
    )
    crm = opportunities.agg(
        F.count("gclid__c").alias("opportunities_with_gclid"),
        F.count(F.lit(1)).alias("opportunities_total"),
    )
    row = _one_row(web, crm)
    return row.select(*[F.col(c).cast("long").alias(c) for c in row.columns])


# Stay-date rules: name -> (columns the rule reads, violation predicate).
def _date_rules() -> list[tuple[str, list[str], Column]]:
    cin, cout, created, nights = (F.col(c) for c in ["check_in_date", "check_out_date", "created_date", "nights"])
    return [
        ("check_out_before_check_in", ["check_out_date", "check_in_date"], cout < cin),
        (
            "nights_mismatch",
            ["nights", "check_in_date", "check_out_date"],
            nights != F.datediff(F.to_date(cout), F.to_date(cin)),
        ),
        ("check_in_before_created", ["check_in_date", "created_date"], F.to_date(cin) < F.to_date(created)),
        ("non_positive_nights", ["nights"], nights <= F.lit(0)),
    ]


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def date_range_checks(opportunities: DataFrame) -> DataFrame:
    """Four rows, one per stay-date rule: rows checked (all inputs present) and violations."""
    aggs = []
    for name, cols, violated in _date_rules():
        present = _all_present(cols)
        aggs.append(F.count_if(present).alias(f"{name}__checked"))
        aggs.append(F.count_if(present & violated).alias(f"{name}__violations"))
    counts = opportunities.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"{name}__checked").alias("checked"),
                 F.col(f"{name}__violations").alias("violations"))
        for name, _, _ in _date_rules()
    ]
    return counts.select(F.inline(F.array(*rows))).select(
        "rule", F.col("checked").cast("long"), F.col("violations").cast("long")
    )


def date_range_violations(opportunities: DataFrame) -> DataFrame:
    """Every CRM row breaking a stay-date rule, once per broken rule, with the rule name."""
    names = F.array_compact(
        F.array(*[F.when(_all_present(cols) & violated, F.lit(name)) for name, cols, violated in _date_rules()])
    )
    return opportunities.select(F.explode(names).alias("rule"), *opportunities.columns)


def late_event_counts(events: DataFrame) -> DataFrame:
    """Per event date: events, events ingested more than 24 h after they happened, share, worst delay."""
    delay = F.unix_micros(F.col("ingested_at")) - F.col("event_timestamp")
    daily = events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > F.lit(LATE_AFTER_MICROS)).alias("late_events"),
        F.max(delay).alias("_max_delay"),
    )
    return daily.select(
        "event_date",
        "events",
        "late_events",
        C.rounded_percent(F.col("late_events"), F.col("events")).alias("late_pct"),
        (F.col("_max_delay").cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    ).orderBy("event_date")


def parsed_purchase_quality_rows(purchases: DataFrame) -> DataFrame:
    """Purchase rows with the columns the quality trend needs (readable flag, key, user)."""
    params = F.col("params")
    return with_parsed_params(purchases.select("event_date", "user_pseudo_id", "event_params")).select(
        "event_date",
        "user_pseudo_id",
        params.isNotNull().alias("readable"),
        param_text(params, "transaction_id").alias("transaction_id"),
    )


def daily_quality_from_rows(rows: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """Per event date: purchases, unreadable, NULL keys, test purchases and surplus duplicate keys."""
    readable = F.col("readable")
    counts = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(~readable).alias("unreadable"),
        F.count_if(readable & F.col("transaction_id").isNull()).alias("null_keys"),
        F.count_if(readable & (F.col("user_pseudo_id") == F.lit(test_user))).alias("test_purchases"),
    )
    dupes = surplus_keys(rows.where(readable), "transaction_id", ["event_date"])
    return (
        counts.join(dupes, "event_date", "left")
        .select(
            "event_date", "purchases", "unreadable", "null_keys", "test_purchases",
            F.coalesce(F.col("dupes"), F.lit(0)).cast("long").alias("dupes"),
        )
        .orderBy("event_date")
    )


def daily_quality_trend(events: DataFrame, event_name: str = "purchase") -> DataFrame:
    """Purchase data quality per event date."""
    purchases = events.where(F.col("event_name") == F.lit(event_name))
    return daily_quality_from_rows(parsed_purchase_quality_rows(purchases))


def unreadable_events(events: DataFrame) -> DataFrame:
    """Events whose parameter text is not a readable list, all six columns unchanged."""
    cols = [f.name for f in schemas.WEB_EVENTS.fields]
    return with_parsed_params(events).where(F.col("params").isNull()).select(*cols)


def folded_name(col: Column) -> Column:
    """Name with blanks trimmed at both ends and case folded (upper then lower, so 'ß' meets 'SS')."""
    return F.lower(F.upper(F.trim(col)))


def property_name_mismatches(opportunities: DataFrame, properties: DataFrame) -> DataFrame:
    """CRM property names matching no hotel exactly, with their row count and the hotel they match after clean-up.

    CRM rows are aggregated per distinct name first; the hotel list then meets one row per name.
    """
    per_name = opportunities.where(F.col("property_name").isNotNull()).groupBy("property_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    exact = properties.select(F.col("property_name"))
    unknown = per_name.join(exact, "property_name", "left_anti")
    folded = properties.groupBy(folded_name(F.col("property_name")).alias("_folded")).agg(
        F.min("property_id").alias("matched_property_id")
    )
    return unknown.join(folded, folded_name(F.col("property_name")) == F.col("_folded"), "left").select(
        "property_name", F.col("rows").cast("long").alias("rows"), "matched_property_id"
    )


# --- DuckDB reference statements (bodies over the ``parsed_events``/``staged_web`` CTEs) -----
QUALITY_CHECKS_SQL_BODY = """SELECT
  (SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM staged_web) AS ga4_nulls,
  (SELECT count(*) FILTER (WHERE confirmation_number IS NULL) FROM opportunities) AS sf_nulls,
  (SELECT count(transaction_id) - count(DISTINCT transaction_id) FROM staged_web) AS ga4_dupes,
  (SELECT count(*) FILTER (WHERE user_pseudo_id = 'test_user_internal') FROM staged_web) AS test_bookings"""

CLICK_ID_COVERAGE_SQL_BODY = """SELECT
  (SELECT count(*) FILTER (WHERE readable AND len(list_filter(params, lambda e: e.key = 'gclid')) > 0)
     FROM parsed_events) AS events_with_gclid,
  (SELECT count(*) FROM web_events) AS events_total,
  (SELECT count(gclid__c) FROM opportunities) AS opportunities_with_gclid,
  (SELECT count(*) FROM opportunities) AS opportunities_total"""

DATE_RANGE_CHECKS_SQL = """SELECT 'check_out_before_check_in' AS rule,
  count(*) FILTER (WHERE check_out_date IS NOT NULL AND check_in_date IS NOT NULL) AS checked,
  count(*) FILTER (WHERE check_out_date < check_in_date) AS violations FROM opportunities
UNION ALL SELECT 'nights_mismatch',
  count(*) FILTER (WHERE nights IS NOT NULL AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL),
  count(*) FILTER (WHERE nights <> date_diff('day', check_in_date::DATE, check_out_date::DATE)) FROM opportunities
UNION ALL SELECT 'check_in_before_created',
  count(*) FILTER (WHERE check_in_date IS NOT NULL AND created_date IS NOT NULL),
  count(*) FILTER (WHERE check_in_date::DATE < created_date::DATE) FROM opportunities
UNION ALL SELECT 'non_positive_nights', count(nights), count(*) FILTER (WHERE nights <= 0) FROM opportunities"""

UNPARSEABLE_EVENT_PARAMS_SQL_BODY = """SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params,
  ingested_at FROM parsed_events WHERE NOT readable"""

LATE_EVENT_COUNTS_SQL = """SELECT event_date, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(ingested_at) - event_timestamp > 86400000000) AS late_events,
  round(count(*) FILTER (WHERE epoch_us(ingested_at) - event_timestamp > 86400000000) * 100.0::DOUBLE / count(*), 2)
    AS late_pct,
  max(epoch_us(ingested_at) - event_timestamp)::DOUBLE / 3600000000 AS max_delay_hours
FROM web_events GROUP BY event_date"""

DAILY_QUALITY_TREND_SQL_BODY = """SELECT p.event_date, p.purchases, p.unreadable,
  coalesce(s.null_keys, 0) AS null_keys, coalesce(s.test_purchases, 0) AS test_purchases,
  coalesce(s.dupes, 0) AS dupes
FROM (SELECT event_date, count(*) AS purchases, count(*) FILTER (WHERE NOT readable) AS unreadable
      FROM parsed_events WHERE event_name = 'purchase' GROUP BY event_date) p
LEFT JOIN (SELECT event_date, count(*) FILTER (WHERE transaction_id IS NULL) AS null_keys,
                  count(*) FILTER (WHERE user_pseudo_id = 'test_user_internal') AS test_purchases,
                  count(transaction_id) - count(DISTINCT transaction_id) AS dupes
           FROM staged_web GROUP BY event_date) s ON p.event_date = s.event_date"""

PROPERTY_NAME_MISMATCHES_SQL = """SELECT o.property_name, count(*) AS rows,
  (SELECT min(p.property_id) FROM properties p
   WHERE lower(upper(trim(p.property_name))) = lower(upper(trim(o.property_name)))) AS matched_property_id
FROM opportunities o
WHERE o.property_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM properties p WHERE p.property_name = o.property_name)
GROUP BY o.property_name"""

QUALITY_CHECKS_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=QUALITY_CHECKS_SQL_BODY)
CLICK_ID_COVERAGE_SQL = with_ctes(PARSED_EVENTS_SQL, body=CLICK_ID_COVERAGE_SQL_BODY)
UNPARSEABLE_EVENT_PARAMS_SQL = with_ctes(PARSED_EVENTS_SQL, body=UNPARSEABLE_EVENT_PARAMS_SQL_BODY)
DAILY_QUALITY_TREND_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=DAILY_QUALITY_TREND_SQL_BODY)
