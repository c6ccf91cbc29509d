"""Monitoring views: rates by hotel, source and day, lag distributions and traffic sketches.

Approximate counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use Spark's
Greenwald-Khanna sketch (``percentile_approx``): both keep a bounded state per group, so a
group holding a third of all rows costs no more memory than a small one.  The default relative
standard deviation of 2 % keeps 5 % error at 2.5 standard deviations (about 99 % of groups)
while holding a quarter of the registers a 1 % sketch would; each register word is a field of
the aggregation buffer, so precision costs directly in every partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.functions.params import param_text, with_parsed_params
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.reconcile import RECON_CTES
from tallyline.operators.reports import filter_by_status
from tallyline.operators.staging import PARSED_EVENTS_SQL, STAGED_WEB_SQL

CRM_SIDE_STATUSES = (C.MATCHED, C.CRM_ONLY)


def _rate(df: DataFrame, rows_col: str) -> DataFrame:
    return df.withColumn("match_rate_pct", C.rounded_percent(F.col("matched"), F.col(rows_col)))


def match_rate_by_property(recon: DataFrame, properties: DataFrame) -> DataFrame:
    """Share of CRM-side rows that matched, per hotel; unknown names form one NULL group.

    Rows are aggregated per stored name first, so the lookup join sees one row per name.
    """
    status = F.col("match_status")
    crm_side = recon.where(status.isin(*CRM_SIDE_STATUSES) | status.isNull())
    per_name = crm_side.groupBy("property_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(status == F.lit(C.MATCHED)).alias("_matched")
    )
    hotels = properties.select("property_id", "city", F.col("property_name").alias("_hotel"))
    joined = per_name.join(hotels, per_name["property_name"] == hotels["_hotel"], "full_outer")
    grouped = joined.groupBy("property_id", "city").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("crm_rows"),
        F.coalesce(F.sum("_matched"), F.lit(0)).cast("long").alias("matched"),
    )
    return _rate(grouped, "crm_rows").orderBy(F.asc_nulls_last("property_id"))


def match_rate_by_source(recon: DataFrame) -> DataFrame:
    """Share of web-side rows that matched, per web traffic source."""
    web_side = filter_by_status(recon, C.MATCHED, C.WEB_ONLY)
    grouped = web_side.groupBy("ga4_utm_source").agg(
        F.count(F.lit(1)).alias("web_rows"),
        F.count_if(F.col("match_status") == F.lit(C.MATCHED)).alias("matched"),
    )
    return _rate(grouped, "web_rows").orderBy(F.desc("web_rows"), F.asc_nulls_last("ga4_utm_source"))


def gclid_status_by_source(recon: DataFrame) -> DataFrame:
    """Matched rows per CRM booking source and click-id status, as shares within each source."""
    grouped = filter_by_status(recon, C.MATCHED).groupBy("booking_source", "gclid_status").agg(
        F.count(F.lit(1)).alias("record_count")
    )
    per_source = Window.partitionBy("booking_source")
    return grouped.withColumn(
        "percentage", C.rounded_percent(F.col("record_count"), F.sum("record_count").over(per_source))
    ).orderBy(F.asc_nulls_last("booking_source"), F.desc("record_count"), "gclid_status")


# Sync-lag buckets in output order: (label, lowest minute, highest minute), bounds inclusive.
SYNC_LAG_BUCKETS = [
    ("negative", None, -1),
    ("0-4", 0, 4),
    ("5-15", 5, 15),
    ("16-60", 16, 60),
    ("61-1440", 61, 1440),
    ("over_1440", 1441, None),
]


def _in_bucket(col, low, high):
    cond = F.lit(True)
    if low is not None:
        cond = cond & (col >= F.lit(low))
    if high is not None:
        cond = cond & (col <= F.lit(high))
    return cond


def sync_lag_distribution(recon: DataFrame) -> DataFrame:
    """Matched pairs per sync-lag bucket; all six buckets are returned, empty ones with 0."""
    lag = F.col("time_diff_minutes")
    rows = filter_by_status(recon, C.MATCHED).where(lag.isNotNull())
    counts = rows.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(_in_bucket(lag, lo, hi)).alias(f"_b{i}") for i, (_, lo, hi) in enumerate(SYNC_LAG_BUCKETS)],
    )
    buckets = F.array(
        *[
            F.struct(F.lit(i).alias("_order"), F.lit(name).alias("bucket"), F.col(f"_b{i}").alias("pairs"))
            for i, (name, _, _) in enumerate(SYNC_LAG_BUCKETS)
        ]
    )
    return (
        counts.select(F.col("_total"), F.inline(buckets))
        .select(
            "_order", "bucket", F.col("pairs").cast("long").alias("pairs"),
            C.rounded_percent(F.col("pairs"), F.col("_total")).alias("percentage"),
        )
        .orderBy("_order")
        .drop("_order")
    )


def sync_lag_percentiles(recon: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the sync lag per booking source."""
    lag = F.col("time_diff_minutes")
    rows = filter_by_status(recon, C.MATCHED).where(lag.isNotNull())
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy("booking_source").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
    return grouped.select(
        "booking_source", "pairs",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    ).orderBy(F.desc("pairs"), F.asc_nulls_last("booking_source"))


def click_id_population_rate(staged_web: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Share of rows carrying an ad click id, per side, date and source."""
    web = staged_web.select(
        F.lit("web").alias("side"),
        C.parse_compact_date(F.col("event_date")).alias("date"),
        F.col("utm_source").alias("source"),
        F.col("gclid").alias("_gclid"),
    )
    crm = opportunities.select(
        F.lit("crm").alias("side"),
        F.to_date("created_date").alias("date"),
        F.col("booking_source").alias("source"),
        F.col("gclid__c").alias("_gclid"),
    )
    grouped = web.unionByName(crm).groupBy("side", "date", "source").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_gclid").alias("with_gclid")
    )
    return grouped.withColumn(
        "population_pct", C.rounded_percent(F.col("with_gclid"), F.col("rows"))
    ).orderBy("side", "date", F.asc_nulls_last("source"))


def approx_daily_distinct_users(events: DataFrame, rsd: float = 0.02, purchase: str = "purchase") -> DataFrame:
    """Approximate distinct browsers (all events) and purchase keys per event date.

    Two aggregations, each reading only what it needs: browsers over all rows without any
    parsing, keys over purchase rows only (the event filter reaches the scan, and only those
    rows' parameter text is parsed).  Their one-row-per-date results are then joined.
    """
    users = events.groupBy("event_date").agg(F.approx_count_distinct("user_pseudo_id", rsd).alias("users"))
    purchases = with_parsed_params(
        events.where(F.col("event_name") == F.lit(purchase)).select("event_date", "event_params")
    )
    keys = purchases.groupBy("event_date").agg(
        F.approx_count_distinct(param_text(F.col("params"), "transaction_id"), rsd).alias("purchase_keys")
    )
    return users.join(keys, "event_date", "left").select(
        "event_date", "users", F.coalesce(F.col("purchase_keys"), F.lit(0)).alias("purchase_keys")
    ).orderBy("event_date")


def approx_keys_by_source(staged_web: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Keyed web purchases per day and source: exact rows, approximate distinct keys."""
    keyed = staged_web.where(F.col("transaction_id").isNotNull())
    return keyed.groupBy("event_date", "utm_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("transaction_id", rsd).alias("distinct_keys"),
    ).orderBy("event_date", F.asc_nulls_last("utm_source"))


def heavy_purchasers(events: DataFrame, k: int = 20, purchase: str = "purchase") -> DataFrame:
    """The ``k`` browsers with most purchase events (readable or not), with their active days.

    Days are counted as distinct (browser, day) groups first, an aggregate whose partial step
    collapses a hot browser on the map side; the top-k is a bounded ordered take.
    """
    purchases = events.where(F.col("event_name") == F.lit(purchase))
    per_day = purchases.groupBy("user_pseudo_id", "event_date").agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_day.groupBy("user_pseudo_id").agg(
        F.sum("_n").cast("long").alias("purchases"), F.count(F.lit(1)).alias("distinct_days")
    )
    return per_user.orderBy(F.desc("purchases"), F.asc("user_pseudo_id")).limit(k)


EXPORT_MEASURES = ["rows", "revenue", "missing_key_pct", "missing_gclid_pct"]


def daily_export_measures(staged_web: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Rows, revenue and shares of missing keys and click ids per side and date, as one row per measure."""
    def measures(side: str, date: Column, key: str, click_id: str, value: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.lit(side).alias("side"), date.alias("date")).agg(
            F.count("*").cast("double").alias("rows"), C.exact_money_sum(F.coalesce(value, F.lit(0.0))).alias("revenue"),
            (F.count_if(F.col(key).isNull()) * 100.0 / F.count("*")).alias("missing_key_pct"),
            (F.count_if(F.col(click_id).isNull()) * 100.0 / F.count("*")).alias("missing_gclid_pct"))

    web_date = F.when(F.col("event_date").rlike(r"^\d{8}$"), F.try_to_timestamp("event_date", F.lit("yyyyMMdd")).cast("date"))
    web = measures("web", web_date, "transaction_id", "gclid", "booking_value", staged_web).where("date is not null")
    crm = measures("crm", F.to_date("created_date"), "confirmation_number", "gclid__c", "amount", opportunities)
    return web.unionByName(crm).unpivot(["side", "date"], EXPORT_MEASURES, "metric", "metric_value")


def export_anomalies(staged_web: DataFrame, opportunities: DataFrame, baseline_days: int = 14, deviations: float = 3.0) -> DataFrame:
    """Every measure of every calendar date compared with the dates before it, on both sides.

    Dates without rows count as 0 rows and revenue, so a missing delivery shows.  The baseline needs
    ``baseline_days`` earlier dates with two or more values among them.
    """
    found = daily_export_measures(staged_web, opportunities)
    span = found.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    kinds = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(metric).alias("metric")) for side in ("web", "crm") for metric in EXPORT_MEASURES])
    days = span.select(F.explode(F.sequence("first", "last")).alias("date")).select("date", F.inline(kinds))
    counted = F.col("metric").isin("rows", "revenue")
    values = days.join(found, ["side", "metric", "date"], "left").withColumn(
        "metric_value", F.when(counted, F.coalesce("metric_value", F.lit(0.0))).otherwise(F.col("metric_value")))
    before = Window.partitionBy("side", "metric").orderBy("date").rowsBetween(-baseline_days, -1)
    full = (F.count("*").over(before) == baseline_days) & (F.count("metric_value").over(before) >= 2)
    compared = values.withColumns({"baseline_mean": F.when(full, F.avg("metric_value").over(before)),
                                   "baseline_sd": F.when(full, F.stddev_samp("metric_value").over(before))})
    off = F.abs(F.col("metric_value") - F.col("baseline_mean"))
    return compared.select("side", "metric", "date", "metric_value", "baseline_mean", "baseline_sd",
                           ((off > deviations * F.col("baseline_sd")) & (off > 1e-6)).alias("is_anomaly"))


# --- DuckDB reference statements (bodies over the ``staged_web``/``recon`` CTEs) --------------
MATCH_RATE_BY_PROPERTY_SQL_BODY = """SELECT p.property_id, p.city, coalesce(sum(g.n), 0) AS crm_rows,
  coalesce(sum(g.m), 0) AS matched,
  round(coalesce(sum(g.m), 0) * 100.0::DOUBLE / nullif(coalesce(sum(g.n), 0), 0), 2) AS match_rate_pct
FROM (SELECT property_name, count(*) AS n, count(*) FILTER (WHERE match_status = 'matched') AS m
      FROM recon WHERE match_status IN ('matched', 'sf_only') OR match_status IS NULL GROUP BY property_name) g
FULL OUTER JOIN properties p ON g.property_name = p.property_name
GROUP BY p.property_id, p.city"""

MATCH_RATE_BY_SOURCE_SQL_BODY = """SELECT ga4_utm_source, count(*) AS web_rows,
  count(*) FILTER (WHERE match_status = 'matched') AS matched,
  round(count(*) FILTER (WHERE match_status = 'matched') * 100.0::DOUBLE / count(*), 2) AS match_rate_pct
FROM recon WHERE match_status IN ('matched', 'ga4_only') GROUP BY ga4_utm_source"""

GCLID_STATUS_BY_SOURCE_SQL_BODY = """SELECT booking_source, gclid_status, count(*) AS record_count,
  round(count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY booking_source), 2) AS percentage
FROM recon WHERE match_status = 'matched' GROUP BY booking_source, gclid_status"""

SYNC_LAG_DISTRIBUTION_SQL_BODY = """SELECT b.bucket, coalesce(c.pairs, 0) AS pairs,
  round(coalesce(c.pairs, 0) * 100.0::DOUBLE / nullif(t.total, 0), 2) AS percentage
FROM (VALUES (0, 'negative'), (1, '0-4'), (2, '5-15'), (3, '16-60'), (4, '61-1440'), (5, 'over_1440')) b(o, bucket)
CROSS JOIN (SELECT count(*) AS total FROM recon WHERE match_status = 'matched' AND time_diff_minutes IS NOT NULL) t
LEFT JOIN (SELECT CASE WHEN time_diff_minutes < 0 THEN 'negative' WHEN time_diff_minutes <= 4 THEN '0-4'
                       WHEN time_diff_minutes <= 15 THEN '5-15' WHEN time_diff_minutes <= 60 THEN '16-60'
                       WHEN time_diff_minutes <= 1440 THEN '61-1440' ELSE 'over_1440' END AS bucket,
                  count(*) AS pairs
           FROM recon WHERE match_status = 'matched' AND time_diff_minutes IS NOT NULL GROUP BY 1) c
  ON b.bucket = c.bucket"""

CLICK_ID_POPULATION_RATE_SQL_BODY = """SELECT side, date, source, count(*) AS rows, count(g) AS with_gclid,
  round(count(g) * 100.0::DOUBLE / count(*), 2) AS population_pct
FROM (SELECT 'web' AS side, strptime(event_date, '%Y%m%d')::DATE AS date, utm_source AS source, gclid AS g
      FROM staged_web
      UNION ALL
      SELECT 'crm', created_date::DATE, booking_source, gclid__c FROM opportunities)
GROUP BY side, date, source"""

HEAVY_PURCHASERS_SQL = """SELECT user_pseudo_id, count(*) AS purchases, count(DISTINCT event_date) AS distinct_days
FROM web_events WHERE event_name = 'purchase' GROUP BY user_pseudo_id
ORDER BY purchases DESC, user_pseudo_id LIMIT 20"""

MATCH_RATE_BY_PROPERTY_SQL = with_ctes(*RECON_CTES, body=MATCH_RATE_BY_PROPERTY_SQL_BODY)
MATCH_RATE_BY_SOURCE_SQL = with_ctes(*RECON_CTES, body=MATCH_RATE_BY_SOURCE_SQL_BODY)
GCLID_STATUS_BY_SOURCE_SQL = with_ctes(*RECON_CTES, body=GCLID_STATUS_BY_SOURCE_SQL_BODY)
SYNC_LAG_DISTRIBUTION_SQL = with_ctes(*RECON_CTES, body=SYNC_LAG_DISTRIBUTION_SQL_BODY)
CLICK_ID_POPULATION_RATE_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, body=CLICK_ID_POPULATION_RATE_SQL_BODY)

EXPORT_ANOMALIES_SQL = with_ctes(PARSED_EVENTS_SQL, STAGED_WEB_SQL, """dated AS (
  SELECT 'web' AS side, try_strptime(event_date, '%Y%m%d')::DATE AS date, transaction_id AS k, gclid AS g, booking_value AS v FROM staged_web
  UNION ALL SELECT 'crm', created_date::DATE, confirmation_number, gclid__c, amount FROM opportunities
)""", """measured AS (
  SELECT d.date, s.side, count(x.side)::DOUBLE AS rows, coalesce(sum(x.v), 0) AS revenue,
    count(*) FILTER (x.side IS NOT NULL AND x.k IS NULL) * 100.0 / nullif(count(x.side), 0) AS missing_key_pct,
    count(*) FILTER (x.side IS NOT NULL AND x.g IS NULL) * 100.0 / nullif(count(x.side), 0) AS missing_gclid_pct
  FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM dated) d
  CROSS JOIN (VALUES ('web'), ('crm')) s(side) LEFT JOIN dated x ON x.date = d.date AND x.side = s.side GROUP BY 1, 2
)""", """long AS (
  SELECT side, date, unnest(['rows', 'revenue', 'missing_key_pct', 'missing_gclid_pct']) AS metric,
    unnest([rows, revenue, missing_key_pct, missing_gclid_pct]) AS metric_value FROM measured
)""", """compared AS (
  SELECT *, CASE WHEN count(*) OVER b = 14 AND count(metric_value) OVER b >= 2 THEN avg(metric_value) OVER b END AS baseline_mean,
    CASE WHEN count(*) OVER b = 14 AND count(metric_value) OVER b >= 2 THEN stddev_samp(metric_value) OVER b END AS baseline_sd
  FROM long WINDOW b AS (PARTITION BY side, metric ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)""", body="""SELECT side, metric, date, metric_value, baseline_mean, baseline_sd,
  abs(metric_value - baseline_mean) > 3 * baseline_sd AND abs(metric_value - baseline_mean) > 1e-6 AS is_anomaly FROM compared""")
