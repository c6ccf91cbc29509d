"""Reports over the reconciliation table.

Each report aggregates first, so only partial aggregates cross the network; shares of a
total are taken after aggregation, over a handful of group rows.

The six stakeholder reports also accept the groups of ``report_groups``, so that a run which
needs them all reads the reconciliation table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.reconcile import RECON_CTES


def filter_by_status(recon: DataFrame, *statuses: str) -> DataFrame:
    """Rows of the reconciliation table with one of the given match statuses."""
    return recon.where(F.col("match_status").isin(*statuses))


def percent_of_total(grouped: DataFrame, count_col: str) -> Column:
    """A group's count as a rounded percentage of all groups' counts.

    The window spans every row of ``grouped``; use it only on aggregated data, where it sees
    one row per group.
    """
    return C.rounded_percent(F.col(count_col), F.sum(count_col).over(Window.partitionBy()))


def order_by_count(df: DataFrame, count_col: str, label: str) -> DataFrame:
    """Largest group first; ties are broken by label, NULL last, to make output stable."""
    return df.orderBy(F.desc(count_col), F.asc_nulls_last(label))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, counted in a single job."""
    counted = [df.select(F.lit(name).alias("table"), F.lit(1).alias("_one")) for name, df in tables.items()]
    union = counted[0]
    for part in counted[1:]:
        union = union.unionByName(part)
    return union.groupBy("table").agg(F.count("_one").alias("rows"))


def report_groups(recon: DataFrame) -> DataFrame:
    """Row counts and revenue by all that the stakeholder reports group by: a few rows for each date.

    ``row_count`` rows of the reconciliation table stand behind each row.  A column is filled in
    only for the match status whose report uses it.
    """
    only = lambda status, value: F.when(F.col("match_status") == F.lit(status), value)
    return recon.groupBy(
        "date", "match_status", only(C.MATCHED, F.col("gclid_status")).alias("gclid_status"),
        only(C.CRM_ONLY, F.col("booking_source")).alias("booking_source"),
        only(C.WEB_ONLY, likely_reason(recon)).alias("likely_reason"),
    ).agg(F.count(F.lit(1)).alias("row_count"),
          *[C.exact_money_sum(F.col(value)).alias(value) for value in ("ga4_booking_value", "sf_booking_value")])


def _rows(recon: DataFrame, condition: Column | None = None) -> Column:
    """How many rows of the reconciliation table there are, or how many meet a condition."""
    each = F.col("row_count") if "row_count" in recon.columns else F.lit(1).cast("long")
    return F.sum(each if condition is None else F.when(condition, each).otherwise(F.lit(0)))


def status_shares(recon: DataFrame, group_col: str) -> DataFrame:
    grouped = recon.groupBy(group_col).agg(_rows(recon).alias("record_count"))
    shares = grouped.select(group_col, "record_count", percent_of_total(grouped, "record_count").alias("percentage"))
    return order_by_count(shares, "record_count", group_col)


def match_summary(recon: DataFrame) -> DataFrame:
    """Rows and share of all rows per match status; NULL status is its own group."""
    return status_shares(recon, "match_status")


def match_summary_excluding_tests(recon: DataFrame) -> DataFrame:
    """Match summary without internal test purchases (rows without a web side stay)."""
    return status_shares(recon.where(~F.coalesce(F.col("is_test_booking"), F.lit(False))), "match_status")


def click_id_summary(recon: DataFrame) -> DataFrame:
    """Click-id fate among matched rows, with each status's share of matched rows."""
    return status_shares(filter_by_status(recon, C.MATCHED), "gclid_status")


def likely_reason(recon: DataFrame, threshold: float = C.LOW_VALUE_THRESHOLD) -> Column:
    if "likely_reason" in recon.columns:
        return F.col("likely_reason")
    return C.classify_unmatched_reason(F.col("is_test_booking"), F.col("ga4_booking_value"), threshold)


def web_only_reasons(recon: DataFrame, threshold: float = C.LOW_VALUE_THRESHOLD) -> DataFrame:
    """Web-only rows counted by likely reason."""
    web_only = filter_by_status(recon, C.WEB_ONLY)
    counted = web_only.groupBy(likely_reason(web_only, threshold).alias("likely_reason")).agg(
        _rows(web_only).alias("count")
    )
    return order_by_count(counted, "count", "likely_reason")


def crm_only_by_source(recon: DataFrame) -> DataFrame:
    """CRM-only rows counted by booking source (rows without a key have a NULL status and are not here)."""
    counted = filter_by_status(recon, C.CRM_ONLY).groupBy("booking_source").agg(_rows(recon).alias("count"))
    return order_by_count(counted, "count", "booking_source")


def daily_rates(recon: DataFrame) -> DataFrame:
    """Per date: all rows, matched rows and the rounded match rate."""
    daily = recon.groupBy("date").agg(
        _rows(recon).alias("total_bookings"),
        _rows(recon, F.col("match_status") == F.lit(C.MATCHED)).alias("matched"),
    )
    return daily.withColumn("match_rate_pct", C.rounded_percent(F.col("matched"), F.col("total_bookings")))


def latest_dates(daily: DataFrame, n: int = 10, date_col: str = "date") -> DataFrame:
    """The ``n`` latest dates that have rows, newest first; gaps are not filled."""
    return daily.orderBy(F.desc_nulls_last(date_col)).limit(n)


def daily_match_rate(recon: DataFrame, last_n: int = 10) -> DataFrame:
    """Match rate of the ``last_n`` latest dates that have rows, newest first."""
    return latest_dates(daily_rates(recon), last_n)


def match_rate_alerts(recon: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Every date whose rounded match rate is strictly below ``threshold`` percent."""
    return daily_rates(recon).where(F.col("match_rate_pct") < F.lit(float(threshold))).orderBy("date")


def _revenue_columns() -> list[Column]:
    web = C.exact_money_sum(F.col("ga4_booking_value"))
    crm = C.exact_money_sum(F.col("sf_booking_value"))
    return [web.alias("total_ga4_revenue"), crm.alias("total_sf_revenue")]


def _with_variance(df: DataFrame) -> DataFrame:
    web, crm = F.col("total_ga4_revenue"), F.col("total_sf_revenue")
    exact = (web.try_cast("decimal(37,2)") - crm.try_cast("decimal(37,2)")).cast("double")
    diff = F.coalesce(exact, web - crm)
    return df.withColumn("revenue_difference", diff).withColumn(
        "diff_percentage", C.share_percent(F.col("revenue_difference"), F.col("total_ga4_revenue"))
    )


def revenue_variance(recon: DataFrame) -> DataFrame:
    """One row: web and CRM revenue of matched rows, their difference and its share of web revenue."""
    return _with_variance(filter_by_status(recon, C.MATCHED).agg(*_revenue_columns()))


def revenue_variance_by(recon: DataFrame, group_col: str) -> DataFrame:
    """Revenue variance of matched rows per value of ``group_col`` (NULL is its own group)."""
    grouped = filter_by_status(recon, C.MATCHED).groupBy(group_col).agg(*_revenue_columns())
    return _with_variance(grouped).orderBy(F.asc_nulls_last(group_col))


# --- DuckDB reference statements (bodies over the ``recon`` CTE) ------------------------------
# Percentages: DuckDB's round(x, 2) on a double rounds x * 100 half away from zero.
MATCH_SUMMARY_SQL_BODY = """SELECT match_status, count(*) AS record_count,
  round(count(*) * 100.0::DOUBLE / sum(count(*)) OVER (), 2) AS percentage
FROM recon GROUP BY match_status"""

MATCH_SUMMARY_EXCLUDING_TESTS_SQL_BODY = """SELECT match_status, count(*) AS record_count,
  round(count(*) * 100.0::DOUBLE / sum(count(*)) OVER (), 2) AS percentage
FROM recon WHERE is_test_booking IS NOT TRUE GROUP BY match_status"""

CLICK_ID_SUMMARY_SQL_BODY = """SELECT gclid_status, count(*) AS record_count,
  round(count(*) * 100.0::DOUBLE / sum(count(*)) OVER (), 2) AS percentage
FROM recon WHERE match_status = 'matched' GROUP BY gclid_status"""

WEB_ONLY_REASONS_SQL_BODY = """SELECT CASE WHEN is_test_booking THEN 'Test Booking'
            WHEN ga4_booking_value < 100 THEN 'Low Value (Possible Fraud)'
            ELSE 'Unknown - Needs Investigation' END AS likely_reason, count(*) AS count
FROM recon WHERE match_status = 'ga4_only' GROUP BY 1"""

CRM_ONLY_BY_SOURCE_SQL_BODY = """SELECT booking_source, count(*) AS count
FROM recon WHERE match_status = 'sf_only' GROUP BY booking_source"""

DAILY_RATES_SQL = """daily AS (
  SELECT date, count(*) AS total_bookings, count(*) FILTER (WHERE match_status = 'matched') AS matched,
    round(count(*) FILTER (WHERE match_status = 'matched') * 100.0::DOUBLE / count(*), 2) AS match_rate_pct
  FROM recon GROUP BY date
)"""

DAILY_MATCH_RATE_SQL_BODY = """SELECT * FROM daily ORDER BY date DESC NULLS LAST LIMIT 10"""

MATCH_RATE_ALERTS_SQL_BODY = """SELECT * FROM daily WHERE match_rate_pct < 80"""


def revenue_sql_body(group_col: str | None) -> str:
    """Revenue variance of matched rows, overall or per ``group_col``."""
    select_group = f"{group_col}, " if group_col else ""
    group_by = f"GROUP BY {group_col}" if group_col else ""
    return f"""SELECT {select_group}web AS total_ga4_revenue, crm AS total_sf_revenue,
  (web_dec - crm_dec)::DOUBLE AS revenue_difference,
  CASE WHEN web <> 0 THEN round((web_dec - crm_dec)::DOUBLE / web * 100, 2) END AS diff_percentage
FROM (SELECT {select_group}sum(ga4_booking_value::DECIMAL(18,2)) AS web_dec,
             sum(sf_booking_value::DECIMAL(18,2)) AS crm_dec,
             web_dec::DOUBLE AS web, crm_dec::DOUBLE AS crm
      FROM recon WHERE match_status = 'matched' {group_by})"""


MATCH_SUMMARY_SQL = with_ctes(*RECON_CTES, body=MATCH_SUMMARY_SQL_BODY)
MATCH_SUMMARY_EXCLUDING_TESTS_SQL = with_ctes(*RECON_CTES, body=MATCH_SUMMARY_EXCLUDING_TESTS_SQL_BODY)
CLICK_ID_SUMMARY_SQL = with_ctes(*RECON_CTES, body=CLICK_ID_SUMMARY_SQL_BODY)
WEB_ONLY_REASONS_SQL = with_ctes(*RECON_CTES, body=WEB_ONLY_REASONS_SQL_BODY)
CRM_ONLY_BY_SOURCE_SQL = with_ctes(*RECON_CTES, body=CRM_ONLY_BY_SOURCE_SQL_BODY)
DAILY_MATCH_RATE_SQL = with_ctes(*RECON_CTES, DAILY_RATES_SQL, body=DAILY_MATCH_RATE_SQL_BODY)
MATCH_RATE_ALERTS_SQL = with_ctes(*RECON_CTES, DAILY_RATES_SQL, body=MATCH_RATE_ALERTS_SQL_BODY)
REVENUE_VARIANCE_SQL = with_ctes(*RECON_CTES, body=revenue_sql_body(None))
REVENUE_VARIANCE_BY_DAY_SQL = with_ctes(*RECON_CTES, body=revenue_sql_body("date"))
REVENUE_VARIANCE_BY_PROPERTY_SQL = with_ctes(*RECON_CTES, body=revenue_sql_body("property_name"))
REVENUE_VARIANCE_BY_SOURCE_SQL = with_ctes(*RECON_CTES, body=revenue_sql_body("booking_source"))
