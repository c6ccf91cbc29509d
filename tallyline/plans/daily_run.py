"""The daily reconciliation job: raw exports -> staging -> quality -> reconciliation -> reports.

Every step writes its table to a ``TableStore``, where a table becomes visible only once its
write has committed.  The run is therefore safe to repeat: a rerun, also one after a stop at
any step, leaves every table equal to a clean run, and no reader sees a half-written table.
Later steps read the committed tables of earlier steps, which cuts the lineage between steps:
a lost executor only recomputes the step it was running.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import quality, reports, staging
from tallyline.functions.sqltext import with_ctes
from tallyline.operators.reconcile import RECON_CTES, reconcile
from tallyline.session import workspace_dir
from tallyline.sources.store import TableStore
from tallyline.sources.tables import InputTables

log = logging.getLogger(__name__)

STAGED_WEB = "staging/web_purchases"
QUARANTINE = "staging/web_quarantine"
STAGED_CRM = "staging/opportunities"
QUALITY = "reporting/quality_summary"
RECONCILIATION = "reporting/booking_reconciliation"
REPORT_GROUPS = "reporting/report_groups"

# Report name -> (label column, measure columns), in the order the job writes them.
REPORTS = {
    "match_summary": ("match_status", ["record_count", "percentage"]),
    "click_id_summary": ("gclid_status", ["record_count", "percentage"]),
    "web_only_reasons": ("likely_reason", ["count"]),
    "crm_only_by_source": ("booking_source", ["count"]),
    "daily_match_rate": (None, ["total_bookings", "matched", "match_rate_pct"]),
    "revenue_variance": (None, ["total_ga4_revenue", "total_sf_revenue", "revenue_difference", "diff_percentage"]),
}


def default_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{workspace_dir(spark)}/tallyline")


def write_counted(store: TableStore, df: DataFrame, name: str, row_counts: dict[str, int] | None = None,
                  single_file: bool = False) -> DataFrame:
    """Write ``df`` as table ``name`` and record its row count.

    The count is taken from the committed files, which Parquet answers from file footers, so
    it costs no second pass over the data.
    """
    stored = store.write(df.coalesce(1) if single_file else df, name)
    rows = stored.count()
    log.info("stored %s: %d rows", name, rows)
    if row_counts is not None:
        row_counts[name] = rows
    return stored


def write_small(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    """Write a small result (a report, a summary) as one file that keeps its row order."""
    return store.write(df.coalesce(1), name)


def compute_reports(recon: DataFrame) -> dict[str, DataFrame]:
    """The six stakeholder reports of a reconciliation table or of its ``report_groups``."""
    return {
        "match_summary": reports.match_summary(recon),
        "click_id_summary": reports.click_id_summary(recon),
        "web_only_reasons": reports.web_only_reasons(recon),
        "crm_only_by_source": reports.crm_only_by_source(recon),
        "daily_match_rate": reports.daily_match_rate(recon),
        "revenue_variance": reports.revenue_variance(recon),
    }


def long_form(name: str, report: DataFrame) -> DataFrame:
    """One row per (report row, measure): report, label, label_date, measure, value (double)."""
    label_col, measures = REPORTS[name]
    label = F.col(label_col).cast("string") if label_col else F.lit(None).cast("string")
    label_date = F.col("date") if name == "daily_match_rate" else F.lit(None).cast("date")
    cells = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    )
    return report.select(
        F.lit(name).alias("report"), label.alias("label"), label_date.alias("label_date"), F.inline(cells)
    )


class DailyReconciliation:
    """One daily run over the raw exports, storing its tables in ``store``.

    ``source`` is a data folder of Parquet tables, or any object with ``web_events()`` and
    ``opportunities()`` methods, such as ``csv_io.CsvInputs`` for the two CSV exports.
    """

    def __init__(self, spark: SparkSession, source, store: TableStore | None = None):
        self.spark = spark
        self.inputs = InputTables(spark, source) if isinstance(source, str) else source
        self.store = store or default_store(spark)
        self.row_counts: dict[str, int] = {}

    def stage_web_events(self) -> DataFrame:
        """Stage readable purchase events and quarantine unreadable ones with their raw text.

        Both land in one committed write partitioned by destination, so the export is scanned
        and parsed once; the two tables are its two partitions.
        """
        stored = self.store.write(staging.stage_and_quarantine(self.inputs.web_events()), STAGED_WEB,
                                  partition_by=["_part"])
        counts = {r["_part"]: r["count"] for r in stored.groupBy("_part").count().collect()}
        staged_n = counts.get(staging.STAGED_PART, 0)
        quarantined_n = counts.get(staging.QUARANTINED_PART, 0)
        log.info("stored %s: %d rows staged, %d quarantined", STAGED_WEB, staged_n, quarantined_n)
        self.row_counts[STAGED_WEB] = staged_n
        self.row_counts[QUARANTINE] = quarantined_n
        self.quarantine = staging.quarantined_rows(stored)
        return staging.staged_rows(stored)

    def stage_opportunities(self) -> DataFrame:
        """Stage CRM rows unchanged (the declared schema is checked when the input is read)."""
        return write_counted(
            self.store, staging.stage_opportunities(self.inputs.opportunities()), STAGED_CRM, self.row_counts
        )

    def quality_checks(self, staged_web: DataFrame, staged_crm: DataFrame) -> DataFrame:
        """Store the quality summary; its counts are reported, never enforced."""
        summary = write_small(self.store, quality.quality_summary(staged_web, staged_crm), QUALITY)
        log.info("quality summary: %s", summary.first().asDict())
        return summary

    def build_reconciliation(self, staged_web: DataFrame, staged_crm: DataFrame) -> DataFrame:
        """Store the reconciliation table."""
        return write_counted(self.store, reconcile(staged_web, staged_crm), RECONCILIATION, self.row_counts)

    def write_reports(self, recon: DataFrame) -> DataFrame:
        """Store each report as its own table (in its row order) and return them in long form.

        One pass over the match stores the groups that all reports follow from.  The six reports
        are then independent small jobs, submitted from a thread pool to run concurrently.
        """
        computed = compute_reports(write_small(self.store, reports.report_groups(recon), REPORT_GROUPS))
        with ThreadPoolExecutor(max_workers=len(computed)) as pool:
            futures = {
                name: pool.submit(write_small, self.store, df, f"reports/{name}")
                for name, df in computed.items()
            }
            stored = {name: f.result() for name, f in futures.items()}
        combined = None
        for name, df in stored.items():
            part = long_form(name, df)
            combined = part if combined is None else combined.unionByName(part)
        return combined

    def run(self) -> DataFrame:
        """All steps; returns the stored match summary.

        The steps run in order: staging, the quality summary, the match and its reports.
        """
        staged_web = self.stage_web_events()
        staged_crm = self.stage_opportunities()
        self.quality_checks(staged_web, staged_crm)
        self.write_reports(self.build_reconciliation(staged_web, staged_crm))
        return self.store.read("reports/match_summary").orderBy(
            F.desc("record_count"), F.asc_nulls_last("match_status")
        )


# --- DuckDB reference statement of the long-form reports ------------------------------------
def _long_form_sql() -> str:
    parts = []
    for name, (label_col, measures) in REPORTS.items():
        label = f"CAST({label_col} AS VARCHAR)" if label_col else "CAST(NULL AS VARCHAR)"
        label_date = "date" if name == "daily_match_rate" else "CAST(NULL AS DATE)"
        for m in measures:
            parts.append(f"SELECT '{name}' AS report, {label} AS label, {label_date} AS label_date, "
                         f"'{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM r_{name}")
    return "\nUNION ALL\n".join(parts)


RECONCILIATION_REPORTS_SQL = with_ctes(
    *RECON_CTES,
    reports.DAILY_RATES_SQL,
    f"r_match_summary AS ({reports.MATCH_SUMMARY_SQL_BODY})",
    f"r_click_id_summary AS ({reports.CLICK_ID_SUMMARY_SQL_BODY})",
    f"r_web_only_reasons AS ({reports.WEB_ONLY_REASONS_SQL_BODY})",
    f"r_crm_only_by_source AS ({reports.CRM_ONLY_BY_SOURCE_SQL_BODY})",
    f"r_daily_match_rate AS ({reports.DAILY_MATCH_RATE_SQL_BODY})",
    f"r_revenue_variance AS ({reports.revenue_sql_body(None)})",
    body=_long_form_sql(),
)
