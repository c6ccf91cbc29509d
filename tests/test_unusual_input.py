"""Exports that are empty or hold extreme values still give results (made-up rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.functions.columns import exact_money_sum
from tallyline.operators.investigation import amount_mismatches
from tallyline.operators.reports import revenue_variance
from tallyline.sources.store import TableStore

MATCHES = ("match_status string, date date, transaction_id string, ga4_booking_value double, sf_booking_value double, "
           "booking_source string, property_name string")


def _matches(spark, amounts):
    return spark.createDataFrame([("matched", None, str(i), a, b, None, None) for i, (a, b) in enumerate(amounts)], MATCHES)


def test_huge_amounts_are_summed(spark):
    row = revenue_variance(_matches(spark, [(1e20, 1.0), (0.1, 0.2), (1e300, None)])).first()
    assert row.total_ga4_revenue == 1e300
    assert row.total_sf_revenue == 1.2


def test_money_sum_of_nothing_is_null(spark):
    assert spark.range(2).select(exact_money_sum(F.lit(None).cast("double"))).first()[0] is None


def test_amounts_apart_by_less_than_a_cent_agree(spark):
    found = amount_mismatches(_matches(spark, [(10.004, 10.006), (10.0, 10.01), (5.0, None), (0.3, 0.1 + 0.2)]))
    assert sorted(r.transaction_id for r in found.collect()) == ["1", "2"]


def test_empty_partitioned_table_reads_back(spark, tmp_path):
    written = TableStore(spark, str(tmp_path)).write(spark.range(0).withColumn("part", F.lit("a")), "empty", ["part"])
    assert written.columns == ["id", "part"] and written.count() == 0
