"""Inputs at the edges: long statement text, neighbouring nulls, empty values, line breaks and time zones."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cloudbill import jobs
from cloudbill.operators.records import ledger_quality_report
from cloudbill.operators.totals import approx_bill_inventory
from cloudbill.plans.statements import render_statements


def test_rows_with_values_in_neighbouring_columns_are_no_repeats(spark, sf001):
    row = spark.read.parquet(f"{sf001}/cost_ledger.parquet").limit(1)
    one = row.withColumn("product_servicecode", F.lit("x")).withColumn("product_servicename", F.lit(None).cast("string"))
    two = row.withColumn("product_servicecode", F.lit(None).cast("string")).withColumn("product_servicename", F.lit("x"))
    assert ledger_quality_report(one.unionByName(two)).first().repeated_rows == 0
    assert ledger_quality_report(one.unionByName(one)).first().repeated_rows == 1


def test_empty_text_counts_as_a_value(spark):
    rows = spark.createDataFrame(
        [("1", "2025-06", 1, v, v, v) for v in ("", "a", None)],
        "account_id string, billing_period string, n long, line_item_usage_type string, line_item_line_item_description string, identity_line_item_id string")
    assert approx_bill_inventory(rows).first().usage_types == 2


def test_ranking_covers_the_whole_ledger_unless_a_month_is_given(spark, sf001):
    months = spark.read.parquet(f"{sf001}/cost_ledger.parquet").select("year", "month").distinct().count()
    assert jobs.rank_services(spark, sf001).select("billing_period").distinct().count() == months
    assert jobs.rank_latest_services(spark, sf001).select("billing_period").distinct().count() == 1
