"""Amounts keep every digit, input that is set aside is stored, and the ledger is read as little as possible."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cloudbill import jobs
from cloudbill.functions.formats import usage_with_units, usage_with_units_sql
from cloudbill.session import new_run_dir

AMOUNT = "1234567890.1234567891"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_usage_text_has_no_exponent(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        amounts = spark.createDataFrame([(Decimal(x), "Hrs") for x in ("0", "12345.50", "-0.0000000001")], "amount decimal(38,10), unit string")
        rows = amounts.select(usage_with_units("amount", "unit").alias("a")).collect()
        assert [r.a for r in rows] == ["0.0 Hrs", "12345.5 Hrs", "-0.0000000001 Hrs"]
        assert [r.a for r in amounts.selectExpr(usage_with_units_sql("amount", "unit") + " AS a").collect()] == [r.a for r in rows]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_rejected_input_is_stored_with_its_reason(spark, odd):
    bills, rows = new_run_dir(spark, "test"), new_run_dir(spark, "test")
    good = jobs.read_bill_documents(spark, odd, bills).count()
    rejected = spark.read.parquet(bills)
    assert good + rejected.count() == jobs.stored_bills(spark, odd).count() and rejected.where("reason IS NULL").count() == 0
    good = jobs.ingest_ledger_export(spark, odd, rows).count()
    assert good + spark.read.parquet(rows).count() == spark.read.parquet(f"{odd}/ledger_export.parquet").count()


@pytest.mark.parametrize("name, most", [("bill_line_items", 2), ("hierarchy_subtotals", 2), ("densify_transfer_kinds", 2), ("compute_breakdown", 1), ("cdn_breakdown", 1), ("marketplace_breakdown", 1), ("top_marketplace", 1), ("order_line_items", 2)])
def test_ledger_scans(spark, odd, name, most, monkeypatch):
    """Scans of the result's plan and of every table that the job stores on the way."""
    frame = type(spark.range(1))
    plans, checkpoint = [], frame.checkpoint

    def plan_of(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def recorded(df, *args, **options):
        plans.append(plan_of(df))
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    plans.append(plan_of(getattr(jobs, name)(spark, odd)))
    lines = [line for plan in plans for line in plan.splitlines()]
    assert 1 <= sum("FileScan parquet" in line and "line_item_usage_account_id" in line for line in lines) <= most
