"""Readers and writers: typed export, stored documents, exact-name files, CSV round trip."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from cloudbill import jobs
from cloudbill.schema import EXPORT_SCHEMA
from cloudbill.sources.tables import scan_billing_group, table_path


def _export_row(**values):
    base = {f.name: "" for f in EXPORT_SCHEMA.fields}
    base.update(
        line_item_usage_account_id="000000000001",
        line_item_usage_start_date="2024-10-01T00:00:00",
        line_item_usage_end_date="2024-10-01T01:00:00Z",
        line_item_usage_amount="1.5",
        line_item_unblended_cost="2",
        line_item_blended_cost="2",
        year="2024",
        month="10",
    )
    base.update(values)
    return tuple(base[f.name] for f in EXPORT_SCHEMA.fields)


def test_write_bill_json_files_hold_their_bill(spark, sf001, tmp_path):
    out = str(tmp_path / "bills")
    written = jobs.write_bill_json(spark, sf001, out=out).collect()
    assert written and all(os.path.getsize(os.path.join(out, r.path)) > 0 for r in written)
    for r in written[:5]:
        doc = json.load(open(os.path.join(out, r.path)))
        assert doc["billing_group"]["account_details"]["Account_id"] == r.account_id


def test_compute_csv_round_trip(spark, sf001, tmp_path):
    back = jobs.write_compute_csv(spark, sf001, out=str(tmp_path / "csv"))
    direct = jobs.compute_breakdown(spark, sf001).select(
        "account_id", "billing_period", "region", "pattern", F.col("description").alias("line_item_line_item_description"),
        "line_item_usage_type", "pricing_unit", F.col("usage").alias("usage_amount"), "cost",
    )
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
    assert os.path.isdir(str(tmp_path / "csv" / "billing_period=2025-06"))


def test_scan_prunes_to_chosen_periods(spark, sf001):
    df = scan_billing_group(spark, table_path(sf001, "cost_ledger"), ["2025-01", "2025-02"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "year" in plan
    assert {r.billing_period for r in df.select("billing_period").distinct().collect()} == {"2025-01", "2025-02"}
