"""An account, a bill or a publication that goes wrong leaves all others as they are."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from cloudbill import jobs
from cloudbill.operators.ledger import bill_rows
from cloudbill.plans.documents import billable_set

from .ledger_rows import ledger, row

HUGE = "900000000000000000"


@pytest.fixture
def tables(spark, tmp_path):
    """A month with a normal account, one whose costs can't be added up, one whose usage can't, and one without rows."""
    root = str(tmp_path / "tables")
    rows = [row(line_item_usage_account_id="000000000001", line_item_unblended_cost="1.25")] * 2
    rows += [row(line_item_usage_account_id="000000000002", line_item_unblended_cost=HUGE)] * 2
    rows += [row(line_item_usage_account_id="000000000003", line_item_usage_amount=HUGE)] * 2
    ledger(spark, *rows).write.parquet(f"{root}/cost_ledger.parquet")
    spark.createDataFrame([("us-east-1", "US East (N. Virginia)")], "regioncode string, location string").write.parquet(f"{root}/region_names.parquet")
    spark.createDataFrame([("900", f"00000000000{i}") for i in (1, 2, 3, 4)], "bill_payer_account_id string, account_id string").write.parquet(f"{root}/account_worklist.parquet")
    log = "log_id bigint, account_num string, billing_period string, status string, remarks string, recorded_at timestamp_ntz, json_path string"
    spark.createDataFrame([], log).write.parquet(f"{root}/billing_log.parquet")
    return root


def test_charges_and_credits_are_judged_apart(spark):
    """A subtotal could not be stated although the whole bill's total could."""
    rows = [row(line_item_unblended_cost=x, line_item_line_item_description=d) for x, d in ((HUGE, "a"), (HUGE, "b"), ("-" + HUGE, "c"))]
    bills, faults = billable_set(bill_rows(ledger(spark, *rows)), spark.createDataFrame([], "regioncode string, location string"))
    assert faults.count() == 1 and bills.reduced.count() == 0


def _files(spark, **contents):
    return spark.createDataFrame([(path.replace("_", "/"), text) for path, text in contents.items()], "path string, content string")


def _export(spark, sf001, *changes):
    """Rows of the export like its first good one, with some fields changed."""
    first = next(r for r in jobs.ingest_ledger_export(spark, sf001).limit(1).collect())
    base = {f: "" if v is None else str(v) for f, v in first.asDict().items() if f != "billing_period"}
    base |= {"line_item_unblended_cost": "1.5", "line_item_usage_start_date": "2025-06-01T00:00:00Z", "line_item_usage_end_date": "2025-06-01 01:00:00", "year": "2025", "month": "6"}
    return spark.createDataFrame([tuple((base | change).values()) for change in changes], ", ".join(f"{c} string" for c in base))


def test_rejected_rows_name_their_columns(spark, sf001, tmp_path):
    _export(spark, sf001, {"line_item_usage_account_id": " ", "line_item_blended_cost": "1,000"}, {"line_item_usage_amount": HUGE + "0"}, {}).write.parquet(f"{tmp_path}/ledger_export.parquet")
    found = jobs.quarantine_ledger_export(spark, str(tmp_path)).collect()
    assert sorted(tuple(r.bad_columns) for r in found) == [("line_item_usage_account_id", "line_item_blended_cost"), ("line_item_usage_amount",)]
    assert {r.line_item_blended_cost for r in found} >= {"1,000"} and len(found[0]) == 26


def test_only_whole_json_documents_are_bills(spark):
    good = '{"billing_group": {"Charges_by_service": {"aws": []}}}'
    bodies = {"good": good, "spaces": f" {good}\n", "no charges": '{"billing_group": {"Savings": []}}'}
    not_json = {"tail": good + " tail", "twice": good + good, "bracket": good + "] x", "brace": good + "} x", "cut": good[:-1], "empty": "", "text": "bill"}
    no_bill = {"array": f"[{good}]", "number": "12", "case": good.replace("billing_group", "Billing_group"), "string": '{"billing_group": "{\\"a\\": 1}"}', "null": '{"billing_group": null}'}
    stored = spark.createDataFrame([(k, dt.datetime(2025, 1, 1), v) for k, v in (bodies | not_json | no_bill).items()], "object_key string, last_modified timestamp_ntz, body string")
    aside = {r.object_key: r.reason for r in jobs.SD.quarantined_documents(stored).collect()}
    assert aside == dict.fromkeys(not_json, "not JSON") | dict.fromkeys(no_bill, "no billing_group")
    assert {r.object_key for r in jobs.SD.read_bill_documents(stored).collect()} == set(bodies)
    assert {r.object_key for r in jobs.SD.charged_bills(stored).collect()} == {"good", "spaces"}
