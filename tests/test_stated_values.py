"""Documents, statements and records of small made-up bills, value by value."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from cloudbill import jobs
from cloudbill.operators.reconcile import reconcile_stored_bills
from cloudbill.plans.two_views import two_view_documents
from cloudbill.schema import STANDARD_SCHEMA

from .ledger_rows import DEFAULTS, ec2, ledger, row

REGIONS = "regioncode string, location string"
MARKET = dict(bill_billing_entity="AWS Marketplace", product_product_name="Firewall", product_servicecode="x", product_servicename=None, line_item_unblended_cost="7")


def amounts(rows, *names):
    return {tuple(r[n] for n in names): float(r.amount) for r in rows}


def transfer(**values):
    return row(**(dict(product_servicecode="AWSDataTransfer", product_servicename="AWS Data Transfer", product_location="", product_product_family="Data Transfer") | values))


@pytest.fixture
def tables(spark, tmp_path):
    root = str(tmp_path)
    rows = [
        ec2(line_item_usage_type="BoxUsage:m5.large", line_item_unblended_cost="3", line_item_usage_amount="2"),
        ec2(line_item_usage_type="EBS:VolumeUsage", line_item_unblended_cost="1", product_operating_system=""),
        row(line_item_unblended_cost="0.5"), row(line_item_unblended_cost=None), row(product_servicename=None, product_servicecode="", line_item_unblended_cost="0.25"),
        row(**MARKET),
        transfer(line_item_usage_type="DataTransfer-Out-Bytes", product_from_location="US East (N. Virginia)", product_to_location="External", line_item_unblended_cost="2"),
        transfer(line_item_usage_type="EU-AWS-Out-Bytes", product_from_location="EU (Ireland)", product_to_location="EU (Ireland)", line_item_unblended_cost="4"),
    ]
    ledger(spark, *rows).write.parquet(f"{root}/cost_ledger.parquet")
    values = DEFAULTS | {"billing_period": "2024-10", "line_item_blended_cost": Decimal("9")}
    unnamed = values | {"product_servicecode": None}
    spark.createDataFrame([tuple(v[f.name] for f in STANDARD_SCHEMA.fields) for v in (values, unnamed)], STANDARD_SCHEMA).write.parquet(f"{root}/standard_ledger.parquet")
    spark.createDataFrame([("us-east-1", "US East (N. Virginia)")], REGIONS).write.parquet(f"{root}/region_names.parquet")
    return root


def test_documents_with_both_views(spark, tables):
    found = jobs.two_view_bill_documents(spark, tables).collect()
    charges = amounts(found, "cost_view", "provider", "service", "region", "pattern")
    kinds = {key[4] for key in charges if key[2] == "AWSDataTransfer"}
    places = {key[3] for key in charges if key[2] == "AWSDataTransfer"}
    assert len(kinds) == 2 and len(places) == 2
    assert sorted(v for key, v in charges.items() if key[2] == "AWSDataTransfer") == [0, 0, 2, 4]
    here = "US East (N. Virginia)"
    assert {key: v for key, v in charges.items() if key[2] != "AWSDataTransfer"} == {
        ("billing_group", "aws", "AmazonEC2", here, "BoxUsage"): 3, ("billing_group", "aws", "AmazonEC2", here, "EBS"): 1,
        ("billing_group", "aws", "AmazonS3", here, None): 0.5, ("billing_group", "aws", "Unassigned", here, None): 0.25,
        ("billing_group", "marketplace", "AWS Marketplace", "Global", None): 7, ("cur", "aws", "AmazonS3", here, None): 9}


def test_each_view_has_its_leaders(spark, tables):
    docs = two_view_documents(jobs.ledger(spark, tables), jobs.standard(spark, tables), jobs.region_map(spark, tables)).collect()
    root = json.loads(docs[0].body)
    assert len(docs) == 1 and list(root) == ["billing_group", "cur"]
    leaders = [root[view]["Highest_estimated_cost_by_service_provider"] for view in root]
    assert [(leader["service_name"], leader["service_total"]) for leader in leaders] == [("AWSDataTransfer", 6), ("AmazonS3", 9)]


def test_charges_add_up_in_real_ledgers(spark, sf001):
    charges = jobs.two_view_bill_documents(spark, sf001).groupBy("cost_view").agg({"amount": "sum"}).collect()
    cur = jobs.cur_rows(spark, sf001).where("provider = 'marketplace' OR service <> 'Unassigned'")
    bills = jobs.account_totals(spark, sf001).select("account_id", "billing_period")
    expected = {"billing_group": jobs.account_totals(spark, sf001).agg({"total_cost": "sum"}).first()[0], "cur": cur.join(bills, ["account_id", "billing_period"], "semi").agg({"cost": "sum"}).first()[0]}
    assert {r[0]: r[1] for r in charges} == expected


def test_nested_charges_hold_every_amount(spark, tables):
    nested = {r.provider: json.loads(r.services_json) for r in jobs.nest_charges(spark, tables).collect()}
    assert [(s["service_name"], s["service_total"]) for s in nested["aws"]] == [
        ("AWS Data Transfer", 6), ("Amazon Elastic Compute Cloud", 4), ("Amazon Simple Storage Service", 0.5), ("Unassigned", 0.25)]
    compute = nested["aws"][1]["regions"][0]
    assert (compute["region"], compute["region_total"], sorted(p["pattern_total"] for p in compute["patterns"])) == ("US East (N. Virginia)", 4, [1, 3])
    assert [(s["service_name"], s["regions"][0]["region"]) for s in nested["marketplace"]] == [("Firewall", "US East (N. Virginia)")]


def test_standard_report_scan(spark, tables):
    rows = jobs.scan_standard_report(spark, tables, ["2024-10"]).collect()
    assert [(r.line_item_usage_account_id, r.line_item_blended_cost, r.product_servicename) for r in rows] == [("000000000001", Decimal("9.0000000000"), None)] * 2
    assert jobs.scan_standard_report(spark, tables, ["2024-09"]).count() == 0


def test_recorded_summaries(spark, tables, tmp_path):
    log = "log_id bigint, account_num string, billing_period string, status string, remarks string, recorded_at timestamp_ntz, json_path string"
    spark.createDataFrame([], log).write.parquet(f"{tables}/billing_log.parquet")
    store = str(tmp_path / "store")
    found = jobs.record_bill_summaries(spark, tables, store=store).collect()
    assert [tuple(r) for r in found] == [("000000000001", "2024-10-01", Decimal("17.7500000000"), Decimal("7.0000000000"))]
    assert jobs.record_bill_summaries(spark, tables, store=store).count() == 0


@pytest.fixture
def stored(spark, tmp_path):
    def service(name, total, *regions, items=()):
        return {"service_name": name, "service_total": total, "Global": [{"Global_total": total, "patterns": [], "line_items": list(items)}] if items else [],
                "regions": [{"region": place, "region_total": amount, "patterns": [], "line_items": []} for place, amount in regions]}

    item = {"line_item_line_item_description": "a question", "line_item_usage_type_customized": "Queries", "line_item_usage_amount_with_units": "1234.567 Queries", "line_item_unblended_cost": 5}
    bill = {"Charges_by_service": {"aws": [service("B", 5, items=[item]), service("C", 5, ("x", 2), ("w", 2)), service("A", 1, ("y", 1))], "marketplace": [service("M", 3.5)]},
            "account_details": {"Account_id": "01", "billing_period": "Oct", "total_cost": 14}}
    rows = [("01/2024-10/01_2024-10.json", json.dumps({"billing_group": bill})), ("x", json.dumps({"billing_group": {"Savings": []}}))]
    spark.createDataFrame([(key, dt.datetime(2024, 11, 1), body) for key, body in rows], "object_key string, last_modified timestamp_ntz, body string").write.parquet(f"{tmp_path}/bill_json.parquet")
    return str(tmp_path)


def test_every_state_of_a_bill(spark):
    totals = spark.createDataFrame([(a, "2025-01", Decimal("1.005")) for a in "abcdefg"], "account_id string, billing_period string, total_cost decimal(28,10)")
    log = [(f" {a} ", "2025-01-01", "SUCCESS") for a in "cdefhi"] + [("a", "2025-01-01", "FAILED"), ("", "2025-01-01", "SUCCESS"), ("b", "2025-01-01", "success")]

    def body(total):
        return json.dumps({"billing_group": {"Charges_by_service": {}, "account_details": {"Account_id": "other", "total_cost": total}}})

    bodies = {"b": body(1.01), "d": "{", "e": body(1.02), "f": body(1.0149), "h": body(1), "j": body(1)}
    docs = [(f"{a}/2025-01/{a}_2025-01.json", text) for a, text in bodies.items()] + [("g/2025-01/x_2025-01.json", body(1)), ("notes.txt", "")]
    found = reconcile_stored_bills(
        totals, spark.createDataFrame(log, "account_num string, billing_period string, status string"),
        spark.createDataFrame([(key, None, text) for key, text in docs], "object_key string, last_modified timestamp_ntz, body string")).collect()
    assert {r.account_id: r.status for r in found} == {
        "a": "not billed", "b": "not recorded", "c": "no document", "d": "no total", "e": "differs", "f": "ok", "g": "not billed", "h": "no ledger rows", "i": "no ledger rows", "j": "no ledger rows"}
