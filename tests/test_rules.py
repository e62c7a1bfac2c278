"""Hand cases for the billing rules, on small made-up bills."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cloudbill.functions import formats, locations, usage_types
from cloudbill.operators import breakdowns as B
from cloudbill.operators import ledger as LG
from cloudbill.operators import rollups as R
from cloudbill.operators import totals as TT
from cloudbill.plans import documents as D

from .ledger_rows import ec2, ledger, row

D0 = Decimal


def _region_map(spark, *pairs):
    return spark.createDataFrame(list(pairs) or [("us-east-1", "US East (N. Virginia)")], "regioncode string, location string")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("APS3-NatGateway-Bytes", ("APS3", "NatGateway", "Bytes", None)),
        ("NatGateway-Bytes", (None, "NatGateway", "Bytes", None)),
        ("CPUCredits:t3", (None, "CPUCredits", "t3", None)),
        ("EBSOptimized:c5.xlarge", (None, "EBSOptimized", "c5.xlarge", None)),
        ("USW2-BoxUsage:m5.large", ("USW2", "BoxUsage", "m5.large", None)),
        ("USW2-NatGateway", (None, "NatGateway", "NatGateway", None)),
        ("USW2-Extra-NatGateway-Bytes", (None, None, None, None)),
        ("USW2-DataTransfer-Out-Bytes", ("USW2", "DataTransfer", None, "Out-Bytes")),
        ("USW2-DataTransfer", ("USW2", "DataTransfer", None, "")),
        ("DataTransfer-Out-Bytes", ("DataTransfer", "Out", None, "Bytes")),
        ("USW2-EBS:VolumeP-IOPS.piops", ("USW2", "EBS", "IOPS.piops", None)),
        ("", (None, "", None, None)),
        (None, (None, None, None, None)),
    ],
)
def test_usage_type_decomposition(spark, text, expected):
    df = spark.createDataFrame([(text,)], "line_item_usage_type string")
    got = df.select(usage_types.decompose().alias("d")).select("d.*").first()
    assert tuple(got) == expected


@pytest.mark.parametrize("empty", [None, ""])
def test_cdn_location(spark, empty):
    e = empty
    cases = [
        ((e, e, e), "global"),
        (("A", "B", e), "A"),
        ((e, e, "C"), "C"),
        ((e, e, " "), " "),
        (("A", e, e), None),
        (("A", e, "C"), None),
        ((e, "B", e), None),
        ((e, "B", "C"), None),
        (("A", "B", "C"), None),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "f string, t string, l string")
    got = [r[0] for r in df.select(locations.cdn_location("f", "t", "l")).collect()]
    assert got == [want for _, want in cases]


def test_blank_location_counts_white_space_not_null(spark):
    # Made-up rows: a tab, a no-break space and a NULL location.
    rows = ledger(
        spark,
        row(product_location=""),
        row(product_location="\t"),
        row(product_location=" "),
        row(product_location=None),
        row(),
    )
    got = TT.blank_location_counts(LG.bill_rows(rows)).first()
    assert got["blank_rows"] == 3


def _leaves(spark, df, region_map=None):
    return B.line_items(LG.bill_rows(df), region_map if region_map is not None else _region_map(spark))


def test_null_keys_stay_in_items(spark):
    df = ledger(spark, row(line_item_unblended_cost=10), row(line_item_unblended_cost=5, pricing_unit=None))
    leaves = _leaves(spark, df)
    assert leaves.agg(F.sum("cost")).first()[0] == D0("15")
    assert leaves.count() == 2


def test_unmapped_marketplace_region_keeps_its_code(spark):
    mp = dict(bill_billing_entity="AWS Marketplace", product_product_name="Example Firewall")
    df = ledger(spark, row(line_item_unblended_cost=8, **mp), row(line_item_unblended_cost=2, product_region="ap-south-1", **mp))
    items = B.marketplace_breakdown(_leaves(spark, df)).collect()
    assert sorted((r.region_name, r.cost) for r in items) == [("US East (N. Virginia)", D0("8")), ("ap-south-1", D0("2"))]


def test_compute_categories_exact_and_contains(spark):
    df = ledger(
        spark,
        ec2(line_item_usage_type="BoxUsage:a", line_item_unblended_cost=10),
        ec2(line_item_usage_type="HostBoxUsage:a", line_item_unblended_cost=4),
        ec2(line_item_usage_type="EBSOptimized:a", line_item_unblended_cost=3, product_operating_system=""),
    )
    compute = B.compute_breakdown(_leaves(spark, df))
    assert compute.agg(F.sum("cost")).first()[0] == D0("17")
    cats = {r.category: r.cost for r in compute.groupBy("category").agg(F.sum("cost").alias("cost")).collect()}
    assert cats == {"BoxUsage": D0("10"), "HostBoxUsage": D0("4"), "EBS": D0("3")}
    rows = LG.bill_rows(df).where(F.col("service") == "Amazon Elastic Compute Cloud")
    paired = B.match_usage_categories(rows, "contains").select("line_item_usage_type", "category").collect()
    assert sorted(paired) == sorted(
        [("BoxUsage:a", "BoxUsage"), ("HostBoxUsage:a", "BoxUsage"), ("HostBoxUsage:a", "HostBoxUsage")]
    )


def test_every_operating_system_is_listed(spark):
    df = ledger(
        spark,
        ec2(line_item_usage_type="BoxUsage:a", line_item_unblended_cost=6, product_operating_system="Linux"),
        ec2(line_item_usage_type="BoxUsage:b", line_item_unblended_cost=9, product_operating_system="Windows"),
    )
    by_os = B.compute_by_os(_leaves(spark, df)).collect()
    assert sorted((r.heading, r.cost) for r in by_os) == [
        ("Amazon Elastic Compute Cloud running  Linux/UNIX", D0("6")),
        ("Amazon Elastic Compute Cloud running  Windows", D0("9")),
    ]


def test_one_blank_location_makes_the_service_global(spark):
    df = ledger(spark, row(line_item_unblended_cost=7, product_location="X"), row(line_item_unblended_cost=1, product_location=""))
    leaves = _leaves(spark, df)
    assert {r.route for r in leaves.collect()} == {"global"}
    assert leaves.agg(F.sum("cost")).first()[0] == D0("8")


def test_top_region_is_a_service_region_pair(spark):
    a = dict(product_servicename="Service A", product_servicecode="A")
    b = dict(product_servicename="Service B", product_servicecode="B")
    df = ledger(
        spark,
        row(line_item_unblended_cost=6, product_location="X", **a),
        row(line_item_unblended_cost=7, product_location="Y", **a),
        row(line_item_unblended_cost=5, product_location="X", **b),
    )
    top = R.top_region(R.hierarchy_subtotals(_leaves(spark, df))).first()
    assert (top.service, top.region, top.region_total) == ("Service A", "Y", D0("7"))


def test_only_global_items_give_no_top_region(spark):
    df = ledger(spark, row(line_item_unblended_cost=3, product_servicename="AWS CodeCommit", product_servicecode="AWSCodeCommit"))
    bills = D.BillSet(LG.bill_rows(df), _region_map(spark))
    summary = D.bill_summaries(bills).first()
    assert summary.aws_highest_service == "AWS CodeCommit"
    assert summary.aws_highest_region_name is None and summary.aws_highest_region_amount is None


def test_savings_memo_leaves_services_alone(spark):
    df = ledger(
        spark,
        ec2(line_item_line_item_type="SavingsPlanCoveredUsage", line_item_unblended_cost=10),
        ec2(line_item_line_item_type="SavingsPlanNegation", line_item_unblended_cost=-10),
    )
    rows = LG.bill_rows(df)
    savings = {r.is_total: r.cost for r in TT.savings_plan_discounts(rows).collect()}
    assert savings == {True: D0("10"), False: D0("10")}
    assert TT.service_totals(rows).first().service_total == D0("0")


def test_transfer_kinds_are_dense(spark):
    t = dict(product_servicename="AWS Data Transfer", product_servicecode="AWSDataTransfer", product_location="")
    df = ledger(
        spark,
        row(line_item_unblended_cost=2, product_from_location="X", line_item_usage_type="DataTransfer-Out-Bytes", **t),
        row(line_item_unblended_cost=3, product_from_location="Y", line_item_usage_type="AWS-In-Bytes", **t),
    )
    dense = B.densify_transfer_kinds(B.data_transfer_breakdown(_leaves(spark, df))).collect()
    got = sorted((r.region, r.kind, r.cost, r.items) for r in dense)
    assert got == [
        ("X", "Data Transfer", D0("0"), 0),
        ("X", "bandwidth", D0("2"), 1),
        ("Y", "Data Transfer", D0("3"), 1),
        ("Y", "bandwidth", D0("0"), 0),
    ]


def test_observed_period(spark):
    df = ledger(
        spark,
        row(line_item_usage_start_date=dt.datetime(2024, 10, 1), line_item_usage_end_date=dt.datetime(2024, 10, 31, 23)),
        row(line_item_usage_start_date=dt.datetime(2024, 10, 2), line_item_usage_end_date=dt.datetime(2024, 11, 1)),
    )
    assert TT.observed_period(LG.bill_rows(df)).first().label == "Oct 01 - Oct 31, 2024"
    only_boundary = ledger(spark, row(line_item_usage_start_date=dt.datetime(2024, 10, 1), line_item_usage_end_date=dt.datetime(2024, 11, 1)))
    got = TT.observed_period(LG.bill_rows(only_boundary)).first()
    assert got.last_end is None and got.label == "Oct 01 - Oct 31, 2024"


def test_usage_and_money_text(spark):
    df = spark.createDataFrame(
        [(D0("12.5"), "Lambda GB Seconds"), (D0("3"), None), (D0("-0.125"), "Hrs")], "u decimal(28,10), unit string"
    )
    texts = [r[0] for r in df.select(formats.usage_with_units("u", "unit")).collect()]
    assert texts == ["12.5 Lambda GB Seconds", "3.0 ", "-0.125 Hrs"]
    shown = [r[0] for r in spark.createDataFrame([(t,) for t in texts + ["n/a Hrs"]], "t string").select(formats.format_usage("t")).collect()]
    assert shown == ["12.50 Lambda GB Seconds", "3.00 ", "-0.13 Hrs", "n/a Hrs"]
    money = spark.createDataFrame([(D0("1234.505"),), (D0("-1234.5"),)], "m decimal(28,10)")
    got = money.select(formats.money_cover("m"), formats.money_body("m"), formats.money_savings("m")).collect()
    assert [tuple(r) for r in got] == [
        ("USD 1,234.51", "USD 1234.51", "USD (1234.51)"),
        ("USD -1,234.50", "USD -1234.50", "USD (-1234.50)"),
    ]


def test_leaves_sum_to_every_level(spark, sf001):
    from cloudbill import jobs

    rows = jobs.billing_rows(spark, sf001)
    leaves = B.line_items(rows, jobs.region_map(spark, sf001))
    totals = TT.account_totals(rows)
    per_bill = leaves.groupBy("account_id", "billing_period").agg(F.sum("cost").alias("leaf"))
    assert totals.join(per_bill, ["account_id", "billing_period"]).where(F.col("total_cost") != F.col("leaf")).count() == 0
    services = TT.service_totals(rows)
    sub = R.hierarchy_subtotals(leaves).where((F.col("level") == "service") & (F.col("provider") == "aws"))
    joined = services.join(sub, ["account_id", "billing_period", "service"], "full_outer")
    assert joined.where(~F.col("service_total").eqNullSafe(F.col("cost"))).count() == 0
