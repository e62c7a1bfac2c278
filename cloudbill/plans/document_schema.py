"""The bill document layout, as a Spark schema for parsing stored bills.

Current layout: root ``billing_group`` (and optionally ``cur``), each a bill
with ``Charges_by_service`` (``aws`` and optional ``marketplace`` service
lists), ``account_details``, ``Savings``, ``AWS_estimated_bill_summary`` and
``Highest_estimated_cost_by_service_provider``.  Services hold ``regions``
and ``Global`` nodes, those hold ``patterns`` and ``line_items``.

The legacy layout spells the bill keys with spaces, wraps the account
details and the leaders in one-element arrays, and lists every service in
one ``Charges by service`` array.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 10)
S = T.StringType()

ITEM = T.StructType(
    [
        T.StructField("line_item_line_item_description", S),
        T.StructField("line_item_usage_type_customized", S),
        T.StructField("line_item_usage_amount_with_units", S),
        T.StructField("line_item_unblended_cost", AMOUNT),
        T.StructField("line_item_blended_cost", AMOUNT),
    ]
)
PATTERN = T.StructType(
    [
        T.StructField("pattern", S),
        T.StructField("pattern_total", AMOUNT),
        T.StructField("line_items", T.ArrayType(ITEM)),
    ]
)
REGION = T.StructType(
    [
        T.StructField("region", S),
        T.StructField("region_total", AMOUNT),
        T.StructField("patterns", T.ArrayType(PATTERN)),
        T.StructField("line_items", T.ArrayType(ITEM)),
    ]
)
GLOBAL = T.StructType(
    [
        T.StructField("Global_total", AMOUNT),
        T.StructField("patterns", T.ArrayType(PATTERN)),
        T.StructField("line_items", T.ArrayType(ITEM)),
    ]
)
SERVICE = T.StructType(
    [
        T.StructField("service_name", S),
        T.StructField("service_total", AMOUNT),
        T.StructField("regions", T.ArrayType(REGION)),
        T.StructField("Global", T.ArrayType(GLOBAL)),
    ]
)
DETAILS = T.StructType(
    [
        T.StructField("Account_id", S),
        T.StructField("billing_period", S),
        T.StructField("total_cost", AMOUNT),
    ]
)
SUMMARY_ENTRY = T.StructType([T.StructField("service_provider", S), T.StructField("service_total", AMOUNT)])
LEADER = T.StructType(
    [
        T.StructField("service_provider", S),
        T.StructField("service_name", S),
        T.StructField("service_total", AMOUNT),
        T.StructField("region_name", S),
        T.StructField("region_total", AMOUNT),
    ]
)
CHARGES = T.StructType(
    [T.StructField("marketplace", T.ArrayType(SERVICE)), T.StructField("aws", T.ArrayType(SERVICE))]
)

CURRENT_BILL = T.StructType(
    [
        T.StructField("Charges_by_service", CHARGES),
        T.StructField("account_details", DETAILS),
        T.StructField("Savings", T.ArrayType(SERVICE)),
        T.StructField("AWS_estimated_bill_summary", T.ArrayType(SUMMARY_ENTRY)),
        T.StructField("Highest_estimated_cost_by_service_provider", LEADER),
    ]
)

LEGACY_BILL = T.StructType(
    [
        T.StructField("Charges by service", T.ArrayType(SERVICE)),
        T.StructField("account details", T.ArrayType(DETAILS)),
        T.StructField("Savings", T.ArrayType(SERVICE)),
        T.StructField("AWS estimated bill summary", T.ArrayType(SUMMARY_ENTRY)),
        T.StructField("Highest estimated cost by service provider", T.ArrayType(LEADER)),
    ]
)
