"""Declared schemas of the ledgers and the other billing tables.

The ledgers arrive from an external cost report, so nothing is inferred:
each reader checks the stored columns against these declarations before any
row is read, and fails the job when a required column is missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(28, 10)
S = T.StringType()

# The 23 charge columns every ledger view is read with, in report order.
LEDGER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("line_item_usage_account_id", S),
    ("bill_payer_account_id", S),
    ("bill_billing_entity", S),
    ("line_item_line_item_type", S),
    ("line_item_line_item_description", S),
    ("line_item_product_code", S),
    ("line_item_usage_type", S),
    ("line_item_usage_start_date", T.TimestampNTZType()),
    ("line_item_usage_end_date", T.TimestampNTZType()),
    ("line_item_usage_amount", MONEY),
    ("line_item_unblended_cost", MONEY),
    ("line_item_blended_cost", MONEY),
    ("pricing_unit", S),
    ("product_servicecode", S),
    ("product_servicename", S),
    ("product_product_name", S),
    ("product_product_family", S),
    ("product_instance_type", S),
    ("product_operating_system", S),
    ("product_region", S),
    ("product_location", S),
    ("product_from_location", S),
    ("product_to_location", S),
]

LEDGER_NAMES = [name for name, _ in LEDGER_COLUMNS]
LEDGER_TYPES = dict(LEDGER_COLUMNS)

# Columns the standard cost report does not carry.
STANDARD_MISSING = ("product_servicename", "product_operating_system")

ID_COLUMN = "identity_line_item_id"

BILLING_GROUP_SCHEMA = T.StructType(
    [T.StructField(ID_COLUMN, S)]
    + [T.StructField(n, t) for n, t in LEDGER_COLUMNS]
    + [T.StructField("year", S), T.StructField("month", S)]
)

CORRECTION_SCHEMA = T.StructType([*BILLING_GROUP_SCHEMA.fields, T.StructField("correction", T.LongType())])

STANDARD_SCHEMA = T.StructType(
    [T.StructField(ID_COLUMN, S)]
    + [T.StructField(n, t) for n, t in LEDGER_COLUMNS if n not in STANDARD_MISSING]
    + [T.StructField("billing_period", S)]
)

# A ledger export holds the same columns as text.
EXPORT_SCHEMA = T.StructType(
    [T.StructField(n, S) for n in LEDGER_NAMES] + [T.StructField("year", S), T.StructField("month", S)]
)

REGION_MAP_SCHEMA = T.StructType([T.StructField("regioncode", S), T.StructField("location", S)])

WORKLIST_SCHEMA = T.StructType([T.StructField("bill_payer_account_id", S), T.StructField("account_id", S)])

BILLING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("account_num", S),
        T.StructField("billing_period", S),
        T.StructField("status", S),
        T.StructField("remarks", S),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("json_path", S),
    ]
)

BILL_JSON_SCHEMA = T.StructType(
    [
        T.StructField("object_key", S),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("body", S),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("account_num", S),
        T.StructField("billing_period", S),
        T.StructField("json_path", S),
        T.StructField("statement_path", S),
        T.StructField("aws_total_amount", MONEY),
        T.StructField("marketplace_total_amount", MONEY),
        T.StructField("aws_highest_service", S),
        T.StructField("aws_highest_service_amount", MONEY),
        T.StructField("aws_highest_region_name", S),
        T.StructField("aws_highest_region_amount", MONEY),
        T.StructField("market_highest_service", S),
        T.StructField("market_highest_service_amount", MONEY),
        T.StructField("market_highest_region_name", S),
        T.StructField("market_highest_region_amount", MONEY),
    ]
)

FAILURE_SCHEMA = T.StructType(
    [T.StructField("account_num", S), T.StructField("billing_period", S), T.StructField("remarks", S)]
)


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, (T.DecimalType, T.IntegralType)):
        return True
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)) and isinstance(
        stored, (T.TimestampNTZType, T.TimestampType)
    ):
        return True
    return False


def check_columns(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail fast when a declared column is missing or has an unusable type."""
    have = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")
    wrong = [
        f"{f.name} ({have[f.name].simpleString()}, want {f.dataType.simpleString()})"
        for f in declared.fields
        if not _compatible(have[f.name], f.dataType)
    ]
    if wrong:
        raise ValueError(f"{what}: columns of the wrong type {wrong}")
