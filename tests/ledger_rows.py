"""Small made-up ledgers for rule tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cloudbill.schema import BILLING_GROUP_SCHEMA

DEFAULTS = {
    "identity_line_item_id": "li-1",
    "line_item_usage_account_id": "000000000001",
    "bill_payer_account_id": "000000000900",
    "bill_billing_entity": "AWS",
    "line_item_line_item_type": "Usage",
    "line_item_line_item_description": "usage",
    "line_item_product_code": "AmazonS3",
    "line_item_usage_type": "TimedStorage-ByteHrs",
    "line_item_usage_start_date": dt.datetime(2024, 10, 5, 0, 0),
    "line_item_usage_end_date": dt.datetime(2024, 10, 5, 1, 0),
    "line_item_usage_amount": Decimal("1"),
    "line_item_unblended_cost": Decimal("0"),
    "line_item_blended_cost": Decimal("0"),
    "pricing_unit": "GB-Mo",
    "product_servicecode": "AmazonS3",
    "product_servicename": "Amazon Simple Storage Service",
    "product_product_name": "Amazon Simple Storage Service",
    "product_product_family": "Storage",
    "product_instance_type": "",
    "product_operating_system": "",
    "product_region": "us-east-1",
    "product_location": "US East (N. Virginia)",
    "product_from_location": "",
    "product_to_location": "",
    "year": "2024",
    "month": "10",
}


def row(**values):
    out = dict(DEFAULTS)
    for k, v in values.items():
        out[k] = Decimal(str(v)) if k in ("line_item_unblended_cost", "line_item_blended_cost", "line_item_usage_amount") and v is not None else v
    return tuple(out[f.name] for f in BILLING_GROUP_SCHEMA.fields)


def ledger(spark, *rows):
    return spark.createDataFrame(list(rows), BILLING_GROUP_SCHEMA)


def ec2(**values):
    base = dict(
        line_item_product_code="AmazonEC2",
        product_servicecode="AmazonEC2",
        product_servicename="Amazon Elastic Compute Cloud",
        product_product_family="Compute Instance",
        product_operating_system="Linux",
        pricing_unit="Hrs",
    )
    base.update(values)
    return row(**base)
