"""Item labels, compute pattern headings and provider names.

The label templates are part of the bill layout customers already read,
double spaces included, so they are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import col_

# Provider names as the bill document and the statement spell them.
FIRST_PARTY_PROVIDER = "Amazon Web Services India Private Limited"
MARKETPLACE_PROVIDER = "Amazon Web Services,Inc. - Marketplace"
STATEMENT_MARKETPLACE_PROVIDER = "Amazon Web Services, Inc. - Marketplace"

# Exact first-party service names that choose a breakdown route.
COMPUTE_SERVICE = "Amazon Elastic Compute Cloud"
LOAD_BALANCER_SERVICE = "Elastic Load Balancing"
ALWAYS_GLOBAL_SERVICES = ("AWS CodeCommit", "Amazon Interactive Video Service")
DNS_SERVICE = "Amazon Route 53"
TRANSFER_SERVICE = "AWS Data Transfer"
CDN_SERVICE = "Amazon CloudFront"

OS_HEADING_PREFIX = "Amazon Elastic Compute Cloud running"
OS_SPLIT_CATEGORIES = ("BoxUsage", "SpotUsage")


def _s(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def os_heading(os: str | Column = "product_operating_system") -> Column:
    """'Amazon Elastic Compute Cloud running', two spaces, then the OS ('Linux' as 'Linux/UNIX')."""
    o = col_(os)
    shown = F.when(o == "Linux", F.lit("Linux/UNIX")).otherwise(_s(o))
    return F.concat(F.lit(OS_HEADING_PREFIX + "  "), shown)


def load_balancer_label(family: str | Column = "product_product_family") -> Column:
    fam = col_(family)
    piece = F.get(F.split(fam, "-"), 1)
    return F.when(fam.contains("-"), F.concat(F.lit(LOAD_BALANCER_SERVICE + "-"), _s(piece))).otherwise(
        F.lit(LOAD_BALANCER_SERVICE)
    )


def usage_label(route: str | Column, service: str | Column, usage_type: str | Column, family: str | Column) -> Column:
    """The item label of each route; marketplace items have none."""
    r = col_(route)
    ut = _s(usage_type)
    return (
        F.when(r == "compute", F.concat(F.lit("AWS service "), ut))
        .when(r == "load_balancer", load_balancer_label(family))
        .when(r.isin("named_global", "regional", "global"), F.concat(F.lit("AWS "), _s(service), F.lit(" "), ut))
        .when(r == "transfer", F.concat(_s(service), F.lit(" "), ut))
        .when(r == "cdn", F.concat(F.lit("AWS  "), ut))
        .otherwise(F.lit(None).cast("string"))
    )


def negation_description(
    item_type: str | Column = "line_item_line_item_type",
    instance_type: str | Column = "product_instance_type",
    family: str | Column = "product_product_family",
    description: str | Column = "line_item_line_item_description",
) -> Column:
    """Readable text for compute savings-plan negations; other rows keep theirs."""
    return F.when(
        col_(item_type) == "SavingsPlanNegation",
        F.concat(_s(instance_type), F.lit(" "), _s(family), F.lit(" Covered by compute savings Plan")),
    ).otherwise(col_(description))


def os_heading_sql(os: str = "product_operating_system") -> str:
    """Spark SQL text of ``os_heading``."""
    return f"concat('{OS_HEADING_PREFIX}  ', CASE WHEN {os} = 'Linux' THEN 'Linux/UNIX' ELSE coalesce({os}, '') END)"


def usage_label_sql(route: str, service: str, usage_type: str, family: str) -> str:
    """Spark SQL text of ``usage_label``."""
    ut, svc = f"coalesce({usage_type}, '')", f"coalesce({service}, '')"
    lb = (
        f"CASE WHEN contains({family}, '-') THEN concat('{LOAD_BALANCER_SERVICE}-', coalesce(get(split({family}, '-'), 1), '')) "
        f"ELSE '{LOAD_BALANCER_SERVICE}' END"
    )
    return (
        f"CASE WHEN {route} = 'compute' THEN concat('AWS service ', {ut}) "
        f"WHEN {route} = 'load_balancer' THEN {lb} "
        f"WHEN {route} IN ('named_global', 'regional', 'global') THEN concat('AWS ', {svc}, ' ', {ut}) "
        f"WHEN {route} = 'transfer' THEN concat({svc}, ' ', {ut}) "
        f"WHEN {route} = 'cdn' THEN concat('AWS  ', {ut}) END"
    )


def negation_description_sql(
    item_type: str = "line_item_line_item_type",
    instance_type: str = "product_instance_type",
    family: str = "product_product_family",
    description: str = "line_item_line_item_description",
) -> str:
    """Spark SQL text of ``negation_description``."""
    return (
        f"CASE WHEN {item_type} = 'SavingsPlanNegation' "
        f"THEN concat(coalesce({instance_type}, ''), ' ', coalesce({family}, ''), ' Covered by compute savings Plan') "
        f"ELSE {description} END"
    )


OS_HEADING_SQL = """
SELECT DISTINCT product_operating_system AS os,
       'Amazon Elastic Compute Cloud running  '
       || CASE WHEN product_operating_system = 'Linux' THEN 'Linux/UNIX' ELSE coalesce(product_operating_system, '') END AS heading
FROM cost_ledger WHERE product_servicename = 'Amazon Elastic Compute Cloud'
"""
