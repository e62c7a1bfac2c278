"""Usage-type decomposition: region prefix, category, detail and extra information.

A usage type looks like ``[PREFIX-]category[:detail][-more]``.  The rules
below, applied in order, give four nullable fields:

1. Text containing ``NatGateway``: three ``-`` pieces give region p0,
   category ``NatGateway`` and detail p2; two pieces give category
   ``NatGateway`` and detail p1; other counts set nothing.
2. Otherwise one piece: split it on ``:`` into category and detail.
3. Otherwise region p0, and p1 split on ``:`` gives category and detail.  For
   ``DataTransfer`` types the information is p2 onward joined by ``-`` (``''``
   when there is none); for other types a p2 replaces the detail.

A prefix-less hyphenated name reads its first word as the region, exactly as
the billing rules have always done.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import col_

def NULL_S() -> Column:
    return F.lit(None).cast("string")


def decompose(usage_type: str | Column = "line_item_usage_type") -> Column:
    """Struct of region, usage_category, instance_type_or_detail, additional_info."""
    ut = col_(usage_type)
    pieces = F.split(ut, "-")
    n = F.size(pieces)
    p0, p1, p2 = F.get(pieces, 0), F.get(pieces, 1), F.get(pieces, 2)
    head = F.split(p0, ":")
    second = F.split(p1, ":")
    nat = ut.contains("NatGateway")
    transfer = ut.contains("DataTransfer")
    rest = F.array_join(F.slice(pieces, 3, F.greatest(n - 2, F.lit(0))), "-")

    region = (
        F.when(ut.isNull(), NULL_S())
        .when(nat, F.when(n == 3, p0))
        .when(n == 1, NULL_S())
        .otherwise(p0)
    )
    category = (
        F.when(ut.isNull(), NULL_S())
        .when(nat, F.when((n == 3) | (n == 2), F.lit("NatGateway")))
        .when(n == 1, F.get(head, 0))
        .otherwise(F.get(second, 0))
    )
    detail = (
        F.when(ut.isNull(), NULL_S())
        .when(nat, F.when(n == 3, p2).when(n == 2, p1))
        .when(n == 1, F.get(head, 1))
        .when(transfer, F.get(second, 1))
        .when(n >= 3, p2)
        .otherwise(F.get(second, 1))
    )
    info = F.when(ut.isNull() | nat | (n == 1), NULL_S()).when(transfer, rest)
    return F.struct(
        region.alias("region"),
        category.alias("usage_category"),
        detail.alias("instance_type_or_detail"),
        info.alias("additional_info"),
    )


def usage_category(usage_type: str | Column = "line_item_usage_type") -> Column:
    """The ``usage_category`` field of ``decompose`` alone, as a small expression."""
    ut = col_(usage_type)
    pieces = F.split(ut, "-")
    n = F.size(pieces)
    return (
        F.when(ut.isNull(), NULL_S())
        .when(ut.contains("NatGateway"), F.when(n.isin(2, 3), F.lit("NatGateway")))
        .when(n == 1, F.get(F.split(F.get(pieces, 0), ":"), 0))
        .otherwise(F.get(F.split(F.get(pieces, 1), ":"), 0))
    )


def compute_category(usage_type: str | Column = "line_item_usage_type") -> Column:
    """The row's own compute category: EBSOptimized counts as EBS, none as Other."""
    cat = usage_category(usage_type)
    return (
        F.when(cat.isNull() | (cat == ""), F.lit("Other"))
        .when(cat == "EBSOptimized", F.lit("EBS"))
        .otherwise(cat)
    )


def compute_category_spark_sql(ut: str = "line_item_usage_type") -> str:
    """Spark SQL text of ``compute_category``."""
    pieces = f"split({ut}, '-')"
    cat = (
        f"CASE WHEN {ut} IS NULL THEN NULL "
        f"WHEN contains({ut}, 'NatGateway') THEN CASE WHEN size({pieces}) IN (2, 3) THEN 'NatGateway' END "
        f"WHEN size({pieces}) = 1 THEN get(split(get({pieces}, 0), ':'), 0) "
        f"ELSE get(split(get({pieces}, 1), ':'), 0) END"
    )
    return f"CASE WHEN coalesce({cat}, '') = '' THEN 'Other' WHEN {cat} = 'EBSOptimized' THEN 'EBS' ELSE {cat} END"


def matches_regex(usage_type: str | Column, regex: str) -> Column:
    """Case-sensitive search anywhere in the usage type; NULL never matches."""
    return F.coalesce(col_(usage_type).rlike(regex), F.lit(False))


def usage_category_sql(ut: str) -> str:
    """DuckDB expression of the usage category of column ``ut`` (rules in the module doc)."""
    p = f"string_split({ut}, '-')"
    return (
        f"CASE WHEN {ut} IS NULL THEN NULL "
        f"WHEN contains({ut}, 'NatGateway') THEN CASE WHEN len({p}) IN (2, 3) THEN 'NatGateway' END "
        f"WHEN len({p}) = 1 THEN string_split({p}[1], ':')[1] "
        f"ELSE string_split({p}[2], ':')[1] END"
    )


def compute_category_sql(ut: str) -> str:
    cat = usage_category_sql(ut)
    return f"CASE WHEN coalesce({cat}, '') = '' THEN 'Other' WHEN {cat} = 'EBSOptimized' THEN 'EBS' ELSE {cat} END"


DECOMPOSE_USAGE_TYPES_SQL = """
WITH t AS (SELECT DISTINCT line_item_usage_type AS ut FROM cost_ledger),
s AS (SELECT ut, string_split(ut, '-') AS p, len(string_split(ut, '-')) AS n,
             contains(ut, 'NatGateway') AS nat, contains(ut, 'DataTransfer') AS dt FROM t)
SELECT ut AS line_item_usage_type,
       CASE WHEN ut IS NULL THEN NULL WHEN nat THEN CASE WHEN n = 3 THEN p[1] END
            WHEN n = 1 THEN NULL ELSE p[1] END AS region,
       CASE WHEN ut IS NULL THEN NULL WHEN nat THEN CASE WHEN n IN (2, 3) THEN 'NatGateway' END
            WHEN n = 1 THEN string_split(p[1], ':')[1] ELSE string_split(p[2], ':')[1] END AS usage_category,
       CASE WHEN ut IS NULL THEN NULL WHEN nat THEN CASE WHEN n = 3 THEN p[3] WHEN n = 2 THEN p[2] END
            WHEN n = 1 THEN string_split(p[1], ':')[2] WHEN dt THEN string_split(p[2], ':')[2]
            WHEN n >= 3 THEN p[3] ELSE string_split(p[2], ':')[2] END AS instance_type_or_detail,
       CASE WHEN ut IS NULL OR nat OR n = 1 THEN NULL WHEN dt THEN array_to_string(p[3:], '-') END AS additional_info
FROM s
"""
