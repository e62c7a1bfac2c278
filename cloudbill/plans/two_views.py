"""Bill documents that carry both cost views: the billing group's and the standard report's.

Each view is a bill of its own, with its own routes, totals and leaders, and
both lie under one root.  Services go by their code, as the standard report
has no names; marketplace charges are one global service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.keys import MARKETPLACE_ENTITY, UNASSIGNED
from ..operators.breakdowns import line_items
from ..operators.ledger import VIEW_KEY, bill_rows, reduce_rows
from ..operators.routing import BY_CODE
from ..sql import names, query, text_literal
from .document_schema import CURRENT_BILL
from .documents import BillSet, bill_documents


def _with_absent_kinds(leaves: DataFrame) -> DataFrame:
    """``leaves`` plus an item without rows for each transfer kind of a bill that one of its transfer regions lacks."""
    node = names([*VIEW_KEY, "provider", "service"])
    absent = query(
        f"""
        WITH regions AS (SELECT {node}, region, collect_set(pattern) AS found FROM {{leaves}} WHERE route = 'transfer' GROUP BY {node}, region),
        seen AS (SELECT *, flatten(collect_set(found) OVER (PARTITION BY {node})) AS kinds FROM regions)
        SELECT {node}, 'transfer' AS route, 'region' AS scope, region, explode(array_except(kinds, found)) AS pattern,
               CAST(0 AS decimal(28,10)) AS cost, CAST(0 AS decimal(28,10)) AS usage, 0L AS rows FROM seen
        """,
        leaves=leaves,
    )
    return leaves.unionByName(absent, allowMissingColumns=True)


def view_bills(ledger: DataFrame, region_map: DataFrame, view: str) -> BillSet:
    """The bills of one view by service code; the standard report leaves out charges without a code."""
    rows = bill_rows(ledger, view, service_by="code")
    if view == "cur":
        rows = rows.where(f"provider = 'marketplace' OR service <> {text_literal(UNASSIGNED)}")
    reduced = reduce_rows(rows).checkpoint(eager=True)
    leaves = line_items(reduced, region_map, rules=BY_CODE, split_os=False, reduced=True)
    flat = query(
        f"""SELECT * EXCEPT (service, scope, region, pattern),
                   IF(route = 'marketplace', {text_literal(MARKETPLACE_ENTITY)}, service) AS service, IF(route = 'marketplace', 'global', scope) AS scope,
                   IF(route = 'marketplace', NULL, region) AS region, IF(route = 'marketplace', NULL, pattern) AS pattern
            FROM {{leaves}}""",
        leaves=leaves,
    )
    return BillSet(rows, region_map, view, {"reduced": reduced, "leaves": _with_absent_kinds(flat).checkpoint(eager=True)})


def two_view_documents(ledger: DataFrame, standard: DataFrame, region_map: DataFrame) -> DataFrame:
    """One document for each bill of ``ledger``, with its charges in ``standard`` under 'cur' where there are any."""
    return bill_documents(view_bills(ledger, region_map, "billing_group"), cur=view_bills(standard, region_map, "cur"))


def document_charges(docs: DataFrame) -> DataFrame:
    """The charges that documents state: a row for each view, provider, service, region (or 'Global') and pattern.

    ``docs`` has the bill key and ``body``.  Items that lie beside a node's
    patterns, or in a node without any, add up to a row without a pattern.
    """
    money = "decimal(37,10)"  # one digit less than the widest decimal, so that sums of two keep all ten places
    bill = CURRENT_BILL.simpleString()
    return query(
        f"""
        WITH roots AS (SELECT account_id, billing_period, from_json(body, 'billing_group {bill}, cur {bill}') AS r FROM {{docs}}),
        views AS (SELECT account_id, billing_period, stack(2, 'billing_group', r.billing_group, 'cur', r.cur) AS (cost_view, bill) FROM roots),
        providers AS (SELECT account_id, billing_period, cost_view, stack(2, 'aws', bill.Charges_by_service.aws, 'marketplace', bill.Charges_by_service.marketplace) AS (provider, services)
                      FROM views WHERE bill IS NOT NULL),
        services AS (SELECT * EXCEPT (services), explode(services) AS s FROM providers),
        nodes AS (SELECT * EXCEPT (s), s.service_name AS service, explode(concat(
                    transform(coalesce(s.regions, array()), n -> struct(n.region AS region, n.region_total AS total, n.patterns AS patterns, size(n.line_items) AS loose)),
                    transform(coalesce(s.Global, array()), n -> struct('Global' AS region, n.Global_total AS total, n.patterns AS patterns, size(n.line_items) AS loose)))) AS n
                  FROM services),
        parts AS (SELECT account_id, billing_period, cost_view, provider, service, n.region, explode(concat(
                    transform(coalesce(n.patterns, array()), p -> struct(p.pattern AS pattern, p.pattern_total AS amount)),
                    IF(n.loose > 0, array(struct(CAST(NULL AS string) AS pattern,
                       CAST(CAST(n.total AS {money}) - aggregate(coalesce(n.patterns, array()), CAST(0 AS {money}), (t, p) -> CAST(t + CAST(p.pattern_total AS {money}) AS {money})) AS decimal(38,10)) AS amount)), array()))) AS c
                  FROM nodes)
        SELECT account_id, billing_period, cost_view, provider, service, region, c.pattern AS pattern, CAST(c.amount AS decimal(28,10)) AS amount FROM parts
        """,
        docs=docs,
    )
