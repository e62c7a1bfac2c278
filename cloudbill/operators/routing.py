"""Routing: each first-party service of a bill takes exactly one breakdown.

A route depends on the other rows of the same service in the same bill (one
blank location sends a whole service to 'global'), so it is computed per
(bill, service): as a table with one row per bill and service
(``route_services``), or, inside the line-item plan, as that table joined
back to the pre-aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.locations import blank_location_sql, is_blank_location
from ..sql import in_list, names, query
from .ledger import BILL_ROWS_SQL, VIEW_KEY


@dataclass(frozen=True)
class RouteRules:
    """Service names that choose each route; the defaults are the current service names."""

    compute: tuple[str, ...] = (L.COMPUTE_SERVICE,)
    load_balancer: tuple[str, ...] = (L.LOAD_BALANCER_SERVICE,)
    always_global: tuple[str, ...] = L.ALWAYS_GLOBAL_SERVICES
    global_when_blank: tuple[str, ...] = (L.DNS_SERVICE,)
    transfer_when_blank: tuple[str, ...] = (L.TRANSFER_SERVICE,)
    cdn: tuple[str, ...] = (L.CDN_SERVICE,)


# The same services by service code, as older bills keyed them.
BY_NAME = RouteRules()
BY_CODE = RouteRules(
    compute=("AmazonEC2",),
    load_balancer=("AWSELB",),
    always_global=("AWSCodeCommit", "AmazonIVS"),
    global_when_blank=("AmazonRoute53",),
    transfer_when_blank=("AWSDataTransfer",),
    cdn=("AmazonCloudFront",),
)

ROUTES = ("compute", "load_balancer", "named_global", "transfer", "cdn", "regional", "global")


def route_of(service: F.Column, blank: F.Column, rules: RouteRules = BY_NAME) -> F.Column:
    """First matching route of a service, given whether it has a blank location in the bill."""
    return (
        F.when(service.isin(*rules.compute), F.lit("compute"))
        .when(service.isin(*rules.load_balancer), F.lit("load_balancer"))
        .when(service.isin(*rules.always_global), F.lit("named_global"))
        .when(service.isin(*rules.global_when_blank) & blank, F.lit("named_global"))
        .when(service.isin(*rules.transfer_when_blank) & blank, F.lit("transfer"))
        .when(service.isin(*rules.cdn), F.lit("cdn"))
        .when(blank, F.lit("global"))
        .otherwise(F.lit("regional"))
    )


def route_services(rows: DataFrame, rules: RouteRules = BY_NAME) -> DataFrame:
    """One row per (bill, first-party service): whether it has a blank location, and its route."""
    per_service = (
        rows.where(F.col("provider") == "aws")
        .groupBy(*VIEW_KEY, "service")
        .agg(F.max(is_blank_location()).alias("blank"))
    )
    return per_service.withColumn("route", route_of(F.col("service"), F.col("blank"), rules))


def route_of_sql(service: str, blank: str, rules: RouteRules = BY_NAME) -> str:
    """Spark SQL text of ``route_of``."""
    return (
        f"CASE WHEN {service} IN {in_list(rules.compute)} THEN 'compute' "
        f"WHEN {service} IN {in_list(rules.load_balancer)} THEN 'load_balancer' "
        f"WHEN {service} IN {in_list(rules.always_global)} THEN 'named_global' "
        f"WHEN {service} IN {in_list(rules.global_when_blank)} AND {blank} THEN 'named_global' "
        f"WHEN {service} IN {in_list(rules.transfer_when_blank)} AND {blank} THEN 'transfer' "
        f"WHEN {service} IN {in_list(rules.cdn)} THEN 'cdn' "
        f"WHEN {blank} THEN 'global' ELSE 'regional' END"
    )


#: Routes that the service name alone decides.
NAMED_ROUTES = {"compute", "load_balancer", "cdn"}


def with_routes(reduced: DataFrame, rules: RouteRules = BY_NAME, by_name_alone: bool = False) -> DataFrame:
    """Pre-aggregated rows with the ``route`` of their (bill, service); marketplace rows take 'marketplace'.

    The blank flag is aggregated per (bill, service), combined map-side
    before its shuffle, and joined back on that key.  The flag table has one
    row per bill and service, so the planner broadcasts it while it is small
    and otherwise splits a hot account's partitions in the skew-join step; a
    window would sort all of a hot service's rows in one task.  When the
    rows come straight from the ledger, the flag side is a second scan of
    only the key, service and location columns; a checkpointed bill set
    serves both sides from its stored rows.

    ``by_name_alone`` leaves the flags out; right for rows whose routes are
    all in ``NAMED_ROUTES`` or marketplace.
    """
    if by_name_alone:
        return query(
            f"SELECT *, CASE WHEN provider = 'marketplace' THEN 'marketplace' ELSE {route_of_sql('service', 'false', rules)} END AS route FROM {{rows}}",
            rows=reduced,
        )
    key = [*VIEW_KEY, "service"]
    on = " AND ".join(f"r.{c} = b.{c}" for c in key)
    return query(
        f"""
        SELECT r.*, CASE WHEN r.provider = 'marketplace' THEN 'marketplace'
                         ELSE {route_of_sql('r.service', 'b.blank', rules)} END AS route
        FROM {{rows}} r
        LEFT JOIN (SELECT {names(key)}, max({blank_location_sql()}) AS blank FROM {{rows}}
                   WHERE provider = 'aws' GROUP BY {names(key)}) b
          ON r.provider = 'aws' AND {on}
        """,
        rows=reduced,
    )


def services_of_routes(routes: set[str], rules: RouteRules = BY_NAME) -> list[str] | None:
    """Service names that can take one of ``routes``; None when any service can."""
    if routes & {"regional", "global"}:
        return None
    names: list[str] = []
    if "compute" in routes:
        names += rules.compute
    if "load_balancer" in routes:
        names += rules.load_balancer
    if "named_global" in routes:
        names += rules.always_global + rules.global_when_blank
    if "transfer" in routes:
        names += rules.transfer_when_blank
    if "cdn" in routes:
        names += rules.cdn
    return names


# ---------------------------------------------------------------- reference SQL

ROUTE_SERVICES_SQL = f"""
WITH r AS ({BILL_ROWS_SQL}),
s AS (SELECT account_id, billing_period, service,
             bool_or(coalesce(regexp_matches(product_location, '^\\s*$'), false)) AS blank
      FROM r WHERE provider = 'aws' GROUP BY account_id, billing_period, service)
SELECT account_id, billing_period, service, blank,
       CASE WHEN service = 'Amazon Elastic Compute Cloud' THEN 'compute'
            WHEN service = 'Elastic Load Balancing' THEN 'load_balancer'
            WHEN service IN ('AWS CodeCommit', 'Amazon Interactive Video Service') THEN 'named_global'
            WHEN service = 'Amazon Route 53' AND blank THEN 'named_global'
            WHEN service = 'AWS Data Transfer' AND blank THEN 'transfer'
            WHEN service = 'Amazon CloudFront' THEN 'cdn'
            WHEN blank THEN 'global'
            ELSE 'regional' END AS route
FROM s
"""

ROUTED_ROWS_SQL = f"""
SELECT r.*, s.route FROM ({BILL_ROWS_SQL}) r
JOIN ({ROUTE_SERVICES_SQL}) s USING (account_id, billing_period, service)
WHERE r.provider = 'aws'
"""
