"""Subtotals, leaders and rankings over line items and service totals.

Each top-1 is a ``row_number`` over a window partitioned by the bill key, so
Spark plans it as a per-bill group limit; the windows see one row per
service, region or product of a bill, never ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .breakdowns import BILL_LINE_ITEMS_SQL, MARKETPLACE_ITEMS_SQL, region_names
from ..sql import names, query
from .ledger import BILL_KEY, BILL_ROWS_SQL, MONEY_SQL, VIEW_KEY, money_sum_sql
from .totals import SERVICE_TOTALS_SQL


def hierarchy_subtotals(leaves: DataFrame) -> DataFrame:
    """Service, region (or 'Global') and pattern subtotals of every bill's items, as grouping sets."""
    base = names([*VIEW_KEY, "provider", "service"])
    return query(
        f"""
        SELECT {names(VIEW_KEY)}, level, provider, service, region_key AS region, pattern, cost FROM (
          SELECT {base}, region_key, pattern, {money_sum_sql("cost")} AS cost,
                 CASE WHEN grouping(region_key) = 1 THEN 'service'
                      WHEN grouping(pattern) = 1 THEN 'region' ELSE 'pattern' END AS level
          FROM (SELECT *, CASE WHEN scope = 'global' THEN 'Global' ELSE region END AS region_key FROM {{leaves}}) k
          GROUP BY GROUPING SETS (({base}), ({base}, region_key), ({base}, region_key, pattern))) g
        WHERE level <> 'pattern' OR pattern IS NOT NULL
        """,
        leaves=leaves,
    )


def _top1(df: DataFrame, order: str, partition: list[str] = VIEW_KEY) -> DataFrame:
    """The first row of each ``partition`` group by ``order`` (SQL ORDER BY text)."""
    return query(
        f"SELECT * EXCEPT (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {names(partition)} ORDER BY {order}) AS _rn "
        "FROM {df}) t WHERE _rn = 1",
        df=df,
    )


def top_service(service_totals: DataFrame) -> DataFrame:
    """Costliest first-party service of each bill; ties go to the smallest name."""
    return _top1(service_totals, "service_total DESC, service ASC", partition=BILL_KEY)


def rank_services(service_totals: DataFrame) -> DataFrame:
    """Services of each bill numbered from 1 by cost descending, then name."""
    return query(
        f"SELECT *, row_number() OVER (PARTITION BY {names(BILL_KEY)} ORDER BY service_total DESC, service ASC) AS rank "
        "FROM {totals}",
        totals=service_totals,
    )


def top_region(subtotals: DataFrame) -> DataFrame:
    """Costliest first-party (service, region) subtotal of each bill, 'Global' nodes left out."""
    regions = query(
        f"SELECT {names(BILL_KEY)}, service, region, cost AS region_total FROM {{subtotals}} "
        "WHERE level = 'region' AND provider = 'aws' AND region <> 'Global'",
        subtotals=subtotals,
    )
    return _top1(regions, "region_total DESC, service ASC, region ASC", partition=BILL_KEY)


def top_marketplace(rows: DataFrame, region_map: DataFrame) -> DataFrame:
    """Costliest product and costliest (product, region) of each bill; NULLs without marketplace.

    ``rows`` are bill rows, reduced or not.  First-party rows of a bill
    shrink to one row that only keeps the bill in the result, so one pass
    over the rows gives both the bills and their marketplace costs.
    """
    key = names(BILL_KEY)
    return query(
        f"""
        WITH pairs AS (
          SELECT {key}, provider = 'marketplace' AS market, IF(provider = 'marketplace', service, NULL) AS product,
                 IF(provider = 'marketplace', coalesce(region_name, product_region, 'Unknown'), NULL) AS region, {money_sum_sql("cost")} AS total
          FROM {{rows}} LEFT JOIN {{regions}} ON provider = 'marketplace' AND product_region = regioncode GROUP BY ALL),
        products AS (SELECT *, CAST(sum(total) OVER (PARTITION BY {key}, market, product) AS {MONEY_SQL}) AS product_total FROM pairs),
        leaders AS (
          SELECT {key},
                 min_by(struct(product, product_total), struct(-product_total, product IS NULL, product)) FILTER (WHERE market) AS p,
                 min_by(struct(product, region, total), struct(-total, product IS NULL, product, region)) FILTER (WHERE market) AS q
          FROM products GROUP BY {key})
        SELECT {key}, p.product, p.product_total, q.product AS pair_product, q.region AS pair_region, q.total AS pair_total FROM leaders
        """,
        rows=rows,
        regions=region_names(region_map),
    )


def audit_unprocessed(rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """Rows no service claimed (first party, NULL service name), and the account-to-items gap."""
    key = names(BILL_KEY)
    unclaimed = "provider = 'aws' AND product_servicename IS NULL"
    return query(
        f"""
        WITH per_bill AS (
          SELECT {key},
                 CAST(coalesce(sum(CASE WHEN {unclaimed} THEN n END), 0) AS BIGINT) AS unclaimed_rows,
                 CAST(coalesce(sum(CASE WHEN {unclaimed} THEN cost END), 0) AS decimal(28,10)) AS unclaimed_cost,
                 {money_sum_sql("cost")} AS account_total
          FROM {{rows}} GROUP BY {key}),
        leaf_totals AS (SELECT {key}, {money_sum_sql("cost")} AS leaf_total FROM {{leaves}} GROUP BY {key})
        SELECT b.account_id, b.billing_period, unclaimed_rows, unclaimed_cost, account_total,
               CAST(coalesce(leaf_total, 0) AS decimal(28,10)) AS leaf_total,
               CAST(account_total - coalesce(leaf_total, 0) AS decimal(28,10)) AS gap
        FROM per_bill b LEFT JOIN leaf_totals l ON b.account_id = l.account_id AND b.billing_period = l.billing_period
        """,
        rows=rows,
        leaves=leaves,
    )


# ---------------------------------------------------------------- reference SQL

TOP_SERVICE_SQL = f"""
SELECT account_id, billing_period, service, service_total FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, billing_period ORDER BY service_total DESC, service ASC) AS rn
  FROM ({SERVICE_TOTALS_SQL})) WHERE rn = 1
"""

RANK_LATEST_MONTH_SQL = f"""
SELECT account_id, billing_period, service, service_total,
       CAST(row_number() OVER (PARTITION BY account_id, billing_period ORDER BY service_total DESC, service ASC) AS INTEGER) AS rank
FROM ({SERVICE_TOTALS_SQL})
WHERE billing_period = (SELECT max(year || '-' || lpad(month, 2, '0')) FROM cost_ledger)
"""

HIERARCHY_SUBTOTALS_SQL = f"""
WITH l AS (SELECT *, CASE WHEN scope = 'global' THEN 'Global' ELSE region END AS region_key FROM ({BILL_LINE_ITEMS_SQL})),
g AS (SELECT account_id, billing_period, provider, service, region_key, pattern,
             grouping(region_key) AS gr, grouping(pattern) AS gp, CAST(sum(cost) AS DECIMAL(28,10)) AS cost
      FROM l GROUP BY GROUPING SETS ((account_id, billing_period, provider, service),
                                     (account_id, billing_period, provider, service, region_key),
                                     (account_id, billing_period, provider, service, region_key, pattern)))
SELECT account_id, billing_period,
       CASE WHEN gr = 1 THEN 'service' WHEN gp = 1 THEN 'region' ELSE 'pattern' END AS level,
       provider, service, region_key AS region, pattern, cost
FROM g WHERE gr = 1 OR gp = 1 OR pattern IS NOT NULL
"""

TOP_REGION_SQL = f"""
SELECT account_id, billing_period, service, region, region_total FROM (
  SELECT account_id, billing_period, service, region, cost AS region_total,
         row_number() OVER (PARTITION BY account_id, billing_period ORDER BY cost DESC, service ASC, region ASC) AS rn
  FROM ({HIERARCHY_SUBTOTALS_SQL}) WHERE level = 'region' AND provider = 'aws' AND region <> 'Global') WHERE rn = 1
"""

TOP_MARKETPLACE_SQL = f"""
WITH m AS ({MARKETPLACE_ITEMS_SQL}),
b AS (SELECT DISTINCT account_id, billing_period FROM ({BILL_ROWS_SQL})),
pt AS (SELECT account_id, billing_period, product, sum(cost) AS product_total FROM m GROUP BY account_id, billing_period, product),
p AS (SELECT *, row_number() OVER (PARTITION BY account_id, billing_period ORDER BY product_total DESC, product ASC NULLS LAST) AS rn
      FROM pt),
qt AS (SELECT account_id, billing_period, product AS pair_product, region_name AS pair_region, sum(cost) AS pair_total
       FROM m GROUP BY account_id, billing_period, product, region_name),
q AS (SELECT *, row_number() OVER (PARTITION BY account_id, billing_period
                                   ORDER BY pair_total DESC, pair_product ASC NULLS LAST, pair_region ASC NULLS LAST) AS rn
      FROM qt)
SELECT b.account_id, b.billing_period, p.product, CAST(p.product_total AS DECIMAL(28,10)) AS product_total,
       q.pair_product, q.pair_region, CAST(q.pair_total AS DECIMAL(28,10)) AS pair_total
FROM b LEFT JOIN p ON p.account_id = b.account_id AND p.billing_period = b.billing_period AND p.rn = 1
       LEFT JOIN q ON q.account_id = b.account_id AND q.billing_period = b.billing_period AND q.rn = 1
"""

AUDIT_UNPROCESSED_SQL = f"""
WITH a AS (SELECT account_id, billing_period,
                  count(*) FILTER (WHERE provider = 'aws' AND product_servicename IS NULL) AS unclaimed_rows,
                  CAST(coalesce(sum(cost) FILTER (WHERE provider = 'aws' AND product_servicename IS NULL), 0) AS DECIMAL(28,10)) AS unclaimed_cost,
                  CAST(sum(cost) AS DECIMAL(28,10)) AS account_total
           FROM ({BILL_ROWS_SQL}) GROUP BY ALL),
l AS (SELECT account_id, billing_period, CAST(sum(cost) AS DECIMAL(28,10)) AS leaf_total FROM ({BILL_LINE_ITEMS_SQL}) GROUP BY ALL)
SELECT a.*, CAST(coalesce(l.leaf_total, 0) AS DECIMAL(28,10)) AS leaf_total,
       CAST(a.account_total - coalesce(l.leaf_total, 0) AS DECIMAL(28,10)) AS gap
FROM a LEFT JOIN l USING (account_id, billing_period)
"""
