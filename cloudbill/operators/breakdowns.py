"""Line items of every bill: marketplace and the seven first-party routes.

``line_items`` is one plan for all routes.  Rows are pre-aggregated, routed
per service, given the keys of their route (region, pattern and the extra
keys; keys a route does not use are NULL), and grouped once.  The
per-route breakdowns are projections of that table.  NULL keys are kept as
group values, so every ledger row lands in exactly one item and items sum to
the account total; an unresolved region shows 'Unknown' and an unmapped
marketplace region shows its code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.locations import cdn_location_sql, transfer_kind_sql, transfer_region_sql
from ..functions.usage_types import compute_category, compute_category_spark_sql, compute_category_sql, usage_category
from ..sql import in_list, names, query
from .ledger import BILL_KEY, BILL_ROWS_SQL, MONEY_SQL, VIEW_KEY, money_sum, money_sum_sql, reduce_rows
from .ranking import numbered
from .routing import BY_NAME, NAMED_ROUTES, ROUTED_ROWS_SQL, RouteRules, services_of_routes, with_routes

LEAF_KEYS = [
    "provider",
    "service",
    "route",
    "scope",
    "region",
    "pattern",
    "category",
    "os_key",
    "product_product_family",
    "line_item_line_item_type",
    "line_item_line_item_description",
    "line_item_usage_type",
    "pricing_unit",
]


def region_names(region_map: DataFrame) -> DataFrame:
    """One location per region code (the greatest), so the lookup never multiplies rows."""
    return region_map.where(F.col("regioncode").isNotNull()).groupBy("regioncode").agg(
        F.max("location").alias("region_name")
    )


def lookup_region_names(rows: DataFrame, region_map: DataFrame) -> DataFrame:
    """Marketplace rows with ``region_name``: the mapped location, else the code, else 'Unknown'.

    The region dimension is a fixed, small table; the planner broadcasts it
    by its size estimate and falls back to a shuffle join beyond the threshold.
    """
    names = region_names(region_map)
    joined = rows.join(names, rows["product_region"] == names["regioncode"], "left").drop("regioncode")
    return joined.withColumn(
        "region_name", F.coalesce(F.col("region_name"), F.col("product_region"), F.lit("Unknown"))
    )


def _item_keys(routed: DataFrame, region_map: DataFrame, split_os: bool) -> DataFrame:
    """Keys of every routed row; keys a route does not use are NULL.

    Marketplace rows take their region from the region map (else the code,
    else 'Unknown').  That map is a fixed, small table; the planner
    broadcasts it by its size estimate and falls back to a shuffle join
    beyond the threshold.  The compute category is projected once in the
    inner query and referenced by name, so the usage-type parsing is
    evaluated once per row.
    """
    os_split = f"(route = 'compute' AND category IN {in_list(L.OS_SPLIT_CATEGORIES)})" if split_os else "false"
    return query(
        f"""
        SELECT {names(VIEW_KEY)}, provider, service, route,
               CASE WHEN route IN ('named_global', 'global') THEN 'global' ELSE 'region' END AS scope,
               CASE WHEN route = 'marketplace' THEN coalesce(m.region_name, product_region, 'Unknown')
                    WHEN route IN ('compute', 'load_balancer', 'regional') THEN coalesce(product_location, 'Unknown')
                    WHEN route = 'transfer' THEN coalesce({transfer_region_sql()}, 'Unknown')
                    WHEN route = 'cdn' THEN coalesce({cdn_location_sql()}, 'Unknown') END AS region,
               CASE WHEN route = 'marketplace' THEN concat(coalesce(service, ''), ' Usage')
                    WHEN {os_split} THEN {L.os_heading_sql()}
                    WHEN route = 'compute' THEN category
                    WHEN route = 'transfer' THEN {transfer_kind_sql()}
                    WHEN route = 'cdn' THEN product_product_family END AS pattern,
               category,
               CASE WHEN {os_split} THEN product_operating_system END AS os_key,
               CASE WHEN route = 'load_balancer' THEN product_product_family END AS product_product_family,
               CASE WHEN route IN ('load_balancer', 'named_global', 'transfer', 'regional', 'global')
                    THEN line_item_line_item_type END AS line_item_line_item_type,
               CASE WHEN route = 'compute' THEN {L.negation_description_sql()}
                    ELSE line_item_line_item_description END AS line_item_line_item_description,
               line_item_usage_type, pricing_unit, cost, usage, n
        FROM (SELECT *, CASE WHEN route = 'compute' THEN {compute_category_spark_sql()} END AS category FROM {{routed}}) k
        LEFT JOIN (SELECT regioncode, max(location) AS region_name FROM {{region_map}}
                   WHERE regioncode IS NOT NULL GROUP BY regioncode) m
          ON k.route = 'marketplace' AND k.product_region = m.regioncode
        """,
        routed=routed,
        region_map=region_map,
    )


ALL_ROUTES = ("marketplace", "compute", "load_balancer", "named_global", "transfer", "cdn", "regional", "global")


def line_items(
    rows: DataFrame,
    region_map: DataFrame,
    routes: set[str] | None = None,
    rules: RouteRules = BY_NAME,
    split_os: bool = True,
    reduced: bool = False,
) -> DataFrame:
    """Every bill's line items (see module doc); ``routes`` limits the result to some routes.

    Limiting by route filters rows by service before routing, which is safe
    because a route depends only on its own service's rows in the bill.
    """
    red = rows if reduced else reduce_rows(rows)
    want = set(routes) if routes else set(ALL_ROUTES)
    first_party = want - {"marketplace"}
    services = services_of_routes(first_party, rules)
    if not first_party:
        red = red.where("provider = 'marketplace'")
    elif services is not None:
        red = red.where(f"(provider = 'aws' AND service IN {in_list(services)})" + (" OR provider = 'marketplace'" if "marketplace" in want else ""))
    elif "marketplace" not in want:
        red = red.where("provider = 'aws'")
    routed = with_routes(red, rules, by_name_alone=first_party <= NAMED_ROUTES)
    if want != set(ALL_ROUTES):
        routed = routed.where(f"route IN {in_list(sorted(want))}")
    keyed = _item_keys(routed, region_map, split_os)
    keys = VIEW_KEY + LEAF_KEYS
    label = L.usage_label_sql("route", "service", "line_item_usage_type", "product_product_family")
    return query(
        f"""
        SELECT *, {label} AS label FROM (
            SELECT {names(keys)}, {money_sum_sql("cost")} AS cost, {money_sum_sql("usage")} AS usage, sum(n) AS rows
            FROM {{keyed}} GROUP BY {names(keys)}) g
        """,
        keyed=keyed,
    )


def _asc(c: F.Column) -> F.Column:
    return c.asc_nulls_last()


def display_order() -> list[str]:
    """SQL ORDER BY terms for the items of a service, by its route.

    Marketplace: description, usage type, product, unit, region.  Compute:
    region, category, description.  Load balancer and regional: region, then
    description descending.  Named global: description, usage type, line-item
    type, unit.  Transfer: region, kind descending, description descending.
    CDN: region, pattern.  Global: description, then usage type descending.
    Remaining ties break on the other keys ascending, NULLs last.
    """
    d, ut = "line_item_line_item_description", "line_item_usage_type"

    def pick(mapping: dict[str, str]) -> str:
        return "CASE " + " ".join(f"WHEN route = '{r}' THEN {c}" for r, c in mapping.items()) + " END"

    a1 = pick({"marketplace": d, "compute": "region", "load_balancer": "region", "named_global": d, "transfer": "region", "cdn": "region", "regional": "region", "global": d})
    a2 = pick({"marketplace": ut, "compute": "category", "named_global": ut, "cdn": "pattern"})
    a3 = pick({"marketplace": "service", "compute": d, "named_global": "line_item_line_item_type"})
    a4 = pick({"marketplace": "pricing_unit", "named_global": "pricing_unit"})
    a5 = pick({"marketplace": "region"})
    d1 = pick({"load_balancer": d, "transfer": "pattern", "regional": d, "global": ut})
    d2 = pick({"transfer": d})
    ties = ("region", "pattern", "category", "os_key", "product_product_family", "line_item_line_item_type", d, ut, "pricing_unit")
    order = [f"{e} ASC NULLS LAST" for e in (a1, a2, a3, a4, a5)] + [f"{e} DESC NULLS LAST" for e in (d1, d2)]
    return order + [f"{c} ASC NULLS LAST" for c in ties]


def with_positions(leaves: DataFrame) -> DataFrame:
    """``position`` of each item within its (bill, provider, service), in display order."""
    return query(
        f"SELECT *, row_number() OVER (PARTITION BY {names(VIEW_KEY)}, provider, service ORDER BY {', '.join(display_order())}) AS position "
        "FROM {leaves}",
        leaves=leaves,
    )


#: Display order of a bill's marketplace items.
MARKETPLACE_ORDER = [
    f"{c} ASC NULLS LAST"
    for c in ("line_item_line_item_description", "line_item_usage_type", "product", "pricing_unit", "region_name")
]


def marketplace_items(leaves: DataFrame) -> DataFrame:
    """Marketplace items by product, region name and pattern."""
    return leaves.where("route = 'marketplace'").selectExpr(
        *BILL_KEY, "service AS product", "region AS region_name", "pattern",
        "line_item_line_item_description", "line_item_usage_type", "pricing_unit", "usage", "cost",
    )


def marketplace_breakdown(leaves: DataFrame) -> DataFrame:
    """Marketplace items with their place in the bill, however many a bill has."""
    return numbered(marketplace_items(leaves), BILL_KEY, MARKETPLACE_ORDER, "position")


def marketplace_flat(rows: DataFrame) -> DataFrame:
    """The older flat marketplace section: one global service, items by description and unit."""
    mkt = rows.where(F.col("provider") == "marketplace")
    return mkt.groupBy(*BILL_KEY, "line_item_line_item_description", "pricing_unit").agg(
        money_sum("cost").alias("cost"), money_sum("usage").alias("usage")
    ).select(
        *BILL_KEY,
        F.lit("AWS Marketplace").alias("service"),
        F.lit("global").alias("scope"),
        "line_item_line_item_description",
        "pricing_unit",
        "usage",
        "cost",
    )


def compute_breakdown(leaves: DataFrame) -> DataFrame:
    c = leaves.where("route = 'compute'")
    return c.selectExpr(
        *BILL_KEY, "region", "category", "os_key", "pattern",
        "line_item_line_item_description AS description",
        "line_item_usage_type", "pricing_unit", "label", "usage", "cost",
    )


def compute_by_os(leaves: DataFrame) -> DataFrame:
    """On-demand and spot compute per operating system, every system listed."""
    c = leaves.where((F.col("route") == "compute") & F.col("category").isin(*L.OS_SPLIT_CATEGORIES))
    return (
        c.groupBy(*BILL_KEY, "region", "category", F.col("os_key").alias("os"))
        .agg(money_sum("cost").alias("cost"))
        .select(*BILL_KEY, "region", "category", "os", L.os_heading(F.col("os")).alias("heading"), "cost")
    )


def load_balancer_breakdown(leaves: DataFrame) -> DataFrame:
    c = leaves.where("route = 'load_balancer'")
    return c.selectExpr(
        *BILL_KEY, "region", "product_product_family", "line_item_line_item_type",
        "line_item_line_item_description", "line_item_usage_type", "pricing_unit", "label", "usage", "cost",
    )


def named_global_breakdown(leaves: DataFrame) -> DataFrame:
    c = leaves.where("route = 'named_global'")
    return c.selectExpr(
        *BILL_KEY, "service", "scope", "line_item_line_item_description", "line_item_usage_type",
        "line_item_line_item_type", "pricing_unit", "label", "usage", "cost",
    )


def data_transfer_breakdown(leaves: DataFrame) -> DataFrame:
    c = leaves.where("route = 'transfer'")
    return c.selectExpr(
        *BILL_KEY, "region", "pattern", "line_item_line_item_type", "line_item_line_item_description",
        "line_item_usage_type", "pricing_unit", "label", "usage", "cost",
    )


def cdn_breakdown(leaves: DataFrame) -> DataFrame:
    c = leaves.where("route = 'cdn'")
    return c.selectExpr(
        *BILL_KEY, "region", "pattern", "line_item_line_item_description", "line_item_usage_type",
        "pricing_unit", "label", "usage", "cost",
    )


def regional_breakdown(leaves: DataFrame) -> DataFrame:
    c = leaves.where("route = 'regional'")
    return c.selectExpr(
        *BILL_KEY, "service", "region", "line_item_line_item_type", "line_item_line_item_description",
        "line_item_usage_type", "pricing_unit", "label", "usage", "cost",
    )


def global_fallback_breakdown(leaves: DataFrame) -> DataFrame:
    c = leaves.where("route = 'global'")
    return c.selectExpr(
        *BILL_KEY, "service", "scope", "line_item_line_item_type", "line_item_line_item_description",
        "line_item_usage_type", "pricing_unit", "label", "usage", "cost",
    )


def densify_transfer_kinds(transfer_leaves: DataFrame) -> DataFrame:
    """Every transfer kind of a bill under every transfer region of that bill, 0 where none.

    Costs are summed once per region and kind; the kinds of a bill, two at
    most, are then listed beside each of its regions.
    """
    key = names(BILL_KEY)
    return query(
        f"""
        WITH totals AS (SELECT {key}, region, pattern AS kind, {money_sum_sql("cost")} AS cost, count(*) AS items
                        FROM {{leaves}} GROUP BY {key}, region, pattern),
        marked AS (SELECT *, collect_set(kind) OVER (PARTITION BY {key}) AS kinds FROM totals),
        regions AS (SELECT {key}, region, first(kinds) AS kinds,
                           map_from_entries(collect_list(struct(kind, struct(cost, items)))) AS found
                    FROM marked GROUP BY {key}, region)
        SELECT {key}, region, kind, CAST(coalesce(try_element_at(found, kind).cost, 0) AS {MONEY_SQL}) AS cost,
               coalesce(try_element_at(found, kind).items, 0L) AS items
        FROM (SELECT {key}, region, found, explode(kinds) AS kind FROM regions)
        """,
        leaves=transfer_leaves,
    )


def match_usage_categories(compute_rows: DataFrame, match: str = "exact") -> DataFrame:
    """A usage category for each compute row: its own ('exact') or every bill category it contains.

    'contains' pairs each row with the categories found in its bill (distinct,
    non-empty, without 'EBSOptimized') that occur in its usage type; a bill
    has few categories, so the equi-join on the bill key fans out by that
    small number only.
    """
    if match == "exact":
        return compute_rows.withColumn("category", compute_category())
    if match != "contains":
        raise ValueError(f"unknown match {match!r}")
    own = compute_rows.withColumn("_cat", usage_category())
    cats = (
        own.where(F.col("_cat").isNotNull() & (F.col("_cat") != "") & (F.col("_cat") != "EBSOptimized"))
        .select(*BILL_KEY, F.col("_cat").alias("category"))
        .distinct()
    )
    paired = own.drop("_cat").join(cats, BILL_KEY)
    return paired.where(F.instr(F.col("line_item_usage_type"), F.col("category")) > 0)


# ---------------------------------------------------------------- reference SQL

_CATEGORY = compute_category_sql("line_item_usage_type")
_SUM = "CAST(sum(usage) AS DECIMAL(28,10)) AS usage, CAST(sum(cost) AS DECIMAL(28,10)) AS cost"

REGION_NAMES_SQL = "SELECT regioncode, max(location) AS location FROM region_names WHERE regioncode IS NOT NULL GROUP BY regioncode"

SCAN_REGION_MAP_SQL = REGION_NAMES_SQL

LOOKUP_REGION_NAMES_SQL = f"""
WITH m AS ({REGION_NAMES_SQL})
SELECT DISTINCT c.product_region, coalesce(m.location, c.product_region, 'Unknown') AS region_name
FROM cost_ledger c LEFT JOIN m ON c.product_region = m.regioncode
WHERE c.bill_billing_entity = 'AWS Marketplace'
"""

MARKETPLACE_ITEMS_SQL = f"""
WITH m AS ({REGION_NAMES_SQL}),
r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, product_product_name AS product,
       coalesce(m.location, r.product_region, 'Unknown') AS region_name,
       coalesce(product_product_name, '') || ' Usage' AS pattern,
       line_item_line_item_description, line_item_usage_type, pricing_unit, {_SUM}
FROM r LEFT JOIN m ON r.product_region = m.regioncode
WHERE provider = 'marketplace' GROUP BY ALL
"""

MARKETPLACE_BREAKDOWN_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY account_id, billing_period
        ORDER BY line_item_line_item_description ASC NULLS LAST, line_item_usage_type ASC NULLS LAST,
                 product ASC NULLS LAST, pricing_unit ASC NULLS LAST, region_name ASC NULLS LAST) AS INTEGER) AS position
FROM ({MARKETPLACE_ITEMS_SQL})
"""

MARKETPLACE_FLAT_SQL = f"""
SELECT account_id, billing_period, 'AWS Marketplace' AS service, 'global' AS scope,
       line_item_line_item_description, pricing_unit, {_SUM}
FROM ({BILL_ROWS_SQL}) WHERE provider = 'marketplace' GROUP BY ALL
"""

COMPUTE_BREAKDOWN_SQL = f"""
WITH c AS (SELECT *, {_CATEGORY} AS category FROM ({ROUTED_ROWS_SQL}) WHERE route = 'compute')
SELECT account_id, billing_period, coalesce(product_location, 'Unknown') AS region, category,
       CASE WHEN category IN ('BoxUsage', 'SpotUsage') THEN product_operating_system END AS os_key,
       CASE WHEN category IN ('BoxUsage', 'SpotUsage')
            THEN 'Amazon Elastic Compute Cloud running  '
                 || CASE WHEN product_operating_system = 'Linux' THEN 'Linux/UNIX' ELSE coalesce(product_operating_system, '') END
            ELSE category END AS pattern,
       CASE WHEN line_item_line_item_type = 'SavingsPlanNegation'
            THEN coalesce(product_instance_type, '') || ' ' || coalesce(product_product_family, '') || ' Covered by compute savings Plan'
            ELSE line_item_line_item_description END AS description,
       line_item_usage_type, pricing_unit, 'AWS service ' || coalesce(line_item_usage_type, '') AS label, {_SUM}
FROM c GROUP BY ALL
"""

COMPUTE_BY_OS_SQL = f"""
SELECT account_id, billing_period, region, category, os_key AS os,
       'Amazon Elastic Compute Cloud running  ' || CASE WHEN os_key = 'Linux' THEN 'Linux/UNIX' ELSE coalesce(os_key, '') END AS heading,
       CAST(sum(cost) AS DECIMAL(28,10)) AS cost
FROM ({COMPUTE_BREAKDOWN_SQL}) WHERE category IN ('BoxUsage', 'SpotUsage') GROUP BY ALL
"""

LOAD_BALANCER_BREAKDOWN_SQL = f"""
SELECT account_id, billing_period, coalesce(product_location, 'Unknown') AS region, product_product_family,
       line_item_line_item_type, line_item_line_item_description, line_item_usage_type, pricing_unit,
       CASE WHEN contains(product_product_family, '-')
            THEN 'Elastic Load Balancing-' || coalesce(string_split(product_product_family, '-')[2], '')
            ELSE 'Elastic Load Balancing' END AS label, {_SUM}
FROM ({ROUTED_ROWS_SQL}) WHERE route = 'load_balancer' GROUP BY ALL
"""

NAMED_GLOBAL_BREAKDOWN_SQL = f"""
SELECT account_id, billing_period, service, 'global' AS scope, line_item_line_item_description, line_item_usage_type,
       line_item_line_item_type, pricing_unit, 'AWS ' || service || ' ' || coalesce(line_item_usage_type, '') AS label, {_SUM}
FROM ({ROUTED_ROWS_SQL}) WHERE route = 'named_global' GROUP BY ALL
"""

DATA_TRANSFER_BREAKDOWN_SQL = f"""
SELECT account_id, billing_period,
       coalesce(CASE WHEN product_from_location = 'External' THEN product_to_location ELSE product_from_location END, 'Unknown') AS region,
       CASE WHEN contains(line_item_usage_type, 'DataTransfer') THEN 'bandwidth' ELSE 'Data Transfer' END AS pattern,
       line_item_line_item_type, line_item_line_item_description, line_item_usage_type, pricing_unit,
       service || ' ' || coalesce(line_item_usage_type, '') AS label, {_SUM}
FROM ({ROUTED_ROWS_SQL}) WHERE route = 'transfer' GROUP BY ALL
"""

CDN_BREAKDOWN_SQL = f"""
SELECT account_id, billing_period,
       coalesce(CASE WHEN coalesce(product_from_location, '') = '' AND coalesce(product_to_location, '') = '' AND coalesce(product_location, '') = '' THEN 'global'
                     WHEN coalesce(product_from_location, '') <> '' AND coalesce(product_to_location, '') <> '' AND coalesce(product_location, '') = '' THEN product_from_location
                     WHEN coalesce(product_from_location, '') = '' AND coalesce(product_to_location, '') = '' AND coalesce(product_location, '') <> '' THEN product_location
                END, 'Unknown') AS region,
       product_product_family AS pattern, line_item_line_item_description, line_item_usage_type, pricing_unit,
       'AWS  ' || coalesce(line_item_usage_type, '') AS label, {_SUM}
FROM ({ROUTED_ROWS_SQL}) WHERE route = 'cdn' GROUP BY ALL
"""

REGIONAL_BREAKDOWN_SQL = f"""
SELECT account_id, billing_period, service, coalesce(product_location, 'Unknown') AS region, line_item_line_item_type,
       line_item_line_item_description, line_item_usage_type, pricing_unit,
       'AWS ' || service || ' ' || coalesce(line_item_usage_type, '') AS label, {_SUM}
FROM ({ROUTED_ROWS_SQL}) WHERE route = 'regional' GROUP BY ALL
"""

GLOBAL_FALLBACK_BREAKDOWN_SQL = f"""
SELECT account_id, billing_period, service, 'global' AS scope, line_item_line_item_type,
       line_item_line_item_description, line_item_usage_type, pricing_unit,
       'AWS ' || service || ' ' || coalesce(line_item_usage_type, '') AS label, {_SUM}
FROM ({ROUTED_ROWS_SQL}) WHERE route = 'global' GROUP BY ALL
"""

BILL_LINE_ITEMS_SQL = f"""
SELECT account_id, billing_period, 'marketplace' AS provider, product AS service, 'marketplace' AS route, 'region' AS scope,
       region_name AS region, pattern, line_item_line_item_description, line_item_usage_type, pricing_unit,
       CAST(NULL AS VARCHAR) AS label, usage, cost FROM ({MARKETPLACE_ITEMS_SQL})
UNION ALL
SELECT account_id, billing_period, 'aws', 'Amazon Elastic Compute Cloud', 'compute', 'region', region, pattern, description,
       line_item_usage_type, pricing_unit, label, usage, cost FROM ({COMPUTE_BREAKDOWN_SQL})
UNION ALL
SELECT account_id, billing_period, 'aws', 'Elastic Load Balancing', 'load_balancer', 'region', region, NULL,
       line_item_line_item_description, line_item_usage_type, pricing_unit, label, usage, cost FROM ({LOAD_BALANCER_BREAKDOWN_SQL})
UNION ALL
SELECT account_id, billing_period, 'aws', service, 'named_global', 'global', NULL, NULL,
       line_item_line_item_description, line_item_usage_type, pricing_unit, label, usage, cost FROM ({NAMED_GLOBAL_BREAKDOWN_SQL})
UNION ALL
SELECT account_id, billing_period, 'aws', 'AWS Data Transfer', 'transfer', 'region', region, pattern,
       line_item_line_item_description, line_item_usage_type, pricing_unit, label, usage, cost FROM ({DATA_TRANSFER_BREAKDOWN_SQL})
UNION ALL
SELECT account_id, billing_period, 'aws', 'Amazon CloudFront', 'cdn', 'region', region, pattern,
       line_item_line_item_description, line_item_usage_type, pricing_unit, label, usage, cost FROM ({CDN_BREAKDOWN_SQL})
UNION ALL
SELECT account_id, billing_period, 'aws', service, 'regional', 'region', region, NULL,
       line_item_line_item_description, line_item_usage_type, pricing_unit, label, usage, cost FROM ({REGIONAL_BREAKDOWN_SQL})
UNION ALL
SELECT account_id, billing_period, 'aws', service, 'global', 'global', NULL, NULL,
       line_item_line_item_description, line_item_usage_type, pricing_unit, label, usage, cost FROM ({GLOBAL_FALLBACK_BREAKDOWN_SQL})
"""

DENSIFY_TRANSFER_KINDS_SQL = f"""
WITH t AS ({DATA_TRANSFER_BREAKDOWN_SQL}),
g AS (SELECT DISTINCT a.account_id, a.billing_period, a.region, b.pattern AS kind
      FROM t a JOIN t b ON a.account_id = b.account_id AND a.billing_period = b.billing_period),
s AS (SELECT account_id, billing_period, region, pattern AS kind, sum(cost) AS cost, count(*) AS items FROM t GROUP BY ALL)
SELECT g.account_id, g.billing_period, g.region, g.kind, CAST(coalesce(s.cost, 0) AS DECIMAL(28,10)) AS cost,
       coalesce(s.items, 0) AS items
FROM g LEFT JOIN s USING (account_id, billing_period, region, kind)
"""

USAGE_WITH_UNITS_SQL = f"""
SELECT account_id, billing_period, service, line_item_line_item_description, line_item_usage_type, pricing_unit,
       regexp_replace(regexp_replace(CAST(CAST(usage AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\\.$', '.0')
       || ' ' || coalesce(pricing_unit, '') AS usage_text
FROM ({BILL_LINE_ITEMS_SQL})
"""

FORMAT_USAGE_SQL = f"""
WITH u AS (SELECT account_id, billing_period, service, line_item_line_item_description, usage_text FROM ({USAGE_WITH_UNITS_SQL}))
SELECT *, CAST(CAST(round(TRY_CAST(split_part(usage_text, ' ', 1) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR)
          || ' ' || substr(usage_text, strpos(usage_text, ' ') + 1) AS shown
FROM u
"""

USAGE_LABEL_SQL = f"""
SELECT DISTINCT route, service, line_item_usage_type, product_product_family, label FROM (
  SELECT 'marketplace' AS route, product AS service, line_item_usage_type, CAST(NULL AS VARCHAR) AS product_product_family,
         CAST(NULL AS VARCHAR) AS label FROM ({MARKETPLACE_ITEMS_SQL})
  UNION ALL SELECT 'compute', 'Amazon Elastic Compute Cloud', line_item_usage_type, NULL, label FROM ({COMPUTE_BREAKDOWN_SQL})
  UNION ALL SELECT 'load_balancer', 'Elastic Load Balancing', line_item_usage_type, product_product_family, label FROM ({LOAD_BALANCER_BREAKDOWN_SQL})
  UNION ALL SELECT 'named_global', service, line_item_usage_type, NULL, label FROM ({NAMED_GLOBAL_BREAKDOWN_SQL})
  UNION ALL SELECT 'transfer', 'AWS Data Transfer', line_item_usage_type, NULL, label FROM ({DATA_TRANSFER_BREAKDOWN_SQL})
  UNION ALL SELECT 'cdn', 'Amazon CloudFront', line_item_usage_type, NULL, label FROM ({CDN_BREAKDOWN_SQL})
  UNION ALL SELECT 'regional', service, line_item_usage_type, NULL, label FROM ({REGIONAL_BREAKDOWN_SQL})
  UNION ALL SELECT 'global', service, line_item_usage_type, NULL, label FROM ({GLOBAL_FALLBACK_BREAKDOWN_SQL}))
"""
