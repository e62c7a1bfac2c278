"""Ledger rows as bills see them: bill key, one cost column, provider and service.

``bill_rows`` is the common entry of every per-bill computation.  It keeps
one row per ledger row and adds

* ``account_id`` (trimmed; NULL or empty accounts dropped) and ``billing_period``,
* ``cost_view`` and ``cost`` (the view's cost column, NULL as 0),
* ``usage`` (NULL as 0) and ``n`` (1 per ledger row, so counts survive
  pre-aggregation),
* ``provider`` ('marketplace' or 'aws') and ``service`` (first-party service,
  NULL and '' as 'Unassigned'; the product name for marketplace rows).

``reduce_rows`` pre-aggregates those rows by bill and every dimension the
bills use.  Hourly rows of one resource collapse into one, so every later
shuffle moves a small fraction of the ledger, and the partial aggregation
before the exchange absorbs hot accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import MARKETPLACE_ENTITY, UNASSIGNED, named_or_unassigned, period_of, trimmed_account
from ..functions.labels import negation_description
from ..functions.usage_types import matches_regex
from ..schema import MONEY
from ..sql import ident, names, query, text_literal

MONEY_SQL = MONEY.simpleString()

BILL_KEY = ["account_id", "billing_period"]
VIEW_KEY = ["account_id", "billing_period", "cost_view"]

COST_COLUMN = {"billing_group": "line_item_unblended_cost", "cur": "line_item_blended_cost"}
SERVICE_COLUMN = {"name": "product_servicename", "code": "product_servicecode"}

# Dimensions carried through pre-aggregation; everything the bills group or route on.
DIMENSIONS = [
    "provider",
    "service",
    "bill_billing_entity",
    "line_item_line_item_type",
    "line_item_line_item_description",
    "line_item_product_code",
    "line_item_usage_type",
    "pricing_unit",
    "product_servicecode",
    "product_servicename",
    "product_product_name",
    "product_product_family",
    "product_instance_type",
    "product_operating_system",
    "product_region",
    "product_location",
    "product_from_location",
    "product_to_location",
]


def normalize_ledger(ledger: DataFrame) -> DataFrame:
    """Trimmed account id and 'YYYY-MM' period beside the stored values; NULL accounts stay NULL."""
    period = F.col("billing_period") if "billing_period" in ledger.columns else period_of()
    return ledger.withColumn("account_id", trimmed_account()).withColumn("billing_period", period)


def select_cost_view(ledger: DataFrame, view: str) -> DataFrame:
    """One ``cost`` column for the view: unblended for billing_group, blended for cur; NULL stays NULL."""
    if view not in COST_COLUMN:
        raise ValueError(f"unknown cost view {view!r}")
    return ledger.withColumn("cost_view", F.lit(view)).withColumn("cost", F.col(COST_COLUMN[view]).cast(MONEY))


def service_key(by: str = "name") -> F.Column:
    """The row's service: by service name, or by service code as older bills do."""
    return named_or_unassigned(SERVICE_COLUMN[by])


def bill_rows(ledger: DataFrame, view: str = "billing_group", service_by: str = "name") -> DataFrame:
    """Ledger rows keyed by bill, with one cost column and provider and service (see module doc)."""
    if view not in COST_COLUMN:
        raise ValueError(f"unknown cost view {view!r}")
    stored = ledger.columns
    has_period = "billing_period" in stored
    period = "billing_period" if has_period else "concat(year, '-', lpad(month, 2, '0'))"
    svc = ident(SERVICE_COLUMN[service_by])
    market = f"coalesce(bill_billing_entity = {text_literal(MARKETPLACE_ENTITY)}, false)"
    return query(
        f"""
        SELECT {names(stored)},
               trim(line_item_usage_account_id) AS account_id,
               {"" if has_period else f"{period} AS billing_period,"}
               {text_literal(view)} AS cost_view,
               CAST(coalesce(CAST({ident(COST_COLUMN[view])} AS {MONEY_SQL}), 0) AS {MONEY_SQL}) AS cost,
               CAST(coalesce(line_item_usage_amount, 0) AS {MONEY_SQL}) AS usage,
               CAST(1 AS BIGINT) AS n,
               CASE WHEN {market} THEN 'marketplace' ELSE 'aws' END AS provider,
               CASE WHEN {market} THEN product_product_name
                    WHEN {svc} IS NULL OR {svc} = '' THEN {text_literal(UNASSIGNED)}
                    ELSE {svc} END AS service
        FROM {{ledger}}
        WHERE trim(line_item_usage_account_id) IS NOT NULL AND trim(line_item_usage_account_id) <> ''
        """,
        ledger=ledger,
    )


def money_sum(c: str) -> F.Column:
    """Exact decimal sum, NULL as 0, back in the ledger's money type."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def money_sum_sql(c: str) -> str:
    """SQL text of ``money_sum``."""
    return f"CAST(coalesce(sum({ident(c)}), 0) AS {MONEY_SQL})"


def reduce_rows(rows: DataFrame, money: str = MONEY_SQL) -> DataFrame:
    """Pre-aggregate bill rows by bill and every billing dimension (cost, usage and n summed, cost and usage as ``money``)."""
    present = set(rows.columns)
    keys = VIEW_KEY + [d for d in DIMENSIONS if d in present]
    return query(
        f"""
        SELECT {names(keys)}, CAST(coalesce(sum(cost), 0) AS {money}) AS cost, CAST(coalesce(sum(usage), 0) AS {money}) AS usage, sum(n) AS n
        FROM {{rows}} GROUP BY {names(keys)}
        """,
        rows=rows,
    )


#: Sums of money before it is known that they fit the money type.
WIDE_MONEY = "decimal(38,10)"
INVALID_COST = "Invalid cost"
INVALID_USAGE = "Invalid usage"


def unbillable(reduced: DataFrame) -> DataFrame:
    """Bills whose amounts don't fit the money type, with the reason in ``remarks``.

    ``reduced`` holds rows reduced to ``WIDE_MONEY``.  Charges and credits are
    added up apart: when both sums fit, so does every subtotal of the bill.
    """
    sums = ", ".join(
        f"try_cast(try_sum(CASE WHEN {c} {sign} 0 THEN {c} ELSE 0 END) AS {MONEY_SQL}) IS NULL AS {c}_{name}"
        for c in ("cost", "usage") for sign, name in ((">", "high"), ("<", "low")))
    return query(
        f"""
        SELECT {names(BILL_KEY)}, CASE WHEN cost_high OR cost_low THEN '{INVALID_COST}: the total is too large'
                                       ELSE '{INVALID_USAGE}: the total is too large' END AS remarks
        FROM (SELECT {names(BILL_KEY)}, {sums} FROM {{reduced}} GROUP BY {names(BILL_KEY)})
        WHERE cost_high OR cost_low OR usage_high OR usage_low
        """,
        reduced=reduced,
    )


def select_service_key(ledger: DataFrame) -> DataFrame:
    """Both service keys of each distinct (service code, service name) pair."""
    pairs = ledger.select("product_servicecode", "product_servicename").distinct()
    return pairs.select(
        "product_servicecode",
        "product_servicename",
        named_or_unassigned("product_servicename").alias("service_by_name"),
        named_or_unassigned("product_servicecode").alias("service_by_code"),
    )


def split_provider(rows: DataFrame) -> DataFrame:
    """Rows and cost of each bill's marketplace and first-party charges."""
    return rows.groupBy(*BILL_KEY, "provider").agg(F.sum("n").alias("rows"), money_sum("cost").alias("cost"))


def filter_usage_type(ledger: DataFrame, regex: str) -> DataFrame:
    """Ledger rows whose usage type contains a match of ``regex`` (case-sensitive)."""
    return normalize_ledger(ledger).where(matches_regex("line_item_usage_type", regex))


def relabel_plan_negations(rows: DataFrame) -> DataFrame:
    """Compute savings-plan negations get '{instance type} {family} Covered by compute savings Plan'."""
    return rows.withColumn("description", negation_description())


def restrict_to_accounts(ledger: DataFrame, worklist: DataFrame, account_col: str = "account_id") -> DataFrame:
    """Ledger rows of the listed accounts; a repeated listing never repeats rows."""
    listed = worklist.select(trimmed_account(account_col).alias("account_id")).distinct()
    return normalize_ledger(ledger).join(listed, "account_id", "left_semi")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the row-level jobs return, over the tables
# registered as views under their names; tests compare the jobs with them.

BILL_ROWS_SQL = """
SELECT *,
       trim(line_item_usage_account_id, ' ') AS account_id,
       year || '-' || lpad(month, 2, '0') AS billing_period,
       coalesce(line_item_unblended_cost, 0) AS cost,
       coalesce(line_item_usage_amount, 0) AS usage,
       CASE WHEN bill_billing_entity = 'AWS Marketplace' THEN 'marketplace' ELSE 'aws' END AS provider,
       CASE WHEN product_servicename IS NULL OR product_servicename = '' THEN 'Unassigned'
            ELSE product_servicename END AS service
FROM cost_ledger
WHERE trim(line_item_usage_account_id, ' ') <> ''
"""

NORMALIZE_LEDGER_SQL = """
SELECT identity_line_item_id, trim(line_item_usage_account_id, ' ') AS account_id,
       year || '-' || lpad(month, 2, '0') AS billing_period,
       line_item_usage_start_date, line_item_usage_end_date, line_item_unblended_cost
FROM cost_ledger
"""

SELECT_COST_VIEW_SQL = """
SELECT identity_line_item_id, trim(line_item_usage_account_id, ' ') AS account_id,
       year || '-' || lpad(month, 2, '0') AS billing_period, 'billing_group' AS cost_view,
       line_item_unblended_cost AS cost
FROM cost_ledger
UNION ALL
SELECT identity_line_item_id, trim(line_item_usage_account_id, ' '), billing_period, 'cur', line_item_blended_cost
FROM standard_ledger
"""

SELECT_SERVICE_KEY_SQL = """
SELECT DISTINCT product_servicecode, product_servicename,
       CASE WHEN product_servicename IS NULL OR product_servicename = '' THEN 'Unassigned' ELSE product_servicename END AS service_by_name,
       CASE WHEN product_servicecode IS NULL OR product_servicecode = '' THEN 'Unassigned' ELSE product_servicecode END AS service_by_code
FROM cost_ledger
"""

SPLIT_PROVIDER_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, provider, count(*) AS rows, CAST(sum(cost) AS DECIMAL(28,10)) AS cost
FROM r GROUP BY account_id, billing_period, provider
"""

FILTER_INSTANCE_USAGE_SQL = """
SELECT identity_line_item_id, trim(line_item_usage_account_id, ' ') AS account_id,
       year || '-' || lpad(month, 2, '0') AS billing_period, line_item_usage_type
FROM cost_ledger WHERE regexp_matches(line_item_usage_type, 'Box|Spot')
"""

RELABEL_PLAN_NEGATIONS_SQL = """
SELECT identity_line_item_id, line_item_line_item_type,
       CASE WHEN line_item_line_item_type = 'SavingsPlanNegation'
            THEN coalesce(product_instance_type, '') || ' ' || coalesce(product_product_family, '') || ' Covered by compute savings Plan'
            ELSE line_item_line_item_description END AS description
FROM cost_ledger WHERE product_servicename = 'Amazon Elastic Compute Cloud'
"""

RESTRICT_TO_ACCOUNTS_SQL = """
SELECT identity_line_item_id, trim(line_item_usage_account_id, ' ') AS account_id,
       year || '-' || lpad(month, 2, '0') AS billing_period, line_item_unblended_cost
FROM cost_ledger
WHERE trim(line_item_usage_account_id, ' ') IN (SELECT trim(account_id, ' ') FROM account_worklist)
"""
