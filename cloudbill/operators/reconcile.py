"""Bills across months, payers and stores: what changed, who pays, and what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.keys import MARKETPLACE_ENTITY, UNASSIGNED
from ..sources.documents import read_bill_documents
from ..sql import query, text_literal
from .ledger import BILL_ROWS_SQL, MONEY_SQL

_MARKET = text_literal(MARKETPLACE_ENTITY)
#: Where a bill's document is stored; the account and month appear twice.
DOCUMENT_KEY = r"\\A([^/]+)/(\\d\\d\\d\\d-\\d\\d)/\\1_\\2\\.json\\z"


def explain_cost_changes(rows: DataFrame) -> DataFrame:
    """Each service's cost in a month beside its cost in the calendar month before.

    Every monthly total counts once for its own month and once as the
    previous cost of the next, so one aggregation compares all months, gaps
    included, without joining the ledger to itself.
    """
    return query(
        f"""
        WITH totals AS (
            SELECT account_id, billing_period, provider, IF(provider = 'marketplace', {_MARKET}, service) AS service, CAST(sum(cost) AS {MONEY_SQL}) AS cost
            FROM {{rows}} GROUP BY 1, 2, 3, 4),
        months AS (SELECT min(billing_period) AS first, max(billing_period) AS last FROM totals),
        sides AS (
            SELECT account_id, provider, service, explode(array(
                struct(billing_period AS period, CAST(0 AS {MONEY_SQL}) AS previous, cost, 0 AS before, 1 AS now),
                struct(date_format(add_months(to_date(billing_period || '-01'), 1), 'yyyy-MM') AS period, cost AS previous, CAST(0 AS {MONEY_SQL}) AS cost, 1 AS before, 0 AS now))) AS s
            FROM totals),
        compared AS (
            SELECT account_id, s.period AS billing_period, provider, service, CAST(sum(s.previous) AS {MONEY_SQL}) AS previous_cost, CAST(sum(s.cost) AS {MONEY_SQL}) AS cost,
                   max(s.before) AS before, max(s.now) AS now
            FROM sides GROUP BY 1, 2, 3, 4)
        SELECT account_id, billing_period, provider, service, previous_cost, cost, CAST(cost - previous_cost AS {MONEY_SQL}) AS change,
               CASE WHEN before = 0 THEN 'new' WHEN now = 0 THEN 'ended' ELSE 'continued' END AS status
        FROM compared, months WHERE billing_period > first AND billing_period <= last
        """,
        rows=rows,
    )


def _named(column: str) -> str:
    return f"coalesce(nullif(trim({column}), ''), {text_literal(UNASSIGNED)})"


def payer_bills(ledger: DataFrame) -> DataFrame:
    """Monthly charges of each account under each paying account, and a total row for the payer."""
    return query(
        f"""
        SELECT payer_id, billing_period, account_id, grouping(account_id) = 1 AS is_total,
               CAST(sum(IF(market, 0, cost)) AS {MONEY_SQL}) AS first_party_cost, CAST(sum(IF(market, cost, 0)) AS {MONEY_SQL}) AS marketplace_cost,
               CAST(sum(cost) AS {MONEY_SQL}) AS total_cost
        FROM (SELECT {_named("bill_payer_account_id")} AS payer_id, {_named("line_item_usage_account_id")} AS account_id, concat(year, '-', lpad(month, 2, '0')) AS billing_period,
                     coalesce(line_item_unblended_cost, 0) AS cost, coalesce(bill_billing_entity = {_MARKET}, false) AS market FROM {{ledger}})
        GROUP BY GROUPING SETS ((payer_id, billing_period, account_id), (payer_id, billing_period))
        """,
        ledger=ledger,
    )


def share_savings_plan_fees(ledger: DataFrame) -> DataFrame:
    """Each account's part of its payer's savings-plan fees, by the usage that plans covered in the month.

    Accounts lie side by side on a line as long as their covered usage, and an
    account pays the fees between its two ends.  Ends are rounded, not parts,
    so the parts always add up to the fees.  The window sees one row per account.
    """
    return query(
        f"""
        WITH accounts AS (
            SELECT {_named("bill_payer_account_id")} AS payer_id, concat(year, '-', lpad(month, 2, '0')) AS billing_period, {_named("line_item_usage_account_id")} AS account_id,
                   CAST(coalesce(sum(line_item_unblended_cost) FILTER (WHERE line_item_line_item_type = 'SavingsPlanRecurringFee'), 0) AS {MONEY_SQL}) AS booked_fee,
                   CAST(coalesce(sum(line_item_unblended_cost) FILTER (WHERE line_item_line_item_type = 'SavingsPlanCoveredUsage'), 0) AS {MONEY_SQL}) AS covered_cost
            FROM {{ledger}} WHERE line_item_line_item_type IN ('SavingsPlanRecurringFee', 'SavingsPlanCoveredUsage') GROUP BY 1, 2, 3),
        placed AS (
            SELECT *, sum(greatest(covered_cost, 0)) OVER (PARTITION BY payer_id, billing_period ORDER BY account_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS near,
                   sum(greatest(covered_cost, 0)) OVER (PARTITION BY payer_id, billing_period ORDER BY account_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS far,
                   sum(greatest(covered_cost, 0)) OVER payer AS length, CAST(sum(booked_fee) OVER payer AS {MONEY_SQL}) AS fees
            FROM accounts WINDOW payer AS (PARTITION BY payer_id, billing_period)),
        shared AS (
            SELECT *, CAST(CASE WHEN length = 0 THEN booked_fee ELSE {_fees_up_to("far")} - {_fees_up_to("coalesce(near, 0)")} END AS {MONEY_SQL}) AS shared_fee FROM placed)
        SELECT payer_id, billing_period, account_id, booked_fee, covered_cost, shared_fee, CAST(shared_fee - booked_fee AS {MONEY_SQL}) AS change FROM shared
        """,
        ledger=ledger,
    )


def _fees_up_to(point: str) -> str:
    share = f"CAST(fees AS double) * (CAST({point} AS double) / CAST(length AS double))"
    return f"CASE WHEN {point} = length THEN fees ELSE CAST({share} AS {MONEY_SQL}) END"


def reconcile_stored_bills(account_totals: DataFrame, billing_log: DataFrame, bill_json: DataFrame) -> DataFrame:
    """Every bill known to the ledger, the run records or the document store, and the first thing wrong with it.

    The three sides are reduced to one row per bill, stacked and grouped, so
    a bill may be missing anywhere.  A document belongs to the account and
    month in its key, whatever its body says.
    """
    return query(
        f"""
        WITH documents AS (
            SELECT regexp_extract(b.object_key, '{DOCUMENT_KEY}', 1) AS account_id, regexp_extract(b.object_key, '{DOCUMENT_KEY}', 2) AS billing_period, r.total_cost
            FROM {{bill_json}} b LEFT JOIN {{read}} r ON b.object_key = r.object_key
            WHERE b.object_key RLIKE '{DOCUMENT_KEY}'),
        sides AS (
            SELECT account_id, billing_period, total_cost AS ledger_total, false AS recorded, false AS stored, CAST(NULL AS {MONEY_SQL}) AS document_total FROM {{totals}}
            UNION ALL
            SELECT trim(account_num), substring(billing_period, 1, 7), NULL, true, false, NULL FROM {{log}}
            WHERE status = 'SUCCESS' AND billing_period RLIKE '\\\\A\\\\d\\\\d\\\\d\\\\d-\\\\d\\\\d-01\\\\z' AND trim(account_num) <> ''
            UNION ALL
            SELECT account_id, billing_period, NULL, false, true, total_cost FROM documents),
        bills AS (
            SELECT account_id, billing_period, max(ledger_total) AS ledger_total, max(recorded) AS recorded, max(stored) AS stored, max(document_total) AS document_total
            FROM sides GROUP BY account_id, billing_period)
        SELECT *, CASE WHEN NOT recorded AND NOT stored THEN 'not billed'
                       WHEN ledger_total IS NULL THEN 'no ledger rows'
                       WHEN NOT stored THEN 'no document'
                       WHEN document_total IS NULL THEN 'no total'
                       WHEN NOT recorded THEN 'not recorded'
                       WHEN round(ledger_total, 2) <> round(document_total, 2) THEN 'differs'
                       ELSE 'ok' END AS status
        FROM bills
        """,
        totals=account_totals,
        log=billing_log,
        bill_json=bill_json,
        read=read_bill_documents(bill_json).select("object_key", "total_cost"),
    )


# ---------------------------------------------------------------- reference SQL

EXPLAIN_COST_CHANGES_SQL = f"""
WITH t AS (SELECT account_id, billing_period, provider, CASE WHEN provider = 'marketplace' THEN 'AWS Marketplace' ELSE service END AS service, sum(cost) AS cost
           FROM ({BILL_ROWS_SQL}) GROUP BY ALL),
n AS (SELECT * REPLACE (strftime(CAST(billing_period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS billing_period) FROM t)
SELECT coalesce(t.account_id, n.account_id) AS account_id, coalesce(t.billing_period, n.billing_period) AS billing_period,
       coalesce(t.provider, n.provider) AS provider, coalesce(t.service, n.service) AS service,
       CAST(coalesce(n.cost, 0) AS DECIMAL(28,10)) AS previous_cost, CAST(coalesce(t.cost, 0) AS DECIMAL(28,10)) AS cost,
       CAST(coalesce(t.cost, 0) - coalesce(n.cost, 0) AS DECIMAL(28,10)) AS change,
       CASE WHEN n.account_id IS NULL THEN 'new' WHEN t.account_id IS NULL THEN 'ended' ELSE 'continued' END AS status
FROM t FULL JOIN n ON t.account_id = n.account_id AND t.billing_period = n.billing_period AND t.provider = n.provider AND t.service = n.service
WHERE coalesce(t.billing_period, n.billing_period) > (SELECT min(billing_period) FROM t)
  AND coalesce(t.billing_period, n.billing_period) <= (SELECT max(billing_period) FROM t)
"""

PAYER_BILLS_SQL = """
WITH r AS (SELECT coalesce(nullif(trim(bill_payer_account_id, ' '), ''), 'Unassigned') AS payer_id, year || '-' || lpad(month, 2, '0') AS billing_period,
                  coalesce(nullif(trim(line_item_usage_account_id, ' '), ''), 'Unassigned') AS account_id,
                  coalesce(line_item_unblended_cost, 0) AS cost, coalesce(bill_billing_entity = 'AWS Marketplace', false) AS market FROM cost_ledger),
a AS (SELECT payer_id, billing_period, account_id, false AS is_total, coalesce(sum(cost) FILTER (WHERE NOT market), 0) AS first_party_cost,
             coalesce(sum(cost) FILTER (WHERE market), 0) AS marketplace_cost, sum(cost) AS total_cost FROM r GROUP BY ALL)
SELECT payer_id, billing_period, account_id, is_total, CAST(first_party_cost AS DECIMAL(28,10)) AS first_party_cost,
       CAST(marketplace_cost AS DECIMAL(28,10)) AS marketplace_cost, CAST(total_cost AS DECIMAL(28,10)) AS total_cost FROM a
UNION ALL
SELECT payer_id, billing_period, NULL, true, CAST(sum(first_party_cost) AS DECIMAL(28,10)), CAST(sum(marketplace_cost) AS DECIMAL(28,10)), CAST(sum(total_cost) AS DECIMAL(28,10))
FROM a GROUP BY payer_id, billing_period
"""
