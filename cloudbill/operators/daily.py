"""Costs by the day of usage, and days that cost far more than the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.keys import MARKETPLACE_ENTITY
from ..sql import names, query, text_literal
from .ledger import BILL_KEY, BILL_ROWS_SQL, MONEY_SQL


def daily_costs(rows: DataFrame) -> DataFrame:
    """Cost of each bill's services on every day that a charge covers.

    A charge is spread equally over its days; what doesn't divide goes to the
    first.  Charges of equal span are added up before they are spread, so the
    number of rows grows with spans and days, not with charges times days.
    """
    key = f"{names(BILL_KEY)}, provider, service"
    return query(
        f"""
        WITH charges AS (
            SELECT {names(BILL_KEY)}, provider, IF(provider = 'marketplace', {text_literal(MARKETPLACE_ENTITY)}, service) AS service, cost,
                   CAST(line_item_usage_start_date AS date) AS first_day,
                   CASE WHEN line_item_usage_end_date > line_item_usage_start_date
                        THEN datediff(CAST(line_item_usage_end_date - INTERVAL '0.000001' SECOND AS date), CAST(line_item_usage_start_date AS date)) + 1
                        ELSE 1 END AS days
            FROM {{rows}}),
        divided AS (SELECT *, cost % (days * 0.0000000001) AS rest FROM charges),
        spans AS (
            SELECT {key}, first_day, days, CAST(sum(CAST((cost - rest) / days AS {MONEY_SQL})) AS {MONEY_SQL}) AS part, CAST(sum(rest) AS {MONEY_SQL}) AS rest
            FROM divided GROUP BY {key}, first_day, days)
        SELECT {names(BILL_KEY)}, date_add(first_day, i) AS usage_date, provider, service, CAST(sum(part + IF(i = 0, rest, 0)) AS {MONEY_SQL}) AS cost
        FROM (SELECT *, explode(sequence(0, days - 1)) AS i FROM spans) GROUP BY {names(BILL_KEY)}, date_add(first_day, i), provider, service
        """,
        rows=rows,
    )


def unusual_cost_days(daily: DataFrame, days: int = 28, factor: int = 3) -> DataFrame:
    """Days on which an account spent more than ``factor`` times its daily average of the ``days`` calendar days before.

    Beside each stands the service that rose most above its own average.
    Windows see one row per account, day and service.
    """

    def before(keys: str) -> str:
        window = f"PARTITION BY {keys} ORDER BY unix_date(usage_date) RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
        return f"CAST(coalesce(sum(cost) OVER ({window}), 0) AS {MONEY_SQL})"

    cost = f"CAST(sum(cost) AS {MONEY_SQL}) AS cost"  # wider sums would lose their last places when multiplied
    return query(
        f"""
        WITH services AS (
            SELECT account_id, usage_date, provider, service, {cost} FROM {{daily}} WHERE usage_date IS NOT NULL GROUP BY 1, 2, 3, 4),
        rises AS (SELECT *, {days} * cost - {before('account_id, provider, service')} AS rise FROM services),
        days AS (
            SELECT account_id, usage_date, {cost}, min_by(struct(provider, service, cost), struct(-rise, provider, service)) AS top
            FROM rises GROUP BY account_id, usage_date),
        judged AS (
            SELECT *, {before('account_id')} AS previous_cost, min(usage_date) OVER (PARTITION BY account_id) AS first_day FROM days)
        SELECT account_id, usage_date, cost, previous_cost, top.provider, top.service, top.cost AS service_cost
        FROM judged WHERE cost > 0 AND {days} * cost > {factor} * previous_cost AND datediff(usage_date, first_day) >= {days}
        """,
        daily=daily,
    )


# ---------------------------------------------------------------- reference SQL
# Costs are whole numbers of the tenth decimal here, so that division is exact.

DAILY_COSTS_SQL = f"""
WITH r AS (SELECT account_id, billing_period, provider, CASE WHEN provider = 'marketplace' THEN 'AWS Marketplace' ELSE service END AS service,
                  CAST(replace(CAST(CAST(cost AS DECIMAL(28,10)) AS VARCHAR), '.', '') AS HUGEINT) AS units, CAST(line_item_usage_start_date AS DATE) AS first_day,
                  CASE WHEN line_item_usage_end_date > line_item_usage_start_date
                       THEN CAST(line_item_usage_end_date - INTERVAL 1 MICROSECOND AS DATE) ELSE CAST(line_item_usage_start_date AS DATE) END AS last_day
           FROM ({BILL_ROWS_SQL})),
n AS (SELECT *, coalesce(last_day - first_day + 1, 1) AS days FROM r),
p AS (SELECT *, sign(units) * (abs(units) // days) AS part, unnest(range(days)) AS i FROM n)
SELECT account_id, billing_period, CAST(first_day + CAST(i AS INTEGER) AS DATE) AS usage_date, provider, service,
       CAST(CAST(sum(CAST(CASE WHEN i = 0 THEN units - part * (days - 1) ELSE part END AS DECIMAL(28,0))) AS DECIMAL(28,0)) * CAST('0.0000000001' AS DECIMAL(10,10)) AS DECIMAL(28,10)) AS cost
FROM p GROUP BY ALL
"""

UNUSUAL_COST_DAYS_SQL = f"""
WITH s AS (SELECT account_id, usage_date, provider, service, sum(cost) AS cost FROM ({DAILY_COSTS_SQL}) WHERE usage_date IS NOT NULL GROUP BY ALL),
d AS (SELECT account_id, usage_date, sum(cost) AS cost FROM s GROUP BY ALL),
f AS (SELECT account_id, min(usage_date) AS first_day FROM d GROUP BY ALL),
j AS (SELECT d.account_id, d.usage_date, any_value(d.cost) AS cost, coalesce(sum(e.cost), 0) AS previous_cost
      FROM d JOIN f USING (account_id) LEFT JOIN d e ON e.account_id = d.account_id AND e.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1
      WHERE d.usage_date - f.first_day >= 28 GROUP BY ALL HAVING any_value(d.cost) > 0 AND 28 * any_value(d.cost) > 3 * coalesce(sum(e.cost), 0)),
t AS (SELECT s.account_id, s.usage_date, s.provider, s.service, any_value(s.cost) AS cost, 28 * any_value(s.cost) - coalesce(sum(e.cost), 0) AS rise
      FROM s JOIN j USING (account_id, usage_date) LEFT JOIN s e ON e.account_id = s.account_id AND e.provider = s.provider AND e.service = s.service
                                                                AND e.usage_date BETWEEN s.usage_date - 28 AND s.usage_date - 1 GROUP BY ALL)
SELECT j.account_id, j.usage_date, CAST(j.cost AS DECIMAL(28,10)) AS cost, CAST(j.previous_cost AS DECIMAL(28,10)) AS previous_cost,
       t.provider, t.service, CAST(t.cost AS DECIMAL(28,10)) AS service_cost
FROM j JOIN t USING (account_id, usage_date)
QUALIFY row_number() OVER (PARTITION BY account_id, usage_date ORDER BY t.rise DESC, t.provider, t.service) = 1
"""
