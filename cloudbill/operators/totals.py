"""Per-bill totals, inventories and the savings sections.

Every function accepts bill rows (``ledger.bill_rows``) or their
pre-aggregated form (``ledger.reduce_rows``): costs and usage are summed and
row counts are sums of ``n``, so both give the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import FIRST_PARTY_PROVIDER, MARKETPLACE_PROVIDER
from ..functions.locations import is_blank_location
from ..functions.periods import is_month_boundary, period_label, span_label
from ..schema import MONEY
from ..sql import names, query, text_literal
from .ledger import BILL_KEY, BILL_ROWS_SQL, money_sum, money_sum_sql

def _aws() -> F.Column:
    return F.col("provider") == "aws"


def _mkt() -> F.Column:
    return F.col("provider") == "marketplace"


def _csum(cond: F.Column, c: str = "cost") -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast(MONEY)


def account_totals(rows: DataFrame) -> DataFrame:
    """Total cost of each bill, marketplace included."""
    key = names(BILL_KEY)
    return query(f"SELECT {key}, {money_sum_sql('cost')} AS total_cost FROM {{rows}} GROUP BY {key}", rows=rows)


def provider_totals(rows: DataFrame) -> DataFrame:
    """The bill summary entries: marketplace first when present, first party always."""
    key = names(BILL_KEY)
    money = MONEY.simpleString()
    return query(
        f"""
        WITH b AS (
          SELECT {key},
                 CAST(coalesce(sum(CASE WHEN provider = 'marketplace' THEN cost END), 0) AS {money}) AS mkt,
                 CAST(coalesce(sum(CASE WHEN provider = 'aws' THEN cost END), 0) AS {money}) AS aws,
                 max(CAST(provider = 'marketplace' AS INT)) AS has_mkt
          FROM {{rows}} GROUP BY {key})
        SELECT {key}, 1 AS position, {text_literal(MARKETPLACE_PROVIDER)} AS service_provider, mkt AS service_total
        FROM b WHERE has_mkt = 1
        UNION ALL
        SELECT {key}, has_mkt + 1 AS position, {text_literal(FIRST_PARTY_PROVIDER)} AS service_provider, aws AS service_total
        FROM b
        """,
        rows=rows,
    )


def service_totals(rows: DataFrame) -> DataFrame:
    """First-party cost and row count per service, every line-item type included."""
    key = names([*BILL_KEY, "service"])
    return query(
        f"SELECT {key}, {money_sum_sql('cost')} AS service_total, sum(n) AS rows FROM {{rows}} "
        f"WHERE provider = 'aws' GROUP BY {key}",
        rows=rows,
    )


def bill_inventory(rows: DataFrame) -> DataFrame:
    """Rows, billing entities, line-item types and first-party services of each bill."""

    def sorted_set(c: F.Column) -> F.Column:
        return F.array_sort(F.collect_set(c))

    return (
        rows.groupBy(*BILL_KEY)
        .agg(
            F.sum("n").alias("rows"),
            sorted_set(F.col("bill_billing_entity")).alias("entities"),
            sorted_set(F.col("line_item_line_item_type")).alias("line_item_types"),
            sorted_set(F.when(_aws(), F.col("product_servicename"))).alias("services"),
        )
        .withColumn("service_count", F.size("services"))
    )


def blank_location_counts(rows: DataFrame) -> DataFrame:
    """Rows per first-party service whose location is '' or white space; NULL does not count."""
    return (
        rows.where(_aws())
        .groupBy(*BILL_KEY, "service")
        .agg(F.coalesce(F.sum(F.when(is_blank_location(), F.col("n"))), F.lit(0)).cast("long").alias("blank_rows"))
    )


def observed_period(rows: DataFrame) -> DataFrame:
    """Usage span of each bill: first start, last end that is not a month boundary, and its label.

    Needs ledger rows with timestamps (not the pre-aggregated form).
    """
    end = F.col("line_item_usage_end_date")
    spans = rows.groupBy(*BILL_KEY).agg(
        F.min("line_item_usage_start_date").alias("first_start"),
        F.max(F.when(~is_month_boundary(end), end)).alias("last_end"),
    )
    label = F.when(
        F.col("last_end").isNotNull() & F.col("first_start").isNotNull(), span_label(F.col("first_start"), F.col("last_end"))
    ).otherwise(period_label("billing_period"))
    return spans.withColumn("label", label)


def savings_plan_discounts(rows: DataFrame) -> DataFrame:
    """Covered usage per product code and the bill's total, as the savings memo.

    Covered rows stay in their services too; nothing is subtracted.
    """
    covered = rows.where(F.col("line_item_line_item_type") == "SavingsPlanCoveredUsage")
    sets = covered.groupingSets(
        [[*BILL_KEY, "line_item_product_code"], BILL_KEY], *BILL_KEY, "line_item_product_code"
    ).agg(
        money_sum("cost").alias("cost"),
        money_sum("usage").alias("usage"),
        F.grouping("line_item_product_code").alias("_g"),
    )
    return sets.select(
        *BILL_KEY,
        F.col("line_item_product_code").alias("product_code"),
        (F.col("_g") == 1).alias("is_total"),
        "cost",
        "usage",
    )


def savings_plan_fees(rows: DataFrame) -> DataFrame:
    """Savings-plan recurring fees per description and location, under region 'Any'."""
    fees = rows.where(F.col("line_item_line_item_type") == "SavingsPlanRecurringFee")
    return (
        fees.groupBy(
            *BILL_KEY,
            F.col("line_item_line_item_description").alias("description"),
            F.col("product_location").alias("location"),
        )
        .agg(money_sum("cost").alias("cost"), money_sum("usage").alias("usage"))
        .select(
            *BILL_KEY,
            "description",
            "location",
            F.lit("Any").alias("region"),
            F.lit("Compute Savings Plan").alias("pattern"),
            "cost",
            "usage",
        )
    )


def approx_bill_inventory(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Row count and mergeable HLL sketch estimates of distinct usage types, descriptions and resources.

    The sketches keep exact coupon lists while a bill has few distinct
    values, so small counts come out exact, and switch to HLL registers
    beyond that; with ``lg_config_k`` 14 the relative error is below one
    percent while a sketch stays a few kilobytes, however large the account.
    """

    def estimate(c: str) -> F.Column:
        # sketches leave out empty text, which is a value like any other
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)) + F.coalesce(F.max((F.col(c) == "").cast("long")), F.lit(0))

    return rows.groupBy(*BILL_KEY).agg(
        F.sum("n").alias("rows"),
        estimate("line_item_usage_type").alias("usage_types"),
        estimate("line_item_line_item_description").alias("descriptions"),
        estimate("identity_line_item_id").alias("line_item_ids"),
    )


# ---------------------------------------------------------------- reference SQL

ACCOUNT_TOTALS_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, CAST(sum(cost) AS DECIMAL(28,10)) AS total_cost
FROM r GROUP BY account_id, billing_period
"""

PROVIDER_TOTALS_SQL = f"""
WITH r AS ({BILL_ROWS_SQL}),
b AS (
  SELECT account_id, billing_period,
         sum(CASE WHEN provider = 'marketplace' THEN cost ELSE 0 END) AS mkt,
         sum(CASE WHEN provider = 'aws' THEN cost ELSE 0 END) AS aws,
         max(CASE WHEN provider = 'marketplace' THEN 1 ELSE 0 END) AS has_mkt
  FROM r GROUP BY account_id, billing_period)
SELECT account_id, billing_period, 1 AS position, 'Amazon Web Services,Inc. - Marketplace' AS service_provider,
       CAST(mkt AS DECIMAL(28,10)) AS service_total
FROM b WHERE has_mkt = 1
UNION ALL
SELECT account_id, billing_period, has_mkt + 1, 'Amazon Web Services India Private Limited', CAST(aws AS DECIMAL(28,10))
FROM b
"""

SERVICE_TOTALS_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, service, CAST(sum(cost) AS DECIMAL(28,10)) AS service_total, count(*) AS rows
FROM r WHERE provider = 'aws' GROUP BY account_id, billing_period, service
"""

BILL_INVENTORY_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, count(*) AS rows,
       coalesce(list_sort(array_agg(DISTINCT bill_billing_entity) FILTER (WHERE bill_billing_entity IS NOT NULL)), []) AS entities,
       coalesce(list_sort(array_agg(DISTINCT line_item_line_item_type) FILTER (WHERE line_item_line_item_type IS NOT NULL)), []) AS line_item_types,
       coalesce(list_sort(array_agg(DISTINCT product_servicename) FILTER (WHERE provider = 'aws' AND product_servicename IS NOT NULL)), []) AS services,
       CAST(len(coalesce(list_sort(array_agg(DISTINCT product_servicename) FILTER (WHERE provider = 'aws' AND product_servicename IS NOT NULL)), [])) AS INTEGER) AS service_count
FROM r GROUP BY account_id, billing_period
"""

BLANK_LOCATION_COUNTS_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, service,
       count(*) FILTER (WHERE regexp_matches(product_location, '^\\s*$')) AS blank_rows
FROM r WHERE provider = 'aws' GROUP BY account_id, billing_period, service
"""

OBSERVED_PERIOD_SQL = f"""
WITH r AS ({BILL_ROWS_SQL}),
s AS (
  SELECT account_id, billing_period, min(line_item_usage_start_date) AS first_start,
         max(line_item_usage_end_date) FILTER (
           WHERE NOT (day(line_item_usage_end_date) = 1 AND line_item_usage_end_date = date_trunc('day', line_item_usage_end_date))
         ) AS last_end
  FROM r GROUP BY account_id, billing_period)
SELECT account_id, billing_period, first_start, last_end,
       CASE WHEN last_end IS NOT NULL AND first_start IS NOT NULL
            THEN strftime(first_start, '%b %d') || ' - ' || strftime(last_end, '%b %d, %Y')
            ELSE strftime(CAST(billing_period || '-01' AS DATE), '%b %d') || ' - '
                 || strftime(last_day(CAST(billing_period || '-01' AS DATE)), '%b %d, %Y') END AS label
FROM s
"""

SAVINGS_PLAN_DISCOUNTS_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, line_item_product_code AS product_code,
       grouping(line_item_product_code) = 1 AS is_total,
       CAST(sum(cost) AS DECIMAL(28,10)) AS cost, CAST(sum(usage) AS DECIMAL(28,10)) AS usage
FROM r WHERE line_item_line_item_type = 'SavingsPlanCoveredUsage'
GROUP BY GROUPING SETS ((account_id, billing_period, line_item_product_code), (account_id, billing_period))
"""

SAVINGS_PLAN_FEES_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, line_item_line_item_description AS description, product_location AS location,
       'Any' AS region, 'Compute Savings Plan' AS pattern,
       CAST(sum(cost) AS DECIMAL(28,10)) AS cost, CAST(sum(usage) AS DECIMAL(28,10)) AS usage
FROM r WHERE line_item_line_item_type = 'SavingsPlanRecurringFee'
GROUP BY account_id, billing_period, line_item_line_item_description, product_location
"""

STREAMING_ACCOUNT_TOTALS_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, CAST(sum(cost) AS DECIMAL(28,10)) AS total_cost, count(*) AS rows
FROM r GROUP BY account_id, billing_period
"""

STREAMING_SERVICE_TOTALS_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, service, CAST(sum(cost) AS DECIMAL(28,10)) AS service_total
FROM r WHERE provider = 'aws' GROUP BY account_id, billing_period, service
"""

STREAMING_UNCLAIMED_ROWS_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, count(*) AS unclaimed_rows, CAST(sum(cost) AS DECIMAL(28,10)) AS unclaimed_cost
FROM r WHERE provider = 'aws' AND product_servicename IS NULL GROUP BY account_id, billing_period
"""

APPROX_BILL_INVENTORY_EXACT_SQL = f"""
WITH r AS ({BILL_ROWS_SQL})
SELECT account_id, billing_period, count(*) AS rows, count(DISTINCT line_item_usage_type) AS usage_types,
       count(DISTINCT line_item_line_item_description) AS descriptions, count(DISTINCT identity_line_item_id) AS line_item_ids
FROM r GROUP BY account_id, billing_period
"""
