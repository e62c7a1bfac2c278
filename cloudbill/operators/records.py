"""Run records: who is billed for a month, who is pending, who has no data.

The records of earlier runs are the billing log (one row per attempt) and
the summaries and failures this library stores.  All checks compare trimmed
account ids and the 'YYYY-MM-01' record period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import is_marketplace, period_of, period_predicate, trimmed_account
from ..functions.locations import is_blank_location

NO_DATA = "No data found for the account"


def record_period(period: str) -> str:
    return f"{period}-01"


def listed_accounts(worklist: DataFrame) -> DataFrame:
    """Distinct trimmed worklist accounts with the smallest payer listed for each."""
    return (
        worklist.select(trimmed_account("account_id").alias("account_id"), "bill_payer_account_id")
        .groupBy("account_id")
        .agg(F.min("bill_payer_account_id").alias("bill_payer_account_id"))
    )


def billed_accounts(billing_log: DataFrame, period: str) -> DataFrame:
    """Accounts with a SUCCESS record (exact case) for the period."""
    return (
        billing_log.where((F.col("status") == "SUCCESS") & (F.col("billing_period") == record_period(period)))
        .select(trimmed_account("account_num").alias("account_id"))
        .distinct()
    )


def pending_accounts(worklist: DataFrame, billing_log: DataFrame, period: str, stored: DataFrame | None = None) -> DataFrame:
    """Worklist accounts with no successful bill recorded for the period.

    ``stored`` adds the summaries this library recorded (account_num,
    billing_period) as successes.
    """
    done = billed_accounts(billing_log, period)
    if stored is not None:
        done = done.unionByName(
            stored.where(F.col("billing_period") == record_period(period)).select(
                trimmed_account("account_num").alias("account_id")
            )
        )
    return listed_accounts(worklist).join(done, "account_id", "left_anti")


def accounts_with_rows(ledger: DataFrame, period: str) -> DataFrame:
    """Distinct trimmed accounts with ledger rows in the period (by year and unpadded month)."""
    return (
        ledger.where(period_predicate([period]))
        .select(trimmed_account().alias("account_id"))
        .where(F.col("account_id").isNotNull() & (F.col("account_id") != ""))
        .distinct()
    )


def accounts_without_data(accounts: DataFrame, ledger: DataFrame, period: str) -> DataFrame:
    """Requested accounts with no ledger rows in the period, each with the fixed failure reason."""
    return accounts.select("account_id").distinct().join(accounts_with_rows(ledger, period), "account_id", "left_anti").select(
        F.col("account_id").alias("account_num"),
        F.lit(record_period(period)).alias("billing_period"),
        F.lit(NO_DATA).alias("remarks"),
    )


def billing_run_status(billing_log: DataFrame) -> DataFrame:
    """Latest recorded outcome of each (account, period): SUCCESS if any attempt succeeded."""
    success = F.col("status") == "SUCCESS"
    return (
        billing_log.withColumn("account_num", trimmed_account("account_num"))
        .groupBy("account_num", "billing_period")
        .agg(
            F.max(success.cast("int")).alias("_ok"),
            F.max_by(F.col("status"), F.struct("recorded_at", "log_id")).alias("_latest"),
            F.count("*").alias("attempts"),
            F.max("recorded_at").alias("last_recorded"),
            F.max(F.when(success, F.col("json_path"))).alias("json_path"),
        )
        .select(
            "account_num",
            "billing_period",
            F.when(F.col("_ok") == 1, F.lit("SUCCESS")).otherwise(F.col("_latest")).alias("status"),
            "attempts",
            "last_recorded",
            "json_path",
        )
    )


def ledger_quality_report(ledger: DataFrame) -> DataFrame:
    """Per period, counts of ledger rows that affect billing.

    Repeats are rows beyond the first of groups equal in every column.  They
    are counted by grouping on the period and a 96-bit fingerprint of the
    whole row (xxhash64 and Murmur3 together), so the shuffle carries a few
    bytes per row instead of the row, combines map-side and spreads hot
    accounts over many keys; two different rows share a fingerprint with a
    probability near n^2 / 2^97, negligible even for 10^12 rows.
    """
    cols = ledger.columns
    period = period_of()
    acct = F.col("line_item_usage_account_id")
    trimmed = trimmed_account()
    first_day = F.to_timestamp_ntz(F.concat(period, F.lit("-01 00:00:00")))
    per_row = ledger.select(
        period.alias("billing_period"),
        F.lit(1).alias("rows"),
        (F.col("line_item_usage_start_date") < first_day).cast("int").alias("late_rows"),
        (acct.isNotNull() & (acct != trimmed)).cast("int").alias("untrimmed_accounts"),
        (trimmed.isNull() | (trimmed == "")).cast("int").alias("missing_accounts"),
        (~is_marketplace() & F.col("product_servicename").isNull()).cast("int").alias("null_service"),
        (~is_marketplace() & (F.col("product_servicename") == "")).cast("int").alias("empty_service"),
        F.col("line_item_blended_cost").isNull().cast("int").alias("null_cost"),
        is_blank_location().cast("int").alias("blank_location"),
    )
    counts = per_row.groupBy("billing_period").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in per_row.columns if c != "billing_period"]
    )
    # hashes skip nulls, so a row's null columns are part of its fingerprint
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in cols]).alias("_nulls")
    fingerprint = [F.xxhash64(*[F.col(c) for c in cols]).alias("_h1"), F.hash(*[F.col(c) for c in cols]).alias("_h2"), nulls]
    repeats = (
        ledger.groupBy(F.col("year"), F.col("month"), *fingerprint)
        .agg(F.count("*").alias("_c"))
        .groupBy(period_of().alias("billing_period"))
        .agg(F.sum(F.col("_c") - 1).cast("long").alias("repeated_rows"))
    )
    out = counts.join(repeats, "billing_period", "left")
    return out.select(
        "billing_period",
        "rows",
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        "late_rows",
        "untrimmed_accounts",
        "missing_accounts",
        "null_service",
        "empty_service",
        "null_cost",
        "blank_location",
    )



# ---------------------------------------------------------------- reference SQL
# The jobs' default period: the latest record period of the billing log for
# pending accounts, the latest ledger month for accounts without data.

PENDING_ACCOUNTS_SQL = """
WITH p AS (SELECT max(billing_period) AS rec FROM billing_log),
w AS (SELECT trim(account_id, ' ') AS account_id, min(bill_payer_account_id) AS bill_payer_account_id
      FROM account_worklist GROUP BY trim(account_id, ' '))
SELECT w.* FROM w
WHERE account_id NOT IN (
  SELECT trim(account_num, ' ') FROM billing_log, p WHERE status = 'SUCCESS' AND billing_period = p.rec)
"""

ACCOUNTS_WITHOUT_DATA_SQL = """
WITH p AS (SELECT max(year || '-' || lpad(month, 2, '0')) AS period FROM cost_ledger)
SELECT DISTINCT trim(account_id, ' ') AS account_num, p.period || '-01' AS billing_period,
       'No data found for the account' AS remarks
FROM account_worklist, p
WHERE trim(account_id, ' ') NOT IN (
  SELECT trim(line_item_usage_account_id, ' ') FROM cost_ledger, p
  WHERE year || '-' || lpad(month, 2, '0') = p.period AND line_item_usage_account_id IS NOT NULL)
"""

BILLING_RUN_STATUS_SQL = """
WITH l AS (SELECT *, trim(account_num, ' ') AS acct,
                  row_number() OVER (PARTITION BY trim(account_num, ' '), billing_period ORDER BY recorded_at DESC, log_id DESC) AS rn
           FROM billing_log)
SELECT acct AS account_num, billing_period,
       CASE WHEN bool_or(status = 'SUCCESS') THEN 'SUCCESS' ELSE max(status) FILTER (WHERE rn = 1) END AS status,
       count(*) AS attempts, max(recorded_at) AS last_recorded,
       max(json_path) FILTER (WHERE status = 'SUCCESS') AS json_path
FROM l GROUP BY acct, billing_period
"""

LEDGER_QUALITY_REPORT_SQL = """
WITH base AS (SELECT *, year || '-' || lpad(month, 2, '0') AS billing_period FROM cost_ledger),
counts AS (
  SELECT billing_period, count(*) AS rows,
         count(*) FILTER (WHERE line_item_usage_start_date < CAST(billing_period || '-01' AS TIMESTAMP)) AS late_rows,
         count(*) FILTER (WHERE line_item_usage_account_id <> trim(line_item_usage_account_id, ' ')) AS untrimmed_accounts,
         count(*) FILTER (WHERE line_item_usage_account_id IS NULL OR trim(line_item_usage_account_id, ' ') = '') AS missing_accounts,
         count(*) FILTER (WHERE coalesce(bill_billing_entity, '') <> 'AWS Marketplace' AND product_servicename IS NULL) AS null_service,
         count(*) FILTER (WHERE coalesce(bill_billing_entity, '') <> 'AWS Marketplace' AND product_servicename = '') AS empty_service,
         count(*) FILTER (WHERE line_item_blended_cost IS NULL) AS null_cost,
         count(*) FILTER (WHERE regexp_matches(product_location, '^\\s*$')) AS blank_location
  FROM base GROUP BY billing_period),
groups AS (SELECT *, count(*) AS c FROM base GROUP BY ALL),
rep AS (SELECT billing_period, sum(c - 1) AS repeated_rows FROM groups GROUP BY billing_period)
SELECT counts.billing_period, rows, CAST(coalesce(repeated_rows, 0) AS BIGINT) AS repeated_rows, late_rows,
       untrimmed_accounts, missing_accounts, null_service, empty_service, null_cost, blank_location
FROM counts LEFT JOIN rep USING (billing_period)
"""
