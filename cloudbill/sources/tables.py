"""Reading billing tables with declared schemas.

A table is named by a folder (or file) path.  Its stored schema is read from
the Parquet footers only and checked against the declaration before any row
is scanned; then the declared columns are selected, so column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.keys import period_of, period_predicate, trimmed_account
from ..sql import ident


def table_path(root: str, name: str) -> str:
    """Path of a named table under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, declared: T.StructType, what: str) -> DataFrame:
    """Read a Parquet table, checking and selecting the declared columns."""
    raw = spark.read.parquet(path)
    S.check_columns(raw.schema, declared, what)
    stored = {f.name: f.dataType for f in raw.schema.fields}
    cols = [
        ident(f.name) if stored[f.name] == f.dataType else f"CAST({ident(f.name)} AS {f.dataType.simpleString()}) AS {ident(f.name)}"
        for f in declared.fields
    ]
    return raw.selectExpr(*cols)


def _keep_accounts(df: DataFrame, accounts) -> DataFrame:
    if accounts is None:
        return df
    if isinstance(accounts, DataFrame):
        chosen = accounts.select(trimmed_account(accounts.columns[0]).alias("line_item_usage_account_id"))
        return df.join(chosen.distinct(), "line_item_usage_account_id", "left_semi")
    return df.where(F.col("line_item_usage_account_id").isin([a.strip() for a in accounts]))


def scan_billing_group(
    spark: SparkSession,
    path: str,
    periods: Iterable[str] | None = None,
    accounts: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Billing-group ledger rows of the chosen periods and accounts.

    Periods are 'YYYY-MM'; the filter is stated on the stored ``year`` and
    unpadded ``month`` columns so that it prunes partitions and row groups.
    Accounts are compared after trimming; rows without an account are left
    out.  Adds ``billing_period``.
    """
    df = read_declared(spark, path, S.BILLING_GROUP_SCHEMA, "billing-group ledger")
    if periods is not None:
        df = df.where(period_predicate(list(periods)))
    df = df.withColumn("line_item_usage_account_id", trimmed_account()).where(
        F.col("line_item_usage_account_id").isNotNull()
    )
    df = _keep_accounts(df, accounts)
    return df.withColumn("billing_period", period_of())


def scan_standard_report(
    spark: SparkSession,
    path: str,
    periods: Iterable[str] | None = None,
    accounts: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Standard-report ledger rows, with the two columns it lacks as NULL strings."""
    df = read_declared(spark, path, S.STANDARD_SCHEMA, "standard ledger")
    if periods is not None:
        df = df.where(F.col("billing_period").isin(sorted(set(periods))))
    df = df.withColumn("line_item_usage_account_id", trimmed_account()).where(
        F.col("line_item_usage_account_id").isNotNull()
    )
    df = _keep_accounts(df, accounts)
    for name in S.STANDARD_MISSING:
        df = df.withColumn(name, F.lit(None).cast("string"))
    return df


def scan_region_map(spark: SparkSession, path: str) -> DataFrame:
    """The region dimension with exactly one location per code (the greatest)."""
    df = read_declared(spark, path, S.REGION_MAP_SCHEMA, "region map")
    return df.where(F.col("regioncode").isNotNull()).groupBy("regioncode").agg(F.max("location").alias("location"))


def read_worklist(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.WORKLIST_SCHEMA, "account worklist")


def read_billing_log(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.BILLING_LOG_SCHEMA, "billing log")


def read_bill_json(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.BILL_JSON_SCHEMA, "stored bill documents")
