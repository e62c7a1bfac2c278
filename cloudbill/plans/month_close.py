"""The month close: bill every pending worklist account for one month.

One run, for period P:

1. Pending accounts: distinct trimmed worklist accounts without a SUCCESS
   record for P (billing log or stored summaries).  They are checkpointed,
   so the later appends cannot change the set while the run uses it.
   A repeated listing counts once; unlisted accounts are never billed.
2. The ledger is scanned for P only (period pruning) and semi-joined to the
   pending accounts; rows are pre-aggregated once and checkpointed, with
   the line items, for the documents, statements and summaries.
3. Bill documents and their text statements are published together, at
   their fixed paths, by one atomic file write.
4. Summaries are appended after the files exist; pending accounts without
   ledger rows, or with amounts that no bill can state, get a failure record
   with the reason instead.  Both appends skip records already stored, so a
   rerun adds nothing and never rewrites finished bills, because finished
   bills are no longer pending.

Accounts are billed independently: one account's rows never change another
account's bill or outcome.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import period_start, trimmed_account
from ..functions.paths import artifact_path
from ..functions.periods import next_month_day
from ..operators.ledger import bill_rows
from ..operators.records import NO_DATA, record_period
from ..sinks.files import publish_files
from ..sinks.records import RecordStore
from ..sources.documents import parse_bill_bodies
from ..sources.tables import scan_billing_group
from .documents import bill_documents, bill_summaries, billable_set
from .statements import render_statements

STATEMENT_EXT = "txt"
STATEMENT_DAY = 5


@dataclass
class MonthCloseResult:
    """What one month close did; every frame is stable after the run."""

    period: str
    already_billed: DataFrame  # account_num: had a SUCCESS record before the run
    outcomes: DataFrame  # account_num, billing_period, outcome, remarks, json_path (pending accounts)
    summaries: DataFrame  # summary rows appended by this run
    failures: DataFrame  # failure rows appended by this run


def statement_path(key: F.Column) -> F.Column:
    return F.regexp_replace(key, r"\.json$", "." + STATEMENT_EXT)


def _record_periods(periods: list[str]) -> F.Column:
    return F.explode(F.array(*[F.lit(record_period(p)) for p in periods]))


def run_month_closes(
    spark: SparkSession,
    ledger_path: str,
    region_map: DataFrame,
    worklist: DataFrame,
    billing_log: DataFrame,
    periods: list[str],
    store: RecordStore,
    printed_on: _dt.date | None = None,
) -> list[MonthCloseResult]:
    """Month closes for ``periods``, oldest first (see the module doc for the steps of one month).

    Months never share a bill, and an account is pending for a month only by
    the records of that month, so the pending bills of every month are
    found and built in one pass over the ledger.  Publication and records
    then go month by month in order: a month's files are published and its
    summaries and failures stored before the next month starts, so an
    interrupted run resumes where it stopped without billing twice.
    """
    periods = sorted(set(periods))
    recs = [record_period(p) for p in periods]
    listed = worklist.select(trimmed_account("account_id").alias("account_id")).distinct()
    grid = listed.select("account_id", _record_periods(periods).alias("record_period"))
    stored = store.summaries(spark).select(
        trimmed_account("account_num").alias("account_id"), F.col("billing_period").alias("record_period")
    )
    logged = billing_log.where((F.col("status") == "SUCCESS") & F.col("billing_period").isin(recs)).select(
        trimmed_account("account_num").alias("account_id"), F.col("billing_period").alias("record_period")
    )
    done = logged.unionByName(stored).distinct().withColumn("_done", F.lit(True))
    # One checkpoint holds every (account, month) of the run with whether it
    # was already billed, so both sets come from the same stored snapshot.
    marked = (
        grid.join(done, ["account_id", "record_period"], "left")
        .select("account_id", "record_period", F.coalesce(F.col("_done"), F.lit(False)).alias("_done"))
        .checkpoint(eager=True)
    )
    already = marked.where(F.col("_done")).drop("_done")
    pending = marked.where(~F.col("_done")).drop("_done")

    wanted = pending.select("account_id", F.substring("record_period", 1, 7).alias("billing_period"))
    ledger = scan_billing_group(spark, ledger_path, periods=periods, accounts=pending.select("account_id").distinct())
    ledger = ledger.join(
        wanted.withColumnRenamed("account_id", "line_item_usage_account_id"),
        ["line_item_usage_account_id", "billing_period"],
        "semi",
    )
    bills, faults = billable_set(bill_rows(ledger), region_map)
    bills.materialize()
    docs = bill_documents(bills).checkpoint(eager=True)
    summaries_all = bill_summaries(bills, statement_ext=STATEMENT_EXT).checkpoint(eager=True)
    billed = docs.select("account_id", period_start("billing_period").alias("record_period"))
    reasons = faults.select("account_id", period_start("billing_period").alias("record_period"), F.col("remarks").alias("fault"))

    results = []
    for period, rec in zip(periods, recs):
        printed = printed_on or next_month_day(period, STATEMENT_DAY)
        month_docs = docs.where(F.col("billing_period") == period)
        statements = render_statements(parse_bill_bodies(month_docs), printed)
        files = month_docs.select(F.col("json_path").alias("path"), F.col("body").alias("content")).unionByName(
            statements.select(statement_path(F.col("object_key")).alias("path"), F.col("text").alias("content"))
        )
        publish_files(files, store.files_root)
        summaries = store.append_summaries(summaries_all.where(F.col("billing_period") == rec))

        month_pending = pending.where(F.col("record_period") == rec).join(reasons, ["account_id", "record_period"], "left")
        month_billed = billed.where(F.col("record_period") == rec).withColumn("_billed", F.lit(True))
        judged = month_pending.join(month_billed, ["account_id", "record_period"], "left").select(
            F.col("account_id").alias("account_num"),
            F.col("record_period").alias("billing_period"),
            F.when(F.col("_billed"), F.lit("billed")).otherwise(F.lit("failed")).alias("outcome"),
            F.when(F.col("_billed").isNull(), F.coalesce("fault", F.lit(NO_DATA))).alias("remarks"),
            F.when(F.col("_billed"), artifact_path("account_id", F.lit(period), "json")).alias("json_path"),
        )
        failures = store.append_failures(judged.where("outcome = 'failed'").select("account_num", "billing_period", "remarks"))
        results.append(
            MonthCloseResult(
                period=period,
                already_billed=already.where(F.col("record_period") == rec).select(F.col("account_id").alias("account_num")),
                outcomes=judged,
                summaries=summaries,
                failures=failures,
            )
        )
    return results


def run_month_close(
    spark: SparkSession,
    ledger_path: str,
    region_map: DataFrame,
    worklist: DataFrame,
    billing_log: DataFrame,
    period: str,
    store: RecordStore,
    printed_on: _dt.date | None = None,
) -> MonthCloseResult:
    """Bill all pending accounts for ``period`` ('YYYY-MM')."""
    return run_month_closes(spark, ledger_path, region_map, worklist, billing_log, [period], store, printed_on)[0]


def month_range(first: str, last: str) -> list[str]:
    """'YYYY-MM' periods from ``first`` to ``last`` inclusive, oldest first."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def run_backfill(
    spark: SparkSession,
    ledger_path: str,
    region_map: DataFrame,
    worklist: DataFrame,
    billing_log: DataFrame,
    first: str,
    last: str,
    store: RecordStore,
) -> DataFrame:
    """Month closes from ``first`` to ``last``, oldest first; one outcome row for each bill or failure that this run recorded.

    An interrupted backfill resumes by running again: months already closed
    find no pending accounts, so nothing is billed twice.
    """
    results = run_month_closes(spark, ledger_path, region_map, worklist, billing_log, month_range(first, last), store)
    recorded = [
        rows.select("account_num", "billing_period", F.lit(outcome).alias("outcome"))
        for r in results
        for rows, outcome in ((r.summaries, "billed"), (r.failures, "failed"))
    ]
    out = recorded[0]
    for rows in recorded[1:]:
        out = out.unionByName(rows)
    return out


# ---------------------------------------------------------------- reference SQL
# Results of a first run (no stored records yet) for the latest ledger month,
# or for every ledger month in the case of the backfill.

_LATEST = "(SELECT max(year || '-' || lpad(month, 2, '0')) FROM cost_ledger)"

_PENDING = """
WITH w AS (SELECT DISTINCT trim(account_id, ' ') AS account_num FROM account_worklist),
p AS (SELECT {period} AS period),
ok AS (SELECT DISTINCT trim(account_num, ' ') AS account_num FROM billing_log, p
       WHERE status = 'SUCCESS' AND billing_period = p.period || '-01'),
has AS (SELECT DISTINCT trim(line_item_usage_account_id, ' ') AS account_num FROM cost_ledger, p
        WHERE year || '-' || lpad(month, 2, '0') = p.period AND trim(line_item_usage_account_id, ' ') <> '')
"""

MONTH_CLOSE_OUTCOMES_SQL = _PENDING.format(period=_LATEST) + """
SELECT w.account_num, p.period || '-01' AS billing_period,
       CASE WHEN has.account_num IS NOT NULL THEN 'billed' ELSE 'failed' END AS outcome,
       CASE WHEN has.account_num IS NULL THEN 'No data found for the account' END AS remarks,
       CASE WHEN has.account_num IS NOT NULL THEN w.account_num || '/' || p.period || '/' || w.account_num || '_' || p.period || '.json' END AS json_path
FROM w CROSS JOIN p LEFT JOIN has USING (account_num)
WHERE w.account_num NOT IN (SELECT account_num FROM ok)
"""

RESUME_OUTCOMES_SQL = _PENDING.format(period=_LATEST) + """
SELECT w.account_num, p.period || '-01' AS billing_period,
       CASE WHEN w.account_num IN (SELECT account_num FROM ok) THEN 'log' ELSE 'run' END AS source
FROM w CROSS JOIN p
WHERE w.account_num IN (SELECT account_num FROM ok) OR w.account_num IN (SELECT account_num FROM has)
"""

RECORDED_FAILURES_SQL = _PENDING.format(period=_LATEST) + """
SELECT w.account_num, p.period || '-01' AS billing_period, 'No data found for the account' AS remarks
FROM w CROSS JOIN p
WHERE w.account_num NOT IN (SELECT account_num FROM ok) AND w.account_num NOT IN (SELECT account_num FROM has)
"""

BACKFILL_OUTCOMES_SQL = """
WITH w AS (SELECT DISTINCT trim(account_id, ' ') AS account_num FROM account_worklist),
p AS (SELECT DISTINCT year || '-' || lpad(month, 2, '0') AS period FROM cost_ledger),
r AS (SELECT strftime(d, '%Y-%m') AS period
      FROM generate_series(CAST((SELECT min(period) FROM p) || '-01' AS DATE),
                           CAST((SELECT max(period) FROM p) || '-01' AS DATE), INTERVAL 1 MONTH) t(d)),
ok AS (SELECT DISTINCT trim(account_num, ' ') AS account_num, billing_period FROM billing_log WHERE status = 'SUCCESS'),
has AS (SELECT DISTINCT trim(line_item_usage_account_id, ' ') AS account_num, year || '-' || lpad(month, 2, '0') AS period
        FROM cost_ledger)
SELECT w.account_num, r.period || '-01' AS billing_period,
       CASE WHEN has.account_num IS NOT NULL THEN 'billed' ELSE 'failed' END AS outcome
FROM w CROSS JOIN r
LEFT JOIN ok ON ok.account_num = w.account_num AND ok.billing_period = r.period || '-01'
LEFT JOIN has ON has.account_num = w.account_num AND has.period = r.period
WHERE ok.account_num IS NULL
"""
