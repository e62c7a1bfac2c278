"""Corrected ledger deliveries: replace the rows of changed bills and bill only those anew.

A delivery holds each of its bills whole.  Rows of new and changed bills are
appended to the store as one numbered correction; ``corrected_ledger`` reads
the original ledger with the newest correction of each bill in its place.  A
correction thus costs what it changes, however large the ledger is.

Documents are published before the correction is stored.  A run that stops in
between finds the same bills changed when it is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ledger import BILL_KEY, MONEY_SQL, bill_rows
from ..schema import BILLING_GROUP_SCHEMA, EXPORT_SCHEMA, ID_COLUMN
from ..sinks.records import RecordStore
from ..sql import ident, names, query
from .documents import BillSet
from .export_billing import judge_export, publish_bills

_KEY = "trim(line_item_usage_account_id) AS account_id, concat(year, '-', lpad(month, 2, '0')) AS billing_period"


def corrected_ledger(ledger: DataFrame, store: RecordStore) -> DataFrame:
    """``ledger`` with the rows of each corrected bill replaced by those of its newest correction."""
    columns = names(BILLING_GROUP_SCHEMA.fieldNames())
    return query(
        f"""
        WITH corrected AS (SELECT *, {_KEY} FROM {{corrections}}),
        newest AS (SELECT {names(BILL_KEY)}, max(correction) AS correction FROM corrected GROUP BY {names(BILL_KEY)})
        SELECT {columns} FROM (SELECT *, {_KEY} FROM {{ledger}}) l
        LEFT ANTI JOIN newest n ON l.account_id = n.account_id AND l.billing_period = n.billing_period
        UNION ALL
        SELECT {columns} FROM corrected c
        LEFT SEMI JOIN newest n ON c.account_id = n.account_id AND c.billing_period = n.billing_period AND c.correction = n.correction
        """,
        ledger=ledger,
        corrections=store.corrections(ledger.sparkSession),
    )


def _compared() -> str:
    """The delivered columns as they are compared: accounts trimmed, '' and NULL alike."""
    accounts = ("line_item_usage_account_id", "bill_payer_account_id")
    return ", ".join(
        f"nullif({f'trim({ident(f.name)})' if f.name in accounts else ident(f.name)}, '') AS {ident(f.name)}" if BILLING_GROUP_SCHEMA[f.name].dataType.typeName() == "string" else ident(f.name)
        for f in EXPORT_SCHEMA.fields
    )


def compare_bills(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Each delivered bill with ``known`` (it has stored rows), ``differs`` and its stored total.

    Equal rows of a bill are counted on both sides; the bill differs when any
    count does.  Rows are spread by all their columns, so a large bill is
    compared by many tasks.
    """
    key, columns = names(BILL_KEY), names(EXPORT_SCHEMA.fieldNames())
    return query(
        f"""
        WITH sides AS (
            SELECT {key}, {_compared()}, 1 AS delivered, 0 AS stored FROM {{delivered}}
            UNION ALL
            SELECT {key}, {_compared()}, 0, 1 FROM {{stored}} LEFT SEMI JOIN (SELECT DISTINCT {key} FROM {{delivered}}) USING ({key})),
        counts AS (
            SELECT {key}, sum(delivered) AS delivered, sum(stored) AS stored, try_sum(IF(stored = 1, coalesce(line_item_unblended_cost, 0), 0)) AS total
            FROM sides GROUP BY {key}, {columns})
        SELECT {key}, sum(stored) > 0 AS known, bool_or(delivered <> stored) AS differs, IF(sum(stored) > 0, try_cast(try_sum(total) AS {MONEY_SQL}), NULL) AS previous_total
        FROM counts GROUP BY {key}
        """,
        delivered=delivered,
        stored=stored,
    )


def rebill_corrections(ledger: DataFrame, delivery: DataFrame, region_map: DataFrame, store: RecordStore) -> DataFrame:
    """Take a delivery into the stored ledger; one row per delivered bill with its outcome and totals.

    A bill with a row or total that can't be stated is 'rejected' and keeps
    its stored rows; others are 'new', 'changed' or 'unchanged'.  Bills that
    are not new or changed keep their documents.
    """
    rows, bills, judged = judge_export(delivery, region_map, store)
    outcomes = query(
        """
        SELECT j.account_id, j.billing_period,
               CASE WHEN j.remarks IS NOT NULL THEN 'rejected' WHEN NOT c.known THEN 'new' WHEN c.differs THEN 'changed' ELSE 'unchanged' END AS outcome,
               c.previous_total, IF(j.remarks IS NULL, j.total, c.previous_total) AS total_cost
        FROM {judged} j JOIN {compared} c ON j.account_id = c.account_id AND j.billing_period = c.billing_period
        """,
        judged=judged,
        compared=compare_bills(rows, bill_rows(corrected_ledger(ledger, store))),
    ).checkpoint(eager=True)  # before the ledger it was compared with changes
    replaced = outcomes.where("outcome IN ('new', 'changed')")
    publish_bills(BillSet(bills.rows, region_map, _cache={"reduced": bills.reduced.join(replaced, BILL_KEY, "left_semi")}), store)
    number = (store.corrections(ledger.sparkSession).agg(F.max("correction")).first()[0] or 0) + 1
    corrected = rows.join(replaced, BILL_KEY, "left_semi").withColumns({ID_COLUMN: F.lit(None).cast("string"), "correction": F.lit(number).cast("long")})
    corrected.select(*BILLING_GROUP_SCHEMA.fieldNames(), "correction").write.mode("append").parquet(store.corrections_path)
    return outcomes
