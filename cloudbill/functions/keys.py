"""Bill keys: trimmed account ids and billing periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKETPLACE_ENTITY = "AWS Marketplace"
UNASSIGNED = "Unassigned"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_account(c: str | Column = "line_item_usage_account_id") -> Column:
    """Account id without surrounding spaces; digits and leading zeros kept."""
    return F.trim(col_(c))


def period_of(year: str | Column = "year", month: str | Column = "month") -> Column:
    """'YYYY-MM' from a year and an unpadded month."""
    return F.concat(col_(year), F.lit("-"), F.lpad(col_(month), 2, "0"))


def period_start(period: str | Column) -> Column:
    """'YYYY-MM-01' record form of a 'YYYY-MM' period."""
    return F.concat(col_(period), F.lit("-01"))


def is_marketplace(entity: str | Column = "bill_billing_entity") -> Column:
    """True exactly for marketplace charges; NULL entities are first party."""
    return F.coalesce(col_(entity) == F.lit(MARKETPLACE_ENTITY), F.lit(False))


def provider_of(entity: str | Column = "bill_billing_entity") -> Column:
    return F.when(is_marketplace(entity), F.lit("marketplace")).otherwise(F.lit("aws"))


def named_or_unassigned(c: str | Column) -> Column:
    """A service name, with NULL and '' shown as 'Unassigned'."""
    c = col_(c)
    return F.when(c.isNull() | (c == ""), F.lit(UNASSIGNED)).otherwise(c)


def split_period(period: str) -> tuple[str, str]:
    """('YYYY', unpadded month) of a 'YYYY-MM' period, as the ledger stores them."""
    year, month = period.split("-")[:2]
    return year, str(int(month))


def period_predicate(periods, year: str = "year", month: str = "month") -> Column:
    """A filter on the stored year and month columns that Parquet can push down."""
    by_year: dict[str, list[str]] = {}
    for p in sorted(set(periods)):
        y, m = split_period(p)
        by_year.setdefault(y, []).append(m)
    pred = None
    for y, months in by_year.items():
        term = (F.col(year) == y) & F.col(month).isin(months)
        pred = term if pred is None else (pred | term)
    return pred if pred is not None else F.lit(False)
