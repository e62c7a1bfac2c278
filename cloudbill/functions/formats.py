"""Money and usage as the bill and the statement show them.

Amounts are decimals throughout: they are rounded as decimals (half away
from zero) and only then turned into text, so no binary floating point is
ever formatted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import col_

WIDE = "decimal(38,10)"


def plain_decimal(amount: str | Column) -> Column:
    """Plain decimal text, trailing zeros removed but one decimal place kept ('12.5', '3.0')."""
    text = F.replace(F.format_number(col_(amount).cast(WIDE), 10), F.lit(","), F.lit(""))
    stripped = F.regexp_replace(text, "0+$", "")
    return F.regexp_replace(stripped, r"\.$", ".0")


def usage_with_units(amount: str | Column, unit: str | Column) -> Column:
    """'{summed amount} {unit}', NULL unit as ''."""
    return F.concat(plain_decimal(amount), F.lit(" "), F.coalesce(col_(unit), F.lit("")))


def two_places(amount: Column) -> Column:
    """Decimal text with exactly two places, rounded half up."""
    return F.round(amount.cast(WIDE), 2).cast("decimal(38,2)").cast("string")


def format_usage(text: str | Column) -> Column:
    """The amount part to two decimals, one space, then the whole unit; non-numbers unchanged."""
    t = col_(text)
    amount = F.substring_index(t, " ", 1)
    unit = F.regexp_extract(t, r"^[^ ]* (.*)$", 1)
    number = amount.try_cast(WIDE)
    shown = F.when(F.instr(t, " ") > 0, F.concat(two_places(number), F.lit(" "), unit)).otherwise(two_places(number))
    return F.when(number.isNotNull(), shown).otherwise(t)


def money_cover(amount: str | Column) -> Column:
    """'USD 1,234.50': two decimals with comma thousands separators."""
    r = F.round(col_(amount).cast(WIDE), 2)
    return F.concat(F.lit("USD "), F.format_number(r, 2))


def money_body(amount: str | Column) -> Column:
    """'USD 1234.50'."""
    return F.concat(F.lit("USD "), two_places(col_(amount)))


def money_savings(amount: str | Column) -> Column:
    """'USD (1234.50)'."""
    return F.concat(F.lit("USD ("), two_places(col_(amount)), F.lit(")"))


def usage_with_units_sql(amount: str, unit: str) -> str:
    """Spark SQL text of ``usage_with_units``."""
    text = f"replace(format_number(CAST({amount} AS {WIDE}), 10), ',', '')"
    plain = f"regexp_replace(regexp_replace({text}, '0+$', ''), '\\\\.$', '.0')"
    return f"concat({plain}, ' ', coalesce({unit}, ''))"


def two_places_sql(amount: str) -> str:
    """Spark SQL text of ``two_places``."""
    return f"CAST(CAST(round(CAST({amount} AS {WIDE}), 2) AS decimal(38,2)) AS STRING)"


def format_usage_sql(text: str) -> str:
    """Spark SQL text of ``format_usage``."""
    number = f"try_cast(substring_index({text}, ' ', 1) AS {WIDE})"
    unit = f"regexp_extract({text}, '^[^ ]* (.*)$', 1)"
    shown = (
        f"CASE WHEN instr({text}, ' ') > 0 THEN concat({two_places_sql(number)}, ' ', {unit}) "
        f"ELSE {two_places_sql(number)} END"
    )
    return f"CASE WHEN {number} IS NOT NULL THEN {shown} ELSE {text} END"


def money_cover_sql(amount: str) -> str:
    """Spark SQL text of ``money_cover``."""
    return f"concat('USD ', format_number(round(CAST({amount} AS {WIDE}), 2), 2))"


def money_body_sql(amount: str) -> str:
    """Spark SQL text of ``money_body``."""
    return f"concat('USD ', {two_places_sql(amount)})"


def money_savings_sql(amount: str) -> str:
    """Spark SQL text of ``money_savings``."""
    return f"concat('USD (', {two_places_sql(amount)}, ')')"


FORMAT_MONEY_SQL = """
WITH t AS (
  SELECT trim(line_item_usage_account_id, ' ') AS account_id, year || '-' || lpad(month, 2, '0') AS billing_period,
         round(CAST(sum(coalesce(line_item_unblended_cost, 0)) AS DECIMAL(38,10)), 2) AS amount
  FROM cost_ledger WHERE trim(line_item_usage_account_id, ' ') <> '' GROUP BY ALL)
SELECT account_id, billing_period,
       'USD ' || format('{:,.2f}', CAST(amount AS DOUBLE)) AS cover,
       'USD ' || CAST(CAST(amount AS DECIMAL(38,2)) AS VARCHAR) AS body,
       'USD (' || CAST(CAST(amount AS DECIMAL(38,2)) AS VARCHAR) || ')' AS savings
FROM t
"""
