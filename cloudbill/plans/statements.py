"""Statements: cover facts, ordered statement lines and paged text.

Everything is computed from a parsed bill document (one row per bill) with
per-row array expressions: the ordered lines of a bill are built by nested
``transform``/``flatten`` over its services, regions, patterns and items,
and pages are slices of that array.  There is no shuffle and no window; the
work grows with the number of bills and is spread across partitions.

Line order: the marketplace section (when present) in document order, then
first-party services by cost (descending, then name) with their global
items first and then each region with its items and pattern groups, then
the savings section.  An item takes two lines, label then description with
usage, and both show the amount; ``kind`` tells them apart so that sums over
``kind = 'item'`` count each item once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.formats import format_usage_sql, money_body_sql, money_cover_sql, money_savings_sql
from ..functions.labels import FIRST_PARTY_PROVIDER, STATEMENT_MARKETPLACE_PROVIDER
from ..sql import names, query, text_literal
from .document_schema import AMOUNT

LINE_FIELDS = ("kind", "level", "description", "usage", "amount", "amount_text")
RAW_LINE = "struct<kind:string,level:int,description:string,usage:string,amount:decimal(38,10),style:string>"
_AMOUNT = AMOUNT.simpleString()

# The statement is built as Spark SQL text: the nested folds below are one
# expression per bill, parsed and analysed once on the JVM.  Lambda variables
# are named per nesting depth (s service, g global node, r region, p pattern,
# it item) so an inner lambda never hides an outer one.


def _line(kind: str, level: int, description: str, usage: str | None, amount: str | None, style: str = "body") -> str:
    """A raw line; usage and money text are formatted once, after the lines are flattened."""
    return (
        f"named_struct('kind', '{kind}', 'level', {level}, "
        f"'description', CAST({description} AS STRING), "
        f"'usage', CAST({usage if usage is not None else 'NULL'} AS STRING), "
        f"'amount', CAST({amount if amount is not None else 'NULL'} AS {_AMOUNT}), "
        f"'style', CAST({text_literal(style) if amount is not None else 'NULL'} AS STRING))"
    )


def _no_lines() -> str:
    return f"CAST(array() AS array<{RAW_LINE}>)"


def _item_lines(it: str, with_label: bool) -> str:
    cost = f"coalesce({it}.line_item_unblended_cost, {it}.line_item_blended_cost)"
    body = _line("item", 5, f"{it}.line_item_line_item_description", f"{it}.line_item_usage_amount_with_units", cost)
    if not with_label:
        return f"array({body})"
    label = _line("label", 4, f"{it}.line_item_usage_type_customized", None, cost)
    return f"CASE WHEN {it}.line_item_usage_type_customized IS NOT NULL THEN array({label}, {body}) ELSE array({body}) END"


def _items(items: str, with_label: bool) -> str:
    return f"flatten(transform(coalesce({items}, array()), it -> {_item_lines('it', with_label)}))"


def _patterns(patterns: str, with_label: bool, colon: bool) -> str:
    name = "concat(p.pattern, ':')" if colon else "p.pattern"
    one = f"concat(array({_line('pattern', 3, name, None, 'p.pattern_total')}), {_items('p.line_items', with_label)})"
    return f"flatten(transform(coalesce({patterns}, array()), p -> {one}))"


def _global_patterns(g: str, first_party: bool) -> str:
    if not first_party:
        return _no_lines()
    line = _line("pattern", 3, "concat(p.pattern, ':')", None, "p.pattern_total")
    return f"transform(coalesce({g}.patterns, array()), p -> {line})"


def _service_lines(s: str, first_party: bool) -> str:
    head = f"array({_line('service', 1, f'{s}.service_name', None, f'{s}.service_total')})"
    glob = (
        f"flatten(transform(coalesce({s}.Global, array()), "
        f"g -> concat({_items('g.line_items', first_party)}, {_global_patterns('g', first_party)})))"
    )
    region = (
        f"concat(array({_line('region', 2, 'r.region', None, 'r.region_total')}), "
        f"{_items('r.line_items', first_party)}, {_patterns('r.patterns', first_party, colon=first_party)})"
    )
    regions = f"flatten(transform(coalesce({s}.regions, array()), r -> {region}))"
    return f"concat({head}, {glob}, {regions})"


def by_cost_desc_sql(services: str) -> str:
    """Services sorted by total descending, then name ascending."""
    keyed = f"transform(coalesce({services}, array()), bs -> named_struct('t', -bs.service_total, 'n', bs.service_name, 's', bs))"
    return f"transform(sort_array({keyed}), bk -> bk.s)"


def _savings_lines(savings: str) -> str:
    pattern = _line("savings_pattern", 3, "concat(sp.pattern, ':')", None, "sp.pattern_total", "savings")
    one = (
        f"concat(array({_line('savings', 1, 'sv.service_name', None, 'sv.service_total')}), "
        f"flatten(transform(coalesce(sv.Global, array()), sg -> transform(coalesce(sg.patterns, array()), sp -> {pattern}))))"
    )
    body = f"flatten(transform(coalesce({savings}, array()), sv -> {one}))"
    heading = _line("heading", 0, "'Savings'", None, None)
    return f"CASE WHEN size({body}) > 0 THEN concat(array({heading}), {body}) ELSE {body} END"


def raw_line_array_sql(bill: str) -> str:
    """The ordered raw statement lines of one bill struct (current layout)."""
    mkt = f"{bill}.Charges_by_service.marketplace"
    mkt_heading = _line("heading", 0, text_literal(STATEMENT_MARKETPLACE_PROVIDER), None, None)
    mkt_lines = (
        f"CASE WHEN coalesce(size({mkt}), 0) > 0 THEN concat(array({mkt_heading}), "
        f"flatten(transform({mkt}, s -> {_service_lines('s', False)}))) ELSE {_no_lines()} END"
    )
    aws_heading = _line("heading", 0, text_literal(FIRST_PARTY_PROVIDER), None, None)
    aws_lines = (
        f"concat(array({aws_heading}), "
        f"flatten(transform({by_cost_desc_sql(f'{bill}.Charges_by_service.aws')}, s -> {_service_lines('s', True)})))"
    )
    return f"concat({mkt_lines}, {aws_lines}, {_savings_lines(f'{bill}.Savings')})"


def formatted_lines_sql(raw: str) -> str:
    """Raw lines with the usage shown to two decimals and the amount in its money style."""
    return (
        f"transform({raw}, ln -> named_struct('kind', ln.kind, 'level', ln.level, 'description', ln.description, "
        f"'usage', CASE WHEN ln.usage IS NOT NULL THEN {format_usage_sql('ln.usage')} END, "
        f"'amount', ln.amount, "
        f"'amount_text', CASE WHEN ln.style = 'savings' THEN {money_savings_sql('ln.amount')} "
        f"WHEN ln.style IS NOT NULL THEN {money_body_sql('ln.amount')} END))"
    )


def with_lines(docs: DataFrame) -> DataFrame:
    """Adds ``lines``, built once per bill, so later steps refer to the column."""
    return query(
        f"SELECT {names(docs.columns)}, {formatted_lines_sql('_raw')} AS lines "
        f"FROM (SELECT *, {raw_line_array_sql('bill')} AS _raw FROM {{docs}}) d",
        docs=docs,
    )


def statement_lines(docs: DataFrame) -> DataFrame:
    """One row per statement line: object_key, line_no (from 1), section fields and amount."""
    fields = ", ".join(f"line.{f} AS {f}" for f in LINE_FIELDS)
    return query(
        f"SELECT object_key, pos + 1 AS line_no, {fields} "
        "FROM (SELECT object_key, posexplode(lines) AS (pos, line) FROM {lines}) x",
        lines=with_lines(docs),
    )


def _sum_totals_sql(services: str) -> str:
    # one digit less than the widest decimal, so that adding two keeps all ten places
    summed = "decimal(37,10)"
    return (
        f"aggregate(coalesce({services}, array()), CAST(0 AS {summed}), "
        f"(acc, x) -> CAST(acc + CAST(coalesce(x.service_total, 0) AS {summed}) AS {summed}))"
    )


def grand_total_sql(bill: str) -> str:
    """First-party plus marketplace service totals of a bill (absent marketplace counts 0)."""
    charges = f"{bill}.Charges_by_service"
    return f"CAST({_sum_totals_sql(charges + '.aws')} + {_sum_totals_sql(charges + '.marketplace')} AS decimal(28,10))"


def grand_total(bill: str = "bill") -> Column:
    """Column form of ``grand_total_sql`` for a bill struct column."""
    return F.expr(grand_total_sql(bill))


def _with_headers(docs: DataFrame, printed_on: _dt.date | str, keep: list[str]) -> DataFrame:
    """``keep`` columns and the cover facts of a ``bill`` column, recomputed from its service lists."""
    printed = printed_on if isinstance(printed_on, str) else printed_on.isoformat()
    money = "decimal(28,10)"
    aws, mkt = "bill.Charges_by_service.aws", "bill.Charges_by_service.marketplace"
    regions = (
        f"flatten(transform(coalesce({aws}, array()), hs -> transform(coalesce(hs.regions, array()), "
        f"hr -> named_struct('t', -hr.region_total, 's', hs.service_name, 'r', hr.region))))"
    )
    return query(
        f"""
        SELECT {names(keep)},
               coalesce(bill.account_details.Account_id, 'N/A') AS account_id,
               coalesce(bill.account_details.billing_period, 'N/A') AS period_label,
               to_date({text_literal(printed)}) AS printed_on,
               {grand_total_sql("bill")} AS grand_total,
               _top.service_name AS top_service,
               CAST(_top.service_total AS {money}) AS top_service_amount,
               _top_region.r AS top_region,
               CAST(-_top_region.t AS {money}) AS top_region_amount,
               _top_mkt.service_name AS top_marketplace_product,
               CAST(_top_mkt.service_total AS {money}) AS top_marketplace_amount
        FROM (SELECT *, get({by_cost_desc_sql(aws)}, 0) AS _top,
                        get(sort_array({regions}), 0) AS _top_region,
                        get({by_cost_desc_sql(mkt)}, 0) AS _top_mkt
              FROM {{docs}}) d
        """,
        docs=docs,
    )


def statement_headers(docs: DataFrame, printed_on: _dt.date | str) -> DataFrame:
    """Cover facts of each statement: account, period, print date, grand total and leaders."""
    return _with_headers(docs, printed_on, ["object_key"])


COLUMN_HEADINGS = ("Description", "Usage Quantity", "Amount in USD")


def render_statements(docs: DataFrame, printed_on: _dt.date | str, page_size: int = 50, width: int = 120) -> DataFrame:
    """A paged text statement per bill: cover page first, column headings atop each later page.

    Pages are separated by form feeds; ``pages`` counts them, cover included.
    Text longer than its column goes on in the same column of further lines.
    """
    desc_w = width - 44
    heading = COLUMN_HEADINGS[0].ljust(desc_w)[:desc_w] + COLUMN_HEADINGS[1].rjust(24)[:24] + COLUMN_HEADINGS[2].rjust(20)[:20]
    rule = "-" * width
    # right-aligned columns keep a blank before their text
    more = f"greatest(greatest(length(ln.d) - 1, 0) DIV {desc_w}, greatest(length(ln.u) - 1, 0) DIV 23, greatest(length(ln.a) - 1, 0) DIV 19)"
    text_lines = (
        f"transform(sequence(0, CAST({more} AS INT)), k -> "
        f"concat(rpad(substring(ln.d, k * {desc_w} + 1, {desc_w}), {desc_w}, ' '), "
        f"lpad(substring(ln.u, k * 23 + 1, 23), 24, ' '), lpad(substring(ln.a, k * 19 + 1, 19), 20, ' ')))"
    )
    columns = (
        "transform(lines, ln -> named_struct('d', concat(repeat(' ', greatest(ln.level - 1, 0) * 2), coalesce(ln.description, '')), "
        "'u', coalesce(ln.usage, ''), 'a', coalesce(ln.amount_text, '')))"
    )
    pages = (
        f"transform(sequence(0, _n - 1), pg -> array_join(concat(array({text_literal(heading)}, {text_literal(rule)}), "
        f"slice(_lines, pg * {page_size} + 1, {page_size})), {text_literal(chr(10))}))"
    )

    def fact(label: str, name: str, amount: str) -> str:
        return f"concat({text_literal(label)}, coalesce({name}, 'N/A'), '  ', coalesce({money_cover_sql(amount)}, ''))"

    cover = (
        "array_join(array('AWS Estimated Bill Summary', concat('Account: ', account_id), "
        "concat('Billing period: ', period_label), concat('Date printed: ', date_format(printed_on, 'MMM dd, yyyy')), '', "
        f"concat('Total: ', {money_cover_sql('grand_total')}), "
        f"{fact('Highest service: ', 'top_service', 'top_service_amount')}, "
        f"{fact('Highest region: ', 'top_region', 'top_region_amount')}, "
        f"{fact('Highest marketplace product: ', 'top_marketplace_product', 'top_marketplace_amount')}), "
        f"{text_literal(chr(10))})"
    )
    brk = text_literal("\n\f\n")
    facts = _with_headers(with_lines(docs), printed_on, ["object_key", "lines"])
    return query(
        f"""
        SELECT object_key, account_id, period_label, _n + 1 AS pages,
               concat({cover}, {brk}, array_join({pages}, {brk}), {text_literal(chr(10))}) AS text
        FROM (SELECT *, CAST(greatest(ceil(size(_lines) / {page_size}), 1) AS INT) AS _n
              FROM (SELECT *, flatten(transform({columns}, ln -> {text_lines})) AS _lines FROM {{facts}}) a) b
        """,
        facts=facts,
    )
