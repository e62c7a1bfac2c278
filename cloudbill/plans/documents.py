"""Bill documents and bill summary records.

Documents are folded from the positioned line items one level at a time:
items into patterns, patterns and loose items into regions or the global
node, those into services, services into provider lists, and the lists plus
totals, savings and leaders into one bill row.  Each level is a group-by on
a coarser key and every list is sorted by position, so the document never
depends on arrival order.  A document row is sized by its bill's distinct
line items, not by its ledger rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formats import usage_with_units_sql
from ..functions.keys import period_start
from ..functions.labels import FIRST_PARTY_PROVIDER
from ..functions.paths import artifact_path
from ..functions.periods import period_label_sql
from ..operators import breakdowns as B
from ..operators import rollups as R
from ..operators import totals as TT
from ..operators.ledger import (
    BILL_KEY,
    BILL_ROWS_SQL,
    COST_COLUMN,
    MONEY_SQL,
    VIEW_KEY,
    WIDE_MONEY,
    money_sum,
    money_sum_sql,
    reduce_rows,
    unbillable,
)
from ..operators.rollups import TOP_MARKETPLACE_SQL, TOP_REGION_SQL, TOP_SERVICE_SQL
from ..sql import names, query, text_literal

def nest_charges(positioned: DataFrame, cost_name: str = "line_item_unblended_cost") -> DataFrame:
    """One row per (bill, provider) with its services as nested arrays, in display order.

    Each level collects ``(position, value)`` pairs and sorts them, so lists
    follow the display order whatever order rows arrive in.  Items without
    ledger rows only make their pattern appear.
    """
    node = names([*VIEW_KEY, "provider", "service", "scope", "region"])
    item = (
        "named_struct('line_item_line_item_description', line_item_line_item_description, "
        "'line_item_usage_type_customized', label, "
        f"'line_item_usage_amount_with_units', {usage_with_units_sql('usage', 'pricing_unit')}, "
        f"{text_literal(cost_name)}, cost)"
    )
    patterns = "transform(sort_array(_patterns), e -> e.v)"
    return query(
        f"""
        WITH groups AS (
          SELECT {node}, pattern,
                 sort_array(collect_list(CASE WHEN rows > 0 THEN named_struct('pos', position, 'v', {item}) END)) AS _items,
                 {money_sum_sql("cost")} AS total, min(position) AS first
          FROM {{positioned}} GROUP BY {node}, pattern),
        regions AS (
          SELECT {node},
                 collect_list(CASE WHEN pattern IS NOT NULL THEN named_struct('pos', first, 'v',
                   named_struct('pattern', pattern, 'pattern_total', total, 'line_items', transform(_items, e -> e.v))) END) AS _patterns,
                 flatten(collect_list(CASE WHEN pattern IS NULL THEN transform(_items, e -> e.v) END)) AS line_items,
                 {money_sum_sql("total")} AS total, min(first) AS first
          FROM groups GROUP BY {node}),
        services AS (
          SELECT {names(VIEW_KEY)}, provider, service,
                 collect_list(CASE WHEN scope = 'region' THEN named_struct('pos', first, 'v',
                   named_struct('region', region, 'region_total', total, 'patterns', {patterns}, 'line_items', line_items)) END) AS _regions,
                 collect_list(CASE WHEN scope = 'global' THEN
                   named_struct('Global_total', total, 'patterns', {patterns}, 'line_items', line_items) END) AS Global,
                 {money_sum_sql("total")} AS service_total
          FROM regions GROUP BY {names(VIEW_KEY)}, provider, service)
        SELECT {names(VIEW_KEY)}, provider,
               transform(sort_array(collect_list(named_struct(
                 'pos', named_struct('t', -service_total, 'name', service),
                 'v', named_struct('service_name', service, 'service_total', service_total,
                                   'regions', transform(sort_array(_regions), e -> e.v), 'Global', Global)))),
                 e -> e.v) AS services
        FROM services GROUP BY {names(VIEW_KEY)}, provider
        """,
        positioned=positioned,
    )


def savings_section(discounts: DataFrame) -> DataFrame:
    """The bill's Savings list: covered usage total with one pattern per product code."""
    return query(
        f"""
        WITH codes AS (
          SELECT {names(BILL_KEY)},
                 sort_array(collect_list(named_struct('pos', product_code, 'v', named_struct(
                   'pattern', product_code, 'pattern_total', cost, 'line_items', CAST(array() AS array<string>))))) AS _p
          FROM {{discounts}} WHERE NOT is_total GROUP BY {names(BILL_KEY)}),
        totals AS (SELECT {names(BILL_KEY)}, cost AS total FROM {{discounts}} WHERE is_total)
        SELECT t.account_id, t.billing_period,
               array(named_struct('service_name', 'Savings Plans Discounts', 'service_total', t.total,
                                  'regions', CAST(array() AS array<string>),
                                  'Global', array(named_struct('Global_total', t.total, 'patterns', transform(c._p, e -> e.v))))) AS Savings
        FROM totals t LEFT JOIN codes c ON t.account_id = c.account_id AND t.billing_period = c.billing_period
        """,
        discounts=discounts,
    )


@dataclass
class BillSet:
    """The shared intermediate tables of one set of bills (one cost view).

    Built lazily from bill rows; ``materialize`` checkpoints the
    pre-aggregated rows and the line items, which every other table reads,
    so several outputs of one run share one ledger scan.
    """

    rows: DataFrame
    region_map: DataFrame
    view: str = "billing_group"
    _cache: dict = field(default_factory=dict)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def reduced(self) -> DataFrame:
        return self._get("reduced", lambda: reduce_rows(self.rows))

    def materialize(self) -> "BillSet":
        """Checkpoint the pre-aggregated rows and the line items into the shared checkpoint folder.

        Every output of a bill set reads one of the two, so a run with
        several outputs scans the ledger once; the checkpoint also survives
        lost executors and cuts the lineage.
        """
        if "reduced" not in self._cache:
            self._cache["reduced"] = self.reduced.checkpoint(eager=True)
        self._cache["leaves"] = self.leaves.checkpoint(eager=True)
        return self

    @property
    def leaves(self) -> DataFrame:
        return self._get("leaves", lambda: B.line_items(self.reduced, self.region_map, reduced=True))

    @property
    def positioned(self) -> DataFrame:
        return self._get("positioned", lambda: B.with_positions(self.leaves))

    @property
    def account_totals(self) -> DataFrame:
        return self._get("account_totals", lambda: TT.account_totals(self.reduced))

    @property
    def provider_totals(self) -> DataFrame:
        return self._get("provider_totals", lambda: TT.provider_totals(self.reduced))

    @property
    def service_totals(self) -> DataFrame:
        return self._get("service_totals", lambda: TT.service_totals(self.reduced))

    @property
    def subtotals(self) -> DataFrame:
        return self._get("subtotals", lambda: R.hierarchy_subtotals(self.leaves))

    @property
    def top_marketplace(self) -> DataFrame:
        return self._get("top_marketplace", lambda: R.top_marketplace(self.reduced, self.region_map))

    @property
    def savings(self) -> DataFrame:
        return self._get("savings", lambda: TT.savings_plan_discounts(self.reduced))


def billable_set(rows: DataFrame, region_map: DataFrame) -> tuple[BillSet, DataFrame]:
    """The bills whose amounts fit the money type, and the others with their reason in ``remarks``.

    Amounts are summed in a wider type and stored once, so one account's
    impossible total becomes a row of the second table instead of an error
    that stops every account.
    """
    wide = reduce_rows(rows, WIDE_MONEY).checkpoint(eager=True)
    faults = unbillable(wide).checkpoint(eager=True)
    fitting = wide.join(faults, BILL_KEY, "left_anti").withColumns({c: F.col(c).try_cast(MONEY_SQL) for c in ("cost", "usage")})
    return BillSet(rows, region_map, _cache={"reduced": fitting.select(wide.columns)}), faults


def bill_structs(bills: BillSet) -> DataFrame:
    """One row per bill with its document as a struct in the current layout."""
    cost_name = COST_COLUMN[bills.view]
    charges = nest_charges(bills.positioned, cost_name)
    aws = charges.where(F.col("provider") == "aws").select(*BILL_KEY, F.col("services").alias("aws"))
    mkt = charges.where(F.col("provider") == "marketplace").select(*BILL_KEY, F.col("services").alias("marketplace"))
    summary = bills.provider_totals.groupBy(*BILL_KEY).agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("position").alias("pos"),
                        F.struct("service_provider", "service_total").alias("v"),
                    )
                )
            ),
            lambda e: e["v"],
        ).alias("AWS_estimated_bill_summary")
    )
    top_s = R.top_service(bills.service_totals).select(*BILL_KEY, "service", "service_total")
    top_r = R.top_region(bills.subtotals).select(*BILL_KEY, "region", "region_total")
    base = bills.account_totals
    doc = (
        base.join(aws, BILL_KEY, "left")
        .join(mkt, BILL_KEY, "left")
        .join(summary, BILL_KEY, "left")
        .join(savings_section(bills.savings), BILL_KEY, "left")
        .join(top_s, BILL_KEY, "left")
        .join(top_r, BILL_KEY, "left")
    )
    return query(
        f"""
        SELECT account_id, billing_period, named_struct(
          'Charges_by_service', named_struct('marketplace', marketplace, 'aws', coalesce(aws, array())),
          'account_details', named_struct('Account_id', account_id, 'billing_period', {period_label_sql("billing_period")},
                                          'total_cost', total_cost),
          'Savings', coalesce(Savings, array()),
          'AWS_estimated_bill_summary', AWS_estimated_bill_summary,
          'Highest_estimated_cost_by_service_provider', named_struct(
            'service_provider', {text_literal(FIRST_PARTY_PROVIDER)}, 'service_name', service,
            'service_total', service_total, 'region_name', region, 'region_total', region_total)) AS bill
        FROM {{doc}}
        """,
        doc=doc,
    )


def legacy_bill(bill: F.Column) -> F.Column:
    """The legacy layout of a current-layout bill struct: spaced keys, one service list, wrapped details."""
    charges = bill["Charges_by_service"]
    return F.struct(
        F.concat(F.coalesce(charges["marketplace"], F.array()), charges["aws"]).alias("Charges by service"),
        F.array(bill["account_details"]).alias("account details"),
        bill["Savings"].alias("Savings"),
        bill["AWS_estimated_bill_summary"].alias("AWS estimated bill summary"),
        F.array(bill["Highest_estimated_cost_by_service_provider"]).alias("Highest estimated cost by service provider"),
    )


def bill_documents(bills: BillSet, layout: str = "current", cur: BillSet | None = None) -> DataFrame:
    """Each bill's JSON document with its storage path; ``cur`` adds the second view under 'cur'."""
    structs = bill_structs(bills)
    if layout == "legacy":
        structs = structs.withColumn("bill", legacy_bill(F.col("bill")))
    elif layout != "current":
        raise ValueError(f"unknown layout {layout!r}")
    if cur is not None:
        other = bill_structs(cur).withColumnRenamed("bill", "cur_bill")
        if layout == "legacy":
            other = other.withColumn("cur_bill", legacy_bill(F.col("cur_bill")))
        structs = structs.join(other, BILL_KEY, "left")
        root = F.struct(F.col("bill").alias("billing_group"), F.col("cur_bill").alias("cur"))
    else:
        root = F.struct(F.col("bill").alias("billing_group"))
    return structs.select(
        *BILL_KEY,
        artifact_path("account_id", "billing_period", "json").alias("json_path"),
        F.to_json(root).alias("body"),
    )


def bill_summaries(bills: BillSet, statement_ext: str = "pdf") -> DataFrame:
    """The 14-field summary record of each bill."""
    totals = bills.reduced.groupBy(*BILL_KEY).agg(
        money_sum("cost").alias("aws_total_amount"),
        F.coalesce(F.sum(F.when(F.col("provider") == "marketplace", F.col("cost"))), F.lit(0))
        .cast("decimal(28,10)")
        .alias("marketplace_total_amount"),
    )
    top_s = R.top_service(bills.service_totals).select(
        *BILL_KEY, F.col("service").alias("aws_highest_service"), F.col("service_total").alias("aws_highest_service_amount")
    )
    top_r = R.top_region(bills.subtotals).select(
        *BILL_KEY, F.col("region").alias("aws_highest_region_name"), F.col("region_total").alias("aws_highest_region_amount")
    )
    top_m = bills.top_marketplace.select(
        *BILL_KEY,
        F.col("product").alias("market_highest_service"),
        F.col("product_total").alias("market_highest_service_amount"),
        F.col("pair_region").alias("market_highest_region_name"),
        F.col("pair_total").alias("market_highest_region_amount"),
    )
    joined = totals.join(top_s, BILL_KEY, "left").join(top_r, BILL_KEY, "left").join(top_m, BILL_KEY, "left")
    return joined.select(
        F.col("account_id").alias("account_num"),
        period_start("billing_period").alias("billing_period"),
        artifact_path("account_id", "billing_period", "json").alias("json_path"),
        artifact_path("account_id", "billing_period", statement_ext).alias("statement_path"),
        "aws_total_amount",
        "marketplace_total_amount",
        "aws_highest_service",
        "aws_highest_service_amount",
        "aws_highest_region_name",
        "aws_highest_region_amount",
        "market_highest_service",
        "market_highest_service_amount",
        "market_highest_region_name",
        "market_highest_region_amount",
    )


# ---------------------------------------------------------------- reference SQL

BILL_SUMMARIES_SQL = f"""
WITH t AS (SELECT account_id, billing_period, CAST(sum(cost) AS DECIMAL(28,10)) AS aws_total_amount,
                  CAST(coalesce(sum(cost) FILTER (WHERE provider = 'marketplace'), 0) AS DECIMAL(28,10)) AS marketplace_total_amount
           FROM ({BILL_ROWS_SQL}) GROUP BY ALL),
s AS ({TOP_SERVICE_SQL}),
r AS ({TOP_REGION_SQL}),
m AS ({TOP_MARKETPLACE_SQL})
SELECT t.account_id AS account_num, t.billing_period || '-01' AS billing_period,
       t.account_id || '/' || t.billing_period || '/' || t.account_id || '_' || t.billing_period || '.json' AS json_path,
       t.account_id || '/' || t.billing_period || '/' || t.account_id || '_' || t.billing_period || '.pdf' AS statement_path,
       aws_total_amount, marketplace_total_amount,
       s.service AS aws_highest_service, s.service_total AS aws_highest_service_amount,
       r.region AS aws_highest_region_name, r.region_total AS aws_highest_region_amount,
       m.product AS market_highest_service, m.product_total AS market_highest_service_amount,
       m.pair_region AS market_highest_region_name, m.pair_total AS market_highest_region_amount
FROM t LEFT JOIN s USING (account_id, billing_period) LEFT JOIN r USING (account_id, billing_period)
       LEFT JOIN m USING (account_id, billing_period)
"""
