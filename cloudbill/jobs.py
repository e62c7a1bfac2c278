"""Ready-to-run billing jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the tables (``cost_ledger``,
``standard_ledger``, ``ledger_export``, ``region_names``,
``account_worklist``, ``billing_log``, ``bill_json``) and returns a
DataFrame.  Parameters have defaults taken from the data where a fixed
default would be arbitrary: the billing month defaults to the latest month
in the ledger, the scanned year to the latest year, the statement print
date to the fifth day after the latest stored bill's month.  Jobs that
publish files or keep run records write under a fresh folder inside the
session's shared checkpoint folder unless given a ``root``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import formats as FM
from .functions import labels as L
from .functions.keys import named_or_unassigned, period_of, trimmed_account
from .functions.locations import cdn_location as cdn_location_expr
from .functions.locations import transfer_kind, transfer_region
from .functions.paths import artifact_path
from .functions.periods import next_month_day
from .functions.periods import period_label as period_label_expr
from .functions.usage_types import decompose
from .operators import breakdowns as B
from .operators import compare as C
from .operators import daily as DC
from .operators import ledger as LG
from .operators import reconcile as RB
from .operators import records as RC
from .operators import rollups as R
from .operators import totals as TT
from .operators.ranking import numbered
from .operators.routing import route_services as route_services_op
from .plans import corrections as CL
from .plans import documents as D
from .plans import export_billing as EB
from .plans import month_close as MC
from .plans import statements as ST
from .plans import two_views as TV
from .session import new_run_dir
from .sinks.files import list_files, publish_files
from .sinks.records import RecordStore
from .sources import documents as SD
from .sources import export as EX
from .sources import tables as TB
from .streaming import totals as SS

# Instance-hour usage types: on-demand and spot.
INSTANCE_USAGE = "Box|Spot"
# Placeholder address of the bill portal; deployments pass their own.
DEFAULT_BASE_URL = "https://bills.example.invalid/"


# ---------------------------------------------------------------- inputs


def _path(root: str, name: str) -> str:
    return TB.table_path(root, name)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_declared(spark, _path(root, "cost_ledger"), TB.S.BILLING_GROUP_SCHEMA, "billing-group ledger")


def standard(spark: SparkSession, root: str) -> DataFrame:
    """Every standard-ledger row, with its two missing columns as NULL strings."""
    df = TB.read_declared(spark, _path(root, "standard_ledger"), TB.S.STANDARD_SCHEMA, "standard ledger")
    for name in TB.S.STANDARD_MISSING:
        df = df.withColumn(name, F.lit(None).cast("string"))
    return df


def region_map(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_declared(spark, _path(root, "region_names"), TB.S.REGION_MAP_SCHEMA, "region map")


def worklist(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_worklist(spark, _path(root, "account_worklist"))


def billing_log(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_billing_log(spark, _path(root, "billing_log"))


def stored_bills(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_bill_json(spark, _path(root, "bill_json"))


def billing_rows(spark: SparkSession, root: str) -> DataFrame:
    return LG.bill_rows(ledger(spark, root), "billing_group")


def cur_rows(spark: SparkSession, root: str) -> DataFrame:
    return LG.bill_rows(standard(spark, root), "cur", service_by="code")


def latest_period(spark: SparkSession, root: str) -> str:
    """The most recent billing month in the ledger ('YYYY-MM')."""
    return ledger(spark, root).select(F.max(period_of()).alias("p")).first()["p"]


def period_bounds(spark: SparkSession, root: str) -> tuple[str, str]:
    row = ledger(spark, root).select(F.min(period_of()).alias("a"), F.max(period_of()).alias("b")).first()
    return row["a"], row["b"]


def _year_periods(year: str) -> list[str]:
    return [f"{year}-{m:02d}" for m in range(1, 13)]


def _bills(spark: SparkSession, root: str) -> D.BillSet:
    return D.BillSet(billing_rows(spark, root), region_map(spark, root))


def _leaves(spark: SparkSession, root: str, routes: set[str] | None = None) -> DataFrame:
    return B.line_items(billing_rows(spark, root), region_map(spark, root), routes=routes)


def _print_date(spark: SparkSession, root: str) -> _dt.date:
    latest = stored_bills(spark, root).select(
        F.max(F.regexp_extract("object_key", r"/(\d{4}-\d{2})/", 1)).alias("p")
    ).first()["p"]
    return next_month_day(latest, MC.STATEMENT_DAY)


# ---------------------------------------------------------------- scans and row-level jobs


def scan_billing_group(spark: SparkSession, root: str, periods=None, accounts=None) -> DataFrame:
    """Billing-group rows of the chosen periods (default: every month of the latest year)."""
    if periods is None:
        periods = _year_periods(latest_period(spark, root)[:4])
    return TB.scan_billing_group(spark, _path(root, "cost_ledger"), periods, accounts)


def scan_standard_report(spark: SparkSession, root: str, periods=None, accounts=None) -> DataFrame:
    """Standard-report rows of the chosen periods (default: every month of its latest year)."""
    if periods is None:
        latest = standard(spark, root).select(F.max("billing_period").alias("p")).first()["p"]
        periods = _year_periods(latest[:4])
    return TB.scan_standard_report(spark, _path(root, "standard_ledger"), periods, accounts)


def scan_region_map(spark: SparkSession, root: str) -> DataFrame:
    return TB.scan_region_map(spark, _path(root, "region_names"))


def normalize_ledger(spark: SparkSession, root: str) -> DataFrame:
    return LG.normalize_ledger(ledger(spark, root)).select(
        "identity_line_item_id", "account_id", "billing_period", "line_item_usage_start_date",
        "line_item_usage_end_date", "line_item_unblended_cost",
    )


def select_cost_view(spark: SparkSession, root: str) -> DataFrame:
    cols = ["identity_line_item_id", "account_id", "billing_period", "cost_view", "cost"]
    bg = LG.select_cost_view(LG.normalize_ledger(ledger(spark, root)), "billing_group").select(*cols)
    cur = LG.select_cost_view(LG.normalize_ledger(standard(spark, root)), "cur").select(*cols)
    return bg.unionByName(cur)


def select_service_key(spark: SparkSession, root: str) -> DataFrame:
    return LG.select_service_key(ledger(spark, root))


def filter_usage_type(spark: SparkSession, root: str, regex: str = INSTANCE_USAGE) -> DataFrame:
    return LG.filter_usage_type(ledger(spark, root), regex).select(
        "identity_line_item_id", "account_id", "billing_period", "line_item_usage_type"
    )


def restrict_to_accounts(spark: SparkSession, root: str) -> DataFrame:
    return LG.restrict_to_accounts(ledger(spark, root), worklist(spark, root)).select(
        "identity_line_item_id", "account_id", "billing_period", "line_item_unblended_cost"
    )


def relabel_plan_negations(spark: SparkSession, root: str) -> DataFrame:
    ec2 = ledger(spark, root).where(F.col("product_servicename") == L.COMPUTE_SERVICE)
    return LG.relabel_plan_negations(ec2).select("identity_line_item_id", "line_item_line_item_type", "description")


def decompose_usage_types(spark: SparkSession, root: str) -> DataFrame:
    types = ledger(spark, root).select("line_item_usage_type").distinct()
    return types.select("line_item_usage_type", decompose().alias("d")).select("line_item_usage_type", "d.*")


def transfer_region_kind(spark: SparkSession, root: str) -> DataFrame:
    rows = ledger(spark, root).where(F.col("product_servicename") == L.TRANSFER_SERVICE)
    keys = rows.select("product_from_location", "product_to_location", "line_item_usage_type").distinct()
    return keys.select(
        "*", transfer_region().alias("transfer_region"), transfer_kind().alias("transfer_kind")
    )


def cdn_location(spark: SparkSession, root: str) -> DataFrame:
    rows = ledger(spark, root).where(F.col("product_servicename") == L.CDN_SERVICE)
    keys = rows.select("product_from_location", "product_to_location", "product_location").distinct()
    return keys.select("*", cdn_location_expr().alias("cdn_location"))


def os_heading(spark: SparkSession, root: str) -> DataFrame:
    rows = ledger(spark, root).where(F.col("product_servicename") == L.COMPUTE_SERVICE)
    systems = rows.select(F.col("product_operating_system").alias("os")).distinct()
    return systems.select("os", L.os_heading(F.col("os")).alias("heading"))


def period_label(spark: SparkSession, root: str) -> DataFrame:
    periods = ledger(spark, root).select(period_of().alias("billing_period")).distinct()
    return periods.select("billing_period", period_label_expr("billing_period").alias("label"))


def match_usage_categories(spark: SparkSession, root: str, match: str = "exact") -> DataFrame:
    rows = billing_rows(spark, root).where((F.col("provider") == "aws") & (F.col("service") == L.COMPUTE_SERVICE))
    return B.match_usage_categories(rows, match).select(
        "identity_line_item_id", "account_id", "billing_period", "line_item_usage_type", "category"
    )


def ingest_ledger_export(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of the export; rows that do not convert are stored with their reason in the folder ``quarantine``."""
    good, bad = EX.ingest_ledger_export(spark.read.parquet(_path(root, "ledger_export")))
    bad.write.parquet(quarantine or new_run_dir(spark, "rejected-export-rows"))
    return good


def quarantine_ledger_export(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Export rows that do not convert, unchanged and with the columns at fault, as stored in the folder ``quarantine``."""
    folder = quarantine or new_run_dir(spark, "rejected-export-rows")
    EX.ingest_ledger_export(spark.read.parquet(_path(root, "ledger_export")))[1].write.parquet(folder)
    return spark.read.parquet(folder).drop("bad_reason")


def bill_csv_files(spark: SparkSession, folder: str, region_map: DataFrame, store: str | None = None) -> DataFrame:
    """Bill every account and month of a ledger delivered as CSV files; one outcome row per bill."""
    return EB.bill_export(EX.read_export_csv(spark, folder), region_map, RecordStore(store or new_run_dir(spark, "csv-bills")))


def rebill_corrected_ledger(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take the export as a correction of the ledger; only bills that it changes are billed anew."""
    delivery = spark.read.parquet(_path(root, "ledger_export"))
    return CL.rebill_corrections(ledger(spark, root), delivery, region_map(spark, root), RecordStore(store or new_run_dir(spark, "corrections")))


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return RC.ledger_quality_report(ledger(spark, root))


# ---------------------------------------------------------------- totals


def account_totals(spark: SparkSession, root: str) -> DataFrame:
    return TT.account_totals(billing_rows(spark, root))


def provider_totals(spark: SparkSession, root: str) -> DataFrame:
    return TT.provider_totals(billing_rows(spark, root))


def service_totals(spark: SparkSession, root: str) -> DataFrame:
    return TT.service_totals(billing_rows(spark, root))


def split_provider(spark: SparkSession, root: str) -> DataFrame:
    return LG.split_provider(billing_rows(spark, root))


def bill_inventory(spark: SparkSession, root: str) -> DataFrame:
    return TT.bill_inventory(billing_rows(spark, root))


def approx_bill_inventory(spark: SparkSession, root: str) -> DataFrame:
    return TT.approx_bill_inventory(billing_rows(spark, root))


def blank_location_counts(spark: SparkSession, root: str) -> DataFrame:
    return TT.blank_location_counts(billing_rows(spark, root))


def observed_period(spark: SparkSession, root: str) -> DataFrame:
    return TT.observed_period(billing_rows(spark, root))


def savings_plan_discounts(spark: SparkSession, root: str) -> DataFrame:
    return TT.savings_plan_discounts(billing_rows(spark, root))


def savings_plan_fees(spark: SparkSession, root: str) -> DataFrame:
    return TT.savings_plan_fees(billing_rows(spark, root))


def route_services(spark: SparkSession, root: str) -> DataFrame:
    return route_services_op(billing_rows(spark, root)).select("account_id", "billing_period", "service", "blank", "route")


def top_service(spark: SparkSession, root: str) -> DataFrame:
    return R.top_service(service_totals(spark, root)).select("account_id", "billing_period", "service", "service_total")


def rank_services(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Services of each bill by cost, in one month or, without ``period``, in the whole ledger."""
    rows = LG.bill_rows(TB.scan_billing_group(spark, _path(root, "cost_ledger"), [period])) if period else billing_rows(spark, root)
    return R.rank_services(TT.service_totals(rows)).select(
        "account_id", "billing_period", "service", "service_total", "rank"
    )


def rank_latest_services(spark: SparkSession, root: str) -> DataFrame:
    """Services of each bill of the latest ledger month by cost."""
    return rank_services(spark, root, latest_period(spark, root))


def named_services_only(spark: SparkSession, root: str) -> DataFrame:
    return C.named_services_only(cur_rows(spark, root))


def compare_cost_views(spark: SparkSession, root: str) -> DataFrame:
    return C.compare_cost_views(cur_rows(spark, root), billing_rows(spark, root)).select(
        "account_id", "billing_period", "service", "cur_cost", "billing_cost", "difference", "percent"
    )


def compare_view_totals(spark: SparkSession, root: str) -> DataFrame:
    return C.compare_view_totals(cur_rows(spark, root), billing_rows(spark, root))


def stack_cost_views(spark: SparkSession, root: str) -> DataFrame:
    return C.stack_cost_views(billing_rows(spark, root), cur_rows(spark, root))


def explain_cost_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each service of each account changed from the month before."""
    return RB.explain_cost_changes(billing_rows(spark, root))


def payer_bills(spark: SparkSession, root: str) -> DataFrame:
    """One monthly bill per paying account, with the part of each linked account."""
    return RB.payer_bills(ledger(spark, root))


def share_savings_plan_fees(spark: SparkSession, root: str) -> DataFrame:
    """Each account's part of its payer's savings-plan fees, by the usage the plans covered."""
    return RB.share_savings_plan_fees(ledger(spark, root))


def daily_costs(spark: SparkSession, root: str) -> DataFrame:
    """What each account spent per day on each service."""
    return DC.daily_costs(billing_rows(spark, root))


def unusual_cost_days(spark: SparkSession, root: str, days: int = 28, factor: int = 3) -> DataFrame:
    """Days on which an account spent far more than in the weeks before, with the service that rose most."""
    return DC.unusual_cost_days(daily_costs(spark, root), days, factor)


def reconcile_stored_bills(spark: SparkSession, root: str) -> DataFrame:
    """Every bill with its state across ledger, run records and stored documents."""
    return RB.reconcile_stored_bills(account_totals(spark, root), billing_log(spark, root), stored_bills(spark, root))


# ---------------------------------------------------------------- breakdowns


def lookup_region_names(spark: SparkSession, root: str) -> DataFrame:
    mkt = ledger(spark, root).where(F.col("bill_billing_entity") == "AWS Marketplace").select("product_region").distinct()
    return B.lookup_region_names(mkt, region_map(spark, root)).select("product_region", "region_name")


def bill_line_items(spark: SparkSession, root: str) -> DataFrame:
    return _leaves(spark, root).select(
        "account_id", "billing_period", "provider", "service", "route", "scope", "region", "pattern",
        "line_item_line_item_description", "line_item_usage_type", "pricing_unit", "label", "usage", "cost",
    )


def order_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Every item's place in its service's display order, however many items a service has."""
    return numbered(_leaves(spark, root), [*LG.VIEW_KEY, "provider", "service"], B.display_order(), "position").select(
        "account_id", "billing_period", "provider", "service", "route", "region", "pattern",
        "line_item_line_item_description", "line_item_usage_type", "pricing_unit", "position",
    )


def marketplace_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.marketplace_breakdown(_leaves(spark, root, {"marketplace"}))


def marketplace_flat(spark: SparkSession, root: str) -> DataFrame:
    return B.marketplace_flat(billing_rows(spark, root))


def compute_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.compute_breakdown(_leaves(spark, root, {"compute"}))


def compute_by_os(spark: SparkSession, root: str) -> DataFrame:
    return B.compute_by_os(_leaves(spark, root, {"compute"}))


def load_balancer_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.load_balancer_breakdown(_leaves(spark, root, {"load_balancer"}))


def named_global_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.named_global_breakdown(_leaves(spark, root, {"named_global"}))


def data_transfer_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.data_transfer_breakdown(_leaves(spark, root, {"transfer"}))


def cdn_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.cdn_breakdown(_leaves(spark, root, {"cdn"}))


def regional_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.regional_breakdown(_leaves(spark, root, {"regional"}))


def global_fallback_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return B.global_fallback_breakdown(_leaves(spark, root, {"global"}))


def densify_transfer_kinds(spark: SparkSession, root: str) -> DataFrame:
    return B.densify_transfer_kinds(_leaves(spark, root, {"transfer"}))


def hierarchy_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return R.hierarchy_subtotals(_leaves(spark, root)).drop("cost_view")


def top_region(spark: SparkSession, root: str) -> DataFrame:
    placed = _leaves(spark, root, {"compute", "load_balancer", "transfer", "cdn", "regional"})  # other routes have no regions or are not first party
    return R.top_region(R.hierarchy_subtotals(placed))


def top_marketplace(spark: SparkSession, root: str) -> DataFrame:
    return R.top_marketplace(billing_rows(spark, root), region_map(spark, root))


def audit_unprocessed(spark: SparkSession, root: str) -> DataFrame:
    rows = billing_rows(spark, root)
    return R.audit_unprocessed(rows, B.line_items(rows, region_map(spark, root)))


def usage_with_units(spark: SparkSession, root: str) -> DataFrame:
    return _leaves(spark, root).select(
        "account_id", "billing_period", "service", "line_item_line_item_description", "line_item_usage_type",
        "pricing_unit", FM.usage_with_units("usage", "pricing_unit").alias("usage_text"),
    )


def format_usage(spark: SparkSession, root: str) -> DataFrame:
    texts = _leaves(spark, root).select(
        "account_id", "billing_period", "service", "line_item_line_item_description",
        FM.usage_with_units("usage", "pricing_unit").alias("usage_text"),
    )
    return texts.withColumn("shown", FM.format_usage("usage_text"))


def usage_label(spark: SparkSession, root: str) -> DataFrame:
    keys = _leaves(spark, root).select("route", "service", "line_item_usage_type", "product_product_family").distinct()
    return keys.withColumn(
        "label", L.usage_label(F.col("route"), F.col("service"), F.col("line_item_usage_type"), F.col("product_product_family"))
    )


def format_money(spark: SparkSession, root: str) -> DataFrame:
    t = account_totals(spark, root)
    return t.select(
        "account_id", "billing_period", FM.money_cover("total_cost").alias("cover"),
        FM.money_body("total_cost").alias("body"), FM.money_savings("total_cost").alias("savings"),
    )


def artifact_paths(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    t = account_totals(spark, root)
    return t.select(
        "account_id",
        "billing_period",
        artifact_path("account_id", "billing_period", "json").alias("json_path"),
        artifact_path("account_id", "billing_period", "pdf").alias("statement_path"),
        F.concat(F.lit(base_url), artifact_path("account_id", "billing_period", "json")).alias("url"),
    )


# ---------------------------------------------------------------- documents and statements


def nest_charges(spark: SparkSession, root: str) -> DataFrame:
    """Nested charges of every bill; one read path from ledger to output, so nothing is checkpointed."""
    bills = _bills(spark, root)
    nested = D.nest_charges(bills.positioned)
    return nested.select("account_id", "billing_period", "provider", "services", F.to_json("services").alias("services_json"))


def bill_documents(spark: SparkSession, root: str, layout: str = "current") -> DataFrame:
    return D.bill_documents(_bills(spark, root).materialize(), layout)


def two_view_bill_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with both cost views under one root; returns the charges they state."""
    docs = TV.two_view_documents(ledger(spark, root), standard(spark, root), region_map(spark, root)).checkpoint(eager=True)
    return TV.document_charges(docs)


def bill_summaries(spark: SparkSession, root: str) -> DataFrame:
    return D.bill_summaries(_bills(spark, root).materialize())


def read_bill_documents(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """A header row for each readable stored bill; the others are listed with their reason in the folder ``quarantine``."""
    bills = stored_bills(spark, root)
    SD.quarantined_documents(bills).write.parquet(quarantine or new_run_dir(spark, "rejected-bills"))
    return SD.read_bill_documents(bills)


def quarantine_bill_documents(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Stored bills that cannot be read, whole and with the reason, as stored in the folder ``quarantine``."""
    folder = quarantine or new_run_dir(spark, "rejected-bills")
    SD.quarantined_documents(stored_bills(spark, root)).write.parquet(folder)
    return spark.read.parquet(folder)


def statement_grand_total(spark: SparkSession, root: str) -> DataFrame:
    docs = SD.charged_bills(stored_bills(spark, root))
    return docs.select(
        "object_key",
        ST.grand_total("bill").alias("grand_total"),
        F.col("bill.account_details.total_cost").cast("decimal(28,10)").alias("stated_total"),
    )


def statement_headers(spark: SparkSession, root: str, printed_on: _dt.date | None = None) -> DataFrame:
    printed_on = printed_on or _print_date(spark, root)
    return ST.statement_headers(SD.charged_bills(stored_bills(spark, root)), printed_on)


def statement_lines(spark: SparkSession, root: str) -> DataFrame:
    return ST.statement_lines(SD.charged_bills(stored_bills(spark, root)))


def render_statements(spark: SparkSession, root: str, printed_on: _dt.date | None = None) -> DataFrame:
    printed_on = printed_on or _print_date(spark, root)
    return ST.render_statements(SD.charged_bills(stored_bills(spark, root)), printed_on)


# ---------------------------------------------------------------- sinks


def write_bill_json(spark: SparkSession, root: str, period: str | None = None, out: str | None = None) -> DataFrame:
    """Publish the bill JSON of every account with rows in ``period``; returns the files written."""
    period = period or latest_period(spark, root)
    out = out or new_run_dir(spark, "bills")
    rows = LG.bill_rows(TB.scan_billing_group(spark, _path(root, "cost_ledger"), [period]))
    docs = D.bill_documents(D.BillSet(rows, region_map(spark, root)).materialize())
    publish_files(docs.select(F.col("json_path").alias("path"), F.col("body").alias("content")), out)
    listed = list_files(spark, out, "*.json")
    return (
        docs.select("account_id", "billing_period", F.col("json_path").alias("path"))
        .join(listed, "path")
        .where(F.col("bytes") > 0)
        .select("account_id", "billing_period", "path")
    )


def write_statements(spark: SparkSession, root: str, out: str | None = None, printed_on: _dt.date | None = None) -> DataFrame:
    """Publish a text statement for every readable stored bill; returns the files written."""
    printed_on = printed_on or _print_date(spark, root)
    out = out or new_run_dir(spark, "statements")
    rendered = ST.render_statements(SD.charged_bills(stored_bills(spark, root)), printed_on)
    files = rendered.select("object_key", MC.statement_path(F.col("object_key")).alias("path"), "text")
    publish_files(files.select("path", F.col("text").alias("content")), out)
    listed = list_files(spark, out, "*." + MC.STATEMENT_EXT)
    return files.select("object_key", "path").join(listed, "path").select("object_key", "path", "bytes")


def write_compute_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute items as CSV with a header, one folder per period, read back with the declared types.

    NULL is written as ``\\N`` and '' as a quoted empty field, so they stay apart;
    a text that starts with a backslash gets another in front, so it is never
    taken for NULL.  Surrounding white space is kept exactly.
    """
    out = out or new_run_dir(spark, "compute-csv")
    rows = compute_breakdown(spark, root).select(
        "account_id", "billing_period", "region", "pattern", F.col("description").alias("line_item_line_item_description"),
        "line_item_usage_type", "pricing_unit", F.col("usage").alias("usage_amount"), "cost",
    )
    texts = [name for name, kind in rows.dtypes if kind == "string" and name != "billing_period"]
    rows = rows.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})
    options = {
        "header": "true",
        "nullValue": "\\N",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    rows.write.partitionBy("billing_period").options(**options).csv(out)
    schema = (
        "account_id string, region string, pattern string, line_item_line_item_description string, "
        "line_item_usage_type string, pricing_unit string, usage_amount decimal(28,10), cost decimal(28,10), "
        "billing_period string"
    )
    back = (
        spark.read.schema(schema)
        .options(header="true", multiLine="true", nullValue="\\N", emptyValue="", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(out)
    )
    back = back.withColumns({c: F.when(F.col(c).startswith("\\"), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in texts})
    return back.select(
        "account_id", "billing_period", "region", "pattern", "line_item_line_item_description",
        "line_item_usage_type", "pricing_unit", "usage_amount", "cost",
    )


# ---------------------------------------------------------------- run records and the month close


def _latest_log_period(spark: SparkSession, root: str) -> str:
    return billing_log(spark, root).select(F.max("billing_period").alias("p")).first()["p"][:7]


def pending_accounts(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    period = period or _latest_log_period(spark, root)
    return RC.pending_accounts(worklist(spark, root), billing_log(spark, root), period)


def accounts_without_data(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    period = period or latest_period(spark, root)
    listed = worklist(spark, root).select(trimmed_account("account_id").alias("account_id"))
    return RC.accounts_without_data(listed, ledger(spark, root), period)


def billing_run_status(spark: SparkSession, root: str) -> DataFrame:
    return RC.billing_run_status(billing_log(spark, root))


def month_close(spark: SparkSession, root: str, period: str | None = None, store: str | None = None) -> MC.MonthCloseResult:
    period = period or latest_period(spark, root)
    store_ = RecordStore(store or new_run_dir(spark, "month-close"))
    return MC.run_month_close(
        spark, _path(root, "cost_ledger"), region_map(spark, root), worklist(spark, root), billing_log(spark, root), period, store_
    )


def month_close_billing(spark: SparkSession, root: str, period: str | None = None, store: str | None = None) -> DataFrame:
    """Bill every pending worklist account for the month; one outcome row per pending account."""
    return month_close(spark, root, period, store).outcomes


def resume_month_close(spark: SparkSession, root: str, period: str | None = None, store: str | None = None) -> DataFrame:
    """Finish a month close; every account counted as billed afterwards, from the log or from this run."""
    result = month_close(spark, root, period, store)
    rec = RC.record_period(result.period)
    from_log = result.already_billed.select("account_num", F.lit(rec).alias("billing_period"), F.lit("log").alias("source"))
    from_run = result.outcomes.where(F.col("outcome") == "billed").select(
        "account_num", "billing_period", F.lit("run").alias("source")
    )
    return from_log.unionByName(from_run)


def backfill_billing(spark: SparkSession, root: str, first: str | None = None, last: str | None = None, store: str | None = None) -> DataFrame:
    """Month closes over a range (default: every month in the ledger), oldest first."""
    if first is None or last is None:
        lo, hi = period_bounds(spark, root)
        first, last = first or lo, last or hi
    store_ = RecordStore(store or new_run_dir(spark, "backfill"))
    return MC.run_backfill(
        spark, _path(root, "cost_ledger"), region_map(spark, root), worklist(spark, root), billing_log(spark, root), first, last, store_
    )


def record_bill_summaries(spark: SparkSession, root: str, period: str | None = None, store: str | None = None) -> DataFrame:
    """Bill every account with ledger rows in the month, listed on the worklist or not, and store the summaries of new bills."""
    period = period or latest_period(spark, root)
    accounts = TB.scan_billing_group(spark, _path(root, "cost_ledger"), [period]).select(F.col("line_item_usage_account_id").alias("account_id"))
    return MC.run_month_close(
        spark, _path(root, "cost_ledger"), region_map(spark, root), accounts.where("trim(account_id) <> ''"), billing_log(spark, root), period,
        RecordStore(store or new_run_dir(spark, "summaries")),
    ).summaries.select(
        "account_num", "billing_period", "aws_total_amount", "marketplace_total_amount"
    )


def record_bill_failures(spark: SparkSession, root: str, period: str | None = None, store: str | None = None) -> DataFrame:
    return month_close(spark, root, period, store).failures


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, root: str, build, schema: str) -> DataFrame:
    work = new_run_dir(spark, "stream")
    stream = SS.ledger_stream(spark, root, glob="cost_ledger.parquet")
    SS.run_to_completion(build(stream), f"{work}/out", f"{work}/checkpoint")
    return SS.latest_snapshot(spark, f"{work}/out", schema)


def streaming_account_totals(spark: SparkSession, root: str) -> DataFrame:
    return _stream(
        spark, root, SS.account_totals_stream,
        "account_id string, billing_period string, total_cost decimal(28,10), rows bigint",
    )


def streaming_service_totals(spark: SparkSession, root: str) -> DataFrame:
    return _stream(
        spark, root, SS.service_totals_stream,
        "account_id string, billing_period string, service string, service_total decimal(28,10)",
    )


def streaming_unclaimed_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stream(
        spark, root, SS.unclaimed_rows_stream,
        "account_id string, billing_period string, unclaimed_rows bigint, unclaimed_cost decimal(28,10)",
    )
