"""Each job with the reference SQL that states its result."""

from cloudbill import jobs
from cloudbill.functions import formats, labels, locations, usage_types
from cloudbill.operators import breakdowns, daily, ledger, reconcile, records, rollups, routing, totals
from cloudbill.plans import documents, month_close

CASES = {
    "daily_costs": (jobs.daily_costs, daily.DAILY_COSTS_SQL),
    "unusual_cost_days": (jobs.unusual_cost_days, daily.UNUSUAL_COST_DAYS_SQL),
    "explain_cost_changes": (jobs.explain_cost_changes, reconcile.EXPLAIN_COST_CHANGES_SQL),
    "payer_bills": (jobs.payer_bills, reconcile.PAYER_BILLS_SQL),
    "account_totals": (jobs.account_totals, totals.ACCOUNT_TOTALS_SQL),
    "provider_totals": (jobs.provider_totals, totals.PROVIDER_TOTALS_SQL),
    "service_totals": (jobs.service_totals, totals.SERVICE_TOTALS_SQL),
    "split_provider": (jobs.split_provider, ledger.SPLIT_PROVIDER_SQL),
    "bill_inventory": (jobs.bill_inventory, totals.BILL_INVENTORY_SQL),
    "blank_location_counts": (jobs.blank_location_counts, totals.BLANK_LOCATION_COUNTS_SQL),
    "observed_period": (jobs.observed_period, totals.OBSERVED_PERIOD_SQL),
    "savings_plan_discounts": (jobs.savings_plan_discounts, totals.SAVINGS_PLAN_DISCOUNTS_SQL),
    "savings_plan_fees": (jobs.savings_plan_fees, totals.SAVINGS_PLAN_FEES_SQL),
    "streaming_account_totals": (jobs.streaming_account_totals, totals.STREAMING_ACCOUNT_TOTALS_SQL),
    "streaming_service_totals": (jobs.streaming_service_totals, totals.STREAMING_SERVICE_TOTALS_SQL),
    "streaming_unclaimed_rows": (jobs.streaming_unclaimed_rows, totals.STREAMING_UNCLAIMED_ROWS_SQL),
    "normalize_ledger": (jobs.normalize_ledger, ledger.NORMALIZE_LEDGER_SQL),
    "select_cost_view": (jobs.select_cost_view, ledger.SELECT_COST_VIEW_SQL),
    "select_service_key": (jobs.select_service_key, ledger.SELECT_SERVICE_KEY_SQL),
    "filter_usage_type": (jobs.filter_usage_type, ledger.FILTER_INSTANCE_USAGE_SQL),
    "relabel_plan_negations": (jobs.relabel_plan_negations, ledger.RELABEL_PLAN_NEGATIONS_SQL),
    "restrict_to_accounts": (jobs.restrict_to_accounts, ledger.RESTRICT_TO_ACCOUNTS_SQL),
    "pending_accounts": (jobs.pending_accounts, records.PENDING_ACCOUNTS_SQL),
    "accounts_without_data": (jobs.accounts_without_data, records.ACCOUNTS_WITHOUT_DATA_SQL),
    "billing_run_status": (jobs.billing_run_status, records.BILLING_RUN_STATUS_SQL),
    "ledger_quality_report": (jobs.ledger_quality_report, records.LEDGER_QUALITY_REPORT_SQL),
    "os_heading": (jobs.os_heading, labels.OS_HEADING_SQL),
    "transfer_region_kind": (jobs.transfer_region_kind, locations.TRANSFER_REGION_KIND_SQL),
    "cdn_location": (jobs.cdn_location, locations.CDN_LOCATION_SQL),
    "decompose_usage_types": (jobs.decompose_usage_types, usage_types.DECOMPOSE_USAGE_TYPES_SQL),
    "format_money": (jobs.format_money, formats.FORMAT_MONEY_SQL),
    "route_services": (jobs.route_services, routing.ROUTE_SERVICES_SQL),
    "scan_region_map": (jobs.scan_region_map, breakdowns.SCAN_REGION_MAP_SQL),
    "lookup_region_names": (jobs.lookup_region_names, breakdowns.LOOKUP_REGION_NAMES_SQL),
    "marketplace_breakdown": (jobs.marketplace_breakdown, breakdowns.MARKETPLACE_BREAKDOWN_SQL),
    "marketplace_flat": (jobs.marketplace_flat, breakdowns.MARKETPLACE_FLAT_SQL),
    "compute_breakdown": (jobs.compute_breakdown, breakdowns.COMPUTE_BREAKDOWN_SQL),
    "compute_by_os": (jobs.compute_by_os, breakdowns.COMPUTE_BY_OS_SQL),
    "load_balancer_breakdown": (jobs.load_balancer_breakdown, breakdowns.LOAD_BALANCER_BREAKDOWN_SQL),
    "named_global_breakdown": (jobs.named_global_breakdown, breakdowns.NAMED_GLOBAL_BREAKDOWN_SQL),
    "data_transfer_breakdown": (jobs.data_transfer_breakdown, breakdowns.DATA_TRANSFER_BREAKDOWN_SQL),
    "cdn_breakdown": (jobs.cdn_breakdown, breakdowns.CDN_BREAKDOWN_SQL),
    "regional_breakdown": (jobs.regional_breakdown, breakdowns.REGIONAL_BREAKDOWN_SQL),
    "global_fallback_breakdown": (jobs.global_fallback_breakdown, breakdowns.GLOBAL_FALLBACK_BREAKDOWN_SQL),
    "bill_line_items": (jobs.bill_line_items, breakdowns.BILL_LINE_ITEMS_SQL),
    "densify_transfer_kinds": (jobs.densify_transfer_kinds, breakdowns.DENSIFY_TRANSFER_KINDS_SQL),
    "usage_with_units": (jobs.usage_with_units, breakdowns.USAGE_WITH_UNITS_SQL),
    "format_usage": (jobs.format_usage, breakdowns.FORMAT_USAGE_SQL),
    "usage_label": (jobs.usage_label, breakdowns.USAGE_LABEL_SQL),
    "top_service": (jobs.top_service, rollups.TOP_SERVICE_SQL),
    "rank_services": (jobs.rank_latest_services, rollups.RANK_LATEST_MONTH_SQL),
    "hierarchy_subtotals": (jobs.hierarchy_subtotals, rollups.HIERARCHY_SUBTOTALS_SQL),
    "top_region": (jobs.top_region, rollups.TOP_REGION_SQL),
    "top_marketplace": (jobs.top_marketplace, rollups.TOP_MARKETPLACE_SQL),
    "audit_unprocessed": (jobs.audit_unprocessed, rollups.AUDIT_UNPROCESSED_SQL),
    "bill_summaries": (jobs.bill_summaries, documents.BILL_SUMMARIES_SQL),
    "month_close_billing": (jobs.month_close_billing, month_close.MONTH_CLOSE_OUTCOMES_SQL),
    "resume_month_close": (jobs.resume_month_close, month_close.RESUME_OUTCOMES_SQL),
    "record_bill_failures": (jobs.record_bill_failures, month_close.RECORDED_FAILURES_SQL),
    "backfill_billing": (jobs.backfill_billing, month_close.BACKFILL_OUTCOMES_SQL),
}
