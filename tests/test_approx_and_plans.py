"""Sketch accuracy, and plan shape: pruning, no Python UDFs, no cartesian products."""

from __future__ import annotations

import pytest

from cloudbill import jobs
from cloudbill.operators import breakdowns as B
from cloudbill.operators import totals
from cloudbill.operators.ranking import numbered

from .compare import duck, rows_of_duck


def test_approx_inventory_is_close_and_exact_when_small(spark, sf001):
    cols, exact = rows_of_duck(duck(sf001), totals.APPROX_BILL_INVENTORY_EXACT_SQL)
    want = {(r[0], r[1]): r[2:] for r in exact}
    got = {(r.account_id, r.billing_period): (r.rows, r.usage_types, r.descriptions, r.line_item_ids)
           for r in jobs.approx_bill_inventory(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (rows, *estimates) in got.items():
        assert rows == want[key][0]
        for est, true in zip(estimates, want[key][1:]):
            if true <= 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["bill_line_items", "order_line_items", "hierarchy_subtotals", "compare_cost_views", "bill_summaries", "densify_transfer_kinds"],
)
def test_plans_stay_in_the_jvm_and_never_pair_all_rows(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_month_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.rank_services(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "line_item_usage_start_date" not in scan and "identity_line_item_id" not in scan


def test_items_of_a_hot_service_are_numbered_range_by_range(spark, sf001):
    leaves = jobs._leaves(spark, sf001).checkpoint()
    key = ["account_id", "billing_period", "cost_view", "provider", "service"]
    split = numbered(leaves, key, B.display_order(), "position", partitions=40)
    whole = B.with_positions(leaves)
    assert split.columns == whole.columns and split.dtypes == whole.dtypes
    assert split.exceptAll(whole).count() == 0 and split.count() == whole.count()
