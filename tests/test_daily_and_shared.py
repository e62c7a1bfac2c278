"""Costs by day, unusual days, and savings-plan fees shared between accounts, on small made-up ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from cloudbill import jobs
from cloudbill.operators.daily import daily_costs, unusual_cost_days
from cloudbill.operators.ledger import bill_rows
from cloudbill.operators.reconcile import share_savings_plan_fees

from .ledger_rows import ledger, row

STORAGE = "Amazon Simple Storage Service"


def day(number, hour=0):
    return dt.datetime(2024, 10, 1, hour) + dt.timedelta(days=number)


def spent(cost, start, end, **values):
    return row(line_item_unblended_cost=cost, line_item_usage_start_date=start, line_item_usage_end_date=end, **values)


def test_charges_are_spread_over_their_days(spark):
    def days(*rows):
        return {r.usage_date and r.usage_date.isoformat(): r.cost for r in daily_costs(bill_rows(ledger(spark, *rows))).collect()}

    third = Decimal("3.3333333333")
    assert days(spent("10", day(0, 5), day(3))) == {"2024-10-01": third + Decimal("0.0000000001"), "2024-10-02": third, "2024-10-03": third}
    assert days(spent("-10", day(0), day(2, 1))) == {"2024-10-01": -third - Decimal("0.0000000001"), "2024-10-02": -third, "2024-10-03": -third}
    assert days(spent("1", day(0), None), spent("2", day(0), day(0)), spent("4", day(0, 9), day(0, 1)), spent("8", day(0), day(1))) == {"2024-10-01": 15}
    assert days(spent("5", None, day(3)), spent(None, day(1), day(2))) == {None: 5, "2024-10-02": 0}
    assert days() == {}


def test_days_add_up_to_the_bill(spark, odd):
    daily = jobs.daily_costs(spark, odd).groupBy("account_id", "billing_period").agg({"cost": "sum"})
    assert {tuple(r) for r in daily.collect()} == {tuple(r) for r in jobs.account_totals(spark, odd).select("account_id", "billing_period", "total_cost").collect()}


def test_a_day_is_judged_by_the_days_before(spark):
    other = dict(product_servicename="Other")
    rows = [spent("1", day(n), day(n + 1)) for n in range(0, 6)] + [spent("4", day(6), day(7)), spent("3", day(6), day(7), **other), spent("1", day(12), day(13))]
    found = unusual_cost_days(daily_costs(bill_rows(ledger(spark, *rows))), days=4, factor=3).collect()
    # both services rise by 3 a day on the seventh day, so the name decides; nothing was spent in the four days before the last
    assert [tuple(r) for r in sorted(found, key=lambda r: r.usage_date)] == [
        ("000000000001", dt.date(2024, 10, 7), 7, 4, "aws", STORAGE, 4), ("000000000001", dt.date(2024, 10, 13), 1, 0, "aws", STORAGE, 1)]


def test_fees_follow_covered_usage(spark):
    def plan(kind, cost, account, payer="p"):
        return row(line_item_line_item_type="SavingsPlan" + kind, line_item_unblended_cost=cost, line_item_usage_account_id=account, bill_payer_account_id=payer)

    rows = [
        plan("RecurringFee", "100", "a"), plan("CoveredUsage", "1", "b"), plan("CoveredUsage", "2", " c "), plan("CoveredUsage", "-5", "d"), plan("CoveredUsage", None, None),
        plan("RecurringFee", "7", "a", ""), plan("CoveredUsage", "-1", "b", None), plan("Negation", "50", "e"),
    ]
    found = {(r.payer_id, r.account_id): (r.booked_fee, r.covered_cost, r.shared_fee, r.change) for r in share_savings_plan_fees(ledger(spark, *rows)).collect()}
    third = Decimal("33.3333333333")
    assert found == {
        ("p", "Unassigned"): (0, 0, 0, 0), ("p", "a"): (100, 0, 0, -100), ("p", "b"): (0, 1, third, third), ("p", "c"): (0, 2, 100 - third, 100 - third), ("p", "d"): (0, -5, 0, 0),
        ("Unassigned", "a"): (7, 0, 7, 0), ("Unassigned", "b"): (0, -1, 0, 0),
    }


def test_shared_fees_add_up(spark, sf001):
    groups = {}
    for r in jobs.share_savings_plan_fees(spark, sf001).collect():
        groups.setdefault((r.payer_id, r.billing_period), []).append(r)
    assert groups
    for rows in groups.values():
        fees, covered = sum(r.booked_fee for r in rows), sum(max(r.covered_cost, 0) for r in rows)
        assert sum(r.shared_fee for r in rows) == fees
        for r in rows:
            exact = Fraction(fees) * Fraction(max(r.covered_cost, 0)) / Fraction(covered) if covered else Fraction(r.booked_fee)
            assert abs(Fraction(r.shared_fee) - exact) <= Fraction(1, 100)
