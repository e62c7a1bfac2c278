"""Month close steps: published files, records after files, reruns that add nothing."""

from __future__ import annotations

import json
import os

from cloudbill import jobs


def _close(spark, folder, store, period=None):
    return jobs.month_close(spark, folder, period, store)


def test_resume_counts_earlier_runs_as_logged(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.resume_month_close(spark, sf001, store=store).collect()
    again = jobs.resume_month_close(spark, sf001, store=store).collect()
    assert sorted((r.account_num, r.billing_period) for r in first) == sorted((r.account_num, r.billing_period) for r in again)
    assert {r.source for r in again} == {"log"}
    assert "run" in {r.source for r in first}


def test_backfill_twice_bills_nothing_new(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.backfill_billing(spark, sf001, first="2025-04", last="2025-06", store=store)
    assert first.count() > 0
    assert set(r.billing_period for r in first.collect()) <= {"2025-04-01", "2025-05-01", "2025-06-01"}
    again = jobs.backfill_billing(spark, sf001, first="2025-04", last="2025-06", store=store)
    assert again.count() == 0
