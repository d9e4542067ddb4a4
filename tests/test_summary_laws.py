"""Laws of the refresh over the given tables, including their odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import jobs
from tillroll.plans import audits, summary
from tillroll.sources.tables import SalesTables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_audit_is_empty_after_refresh_and_rerun_only_restamps(spark, request, workspace, folder):
    t = SalesTables(spark, request.getfixturevalue(folder))
    start, end = jobs.order_range(t)
    table = jobs.stored_summary(spark, t, workspace)
    before = sorted(tuple(r) for r in table.read().where(f"report_date < '{start}'").collect())
    args = (t.sales_orders, t.order_items, t.branches, t.sales_reps)
    summary.refresh_summary(table, *args, start, end, run_time=dt.datetime(2027, 1, 1))
    audit = audits.summary_staleness_audit(table.read(), *args, start, end)
    assert audit.count() == 0
    after = sorted(tuple(r) for r in table.read().where(f"report_date < '{start}'").collect())
    assert after == before and len(before) > 0
    first = sorted(tuple(r)[:7] for r in table.read().collect())
    summary.refresh_summary(table, *args, start, end, run_time=dt.datetime(2027, 1, 2))
    assert sorted(tuple(r)[:7] for r in table.read().collect()) == first
    ids = [r.summary_id for r in table.read().collect()]
    assert len(ids) == len(set(ids))


def test_day_layout_refresh_job_equals_the_checked_load_time_refresh(spark, small_dir):
    by_day = sorted(tuple(r)[:7] for r in jobs.summary_refresh(spark, small_dir).collect())
    by_month = sorted(tuple(r)[:7] for r in jobs.summary_refresh_as_of_load(spark, small_dir).collect())
    assert by_day == by_month and len(by_day) > 0
