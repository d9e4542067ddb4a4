"""The range refresh against a plain pandas computation of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from tillroll import jobs
from tillroll.plans import summary
from tillroll.sources.tables import SalesTables

START, END = dt.date(2026, 3, 1), dt.date(2026, 5, 31)
RUN = dt.datetime(2027, 1, 1, 6, 0)


def expected_summary(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """(rows outside the range, in-range keys and measures) computed row by row in pandas."""
    def read(name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{folder}/{name}.parquet")

    orders, items = read("sales_orders"), read("order_items")
    branches, reps, stored = read("branches"), read("sales_reps"), read("daily_sales_summary")

    current = {}
    for oid, group in orders.drop_duplicates().groupby("order_id", dropna=False):
        latest = group[group.created_at == group.created_at.max()]
        if len(latest) == 1:
            current[oid] = latest.iloc[0]
    lines = items.drop_duplicates(subset=["order_item_id"])
    per_order = {}
    for oid, group in lines.groupby("order_id"):
        q = [x for x in group.quantity if pd.notna(x)]
        s = [Decimal(int(a)) * b for a, b in zip(group.quantity, group.unit_price) if pd.notna(a) and b is not None]
        per_order[oid] = (sum(q) if q else None, sum(s) if s else None)
    known_b, known_r = set(branches.branch_id), set(reps.sales_rep_id)
    fresh = {}
    for oid, row in current.items():
        day = row.order_date.date()
        if row.status not in ("Completed", "Pending") or not START <= day <= END or oid not in per_order:
            continue
        if row.branch_id not in known_b or pd.isna(row.sales_rep_id) or row.sales_rep_id not in known_r:
            continue
        key = (day, int(row.branch_id), int(row.sales_rep_id))
        n, q, s = fresh.get(key, (0, 0, Decimal("0")))
        q_add, s_add = per_order[oid]
        fresh[key] = (n + 1, q + (q_add or 0), s + (s_add or Decimal("0")))
    outside = stored[(stored.report_date < START) | (stored.report_date > END)]
    inside = pd.DataFrame(
        [(*k, *v) for k, v in fresh.items()],
        columns=["report_date", "branch_id", "sales_rep_id", "total_orders", "total_items", "gross_sales"],
    )
    return outside, inside


@pytest.mark.parametrize("by_day", [False, True])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refresh_matches_brute_force(spark, request, workspace, folder, by_day):
    data_dir = request.getfixturevalue(folder)
    t = SalesTables(spark, data_dir)
    table = jobs.stored_summary(spark, t, workspace, by_day=by_day)
    before = {(r.report_date, r.branch_id, r.sales_rep_id): r.summary_id for r in table.read().collect()}
    mark = table.high_water_mark()
    summary.refresh_summary(table, t.sales_orders, t.order_items, t.branches, t.sales_reps, START, END, RUN)
    rows = table.read().collect()

    outside, inside = expected_summary(data_dir)
    got_out = sorted((r.summary_id, r.report_date, r.total_orders, r.gross_sales)
                     for r in rows if not START <= r.report_date <= END)
    want_out = sorted((int(r.summary_id), r.report_date, int(r.total_orders), r.gross_sales)
                      for r in outside.itertuples())
    assert got_out == want_out

    got_in = {(r.report_date, r.branch_id, r.sales_rep_id): (r.total_orders, r.total_items, r.gross_sales)
              for r in rows if START <= r.report_date <= END}
    want_in = {(r.report_date, r.branch_id, r.sales_rep_id): (r.total_orders, r.total_items, r.gross_sales)
               for r in inside.itertuples()}
    assert got_in == want_in and len(got_in) > 0
    for r in rows:
        if START <= r.report_date <= END:
            key = (r.report_date, r.branch_id, r.sales_rep_id)
            assert r.refreshed_at == RUN
            assert r.summary_id == before[key] if key in before else r.summary_id > mark
