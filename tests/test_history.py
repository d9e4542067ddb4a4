"""The nightly history equals the summary computed anew after every night."""

from __future__ import annotations

import datetime as dt

import edge
from pyspark.sql import functions as F
from test_monthly import later

from tillroll import jobs
from tillroll.operators.dimensions import keep_known_keys
from tillroll.plans import history, reports
from tillroll.schemas import SUMMARY_KEY
from tillroll.sources.tables import SalesTables

DAYS = "2000-01-01", "2100-01-01"


def after_each_night(orders, items, dims) -> list[tuple]:
    """Brute force: the whole aggregate after every night, compared with the night before."""
    night = F.to_date("created_at")
    nights = sorted({r[0] for r in orders.select(night).union(items.select(night)).distinct().collect()})
    old, out = {}, []
    for n in nights:
        rows = reports.summary_aggregate(orders.where(night <= F.lit(n)), items.where(night <= F.lit(n)), *DAYS)
        new = {tuple(r[:3]): tuple(m or 0 for m in r[3:]) for r in keep_known_keys(rows, *dims).select(*SUMMARY_KEY, *history.NAMES).collect()}
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change = "removed" if key not in new else "added" if key not in old else "changed"
                out.append((n, *key, change, *new.get(key, (None,) * 3)))
        old = new
    return sorted(out, key=repr)


def test_history_equals_a_recount_after_every_night(spark, workspace):
    first, items = edge.sales_orders(spark), edge.order_items(spark)
    late = F.when(F.col("order_item_id") % 3 == 0, F.col("created_at") + F.expr("INTERVAL 50 HOURS")).otherwise(F.col("created_at"))
    items = items.withColumn("created_at", late)
    orders = first
    for change in (
        later(first, 1, 24, order_date="2024-08-29 08:00:00"), later(first, 2, 24, status="Cancelled"), later(first, 2, 72, status="Pending"),
        later(first, 3, 30, status="Pending").union(later(first, 3, 30, branch_id=2)), later(first, 3, 80, branch_id=2),
        later(first, 5, 26, status="Completed"), later(first, 8, 26, branch_id=77), later(first, 9, 1, branch_id=1),
    ):
        orders = orders.union(change)
    orders, items = orders.union(first.limit(3)).checkpoint(), items.union(items.limit(3)).checkpoint()
    dims = edge.branches(spark), edge.sales_reps(spark)
    expected = after_each_night(orders, items, dims)
    assert {r[4] for r in expected} == {"added", "removed", "changed"}
    for name, stops in (("once", [None]), ("by_night", [dt.date(2024, 9, 3), dt.date(2024, 9, 4), None, None])):
        tables = history.HistoryTables(*(workspace.table(f"{name}_{t}") for t in ("history", "summary", "night")))
        for stop in stops:
            batch = [rows if stop is None else rows.where(F.to_date("created_at") <= F.lit(stop)) for rows in (orders, items)]
            history.extend_history(spark, tables, *batch, *dims)
        assert sorted(map(tuple, history.read_history(spark, tables).collect()), key=repr) == expected


def test_last_change_of_every_key_is_the_fresh_summary(spark, odd_dir):
    t = SalesTables(spark, odd_dir)
    last = F.max_by(F.struct("change", *history.NAMES), "run_date").alias("last")
    found = jobs.summary_nightly_history(spark, odd_dir).groupBy(*SUMMARY_KEY).agg(last).where("last.change <> 'removed'")
    fresh = keep_known_keys(reports.summary_aggregate(t.sales_orders, t.order_items, *DAYS), t.branches, t.sales_reps)
    fresh = fresh.select(*SUMMARY_KEY, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in history.NAMES])
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(found.select(*SUMMARY_KEY, *[f"last.{c}" for c in history.NAMES])) == rows(fresh)
