"""The nightly close over the edge dataset."""

from __future__ import annotations

import edge

from tillroll.plans import runs


def test_daily_close_loads_refreshes_and_reports(spark, workspace):
    names = runs.CloseTables(*(workspace.table(n) for n in ("orders", "items", "oq", "iq", "summary", "queue")))
    args = (edge.sales_orders(spark), edge.order_items(spark), edge.customers(spark),
            edge.sales_reps(spark), edge.branches(spark))
    first = runs.daily_close(spark, names, *args, close_id="2024-09-03", as_of=edge.ts(edge.AS_OF))
    rows = [tuple(r)[:6] for r in first.collect()]
    # Six summary rows from 2024-02-29 on: namesakes stay apart, the 2024-02-28 row is before the cutoff.
    assert len(rows) == 6 and rows[0][2].isoformat() == "2024-09-02"
    assert spark.table(names.orders).count() == 12 and spark.table(names.order_items).count() == 12
    again = runs.daily_close(spark, names, *args, close_id="2024-09-03", as_of=edge.ts(edge.AS_OF))
    assert [tuple(r)[:6] for r in again.collect()] == rows
    assert spark.table(names.orders).count() == 12 and spark.table(names.order_items).count() == 12
