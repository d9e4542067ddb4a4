"""Changed-date refreshes and resumable backfills agree with plain range refreshes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import edge
import pytest
from pyspark.sql import functions as F

from tillroll.plans import summary
from tillroll.plans.summary import SummaryTable

T1 = dt.datetime(2024, 10, 1, 8, 0)


def keys_and_measures(table: SummaryTable):
    return sorted(tuple(r)[1:7] for r in table.read().collect())


def make(spark, workspace, name):
    t = SummaryTable(spark, workspace.table(name))
    t.create_if_absent()
    return t


def dims(spark):
    return edge.branches(spark), edge.sales_reps(spark)


def test_backfill_equals_one_refresh_and_resumes(spark, workspace):
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    whole = make(spark, workspace, "whole")
    summary.refresh_summary(whole, orders, items, *dims(spark), "2024-02-01", "2024-09-30", run_time=T1)
    pieces = make(spark, workspace, "pieces")
    refresh, done = pieces.refresh_scope, []

    def stops_in_may(source, piece, run_time):
        if len(done) == 3:
            raise RuntimeError("stopped")
        refresh(source, piece, run_time)
        done.append(piece)

    pieces.refresh_scope = stops_in_may
    with pytest.raises(RuntimeError, match="stopped"):
        summary.backfill_summary(pieces, orders, items, *dims(spark), "2024-02-01", "2024-09-30")
    pieces.refresh_scope = refresh
    rest = summary.backfill_summary(pieces, orders, items, *dims(spark), "2024-02-01", "2024-09-30")
    assert rest[0] == dt.date(2024, 5, 1) and rest[-1] == dt.date(2024, 9, 1)
    assert keys_and_measures(pieces) == keys_and_measures(whole)
    cancelled = orders.withColumn("status", F.lit("Cancelled"))
    again = summary.backfill_summary(pieces, cancelled, items, *dims(spark), "2024-02-01", "2024-09-30")
    assert len(again) == 8 and keys_and_measures(pieces) != keys_and_measures(whole)


def test_backfill_checks_bounds(spark, workspace):
    table = make(spark, workspace, "s")
    with pytest.raises(summary.RefreshBoundsError, match="start after end"):
        summary.backfill_summary(table, None, None, None, None, "2024-03-01", "2024-02-01")


def test_month_pieces_clip_to_bounds():
    assert summary.month_pieces(dt.date(2024, 1, 15), dt.date(2024, 3, 2)) == [
        (dt.date(2024, 1, 15), dt.date(2024, 1, 31)),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 2)),
    ]


def test_changed_dates_refresh_only_touched_days(spark, workspace):
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    table = make(spark, workspace, "s")
    summary.refresh_summary(table, orders, items, *dims(spark), "2024-02-01", "2024-09-30", run_time=T1)
    late = dt.datetime(2024, 10, 5)
    # A late line for order 12 and a new version of order 4, made up for the test.
    new_items = edge.order_items(spark, [(50, 12, "Late", 2, Decimal("3.00"), late)])
    new_orders = orders.unionByName(spark.createDataFrame(
        [(4, 1, 3, 1, edge.ts("2024-08-29 00:00:00"), "Cancelled", Decimal("999.00"), late)], orders.schema))
    days = summary.refresh_changed_days(table, new_orders, new_items, *dims(spark), watermark=T1)
    assert days == [dt.date(2024, 8, 5), dt.date(2024, 8, 29)]
    expected = make(spark, workspace, "expected")
    summary.refresh_summary(expected, orders, items, *dims(spark), "2024-02-01", "2024-09-30", run_time=T1)
    for day in days:
        summary.refresh_summary(expected, new_orders, new_items, *dims(spark), day, day)
    assert keys_and_measures(table) == keys_and_measures(expected)
    assert summary.load_watermark(table) == late
    assert summary.refresh_changed_days(table, new_orders, new_items, *dims(spark)) == []


def test_trailing_refresh_equals_refresh_of_its_range(spark, workspace):
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    trailing = make(spark, workspace, "trailing")
    summary.refresh_trailing(trailing, orders, items, *dims(spark), days=3, as_of=dt.datetime(2024, 8, 31, 7))
    plain = make(spark, workspace, "plain")
    summary.refresh_summary(plain, orders, items, *dims(spark), "2024-08-29", "2024-08-31")
    assert keys_and_measures(trailing) == keys_and_measures(plain) != []
    with pytest.raises(ValueError):
        summary.refresh_trailing(trailing, orders, items, *dims(spark), days=0)
