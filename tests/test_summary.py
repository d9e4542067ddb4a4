"""The stored summary: range refreshes, failures, replay and rebuild."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import edge
import pytest
from pyspark.sql import functions as F

from tillroll.plans import summary
from tillroll.plans.summary import DateScope, RefreshBoundsError, SummaryTable

D = dt.date
T1 = dt.datetime(2024, 10, 1, 8, 0)
T2 = dt.datetime(2024, 10, 2, 8, 0)
T3 = dt.datetime(2024, 10, 3, 8, 0)

AFTER_FIRST = [
    (1, D(2024, 2, 28), 2, 3, 1, 1, Decimal("4.00")),
    (2, D(2024, 2, 29), 2, 3, 2, 2, Decimal("3.00")),
    (3, D(2024, 8, 5), 2, 3, 1, 1, Decimal("6.00")),
    (4, D(2024, 8, 29), 1, 3, 1, 3, Decimal("21.00")),
    (5, D(2024, 8, 30), 1, 1, 2, 7, Decimal("34.50")),
    (6, D(2024, 8, 30), 1, 2, 1, 1, Decimal("100.00")),
    (7, D(2024, 9, 2), 2, 3, 1, 2, Decimal("16.00")),
]

AFTER_SECOND = [
    (1, D(2024, 2, 28), 2, 3, 1, 1, Decimal("4.00"), T1),
    (2, D(2024, 2, 29), 2, 3, 2, 2, Decimal("3.00"), T1),
    (3, D(2024, 8, 5), 2, 3, 1, 1, Decimal("6.00"), T1),
    (5, D(2024, 8, 30), 1, 1, 3, 16, Decimal("115.50"), T2),
    (6, D(2024, 8, 30), 1, 2, 1, 1, Decimal("100.00"), T2),
    (7, D(2024, 9, 2), 2, 3, 1, 2, Decimal("16.00"), T1),
    (8, D(2024, 8, 30), 2, 3, 1, 1, Decimal("50.00"), T2),
]

CHANGES = {4: "Cancelled", 10: "Cancelled", 12: "Cancelled", 5: "Completed", 11: "Completed"}


def rows(table: SummaryTable):
    return sorted(tuple(r) for r in table.read().collect())


def refresh(spark, table, start, end, when, orders=None, items=None):
    summary.refresh_summary(
        table, orders or edge.sales_orders(spark), items or edge.order_items(spark),
        edge.branches(spark), edge.sales_reps(spark), start, end, run_time=when,
    )


@pytest.fixture()
def table(spark, workspace):
    t = SummaryTable(spark, workspace.table("daily_sales_summary"))
    t.create_if_absent()
    return t


def files_of(workspace, table_dir: str, partition: str) -> list[str]:
    folder = os.path.join(workspace.location.replace("file:", ""), table_dir, partition)
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


def test_three_refreshes(spark, table, workspace):
    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    assert [r[:7] for r in rows(table)] == AFTER_FIRST
    assert {r[7] for r in rows(table)} == {T1}
    february = files_of(workspace, "daily_sales_summary", "report_month=2024-02-01")

    changed = edge.sales_orders(spark, CHANGES)
    refresh(spark, table, "2024-08-29", "2024-08-30", T2, orders=changed)
    assert rows(table) == sorted(AFTER_SECOND)
    assert files_of(workspace, "daily_sales_summary", "report_month=2024-02-01") == february
    assert table.high_water_mark() == 8

    refresh(spark, table, "2024-09-02", "2024-09-02", T3, orders=changed)
    assert [r[0] for r in rows(table)] == [1, 2, 3, 5, 6, 8]
    assert D(2024, 9, 1) not in table.stored_partitions()
    assert files_of(workspace, "daily_sales_summary", "report_month=2024-09-01") == []


def test_three_refreshes_by_day_touch_only_their_days(spark, workspace):
    table = SummaryTable(spark, workspace.table("by_day"), partition_by_day=True)
    table.create_if_absent()
    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    assert [r[:7] for r in rows(table)] == AFTER_FIRST
    august_fifth = files_of(workspace, "by_day", "report_date=2024-08-05")
    assert august_fifth

    changed = edge.sales_orders(spark, CHANGES)
    refresh(spark, table, "2024-08-29", "2024-08-30", T2, orders=changed)
    assert rows(table) == sorted(AFTER_SECOND)
    assert files_of(workspace, "by_day", "report_date=2024-08-05") == august_fifth
    assert D(2024, 8, 29) not in table.stored_partitions()

    refresh(spark, table, "2024-09-02", "2024-09-02", T3, orders=changed)
    assert [r[0] for r in rows(table)] == [1, 2, 3, 5, 6, 8]
    assert D(2024, 9, 2) not in table.stored_partitions()
    assert files_of(workspace, "by_day", "report_date=2024-09-02") == []
    reopened = SummaryTable(spark, workspace.table("by_day"))
    assert reopened.by_day and reopened.read_from(F.lit("2024-08-01").cast("date")).count() == 4


def test_rerun_changes_only_refresh_time(spark, table):
    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    first = rows(table)
    refresh(spark, table, "2024-02-01", "2024-09-30", T2)
    second = rows(table)
    assert [r[:7] for r in first] == [r[:7] for r in second]
    assert {r[7] for r in second} == {T2}


def test_ids_never_reused_after_deletion(spark, table):
    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    refresh(spark, table, "2024-09-02", "2024-09-02", T2, orders=edge.sales_orders(spark, {10: "Cancelled"}))
    refresh(spark, table, "2024-09-02", "2024-09-02", T3)
    assert max(r[0] for r in rows(table)) == 8


@pytest.mark.parametrize("start,end,message", [
    (None, "2024-01-01", "bounds required"),
    ("2024-01-01", None, "bounds required"),
    (None, None, "bounds required"),
    ("2024-02-02", "2024-02-01", "start after end"),
])
def test_bad_bounds_fail_before_reading(spark, table, start, end, message):
    with pytest.raises(RefreshBoundsError, match=message):
        summary.refresh_summary(table, None, None, None, None, start, end)


def test_equal_bounds_are_valid(spark, table):
    refresh(spark, table, "2024-08-30", "2024-08-30", T1)
    assert [r[1] for r in rows(table)] == [D(2024, 8, 30), D(2024, 8, 30)]


def test_overflow_fails_and_leaves_table_unchanged(spark, table):
    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    before = rows(table)
    bulk = [(100, 1, "Bulk", 2_000_000_000, Decimal("1.00"), edge.LOADED),
            (101, 1, "Bulk", 2_000_000_000, Decimal("1.00"), edge.LOADED)]
    with pytest.raises(Exception, match="total_items"):
        refresh(spark, table, "2024-08-30", "2024-08-30", T2, items=edge.order_items(spark, bulk))
    assert rows(table) == before
    assert not table.finish_pending()


def test_stopped_publication_is_finished_by_the_next_run(spark, table):
    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    changed = edge.sales_orders(spark, CHANGES)
    scope = DateScope.between("2024-08-29", "2024-08-30")
    source = summary.fresh_summary_rows(
        changed, edge.order_items(spark), edge.branches(spark), edge.sales_reps(spark), scope)
    # Stage as a refresh would, then stop before publishing.
    original = table.finish_pending
    table.finish_pending = lambda: False
    try:
        table.refresh_scope(source, scope, T2)
    finally:
        table.finish_pending = original
    assert [r[:7] for r in rows(table)] == AFTER_FIRST
    assert table.finish_pending()
    assert rows(table) == sorted(AFTER_SECOND)


def test_full_rebuild_numbers_keys_in_order(spark, table):
    refresh(spark, table, "2024-08-01", "2024-08-31", T1)
    summary.rebuild_summary(table, edge.sales_orders(spark), edge.order_items(spark),
                            edge.branches(spark), edge.sales_reps(spark), run_time=T2)
    assert [r[:7] for r in rows(table)] == AFTER_FIRST
    assert table.high_water_mark() == 7


def test_rebuild_equals_refresh_on_empty_table(spark, table, workspace):
    other = SummaryTable(spark, workspace.table("other_summary"))
    summary.rebuild_summary(table, edge.sales_orders(spark), edge.order_items(spark),
                            edge.branches(spark), edge.sales_reps(spark), run_time=T1)
    refresh(spark, other, "2024-02-28", "2024-09-02", T1)
    assert rows(table) == rows(other)


def test_create_if_absent_keeps_rows(spark, table):
    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    assert not table.create_if_absent()
    assert len(rows(table)) == 7


def test_trailing_range():
    assert summary.trailing_range(dt.datetime(2024, 3, 1, 5), 2) == (D(2024, 2, 29), D(2024, 3, 1))
    with pytest.raises(ValueError):
        summary.trailing_range(dt.datetime(2024, 3, 1), 0)


def test_scope_of_days_joins_runs():
    scope = DateScope.of_days([D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 9)])
    assert scope.ranges == ((D(2024, 1, 1), D(2024, 1, 3)), (D(2024, 1, 9), D(2024, 1, 9)))
    assert DateScope.decode(scope.encode()) == scope
    assert scope.touches_month(D(2024, 1, 1)) and not scope.touches_month(D(2024, 2, 1))


def test_summary_reads_prune_months(spark, table):
    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    df = table.read_scope(DateScope.between("2024-08-01", "2024-08-31"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "report_month" in plan
    assert df.count() == 4
    assert df.where(F.col("report_date") < D(2024, 8, 1)).count() == 0


def test_read_from_prunes_months(spark, table):
    from tillroll.functions.expressions import trailing_date_cutoff

    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    df = table.read_from(trailing_date_cutoff("2024-09-01 00:00:00", 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "report_month" in plan and "PartitionFilters" in plan
    assert sorted(r.summary_id for r in df.collect()) == [3, 4, 5, 6, 7]


def test_refreshed_summary_report_equals_raw_report_for_unique_names(spark, table):
    from tillroll.plans import reports

    # Rep 2 renamed so that every rep name is unique, made up for the test.
    reps = edge.sales_reps(spark).withColumn(
        "rep_name", F.when(F.col("sales_rep_id") == 2, F.lit("Sam Doe")).otherwise(F.col("rep_name")))
    orders, items, branches = edge.sales_orders(spark), edge.order_items(spark), edge.branches(spark)
    summary.refresh_summary(table, orders, items, branches, reps, "2024-01-01", "2024-12-31", run_time=T1)
    midnight = "2024-08-31 00:00:00"
    raw = reports.report_raw(orders, items, reps, branches, midnight).collect()
    from_summary = reports.report_summary(table.read(), reps, branches, midnight).collect()
    assert sorted(tuple(r)[:6] for r in raw) == sorted(tuple(r)[:6] for r in from_summary)
    assert len(raw) == 6


def test_staleness_audit_names_extra_stale_and_missing_keys(spark, table):
    from tillroll.plans import audits

    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    changed = edge.sales_orders(spark, CHANGES)
    got = audits.summary_staleness_audit(table.read(), changed, edge.order_items(spark), edge.branches(spark),
                                         edge.sales_reps(spark), "2024-08-29", "2024-08-30").collect()
    issues = {(r.report_date, r.branch_id, r.sales_rep_id): (r.issue, r.summary_id, r.fresh_total_orders,
                                                            r.fresh_gross_sales) for r in got}
    assert issues == {
        (D(2024, 8, 29), 1, 3): ("extra", 4, None, None),
        (D(2024, 8, 30), 1, 1): ("stale", 5, 3, Decimal("115.50")),
        (D(2024, 8, 30), 2, 3): ("missing", None, 1, Decimal("50.00")),
    }


def test_late_load_dates_count_rows_loaded_after_the_refresh(spark, table):
    from tillroll.plans import audits

    refresh(spark, table, "2024-02-01", "2024-09-30", T1)
    late = dt.datetime(2024, 10, 5)
    # A late line of order 12, a late version of order 4 and a late line of a missing order, made up for the test.
    items = edge.order_items(spark, [(60, 12, "Late", 1, Decimal("1.00"), late),
                                     (61, 999, "Orphan", 1, Decimal("1.00"), late)])
    orders = edge.sales_orders(spark).unionByName(spark.createDataFrame(
        [(4, 1, 3, 1, edge.ts("2024-08-29 00:00:00"), "Cancelled", Decimal("999.00"), late)],
        edge.sales_orders(spark).schema))
    got = {r.report_date: (r.last_refreshed_at, r.late_order_rows, r.late_item_rows)
           for r in audits.late_load_dates(table.read(), orders, items).collect()}
    assert got == {D(2024, 8, 5): (T1, 0, 1), D(2024, 8, 29): (T1, 1, 0)}


def test_create_if_absent_makes_an_empty_typed_table(spark, workspace):
    from tillroll.schemas import DAILY_SALES_SUMMARY

    fresh = SummaryTable(spark, workspace.table("fresh_summary"))
    assert fresh.create_if_absent() and not fresh.create_if_absent()
    assert fresh.read().count() == 0 and fresh.read().schema == DAILY_SALES_SUMMARY
    assert fresh.high_water_mark() == 0
