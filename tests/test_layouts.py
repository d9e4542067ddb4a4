"""Layouts keep every row and serve their access paths."""

from __future__ import annotations

import datetime as dt

import edge
from pyspark.sql import functions as F

from tillroll.plans import layouts, reports
from tillroll.sources.tables import SalesTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_by_date_prunes_months(spark, workspace):
    name = workspace.table("orders_by_date")
    layouts.layout_orders_by_date(spark, name, edge.sales_orders(spark))
    august = layouts.read_orders_by_date(spark, name, "2024-08-01", "2024-08-31")
    assert sorted(r.order_id for r in august.collect()) == [1, 2, 3, 4, 5, 6, 11, 12]
    plan = plan_of(august)
    assert "PartitionFilters" in plan and "order_month" in plan
    assert "(1 paths)" in plan


def test_items_by_order_join_needs_no_shuffle(spark, workspace):
    items, orders = workspace.table("items_by_order"), workspace.table("orders_by_id")
    layouts.layout_items_by_order(spark, items, edge.order_items(spark), buckets=4)
    layouts.layout_orders_by_id(spark, orders, edge.sales_orders(spark), buckets=4)
    with_broadcast_off = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(orders).join(spark.table(items), "order_id")
        assert "Exchange" not in plan_of(joined)
        assert joined.count() == 12
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_broadcast_off)
    totals = {r.order_item_id: r.line_total for r in spark.table(items).collect()}
    assert str(totals[1]) == "20.00"


def test_report_from_equal_buckets_shuffles_neither_feed(spark, workspace, small_dir):
    tables = SalesTables(spark, small_dir)
    names = workspace.table("orders_for_joins"), workspace.table("items_for_joins")
    layouts.layout_for_order_joins(spark, *names, tables.sales_orders, tables.order_items)
    orders, items = map(spark.table, names)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = reports.counted_order_sales(orders, items, F.col("order_date") >= "2024-01-01", narrow=False)
        assert "Exchange" not in plan_of(sales)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rest = tables.sales_reps, tables.branches, dt.datetime(2024, 9, 1)
    expected = reports.report_raw(tables.sales_orders, tables.order_items, *rest).collect()
    assert reports.report_raw_from_buckets(orders, items, *rest).collect() == expected


def test_buckets_grow_with_the_rows(spark):
    assert [layouts.buckets_for(spark.range(n), bucket_rows=10) for n in (0, 80, 170, 1290)] == [8, 16, 32, 256]


def test_a_bucket_stays_small_however_large_the_table(spark):
    assert [n // layouts.buckets_for(spark.range(n)) <= 1_000_000 for n in (10**6, 10**7, 10**8)] == [True] * 3


def test_items_by_order_month_follow_their_order(spark, workspace):
    name = workspace.table("items_by_month")
    orphan = [(99, 999, "Orphan", 1, None, edge.LOADED)]  # a line whose order does not exist, made up for the test
    layouts.layout_items_by_order_month(spark, name, edge.order_items(spark, orphan), edge.sales_orders(spark))
    months = {r.order_item_id: r.order_month for r in spark.table(name).collect()}
    assert months[1] == dt.date(2024, 8, 1) and months[99] is None
    feb = layouts.read_items_for_months(spark, name, "2024-02-01", "2024-02-29")
    assert feb.count() == 3


def test_reps_by_branch_keeps_rows(spark, workspace):
    name = workspace.table("reps")
    layouts.layout_reps_by_branch(spark, name, edge.sales_reps(spark))
    assert sorted(tuple(r) for r in spark.table(name).collect()) == sorted(
        tuple(r) for r in edge.sales_reps(spark).collect())
    assert spark.table(name).where(F.col("branch_id") == 1).count() == 2


def test_summary_layout_twice_changes_nothing(spark, workspace, small_dir):
    from tillroll.sources.tables import read_table

    summary = read_table(spark, small_dir, "daily_sales_summary")
    name = workspace.table("summary_by_date")
    first = sorted(map(tuple, layouts.layout_summary_by_date(spark, name, summary).read().collect()))
    second = sorted(map(tuple, layouts.layout_summary_by_date(spark, name, summary.limit(1)).read().collect()))
    assert first == second == sorted(map(tuple, summary.collect()))
