"""Tables kept by order month give what the whole feeds give."""

from __future__ import annotations

from pathlib import Path

import edge
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import layouts, monthly, reports
from tillroll.plans.summary import SummaryTable, refresh_summary

AS_OF = "2024-08-30 10:30:00"


def rows(df) -> list[tuple]:
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def later(orders, order_id: int, hours: int, **changes):
    """A later version of one order."""
    moved = {name: F.lit(value).cast(orders.schema[name].dataType) for name, value in changes.items()}
    created = F.col("created_at") + F.expr(f"INTERVAL {hours} HOURS")
    return orders.where(F.col("order_id") == order_id).withColumns({"created_at": created} | moved)


def test_batches_in_any_order_give_the_raw_report(spark, workspace):
    first, items = edge.sales_orders(spark), edge.order_items(spark)
    moved = later(first, 1, 1, order_date="2024-07-02 08:00:00")
    gone = later(first, 12, 1, order_date="2023-12-31 08:00:00")
    tie = later(first, 3, 1, order_date="2024-06-01 08:00:00").union(later(first, 3, 1, status="Pending"))
    settled = later(first, 4, 2, status="Pending").union(later(first, 4, 1, status="Cancelled"))
    batches = [first, moved.union(gone), tie.limit(1), tie, settled]
    feed = first.union(moved).union(gone).union(tie).union(settled)
    dims = edge.sales_reps(spark), edge.branches(spark)
    expected = rows(reports.report_raw(feed, items, *dims, AS_OF))
    for n, order in enumerate(([0, 1, 2, 3, 4], [4, 3, 1, 0, 1])):
        orders_table, items_table = workspace.table(f"orders_{n}"), workspace.table(f"items_{n}")
        for step, batch in enumerate(order):
            lines = items if step == 0 else items.where("order_item_id % 3 = 0")
            monthly.update_monthly_tables(spark, orders_table, items_table, batches[batch], lines)
        found = reports.report_raw_from_current_orders(spark.table(orders_table), spark.table(items_table), *dims, AS_OF)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("PartitionFilters: [isnotnull(order_month") == 2
        assert rows(found) == expected
        assert spark.table(items_table).count() == items.count()


def test_a_large_batch_is_dealt_to_more_tasks(spark, workspace, monkeypatch):
    monkeypatch.setattr(monthly, "TASK_ROWS", 20)
    orders = spark.range(1000).selectExpr(
        "id AS order_id", "1L AS customer_id", "1L AS sales_rep_id", "1L AS branch_id", "TIMESTAMP'2024-08-01' AS order_date",
        "'Paid' AS status", "1.0 AS total_amount", "TIMESTAMP'2024-08-01' AS created_at",
    )
    tables, tasks = (workspace.table("orders"), workspace.table("items")), {}

    class Watched(monthly.Publication):
        def replace_partitions(self, name, rows, *args):
            tasks[name] = rows.rdd.getNumPartitions()
            super().replace_partitions(name, rows, *args)

    monkeypatch.setattr(monthly, "Publication", Watched)
    monthly.update_monthly_tables(spark, *tables, orders, edge.order_items(spark))
    assert tasks[tables[0]] == 50 and spark.table(tables[0]).count() == 1000


def test_a_batch_reads_only_the_months_of_its_orders(spark, workspace):
    first, items = edge.sales_orders(spark), edge.order_items(spark)
    tables = workspace.table("orders"), workspace.table("items")
    monthly.update_monthly_tables(spark, *tables, first, items)
    files = [f for t in tables for f in spark.table(t).inputFiles() if "order_month=2024-08" not in f and "order_month=2024-07" not in f]
    assert files
    for file in files:
        # Made unreadable on purpose: a batch that opened one of these files would fail.
        Path(file.removeprefix("file://")).write_text("not a Parquet file")
    spark.catalog.clearCache()
    moved = later(first, 1, 1, order_date="2024-07-02 08:00:00")
    monthly.update_monthly_tables(spark, *tables, moved, items.where("order_id = 12"))
    months = {r.order_month.month for r in spark.table(tables[1]).where("order_month IN ('2024-07-01')").collect()}
    assert months == {7} and len(files) >= 4


def test_job_equals_the_raw_report(spark, odd_dir):
    assert rows(jobs.report_raw_from_current_orders(spark, odd_dir)) == rows(jobs.report_raw(spark, odd_dir))


def test_refresh_from_layouts_equals_the_refresh_from_feeds(spark, workspace):
    first, items = edge.sales_orders(spark), edge.order_items(spark)
    orders = first.union(later(first, 1, 1, order_date="2024-09-02 08:00:00"))
    dims = edge.branches(spark), edge.sales_reps(spark)
    names = workspace.table("orders_by_date"), workspace.table("items_by_month")
    plain, laid = (SummaryTable(spark, workspace.table(n)) for n in ("plain", "laid"))
    for table in (plain, laid):
        table.create_if_absent()
    days = "2024-08-10", "2024-08-30"
    refresh_summary(plain, orders, items, *dims, *days, AS_OF)
    monthly.refresh_summary_from_layouts(spark, laid, *names, orders, items, *dims, *days, AS_OF)
    expected = rows(plain.read())
    assert expected and rows(laid.read()) == expected

    newer = orders.union(later(first, 2, 2, status="Cancelled"))
    with pytest.raises(monthly.LayoutError):
        monthly.refresh_summary_from_layouts(spark, laid, *names, newer, items, *dims, *days, AS_OF)
    assert rows(laid.read()) == expected
    layouts.layout_orders_by_date(spark, names[0], newer)
    monthly.refresh_summary_from_layouts(spark, laid, *names, newer, items, *dims, *days, AS_OF)
    assert rows(laid.read()) != expected


def test_lines_are_dealt_by_order_alone(spark, workspace, monkeypatch):
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(monthly, "store", stored)
    tables = workspace.table("orders"), workspace.table("items")
    monthly.update_monthly_tables(spark, *tables, edge.sales_orders(spark), edge.order_items(spark))
    assert len(plans) == 2 and "hashpartitioning(order_item_id" not in plans[1]


def test_the_index_reads_only_lines_without_a_month(spark, workspace, monkeypatch):
    plans = {}

    class Watched(monthly.Publication):
        def replace_partitions(self, name, rows, *args):
            plans[name] = rows._jdf.queryExecution().executedPlan().toString()
            super().replace_partitions(name, rows, *args)

    monkeypatch.setattr(monthly, "Publication", Watched)
    # Made up for the test: an order repeated without a load time, and two lines of an order that is not there.
    orders = edge.sales_orders(spark)
    untimed = orders.where("order_id = 1").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    items = edge.order_items(spark, [(n, 999, "Stray", 1, None, edge.LOADED) for n in (98, 99)])
    tables = workspace.table("orders"), workspace.table("items")
    monthly.update_monthly_tables(spark, *tables, orders.union(untimed), items)
    index = monthly.months_index(tables[0])
    assert "PushedFilters: [IsNull(order_month)]" in plans[index]
    places = [(r.order_id, r.order_month and r.order_month.month) for r in spark.table(index).collect()]
    assert len(places) == 13 and {(1, 8), (7, 2), (999, None)} < set(places)
    assert spark.table(tables[1]).count() == items.count()
