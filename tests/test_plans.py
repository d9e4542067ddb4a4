"""Plan shape: scans read only what they need, and filters reach them."""

from __future__ import annotations

from tillroll import jobs
from tillroll.plans import reports
from tillroll.sources.tables import SalesTables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_are_pruned_and_filtered(spark, small_dir):
    t = SalesTables(spark, small_dir)
    df = reports.report_raw(t.sales_orders, t.order_items, t.sales_reps, t.branches, jobs.latest_order_load(t))
    df.collect()
    plan = physical(df)
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,quantity:int,unit_price:decimal(18,2)>" in plan
    assert "product_name" not in plan
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan


def test_narrowing_scan_pushes_the_date_filter(spark, small_dir):
    from pyspark.sql import functions as F

    from tillroll.functions.expressions import trailing_timestamp_cutoff

    t = SalesTables(spark, small_dir)
    keep = F.col("order_date") >= trailing_timestamp_cutoff(jobs.latest_order_load(t))
    ids = t.sales_orders.where(keep).select("order_id").distinct()
    ids.collect()
    plan = physical(ids)
    assert "GreaterThanOrEqual(order_date" in plan and "ReadSchema: struct<order_id:bigint,order_date" in plan


def test_summary_report_reads_only_its_columns(spark, small_dir):
    df = jobs.report_summary(spark, small_dir)
    df.collect()
    plan = physical(df)
    assert "summary_id" not in plan
    assert "GreaterThanOrEqual(report_date" in plan
