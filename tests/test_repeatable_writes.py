"""Writing jobs give the same tables when batches come late, twice, or after a failure."""

from __future__ import annotations

import datetime as dt

import edge
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import layouts, loads
from tillroll.plans.summary import RefreshBoundsError
from tillroll.schemas import BRANCHES
from tillroll.sources import catalog


def test_an_older_order_batch_never_replaces_a_newer_version(spark, workspace):
    target = workspace.table("orders")
    catalog.create_table(spark, target, *loads.STORED_TABLES["orders"])
    first = edge.sales_orders(spark).where("order_id = 1").dropDuplicates(["order_id"])
    later = first.withColumns({"status": F.lit("Cancelled"), "created_at": F.col("created_at") + F.expr("INTERVAL 1 DAY")})
    quarantine = workspace.table("rejected")
    for batch_id, batch in (("a", first), ("b", later), ("a", first), ("b", later)):
        accepted, outdated = loads.split_outdated(spark, target, batch)
        loads.upsert_orders(spark, target, accepted.checkpoint())
        loads.quarantine(spark, quarantine, outdated, batch_id)
        stored = [r.status for r in spark.table(target).collect()]
    assert stored == ["Cancelled"]


def test_layouts_can_be_written_again_and_lines_follow_their_order(spark, workspace):
    name, buckets = workspace.table("by_month"), workspace.table("by_order")
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    layouts.layout_items_by_order_month(spark, name, items, orders)
    before = {r.order_item_id: r.order_month for r in spark.table(name).collect()}
    moved = orders.withColumn("order_date", F.add_months("order_date", 1).cast("timestamp_ntz").cast(orders.schema["order_date"].dataType))
    layouts.layout_items_by_order_month(spark, name, items, moved)
    after = {r.order_item_id: r.order_month for r in spark.table(name).collect()}
    assert before.keys() == after.keys() and any(after[k] != v for k, v in before.items() if v)
    for _ in range(2):
        layouts.layout_items_by_order(spark, buckets, items, buckets=4)
    assert len(spark.table(buckets).inputFiles()) <= 4


def test_one_missing_bound_fails_before_any_read(spark):
    for job in (jobs.summary_refresh, jobs.summary_aggregate, jobs.summary_backfill_resumable, jobs.report_summary_range):
        with pytest.raises(RefreshBoundsError, match="bounds required"):
            job(spark, "/no/such/folder", start_date=None, end_date="2024-02-01")


def test_missing_load_times_are_filled(spark):
    now = dt.datetime(2024, 1, 2)
    rows = spark.createDataFrame([(1, "x", None)], "branch_id long, branch_name string, created_at timestamp")
    assert loads.with_load_time(rows.drop("created_at"), BRANCHES, now).first().created_at == now
    assert loads.with_load_time(rows, BRANCHES, now).first().created_at is None
    assert loads.with_load_time(rows, BRANCHES, now, fill_nulls=True).first().created_at == now
