"""The streaming refresh over landing folders of the order and line feeds."""

from __future__ import annotations

import datetime as dt

import edge
from pyspark.sql import functions as F

from tillroll.plans import summary
from tillroll.plans.summary import SummaryTable
from tillroll.streaming.summary_stream import StreamState, process_batch, start_summary_stream


def keys_and_measures(table: SummaryTable):
    return sorted(tuple(r)[1:7] for r in table.read().collect())


def test_stream_counts_a_line_once_its_order_arrives(spark, workspace, tmp_path):
    orders_dir, items_dir = str(tmp_path / "orders"), str(tmp_path / "items")
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    orders.where("order_id <> 12").write.parquet(orders_dir)
    items.write.parquet(items_dir)

    table = SummaryTable(spark, workspace.table("summary"))
    state = StreamState(workspace.table("streamed_orders"), workspace.table("streamed_items"),
                        workspace.path("stream_checkpoint"))
    args = (spark, table, state, orders_dir, items_dir, edge.branches(spark), edge.sales_reps(spark))
    start_summary_stream(*args).awaitTermination()
    assert dt.date(2024, 8, 5) not in {r.report_date for r in table.read().collect()}

    orders.where("order_id = 12").write.mode("append").parquet(orders_dir)
    start_summary_stream(*args).awaitTermination()

    expected = SummaryTable(spark, workspace.table("expected"))
    expected.create_if_absent()
    summary.refresh_summary(expected, orders, items, edge.branches(spark), edge.sales_reps(spark),
                            "2024-02-01", "2024-09-30")
    assert keys_and_measures(table) == keys_and_measures(expected)
    assert spark.table(state.orders_table).count() == 12


def test_replayed_batch_does_not_double_rows(spark, workspace, tmp_path):
    table = SummaryTable(spark, workspace.table("summary"))
    table.create_if_absent()
    state = StreamState(workspace.table("o"), workspace.table("i"), workspace.path("ck"))
    orders = edge.sales_orders(spark)
    batch = orders.select(
        F.lit("order").alias("feed"), F.struct(*orders.columns).alias("o"),
        F.lit(None).cast(edge.order_items(spark).schema).alias("i"))
    for _ in range(2):
        process_batch(spark, table, state, edge.branches(spark), edge.sales_reps(spark), batch, 0)
    assert spark.table(state.orders_table).count() == 12
    assert table.read().count() == 0


def test_a_batch_is_read_four_times_at_most(spark, workspace):
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    nothing = {"o": F.lit(None).cast(orders.schema), "i": F.lit(None).cast(items.schema)}
    # Made up for the test: an order without a date and a line without an order, each delivered twice.
    undated = orders.where("order_id = 1").withColumns({"order_id": F.lit(77).cast("bigint"), "order_date": F.lit(None).cast("timestamp_ntz")})
    stray = items.limit(1).withColumns({"order_item_id": F.lit(99).cast("bigint"), "order_id": F.lit(None).cast("bigint")})
    orders, items = orders.union(undated).union(undated), items.union(stray).union(stray)
    feeds = [
        rows.select(F.lit(feed).alias("feed"), *[(F.struct(*rows.columns) if c == own else nothing[c]).alias(c) for c in nothing])
        for rows, feed, own in ((orders, "order", "o"), (items, "item", "i"))
    ]
    batch, read = feeds[0].union(feeds[1]), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    table = SummaryTable(spark, workspace.table("summary"))
    state = StreamState(workspace.table("o"), workspace.table("i"), workspace.path("ck"))
    dims = edge.branches(spark), edge.sales_reps(spark)
    process_batch(spark, table, state, *dims, spark.createDataFrame(batch.rdd.map(counted), batch.schema), 0)
    assert read.value <= 4 * batch.count()

    expected = SummaryTable(spark, workspace.table("expected"))
    summary.refresh_summary(expected, orders, items, *dims, "2024-02-01", "2024-09-30")
    assert keys_and_measures(table) == keys_and_measures(expected)
    assert spark.table(state.orders_table).count() == 13
