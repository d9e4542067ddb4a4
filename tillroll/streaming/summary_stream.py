"""Continuous refresh of the stored summary from the order and line feeds.

Both feeds are read as one Structured Streaming query (the two file streams
are unioned under a common schema), so there is a single writer to the
summary. Each micro-batch:

1. queues the days it touches: the order dates of its order rows, and those of the
   stored orders that its rows and lines belong to (a line that arrives before its
   order touches nothing until the order arrives, whose own date is then touched);
2. brings the current orders and their lines, kept by order month, up to date; loading a
   replayed batch again changes nothing, so a restart neither loses nor doubles rows;
3. refreshes the queued days from their own months, as a one-day range refresh of each would.

Stream progress is kept in the checkpoint location. The refresh of a batch is
idempotent apart from ``refreshed_at``, so replaying a batch is safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.expressions import order_day
from tillroll.plans import monthly
from tillroll.plans.refresh_queue import RefreshQueue
from tillroll.plans.summary import SummaryTable, refresh_days
from tillroll.schemas import ORDER_ITEMS, SALES_ORDERS
from tillroll.sources.catalog import companion_name
from tillroll.sources.publication import finish_publication
from tillroll.sources.workspace import materialize


@dataclass(frozen=True)
class StreamState:
    """Where a streaming refresh keeps what it has read and how far it got."""

    orders_table: str
    items_table: str
    checkpoint_location: str


def _feed(stream: DataFrame, kind: str) -> DataFrame:
    """A feed under the common schema: (feed, o: order row or null, i: line row or null)."""
    order_row = F.struct(*[F.col(c) for c in SALES_ORDERS.fieldNames()]) if kind == "order" else F.lit(None)
    item_row = F.struct(*[F.col(c) for c in ORDER_ITEMS.fieldNames()]) if kind == "item" else F.lit(None)
    return stream.select(
        F.lit(kind).alias("feed"),
        order_row.cast(SALES_ORDERS).alias("o"),
        item_row.cast(ORDER_ITEMS).alias("i"),
    )


def process_batch(
    spark: SparkSession,
    table: SummaryTable,
    state: StreamState,
    branches: DataFrame,
    sales_reps: DataFrame,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Load one micro-batch and refresh the days it touches, reading only the months of its orders and days."""
    finish_publication(spark, state.orders_table)
    monthly.create_monthly_tables(spark, state.orders_table, state.items_table)
    orders, items = (batch.where(F.col("feed") == feed).select(f"{row}.*") for feed, row in (("order", "o"), ("item", "i")))
    # Every use of a micro-batch reads all columns of both feeds, so one pass finds its days and sizes, another its orders.
    days = materialize(batch.groupBy("feed", order_day("o.order_date").alias("day")).count())
    sizes = dict(days.groupBy("feed").sum("count").collect())
    ids = monthly.batch_order_ids(batch.select(F.coalesce("o.order_id", "i.order_id").alias("order_id")))
    found = monthly.find_batch_orders(
        spark, state.orders_table, state.items_table, ids, sizes.get("order", 0), sizes.get("item", 0)
    )
    queue = RefreshQueue(spark, companion_name(state.orders_table, "refresh_queue"))
    # Where an order was and where it is now: one that moves to another day changes both days.
    before = found.stored_orders.join(ids, "order_id", "left_semi").select(order_day("order_date"))
    queue.add(days.select("day").union(before))
    monthly.update_monthly_tables(spark, state.orders_table, state.items_table, orders, items, found)

    days = queue.days()
    months = monthly.in_months({day.replace(day=1) for day in days})
    current = spark.table(state.orders_table).where(months).where("NOT tied").select(*SALES_ORDERS.fieldNames())
    lines = spark.table(state.items_table).where(months).select(*ORDER_ITEMS.fieldNames())
    refresh_days(table, current, lines, branches, sales_reps, days)
    queue.clear()


def start_summary_stream(
    spark: SparkSession,
    table: SummaryTable,
    state: StreamState,
    orders_source: str,
    items_source: str,
    branches: DataFrame,
    sales_reps: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming refresh over two Parquet feeds (folders or glob paths).

    With `available_now` the query processes what is there and stops;
    otherwise it keeps running until stopped.
    """
    table.create_if_absent()
    reader = spark.readStream.format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = _feed(reader.schema(SALES_ORDERS).load(orders_source), "order")
    items = _feed(reader.schema(ORDER_ITEMS).load(items_source), "item")
    feeds = orders.unionByName(items)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, table, state, branches, sales_reps, batch, batch_id)

    writer = feeds.writeStream.foreachBatch(each_batch).option("checkpointLocation", state.checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
