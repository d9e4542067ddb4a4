"""Orders and lines kept by order month, so that dated jobs read only their months.

Two tables are maintained batch by batch: the newest rows of every order, and
the order lines, both partitioned by the month of the current order. A batch
rewrites only the months that it touches, in both tables or in none. Batches may come
late, repeatedly or in any order.

The range refresh of the stored summary can also read the order and line
layouts, once these are shown to hold exactly what the feeds hold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import DateLike, TimeLike, month_start, order_day
from tillroll.operators.versions import newest_rows
from tillroll.plans import layouts
from tillroll.plans.summary import SummaryTable, check_bounds, refresh_summary
from tillroll.schemas import ORDER_ITEMS, SALES_ORDERS
from tillroll.sources.catalog import NULL_PARTITION, companion_name, create_table, table_exists
from tillroll.sources.publication import Publication
from tillroll.sources.workspace import materialize, store

MONTH = T.StructField("order_month", T.DateType())
CURRENT_ORDERS = T.StructType([*SALES_ORDERS.fields, T.StructField("tied", T.BooleanType()), MONTH])
MONTHLY_ITEMS = T.StructType([*ORDER_ITEMS.fields, MONTH])


# Order ids per partition of the index. Ids are given out in order, so a night's orders lie in few partitions.
SLOT_ORDERS = 1_000_000
ORDER_MONTHS = T.StructType([SALES_ORDERS["order_id"], MONTH, T.StructField("slot", T.LongType())])


# Rows per task where rows are dealt by order or by month. It bounds a task's memory, whatever the batch's size.
TASK_ROWS = 1_000_000


class LayoutError(ValueError):
    """A layout does not hold what the feeds hold."""


def in_months(months: Iterable[dt.date | None]) -> Column:
    """Rows of the given order months, null among them; the test reaches the partitions."""
    months = set(months)
    found = F.col("order_month").isin([m for m in months if m])
    return found | F.col("order_month").isNull() if None in months else found


def months_index(orders_table: str) -> str:
    """The table that knows in which months the rows and lines of every order lie."""
    return companion_name(orders_table, "months")


def slot_of(order_id: Column) -> Column:
    return F.floor(order_id / SLOT_ORDERS).cast("bigint").alias("slot")


def tasks_for(spark: SparkSession, row_count: int) -> list[int]:
    """The number of partitions that gives a task at most some TASK_ROWS rows; none where the session's own suffices."""
    tasks = -(-row_count // TASK_ROWS)
    return [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def stage_orders(publication: Publication, name: str, stored: DataFrame, rows: DataFrame, ids: DataFrame) -> None:
    """Stage `rows` as the only rows of the orders in `ids`, rewriting the months that lose or gain rows.

    `stored` are the rows of `name` in all months where these orders may lie.
    """
    lost = stored.join(ids, "order_id", "left_semi").select("order_month", F.lit(0).alias("new"))
    months = lost.union(rows.select("order_month", F.lit(1))).groupBy("order_month").agg(F.sum("new").alias("new")).collect()
    touched = {m.order_month for m in months}
    there = publication.spark.table(name).where(in_months(touched))
    tasks = tasks_for(publication.spark, there.count() + sum(m.new for m in months))
    laid = there.join(ids, "order_id", "left_anti").unionByName(rows)
    laid = laid.repartitionByRange(*tasks, "order_month", "order_id")
    laid = laid.sortWithinPartitions("order_month", "order_id")
    publication.replace_partitions(name, laid, "order_month", [str(m) if m else NULL_PARTITION for m in touched])


@dataclass(frozen=True)
class BatchOrders:
    """The orders that a batch is about, the stored months where they lie, and the size of the batch."""

    ids: DataFrame
    slots: list[int]
    stored_orders: DataFrame
    stored_items: DataFrame
    order_rows: int
    item_rows: int


def find_batch_orders(
    spark: SparkSession, orders_table: str, items_table: str, ids: DataFrame, order_rows: int, item_rows: int
) -> BatchOrders:
    """Look up where the orders in `ids` lie before a batch of so many order rows and lines is loaded."""
    slots = [r.slot for r in ids.select(slot_of(F.col("order_id"))).distinct().collect()]
    stored = stored_order_rows(spark, orders_table, items_table, ids, slots)
    return BatchOrders(ids, slots, *stored, order_rows, item_rows)


def stored_order_rows(
    spark: SparkSession, orders_table: str, items_table: str, ids: DataFrame, slots: list[int]
) -> tuple[DataFrame, DataFrame]:
    """The stored rows and lines of all months where the orders in `ids` lie, found by their `slots` of the index."""
    index = spark.table(months_index(orders_table)).where(F.col("slot").isin(slots))
    months = [r.order_month for r in index.join(ids, "order_id", "left_semi").select("order_month").distinct().collect()]
    return tuple(spark.table(name).where(in_months(months)) for name in (orders_table, items_table))


def create_monthly_tables(spark: SparkSession, orders_table: str, items_table: str) -> None:
    create_table(spark, orders_table, CURRENT_ORDERS, "order_month")
    create_table(spark, items_table, MONTHLY_ITEMS, "order_month")
    create_table(spark, months_index(orders_table), ORDER_MONTHS, "slot")


def batch_order_ids(*rows: DataFrame) -> DataFrame:
    """The orders that a batch of order rows and lines is about."""
    ids = reduce(DataFrame.union, [r.select("order_id") for r in rows])
    return materialize(ids.where("order_id IS NOT NULL").distinct())


def update_monthly_tables(
    spark: SparkSession,
    orders_table: str,
    items_table: str,
    sales_orders: DataFrame,
    order_items: DataFrame,
    batch: BatchOrders | None = None,
) -> None:
    """Bring both tables up to date with a batch of orders and lines, together.

    Of an order whose newest rows differ, two are kept and marked ``tied``, as
    a later row may still decide. Lines of unknown or tied orders have no month
    and get one when the order is known. Rows without an order_id are left out.
    Only the months in which the batch's orders lie are read, and only those that change
    are written. An update that stopped before it was committed has changed nothing; one
    that stopped after that is finished by the next update. A caller that has already
    found the orders of the batch gives them as `batch`.
    """
    publication = Publication(spark, orders_table)
    create_monthly_tables(spark, orders_table, items_table)
    if batch is None:
        ids = batch_order_ids(sales_orders, order_items)
        batch = find_batch_orders(spark, orders_table, items_table, ids, sales_orders.count(), order_items.count())
    ids, stored_orders, stored_items = batch.ids, batch.stored_orders, batch.stored_items

    orders = sales_orders.select(*SALES_ORDERS.fieldNames()).where("order_id IS NOT NULL")
    known = stored_orders.join(ids, "order_id", "left_semi").select(*orders.columns)
    orders = known.unionByName(orders)
    if tasks := tasks_for(spark, stored_orders.count() + batch.order_rows):
        orders = orders.repartition(*tasks, "order_id")
    newest = newest_rows(orders)
    newest = store(newest.withColumn("order_month", month_start(order_day("order_date"))))
    stage_orders(publication, orders_table, stored_orders, newest, ids)

    items = order_items.select(*ORDER_ITEMS.fieldNames()).where("order_id IS NOT NULL")
    known = stored_items.join(ids, "order_id", "left_semi").select(*items.columns)
    months = newest.where("NOT tied").select("order_id", "order_month").distinct()
    # One shuffle by order serves both the removal of repeats and the join.
    tasks = tasks_for(spark, stored_items.count() + batch.item_rows)
    lines = known.unionByName(items).repartition(*tasks, "order_id").distinct()
    lines = store(lines.join(months, "order_id", "left"))
    stage_orders(publication, items_table, stored_items, lines, ids)

    # A line with a month lies where its order does, so only the others add to the index.
    elsewhere = lines.where("order_month IS NULL")
    places = newest.select("order_id", "order_month").union(elsewhere.select("order_id", "order_month")).distinct()
    index = spark.table(months_index(orders_table))
    kept = index.where(F.col("slot").isin(batch.slots)).join(ids, "order_id", "left_anti")
    places = kept.unionByName(places.withColumn("slot", slot_of(F.col("order_id")))).repartition("slot")
    publication.replace_partitions(months_index(orders_table), places, "slot", map(str, batch.slots))
    publication.commit()


def row_digest(rows: DataFrame) -> tuple:
    """The number of rows and two sums of row hashes: equal for equal rows in any order."""
    columns = sorted(rows.columns)
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *sums).first())


def refresh_summary_from_layouts(
    spark: SparkSession,
    table: SummaryTable,
    orders_layout: str,
    items_layout: str,
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    start_date: DateLike | None,
    end_date: DateLike | None,
    run_time: TimeLike | None = None,
) -> None:
    """Refresh [start_date, end_date] from the months it overlaps in the order and line layouts.

    Missing layouts are written first. A layout that is out of step with the
    feeds raises LayoutError and leaves the summary as it was. Lines lie in the
    month of their order's current version, so an order that has moved to a
    month outside the range finds no lines here and does not count.
    """
    start, end = check_bounds(start_date, end_date)
    if not table_exists(spark, orders_layout):
        layouts.layout_orders_by_date(spark, orders_layout, sales_orders)
    if not table_exists(spark, items_layout):
        layouts.layout_items_by_order_month(spark, items_layout, order_items, sales_orders)
    expected = {
        orders_layout: layouts.orders_with_month(sales_orders),
        items_layout: layouts.items_with_month(order_items, sales_orders),
    }
    for name, rows in expected.items():
        if row_digest(spark.table(name)) != row_digest(rows):
            raise LayoutError(f"{name} is out of step with the feeds")
    last_day = (end.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    orders = layouts.read_orders_by_date(spark, orders_layout, start.replace(day=1), last_day).drop("order_day")
    items = layouts.read_items_for_months(spark, items_layout, start, end).drop("order_month")
    refresh_summary(table, orders, items, branches, sales_reps, start, end, run_time)
