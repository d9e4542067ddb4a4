"""The daily sales reports.

Three ways to the same business question, orders, units and gross sales per
day, branch and sales rep:

- ``report_raw`` computes it from the order tables, grouped by branch and rep
  *names*, for the six months up to a given time;
- ``report_prefiltered`` is the same report with orders filtered before the
  join, plus the number of order lines behind each row;
- ``report_summary`` reads the stored daily summary instead, one row per stored
  (day, branch id, rep id).

``summary_aggregate`` is the source of a summary refresh: the measures per
day, branch id and rep id for an inclusive date range.

Plan shape. Orders are reduced to their current version by one aggregation
keyed on order_id, and lines to per-order totals by two aggregations ending on
order_id, so the join of the two needs no further shuffle. The exact distinct
order count then becomes a plain count, since each current order is one row.
Aggregation to (day, branch id, rep id) runs partially before its shuffle, so
hot branches and reps are combined map-side. Names are attached after that
aggregation, to a result whose size is bounded by days x branches x reps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import (
    REPORT_MONTHS,
    DateLike,
    TimeLike,
    day_in_range,
    is_counted,
    month_start,
    order_day,
    timestamp_in_days,
    trailing_date_cutoff,
    trailing_timestamp_cutoff,
)
from tillroll.operators.dimensions import attach_names
from tillroll.operators.lines import order_line_totals
from tillroll.operators.versions import current_orders
from tillroll.sources.workspace import materialize

REPORT_COLUMNS = ["branch_name", "rep_name", "report_date", "total_orders", "total_items", "gross_sales"]
AGGREGATE_COLUMNS = ["report_date", "branch_id", "sales_rep_id", "total_orders", "total_items", "gross_sales"]
SUMMARY_REPORT_COLUMNS = REPORT_COLUMNS + ["refreshed_at"]


def report_order(*extra: str) -> list[Column]:
    """Newest day first, then largest sales; ties broken by the given columns."""
    return [F.desc_nulls_last("report_date"), F.desc_nulls_last("gross_sales")] + [F.asc(c) for c in extra]


# Largest set of order ids that is broadcast; larger sets narrow the feeds by a shuffled semi-join.
NARROW_ORDER_ID_LIMIT = 5_000_000
# Orders per task of that semi-join and of the aggregations and the join that follow it. It bounds a task's memory.
TASK_ORDERS = 200_000


def orders_touching(
    sales_orders: DataFrame,
    order_items: DataFrame,
    keep: Column,
    max_ids: int = NARROW_ORDER_ID_LIMIT,
    task_orders: int = TASK_ORDERS,
) -> tuple[DataFrame, DataFrame]:
    """The order and line rows that can matter for orders whose current version satisfies `keep`.

    Such an order has at least one row satisfying `keep`, so every version and
    line of the orders with a matching row is kept, and nothing else. Both
    feeds are always narrowed by a semi-join with those ids. It is a broadcast
    join when they are provably few (at most `max_ids`); otherwise the shuffle
    by order_id, into as many tasks as hold `task_orders` orders each, also serves
    the aggregations that follow. The test on raw rows reaches the Parquet scan as a pushed filter.
    """
    ids = materialize(sales_orders.where(keep).select("order_id").distinct())
    found = ids.count()
    if found <= max_ids:
        ids = F.broadcast(ids)
    else:
        # Fewer partitions than the session's own would be dealt anew, and then merged into large ones.
        tasks = max(-(-found // task_orders), int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        ids = ids.repartition(tasks, "order_id")
        # The ids are distinct, so an inner join keeps the same rows. A semi-join would be moved before the shuffle.
        spread = lambda rows: rows.repartition(tasks, "order_id").join(ids.hint("merge"), "order_id").select(*rows.columns)
        return spread(sales_orders), spread(order_items)
    return sales_orders.join(ids, "order_id", "left_semi"), order_items.join(ids, "order_id", "left_semi")


def counted_order_sales(
    sales_orders: DataFrame, order_items: DataFrame, keep: Column, narrow: bool = True
) -> DataFrame:
    """Counted current orders that satisfy `keep`, each with its line totals.

    One row per order that has at least one line: order_id, branch_id,
    sales_rep_id, report_date, line_rows, total_items, gross_sales. The
    status and `keep` tests apply to the current version of each order. With
    `narrow`, the feeds are first cut down to orders with a row satisfying
    `keep` (see ``orders_touching``).
    """
    if narrow:
        sales_orders, order_items = orders_touching(sales_orders, order_items, keep)
    orders = (
        current_orders(sales_orders)
        .where(is_counted("status") & keep)
        .select("order_id", "branch_id", "sales_rep_id", order_day("order_date").alias("report_date"))
    )
    return orders.join(order_line_totals(order_items), "order_id", "inner")


def daily_measures(order_sales: DataFrame, *keys: str, with_line_rows: bool = False) -> DataFrame:
    """Aggregate per-order sales to one row per `keys`."""
    measures = [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_items").alias("total_items"),
        F.sum("gross_sales").alias("gross_sales"),
    ]
    if with_line_rows:
        measures.insert(0, F.sum("line_rows").alias("order_item_rows"))
    return order_sales.groupBy(*keys).agg(*measures)


def summary_aggregate(
    sales_orders: DataFrame, order_items: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Orders, units and gross sales per day, branch id and rep id in [start_date, end_date].

    A null sales_rep_id is its own group; ids are not checked against the
    dimension tables. Row order is free.
    """
    keep = timestamp_in_days(F.col("order_date"), start_date, end_date)
    sales = counted_order_sales(sales_orders, order_items, keep)
    return daily_measures(sales, "report_date", "branch_id", "sales_rep_id").select(*AGGREGATE_COLUMNS)


def _named_report(
    sales_orders: DataFrame,
    order_items: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    as_of: TimeLike,
    months: int,
    with_line_rows: bool,
    collation: str | None = None,
    narrow: bool = True,
) -> DataFrame:
    keep = F.col("order_date") >= trailing_timestamp_cutoff(as_of, months)
    sales = counted_order_sales(sales_orders, order_items, keep, narrow)
    by_ids = daily_measures(sales, "report_date", "branch_id", "sales_rep_id", with_line_rows=with_line_rows)
    named = attach_names(by_ids, branches, sales_reps)
    # Orders are disjoint across ids, so summing per-id counts merges namesakes exactly.
    sums = [F.sum(c).alias(c) for c in ("total_orders", "total_items", "gross_sales")]
    if with_line_rows:
        sums.insert(0, F.sum("order_item_rows").alias("order_item_rows"))
    columns = list(REPORT_COLUMNS)
    if with_line_rows:
        columns.insert(3, "order_item_rows")
    if collation is None:
        grouped = named.groupBy("branch_name", "rep_name", "report_date").agg(*sums)
    else:
        # Names equal under the collation form one group, shown by their smallest exact spelling.
        grouped = named.groupBy(
            F.collate("branch_name", collation).alias("_branch"), F.collate("rep_name", collation).alias("_rep"),
            "report_date",
        ).agg(
            F.min(F.collate("branch_name", "UTF8_BINARY")).alias("branch_name"),
            F.min(F.collate("rep_name", "UTF8_BINARY")).alias("rep_name"),
            *sums,
        )
    return grouped.select(*columns).orderBy(*report_order("branch_name", "rep_name"))


def report_raw(
    sales_orders: DataFrame,
    order_items: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    as_of: TimeLike,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Orders, units and gross sales per branch name, rep name and day.

    Counted orders dated from `as_of` minus `months` calendar months (same time
    of day, clamped at month end) onwards, with no upper bound. Namesakes merge.
    """
    return _named_report(sales_orders, order_items, sales_reps, branches, as_of, months, with_line_rows=False)


def report_raw_from_current_orders(
    current: DataFrame,
    items: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    as_of: TimeLike,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """``report_raw`` from the tables that ``plans.monthly`` maintains, reading no month before the cutoff's."""
    recent = F.col("order_month") >= month_start(F.to_date(trailing_timestamp_cutoff(as_of, months)))
    current = current.where(recent & ~F.col("tied")).drop("tied", "order_month")
    items = items.where(recent).drop("order_month")
    return _named_report(current, items, sales_reps, branches, as_of, months, with_line_rows=False, narrow=False)


def report_raw_from_buckets(
    orders_by_id: DataFrame,
    items_by_order: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    as_of: TimeLike,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """``report_raw`` from orders and lines in equally many buckets of order_id.

    Versions, lines and their join stay within a bucket, so neither feed is
    shuffled: only the day's measures per branch and rep are.
    """
    return _named_report(
        orders_by_id, items_by_order, sales_reps, branches, as_of, months, with_line_rows=False, narrow=False
    )


def report_prefiltered(
    sales_orders: DataFrame,
    order_items: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    as_of: TimeLike,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """``report_raw`` plus order_item_rows, the distinct order lines behind each row.

    Orders are filtered before they meet their lines. Catalyst would move the
    filter there anyway; the plan is the same as the raw report's.
    """
    return _named_report(sales_orders, order_items, sales_reps, branches, as_of, months, with_line_rows=True)


def report_raw_collated(
    sales_orders: DataFrame,
    order_items: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    as_of: TimeLike,
    months: int = REPORT_MONTHS,
    collation: str = "UTF8_LCASE_RTRIM",
) -> DataFrame:
    """``report_raw`` with names compared under `collation` (by default ignoring
    case and trailing spaces), so spellings of one name form one row."""
    return _named_report(sales_orders, order_items, sales_reps, branches, as_of, months, False, collation)


def report_summary(
    summary: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    as_of: TimeLike,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """The daily report read from the stored summary, one row per stored row.

    Keeps rows dated on or after the calendar date of `as_of` minus `months`
    months. Never reads the order tables: days without summary rows are absent.
    """
    recent = summary.where(F.col("report_date") >= trailing_date_cutoff(as_of, months))
    return (
        attach_names(recent, branches, sales_reps)
        .orderBy(*report_order("branch_name", "rep_name", "branch_id", "sales_rep_id"))
        .select(*SUMMARY_REPORT_COLUMNS)
    )


def report_summary_range(summary: DataFrame, start_date: DateLike, end_date: DateLike) -> DataFrame:
    """Stored summary rows whose report_date lies in [start_date, end_date]."""
    return summary.where(day_in_range(F.col("report_date"), start_date, end_date))
