"""Read-optimised layouts of the sales tables.

Each job rewrites a table, replacing the layout of an earlier run, so that a frequent access path reads less:

- orders partitioned by order month and sorted by date and status, with a
  stored order day, for date-range and status filters;
- order lines bucketed and sorted by order_id, with the stored line total, so
  a join with equally bucketed orders needs no shuffle;
- order lines partitioned by their order's month, so a date-range refresh
  reads only the lines it needs;
- sales reps ordered by home branch;
- the stored summary partitioned by report month and sorted by its key.

Partition filters are not inferred from the column a partition is derived
from, so the ``read_*`` helpers add the month predicate next to the day
predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import DateLike, date_value, line_total, month_start, order_day
from tillroll.operators.versions import current_orders
from tillroll.plans.summary import SummaryTable
from tillroll.schemas import ORDER_ITEMS, SALES_ORDERS, SALES_REPS
from tillroll.sources.catalog import rewrite_partitions, rewrite_table

# Rows per bucket of the order_id layouts, and the fewest and most buckets. One task sorts, and later
# joins, a whole bucket, so this bounds a task's memory (some 350 bytes a row) whatever the table's size.
BUCKET_ROWS = 1_000_000
BUCKET_LIMITS = 8, 65_536

ORDER_LAYOUT_SORT = ("order_date", "status", "branch_id", "sales_rep_id")


def orders_with_month(sales_orders: DataFrame) -> DataFrame:
    """Every order row with the day and month of its order date."""
    return sales_orders.select(
        *SALES_ORDERS.fieldNames(),
        order_day("order_date").alias("order_day"),
        month_start(order_day("order_date")).alias("order_month"),
    )


def layout_orders_by_date(spark: SparkSession, name: str, sales_orders: DataFrame) -> None:
    """Write every order row (repeats and versions kept) with order_day, partitioned by month."""
    rows = orders_with_month(sales_orders)
    # Range partitioning on (month, order time) splits a large month over many
    # tasks and gives each file a narrow, disjoint date range.
    laid = rows.repartitionByRange("order_month", "order_date").sortWithinPartitions("order_month", *ORDER_LAYOUT_SORT)
    rewrite_partitions(spark, name, laid, "order_month")


def read_orders_by_date(spark: SparkSession, name: str, start: DateLike, end: DateLike) -> DataFrame:
    """Orders of a day range from the date layout, reading only overlapping months."""
    lo, hi = date_value(start), date_value(end)
    table = spark.table(name)
    return table.where(
        F.col("order_month").between(F.trunc(lo, "month"), hi) & F.col("order_day").between(lo, hi)
    ).drop("order_month")


def buckets_for(rows: DataFrame, bucket_rows: int = BUCKET_ROWS) -> int:
    """The number of buckets that suits `rows`: a power of two, so that tables of unequal size can still pair up."""
    fewest, most = BUCKET_LIMITS
    return min(max(1 << (rows.count() // bucket_rows).bit_length(), fewest), most)


def write_buckets(spark: SparkSession, name: str, rows: DataFrame, buckets: int) -> None:
    """Write `rows` bucketed and sorted by order_id, one file per bucket."""
    writer = rows.repartition(buckets, "order_id").write.format("parquet")
    rewrite_table(spark, name, writer.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable)


def layout_items_by_order(
    spark: SparkSession, name: str, order_items: DataFrame, buckets: int | None = None
) -> None:
    """Write every order line (repeats kept) with line_total, bucketed and sorted by order_id."""
    rows = order_items.select(*ORDER_ITEMS.fieldNames(), line_total().alias("line_total"))
    write_buckets(spark, name, rows, buckets or buckets_for(order_items))


def layout_orders_by_id(
    spark: SparkSession, name: str, sales_orders: DataFrame, buckets: int | None = None
) -> None:
    """Write the order feed bucketed and sorted by order_id, to pair with the bucketed lines."""
    write_buckets(spark, name, sales_orders, buckets or buckets_for(sales_orders))


def layout_for_order_joins(
    spark: SparkSession, orders_name: str, items_name: str, sales_orders: DataFrame, order_items: DataFrame
) -> None:
    """Write orders and lines in equally many buckets of order_id, as many as the lines need."""
    buckets = buckets_for(order_items)
    layout_orders_by_id(spark, orders_name, sales_orders, buckets)
    layout_items_by_order(spark, items_name, order_items, buckets)


def items_with_month(order_items: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Every order line with the month of its order's current version.

    The month is null for lines of unknown orders or of orders whose latest
    versions tie.
    """
    months = current_orders(sales_orders).select(
        "order_id", month_start(order_day("order_date")).alias("order_month")
    )
    return order_items.select(*ORDER_ITEMS.fieldNames()).join(months, "order_id", "left").select(
        *ORDER_ITEMS.fieldNames(), "order_month"
    )


def layout_items_by_order_month(
    spark: SparkSession, name: str, order_items: DataFrame, sales_orders: DataFrame
) -> None:
    """Write every order line partitioned by its order's month.

    Rewriting the table after orders change moves their lines to the new month.
    """
    rows = items_with_month(order_items, sales_orders)
    laid = rows.repartitionByRange("order_month", "order_id").sortWithinPartitions("order_month", "order_id")
    rewrite_partitions(spark, name, laid, "order_month")


def read_items_for_months(spark: SparkSession, name: str, start: DateLike, end: DateLike) -> DataFrame:
    """Lines of orders dated in [start, end] (by month), from the month layout."""
    lo, hi = date_value(start), date_value(end)
    return spark.table(name).where(F.col("order_month").between(F.trunc(lo, "month"), hi))


def layout_reps_by_branch(spark: SparkSession, name: str, sales_reps: DataFrame) -> None:
    """Write the sales reps range-partitioned and sorted by home branch."""
    rows = sales_reps.select(*SALES_REPS.fieldNames())
    laid = rows.repartitionByRange("branch_id").sortWithinPartitions("branch_id", "sales_rep_id")
    rewrite_table(spark, name, laid.write.format("parquet").saveAsTable)


def layout_summary_by_date(spark: SparkSession, name: str, summary: DataFrame) -> SummaryTable:
    """Lay the summary out by report month, sorted by its key; an existing layout is left as it is."""
    table = SummaryTable(spark, name)
    if not table.exists():
        table.load(summary)
    return table
