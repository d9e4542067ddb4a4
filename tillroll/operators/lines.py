"""Order lines: one row per line, and per-order totals.

Rows of the line feed that share an ``order_item_id`` are copies, so a line
is counted once however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import line_total


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """One row per order_item_id, every column as given."""
    return order_items.dropDuplicates(["order_item_id"])


def order_line_totals(order_items: DataFrame) -> DataFrame:
    """Per order: distinct lines, units and line totals.

    Columns: order_id, line_rows (distinct lines, nulls included), total_items
    (sum of quantity) and gross_sales (sum of quantity * unit_price). Sums skip
    nulls and are null when nothing remains.

    Copies are equal in every column, so the distinct set of (order_id,
    order_item_id, quantity, unit_price) is one row per line. Both steps are
    hash aggregations with a map-side partial step: copies collapse before the
    first shuffle, and an order with very many lines sends at most one partial
    row per partition through the second, which is keyed on order_id so that a
    join with orders partitioned the same way needs no further shuffle.
    """
    lines = order_items.select("order_id", "order_item_id", "quantity", "unit_price").distinct()
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("quantity").alias("total_items"),
        F.sum(line_total()).alias("gross_sales"),
    )
