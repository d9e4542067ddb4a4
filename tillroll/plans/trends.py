"""Monthly trends: which products sell, and how many customers come back.

Both count current orders with a counted status, and each order line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import is_counted, line_total, month_start, order_day
from tillroll.operators.lines import order_line_totals
from tillroll.operators.versions import current_orders


def product_sales_monthly(sales_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders, units and sales of every product per branch and month, ranked by sales (nulls last).

    Lines are summed per order and product before they meet their order, so a
    product on very many orders never gathers in one task.
    """
    orders = current_orders(sales_orders).where(is_counted("status"))
    orders = orders.select("order_id", "branch_id", month_start(order_day("order_date")).alias("sales_month"))
    lines = order_items.select("order_id", "order_item_id", "product_name", "quantity", "unit_price").distinct()
    per_order = lines.groupBy("order_id", "product_name").agg(
        F.sum("quantity").alias("items"), F.sum(line_total()).alias("sales")
    )
    products = orders.join(per_order, "order_id").groupBy("sales_month", "branch_id", "product_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("items").alias("total_items"),
        F.sum("sales").cast("decimal(38,2)").alias("gross_sales"),
    )
    best_first = Window.partitionBy("sales_month", "branch_id").orderBy(F.desc_nulls_last("gross_sales"))
    return products.withColumn("sales_rank", F.rank().over(best_first).cast("long"))


def customer_retention_monthly(sales_orders: DataFrame, order_items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: the cohort's size, its active customers, orders and sales."""
    orders = current_orders(sales_orders).where(is_counted("status"))
    orders = orders.select("order_id", "customer_id", month_start(order_day("order_date")).alias("month"))
    purchases = orders.join(order_line_totals(order_items), "order_id")
    active = purchases.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_sales").alias("sales")
    )
    active = active.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    found = active.groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("orders").alias("total_orders"),
        F.sum("sales").cast("decimal(38,2)").alias("gross_sales"),
    )
    # Everyone of a cohort buys in its first month.
    starters = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    found = found.withColumn("cohort_customers", starters.over(Window.partitionBy("cohort_month")))
    return found.select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", "total_orders", "gross_sales"
    )
