"""Audits of the order feed and of the stored summary.

They explain what the reports leave out (orders without lines, uncounted
statuses), where the till's header totals disagree with the lines, and where
the stored summary has fallen behind the order tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import DateLike, is_counted, order_day
from tillroll.operators.dimensions import bounded_broadcast
from tillroll.operators.lines import order_line_totals
from tillroll.operators.merge import MATCHED, SOURCE_ONLY, classify_keys
from tillroll.operators.versions import current_orders
from tillroll.plans.summary import DateScope, fresh_summary_rows
from tillroll.schemas import SUMMARY_KEY, SUMMARY_MEASURES, WIDE_MONEY

# Per-date tables (one row per calendar day) may be broadcast up to this size.
DAYS_BROADCAST_LIMIT = 1_000_000


def dedupe_orders_latest(sales_orders: DataFrame) -> DataFrame:
    """One current row per order: the latest version, exact repeats collapsed,
    orders whose differing rows tie on the latest time left out."""
    return current_orders(sales_orders)


def orders_without_items(sales_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current orders, of any status, that have no order line."""
    with_lines = order_items.select("order_id").distinct()
    return current_orders(sales_orders).join(with_lines, "order_id", "left_anti").select(
        "order_id", "order_date", "status"
    )


def order_total_reconcile(sales_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current orders with lines whose header total is missing or differs from the lines' sum."""
    totals = order_line_totals(order_items).select("order_id", F.col("gross_sales").alias("lines_total"))
    joined = current_orders(sales_orders).select("order_id", "total_amount").join(totals, "order_id", "inner")
    differs = (
        F.col("total_amount").isNull()
        | F.col("lines_total").isNull()
        | (F.col("total_amount") != F.col("lines_total"))
    )
    return joined.where(differs).select(
        "order_id",
        "total_amount",
        F.col("lines_total").cast(WIDE_MONEY).alias("lines_total"),
        (F.col("total_amount") - F.col("lines_total")).cast(WIDE_MONEY).alias("difference"),
    )


def status_audit(sales_orders: DataFrame) -> DataFrame:
    """Rows per raw status value, and whether the reports count that value."""
    return (
        sales_orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("status", "row_count", is_counted("status").alias("counted"))
    )


def summary_staleness_audit(
    summary: DataFrame,
    sales_orders: DataFrame,
    order_items: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    start_date: DateLike,
    end_date: DateLike,
) -> DataFrame:
    """Stored summary rows of a range against a fresh computation.

    issue is 'missing' (fresh only), 'extra' (stored only) or 'stale' (both,
    with a different measure). A null fresh measure counts as 0.
    """
    scope = DateScope.between(start_date, end_date)
    fresh = fresh_summary_rows(sales_orders, order_items, branches, sales_reps, scope).select(
        *SUMMARY_KEY, *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in SUMMARY_MEASURES]
    )
    stored = summary.where(scope.day_predicate(F.col("report_date"))).select(
        *SUMMARY_KEY, "summary_id", *SUMMARY_MEASURES
    )
    both = classify_keys(stored, fresh, SUMMARY_KEY)
    differs = None
    for m in SUMMARY_MEASURES:
        term = ~F.col(f"t_{m}").eqNullSafe(F.col(f"s_{m}"))
        differs = term if differs is None else differs | term
    issue = (
        F.when(F.col("_match") == MATCHED, F.when(differs, F.lit("stale")))
        .when(F.col("_match") == SOURCE_ONLY, F.lit("missing"))
        .otherwise(F.lit("extra"))
    )
    return (
        both.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            *SUMMARY_KEY,
            "issue",
            F.col("t_summary_id").alias("summary_id"),
            F.col("t_total_orders").alias("stored_total_orders"),
            F.col("t_total_items").alias("stored_total_items"),
            F.col("t_gross_sales").alias("stored_gross_sales"),
            F.col("s_total_orders").cast("bigint").alias("fresh_total_orders"),
            F.col("s_total_items").cast("bigint").alias("fresh_total_items"),
            F.col("s_gross_sales").cast(WIDE_MONEY).alias("fresh_gross_sales"),
        )
    )


def late_load_dates(summary: DataFrame, sales_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Summary dates with order or line rows loaded after the date's last refresh.

    An order row belongs to its calendar order date; a line belongs to every
    date of its order's rows. Every row counts, repeats and versions included.
    The per-date refresh times (one row per stored day) are broadcast, so the
    order and line rows are never shuffled by date.
    """
    last = bounded_broadcast(
        summary.groupBy("report_date").agg(F.max("refreshed_at").alias("last_refreshed_at")),
        DAYS_BROADCAST_LIMIT,
    )
    late_orders = (
        sales_orders.select(order_day("order_date").alias("report_date"), "created_at")
        .join(last, "report_date", "inner")
        .where(F.col("created_at") > F.col("last_refreshed_at"))
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("late_order_rows"))
    )
    order_dates = sales_orders.select("order_id", order_day("order_date").alias("report_date")).distinct()
    line_loads = order_items.groupBy("order_id", "created_at").agg(F.count(F.lit(1)).alias("_rows"))
    late_items = (
        line_loads.join(order_dates, "order_id", "inner")
        .join(last, "report_date", "inner")
        .where(F.col("created_at") > F.col("last_refreshed_at"))
        .groupBy("report_date")
        .agg(F.sum("_rows").alias("late_item_rows"))
    )
    return (
        late_orders.join(late_items, "report_date", "full_outer")
        .join(last, "report_date", "inner")
        .select(
            "report_date",
            "last_refreshed_at",
            F.coalesce(F.col("late_order_rows"), F.lit(0)).cast("bigint").alias("late_order_rows"),
            F.coalesce(F.col("late_item_rows"), F.lit(0)).cast("bigint").alias("late_item_rows"),
        )
    )

