"""End-to-end runs that chain the jobs.

``seed_and_report_run`` is the setup-to-report walk-through: create and seed
the tables, refresh the summary, and run the three reports. ``daily_close`` is
the nightly cycle: quarantine-load the day's batches, refresh every date they
touch, and serve the summary report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import TimeLike, month_start, order_day, trailing_date_cutoff
from tillroll.plans import generate, loads, reports, summary
from tillroll.plans.refresh_queue import RefreshQueue
from tillroll.plans.summary import SummaryTable
from tillroll.sources import catalog
from tillroll.sources.publication import finish_publication
from tillroll.sources.workspace import Workspace

SEED_TIME = dt.datetime(2026, 4, 14, 9, 0)
SEED_REPORT_TIME = dt.datetime(2026, 4, 14, 12, 0)
SEED_REFRESH = (dt.date(2025, 10, 1), dt.date(2026, 4, 14))


def seed_tables(
    spark: SparkSession, workspace: Workspace, orders: int = 20000, customers: int = 1000, seed: int = 42,
    seed_time: dt.datetime = SEED_TIME,
) -> dict[str, str]:
    """Create and write the five seeded tables; returns their table names."""
    names = {t: workspace.table(t) for t in loads.STORED_TABLES}
    for table in ("branches", "sales_reps", "customers", "orders", "order_items"):
        schema, partition_by = loads.STORED_TABLES[table]
        catalog.create_table(spark, names[table], schema, partition_by=partition_by, replace=True)
    seeded_orders = generate.generate_orders(spark, orders, seed_time)
    catalog.append(spark, names["branches"], generate.generate_branches(spark, seed_time))
    catalog.append(spark, names["sales_reps"], generate.generate_sales_reps(spark, seed_time))
    catalog.append(spark, names["customers"], generate.generate_customers(spark, customers, seed_time))
    catalog.append(spark, names["orders"],
                   seeded_orders.withColumn("order_month", month_start(order_day("order_date"))))
    catalog.append(spark, names["order_items"], generate.generate_order_items(seeded_orders, seed, seed_time))
    return names


def seed_and_report_run(
    spark: SparkSession, workspace: Workspace, orders: int = 20000, seed: int = 42
) -> DataFrame:
    """Seed, refresh the summary, run the three reports; one row per step with its row count."""
    names = seed_tables(spark, workspace, orders=orders, seed=seed)
    table = SummaryTable(spark, names["daily_sales_summary"])
    table.create_if_absent()
    stored_orders = spark.table(names["orders"]).drop("order_month")
    stored_items = spark.table(names["order_items"])
    branches, reps = spark.table(names["branches"]), spark.table(names["sales_reps"])
    summary.refresh_summary(table, stored_orders, stored_items, branches, reps, *SEED_REFRESH,
                            run_time=SEED_TIME)
    raw = reports.report_raw(stored_orders, stored_items, reps, branches, SEED_REPORT_TIME)
    prefiltered = reports.report_prefiltered(stored_orders, stored_items, reps, branches, SEED_REPORT_TIME)
    from_summary = reports.report_summary(
        table.read_from(trailing_date_cutoff(SEED_REPORT_TIME)), reps, branches, SEED_REPORT_TIME)

    def step(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("step"), "row_count")

    return (
        step("report_raw", raw)
        .unionByName(step("report_prefiltered", prefiltered))
        .unionByName(step("summary_rows", table.read()))
        .unionByName(step("report_summary", from_summary))
    )


def report_from_table(table: SummaryTable, sales_reps: DataFrame, branches: DataFrame, as_of: TimeLike) -> DataFrame:
    """The six-month summary report, read from the stored summary alone."""
    return reports.report_summary(table.read_from(trailing_date_cutoff(as_of)), sales_reps, branches, as_of)


@dataclass(frozen=True)
class CloseTables:
    """Tables a nightly close writes."""

    orders: str
    order_items: str
    orders_quarantine: str
    items_quarantine: str
    summary: str
    refresh_queue: str


def daily_close(
    spark: SparkSession,
    tables: CloseTables,
    batch_orders: DataFrame,
    batch_items: DataFrame,
    customers: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    close_id: str,
    as_of: dt.datetime,
) -> DataFrame:
    """Nightly run: quarantine-load the day's batches, refresh every day they touch,
    and return the summary report as of `as_of`.

    Touched days are the order days of the batch's orders, of the stored versions they
    may replace, and of the stored orders that its lines belong to. They are queued before
    the load and leave the queue after the refresh, so a close that stopped anywhere and is run
    again gives what a clean one gives. Loading the same batches again changes nothing
    but the refresh time.
    """
    finish_publication(spark, tables.orders)
    for name, stored in ((tables.orders, "orders"), (tables.order_items, "order_items")):
        schema, partition_by = loads.STORED_TABLES[stored]
        catalog.create_table(spark, name, schema, partition_by=partition_by)
    summary_table = SummaryTable(spark, tables.summary)
    summary_table.create_if_absent()

    ids = batch_orders.select("order_id").union(batch_items.select("order_id")).distinct()
    replaced = spark.table(tables.orders).join(ids, "order_id", "left_semi")
    queue = RefreshQueue(spark, tables.refresh_queue)
    queue.add(batch_orders.select(order_day("order_date")).union(replaced.select(order_day("order_date"))))

    loads.load_orders_quarantine(
        spark, tables.orders, tables.orders_quarantine, batch_orders, customers, sales_reps, branches, close_id
    )
    loads.load_order_items_quarantine(
        spark, tables.order_items, tables.items_quarantine, batch_items, spark.table(tables.orders), close_id
    )
    days = queue.days()
    # The orders table holds one current row per order, partitioned by month,
    # so only the months of the touched days need to be read.
    months = sorted({d.replace(day=1) for d in days})
    in_months = spark.table(tables.orders).where(F.col("order_month").isin(months)).drop("order_month")
    summary.refresh_days(summary_table, in_months, spark.table(tables.order_items), branches, sales_reps, days)
    queue.clear()
    return report_from_table(summary_table, sales_reps, branches, as_of)
