"""Each job run over a folder of tables, with default parameters.

Every function here takes a Spark session and the folder holding the sales
tables (``<table>.parquet`` each) and returns a DataFrame. Parameters a caller
does not give are derived from the data, so a run is reproducible:

- a report's ``as_of`` defaults to the latest order load time (the newest
  ``sales_orders.created_at``); the summary report's to the latest summary
  refresh time, because that report never reads the order tables;
- a date range defaults to the six calendar months ending on the newest order
  date (or, for reads of the stored summary alone, the three months ending on
  its newest date).

Jobs that write keep their tables in a fresh workspace under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import audits, checks, generate, history, layouts, loads, monthly, order_history as versions, reports, runs, summary, trends
from tillroll.plans.summary import SummaryTable
from tillroll.schemas import ORDER_ITEMS, SALES_ORDERS, SALES_REPS
from tillroll.sources import catalog
from tillroll.sources.tables import SalesTables, table_path
from tillroll.sources.workspace import Workspace
from tillroll.streaming.summary_stream import StreamState, start_summary_stream

RANGE_MONTHS = 6
SUMMARY_RANGE_MONTHS = 3


def _scalar(df: DataFrame):
    return df.first()[0]


def latest_order_load(tables: SalesTables) -> dt.datetime:
    """The newest order load time (now when there are no orders)."""
    return _scalar(tables.sales_orders.agg(F.max("created_at"))) or dt.datetime.now()


def latest_summary_refresh(tables: SalesTables) -> dt.datetime:
    """The newest refresh time of the stored summary (now when it is empty)."""
    return _scalar(tables.daily_sales_summary.agg(F.max("refreshed_at"))) or dt.datetime.now()


def latest_order_day(tables: SalesTables) -> dt.date:
    """The newest calendar order date."""
    return _scalar(tables.sales_orders.agg(F.max(F.col("order_date").cast("date"))))


def latest_summary_day(tables: SalesTables) -> dt.date:
    """The newest stored summary date."""
    return _scalar(tables.daily_sales_summary.agg(F.max("report_date")))


def recent_months(last_day: dt.date, months: int) -> tuple[dt.date, dt.date]:
    """The `months` calendar months ending on `last_day`: from the first day of
    the earliest month to `last_day`, both inclusive."""
    month_index = last_day.year * 12 + (last_day.month - 1) - (months - 1)
    return dt.date(month_index // 12, month_index % 12 + 1, 1), last_day


def order_range(tables: SalesTables) -> tuple[dt.date, dt.date]:
    """The six calendar months ending on the newest order date (today when there are no orders)."""
    return recent_months(latest_order_day(tables) or dt.date.today(), RANGE_MONTHS)


def given_range(start_date, end_date, default) -> tuple[dt.date, dt.date]:
    """The caller's checked bounds, or `default()` when neither is given; one missing bound is an error."""
    if start_date is None and end_date is None:
        start_date, end_date = default()
    return summary.check_bounds(start_date, end_date)


def every_order_month(tables: SalesTables) -> tuple[dt.date, dt.date]:
    """From the first to the last order date (today when there are no orders)."""
    first = _scalar(tables.sales_orders.agg(F.to_date(F.min("order_date"))))
    return first or dt.date.today(), latest_order_day(tables) or dt.date.today()


# Reports -------------------------------------------------------------------


def report_raw(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw six-month report from the order tables."""
    t = SalesTables(spark, data_dir)
    as_of = as_of or latest_order_load(t)
    return reports.report_raw(t.sales_orders, t.order_items, t.sales_reps, t.branches, as_of)


def report_raw_from_current_orders(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw six-month report from current orders and lines kept by order month, brought up to date first."""
    t = SalesTables(spark, data_dir)
    as_of = as_of or latest_order_load(t)
    ws = Workspace.create(spark)
    orders, items = ws.table("current_orders"), ws.table("items_by_month")
    monthly.update_monthly_tables(spark, orders, items, t.sales_orders, t.order_items)
    return reports.report_raw_from_current_orders(
        spark.table(orders), spark.table(items), t.sales_reps, t.branches, as_of
    )


def report_raw_from_buckets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw six-month report from orders and lines laid out in equal buckets, joined without a shuffle."""
    t = SalesTables(spark, data_dir)
    as_of = as_of or latest_order_load(t)
    ws = Workspace.create(spark)
    orders, items = ws.table("orders_by_id"), ws.table("items_by_order")
    layouts.layout_for_order_joins(spark, orders, items, t.sales_orders, t.order_items)
    return reports.report_raw_from_buckets(spark.table(orders), spark.table(items), t.sales_reps, t.branches, as_of)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order with the period during which it was valid."""
    name = Workspace.create(spark).table("order_history")
    versions.update_order_history(spark, name, SalesTables(spark, data_dir).sales_orders)
    return versions.read_order_history(spark, name)


def report_prefiltered(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw report with order lines counted, orders filtered before the join."""
    t = SalesTables(spark, data_dir)
    as_of = as_of or latest_order_load(t)
    return reports.report_prefiltered(t.sales_orders, t.order_items, t.sales_reps, t.branches, as_of)


def report_raw_collated(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw six-month report with names grouped ignoring case and trailing spaces."""
    t = SalesTables(spark, data_dir)
    as_of = as_of or latest_order_load(t)
    return reports.report_raw_collated(t.sales_orders, t.order_items, t.sales_reps, t.branches, as_of)


def summary_aggregate(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Daily measures per branch id and rep id for a date range."""
    t = SalesTables(spark, data_dir)
    start_date, end_date = given_range(start_date, end_date, lambda: order_range(t))
    return reports.summary_aggregate(t.sales_orders, t.order_items, start_date, end_date)


def report_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Six-month report read from the stored summary."""
    t = SalesTables(spark, data_dir)
    as_of = as_of or latest_summary_refresh(t)
    return reports.report_summary(t.daily_sales_summary, t.sales_reps, t.branches, as_of)


def report_summary_range(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Stored summary rows of a date range."""
    t = SalesTables(spark, data_dir)
    newest = lambda: recent_months(latest_summary_day(t) or dt.date.today(), SUMMARY_RANGE_MONTHS)
    start_date, end_date = given_range(start_date, end_date, newest)
    return reports.report_summary_range(t.daily_sales_summary, start_date, end_date)


# Stored summary --------------------------------------------------------------


def stored_summary(
    spark: SparkSession, tables: SalesTables, workspace: Workspace | None = None, by_day: bool = False
) -> SummaryTable:
    """A writable copy of the folder's stored summary, in a fresh workspace."""
    workspace = workspace or Workspace.create(spark)
    table = SummaryTable(spark, workspace.table("daily_sales_summary"), partition_by_day=by_day)
    table.load(tables.daily_sales_summary)
    return table


def summary_refresh(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Range refresh of a copy of the stored summary; returns the whole summary after it.

    The copy is partitioned by day, so the refresh rewrites exactly the days of
    its range, every other day keeps its files, and days left without rows
    lose their partitions.
    """
    t = SalesTables(spark, data_dir)
    start_date, end_date = given_range(start_date, end_date, lambda: order_range(t))
    table = stored_summary(spark, t, by_day=True)
    summary.refresh_summary(table, t.sales_orders, t.order_items, t.branches, t.sales_reps, start_date, end_date)
    return table.read()


def summary_refresh_from_layouts(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Range refresh that reads its months from the order and line layouts, after checking these."""
    t = SalesTables(spark, data_dir)
    start_date, end_date = given_range(start_date, end_date, lambda: order_range(t))
    ws = Workspace.create(spark)
    table = stored_summary(spark, t, ws)
    monthly.refresh_summary_from_layouts(
        spark, table, ws.table("orders_by_date"), ws.table("items_by_order_month"),
        t.sales_orders, t.order_items, t.branches, t.sales_reps, start_date, end_date,
    )
    return table.read()


def summary_refresh_as_of_load(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Range refresh stamped with the newest order load time instead of the wall clock.

    A scheduled refresh that runs right after a load can use the load time as
    its run time; the whole result, ``refreshed_at`` included, then depends on
    the data alone.
    """
    t = SalesTables(spark, data_dir)
    start_date, end_date = given_range(start_date, end_date, lambda: order_range(t))
    run_time = latest_order_load(t)
    table = stored_summary(spark, t)
    summary.refresh_summary(
        table, t.sales_orders, t.order_items, t.branches, t.sales_reps, start_date, end_date, run_time
    )
    return table.read()


def summary_create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-if-missing over a copy of the stored summary: the table exists, so its rows are returned."""
    t = SalesTables(spark, data_dir)
    table = stored_summary(spark, t)
    if table.create_if_absent():
        return table.read().limit(0)
    return table.read()


def summary_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a copy of the stored summary over every order date; returns the new summary."""
    t = SalesTables(spark, data_dir)
    table = stored_summary(spark, t)
    summary.rebuild_summary(table, t.sales_orders, t.order_items, t.branches, t.sales_reps)
    return table.read()


def summary_refresh_trailing(spark: SparkSession, data_dir: str, as_of=None, days: int = 31) -> DataFrame:
    """Refresh the most recent `days` days up to `as_of` (default: the newest order time)."""
    t = SalesTables(spark, data_dir)
    if as_of is None:
        as_of = _scalar(t.sales_orders.agg(F.max("order_date"))) or dt.datetime.now()
    summary.trailing_range(as_of, days)
    table = stored_summary(spark, t)
    summary.refresh_trailing(table, t.sales_orders, t.order_items, t.branches, t.sales_reps, days, as_of)
    return table.read()


def summary_refresh_and_report(spark: SparkSession, data_dir: str, start_date=None, end_date=None, as_of=None) -> DataFrame:
    """Refresh a date range of a copy of the stored summary, then report from that same table."""
    t = SalesTables(spark, data_dir)
    start_date, end_date = given_range(start_date, end_date, lambda: order_range(t))
    table = stored_summary(spark, t)
    summary.refresh_summary(table, t.sales_orders, t.order_items, t.branches, t.sales_reps, start_date, end_date)
    return runs.report_from_table(table, t.sales_reps, t.branches, as_of or latest_order_load(t))


def summary_nightly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each night's loads changed in the summary, from an empty one on."""
    t, ws = SalesTables(spark, data_dir), Workspace.create(spark)
    tables = history.HistoryTables(*map(ws.table, ("summary_history", "summary_after_last_night", "last_night")))
    history.extend_history(spark, tables, t.sales_orders, t.order_items, t.branches, t.sales_reps)
    return history.read_history(spark, tables)


# Checks ----------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns holding nulls, across the six tables."""
    return checks.check_not_null(SalesTables(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null key values of each table."""
    return checks.check_primary_key(SalesTables(spark, data_dir))


def check_unique_summary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summary keys held by more than one row."""
    return checks.check_unique_summary_key(SalesTables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values without a parent, for the seven references."""
    return checks.check_foreign_keys(SalesTables(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared length."""
    return checks.check_type_bounds(SalesTables(spark, data_dir))


# Audits ----------------------------------------------------------------------


def dedupe_orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed reduced to one current row per order."""
    return audits.dedupe_orders_latest(SalesTables(spark, data_dir).sales_orders)


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders that have no order lines."""
    t = SalesTables(spark, data_dir)
    return audits.orders_without_items(t.sales_orders, t.order_items)


def order_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header total disagrees with their lines."""
    t = SalesTables(spark, data_dir)
    return audits.order_total_reconcile(t.sales_orders, t.order_items)


def status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per raw status value and whether reports count it."""
    return audits.status_audit(SalesTables(spark, data_dir).sales_orders)


def summary_staleness_audit(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Missing, extra and stale summary rows of a date range."""
    t = SalesTables(spark, data_dir)
    start_date, end_date = given_range(start_date, end_date, lambda: order_range(t))
    return audits.summary_staleness_audit(
        t.daily_sales_summary, t.sales_orders, t.order_items, t.branches, t.sales_reps, start_date, end_date
    )


def late_load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary dates with rows loaded after their last refresh."""
    t = SalesTables(spark, data_dir)
    return audits.late_load_dates(t.daily_sales_summary, t.sales_orders, t.order_items)


# Trends ----------------------------------------------------------------------


def product_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's orders, units and sales per branch and month, ranked by sales."""
    t = SalesTables(spark, data_dir)
    return trends.product_sales_monthly(t.sales_orders, t.order_items)


def customer_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again, month by month."""
    t = SalesTables(spark, data_dir)
    return trends.customer_retention_monthly(t.sales_orders, t.order_items, t.customers)


# Loads -----------------------------------------------------------------------


def _load_now(tables: SalesTables) -> dt.datetime:
    """Load time for a folder's batch: just after its newest row was delivered."""
    return latest_order_load(tables) + dt.timedelta(seconds=1)


def _as_delivered(tables: SalesTables, data_dir: str, name: str) -> DataFrame:
    """A table without the load time that its declared schema adds when the file has none."""
    delivered = tables.spark.read.parquet(table_path(data_dir, name)).columns
    rows = tables.table(name)
    return rows if "created_at" in delivered else rows.drop("created_at")


def _stored_table(spark: SparkSession, workspace: Workspace, table: str) -> str:
    schema, partition_by = loads.STORED_TABLES[table]
    name = workspace.table(table)
    catalog.create_table(spark, name, schema, partition_by=partition_by)
    return name


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of the folder's branches, sales reps and customers into a fresh workspace."""
    t = SalesTables(spark, data_dir)
    ws = Workspace.create(spark)
    names = {name: ws.table(name) for name in ("branches", "sales_reps", "customers")}
    rows = [_as_delivered(t, data_dir, name) for name in ("branches", "sales_reps", "customers")]
    return loads.load_dimensions(spark, names, *rows, _load_now(t))


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated all-or-nothing load of the folder's order feed into an empty orders table."""
    t = SalesTables(spark, data_dir)
    target = _stored_table(spark, Workspace.create(spark), "orders")
    return loads.load_orders(spark, target, t.sales_orders, t.customers, t.sales_reps, t.branches, _load_now(t))


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated all-or-nothing load of the folder's line feed into an empty lines table."""
    t = SalesTables(spark, data_dir)
    target = _stored_table(spark, Workspace.create(spark), "order_items")
    return loads.load_order_items(spark, target, _as_delivered(t, data_dir, "order_items"), t.sales_orders, _load_now(t))


def load_orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine load of the folder's order feed; returns the accepted orders."""
    t = SalesTables(spark, data_dir)
    ws = Workspace.create(spark)
    target = _stored_table(spark, ws, "orders")
    return loads.load_orders_quarantine(
        spark, target, ws.table("orders_quarantine"), t.sales_orders, t.customers, t.sales_reps, t.branches,
        batch_id="sales_orders",
    )


def load_order_items_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine load of the folder's line feed against the orders a quarantine load accepts."""
    t = SalesTables(spark, data_dir)
    ws = Workspace.create(spark)
    target = _stored_table(spark, ws, "order_items")
    accepted_orders, _ = loads.screen_orders(t.sales_orders, t.customers, t.sales_reps, t.branches)
    return loads.load_order_items_quarantine(
        spark, target, ws.table("order_items_quarantine"), t.order_items, accepted_orders, batch_id="order_items"
    )


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the six tables of a workspace to empty typed tables."""
    ws = Workspace.create(spark)
    names = {name: ws.table(name) for name in loads.STORED_TABLES}
    return loads.reset_tables(spark, names, summary.HIGH_WATER_MARK)


# Layouts ---------------------------------------------------------------------


def layout_orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed laid out by order month with a stored order day; returns the laid-out rows."""
    t = SalesTables(spark, data_dir)
    name = Workspace.create(spark).table("orders_by_date")
    layouts.layout_orders_by_date(spark, name, t.sales_orders)
    return spark.table(name).select(*SALES_ORDERS.fieldNames(), "order_day")


def layout_items_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line feed bucketed by order_id with stored line totals; returns the laid-out rows."""
    t = SalesTables(spark, data_dir)
    name = Workspace.create(spark).table("items_by_order")
    layouts.layout_items_by_order(spark, name, t.order_items)
    return spark.table(name).select(*ORDER_ITEMS.fieldNames(), "line_total")


def layout_items_by_order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line feed partitioned by its order's month; returns the laid-out rows."""
    t = SalesTables(spark, data_dir)
    name = Workspace.create(spark).table("items_by_order_month")
    layouts.layout_items_by_order_month(spark, name, t.order_items, t.sales_orders)
    return spark.table(name).select(*ORDER_ITEMS.fieldNames(), "order_month")


def layout_reps_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales reps ordered by home branch; returns the laid-out rows."""
    t = SalesTables(spark, data_dir)
    name = Workspace.create(spark).table("reps_by_branch")
    layouts.layout_reps_by_branch(spark, name, t.sales_reps)
    return spark.table(name).select(*SALES_REPS.fieldNames())


def layout_summary_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary laid out by report month; returns the laid-out rows."""
    t = SalesTables(spark, data_dir)
    name = Workspace.create(spark).table("summary_by_date")
    return layouts.layout_summary_by_date(spark, name, t.daily_sales_summary).read()


# Seed data and end-to-end runs ------------------------------------------------


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed customers, as many as the folder has, stamped with its newest customer load time."""
    t = SalesTables(spark, data_dir)
    n, now = t.customers.agg(F.count(F.lit(1)), F.max("created_at")).first()
    return generate.generate_customers(spark, n, now)


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed orders, as many as the folder's order rows, seeded at its newest order load time."""
    t = SalesTables(spark, data_dir)
    n, as_of = t.sales_orders.agg(F.count(F.lit(1)), F.max("created_at")).first()
    return generate.generate_orders(spark, n, as_of)


def generate_order_items(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Three seed lines for each order of ``generate_orders``."""
    t = SalesTables(spark, data_dir)
    n, as_of = t.sales_orders.agg(F.count(F.lit(1)), F.max("created_at")).first()
    return generate.generate_order_items(generate.generate_orders(spark, n, as_of), seed, as_of)


def seed_and_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed-refresh-report walk-through with 20,000 seeded orders; reads nothing from the folder."""
    return runs.seed_and_report_run(spark, Workspace.create(spark), orders=20000)


# Incremental, resumable and continuous refresh --------------------------------


def summary_refresh_changed_dates(spark: SparkSession, data_dir: str, watermark=None) -> DataFrame:
    """Refresh a copy of the stored summary on the days touched since the last refresh."""
    t = SalesTables(spark, data_dir)
    table = stored_summary(spark, t)
    summary.refresh_changed_days(table, t.sales_orders, t.order_items, t.branches, t.sales_reps, watermark)
    return table.read()


def summary_backfill_resumable(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Backfill a copy of the stored summary month by month over a date range."""
    t = SalesTables(spark, data_dir)
    if start_date is None and end_date is None:
        start_date, end_date = every_order_month(t)
    summary.check_bounds(start_date, end_date)
    table = stored_summary(spark, t)
    summary.backfill_summary(table, t.sales_orders, t.order_items, t.branches, t.sales_reps, start_date, end_date)
    return table.read()


def summary_refresh_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's order and line feeds into a copy of the stored summary.

    The feeds are read as file streams over the folder's two tables; the run
    processes what is there and stops. Returns the whole summary at the end.
    """
    t = SalesTables(spark, data_dir)
    ws = Workspace.create(spark)
    table = stored_summary(spark, t, ws)
    state = StreamState(ws.table("streamed_orders"), ws.table("streamed_items"), ws.path("summary_stream"))
    query = start_summary_stream(
        spark, table, state,
        f"{table_path(data_dir, 'sales_orders')}*", f"{table_path(data_dir, 'order_items')}*",
        t.branches, t.sales_reps,
    )
    query.awaitTermination()
    return table.read()


# Nightly close -----------------------------------------------------------------


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """A nightly close over the folder's feeds as one batch, into fresh order and line tables
    and a copy of the stored summary; returns the summary report as of the newest load."""
    t = SalesTables(spark, data_dir)
    ws = Workspace.create(spark)
    table = stored_summary(spark, t, ws)
    as_of = latest_order_load(t)
    names = runs.CloseTables(
        ws.table("orders"), ws.table("order_items"), ws.table("orders_quarantine"),
        ws.table("items_quarantine"), table.name, ws.table("refresh_queue"),
    )
    return runs.daily_close(
        spark, names, t.sales_orders, t.order_items, t.customers, t.sales_reps, t.branches,
        close_id=as_of.date().isoformat(), as_of=as_of,
    )

