"""Command line: keep and report from a stored summary, or run a job over a folder of tables.

    python -m tillroll refresh START END --data DIR --table DB.daily_sales_summary
    python -m tillroll backfill START END --data DIR --table DB.daily_sales_summary
    python -m tillroll refresh-trailing DAYS --data DIR --table DB.daily_sales_summary
    python -m tillroll refresh-changed --data DIR --table DB.daily_sales_summary
    python -m tillroll report --data DIR --table DB.daily_sales_summary [--as-of TIME] [--show N]
    python -m tillroll history --data DIR --table DB.summary_history [--show N]
    python -m tillroll run JOB --data DIR [--show N]

The refreshes make the named catalog table (created if missing) equal the fresh
aggregate of the folder's order tables: for an inclusive date range, for the most recent days,
or for the days with rows loaded since the last such run. ``report`` reads that table
alone, never the orders. ``history`` adds what the nights since its last run changed. Bad
bounds fail before any data is read. The tables must live in a catalog that outlasts the
process (a metastore configured for the cluster) to carry over between runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import summary
from tillroll.plans.history import HistoryTables, extend_history, read_history
from tillroll.plans.runs import report_from_table
from tillroll.schemas import TABLES
from tillroll.sources.catalog import companion_name
from tillroll.sources.settings import apply_scale_settings
from tillroll.sources.tables import SalesTables, table_path


def _session(data_dir: str) -> SparkSession:
    spark = SparkSession.builder.appName("tillroll").getOrCreate()
    apply_scale_settings(spark, [table_path(data_dir, t) for t in TABLES])
    return spark


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, text: str, table: str | None = None) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=text)
        p.add_argument("--data", required=True, help="folder holding <table>.parquet for each table")
        if table:
            p.add_argument("--table", required=True, help=table)
        return p

    stored = "catalog table of the stored summary"
    for name in ("refresh", "backfill"):
        p = command(name, f"{name} the stored summary for an inclusive date range", stored)
        p.add_argument("start_date")
        p.add_argument("end_date")
    command("refresh-trailing", "refresh the most recent days", stored).add_argument("days", type=int)
    command("refresh-changed", "refresh the days touched since the last run", stored)
    report = command("report", "show the six-month report of the stored summary", stored)
    report.add_argument("--as-of", type=dt.datetime.fromisoformat, help="time to report at; now by default")
    history = command("history", "add the nights since the last run, and show the newest changes", "catalog table of the history")
    run = command("run", "run a job over a folder of tables and show its result")
    run.add_argument("job")
    for p in (report, history, run):
        p.add_argument("--show", type=int, default=20)
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "run":
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job}")
        job(_session(args.data), args.data).show(args.show, truncate=False)
        return 0

    if args.command in ("refresh", "backfill"):
        summary.check_bounds(args.start_date, args.end_date)
    if args.command == "refresh-trailing":
        summary.trailing_range(dt.datetime.now(), args.days)
    spark = _session(args.data)
    t = SalesTables(spark, args.data)
    feeds = t.sales_orders, t.order_items, t.branches, t.sales_reps
    if args.command == "history":
        tables = HistoryTables(args.table, companion_name(args.table, "summary"), companion_name(args.table, "last_night"))
        extend_history(spark, tables, *feeds)
        read_history(spark, tables).orderBy(F.desc("run_date")).show(args.show, truncate=False)
        return 0

    table = summary.SummaryTable(spark, args.table)
    table.create_if_absent()
    if args.command == "refresh":
        summary.refresh_summary(table, *feeds, args.start_date, args.end_date)
    elif args.command == "backfill":
        summary.backfill_summary(table, *feeds, args.start_date, args.end_date)
    elif args.command == "refresh-trailing":
        summary.refresh_trailing(table, *feeds, args.days)
    elif args.command == "refresh-changed":
        summary.refresh_changed_days(table, *feeds)
    else:
        table.finish_pending()
        as_of = args.as_of or dt.datetime.now()
        report_from_table(table, t.sales_reps, t.branches, as_of).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
