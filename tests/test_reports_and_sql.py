"""Reports over the edge dataset and against their reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import edge
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import reference_sql, reference_sql_names, reports
from tillroll.schemas import DAILY_SALES_SUMMARY, TABLES

D = dt.date

PREFILTERED = [
    ("South", "Kit Poe", D(2024, 9, 2), 1, 1, 2, Decimal("16.00")),
    ("North", "Sam Roe", D(2024, 8, 30), 4, 3, 8, Decimal("134.50")),
    ("North", "Kit Poe", D(2024, 8, 29), 1, 1, 3, Decimal("21.00")),
    ("South", "Kit Poe", D(2024, 8, 5), 1, 1, 1, Decimal("6.00")),
    ("South", "Kit Poe", D(2024, 2, 29), 1, 1, 1, Decimal("2.00")),
]


def test_prefiltered_report_on_edge_cases(spark):
    df = reports.report_prefiltered(
        edge.sales_orders(spark), edge.order_items(spark), edge.sales_reps(spark), edge.branches(spark), edge.AS_OF
    )
    assert [tuple(r) for r in df.collect()] == PREFILTERED
    assert df.columns == ["branch_name", "rep_name", "report_date", "order_item_rows",
                          "total_orders", "total_items", "gross_sales"]


def test_raw_report_is_prefiltered_without_line_count(spark):
    df = reports.report_raw(
        edge.sales_orders(spark), edge.order_items(spark), edge.sales_reps(spark), edge.branches(spark), edge.AS_OF
    )
    assert [tuple(r) for r in df.collect()] == [r[:3] + r[4:] for r in PREFILTERED]
    types = dict(df.dtypes)
    assert types["total_orders"] == "bigint" and types["gross_sales"] == "decimal(38,2)"


def test_summary_report_is_empty_without_summary_rows(spark):
    empty = spark.createDataFrame([], DAILY_SALES_SUMMARY)
    df = reports.report_summary(empty, edge.sales_reps(spark), edge.branches(spark), edge.AS_OF)
    assert df.count() == 0


def test_summary_report_keeps_namesakes_apart_and_cuts_at_a_date(spark):
    stamp = dt.datetime(2024, 9, 1)
    rows = [
        (1, D(2024, 2, 29), 2, 3, 2, 2, Decimal("3.00"), stamp),
        (2, D(2024, 2, 28), 2, 3, 1, 1, Decimal("4.00"), stamp),
        (3, D(2024, 8, 30), 1, 1, 2, 7, Decimal("34.50"), stamp),
        (4, D(2024, 8, 30), 1, 2, 1, 1, Decimal("100.00"), stamp),
        (5, D(2024, 8, 30), 9, 9, 1, 1, Decimal("1.00"), stamp),
    ]
    summary = spark.createDataFrame(rows, DAILY_SALES_SUMMARY)
    got = [tuple(r)[:6] for r in reports.report_summary(
        summary, edge.sales_reps(spark), edge.branches(spark), edge.AS_OF).collect()]
    assert got == [
        ("North", "Sam Roe", D(2024, 8, 30), 1, 1, Decimal("100.00")),
        ("North", "Sam Roe", D(2024, 8, 30), 2, 7, Decimal("34.50")),
        ("South", "Kit Poe", D(2024, 2, 29), 2, 2, Decimal("3.00")),
    ]


def test_summary_aggregate_adjacent_ranges_equal_their_union(spark):
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    whole = reports.summary_aggregate(orders, items, "2024-02-01", "2024-09-30")
    left = reports.summary_aggregate(orders, items, "2024-02-01", "2024-08-29")
    right = reports.summary_aggregate(orders, items, "2024-08-30", "2024-09-30")
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, left.union(right).collect()))
    assert whole.count() == 7


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    want = sorted((tuple(r) for r in _duck(data_dir, reference_sql(name))), key=_key)
    assert got == want


def test_collated_report_merges_spellings_of_one_name(spark):
    # A fourth rep whose name differs from "Sam Roe" only by case and a trailing space, made up for the test.
    reps = edge.sales_reps(spark).unionByName(
        spark.createDataFrame([(4, "sam roe ", None, 1, edge.LOADED)], edge.sales_reps(spark).schema))
    orders = edge.sales_orders(spark, {3: "Completed"}).withColumn(
        "sales_rep_id", F.when(F.col("order_id") == 3, F.lit(4)).otherwise(F.col("sales_rep_id")))
    args = (orders, edge.order_items(spark), reps, edge.branches(spark), edge.AS_OF)
    exact = {(r.rep_name, r.report_date): r.total_orders for r in reports.report_raw(*args).collect()}
    merged = {(r.rep_name, r.report_date): r.total_orders for r in reports.report_raw_collated(*args).collect()}
    assert exact[("Sam Roe", D(2024, 8, 30))] == 2 and exact[("sam roe ", D(2024, 8, 30))] == 1
    assert merged[("Sam Roe", D(2024, 8, 30))] == 3 and ("sam roe ", D(2024, 8, 30)) not in merged


def test_jobs_run_on_empty_tables(spark, tmp_path):
    from tillroll.schemas import TABLE_SCHEMAS

    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.report_raw, jobs.summary_aggregate, jobs.report_summary, jobs.report_summary_range,
                jobs.check_not_null, jobs.status_audit, jobs.summary_staleness_audit):
        assert job(spark, str(tmp_path)).count() == 0


def test_tasks_of_the_order_join_grow_in_number_not_in_size(spark):
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    keep = F.col("order_date") >= "2024-01-01"
    few = reports.orders_touching(orders, items, keep)
    many = reports.orders_touching(orders, items, keep, max_ids=0, task_orders=1)
    ids = orders.where(keep).select("order_id").distinct().count()
    for shuffled, sent in zip(many, few):
        assert sorted(map(str, shuffled.collect())) == sorted(map(str, sent.select(*shuffled.columns).collect()))
        assert shuffled.rdd.getNumPartitions() == ids > 8
