"""Core operators: current versions, ids, line totals, cutoffs, merge classification.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.expressions import (
    is_counted,
    line_total,
    narrow_or_fail,
    trailing_date_cutoff,
    trailing_timestamp_cutoff,
)
from tillroll.operators.identity import assign_identity
from tillroll.operators.lines import order_line_totals
from tillroll.operators.merge import classify_keys
from tillroll.operators.versions import current_orders
from tillroll.schemas import DAILY_SALES_SUMMARY, ORDER_ITEMS, SALES_ORDERS

T0 = dt.datetime(2024, 5, 1, 12, 0)
T1 = dt.datetime(2024, 5, 2, 12, 0)


def order(oid, status, created, amount="1.00"):
    return (oid, 1, 1, 1, T0, status, Decimal(amount), created)


def test_current_orders_rules(spark):
    rows = [
        order(1, "Pending", T0), order(1, "Completed", T1),          # later version wins
        order(2, "Completed", T0), order(2, "Completed", T0),        # exact repeat counts once
        order(3, "Completed", T1), order(3, "Cancelled", T1),        # differing rows tie: dropped
        order(4, "Completed", T0), order(4, "Completed", T1, "2.00"), order(4, "Completed", T1, "2.00"),
        (5, None, None, 1, T0, None, None, T0),                       # nulls kept as given
    ]
    df = spark.createDataFrame(rows, SALES_ORDERS)
    got = {r.order_id: r for r in current_orders(df.repartition(3)).collect()}
    assert sorted(got) == [1, 2, 4, 5]
    assert got[1].status == "Completed" and got[4].total_amount == Decimal("2.00")
    assert got[5].customer_id is None and got[5].status is None
    again = current_orders(current_orders(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.values()))


def test_line_totals_count_each_line_once(spark):
    rows = [
        (1, 10, "A", 2, Decimal("1.50"), T0), (1, 10, "A", 2, Decimal("1.50"), T0),
        (2, 10, "B", None, Decimal("4.00"), T0), (3, 11, "C", None, None, T0),
    ]
    got = {r.order_id: tuple(r)[1:] for r in order_line_totals(spark.createDataFrame(rows, ORDER_ITEMS)).collect()}
    assert got == {10: (2, 2, Decimal("3.00")), 11: (1, None, None)}


@pytest.mark.parametrize("partitions", [1, 7])
def test_identity_does_not_depend_on_partitioning(spark, partitions):
    rows = [(None, dt.date(2024, 1, d % 5 + 1), d % 3, d) for d in range(40)]
    df = spark.createDataFrame(rows, "summary_id bigint, report_date date, branch_id int, rep int")
    got = assign_identity(df.repartition(partitions), "summary_id", ["report_date", "branch_id", "rep"],
                          ["report_date", "branch_id"], last_id=100).collect()
    ordered = sorted(got, key=lambda r: (r.report_date, r.branch_id, r.rep))
    assert [r.summary_id for r in ordered] == list(range(101, 141))


def test_cutoffs_clamp_at_month_end(spark):
    row = spark.range(1).select(
        trailing_timestamp_cutoff("2024-08-31 10:30:00").alias("ts"),
        trailing_date_cutoff("2024-08-31 10:30:00").alias("d"),
    ).first()
    assert row.ts == dt.datetime(2024, 2, 29, 10, 30) and row.d == dt.date(2024, 2, 29)


def test_status_and_line_total_expressions(spark):
    df = spark.createDataFrame([("Completed", 3, Decimal("2.50")), (" Pending", 1, None), (None, None, None)],
                               "status string, quantity int, unit_price decimal(18,2)")
    got = df.select(is_counted().alias("c"), line_total().alias("t")).collect()
    assert [tuple(r) for r in got] == [(True, Decimal("7.50")), (False, None), (False, None)]
    assert dict(df.select(line_total().alias("t")).dtypes)["t"] == "decimal(29,2)"


def test_narrowing_fails_on_overflow(spark):
    df = spark.createDataFrame([(2**31,)], "v bigint")
    with pytest.raises(Exception, match="does not fit int"):
        df.select(narrow_or_fail(F.col("v"), "int", "v")).collect()


def test_classify_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    got = {r.k: r._match for r in classify_keys(target, source, ["k"]).collect()}
    assert got == {1: "target_only", 2: "matched", 3: "source_only"}


def test_command_line_rejects_bad_bounds_before_reading():
    from tillroll.__main__ import main
    from tillroll.plans.summary import RefreshBoundsError

    with pytest.raises(RefreshBoundsError, match="start after end"):
        main(["refresh", "2024-02-02", "2024-02-01", "--data", "/nonexistent", "--table", "x.y"])


def test_scale_settings_size_shuffles_from_input(spark, small_dir):
    from tillroll.sources.settings import input_bytes, scale_settings

    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "200"
    assert scale_settings(10 * 2**40)["spark.sql.shuffle.partitions"] == str(10 * 2**40 // (256 * 2**20))
    assert input_bytes(spark, [small_dir + "/order_items.parquet"]) > 0


def test_bounded_broadcasts_check_each_side(spark):
    from tillroll.operators.dimensions import bounded_broadcasts

    small, large = spark.range(3), spark.range(50)
    out = bounded_broadcasts([small, large], max_rows=10)
    joined = spark.range(100).join(out[0], "id").join(out[1], "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 3 and "BroadcastHashJoin" in plan


def test_command_line_refresh_writes_the_summary(spark, workspace, tmp_path):
    import edge

    from tillroll.__main__ import main
    from tillroll.plans.summary import SummaryTable

    folder = tmp_path / "tables"
    tables = {"branches": edge.branches(spark), "sales_reps": edge.sales_reps(spark),
              "customers": edge.customers(spark), "sales_orders": edge.sales_orders(spark),
              "order_items": edge.order_items(spark),
              "daily_sales_summary": spark.createDataFrame([], DAILY_SALES_SUMMARY)}
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        name = workspace.table("cli_summary")
        assert main(["refresh", "2024-08-01", "2024-08-31", "--data", str(folder), "--table", name]) == 0
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sorted(r.summary_id for r in SummaryTable(spark, name).read().collect()) == [1, 2, 3, 4]
