"""Checks find injected faults; loads write all or nothing, or quarantine."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import edge
from pyspark.sql import functions as F

from tillroll.operators import checks
from tillroll.plans import loads
from tillroll.schemas import SALES_ORDERS
from tillroll.sources import catalog
from tillroll.sources.tables import SalesTables

LOADED = edge.LOADED


def bad_orders(spark):
    """The edge orders plus rows made up for the test, each breaking one rule."""
    extra = [
        (20, 1, 1, 1, LOADED, None, Decimal("1.00"), LOADED),                      # null status
        (1, 1, 1, 1, LOADED, "Completed", Decimal("1.00"), LOADED),                # repeated order_id
        (21, 1, 9, 1, LOADED, "Completed", Decimal("1.00"), LOADED),               # unknown rep
        (22, 1, 1, 1, LOADED, "C" * 31, Decimal("1.00"), LOADED),                  # 31-character status
    ]
    return edge.sales_orders(spark).unionByName(spark.createDataFrame(extra, SALES_ORDERS))


def test_order_load_lists_violations_and_writes_nothing(spark, workspace):
    target = workspace.table("orders")
    catalog.create_table(spark, target, *loads.STORED_TABLES["orders"])
    got = loads.load_orders(spark, target, bad_orders(spark), edge.customers(spark), edge.sales_reps(spark),
                            edge.branches(spark))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("duplicate_key", "order_id", 1, 2),
        ("foreign_key", "sales_rep_id", 21, 1),
        ("not_null", "status", 20, 1),
        ("too_long", "status", 22, 1),
    ]
    assert spark.table(target).count() == 0


def test_clean_order_load_appends_and_then_rejects_a_rerun(spark, workspace):
    target = workspace.table("orders")
    catalog.create_table(spark, target, *loads.STORED_TABLES["orders"])
    args = (edge.customers(spark), edge.sales_reps(spark), edge.branches(spark))
    assert loads.load_orders(spark, target, edge.sales_orders(spark), *args).count() == 0
    assert spark.table(target).count() == 12
    again = loads.load_orders(spark, target, edge.sales_orders(spark), *args)
    assert again.count() == 12 and {r.rule for r in again.collect()} == {"duplicate_key"}
    assert spark.table(target).count() == 12


def test_item_load_checks_orders_and_stores_line_totals(spark, workspace):
    target = workspace.table("order_items")
    catalog.create_table(spark, target, *loads.STORED_TABLES["order_items"])
    orphan = [(99, 99, "Orphan", 1, Decimal("1.00"), LOADED)]  # line of a missing order, made up for the test
    got = loads.load_order_items(spark, target, edge.order_items(spark, orphan), edge.sales_orders(spark))
    assert [tuple(r) for r in got.collect()] == [("foreign_key", "order_id", 99, 1)]
    assert spark.table(target).count() == 0
    assert loads.load_order_items(spark, target, edge.order_items(spark), edge.sales_orders(spark)).count() == 0
    assert spark.table(target).where("order_item_id = 1").first().line_total == Decimal("20.00")


def test_dimension_load_is_all_or_nothing(spark, workspace):
    names = {t: workspace.table(t) for t in ("branches", "sales_reps", "customers")}
    reps = edge.sales_reps(spark).drop("created_at")
    assert loads.load_dimensions(spark, names, edge.branches(spark), reps, edge.customers(spark)).count() == 0
    assert spark.table(names["sales_reps"]).where("created_at IS NULL").count() == 0
    bad_reps = spark.createDataFrame([(4, "Lost Rep", None, 7, LOADED)], edge.sales_reps(spark).schema)
    got = loads.load_dimensions(spark, names, edge.branches(spark), bad_reps, edge.customers(spark))
    assert [tuple(r) for r in got.collect()] == [("sales_reps", "foreign_key", "branch_id", 4, 1)]
    assert spark.table(names["sales_reps"]).count() == 3


def test_quarantine_load_keeps_latest_and_is_idempotent(spark, workspace):
    orders, quarantine = workspace.table("orders"), workspace.table("orders_quarantine")
    catalog.create_table(spark, orders, *loads.STORED_TABLES["orders"])
    later = dt.datetime(2024, 9, 5)
    newer = [(1, 1, 1, 1, edge.ts("2024-07-30 09:00:00"), "Cancelled", Decimal("999.00"), later)]
    batch = bad_orders(spark).unionByName(spark.createDataFrame(newer, SALES_ORDERS))
    args = (edge.customers(spark), edge.sales_reps(spark), edge.branches(spark))
    accepted = loads.load_orders_quarantine(spark, orders, quarantine, batch, *args, batch_id="b1")
    rows = {r.order_id: r for r in accepted.collect()}
    assert sorted(rows) == list(range(1, 13))
    assert rows[1].status == "Cancelled" and rows[1].order_date.month == 7
    first = sorted(tuple(r) for r in spark.table(orders).collect())
    reasons = sorted(tuple(r.reasons) for r in spark.table(quarantine).collect())
    assert ("superseded",) in reasons and ("not_null:status",) in reasons
    loads.load_orders_quarantine(spark, orders, quarantine, batch, *args, batch_id="b1")
    assert sorted(tuple(r) for r in spark.table(orders).collect()) == first
    assert spark.table(quarantine).count() == len(reasons)
    assert {r.order_month for r in spark.table(orders).where("order_id = 1").collect()} == {dt.date(2024, 7, 1)}


def test_item_quarantine_rejects_conflicting_copies(spark, workspace):
    items, quarantine = workspace.table("order_items"), workspace.table("items_quarantine")
    catalog.create_table(spark, items, *loads.STORED_TABLES["order_items"])
    clash = [(1, 1, "Other", 2, Decimal("10.00"), LOADED)]  # a second, different row for line 1, made up
    copy = [(2, 1, "Product 2", 1, Decimal("5.50"), LOADED)]  # an exact repeat of line 2
    accepted_orders, _ = loads.screen_orders(edge.sales_orders(spark), edge.customers(spark),
                                             edge.sales_reps(spark), edge.branches(spark))
    got = loads.load_order_items_quarantine(spark, items, quarantine, edge.order_items(spark, clash + copy),
                                            accepted_orders, batch_id="b1")
    ids = sorted(r.order_item_id for r in got.collect())
    assert 1 not in ids and ids.count(2) == 1 and len(ids) == 11
    assert spark.table(items).count() == 11
    loads.load_order_items_quarantine(spark, items, quarantine, edge.order_items(spark, clash + copy),
                                      accepted_orders, batch_id="b1")
    assert spark.table(items).count() == 11


def test_checks_find_injected_faults(spark):
    orders = bad_orders(spark)
    assert {tuple(r) for r in checks.null_counts(orders, ["status", "order_id"]).collect()} == {("status", 1)}
    assert [tuple(r) for r in checks.repeated_keys(orders, "order_id").collect()] == [(1, 2)]
    orphans = checks.orphan_counts(orders, "sales_rep_id", edge.sales_reps(spark), "sales_rep_id")
    assert [tuple(r) for r in orphans.collect()] == [(9, 1)]
    long = checks.length_violations(orders, "status", 30, "order_id")
    assert [tuple(r) for r in long.collect()] == [("status", 22, 31, 1)]


def test_reset_empties_tables(spark, workspace):
    from tillroll.plans.summary import HIGH_WATER_MARK

    names = {t: workspace.table(t) for t in loads.STORED_TABLES}
    edge.sales_orders(spark).write.saveAsTable(names["orders"])
    got = {r.table_name: r.row_count for r in loads.reset_tables(spark, names, HIGH_WATER_MARK).collect()}
    assert got == {t: 0 for t in loads.STORED_TABLES}


def test_order_audits_on_edge_cases(spark):
    from tillroll.plans import audits

    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    assert [(r.order_id, r.status) for r in audits.orders_without_items(orders, items).collect()] == [
        (6, "Completed")]
    reconcile = {r.order_id: (r.lines_total, r.difference) for r in
                 audits.order_total_reconcile(orders, items).collect()}
    assert len(reconcile) == 11 and reconcile[1] == (Decimal("25.50"), Decimal("973.50"))
    statuses = {r.status: (r.row_count, r.counted) for r in audits.status_audit(orders).collect()}
    assert statuses == {"Completed": (8, True), "Pending": (2, True), "Cancelled": (1, False),
                        "Refunded": (1, False)}


def test_table_checks_over_a_folder_with_injected_faults(spark, tmp_path):
    from tillroll.plans import checks as table_checks
    from tillroll.schemas import DAILY_SALES_SUMMARY
    from tillroll.sources.tables import SalesTables

    stamp = dt.datetime(2024, 10, 1)
    # Two summary rows sharing a key, and a line of a missing order, made up for the test.
    summary = spark.createDataFrame([
        (1, dt.date(2024, 8, 30), 1, 1, 1, 1, Decimal("1.00"), stamp),
        (2, dt.date(2024, 8, 30), 1, 1, 1, 1, Decimal("1.00"), stamp),
    ], DAILY_SALES_SUMMARY)
    tables = {"branches": edge.branches(spark), "sales_reps": edge.sales_reps(spark),
              "customers": edge.customers(spark), "sales_orders": bad_orders(spark),
              "order_items": edge.order_items(spark, [(99, 99, "Orphan", 1, Decimal("1.00"), LOADED)]),
              "daily_sales_summary": summary}
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    t = SalesTables(spark, str(tmp_path))
    assert [tuple(r) for r in table_checks.check_not_null(t).collect()] == [("sales_orders", "status", 1)]
    assert [tuple(r) for r in table_checks.check_primary_key(t).collect()] == [("sales_orders", 1, 2)]
    assert [tuple(r)[3] for r in table_checks.check_unique_summary_key(t).collect()] == [2]
    assert sorted(tuple(r) for r in table_checks.check_foreign_keys(t).collect()) == [
        ("order_items", "order_id", 99, 1), ("sales_orders", "sales_rep_id", 9, 1)]
    assert [tuple(r) for r in table_checks.check_type_bounds(t).collect()] == [
        ("sales_orders", "status", 22, 31, 1)]


def test_dimension_load_flags_long_names_and_repeated_keys(spark, workspace):
    names = {t: workspace.table(t) for t in ("branches", "sales_reps", "customers")}
    # A 101-character branch name and a repeated branch id, made up for the test.
    branches = edge.branches(spark).unionByName(spark.createDataFrame(
        [(3, "B" * 101, None, LOADED), (3, "Third", None, LOADED)], edge.branches(spark).schema))
    got = sorted(tuple(r) for r in loads.load_dimensions(
        spark, names, branches, edge.sales_reps(spark), edge.customers(spark)).collect())
    assert got == [("branches", "duplicate_key", "branch_id", 3, 2), ("branches", "too_long", "branch_name", 3, 1)]
    assert not catalog.table_exists(spark, names["branches"])


def test_a_load_scans_its_batch_twice_and_splits_hot_unknown_values(spark, small_dir):
    t = SalesTables(spark, small_dir)
    found = loads.order_violations(t.sales_orders, t.customers, t.sales_reps, t.branches, None)
    # The unknown references are found by one scan before; the rules need another.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [order_id") == 1

    # One unknown customer, made up, has a third of the orders.
    hot = t.sales_orders.withColumn("customer_id", F.when(F.col("order_id") % 3 == 0, -1).otherwise(F.col("customer_id")))
    references = loads.order_references(t.customers, t.sales_reps, t.branches)
    salted, broadcast = (checks.flag_unknown(hot, references, limit) for limit in (0, 1000))
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert salted.exceptAll(broadcast).isEmpty() and broadcast.exceptAll(salted).isEmpty()
    assert salted.where(F.array_contains("_unknown", "customer_id")).count() >= hot.count() // 3


def read_back(df) -> bool:
    """Whether `df` reads stored rows instead of working them out again."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange" not in plan and "Join" not in plan


def test_quarantine_load_judges_every_order_once(spark):
    parts = loads.screen_orders(bad_orders(spark), edge.customers(spark), edge.sales_reps(spark), edge.branches(spark))
    assert parts[0].count() > 0 and parts[1].count() > 0 and all(map(read_back, parts))


def test_quarantine_load_judges_every_line_once(spark):
    parts = loads.screen_order_items(edge.order_items(spark), edge.sales_orders(spark).where("order_id > 1"))
    assert parts[0].count() > 0 and parts[1].count() > 0 and all(map(read_back, parts))


def test_rows_without_repeats_are_judged_where_they_are_read(spark):
    """Neither orders nor lines are shuffled whole unless another row has their id."""
    dims = edge.customers(spark), edge.sales_reps(spark), edge.branches(spark)
    judged = loads.judge_orders(edge.sales_orders(spark), *dims)
    assert len(judged.collect()) == len(edge.ORDERS)
    final_plan = judged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange hashpartitioning" not in final_plan


def test_few_and_many_repeated_ids_are_judged_alike(spark):
    dims = edge.customers(spark), edge.sales_reps(spark), edge.branches(spark)
    # Made up for the test: a copy, an older version, a version without a load time and an undated order.
    first = edge.sales_orders(spark).where("order_id = 3")
    older = first.withColumn("created_at", F.col("created_at") - F.expr("INTERVAL 1 DAY"))
    undated = edge.sales_orders(spark).where("order_id IN (3, 4)").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    orders = bad_orders(spark).where("order_id != 4").unionByName(first).unionByName(older).unionByName(undated)
    few, many = (loads.judge_orders(orders, *dims, max_broadcast=limit) for limit in (1000, 0))
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
    reasons = sorted((r.order_id, *r.reasons) for r in few.collect() if r.order_id in (3, 4))
    assert reasons == [(3,), (3, "not_null:created_at"), (3, "superseded"), (4, "not_null:created_at")]

    # A copied line, two differing lines of one id, and a line of an unknown order, made up for the test.
    extra = [(90, 1, "Pen", 1, Decimal("1.00"), LOADED)] * 2
    extra += [(91, 1, "Pen", n, Decimal("1.00"), LOADED) for n in (1, 2)] + [(92, 99, "Pen", 1, Decimal("1.00"), LOADED)]
    lines = edge.order_items(spark, extra)
    splits = [loads.screen_order_items(lines, edge.sales_orders(spark), max_broadcast=limit) for limit in (1000, 0)]
    for few, many in zip(*splits):
        assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
    accepted, rejected = splits[0]
    assert accepted.where("order_item_id = 90").count() == 1
    assert sorted((r.order_item_id, *r.reasons) for r in rejected.collect()) == [
        (91, "conflicting_copies"), (91, "conflicting_copies"), (92, "unknown_order")]


def test_stored_tables_are_compressed_with_zstd(spark, workspace):
    catalog.create_table(spark, workspace.table("orders"), SALES_ORDERS)
    catalog.append(spark, workspace.table("orders"), edge.sales_orders(spark))
    assert all(name.endswith(".zstd.parquet") for name in spark.table(workspace.table("orders")).inputFiles())
