"""Validated loads of the sales tables.

Two kinds of load:

- *All or nothing* (``load_dimensions``, ``load_orders``, ``load_order_items``):
  every constraint is checked first; the result lists each violation, and the
  batch is written only when there is none.
- *Quarantine* (``load_orders_quarantine``, ``load_order_items_quarantine``):
  valid rows are accepted and bad or superseded rows are set aside in a
  quarantine table with their reasons, so a nightly load keeps going. Both are
  idempotent: loading the same batch again changes nothing.

Text is checked as stored, with no trimming or case change; lengths count
Unicode code points.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import line_total, month_start, timestamp_value
from tillroll.operators import checks
from tillroll.schemas import (
    BRANCHES,
    CUSTOMERS,
    DAILY_SALES_SUMMARY,
    ORDER_ITEMS,
    SALES_ORDERS,
    SALES_REPS,
    STORED_ORDER_ITEMS,
)
from tillroll.sources import catalog
from tillroll.sources.publication import Publication, replace_tables
from tillroll.sources.workspace import materialize, store

VIOLATION_COLUMNS = ["rule", "column_name", "key_value", "row_count"]

ORDER_REQUIRED = ("customer_id", "sales_rep_id", "branch_id", "order_date", "status", "total_amount")
ORDER_REFERENCES = (("customer_id", "customer_id"), ("sales_rep_id", "sales_rep_id"), ("branch_id", "branch_id"))
ITEM_REQUIRED = ("order_id", "product_name", "quantity", "unit_price")
STATUS_LIMIT = 30
PRODUCT_NAME_LIMIT = 200

DIMENSION_RULES = {
    # table: (schema, required columns, text limits)
    "branches": (BRANCHES, ("branch_id", "branch_name", "created_at"), (("branch_name", 100), ("city", 100))),
    "sales_reps": (SALES_REPS, ("sales_rep_id", "rep_name", "branch_id", "created_at"),
                   (("rep_name", 100), ("email", 255))),
    "customers": (CUSTOMERS, ("customer_id", "customer_name", "created_at"),
                  (("customer_name", 100), ("email", 255))),
}

# Stored tables and their layouts: (schema, partition column).
STORED_TABLES = {
    "customers": (CUSTOMERS, None),
    "branches": (BRANCHES, None),
    "sales_reps": (SALES_REPS, None),
    "orders": (T.StructType(SALES_ORDERS.fields + [T.StructField("order_month", T.DateType())]), "order_month"),
    "order_items": (STORED_ORDER_ITEMS, None),
    "daily_sales_summary": (
        T.StructType(DAILY_SALES_SUMMARY.fields + [T.StructField("report_month", T.DateType())]), "report_month"),
}


def with_load_time(rows: DataFrame, schema, now: dt.datetime, fill_nulls: bool = False) -> DataFrame:
    """Rows in the declared columns; an omitted created_at is filled with the load time.

    With `fill_nulls`, so are single missing values of it.
    """
    cols = []
    for f in schema.fields:
        if fill_nulls and f.name == "created_at" and f.name in rows.columns:
            cols.append(F.coalesce(F.col(f.name).cast(f.dataType), timestamp_value(now)).alias(f.name))
        elif f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "created_at":
            cols.append(timestamp_value(now).alias("created_at"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


# All-or-nothing loads ---------------------------------------------------------


def dimension_violations(branches: DataFrame, sales_reps: DataFrame, customers: DataFrame) -> DataFrame:
    """(table_name, rule, column_name, key_value, row_count) for a dimension load."""
    batch = {"branches": branches, "sales_reps": sales_reps, "customers": customers}
    frames = []
    for table, (schema, required, limits) in DIMENSION_RULES.items():
        references = [("branch_id", branches, "branch_id")] if table == "sales_reps" else []
        found = checks.broken_rules(batch[table], schema.fieldNames()[0], required, limits, references)
        frames.append(found.select(F.lit(table).alias("table_name"), *VIOLATION_COLUMNS))
    return checks.union_all(frames)


def load_dimensions(
    spark: SparkSession,
    names: dict[str, str],
    branches: DataFrame,
    sales_reps: DataFrame,
    customers: DataFrame,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Check branches, sales reps and customers; write all three only if nothing is violated.

    `names` maps 'branches', 'sales_reps' and 'customers' to target table names.
    Returns the violations, computed before anything is written.
    """
    now = now or dt.datetime.now()
    branches = with_load_time(branches, BRANCHES, now)
    sales_reps = with_load_time(sales_reps, SALES_REPS, now)
    customers = with_load_time(customers, CUSTOMERS, now)
    violations = materialize(dimension_violations(branches, sales_reps, customers))
    if violations.isEmpty():
        replace_tables(spark, {
            names["branches"]: branches, names["sales_reps"]: sales_reps, names["customers"]: customers,
        })
        return spark.createDataFrame([], violations.schema)
    return violations


def order_references(customers: DataFrame, sales_reps: DataFrame, branches: DataFrame) -> list[checks.Reference]:
    parents = {"customer_id": customers, "sales_rep_id": sales_reps, "branch_id": branches}
    return [(column, parents[column], key) for column, key in ORDER_REFERENCES]


def order_violations(
    batch: DataFrame, customers: DataFrame, sales_reps: DataFrame, branches: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """(rule, column_name, order_id, row_count) for an order batch."""
    references = order_references(customers, sales_reps, branches)
    found = checks.broken_rules(batch, "order_id", ORDER_REQUIRED, [("status", STATUS_LIMIT)], references, stored)
    return found.withColumnRenamed("key_value", "order_id")


def load_orders(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    customers: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Append an order batch to `target` only if it breaks no constraint; return the violations."""
    batch = with_load_time(batch, SALES_ORDERS, now or dt.datetime.now(), fill_nulls=True)
    stored = spark.table(target).select("order_id")
    violations = materialize(order_violations(batch, customers, sales_reps, branches, stored))
    if violations.isEmpty():
        catalog.append(spark, target, batch.withColumn("order_month", month_start(F.col("order_date").cast("date"))))
        # Nothing was violated; the empty result must not be re-read against the grown table.
        return spark.createDataFrame([], violations.schema)
    return violations


def item_violations(batch: DataFrame, orders: DataFrame, stored: DataFrame | None) -> DataFrame:
    """(rule, column_name, order_item_id, row_count) for an order-line batch."""
    limits, references = [("product_name", PRODUCT_NAME_LIMIT)], [("order_id", orders, "order_id")]
    found = checks.broken_rules(batch, "order_item_id", ITEM_REQUIRED, limits, references, stored)
    return found.withColumnRenamed("key_value", "order_item_id")


def load_order_items(
    spark: SparkSession, target: str, batch: DataFrame, orders: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Append an order-line batch with line totals only if it breaks no constraint; return the violations."""
    batch = with_load_time(batch, ORDER_ITEMS, now or dt.datetime.now())
    stored = spark.table(target).select("order_item_id")
    violations = materialize(item_violations(batch, orders, stored))
    if violations.isEmpty():
        catalog.append(spark, target, batch.withColumn("line_total", line_total()))
        # Nothing was violated; the empty result must not be re-read against the grown table.
        return spark.createDataFrame([], violations.schema)
    return violations


# Quarantine loads --------------------------------------------------------------


def _reasons(*flags: tuple[Column, str]) -> Column:
    """Array of the reasons whose condition holds."""
    return F.filter(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in flags]), lambda r: r.isNotNull())


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) of rows whose ``reasons`` say why they are rejected; accepted rows have none."""
    return judged.where(F.size("reasons") == 0).drop("reasons"), judged.where(F.size("reasons") > 0)


# Most repeated ids, or unknown order ids, that are broadcast to the rows of a batch.
RARE_ID_LIMIT = 2_000_000


def judge_orders(
    batch: DataFrame,
    customers: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    max_broadcast: int = RARE_ID_LIMIT,
) -> DataFrame:
    """The rows of an order batch with the ``reasons`` why they are rejected.

    A row is rejected for a null required column or order id, an over-long
    status or an unknown customer, rep or branch. Among the other rows, exact repeats keep
    one copy and each order keeps its latest version; older versions are
    'superseded', and differing rows tied on the latest time are all
    'tied_latest_version'.

    Whole rows are shuffled only where their order id is repeated, and all of them only
    if more than `max_broadcast` ids are.
    """
    cols = SALES_ORDERS.fieldNames()
    orders = checks.flag_repeated(batch.select(*cols), "order_id", max_broadcast)
    flagged = checks.flag_unknown(orders, order_references(customers, sales_reps, branches))
    reasons = _reasons(
        (F.col("order_id").isNull(), "not_null:order_id"),
        *[(F.col(c).isNull(), f"not_null:{c}") for c in ORDER_REQUIRED],
        (F.char_length("status") > STATUS_LIMIT, "too_long:status"),
        *[(F.array_contains("_unknown", c), f"foreign_key:{c}") for c, _ in ORDER_REFERENCES],
    )
    screened = flagged.select(*cols, "_may_repeat", reasons.alias("reasons"))
    compared = (F.size("reasons") == 0) & F.col("_may_repeat")
    undated = F.when(F.col("created_at").isNull(), "not_null:created_at")
    alone = F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(F.array_compact(F.array(undated)))
    valid = screened.where(compared).select(*cols).distinct()
    # Copies are gone before the rows are dealt by order, so that only the versions of an order meet in one task.
    order = Window.partitionBy("order_id")
    ranked = valid.withColumn("_latest", F.max("created_at").over(order))
    is_latest = F.col("created_at") == F.col("_latest")
    ranked = ranked.withColumn("_at_latest", F.count(F.when(is_latest, True)).over(order))
    displaced = undated.when(~is_latest, "superseded").when(F.col("_at_latest") > 1, "tied_latest_version")
    return screened.where(~compared).select(*cols, alone.alias("reasons")).unionByName(
        ranked.select(*cols, F.array_compact(F.array(displaced)).alias("reasons"))
    )


def screen_orders(
    batch: DataFrame, customers: DataFrame, sales_reps: DataFrame, branches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split an order batch into (accepted, rejected) as ``judge_orders`` finds, which runs once for both."""
    return split_judged(store(judge_orders(batch, customers, sales_reps, branches)))


def screen_order_items(
    batch: DataFrame, accepted_orders: DataFrame, max_broadcast: int = RARE_ID_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Split an order-line batch into (accepted, rejected), given the accepted orders.

    A line is rejected for a null required column or line id, an over-long
    product name or an order that was not accepted. Among the other lines, exact repeats
    keep one copy; an order_item_id carried by differing rows is rejected in
    all of them ('conflicting_copies'). Accepted lines carry their line_total.
    Every line is judged once, however often the two parts are read.

    Whole lines are shuffled only where their id is repeated, and all of them only if more
    than `max_broadcast` line ids are repeated or that many orders are unknown.
    """
    cols = ORDER_ITEMS.fieldNames()
    lines = checks.flag_repeated(batch.select(*cols), "order_item_id", max_broadcast)
    flagged = checks.flag_unknown(lines, [("order_id", accepted_orders, "order_id")], max_broadcast)
    reasons = _reasons(
        (F.col("order_item_id").isNull(), "not_null:order_item_id"),
        *[(F.col(c).isNull(), f"not_null:{c}") for c in ITEM_REQUIRED],
        (F.char_length("product_name") > PRODUCT_NAME_LIMIT, "too_long:product_name"),
        (F.array_contains("_unknown", "order_id"), "unknown_order"),
    )
    screened = flagged.select(*cols, "_may_repeat", reasons.alias("reasons"))
    compared = (F.size("reasons") == 0) & F.col("_may_repeat")
    valid = screened.where(compared).select(*cols).distinct()
    copies = valid.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("order_item_id")))
    conflict = F.when(F.col("_versions") > 1, F.lit("conflicting_copies"))
    judged = screened.where(~compared).select(*cols, "reasons").unionByName(
        copies.select(*cols, F.array_compact(F.array(conflict)).alias("reasons"))
    )
    accepted, rejected = split_judged(store(judged))
    return accepted.withColumn("line_total", line_total()).select(*STORED_ORDER_ITEMS.fieldNames()), rejected


def stage_quarantine(publication: Publication, name: str, rejected: DataFrame, batch_id: str) -> None:
    """Stage `rejected` as the quarantine partition of `batch_id`, creating the table if needed."""
    spark = publication.spark
    rows = rejected.withColumn("batch_id", F.lit(batch_id))
    if not catalog.table_exists(spark, name):
        catalog.create_table(spark, name, rows.schema, partition_by="batch_id")
    laid = catalog.spread_for_write(rows, "batch_id", rows.columns[0])
    publication.replace_partitions(name, laid, "batch_id", [batch_id])


def quarantine(spark: SparkSession, name: str, rejected: DataFrame, batch_id: str) -> None:
    """Replace the quarantine partition of `batch_id` with `rejected`."""
    publication = Publication(spark, name)
    stage_quarantine(publication, name, rejected, batch_id)
    publication.commit()


def judge_outdated(spark: SparkSession, target: str, judged: DataFrame) -> DataFrame:
    """Judged orders, of which those that a stored version supersedes are now rejected, too.

    The later created_at wins, stored or incoming, so batches may come in any
    order and more than once. On equal times the stored version stays.
    """
    cols = SALES_ORDERS.fieldNames()
    stored = spark.table(target).select(F.col("order_id").alias("_id"), F.struct(*cols).alias("_stored"))
    both = judged.join(stored, (F.col("order_id") == F.col("_id")) & (F.size("reasons") == 0), "left")
    newer = F.coalesce(F.col("_stored.created_at") > F.col("created_at"), F.lit(False))
    tied = F.coalesce(F.col("_stored.created_at") == F.col("created_at"), F.lit(False))
    outdated = newer | (tied & ~F.col("_stored").eqNullSafe(F.struct(*cols)))
    reasons = F.when(outdated, F.array(F.lit("superseded"))).otherwise(F.col("reasons"))
    return both.withColumn("reasons", reasons).select(*judged.columns)


def split_outdated(spark: SparkSession, target: str, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted orders that are current, and those that a stored version supersedes (with the reason)."""
    judged = accepted.withColumn("reasons", F.array().cast("array<string>"))
    return split_judged(judge_outdated(spark, target, judged))


def stage_upsert(publication: Publication, target: str, accepted: DataFrame) -> None:
    """Stage accepted orders for the month-partitioned orders table, where they replace older versions.

    Only the months holding an accepted row or a stored version of an accepted
    order are rewritten; the months are collected on the driver (one value per
    calendar month).
    """
    stored = publication.spark.table(target)
    incoming = accepted.withColumn("order_month", month_start(F.col("order_date").cast("date")))
    ids = incoming.select("order_id").distinct()
    old_months = stored.join(ids, "order_id", "left_semi").select("order_month")
    months = [r[0] for r in incoming.select("order_month").union(old_months).distinct().collect()]
    if not months:
        return
    in_months = stored.where(F.col("order_month").isin(months))
    kept = in_months.join(ids, "order_id", "left_anti")
    rows = kept.unionByName(incoming.select(*kept.columns))
    laid = catalog.spread_for_write(rows, "order_month", "order_id", ("order_date", "status", "branch_id", "sales_rep_id"))
    publication.replace_partitions(target, laid, "order_month", [str(m) for m in months])


def upsert_orders(spark: SparkSession, target: str, accepted: DataFrame) -> None:
    """Write accepted orders into the orders table, replacing older versions."""
    publication = Publication(spark, target)
    stage_upsert(publication, target, accepted)
    publication.commit()


def append_new_lines(spark: SparkSession, target: str, accepted: DataFrame) -> None:
    """Append accepted lines whose order_item_id is not stored yet (lines never change)."""
    stored = spark.table(target).select("order_item_id")
    fresh = accepted.join(stored, "order_item_id", "left_anti")
    catalog.append(spark, target, fresh)


def load_orders_quarantine(
    spark: SparkSession,
    orders_table: str,
    quarantine_table: str,
    batch: DataFrame,
    customers: DataFrame,
    sales_reps: DataFrame,
    branches: DataFrame,
    batch_id: str,
) -> DataFrame:
    """Load an order batch with quarantine; returns the accepted rows.

    Stored orders and quarantine change together. A load that stopped while it was
    being published is finished by the next one.
    """
    publication = Publication(spark, orders_table)
    judged = judge_orders(batch, customers, sales_reps, branches)
    accepted, rejected = split_judged(store(judge_outdated(spark, orders_table, judged)))
    stage_upsert(publication, orders_table, accepted)
    stage_quarantine(publication, quarantine_table, rejected, batch_id)
    publication.commit()
    return accepted


def load_order_items_quarantine(
    spark: SparkSession,
    items_table: str,
    quarantine_table: str,
    batch: DataFrame,
    accepted_orders: DataFrame,
    batch_id: str,
) -> DataFrame:
    """Load an order-line batch with quarantine; returns the accepted lines."""
    accepted, rejected = screen_order_items(batch, accepted_orders)
    append_new_lines(spark, items_table, accepted)
    quarantine(spark, quarantine_table, rejected, batch_id)
    return accepted


# Reset ------------------------------------------------------------------------


def reset_tables(spark: SparkSession, names: dict[str, str], high_water_mark_property: str) -> DataFrame:
    """Replace the six tables with empty typed tables and reset id high-water marks.

    `names` maps each stored table ('customers', 'branches', 'sales_reps',
    'orders', 'order_items', 'daily_sales_summary') to its table name. Returns
    (table_name, row_count) counted after the reset.
    """
    counts = []
    for table, (schema, partition_by) in STORED_TABLES.items():
        name = names[table]
        catalog.create_table(spark, name, schema, partition_by=partition_by, replace=True)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{high_water_mark_property}' = '0')")
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"))
    return checks.union_all(counts)
