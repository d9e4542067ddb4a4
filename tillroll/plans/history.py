"""How the published summary moved, night by night.

A night is a calendar date on which order rows or lines were loaded. Instead of refreshing
the summary once per night, every order is followed through its own nights: what it
contributes to the summary changes when a new version or more lines arrive, so its old
contribution is taken away and the new one added. Summed up per summary key and night,
these differences are all that moves the summary; running sums over the nights give its
measures after each of them.

The history, the summary after the last night and that night itself are kept in lasting
tables, which change together. A later run starts from them and reads only the orders that
have rows from newer nights.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import is_counted, line_total, month_start, order_day
from tillroll.operators.dimensions import keep_known_keys
from tillroll.operators.lines import distinct_lines
from tillroll.operators.versions import newest_rows
from tillroll.schemas import SALES_ORDERS, SUMMARY_KEY
from tillroll.sources.catalog import create_table, table_exists
from tillroll.sources.publication import Publication
from tillroll.sources.workspace import materialize

KEY = [T.StructField("report_date", T.DateType()), T.StructField("branch_id", T.LongType()), T.StructField("sales_rep_id", T.LongType())]
MEASURES = [
    T.StructField("total_orders", T.LongType()), T.StructField("total_items", T.LongType()),
    T.StructField("gross_sales", T.DecimalType(38, 2)),
]
NAMES = [f.name for f in MEASURES]
HISTORY = T.StructType([
    T.StructField("run_date", T.DateType()), *KEY, T.StructField("change", T.StringType()), *MEASURES,
    T.StructField("run_month", T.DateType()),
])
LAST_SUMMARY = T.StructType([*KEY, *MEASURES, T.StructField("report_month", T.DateType())])


@dataclass(frozen=True)
class HistoryTables:
    """The lasting tables of a history, all in one database."""

    history: str
    summary: str
    last_night: str


def order_contributions(sales_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """What each order adds to the summary from one of its nights to the next: (order_id, night, new, old).

    ``new`` and ``old`` hold the summary key and measures, or are null where the order does not count: it has
    no lines yet, another status, or differing rows with its latest load time.
    """
    night = F.to_date("created_at")
    on = F.struct("order_id", night.alias("night")).alias("on")
    # The last version of every night; a tie has no valid version, but ends the one before it.
    rows = sales_orders.where("order_id IS NOT NULL").select(on, *[c for c in SALES_ORDERS.fieldNames() if c != "order_id"])
    versions = newest_rows(rows, "on")
    key = F.struct(order_day("order_date").alias("report_date"), "branch_id", "sales_rep_id")
    version = F.struct(F.max("tied").alias("tied"), F.first(F.when(is_counted("status"), key)).alias("key"))
    versions = versions.groupBy("on").agg(version.alias("version")).select("on.*", "version")

    lines = distinct_lines(order_items.where("order_id IS NOT NULL")).groupBy("order_id", night.alias("night"))
    lines = lines.agg(F.count("*").alias("lines"), F.sum("quantity").alias("items"), F.sum(line_total()).alias("sales"))

    so_far = Window.partitionBy("order_id").orderBy("night")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    current = F.last("version", ignorenulls=True).over(so_far)
    states = versions.join(lines, ["order_id", "night"], "full_outer").select(
        "order_id", "night", current.alias("v"), total("lines").alias("lines"),
        total("items").cast("bigint").alias("total_items"), total("sales").cast("decimal(38,2)").alias("gross_sales"),
    )
    counts = ~F.col("v.tied") & F.col("v.key").isNotNull() & (F.col("lines") > 0)
    state = F.when(counts, F.struct("v.key.*", F.lit(1).cast("bigint").alias("total_orders"), "total_items", "gross_sales"))
    states = states.select("order_id", "night", state.alias("new"))
    return states.withColumn("old", F.lag("new").over(so_far)).where(~F.col("new").eqNullSafe(F.col("old")))


def summary_differences(contributions: DataFrame, branches: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """By how much each summary key's measures change each night, for known branches and reps."""
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("c")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("c")))
    parts = contributions.select("night", F.explode(signed).alias("part")).where("part.c IS NOT NULL").select("night", "part.sign", "part.c.*")
    sums = [F.sum(F.col(f.name) * F.col("sign")).cast(f.dataType).alias(f.name) for f in MEASURES]
    return keep_known_keys(parts.groupBy("night", *SUMMARY_KEY).agg(*sums), branches, sales_reps)


def night_changes(differences: DataFrame) -> DataFrame:
    """Running sums of the differences: every key's measures after each night, and how the night changed them."""
    so_far = Window.partitionBy(*SUMMARY_KEY).orderBy("night")
    moved = F.lit(False)
    for name in NAMES:
        moved = moved | (F.col(name) != 0)
    after = differences.select("night", *SUMMARY_KEY, moved.alias("moved"), F.col("total_orders").alias("more"),
                               *[F.sum(f.name).over(so_far).cast(f.dataType).alias(f.name) for f in MEASURES])
    before = F.col("total_orders") - F.col("more")
    change = F.when(F.col("total_orders") == 0, "removed").when(before == 0, "added").otherwise("changed")
    return after.where("moved AND NOT (total_orders = 0 AND more = 0)").withColumn("change", change)


def last_covered_night(spark: SparkSession, tables: HistoryTables) -> dt.date | None:
    return spark.table(tables.last_night).first().night if table_exists(spark, tables.last_night) else None


def extend_history(
    spark: SparkSession, tables: HistoryTables, sales_orders: DataFrame, order_items: DataFrame,
    branches: DataFrame, sales_reps: DataFrame,
) -> None:
    """Add the nights that are not covered yet; a run that stops leaves all tables as before or as after it.

    Rows of covered nights must not change, and branches and reps must not come or go.
    """
    publication = Publication(spark, tables.history)
    create_table(spark, tables.history, HISTORY, "run_month")
    create_table(spark, tables.summary, LAST_SUMMARY, "report_month")
    covered = last_covered_night(spark, tables)
    loads = sales_orders.select("order_id", "created_at").union(order_items.select("order_id", "created_at"))
    last = loads.agg(F.to_date(F.max("created_at"))).first()[0]
    if last is None or (covered and last <= covered):
        return
    if covered:
        fresh = materialize(loads.where(F.to_date("created_at") > F.lit(covered)).select("order_id").distinct())
        sales_orders, order_items = (rows.join(fresh, "order_id", "left_semi") for rows in (sales_orders, order_items))
    differences = summary_differences(order_contributions(sales_orders, order_items), branches, sales_reps)
    stored = spark.table(tables.summary)
    if covered:
        differences = materialize(differences.where(F.col("night") > F.lit(covered)))
        base = stored.join(differences.select(*SUMMARY_KEY).distinct(), list(SUMMARY_KEY), "left_semi")
        differences = differences.unionByName(base.select(F.lit(covered).alias("night"), *SUMMARY_KEY, *NAMES))
    changes = night_changes(differences)
    changes = materialize(changes.where(F.col("night") > F.lit(covered)) if covered else changes)

    shown = [F.when(F.col("change") != "removed", F.col(name)).alias(name) for name in NAMES]
    rows = changes.select(F.col("night").alias("run_date"), *SUMMARY_KEY, "change", *shown, month_start(F.col("night")).alias("run_month"))
    months = [r[0] for r in rows.select("run_month").distinct().collect()]
    history = spark.table(tables.history).where(F.col("run_month").isin(months)).unionByName(rows)
    publication.replace_partitions(tables.history, history.repartition("run_month"), "run_month", map(str, months))

    newest = changes.groupBy(*SUMMARY_KEY).agg(F.max_by(F.struct(*NAMES), "night").alias("m")).select(*SUMMARY_KEY, "m.*")
    newest = newest.withColumn("report_month", month_start(F.col("report_date")))
    months = [r[0] for r in newest.select("report_month").distinct().collect()]
    kept = stored.where(F.col("report_month").isin(months)).join(newest, list(SUMMARY_KEY), "left_anti")
    summary = kept.unionByName(newest.where("total_orders > 0"))
    publication.replace_partitions(tables.summary, summary.repartition("report_month"), "report_month", map(str, months))
    publication.replace_table(tables.last_night, spark.range(1).select(F.lit(last).alias("night")))
    publication.commit()


def read_history(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """One row per night and summary key that the night added, removed or changed, with the measures after it."""
    return spark.table(tables.history).drop("run_month")
