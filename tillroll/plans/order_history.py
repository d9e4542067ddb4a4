"""The history of orders: every version with the time during which it was valid.

The history is a lasting table, partitioned by ranges of order ids. A batch of the
order feed rewrites only the ranges it touches. Versions may come late, repeatedly
or in any order: each takes its place between its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import TimeLike
from tillroll.plans.monthly import slot_of
from tillroll.schemas import SALES_ORDERS
from tillroll.sources.catalog import create_table
from tillroll.sources.publication import Publication

VALID_TO = T.StructField("valid_to", T.TimestampType())
# `tied` marks a time at which differing rows arrived: it ends the version before it but has none of its own.
TIED = T.StructField("tied", T.BooleanType())
ORDER_HISTORY = T.StructType([*SALES_ORDERS.fields, VALID_TO, TIED, T.StructField("slot", T.LongType())])


def order_versions(rows: DataFrame) -> DataFrame:
    """One row per order and load time of `rows` (order rows with ``tied``), with ``valid_to``.

    Repeats collapse before the shuffle, so a row delivered very often costs
    one row per input partition.
    """
    others = [c for c in SALES_ORDERS.fieldNames() if c not in ("order_id", "created_at")]
    values = F.struct(*others)
    times = rows.groupBy("order_id", "created_at").agg(
        F.min(values).alias("_lo"), F.max(values).alias("_hi"), F.bool_or("tied").alias("_tied")
    )
    following = F.lead("created_at").over(Window.partitionBy("order_id").orderBy("created_at"))
    found = times.select(
        "order_id", "created_at", "_lo.*", following.alias("valid_to"),
        (F.col("_tied") | ~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("tied"),
    )
    return found.select(*SALES_ORDERS.fieldNames(), "valid_to", "tied")


def update_order_history(spark: SparkSession, name: str, sales_orders: DataFrame) -> None:
    """Add a batch of order rows to the history table `name`, creating it if missing.

    Rows without an order_id are left out. An update that stopped before it was
    committed has changed nothing; the next one finishes one that stopped later.
    """
    publication = Publication(spark, name)
    create_table(spark, name, ORDER_HISTORY, "slot")
    columns = SALES_ORDERS.fieldNames()
    batch = sales_orders.select(*columns, F.lit(False).alias("tied")).where("order_id IS NOT NULL")
    slots = [r.slot for r in batch.select(slot_of(F.col("order_id"))).distinct().collect()]
    stored = spark.table(name).where(F.col("slot").isin(slots)).select(*columns, "tied")
    versions = order_versions(stored.unionByName(batch)).withColumn("slot", slot_of(F.col("order_id")))
    laid = versions.repartitionByRange("slot", "order_id").sortWithinPartitions("slot", "order_id", "created_at")
    publication.replace_partitions(name, laid, "slot", map(str, slots))
    publication.commit()


def read_order_history(spark: SparkSession, name: str) -> DataFrame:
    """Every version of every order with the time at which it ended, null for current ones."""
    return spark.table(name).where("NOT tied").select(*SALES_ORDERS.fieldNames(), "valid_to")


def orders_as_of(history: DataFrame, time: TimeLike) -> DataFrame:
    """The orders as they stood at `time`, one row each."""
    at = F.lit(time).cast("timestamp")
    valid = (F.col("created_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).drop("valid_to")
