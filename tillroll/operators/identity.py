"""Surrogate keys: increasing ids for new rows, in a chosen order.

``row_number()`` over a global order runs in a single task. Here rows are
numbered within buckets (a prefix of the order, chosen so that each bucket is
small), and each bucket's offset is the count of rows in the buckets before it.
Offsets are built level by level along the bucket columns: the running sum at
the first level orders one row per value of the first column (for the summary,
one row per day) in a single task; every deeper level is a running sum within
its parent, computed in parallel. The ids depend only on the data and the
order, never on partitioning, so a retried task computes the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dimensions import bounded_broadcast

# Bucket counts may be broadcast up to this many buckets.
BUCKET_BROADCAST_LIMIT = 1_000_000


def assign_identity(
    rows: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    bucket_by: Sequence[str],
    last_id: int = 0,
) -> DataFrame:
    """Number `rows` last_id + 1, last_id + 2, ... in `order_by` order, into `id_column`.

    `bucket_by` must be a prefix of `order_by` whose columns hold no nulls, and
    `order_by` must be unique over `rows` for the ids to be reproducible. The
    id column comes first.
    """
    order_by, bucket_by = list(order_by), list(bucket_by)
    if order_by[: len(bucket_by)] != bucket_by:
        raise ValueError("bucket_by must be a prefix of order_by")
    rest = order_by[len(bucket_by):]
    counts = rows.groupBy(*bucket_by).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = counts.select(*bucket_by)
    for level in range(1, len(bucket_by) + 1):
        prefix, parent, column = bucket_by[:level], bucket_by[: level - 1], bucket_by[level - 1]
        level_rows = counts.groupBy(*prefix).agg(F.sum("_bucket_rows").alias("_level_rows"))
        window = (Window.partitionBy(*parent) if parent else Window).orderBy(column)
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        level_offsets = level_rows.select(
            *prefix, F.coalesce(F.sum("_level_rows").over(before), F.lit(0)).alias(f"_offset_{level}")
        )
        offsets = offsets.join(level_offsets, prefix, "inner")
    offsets = offsets.select(
        *bucket_by, sum((F.col(f"_offset_{level}") for level in range(2, len(bucket_by) + 1)),
                        F.col("_offset_1")).alias("_offset")
    )
    within = Window.partitionBy(*bucket_by).orderBy(*rest) if rest else Window.partitionBy(*bucket_by).orderBy(
        *bucket_by
    )
    numbered = rows.withColumn("_position", F.row_number().over(within))
    joined = numbered.join(bounded_broadcast(offsets, BUCKET_BROADCAST_LIMIT), bucket_by, "inner")
    ids = (F.lit(last_id) + F.col("_offset") + F.col("_position")).cast("bigint").alias(id_column)
    others = [c for c in rows.columns if c != id_column]
    return joined.select(ids, *others)
