"""Joins with the small dimension tables (branches, sales reps).

A dimension is broadcast only after a cheap job has shown that it holds no more
than a bounded number of rows. Beyond the bound the join is left to Spark's
shuffle join, so a dimension that grows past expectations slows the job down
instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that a join may broadcast.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`dim` marked for broadcast when it has at most `max_rows` rows, else unchanged.

    The check reads at most max_rows + 1 rows of the already-projected side.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def bounded_broadcasts(dims: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """``bounded_broadcast`` for several sides at once, checked by a single job."""
    tagged = [d.limit(max_rows + 1).select(F.lit(i).alias("_side")) for i, d in enumerate(dims)]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)
    sizes = {r["_side"]: r["count"] for r in stacked.groupBy("_side").count().collect()}
    return [F.broadcast(d) if sizes.get(i, 0) <= max_rows else d for i, d in enumerate(dims)]


def attach_names(
    facts: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add branch_name and rep_name by the facts' branch_id and sales_rep_id.

    Inner joins: facts whose ids match no dimension row, or are null, drop.
    """
    branch_names, rep_names = bounded_broadcasts(
        [branches.select("branch_id", "branch_name"), sales_reps.select("sales_rep_id", "rep_name")], max_rows
    )
    return facts.join(branch_names, "branch_id", "inner").join(rep_names, "sales_rep_id", "inner")


def keep_known_keys(
    facts: DataFrame,
    branches: DataFrame,
    sales_reps: DataFrame,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Keep facts whose branch_id is a branch and sales_rep_id a sales rep."""
    branch_ids, rep_ids = bounded_broadcasts(
        [branches.select("branch_id").distinct(), sales_reps.select("sales_rep_id").distinct()], max_rows
    )
    return facts.join(branch_ids, "branch_id", "left_semi").join(rep_ids, "sales_rep_id", "left_semi")
