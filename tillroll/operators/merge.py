"""A keyed merge of fresh rows into stored rows, scoped to a set of dates.

Parquet tables cannot be updated in place, so the merge is computed as a
DataFrame and then written over the affected partitions. Within the scope:

- a key present in both keeps its stored id and takes the fresh measures;
- a key only in the fresh rows is inserted with a new id;
- a key only in the stored rows is deleted.

Rows outside the scope are not read or written at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED, SOURCE_ONLY, TARGET_ONLY = "matched", "source_only", "target_only"


def classify_keys(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join of target and source on `key`, with a ``_match`` column.

    Target columns are prefixed ``t_`` and source columns ``s_``; key columns
    appear once. Keys are compared null-safely.
    """
    key = list(key)
    t = target.select(*[F.col(c).alias(f"_k_{c}") for c in key],
                      *[F.col(c).alias(f"t_{c}") for c in target.columns if c not in key],
                      F.lit(True).alias("_in_target"))
    s = source.select(*[F.col(c).alias(f"_j_{c}") for c in key],
                      *[F.col(c).alias(f"s_{c}") for c in source.columns if c not in key],
                      F.lit(True).alias("_in_source"))
    cond = None
    for c in key:
        term = t[f"_k_{c}"].eqNullSafe(s[f"_j_{c}"])
        cond = term if cond is None else cond & term
    joined = t.join(s, cond, "full_outer")
    match = (
        F.when(F.col("_in_target") & F.col("_in_source"), F.lit(MATCHED))
        .when(F.col("_in_source"), F.lit(SOURCE_ONLY))
        .otherwise(F.lit(TARGET_ONLY))
    )
    keys = [F.coalesce(F.col(f"_k_{c}"), F.col(f"_j_{c}")).alias(c) for c in key]
    rest = [c for c in joined.columns if not c.startswith(("_k_", "_j_", "_in_"))]
    return joined.select(*keys, *rest, match.alias("_match"))


def merge_in_scope(
    target_in_scope: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    id_column: str,
    measures: Sequence[str],
    stamp: Column,
    stamp_column: str,
) -> DataFrame:
    """The rows the scope holds after the merge, before new ids are assigned.

    Matched keys keep the target's id; inserted keys get a null id. Every row
    takes the source's measures and `stamp`. Target-only keys are dropped.
    """
    key = list(key)
    kept = target_in_scope.select(*key, id_column)
    merged = source.join(kept, [source[c].eqNullSafe(kept[c]) for c in key], "left")
    return merged.select(
        kept[id_column].alias(id_column),
        *[source[c].alias(c) for c in key],
        *[source[c].alias(c) for c in measures],
        stamp.alias(stamp_column),
    )
