"""Constraint checks as DataFrames of violations.

Parquet tables do not enforce keys, references, NOT NULL or text lengths, so
each constraint is a job that returns the rows breaking it, grouped by the key
of the offending row. Every builder reads its input once and aggregates with a
map-side partial step, so a hot key costs one partial row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dimensions import BROADCAST_ROW_LIMIT
from tillroll.sources.workspace import materialize

# Output columns of the per-key builders.
KEYED = ["column_name", "key_value", "row_count"]


def null_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_rows) for each of `columns` holding at least one null."""
    flagged = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda name: name.isNotNull()
    )
    return (
        rows.select(F.explode(flagged).alias("column_name"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("null_rows"))
    )


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """(key_value, row_count) for key values in more than one row; a null key is always listed."""
    counted = rows.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where((F.col("row_count") > 1) | F.col("key_value").isNull())


def repeated_combinations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`columns` plus row_count, for combinations held by more than one row (nulls equal)."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(missing_value, child_rows): child values with no parent, counting child rows.

    The child is aggregated per value before the anti join, so a hot value
    travels as one partial count per partition.
    """
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("bigint").alias("missing_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_key).cast("bigint").alias("missing_value")).distinct()
    return per_value.join(parents, "missing_value", "left_anti")


def length_violations(rows: DataFrame, column: str, limit: int, key: str) -> DataFrame:
    """(column_name, key_value, max_length, row_count): values longer than `limit` code points."""
    length = F.char_length(F.col(column))
    return (
        rows.where(length > limit)
        .groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.max(length).cast("int").alias("max_length"), F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(column).alias("column_name"), "key_value", "max_length", "row_count")
    )


# Reference values are spread over this many tasks each when they meet too many unknown values to broadcast.
SALTS = 16

Reference = tuple[str, DataFrame, str]


def unknown_values(rows: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """(column_name, value) of reference values that no parent row has; `references` are (column, parent, parent key).

    All reference columns are reduced to their distinct values in one scan, with a map-side step.
    """
    pair = lambda name, value: F.struct(F.lit(name).alias("column_name"), F.col(value).cast("bigint").alias("value"))
    values = rows.select(F.explode(F.array(*[pair(column, column) for column, _, _ in references])).alias("r"))
    values = values.select("r.*").where("value IS NOT NULL").distinct()
    known = union_all([parent.select(pair(column, key).alias("r")).select("r.*") for column, parent, key in references])
    return values.join(known, ["column_name", "value"], "left_anti")


def flag_unknown(rows: DataFrame, references: Sequence[Reference], max_broadcast: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`rows` with ``_unknown``, the names of the reference columns whose value has no parent.

    Unknown values are broadcast when there are provably few. Otherwise the rows are
    shuffled by value and salt, so a value that many rows share fills no single task.
    """
    unknown = materialize(unknown_values(rows, references))
    few = unknown.limit(max_broadcast + 1).count() <= max_broadcast
    salts = F.array(*map(F.lit, range(SALTS)))
    flagged = rows if few else rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    for column, _, _ in references:
        found = unknown.where(F.col("column_name") == column).select(F.col("value").alias(f"_v_{column}"), F.lit(column).alias(f"_n_{column}"))
        same = F.col(column).cast("bigint") == F.col(f"_v_{column}")
        if few:
            flagged = flagged.join(F.broadcast(found), same, "left")
        else:
            found = found.withColumn(f"_s_{column}", F.explode(salts))
            flagged = flagged.join(found, same & (F.col("_salt") == F.col(f"_s_{column}")), "left")
    names = F.array_compact(F.array(*[F.col(f"_n_{column}") for column, _, _ in references]))
    return flagged.select(*rows.columns, names.alias("_unknown"))


def flag_repeated(rows: DataFrame, key: str, max_broadcast: int) -> DataFrame:
    """`rows` with ``_may_repeat``, false only where no other row has the same `key`.

    Only keys are shuffled. The repeated ones are broadcast; with more than `max_broadcast` of them
    the flag is true for every row.
    """
    repeated = materialize(rows.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key"))
    if repeated.limit(max_broadcast + 1).count() > max_broadcast:
        return rows.withColumn("_may_repeat", F.lit(True))
    flagged = rows.join(F.broadcast(repeated), F.col(key) == F.col("_key"), "left")
    return flagged.select(*rows.columns, F.col("_key").isNotNull().alias("_may_repeat"))


def broken_rules(
    rows: DataFrame,
    key: str,
    required: Sequence[str],
    limits: Sequence[tuple[str, int]],
    references: Sequence[Reference] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """(rule, column_name, key_value, row_count): the rows per `key` that break each constraint.

    Rules are 'not_null' for `required` columns, 'too_long' for texts over their limit of code points,
    'foreign_key' for `references` without a parent, and 'duplicate_key' for keys in several
    rows or in `stored`. Every row lists the rules it breaks, and one aggregation counts them, so
    the rows are scanned once, and once more where there are references.
    """
    broken = lambda rule, name: F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column_name"))
    found = [broken("duplicate_key", key)]
    found += [F.when(F.col(c).isNull(), broken("not_null", c)) for c in required]
    found += [F.when(F.char_length(F.col(c)) > limit, broken("too_long", c)) for c, limit in limits]
    found += [F.when(F.array_contains("_unknown", c), broken("foreign_key", c)) for c, _, _ in references]
    flagged = flag_unknown(rows, references) if references else rows
    listed = flagged.select(F.col(key).cast("bigint").alias("key_value"), F.explode(F.array_compact(F.array(*found))).alias("b"))
    counted = listed.groupBy("b.rule", "b.column_name", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    breaks = (F.col("rule") != "duplicate_key") | (F.col("row_count") > 1)
    if stored is not None:
        known = stored.select(F.col(key).cast("bigint").alias("key_value"), F.lit("duplicate_key").alias("rule"), F.lit(True).alias("_stored")).distinct()
        counted = counted.join(known, ["rule", "key_value"], "left")
        breaks = breaks | F.col("_stored").isNotNull()
    return counted.where(breaks).select("rule", *KEYED)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
