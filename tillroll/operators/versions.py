"""Current versions of orders in the order feed.

The feed may deliver an order more than once: exact repeats, and later versions
with another status and a later ``created_at``. An order's current row is its
row with the latest ``created_at``. Exact repeats count once. If differing rows
tie on the latest time, the order has no current row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _newest_pair(rows: DataFrame, key: str, version: str) -> tuple[DataFrame, list[str], Column]:
    """Per key the structs ``_hi`` and ``_lo`` (see latest_versions), their columns, and whether they agree."""
    others = [c for c in rows.columns if c not in (key, version)]
    # (epoch - version) orders rows newest first without depending on a time zone.
    version_type = rows.schema[version].dataType.simpleString()
    newest_first = F.lit("1970-01-01 00:00:00").cast(version_type) - F.col(version)
    hi = F.max(F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others]))
    lo = F.min(F.struct(newest_first.alias("_v"), *[F.col(c) for c in others]))
    same = F.struct(*[F.col(f"_hi.{c}") for c in others]).eqNullSafe(
        F.struct(*[F.col(f"_lo.{c}") for c in others])
    )
    return rows.groupBy(key).agg(hi.alias("_hi"), lo.alias("_lo")), others, same


def latest_versions(rows: DataFrame, key: str = "order_id", version: str = "created_at") -> DataFrame:
    """One row per `key`: the row with the greatest `version`, every column as given.

    A single aggregation decides it. For each key it keeps the largest row
    ordered by (version, other columns) and the smallest row ordered by
    (-version, other columns); both have the latest version, and they are equal
    exactly when all rows at the latest version are copies of one another.
    Partial aggregation runs before the shuffle, so a key with very many rows
    sends at most one row per input partition across the network.
    """
    picked, _, same = _newest_pair(rows, key, version)
    return picked.where(same).select(
        *[F.col(key) if c == key else F.col(f"_hi._v").alias(c) if c == version else F.col(f"_hi.{c}").alias(c)
          for c in rows.columns]
    )


def newest_rows(rows: DataFrame, key: str = "order_id", version: str = "created_at") -> DataFrame:
    """What must be kept of `rows` to find the latest versions once more rows have come.

    One row per `key`, or two marked ``tied`` where rows at the latest version
    differ. The newest rows of these and further rows are those of all rows.
    """
    picked, others, same = _newest_pair(rows, key, version)
    latest = F.col("_hi._v")
    times = {"_hi": latest, "_lo": F.when(F.col("_lo._v").isNotNull(), latest)}
    pair = [F.struct(t.alias(version), *[F.col(f"{side}.{c}").alias(c) for c in others]) for side, t in times.items()]
    found = picked.select(key, (~same).alias("tied"), F.explode(F.array_distinct(F.array(*pair))).alias("_row"))
    return found.select(key, "_row.*", "tied").select(*rows.columns, "tied")


def current_orders(sales_orders: DataFrame) -> DataFrame:
    """One current row per order_id of the order feed, every column as given."""
    return latest_versions(sales_orders, "order_id", "created_at")
