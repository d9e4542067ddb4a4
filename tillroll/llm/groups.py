"""Linking rows that share a bucket, and the groups that links form.

Both helpers keep work bounded where many rows are alike: large buckets are cut
into chunks that are compared pairwise in tasks of their own, and only links that
join something new leave a task, never all pairs. Their tables grow with the input, so
joins sort and merge: no table is gathered in one place to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import materialize

CHUNK_ROWS = 4096

# What a comparison gets: a batch of rows and the places of the left and right row of each pair.
Matches = Callable[[pd.DataFrame, np.ndarray, np.ndarray], np.ndarray]


def chunked_buckets(rows: DataFrame, key: Column, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """`rows` (with a column ``id``) laid out so that all rows of a `key` meet, at most two chunks at a time.

    A bucket of more than `chunk_rows` rows is cut into chunks by the ids' hash.
    Each row then goes once to every pair of chunks that holds its own chunk.
    Rows alone in their bucket are left out.
    """
    keyed = rows.withColumn("_key", key)
    sizes = keyed.groupBy("_key").count().where("count > 1")
    sizes = sizes.select("_key", F.ceil(F.col("count") / chunk_rows).cast("int").alias("_chunks"))
    keyed = keyed.join(sizes.hint("merge"), "_key").withColumn("_own", F.pmod(F.xxhash64("id"), F.col("_chunks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    pairs = keyed.withColumn("_other", others).withColumns(
        {"_a": F.least("_own", "_other"), "_b": F.greatest("_own", "_other")}
    )
    place = F.xxhash64("_key", "_a", "_b").alias("_group")
    kept = [c for c in pairs.columns if c not in ("_chunks", "_other", "_a", "_b", "_key")]
    laid = pairs.select(*kept, place, (F.col("_a") != F.col("_b")).alias("_across"))
    return laid.repartition("_group").sortWithinPartitions("_group", "id")


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``_group``, cut anew so that no group spans two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        group = batch["_group"].to_numpy()
        cut = int(np.searchsorted(group != group[-1], False)) if group[0] == group[-1] else int(np.flatnonzero(group != group[-1])[-1]) + 1
        if held and (cut or held[-1]["_group"].iloc[-1] != group[0]):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def matching_pairs(rows: pd.DataFrame, matches: Matches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All matching pairs within the groups of `rows`, as places of the left and right rows, step by step."""
    group, across, own = (rows[c].to_numpy() for c in ("_group", "_across", "_own"))
    left, step = np.arange(len(rows)), 1
    while len(left := left[left + step < len(rows)]):
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        right = left + step
        new = ~across[left] | (own[left] != own[right])
        a, b = left[new], right[new]
        ok = matches(rows, a, b)
        yield a[ok], b[ok]
        step += 1


class Forest:
    """Which rows of a batch are already joined; lets only useful links through."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def useful(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links among (a, b) whose ends were not joined before; they are joined now."""
        ra, rb = self.root[a], self.root[b]
        new = ra != rb
        a, b, ra, rb = a[new], b[new], ra[new], rb[new]
        if len(a):
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
        return a, b


def smallest_in_group(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``: the smallest id reachable over `links` (columns ``a`` and ``b``).

    Every id of a link gets one row. In each round, neighbours are handed to the
    smallest id next to them, alternately over all neighbours and over smaller
    ones; groups become stars around their smallest id in few rounds.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(near.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = large.groupBy("a").agg(F.min("b").alias("m"))
        pair = lambda a: F.struct(F.col(a).alias("a"), F.col("m").alias("b"))
        small = large.join(near.hint("merge"), "a").select(F.explode(F.array(pair("a"), pair("b"))).alias("p")).select("p.*")
        links = materialize(small.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
