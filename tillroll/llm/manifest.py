"""A Merkle manifest of a table: one digest that stands for every row, and proofs of single rows.

Each row is a leaf. The leaves of one group (a language, say) are ordered by their key;
every ``FAN_OUT`` neighbouring nodes are hashed into their parent until one is left, the
group's root. The roots of the groups, in the order of the groups, are hashed into the
manifest's root in the same way.

The manifest is content-addressed. Its records map a node's digest to the digests of its
children; they are stored in pages of up to ``PAGE_LEAVES`` nodes under the digest of
their top node. To prove a row, a request descends from the root: the digits of the
row's rank say which child to follow, and the children passed over are collected.
Requests travel together until they part. The segments that the pages add to a path are
reversed in the end, so a proof leads from the leaf upwards.

A proof has one run of siblings per level: their digests in order, with ``*`` in place of the
node itself. The digest of the run with the node put back in is that of the parent.

Null groups and keys come first. Rows with one group and key are numbered in the order of
their digests, in the manifest as in rows to verify. An empty table has no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.dimensions import bounded_broadcast

FAN_OUT = 2
PAGE_LEVELS = 10
PAGE_LEAVES = FAN_OUT**PAGE_LEVELS
GROUP_ROOTS = -1  # the number of the tree over the groups
PAGE = "tree long, rank long, size long, digest string, children map<string,array<string>>"
PATH = "tree long, rank long, digest string, path array<string>"


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's fields, each as ``-`` for null or its number of bytes, a colon and its text."""
    parts = []
    for text in [F.col(c).cast("string") for c in columns]:
        parts += [F.coalesce(F.concat(F.octet_length(text), F.lit(":")), F.lit("-")), F.coalesce(text, F.lit(""))]
    return F.sha2(F.concat(*parts), 256)


def build_page(nodes: pd.DataFrame) -> pd.DataFrame:
    """Hash one page of neighbouring nodes up to its top node, recording every node's children."""
    nodes = nodes.sort_values("rank")
    tree, rank, size = (int(nodes[c].iloc[0]) for c in ("tree", "rank", "size"))
    level, children = nodes["digest"].tolist(), {}
    for _ in range(PAGE_LEVELS):
        # A page of a larger tree rises by all its levels, even with a single node.
        if size <= PAGE_LEAVES and len(level) == 1:
            break
        runs = [level[n : n + FAN_OUT] for n in range(0, len(level), FAN_OUT)]
        level = [digest_of("".join(run)) for run in runs]
        children.update(zip(level, runs))
    row = (tree, rank // PAGE_LEAVES, -(-size // PAGE_LEAVES), level[0], children)
    return pd.DataFrame([row], columns=["tree", "rank", "size", "digest", "children"])


def descend(key: tuple, wanted: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
    """Follow the digits of each wanted rank down from the top of its page, collecting the runs passed."""
    top, children, above = page["digest"].iloc[0], dict(page["children"].iloc[0]), list(page["path"].iloc[0])
    height, node = 0, top
    while node in children:
        node, height = children[node][0], height + 1
    nodes, paths = [], []
    for rank in wanted["rank"].tolist():
        node, path = top, above.copy()
        for level in reversed(range(height)):
            run, digit = children[node], rank // FAN_OUT**level % FAN_OUT
            path.append("".join(run[:digit]) + "*" + "".join(run[digit + 1 :]))
            node = run[digit]
        nodes.append(node)
        paths.append(path)
    return pd.DataFrame({"tree": key[0], "rank": wanted["rank"], "digest": nodes, "path": paths})


@F.pandas_udf(T.StringType())
def proven_root(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
    """The root that each leaf's digest and proof lead to; null without a proof."""
    roots = []
    for node, proof in zip(leaves, proofs):
        for run in proof if proof is not None else ():
            node = digest_of(run.replace("*", node))
        roots.append(None if proof is None else node)
    return pd.Series(roots, dtype=object)


def keyed_leaves(rows: DataFrame, columns: Sequence[str], group: str, key: str) -> DataFrame:
    """``group``, ``key``, the number of the row among those with the same two, and the row's ``leaf`` digest."""
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), row_digest(columns).alias("leaf"))
    copy = F.row_number().over(Window.partitionBy("group", "key").orderBy("leaf"))
    return leaves.withColumn("copy", copy)


@dataclass(frozen=True)
class Manifest:
    """A written manifest of the `columns` of a table; its own tables lie in the folder `path`."""

    spark: SparkSession
    path: str
    columns: tuple[str, ...]
    group: str
    key: str

    def leaves(self) -> DataFrame:
        """Every row's ``group``, ``key``, ``copy`` and ``leaf``, the number of its ``tree`` and its ``rank`` there."""
        return self.spark.read.parquet(f"{self.path}/leaves")

    def pages(self, level: int | None = None) -> DataFrame:
        """The records: each page's ``level`` and place, the ``digest`` of its top node, and ``children`` by digest."""
        pages = self.spark.read.schema(f"{PAGE}, level int").parquet(f"{self.path}/pages")
        return pages if level is None else pages.where(F.col("level") == level)

    def top_levels(self) -> tuple[int, int]:
        """The highest level of pages within groups and the highest of all; -1 for an empty table."""
        inner = F.max(F.when(F.col("tree") != GROUP_ROOTS, F.col("level")))
        found = self.pages().agg(inner, F.max("level")).first()
        return tuple(-1 if level is None else level for level in found)

    def root(self) -> str | None:
        """The digest that stands for all rows."""
        top = self.pages(self.top_levels()[1]).select("digest").first()
        return top.digest if top else None

    def prove(self, wanted: DataFrame) -> DataFrame:
        """(tree, rank, proof) of leaves given by `tree` and `rank`, each once."""
        inner, top = self.top_levels()
        page = F.expr(f"rank DIV {PAGE_LEAVES}")
        nodes = [wanted.select("tree", "rank")]
        for level in range(top):
            above = nodes[-1].select("tree", page.alias("rank")).distinct()
            if level == inner:
                above = above.select(F.lit(GROUP_ROOTS).cast("long").alias("tree"), F.col("tree").alias("rank"))
            nodes.append(above)
        found = self.pages(top).select("tree", "rank", "digest", F.array().cast("array<string>").alias("path"))
        for level in range(top, -1, -1):
            records = self.pages(level).select("digest", "children").dropDuplicates(["digest"])
            pages = found.join(records, "digest").groupBy("tree", F.col("rank").alias("page"))
            found = nodes[level].groupBy("tree", page.alias("page")).cogroup(pages).applyInPandas(descend, PATH)
            if level == inner + 1:
                found = found.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", "path")
        return found.select("tree", "rank", F.reverse("path").alias("proof"))

    def verify(self, rows: DataFrame) -> DataFrame:
        """Check `rows` against the manifest, by group and key.

        Returns these two, the stored ``leaf``, its group's ``subroot``, the ``root``, the ``proof``, the
        ``folded_root`` that the given row and the proof lead to, and whether it is ``verified``.
        A row that the manifest does not know has no leaf and no proof and is not verified.
        """
        given = keyed_leaves(rows, self.columns, self.group, self.key).withColumnRenamed("leaf", "given").alias("a")
        stored = self.leaves().alias("b")
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("group", "key", "copy")]
        found = given.join(stored, same, "left").select("a.*", "leaf", "tree", "rank")
        subroots = self.pages(self.top_levels()[0]).select("tree", F.col("digest").alias("subroot"))
        found = found.join(self.prove(self.leaves()), ["tree", "rank"], "left")
        found = found.join(bounded_broadcast(subroots), "tree", "left")
        found = found.withColumns({"root": F.lit(self.root()).cast("string"), "folded_root": proven_root("given", "proof")})
        verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
        names = F.col("group").alias(self.group), F.col("key").alias(self.key)
        return found.select(*names, "leaf", "subroot", "root", "proof", "folded_root", verified)


def write_manifest(rows: DataFrame, path: str, columns: Sequence[str], group: str, key: str) -> Manifest:
    """Write the manifest of `rows` under `path`, which must not exist yet; `columns` are what a leaf covers."""
    spark = rows.sparkSession
    manifest = Manifest(spark, path, tuple(columns), group, key)
    ordered = keyed_leaves(rows, columns, group, key).repartitionByRange("group", "key", "copy")
    ordered = ordered.sortWithinPartitions("group", "key", "copy").withColumn("at", F.monotonically_increasing_id())
    ordered.write.parquet(f"{path}/ordered")
    ordered = spark.read.parquet(f"{path}/ordered").withColumn("part", F.shiftright("at", 33))

    # Rows before each part of a group, from one row per part; trees are numbered in the order of their groups.
    parts = ordered.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    own = Window.partitionBy("group")
    before = F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumns({"before": F.coalesce(before, F.lit(0)), "size": F.sum("n").over(own)})
    trees = parts.select("group").distinct().withColumn("tree", F.row_number().over(Window.orderBy("group")).cast("long") - 1)
    parts = parts.alias("p").join(trees.alias("t"), F.col("p.group").eqNullSafe(F.col("t.group")))
    parts = bounded_broadcast(parts.select(F.col("p.group").alias("_group"), F.col("part").alias("_part"), "first", "before", "size", "tree"))
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part"))
    rank = (F.col("at") - F.col("first") + F.col("before")).alias("rank")
    ordered.join(parts, same).select("group", "key", "copy", "leaf", "tree", rank, "size").write.parquet(f"{path}/leaves")

    nodes, level, in_groups = manifest.leaves().select("tree", "rank", "size", F.col("leaf").alias("digest")), 0, True
    while True:
        pages = nodes.groupBy("tree", F.expr(f"rank DIV {PAGE_LEAVES}")).applyInPandas(build_page, PAGE)
        pages.write.parquet(f"{path}/pages/level={level}")
        nodes = manifest.pages(level).select("tree", "rank", "size", "digest")
        n_nodes, largest = nodes.agg(F.count("*"), F.max("size")).first()
        if not n_nodes or (largest == 1 and not in_groups):
            return manifest
        if largest == 1:
            nodes = nodes.selectExpr(f"{GROUP_ROOTS}L AS tree", "tree AS rank", f"{n_nodes}L AS size", "digest")
            in_groups = False
        level += 1
