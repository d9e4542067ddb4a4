"""Near-duplicate embeddings by binary codes and exact reranking.

A rotation learned by iterative quantisation turns each vector into a balanced
binary code. The code is cut into ``TABLES`` pieces, one Hamming table per piece;
vectors of one label that agree on a piece are candidates, and their cosine is
then computed from the original vectors in double precision. Links below
``MIN_COSINE`` are never made; a pair that agrees on no piece can be missed.

The rotation is fitted on at most ``SAMPLE_ROWS`` vectors, chosen by the hash of
their id. Equal vectors of a label are compared once and counted with their
number.

Vectors that are null, zero or hold null or non-finite components, and vectors
without a label, link with nothing. Rows that repeat a vec_id count as vectors of
their own. An empty table gives an empty result. Only ``vec_id``, ``embedding`` and
``label`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.groups import Forest, chunked_buckets, matching_pairs, smallest_in_group, whole_groups
from tillroll.sources.workspace import materialize

MIN_COSINE = 0.98
TABLES = 6
SAMPLE_ROWS = 20_000
ROUNDS = 30


def learn_rotation(sample: np.ndarray, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code: principal axes, rotated to lie close to a binary cube."""
    centre = sample.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov((sample - centre).T) + 1e-12 * np.eye(sample.shape[1]))
    axes = axes[:, np.argsort(-values)[:bits]]
    flat = (sample - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return centre, axes @ turn


def as_matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of unit length, in double precision."""
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def linkable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that can link: ``id`` (their smallest vec_id), their number and the vector."""
    item = F.col("embedding")
    fine = F.forall(item, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("label").isNotNull() & fine & F.exists(item, lambda x: x != 0))
    same = valid.groupBy("label", "embedding")
    return same.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))


def link_vectors(distinct: DataFrame, min_cosine: float, tables: int) -> DataFrame:
    """Rows ``id``, ``other``, ``links``: links that connect all close vectors, and how many vectors each row links."""
    sample = distinct.select("embedding", F.xxhash64("id").alias("_h")).orderBy("_h").limit(SAMPLE_ROWS)
    sample = sample.select("embedding").toPandas()["embedding"]
    width = sample.map(len).mode().iloc[0] if len(sample) else 1
    sample = sample[sample.map(len) == width]
    centre, axes = learn_rotation(as_matrix(sample)) if len(sample) > 1 else (np.zeros(width), np.eye(width))
    bits = axes.shape[1]
    edges = [bits * k // tables for k in range(tables + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:]) if hi > lo]

    @F.pandas_udf("long")
    def code(vectors: pd.Series) -> pd.Series:
        found = np.zeros(len(vectors), np.uint64)
        fits = (vectors.map(len) == len(centre)).to_numpy()
        if fits.any():
            signs = (as_matrix(vectors[fits]) - centre) @ axes >= 0
            found[fits] = (signs.astype(np.uint64) << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    table = F.explode(F.array(*[F.lit(n) for n in range(len(masks))])).alias("table")
    coded = distinct.withColumn("code", code("embedding")).select("*", table)
    piece = F.col("code").bitwiseAND(F.element_at(F.array(*[F.lit(signed(m)) for m in masks]), F.col("table") + 1))
    key = F.struct("label", F.size("embedding").alias("width"), "table", piece.alias("piece"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            if len(rows) < 2:
                continue
            codes, tables_of = rows["code"].to_numpy().view(np.uint64), rows["table"].to_numpy()
            ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
            widths = rows["embedding"].map(len).to_numpy()
            matrix = np.zeros((len(rows), widths.max()))
            for width in np.unique(widths):
                matrix[widths == width, :width] = as_matrix(rows["embedding"][widths == width])

            def close(_: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> np.ndarray:
                # A pair that already met in an earlier table was dealt with there.
                ok = np.ones(len(a), bool)
                for n, mask in enumerate(masks[:-1]):
                    ok &= (tables_of[a] <= n) | ((codes[a] ^ codes[b]) & np.uint64(mask) != 0)
                ok[ok] = np.einsum("ij,ij->i", matrix[a[ok]], matrix[b[ok]]) >= min_cosine
                return ok

            forest, found = Forest(len(rows)), np.zeros(len(rows), np.int64)
            for a, b in matching_pairs(rows, close):
                np.add.at(found, a, copies[b])
                np.add.at(found, b, copies[a])
                a, b = forest.useful(a, b)
                if len(a):
                    yield pd.DataFrame({"id": ids[a], "other": ids[b], "links": 0})
            some = found > 0
            yield pd.DataFrame({"id": ids[some], "other": ids[some], "links": found[some]})

    laid = chunked_buckets(coded, key).drop("label")
    return laid.mapInPandas(links, "id long, other long, links long")


def group_close_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (smallest vec_id that links reach) and whether it is that one."""
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    distinct = materialize(linkable(vectors))
    found = materialize(link_vectors(distinct, min_cosine, tables).repartition("id"))
    groups = smallest_in_group(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(counts.hint("merge"), "id", "left").join(groups.hint("merge"), "id", "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(named.hint("merge"), same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
