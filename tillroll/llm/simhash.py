"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when it is set in more than half of the hashes of the
text's word shingles. Documents link when their fingerprints differ in at most
``MAX_BITS`` bits, and groups are what links connect.

Equal fingerprints are compared once. Candidates share a bucket: the 64 bits are
cut into ``BLOCKS`` blocks, and two fingerprints within the bit limit must agree
on at least ``BLOCKS - MAX_BITS`` blocks, so every choice of that many blocks is
one table of buckets and no link is missed. Before the bits of a pair are
counted, its rows in the pivot distance table are compared: by the triangle
inequality, two fingerprints within the limit cannot differ by more than it in
their distance to any reference fingerprint.

Null texts and texts without words have fingerprint zero and link like any other.
Repeated rows link to each other. A group's smallest id ignores null ids. Only
``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import keeps_columns
from tillroll.llm.groups import Forest, chunked_buckets, matching_pairs, smallest_in_group, whole_groups
from tillroll.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = 7
PIVOTS = np.random.default_rng(7).integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of `text`: words are cut at ASCII white space, A-Z are lower-cased."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) <= words:
        return xxhash.xxh64_intdigest(b" ".join(found), SEED)
    shingles = map(b" ".join, zip(*[found[k:] for k in range(words)]))
    counts, total = np.zeros(64, np.int64), len(found) - words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, total)
    for at in range(0, total, 65536):
        some = hashes[at : at + 65536]
        counts += np.unpackbits(some.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def add_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """`docs` with ``_fp``, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("_fp", of_texts(F.col("text").cast("string")))


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``id`` within `max_bits` bits of each other."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    tables = [signed(sum(choice)) for choice in combinations(masks, blocks - max_bits)]
    keys = F.array(*[F.struct(F.lit(n).alias("t"), F.col("id").bitwiseAND(F.lit(m)).alias("k")) for n, m in enumerate(tables)])
    spread = prints.select("id", F.explode(keys).alias("_table"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            codes = rows["id"].to_numpy().view(np.uint64)
            distances = np.stack([np.bitwise_count(codes ^ pivot) for pivot in PIVOTS]).astype(np.int8)

            def close(_: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> np.ndarray:
                ok = np.ones(len(a), bool)
                for row in distances:
                    ok &= np.abs(row[a] - row[b]) <= max_bits
                ok[ok] = np.bitwise_count(codes[a[ok]] ^ codes[b[ok]]) <= max_bits
                return ok

            forest = Forest(len(rows))
            ids = rows["id"].to_numpy()
            for a, b in matching_pairs(rows, close):
                a, b = forest.useful(a, b)
                if len(a):
                    yield pd.DataFrame({"a": ids[a], "b": ids[b]})

    return chunked_buckets(spread, F.col("_table")).drop("_table").mapInPandas(links, "a long, b long")


def print_groups(docs: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Per distinct ``_fp`` (as ``id``) its group ``component`` and the smallest `first` of its rows."""
    prints = docs.groupBy(F.col("_fp").alias("id")).agg(F.min(first).alias("first"))
    groups = smallest_in_group(close_fingerprints(prints.select("id"), max_bits))
    return prints.join(groups.hint("merge"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of `docs`: doc_id, ``fingerprint`` in hex and ``component_id``, the group's smallest doc_id."""
    # Spread by id and stored, so that fingerprints are computed once.
    docs = materialize(add_fingerprints(docs.select("doc_id", "text"), words).select("doc_id", "_fp").repartition("doc_id"))
    named = print_groups(docs, F.col("doc_id"), max_bits)
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(firsts.hint("merge"), "component").select(F.col("id").alias("_fp"), "component_id")
    hexed = F.lpad(F.lower(F.hex("_fp")), 16, "0").alias("fingerprint")
    return docs.join(named.hint("merge"), "_fp").select("doc_id", hexed, "component_id")


@keeps_columns
def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest id, and one row of it where it is repeated.

    Null ids come last. Texts that share an id are told apart by their hash.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    hashed = add_fingerprints(docs.select("doc_id", "text"), words).select("doc_id", text_hash.alias("_text"), "_fp")
    hashed = materialize(hashed.repartition("doc_id", "_text"))
    place = F.struct(F.col("doc_id").isNull().alias("_last"), F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"))
    chosen = print_groups(hashed, place, max_bits).groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    rows = docs.withColumn("_text", text_hash)
    same = rows["doc_id"].eqNullSafe(chosen["_id"]) & (rows["_text"] == chosen["_hash"])
    return rows.join(chosen.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")
