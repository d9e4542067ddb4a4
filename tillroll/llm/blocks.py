"""Exchanging compact arrays between blocks of documents and tasks that own keys.

Documents are dealt to blocks by their id. A block sends each of its distinct
keys once, packed into one row per owner; the owner answers in the same form. A
frequent key so costs one entry per block however many documents hold it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Bytes of text in a block. A task holds a whole block, and an owner about as many keys as a block has.
BLOCK_BYTES = 16 << 20


def document_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[int, Column]:
    """The number of blocks, which follows the size of the texts however the input is split, and the block of a doc_id."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = max(2 * docs.rdd.getNumPartitions(), -(-size // block_bytes))
    return blocks, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")


def spread(keys: np.ndarray, owners: int) -> np.ndarray:
    """The owner of each key."""
    return ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(owners)).astype(np.int64)


def by_byte(values: np.ndarray) -> bytes:
    """`values` as bytes, the lowest byte of every value first: small numbers so compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def packed(block: int, owner: np.ndarray, owners: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row per owner with entries: ``bucket``, ``block`` and the owner's part of each column as bytes."""
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(owners + 1))
    rows = []
    for n in range(owners):
        some = order[cuts[n] : cuts[n + 1]]
        if len(some):
            rows.append((n, block, *(by_byte(x[some]) for x in columns.values())))
    return pd.DataFrame(rows, columns=["bucket", "block", *columns])


def from_bytes(data: bytes, kind: type | str) -> np.ndarray:
    """The values that `by_byte` gave as bytes."""
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.tobytes(), kind)


def unpacked(parts: pd.DataFrame, column: str, kind: type | str) -> np.ndarray:
    """A packed column of all rows, one after another."""
    return np.concatenate([np.empty(0, kind), *(from_bytes(data, kind) for data in parts[column])])
