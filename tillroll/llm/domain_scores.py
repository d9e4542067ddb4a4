"""Scoring documents by the cross-entropy difference of two language models.

A target model is trained on chosen documents and a background model on all of
them. Both are models of the next byte after ``CONTEXT`` bytes, with the same
vocabulary (the 256 byte values) and the same smoothing. A document's score is its
mean loss per byte under the background model less that under the target model:
the higher, the more it reads like the target.

Each document is scored by models that have not read it: its own counts are taken
off first. So target documents score like others of their kind.

The n-gram counts cover every document in full and are exact. Documents are
worked on in blocks. A block counts its own n-grams and sends each distinct one
once, with its count, to the task that sums that context over all blocks; the
sums come back the same way. So a frequent n-gram costs one entry per block,
and no table of all n-grams is gathered in one place.

Null and empty texts have no bytes and a null score. Rows that repeat a doc_id
are counted and scored one by one. Null target ids choose nothing. With no target documents the target model is
the uniform one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import by_byte, document_blocks, from_bytes, packed, spread, unpacked

CONTEXT = 4
SMOOTHING = 0.02
CHUNK_BYTES = 1 << 21
COUNTS = "bucket int, block int, grams binary, target binary, background binary"
SUMS = ("target", "target_context", "background", "background_context")
TOTALS = f"block int, grams binary, {', '.join(f'{c} binary' for c in SUMS)}"
SCORES = "doc_id long, n_bytes long, target_loss double, background_loss double, score double"


def chunks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of documents as (first document, n-gram ending at each byte, document of each byte)."""
    at, held, size = 0, [], 0
    for n, text in enumerate(texts):
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES or n == len(texts) - 1:
            pad = bytes(CONTEXT)
            data = np.frombuffer(pad + pad.join(held) + pad, np.uint8).astype(np.uint64)
            grams = np.zeros(len(data) - CONTEXT, np.uint64)
            for k in range(CONTEXT + 1):
                grams = grams << np.uint64(8) | data[k : len(data) - CONTEXT + k]
            lengths = np.array([len(x) for x in held])
            owner = np.repeat(np.arange(len(held)), lengths + CONTEXT)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(lengths + CONTEXT) - lengths - CONTEXT, lengths + CONTEXT)
            real = inside < lengths[owner]
            yield at, grams[real], owner[real]
            at, held, size = n + 1, [], 0


def count_grams(texts: list[str | None], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of `texts` in order, with their counts in `chosen` texts and in all."""
    found = []
    for first, grams, owner in chunks(texts):
        codes, names = pd.factorize(grams)
        weight = chosen[first + owner]
        found.append((names, np.bincount(codes[weight], minlength=len(names)), np.bincount(codes, minlength=len(names))))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return summed(*(np.concatenate(x) for x in zip(*found)))


def summed(grams: np.ndarray, target: np.ndarray, background: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names, place = np.unique(grams, return_inverse=True)
    total = lambda x: np.bincount(place, x, len(names)).astype(np.int64)
    return names, total(target), total(background)


def context_sums(grams: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """For each n-gram the sum of `counts` over all given n-grams of its context."""
    place, names = pd.factorize(grams >> np.uint64(8))
    return [np.bincount(place, x, len(names)).astype(np.int64)[place] for x in counts]


def document_losses(grams: np.ndarray, owner: np.ndarray, chosen: np.ndarray, index: pd.Index, sums: dict) -> np.ndarray:
    """Each document's total loss in bits under both models, without its own counts in either.

    `grams` and `owner` hold an entry for each byte; `sums` has the corpus sums of the n-grams in `index`.
    """
    pairs, pair = np.unique(owner * len(index) + index.get_indexer(grams), return_counts=True)
    owner, place = np.divmod(pairs, len(index))
    contexts, names = pd.factorize(index.to_numpy() >> np.uint64(8))
    context, _ = pd.factorize(owner * len(names) + contexts[place])
    context = np.bincount(context, pair)[context]
    total = []
    for model, read in (("target", chosen[owner]), ("background", True)):
        seen = sums[model][place] - pair * read + SMOOTHING
        after = sums[f"{model}_context"][place] - context * read + 256 * SMOOTHING
        total.append(np.bincount(owner, -pair * np.log2(seen / after), len(chosen)))
    return np.array(total)


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per document its losses under both models and their difference; `targets` holds the target doc_ids."""
    blocks, block = document_blocks(docs)
    blocked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), block)
    chosen = targets.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), block)

    def count(key: tuple, texts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        grams, target, background = count_grams(texts["text"].tolist(), texts["doc_id"].isin(wanted["doc_id"]).to_numpy())
        contexts = spread(grams >> np.uint64(8), blocks)
        return packed(key[0], contexts, blocks, grams=grams, target=target.astype("<u4"), background=background.astype("<u4"))

    def estimate(parts: pd.DataFrame) -> pd.DataFrame:
        read = lambda column, kind: [from_bytes(x, kind) for x in parts[column]]
        own = read("grams", np.uint64)
        counts = [np.concatenate(read(c, "<u4")).astype(np.int64) for c in ("target", "background")]
        names, target, background = summed(np.concatenate(own), *counts)
        contexts = context_sums(names, target, background)
        sums = [x.astype("<u4") for x in (target, contexts[0], background, contexts[1])]
        rows = []
        for block, grams in zip(parts["block"], own):
            place = np.searchsorted(names, grams)
            rows.append((block, by_byte(grams), *(by_byte(x[place]) for x in sums)))
        return pd.DataFrame(rows, columns=["block", "grams", *SUMS])

    def score(_: tuple, texts: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        wanted = [n for ids in parts["chosen"] if ids is not None for n in ids]
        parts = parts[parts["grams"].notna()]
        index = pd.Index(unpacked(parts, "grams", np.uint64))
        sums = {c: unpacked(parts, c, "<u4").astype(np.int64) for c in SUMS}
        read = texts["doc_id"].isin(wanted).to_numpy()
        size, total = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)))
        for first, grams, owner in chunks(texts["text"].tolist()):
            if len(grams):
                last = first + int(owner[-1]) + 1
                size[first:last] = np.bincount(owner)
                total[:, first:last] = document_losses(grams, owner, read[first:last], index, sums)
        with np.errstate(invalid="ignore", divide="ignore"):
            target, background = total / size
        out = pd.DataFrame({"doc_id": texts["doc_id"].astype("Int64"), "n_bytes": size})
        return out.assign(target_loss=target, background_loss=background, score=background - target)

    by_block = blocked.groupBy("block")
    counted = by_block.cogroup(chosen.groupBy("block")).applyInPandas(count, COUNTS)
    replies = counted.groupBy("bucket").applyInPandas(estimate, TOTALS)
    # The ids of a block's target documents come as one more reply.
    ids = chosen.groupBy("block").agg(F.collect_set("doc_id").alias("chosen"))
    replies = replies.unionByName(ids, allowMissingColumns=True)
    scored = by_block.cogroup(replies.groupBy("block")).applyInPandas(score, SCORES)
    number = lambda c: F.when(F.col("n_bytes") > 0, F.col(c)).alias(c)
    return scored.select("doc_id", "n_bytes", *[number(c) for c in ("target_loss", "background_loss", "score")])
