"""Token-id files compressed by a grammar, with random access to every document.

Texts are encoded with a ``tokenizers`` vocabulary, ``END_ID`` closes each
document, and the ids are written in ascending document order. Documents are
packed in blocks of about ``BLOCK_TOKENS`` ids. Within a block, frequent pairs of
neighbouring symbols are replaced by new symbols, round after round (Re-Pair);
pairs never reach over the end of a document. A block stores its rules, how many
ids each rule expands to, and where each document begins, so one document or one
range of ids can be decoded without the rest.

The file format is Parquet with one row per block; see ``FILE_SCHEMA``. Symbols
below ``n_ids`` are token ids; symbol ``n_ids + k`` is rule k of the block.

A null text is encoded like an empty one, to the end id alone. Documents with a
null id come first. Repeated rows are stored one by one. An empty table gives an
empty set of files. Only the named columns are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import WordCodes

END_ID = 2
BLOCK_TOKENS = 1_000_000
MIN_PAIR_COUNT = 16
ROUNDS = 6
PAIR_SLOTS = 1 << 20
FILE_SCHEMA = (
    "part int, block int, n_ids int, doc_ids array<bigint>, doc_tokens binary, doc_symbols binary, "
    "symbols_low binary, symbols_high binary, rules binary, rule_lengths binary"
)
# White space in any reading; a space after one of these need not begin a token.
SPACED = re.compile(r"[\s\x1c-\x1f\x85] ")


@cache
def shared_codes(tokenizer_file: str) -> tuple:
    """The tokenizer, its known words and its size, kept by a Python worker from one task to the next."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        lengths[i] = len(token)

    def coded(words: list[str]) -> Iterator[bytes]:
        """Ids of " word" for each word, encoded together: a byte-level token never holds a space inside."""
        for at in range(0, len(words), 2000):
            some = words[at : at + 2000]
            ids = np.array(tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum(lengths[ids])
            cuts = np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in some])) + 1
            data, start = ids.tobytes(), 0
            for cut in cuts.tolist():
                yield data[4 * start : 4 * cut]
                start = cut

    return tokenizer, WordCodes(coded), len(lengths)


def encode_texts(texts: list[str | None], tokenizer_file: str) -> list[bytes]:
    """Ids of every text as little-endian 32-bit integers, without an end id."""
    tokenizer, codes, _ = shared_codes(tokenizer_file)
    split = [None if not t or t[0] == " " or t[-1] == " " or SPACED.search(t) else t.split(" ") for t in texts]
    codes.learn(set().union(*[words[1:] for words in split if words]))
    whole = [words[0] if words else text or "" for text, words in zip(texts, split)]
    heads = tokenizer.encode_batch_fast(whole, add_special_tokens=False)
    found = []
    for head, words in zip(heads, split):
        first = np.array(head.ids, "<u4").tobytes()
        found.append(first + b"".join([codes[w] for w in words[1:]]) if words else first)
    return found


def replace_pairs(symbols: np.ndarray, last: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over `symbols`; `last` marks the final symbol of each document.

    Every round counts all neighbouring pairs and replaces those that occur at
    least MIN_PAIR_COUNT times, the more frequent one first where two overlap.
    Counts are kept in hashed slots; a slot serves the one pair it names.
    Returns the new symbols, their marks, and the rules as rows (left, right).
    """
    rules, known = [], 0
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pair = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        slot = ((pair * np.int64(-7046029254386353131)) >> 44) & (PAIR_SLOTS - 1)
        named = np.zeros(PAIR_SLOTS, np.int64)
        named[slot] = pair
        usable = (named[slot] == pair) & ~last[:-1]
        count = np.where(usable, np.bincount(slot[usable], minlength=PAIR_SLOTS)[slot], 0)
        before = np.concatenate(([0], count[:-1]))
        after = np.concatenate((count[1:], [0]))
        at = np.flatnonzero((count >= MIN_PAIR_COUNT) & (count >= before) & (count >= after))
        if not len(at):
            break
        # Of neighbouring places with equal counts, every second one is taken.
        first = np.concatenate(([True], np.diff(at) > 1))
        at = at[(at - at[first][np.cumsum(first) - 1]) % 2 == 0]
        # Rules are numbered by slot, so equal pairs share one.
        used = np.zeros(PAIR_SLOTS, bool)
        used[slot[at]] = True
        number = np.cumsum(used) - 1 + n_ids + known
        rules.append(np.stack([named[used] >> 32, named[used] & 0xFFFFFFFF], 1))
        known += int(used.sum())
        symbols = symbols.copy()
        symbols[at] = number[slot[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        last = last.copy()
        last[at] = last[at + 1]
        symbols, last = symbols[keep], last[keep]
    return symbols, last, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)


def rule_expansions(rules: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each symbol's ids start in a flat table, how many they are, and the table."""
    parts: list[np.ndarray] = []
    lengths = np.ones(n_ids + len(rules), np.int64)
    for k, (left, right) in enumerate(rules.tolist()):
        ids = [parts[s - n_ids] if s >= n_ids else np.array([s], "<u4") for s in (left, right)]
        parts.append(np.concatenate(ids))
        lengths[n_ids + k] = len(parts[-1])
    table = np.concatenate([np.arange(n_ids, dtype="<u4"), *parts])
    return np.cumsum(lengths) - lengths, lengths, table


def expand(symbols: np.ndarray, rules: np.ndarray, n_ids: int) -> np.ndarray:
    """The token ids that `symbols` stand for."""
    starts, lengths, table = rule_expansions(rules, n_ids)
    n = lengths[symbols]
    first = np.cumsum(n) - n
    return table[np.repeat(starts[symbols] - first, n) + np.arange(int(n.sum()))]


def pack_block(doc_ids: list, codes: list[bytes], n_ids: int) -> dict:
    """One row of the file from the documents' ids, end ids included."""
    doc_tokens = np.array([len(c) // 4 for c in codes], "<u4")
    symbols = np.frombuffer(b"".join(codes), "<u4").astype(np.int64)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(doc_tokens) - 1] = True
    symbols, last, rules = replace_pairs(symbols, last, n_ids)
    doc_symbols = np.diff(np.concatenate(([-1], np.flatnonzero(last)))).astype("<u4")
    lengths = np.ones(n_ids + len(rules), np.int64)
    for k, (left, right) in enumerate(rules.tolist()):
        lengths[n_ids + k] = lengths[left] + lengths[right]
    return {
        "n_ids": n_ids,
        "doc_ids": doc_ids,
        "doc_tokens": doc_tokens.tobytes(),
        "doc_symbols": doc_symbols.tobytes(),
        "symbols_low": (symbols & 0xFFFF).astype("<u2").tobytes(),
        "symbols_high": (symbols >> 16).astype("u1").tobytes(),
        "rules": rules.astype("<u4").tobytes(),
        "rule_lengths": lengths[n_ids:].astype("<u4").tobytes(),
    }


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode `docs` and write the token files under `path`, which must not exist yet."""
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_ids = shared_codes(tokenizer_file)[2]
        doc_ids, codes, held, number, part = [], [], 0, 0, 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc_id, code in zip(ids, encode_texts(batch["text"].tolist(), tokenizer_file)):
                doc_ids.append(doc_id)
                codes.append(code + end)
                held += len(code) // 4 + 1
                if held >= BLOCK_TOKENS:
                    yield pd.DataFrame([{"part": part, "block": number} | pack_block(doc_ids, codes, n_ids)])
                    doc_ids, codes, held, number = [], [], 0, number + 1
        if codes:
            yield pd.DataFrame([{"part": part, "block": number} | pack_block(doc_ids, codes, n_ids)])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.withColumn("part", F.spark_partition_id()).mapInPandas(blocks, FILE_SCHEMA)
    rows.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, decoded from its block: doc_id, its place, n_tokens and the ids as little-endian 32-bit binary."""
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                low, high = np.frombuffer(row.symbols_low, "<u2"), np.frombuffer(row.symbols_high, "u1")
                rules = np.frombuffer(row.rules, "<u4").reshape(-1, 2).astype(np.int64)
                data = expand(low.astype(np.int64) | high.astype(np.int64) << 16, rules, row.n_ids).tobytes()
                n = np.frombuffer(row.doc_tokens, "<u4").astype(np.int64)
                begin = np.cumsum(n) - n
                for at in range(0, len(n), 1000):
                    some = slice(at, at + 1000)
                    ids = [data[4 * b : 4 * (b + k)] for b, k in zip(begin[some].tolist(), n[some].tolist())]
                    out = pd.DataFrame({"doc_id": pd.array(list(row.doc_ids)[some], "Int64"), "part": row.part})
                    yield out.assign(block=row.block, begin=begin[some], n_tokens=n[some], ids=ids)

    return blocks.mapInPandas(documents, "doc_id long, part int, block int, begin long, n_tokens long, ids binary")


def decode_range(
    symbols: np.ndarray, rules: np.ndarray, rule_lengths: np.ndarray, n_ids: int, first: int, end: int
) -> np.ndarray:
    """Ids `first` to `end` (exclusive) of what `symbols` stand for, opening only the rules they need."""
    table = np.concatenate([np.ones(n_ids, np.int64), rule_lengths])
    ends = np.cumsum(table[symbols])
    low, high = np.searchsorted(ends, first, "right"), np.searchsorted(ends, end, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    found = symbols[low:high]
    while (ruled := found >= n_ids).any():
        at = np.cumsum(1 + ruled) - 1
        opened = np.empty(len(found) + int(ruled.sum()), np.int64)
        opened[at[~ruled]] = found[~ruled]
        opened[at[ruled] - 1], opened[at[ruled]] = rules[found[ruled] - n_ids].T
        found = opened
    return found[first - skipped : end - skipped]


def read_documents(
    spark: SparkSession, path: str, doc_ids: Iterable[int], first: int = 0, count: int | None = None
) -> DataFrame:
    """The ids of some documents, or `count` ids of each from place `first` on: doc_id and ids.

    Only blocks that hold one of `doc_ids` leave the scan, and of these only the
    symbols asked for are decoded. Unknown ids give no row; of a repeated id every
    document is returned. A range beyond a document's end is cut there.
    """
    wanted = sorted(set(doc_ids))
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    blocks = blocks.where(F.arrays_overlap("doc_ids", F.lit(wanted).cast("array<bigint>")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens, sizes = (np.frombuffer(x, "<u4").astype(np.int64) for x in (row.doc_tokens, row.doc_symbols))
                ends = np.cumsum(sizes)
                rules = np.frombuffer(row.rules, "<u4").reshape(-1, 2).astype(np.int64)
                lengths = np.frombuffer(row.rule_lengths, "<u4").astype(np.int64)
                low, high = np.frombuffer(row.symbols_low, "<u2"), np.frombuffer(row.symbols_high, "u1")
                for n in np.flatnonzero(pd.Series(list(row.doc_ids), dtype="Int64").isin(wanted)):
                    own = slice(ends[n] - sizes[n], ends[n])
                    symbols = low[own].astype(np.int64) | high[own].astype(np.int64) << 16
                    end = tokens[n] if count is None else min(first + count, tokens[n])
                    ids = decode_range(symbols, rules, lengths, row.n_ids, min(first, end), end)
                    yield pd.DataFrame({"doc_id": [int(row.doc_ids[n])], "ids": [ids]})

    return blocks.mapInPandas(documents, "doc_id long, ids array<int>")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """The number of ids in all blocks before each block: totals per part first, then within the part."""
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path).select("part", "block", "doc_tokens")

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = [int(np.frombuffer(b, "<u4").sum(dtype=np.int64)) for b in batch["doc_tokens"]]
            yield batch[["part", "block"]].assign(total=total)

    blocks = blocks.mapInPandas(totals, "part int, block int, total long")
    before = lambda w: F.coalesce(F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("total").alias("total"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    blocks = blocks.withColumn("in_part", before(Window.partitionBy("part").orderBy("block")))
    return blocks.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("offset"))


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens and the CRC-32 of its ids."""
    docs = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = docs.join(block_starts(spark, path), ["part", "block"])
    return placed.select("doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
