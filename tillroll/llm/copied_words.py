"""Removing passages of words that earlier documents hold, by relative Lempel-Ziv parsing.

Every document is parsed greedily into factors: the longest stretches of words that
one earlier document (a smaller doc_id) also holds, of at least ``SPAN`` words. The
words between factors are new. A factor's source may end before the repetition
does, so the window of ``SPAN`` words that crosses its end is looked up as well and
may begin another factor, which then overlaps the first. The words in factors are
exactly those in windows that an earlier document holds, too.

The reference is the whole corpus. It is indexed in blocks by the names of windows;
a block knows the first document of each of its windows:

1. Each window has a seed, the smallest-named run of ``SEED`` words in it. Equal
   windows have equal seeds. Documents learn which of their seeds another one has.
2. Only windows with such a seed are looked up in the index. The answer is the first
   document that holds them.
3. Neighbouring windows with one source make a factor.

Words are compared as they are, byte by byte, through names of 96 bits. A null text is
treated like an empty one. Rows that repeat a doc_id are no earlier documents to each
other. Documents with a null id count as the earliest. Only ``doc_id`` and ``text`` are
read. Memory follows a block of documents, or one document where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import by_byte, document_blocks, from_bytes, packed, spread, unpacked
from tillroll.llm.word_names import Namer, Words, chunked

SPAN = 13
SEED = 5
SPACE = b" \t\n\v\f\r"
NO_ID = np.iinfo(np.int64).min
ANSWER = "block int, bucket int, step int, seed binary, known binary, source binary"
FACTORS = "doc_id long, n_words long, n_removed long, factors array<struct<start:int,words:int,source:long>>, kept string"


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    least = values[: max(len(values) - width + 1, 0)].copy()
    for step in range(1, width):
        np.minimum(least, values[step : step + len(least)], out=least)
    return least


class Windows:
    """The windows of some texts: text and word where each starts, its seed, and on demand its name."""

    def __init__(self, texts: list[bytes], namer: Namer):
        self.words = Words(texts, SPACE)
        self.names = namer.name_words(self.words)
        seeds = least_of(namer.name_runs(self.names, SEED), SPAN - SEED + 1)
        text = self.words.text
        self.at = np.flatnonzero(text[: len(seeds)] == text[SPAN - 1 :][: len(seeds)])
        self.seed, self.text = seeds[self.at], text[self.at]

    def narrow(self, shared: pd.Index) -> None:
        """Keep the windows whose seed another document has."""
        kept = shared.get_indexer(mark(self.seed)) >= 0
        self.at, self.seed, self.text = self.at[kept], self.seed[kept], self.text[kept]


def mark(name: np.ndarray) -> np.ndarray:
    """Half of a name, enough where confusing two only costs a look-up."""
    return (name & np.uint64(0xFFFFFFFF)).astype(np.uint32)


class Block:
    """A block's documents in the order of their ids, with the names of their shared windows."""

    def __init__(self, own: pd.DataFrame):
        ids = own["doc_id"].fillna(NO_ID).astype("int64")
        self.order = np.argsort(ids.to_numpy(), kind="stable")
        self.ids, self.texts = ids.to_numpy()[self.order], own["text"].iloc[self.order]
        self.namer, self.checker = Namer(1), Namer(2)

    def windows(self) -> Iterator[tuple[int, list[bytes], Windows]]:
        for first, texts in chunked(self.texts):
            yield first, texts, Windows(texts, self.namer)

    def shared_windows(self, said: pd.DataFrame) -> Iterator[tuple[int, list[bytes], Windows, np.ndarray, np.ndarray]]:
        """The windows to look up, with their names and second names."""
        shared = pd.Index(np.unique(unpacked(said, "seed", np.uint32)))
        for first, texts, w in self.windows():
            w.narrow(shared)
            name = self.namer.name_runs(w.names, SPAN)[w.at]
            check = self.checker.name_runs(self.checker.name_words(w.words), SPAN)[w.at] if len(w.at) else name
            yield first, texts, w, name, check


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *parts])


def shared_seeds(parts: pd.DataFrame) -> pd.DataFrame:
    """For each block, its seeds that another document has as well."""
    seed = unpacked(parts, "seed", np.uint32)
    _, place = np.unique(seed, return_inverse=True)
    many = np.bincount(place, 1.0 + unpacked(parts, "several", np.uint8)) > 1
    rows, at = [], 0
    for block, bucket, text in zip(parts["block"], parts["bucket"], parts["seed"]):
        own = slice(at, at + len(text) // 4)
        rows.append((block, bucket, 1, by_byte(np.unique(seed[own][many[place[own]]])), b"", b""))
        at = own.stop
    return pd.DataFrame(rows, columns=["block", "bucket", "step", "seed", "known", "source"])


def first_sources(parts: pd.DataFrame) -> pd.DataFrame:
    """For each block and window, whether an earlier document than the block's first one holds it, and which."""
    name, check = unpacked(parts, "name", np.uint64), unpacked(parts, "check", np.uint32)
    doc = unpacked(parts, "doc", np.int64)
    order = np.lexsort((doc, check, name))
    new = np.ones(len(order), bool)
    new[1:] = (name[order[1:]] != name[order[:-1]]) | (check[order[1:]] != check[order[:-1]])
    source = np.empty_like(doc)
    source[order] = doc[order[new]][np.cumsum(new) - 1]
    rows, at = [], 0
    for block, bucket, text in zip(parts["block"], parts["bucket"], parts["check"]):
        own = slice(at, at + len(text) // 4)
        known = source[own] < doc[own]
        rows.append((block, bucket, 2, b"", np.packbits(known).tobytes(), by_byte(source[own][known])))
        at = own.stop
    return pd.DataFrame(rows, columns=["block", "bucket", "step", "seed", "known", "source"])


def read_sources(said: pd.DataFrame, owner: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The first document of each window the block asked for: as answered, or else its own first one."""
    source, order = doc.copy(), np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(int(owner.max(initial=0)) + 2))
    for bucket, known, docs in zip(said["bucket"], said["known"], said["source"]):
        own = order[ends[bucket] : ends[bucket + 1]]
        source[own[np.unpackbits(np.frombuffer(known, np.uint8), count=len(own)).astype(bool)]] = from_bytes(docs, np.int64)
    return source


def parse(at: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and source of the factors that repeated windows at the words `at` make."""
    if not len(at):
        return at, at, source
    first = np.ones(len(at) + 1, bool)
    first[1:-1] = (np.diff(at) != 1) | (np.diff(source) != 0)
    edges = np.flatnonzero(first)
    starts = at[edges[:-1]]
    return starts, at[edges[1:] - 1] + SPAN - starts, source[edges[:-1]]


def cut_copied_words(docs: DataFrame) -> DataFrame:
    """Per document: its words, those removed, its factors, and the words ``kept``, joined by single spaces.

    A factor has its first word (from 0), its number of words, and the document it copies from.
    """
    blocks, block = document_blocks(docs)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), block).groupBy("block")

    def ask_seeds(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        found, docs = [], []
        held = Block(own)
        for first, _, w in held.windows():
            new = np.ones(len(w.at), bool)
            new[1:] = (w.seed[1:] != w.seed[:-1]) | (w.text[1:] != w.text[:-1])
            found.append(w.seed[new])
            docs.append(held.ids[first + w.text[new]])
        seed, doc = joined(found, np.uint64), joined(docs, np.int64)
        name, first, place = np.unique(seed, return_index=True, return_inverse=True)
        several = np.zeros(len(name), np.uint8)
        several[place[doc != doc[first][place]]] = 1
        return packed(key[0], spread(name, blocks), blocks, seed=mark(name), several=several)

    def ask_windows(key: tuple, own: pd.DataFrame, said: pd.DataFrame) -> pd.DataFrame:
        held = Block(own)
        found = [(name, check, held.ids[first + w.text]) for first, _, w, name, check in held.shared_windows(said)]
        name, at = np.unique(joined([x[0] for x in found], np.uint64), return_index=True)
        check, doc = joined([x[1] for x in found], np.uint64)[at], joined([x[2] for x in found], np.int64)[at]
        return packed(key[0], spread(name, blocks), blocks, name=name, check=mark(check), doc=doc)

    def cut(_: tuple, own: pd.DataFrame, said: pd.DataFrame) -> pd.DataFrame:
        held, rows = Block(own), []
        found = [
            (texts, w.words.text, w.at, name, first + w.text)
            for first, texts, w, name, _ in held.shared_windows(said[said["step"] == 1])
        ]
        names, at, place = np.unique(joined([x[3] for x in found], np.uint64), return_index=True, return_inverse=True)
        text = joined([x[4] for x in found], np.int64)
        source = read_sources(said[said["step"] == 2], spread(names, blocks), held.ids[text[at]])[place]
        repeated, done = source < held.ids[text], 0
        for texts, word_text, windows, names, _ in found:
            here = slice(done, done + len(names))
            done = here.stop
            chosen = repeated[here]
            word_ends = np.searchsorted(word_text, np.arange(len(texts) + 1))
            at, source_of = windows[chosen], source[here][chosen]
            cuts = np.searchsorted(at, word_ends)
            for n, whole in enumerate(texts):
                begin, words = word_ends[n], whole.split()
                starts, lengths, sources = parse(at[cuts[n] : cuts[n + 1]] - begin, source_of[cuts[n] : cuts[n + 1]])
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + lengths, -1)
                gone = np.cumsum(change[:-1]) > 0
                if len(starts):
                    words = [words[i] for i in np.flatnonzero(~gone)]
                factors = list(zip(starts.tolist(), lengths.tolist(), (None if s == NO_ID else s for s in sources.tolist())))
                rows.append((len(gone), int(gone.sum()), factors, b" ".join(words).decode()))
        out = pd.DataFrame(rows, columns=["n_words", "n_removed", "factors", "kept"])
        out.insert(0, "doc_id", own["doc_id"].astype("Int64").iloc[held.order].to_numpy())
        return out

    seeds = texts.applyInPandas(ask_seeds, "bucket int, block int, seed binary, several binary")
    seeds = seeds.groupBy("bucket").applyInPandas(shared_seeds, ANSWER)
    asked = texts.cogroup(seeds.groupBy("block")).applyInPandas(
        ask_windows, "bucket int, block int, name binary, check binary, doc binary"
    )
    sources = asked.groupBy("bucket").applyInPandas(first_sources, ANSWER)
    return texts.cogroup(seeds.union(sources).groupBy("block")).applyInPandas(cut, FACTORS)


def digest_copied_words(docs: DataFrame) -> DataFrame:
    """Per document: its words, those removed, and the SHA-256 of what is left."""
    return cut_copied_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
