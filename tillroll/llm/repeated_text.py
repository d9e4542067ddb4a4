"""Removing passages that an earlier document already holds, byte by byte.

Every byte goes that lies in a string of ``SPAN`` bytes which also starts in a
document with a smaller doc_id. Texts are compared as UTF-8; matches never cross
documents, and strings are judged on the input.

The suffixes of all texts are sorted into groups with a common prefix by prefix
doubling: a string of 2h bytes is named from the names of its halves. To keep the
exchange small, suffixes are not all sent away. Each string of SPAN bytes has an
anchor, the smallest-named piece of ``PIECE`` bytes in it, which is the same piece
wherever the string occurs:

1. Blocks of documents learn which of their anchors another document has, too.
2. For those, they learn the first document with the same anchor in the same
   surroundings. If it is an earlier one, the whole surroundings are repeated.
3. Where one anchor has several surroundings, the first document of each sends the
   suffixes around it, and each group of suffixes with SPAN bytes in common gets
   its smallest doc_id.

Names have 64 bits. A null text is treated like an empty one. Rows that repeat a
doc_id are no earlier documents to each other. Documents with a null id count as
the earliest. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import by_byte, document_blocks, packed, spread, unpacked

SPAN = 50
PIECE = 24
REACH = SPAN - PIECE
CHUNK_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).min
ANCHORS = "bucket int, block int, name binary, several binary"
ASKED = "bucket int, block int, name binary, place binary, doc binary, several binary"
ANSWER = "block int, step int, name binary, doc binary"
KEPT = "doc_id long, n_bytes long, span_starts array<int>, span_ends array<int>, kept binary"


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    x = (left ^ (right * np.uint64(0xC2B2AE3D27D4EB4F) + (right >> np.uint64(29)))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def mark(name: np.ndarray) -> np.ndarray:
    """Half of a name, enough where confusing two only costs a closer look."""
    return (name >> np.uint64(1)).astype(np.uint32)


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` over every `width` neighbouring values."""
    reach, done = values, 1
    while 2 * done <= width:
        reach, done = pick(reach[:-done], reach[done:]), 2 * done
    rest = width - done
    return pick(reach[: len(reach) - rest], reach[rest:]) if rest else reach


class Chunk:
    """Some documents laid end to end, with the names of their strings and their anchors."""

    def __init__(self, first: int, texts: list[bytes], ids: np.ndarray):
        self.first, self.texts = first, texts
        lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(texts) + bytes(2 * SPAN), np.uint8)
        names = {1: data.astype(np.uint64) + np.uint64(1)}
        for h in (1, 2, 4, 8, 16):
            names[2 * h] = mixed(names[h][:-h], names[h][h:])
        self.half = names[32]
        n = int(lengths.sum())
        owner = np.repeat(np.arange(len(texts)), lengths)
        end = (self.starts + lengths)[owner]
        whole = np.arange(n) + SPAN <= end
        piece = mixed(names[16][: n + REACH], names[16][8 : n + REACH + 8]) | np.uint64(1)
        self.least = np.where(whole, slide(piece, REACH + 1, np.minimum), np.uint64(0))
        most = slide(np.concatenate((np.zeros(REACH, np.uint64), self.least)), REACH + 1, np.maximum)
        self.at = np.flatnonzero(most == piece[:n])
        self.piece, owner = piece[self.at], owner[self.at]
        self.doc = ids[first + owner]
        # The surroundings: from the first to past the last string of SPAN bytes that holds the anchor.
        self.low = np.maximum(self.at - REACH, self.starts[owner])
        self.high = np.minimum(self.at + SPAN, end[self.at]) if n else self.at
        shape = ((self.at - self.low) * 256 + self.high - self.low).astype(np.uint64)
        around = mixed(self.half[self.low], self.half[np.minimum(self.low + 22, self.high - 32)])
        self.around = mixed(mixed(around, self.half[self.high - 32]), mixed(self.piece, shape))

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, name and document of the strings of SPAN bytes that the `chosen` anchors are the anchors of."""
        many = self.high[chosen] - SPAN - self.low[chosen] + 1
        offset = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
        at, anchor = np.repeat(self.low[chosen], many) + offset, np.repeat(chosen, many)
        own = self.least[at] == self.piece[anchor]
        at, where = np.unique(at[own], return_index=True)
        return at, mixed(self.half[at], self.half[at + SPAN - 32]), self.doc[anchor[own][where]]


def chunks(docs: pd.DataFrame) -> Iterator[Chunk]:
    ids = docs["doc_id"].fillna(NO_ID).to_numpy(np.int64)
    first, held, size = 0, [], 0
    for n, text in enumerate(docs["text"]):
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES or n == len(docs) - 1:
            yield Chunk(first, held, ids)
            first, held, size = n + 1, [], 0


def first_of_each(name: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names with their smallest document, where each is found first, and whether several documents have it."""
    order = np.lexsort((doc, name))
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = name[order[1:]] != name[order[:-1]]
    firsts, lasts = order[new[:-1]], order[new[1:]]
    return name[firsts], doc[firsts], firsts, (doc[firsts] != doc[lasts]).astype(np.uint8)


class Answers:
    """What the owners of names said in one step; names not asked for have no document."""

    def __init__(self, parts: pd.DataFrame, step: int):
        parts = parts[parts["step"] == step]
        self.index = pd.Index(unpacked(parts, "name", np.uint64))
        self.docs = np.append(unpacked(parts, "doc", np.int64), np.iinfo(np.int64).max)

    def __getitem__(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = self.index.get_indexer(names)
        return place >= 0, self.docs[place]


def digest_new_text(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and the SHA-256 of what is left."""
    return cut_repeated_text(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("span_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def cut_repeated_text(docs: DataFrame) -> DataFrame:
    """Per document: its number of bytes, where removed runs start and end, and the bytes ``kept``.

    A run may begin or end inside a character, so what is kept need not be valid UTF-8.
    """
    blocks, block = document_blocks(docs)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), block).groupBy("block")

    def ask(block: int, found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        """Ask for the first document of each name; entries are (name, document) and, where it decides the owner, a place."""
        if not found:
            return pd.DataFrame(columns=["bucket", "block", "name", "place", "doc", "several"])
        names, docs, *places = (np.concatenate(x) for x in zip(*found))
        name, doc, where, several = first_of_each(names, docs)
        place = places[0][where] if places else name
        rows = packed(block, spread(place, blocks), blocks, name=name, place=mark(place), doc=doc, several=several)
        return rows if places else rows.assign(place=b"")

    def ask_anchors(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        found = [(c.piece, c.doc) for c in chunks(own)]
        name, _, _, several = first_of_each(*(np.concatenate(x) for x in zip(*found)))
        return packed(key[0], spread(name, blocks), blocks, name=mark(name), several=several)

    def shared_anchors(parts: pd.DataFrame) -> pd.DataFrame:
        name = unpacked(parts, "name", np.uint32)
        _, place = np.unique(name, return_inverse=True)
        many = np.bincount(place, 1 + unpacked(parts, "several", np.uint8)) > 1
        rows, at = [], 0
        for block, text in zip(parts["block"], parts["name"]):
            own = slice(at, at + len(text) // 4)
            rows.append((block, by_byte(np.unique(name[own][many[place[own]]]))))
            at = own.stop
        return pd.DataFrame(rows, columns=["block", "name"])

    def ask_surroundings(key: tuple, own: pd.DataFrame, said: pd.DataFrame) -> pd.DataFrame:
        shared, found = pd.Index(np.unique(unpacked(said, "name", np.uint32))), []
        for c in chunks(own):
            some = shared.get_indexer(mark(c.piece)) >= 0
            found.append((c.around[some], c.doc[some], c.piece[some]))
        return ask(key[0], found)

    def first_documents(step: int):
        def answer(parts: pd.DataFrame) -> pd.DataFrame:
            name, doc = unpacked(parts, "name", np.uint64), unpacked(parts, "doc", np.int64)
            several = unpacked(parts, "several", np.uint8) > 0
            names, first, where, _ = first_of_each(name, doc)
            if step == 2:
                # An anchor with one kind of surroundings only needs no closer look: its first document is marked.
                anchors, place = np.unique(unpacked(parts, "place", np.uint32)[where], return_inverse=True)
                alone = np.bincount(place)[place] == 1
            rows, at = [], 0
            for block, text in zip(parts["block"], parts["name"]):
                own = slice(at, at + len(text) // 8)
                place = np.searchsorted(names, name[own])
                keep = several[own] | (first[place] < doc[own])
                if step == 2:
                    keep |= ~alone[place]
                rows.append((block, step, by_byte(name[own][keep]), by_byte(first[place][keep])))
                at = own.stop
            return pd.DataFrame(rows, columns=["block", "step", "name", "doc"])

        return answer

    def ask_strings(key: tuple, own: pd.DataFrame, said: pd.DataFrame) -> pd.DataFrame:
        surroundings, found = Answers(said, 2), []
        for c in chunks(own):
            known, first = surroundings[c.around]
            _, name, doc = c.strings(np.flatnonzero(known & (first == c.doc)))
            found.append((name, doc))
        return ask(key[0], found)

    def cut(_: tuple, own: pd.DataFrame, said: pd.DataFrame) -> pd.DataFrame:
        surroundings, strings, rows = Answers(said, 2), Answers(said, 3), []
        for c in chunks(own):
            size = sum(map(len, c.texts))
            change = np.zeros(size + 1, np.int64)
            known, first = surroundings[c.around]
            gone = known & (first < c.doc)
            np.add.at(change, c.low[gone], 1)
            np.add.at(change, c.high[gone], -1)
            at, name, doc = c.strings(np.flatnonzero(known & (first == c.doc)))
            known, first = strings[name]
            at = at[known & (first < doc)]
            np.add.at(change, at, 1)
            np.add.at(change, at + SPAN, -1)
            removed = np.cumsum(change[:-1]) > 0
            for text, start in zip(c.texts, c.starts.tolist()):
                out = removed[start : start + len(text)]
                edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).astype(np.int32)
                left = np.frombuffer(text, np.uint8)[~out].tobytes() if len(edges) else text
                rows.append((len(text), edges[::2], edges[1::2], left))
        out = pd.DataFrame(rows, columns=["n_bytes", "span_starts", "span_ends", "kept"])
        out.insert(0, "doc_id", own["doc_id"].astype("Int64").to_numpy())
        return out

    one = texts.applyInPandas(ask_anchors, ANCHORS).groupBy("bucket").applyInPandas(shared_anchors, "block int, name binary")
    two = texts.cogroup(one.groupBy("block")).applyInPandas(ask_surroundings, ASKED)
    two = two.groupBy("bucket").applyInPandas(first_documents(2), ANSWER)
    three = texts.cogroup(two.groupBy("block")).applyInPandas(ask_strings, ASKED)
    three = three.groupBy("bucket").applyInPandas(first_documents(3), ANSWER)
    return texts.cogroup(two.union(three).groupBy("block")).applyInPandas(cut, KEPT)
