"""Mining phrases whose words come together more often than their parts suggest.

Phrases of 2 to ``LONGEST`` words are counted within pieces of text between
punctuation marks, for every language apart. Few of all the word pairs of a corpus are
frequent, and a frequent phrase has only frequent pairs in it, so counting has two
steps:

1. Each block of documents counts its words and pairs in a HAT-trie: a shallow trie
   over the id of the first word with containers of counted keys below it. A container
   that grows large bursts into smaller ones along the next bits of the id. When the
   trie is full, its largest subtrees are spilled as sorted runs. The runs of all
   blocks meet by prefix, where their counts are added up.
2. Every block learns which of its keys are frequent and counts the phrases made of
   these by their text. These exact counts also travel as sorted runs and are added up by prefix.

Keys are hashes; one that is taken for frequent by mistake only costs time. A phrase is
scored by its weakest cut: ``SCALE * f(phrase) / (f(left) + f(right))``, rounded down.
A phrase that mostly occurs inside one longer frequent phrase is left out.

Only A-Z are lower-cased. A null text has no words; a null language counts as ``und``.
Repeated rows and ids count as often as they occur. Only ``lang``, ``text`` and
``doc_id`` are read. Memory follows a block of documents, or one document where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.blocks import by_byte, document_blocks, from_bytes, packed, spread, unpacked
from tillroll.llm.word_names import Namer, Words, chunked, stirred
from tillroll.sources.workspace import materialize

LONGEST = 4
LEAST_COUNT = 30
SCALE = 2_000_000
INSIDE_PERCENT = 80
BREAKS = b".,;:!?\n\v\f\r"
SPACE = b" \t"

ID_BITS = 24
LEVEL_BITS = 4
CONTAINER_KEYS = 1 << 16
TRIE_KEYS = 1 << 22
NONE = np.empty(0, np.uint64)


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


class Subtree:
    """Counted keys that share leading bits: one container, or the subtrees it has burst into."""

    def __init__(self, shift: int = 64, keys: np.ndarray = NONE, counts: np.ndarray = NONE):
        self.shift, self.keys, self.counts = shift, keys, counts
        self.waiting: list[np.ndarray] = []
        self.size = len(keys)
        self.children: list[Subtree] = []

    def cuts(self, keys: np.ndarray) -> list[int]:
        """Where sorted keys pass from one child to the next."""
        bits = (keys >> np.uint64(self.shift - LEVEL_BITS)) & np.uint64((1 << LEVEL_BITS) - 1)
        return np.searchsorted(bits, np.arange((1 << LEVEL_BITS) + 1)).tolist()

    def add(self, keys: np.ndarray) -> None:
        """Count sorted `keys`, which may repeat."""
        if self.children:
            cuts = self.cuts(keys)
            for child, low, high in zip(self.children, cuts, cuts[1:]):
                if low < high:
                    child.add(keys[low:high])
            self.size = sum(child.size for child in self.children)
            return
        self.waiting.append(keys)
        self.size += len(keys)
        if self.size > 2 * max(len(self.keys), CONTAINER_KEYS // 4):
            self.settle()

    def settle(self) -> None:
        """Count the waiting keys; burst when there are too many for one container."""
        new = np.concatenate([self.keys, *self.waiting])
        ones = np.ones(len(new) - len(self.keys), np.uint64)
        self.keys, self.counts = added_up(new, np.concatenate([self.counts, ones]))
        self.waiting, self.size = [], len(self.keys)
        if self.size > CONTAINER_KEYS and self.shift > 64 - ID_BITS:
            cuts, below = self.cuts(self.keys), self.shift - LEVEL_BITS
            parts = [slice(low, high) for low, high in zip(cuts, cuts[1:])]
            self.children = [Subtree(below, self.keys[p], self.counts[p]) for p in parts]
            self.keys = self.counts = NONE

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in ascending order with their counts."""
        if self.waiting:
            self.settle()
        parts = [child.run() for child in self.children] or [(self.keys, self.counts)]
        return np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts])


class PhraseTrie:
    """Counts keys in bounded memory: `spill` takes a sorted run whenever the trie holds over `limit` keys."""

    def __init__(self, spill, limit: int = TRIE_KEYS):
        self.spill, self.limit, self.root = spill, limit, Subtree()

    def add(self, keys: np.ndarray) -> None:
        self.root.add(np.sort(keys))
        while self.root.size > self.limit:
            above = self.root
            largest = max(range(len(above.children)), key=lambda n: above.children[n].size, default=None)
            if largest is None:
                self.spill(*above.run())
                self.root = Subtree()
                return
            self.spill(*above.children[largest].run())
            above.children[largest] = Subtree(above.shift - LEVEL_BITS)
            above.size = sum(child.size for child in above.children)

    def close(self) -> None:
        self.spill(*self.root.run())


class Pieces:
    """The words of some texts of one language, their keys and those of pairs within a piece."""

    def __init__(self, texts: list[bytes], lang: str, namer: Namer):
        self.words = Words(texts, SPACE + BREAKS, lower=True)
        is_break = np.zeros(256, bool)
        is_break[list(BREAKS)] = True
        piece = np.cumsum(is_break[self.words.data])[self.words.starts]
        self.names = stirred(namer.name_words(self.words) ^ np.uint64(crc32(lang.encode())))
        self.joined = piece[1:] == piece[:-1]
        first = self.names & np.uint64(((1 << ID_BITS) - 1) << (64 - ID_BITS))
        self.pairs = first[:-1] | (namer.name_runs(self.names, 2) >> np.uint64(ID_BITS))

    def phrases(self, frequent: pd.Index, owners: int) -> Iterator[tuple[int, bytes, int]]:
        """The phrases made of frequent words and pairs, each with the owner of its prefix and its count in these texts."""
        data = self.words.data.tobytes()
        pairs = self.joined & (frequent.get_indexer(self.pairs) >= 0)
        starts, ends = self.words.starts, self.words.ends
        letters = np.concatenate(([0], np.cumsum(ends - starts)))
        name, chosen = self.names, frequent.get_indexer(self.names) >= 0
        for width in range(1, LONGEST + 1):
            at = np.flatnonzero(chosen)
            _, first, counts = np.unique(name[at], return_index=True, return_counts=True)
            at = at[first]
            low, high = starts[at], ends[at + width - 1]
            owner = spread(prefix(self.pairs[at] if width > 1 else self.names[at]), owners)
            plain = high - low == letters[at + width] - letters[at] + width - 1
            plain &= ~(np.zeros(len(at), bool) if width == 1 else self.tabs(low, high))
            for b, e, n, o, is_plain in zip(*(x.tolist() for x in (low, high, counts, owner, plain))):
                yield o, data[b:e] if is_plain else b" ".join(data[b:e].split()), n
            name = stirred(name[:-1] * np.uint64(3) ^ self.names[width:])
            chosen = pairs if width == 1 else chosen[:-1] & pairs[width - 1 :]

    def tabs(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether a tab lies between two bytes."""
        before = np.concatenate(([0], np.cumsum(self.words.data == 9)))
        return before[high] > before[low]


def prefix(keys: np.ndarray) -> np.ndarray:
    """What keys are dealt out by: the first word's id and a little of the rest, as one word may begin many phrases."""
    return keys >> np.uint64(64 - ID_BITS - LEVEL_BITS)


def merge_phrases(key: tuple, parts: pd.DataFrame, least: int) -> pd.DataFrame:
    """Add up the runs of one language and prefix; what occurs less than `least` times goes."""
    total: dict[bytes, int] = {}
    for phrases, counts in zip(parts["phrases"], parts["counts"]):
        for phrase, n in zip(phrases.split(b"\n"), from_bytes(counts, np.int64).tolist()):
            total[phrase] = total.get(phrase, 0) + n
    rows = [(key[0], phrase.decode(), n) for phrase, n in total.items() if n >= least or not phrase]
    return pd.DataFrame(rows, columns=["lang", "phrase", "f"])


def frequent_keys(parts: pd.DataFrame, least: int) -> pd.DataFrame:
    """Merge the runs of one prefix; for each block, its keys that are frequent in all blocks together."""
    keys, counts = unpacked(parts, "keys", np.uint64), unpacked(parts, "counts", np.uint32)
    merged, total = added_up(keys, counts.astype(np.uint64))
    frequent = merged[total >= least]
    rows, at = [], 0
    for block, text in zip(parts["block"], parts["keys"]):
        own = keys[at : at + len(text) // 8]
        at += len(own)
        rows.append((block, by_byte(own[np.isin(own, frequent)])))
    return pd.DataFrame(rows, columns=["block", "keys"])


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, f) of all words and phrases found at least `least` times.

    The empty phrase occurs at every word, so its count is the number of words.
    """
    blocks, block = document_blocks(docs)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts = docs.select(F.col("text").cast("string"), lang, block).groupBy("block")

    def pieces(own: pd.DataFrame) -> Iterator[tuple[str, Pieces]]:
        namer = Namer()
        for lang, some in own.groupby("lang")["text"]:
            for _, held in chunked(some):
                yield lang, Pieces(held, lang, namer)

    def runs(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        spilled = [pd.DataFrame(columns=["bucket", "block", "keys", "counts"])]

        def spill(keys: np.ndarray, counts: np.ndarray) -> None:
            spilled.append(packed(key[0], spread(prefix(keys), blocks), blocks, keys=keys, counts=counts.astype(np.uint32)))

        trie = PhraseTrie(spill)
        for _, found in pieces(own):
            trie.add(np.concatenate([found.names, found.pairs[found.joined]]))
        trie.close()
        return pd.concat(spilled)

    def phrases(_: tuple, own: pd.DataFrame, said: pd.DataFrame) -> pd.DataFrame:
        frequent = pd.Index(np.unique(unpacked(said, "keys", np.uint64)))
        counts: dict[tuple[str, int], dict[bytes, int]] = {}
        for lang, found in pieces(own):
            held = [counts.setdefault((lang, n), {}) for n in range(blocks)]
            held[0][b""] = held[0].get(b"", 0) + len(found.names)
            for owner, phrase, n in found.phrases(frequent, blocks):
                held[owner][phrase] = held[owner].get(phrase, 0) + n
        rows = []
        for (lang, owner), held in counts.items():
            if held:
                run = sorted(held)
                rows.append((lang, owner, b"\n".join(run), by_byte(np.array([held[p] for p in run]))))
        return pd.DataFrame(rows, columns=["lang", "bucket", "phrases", "counts"])

    found = texts.applyInPandas(runs, "bucket int, block int, keys binary, counts binary").groupBy("bucket")
    found = found.applyInPandas(lambda parts: frequent_keys(parts, least), "block int, keys binary")
    counted = texts.cogroup(found.groupBy("block")).applyInPandas(phrases, "lang string, bucket int, phrases binary, counts binary")
    merge = lambda key, parts: merge_phrases(key, parts, least)
    return counted.groupBy("lang", "bucket").applyInPandas(merge, "lang string, phrase string, f long")


def score_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of `count_phrases`, without those inside a longer one."""
    words = F.split("phrase", " ")
    found = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("f").alias("a"), words.alias("w"))
    cut = found.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k"))
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    cut = cut.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
                     part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCALE} DIV (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    places = "flatten(transform(sequence(2, size(w) - 1), n -> transform(sequence(1, size(w) - n + 1), i -> array_join(slice(w, i, n), ' '))))"
    inner = found.where("size(w) > 2").select("lang", F.col("a").alias("_longer"), F.explode(F.expr(places)).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    inside = F.col("_longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * INSIDE_PERCENT
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The `top` best phrases of each language with their counts, the language's words ``n`` and their score."""
    counts = materialize(count_phrases(docs, least))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
