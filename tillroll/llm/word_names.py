"""The words of many texts at once, each with a 64-bit name made from its bytes.

Texts are laid end to end, so whole arrays are worked on instead of single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

CHUNK_BYTES = 1 << 20
WORD_STEP, RUN_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared ... modulo 2^64."""
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def stirred(x: np.ndarray) -> np.ndarray:
    """`x` with every bit depending on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) ^ (x >> np.uint64(32))


class Sums:
    """Names of any stretch of an array: its values times the powers of `base`, added up modulo 2^64."""

    def __init__(self, base: int):
        self.base, self.back = base, pow(base, -1, 1 << 64)
        self.forth, self.inverse = powers(base, 0), powers(self.back, 0)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.forth) <= len(values):
            self.forth, self.inverse = powers(self.base, 2 * len(values)), powers(self.back, 2 * len(values))
        before = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.forth[: len(values)], out=before[1:])
        return stirred((before[ends] - before[starts]) * self.inverse[starts])


class Namer:
    """Names for words and for runs of words; another `seed` gives independent ones."""

    def __init__(self, seed: int = 1):
        self.byte_values = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.words, self.runs = Sums(WORD_STEP), Sums(RUN_STEP)

    def name_words(self, found: Words) -> np.ndarray:
        return self.words(self.byte_values[found.data], found.starts, found.ends)

    def name_runs(self, names: np.ndarray, width: int) -> np.ndarray:
        """The name of the `width` words from each word on; the last words have none."""
        first = np.arange(max(len(names) - width + 1, 0))
        return self.runs(names, first, first + width)


class Words:
    """Where the words of some texts start and end, and the number of the text that holds each.

    Bytes below 128 that `gaps` holds separate words. Texts must not be joined
    into one word, so a line feed has to be a gap.
    """

    def __init__(self, texts: list[bytes], gaps: bytes, lower: bool = False):
        joined = b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        is_gap = np.zeros(256, bool)
        is_gap[list(gaps)] = True
        gap = is_gap[self.data]
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = np.array([len(t) + 1 for t in texts], np.int64)
        self.text_ends = np.cumsum(lengths)
        self.text = np.searchsorted(self.text_ends, self.starts, side="right")


def chunked(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in lists of about CHUNK_BYTES, each with the place of its first text; null is empty."""
    first, held, size = 0, [], 0
    for n, text in enumerate(texts):
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield first, held
            first, held, size = n + 1, [], 0
    if held:
        yield first, held
