"""Encoding texts word by word, with each distinct word encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordCodes(dict):
    """What a word is encoded to; beyond `limit` words, only those asked for last are kept.

    The bound only limits memory: a dropped word is encoded again when it comes back.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 500_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, words: set[str]) -> None:
        """Encode those of `words` that are not yet known."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > self.limit:
            kept = {word: self[word] for word in words if word in self}
            self.clear()
            self.update(kept)
        self.update(zip(new, self.encode(new)))
