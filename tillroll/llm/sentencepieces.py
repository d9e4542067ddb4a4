"""Exact SentencePiece BPE encoding by backtracking, and its decoding.

Merge-type BPE joins the best-scored adjacent pair again and again. The same
result is found left to right: take the longest piece that starts here, check
that it can stand beside the piece before it, and otherwise take a shorter one
or go back. Two pieces can stand side by side when merging their joined text
anew gives the same two pieces, which the order of merges within each tells. Positions from which no way leads on are marked
in a bitfield and never tried again, so a text takes time in proportion to its
length. An Aho-Corasick automaton finds all pieces of a word in one pass.

No piece holds a space after another character, so words are encoded on their
own and each distinct word only once while it is held in memory.

A null text is encoded like an empty one, to no ids. Repeated rows are encoded
one by one. Only the named columns are read, so others may have any name.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillroll.llm.words import WordCodes

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceEncoder:
    """Encodes and decodes with the pieces, scores and byte pieces of a SentencePiece BPE model."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.byte_ids = {int(self.pieces[i][1:-1], 16): i for i in range(len(self.pieces)) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special(i) and i not in self.byte_of}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that reach over a space")
        self.spoken = [p.replace(SPACE, " ") for p in self.pieces]
        self.stands_beside = lru_cache(maxsize=300_000)(self._stands_beside)
        self.edges = lru_cache(maxsize=50_000)(self._edges)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()

    def merge(self, text: str, steps: list | None = None) -> list[str]:
        """`text` merged pair by pair, best score first and leftmost among equals.

        Each merge adds its score and the first and last part after it to `steps`.
        """
        parts = list(text)
        while len(parts) > 1:
            scored = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = max((x for x in scored if x[0] is not None), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if steps is not None:
                steps.append((best[0], parts[0], parts[-1]))
        return parts

    def _edges(self, piece: str) -> list[tuple[float, str, str]]:
        steps: list[tuple[float, str, str]] = []
        self.merge(piece, steps)
        return [*steps, (-inf, piece, piece)]

    def _stands_beside(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` never joins a part of `left` with one of `right`.

        Merges within either piece come in the same order as when it stands alone.
        """
        lefts, rights = self.edges(left), self.edges(right)
        i = j = 0
        last, first = left[-1], right[0]
        while True:
            across = self.scores.get(last + first, -inf)
            in_left, in_right = lefts[i][0], rights[j][0]
            if across > in_left and across >= in_right:
                return False
            if in_left == in_right == -inf:
                return True
            if in_left >= in_right:
                last, i = lefts[i][2], i + 1
            else:
                first, j = rights[j][1], j + 1

    def split(self, text: str) -> list[str]:
        """The pieces of `text`; a character without a piece stands for itself."""
        ends = [[i + 1] for i in range(len(text))]
        for end, length in self.automaton.iter(text):
            if length > 1:
                ends[end - length + 1].append(end + 1)
        found: list[str] = []
        starts: list[int] = []
        stands_beside, left, failed, at = self.stands_beside, "", 0, 0
        while at < len(text):
            open_ends = ends[at]
            while open_ends:
                end = open_ends.pop()
                piece = text[at:end]
                if not (failed and failed >> end & 1) and (not left or stands_beside(left, piece)):
                    found.append(piece)
                    starts.append(at)
                    left, at = piece, end
                    break
            else:
                failed |= 1 << at
                found.pop()
                at = starts.pop()
                left = found[-1] if found else ""
        return found

    def encode_word(self, word: str) -> list[int]:
        pieces = self.split(word)
        try:
            return [self.ids[piece] for piece in pieces]
        except KeyError:
            known = lambda p: [self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()]
            return [i for piece in pieces for i in known(piece)]

    @staticmethod
    def words(text: str) -> list[str]:
        """`text` with its leading space mark, cut before each run of spaces."""
        if not text.startswith(" ") and "  " not in text and SPACE not in text:
            return (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        return CHUNK.findall(SPACE + text.replace(" ", SPACE))

    def encode(self, text: str | None) -> list[int]:
        return [i for word in self.words(text) for i in self.encode_word(word)] if text else []

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`: byte pieces are joined to characters and the leading space mark goes."""
        return self.decode_word(ids).removeprefix(" ")

    def decode_word(self, ids: list[int]) -> str:
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.spoken[i] for i in ids])
        data = [bytes([self.byte_of[i]]) if i in self.byte_of else self.spoken[i].encode() for i in ids]
        return b"".join(data).decode("utf-8", "replace")


@cache
def shared_codes(model_file: str) -> tuple[PieceEncoder, WordCodes]:
    """The encoder and its known words, kept by a Python worker from one task to the next."""
    encoder = PieceEncoder(model_file)

    def coded(words: list[str]) -> Iterator[tuple[bytes, str]]:
        for word in words:
            ids = encoder.encode_word(word)
            yield array("i", ids).tobytes(), encoder.decode_word(ids)

    return encoder, WordCodes(coded)


def encode_documents(docs: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every document, its ``ids`` and the text ``decoded`` from them."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, codes = shared_codes(model_file)
        for batch in batches:
            ids, decoded = [], []
            for text in batch.column(len(keep)).to_pylist():
                words = encoder.words(text) if text else []
                codes.learn(set(words))
                coded, spoken = zip(*map(codes.__getitem__, words)) if words else ((), ())
                ids.append(b"".join(coded))
                decoded.append("".join(spoken).removeprefix(" "))
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
            columns = [*batch.columns[: len(keep)], lists, pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "ids", "decoded"])

    kept = docs.select(*keep)
    schema = StructType([*kept.schema.fields]).add("ids", ArrayType(IntegerType())).add("decoded", "string")
    return docs.select(*keep, F.col("text").cast("string").alias("_text")).mapInArrow(encoded, schema)


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of its ids and of its decoded text."""
    return encode_documents(docs, model_file).select(
        F.col("doc_id").cast("long"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
