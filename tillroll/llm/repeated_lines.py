"""Deleting repeated runs of lines, the first copy excepted.

A document is a sequence of lines with words. Only lines that stand in two places or
more can lie in a repeated run, so lines are grouped first. What is left of a document are
stretches of such lines, and by prefix doubling the run of 2h lines at a place is named
from the names of its two halves. Positions with equal names are an interval of the
sequences' suffix array whose common prefix is at least that long; the first position in
reading order (smallest doc_id, then text hash, then line) is the copy to keep.

Runs of every power-of-two length are looked for. Those that continue each other in the
same earlier text are joined, so a copied passage is found as a whole, with the place it was
copied from; a passage whose parts first stand in different texts is given in those parts.

Every repeated run counts, be it a single line. Where short runs that may repeat by
chance are to be spared, ``min_words`` is the least number of words that a run must hold
in all. Every line of a longer run lies in a shortest run of that many words that begins
or ends within it, so one or two more names per line find all of them, whatever the run's
length. Names have 128 bits.

Lines without words are not compared; they go when the lines before and after them
go. A null text stays null. Documents whose text is not touched keep it as it is. Rows that
repeat a doc_id and its text share their positions, so a repeated row is no later
copy of itself; different texts with one doc_id, or with none, are told apart by
their hash. Extra columns pass through; ``n_lines``, ``n_removed_lines`` and ``copied_runs`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise
from struct import pack, unpack

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import keeps_columns
from tillroll.sources.workspace import materialize

MIN_WORDS = 1
BATCH_ROWS = 50_000
# A name as two columns.
NAME = ">qq"


def run_names(names: list[bytes], words: np.ndarray, min_words: int) -> Iterator[tuple[bytes, int, int]]:
    """(name, first line, last line) of runs of `min_words` words or more in a stretch of named lines.

    These are all runs of a power-of-two length, and the shortest runs from and up to each line.
    """
    before = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    ends = np.searchsorted(before, before[:-1] + min_words)
    starts = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    shortest = {(i, int(e)) for i, e in enumerate(ends) if e <= len(names)}
    shortest |= {(int(b), i + 1) for i, b in enumerate(starts) if b >= 0}
    size = 1
    while names:
        long_enough = np.flatnonzero(before[size:] - before[:-size] >= min_words).tolist()
        runs = {(b, b + size) for b in long_enough} | {(b, e) for b, e in shortest if size <= e - b < 2 * size}
        for b, e in sorted(runs):
            yield xxhash.xxh3_128_digest(names[b] + names[e - size] + (e - b).to_bytes(8, "big")), b, e - 1
        names = [xxhash.xxh3_128_digest(a + b) for a, b in zip(names, names[size:])]
        size *= 2


def in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """`rows` as data frames of at most BATCH_ROWS rows; the first column may hold nulls."""
    columns = [column.split() for column in schema.split(", ")]
    kinds = {name: {"long": "int64", "int": "int32"}[kind] for name, kind in columns} | {columns[0][0]: "Int64"}
    while some := list(islice(rows, BATCH_ROWS)):
        yield pd.DataFrame(some, columns=list(kinds)).astype(kinds)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines with words that stand in two places or more: doc_id, hash of the text, name, place and number of words.

    Places count the lines with words of a text from 0.
    """
    schema = "doc_id long, hash long, k1 long, k2 long, place int, words int"

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["hash"], batch["text"]):
                worded = [(line, n) for line in (text or "").encode().split(b"\n") if (n := len(line.split()))]
                for place, (line, n) in enumerate(worded):
                    yield doc_id, text_hash, *unpack(NAME, xxhash.xxh3_128_digest(line)), place, n

    chosen = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("hash"), "text")
    named = chosen.mapInPandas(lambda batches: in_batches(lines(batches), schema), schema)
    named = materialize(named.repartition("doc_id", "hash", "place"))
    common = named.groupBy("k1", "k2").agg(F.count("*").alias("_n")).where("_n > 1")
    return named.join(common, ["k1", "k2"], "left_semi")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that repeat an earlier one: doc_id, hash of the text, first and last place, and ``source``.

    The source is the place of the first copy: doc_id, hash and first.
    """
    schema = "doc_id long, hash long, k1 long, k2 long, first int, last int"

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text_hash, places, words, k1, k2 in batch.itertuples(index=False):
                names = [pack(NAME, *name) for name in zip(k1, k2)]
                cuts = [0, *(np.flatnonzero(np.diff(places) > 1) + 1).tolist(), len(places)]
                for begin, end in pairwise(cuts):
                    for name, b, e in run_names(names[begin:end], words[begin:end], min_words):
                        yield doc_id, text_hash, *unpack(NAME, name), places[begin] + b, places[begin] + e

    line = F.struct("place", "words", "k1", "k2")
    texts = repeated_lines(docs).groupBy("doc_id", "hash").agg(F.sort_array(F.collect_set(line)).alias("line"))
    texts = texts.select("doc_id", "hash", "line.place", "line.words", "line.k1", "line.k2")
    named = materialize(texts.mapInPandas(lambda batches: in_batches(runs(batches), schema), schema))
    place = F.struct("doc_id", "hash", "first")
    kept = named.groupBy("k1", "k2").agg(F.min(place).alias("source"), F.count("*").alias("_n"))
    later = named.join(kept.where("_n > 1"), ["k1", "k2"]).where(place > F.col("source"))
    return later.select("doc_id", "hash", "first", "last", "source")


def copied_passages(later: DataFrame) -> DataFrame:
    """Per text with later copies: ``_doc``, ``_hash``, and ``_runs`` with the first and last place of each passage,
    the doc_id it was copied from and the first place there."""
    text = ["doc_id", "hash"]
    same = [*text, "from_doc_id", "from_hash", "shift"]
    source = {"from_doc_id": F.col("source.doc_id"), "from_hash": F.col("source.hash")}
    later = later.repartition(*text).withColumns(source | {"shift": F.col("first") - F.col("source.first")})
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    in_source = Window.partitionBy(*same).orderBy("first", "last")
    apart = F.coalesce(F.col("first") > F.max("last").over(earlier(in_source)) + 1, F.lit(False))
    joined = later.withColumn("apart", apart.cast("int"))
    joined = joined.withColumn("number", F.sum("apart").over(in_source.rowsBetween(Window.unboundedPreceding, 0)))
    joined = joined.groupBy(*same, "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # A run inside another one adds nothing.
    in_text = Window.partitionBy(*text).orderBy("first", F.desc("last"), "from_doc_id", "from_hash", "shift")
    whole = joined.withColumn("reach", F.max("last").over(earlier(in_text))).where("reach IS NULL OR last > reach")
    run = F.struct("first", "last", "from_doc_id", (F.col("first") - F.col("shift")).alias("from_first"))
    whole = whole.groupBy(F.col("doc_id").alias("_doc"), F.col("hash").alias("_hash"))
    return whole.agg(F.sort_array(F.collect_list(run)).alias("_runs"))


def cut_lines(text: str, first: np.ndarray, last: np.ndarray) -> tuple[str, int]:
    """`text` without the runs given by their first and last places, and the number of lines removed."""
    lines = text.split("\n")
    worded = np.flatnonzero([bool(line.encode().split()) for line in lines])
    change = np.zeros(len(worded) + 1, np.int64)
    np.add.at(change, np.asarray(first), 1)
    np.add.at(change, np.asarray(last) + 1, -1)
    copied = np.cumsum(change)[:-1] > 0
    gone = np.zeros(len(lines), bool)
    gone[worded[copied]] = True
    for before, after in pairwise(worded):
        if gone[before] and gone[after]:
            gone[before:after] = True
    return "\n".join([x for x, g in zip(lines, gone) if not g]), int(gone.sum())


@keeps_columns
def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with later copies cut out of ``text``, the numbers of lines before and of lines removed, and
    ``copied_runs``: first and last place of each copied passage, the doc_id it comes from and its first place there.

    Places count the lines with words of the uncut text from 0.
    """

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        documents = zip(texts, firsts, lasts)
        rows = [(text, 0) if text is None or first is None else cut_lines(text, first, last) for text, first, last in documents]
        return pd.DataFrame(rows, columns=["text", "removed"])

    passages = copied_passages(later_copies(docs, min_words))
    same = docs["doc_id"].eqNullSafe(passages["_doc"]) & (F.xxhash64(docs["text"]) == passages["_hash"])
    joined = docs.join(passages, same, "left")
    joined = joined.withColumn("n_lines", F.size(F.split("text", "\n", -1)))
    # Spark would otherwise run the function once for each field that is read from its result.
    joined = joined.withColumn("_cut", cut.asNondeterministic()("text", "_runs.first", "_runs.last"))
    runs = F.coalesce("_runs", F.array().cast(passages.schema["_runs"].dataType))
    return joined.withColumns(
        {"text": F.col("_cut.text"), "n_removed_lines": F.col("_cut.removed"), "copied_runs": runs}
    ).drop("_cut", "_doc", "_hash", "_runs")


def keep_new_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with their own columns, repeated lines cut; documents of which nothing is left go."""
    cut = drop_repeated_lines(docs, min_words)
    nothing_left = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(~F.coalesce(nothing_left, F.lit(False))).select(*docs.columns)
