"""Rule-based document filter: a threshold table compiled into one projection.

Every measure is a built-in Spark expression over the whole text, so the filter
is one scan without shuffles or user functions. A document is judged by two
fixed base rules (too short; too much repeated text) and by ``THRESHOLDS``, one
lower and upper bound per measured ratio.

Null and empty texts have no words and fail the base rules. Repeated rows are
judged one by one. Extra columns pass through unless they carry the name of a
measure, in which case the measure replaces them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import keeps_columns

WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from have in is it not of on or that the this to was with you "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au aux avec dans de des du elle en est et la le les par pas pour que qui sur un une "
    "al como con del el ella es los las más no para por se su una y"
).split()
STOP_FORMS = sorted({form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())})


@dataclass(frozen=True)
class Threshold:
    """Bounds of one measured ratio; None leaves that side open."""

    measure: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value, ok = F.col(self.measure), F.lit(True)
        if self.least is not None:
            ok = ok & (value >= self.least)
        if self.most is not None:
            ok = ok & (value <= self.most)
        return ok


THRESHOLDS = (
    Threshold("mean_word_chars", 2.0, 12.0),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.05),
    Threshold("dup_line_ratio", most=0.3),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` computed once however often `body` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def repeated_window_words(w: Column) -> Column:
    """How many words of the array `w` lie in a five-word window that it holds at least twice.

    Windows are compared by their 64-bit hashes. They are sorted to find the
    repeated ones only when some hash occurs twice, which few texts need.
    """

    def covered(starts: Column) -> Column:
        step = lambda x, k: F.least(F.coalesce(F.get(starts, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)).cast("long")
        return F.aggregate(F.transform(starts, step), F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated_starts(s: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        found = F.filter(s, lambda x, j: F.when(j > 0, same(x, j - 1)).otherwise(False) | same(x, j + 1))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, F.lit(0).cast("long")).otherwise(bind(bind(placed, repeated_starts), covered))

    hashes = F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
    return F.when(F.size(w) >= WINDOW, bind(hashes, count)).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """Struct of every count the rules need; the text is split into words once."""

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(STOP_FORMS))).cast("long").alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    text = F.coalesce(text, F.lit(""))
    full_lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return F.struct(
        bind(word_array(text), of_words).alias("words"),
        bind(full_lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    )


@keeps_columns
def apply_quality_rules(docs: DataFrame, thresholds: Iterable[Threshold] = THRESHOLDS) -> DataFrame:
    """`docs` with every measure, ``base_failed`` and the verdict ``kept``."""
    measured = docs.withColumn("_m", measures(F.col("text")))
    n = F.greatest(F.col("n_words"), F.lit(1))
    measured = measured.withColumns(
        {
            "n_words": F.col("_m.words.n_words"),
            "word_chars": F.col("_m.words.word_chars"),
            "n_symbols": F.col("_m.n_symbols"),
            "n_dup_lines": F.col("_m.lines.n_dup_lines"),
            "n_repeat_words": F.col("_m.words.n_repeat_words"),
        }
    ).withColumns(
        {
            "mean_word_chars": F.col("word_chars") / n,
            "symbol_ratio": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "stop_word_ratio": F.col("_m.words.n_stop_words") / n,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("_m.lines.n_lines"), F.lit(1)),
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        }
    )
    verdict = ~F.col("base_failed")
    for threshold in thresholds:
        verdict = verdict & threshold.holds()
    return measured.withColumn("kept", verdict).drop("_m")


def keep_good_documents(docs: DataFrame, thresholds: Iterable[Threshold] = THRESHOLDS) -> DataFrame:
    """The rows of `docs` that pass every rule, with their own columns only."""
    judged = apply_quality_rules(docs.select(F.struct(*docs.columns).alias("_row"), "text"), thresholds)
    return judged.where("kept").select("_row.*")
