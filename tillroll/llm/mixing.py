"""Mixing sources to target weights along a training curriculum.

Each source gets a share of all words by its weight. A source is never read more
than ``MAX_EPOCHS`` times: what it cannot fill is shared again among the others
by their weights. Within a source, documents follow one another in a fixed
pseudo-random order, as often as the target asks for, and each copy is placed in
training where the source's time-varying weight, integrated from the start of
training, has called for that many words.

Only built-in DataFrame functions are used. Running word counts are taken within
hash buckets of a source, so a source that holds most of the rows spreads over
many tasks. The same input gives the same mix.

Null texts have size 0 and null sources form one source, ordered last. Copies of
documents without words take no words. Repeated rows are mixed one by one. An
empty table gives an empty mix. Column names of the mix replace equal names of
the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import keeps_columns
from tillroll.llm.quality_rules import word_array
from tillroll.sources.workspace import materialize

MAX_EPOCHS = 3
BUCKETS = 1024
SLOTS = 4096
WEIGHTS = (1.0, 2.0, 3.0)

# Relative weight of a source at the start, middle and end of training, by its
# place in the repeating weights: light sources early, heavy sources late.
SCHEDULES = (
    ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)),
    ((0.0, 1.0), (0.5, 1.0), (1.0, 1.0)),
    ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)),
)


def schedule_segments(knots: Sequence[tuple[float, float]]) -> Column:
    """The pieces of a piecewise linear schedule with the share of demand before each, scaled to 1 in all."""
    area = [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(knots, knots[1:])]
    total, before, pieces = sum(area), 0.0, []
    for (t0, w0), (t1, w1), part in zip(knots, knots[1:], area):
        values = {"t0": t0, "w0": w0 / total, "slope": (w1 - w0) / (t1 - t0) / total, "before": before}
        pieces.append(F.struct(*[F.lit(float(v)).alias(k) for k, v in values.items()]))
        before += part / total
    return F.array(*pieces)


def training_time(demand: Column, segments: Column) -> Column:
    """When (0 to 1) a schedule's integral reaches `demand` (0 to 1)."""
    piece = F.element_at(F.filter(segments, lambda s: s["before"] <= demand), -1)
    rest = demand - piece["before"]
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return F.when(rest <= 0, piece["t0"]).otherwise(F.least(piece["t0"] + 2 * rest / (piece["w0"] + root), F.lit(1.0)))


def source_targets(sized: DataFrame, weights: Sequence[float], schedules: Sequence) -> DataFrame:
    """One row per source: its size, its target and its schedule.

    Sources are ranked by how soon their limit binds, size / weight. The common
    level of words per unit of weight is the first one that the next source in
    that order can still fill.
    """
    pick = lambda values, n: F.element_at(F.array(*values), (n % len(values) + 1).cast("int"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("_place", place).withColumns(
        {
            "_weight": pick([F.lit(float(w)) for w in weights], F.col("_place")),
            "_segments": pick([schedule_segments(s) for s in schedules], F.col("_place")),
            "_limit": F.col("source_size") * float(MAX_EPOCHS),
        }
    )
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("_level", (F.sum("source_size").over(everything) - before) / weight_left)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    sources = sources.withColumn("_level", F.first(fits, ignorenulls=True).over(everything))
    return sources.withColumn("target", F.least(F.col("_limit"), F.col("_level") * F.col("_weight"))).select(
        "source", "source_size", "target", "_segments"
    )


@keeps_columns
def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence = SCHEDULES) -> DataFrame:
    """`docs` with size, source_size, target, taken, copies and the training ``positions`` of the copies."""
    others = docs.drop("source_size", "target", "taken", "copies", "positions")
    return plan_sized(others.withColumn("size", word_count()), weights, schedules)


def word_count() -> Column:
    return F.size(word_array(F.col("text"))).cast("long")


def plan_sized(sized: DataFrame, weights: Sequence[float], schedules: Sequence) -> DataFrame:
    """`plan_mix` of documents whose words are counted in ``size``."""
    sources = source_targets(sized, weights, schedules).withColumnRenamed("source", "_source")
    order = F.xxhash64("doc_id", F.lit("mix"))
    placed = sized.withColumns({"_order": order, "_bucket": F.pmod(order, F.lit(BUCKETS))})

    buckets = placed.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col("source").alias("_source"),
        F.col("_bucket").alias("_in"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"),
    )
    sources = buckets.join(sources, buckets["_source"].eqNullSafe(sources["_source"])).drop(sources["_source"])
    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size")
    placed = placed.withColumn("_end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    same = placed["source"].eqNullSafe(sources["_source"]) & (placed["_bucket"] == sources["_in"])
    placed = placed.join(sources, same, "left")

    middle = F.col("_offset") + F.col("_end") - F.col("size") / 2
    rounds = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    more = (F.col("size") > 0) & (middle <= F.col("target") - rounds * F.col("source_size"))
    demand = lambda k: F.least((k * F.col("source_size") + F.col("_middle")) / F.col("target"), F.lit(1.0))
    placed = placed.withColumns({"_middle": middle, "copies": (rounds + more.cast("long")).cast("int")})
    times = F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1), lambda k: training_time(demand(k), F.col("_segments"))
    )
    none = F.array().cast("array<double>")
    placed = placed.withColumns(
        {
            "taken": F.col("size") * F.col("copies"),
            "positions": F.when((F.col("copies") > 0) & (F.col("target") > 0), times).otherwise(none),
        }
    )
    return placed.drop("_order", "_bucket", "_end", "_source", "_in", "_offset", "_segments", "_middle")


def sequence_documents(mix: DataFrame) -> DataFrame:
    """`mix`, as planned, with ``first_word``: the words of the training sequence before a document's first copy.

    The sequence holds every copy of every document by position, then doc_id. Its words are
    summed up within slots of training time, so that no task holds the whole. Documents
    that are not taken have no ``first_word``.
    """
    mix = materialize(mix)
    copies = mix.select("*", F.posexplode_outer("positions").alias("_copy", "_position"))
    copies = copies.withColumn("_slot", F.floor(F.col("_position") * SLOTS))
    slots = copies.where("_slot IS NOT NULL").groupBy("_slot").agg(F.sum("size").alias("_words"))
    earlier = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("_slot", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_slot").orderBy("_position", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    taken = copies.where("_slot IS NOT NULL").withColumn("_end", F.sum("size").over(within)).where("_copy = 0")
    taken = taken.join(slots, "_slot").withColumn("first_word", F.col("_offset") + F.col("_end") - F.col("size"))
    left_out = copies.where("_slot IS NULL").withColumn("first_word", F.lit(None).cast("long"))
    return taken.select(*mix.columns, "first_word").unionByName(left_out.select(*mix.columns, "first_word"))


def ordered_copies(docs: DataFrame, weights: Sequence[float], schedules: Sequence) -> DataFrame:
    """Every copy of every taken document as ``_row`` with its ``_position``, range-sorted by it."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", "text")
    rows = rows.withColumn("size", word_count()).drop("text")
    copies = plan_sized(rows, weights, schedules).select("_row", "doc_id", F.explode("positions").alias("_position"))
    return copies.orderBy("_position", "doc_id")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence = SCHEDULES) -> DataFrame:
    """The mixed corpus itself: every copy of every taken document, range-sorted by training position."""
    return ordered_copies(docs, weights, schedules).select("_row.*")


def place_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence = SCHEDULES) -> DataFrame:
    """The mixed corpus with each copy's training ``position`` (0 to 1), so that stored rows keep their order.

    Copies with equal positions follow one another by doc_id.
    """
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c != "position"]
    return ordered_copies(docs, weights, schedules).select(*kept, F.col("_position").alias("position"))
