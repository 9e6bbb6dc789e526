"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words in proportion to its weight, up to a limit of
``MOST_COPIES`` times its own size; what a limited source leaves over goes to the others
by weight. A source's target is met by as many certain whole copies of every document as
fit, and a sample for the rest: documents are ranked by random odds divided by their
inclusion odds and taken in that order until the words needed are reached, so the sample
has a fixed size in words. Inclusion odds grow with the root of a document's length, as
long documents teach more context, unless the caller has other preferences. At the end
one document taken is exchanged for one left out, or one is added or dropped, whichever
brings the source nearest to its target; sources still off it do so up to ``EXCHANGES``
times. In sources of a few dozen documents these exchanges shift the odds noticeably,
mostly towards short documents.

The cut of every source is found from word counts in ``BINS`` steps of the rank, and
only documents of the step in which a source's target falls are sorted. The exchange
compares one document of each length. The text itself moves only if there are more than
``BROADCAST_SOURCES`` sources, and then by document, so that a large source is spread out.

Defined results: a NULL source is a source of its own and comes last; NULL and empty
texts have size 0; rows repeated exactly are taken equally often; draws depend on the
id, the text and the seed alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm import text as tx

WEIGHT_CYCLE = (1, 2, 3)
MOST_COPIES = 3
BINS = 1024
EXCHANGES = 5
SEED = 17
# Up to so many sources their cuts, about 100 bytes each, are sent to every task, so that the
# documents stay where they are. With more, only numbers are joined to their source by a shuffle.
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, most: int = MOST_COPIES) -> DataFrame:
    """Target words (source, source_size, target) of each source of ``sizes`` (source, size).

    Sources take the weights in turn, in code point order with NULL last. Limits bind from
    the smallest limit per weight on; the level at which the rest share what remains is the
    greatest over all numbers of bound sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limited = totals.select("*", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
    bound = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = bound.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(bound.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(rest)
    return limited.withColumn("level", level).select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def _draw(doc_id: str, text: str, seed: int) -> Column:
    """A uniform number between 0 and 1 fixed by the document."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + F.lit(0.5)) / F.lit(2.0**53)


def _exchange(sized: DataFrame) -> DataFrame:
    """The draws to drop or add, and the gap that this leaves (exchanged, moved, left) for each source.

    ``sized`` holds (of, gap, chosen, size, draw, rank) of all documents.
    """
    chosen, other = F.col("chosen"), F.struct("at", "draw")
    # The last document taken and the first left out are the ones to exchange.
    by_size = sized.groupBy("of", "gap", "chosen", "size").agg(
        F.min_by("draw", F.when(chosen, -F.col("rank")).otherwise(F.col("rank"))).alias("draw")
    )
    nobody = sized.select("of", "gap").distinct().select(
        "of", "gap", F.explode(F.array(F.lit(True), F.lit(False))).alias("chosen"),
        F.lit(0).cast("long").alias("size"), F.lit(None).cast("double").alias("draw"),
    )
    # A document left out closes the gap if it is as long as one taken and the gap together.
    placed = by_size.union(nobody).withColumn("at", F.col("size") + F.when(chosen, F.col("gap")).otherwise(0.0))
    order = Window.partitionBy("of").orderBy("at")
    left_out = F.when(~chosen, other)
    below = F.last(left_out, ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first(left_out, ignorenulls=True).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    pairs = (
        placed.withColumn("near", F.array(below, above)).where(chosen)
        .select("of", "at", "size", "draw", F.explode("near").alias("near")).where("near is not null")
    )
    left, draws = F.col("at") - F.col("near.at"), F.array("draw", "near.draw")
    best = F.min_by(F.struct(F.array_compact(draws).alias("moved"), left.alias("left")), F.struct(F.abs(left), "size", draws))
    return pairs.groupBy(F.col("of").alias("exchanged")).agg(best.alias("best")).select("exchanged", "best.*")


def mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, most: int = MOST_COPIES,
    preference: Column | None = None, seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source and any others).

    Returns ``document`` (the row as a struct), ``size``, ``source_size``, ``target`` and
    ``copies``. ``preference`` multiplies a document's inclusion odds within its source;
    by default it is the root of the document's length.
    """
    described = docs.select(
        F.struct("*").alias("document"), F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(tx.WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        _draw("doc_id", "text", seed).alias("draw"),
        (F.lit(None) if preference is None else preference).cast("double").alias("preference"),
    ).withColumn("preference", F.coalesce("preference", F.sqrt(F.col("size") + 1)))
    sized = tx.saved(described.drop("document"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = tx.saved(
        source_targets(sized, weights, most)
        .withColumn("whole", F.floor(ratio + 1e-9))
        .withColumn("share", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("need", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    ).withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    few = plan.count() <= BROADCAST_SOURCES
    sent = F.broadcast if few else lambda sources: sources
    inclusion = F.col("share") / (1 - F.col("share"))
    # NULL, so never taken, where nothing is left to sample.
    rank = F.try_divide(F.col("draw") / (1 - F.col("draw")), inclusion * F.col("preference"))
    step = F.floor(BINS * rank * inclusion / (1 + rank * inclusion))

    def ranked(rows: DataFrame, sources: DataFrame) -> DataFrame:
        return rows.join(sent(sources), same).withColumn("rank", rank).withColumn("step", step)

    sampled = plan.where("share > 0")
    counts = ranked(sized, sampled).groupBy("of", "need", "step").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("step"))
    cuts = (
        counts.withColumn("upto", upto).where("upto > need and upto - words <= need")
        .groupBy("of").agg(F.min("step").alias("cut"), F.min(F.col("upto") - F.col("words")).alias("before"))
    )
    in_cut = ranked(sized, sampled.join(cuts.withColumnRenamed("of", "cut_of"), F.col("of").eqNullSafe(F.col("cut_of"))))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("rank"))
    last = (
        in_cut.where("step = cut").withColumn("taken", running)
        .groupBy("of", "cut", "need", "before")
        .agg(
            F.max(F.when(F.col("taken") <= F.col("need"), F.col("rank"))).alias("last_rank"),
            F.max(F.when(F.col("taken") <= F.col("need"), F.col("taken"))).alias("taken"),
        )
        .select(F.col("of").alias("cut_of"), "cut", "last_rank",
                (F.col("need") - F.coalesce("taken", "before")).alias("gap"))
    )
    cut_plan = tx.saved(plan.join(last, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of"))
    chosen = F.coalesce((F.col("step") < F.col("cut")) | ((F.col("step") == F.col("cut")) & (F.col("rank") <= F.col("last_rank"))), F.lit(False))
    # Documents moved an odd number of times have changed sides.
    moved = F.size(F.filter("moves", lambda draw: draw == F.col("draw"))) % 2 == 1
    full_plan = cut_plan.withColumn("moves", F.array().cast("array<double>"))
    for _ in range(EXCHANGES):
        off_target = full_plan.where("cut is not null and abs(gap) > 0.5")
        if off_target.isEmpty():
            break
        best = _exchange(ranked(sized, off_target).withColumn("chosen", chosen != moved))
        full_plan = tx.saved(
            full_plan.join(best, F.col("of").eqNullSafe(F.col("exchanged")), "left")
            .withColumn("gap", F.coalesce("left", "gap"))
            .withColumn("moves", F.when(F.col("moved").isNull(), F.col("moves")).otherwise(F.concat("moves", "moved")))
            .drop("exchanged", "moved", "left")
        )
    extra = chosen != moved
    copies = (F.col("whole") + extra.cast("int")).cast("int").alias("copies")
    if few:
        return ranked(described, full_plan).select("document", "size", "source_size", "target", copies)
    # Equal keys have equal copies, so one row of each is enough.
    keys = ["source", "size", "draw", "preference"]
    numbers = ranked(sized, full_plan).select(*(F.col(k).alias(f"{k}_of") for k in keys), "source_size", "target", copies).distinct()
    same_row = F.col("draw") == F.col("draw_of")
    for key in keys:
        same_row &= F.col(key).eqNullSafe(F.col(f"{key}_of"))
    return described.join(numbers, same_row).select("document", "size", "source_size", "target", "copies")
