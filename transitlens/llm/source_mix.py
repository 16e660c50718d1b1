"""Mixing sources to target weights by entropy balancing.

Among all ways to weigh documents that give each source its target number of
words, the one closest to the corpus (in relative entropy of documents) gives a
document the rate exp(tilt * size), at most 3, with one tilt per source: a
source that must shrink loses long documents first, one that must grow repeats
them first.  The tilts solve a convex dual problem by Newton's method.  Each
step sums slope and curvature over the number of documents of every size, so
documents are read once; sums are exact, so reruns agree.

Rates become copies: every document gets the whole part, and documents in the
order of a hash, weighed by what their rates leave over, get one more until the
source's target is reached.  The document at that point gives only the words
still missing.

A NULL source is a source of its own, after all others.  A text without words
has size 0 and gives nothing.
"""

from __future__ import annotations

from math import isqrt, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.cluster import broadcast_if_small, checkpointed, unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Sources by code point weigh 1, 2, 3 and so on in turn.
WEIGHTS = (1, 2, 3)
#: Most copies of a document, and most of a source's size that a target may ask for.
MOST_COPIES = 3
#: Most Newton steps, and the share of a target that may still be missed when they end.
STEPS = 40
TOLERANCE = 1e-9


def size_of(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to rows of ``source`` and ``source_size``.

    Targets share the whole corpus by weight but stop at ``cap`` times a
    source's size.  Sources are capped in the order in which a rising common
    level (words per weight) reaches their cap; the level at which the targets
    add up to the corpus settles all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double"))
    weighed = weighed.withColumn("limit", F.lit(float(cap)) * F.col("source_size"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    levels = weighed.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("limit") * (1 + 1e-12), F.col("level"))
    return (
        levels.withColumn("level", F.max(reached).over(everything))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .drop("weight", "limit", "level")
    )


def rate_of(size: Column, tilt: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(tilt * size))


def balanced_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``tilt`` to every source with words, by safeguarded Newton steps on the dual.

    ``sizes`` has ``source`` and ``size`` of every document.  A step that
    leaves the range in which the tilt must lie goes to the middle instead."""
    lengths = checkpointed(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents")))
    share = F.col("target") / F.col("source_size")
    state = targets.where("source_size > 0").select(
        F.col("source").alias("of"),
        F.col("target").alias("wanted"),
        F.least(F.log(share), F.lit(0.0)).alias("low"),
        F.when(share > 1, log(MOST_COPIES)).otherwise(0.0).alias("high"),
    )
    mean = lengths.groupBy("source").agg((F.sum(F.col("documents") * F.col("size") ** 2) / F.sum(F.col("documents") * F.col("size"))).alias("mean"))
    # At the largest share every document reaches the limit.
    start = F.when(share >= MOST_COPIES, log(MOST_COPIES)).otherwise(F.log(share) / F.col("mean"))
    first = targets.where("source_size > 0").join(mean, targets["source"].eqNullSafe(mean["source"])).select(targets["source"].alias("from"), start.alias("tilt"))
    state = checkpointed(state.join(first, F.col("of").eqNullSafe(F.col("from"))).drop("from"))
    rate = rate_of(F.col("size"), F.col("tilt"))
    words = F.col("documents") * F.col("size") * rate

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast("decimal(38,9)")).cast("double")

    for _ in range(STEPS):
        moved = lengths.join(broadcast_if_small(state), F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "wanted", "low", "high", "tilt")
        moved = moved.agg(
            (exact_sum(words) - F.col("wanted")).alias("slope"),
            exact_sum(F.when(rate < MOST_COPIES, words * F.col("size")).otherwise(0.0)).alias("curvature"),
        )
        low = F.when(F.col("slope") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("slope") > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(F.col("slope"), F.col("curvature"))
        done = F.abs("slope") <= TOLERANCE * F.col("wanted")
        tilt = F.when(done, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        moved = checkpointed(moved.select("of", "wanted", low.alias("low"), high.alias("high"), tilt.alias("tilt"), done.alias("done")))
        state = moved.drop("done")
        if moved.where("not done").isEmpty():
            break
    return targets.join(broadcast_if_small(state.select("of", "tilt")), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def further_turn(turn: Column, rate: Column) -> Column:
    """The order in which documents get a further copy, from 0 to 1: by chance, earlier the more a rate leaves over.

    ``turn`` is a hash of the document."""
    chance = turn / F.lit(2.0**64) + 0.5
    left_over = rate - F.floor(rate)
    return F.when(left_over > 0, chance / (chance + left_over)).otherwise(F.lit(1.0))


def plan_copies(sizes: DataFrame, tilts: DataFrame) -> DataFrame:
    """One row per source: its tilt, and where the further copy ends.

    ``sizes`` has ``source``, ``size`` and ``turn``.  Documents before
    ``last_turn`` get one more copy, the one there ``last_words`` words."""
    # As many runs as documents in a run: neither their totals nor the documents
    # of one run are ever too many for a task.
    runs = max(1, isqrt(sizes.count()))
    rated = sizes.where("size > 0").join(
        broadcast_if_small(tilts.select(F.col("source").alias("of"), "tilt")), F.col("source").eqNullSafe(F.col("of"))
    )
    rated = rated.withColumn("rate", rate_of(F.col("size"), F.col("tilt")))
    rated = rated.withColumn("turn", further_turn(F.col("turn"), F.col("rate")))
    rated = rated.withColumn("run", F.when(F.col("turn") < 1, F.floor(F.col("turn") * runs)))
    turns = rated.groupBy("source", "run", F.when(F.col("turn") < 1, F.col("turn")).alias("turn")).agg(
        F.sum("size").alias("words"), F.count("*").alias("documents"), F.sum(F.floor("rate") * F.col("size")).alias("whole_words")
    )
    turns = checkpointed(turns)
    whole = turns.groupBy(F.col("source").alias("of")).agg(F.sum("whole_words").alias("whole_words"))
    wanted = tilts.join(broadcast_if_small(checkpointed(whole)), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    wanted = wanted.withColumn("more", F.round(F.col("target") - F.coalesce("whole_words", F.lit(0))).cast("long")).drop("whole_words")
    wanted = checkpointed(wanted)
    turns = turns.where("turn is not null")
    in_source = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = turns.groupBy("source", "run").agg(F.sum("words").alias("run_words"))
    starts = starts.withColumn("start", F.coalesce(F.sum("run_words").over(in_source), F.lit(0)))
    # The run in which the further copy ends is the only one to go through.
    ends = (
        starts.alias("s")
        .join(broadcast_if_small(wanted.select("source", "more")).alias("w"), F.expr("s.source <=> w.source"))
        .where("start < more and more <= start + run_words")
        .select(F.col("s.source").alias("in_source"), F.col("run").alias("in_run"), "start", "more")
    )
    in_run = Window.partitionBy("source", "run").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        turns.join(broadcast_if_small(checkpointed(ends)), F.expr("source <=> in_source and run = in_run"))
        .withColumn("before", F.col("start") + F.coalesce(F.sum("words").over(in_run), F.lit(0)))
        .where("before < more and more <= before + words")
        .select("in_source", F.col("turn").alias("last_turn"), F.expr("(more - before) div documents").alias("last_words"))
    )
    return wanted.join(broadcast_if_small(checkpointed(cut)), F.expr("source <=> in_source"), "left").drop("in_source", "more")


def with_mix(documents: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` counts whole copies; ``taken`` is the number of words the mix
    takes, which for one document of a source may include part of a copy."""
    names = ("size", "source_size", "target", "copies", "taken")
    rows = documents.drop(*names)
    turn, key, tilt, last_turn, last_words = (unused_name(rows, n) for n in ("turn", "mix_source", "tilt", "last_turn", "last_words"))
    chance = F.xxhash64(*(c for c in ("doc_id", text) if c in rows.columns))
    sized = rows.withColumn("size", size_of(F.col(text))).withColumn(turn, chance)
    sizes = checkpointed(sized.select(F.col(source).alias("source"), "size", F.col(turn).alias("turn")))
    totals = checkpointed(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    plan = checkpointed(plan_copies(sizes, checkpointed(balanced_tilts(sizes, checkpointed(source_targets(totals))))))
    plan = plan.select(F.col("source").alias(key), "source_size", "target", F.col("tilt").alias(tilt), F.col("last_turn").alias(last_turn), F.col("last_words").alias(last_words))
    rate = rate_of(F.col("size"), F.col(tilt))
    own_turn = further_turn(F.col(turn), rate)
    more = (own_turn < 1) & (own_turn < F.col(last_turn))
    part = F.when(own_turn == F.col(last_turn), F.least(last_words, "size")).otherwise(F.lit(0))
    return (
        sized.join(broadcast_if_small(plan), sized[source].eqNullSafe(plan[key]))
        .withColumn("copies", F.when(F.col("size") > 0, F.floor(rate) + F.when(more, 1).otherwise(0)).otherwise(0))
        .withColumn("taken", (F.col("copies") * F.col("size") + F.when(F.col("size") > 0, part).otherwise(0)).cast("long"))
        .withColumn("copies", F.when(2 * part > F.col("size"), F.col("copies") + 1).otherwise(F.col("copies")).cast("int"))
        .select(*rows.columns, *names)
    )
