"""I-Match fingerprints of whole texts.

A corpus-wide lexicon keeps the terms whose inverse document frequency lies in
a band: neither the words of every text nor the rare ones, which are mostly
typing errors and names.  A text's distinct lexicon terms are sorted and
hashed, once for each of several random subsets of the lexicon.  Texts that
differ in a few terms still agree on the subsets without those terms, so the
share of equal hashes says how alike two texts are.

A text without any lexicon term is fingerprinted by all of its terms; NULL and
empty texts by none, and they are all alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.cluster import broadcast_if_small, checkpointed

#: Inverse document frequencies, ln(documents / documents with the term), of lexicon terms.
IDF_BAND = (math.log(1 / 0.15), math.log(1 / 0.002))
#: Parts of the lexicon, by the last bits of a term's hash; a term is looked up in one of them.
PARTS = 1_024
#: Random lexicon subsets, each by the share of terms it holds as a power of one
#: half: large ones tell short texts apart, small ones long texts.
SUBSETS = (3, 4, 5, 6, 7) * 9
#: Fewest documents in one ordered run; in a larger corpus, runs and their number both grow with its square root.
RUN = 500
#: Most ranges of ids with equal shares of the documents.
RANGES = 1_024


def terms_of(text: Column) -> Column:
    """The distinct words of a text in lower case, as hashes."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.array_distinct(F.array_remove(words, "")), lambda w: F.xxhash64(w))


def lexicon(documents: DataFrame, text: str = "text", band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """One row with the terms inside the band, counted over all documents: ``parts``, an array for each part.

    The upper end bounds the lexicon's size: a term in at least a share s of
    all documents is one of at most (mean terms of a document) / s.
    """
    rare, usual = math.exp(-band[1]), math.exp(-band[0])
    counts = documents.select(F.explode(F.array_append(terms_of(F.col(text)), F.lit(None))).alias("term"))
    counts = checkpointed(counts.groupBy("term").agg(F.count("*").alias("documents")).where("documents > 1 or term is null"))
    total = counts.where("term is null").select("documents").first()
    rows = total[0] if total else 0
    inside = F.col("documents").between(math.ceil(rare * rows), math.floor(usual * rows)) & F.col("term").isNotNull()
    terms = counts.where(inside).select(F.col("term").bitwiseAND(F.lit(PARTS - 1).cast("long")).alias("id"), "term")
    parts = documents.sparkSession.range(PARTS).join(terms, "id", "left").groupBy("id").agg(F.collect_list("term").alias("terms"))
    return checkpointed(parts.agg(F.sort_array(F.collect_list(F.struct("id", "terms"))).alias("all")).select(F.col("all.terms").alias("parts")))


def with_fingerprint(rows: DataFrame, text: str, terms: DataFrame, name: str) -> DataFrame:
    """Add the fingerprint of a text column by the lexicon ``terms``."""
    marked = rows.withColumn("_parts", terms.scalar())
    return marked.withColumn(name, fingerprint(F.col(text), F.col("_parts"))).drop("_parts")


def fingerprint(text: Column, parts: Column) -> Column:
    """One hash for each lexicon subset; 0 where the text has no term of the subset."""
    found = terms_of(text)

    def is_known(term: Column) -> Column:
        part = term.bitwiseAND(F.lit(PARTS - 1).cast("long")).cast("int")
        return F.array_contains(F.get(parts, part), term)

    known = F.filter(found, is_known)

    def subset(chosen: Column, number: int, halvings: int) -> Column:
        # Each subset looks at other bits of a term's hash.
        mask = F.lit(((1 << halvings) - 1) << number).cast("long")
        members = F.filter(chosen, lambda t: t.bitwiseAND(mask) == 0)
        return F.when(F.size(members) > 0, F.xxhash64(members)).otherwise(F.lit(0).cast("long"))

    # The transform binds the sorted terms once for all subsets.
    chosen = F.transform(
        F.array(F.array_sort(F.when(F.size(known) > 0, known).otherwise(found))),
        lambda c: F.array(*(subset(c, k, halvings) for k, halvings in enumerate(SUBSETS))),
    )
    return F.element_at(chosen, 1)


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits for each subset."""
    low = F.lit(0xFFFFFFFF).cast("long")
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h.bitwiseAND(low)), 8, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of subsets with equal hashes, among those where either text has a term."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: (p["a"] != 0) | (p["b"] != 0))
    same = F.filter(pairs, lambda p: p["a"] == p["b"])
    return F.when(F.size(pairs) > 0, F.size(same) / F.size(pairs)).otherwise(F.lit(1.0))


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _number_below(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds lie below a value, from two short looks at them."""
    step = math.isqrt(len(bounds)) + 1
    start = F.greatest(F.size(F.filter(_longs(bounds[::step]), lambda b: b < value)) - 1, F.lit(0)) * step
    return start + F.size(F.filter(F.slice(_longs(bounds), start + 1, F.lit(step)), lambda b: b < value))


def _run_of(documents: DataFrame, order: str, low: int, high: int, rows: int) -> Column:
    """The ordered run of ``_id``: ranges with equal shares of the rows, each cut into equal widths."""
    runs = max(1, rows // max(RUN, math.isqrt(rows)))
    ranges = min(RANGES, runs)
    if ranges == 1:
        return F.lit(0).cast("long")
    shares = F.split(F.lit(",".join(str(k / ranges) for k in range(1, ranges))), ",").cast("array<double>")
    bounds = sorted(set(documents.agg(F.percentile_approx(F.col(order).cast("long"), shares, F.lit(20 * RANGES))).first()[0]))
    cuts = -(-runs // ranges)
    starts, ends = [low - 1, *(b + 1 for b in bounds)], [*bounds, high]
    widths = [max(1, -(-(end - start + 1) // cuts)) for start, end in zip(starts, ends, strict=True)]
    place = _number_below(F.col("_id"), bounds)
    if cuts == 1:
        return place.cast("long")
    offset = F.col("_id") - F.element_at(_longs(starts), place + 1)
    cut = F.least(F.floor(offset / F.element_at(_longs(widths), place + 1)), F.lit(cuts - 1))
    return place.cast("long") * cuts + cut


def with_next(documents: DataFrame, columns: list[str], order: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` from the following row in descending order; after the last comes the first.

    Rows are put in order within ranges of ids, so no task holds them all; each
    range also gets a copy of the row that follows its last one.  Rows without
    an id come last, and rows with equal ids are ordered by their content.
    """
    bounds = documents.agg(F.min(order), F.max(order), F.count("*")).first()
    low, high, rows = bounds[0] or 0, bounds[1] or 0, bounds[2]
    placed = documents.withColumn("_id", F.coalesce(F.col(order).cast("long"), F.lit(low - 1)))
    placed = placed.withColumn("_run", _run_of(documents.where(F.col(order).isNotNull()), order, low, high, rows))
    # The first row of each run also closes the run before it in the order, the next higher one.
    tops = placed.groupBy("_run").agg(F.max("_id").alias("_top"))
    higher = F.lead("_run").over(Window.orderBy("_run"))
    lowest = F.min("_run").over(Window.partitionBy())
    tops = checkpointed(tops.select("_top", F.coalesce(higher, lowest).alias("_closes")))
    runs = F.when(F.col("_closes").isNull(), F.array(F.struct(F.col("_run").alias("run"), F.lit(False).alias("closing"))))
    runs = runs.otherwise(
        F.array(
            F.struct(F.col("_run").alias("run"), F.lit(False).alias("closing")),
            F.struct(F.col("_closes").alias("run"), F.lit(True).alias("closing")),
        )
    )
    spread = placed.join(broadcast_if_small(tops), F.col("_id") == F.col("_top"), "left").select("*", F.explode(runs).alias("_place"))
    # Plain columns and one selection, so that rows with their texts move once.
    spread = spread.select(*documents.columns, "_id", F.col("_place.run").alias("_in"), F.col("_place.closing").alias("_closing"))
    down = Window.partitionBy("_in").orderBy("_closing", F.desc("_id"), *(F.col(c) for c in columns))
    following = spread.select(*documents.columns, "_closing", *(F.lead(c).over(down).alias(f"next_{c}") for c in columns))
    return following.where(~F.col("_closing")).drop("_closing")


def edited(text: Column, following: Column) -> Column:
    """The text with its last third replaced by as much of the beginning of another one."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))
