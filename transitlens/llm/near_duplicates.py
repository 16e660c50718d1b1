"""Near-duplicate documents, found by banded HyperMinHash sketches and checked exactly.

A text is the set of its distinct runs of five lower-case words; a shorter
text is one run, and a text without words has none and is linked with nothing.
Two documents are linked when their sets overlap by at least 75 of 100 (shared
runs to all runs).

1. Every text gets a sketch of 256 registers.  A register keeps the smallest
   hash of its share of the runs as a leading-zero count and mantissa bits.
2. Documents with equal sets collapse into the one with the smallest id.
3. Bands of registers are hashed; documents that share a band meet in a
   bucket.  Texts with few runs meet by their rarest runs instead, of which
   linked ones always share one.  Each is compared with the bucket's leader: first by the sketches'
   estimate, corrected for registers that agree by chance, then on full sets.
4. Buckets that still hold several components are compared exactly across
   them, so no link in a bucket is missed.  Where very many documents are not in
   a bucket's main component, they often share a template only; they first meet
   again by their rarest runs: a template's runs are not among these, and linked
   documents always share one.

Links of a text with fewer than 100 runs are all found.  Longer pairs can miss
every band, the more rarely the longer and the more similar they are.  A
document without an id
is linked with nothing, has no component and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.cluster import broadcast_if_small, checkpointed
from transitlens.llm.components import connected_components
from transitlens.llm.words import (
    mix,
    sequence_hash,
    slices,
    split_words,
    whole_runs,
)

SHINGLE = 5
#: Shared runs of 100 from which two documents are linked.
LEAST_SHARED = 75
REGISTERS = 256
MANTISSA_BITS = 10
BANDS = 60
BAND_REGISTERS = 6
#: Texts with fewer runs meet others by their rarest runs only.
FEW_RUNS = 100
#: Most runs of a text that can be linked with one of few runs.
MOST_RARE = 100 * (FEW_RUNS - 1) // LEAST_SHARED
#: Sketch estimates scatter by about 0.03; pairs estimated below this are no links.
LEAST_ESTIMATE = 0.58
#: Documents of a bucket that one task compares others with.
BLOCK = 256
_SET_BITS = np.uint64(52)
_EMPTY = np.uint64(2**64 - 1)


def run_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct runs of each text, as 52-bit hashes, and where each text's begin.

    Takes at most 4096 texts.
    """
    words = split_words(texts, lower=True)
    at = whole_runs(words, SHINGLE)
    hashes, rows = [sequence_hash(words.hash, SHINGLE)[at]], [words.row[at]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == length)
        if len(short):
            hashes.append(sequence_hash(words.hash, length)[words.first[short]])
            rows.append(short)
    row = np.concatenate(rows).astype(np.uint64) << _SET_BITS
    keys = np.unique(row | (np.concatenate(hashes) >> (np.uint64(64) - _SET_BITS)))
    first = np.searchsorted(keys >> _SET_BITS, np.arange(len(texts) + 1, dtype=np.uint64))
    return keys & ((np.uint64(1) << _SET_BITS) - np.uint64(1)), first


def sketches(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers per set; 65535 marks an empty register."""
    texts = len(first) - 1
    spread = mix(runs, seed=11)
    register = (spread & np.uint64(REGISTERS - 1)).astype(np.int64)
    smallest = np.full(texts * REGISTERS, _EMPTY)
    row = np.repeat(np.arange(texts), np.diff(first))
    np.minimum.at(smallest, row * REGISTERS + register, spread >> np.uint64(8))
    # As a float, the smallest 56-bit hash falls apart into exponent and mantissa.
    mantissa, exponent = np.frexp(smallest.astype(np.float64))
    zeros = 56 - exponent
    code = (zeros << MANTISSA_BITS) | ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return np.where(smallest == _EMPTY, 65535, code).astype(np.uint16).reshape(texts, REGISTERS)


def estimate(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated overlap of pairs of sketches, less the registers expected to agree by chance."""
    filled = (one != 65535) | (other != 65535)
    used = np.maximum(filled.sum(1), 1)
    agree = ((one == other) & filled).sum(1) / used
    # Two unrelated minima share their zero count in about a third of cases.
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return (agree - chance) / (1 - chance)


_ORDER = np.random.default_rng(5)
_BAND_COLUMNS = np.stack([_ORDER.permutation(REGISTERS)[:BAND_REGISTERS] for _ in range(BANDS)])


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per sketch and band.

    An empty register borrows from the next filled one, marked with the
    distance, so sparse sketches match as often as their sets overlap.
    """
    texts = len(registers)
    twice = np.concatenate([registers, registers], axis=1)
    filled = np.where(twice != 65535, np.arange(2 * REGISTERS), 4 * REGISTERS)
    source = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS]
    source = np.minimum(source, 2 * REGISTERS - 1)
    value = np.take_along_axis(twice, source, axis=1).astype(np.uint64)
    value = mix(value | ((source - np.arange(REGISTERS)).astype(np.uint64) << np.uint64(16)))
    keys = np.zeros((texts, BANDS), dtype=np.uint64)
    for k in range(BAND_REGISTERS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + value[:, _BAND_COLUMNS[:, k]]
    return mix(keys + np.arange(BANDS, dtype=np.uint64), seed=3)


def _small_parts(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    for row, part in slices(texts):
        for k in range(0, len(part), 4096):
            yield row + k, part.slice(k, 4096)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], type=pa.binary())


def with_sketches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set in two columns, ``registers``, and the ``runs`` of short texts."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in _small_parts(batch.column("text")):
                runs, first = run_sets(part)
                sums = [np.append(np.uint64(0), np.cumsum(mix(runs, seed=s))) for s in (21, 22)]
                digests = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
                columns = [batch.column("doc_id").slice(row, len(part)), np.diff(first), *digests]
                arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                short = [runs[a:b].view(np.int64) if b - a <= MOST_RARE else None for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, _binary(sketches(runs, first)), pa.array(short, type=pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "runs"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, registers binary, runs array<long>"
    )


def _bands(sketched: DataFrame) -> DataFrame:
    """One row per document and band: ``band`` and ``doc_id``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                registers = np.frombuffer(b"".join(part.column("registers").to_pylist()), dtype=np.uint16)
                keys = band_keys(registers.reshape(-1, REGISTERS))
                ids = np.repeat(part.column("doc_id").to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["band", "doc_id"])

    return sketched.select("doc_id", "registers").mapInArrow(spread, "band long, doc_id long")


def _rare_runs(sketched: DataFrame) -> DataFrame:
    """One row per short text and each of its rarest runs: ``band`` and ``doc_id``.

    Two sets that overlap by the threshold share one of the first runs of each
    in any common order, if as many are taken as a link may lack, and one more.
    """
    runs = sketched.where(F.size("runs") > 0).select("doc_id", "n_shingles", F.explode("runs").alias("run"))
    # A run of one text only comes first in the order and leads to no other text.
    shared = checkpointed(runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1"))
    found = runs.join(broadcast_if_small(shared), "run").groupBy("doc_id", "n_shingles")
    found = found.agg(F.sort_array(F.collect_list(F.struct("texts", "run"))).alias("shared"))
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * LEAST_SHARED / 100) + 1
    taken = F.greatest(first - F.col("n_shingles") + F.size("shared"), F.lit(0)).cast("int")
    rare = found.select("doc_id", F.explode(F.slice("shared", F.lit(1), taken)).alias("rare"))
    return rare.select(F.xxhash64("rare.run").alias("band"), "doc_id")


def _close_pairs(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose sketches don't rule out a link."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b")
            )
            yield batch.select(["a", "b"]).filter(pa.array(estimate(one, other) >= LEAST_ESTIMATE))

    for side in ("a", "b"):
        found = sketched.select(F.col("doc_id").alias(side), F.col("registers").alias(f"registers_{side}"))
        pairs = pairs.join(found, side)
    return pairs.select("a", "b", "registers_a", "registers_b").mapInArrow(near, "a long, b long")


def _linked(shared: np.ndarray | int, one: np.ndarray | int, other: np.ndarray | int) -> np.ndarray:
    return 100 * shared >= LEAST_SHARED * (one + other - shared)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are links by their full sets."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for k in range(0, batch.num_rows, 64):
                one, other = (run_sets_of(batch.column(c).slice(k, 64)) for c in ("text_a", "text_b"))
                sizes = [(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)) for x, y in zip(one, other, strict=True)]
                keep += [bool(_linked(*s)) for s in sizes]
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def run_sets_of(texts: pa.Array) -> list[np.ndarray]:
    """The set of runs of each text."""
    out: list[np.ndarray] = []
    for _, part in _small_parts(texts):
        runs, first = run_sets(part)
        out += [runs[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    return out


def _links_across(table: pa.Table) -> pa.Table:
    """Links between the documents of a block that lie in different components.

    Rows marked ``probe`` are compared with all others.
    """
    ids, components, probes = (table.column(c).to_numpy() for c in ("doc_id", "component", "probe"))
    sets = run_sets_of(table.column("text"))
    sizes = np.array([len(s) for s in sets])
    runs, at = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(runs), dtype=np.int64)
    a, b = [], []
    for k in np.flatnonzero(probes):
        own = at[starts[k] : starts[k] + sizes[k]]
        marked[own] = 1
        shared = np.add.reduceat(marked[at], starts)
        marked[own] = 0
        hit = np.flatnonzero(_linked(shared, sizes[k], sizes) & (components != components[k]))
        # One link to each other component is enough.
        hit = hit[np.unique(components[hit], return_index=True)[1]]
        a += [components[k]] * len(hit)
        b += components[hit].tolist()
    return pa.table({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})


def _with_runs(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and all ``runs`` of every text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                part = batch.slice(k, 64)
                sets = [s.view(np.int64) for s in run_sets_of(part.column("text"))]
                columns = [part.column("doc_id"), pa.array([len(s) for s in sets]), pa.array(sets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "runs"])

    return texts.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, runs array<long>")


def _by_rare_runs(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Members of buckets with many components in new buckets, one for each of their rarest runs.

    The component with most documents in a bucket is the main one; all others are compared with it."""
    documents = checkpointed(placed.select("doc_id", "component").distinct())
    rare = _rare_runs(_with_runs(texts.join(broadcast_if_small(documents.select("doc_id")), "doc_id", "left_semi")))
    met = checkpointed(rare.join(broadcast_if_small(documents), "doc_id"))
    sizes = met.groupBy("band", "component").agg(F.count("*").alias("size")).groupBy("band")
    main = sizes.agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("parts"))
    open_ones = broadcast_if_small(checkpointed(main.where("parts > 1").select("band", "main")))
    return met.join(open_ones, "band").select("band", "doc_id", "component", (F.col("component") != F.col("main")).alias("probe"))


def _missed_links(members: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that meet in a bucket, as pairs of components."""
    own = components.select(F.col("id").alias("doc_id"), "component")
    lead = components.select(F.col("id").alias("leader"), F.col("component").alias("main"))
    placed = members.join(broadcast_if_small(own), "doc_id", "left").join(broadcast_if_small(lead), "leader", "left")
    placed = placed.select(
        "band",
        "doc_id",
        F.coalesce("component", "doc_id").alias("component"),
        (F.coalesce("component", "doc_id") != F.coalesce("main", "leader")).alias("probe"),
    )
    # A few documents outside the main component can go to every block of a bucket; many go by their rarest runs.
    open_buckets = checkpointed(placed.groupBy("band").agg(F.count_if("probe").alias("probes")).where("probes > 0"))
    small = placed.join(broadcast_if_small(open_buckets.where(F.col("probes") <= BLOCK).select("band")), "band")
    links = _links_in_blocks(small, texts)
    crowded = open_buckets.where(F.col("probes") > BLOCK).select("band")
    if crowded.isEmpty():
        return links
    large = placed.join(broadcast_if_small(crowded), "band")
    return links.union(_links_in_blocks(_by_rare_runs(large, texts), texts))


def _links_in_blocks(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links across the components of each bucket; documents marked ``probe`` are compared with all others."""
    # Buckets with the same members and parts need to be compared once only.
    buckets = placed.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id", "probe")).alias("content"))
    buckets = buckets.groupBy("n", "content").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own_block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    block = F.when(F.col("probe"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own_block))
    rows = placed.join(broadcast_if_small(checkpointed(buckets)), "band").withColumn("block", F.explode(block))
    rows = rows.select("band", "block", "doc_id", "component", "probe").join(texts, "doc_id")
    return rows.groupBy("band", "block").applyInArrow(_links_across, "a long, b long")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id that links lead to; ``kept`` marks the
    document with that id.
    """
    sketched = checkpointed(with_sketches(documents))
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    equal = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    equal = broadcast_if_small(checkpointed(equal.where("n > 1").drop("n")))
    mapped = sketched.join(equal, ["set_a", "set_b"], "left").withColumn("first", F.coalesce("first", "doc_id"))
    distinct = mapped.where("n_shingles > 0 and doc_id = first").select("doc_id", "n_shingles", "registers", "runs")
    rare = checkpointed(_rare_runs(distinct))
    bands = _bands(distinct.where(F.col("n_shingles") >= FEW_RUNS)).union(rare)

    # Leaders alternate between the ends of a bucket so that they differ between bands.
    buckets = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    leader = F.when(F.col("band") % 2 == 0, F.col("low")).otherwise(F.col("high"))
    buckets = checkpointed(buckets.where("low < high").select("band", leader.alias("leader")))
    members = checkpointed(bands.join(broadcast_if_small(buckets), "band"))

    wanted = broadcast_if_small(checkpointed(members.select("doc_id").distinct()))
    texts = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    pairs = members.where("leader <> doc_id").select(F.greatest("leader", "doc_id").alias("a"), F.least("leader", "doc_id").alias("b"))
    near = checkpointed(_close_pairs(pairs.distinct(), distinct.join(wanted, "doc_id", "left_semi")))
    first = connected_components(_confirmed(near, texts))
    second = connected_components(_missed_links(members, first, texts))
    joined = first.join(
        broadcast_if_small(second.select(F.col("id").alias("component"), F.col("component").alias("wider"))), "component", "left"
    ).select("id", F.coalesce("wider", "component").alias("component"))
    alone = second.join(first, "id", "left_anti").select("id", "component")
    final = broadcast_if_small(checkpointed(joined.union(alone)))
    return mapped.join(final, F.col("first") == F.col("id"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "first").alias("component_id"),
        F.coalesce(F.coalesce("component", "first") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
