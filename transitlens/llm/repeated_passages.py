"""Removal of passages that an earlier document already has.

A passage is a run of 13 words.  Every word that lies in a passage which also
starts in a document with a smaller id is removed; passages are judged on the
input, not on what is left of it.

1. Of equal texts, only the one with the smallest id is examined further: the
   others repeat it as a whole.
2. Every text is parsed by recompression.  Each passage names one symbol that
   all copies of the passage share; symbols of one text only rule their
   passages out.  The passages left are counted by a hash, and those of one
   text only drop out.  Both steps send four bytes for each name or passage and
   leave a filter of bounded size, so nothing else moves for a passage that
   occurs once.
3. The passages left are compared by 96 bits of hashes of their words.  The
   smallest id for each is aggregated and joined back.  A passage of very many
   documents is joined in several places, so no task gathers them.

NULL and empty texts have no words.  Texts shorter than a passage are kept
whole.  Documents without an id neither lose words nor cost others any.  Texts
with the same id are one document and cost each other nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.cluster import broadcast_if_small, checkpointed
from transitlens.llm.key_filter import PACKED_KEYS, KeyFilter, key_filter, packed_keys
from transitlens.llm.recompression import parse, window_symbols
from transitlens.llm.words import (
    Words,
    mix,
    sequence_hash,
    slices,
    split_words,
    whole_runs,
)

PASSAGE = 13
#: Most texts with copies (two numbers each) sent to every executor.
BROADCAST_COPIES = 4_000_000
#: Places of a passage, in documents, that are joined in one place.
CROWD = 5_000

PASSAGE_KEY = ["passage", "check"]


def _once_per_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    return keys[np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))]


def _passages(texts: pa.Array) -> Iterator[tuple[int, Words, np.ndarray]]:
    """Slices of a text column: the first row, the words, and the first words of all passages."""
    for row, part in slices(texts):
        words = split_words(part)
        at = whole_runs(words, PASSAGE)
        if len(at):
            yield row, words, at


def shared_symbols(documents: DataFrame) -> KeyFilter:
    """The symbols that passages of more than one text name."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, words, at in _passages(batch.column("text")):
                yield _once_per_text(window_symbols(parse(words), at, PASSAGE, words.hash), words.row[at])

    return key_filter(documents.select("text").mapInArrow(lambda batches: packed_keys(name(batches)), PACKED_KEYS))


def shared_passages(documents: DataFrame, symbols: KeyFilter) -> KeyFilter:
    """The passages of more than one text, looked for among those that name a shared symbol."""
    shared = documents.sparkSession.sparkContext.broadcast(symbols)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, words, at in _passages(batch.column("text")):
                named = window_symbols(parse(words), at, PASSAGE, words.hash)
                # Symbol 0 stands for passages without one; they all stay suspects.
                at = at[(named == 0) | shared.value.may_hold(named)]
                if len(at):
                    yield _once_per_text(sequence_hash(words.hash, PASSAGE)[at], words.row[at])

    return key_filter(documents.select("text").mapInArrow(lambda batches: packed_keys(name(batches)), PACKED_KEYS))


def suspects(documents: DataFrame, passages: KeyFilter) -> DataFrame:
    """One row per passage that the filter lets through: ``passage``, ``check``, ``place``, ``doc_id`` and ``part``."""
    shared = documents.sparkSession.sparkContext.broadcast(passages)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = (batch.column(c).to_numpy() for c in ("doc_id", "part"))
            for row, words, at in _passages(batch.column("text")):
                passage = sequence_hash(words.hash, PASSAGE)
                at = at[shared.value.may_hold(passage[at])]
                check = sequence_hash(mix(words.hash, seed=6), PASSAGE)[at] >> np.uint64(32)
                text = words.row[at]
                place = (at - words.first[text]).astype(np.int32)
                columns = [passage[at].view(np.int64), check.astype(np.uint32).view(np.int32), place, ids[row + text], parts[row + text]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=[*PASSAGE_KEY, "place", "doc_id", "part"])

    return documents.select("doc_id", "part", "text").mapInArrow(
        find, "passage long, check int, place int, doc_id long, part long"
    )


def repeated_places(documents: DataFrame) -> DataFrame:
    """For texts with repeated passages: ``doc_id``, ``part`` and the passages' first words as ``places``."""
    passages = suspects(documents, shared_passages(documents, shared_symbols(documents)))
    earliest = passages.groupBy(*PASSAGE_KEY).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("places"))
    crowds = F.ceil(F.col("places") / CROWD).cast("int")
    earliest = checkpointed(earliest.where("low < high").select(*PASSAGE_KEY, "low", crowds.alias("crowds")))
    crowded = broadcast_if_small(earliest.where("crowds > 1").select(*PASSAGE_KEY, "crowds"))
    crowd = F.pmod(F.xxhash64("doc_id", "place"), F.coalesce("crowds", F.lit(1))).cast("int")
    dealt = passages.join(crowded, PASSAGE_KEY, "left").withColumn("crowd", crowd).drop("crowds")
    copies = earliest.select(*PASSAGE_KEY, "low", F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"))
    repeats = dealt.join(copies, [*PASSAGE_KEY, "crowd"]).where("doc_id > low")
    return repeats.groupBy("doc_id", "part").agg(F.collect_list("place").alias("places"))


def _texts_of(places: DataFrame) -> Column:
    """Whether a row's text may have places; true for all that have."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield mix(batch.column("doc_id").to_numpy())

    ids = places.select("doc_id").mapInArrow(lambda batches: packed_keys(name(batches)), PACKED_KEYS)
    shared = places.sparkSession.sparkContext.broadcast(key_filter(ids, repeated=False))

    @F.pandas_udf("boolean")
    def may_have_places(ids: pd.Series) -> pd.Series:
        return pd.Series(shared.value.may_hold(mix(ids.to_numpy(np.int64))))

    return may_have_places(F.coalesce("doc_id", F.lit(0)))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by one space, for every row."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    known = rows.where("doc_id is not null")
    # Texts that share an id are told apart by a part number; all others have part 0.
    ids = known.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    ids = broadcast_if_small(checkpointed(ids.where("low < high").select("doc_id", F.lit(True).alias("parted"))))
    copies = known.groupBy("digest", F.sha2("text", 256).alias("content")).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    copies = broadcast_if_small(checkpointed(copies.where("first < last").select("digest", "first")), BROADCAST_COPIES)
    placed = rows.join(ids, "doc_id", "left").join(copies, "digest", "left")
    placed = placed.select(
        "doc_id",
        F.when(F.col("parted"), F.col("digest")).otherwise(F.lit(0)).alias("part"),
        "text",
        F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("copy"),
    )
    # The lists of places grow with the corpus, so texts move to them at every size; those without any stay.
    places = checkpointed(repeated_places(placed.where("doc_id is not null and not copy")))
    moves = ~F.col("copy") & _texts_of(places)
    stay = placed.where(~moves).withColumn("places", F.lit(None).cast("array<int>"))
    marked = placed.where(moves).join(places.hint("merge"), ["doc_id", "part"], "left").unionByName(stay)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 512) for b in batches for k in range(0, b.num_rows, 512)):
            places, copies = batch.column("places"), batch.column("copy").to_pylist()
            n_words, n_removed, kept = [], [], []
            for row, text in enumerate(batch.column("text")):
                words = text.as_py().encode().split()
                n_words.append(len(words))
                if copies[row] and len(words) >= PASSAGE:
                    words = []
                elif places[row].is_valid:
                    changes = np.zeros(len(words) + 1, dtype=np.int64)
                    at = places[row].values.to_numpy()
                    np.add.at(changes, at, 1)
                    np.add.at(changes, at + PASSAGE, -1)
                    words = list(compress(words, (np.cumsum(changes[:-1]) == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    return marked.select("doc_id", "text", "copy", "places").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )
