"""Alignment of two tokenizers' tokens, scored by how many documents link them.

Both tokenizers cut the same bytes.  Two tokens are linked where their bytes
overlap, and places where both have a boundary cut a text into groups.  A pair
of ids is the better attested the more documents link it.

1. Texts are encoded once.  Every block of documents gets an inverted index:
   for each pair the documents that link it, as a compressed bitmap.  Documents
   that link it several times also stand in multiplicity planes, one for each
   binary digit of the further links.
2. Popcounts of the bitmaps add up to every pair's number of documents, over any
   number of blocks; blocks hold different documents.
3. The counts go back to the bitmaps, which hand them to their documents.  A
   task holds the bitmaps of one block at a time.

A text counts as preceded by a space.  NULL and empty texts have no tokens, nor
have texts whose bytes either tokenizer changes.  Every row is a document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlens.llm.cluster import broadcast_if_small, checkpointed, use_checkpoints
from transitlens.llm.words import slices

SPACE_MARK = "▁"
#: Bytes of text in a block, unless one document is longer.
BLOCK_BYTES = 1 << 22
#: Documents in a block are numbered with this many bits.
PLACE_BITS = 15
#: Bytes that the remembered words may take before an aligner starts afresh, and what a word takes besides its content.
MOST_BYTES = 1 << 27
WORD_BYTES = 300
#: New words are encoded in lines of this many, and this many lines at a time.
LINE_WORDS = 256
LINES = 128
#: Where a text has these, it isn't cut into words: spaces next to white space can join words for either tokenizer.
_NOT_BY_WORD = regex.compile(r"^ |  | \Z|\s (?=\s)|" + SPACE_MARK)


def _byte_values() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Words:
    """Aligned words: the links of each as bytes of 64-bit pair numbers, its tokens on either side, and its groups as text.

    A word has None for groups if a tokenizer changes its bytes."""

    links: list[bytes] = field(default_factory=list)
    n_a: list[int] = field(default_factory=list)
    n_b: list[int] = field(default_factory=list)
    groups: list[str | None] = field(default_factory=list)


class Aligner:
    """Links the tokens of a byte-level tokenizer (A) with those of a piece model (B).

    Words are aligned once and remembered.  A pair of ids is one number,
    ``a * len(second_bytes) + b``."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(byte_tokenizer)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        values = _byte_values()
        entries = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(values[c] for c in e) if all(c in values for c in e) else e.encode() for e in entries]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.widths = [np.array([len(x) for x in side]) for side in (self.first_bytes, self.second_bytes)]
        # Every id as it is written inside a group and at the end of its side.
        sizes = len(self.first_bytes), len(self.second_bytes)
        self.written = [f"{i}{mark}" for size, marks in zip(sizes, (",|", ",;"), strict=True) for mark in marks for i in range(size)]
        self.written_width = np.array([len(x) for x in self.written])
        self.known = Words()
        self.index: dict[str, int] = {}
        self.size = 0

    def _align(self, lines: list[list[str]]) -> None:
        """Align lines of new words, each with a space before it, and remember the words."""
        texts = [" ".join(words) for words in lines]
        firsts = [e.ids for e in self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        seconds = self.second.encode(texts, num_threads=1)
        good = []
        for k, text in enumerate(texts):
            source = b" " + text.encode()
            if b"".join(map(self.first_bytes.__getitem__, firsts[k])) == source == b"".join(map(self.second_bytes.__getitem__, seconds[k])):
                good.append(k)
            elif len(lines[k]) > 1:
                self._align([[word] for word in lines[k]])
            else:
                self._remember(lines[k], [b""], [0], [0], [None])
        if good:
            flat = [np.fromiter(chain.from_iterable(side[k] for k in good), dtype=np.int64) for side in (firsts, seconds)]
            self._link([word for k in good for word in lines[k]], *flat)

    def _link(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        ends_a, ends_b = np.cumsum(self.widths[0][a]), np.cumsum(self.widths[1][b])
        # Between two neighbouring boundaries of either side lies one link.
        cuts, both = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, cuts)] * len(self.second_bytes) + b[np.searchsorted(ends_b, cuts)]).tobytes()
        # Groups are written one after another, each with the ids of A and then those of B.
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        entry_a = a + len(self.first_bytes) * (both[group_a] == ends_a)
        entry_b = b + len(self.second_bytes) * (both[group_b] == ends_b) + 2 * len(self.first_bytes)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        entries = np.concatenate([entry_a, entry_b])[order]
        text = "".join(map(self.written.__getitem__, entries.tolist()))
        letters = np.cumsum(self.written_width[entries])

        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        tokens = [np.searchsorted(ends, word_ends, side="right") for ends in (ends_a, ends_b)]
        link_ends = [0, *np.searchsorted(cuts, word_ends, side="right").tolist()]
        text_ends = [0, *letters[tokens[0] + tokens[1] - 1].tolist()]
        self._remember(
            words,
            [links[8 * k : 8 * n] for k, n in pairwise(link_ends)],
            *(np.diff(t, prepend=0).tolist() for t in tokens),
            [text[k : n - 1] for k, n in pairwise(text_ends)],
        )

    def _remember(self, words: list[str], links: list[bytes], n_a: list[int], n_b: list[int], groups: list[str | None]) -> None:
        start = len(self.index)
        self.index.update(zip(words, range(start, start + len(words)), strict=True))
        self.known.links += links
        self.known.n_a += n_a
        self.known.n_b += n_b
        self.known.groups += groups
        self.size += sum(map(len, words)) + sum(map(len, links)) + sum(len(g or "") for g in groups) + WORD_BYTES * len(words)

    def words_of(self, texts: list[str]) -> list[list[int]]:
        """The places in ``known`` of each text's words.  A text that can't be cut is one word, an empty one has none."""
        if self.size > MOST_BYTES:
            self.known, self.index, self.size = Words(), {}, 0
        whole = [bool(_NOT_BY_WORD.search(t)) for t in texts]
        words = [[t] if w else t.split(" ") if t else [] for t, w in zip(texts, whole, strict=True)]
        index = self.index
        uncut = {t for t, w in zip(texts, whole, strict=True) if w and t not in index}
        new = [w for w in set(chain.from_iterable(words)) if w not in index and w not in uncut]
        lines = [[t] for t in uncut] + [new[k : k + LINE_WORDS] for k in range(0, len(new), LINE_WORDS)]
        for k in range(0, len(lines), LINES):
            self._align(lines[k : k + LINES])
        found = index.__getitem__
        return [list(map(found, w)) for w in words]


def _postings(pair: np.ndarray, place: np.ndarray, weight: int, documents: int) -> dict[str, list | np.ndarray | pa.Array]:
    """One bitmap for each pair: a list of 16-bit places, or one bit per document where that is shorter.

    ``pair`` is sorted, and ``place`` within each pair."""
    heads = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    sizes = np.diff(np.append(heads, len(pair)))
    dense = sizes * 16 > documents
    bits = place.astype("<u2").tobytes()
    maps = [bits[2 * a : 2 * (a + n)] for a, n in zip(heads.tolist(), sizes.tolist(), strict=True)]
    for k in np.flatnonzero(dense):
        row = np.zeros(documents, dtype=bool)
        row[place[heads[k] : heads[k] + sizes[k]]] = True
        maps[k] = np.packbits(row).tobytes()
    return {"pair": pair[heads], "weight": np.full(len(heads), weight), "dense": dense, "bits": pa.array(maps, pa.binary()), "documents": sizes}


DOCUMENT_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
INDEX_FIELDS = "pair long, weight long, dense boolean, bits binary, documents long"


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, part in slices(batch.column("text"), most):
            for k in range(0, len(part), 1 << PLACE_BITS):
                size = min(1 << PLACE_BITS, len(part) - k)
                yield batch.slice(row + k, size)


def indexed(documents: DataFrame, byte_tokenizer: str, piece_model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows of two kinds, told apart by whether ``pair`` is NULL: documents with their counts, and bitmaps.

    ``block`` and ``place`` number the documents."""
    schema = pa.schema(
        [("block", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64())]
        + [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
        + [("groups_sha256", pa.string()), ("pair", pa.int64()), ("weight", pa.int64()), ("dense", pa.bool_())]
        + [("bits", pa.binary()), ("documents", pa.int64())]
    )

    def rows(columns: dict, size: int) -> pa.RecordBatch:
        filled = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(filled, schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_tokenizer, piece_model)
        first_block = TaskContext.get().partitionId() << 32
        for number, part in enumerate(_blocks(batches, block_bytes)):
            texts = [t or "" for t in part.column("text").to_pylist()]
            words, known = aligner.words_of(texts), aligner.known
            size, block = len(texts), first_block + number
            digests, n_groups = [""] * size, np.zeros(size, dtype=np.int64)
            for k, (text, found) in enumerate(zip(texts, words, strict=True)):
                groups = [known.groups[w] for w in found]
                if not text or None in groups:
                    words[k] = []
                    continue
                joined = ";".join(groups)
                n_groups[k] = joined.count("|")
                digests[k] = hashlib.sha256(joined.encode()).hexdigest()
            place = np.repeat(np.arange(size), [len(w) for w in words])
            word = np.fromiter(chain.from_iterable(words), dtype=np.int64, count=len(place))
            n_a, n_b = (np.bincount(place, np.array(n)[word], size).astype(np.int64) for n in (known.n_a, known.n_b))
            columns = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_a + n_b - n_groups, "groups_sha256": digests}
            yield rows({"block": np.full(size, block), "place": np.arange(size), "doc_id": part.column("doc_id"), **columns}, size)

            # Every word of a document once, with its number of uses, then every pair of its words.
            used, uses = np.unique(word << PLACE_BITS | place, return_counts=True)
            word, at = np.unique(used >> PLACE_BITS, return_inverse=True)
            links = [known.links[w] for w in word.tolist()]
            lengths = np.array([len(x) // 8 for x in links], dtype=np.int64)
            starts = np.cumsum(lengths) - lengths
            reach = lengths[at]
            inside = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
            pairs = np.frombuffer(b"".join(links), dtype=np.int64)[np.repeat(starts[at], reach) + inside]
            key = pairs << PLACE_BITS | np.repeat(used & ((1 << PLACE_BITS) - 1), reach)
            order = np.argsort(key, kind="stable")
            key, times = key[order], np.repeat(uses, reach)[order]
            heads = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
            if not len(heads):
                continue
            further, key = np.add.reduceat(times, heads) - 1, key[heads]
            planes = [(0, np.full(len(key), True))]
            planes += [(k + 1, (further >> k & 1).astype(bool)) for k in range(int(further.max()).bit_length())]
            for plane, chosen in planes:
                # Weight 0 marks the bitmap of all documents with the pair, which stands for one link of each.
                bitmap = _postings(key[chosen] >> PLACE_BITS, key[chosen] & ((1 << PLACE_BITS) - 1), 1 << plane >> 1, size)
                length = len(bitmap["pair"])
                yield rows({"block": np.full(length, block), **bitmap}, length)

    return documents.select("doc_id", "text").mapInArrow(index, f"block long, place long, doc_id long, {DOCUMENT_FIELDS}, {INDEX_FIELDS}")


def pair_counts(bitmaps: DataFrame, second_size: int) -> DataFrame:
    """``pair``, the ``count`` of documents that link it, and whether it is ``best``: no pair with the same A id has more."""
    counts = bitmaps.where("weight = 0").groupBy("pair").agg(F.sum("documents").alias("count"))
    counts = checkpointed(counts.withColumn("a", F.floor(F.col("pair") / second_size)))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return checkpointed(counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best")))


def _scores(table: pa.Table) -> pa.Table:
    """Hand the counts of one block's pairs to its documents."""
    sums = np.zeros((2, 1 << PLACE_BITS), dtype=np.int64)
    weight = np.maximum(table.column("weight").to_numpy(), 1)
    gains = weight * table.column("count").to_numpy(), weight * table.column("best").to_numpy().astype(np.int64)
    dense = table.column("dense").to_numpy()
    bits = table.column("bits").to_pylist()
    sparse = np.flatnonzero(~dense)
    places = np.frombuffer(b"".join([bits[k] for k in sparse]), dtype="<u2")
    sizes = [len(bits[k]) // 2 for k in sparse]
    for total, gain in zip(sums, gains, strict=True):
        np.add.at(total, places, np.repeat(gain[sparse], sizes))
    for k in np.flatnonzero(dense):
        found = np.flatnonzero(np.unpackbits(np.frombuffer(bits[k], dtype=np.uint8)))
        for total, gain in zip(sums, gains, strict=True):
            total[found] += gain[k]
    place = np.flatnonzero(sums[0])
    block = np.full(len(place), table.column("block")[0].as_py())
    return pa.table({"block": block, "place": place, "count_sum": sums[0][place], "n_best": sums[1][place]})


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``doc_id`` and ``text``, its tokens, groups and links, and how well attested the links are.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups between common
    boundaries, ``n_links`` the links; ``count_sum`` adds up the links' numbers
    of documents, and ``n_best`` counts links whose number is the highest of
    their A id.  ``groups_sha256`` is a digest of the groups' ids, empty without
    tokens.  The index is stored in the shared folder."""
    spark = documents.sparkSession
    use_checkpoints(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/alignment-{uuid4().hex}"
    indexed(documents, byte_tokenizer, piece_model, block_bytes).write.parquet(path)
    stored = spark.read.parquet(path)
    bitmaps = stored.where("pair is not null").select("block", *(c.split()[0] for c in INDEX_FIELDS.split(", ")))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    counts = broadcast_if_small(pair_counts(bitmaps, pieces))
    scored = bitmaps.join(counts, "pair").select("block", "weight", "dense", "bits", "count", "best")
    scores = scored.groupBy("block").applyInArrow(_scores, "block long, place long, count_sum long, n_best long")
    rows = stored.where("pair is null").select("block", "place", "doc_id", *(c.split()[0] for c in DOCUMENT_FIELDS.split(", ")))
    return rows.join(scores, ["block", "place"], "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
