"""Byte-level BPE encoding that stays fast on very long pre-tokens, and decoding.

A text is cut into pre-tokens by a split pattern, and each is merged on its
own: the pair of neighbours with the lowest rank first, the leftmost of equals.
Pairs wait in one bucket per rank.  A hierarchical bitmap marks the buckets in
use, so the next rank is found by three looks at the lowest set bit, whatever
the length of the pre-token.  Entries whose parts have changed since are skipped
when they come up.

A NULL text counts as empty and has no ids.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The usual split into contractions, words, numbers, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens a codec remembers before it starts afresh.
MOST_TOKENS = 1_000_000
#: Bits of a rank that one level of the bitmap resolves.
_BITS = 9
_LOW = (1 << _BITS) - 1
#: Stands for the rank of parts that don't merge; it comes after all others.
NO_PAIR = 1 << 2 * _BITS


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The merge ranks of a rank file: a base64 token and its rank on every line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class RankQueue:
    """Positions by rank, lowest rank first and leftmost position first; ranks below 2**18."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.top = 0
        self.bottom: dict[int, int] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank >> _BITS
        bits = self.bottom.get(word, 0)
        self.bottom[word] = bits | 1 << (rank & _LOW)
        if not bits:
            self.top |= 1 << word

    def pop(self) -> tuple[int, int] | None:
        top = self.top
        if not top:
            return None
        word = (top & -top).bit_length() - 1
        bits = self.bottom[word]
        rank = word << _BITS | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        bits &= bits - 1
        self.bottom[word] = bits
        if not bits:
            self.top = top & top - 1
        return rank, bucket.pop()


def merge(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token.

    A pair can only be next if neither neighbouring pair ranks before it, so
    pairs enter the queue when that holds; fewer entries turn stale."""
    whole = ranks.get(token)
    if whole is not None:
        return [whole]
    size = len(token)
    # A part starts at its position and ends where the next one starts.  The
    # place after the last part stands for the end, where no pair begins.
    following = list(range(1, size + 2))
    previous = list(range(-1, size))
    rank_of = ranks.get
    rank_at = [rank_of(token[k : k + 2], NO_PAIR) for k in range(size - 1)] + [NO_PAIR] * 3
    queue = RankQueue()
    before = NO_PAIR
    for part in range(size - 1):
        rank = rank_at[part]
        if before > rank <= rank_at[part + 1]:
            queue.push(rank, part)
        before = rank
    while entry := queue.pop():
        rank, part = entry
        if rank_at[part] != rank:
            continue
        gone, left = following[part], previous[part]
        right = following[part] = following[gone]
        previous[right] = part
        was_right, rank_at[gone] = rank_at[gone], NO_PAIR
        own = rank_at[part] = rank_of(token[part : following[right]], NO_PAIR) if right < size else NO_PAIR
        beyond = rank_at[right]
        near = NO_PAIR
        if left >= 0:
            was_left = rank_at[left]
            near = rank_at[left] = rank_of(token[left:right], NO_PAIR)
            outer = previous[left]
            far = rank_at[outer] if outer >= 0 else NO_PAIR
            if far > near <= own and near != NO_PAIR:
                queue.push(near, left)
            # The next pairs on either side enter if only the old pair held them back.
            if was_left < far <= near and far != NO_PAIR and (previous[outer] < 0 or rank_at[previous[outer]] > far):
                queue.push(far, outer)
        if near > own <= beyond and own != NO_PAIR:
            queue.push(own, part)
        if was_right <= beyond < own and beyond <= rank_at[following[right]]:
            queue.push(beyond, right)
    ids, part = [], 0
    while part < size:
        ids.append(ranks[token[part : following[part]]])
        part = following[part]
    return ids


class BytePairCodec:
    """Encodes texts to ids and back.

    Pre-tokens are remembered with their ids, up to a bounded number."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        if max(ranks.values(), default=0) >> 2 * _BITS:
            raise ValueError("ranks must lie below 2**18")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        tokens = self.split.findall(text or "")
        if len(self.known) > MOST_TOKENS:
            self.known.clear()
        known = self.known
        for token in tokens:
            if token not in known:
                known[token] = array("i", merge(token.encode(), self.ranks)).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, tokens)), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_byte_pairs(frame: DataFrame, ranks: bytes, pattern: str = PATTERN, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the ids of every row's text.

    ``ranks`` is the content of a rank file.  An existing column ``name`` is
    replaced; all others are kept."""
    kept = frame.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType(), False), False)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(read_ranks(ranks), pattern)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = pa.array([codec.encode(t.as_py()) for t in part.column(text)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, name])

    return kept.mapInArrow(encode, schema)
