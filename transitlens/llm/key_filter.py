"""Sets of keys, such as those that occur in more than one text, as a filter of bounded size that every task can hold.

Keys are 64-bit hashes.  Tasks send 42 bits of each, sorted into ranges, so a
key costs four bytes however many there are.  Every range is counted by itself,
and its keys are marked in a bit map.  The filter lets a few other keys through
but never stops one of its own; beyond about a hundred million keys it lets
more through, as it doesn't grow any further.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.cluster import checkpointed
from transitlens.llm.words import mix

RANGE_BITS = 10
#: Keys that a task gathers before it sends them.
HELD = 1 << 21
#: Bits of the filter for each key, and most bits of a range.
KEY_BITS = 12
MOST_BITS = 1 << 20
PACKED_KEYS = "range int, keys binary"

_LOW = np.uint64(32)


def _binary(values: np.ndarray, heads: np.ndarray) -> pa.Array:
    bounds = (np.append(heads, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(bounds), pa.py_buffer(values.tobytes())])


def _by_range(keys: np.ndarray) -> pa.RecordBatch:
    keys = np.sort(keys >> np.uint64(64 - 32 - RANGE_BITS))
    # A third copy tells no more than the second.
    keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
    ranges = (keys >> _LOW).astype(np.int32)
    heads = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
    return pa.RecordBatch.from_arrays([pa.array(ranges[heads]), _binary(keys.astype("<u4"), heads)], names=["range", "keys"])


def packed_keys(texts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED_KEYS`` for arrays of keys, in which every text has each of its keys once."""
    held, size = [], 0
    for keys in texts:
        held.append(keys)
        size += len(keys)
        if size >= HELD:
            yield _by_range(np.concatenate(held))
            held, size = [], 0
    if size:
        yield _by_range(np.concatenate(held))


def _found(table: pa.Table, repeated: bool) -> pa.Table:
    keys = np.sort(np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype="<u4"))
    found = np.unique(keys[1:][keys[1:] == keys[:-1]] if repeated else keys)
    return pa.table({"range": table.column("range").slice(0, 1), "keys": pa.array([found.tobytes()], pa.binary()), "n": [len(found)]})


def _places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each 42-bit key in its range."""
    spread, last = mix(keys, seed=51), np.uint64(size - 1)
    return (spread & last).astype(np.int64), ((spread >> _LOW) & last).astype(np.int64)


class KeyFilter:
    """One row of bits per range of keys."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False for keys that are surely not in the filter."""
        keys = keys >> np.uint64(64 - 32 - RANGE_BITS)
        width = self.bits.shape[1]
        row = (keys >> _LOW).astype(np.int64) * width
        flat, found = self.bits.ravel(), np.ones(len(keys), dtype=bool)
        for place in _places(keys, 8 * width):
            found &= (flat[row + (place >> 3)] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        return found


def key_filter(packed: DataFrame, repeated: bool = True) -> KeyFilter:
    """The filter of all keys in rows of ``PACKED_KEYS``, or of those that they hold at least twice."""
    found = packed.groupBy("range").applyInArrow(lambda table: _found(table, repeated), f"{PACKED_KEYS}, n long")
    found = checkpointed(found)
    most = found.agg(F.max("n")).first()[0] or 0
    size = min(MOST_BITS, max(64, 1 << (KEY_BITS * most).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, keys in zip(batch.column("range").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                marked = np.zeros(size, dtype=bool)
                for place in _places(np.frombuffer(keys, dtype="<u4") | (np.uint64(number) << _LOW), size):
                    marked[place] = True
                bits = np.packbits(marked, bitorder="little").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([bits], pa.binary())], names=["range", "bits"])

    bits = np.zeros((1 << RANGE_BITS, size // 8), dtype=np.uint8)
    for row in found.where("n > 0").select("range", "keys").mapInArrow(mark, "range int, bits binary").collect():
        bits[row["range"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return KeyFilter(bits)
