"""Words of whole text columns as flat numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Every word gets a 64-bit hash of its bytes, so equal words
of any text, task or run share it; sequences of words are hashed from those.
Texts are taken in slices of bounded size, which keeps a task's memory
independent of the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values that spreads every input bit."""
    x = values.astype(np.uint64, copy=True)
    x += np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(256), seed=7)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of base, modulo 2**64."""
    out = np.ones(1 << bits, dtype=np.uint64)
    step = base
    for k in range(bits):
        out[1 << k : 2 << k] = out[: 1 << k] * np.uint64(step)
        step = step * step % (1 << 64)
    return out


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive pieces of a string column with the row each starts at.

    A piece holds at most ``limit`` bytes, or one longer text.  NULL becomes
    an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield row, texts.slice(row, stop - row)
        row = stop


@dataclass
class Words:
    """The words of several texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string array without NULLs, and each text's bounds in them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, or of 64-bit values, from one running sum over all of them."""
    bits = max(1, len(data).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _BYTE_VALUE[data] if data.dtype == np.uint8 else data
    np.cumsum(values * _powers(_BASE, bits)[: len(data)], out=sums[1:])
    value = (sums[end] - sums[start]) * _powers(_BASE_INVERSE, bits)[start]
    return mix(value ^ mix((end - start).astype(np.uint64)))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of a slice; ``lower`` first maps A-Z to a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads] = inside[heads]
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hash(data, start, end))


def sequence_hash(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, by its first position.

    Runs that cross from one text to the next are included; mask them with
    :func:`whole_runs`.
    """
    n = max(0, len(values) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + values[k : k + n]
    return mix(out, seed=seed + length)


def whole_runs(words: Words, length: int) -> np.ndarray:
    """The first positions of the runs of ``length`` words that lie in one text."""
    last = np.repeat(words.first[1:], words.counts) - length
    return np.flatnonzero(np.arange(len(last)) <= last)
