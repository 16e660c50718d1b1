"""SentencePiece encoding that keeps source offsets, and decoding.

The text is normalised here: the longest prefix found in the model's compiled
character map is replaced, and every normalised byte remembers the source
byte it came from.  The library then only segments normalised text, and each
piece is projected back to the source bytes it covers.

A NULL text counts as empty.  An empty text gives the begin and end ids only.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE_MARK = "▁"
#: Segmented chunks a codec remembers before it starts afresh.
MOST_CHUNKS = 400_000


def _message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 0x7F) << shift
            at, shift = at + 1, shift + 7
            if byte < 0x80:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else (8 if key & 7 == 1 else 4, at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


class CharacterMap:
    """A compiled character map: a double-array trie of source prefixes with their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.replacements = compiled[4 + size :]

    def longest_prefix(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``source[at:]`` and its replacement."""
        if not self.units:
            return None
        found = None
        node = self._children(self.units[0])
        for end in range(at, len(source)):
            node ^= source[end]
            unit = self.units[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class Normaliser:
    """Normalises text as the model asks and aligns the result with its source."""

    def __init__(self, model: bytes):
        spec = dict(_message_fields(dict(_message_fields(model)).get(3, b"")))
        self.map = CharacterMap(spec.get(2, b""))
        self.dummy_prefix = bool(spec.get(3, 1))
        self.trim_spaces = bool(spec.get(4, 1))
        if not spec.get(5, 1):
            raise ValueError("models that keep plain spaces are not supported")

    @property
    def by_word(self) -> bool:
        """Whether each word can be normalised apart from its neighbours."""
        return not self.map.units and not self.trim_spaces and self.dummy_prefix

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte offset."""
        source = text.encode()
        out, origin = bytearray(), []
        at = 0
        while at < len(source):
            found = self.map.longest_prefix(source, at)
            if found:
                size, new = found
                starts = [at] * len(new)
            else:
                lead = source[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new, starts = source[at : at + size], range(at, at + size)
            if self.trim_spaces and (not out or out.endswith(b" ")):
                kept = new.lstrip(b" ")
                new, starts = kept, starts[len(new) - len(kept) :]
            out += new
            origin += starts
            at += size
        end = at
        if self.trim_spaces:
            while out.endswith(b" "):
                out.pop()
                end = origin.pop()
        if not out:
            return "", np.zeros(1, dtype=np.int64)
        if self.dummy_prefix:
            out, origin = b" " + out, [origin[0], *origin]
        marked = np.frombuffer(bytes(out), dtype=np.uint8) == 0x20
        aligned = np.repeat(np.array(origin, dtype=np.int64), np.where(marked, 3, 1))
        return out.decode().replace(" ", SPACE_MARK), np.append(aligned, end)


class PieceCodec:
    """Encodes texts to ids with source spans, and decodes ids.

    Where the model normalises words independently and no piece runs from one
    word into the next, words are segmented once and remembered; the number of
    remembered words is bounded.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalise = Normaliser(model)
        # A later copy of a message overrides the earlier one field by field:
        # no map, no added prefix, no space removal.
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a\x06\x12\x00\x18\x00\x20\x00")
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        self.width = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.unknown = self.library.unk_id()
        crossing = any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        self.by_word = self.normalise.by_word and not crossing
        self.ends = self.library.bos_id(), self.library.eos_id()
        self.known: dict[str, bytes] = {}
        self.sizes: dict[str, int] = {}

    def _segment(self, normalised: str, origin: np.ndarray) -> np.ndarray:
        """Rows of id, first and end source byte for each piece of normalised text."""
        ids = np.array(self.segmenter.encode(normalised), dtype=np.int64)
        widths = self.width[ids]
        if self.unknown in ids:
            texts = self.segmenter.encode(normalised, out_type=str)
            widths = np.array([w if i != self.unknown else len(t.encode()) for i, w, t in zip(ids, widths, texts, strict=True)])
        ends = np.cumsum(widths)
        return np.stack([ids, origin[ends - widths], origin[ends]], axis=1).astype(np.int32)

    def _learn(self, words: set[str]) -> None:
        """Remember, for each new word, its ids and their source widths with the space before it."""
        new = list(words - self.known.keys())
        if not new:
            return
        if len(self.known) + len(new) > MOST_CHUNKS:
            self.known.clear()
            new = list(words)
        ids = self.segmenter.encode([SPACE_MARK + w for w in new], num_threads=1)
        ends = np.cumsum([len(i) for i in ids])
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=ends[-1])
        widths = self.width[flat]
        widths[np.append(0, ends[:-1])] -= len(SPACE_MARK.encode()) - 1
        data = np.stack([flat, widths], axis=1).astype(np.int32).tobytes()
        bounds = [0, *(ends * 8).tolist()]
        self.known.update(zip(new, [data[a:b] for a, b in pairwise(bounds)], strict=True))

    def _words(self, text: str) -> list[str]:
        """The words of a text.  An empty one says that the text must be segmented as a whole.

        So it must where the text itself has space marks, which merge with those between words."""
        return text.split(" ") if self.by_word and SPACE_MARK not in text else [""]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text one row per id: the id, and the first and end source byte it covers.

        The begin and end ids cover nothing.
        """
        texts = [t or "" for t in texts]
        words = [self._words(t) for t in texts]
        plain = ["" not in w for w in words]
        self._learn(set().union(*(w for w, ok in zip(words, plain, strict=True) if ok)))
        return [self._rows(t, w if ok else None) for t, w, ok in zip(texts, words, plain, strict=True)]

    def count_all(self, texts: list[str | None]) -> list[int]:
        """The number of pieces of each text, without begin and end ids."""
        words = [self._words(t or "") for t in texts]
        plain = ["" not in w for w in words]
        new = list(set().union(*(w for w, ok in zip(words, plain, strict=True) if ok)) - self.sizes.keys())
        if len(self.sizes) + len(new) > MOST_CHUNKS:
            self.sizes.clear()
            return self.count_all(texts) if len(new) <= MOST_CHUNKS // 2 else [len(r) - 2 for r in self.encode_all(texts)]
        self.sizes.update(zip(new, map(len, self.segmenter.encode([SPACE_MARK + w for w in new], num_threads=1)), strict=True))
        size = self.sizes.__getitem__
        return [
            sum(map(size, w)) if ok else len(self._rows(t or "", None)) - 2
            for t, w, ok in zip(texts, words, plain, strict=True)
        ]

    def _rows(self, text: str, words: list[str] | None) -> np.ndarray:
        if words:
            pairs = np.frombuffer(b"".join([self.known[w] for w in words]), dtype=np.int32).reshape(-1, 2)
            out = np.zeros((len(pairs) + 2, 3), dtype=np.int32)
            out[1:-1, 0] = pairs[:, 0]
            # The first word has no space before it in the source.
            np.subtract(np.cumsum(pairs[:, 1]), 1, out=out[1:-1, 2])
            np.maximum(out[1:-1, 2] - pairs[:, 1], 0, out=out[1:-1, 1])
        else:
            normalised, origin = self.normalise(text)
            body = self._segment(normalised, origin) if normalised else np.zeros((0, 3), dtype=np.int32)
            out = np.concatenate([np.zeros((1, 3), np.int32), body, np.zeros((1, 3), np.int32)])
        out[0, 0], out[-1, 0] = self.ends
        out[-1, 1:] = out[-2, 2]
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def encode_pieces(frame: DataFrame, model: bytes, text: str = "text", name: str = "pieces") -> DataFrame:
    """Add an array of (id, start, end) to every row: the ids of its text and their source byte spans.

    ``model`` is the content of a model file.  An existing column ``name`` is
    replaced; all others are kept.
    """
    piece = T.StructType([T.StructField(n, T.IntegerType(), False) for n in ("id", "start", "end")])
    kept = frame.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.ArrayType(piece, False), False)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                rows = codec.encode_all(part.column(text).to_pylist())
                flat = np.concatenate(rows)
                values = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], names=["id", "start", "end"])
                offsets = pa.array(np.cumsum([0, *map(len, rows)]), type=pa.int32())
                column = pa.ListArray.from_arrays(offsets, values)
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, name])

    return kept.mapInArrow(encode, schema)
