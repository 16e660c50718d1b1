"""Locally consistent grammars of word sequences by recompression.

Rounds replace runs of one word, then neighbouring pairs, by new symbols.
Whether two neighbours merge depends on their names alone: a round deals all
names into two halves by a hash, and a name of the first half merges with a
following one of the second.  New names are hashes of what they replace, so
they are global: equal passages anywhere get equal symbols inside, whatever
task parses them, without a shared dictionary.

Next to a passage's ends, symbols may depend on the words around it.  Every
symbol therefore carries its context, the words that decide that it exists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from transitlens.llm.words import Words, mix, span_hash

ROUNDS = 3


@dataclass
class Symbols:
    """Symbols in text order: their names, words ``start`` to ``end``, context ``low`` to ``high``, and texts."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray

    def neighbours(self) -> np.ndarray:
        """Whether each symbol but the last is followed by one of its text."""
        return self.text[1:] == self.text[:-1]

    def merged(self, heads: np.ndarray, names: np.ndarray, low: np.ndarray, high: np.ndarray) -> Symbols:
        """The symbols after joining each head with those up to the next head."""
        last = np.append(heads[1:], len(self.name)) - 1
        return Symbols(names, self.start[heads], self.end[last], low, high, self.text[heads])


def _merge_runs(s: Symbols) -> Symbols:
    """Equal neighbours become one symbol; that a run ends where it does takes the words next to it."""
    same = (s.name[1:] == s.name[:-1]) & s.neighbours()
    heads = np.flatnonzero(np.append(True, ~same))
    sizes = np.diff(np.append(heads, len(s.name)))
    names = np.where(sizes > 1, mix(s.name[heads] + mix(sizes, seed=31)), s.name[heads])
    last = heads + sizes - 1
    return s.merged(heads, names, s.low[heads] - 1, s.high[last] + 1)


def _merge_pairs(s: Symbols, round_number: int) -> Symbols:
    first_half = (mix(s.name, seed=40 + round_number) & np.uint64(1)).astype(bool)
    joins = first_half[:-1] & ~first_half[1:] & s.neighbours()
    second = np.append(False, joins)
    heads = np.flatnonzero(~second)
    paired = np.append(joins, False)[heads]
    partner = np.minimum(heads + 1, len(s.name) - 1)
    before = np.maximum(heads - 1, 0)
    names = np.where(paired, mix(s.name[heads] * np.uint64(0x9E3779B97F4A7C15) + s.name[partner]), s.name[heads])
    # A symbol that stays alone does so because of its neighbour on one side.
    opens = first_half[heads]
    low = np.where(paired | opens, s.low[heads], np.minimum(s.low[before], s.low[heads]))
    high = np.where(paired | opens, np.maximum(s.high[partner], s.high[heads]), s.high[heads])
    # At either end of a text there is no neighbour; the end itself decides.
    ends_text = np.append(~s.neighbours(), True)[heads]
    starts_text = np.append(True, ~s.neighbours())[heads]
    high = np.where(opens & ends_text & ~paired, s.high[heads] + 1, high)
    low = np.where(~opens & starts_text & ~paired, s.low[heads] - 1, low)
    return s.merged(heads, names, low, high)


def parse(words: Words, rounds: int = ROUNDS) -> list[Symbols]:
    """The symbols of a slice's texts after each round."""
    at = np.arange(len(words.hash))
    symbols = Symbols(words.hash, at, at + 1, at, at + 1, words.row)
    if not len(at):
        return []
    symbols, levels = _merge_runs(symbols), []
    for k in range(rounds):
        symbols = _merge_pairs(symbols, k)
        levels.append(symbols)
    return levels


def _best_symbol(symbols: Symbols, words: np.ndarray, size: int) -> np.ndarray:
    """For the window at each word, the longest symbol whose context it holds, by name among equals.

    The name covers the words of the whole context, which makes it as telling
    as a longer symbol.
    """
    length = symbols.end - symbols.start
    inside = (symbols.low >= 0) & (symbols.high <= len(words)) & (symbols.high - symbols.low <= size)
    use = np.flatnonzero((length > 1) & inside)
    names = span_hash(words, symbols.low[use], symbols.high[use])
    rank = ((15 - np.minimum(length[use], 15)).astype(np.uint64) << np.uint64(60)) | (names >> np.uint64(4))
    first, last = symbols.high[use] - size, symbols.low[use]
    best = np.full(len(words), 2**64 - 1, dtype=np.uint64)
    for k in range(size):
        at = first + k
        ok = (at <= last) & (at >= 0)
        np.minimum.at(best, at[ok], rank[ok])
    return best


def window_symbols(levels: list[Symbols], windows: np.ndarray, size: int, words: np.ndarray) -> np.ndarray:
    """For each window of ``size`` words, the name of a symbol that every copy of the window has too.

    The last round that has such a symbol provides it; 0 stands for none.
    ``windows`` are positions in ``words``, the hashes of all words.
    """
    found = np.zeros(len(windows), dtype=np.uint64)
    for symbols in reversed(levels):
        left = np.flatnonzero(found == 0)
        if not len(left):
            break
        best = _best_symbol(symbols, words, size)[windows[left]]
        found[left] = np.where(best == np.uint64(2**64 - 1), np.uint64(0), best | np.uint64(1))
    return found
