"""Quality rules learned as an ordered list of threshold conditions.

Statistics of labelled texts teach the rules by sequential covering: a rule
grows by adding the threshold that best separates poor from good texts,
is pruned on texts it has not seen, and the texts it covers are set aside
before the next rule is grown.  The result is a readable list of conditions
that becomes one ordered Spark ``CASE`` expression.

NULL and empty texts have statistics of 0.  Labels that are NULL teach
nothing; without any poor example the list is empty and keeps every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.words import (
    mix,
    sequence_hash,
    slices,
    span_hash,
    split_words,
    whole_runs,
)

#: Most labelled texts the rules are learned from.
MOST_EXAMPLES = 20_000
#: Counts taken from each whole text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?", dtype=np.uint8))
REPEAT_WINDOW = 3


def _repeats(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each key occurs in its row."""
    _, inverse, counts = np.unique(mix(keys ^ mix(rows, seed=1)), return_inverse=True, return_counts=True)
    return counts[inverse]


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a slice."""
    words = split_words(texts)
    data, offsets, rows = words.data, words.offsets, len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    spaces = np.isin(data, np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
    # Lines end at line feeds and at the ends of texts.
    inner = np.flatnonzero(data == ord("\n"))
    line_start = np.sort(np.concatenate([offsets[:-1], inner + 1]))
    line_row = np.sort(np.concatenate([np.arange(rows), np.searchsorted(offsets, inner, side="right") - 1]))
    line_end = np.sort(np.concatenate([offsets[1:], inner]))
    full = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    hashes, line_row = span_hash(data, line_start[full], line_end[full]), line_row[full]
    first_lines = np.unique(mix(hashes ^ mix(line_row, seed=1)), return_index=True)[1]
    dup_lines = np.bincount(line_row, minlength=rows) - np.bincount(line_row[first_lines], minlength=rows)

    at = whole_runs(words, REPEAT_WINDOW)
    word_row = words.row
    twice = at[_repeats(sequence_hash(words.hash, REPEAT_WINDOW)[at], word_row[at]) > 1]
    covered = np.zeros(len(words.hash), dtype=bool)
    for k in range(REPEAT_WINDOW):
        covered[twice + k] = True
    return {
        "n_words": words.counts,
        "word_chars": per_text(((data & 0xC0) != 0x80) & ~spaces),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(word_row[covered], minlength=rows),
        "n_capitals": per_text(_CAPITAL[data]),
        "n_marks": per_text(_MARK[data]),
    }


def with_text_counts(frame: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the counts of ``COUNTS`` of each row's text; columns of those names are replaced."""
    kept = frame.drop(*COUNTS)
    fields = [f for f in kept.schema.fields if keep_text or f.name != text]
    schema = T.StructType([*fields, *(T.StructField(n, T.LongType(), False) for n in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(text)):
                counts = text_counts(part)
                others = [batch.column(f.name).slice(row, len(part)) for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [*others, *(pa.array(counts[n].astype(np.int64)) for n in COUNTS)], names=schema.names
                )

    return kept.mapInArrow(count, schema)


#: What the learned conditions compare, as numerator and denominator: shares
#: do not depend on a text's length.
SHARES = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    share: str
    above: bool
    threshold: float

    def holds(self, shares: pd.DataFrame) -> np.ndarray:
        values = shares[self.share].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        over, under = (F.col(c).cast("double") for c in SHARES[self.share])
        value = F.when(under > 0, over / under).otherwise(0.0)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def shares_of(counts: pd.DataFrame) -> pd.DataFrame:
    """The compared shares of rows of counts; 0 where the denominator is 0."""
    return pd.DataFrame(
        {n: counts[a] / counts[b].where(counts[b] > 0, 1) * (counts[b] > 0) for n, (a, b) in SHARES.items()}
    )


def _covers(rule: Rule, shares: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(shares) for c in rule]) if rule else np.ones(len(shares), dtype=bool)


def _best_condition(shares: pd.DataFrame, poor: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain for poor texts (FOIL's measure)."""
    base = np.log2(max(poor.mean(), 1e-9))
    best, choice = 0.0, None
    for name in SHARES:
        values = shares[name].to_numpy()
        order = np.argsort(values, kind="stable")
        ranked, hits = values[order], np.cumsum(poor[order])
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
        for above in (False, True):
            positives = hits[-1] - hits[cuts] if above else hits[cuts]
            total = len(values) - 1 - cuts if above else cuts + 1
            gain = positives * (np.log2(np.maximum(positives, 1e-9) / total) - base)
            if len(gain) and gain.max() > best:
                at = cuts[gain.argmax()]
                best, choice = gain.max(), Condition(name, above, float((ranked[at] + ranked[at + 1]) / 2))
    return best, choice


def learn_rules(
    counts: pd.DataFrame, poor: np.ndarray, most_rules: int = 8, precision: float = 0.9, seed: int = 0
) -> list[Rule]:
    """An ordered list of conjunctions that each find poor texts.

    A rule is kept while at least ``precision`` of the texts it covers, among
    those held back for pruning, are poor; so rules rather leave poor texts in
    than take good ones out.
    """
    shares, poor = shares_of(counts).reset_index(drop=True), np.asarray(poor, dtype=bool)
    pruning = np.random.default_rng(seed).random(len(shares)) < 1 / 3
    rules: list[Rule] = []
    left = np.ones(len(shares), dtype=bool)
    while len(rules) < most_rules and (left & poor & ~pruning).sum() >= 2:
        grow, prune = shares[left & ~pruning], shares[left & pruning]
        grow_poor, prune_poor = poor[left & ~pruning], poor[left & pruning]
        rule: Rule = ()
        while len(rule) < 4:
            inside = _covers(rule, grow)
            if grow_poor[inside].all():
                break
            _, condition = _best_condition(grow[inside], grow_poor[inside])
            if condition is None:
                break
            rule += (condition,)

        def worth(candidate: Rule, prune=prune, prune_poor=prune_poor) -> float:
            hit = _covers(candidate, prune)
            found = prune_poor[hit].sum()
            return (2 * found - hit.sum()) / max(hit.sum(), 1) if candidate else -1.0

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        hit = _covers(rule, shares) & left
        checked = hit & pruning
        sample = checked if checked.any() else hit
        if not rule or not hit.any() or poor[sample].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def passes(rules: list[Rule]) -> Column:
    """An ordered conditional: false at the first rule that covers the row, else true."""
    verdict = None
    for rule in rules:
        condition = rule[0].column()
        for other in rule[1:]:
            condition = condition & other.column()
        verdict = F.when(condition, False) if verdict is None else verdict.when(condition, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, most: int = MOST_EXAMPLES
) -> DataFrame:
    """Texts with a label: at most ``most`` label rows, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_rules(documents: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> list[Rule]:
    """Learn rules from documents labelled with a ``quality`` of 1 (good) or 0 (poor)."""
    sample = with_text_counts(labelled_sample(documents, labels, "quality", most)).toPandas()
    sample = sample.sort_values(list(sample.columns), kind="stable")
    return learn_rules(sample, sample["label"].to_numpy() == 0)


def fails_base_check() -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(documents: DataFrame, rules: list[Rule], keep_text: bool = False) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``."""
    return (
        with_text_counts(documents, keep_text=keep_text)
        .withColumn("base_failed", fails_base_check())
        .withColumn("kept", ~F.col("base_failed") & passes(rules))
    )
