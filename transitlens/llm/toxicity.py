"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Unlabelled text holds some toxic texts too, so it can't serve as clean
examples as it is.  The risk of calling a clean text toxic is instead
estimated as the unlabelled risk less the toxic texts' share of it (the class
prior), and is not allowed below zero; where a batch drives it below, that
batch's step is turned round (non-negative positive-unlabelled learning).

A text is judged by which known words and word beginnings it has anywhere in
it.  NULL and empty texts get the score of a text without known words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.words import mix, slices, span_hash, split_words

#: Most confirmed toxic texts, and most unlabelled ones, that a model is fitted on.
MOST_TOXIC = 4_000
MOST_UNLABELLED = 10_000
#: Word beginnings of these lengths count beside whole words, so inflected and
#: compound forms of a known insult are found too.
STEM_BYTES = (4, 5)


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words and word beginnings of a slice, and their texts."""
    words = split_words(texts, lower=True)
    stems = [span_hash(words.data, words.start, np.minimum(words.start + n, words.end)) for n in STEM_BYTES]
    terms = [words.hash, *(mix(h, seed=k) for k, h in enumerate(stems, 1))]
    return np.concatenate(terms), np.tile(words.row, len(terms))


@dataclass
class Model:
    """Weights of the known terms, in order of the terms' hashes, and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        term, text = _known(self.terms, *text_terms(texts))
        sums = np.bincount(text, self.weights[term], minlength=len(texts))
        return 1 / (1 + np.exp(-(sums + self.bias)))


def _known(terms: np.ndarray, found: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a known term's position and a text that has it."""
    if not len(terms):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    hit = terms[at] == found
    pairs = np.unique(text[hit] * len(terms) + at[hit])
    return pairs % len(terms), pairs // len(terms)


def _telling_terms(toxic: pa.Array, unlabelled: pa.Array, surprise: float, share: float) -> np.ndarray:
    """Terms that toxic texts use clearly more often than unlabelled ones.

    A term counts once a text.  It needs a ``share`` of the toxic texts and an
    excess of ``surprise`` standard errors.
    """

    def text_counts(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        terms, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for _, part in slices(texts):
            found, text = text_terms(part)
            if among is not None:
                at, _ = _known(among, found, text)
                new = among[at]
            else:
                order = np.lexsort((text, found))
                found, text = found[order], text[order]
                new = found[np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[: len(found)]]
            new, once = np.unique(new, return_counts=True)
            terms, at = np.unique(np.concatenate([terms, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, once])).astype(np.int64)
        return terms, counts

    terms, in_toxic = text_counts(toxic)
    often = in_toxic >= max(3, share * len(toxic))
    terms, in_toxic = terms[often], in_toxic[often]
    in_all = np.zeros(len(terms))
    found, counts = text_counts(unlabelled, terms)
    in_all[np.searchsorted(terms, found)] = counts
    usual = (in_all + 1) / (len(unlabelled) + 2)
    excess = (in_toxic - len(toxic) * usual) / np.sqrt(len(toxic) * usual * (1 - usual))
    return terms[excess >= surprise]


def fit(
    toxic: pa.Array,
    unlabelled: pa.Array,
    prior: float,
    surprise: float = 5.0,
    share: float = 0.01,
    epochs: int = 60,
    step: float = 0.05,
    decay: float = 1e-4,
    seed: int = 0,
) -> Model:
    """Fit the classifier with the non-negative positive-unlabelled risk.

    ``prior`` is the share of toxic texts among unlabelled ones.  Weights
    stay at zero or above: a term can only speak for toxicity.
    """
    prior = min(max(prior, 1e-3), 0.5)
    bias = float(np.log(prior / (1 - prior)))
    terms = _telling_terms(toxic, unlabelled, surprise, share) if len(toxic) and len(unlabelled) else []
    size = len(terms)
    if not size:
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0), bias)

    def matrix(texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), size + 1), dtype=np.float32)
        out[:, size] = 1
        for row, part in slices(texts):
            term, text = _known(terms, *text_terms(part))
            out[text + row, term] = 1
        return out

    positive, other = matrix(toxic), matrix(unlabelled)
    weights = np.append(np.zeros(size), bias)
    mean, square, steps = np.zeros(size + 1), np.zeros(size + 1), 0
    random = np.random.default_rng(seed)
    batches = max(1, len(other) // 1000)

    def slope(rows: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Mean logistic loss of texts against a label, and its gradient."""
        margin = label * (rows @ weights)
        return np.logaddexp(0, -margin).mean(), (-label / (1 + np.exp(np.clip(margin, -50, 50)))) @ rows / len(rows)

    for _ in range(epochs):
        positives = np.array_split(random.permutation(len(positive)), batches)
        others = np.array_split(random.permutation(len(other)), batches)
        for p, u in zip(positives, others, strict=True):
            if not len(p):
                continue
            _, as_toxic = slope(positive[p], 1)
            toxic_risk, toxic_slope = slope(positive[p], -1)
            all_risk, all_slope = slope(other[u], -1)
            clean = all_slope - prior * toxic_slope
            gradient = prior * as_toxic + clean if all_risk >= prior * toxic_risk else -clean
            gradient[:size] += decay * weights[:size]
            steps += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weights -= step * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
            np.maximum(weights[:size], 0, out=weights[:size])
    return Model(terms, weights[:size], float(weights[size] - _cut(positive @ weights, other @ weights)))


def _cut(toxic: np.ndarray, unlabelled: np.ndarray) -> float:
    """The margin to call toxic from: the one with the largest recall squared over share of texts called toxic.

    That measure ranks cuts as the F-score does, without needing clean examples.
    """
    toxic, unlabelled = np.sort(toxic), np.sort(unlabelled)
    margins = np.unique(np.concatenate([toxic, unlabelled]))
    if len(margins) < 2:
        return 0.0
    cuts = (margins[1:] + margins[:-1]) / 2
    recall = 1 - np.searchsorted(toxic, cuts) / len(toxic)
    called = 1 - np.searchsorted(unlabelled, cuts) / len(unlabelled)
    return float(cuts[np.argmax(recall**2 / (called + 1 / len(unlabelled)))])


def fit_from_labels(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on documents marked toxic in ``labels`` and on a sample of all others.

    The others count as unlabelled, whether they have a label or not.
    At most ``MOST_TOXIC`` and ``MOST_UNLABELLED`` texts are used, those with
    the lowest hashes of their ids.  The class prior is the labelled share of
    toxic documents, over those of the others that have no label.
    """
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.agg(F.avg("toxic")).first()[0] or 0.0

    def sample(ids: DataFrame, most: int) -> pa.Array:
        chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "text").toArrow()
        return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"].combine_chunks()

    known = documents.select("doc_id").where(F.col("doc_id").isNotNull())
    toxic = sample(marks.where("toxic = 1").select("doc_id"), MOST_TOXIC)
    unlabelled = sample(known.join(marks.where("toxic = 1"), "doc_id", "left_anti"), MOST_UNLABELLED)
    documents_known, marked = known.distinct().count(), marks.agg(F.count("*"), F.sum("toxic")).first()
    without_label = max(documents_known - marked[0], 0) / max(documents_known - (marked[1] or 0), 1)
    return fit(toxic, unlabelled, float(prior) * without_label)


def score(documents: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Replace the text by its toxicity score from 0 to 1; all other columns are kept."""
    kept = documents.drop(name)
    fields = [f for f in kept.schema.fields if f.name != text]
    schema = T.StructType([*fields, T.StructField(name, T.DoubleType(), False)])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(text)):
                others = [batch.column(f.name).slice(row, len(part)) for f in fields]
                yield pa.RecordBatch.from_arrays([*others, pa.array(model.scores(part))], names=schema.names)

    return kept.mapInArrow(rate, schema)
