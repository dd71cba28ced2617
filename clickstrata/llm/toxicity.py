"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's features are the distinct hashes of its words, its pairs of neighbouring words and its pairs with
one word between.  Learning rates are kept per feature and an L1 penalty leaves most weights at zero; only
the others are sent to the tasks that score.

Defined cases: a null, empty or wordless text scores by the intercept alone; rows that repeat an id are
scored each; without labels of both kinds every score is the share of label 1 (0 without labels); an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.frames import fitted, labelled_sample, number_rows
from clickstrata.llm.text_arrays import MARKS, Texts, buckets, word_hashes

BITS = 22
#: Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 16_000


@dataclass(frozen=True)
class Ftrl:
    """Learning settings: rate, its smoothing, and the L1 and L2 penalties."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    passes: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """The intercept and the weights that are not zero, ordered by feature."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        table = np.zeros(1 << BITS, bool)
        table[self.features] = True
        total = np.full(len(column), self.intercept)
        owners, found = [], []
        for place, first in _features(Texts.of(column)):
            known = np.flatnonzero(table[place])
            owners.append(np.searchsorted(first, known, "right") - 1)
            found.append(place[known])
        pairs = np.unique(np.concatenate(owners) << BITS | np.concatenate(found))
        weights = self.weights[np.searchsorted(self.features, pairs & ((1 << BITS) - 1))]
        total += np.bincount(pairs >> BITS, weights, len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of words, pairs and skip-pairs, each with the position of every text's first one."""
    words, first = word_hashes(texts, MARKS)
    yield buckets(words, BITS), first
    for gap, factor in ((1, np.uint64(0xA0761D6478BD642F)), (2, np.uint64(0xE7037ED1A0B428DB))):
        if len(words) <= gap:
            continue
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        whole = owner[gap:] == owner[:-gap]
        pairs = (words[:-gap] * factor + words[gap:])[whole]
        yield buckets(pairs ^ (pairs >> np.uint64(31)), BITS), np.searchsorted(owner[:-gap][whole], np.arange(len(texts) + 1))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i in range(batch.num_rows):
            found = [place for place, _ in _features(Texts.of(batch.column("text").slice(i, 1)))]
            rows.append(np.unique(np.concatenate(found)).astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "features"]
        )


def fit_rows(rows: Sequence[np.ndarray], labels: Sequence[int], settings: Ftrl = Ftrl()) -> ToxicityModel:
    """A model of the distinct feature numbers and the 0/1 label of each row, taken in the order given."""
    share = float(np.mean(labels)) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(30.0 * (2 * share - 1), np.empty(0, np.int64), np.empty(0))
    z, n = np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)
    intercept = np.log(share / (1 - share))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for row, label in zip(rows, labels):
            w = weights(row)
            gradient = 1 / (1 + np.exp(-np.clip(intercept + w.sum(), -30, 30))) - label
            grown = n[row] + gradient**2
            z[row] += gradient - (np.sqrt(grown) - np.sqrt(n[row])) / settings.alpha * w
            n[row] = grown
    used = np.flatnonzero(np.abs(z) > settings.l1)
    return ToxicityModel(float(intercept), used, weights(used))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, rows: int = SAMPLE_ROWS,
    settings: Ftrl = Ftrl(),
) -> ToxicityModel:
    """A model of ``labels.toxic``, learned from at most ``rows`` labelled documents outside the held-out fold.

    Features are made in many tasks; one task learns from those of the bounded sample."""
    sample = labelled_sample(docs, labels, "toxic", folds, held_out, rows)
    sample = sample.select("doc_id", F.col("label").cast("int").alias("label"), F.lower("text").alias("text"))
    kind = sample.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(_feature_rows, f"doc_id {kind}, label int, features binary")
    return fitted(found, ["features", "label"], partial(_fit_features, settings=settings))


def _fit_features(features: pa.ChunkedArray, labels: pa.ChunkedArray, settings: Ftrl) -> ToxicityModel:
    return fit_rows(number_rows(features, np.int32), labels.to_pylist(), settings)


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 512):
            batch = whole.slice(start, 512)
            scores = pa.array(model.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "toxicity"])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, toxicity``: a score between 0 and 1 for every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(
        partial(_score_batches, model=model), f"doc_id {kind}, toxicity double"
    )


def _keep_batches(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel, limit: float
) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 512):
            batch = whole.slice(start, 512)
            clean = pa.array(model.scores(batch.columns[-1]) < limit)
            yield pa.RecordBatch.from_arrays(batch.columns[:-1], batch.schema.names[:-1]).filter(clean)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, columns unchanged."""
    rows = docs.select(*[docs[c] for c in docs.columns], F.lower(docs["text"]).alias("_lower_text"))
    return rows.mapInArrow(partial(_keep_batches, model=model, limit=limit), docs.schema)
