"""Quality scores from supervised subword embeddings.

Every word, pair of neighbouring words and run of characters has a hashed, learned vector; a text is the mean
of its vectors and a softmax over two classes reads it.  Pairs are hashed by the difference of their words,
so a word that repeats itself is always the same feature.  Training is stochastic gradient descent on a
bounded sample.  The softmax is linear in the mean, so for scoring each vector folds into one number.

Defined cases: a null or empty text scores by the intercept alone; rows that repeat an id are scored each;
without labels of both kinds every score is the share of label 1 (0 without labels); an empty table gives an
empty result.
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
from clickstrata.llm.text_arrays import (
    BLANKS, Texts, buckets, character_grams, counted, gram_sums, word_hashes, word_sums,
)

BITS = 16
#: Lengths in bytes of the character runs.
GRAMS = (3, 4)
#: Labelled documents that the vectors are learned from, at most.
SAMPLE_ROWS = 4_000


@dataclass(frozen=True)
class Training:
    """Vector length, first learning rate, passes over the sample and the seed of the first vectors."""

    dimensions: int = 8
    rate: float = 2.0
    passes: int = 5
    seed: int = 42


def _word_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words and of pairs, each with the position of every text's first one."""
    words, first = word_hashes(texts, BLANKS)
    yield buckets(words, BITS), first
    if len(words) > 1:
        pairs = buckets(words[1:] - words[:-1] + np.uint64(1), BITS)
        pairs[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(words))] - 1] = 1 << BITS  # of two texts
        yield np.append(pairs, 1 << BITS), first


def _sizes(texts: Texts) -> np.ndarray:
    """The number of features of each text."""
    length = texts.ends - texts.starts
    _, first = word_hashes(texts, BLANKS)
    words = np.diff(first)
    return words + np.maximum(words - 1, 0) + sum(np.maximum(length - n + 1, 0) for n in GRAMS)


@dataclass(frozen=True)
class QualityModel:
    """The intercept and each bucket's part in the score (the last one, zero, is for no feature)."""

    intercept: float
    parts: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        texts = Texts.of(column)
        total = sum(gram_sums(texts, n, BITS, self.parts[:, None])[:, 0] for n in GRAMS)
        for found, first in _word_features(texts):
            total = total + word_sums(self.parts[found], first)
        mean = total / np.maximum(_sizes(texts), 1)
        return 1 / (1 + np.exp(-np.clip(self.intercept + mean, -30, 30)))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and their counts."""
    texts = Texts.of(column)
    found = [found for found, _ in _word_features(texts)]
    for n in GRAMS:
        found += [block for block, _, _ in character_grams(texts, n, BITS)]
    return counted(found, BITS)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(batch.column("text").slice(i, 1)) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"),
             pa.array([a.astype(np.uint16).tobytes() for a, _ in rows], pa.binary()),
             pa.array([(c / max(1, c.sum())).astype(np.float16).tobytes() for _, c in rows], pa.binary())],
            ["doc_id", "label", "features", "shares"],
        )


def fit_rows(
    features: Sequence[np.ndarray], shares: Sequence[np.ndarray], labels: Sequence[int], training: Training = Training()
) -> QualityModel:
    """A model of each row's distinct buckets, their shares among its features, and its 0/1 label."""
    share = float(np.mean(labels)) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return QualityModel(30.0 * (2 * share - 1), np.zeros((1 << BITS) + 1))
    rng = np.random.default_rng(training.seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, training.dimensions)) / training.dimensions
    output = np.zeros((training.dimensions, 2))
    bias = np.log([1 - share, share])
    steps, step = training.passes * len(labels), 0
    for _ in range(training.passes):
        for i in rng.permutation(len(labels)):
            rate = training.rate * (1 - step / steps)
            step += 1
            part = shares[i].astype(float)[:, None]
            mean = (vectors[features[i]] * part).sum(axis=0)
            odds = np.exp((z := mean @ output + bias) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            vectors[features[i]] -= rate * part * back * len(part) ** 0.5
    parts = vectors @ (output[:, 1] - output[:, 0])
    return QualityModel(float(bias[1] - bias[0]), np.append(parts, 0.0))


def fit_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, rows: int = SAMPLE_ROWS,
    training: Training = Training(),
) -> QualityModel:
    """A model of ``labels.quality``, learned from at most ``rows`` labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", folds, held_out, rows)
    sample = sample.select("doc_id", F.col("label").cast("int").alias("label"), "text")
    kind = sample.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(_feature_rows, f"doc_id {kind}, label int, features binary, shares binary")
    return fitted(found, ["features", "shares", "label"], partial(_fit_features, training=training))


def _fit_features(
    features: pa.ChunkedArray, shares: pa.ChunkedArray, labels: pa.ChunkedArray, training: Training
) -> QualityModel:
    return fit_rows(number_rows(features, np.uint16), number_rows(shares, np.float16), labels.to_pylist(), training)


def _score_batches(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 512):
            batch = whole.slice(start, 512)
            scores = pa.array(model.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "quality"])


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, quality``: a score between 0 and 1 for every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score_batches, model=model), f"doc_id {kind}, quality double"
    )
