"""Language-model scores: how well each word of a text is predicted from the words on both of its sides.

Every distinct word is counted over the whole corpus, in a table that grows with it.  The most frequent words are
classes of their own, the others share classes by frequency.  Each shared class is cut into parts by the words'
hashes; every doubling of the vocabulary adds parts.  A small network reads the
classes and parts of two words on either side and predicts first the class of the word between and then its part of
that class; the words of one part follow their shares of the corpus.  A text's score is the sum of these conditional
log-probabilities.

Documents are coded in blocks with a list of distinct words each, so that only these lists, not every single word,
are joined with the counts.  Common words, which nearly every block lists, are broadcast.  Words are told apart by
64-bit hashes.

The network is trained on every document once: in each round every task improves the current weights on its own
part, and Spark averages the outcomes by the number of words behind them.

Defined cases: a null, empty or blank text has no words, log-likelihood 0 and no mean; rows that repeat an id
are scored each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.frames import stored
from clickstrata.llm.text_arrays import BLANKS, Texts, word_hashes, word_sums

#: Documents coded together.
BLOCK_ROWS = 4_096
#: Classes, the last of which stands for the space outside a text.
CLASSES = 64
#: Classes that rarer words share, by frequency.
SHARED = 8
#: Classes that hold a single word.
OWN = CLASSES - 1 - SHARED
#: Parts that each doubling of the vocabulary adds to a shared class.
PARTS_A_DOUBLING = 2
#: Words that are broadcast, most frequent first.
COMMON_WORDS = 50_000
WINDOW = 2
HIDDEN = 24
ROUNDS = 3
#: Words per training step, and words scored at once.
STEP = 256
BLOCK = 8_192
#: How cells are stored; 64-bit word hashes make no more than 1,100 of them.
CELL = np.uint16
RATE = 1.0


def part_count(words: int) -> int:
    """Parts of each shared class for a number of distinct words."""
    return PARTS_A_DOUBLING * max(1, words.bit_length())


def _log_chance(z: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The log of the softmax of each row of ``z`` at ``own``; ``z`` is overwritten."""
    z -= z.max(axis=1, keepdims=True)
    chosen = z[np.arange(len(z)), own]
    return chosen - np.log(np.exp(z, out=z) @ np.ones(z.shape[1], z.dtype))


def _error(z: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The gradient of the negative log-chance, in the place of ``z``."""
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= (z @ np.ones(z.shape[1], z.dtype))[:, None]
    z[np.arange(len(z)), own] -= 1
    return z


@dataclass(frozen=True)
class WindowModel:
    """The network's weights.

    A word is given as a cell: its class if that holds no other word, and otherwise ``OWN`` plus its place among the
    parts of all shared classes.  The cell after the last part stands for the space outside a text.

    A neighbour adds two rows of ``context``: one for its class and, after those, one for its part or for having none."""

    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    part_output: np.ndarray
    part_bias: np.ndarray

    @classmethod
    def start(cls, total: np.ndarray) -> WindowModel:
        """An untrained network over the number of words in each cell."""
        rng = np.random.default_rng(42)
        parts = total[OWN:-1].reshape(SHARED, -1) + 1
        context = rng.normal(0, 0.1, (2 * WINDOW, CLASSES + 1 + parts.shape[1], HIDDEN)).astype(np.float32)
        classes = np.concatenate((total[:OWN], total[OWN:-1].reshape(SHARED, -1).sum(axis=1), total[-1:])) + 1
        return cls(
            context, np.zeros((HIDDEN, CLASSES), np.float32), np.log(classes / classes.sum()).astype(np.float32),
            np.zeros((HIDDEN, parts.shape[1]), np.float32),
            np.log(parts / parts.sum(axis=1, keepdims=True)).astype(np.float32),
        )

    def parameters(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in astuple(self)])

    def with_parameters(self, flat: np.ndarray) -> WindowModel:
        own = astuple(self)
        parts = np.split(flat.astype(np.float32), np.cumsum([values.size for values in own])[:-1])
        return WindowModel(*[part.reshape(values.shape) for part, values in zip(parts, own)])

    @property
    def outside(self) -> int:
        return OWN + self.part_bias.size

    def _classes(self, line: np.ndarray) -> np.ndarray:
        """The class of each cell, plus ``CLASSES`` times the number of its part, from 1, if it has one."""
        kind, place = np.divmod(line - OWN, self.part_bias.shape[1])
        return np.where(line < OWN, line, OWN + kind + CLASSES * (place + 1) * (line < self.outside))

    def _shared(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are of a shared class, which of these it is, and their parts."""
        shared = np.flatnonzero(cells >= OWN)
        return shared, *np.divmod(cells[shared] - OWN, self.part_bias.shape[1])

    def _hidden(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.zeros((len(at), HIDDEN), np.float32)
        for i, side in enumerate(i for i in range(-WINDOW, WINDOW + 1) if i):
            part, own = np.divmod(classes[at + side], CLASSES)
            total += self.context[i].take(own, axis=0)
            total += self.context[i].take(CLASSES + part, axis=0)
        return np.tanh(total, out=total)

    def log_chances(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log-probability of the cell at each place ``at`` of ``line``, given its neighbours."""
        out = np.empty(len(at))
        classes = self._classes(line)
        block = max(1, BLOCK * CLASSES // (CLASSES + self.part_bias.shape[1]))
        for start in range(0, len(at), block):
            part = at[start : start + block]
            hidden = self._hidden(classes, part)
            found = _log_chance(hidden @ self.output + self.bias, classes[part] % CLASSES)
            shared, kind, place = self._shared(line[part])
            if len(shared):
                found[shared] += _log_chance(hidden[shared] @ self.part_output + self.part_bias[kind], place)
            out[start : start + block] = found
        return out

    def trained(self, line: np.ndarray, at: np.ndarray, rate: float) -> WindowModel:
        """The network after one pass over the places ``at``, in steps."""
        model = deepcopy(self)
        classes = self._classes(line)
        sides = [i for i in range(-WINDOW, WINDOW + 1) if i]
        identity = np.eye(SHARED, dtype=np.float32)
        rows = self.context.shape[1]
        beside = rows * np.arange(len(sides))  # the first row of each side in the stacked context
        scale = np.float32(rate / STEP)
        for start in range(0, len(at), STEP):
            part = at[start : start + STEP]
            hidden = model._hidden(classes, part)
            error = _error(hidden @ model.output + model.bias, classes[part] % CLASSES) * scale
            back = error @ model.output.T
            shared, kind, place = model._shared(line[part])
            if len(shared):
                inner = hidden[shared]
                part_error = _error(inner @ model.part_output + model.part_bias[kind], place) * scale
                back[shared] += part_error @ model.part_output.T
                np.subtract(model.part_output, inner.T @ part_error, out=model.part_output)
                np.subtract(model.part_bias, identity[kind].T @ part_error, out=model.part_bias)
            back *= 1 - hidden**2
            np.subtract(model.output, hidden.T @ error, out=model.output)
            np.subtract(model.bias, error.sum(axis=0), out=model.bias)
            read = np.zeros((len(part), len(sides) * rows), np.float32)
            kind, own = np.divmod(classes[part[:, None] + sides], CLASSES)
            read[np.arange(len(part))[:, None], own + beside] = 1
            read[np.arange(len(part))[:, None], CLASSES + kind + beside] = 1
            np.subtract(model.context, (read.T @ back).reshape(model.context.shape), out=model.context)
        return model


def _code_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(start, BLOCK_ROWS)
            words, first = word_hashes(Texts.of(batch.column("text")), BLANKS)
            distinct, codes, counts = np.unique(words, return_inverse=True, return_counts=True)
            row = {
                "block": pa.array([block]),
                "ids": _one_list(batch.column("doc_id")),
                "sizes": _one_list(pa.array(np.diff(first))),
                "codes": pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
                "word": _one_list(pa.array(distinct.view(np.int64))),
                "words": _one_list(pa.array(counts.astype(np.int64))),
            }
            yield pa.RecordBatch.from_pydict(row)
            block += 1


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def coded_documents(docs: DataFrame) -> DataFrame:
    """Blocks of documents: their ids and sizes, the code of every word, and the distinct words with their counts."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block bigint, ids array<{kind}>, sizes array<bigint>, codes binary, word array<bigint>, words array<bigint>"
    return stored(docs.select("doc_id", "text").mapInArrow(_code_batches, schema), "coded-documents", "zstd")


def word_counts(blocks: DataFrame) -> DataFrame:
    """``word, words``: how often each distinct word occurs in the whole corpus."""
    found = blocks.select(F.inline(F.arrays_zip("word", "words")))
    return found.groupBy("word").agg(F.sum("words").alias("words"))


def word_cells(counts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``word, words, cell, share`` with the log-share of each word in its cell, and the number of words in each cell.

    Words that are equally frequent share a class, unless they have one of their own."""
    top = counts.orderBy(F.desc("words"), "word").limit(OWN).collect()
    ranks = [(r["word"], i) for i, r in enumerate(top)]
    ranks = counts.sparkSession.createDataFrame(ranks, "word bigint, own int")
    ranked = counts.join(F.broadcast(ranks), "word", "left")
    sizes = ranked.where("own IS NULL").groupBy("words").count().orderBy(F.desc("words")).toPandas()
    size = sizes["words"].to_numpy(np.int64)
    mass = size * sizes["count"].to_numpy(np.int64)
    upto = np.cumsum(mass)  # equal parts of the remaining words
    band = np.minimum(SHARED - 1, upto * SHARED // max(1, mass.sum()))
    most = F.lit([int(size[band >= i].max(initial=0)) for i in range(1, SHARED)])  # in each band but the first
    parts = part_count(int(sizes["count"].sum()))
    shared = F.size(F.filter(most, lambda limit: limit >= F.col("words"))) * parts + F.pmod("word", F.lit(parts)) + OWN
    celled = ranked.select("word", "words", F.coalesce("own", shared).cast("int").alias("cell"))
    sums = stored(celled.groupBy("cell").agg(F.sum("words").alias("cell_words")), "cell-sums")  # a row for each cell
    total = np.zeros(OWN + SHARED * parts + 1)
    for row in sums.collect():
        total[row["cell"]] = row["cell_words"]
    share = F.log(F.col("words") / F.col("cell_words")).alias("share")
    cells = celled.join(F.broadcast(sums), "cell").select("word", "words", "cell", share)
    return stored(cells, "word-cells"), total


def _cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(whole.num_rows):
            row = whole.slice(i, 1)
            codes = np.frombuffer(row.column("codes")[0].as_buffer(), np.int32)
            found = row.column("found")[0].values
            place, cell, share = [np.empty(0, int)] * 3  # a block may have no words
            if found is not None:
                place, cell, share = (found.field(k).to_numpy() for k in range(3))
            cells, shares = np.empty(len(place), np.int32), np.empty(len(place))
            cells[place], shares[place] = cell, share
            first = np.concatenate(([0], np.cumsum(row.column("sizes")[0].values.to_numpy())))
            line = pa.array([cells[codes].astype(CELL).tobytes()], pa.binary())
            shares = _one_list(pa.array(word_sums(shares[codes], first)))
            yield pa.RecordBatch.from_arrays(
                [row.column("ids"), row.column("sizes"), line, shares], ["ids", "sizes", "cells", "shares"]
            )


def celled_documents(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Blocks of documents (``ids, sizes, cells, shares``) with the cell of every word and each document's sum of
    log-shares, and the number of words in each cell."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = coded_documents(docs)
    cells, total = word_cells(stored(word_counts(blocks), "word-counts"))
    common = stored(cells.orderBy(F.desc("words"), "word").limit(COMMON_WORDS), "common-words")
    listed = blocks.select("block", F.posexplode("word").alias("place", "word"))
    rare = listed.join(F.broadcast(common.select("word")), "word", "left_anti").join(cells, "word")
    entry = F.struct("place", "cell", "share").alias("entry")
    found = listed.join(F.broadcast(common), "word").select("block", entry).unionByName(rare.select("block", entry))
    found = found.groupBy("block").agg(F.collect_list("entry").alias("found"))
    joined = blocks.select("block", "ids", "sizes", "codes").join(found, "block", "left").drop("block")
    schema = f"ids array<{kind}>, sizes array<bigint>, cells binary, shares array<double>"
    return stored(joined.mapInArrow(_cell_batches, schema), "celled-documents", "zstd"), total


def _lines(batches: Iterator[pa.RecordBatch], outside: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block with the cells of all its texts in one line with gaps between them, the places of their words,
    and the position of each text's first word."""
    for whole in batches:
        for i in range(whole.num_rows):
            row = whole.slice(i, 1)
            sizes = row.column("sizes")[0].values.to_numpy()
            first = np.concatenate(([0], np.cumsum(sizes)))
            at = np.arange(first[-1]) + WINDOW * (1 + np.repeat(np.arange(len(sizes)), sizes))
            line = np.full(first[-1] + WINDOW * (len(sizes) + 1), outside)
            line[at] = np.frombuffer(row.column("cells")[0].as_buffer(), CELL)
            yield row, line, at, first


def _train_batches(
    batches: Iterator[pa.RecordBatch], model: WindowModel, rate: float, part: int, parts: int
) -> Iterator[pa.RecordBatch]:
    words = 0
    for _, line, at, first in _lines(batches, model.outside):
        at = at[np.repeat(np.arange(len(first) - 1) % parts == part, np.diff(first))]
        model = model.trained(line, at, rate)
        words += len(at)
    if words:
        flat = model.parameters().astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(flat))), pa.array(flat * words), pa.array(np.full(len(flat), float(words)))],
            ["place", "weighted", "words"],
        )


def fit_window_model(celled: DataFrame, total: np.ndarray, rounds: int = ROUNDS) -> WindowModel:
    """A model that has seen every document once, a part of them in each round."""
    model = WindowModel.start(total)
    for i in range(rounds):
        train = partial(_train_batches, model=model, rate=RATE / (1 + i), part=i, parts=rounds)
        found = celled.mapInArrow(train, "place bigint, weighted double, words double")
        found = found.groupBy("place").agg((F.sum("weighted") / F.sum("words")).alias("value")).toPandas()
        if len(found):
            model = model.with_parameters(found.sort_values("place")["value"].to_numpy())
    return model


def _score_batches(batches: Iterator[pa.RecordBatch], model: WindowModel) -> Iterator[pa.RecordBatch]:
    for row, line, at, first in _lines(batches, model.outside):
        score = word_sums(model.log_chances(line, at), first) + row.column("shares")[0].values.to_numpy()
        yield pa.RecordBatch.from_arrays(
            [row.column("ids")[0].values, pa.array(np.diff(first)), pa.array(score)], ["doc_id", "words", "log_likelihood"]
        )


def pseudo_likelihoods(docs: DataFrame) -> DataFrame:
    """``doc_id, words, log_likelihood, mean_log_likelihood`` for every document, by a model of all of them."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    celled, total = celled_documents(docs)
    score = partial(_score_batches, model=fit_window_model(celled, total))
    found = celled.mapInArrow(score, f"doc_id {kind}, words bigint, log_likelihood double")
    return found.withColumn("mean_log_likelihood", F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words")))
