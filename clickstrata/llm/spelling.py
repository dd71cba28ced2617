"""Spelling variants: words that differ by one inserted, deleted or replaced letter, led to the common form.

Words are compared as padded matrices of code points, block against block: two words are near if their common
prefix and common suffix together reach the longer length less one.  Such words share either the first half of
the longer length or the rest of it from the end, so only words that share one of these halves meet in a block.

Groups of words with the same half are cut into blocks of bounded size, and each pair of blocks is a unit of its
own; small groups share a tile.  A unit returns one row for each word with near words, not the pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.frames import checkpointed, stored

#: A form occurs at least this many times as often as its variant.
DOMINANCE = 5
#: Code points of the words of one block; larger groups are cut into several blocks.
BLOCK_CELLS = 1 << 16
#: Words on each side of a tile.
TILE = 256
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

#: What names a unit of comparison.
UNIT = ["longer", "side", "half", "x", "y"]


def _count_batches(
    batches: Iterator[pa.RecordBatch], letters: str, least: int, delete_every: int | None
) -> Iterator[pa.RecordBatch]:
    run = re.compile(f"[{letters}]{{{least},}}")
    counts: Counter[str] = Counter()

    def taken() -> pa.RecordBatch:
        words, numbers = pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())
        counts.clear()
        return pa.RecordBatch.from_arrays([words, numbers], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            if not text.is_valid:
                continue
            found = Counter(run.findall(text.as_buffer().to_pybytes().lower().decode()))
            if delete_every:
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word in list(found):
                    number = zlib.crc32(word.encode(), start)
                    if number % delete_every == 0:
                        at = number % len(word)
                        counts[word[:at] + word[at + 1 :]] += found.pop(word)
            counts.update(found)
            if len(counts) >= COUNTED_WORDS:
                yield taken()
    yield taken()


def word_counts(
    docs: DataFrame, letters: str = "A-Za-zÀ-ÿ", least_letters: int = 6, least_count: int = 5,
    delete_every: int | None = None,
) -> DataFrame:
    """``word, n``: how often each maximal run of ``letters`` occurs in all texts, ``A-Z`` lower-cased.

    With ``delete_every``, a word of a document loses one letter if the CRC-32 of ``<doc_id>:<word>`` is
    divisible by that number: a repeatable way to plant misspellings that the grouping has to find."""
    slim = docs.select("doc_id", "text")
    counted = slim.mapInArrow(
        partial(_count_batches, letters=letters, least=least_letters, delete_every=delete_every),
        "word string, n bigint",
    )
    whole = counted.groupBy("word").agg(F.sum("n").alias("n"))
    return whole.where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters))


def _units(words: DataFrame, cells: int = BLOCK_CELLS) -> DataFrame:
    """``longer, side, half, x, y, own, word, n``: each word once for every unit that compares it.

    ``longer`` is the longer length of a pair; ``side`` tells whether ``half`` is its start or its end."""
    length = F.char_length("word")
    halves = [
        F.struct(
            longer.alias("longer"), F.lit(side).alias("side"), half(F.floor(longer / 2).cast("int"), longer).alias("half")
        )
        for longer in (length, length + 1)
        for side, half in (
            (0, lambda middle, longer: F.left("word", middle)),
            (1, lambda middle, longer: F.right("word", longer - middle)),
        )
    ]
    keyed = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")
    keys = ["longer", "side", "half"]
    sizes = keyed.groupBy(*keys).count().where("count > 1")
    blocks = F.ceil(F.col("count") * F.col("longer") / cells).cast("int")
    shared = keyed.join(sizes.withColumn("blocks", blocks).drop("count"), keys)
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("x"), F.greatest("own", other).alias("y")),
    )
    spread = shared.withColumn("own", own).withColumn("unit", F.explode(pairs))
    return spread.select(*keys, "unit.x", "unit.y", "own", "word", "n")


def _shared_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For all pairs of rows, how many leading code points agree."""
    alive = np.ones((len(a), len(b)), bool)
    shared = np.zeros(alive.shape, np.int32)
    for left, right in zip(a.T, b.T):
        alive &= left[:, None] == right
        if not alive.any():
            break
        shared += alive
    return shared


def _code_points(words: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, padded with zeros at the end and at the start (there reversed)."""
    codes = words.astype(f"U{longer}").view(np.uint32).reshape(len(words), longer)
    lengths = np.char.str_len(words)
    back = lengths[:, None] - 1 - np.arange(longer)
    return codes, np.where(back >= 0, np.take_along_axis(codes, np.maximum(back, 0), 1), 0)


def near_pairs(words: np.ndarray, group: np.ndarray, block: np.ndarray, longer: int, side: int) -> np.ndarray:
    """Both directions of all near pairs (positions) whose longer word has ``longer`` letters.

    Words meet if they share a ``group`` and are either both of block -1 or of different blocks.  A pair
    that shares both halves belongs to side 0."""
    start, end = _code_points(words, longer)
    lengths = np.char.str_len(words)
    found = [np.empty((0, 2), np.int64)]
    for i in range(0, len(words), TILE):
        for j in range(i, len(words), TILE):
            rows, columns = slice(i, i + TILE), slice(j, j + TILE)
            if group[rows][-1] < group[j]:
                break
            prefix = _shared_length(start[rows], start[columns])
            near = prefix + _shared_length(end[rows], end[columns]) >= longer - 1
            near &= (prefix >= longer // 2) == (side == 0)
            near &= np.maximum(lengths[rows, None], lengths[columns]) == longer
            near &= group[rows, None] == group[columns]
            near &= (block[rows, None] < 0) | (block[rows, None] != block[columns])
            pairs = np.argwhere(near) + (i, j)
            found.append(pairs[pairs[:, 0] < pairs[:, 1]])
    pairs = np.concatenate(found)
    return np.concatenate((pairs, pairs[:, ::-1]))


def _near_words(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
    """For each word of a tile its number of near words and the most frequent one."""
    words = np.array(rows["word"].to_pylist())
    numbers = rows["n"].to_numpy()
    block = np.where(rows["x"].to_numpy() == rows["y"].to_numpy(), -1, rows["own"].to_numpy())
    a, b = near_pairs(words, group, block, rows["longer"][0].as_py(), rows["side"][0].as_py()).T
    order = np.lexsort((np.unique(words, return_inverse=True)[1][b], -numbers[b], a))
    a, b = a[order], b[order]
    a, first, near = np.unique(a, return_index=True, return_counts=True)
    best = b[first]
    columns = [pa.array(words[a].tolist(), pa.string()), near, numbers[best], pa.array(words[best].tolist(), pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n_near", "form_n", "form"])


def _starts(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Positions at which any of ``columns`` takes another value than in the row before, and 0."""
    changed = np.ones(rows.num_rows, bool)
    changed[1:] = False
    for name in columns:
        values = rows[name].combine_chunks()
        values = values.dictionary_encode().indices if name == "half" else values
        changed[1:] |= np.diff(values.to_numpy()) != 0
    return np.flatnonzero(changed)


def _near_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by unit; whole units of one length and side are compared together."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            last = int(_starts(held, UNIT)[-1])
            yield from _near_runs(held.slice(0, last))
            held = held.slice(last)
    if held is not None:
        yield from _near_runs(held)


def _near_runs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    if rows.num_rows:
        group = np.zeros(rows.num_rows, np.int64)
        group[_starts(rows, UNIT)] = 1
        group = np.cumsum(group)
        cuts = [*_starts(rows, ["longer", "side"]).tolist(), rows.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield _near_words(rows.slice(start, end - start), group[start:end])


def near_words(words: DataFrame, cells: int = BLOCK_CELLS) -> DataFrame:
    """``word, n_near, form_n, form`` for each of ``words`` (``word, n``) that has near words."""
    dealt = _units(words, cells).repartition(*UNIT).sortWithinPartitions(*UNIT)
    found = dealt.mapInArrow(_near_batches, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    whole = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return whole.select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word ends.

    Every step takes all chains twice as far.  A form occurs more often than its word, so chains end."""
    state = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = state.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        moved = checkpointed(moved)
        state = moved.drop("next")
        if moved.where("next IS NOT NULL").isEmpty():
            return state


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE, cells: int = BLOCK_CELLS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, each word once).

    ``form`` is the near word of largest ``n`` (the first in code-point order among equals) if it occurs at
    least ``dominance`` times as often as the word, otherwise null; ``root`` ends the chain of forms and is
    the word itself where it has no form.  ``n_near`` counts near words.  Null words and words of fewer than
    two letters are left out; an empty table gives an empty result."""
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or chains of forms might not end")
    words = stored(words.where("char_length(word) > 1").select("word", "n"), "words")
    near = stored(near_words(words, cells), "near-words")
    known = words.join(near, "word", "left")
    formed = known.where(F.col("form_n") >= dominance * F.col("n")).select("word", "form", "form_n")
    formed = stored(formed, "forms")
    return (
        words.join(near.select("word", "n_near"), "word", "left")
        .join(formed, "word", "left")
        .join(_last_forms(formed), "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n",
        )
    )
