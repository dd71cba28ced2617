"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so that results do not depend on the order of additions.  Squared
distances come from exact matrix products: integers are split into limbs small enough for float64 matrix
multiplication to stay below 2^53, and the products are put together in 64-bit integers.  The first of
equally near entries is chosen.

Codebooks are refined in rounds.  In each round every task assigns its vectors and returns one sum and one
count for each entry; a codebook holds ``parts x entries x part width`` numbers, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.frames import small_side, stored
from clickstrata.llm.vectors import finite_vectors, matrix

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Rows whose distances one task computes at once.
BLOCK_ROWS = 16_384


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as float64 digits to the base ``2**bits``, lowest first; only the last may be negative."""
    digits = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        digits.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*digits, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for int64 matrices; exact while the true result fits into 64 bits."""
    bits = (52 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(_limbs(a, bits)):
        for j, right in enumerate(_limbs(b, bits)):
            total += (left @ right.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first entry at the smallest squared distance, and that distance."""
    distances = (entries * entries).sum(axis=1) - 2 * exact_products(part, entries)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(part)), nearest] + (part * part).sum(axis=1)


def scaled_parts(column: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vectors as integers ``floor(scale * x)``, cut into equal parts: rows x parts x width."""
    whole = np.floor(matrix(column) * scale)
    if whole.shape[1] % parts:
        raise ValueError(f"vectors of {whole.shape[1]} components cannot be cut into {parts} equal parts")
    width = whole.shape[1] // parts
    if np.abs(whole).max(initial=0) >= (2.0**61 / max(1, width)) ** 0.5:
        raise ValueError("vector components are too large for exact 64-bit distances")
    return whole.astype(np.int64).reshape(len(whole), parts, width)


def _blocks(batches: Iterator[pa.RecordBatch], scale: int, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            yield rows, scaled_parts(rows.column("embedding"), scale, parts)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Sums and counts of the parts that each codebook entry is nearest to, over all rows of the task."""
    parts, entries, width = books.shape
    sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
    for _, values in _blocks(batches, scale, parts):
        for p in range(parts):
            nearest, _ = nearest_entries(values[:, p], books[p])
            counts[p] += np.bincount(nearest, minlength=entries)
            np.add.at(sums[p], nearest, values[:, p])
    used = np.argwhere(counts)
    columns = [used[:, 0], used[:, 1], counts[counts > 0]]
    total = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * width, sums[counts > 0].ravel())
    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), total], ["part", "entry", "count", "total"])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    for rows, values in _blocks(batches, scale, len(books)):
        code, error = np.empty((len(values), len(books)), np.uint16), np.zeros(len(values), np.int64)
        for p in range(len(books)):
            code[:, p], distance = nearest_entries(values[:, p], books[p])
            error += distance
        text = ["".join(f"{entry:02x}" for entry in row) for row in code.tolist()]
        columns = [rows.column("vec_id"), rows.column("label"), pa.array(text, pa.string()), pa.array(error)]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])


def fit_codebooks(
    rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> np.ndarray:
    """Codebooks (part, entry, position) refined in ``rounds`` passes over all ``rows``.

    They start from the vectors of the smallest ids; an entry that no part is nearest to stays as it is."""
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    books = scaled_parts(first["embedding"], scale, parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if books.size else 0):
        found = rows.select("embedding").mapInArrow(
            partial(_sums, books=books, scale=scale), "part bigint, entry bigint, count bigint, total array<bigint>"
        )
        width = books.shape[2]
        added = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)]
        for row in found.groupBy("part", "entry").agg(F.sum("count").alias("n"), *added).collect():
            books[row["part"], row["entry"]] = [row[f"t{i}"] // row["n"] for i in range(width)]
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas in the order part, entry, position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every usable vector.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between the scaled vector
    and its codebook entries, ``label_error`` its sum over the rows with the same ``label`` (null being one).
    Vectors that are null, of an unusual length or hold null or non-finite components are dropped; zero
    vectors are coded.  Rows without an id are coded and come last in the order of ids; repeated rows are
    coded each.  An empty table gives an empty result.  Components too large for 64-bit distances and
    vectors that cannot be cut into equal parts are errors."""
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits for each part: entries must lie between 1 and 256")
    rows = stored(finite_vectors(vectors).select("vec_id", "embedding", "label"), "finite-vectors")
    books = fit_codebooks(rows, parts, entries, rounds, scale)
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    coded = rows.mapInArrow(
        partial(_codes, books=books, scale=scale),
        f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint",
    )
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    by_label = small_side(stored(by_label, "label-errors"))
    digest = F.lit(codebook_digest(books)).alias("codebooks_sha256")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", digest
    )
