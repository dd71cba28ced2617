"""Approximate nearest neighbours by inner product, found by counting collisions.

Every vector is projected on ``PROJECTIONS`` random lines, and each line keeps its projections as a sorted
array.  A query opens a window around its own projection on every line; a vector that lies in at least
``THRESHOLD`` of the windows collides with it and is verified with the exact inner product.  The windows
grow with the search radius (virtual rehashing) until as many vectors are verified as neighbours are
wanted; one more round with the distance of the last of them then finds every nearer vector but for about
one in fifteen at the very edge.

Inner products become distances by scaling: within a block of vectors whose longest has length ``m``, a
vector ``x`` becomes ``(x / m, sqrt(1 - |x|²/m²))`` and a query its direction.  Blocks hold vectors of
similar length, longest first, so that short vectors seldom need a look.

The rows in which a window's vectors lie are kept as bitmaps, and the windows of all lines are added up bit
by bit for 64 vectors at a time; counting collisions so costs less than the inner products would.

The stated queries are compared with all rows in blocks: a task holds one group of queries and one slab of
rows, both of bounded size, and returns each query's best.
"""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstrata.llm.vectors import finite_vectors, matrix

#: Random lines, and half the width of a window in units of the search radius.
PROJECTIONS, REACH = 256, 1.35
#: Chance that a vector at the search radius lies in a window, and the collisions that call for a look:
#: one and a half standard deviations below what such a vector has on average.
CHANCE = 0.823
THRESHOLD = int(PROJECTIONS * CHANCE - 1.5 * sqrt(PROJECTIONS * CHANCE * (1 - CHANCE)))
#: First search radius and its growth from round to round; no two directions are more than 2 apart.
FIRST_RADIUS, GROWTH, FARTHEST = 0.5, 1.1, 2.0
#: Vectors indexed together, and sorted projections between two marks that a window can end at.
BLOCK_ROWS, STEP = 8192, 64
#: Queries whose windows are counted at once, and pairs verified at once.
QUERY_ROWS, PAIRS = 120, 4096
#: Vector components that one task holds of the rows and of the queries.
SLAB_CELLS, QUERY_CELLS = 1 << 24, 1 << 22

Found = tuple[np.ndarray, np.ndarray, np.ndarray]


class SortedProjections:
    """The sorted projections of a block of points, with a bitmap of the points before every mark."""

    def __init__(self, points: np.ndarray, lines: np.ndarray) -> None:
        projected = np.ascontiguousarray((points @ lines).T)
        order = np.argsort(projected, axis=1)
        self.rows = len(points)
        self.edges = np.take_along_axis(projected, order[:, ::STEP], 1)
        marks = np.arange(self.edges.shape[1] + 1)
        self.before = np.zeros((lines.shape[1], len(marks), ceil(len(points) / 64) * 8), np.uint8)
        step = np.empty(len(points), np.uint8)
        steps, marks = (np.arange(len(points)) // STEP).astype(np.uint8), marks.astype(np.uint8)
        for line in range(lines.shape[1]):
            step[order[line]] = steps
            bits = np.packbits(step < marks[:, None], axis=1)
            self.before[line, :, : bits.shape[1]] = bits
        self.before = self.before.view(np.uint64)

    def colliding(self, projected: np.ndarray, half_width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) that share at least ``THRESHOLD`` windows."""
        levels: list[list[np.ndarray]] = [[] for _ in range(PROJECTIONS.bit_length())]
        for line, edges in enumerate(self.edges):
            start = np.searchsorted(edges, projected[:, line] - half_width, "left") - 1
            end = np.searchsorted(edges, projected[:, line] + half_width, "right")
            bits = self.before[line, end] ^ self.before[line, np.maximum(start, 0)]
            _add(levels, bits, 0)
        for level, planes in enumerate(levels):
            if len(planes) == 2:
                a, b = planes
                levels[level] = [a ^ b]
                _add(levels, a & b, level + 1)
        enough = np.full((len(projected), self.before.shape[2]), ~np.uint64(0))
        for level, planes in enumerate(levels):
            bit = planes[0] if planes else np.zeros_like(enough)
            enough = bit & enough if THRESHOLD >> level & 1 else bit | enough
        return np.nonzero(np.unpackbits(enough.view(np.uint8), axis=1, count=self.rows))


def _add(levels: list[list[np.ndarray]], bits: np.ndarray, level: int) -> None:
    """Adds ``bits`` to the counters whose binary digits are ``levels``, at most two numbers a digit."""
    while len(levels[level]) == 2:
        a, b = levels[level]
        either = a ^ b
        levels[level] = [either ^ bits]
        bits = (a & b) | (either & bits)
        level += 1
    levels[level].append(bits)


def _products(queries: np.ndarray, rows: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of the pairs, each summed in the same order whatever stands around it."""
    parts = [
        (queries[q[i : i + PAIRS]] * rows[r[i : i + PAIRS]]).sum(axis=1) for i in range(0, len(q), PAIRS)
    ]
    return np.concatenate(parts) if parts else np.empty(0)


def _leading(q: np.ndarray, r: np.ndarray, scores: np.ndarray, shape: tuple[int, int], k: int) -> np.ndarray:
    """Which pairs (query, row) have one of the ``k`` highest scores of their query, ties included."""
    if shape[1] <= k:
        return np.ones(len(q), bool)
    table = np.full(shape, -np.inf)
    table[q, r] = scores
    return scores >= np.partition(table, shape[1] - k, axis=1)[q, shape[1] - k]


def _best(found: list[Found], k: int) -> Found:
    """The ``k`` best of each query in order: highest score, then smallest id; a pair found twice is one."""
    q, ids, scores = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((ids, -scores, q))
    q, ids, scores = q[order], ids[order], scores[order]
    new = np.ones(len(q), bool)
    new[1:] = (q[1:] != q[:-1]) | (ids[1:] != ids[:-1])
    q, ids, scores = q[new], ids[new], scores[new]
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[top], ids[top], scores[top]


def _last_scores(best: Found, queries: int, k: int) -> np.ndarray:
    """The score of each query's ``k``-th best, or minus infinity while it has fewer."""
    last = np.full(queries, -np.inf)
    full = np.bincount(best[0], minlength=queries) >= k
    last[full] = best[2][np.searchsorted(best[0], np.flatnonzero(full), "right") - 1]
    return last


def search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> Found:
    """``query position, id, score`` of the best rows found for every query, at most ``k`` each."""
    lengths = np.sqrt((rows * rows).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    query_lengths = np.sqrt((queries * queries).sum(axis=1))
    lines = np.random.default_rng(42).standard_normal((rows.shape[1] + 1, PROJECTIONS))
    projected = (queries / query_lengths[:, None]) @ lines[:-1]
    best: Found = (np.empty(0, np.int64), np.empty(0, ids.dtype), np.empty(0))
    start = FIRST_RADIUS
    for at in range(0, len(rows), BLOCK_ROWS):
        block, block_ids, longest = rows[at : at + BLOCK_ROWS], ids[at : at + BLOCK_ROWS], lengths[at]
        lift = np.sqrt(np.maximum(0, 1 - (lengths[at : at + BLOCK_ROWS] / longest) ** 2))
        index = SortedProjections(np.column_stack((block / longest, lift)), lines)
        found = [best]
        last = _last_scores(best, len(queries), k)

        def distance(scores: np.ndarray, of: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(0, 2 - 2 * scores / (query_lengths[of] * longest)))

        for low in range(0, len(queries), QUERY_ROWS):
            todo = np.arange(low, min(low + QUERY_ROWS, len(queries)))
            todo = todo[last[todo] <= query_lengths[todo] * longest * (1 + 1e-9)]
            radius = np.where(np.isfinite(last[todo]), distance(last[todo], todo), start)
            while len(todo):
                wide = np.where(radius < FARTHEST, REACH * radius + 1e-9, np.inf)
                q, r = index.colliding(projected[todo], wide)
                other = query_ids[todo[q]] != block_ids[r]
                q, r = q[other], r[other]
                scores = _products(queries[todo], block, q, r)
                lead = _leading(q, r, scores, (len(todo), len(block)), k)
                found.append((todo[q[lead]], block_ids[r[lead]], scores[lead]))
                mine = _best(found[-1:], k)
                reached = distance(np.maximum(_last_scores(mine, len(queries), k), last)[todo], todo)
                open_ = (reached > radius) & (radius < FARTHEST)
                if not open_.all():
                    start = max(FIRST_RADIUS, 0.95 * float(np.median(np.minimum(radius, FARTHEST)[~open_])))
                todo, radius, reached = todo[open_], radius[open_], reached[open_]
                radius = np.where(np.isfinite(reached), reached, radius * GROWTH)
        best = _best(found, k)
    return best


def _one_each(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each id: the one whose components come first in order."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
        ids, vectors = ids[order], vectors[order]
    return ids, vectors


def _search_unit(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not rows.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
    query_ids, query_vectors = _one_each(queries["vec_id"].to_numpy(), matrix(queries["embedding"]))
    q, ids, scores = search(query_ids, query_vectors, *_one_each(rows["vec_id"].to_numpy(), matrix(rows["embedding"])), k)
    return pa.table([query_ids[q], ids, scores], names)


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product with each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; all rows but the query's own are
    candidates.  Equal scores go to the smaller id.  Rows without an id, and vectors that are null, zero,
    of an unusual length or hold null or non-finite components, take no part.  Rows that repeat an id are
    one row.  With fewer candidates than ``k``, all are returned; an empty table gives an empty result."""
    rows = finite_vectors(vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("bigint"), "embedding"))
    rows = rows.where(F.exists("embedding", lambda x: x != 0))
    asked = F.col("vec_id") % every == 0
    size = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(asked).alias("queries"), F.max(F.size("embedding")).alias("width")
    ).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    width = size["width"] or 1
    slabs = max(1, ceil(size["rows"] * width / SLAB_CELLS), min(cores, ceil(size["rows"] / BLOCK_ROWS)))
    groups = max(1, ceil(size["queries"] * width / QUERY_CELLS))

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return side.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    queries = dealt(rows.where(asked), "queries", groups, "slab", slabs).groupBy("queries", "slab")
    slab = dealt(rows, "slab", slabs, "queries", groups).groupBy("queries", "slab")
    found = queries.cogroup(slab).applyInArrow(
        partial(_search_unit, k=k), "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
