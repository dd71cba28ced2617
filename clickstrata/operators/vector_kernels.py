"""Arrow-batched kernels that run inside Spark tasks for k-means.

Points arrive as Arrow record batches with sparse vectors (``idx`` 1-based
positions, ``val`` values).  The kernels use NumPy on whole batches; nothing
here runs per row in Python.  This module is shipped to the Python workers by
value, so executors need not have the package installed.
"""

from __future__ import annotations

import sys
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import types as T

# Working-set budget, in doubles, for one block of points in the exact distance.
_BLOCK_BUDGET = 2_000_000
# Relative error up to which a sparse distance stands.
_SPARSE_PRECISION = 1e-9
# Squared lengths of whole-numbered vectors up to which their distances are exact.
_WHOLE_LIMIT = 2.0**51


def _group_slices(batch: pa.RecordBatch, group, table: dict):
    """(group value, sub-batch) pairs of a record batch, split with Arrow compute.

    Points without a group column belong to every set of centroids in ``table``."""
    if group not in batch.schema.names:
        yield from ((g, batch) for g in table)
        return
    col = batch.column(group)
    values = pc.unique(col)
    if len(values) == 1:
        yield values[0].as_py(), batch
        return
    codes = pc.index_in(col, values).to_numpy()
    if (np.diff(codes) < 0).any():  # the groups do not lie together
        order = np.argsort(codes, kind="stable")
        batch, codes = batch.take(pa.array(order)), codes[order]
    ends = np.searchsorted(codes, np.arange(len(values)), side="right")
    for value, start, end in zip(values, [0, *ends], ends):
        if value.is_valid:
            yield value.as_py(), batch.slice(start, end - start)


def _sparse_arrays(batch: pa.RecordBatch):
    idx_col = batch.column("idx")
    val_col = batch.column("val")
    offsets = idx_col.offsets.to_numpy()
    offsets = offsets - offsets[0]
    idx = idx_col.flatten().to_numpy(zero_copy_only=False).astype(np.int64) - 1
    val = val_col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return offsets, idx, val


def _exact_pairs(offsets, idx, val, centroids: np.ndarray, points, clusters) -> np.ndarray:
    """Squared distances of points[i] to centroids[clusters[i]], summed over all positions in order."""
    out = np.empty(len(points))
    block = max(1, _BLOCK_BUDGET // max(1, centroids.shape[1]))
    for start in range(0, len(points), block):
        part = points[start : start + block]
        lens = offsets[part + 1] - offsets[part]
        entries = np.arange(lens.sum()) + np.repeat(offsets[part] - np.cumsum(lens) + lens, lens)
        diff = np.negative(centroids[clusters[start : start + block]].T, order="C")  # width x m
        diff[idx[entries], np.repeat(np.arange(len(part)), lens)] += val[entries]
        diff *= diff
        out[start : start + block] = np.add.accumulate(diff, axis=0, out=diff)[-1]
    return out


def _squares(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The squared length of each centroid, and whether it holds whole numbers only."""
    return np.square(centroids, dtype=np.longdouble).sum(axis=1).astype(np.float64), (centroids % 1 == 0).all(axis=1)


def _distances(offsets, idx, val, centroids: np.ndarray, mode: str, squares=None) -> np.ndarray:
    """Squared distances (n x k) of n sparse points to k dense centroids.

    The sparse form loses digits where a point is close to a centroid.  Distances that lose too many, and those
    of nearest centroids that rounding could swap, are summed again in full, so both modes choose alike.  Between
    whole numbers, such as hits and the start centroids, nothing is rounded, so ties stand as they are.

    ``squares`` are the centroids' ``_squares``, for callers with many batches."""
    n = len(offsets) - 1
    k, width = centroids.shape
    lens = np.diff(offsets)
    if mode == "sparse":
        rows = np.repeat(np.arange(n), lens)
        xx = np.bincount(rows, weights=val * val, minlength=n)
        cc, whole = _squares(centroids) if squares is None else squares
        dot = np.zeros((n, k))
        nonempty = lens > 0
        if nonempty.any():
            gathered = centroids[:, idx] * val  # k x nnz
            dot[nonempty] = np.add.reduceat(gathered, offsets[:-1][nonempty], axis=1).T
        dist = np.maximum(xx[:, None] - 2.0 * dot + cc[None, :], 0.0)
        eps = np.finfo(np.float64).eps
        most = xx[:, None] + cc[None, :]
        exact = whole[None, :] & (most < _WHOLE_LIMIT) & bool((val % 1 == 0).all())
        error = np.where(exact, 0.0, 2.0 * eps * (lens[:, None] + 8) * most)
        margin = np.where(exact, 0.0, error + eps * width * dist)  # the full sum rounds too
        near = dist - margin <= (dist + margin).min(axis=1, keepdims=True)
        near &= near.sum(axis=1, keepdims=True) > 1
        points, clusters = np.nonzero(~exact & (near | (error > _SPARSE_PRECISION * dist)))
        if len(points):
            dist[points, clusters] = _exact_pairs(offsets, idx, val, centroids, points, clusters)
        return dist
    out = np.empty((n, k))
    block = max(1, _BLOCK_BUDGET // max(1, width * k))
    ct = centroids.T  # width x k
    for start in range(0, n, block):
        stop = min(n, start + block)
        m = stop - start
        dense = np.zeros((m, width))
        lo, hi = offsets[start], offsets[stop]
        dense[np.repeat(np.arange(m), lens[start:stop]), idx[lo:hi]] = val[lo:hi]
        diff = dense.T[:, :, None] - ct[:, None, :]  # width x m x k
        diff *= diff
        # add.accumulate runs strictly left to right over positions.
        out[start:stop] = np.add.accumulate(diff, axis=0, out=diff)[-1]
    return out


def partial_sums_kernel(centroids_bc, group: str | None, mode: str):
    """mapInArrow function: per task, members, cost and per-position sums of
    each cluster's points, with the number of its set of centroids in their order."""

    def run(batches):
        table = centroids_bc.value
        number = {g: i for i, g in enumerate(table)}
        squares: dict[Any, tuple] = {}
        acc: dict[Any, list] = {}
        for batch in batches:
            for g, part in _group_slices(batch, group, table):
                cent = table.get(g)
                if cent is None or part.num_rows == 0:
                    continue
                k, width = cent.shape
                if g not in squares:
                    squares[g] = _squares(cent)
                offsets, idx, val = _sparse_arrays(part)
                dist = _distances(offsets, idx, val, cent, mode, squares[g])
                assign = dist.argmin(axis=1)  # first minimum: the lowest cluster id
                best = dist[np.arange(len(assign)), assign]
                state = acc.get(g)
                if state is None:
                    state = acc[g] = [np.zeros(k * width), np.zeros(k, np.int64), np.zeros(k)]
                point_cluster = np.repeat(assign, np.diff(offsets))
                places = point_cluster * width + idx
                if len(places) < k * width:
                    np.add.at(state[0], places, val)
                else:
                    state[0] += np.bincount(places, weights=val, minlength=k * width)
                state[1] += np.bincount(assign, minlength=k)
                state[2] += np.bincount(assign, weights=best, minlength=k)
        for g, (sums, members, cost) in acc.items():
            k = len(members)
            width = len(sums) // k
            nz = np.flatnonzero(sums)
            cluster = np.concatenate([np.arange(k), nz // width]).astype(np.int32) + 1
            pos = np.concatenate([np.zeros(k, np.int64), nz % width + 1]).astype(np.int32)
            total = np.concatenate([np.zeros(k), sums[nz]])
            count = np.concatenate([members, np.zeros(len(nz), np.int64)])
            costs = np.concatenate([cost, np.zeros(len(nz))])
            cols = {
                "set_no": pa.array(np.full(len(cluster), number[g], np.int32)),
                "cluster_id": pa.array(cluster),
                "pos": pa.array(pos),
                "total": pa.array(total),
                "members": pa.array(count),
                "cost": pa.array(costs),
            }
            yield pa.RecordBatch.from_pydict(cols)

    return run


def silhouette_kernel(clusters_bc, group: str, mode: str):
    """mapInArrow function: per task and set of clusters, the number of points and the sum of their silhouettes.

    Each set holds its centroids, and of every non-empty cluster the number of members, their mean and their mean
    squared distance to it.  That distance plus a point's squared distance to the mean is the point's mean
    squared distance to the members, so no pair of points is formed."""

    def run(batches):
        table = clusters_bc.value
        totals = {g: [0, 0.0] for g in table}
        squares = {g: (_squares(centroids), _squares(means)) for g, (centroids, _, means, _) in table.items()}
        for batch in batches:
            offsets, idx, val = _sparse_arrays(batch)
            at = np.arange(batch.num_rows)
            for g, (centroids, members, means, spread) in table.items():
                nearest = _distances(offsets, idx, val, centroids, mode, squares[g][0]).argmin(axis=1)
                own = (np.cumsum(members > 0) - 1)[nearest]
                count = members[members > 0][own]
                apart = _distances(offsets, idx, val, means, mode, squares[g][1]) + spread
                within = apart[at, own] * count / np.maximum(count - 1, 1)
                apart[at, own] = np.inf
                other = apart.min(axis=1, initial=np.inf)
                most = np.maximum(within, other)
                defined = (count > 1) & (most > 0) & np.isfinite(other)
                totals[g][0] += batch.num_rows
                totals[g][1] += float(((other - within)[defined] / most[defined]).sum())
        yield pa.RecordBatch.from_pydict(
            {
                group: pa.array(list(totals), pa.string()),
                "points": pa.array([n for n, _ in totals.values()], pa.int64()),
                "total": pa.array([t for _, t in totals.values()], pa.float64()),
            }
        )

    return run


def assign_kernel(centroids_bc, group, mode: str, out_schema: T.StructType, all_distances: bool):
    """mapInArrow function: every input column plus cluster_id and dist, or with ``all_distances`` the keys
    with one row per centroid."""
    added = ("cluster_id", "dist")

    def run(batches):
        table = centroids_bc.value
        squares: dict[Any, tuple] = {}
        for batch in batches:
            for g, part in _group_slices(batch, group, table):
                cent = table.get(g)
                if cent is None or part.num_rows == 0:
                    continue
                if g not in squares:
                    squares[g] = _squares(cent)
                offsets, idx, val = _sparse_arrays(part)
                dist = _distances(offsets, idx, val, cent, mode, squares[g])
                n, k = dist.shape
                passed = [f.name for f in out_schema.fields if f.name not in added]
                if all_distances:
                    take = pa.array(np.repeat(np.arange(n), k))
                    cols = {name: part.column(name).take(take) for name in passed}
                    cols["cluster_id"] = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n))
                    cols["dist"] = pa.array(dist.reshape(-1))
                else:
                    assign = dist.argmin(axis=1)
                    cols = {name: part.column(name) for name in passed}
                    cols["cluster_id"] = pa.array((assign + 1).astype(np.int32))
                    cols["dist"] = pa.array(dist[np.arange(n), assign])
                yield pa.RecordBatch.from_pydict(cols)

    return run


def seed_candidates_kernel(k: int, width: int, group: str | None):
    """mapInArrow function: of each task's (and group's) distinct vectors the ``k`` that come first by
    ``digest`` and then by their dense components, one row each.

    A vector that is among the first ``k`` of all is so in the task that holds its smallest digest."""

    def place(row: pa.RecordBatch) -> tuple:
        idx, val = row.column("idx")[0].as_py(), row.column("val")[0].as_py()
        dense = [(-i if v > 0 else i - 2 * width - 2, v) for i, v in zip(idx, val)]
        return row.column("digest")[0].as_py(), [*dense, (-width - 1, 0.0)]

    def run(batches):
        first: dict[Any, list] = {}
        for batch in batches:
            for g, part in _group_slices(batch, group, {None: None}):
                held = first.setdefault(g, [])  # (place, row) in order
                if len(held) == k:
                    part = part.filter(pc.less_equal(part.column("digest"), held[-1][0][0]))
                for i in pc.sort_indices(part.column("digest")).to_pylist():
                    if len(held) == k and part.column("digest")[i].as_py() > held[-1][0][0]:
                        break
                    row = part.slice(i, 1)
                    at = place(row)
                    same = [h for h in held if h[0][1] == at[1]]
                    if not same or at < same[0][0]:
                        held[:] = sorted([h for h in held if h not in same] + [(at, row)], key=lambda h: h[0])[:k]
        for held in first.values():
            yield from (row for _, row in held)

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
