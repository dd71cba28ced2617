"""Reproducible Lloyd k-means over host vectors.

Points are sparse rows ``(key..., idx, val)``: ascending 1-based positions and
their non-zero values, with a known vector ``width``.  Optional ``group``
columns cluster many independent sets of points (for example one per upload)
in the same Spark jobs.

Seeding: every distinct vector gets the smallest MD5 hex digest of
``'<seed>:' + key`` over the rows having it; the k vectors with the smallest
digests (ties: smaller vector, compared element by element) become centroids
1..k, so no two start centroids are equal and k shrinks to the number of
distinct vectors.

A pass assigns every point to the centroid at least squared Euclidean
distance (ties to the lowest id), then moves each centroid to the element-wise
mean of its points; a centroid without points stays put.  The shift of a pass
is the sum over clusters of squared moves.  Passes repeat while the shift
exceeds ``tol``, at least once and at most ``max_iter`` times; points are then
assigned to the final centroids.

Execution: the points are checkpointed once.  Each pass is one Spark job: an
Arrow-batched kernel assigns the points of each partition and sums them per
cluster inside the task, and only those partial sums (at most k x width
values per task) leave it: Spark combines them with a small shuffle, or, when
tasks x k x width is below ``DIRECT_COMBINE_ROWS``, the driver adds them up
from Arrow without that extra stage.  Only the k centroids of each group
travel back to the tasks, as a broadcast.

Distances: ``distance='exact'`` sums squared differences over all positions
in order, the plain definition.  ``distance='sparse'`` uses
``|x|^2 - 2 x.c + |c|^2`` over the non-zero entries only, which costs
O(non-zeros x k) per point instead of O(width x k).  Where rounding could
change the nearest centroid or more than a billionth of a distance, the task
sums that distance in full, so both forms choose the same centroids.
Sparse distances are the default.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstrata.operators.vector_kernels import assign_kernel, partial_sums_kernel, seed_candidates_kernel
from clickstrata.operators.whole_groups import whole_group_kernel
from clickstrata.session import checkpoint_dir

DEFAULT_K = 10
DEFAULT_SEED = "42"
DEFAULT_TOL = 1e-6
DEFAULT_MAX_ITER = 100

# Upper bound on centroid values held by the driver and broadcast per pass
# (groups x k x width); 50 million doubles are 400 MB.
MAX_CENTROID_VALUES = 50_000_000

# Largest number of per-task partial-sum rows (tasks x k x (width + 1))
# combined on the driver straight from Arrow; above it Spark combines them
# with a shuffle first, so the driver only ever receives k x width values.
DIRECT_COMBINE_ROWS = 2_000_000

# Non-zero elements up to which a group is clustered within one task; larger groups share the jobs of their passes.
WHOLE_GROUP_ENTRIES = 2_000_000


class EmptyInput(ValueError):
    """k-means was given no points."""


# --------------------------------------------------------------------------
# Column helpers
# --------------------------------------------------------------------------


def seed_digest(key: Column, seed: str = DEFAULT_SEED) -> Column:
    """Lower-case hex MD5 of the UTF-8 text '<seed>:<key>' (a null key adds nothing)."""
    return F.md5(F.concat_ws("", F.lit(f"{seed}:"), key.cast("string")))


def dense_order_key(idx: Column, val: Column, width: int | Column) -> Column:
    """A sortable key of a sparse vector that orders like the dense vectors
    compared element by element.

    Each non-zero entry becomes (rank, value), where positive values rank by
    descending position above a terminator and negative values by ascending
    position below it.  Comparing these arrays finds the first position where
    the dense vectors differ and compares the values there (one side possibly
    an implicit 0)."""
    w = width if isinstance(width, Column) else F.lit(width)
    entries = F.arrays_zip(idx.alias("i"), val.alias("v"))
    ranked = F.transform(
        entries,
        lambda e: F.struct(
            F.when(e["v"] > 0, -e["i"]).otherwise(e["i"] - 2 * w - 2).alias("r"),
            e["v"].alias("v"),
        ),
    )
    terminator = F.array(F.struct((-w - 1).alias("r"), F.lit(0.0).alias("v")))
    return F.concat(ranked, terminator)


def dense_to_sparse(features: Column) -> tuple[Column, Column]:
    """(idx, val) of the non-zero elements of a dense array, positions from 1."""
    positions = F.sequence(F.lit(1), F.size(features))
    nz = F.filter(positions, lambda i: F.element_at(features, i) != 0)
    return nz, F.transform(nz, lambda i: F.element_at(features, i).cast("double"))


def squared_distance(a: Column, b: Column) -> Column:
    """Sum over positions, in order, of squared differences of two dense arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, d: acc + d
    )


# --------------------------------------------------------------------------
# Seeding
# --------------------------------------------------------------------------


def sample_centroids(
    points: DataFrame,
    width: int,
    k: int = DEFAULT_K,
    seed: str = DEFAULT_SEED,
    key: str = "host",
    group: str | None = None,
) -> DataFrame:
    """Start centroids: (group,) cluster_id, idx, val and the key whose digest chose it.

    Each task passes on its own first k distinct vectors per group, found while
    it reads its points; only those are merged and ranked, so no step sorts or
    shuffles all vectors."""
    gcols = [group] if group else []
    named = points.select(*gcols, F.col(key).alias("key"), "idx", "val", seed_digest(F.col(key), seed).alias("digest"))
    found = named.mapInArrow(seed_candidates_kernel(k, width, group), named.schema)
    candidates = found.groupBy(*gcols, "idx", "val").agg(F.min(F.struct("digest", "key")).alias("best"))
    ordered = candidates.select(
        *gcols, "idx", "val",
        F.col("best.digest").alias("digest"),
        F.col("best.key").alias(key),
        dense_order_key(F.col("idx"), F.col("val"), width).alias("order_key"),
    )
    if group is None:
        top = ordered.orderBy("digest", "order_key").limit(k)
        rank = Window.orderBy("digest", "order_key")
        return top.select(
            F.row_number().over(rank).cast("int").alias("cluster_id"), "idx", "val", key
        )
    in_group = Window.partitionBy(group).orderBy("digest", "order_key")
    return (
        ordered.withColumn("cluster_id", F.row_number().over(in_group).cast("int"))
        .filter(F.col("cluster_id") <= k)
        .select(group, "cluster_id", "idx", "val", key)
    )


def _to_dense(idx, val, width: int) -> np.ndarray:
    out = np.zeros(width, dtype=np.float64)
    if len(idx):
        out[np.asarray(idx, dtype=np.int64) - 1] = np.asarray(val, dtype=np.float64)
    return out


def centroids_from_rows(rows, width_of, group: str | None) -> dict[Any, np.ndarray]:
    """Collected centroid rows (cluster_id, idx, val) to one k x width matrix per group."""
    by_group: dict[Any, list] = {}
    for r in rows:
        g = r[group] if group else None
        by_group.setdefault(g, []).append((r["cluster_id"], r["idx"], r["val"]))
    out = {}
    for g, items in by_group.items():
        items.sort(key=lambda t: t[0])
        w = width_of(g)
        out[g] = np.vstack([_to_dense(i, v, w) for _, i, v in items])
    return out


# --------------------------------------------------------------------------
# The model
# --------------------------------------------------------------------------


@dataclass
class PassRecord:
    pass_no: int
    cost: float
    shift: float


@dataclass
class KMeansModel:
    """Final centroids (k x width per group) and how the run went."""

    centroids: dict[Any, np.ndarray]
    group: str | None = None
    distance: str = "exact"
    tol: float = DEFAULT_TOL
    passes: dict[Any, int] = field(default_factory=dict)
    converged: dict[Any, bool] = field(default_factory=dict)
    final_shift: dict[Any, float] = field(default_factory=dict)
    trace: dict[Any, list[PassRecord]] = field(default_factory=dict)

    def k(self, g: Any = None) -> int:
        return self.centroids[g].shape[0]

    def _broadcast(self, spark):
        return spark.sparkContext.broadcast(self.centroids)

    def assign(self, points: DataFrame, all_distances: bool = False) -> DataFrame:
        """Points with ``cluster_id`` and ``dist`` to the nearest centroid (ties
        to the lowest id); with ``all_distances``, one row per point and centroid instead."""
        spark = points.sparkSession
        bc = self._broadcast(spark)
        fields = list(points.schema.fields)
        if all_distances:
            fields = [f for f in fields if f.name not in ("idx", "val")]
        extra = [T.StructField("cluster_id", T.IntegerType()), T.StructField("dist", T.DoubleType())]
        out_schema = T.StructType(fields + extra)
        kernel = assign_kernel(bc, self.group, self.distance, out_schema, all_distances)
        return points.mapInArrow(kernel, out_schema)

    def centroid_frame(self, spark) -> DataFrame:
        """(group,) cluster_id, centroid as a small DataFrame (k rows per group)."""
        rows = []
        for g, cent in self.centroids.items():
            for j in range(cent.shape[0]):
                rows.append(((g,) if self.group else ()) + (j + 1, [float(x) for x in cent[j]]))
        gfield = f"{self.group} string, " if self.group else ""
        return spark.createDataFrame(rows, f"{gfield}cluster_id int, centroid array<double>")

def prepare_points(points: DataFrame, group: str | None = None) -> DataFrame:
    """Checkpoint the points (cutting their lineage) and keep them in memory
    for the passes; a lost executor re-reads the checkpoint files.

    Every pass is CPU-bound, so the points must span the cluster.  Large
    point sets keep the partitioning adaptive execution gave them; a set that
    was packed into fewer partitions than the session has cores is spread
    evenly over the cores and checkpointed again (it is small, so this is cheap).

    With a ``group`` its points lie together, so a task meets few groups and a pass costs no more for having many."""
    spark = points.sparkSession
    checkpoint_dir(spark)
    saved = points.checkpoint(eager=True)
    cores = spark.sparkContext.defaultParallelism
    if group:
        tasks = max(cores, saved.rdd.getNumPartitions())
        keys = [group, *[c for c in points.columns if c not in (group, "idx", "val")]]
        saved = saved.repartitionByRange(tasks, *keys).sortWithinPartitions(group).checkpoint(eager=True)
    elif saved.rdd.getNumPartitions() < cores:
        saved = saved.repartition(cores).checkpoint(eager=True)
    return saved.persist(StorageLevel.MEMORY_AND_DISK)


def _check_centroid_volume(init: dict[Any, np.ndarray]) -> None:
    total = sum(c.size for c in init.values())
    if total > MAX_CENTROID_VALUES:
        raise ValueError(
            f"{total} centroid values exceed the broadcast limit of {MAX_CENTROID_VALUES}; "
            "cluster fewer groups per call"
        )


def _scatter_stats(stats, current: dict[Any, np.ndarray]):
    """Per group: summed member vectors (k x width), and each cluster's member
    count and cost, from the partial-sum rows of one pass (one pass over the rows)."""
    # Each cluster has a stretch of one long array: a place for its members and cost, then one for each position.
    first, ends = {}, 0
    for g, c in current.items():
        first[g], ends = ends, ends + c.shape[0] * (c.shape[1] + 1)
    start = np.array(list(first.values()))
    width = np.array([c.shape[1] + 1 for c in current.values()])
    of = stats["set_no"].to_numpy()
    place = start[of] + (stats["cluster_id"].to_numpy() - 1) * width[of] + stats["pos"].to_numpy()
    summed = []
    for name in ("total", "members", "cost"):
        summed.append(np.zeros(ends, np.int64 if name == "members" else np.float64))
        np.add.at(summed[-1], place, stats[name].to_numpy())
    shaped = [
        {g: values[first[g] :][: c.shape[0] * (c.shape[1] + 1)].reshape(len(c), -1) for g, c in current.items()}
        for values in summed
    ]
    total, members, cost = shaped
    return (
        {g: t[:, 1:] for g, t in total.items()}, {g: m[:, 0] for g, m in members.items()}, {g: c[:, 0] for g, c in cost.items()}
    )


def cluster_statistics(points: DataFrame, centroids: dict[Any, np.ndarray], group: str | None, distance: str):
    """Per group, with every point in its nearest cluster: the clusters' summed member vectors (k x width),
    member counts and costs.  One job; ``points`` without a ``group`` column count for every group."""
    schema = "set_no int, cluster_id int, pos int, total double, members bigint, cost double"
    bc = points.sparkSession.sparkContext.broadcast(centroids)
    partial = points.mapInArrow(partial_sums_kernel(bc, group, distance), schema)
    rows = points.rdd.getNumPartitions() * sum(c.shape[0] * (c.shape[1] + 1) for c in centroids.values())
    if rows > DIRECT_COMBINE_ROWS:
        partial = partial.groupBy("set_no", "cluster_id", "pos").agg(
            F.sum("total").alias("total"), F.sum("members").alias("members"), F.sum("cost").alias("cost")
        )
    stats = partial.toArrow()
    bc.destroy()
    return _scatter_stats(stats, centroids)


def in_bounded_sets(centroids: dict[Any, np.ndarray]) -> list[dict[Any, np.ndarray]]:
    """The groups in sets whose centroids fit into one broadcast together."""
    sets, size = [{}], 0
    for g in sorted(centroids, key=str):
        if sets[-1] and size + centroids[g].size > MAX_CENTROID_VALUES:
            sets.append({})
            size = 0
        sets[-1][g] = centroids[g]
        size += centroids[g].size
    return sets


def lloyd(
    points: DataFrame,
    init: dict[Any, np.ndarray],
    group: str | None = None,
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    distance: str = "sparse",
) -> KMeansModel:
    """Run Lloyd passes from the given start centroids until every group's
    shift is at most ``tol`` or ``max_iter`` passes have run."""
    if distance not in ("exact", "sparse"):
        raise ValueError("distance must be 'exact' or 'sparse'")
    if not init:
        raise EmptyInput("k-means needs at least one point")
    _check_centroid_volume(init)
    model = KMeansModel(
        centroids={g: np.array(c, dtype=np.float64) for g, c in init.items()},
        group=group, distance=distance, tol=tol,
    )
    for g in init:
        model.passes[g], model.converged[g], model.final_shift[g], model.trace[g] = 0, False, float("nan"), []
    active = set(init)
    for pass_no in range(1, max_iter + 1):
        if not active:
            break
        current = {g: model.centroids[g] for g in active}
        sums, members, cost = cluster_statistics(points, current, group, distance)
        for g, old in current.items():
            new = old.copy()
            filled = members[g] > 0
            new[filled] = sums[g][filled] / members[g][filled][:, None]
            moves = ((old - new) ** 2).reshape(-1)
            # Summed cluster by cluster, position by position, like the definition.
            shift = float(np.add.accumulate(moves)[-1]) if moves.size else 0.0
            model.centroids[g] = new
            model.passes[g] = pass_no
            model.final_shift[g] = shift
            model.trace[g].append(PassRecord(pass_no, float(cost[g].sum()), shift))
            if shift <= tol:
                model.converged[g] = True
                active.discard(g)
    return model


def kmeans(
    points: DataFrame,
    width: int,
    k: int = DEFAULT_K,
    seed: str = DEFAULT_SEED,
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    key: str = "host",
    distance: str = "sparse",
    init: dict[Any, np.ndarray] | None = None,
) -> KMeansModel:
    """Seed (unless ``init`` is given) and run Lloyd's algorithm on one set of points."""
    if init is None:
        init = {None: start_centroids(points, width, k, seed, key)}
    else:
        for cent in init.values():
            if cent.shape[1] != width:
                raise ValueError(
                    f"start centroids have width {cent.shape[1]} but the points have width {width}"
                )
    return lloyd(points, init, None, tol, max_iter, distance)


def start_centroids(
    points: DataFrame, width: int, k: int = DEFAULT_K, seed: str = DEFAULT_SEED, key: str = "host"
) -> np.ndarray:
    """The seeds of one set of points as a k x width matrix."""
    rows = sample_centroids(points, width, k, seed, key).collect()
    if not rows:
        raise EmptyInput("k-means needs at least one point")
    return centroids_from_rows(rows, lambda _: width, None)[None]


def refine(
    points: DataFrame, start: np.ndarray, tol: float = DEFAULT_TOL, max_iter: int = DEFAULT_MAX_ITER
) -> KMeansModel:
    """k-means of one set of points from its ``start`` centroids, like ``lloyd`` but without a trace of small sets.

    A small set is clustered within one task, because a job for each of its passes would take far longer than the
    pass; a larger one is spread over all tasks."""
    entries = points.agg(F.sum(F.size("idx"))).first()[0] or 0
    if entries > WHOLE_GROUP_ENTRIES:
        return lloyd(points, {None: start}, tol=tol, max_iter=max_iter)
    found = KMeansModel(centroids={}, group="point_set", distance="sparse", tol=tol)
    _cluster_whole(points.withColumn("point_set", F.lit("all")), {"all": start}, found, max_iter)
    model = KMeansModel(centroids={}, distance="sparse", tol=tol)
    for attr in ("centroids", "passes", "converged", "final_shift"):
        setattr(model, attr, {None: getattr(found, attr)["all"]})
    return model


def grouped_kmeans(
    points: DataFrame,
    widths: dict[Any, int],
    group: str,
    k: int = DEFAULT_K,
    seed: str = DEFAULT_SEED,
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    key: str = "host",
    distance: str = "sparse",
) -> KMeansModel:
    """Independent k-means per group value.

    Small groups are clustered side by side, each within one task, without a trace of their costs.  Larger ones are
    spread over all tasks and share each pass's job.  When the centroids of all groups together exceed the broadcast
    bound, the groups are run in chunks that each fit under it."""
    seeds = sample_centroids(points, 1 + max(widths.values(), default=0), k, seed, key, group)
    init = centroids_from_rows(seeds.collect(), lambda g: widths[g], group)
    if not init:
        raise EmptyInput("k-means needs at least one point")
    entries = points.groupBy(group).agg(F.sum(F.size("idx")).alias("entries")).collect()
    whole = {r[group] for r in entries if distance == "sparse" and r["entries"] <= WHOLE_GROUP_ENTRIES} & init.keys()
    merged = KMeansModel(centroids={}, group=group, distance=distance, tol=tol)
    for chunk in in_bounded_sets({g: init[g] for g in whole}):
        _cluster_whole(points, chunk, merged, max_iter)
    for chunk in in_bounded_sets({g: c for g, c in init.items() if g not in whole}):
        if not chunk:
            continue
        part = lloyd(points.filter(F.col(group).isin(list(chunk))), chunk, group, tol, max_iter, distance)
        for attr in ("centroids", "passes", "converged", "final_shift", "trace"):
            getattr(merged, attr).update(getattr(part, attr))
    return merged


def _cluster_whole(points: DataFrame, init: dict[Any, np.ndarray], model: KMeansModel, max_iter: int) -> None:
    """Add to ``model`` the groups of ``init``, each clustered within one task."""
    if not init:
        return
    spark, group = points.sparkSession, model.group
    bc = spark.sparkContext.broadcast(init)
    names = spark.createDataFrame([(g,) for g in init], f"{group} string")
    own = points.select(group, "idx", "val").join(F.broadcast(names), group).repartition(len(init), group)
    schema = f"{group} string, passes int, converged boolean, shift double, centroids array<double>"
    found = own.groupBy(group).applyInArrow(whole_group_kernel(bc, group, model.tol, max_iter), schema).toArrow()
    bc.destroy()
    for i, g in enumerate(found[group].to_pylist()):
        model.centroids[g] = found["centroids"][i].values.to_numpy().reshape(init[g].shape)
        model.passes[g], model.converged[g] = found["passes"][i].as_py(), found["converged"][i].as_py()
        model.final_shift[g] = found["shift"][i].as_py()
