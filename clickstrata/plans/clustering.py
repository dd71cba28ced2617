"""Clustering of featurized hosts and the reports that describe the clusters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.operators import kmeans as km
from clickstrata.operators import reports
from clickstrata.plans.featurize import Featurized
from clickstrata.session import checkpointed


@dataclass
class Clustering:
    """A fitted model and the points assigned to its final centroids.

    ``assigned`` holds (host, idx, val, cluster_id, dist) and is checkpointed:
    sizes, signatures and members all read it."""

    model: km.KMeansModel
    assigned: DataFrame
    points: DataFrame

    @property
    def k(self) -> int:
        return self.model.k(None)

    def ids(self) -> DataFrame:
        return reports.cluster_ids(self.assigned.sparkSession, self.k)

    def sizes(self) -> DataFrame:
        return reports.cluster_sizes(self.assigned, self.ids())

    def signatures(self, threshold: int = 1) -> DataFrame:
        return reports.cluster_signatures(self.assigned, self.ids(), threshold)

    def centroids(self) -> DataFrame:
        return self.model.centroid_frame(self.assigned.sparkSession)


def cluster_points(
    points: DataFrame,
    width: int,
    k: int = km.DEFAULT_K,
    seed: str = km.DEFAULT_SEED,
    tol: float = km.DEFAULT_TOL,
    max_iter: int = km.DEFAULT_MAX_ITER,
    key: str = "host",
    distance: str = "sparse",
    init=None,
) -> Clustering:
    """Checkpoint the points, fit k-means and assign every point once."""
    prepared = km.prepare_points(points)
    model = km.kmeans(prepared, width, k, seed, tol, max_iter, key, distance, init)
    assigned = checkpointed(model.assign(prepared))
    prepared.unpersist()  # later readers find the points in their checkpoint
    return Clustering(model, assigned, prepared)


def cluster_hosts(featurized: Featurized, distance: str = "sparse", **options) -> Clustering:
    """k-means over the sparse host vectors of a featurized log."""
    return cluster_points(featurized.points(), featurized.width, distance=distance, **options)


def cluster_report(clustering: Clustering, vocabulary: DataFrame, threshold: int = 1) -> DataFrame:
    """(cluster_id, label, hosts, signature, sections) for clusters 1..k."""
    signatures = clustering.signatures(threshold)
    sections = reports.cluster_sections(signatures, vocabulary)
    return (
        clustering.sizes()
        .join(signatures, "cluster_id")
        .join(sections, "cluster_id")
        .select(
            "cluster_id",
            reports.cluster_label(F.col("cluster_id")).alias("label"),
            "hosts",
            "signature",
            "sections",
        )
        .orderBy("cluster_id")
    )
