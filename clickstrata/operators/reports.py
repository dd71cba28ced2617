"""Cluster reports: sizes, signatures, section names, chart series and members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cluster_ids(spark, k: int) -> DataFrame:
    """cluster_id 1..k."""
    return spark.range(1, k + 1).select(F.col("id").cast("int").alias("cluster_id"))


def cluster_label(cluster_id: Column) -> Column:
    """'Cluster_<cluster_id>'."""
    return F.concat(F.lit("Cluster_"), cluster_id.cast("string"))


def cluster_sizes(assigned: DataFrame, ids: DataFrame, group: str | None = None) -> DataFrame:
    """Hosts per cluster, every cluster of ``ids`` listed (0 when empty)."""
    gcols = [group] if group else []
    sizes = assigned.groupBy(*gcols, "cluster_id").agg(F.count(F.lit(1)).alias("hosts"))
    return ids.join(sizes, [*gcols, "cluster_id"], "left").select(
        *gcols, "cluster_id", F.coalesce(F.col("hosts"), F.lit(0)).cast("long").alias("hosts")
    )


def cluster_signatures(
    assigned: DataFrame, ids: DataFrame, threshold: int = 1, group: str | None = None
) -> DataFrame:
    """Per cluster, the section_ids where at least one member has strictly
    more than ``threshold`` hits, ascending, and the same joined by '_'.

    Works on sparse members (idx, val): only entries above the threshold are
    exploded, and the per-cluster sets are combined map-side."""
    gcols = [group] if group else []
    above = assigned.select(
        *gcols, "cluster_id",
        F.explode(F.filter(F.arrays_zip("idx", "val"), lambda e: e["val"] > threshold)).alias("e"),
    ).select(*gcols, "cluster_id", F.col("e.idx").alias("section_id"))
    sets = above.groupBy(*gcols, "cluster_id").agg(F.collect_set("section_id").alias("ids"))
    joined = ids.join(sets, [*gcols, "cluster_id"], "left")
    section_ids = F.array_sort(F.coalesce(F.col("ids"), F.array().cast("array<int>")))
    return joined.select(
        *gcols, "cluster_id",
        section_ids.alias("section_ids"),
        F.array_join(section_ids.cast("array<string>"), "_").alias("signature"),
    )


def cluster_sections(signatures: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(cluster_id, label, sections): the names of a signature's sections in
    vocabulary order joined by spaces; '' for an empty signature.

    Both sides hold at most k x width rows; Spark picks the join strategy."""
    exploded = signatures.select("cluster_id", F.explode_outer("section_ids").alias("section_id"))
    named = exploded.join(vocabulary, "section_id", "left")
    grouped = named.groupBy("cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("section_id", "section"))).alias("s")
    )
    return grouped.select(
        "cluster_id",
        cluster_label(F.col("cluster_id")).alias("label"),
        F.array_join(F.col("s.section"), " ").alias("sections"),
    )


def cluster_size_series(sizes: DataFrame) -> DataFrame:
    """(label, hosts) ordered by cluster_id: the data of the cluster chart."""
    return sizes.orderBy("cluster_id").select(cluster_label(F.col("cluster_id")).alias("label"), "hosts")


def cluster_members(assigned: DataFrame, cluster_id: int = 1) -> DataFrame:
    """The members of one cluster."""
    return assigned.filter(F.col("cluster_id") == cluster_id)


def centroid_sections(centroids: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(cluster_id, section, mean_hits) for every centroid element above 0."""
    entries = centroids.select(
        "cluster_id", F.posexplode("centroid").alias("pos", "mean_hits")
    ).filter(F.col("mean_hits") > 0)
    return entries.join(vocabulary, F.col("pos") + 1 == F.col("section_id")).select(
        "cluster_id", "section", "mean_hits"
    )
