"""The whole analysis of a log as one stored run, and the reports served from it.

``analyze_log`` lands the log, registers a typed table over it, featurizes,
clusters, writes the feature file, the members (partitioned by cluster_id) and
the summaries, and writes the manifest last.  Reports read only what a run
stored.  ``resume_analysis`` finishes a run that stopped before its manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.operators import features as feat
from clickstrata.operators import kmeans as km
from clickstrata.operators import reports
from clickstrata.operators.hits import check_lines, section_hits
from clickstrata.plans.clustering import Clustering, cluster_hosts
from clickstrata.plans.featurize import Featurized, featurize_hits
from clickstrata.sources import log_table, runs
from clickstrata.sources.feature_file import unwritable, write_features


class RunExists(RuntimeError):
    """The run is already complete."""


@dataclass
class AnalysisOptions:
    """Settings of one analysis; defaults are those of the standard run."""

    rule: str = "default"
    threshold: int = 1
    k: int = km.DEFAULT_K
    seed: str = km.DEFAULT_SEED
    tol: float = km.DEFAULT_TOL
    max_iter: int = km.DEFAULT_MAX_ITER
    distance: str = "sparse"
    vocabulary_limit: int | None = None
    on_malformed: str = "fail"
    columns: tuple = log_table.STANDARD_COLUMNS
    types: tuple = log_table.STANDARD_TYPES


def analyze_log(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    run_id: str | None = None,
    options: AnalysisOptions | None = None,
) -> DataFrame:
    """Run the whole analysis of ``lines`` (upload_id, line_no, line_text) as
    run ``run_id`` under ``root`` and return its cluster report
    (cluster_id, label, hosts, signature, sections).

    A complete run is never recomputed: asking for it again raises RunExists.
    Any error propagates, and since the manifest is written last, a failed
    run never looks complete."""
    opts = options or AnalysisOptions()
    run_id = run_id or runs.new_run_id()
    if runs.has_manifest(spark, root, run_id):
        raise RunExists(f"run {run_id} is already complete")
    log_table.validate_declaration(opts.columns, opts.types)

    # Landing merges copies of each line and, in strict mode, checks every
    # line in the same pass.  The analysis then reads the landed text: it
    # holds exactly the distinct lines and sits on shared storage, so no
    # copy of the log is kept in executors and the lineage stops there.
    source = lines.select("upload_id", "line_no", "line_text")
    if opts.on_malformed == "fail":
        source = check_lines(source)
    data_path = runs.run_path(root, run_id, "data")
    runs.land_log(source, data_path, mode="overwrite")
    log_table.create_log_table(spark, run_id, data_path, opts.columns, opts.types)

    landed = runs.read_landed(spark, root, run_id)
    hits = section_hits(landed, opts.rule, "drop", dedupe=False)
    featurized = featurize_hits(hits, opts.vocabulary_limit)
    clustering = cluster_hosts(
        featurized, distance=opts.distance, k=opts.k, seed=opts.seed, tol=opts.tol, max_iter=opts.max_iter
    )
    _store_features(featurized, clustering, root, run_id)
    _store_clusters(featurized, clustering, root, run_id, opts.threshold)
    model = clustering.model
    runs.write_manifest(
        spark, root, run_id,
        k=model.k(None), passes=model.passes[None], converged=model.converged[None],
        final_shift=float(model.final_shift[None]), threshold=opts.threshold,
        rule=opts.rule, sections=featurized.width,
    )
    return stored_cluster_report(spark, root, run_id)


def _store_features(f: Featurized, c: Clustering, root: str, run_id: str) -> None:
    """The feature file, from the sparse vectors that the clustering was made of, and what it counts."""
    points = feat.spread_for_width(c.points, f.width, "host")
    write_features(points, runs.run_path(root, run_id, "features"), mode="overwrite", width=f.width)
    runs.save_table(c.points.filter(unwritable(F.col("host"))).select("host"), root, run_id, "rejected_hosts")
    runs.save_table(f.vocabulary.frame, root, run_id, "vocabulary")
    runs.save_table(f.totals(), root, run_id, "section_totals")


def _store_clusters(f: Featurized, c: Clustering, root: str, run_id: str, threshold: int) -> None:
    vector = feat.stored_vector(F.col("idx"), F.col("val"), f.width).alias("features")
    # A cluster's hosts lie together, so that each cluster gets few files.
    members = c.assigned.select("cluster_id", "host", vector).repartitionByRange("cluster_id", "host")
    write_members(members, runs.run_path(root, run_id, "members"), mode="overwrite")
    runs.save_table(c.centroids(), root, run_id, "centroids")
    runs.save_table(c.sizes(), root, run_id, "cluster_sizes")
    runs.save_table(c.signatures(threshold), root, run_id, "signatures")


def member_line(host: F.Column, features: F.Column) -> F.Column:
    """'(host,[v1,v2,...])' with doubles written like 3.0 and 1.0E-4."""
    values = F.array_join(F.transform(features, lambda x: x.cast("string")), ",")
    return F.concat(F.lit("("), host, F.lit(",["), values, F.lit("])"))


def write_members(members: DataFrame, path: str, text: bool = False, mode: str = "errorifexists") -> None:
    """Store (cluster_id, host, features) with one folder per cluster_id, as
    Parquet or as text lines '(host,[v1,...])'.  Reading one cluster back
    prunes every other folder.  An existing ``path`` is refused unless
    ``mode`` says otherwise.

    ``features`` are dense arrays or, in Parquet, also vectors made by ``features.stored_vector``."""
    if text:
        lines = members.select("cluster_id", member_line(F.col("host"), F.col("features")).alias("value"))
        lines.write.mode(mode).partitionBy("cluster_id").text(path)
    else:
        members.write.mode(mode).partitionBy("cluster_id").parquet(path)


def stored_cluster_report(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """(cluster_id, label, hosts, signature, sections) from a run's stored tables,
    ordered by cluster_id; no clustering is run."""
    sizes = runs.load_table(spark, root, run_id, "cluster_sizes")
    signatures = runs.load_table(spark, root, run_id, "signatures")
    vocabulary = runs.load_table(spark, root, run_id, "vocabulary")
    sections = reports.cluster_sections(signatures, vocabulary)
    return (
        sizes.join(signatures, "cluster_id")
        .join(sections.drop("label"), "cluster_id")
        .select(
            "cluster_id",
            reports.cluster_label(F.col("cluster_id")).alias("label"),
            "hosts", "signature", "sections",
        )
        .orderBy("cluster_id")
    )


def stored_section_report(spark: SparkSession, root: str, run_id: str, threshold: int = 5) -> DataFrame:
    """Sections of a stored run with more than ``threshold`` hits, in name order.
    The filter is pushed into the Parquet scan of the stored totals."""
    totals = runs.load_table(spark, root, run_id, "section_totals")
    return feat.popular_sections(totals, threshold)


def read_members(spark: SparkSession, root: str, run_id: str, cluster_id: int | None = None) -> DataFrame:
    """A run's members with their dense vectors; with ``cluster_id`` only that cluster's folder is read."""
    members = feat.read_stored_vectors(spark, runs.run_path(root, run_id, "members"))
    if cluster_id is not None:
        members = members.filter(F.col("cluster_id") == cluster_id)
    return members


def resume_analysis(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    run_id: str,
    options: AnalysisOptions | None = None,
) -> DataFrame:
    """Finish run ``run_id``: a complete run is returned from storage; an
    unfinished one (no manifest) is done again, every part overwritten."""
    if runs.has_manifest(spark, root, run_id):
        return stored_cluster_report(spark, root, run_id)
    return analyze_log(spark, lines, root, run_id, options)
