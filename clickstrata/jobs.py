"""Named jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables
(``log_lines.parquet``, ``feature_lines.parquet``, ...) and returns a
DataFrame.  Jobs that store results write them into a fresh workspace folder
(see ``clickstrata.session.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.operators import assignment, features as feat, hits as hit_ops
from clickstrata.operators import kmeans as km
from clickstrata.operators import reports, visits
from clickstrata.plans import (
    analysis, cluster_counts, lasting_counts, other_inputs, refreshed_groups, uploads, visitor_sketches,
)
from clickstrata.plans import clustering as clustering_plan
from clickstrata.plans.clustering import cluster_hosts
from clickstrata.plans.featurize import featurize
from clickstrata.session import checkpointed, workspace
from clickstrata.sources import archive, feature_file, log_table, merge, runs
from clickstrata.sources.log_lines import read_log as read_log_lines
from clickstrata.sources.tables import read_table


# The shared jobs read logs with malformed lines in them, so they leave those
# lines out; the library's own default is to stop at the first one.
DROP = "drop"
STANDARD_RUN = analysis.AnalysisOptions(on_malformed=DROP)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "log_lines")


# ----------------------------------------------------------------- lines and hits


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct log line exactly as stored."""
    return read_log_lines(_lines(spark, tables))


def parse_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Hits of well-formed lines; malformed lines dropped."""
    return hit_ops.parse_hits(_lines(spark, tables), on_malformed=DROP)


def parse_hits_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Hits, failing the job at the first malformed line."""
    return hit_ops.parse_hits(_lines(spark, tables), on_malformed="fail")


def parse_hits_skip_header(spark: SparkSession, tables: str) -> DataFrame:
    """Hits without header lines; malformed lines dropped."""
    return hit_ops.parse_hits(_lines(spark, tables), on_malformed=DROP, skip_header=True)


def url_section(spark: SparkSession, tables: str) -> DataFrame:
    """Hits with their section under the default rule."""
    return hit_ops.section_hits(_lines(spark, tables), "default", DROP, keep_url=True)


def url_section_alpha(spark: SparkSession, tables: str) -> DataFrame:
    """Hits with their section under the letters-only rule."""
    return hit_ops.section_hits(_lines(spark, tables), "letters", DROP, keep_url=True)


def quarantine_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed lines with their reason, written as their own table and read back."""
    path = workspace(spark, "quarantine") + "/malformed_lines"
    hit_ops.quarantine_lines(_lines(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)


def malformed_line_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed lines per upload and reason."""
    return hit_ops.malformed_line_summary(_lines(spark, tables))


# ------------------------------------------------------------------- featurization


def _section_hits(spark: SparkSession, tables: str, rule: str = "default") -> DataFrame:
    return hit_ops.section_hits(_lines(spark, tables), rule, DROP)


def host_section_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per (host, section)."""
    return feat.host_section_counts(_section_hits(spark, tables))


def section_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per section."""
    return feat.section_hit_totals(_section_hits(spark, tables))


def popular_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Sections with more than five hits, in name order."""
    return feat.popular_sections(section_totals(spark, tables), 5)


def popular_sections_alpha(spark: SparkSession, tables: str) -> DataFrame:
    """Popular sections under the letters-only rule."""
    return feat.popular_sections(feat.section_hit_totals(_section_hits(spark, tables, "letters")), 5)


def section_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Sections numbered from 1 in code-point order."""
    return feat.section_vocabulary(_section_hits(spark, tables)).frame


def host_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Dense hit vectors per host."""
    return featurize(_lines(spark, tables), on_malformed=DROP).vectors()


def host_hit_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Hits and distinct sections per host."""
    return feat.host_hit_totals(_section_hits(spark, tables))


def section_distinct_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct hosts and hits per section."""
    return feat.section_distinct_hosts(_section_hits(spark, tables))


def section_totals_by_upload(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per upload and section."""
    return feat.section_totals_by_upload(_section_hits(spark, tables))


def section_hits_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per request day and section."""
    return feat.section_hits_by_day(_lines(spark, tables), on_malformed=DROP)


def host_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits of each host; hits without a readable time are written apart."""
    hits = visits.timed_hits(_lines(spark, tables), on_malformed=DROP)
    hits.filter(F.col("ts").isNull()).drop("ts").write.parquet(workspace(spark, "visits") + "/hits_without_time")
    return visits.host_visits(hits)


def sections_visited_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of sections that more than five hosts visited both (copies of a line cannot change them)."""
    hits = hit_ops.section_hits(_lines(spark, tables), on_malformed=DROP, dedupe=False)
    return visits.sections_visited_together(hits)


def section_moves(spark: SparkSession, tables: str) -> DataFrame:
    """How often visitors move from one section straight to another."""
    return visits.section_moves(visits.timed_hits(_lines(spark, tables), on_malformed=DROP))


def recommend_sections(spark: SparkSession, tables: str) -> DataFrame:
    """For every host the three unvisited sections most popular in its cluster."""
    f, c = _clustered(spark, tables)
    return visits.recommended_sections(f.counts.select("host", "section"), c.assigned.select("host", "cluster_id"))


def vocabulary_size_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Sections, hosts and hits, refusing a vocabulary above 10,000 sections."""
    counts = feat.host_section_counts(_section_hits(spark, tables))
    return feat.vocabulary_report(counts, feat.DEFAULT_VOCABULARY_LIMIT)


def approx_section_distinct_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct hosts per section.

    Copies of a line cannot change a distinct count, so the line-level
    de-duplication shuffle is skipped."""
    hits = hit_ops.section_hits(_lines(spark, tables), on_malformed=DROP, dedupe=False)
    return feat.approx_section_distinct_hosts(hits)


def approx_distinct_hosts_by_upload(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct hosts per upload (no de-duplication needed)."""
    hits = hit_ops.section_hits(_lines(spark, tables), on_malformed=DROP, dedupe=False)
    return feat.approx_distinct_hosts_by_upload(hits)


# ---------------------------------------------------------------------- k-means


def _seeds(f):
    """Start centroid rows (cluster_id, idx, val, host) collected (k rows) and as dense matrix."""
    rows = km.sample_centroids(f.points(), f.width).collect()
    return rows, km.centroids_from_rows(rows, lambda _: f.width, None)[None]


def sample_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """The k = 10 start centroids: cluster_id, centroid, host."""
    f = featurize(_lines(spark, tables), on_malformed=DROP)
    rows, dense = _seeds(f)
    out = [(r["cluster_id"], [float(x) for x in dense[i]], r["host"]) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "cluster_id int, centroid array<double>, host string")


def _start(spark: SparkSession, tables: str):
    """Featurized log, its sparse points, start centroids (k rows) and their model."""
    f = featurize(_lines(spark, tables), on_malformed=DROP)
    rows, dense = _seeds(f)
    start = spark.createDataFrame(
        [(r["cluster_id"], [float(x) for x in dense[i]]) for i, r in enumerate(rows)],
        "cluster_id int, centroid array<double>",
    )
    return f.points(), start, assignment.model_of(start.collect())


def centroid_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Squared distance of every host to every start centroid."""
    points, _, model = _start(spark, tables)
    return assignment.centroid_distances(points, model)


def assign_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest start centroid of every host."""
    points, _, model = _start(spark, tables)
    return assignment.assign_clusters(points, model).select("host", "cluster_id", "dist")


def update_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Centroids after one assignment."""
    points, start, model = _start(spark, tables)
    return assignment.update_centroids(assignment.assign_clusters(points, model), start)


def centroid_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Shift of the first pass."""
    points, start, model = _start(spark, tables)
    new = assignment.update_centroids(assignment.assign_clusters(points, model), start)
    return assignment.centroid_shift(start, new)


def _clustered(spark: SparkSession, tables: str, distance: str = "sparse", rule: str = "default"):
    f = featurize(_lines(spark, tables), rule, DROP)
    return f, cluster_hosts(f, distance=distance)


def kmeans(spark: SparkSession, tables: str) -> DataFrame:
    """Final centroids and sizes of k-means over host vectors."""
    _, c = _clustered(spark, tables)
    return c.centroids().join(c.sizes(), "cluster_id").select("cluster_id", "centroid", "hosts")


def kmeans_sparse(spark: SparkSession, tables: str) -> DataFrame:
    """k-means with sparse distances."""
    _, c = _clustered(spark, tables, distance="sparse")
    return c.centroids().join(c.sizes(), "cluster_id").select("cluster_id", "centroid", "hosts")


def host_cluster_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """Final cluster of every host."""
    _, c = _clustered(spark, tables)
    return c.assigned.select("host", "cluster_id")


def kmeans_model_summary(spark: SparkSession, tables: str) -> DataFrame:
    """k, passes, convergence, final shift and cost of the run."""
    _, c = _clustered(spark, tables)
    m = c.model
    cost = c.assigned.agg(F.coalesce(F.sum("dist"), F.lit(0.0))).first()[0]
    return spark.createDataFrame(
        [(m.k(None), m.passes[None], m.converged[None], m.final_shift[None], float(cost))],
        "k int, passes int, converged boolean, final_shift double, cost double",
    )


def kmeans_cost_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Cost and shift of every pass."""
    _, c = _clustered(spark, tables)
    rows = [(p.pass_no, p.cost, p.shift) for p in c.model.trace[None]]
    return spark.createDataFrame(rows, "pass_no int, cost double, shift double")


def cluster_members(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts of cluster 1 with their vectors."""
    f, c = _clustered(spark, tables)
    return feat.dense_vectors(reports.cluster_members(c.assigned, 1), f.width, ["host"])


def cluster_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts per final cluster."""
    _, c = _clustered(spark, tables)
    return c.sizes()


def cluster_signatures(spark: SparkSession, tables: str) -> DataFrame:
    """Sections some member hit more than once, per cluster."""
    _, c = _clustered(spark, tables)
    return c.signatures(1)


def cluster_signatures_t5(spark: SparkSession, tables: str) -> DataFrame:
    """Sections some member hit more than five times, per cluster."""
    _, c = _clustered(spark, tables)
    return c.signatures(5)


def cluster_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Section names of each cluster's signature."""
    f, c = _clustered(spark, tables)
    return reports.cluster_sections(c.signatures(1), f.vocabulary.frame)


def cluster_size_series(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster sizes labelled Cluster_1..Cluster_k."""
    _, c = _clustered(spark, tables)
    return reports.cluster_size_series(c.sizes())


def cluster_centroid_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Mean hits per member in every section, per cluster."""
    f, c = _clustered(spark, tables)
    return reports.centroid_sections(c.centroids(), f.vocabulary.frame)


def analyze_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster report computed in memory (no stored run)."""
    f, c = _clustered(spark, tables)
    return clustering_plan.cluster_report(c, f.vocabulary.frame, 1)


# ------------------------------------------------------------------ feature files


def read_features(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted feature-file lines as (line_id, host, features)."""
    return feature_file.read_features(read_table(spark, tables, "feature_lines"))


def validate_feature_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected feature-file lines with their reason, also written apart."""
    lines = read_table(spark, tables, "feature_lines")
    out = workspace(spark, "rejected-feature-lines")
    feature_file.rejected_feature_lines(lines).write.parquet(f"{out}/rejected")
    feature_file.read_features(lines).write.parquet(f"{out}/accepted")
    return spark.read.parquet(f"{out}/rejected")


def _wide_points(f) -> DataFrame:
    """The sparse host vectors of a featurized log, dealt out for writing them in full."""
    return feat.spread_for_width(checkpointed(f.points()), f.width, "host")


def write_features(spark: SparkSession, tables: str) -> DataFrame:
    """Write the host vectors as a feature file and read its lines back."""
    out = workspace(spark, "features")
    f = featurize(_lines(spark, tables), on_malformed=DROP)
    feature_file.write_features(_wide_points(f), f"{out}/features", width=f.width)
    f.counts.select("host").distinct().filter(feature_file.unwritable(F.col("host"))).write.parquet(f"{out}/rejected_hosts")
    return feature_file.read_feature_file(spark, f"{out}/features")


def feature_file_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Host vectors written as a feature file and read back: (host, features)."""
    text = write_features(spark, tables)
    return feature_file.read_features(text.withColumn("line_id", F.monotonically_increasing_id())).select(
        "host", "features"
    )


def cluster_feature_file(spark: SparkSession, tables: str) -> DataFrame:
    """The standalone feature-file clustering job (threshold 5)."""
    lines = read_table(spark, tables, "feature_lines")
    return other_inputs.cluster_feature_file(spark, lines, workspace(spark, "feature-clusters"), 5)


def kmeans_from_seeds(spark: SparkSession, tables: str) -> DataFrame:
    """k-means on the feature file from start centroid set 'set_a'."""
    return other_inputs.kmeans_from_seeds(
        read_table(spark, tables, "feature_lines"), read_table(spark, tables, "start_centroids"), "set_a"
    )


# ----------------------------------------------------------------- tables and runs


def read_log_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every line through the standard seven-column declaration."""
    lines = read_log_lines(_lines(spark, tables))
    return log_table.read_typed(lines, keep=("upload_id", "line_no"))


def _landed(spark: SparkSession, tables: str) -> tuple[str, str]:
    root = workspace(spark, "runs")
    run_id = runs.new_run_id()
    runs.land_log(_lines(spark, tables), runs.run_path(root, run_id, "data"))
    return root, run_id


def create_log_table(spark: SparkSession, tables: str) -> DataFrame:
    """Land the log and register the standard typed table over it."""
    root, run_id = _landed(spark, tables)
    return log_table.create_log_table(spark, run_id, runs.run_path(root, run_id, "data"))


def drop_log_table(spark: SparkSession, tables: str) -> DataFrame:
    """Register, then drop the table; the landed lines are still readable."""
    root, run_id = _landed(spark, tables)
    log_table.create_log_table(spark, run_id, runs.run_path(root, run_id, "data"))
    log_table.drop_log_table(spark, run_id)
    if spark.catalog.tableExists(run_id):
        raise RuntimeError(f"table {run_id} is still registered")
    return runs.read_landed(spark, root, run_id)


def register_upload_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Land every upload and register it as a table with its declared columns."""
    columns = read_table(spark, tables, "upload_columns")
    return log_table.register_upload_tables(spark, _lines(spark, tables), columns, workspace(spark, "tables"))


def validate_table_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Check each upload's declared column names and types."""
    return log_table.validate_upload_columns(read_table(spark, tables, "upload_columns"))


def list_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Runs among the listed folders, with decoded creation time."""
    return runs.list_runs(read_table(spark, tables, "run_folders"))


def ingest_log(spark: SparkSession, tables: str) -> DataFrame:
    """Land every upload as its own run."""
    return runs.ingest_uploads(spark, _lines(spark, tables), workspace(spark, "runs"))


def merge_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert all log rows into an empty landed table twice (idempotent)."""
    target = workspace(spark, "merged-log") + "/log_lines"
    lines = _lines(spark, tables)
    merge.merge_log_lines(spark, target, lines)
    merge.merge_log_lines(spark, target, lines)
    return merge.read_merged(spark, target)


def analyze_log(spark: SparkSession, tables: str) -> DataFrame:
    """The whole run over all of log_lines; returns the cluster report."""
    return analysis.analyze_log(spark, _lines(spark, tables), workspace(spark, "runs"), options=STANDARD_RUN)


def analyze_log_alpha(spark: SparkSession, tables: str) -> DataFrame:
    """The variant run: letters-only sections and signature threshold 5."""
    options = analysis.AnalysisOptions(rule="letters", threshold=5, on_malformed=DROP)
    return analysis.analyze_log(spark, _lines(spark, tables), workspace(spark, "runs"), options=options)


def analyze_log_sparse(spark: SparkSession, tables: str) -> DataFrame:
    """The whole stored run with sparse distances (O(non-zeros x k) per host),
    for vocabularies too wide for exact distances; same report as analyze_log."""
    options = analysis.AnalysisOptions(distance="sparse", on_malformed=DROP)
    return analysis.analyze_log(spark, _lines(spark, tables), workspace(spark, "runs"), options=options)


def featurize_log(spark: SparkSession, tables: str) -> DataFrame:
    """Host vectors, also storing the feature file, vocabulary and totals."""
    root = workspace(spark, "featurized")
    f = featurize(_lines(spark, tables), on_malformed=DROP)
    feature_file.write_features(_wide_points(f), f"{root}/features", width=f.width)
    f.vocabulary.frame.write.parquet(f"{root}/vocabulary")
    f.totals().write.parquet(f"{root}/section_totals")
    return f.vectors()


def _stored_run(spark: SparkSession, tables: str) -> tuple[str, str]:
    root = workspace(spark, "runs")
    run_id = runs.new_run_id()
    analysis.analyze_log(spark, _lines(spark, tables), root, run_id, STANDARD_RUN)
    return root, run_id


def cluster_report(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster report of a stored run, read from its saved tables."""
    root, run_id = _stored_run(spark, tables)
    return analysis.stored_cluster_report(spark, root, run_id).drop("signature")


def section_report(spark: SparkSession, tables: str) -> DataFrame:
    """Popular sections of a stored run, read from its saved totals."""
    root, run_id = _stored_run(spark, tables)
    return analysis.stored_section_report(spark, root, run_id)


def save_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Store a run and read back its section totals and cluster sizes."""
    root, run_id = _stored_run(spark, tables)
    return runs.load_summaries(spark, root, run_id)


def load_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Two runs side by side (all lines; the first upload only); load the first."""
    lines = _lines(spark, tables)
    root = workspace(spark, "runs")
    run_a, run_b = "table_1", "table_2"
    analysis.analyze_log(spark, lines, root, run_a, STANDARD_RUN)
    first = uploads.first_upload(lines)
    analysis.analyze_log(spark, lines.filter(F.col("upload_id") == first), root, run_b, STANDARD_RUN)
    return runs.load_summaries(spark, root, run_a)


def write_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Members stored partitioned by cluster_id, read back."""
    root, run_id = _stored_run(spark, tables)
    return analysis.read_members(spark, root, run_id).select("cluster_id", "host", "features")


def analyze_each_upload(spark: SparkSession, tables: str) -> DataFrame:
    """The whole analysis per upload, each stored as its own run."""
    return uploads.analyze_each_upload(spark, _lines(spark, tables), workspace(spark, "runs"), on_malformed=DROP)


def analyze_landed_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Land every upload, analyse the landed runs in their own folders and list what each run holds."""
    root = workspace(spark, "runs")
    runs.ingest_uploads(spark, _lines(spark, tables), root)
    uploads.analyze_landed_runs(spark, root)
    return uploads.finished_runs(spark, root)


def update_section_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Merge every upload into lasting counts per host and section and report each numbered section."""
    root = workspace(spark, "section-counts")
    lasting_counts.merge_uploads(spark, _lines(spark, tables), root, on_malformed=DROP)
    return lasting_counts.section_counts(spark, root)


def section_visitors_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Each section's estimated visitors by day, week and four weeks, from stored daily summaries."""
    root = workspace(spark, "daily-visitors")
    visitor_sketches.merge_visitors(spark, _lines(spark, tables), root, on_malformed=DROP)
    return visitor_sketches.visitors_by_period(spark, root)


def archive_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Keep all uploads in one catalog table and report each upload's traffic from it."""
    path = workspace(spark, "archive")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    return archive.upload_traffic(archive.archive_uploads(spark, _lines(spark, tables), name, path))


def refresh_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Visitor groups refined with every upload, with the hosts that are new in each or moved between them."""
    root = workspace(spark, "groups")
    return refreshed_groups.refresh_groups(spark, _lines(spark, tables), root, on_malformed=DROP)


def compare_cluster_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Cost and silhouette of the hosts' clusters for every k from 2 to 20."""
    f = featurize(_lines(spark, tables), on_malformed=DROP)
    return cluster_counts.compare_cluster_counts(f.points(), f.width)


def score_hosts_with_model(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts of every upload scored with the model of the first upload."""
    return uploads.score_hosts_with_model(spark, _lines(spark, tables), workspace(spark, "model"), on_malformed=DROP)


def host_cluster_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts whose cluster under the first upload's model changes from one of
    their uploads to the next."""
    scored = uploads.score_hosts_with_model(spark, _lines(spark, tables), workspace(spark, "model"), on_malformed=DROP)
    return uploads.host_cluster_changes(scored)


# ------------------------------------------------------------------ other inputs


def events_access_log(spark: SparkSession, tables: str) -> DataFrame:
    """An access log derived from the event table."""
    return other_inputs.events_access_log(read_table(spark, tables, "events"))


def analyze_events_log(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of the event-derived log's visitors."""
    return other_inputs.analyze_events_log(read_table(spark, tables, "events"))


def cluster_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Reproducible k-means over the embedding vectors."""
    return other_inputs.cluster_embeddings(read_table(spark, tables, "embeddings"))


def page_url_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Section of each stored page's URL path."""
    return other_inputs.page_url_sections(read_table(spark, tables, "pages"))


def kmeans_scalable_init(spark: SparkSession, tables: str) -> DataFrame:
    """Spark ML k-means with k-means|| seeding over host vectors."""
    f = featurize(_lines(spark, tables), on_malformed=DROP)
    return other_inputs.builtin_kmeans(f.points(), f.width)


def list_stored_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Store one run per upload, then list the complete runs from their manifests."""
    root = workspace(spark, "runs")
    uploads.analyze_each_upload(spark, _lines(spark, tables), root, on_malformed=DROP).collect()
    return runs.stored_runs(spark, root)
