"""Analyses of inputs other than a raw access log: the event table as a log,
dense embeddings, stored web pages and feature files."""

from __future__ import annotations

import numpy as np

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.functions.text import url_path, url_section
from clickstrata.operators import kmeans as km
from clickstrata.operators import reports
from clickstrata.operators.features import dense_vectors, spread_for_width
from clickstrata.plans.clustering import cluster_points
from clickstrata.plans.featurize import featurize_hits
from clickstrata.session import checkpointed
from clickstrata.sources.feature_file import classify_feature_lines


def events_access_log(events: DataFrame) -> DataFrame:
    """An access log derived from an event table, one row per event.

    host 'h<user_id>-<event_id mod 4>'; method POST for purchase and signup
    events, else GET; the URL from k, the first run of digits in props:
    '/' (k = 0), 'index.html' (1), '/u<user>/home.html' (2),
    '/topic-<user mod 12>/<k>.html' (below 50) or '/<event_type>/<k>.html';
    status 404 for error events, else 200; bytes floor(value x 100)."""
    k = F.regexp_extract(F.col("props"), "[0-9]+", 0).try_cast("bigint")
    user = F.col("user_id").cast("string")
    url = (
        F.when(k == 0, F.lit("/"))
        .when(k == 1, F.lit("index.html"))
        .when(k == 2, F.concat(F.lit("/u"), user, F.lit("/home.html")))
        .when(k < 50, F.concat(F.lit("/topic-"), (F.col("user_id") % 12).cast("string"), F.lit("/"), k.cast("string"), F.lit(".html")))
        .when(k.isNotNull(), F.concat(F.lit("/"), F.col("event_type"), F.lit("/"), k.cast("string"), F.lit(".html")))
    )
    return events.select(
        "event_id",
        F.concat(F.lit("h"), user, F.lit("-"), (F.col("event_id") % 4).cast("string")).alias("host"),
        F.lit("-").alias("logname"),
        F.col("ts"),
        F.when(F.col("event_type").isin("purchase", "signup"), F.lit("POST")).otherwise(F.lit("GET")).alias("method"),
        url.alias("url"),
        F.when(F.col("event_type") == "error", F.lit(404)).otherwise(F.lit(200)).alias("response"),
        F.floor(F.col("value") * 100).cast("bigint").alias("bytes"),
    )


def analyze_events_log(events: DataFrame, threshold: int = 1, k: int = km.DEFAULT_K) -> DataFrame:
    """Cluster the visitors of the event-derived log: (cluster_id, hosts, signature).

    Every event with a URL is one hit (events are not de-duplicated)."""
    log = events_access_log(events).filter(F.col("url").isNotNull())
    hits = log.select("host", url_section(F.col("url")).alias("section"))
    f = featurize_hits(hits)
    c = cluster_points(f.points(), f.width, k=k)
    return c.sizes().join(c.signatures(threshold), "cluster_id").select("cluster_id", "hosts", "signature")


def embedding_points(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Sparse points (vec_id, idx, val) of the usable embeddings and their width.

    Usable: not null, no null element, and of the most common length (ties:
    the longer)."""
    clean = embeddings.filter(
        F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("features"))
    common = (
        clean.groupBy(F.size("features").alias("n")).count()
        .orderBy(F.desc("count"), F.desc("n")).first()
    )
    if common is None:
        raise km.EmptyInput("no usable embeddings")
    width = int(common["n"])
    idx, val = km.dense_to_sparse(F.col("features"))
    points = clean.filter(F.size("features") == width).select("vec_id", idx.alias("idx"), val.alias("val"))
    return points, width


def cluster_embeddings(embeddings: DataFrame, k: int = km.DEFAULT_K) -> DataFrame:
    """Final cluster of every usable embedding: (vec_id, cluster_id)."""
    points, width = embedding_points(embeddings)
    c = cluster_points(points, width, k=k, key="vec_id")
    return c.assigned.select("vec_id", "cluster_id")


def page_url_sections(pages: DataFrame) -> DataFrame:
    """(page_id, section): the section of each page's URL path."""
    return pages.select("page_id", url_section(url_path(F.col("url"))).alias("section"))


def feature_points(lines: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Accepted feature-file lines as sparse points (line_id, host, idx, val),
    the rejected lines (line_id, line_text, reason) and the width."""
    classified = checkpointed(classify_feature_lines(lines))
    accepted = classified.filter(F.col("reason").isNull())
    first = accepted.select(F.size("features")).first()
    if first is None:
        raise km.EmptyInput("the feature file has no readable lines")
    width = int(first[0])
    idx, val = km.dense_to_sparse(F.col("features"))
    points = accepted.select("line_id", "host", idx.alias("idx"), val.alias("val"))
    rejected = classified.filter(F.col("reason").isNotNull()).select("line_id", "line_text", "reason")
    return points, rejected, width


def cluster_feature_file(
    spark: SparkSession, lines: DataFrame, out_dir: str, threshold: int = 5, k: int = km.DEFAULT_K
) -> DataFrame:
    """The standalone clustering job over a feature file.

    Unreadable lines are written apart (``rejected/``), members of each
    cluster go to ``members/`` partitioned by cluster_id.  Returns
    (cluster_id, points, signature) with threshold-``threshold`` signatures."""
    points, rejected, width = feature_points(lines)
    rejected.write.parquet(f"{out_dir}/rejected")
    c = cluster_points(points, width, k=k, key="host")
    members = spread_for_width(c.assigned, width, "cluster_id", "line_id")
    dense_vectors(members, width, ["cluster_id", "line_id", "host"]).write.partitionBy("cluster_id").parquet(f"{out_dir}/members")
    return (
        c.sizes().join(c.signatures(threshold), "cluster_id")
        .select("cluster_id", F.col("hosts").alias("points"), "signature")
    )


class WidthMismatch(ValueError):
    """Start centroids and points have different widths."""


def kmeans_from_seeds(lines: DataFrame, seeds: DataFrame, set_name: str = "set_a") -> DataFrame:
    """k-means on a feature file from the named set of start centroids:
    (cluster_id, centroid, points)."""
    points, _, width = feature_points(lines)
    rows = seeds.filter(F.col("set_name") == set_name).orderBy("cluster_id").collect()
    if not rows:
        raise km.EmptyInput(f"no start centroids named {set_name}")
    widths = {len(r["centroid"]) for r in rows}
    if widths != {width}:
        raise WidthMismatch(
            f"start centroids of {set_name} have width {sorted(widths)} but the points have width {width}"
        )
    init = {None: np.array([r["centroid"] for r in rows], dtype=np.float64)}
    c = cluster_points(points, width, key="host", init=init)
    ids = reports.cluster_ids(points.sparkSession, len(rows))
    sizes = reports.cluster_sizes(c.assigned, ids)
    return c.centroids().join(sizes, "cluster_id").select(
        "cluster_id", "centroid", F.col("hosts").alias("points")
    )


def builtin_kmeans(points: DataFrame, width: int, k: int = km.DEFAULT_K, seed: int = 42) -> DataFrame:
    """Spark ML's k-means with its parallel k-means|| seeding, for host counts
    where exact reproducible seeding is not needed: (cluster_id, centroid, hosts).

    The sparse vectors (host, idx, val) stay sparse, so a pass costs their non-zero elements, not their ``width``."""
    vector = F.udf(lambda idx, val: Vectors.sparse(width, [i - 1 for i in idx], val), VectorUDT())
    data = checkpointed(points.select("host", vector("idx", "val").alias("v")))
    model = KMeans(k=k, seed=seed, featuresCol="v", predictionCol="p", initMode="k-means||").fit(data)
    sizes = model.transform(data).groupBy((F.col("p") + 1).cast("int").alias("cluster_id")).count()
    centers = points.sparkSession.createDataFrame(
        [(i + 1, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, centroid array<double>",
    )
    return centers.join(sizes, "cluster_id", "left").select(
        "cluster_id", "centroid", F.coalesce(F.col("count"), F.lit(0)).alias("hosts")
    )


# Reference SQL (DuckDB) for the derived inputs.
EVENTS_ACCESS_LOG_SQL = """
SELECT event_id,
       'h' || user_id::VARCHAR || '-' || (event_id % 4)::VARCHAR AS host,
       '-' AS logname,
       ts,
       CASE WHEN event_type IN ('purchase', 'signup') THEN 'POST' ELSE 'GET' END AS method,
       CASE WHEN k = 0 THEN '/'
            WHEN k = 1 THEN 'index.html'
            WHEN k = 2 THEN '/u' || user_id::VARCHAR || '/home.html'
            WHEN k < 50 THEN '/topic-' || (user_id % 12)::VARCHAR || '/' || k::VARCHAR || '.html'
            WHEN k IS NOT NULL THEN '/' || event_type || '/' || k::VARCHAR || '.html' END AS url,
       (CASE WHEN event_type = 'error' THEN 404 ELSE 200 END)::INTEGER AS response,
       floor(value * 100)::BIGINT AS bytes
FROM (SELECT *, try_cast(nullif(regexp_extract(props, '[0-9]+', 0), '') AS BIGINT) AS k FROM events)
"""

PAGE_URL_SECTIONS_SQL = """
SELECT page_id,
       CASE WHEN contains(p, '/') THEN regexp_extract(p, '/[a-zA-Z1-9-]*', 0) ELSE p END AS section
FROM (SELECT page_id,
             CASE WHEN regexp_matches(url, '^[A-Za-z]+://')
                  THEN coalesce(nullif(regexp_replace(url, '^[A-Za-z]+://[^/?#]*', ''), ''), '/')
                  ELSE url END AS p
      FROM pages)
"""
