"""Runs: landed logs and the results stored for them.

A run lives in ``<root>/<run_id>/`` with these parts:

============================  =================================================
``data/``                     the landed log, text, lines in (upload, line) order;
                              streamed lines lie in one folder for each batch
``features/``                 the feature file, text ``host#c1,...,cn``
``rejected_hosts/``           hosts left out of the feature file
``members/``                  hosts, sparse vectors and cluster, partitioned by cluster_id
``vocabulary/``               section_id, section
``section_totals/``           section, hits
``centroids/``                cluster_id, centroid
``cluster_sizes/``            cluster_id, hosts
``signatures/``               cluster_id, section_ids, signature
``_manifest/``                one JSON row, written last: the run is complete
============================  =================================================

Run ids of analysed logs are ``table_<epoch milliseconds>``; an upload's run may have any id, and characters that
paths cannot hold are escaped in its folder name.  Every part is written with
overwrite, so a run restarted after a failure replaces what the failed
attempt left, never appends to it.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata import storage
from clickstrata.functions.runs import (
    folder_name, folder_run, path_run, run_created_at, run_folder, run_label, run_millis,
)
from clickstrata.sources.log_lines import LINE_KEY, distinct_lines

MANIFEST = "_manifest"
SUMMARY_TABLES = ("vocabulary", "section_totals", "centroids", "cluster_sizes", "signatures")


# Bytes of text that one task lands; logs with more than that for every core are cut into ranges of this size.
LANDED_BYTES = 64 * 1024 * 1024

_last_millis = 0


def new_run_id() -> str:
    """'table_<epoch ms>', strictly increasing within this process."""
    global _last_millis
    _last_millis = max(int(time.time() * 1000), _last_millis + 1)
    return f"table_{_last_millis}"


def run_path(root: str, run_id: str, part: str = "") -> str:
    base = f"{root.rstrip('/')}/{folder_name(run_id)}"
    return f"{base}/{part}" if part else base


# ------------------------------------------------------------------ landing


def _text_lines(lines: DataFrame, folder: Column | None = None) -> DataFrame:
    """Distinct lines range-partitioned and sorted by key, so each task writes one ordered stretch and a large
    upload is spread over many tasks.  Copies of a line share its range, so they are merged after the same shuffle.

    The text is measured first, so that a task sorts no more of a large log than of a small one.  Ranges of a given
    number stay as they are, while others may be put together by their compressed size."""
    size = lines.agg(F.sum(F.octet_length("line_text").cast("bigint"))).first()[0] or 0
    cores = lines.sparkSession.sparkContext.defaultParallelism
    ranges = [size // LANDED_BYTES + 1] if size > cores * LANDED_BYTES else []
    distinct = distinct_lines(lines.select(*LINE_KEY, "line_text").repartitionByRange(*ranges, *LINE_KEY))
    value = F.col("line_text").alias("value")
    if folder is None:
        return distinct.sortWithinPartitions(*LINE_KEY).select(value)
    return distinct.withColumn("folder", folder).sortWithinPartitions("folder", "line_no").select("folder", value)


def land_log(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one log's distinct lines as text, in (upload_id, line_no) order.
    An existing ``path`` is refused unless ``mode`` says otherwise."""
    _text_lines(lines).write.mode(mode).option("lineSep", "\n").text(path)


def runs_with(spark: SparkSession, root: str, part: str) -> set[str]:
    """Ids of the runs under ``root`` that hold ``part``."""
    return {folder_run(name) for name in storage.parents_of(spark, root, part)}


def _land_by_run(spark: SparkSession, lines: DataFrame, root: str, part: str) -> None:
    """Write each upload's lines as ``part`` of its own run, unless the run has that part already.

    One partitioned write puts all uploads into a staging folder; each upload's share is then moved into place
    whole, so a part that exists is complete."""
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    text = _text_lines(lines, run_folder(F.col("upload_id")))
    text.write.partitionBy("folder").option("lineSep", "\n").text(staging)
    move_parts(spark, staging, "folder", root, part)


def move_parts(spark: SparkSession, staging: str, column: str, root: str, part: str) -> None:
    """Move each ``<staging>/<column>=<folder>`` to ``<root>/<folder>/<part>`` unless that exists, and remove
    ``staging``."""
    present = storage.parents_of(spark, root, part)
    for name in storage.child_dirs(spark, staging):
        folder = unquote(name[len(column) + 1 :])
        if name.startswith(f"{column}=") and folder not in present:
            storage.rename(spark, f"{staging}/{name}", f"{root.rstrip('/')}/{folder}/{part}")
    storage.delete_own(spark, staging)


def ingest_uploads(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Land every upload as its own run ``<root>/<upload_id>/data``.

    An upload whose run already exists is left untouched.  Returns (run_id, lines) for every upload, counted
    from the landed files in one scan (no second merge of copies)."""
    ids = lines.select(F.col("upload_id").alias("run_id")).distinct()
    existing = [(run,) for run in runs_with(spark, root, "data")]
    if existing:
        known = spark.createDataFrame(existing, "upload_id string")
        lines = lines.join(known, "upload_id", "left_anti")
    _land_by_run(spark, lines, root, "data")
    landed = read_part(spark, root, "data", "text")
    if landed is None:
        return ids.select("run_id", F.lit(0).cast("bigint").alias("lines"))
    return landed.groupBy("run_id").agg(F.count(F.lit(1)).alias("lines")).join(ids, "run_id", "left_semi")


def land_batch(spark: SparkSession, lines: DataFrame, root: str, batch: str) -> None:
    """Add a batch of new lines to the runs of their uploads, as ``data/batch-<batch>``.

    A batch that is delivered again, whole or after a stop midway, adds nothing twice."""
    _land_by_run(spark, lines, root, f"data/batch-{batch}")


def landed_batches(spark: SparkSession, root: str) -> dict[str, int]:
    """For each landed run the number of batches that were added to it."""
    batches = storage.parents_of(spark, root, "data/batch-*")
    return {folder_run(name): batches[name] for name in storage.parents_of(spark, root, "data")}


def read_landed(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """A run's landed lines as (line_text) rows."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    return reader.text(run_path(root, run_id, "data")).select(F.col("value").alias("line_text"))


def read_part(spark: SparkSession, root: str, part: str, kind: str = "parquet") -> DataFrame | None:
    """One part of all runs under ``root``, with the ``run_id`` of each row; None if no run has it.

    Files are read as they lie, so columns that only folder names hold are missing."""
    if not storage.parents_of(spark, root, part):
        return None
    reader = spark.read.format(kind).option("recursiveFileLookup", True)
    reader = reader.option("lineSep", "\n") if kind == "text" else reader
    return reader.load(f"{root.rstrip('/')}/*/{part}").withColumn("run_id", path_run(part))


# ---------------------------------------------------------------- manifests


def has_manifest(spark: SparkSession, root: str, run_id: str) -> bool:
    """Whether the run is complete.  Manifests are moved into place whole, so
    the folder exists only once its content is written."""
    return storage.exists(spark, run_path(root, run_id, MANIFEST))


def write_manifest(spark: SparkSession, root: str, run_id: str, **facts) -> None:
    """Mark a run complete; call after every other part is written."""
    write_manifests(spark, root, [{"run_id": run_id, **facts}])


def write_manifests(spark: SparkSession, root: str, manifests: list[dict]) -> None:
    """Mark many runs complete with one write: every manifest is written into
    a staging folder, partitioned by run, and each run's share is then moved
    into ``<root>/<run_id>/_manifest``.  A run done again has several."""
    if not manifests:
        return
    rows = [
        {"run_id": m["run_id"], "created_at_ms": run_millis_value(m["run_id"]), **m, "run_dir": folder_name(m["run_id"])}
        for m in manifests
    ]
    columns = list(rows[0])

    def column_type(c: str) -> str:
        if c == "created_at_ms":
            return "bigint"
        return _ddl(next((r[c] for r in rows if r.get(c) is not None), ""))

    ddl = ", ".join(f"{c} {column_type(c)}" for c in columns)
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    frame = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ddl)
    frame.write.partitionBy("run_dir").json(staging)
    move_parts(spark, staging, "run_dir", root, f"{MANIFEST}/{uuid.uuid4().hex}")


def _ddl(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    return "string"


def run_millis_value(run_id: str):
    digits = run_id[len("table_"):] if run_id.startswith("table_") else ""
    return int(digits) if digits.isdigit() else None


def stored_runs(spark: SparkSession, root: str) -> DataFrame:
    """Complete runs under ``root`` (those with a manifest): run_id, created_at, label."""
    return list_runs(finished(spark, root).select(F.col("run_id").alias("folder_name")))


def finished(spark: SparkSession, root: str) -> DataFrame:
    """``run_id, batches`` of every complete run, with the number of streamed batches its results cover."""
    schema = "run_id string, batches bigint"
    if not storage.parents_of(spark, root, MANIFEST):
        return spark.createDataFrame([], schema)
    manifests = spark.read.schema(schema).option("recursiveFileLookup", True).json(f"{root.rstrip('/')}/*/{MANIFEST}")
    return manifests.groupBy("run_id").agg(F.coalesce(F.max("batches"), F.lit(0)).alias("batches"))


def list_runs(folders: DataFrame) -> DataFrame:
    """Runs among folder names: run_id, created_at (from the name's epoch
    milliseconds) and the label 'dd-MM-yyyy hh:mm' (UTC, 12-hour clock)."""
    ms = run_millis(F.col("folder_name"))
    return folders.filter(ms.isNotNull()).select(
        F.col("folder_name").alias("run_id"),
        run_created_at(ms).alias("created_at"),
        run_label(ms).alias("label"),
    )


# ---------------------------------------------------------------- summaries


def save_table(df: DataFrame, root: str, run_id: str, name: str) -> None:
    df.write.mode("overwrite").parquet(run_path(root, run_id, name))


def load_table(spark: SparkSession, root: str, run_id: str, name: str) -> DataFrame:
    return spark.read.parquet(run_path(root, run_id, name))


def load_summaries(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """A stored run's summaries as (kind, name, total): 'section' rows with
    total hits per section and 'cluster' rows 'Cluster_<id>' with hosts."""
    totals = load_table(spark, root, run_id, "section_totals").select(
        F.lit("section").alias("kind"), F.col("section").alias("name"), F.col("hits").alias("total")
    )
    sizes = load_table(spark, root, run_id, "cluster_sizes").select(
        F.lit("cluster").alias("kind"),
        F.concat(F.lit("Cluster_"), F.col("cluster_id").cast("string")).alias("name"),
        F.col("hosts").alias("total"),
    )
    return totals.unionByName(sizes)


# Reference SQL (DuckDB) for run listing and landing.
LIST_RUNS_SQL = """
SELECT folder_name AS run_id, make_timestamp(ms * 1000) AS created_at,
       strftime(make_timestamp(ms * 1000), '%d-%m-%Y %I:%M') AS label
FROM (SELECT folder_name, try_cast(substr(folder_name, 7) AS BIGINT) AS ms
      FROM run_folders WHERE regexp_full_match(folder_name, 'table_[0-9]+'))
WHERE ms IS NOT NULL
"""

INGEST_LOG_SQL = (
    "SELECT upload_id AS run_id, count(DISTINCT line_no)::BIGINT AS lines FROM log_lines GROUP BY upload_id"
)

# Every upload stored as its own run, listed with its decoded creation time.
LIST_STORED_RUNS_SQL = """
SELECT upload_id AS run_id, make_timestamp(ms * 1000) AS created_at,
       strftime(make_timestamp(ms * 1000), '%d-%m-%Y %I:%M') AS label
FROM (SELECT DISTINCT upload_id, try_cast(substr(upload_id, 7) AS BIGINT) AS ms
      FROM log_lines WHERE regexp_full_match(upload_id, 'table_[0-9]+'))
WHERE ms IS NOT NULL
"""
