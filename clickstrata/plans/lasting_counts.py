"""Counts per visitor and section that last from upload to upload, with section numbers that never change.

Every merge adds one step (see ``sources.steps``) with these tables; earlier steps are never rewritten:

==============  ====================================================
``uploads/``    upload_id: the uploads it merged, those without hits too
``sections/``   section_no, section, first_upload: the sections new in them
``counts/``     upload_id, host, section_no, hits
==============  ====================================================

A merge reads the lines of the arriving uploads and the numbering, no earlier lines and no earlier counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.operators.features import number_in_order
from clickstrata.operators.hits import LINES_SQL, section_hits
from clickstrata.sources.steps import Step, read_all

SECTIONS = "section_no int, section string, first_upload string"
COUNTS = "upload_id string, host string, section_no int, hits bigint"


def merge_uploads(spark: SparkSession, lines: DataFrame, root: str, on_malformed: str = "fail") -> None:
    """Merge the uploads of ``lines`` that ``root`` does not hold yet.

    Uploads that arrive together are numbered as if merged one by one in code-point order of their ids: sections
    new in an upload take the next free numbers, in code-point order."""
    merged = read_all(spark, root, "uploads", "upload_id string")
    fresh = lines.join(merged, "upload_id", "left_anti")
    step = Step(spark, root)
    if step.stored(fresh.select("upload_id").distinct(), "uploads").isEmpty():
        step.discard()
        return
    hits = section_hits(fresh, on_malformed=on_malformed)
    counts = hits.groupBy("upload_id", "host", "section").agg(F.count(F.lit(1)).alias("hits")).persist()
    known = read_all(spark, root, "sections", SECTIONS)
    last = known.agg(F.max("section_no")).first()[0] or 0
    new = counts.groupBy("section").agg(F.min("upload_id").alias("first_upload")).join(known, "section", "left_anti")
    numbered = number_in_order(new.select(F.struct("first_upload", "section").alias("at")), "at", "number")
    added = step.stored(
        numbered.select((F.col("number") + last).alias("section_no"), "at.section", "at.first_upload"), "sections"
    )
    numbers = known.unionByName(added).select("section", "section_no")
    step.stored(counts.join(numbers, "section").select("upload_id", "host", "section_no", "hits"), "counts")
    counts.unpersist()
    step.commit()


def host_counts(spark: SparkSession, root: str) -> DataFrame:
    """host, section_no, hits over all merged uploads."""
    counts = read_all(spark, root, "counts", COUNTS)
    return counts.groupBy("host", "section_no").agg(F.sum("hits").alias("hits"))


def section_counts(spark: SparkSession, root: str) -> DataFrame:
    """section_no, section, first_upload, hits and distinct hosts of every section over all merged uploads."""
    totals = host_counts(spark, root).groupBy("section_no").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("hosts")
    )
    return read_all(spark, root, "sections", SECTIONS).join(totals, "section_no")


# Reference SQL (DuckDB) for the counts after all uploads of a log.
SECTION_COUNTS_SQL = LINES_SQL + """
SELECT row_number() OVER (ORDER BY first_upload, section)::INTEGER AS section_no, section, first_upload, hits, hosts
FROM (
    SELECT section, min(upload_id) AS first_upload, count(*) AS hits, count(DISTINCT host) AS hosts
    FROM hits GROUP BY section
)
"""
