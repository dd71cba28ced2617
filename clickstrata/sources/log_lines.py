"""Raw access-log lines.

A line is identified by (upload_id, line_no).  A row stored twice is one line;
equal text at another position is another line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["upload_id", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no).

    Rows sharing a key are copies, equal in every column, and every column
    derived from them is equal too; so distinct rows are distinct lines.
    Plain ``distinct`` keeps the merge a hash aggregation that combines copies
    map-side (picking one copy per key would sort the whole log instead), and
    its shuffle is keyed by the line itself, free of hot keys."""
    return lines.distinct()


def read_log(lines: DataFrame) -> DataFrame:
    """Every line exactly as stored: upload_id, line_no, line_text."""
    return distinct_lines(lines.select("upload_id", "line_no", "line_text"))


def read_text_log(spark, path: str, upload_id: str) -> DataFrame:
    """A tab-separated log file (or folder of files) as lines of one upload:
    upload_id, line_no, line_text.

    Only '\\n' ends a line, so a trailing '\\r' stays part of the text.
    line_no follows the order of the lines in the files and is unique, but it
    is not consecutive across file splits (numbering them densely would need a
    pass over every split first)."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.lit(upload_id).alias("upload_id"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line_text"),
    )
