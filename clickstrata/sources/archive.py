"""One lasting catalog table for all uploads, typed and partitioned by upload.

The catalog holds a partitioned external Parquet table, ``<name>_data``, and a view ``<name>`` over it with
``upload_id``, ``line_no`` and the typed fields.  An upload counts as archived once its partition is registered;
a partition that a stopped job left unregistered is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.functions.runs import folder_run, run_folder
from clickstrata.sources.log_lines import LINE_KEY, distinct_lines
from clickstrata.sources.log_table import READ_LOG_TABLE_SQL, STANDARD_COLUMNS, quoted_name, read_typed


def archive_uploads(spark: SparkSession, lines: DataFrame, name: str, path: str) -> DataFrame:
    """Add the uploads of ``lines`` that the table ``name`` does not hold yet, and return the table.

    ``path`` is where a new table keeps its files.  Earlier uploads are neither read nor rewritten, and a filter on
    ``upload_id`` reads only the files of the uploads it names."""
    data = quoted_name(f"{name}_data")
    known = []
    if spark.catalog.tableExists(data):
        partitions = spark.sql(f"SHOW PARTITIONS {data}").collect()
        # Spark escapes '%' in partition names once more.
        known = [(folder_run(folder_run(r[0].removeprefix("folder="))),) for r in partitions]
    archived = spark.createDataFrame(known, "upload_id string")
    fresh = distinct_lines(lines.select(*LINE_KEY, "line_text")).join(archived, "upload_id", "left_anti")
    typed = read_typed(fresh.withColumn("folder", run_folder(F.col("upload_id"))), keep=("line_no", "folder"))
    ranged = typed.repartitionByRange("folder", "line_no").sortWithinPartitions("folder", "line_no")
    ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(path)
    if not spark.catalog.tableExists(data):
        columns = ", ".join(f"{quoted_name(f.name)} {f.dataType.simpleString()}" for f in typed.schema)
        spark.sql(f"CREATE TABLE {data} ({columns}) USING parquet PARTITIONED BY (folder) LOCATION '{path}'")
        fields = ", ".join(map(quoted_name, ("line_no", *STANDARD_COLUMNS)))
        upload = "CASE WHEN folder = '%' THEN '' ELSE url_decode(folder) END AS upload_id"
        spark.sql(f"CREATE OR REPLACE VIEW {quoted_name(name)} AS SELECT {upload}, {fields} FROM {data}")
    spark.sql(f"ALTER TABLE {data} RECOVER PARTITIONS")
    return spark.table(quoted_name(name))


def upload_traffic(table: DataFrame) -> DataFrame:
    """upload_id, lines, first_ts, last_ts, errors (responses from 400 to 599) and bytes of every archived upload."""
    return table.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("response").between(400, 599)).alias("errors"),
        F.sum(F.col("bytes").cast("decimal(28,0)")).alias("bytes"),
    )


# Reference SQL (DuckDB) for the traffic of every upload.
UPLOAD_TRAFFIC_SQL = f"""
SELECT upload_id, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE response BETWEEN 400 AND 599) AS errors, sum(bytes::DECIMAL(38,0))::DECIMAL(38,0) AS bytes
FROM ({READ_LOG_TABLE_SQL}) GROUP BY upload_id
"""
