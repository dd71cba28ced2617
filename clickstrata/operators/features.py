"""Featurization: per-host hit counts per section, the section vocabulary,
section totals and host vectors.

Counts are aggregated with map-side combining, so a host or section holding a
large share of all hits is reduced inside each map task before the shuffle.
The vocabulary may have any size: it is counted first, broadcast while it is
small and otherwise numbered and joined across the cluster.  A limit can be set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstrata.functions.declared_types import parse_type
from clickstrata.operators.hits import LINES_SQL, section_hits
from clickstrata.session import checkpointed
from clickstrata.sources.log_table import line_field, typed_field

# Width that the vocabulary guard accepts unless told otherwise; nothing else has a limit.
DEFAULT_VOCABULARY_LIMIT = 10_000

# Largest vocabulary broadcast to every task and numbered in one window task;
# larger ones are joined with a
# shuffle and numbered across the cluster.
BROADCAST_VOCABULARY_ROWS = 1_000_000

# Vector elements, zeros included, that one task writes.
TASK_ELEMENTS = 100_000_000

# Relative standard deviation asked of the HyperLogLog++ sketches.  At 1% the
# chance that any single estimate is off by more than 5% is about 6e-7.
DISTINCT_SKETCH_RSD = 0.01


class VocabularyTooLarge(ValueError):
    """The section vocabulary is wider than the configured limit."""


@dataclass
class Vocabulary:
    """Sections numbered from 1 in code-point order; ``size`` is their number."""

    frame: DataFrame
    size: int


def host_section_counts(hits: DataFrame) -> DataFrame:
    """Hits per (host, section): host, section, hits."""
    return hits.groupBy("host", "section").agg(F.count(F.lit(1)).alias("hits"))


def section_totals(counts: DataFrame) -> DataFrame:
    """Total hits per section (every hit, not distinct hosts): section, hits."""
    return counts.groupBy("section").agg(F.sum("hits").alias("hits"))


def section_hit_totals(hits: DataFrame) -> DataFrame:
    """Hits per section counted straight from hits (one shuffle, combined map-side)."""
    return hits.groupBy("section").agg(F.count(F.lit(1)).alias("hits"))


def popular_sections(totals: DataFrame, threshold: int = 5) -> DataFrame:
    """Sections with strictly more than ``threshold`` hits, in code-point order."""
    return totals.filter(F.col("hits") > threshold).orderBy("section")


def check_vocabulary_size(size: int, limit: int | None) -> None:
    if limit is not None and size > limit:
        raise VocabularyTooLarge(
            f"the section vocabulary has {size} sections, more than the limit of {limit}"
        )


def section_vocabulary(hits: DataFrame, limit: int | None = None) -> Vocabulary:
    """Distinct sections of hits or counts, sorted by code point and numbered from 1.

    The input is read once; the distinct sections are then kept.  Spark compares strings by their UTF-8 bytes, which is code-point order.
    The numbering window runs in one task, which the size check bounds."""
    sections = checkpointed(hits.select("section").distinct())
    size = sections.count()
    check_vocabulary_size(size, limit)
    if size <= BROADCAST_VOCABULARY_ROWS:
        numbered = sections.select(
            F.row_number().over(Window.orderBy("section")).cast("int").alias("section_id"), "section"
        )
    else:
        numbered = number_in_order(sections, "section", "section_id")
    return Vocabulary(numbered, size)


def number_in_order(frame: DataFrame, column: str, name: str, group: str | None = None) -> DataFrame:
    """Number the rows of ``frame`` from 1 in ``column`` order (within each
    ``group``) across the cluster.

    Rows are range-partitioned on (group, column) and ranked inside each
    partition; a row's offset is the number of rows of its group in earlier
    partitions (one small row per partition and group), so no task holds more
    than its own range, however large one group is."""
    spark = frame.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    gcols = [group] if group else []
    ranged = frame.repartitionByRange(slots, *gcols, column).withColumn("_part", F.spark_partition_id())
    # Both uses below must see the same ranges, also after a lost executor.
    ranged = checkpointed(ranged)
    ranked = ranged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_part", *gcols).orderBy(column))
    )
    sizes = ranged.groupBy("_part", *gcols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", *gcols,
        (F.sum("_n").over(Window.partitionBy(*gcols).orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return ranked.join(offsets, ["_part", *gcols]).select(
        *gcols, (F.col("_offset") + F.col("_rank")).cast("int").alias(name), column
    )


def vocabulary_side(vocabulary: DataFrame, size: int) -> DataFrame:
    """The vocabulary marked for broadcast when it is small enough, else as is."""
    return F.broadcast(vocabulary) if size <= BROADCAST_VOCABULARY_ROWS else vocabulary


def grouped_vocabulary(
    counts: DataFrame, group: str, limit: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Per-group vocabularies: (group, section_id, section) and (group, width).

    Each group is numbered in its own window, so the largest vocabulary must
    fit in one task; it is checked against ``limit`` first."""
    sections = counts.select(group, "section").distinct()
    widths = sections.groupBy(group).agg(F.count(F.lit(1)).cast("int").alias("width"))
    widest = widths.agg(F.max("width")).first()[0] or 0
    check_vocabulary_size(widest, limit)
    if widest <= BROADCAST_VOCABULARY_ROWS:
        numbered = sections.select(
            group,
            F.row_number().over(Window.partitionBy(group).orderBy("section")).cast("int").alias("section_id"),
            "section",
        )
    else:
        numbered = number_in_order(sections, "section", "section_id", group)
    return numbered, widths


def _entries(counts: DataFrame, vocabulary: DataFrame, keys: list[str], size: int | None) -> DataFrame:
    join_keys = [k for k in keys if k != "host"] + ["section"]
    side = vocabulary_side(vocabulary, size) if size is not None else vocabulary
    return counts.join(side, join_keys).select(
        *keys, "section_id", F.col("hits").cast("double").alias("hits")
    )


def host_points(
    counts: DataFrame, vocabulary: DataFrame, keys: list[str] | None = None, size: int | None = None
) -> DataFrame:
    """Sparse host vectors: keys, idx (1-based section ids, ascending) and val (hits).

    A host's entries are at most the vocabulary's width, so even the busiest
    host makes one bounded row."""
    keys = keys or ["host"]
    entries = _entries(counts, vocabulary, keys, size)
    grouped = entries.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("section_id", "hits"))).alias("e")
    )
    return grouped.select(
        *keys, F.col("e.section_id").alias("idx"), F.col("e.hits").alias("val")
    )


def host_vectors(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Dense host vectors: host, features (raw hits per vocabulary section, 0 if none)."""
    return dense_vectors(host_points(counts, vocabulary.frame, size=vocabulary.size), vocabulary.size)


def dense_vectors(points: DataFrame, width: int | Column, keys: list[str] | None = None) -> DataFrame:
    """Sparse rows (keys, idx, val) expanded to (keys, features) of ``width`` doubles."""
    keys = keys or [c for c in points.columns if c not in ("idx", "val")]
    return points.select(*keys, dense_vector(F.col("idx"), F.col("val"), width).alias("features"))


def dense_vector(idx: Column, val: Column, width: int | Column) -> Column:
    """The ``width`` elements of a sparse vector.

    Each non-zero element brings the run of zeros before it, so only these runs are looked at one by one.  As a plain
    column it keeps the order of its rows: they can be sorted while they are still short."""
    runs = F.transform(
        idx, lambda i, n: F.concat(F.array_repeat(F.lit(0.0), i - position_before(idx, n) - 1), F.array(F.get(val, n)))
    )
    rest = F.lit(width) - position_before(idx, F.size(idx))
    return F.flatten(F.concat(runs, F.array(F.array_repeat(F.lit(0.0), rest))))


def position_before(idx: Column, n: Column) -> Column:
    """The position of the non-zero element before the one numbered ``n`` (from 0), 0 if there is none."""
    return F.coalesce(F.get(idx, n - 1), F.lit(0))


def stored_vector(idx: Column, val: Column, width: int | Column) -> Column:
    """A sparse vector in the layout in which Spark ML stores its vectors (positions from 0).

    The space and time that it takes follow its non-zero elements, however wide it is."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(width).cast("int").alias("size"),
        F.transform(idx, lambda i: i - 1).alias("indices"), val.alias("values"),
    )


def read_stored_vectors(spark, path: str, name: str = "features") -> DataFrame:
    """The Parquet table at ``path`` with its stored vectors ``name`` as dense arrays.  Arrays stay as they are."""
    table = spark.read.parquet(path)
    if isinstance(table.schema[name].dataType, T.ArrayType):
        return table
    fields = [T.StructField(f.name, VectorUDT() if f.name == name else f.dataType) for f in table.schema]
    return spark.read.schema(T.StructType(fields)).parquet(path).withColumn(name, vector_to_array(name))


def spread_for_width(points: DataFrame, width: int | Column, *order: str) -> DataFrame:
    """Stored sparse ``points`` in ``order``, dealt over as many tasks as their dense vectors need."""
    elements = points.agg(F.sum(F.lit(width).cast("bigint"))).first()[0] or 0
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, elements // TASK_ELEMENTS)
    return points.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def host_hit_totals(hits: DataFrame) -> DataFrame:
    """Per host: hits and the number of distinct sections it hit."""
    counts = host_section_counts(hits)
    return counts.groupBy("host").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("sections")
    )


def section_distinct_hosts(hits: DataFrame) -> DataFrame:
    """Per section: distinct hosts and total hits (exact).

    Built on the (host, section) counts so both figures come from one shuffle."""
    counts = host_section_counts(hits)
    return counts.groupBy("section").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("hits").alias("hits")
    )


def section_totals_by_upload(hits: DataFrame) -> DataFrame:
    """Hits per (upload_id, section)."""
    return hits.groupBy("upload_id", "section").agg(F.count(F.lit(1)).alias("hits"))


def vocabulary_report(counts: DataFrame, limit: int | None = DEFAULT_VOCABULARY_LIMIT) -> DataFrame:
    """One row (sections, hosts, hits) from host-section counts; fails when
    the number of sections exceeds ``limit``."""
    row = counts.agg(
        F.count_distinct("section").alias("sections"),
        F.count_distinct("host").alias("hosts"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
    ).first()
    check_vocabulary_size(row["sections"], limit)
    return counts.sparkSession.createDataFrame(
        [(int(row["sections"]), int(row["hosts"]), int(row["hits"]))],
        "sections bigint, hosts bigint, hits bigint",
    )


def section_hits_by_day(lines: DataFrame, rule: str = "default", on_malformed: str = "fail") -> DataFrame:
    """Hits per (request day, section): day is the UTC date of the request time
    (field 3, exactly 'yyyy-MM-dd HH:mm:ss'), null when that field does not parse."""
    request_time = F.expr(typed_field(line_field("line_text", 2), parse_type("timestamp_ntz")))
    hits = section_hits(lines, rule, on_malformed, extra={"day": F.to_date(request_time)})
    return hits.groupBy("day", "section").agg(F.count(F.lit(1)).alias("hits"))


def approx_section_distinct_hosts(hits: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Estimated distinct hosts per section with HyperLogLog++ sketches.

    The sketch merges map-side, so a hot section costs one small sketch per
    task; below about 100 distinct values per register set the count is exact."""
    return hits.groupBy("section").agg(
        F.greatest(F.approx_count_distinct("host", rsd), F.lit(1)).cast("double").alias("hosts_estimate")
    )


def approx_distinct_hosts_by_upload(hits: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Estimated distinct hosts per upload with HyperLogLog++ sketches."""
    return hits.groupBy("upload_id").agg(
        F.greatest(F.approx_count_distinct("host", rsd), F.lit(1)).cast("double").alias("hosts_estimate")
    )


# Reference SQL (DuckDB) for the featurization jobs; each starts from the hit
# rules of ``clickstrata.operators.hits.LINES_SQL``.
def _on_hits(tail: str) -> str:
    return LINES_SQL + tail


HOST_SECTION_COUNTS_SQL = _on_hits(
    "SELECT host, section, count(*)::BIGINT AS hits FROM hits GROUP BY host, section"
)
SECTION_TOTALS_SQL = _on_hits("SELECT section, count(*)::BIGINT AS hits FROM hits GROUP BY section")
POPULAR_SECTIONS_SQL = _on_hits(
    "SELECT section, count(*)::BIGINT AS hits FROM hits GROUP BY section HAVING count(*) > 5 ORDER BY section"
)
POPULAR_SECTIONS_ALPHA_SQL = _on_hits(
    "SELECT letters_section AS section, count(*)::BIGINT AS hits FROM hits "
    "GROUP BY letters_section HAVING count(*) > 5 ORDER BY section"
)
SECTION_VOCABULARY_SQL = _on_hits(
    "SELECT (row_number() OVER (ORDER BY section))::INTEGER AS section_id, section "
    "FROM (SELECT DISTINCT section FROM hits)"
)
HOST_VECTORS_SQL = _on_hits("""
, vocab AS (SELECT row_number() OVER (ORDER BY section) AS section_id, section FROM (SELECT DISTINCT section FROM hits)),
counts AS (SELECT host, section, count(*) AS hits FROM hits GROUP BY host, section),
grid AS (SELECT h.host, v.section_id, v.section FROM (SELECT DISTINCT host FROM hits) h CROSS JOIN vocab v)
SELECT g.host, list(coalesce(c.hits, 0)::DOUBLE ORDER BY g.section_id) AS features
FROM grid g LEFT JOIN counts c ON c.host = g.host AND c.section = g.section
GROUP BY g.host
""")
HOST_HIT_TOTALS_SQL = _on_hits(
    "SELECT host, count(*)::BIGINT AS hits, count(DISTINCT section)::BIGINT AS sections FROM hits GROUP BY host"
)
SECTION_DISTINCT_HOSTS_SQL = _on_hits(
    "SELECT section, count(DISTINCT host)::BIGINT AS hosts, count(*)::BIGINT AS hits FROM hits GROUP BY section"
)
SECTION_TOTALS_BY_UPLOAD_SQL = _on_hits(
    "SELECT upload_id, section, count(*)::BIGINT AS hits FROM hits GROUP BY upload_id, section"
)
VOCABULARY_SIZE_GUARD_SQL = _on_hits(
    "SELECT count(DISTINCT section)::BIGINT AS sections, count(DISTINCT host)::BIGINT AS hosts, "
    "count(*)::BIGINT AS hits FROM hits"
)

SECTION_HITS_BY_DAY_SQL = _on_hits("""
SELECT CAST(CASE WHEN regexp_full_match(string_split(line_text, chr(9))[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(string_split(line_text, chr(9))[3], '%Y-%m-%d %H:%M:%S') END AS DATE) AS day,
       section, count(*)::BIGINT AS hits
FROM hits GROUP BY 1, section
""")
