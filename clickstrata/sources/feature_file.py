"""The text feature file 'host#c1,c2,...,cn'.

Writing: one line per host, counts as integers joined by ',' with no trailing
comma; the vocabulary is not in the file, and a host containing '#' cannot be
written (it would not read back), so it is reported instead.

Reading: a line must hold exactly one '#'; the host is the text before it.
The rest is split on ','; tokens are trimmed, empty tokens skipped, and every
other token must be a decimal number.  The width W is the most common number
of tokens among lines passing those checks (ties: the larger); other lines are
rejected.  Reasons, first that applies: no_hash, many_hash, bad_number,
bad_width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstrata.functions.text import trim_blanks
from clickstrata.operators.features import position_before

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# How feature files are compressed.  Runs of zeros shrink well at the lowest effort already.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def feature_line(host: Column, features: Column) -> Column:
    """'host#c1,...,cn' with the counts written as integers."""
    counts = F.transform(features, lambda x: x.cast("bigint").cast("string"))
    return F.concat(host, F.lit("#"), F.array_join(counts, ","))


def sparse_feature_line(host: Column, idx: Column, val: Column, width: int | Column) -> Column:
    """The same line from a sparse vector, with each run of zeros written at once."""
    runs = F.transform(
        idx,
        lambda i, n: F.concat(
            F.repeat(F.lit("0,"), i - position_before(idx, n) - 1), F.get(val, n).cast("bigint").cast("string")
        ),
    )
    # The zeros after the last count, usually most of the line, are added without passing through a list.
    rest = F.lit(width) - position_before(idx, F.size(idx))
    first = F.when((F.size(idx) == 0) & (rest > 0), F.lit("0")).otherwise(F.array_join(runs, ","))
    return F.concat(host, F.lit("#"), first, F.repeat(F.lit(",0"), F.when(F.size(idx) == 0, rest - 1).otherwise(rest)))


def unwritable(host: Column) -> Column:
    """Whether a host cannot be written to a feature file, because it would not read back."""
    return host.contains("#")


def write_features(
    vectors: DataFrame, path: str, mode: str = "errorifexists", width: int | None = None
) -> DataFrame:
    """Write the feature file of host vectors as gzipped text; returns the hosts
    that were not written because they contain '#'.  An existing ``path`` is
    refused unless ``mode`` says otherwise.

    ``vectors`` holds (host, features), or, with ``width`` given, sparse vectors (host, idx, val).  Nearly all of
    the text is zeros, which take next to no space once compressed; Spark and ``zcat`` read the files as they are."""
    if width is None:
        line = feature_line(F.col("host"), F.col("features"))
    else:
        line = sparse_feature_line(F.col("host"), F.col("idx"), F.col("val"), width)
    writable = vectors.filter(~unwritable(F.col("host")))
    writable.select(line.alias("value")).write.mode(mode).options(**COMPRESSION).text(path)
    return vectors.filter(unwritable(F.col("host"))).select("host")


def _numbers(rest: Column) -> Column:
    """The numbers after a line's '#', null if one cannot be read.

    Digits and commas alone are read as a JSON list, many times faster than token by token.  JSON refuses what needs
    a closer look, such as empty tokens and leading zeros, and such lines are then read token by token."""
    listed = F.from_json(F.concat(F.lit("["), rest, F.lit("]")), "array<double>")
    tokens = F.filter(F.transform(F.split(rest, ",", -1), lambda t: trim_blanks(t)), lambda t: t != "")
    read = F.when(F.forall(tokens, lambda t: t.rlike(DECIMAL_PATTERN)), F.transform(tokens, lambda t: t.cast("double")))
    return F.coalesce(F.when(~rest.rlike("[^0-9,]"), listed), read)


def classify_feature_lines(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Every line with host, features (doubles) and reason (null when accepted).

    The width W comes from one small aggregation (one row per distinct token
    count); only that number reaches the driver."""
    line = F.col(text)
    parsed = lines.select(
        "*",
        (F.size(F.split(line, "#", -1)) - 1).alias("_hashes"),
        F.substring_index(line, "#", 1).alias("_host"),
        _numbers(F.substring_index(line, "#", -1)).alias("_numbers"),
    ).withColumn("_width", F.size("_numbers"))
    early = (
        F.when(F.col("_hashes") == 0, F.lit("no_hash"))
        .when(F.col("_hashes") > 1, F.lit("many_hash"))
        .when(F.col("_numbers").isNull(), F.lit("bad_number"))
    )
    parsed = parsed.withColumn("_early", early)
    common = (
        parsed.filter(F.col("_early").isNull())
        .groupBy("_width").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.desc("_width"))
        .first()
    )
    width = F.lit(common["_width"] if common else None).cast("int")
    classified = parsed
    reason = F.coalesce(
        F.col("_early"),
        F.when(width.isNull() | (F.col("_width") != width), F.lit("bad_width")),
    )
    return classified.select(
        *[c for c in lines.columns],
        F.col("_host").alias("host"),
        F.when(reason.isNull(), F.col("_numbers")).alias("features"),
        reason.alias("reason"),
    )


def read_features(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Accepted lines: the input columns except the text, host and features."""
    classified = classify_feature_lines(lines, text)
    keep = [c for c in lines.columns if c != text]
    return classified.filter(F.col("reason").isNull()).select(*keep, "host", "features")


def rejected_feature_lines(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Rejected lines with their text and reason."""
    classified = classify_feature_lines(lines, text)
    return classified.filter(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def read_feature_file(spark, path: str) -> DataFrame:
    """A written feature file as (line_text) rows."""
    return spark.read.text(path).select(F.col("value").alias("line_text"))


# Reference SQL (DuckDB) for reading a feature file, over the view feature_lines.
FEATURE_LINES_SQL = """
WITH parsed AS (
    SELECT line_id, line_text,
           len(string_split(line_text, '#')) - 1 AS hashes,
           split_part(line_text, '#', 1) AS host,
           list_filter(
               list_transform(
                   string_split(substr(line_text, strpos(line_text, '#') + 1), ','),
                   lambda t: regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
               lambda t: t <> '') AS tokens
    FROM feature_lines
),
checked AS (
    SELECT *, len(tokens) AS width,
           len(list_filter(tokens, lambda t: NOT regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS numeric,
           CASE WHEN hashes = 0 THEN 'no_hash' WHEN hashes > 1 THEN 'many_hash' END AS hash_reason
    FROM parsed
),
w AS (
    SELECT width AS w FROM checked WHERE hash_reason IS NULL AND numeric
    GROUP BY width ORDER BY count(*) DESC, width DESC LIMIT 1
),
classified AS (
    SELECT c.*, CASE WHEN hash_reason IS NOT NULL THEN hash_reason
                     WHEN NOT numeric THEN 'bad_number'
                     WHEN w.w IS NULL OR width <> w.w THEN 'bad_width' END AS reason
    FROM checked c LEFT JOIN w ON TRUE
)
"""

READ_FEATURES_SQL = FEATURE_LINES_SQL + (
    "SELECT line_id, host, list_transform(tokens, lambda t: t::DOUBLE) AS features "
    "FROM classified WHERE reason IS NULL"
)

VALIDATE_FEATURE_LINES_SQL = FEATURE_LINES_SQL + (
    "SELECT line_id, line_text, reason FROM classified WHERE reason IS NOT NULL"
)


def _vector_sql(tail: str) -> str:
    from clickstrata.operators.features import HOST_VECTORS_SQL

    return f"WITH vectors AS ({HOST_VECTORS_SQL}) {tail}"


WRITE_FEATURES_SQL = _vector_sql(
    "SELECT host || '#' || array_to_string(list_transform(features, lambda x: x::BIGINT::VARCHAR), ',') "
    "AS line_text FROM vectors WHERE NOT contains(host, '#')"
)

FEATURE_FILE_ROUNDTRIP_SQL = _vector_sql("SELECT host, features FROM vectors WHERE NOT contains(host, '#')")
