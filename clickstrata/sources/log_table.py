"""Typed log tables: a user's column declaration applied to tab-separated lines.

Fields are read the way a Hive text table reads them: split on tabs, field i
feeds column i, missing fields are null and extra fields are dropped.  Text is
kept as it is (no trimming); an empty field and the two characters ``\\N``
are null.  Integers must be an optional sign and decimal digits within range,
timestamps exactly ``yyyy-MM-dd HH:mm:ss`` (UTC), dates ``yyyy-MM-dd``; any
other value is null.  Nested fields use Hive's default separators: ``\\x02``
between items and ``\\x03`` between a map key and its value.

Declarations are checked before anything is registered (see
``validate_declaration``); column names are used verbatim, as quoted identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstrata.functions.declared_types import is_storable, is_valid_type, parse_type
from clickstrata.functions.text import BLANKS
from clickstrata.sources import runs

# The standard seven-column declaration of an access log.
STANDARD_COLUMNS = ("host", "logname", "ts", "method", "url", "response", "bytes")
STANDARD_TYPES = ("string", "string", "timestamp", "string", "string", "int", "bigint")

NULL_TEXT = "\\N"
ITEM_SEPARATOR = "\x02"
KEY_SEPARATOR = "\x03"

_INTEGER_TYPES = {
    "tinyint": "tinyint", "smallint": "smallint", "int": "int", "integer": "int",
    "bigint": "bigint", "long": "bigint",
}
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
# Start and length of year, month, day, hour, minute and second.
_TIMESTAMP_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class InvalidDeclaration(ValueError):
    """A column declaration broke one of the declaration rules."""


# ---------------------------------------------------------------- declarations


def declaration_problem(names, types) -> str | None:
    """The first rule a declaration breaks, or None.

    Rules in order: missing_name (null or blank), duplicate_name (equal after
    trimming, case ignored), missing_type, bad_type."""
    if not names or len(names) != len(types):
        return "gap"
    trimmed = [None if n is None else n.strip(BLANKS) for n in names]
    if any(not n for n in trimmed):
        return "missing_name"
    folded = [n.lower() for n in trimmed]
    if len(set(folded)) != len(folded):
        return "duplicate_name"
    if any(t is None or not t.strip(BLANKS) for t in types):
        return "missing_type"
    if any(not is_valid_type(t) for t in types):
        return "bad_type"
    return None


def validate_declaration(names, types) -> None:
    problem = declaration_problem(list(names), list(types))
    if problem:
        raise InvalidDeclaration(f"invalid column declaration: {problem}")


def validate_upload_columns(columns: DataFrame) -> DataFrame:
    """Per upload_id of an (upload_id, field_no, column_name, column_type)
    table: column_count, valid and the first failing rule as reason.

    Rules, first failing wins: gap (field numbers not exactly 1..count),
    missing_name, duplicate_name (trimmed, case ignored), missing_type,
    bad_type.  The type grammar runs in a vectorized UDF over the declared
    types; everything else is plain aggregation."""
    valid_type = F.pandas_udf(lambda s: s.map(is_valid_type), T.BooleanType())
    name = F.btrim(F.col("column_name"), F.lit(BLANKS))
    ctype = F.btrim(F.col("column_type"), F.lit(BLANKS))
    per_column = columns.select(
        "upload_id", "field_no",
        F.when(name != "", F.lower(name)).alias("folded"),
        (ctype.isNull() | (ctype == "")).alias("no_type"),
        valid_type(F.col("column_type")).alias("type_ok"),
    )
    per_upload = per_column.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_distinct("field_no").alias("distinct_fields"),
        F.min("field_no").alias("first_field"),
        F.max("field_no").alias("last_field"),
        F.count("folded").alias("named"),
        F.count_distinct("folded").alias("distinct_names"),
        F.max(F.col("no_type").cast("int")).alias("no_type"),
        F.min(F.col("type_ok").cast("int")).alias("types_ok"),
    )
    count = F.col("column_count")
    reason = (
        F.when(
            (F.col("first_field") != 1) | (F.col("last_field") != count) | (F.col("distinct_fields") != count),
            F.lit("gap"),
        )
        .when(F.col("named") < count, F.lit("missing_name"))
        .when(F.col("distinct_names") < F.col("named"), F.lit("duplicate_name"))
        .when(F.col("no_type") == 1, F.lit("missing_type"))
        .when(F.col("types_ok") == 0, F.lit("bad_type"))
    )
    return per_upload.select(
        "upload_id", count.cast("long").alias("column_count"),
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


# ------------------------------------------------------------- typed reading


def spark_type(tree) -> T.DataType:
    kind, params, children = tree
    if kind in ("string", "varchar", "char"):
        return T.StringType()
    if kind in _INTEGER_TYPES:
        return {"tinyint": T.ByteType(), "smallint": T.ShortType(), "int": T.IntegerType(), "bigint": T.LongType()}[
            _INTEGER_TYPES[kind]
        ]
    simple = {
        "float": T.FloatType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
        "date": T.DateType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
        "binary": T.BinaryType(),
    }
    if kind in simple:
        return simple[kind]
    if kind == "decimal":
        return T.DecimalType(*params) if params else T.DecimalType(10, 0)
    if kind == "array":
        return T.ArrayType(spark_type(children[0]))
    if kind == "map":
        return T.MapType(spark_type(children[0]), spark_type(children[1]))
    if kind == "struct":
        return T.StructType([T.StructField(n, spark_type(t)) for n, t in zip(params, children)])
    raise InvalidDeclaration(f"unsupported type {kind}")


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_name(text: str) -> str:
    """A SQL identifier, whatever characters it has."""
    return "`" + text.replace("`", "``") + "`"


def line_field(line: str, position: int) -> str:
    """SQL for the field at ``position`` (from 0) of a tab-separated ``line``."""
    return f"get(split({line}, '\t', -1), {position})"


def _timestamp(text: str, kind: str) -> str:
    parts = ", ".join(f"CAST(substring({text}, {start}, {size}) AS INT)" for start, size in _TIMESTAMP_PARTS)
    made = f"try_make_timestamp({parts}, 'UTC')" if kind == "timestamp" else f"try_make_timestamp_ntz({parts})"
    return f"CASE WHEN {text} RLIKE {_quoted(_TIMESTAMP_PATTERN)} THEN {made} END"


def typed_field(text: str, tree, depth: int = 0) -> str:
    """SQL for the value of one text field under a declared type (null if it does not parse).

    It is SQL text because a table that outlives the session stores its definition as text."""
    kind, params, children = tree
    item = f"item_{depth}"
    if kind in ("string", "varchar", "char"):
        value = text
    elif kind in _INTEGER_TYPES:
        value = f"CASE WHEN {text} RLIKE {_quoted(_INTEGER_PATTERN)} THEN try_cast({text} AS {_INTEGER_TYPES[kind]}) END"
    elif kind in ("float", "double", "boolean", "decimal"):
        value = f"try_cast({text} AS {spark_type(tree).simpleString()})"
    elif kind == "date":
        value = f"CASE WHEN {text} RLIKE {_quoted(_DATE_PATTERN)} THEN try_to_date({text}, 'yyyy-MM-dd') END"
    elif kind in ("timestamp", "timestamp_ntz"):
        value = _timestamp(text, kind)
    elif kind == "binary":
        value = f"CAST({text} AS BINARY)"
    elif kind == "array":
        typed = typed_field(item, children[0], depth + 1)
        value = f"transform(split({text}, '{ITEM_SEPARATOR}', -1), {item} -> {typed})"
    elif kind == "map":
        # A key that does not parse, or one given twice, makes the whole map null.
        entries = f"split({text}, '{ITEM_SEPARATOR}', -1)"
        key, value = f"split({item}, '{KEY_SEPARATOR}', 2)[0]", f"get(split({item}, '{KEY_SEPARATOR}', 2), 1)"
        keys = f"transform({entries}, {item} -> {typed_field(key, children[0], depth + 1)})"
        values = f"transform({entries}, {item} -> {typed_field(value, children[1], depth + 1)})"
        distinct = f"size(array_distinct({keys})) = size({keys}) AND NOT exists({keys}, {item} -> {item} IS NULL)"
        value = f"CASE WHEN {distinct} THEN map_from_arrays({keys}, {values}) END"
    elif kind == "struct":
        parts = [
            f"{_quoted(name)}, " + typed_field(f"get(split({text}, '{ITEM_SEPARATOR}', -1), {i})", child, depth + 1)
            for i, (name, child) in enumerate(zip(params, children))
        ]
        value = f"named_struct({', '.join(parts)})"
    else:
        raise InvalidDeclaration(f"unsupported type {kind}")
    return f"CASE WHEN {text} != '' AND {text} != {_quoted(NULL_TEXT)} THEN {value} END"


def typed_columns(line: str, names, types) -> list[str]:
    """SQL for one typed column per declared (name, type), read from a tab-separated line."""
    validate_declaration(names, types)
    return [
        f"{typed_field(line_field(line, i), parse_type(t))} AS {quoted_name(n.strip(BLANKS))}"
        for i, (n, t) in enumerate(zip(names, types))
    ]


def read_typed(
    lines: DataFrame,
    names=STANDARD_COLUMNS,
    types=STANDARD_TYPES,
    text: str = "line_text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Lines read through a declaration; ``keep`` columns are carried along."""
    return lines.select(*keep, *map(F.expr, typed_columns(text, names, types)))


# ---------------------------------------------------------------- catalog


def create_log_table(
    spark: SparkSession,
    name: str,
    path: str,
    names=STANDARD_COLUMNS,
    types=STANDARD_TYPES,
) -> DataFrame:
    """Register ``name`` in the catalog as a typed table over the tab-separated
    text files at ``path``; the files stay where they are.

    The catalog gets an external table of the raw lines, ``<name>_lines``, and a
    view ``name`` with the declared columns.  Both outlive the session.  The
    declaration is validated first; an invalid one registers nothing.  A table
    registered before under the same name is replaced."""
    columns = typed_columns("value", names, types)
    drop_log_table(spark, name)
    spark.catalog.createTable(quoted_name(f"{name}_lines"), path, "text", T.StructType().add("value", "string"), lineSep="\n")
    spark.sql(f"CREATE VIEW {quoted_name(name)} AS SELECT {', '.join(columns)} FROM {quoted_name(f'{name}_lines')}")
    return spark.table(quoted_name(name))


def drop_log_table(spark: SparkSession, name: str) -> None:
    """Remove the table from the catalog; its data files are left untouched."""
    spark.sql(f"DROP VIEW IF EXISTS {quoted_name(name)}")
    spark.sql(f"DROP TABLE IF EXISTS {quoted_name(f'{name}_lines')}")


def register_upload_tables(spark: SparkSession, lines: DataFrame, columns: DataFrame, root: str) -> DataFrame:
    """Land every upload under ``root`` and give it a table named by its upload_id,
    with the columns its user declared: upload_id, registered, column_names, lines.

    An upload with a refused declaration, or none, gets no table; so does one that declares a type
    that Spark cannot hold, such as decimal(50,2) (reason 'unsupported_type').  The reasons are
    stored in ``<root>/_refused_declarations``.  The driver handles one catalog
    entry per upload and no lines."""
    landed = runs.ingest_uploads(spark, lines, root).withColumnRenamed("run_id", "upload_id")
    judged = validate_upload_columns(columns)
    declared = columns.groupBy("upload_id").agg(
        F.array_sort(F.collect_list(F.struct("field_no", "column_name", "column_type"))).alias("fields")
    ).join(judged.filter("valid"), "upload_id")
    accepted = landed.join(declared, "upload_id", "left").select(
        "upload_id", F.col("fields").isNotNull().alias("registered"), "fields.column_name", "fields.column_type", "lines"
    ).collect()
    unsupported = {
        r["upload_id"] for r in accepted if r["registered"] and not all(is_storable(parse_type(t)) for t in r["column_type"])
    }
    refused = judged.filter("NOT valid").select("upload_id", "reason").unionByName(
        spark.createDataFrame([(u, "unsupported_type") for u in sorted(unsupported)], "upload_id string, reason string")
    )
    refused.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_refused_declarations")
    for row in accepted:
        if row["registered"] and row["upload_id"] not in unsupported:
            path = runs.run_path(root, row["upload_id"], "data")
            create_log_table(spark, row["upload_id"], path, row["column_name"], row["column_type"])
    return spark.createDataFrame(
        [
            (r["upload_id"], True, [n.strip(BLANKS) for n in r["column_name"]], r["lines"])
            if r["registered"] and r["upload_id"] not in unsupported else (r["upload_id"], False, None, None)
            for r in accepted
        ],
        "upload_id string, registered boolean, column_names array<string>, lines bigint",
    )


# Reference SQL (DuckDB) for the standard typed reading of log_lines.
_TYPED_FIELDS_SQL = """
    CASE WHEN f[1] IN ('', '\\N') THEN NULL ELSE f[1] END AS host,
    CASE WHEN f[2] IN ('', '\\N') THEN NULL ELSE f[2] END AS logname,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN f[4] IN ('', '\\N') THEN NULL ELSE f[4] END AS method,
    CASE WHEN f[5] IN ('', '\\N') THEN NULL ELSE f[5] END AS url,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS INTEGER) END AS response,
    CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN try_cast(f[7] AS BIGINT) END AS bytes
"""
_SPLIT_LINES_SQL = """
FROM (SELECT upload_id, line_no, string_split(line_text, chr(9)) AS f
      FROM (SELECT DISTINCT upload_id, line_no, line_text FROM log_lines))
"""
READ_LOG_TABLE_SQL = "SELECT upload_id, line_no," + _TYPED_FIELDS_SQL + _SPLIT_LINES_SQL
CREATE_LOG_TABLE_SQL = "SELECT" + _TYPED_FIELDS_SQL + _SPLIT_LINES_SQL
DROP_LOG_TABLE_SQL = "SELECT line_text FROM (SELECT DISTINCT upload_id, line_no, line_text FROM log_lines)"
