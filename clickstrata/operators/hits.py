"""From log lines to hits: parsing, malformed-line rules and URL sections.

A line is split on every tab.  It is malformed when it has fewer than five
fields ('too_few_fields'), when field 1 is empty after trimming characters at
or below U+0020 ('empty_host'), or when field 5 is empty ('empty_url'), the
first rule that applies naming the reason.  Every other line is a hit keyed
by the trimmed host and the raw URL, whatever its method, status or extra
fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstrata.functions.text import LOG_HEADER_LINE, tab_fields, trim_blanks, url_section
from clickstrata.sources.log_lines import LINE_KEY, distinct_lines

TOO_FEW_FIELDS = "too_few_fields"
EMPTY_HOST = "empty_host"
EMPTY_URL = "empty_url"


# Default field positions (from 0) of the host and the URL in a log line.
HOST_FIELD = 0
URL_FIELD = 4


def _host(fields: Column, host_field: int = HOST_FIELD) -> Column:
    return trim_blanks(F.get(fields, host_field))


def _url(fields: Column, url_field: int = URL_FIELD) -> Column:
    return F.get(fields, url_field)


def malformed_reason(line_text: Column, host_field: int = HOST_FIELD, url_field: int = URL_FIELD) -> Column:
    """The first malformed-line rule a line breaks, or null for a well-formed line.

    With the default positions a line needs five fields; in general it needs
    enough fields to hold both the host and the URL."""
    fields = tab_fields(line_text)
    needed = max(host_field, url_field) + 1
    return (
        F.when(F.size(fields) < needed, F.lit(TOO_FEW_FIELDS))
        .when(_host(fields, host_field) == "", F.lit(EMPTY_HOST))
        .when(_url(fields, url_field) == "", F.lit(EMPTY_URL))
    )


def _checked(
    lines: DataFrame, on_malformed: str, skip_header: bool, host_field: int, url_field: int,
    extra: dict | None = None,
) -> DataFrame:
    """Lines with host, url and reason; malformed lines dropped or failing the job."""
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    fields = tab_fields(F.col("line_text"))
    out = lines.select(
        *[c for c in LINE_KEY if c in lines.columns],
        _host(fields, host_field).alias("host"),
        _url(fields, url_field).alias("url"),
        malformed_reason(F.col("line_text"), host_field, url_field).alias("reason"),
        *([F.col("line_text")] if skip_header else []),
        *[expr.alias(name) for name, expr in (extra or {}).items()],
    )
    if skip_header:
        out = out.filter(F.col("line_text") != F.lit(LOG_HEADER_LINE)).drop("line_text")
    if on_malformed == "fail":
        error = F.raise_error(
            F.format_string(
                "malformed log line (rule %s) at upload_id=%s line_no=%s",
                F.col("reason"), F.col("upload_id"), F.col("line_no"),
            )
        )
        # The error fires inside the scan task that meets the first bad line.
        keep = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(error.cast("boolean"))
        return out.filter(keep).drop("reason")
    return out.filter(F.col("reason").isNull()).drop("reason")


def check_lines(lines: DataFrame, host_field: int = HOST_FIELD, url_field: int = URL_FIELD) -> DataFrame:
    """The lines unchanged, failing the job at the first malformed one with its
    rule and position; fused into whatever pass reads the lines next."""
    reason = malformed_reason(F.col("line_text"), host_field, url_field)
    error = F.raise_error(
        F.format_string(
            "malformed log line (rule %s) at upload_id=%s line_no=%s",
            reason, F.col("upload_id"), F.col("line_no"),
        )
    )
    return lines.filter(F.when(reason.isNull(), F.lit(True)).otherwise(error.cast("boolean")))


def parse_hits(
    lines: DataFrame,
    on_malformed: str = "fail",
    skip_header: bool = False,
    host_field: int = HOST_FIELD,
    url_field: int = URL_FIELD,
) -> DataFrame:
    """Hits of a log: upload_id, line_no, host (trimmed), url (raw).

    By default the job stops at the first malformed line, naming its rule and
    position; ``on_malformed='drop'`` leaves malformed lines out instead.  With
    ``skip_header`` a line that is exactly the seven header names is not a hit."""
    return distinct_lines(_checked(lines, on_malformed, skip_header, host_field, url_field))


def section_hits(
    lines: DataFrame,
    rule: str = "default",
    on_malformed: str = "fail",
    keep_url: bool = False,
    skip_header: bool = False,
    dedupe: bool = True,
    host_field: int = HOST_FIELD,
    url_field: int = URL_FIELD,
    extra: dict | None = None,
) -> DataFrame:
    """Hits with their site section: upload_id, line_no, host, [url,] section,
    and any ``extra`` columns (name to expression over the line) carried along.

    The section is computed before copies of a line are merged, so the long
    URL need not travel through that shuffle when it is not kept.  Jobs that
    only count distinct values may pass ``dedupe=False`` to skip the merge."""
    checked = _checked(lines, on_malformed, skip_header, host_field, url_field, extra).withColumn(
        "section", url_section(F.col("url"), rule)
    )
    keys = [c for c in LINE_KEY if c in lines.columns]
    columns = [*keys, "host", *(["url"] if keep_url else []), "section", *(extra or {})]
    selected = checked.select(*columns)
    return distinct_lines(selected) if dedupe else selected


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with its raw text and reason:
    upload_id, line_no, line_text, reason."""
    flagged = lines.select(
        "upload_id", "line_no", "line_text", malformed_reason(F.col("line_text")).alias("reason")
    ).filter(F.col("reason").isNotNull())
    return distinct_lines(flagged)


def malformed_line_summary(lines: DataFrame) -> DataFrame:
    """Malformed lines per upload and reason, beside the upload's line count:
    upload_id, reason, lines, total_lines.

    One pass over distinct lines: per upload, the total and one count per
    reason, so the hot upload is combined map-side like any other."""
    classified = distinct_lines(
        lines.select("upload_id", "line_no", malformed_reason(F.col("line_text")).alias("reason"))
    )
    per_reason = classified.groupBy("upload_id", "reason").agg(F.count(F.lit(1)).alias("lines"))
    with_total = per_reason.withColumn(
        "total_lines", F.sum("lines").over(Window.partitionBy("upload_id"))
    )
    return with_total.filter(F.col("reason").isNotNull()).select(
        "upload_id", "reason", "lines", "total_lines"
    )



# Reference SQL (DuckDB) for the hit rules, used by the tests to check the
# jobs above over the same tables registered as views.
LINES_SQL = """
WITH lines AS (
    SELECT DISTINCT upload_id, line_no, line_text FROM log_lines
),
classified AS (
    SELECT upload_id, line_no, line_text,
           string_split(line_text, chr(9)) AS f,
           regexp_replace(string_split(line_text, chr(9))[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS host,
           string_split(line_text, chr(9))[5] AS url
    FROM lines
),
reasons AS (
    SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                   WHEN host = '' THEN 'empty_host'
                   WHEN url = '' THEN 'empty_url' END AS reason
    FROM classified
),
hits AS (
    SELECT upload_id, line_no, host, url, line_text,
           CASE WHEN contains(url, '/') THEN regexp_extract(url, '/[a-zA-Z1-9-]*', 0) ELSE url END AS section,
           CASE WHEN contains(url, '/') THEN regexp_extract(url, '/[a-zA-Z]*', 0) ELSE url END AS letters_section
    FROM reasons WHERE reason IS NULL
)
"""

READ_LOG_SQL = LINES_SQL + "SELECT upload_id, line_no, line_text FROM lines"

PARSE_HITS_SQL = LINES_SQL + "SELECT upload_id, line_no, host, url FROM hits"

PARSE_HITS_SKIP_HEADER_SQL = LINES_SQL + (
    "SELECT upload_id, line_no, host, url FROM hits "
    "WHERE line_text <> 'host' || chr(9) || 'logname' || chr(9) || 'ts' || chr(9) || 'method' "
    "|| chr(9) || 'url' || chr(9) || 'response' || chr(9) || 'bytes'"
)

URL_SECTION_SQL = LINES_SQL + "SELECT upload_id, line_no, host, url, section FROM hits"

URL_SECTION_ALPHA_SQL = LINES_SQL + (
    "SELECT upload_id, line_no, host, url, letters_section AS section FROM hits"
)

QUARANTINE_SQL = LINES_SQL + (
    "SELECT upload_id, line_no, line_text, reason FROM reasons WHERE reason IS NOT NULL"
)

MALFORMED_SUMMARY_SQL = LINES_SQL + """
SELECT r.upload_id, r.reason, count(*)::BIGINT AS lines, t.total_lines
FROM reasons r
JOIN (SELECT upload_id, count(*)::BIGINT AS total_lines FROM lines GROUP BY upload_id) t USING (upload_id)
WHERE r.reason IS NOT NULL
GROUP BY r.upload_id, r.reason, t.total_lines
"""
