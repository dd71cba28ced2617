"""Text rules for access-log lines and URLs, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set stripped from both ends of a host,
# the same set Java's String.trim removes.
BLANKS = "".join(chr(code) for code in range(0x21))

# Default section rule: '/' then the longest run of ASCII letters, '-' and
# digits 1 to 9.  The digit 0 is deliberately not part of the class.
SECTION_PATTERN = "/[a-zA-Z1-9-]*"

# Variant section rule: '/' then ASCII letters only.
LETTERS_SECTION_PATTERN = "/[a-zA-Z]*"

SECTION_RULES = {"default": SECTION_PATTERN, "letters": LETTERS_SECTION_PATTERN}

# The seven column names of a header line, in order.
LOG_HEADER_FIELDS = ("host", "logname", "ts", "method", "url", "response", "bytes")
LOG_HEADER_LINE = "\t".join(LOG_HEADER_FIELDS)

# A scheme ('http://', 'ftp://', ...) and the host part that follows it.
SCHEME_AND_HOST_PATTERN = "^[A-Za-z]+://[^/?#]*"


def trim_blanks(col: Column) -> Column:
    """Remove characters at or below U+0020 from both ends."""
    return F.btrim(col, F.lit(BLANKS))


def tab_fields(line: Column) -> Column:
    """Split a line on every tab, keeping empty trailing fields."""
    return F.split(line, "\t", -1)


def section_pattern(rule: str) -> str:
    """The regular expression of a named section rule, or the pattern itself."""
    return SECTION_RULES.get(rule, rule)


def url_section(url: Column, rule: str = "default") -> Column:
    """Site section of a URL: the first match of the rule's pattern anywhere in
    the URL; a URL without '/' is its own section."""
    pattern = section_pattern(rule)
    return F.when(F.instr(url, "/") > 0, F.regexp_extract(url, pattern, 0)).otherwise(url)


def url_path(url: Column) -> Column:
    """Path of a URL: an absolute URL loses its scheme and host ('/' if nothing
    is left); any other URL is returned as it is."""
    stripped = F.regexp_replace(url, SCHEME_AND_HOST_PATTERN, "")
    return (
        F.when(url.rlike(SCHEME_AND_HOST_PATTERN), F.when(stripped == "", F.lit("/")).otherwise(stripped))
        .otherwise(url)
    )
