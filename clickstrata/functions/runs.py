"""Names of runs: 'table_<epoch milliseconds>' decoded, and the folder name of any run id."""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_PREFIX = "table_"
RUN_NAME_PATTERN = r"^table_[0-9]+\z"

# Largest millisecond count a Spark timestamp can hold (microseconds fit a long).
_MAX_MILLIS = 9223372036854775


def run_millis(name: Column) -> Column:
    """Epoch milliseconds of a run name, or null when the name is not a run
    (wrong prefix or case, a sign, letters, a suffix, or digits overflowing a long)."""
    digits = F.substring(name, len(RUN_PREFIX) + 1, 1 << 20)
    return F.when(name.rlike(RUN_NAME_PATTERN), digits.try_cast("bigint"))


def run_created_at(millis: Column) -> Column:
    """Creation time of a run as a timestamp (an instant, shown in the session zone)."""
    in_range = (millis >= -_MAX_MILLIS) & (millis <= _MAX_MILLIS)
    return F.when(in_range, F.timestamp_millis(millis))


def run_label(millis: Column) -> Column:
    """'dd-MM-yyyy hh:mm' in UTC with a 12-hour clock and no AM/PM marker.

    Built from integer arithmetic so that the session time zone plays no part."""
    day_ms = F.lit(86_400_000)
    days = F.floor(millis / day_ms)
    in_day = millis - days * day_ms
    date = F.date_from_unix_date(days.cast("int"))
    hour24 = F.floor(in_day / 3_600_000).cast("int")
    minute = F.floor((in_day % 3_600_000) / 60_000).cast("int")
    hour12 = F.when(hour24 % 12 == 0, F.lit(12)).otherwise(hour24 % 12)
    return F.when(
        run_created_at(millis).isNotNull(),
        F.format_string(
            "%02d-%02d-%04d %02d:%02d",
            F.dayofmonth(date), F.month(date), F.year(date), hour12, minute,
        ),
    )


# A run id names its folder.  Letters, digits, '-', '_' and '.' stay, everything else and a leading '_' or '.'
# (which would hide the folder) becomes '%XX' of its UTF-8 bytes; the empty id is '%'.


def folder_name(run_id: str) -> str:
    """The folder name of a run id."""
    name = quote(run_id, safe="").replace("~", "%7E")
    return f"%{ord(name[0]):02X}{name[1:]}" if name[:1] in ("_", ".") else name or "%"


def folder_run(name: str) -> str:
    """The run id of a folder name."""
    return "" if name == "%" else unquote(name)


def run_folder(run_id: Column) -> Column:
    """``folder_name`` as a column expression."""
    name = F.replace(F.replace(F.url_encode(run_id), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    name = F.regexp_replace(F.regexp_replace(name, "^_", "%5F"), r"^\.", "%2E")
    return F.when(name == "", "%").otherwise(name)


def path_run(part: str) -> Column:
    """The run id of each row read from files below ``<root>/<folder>/<part>``."""
    folder = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), f".*/([^/]+)/{part}/", 1))
    return F.when(folder == "%", "").otherwise(F.url_decode(folder))
