"""Filtering page captures by the URL lists that were in force when they were fetched.

A list is kept as dated changes: an entry is added or removed on a day.  Changes become validity intervals, and
every capture is judged by the entries active at its fetch time, not by today's list.  An entry is a domain,
which covers its subdomains, or a URL without scheme, which covers that page with any query.

Intervals are gathered per distinct host first, so a host with a third of all captures is matched once and its
captures only take part in one join.

Defined cases: a null or unparsable URL, or a null fetch time, matches nothing and the capture is not blocked;
repeated captures are judged each; repeated changes of one entry count once, and of opposite changes at one
moment the removal holds; an unknown action is ignored; empty lists block nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstrata.llm.frames import small_side, stored


def url_host(url: Column) -> Column:
    """The lower-cased host of a URL without user, port and closing dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    host = F.rtrim(host, F.lit("."))
    return F.when(host != "", host)


def url_page(url: Column) -> Column:
    """Host and path of a URL, without query, fragment and closing slashes."""
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    return F.concat(url_host(url), F.rtrim(path, F.lit("/")))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, entry, valid_from, valid_to`` from ``list_name, entry, changed_at, action``.

    ``valid_to`` is exclusive, and null while the entry is active."""
    known = changes.where("action IN ('add', 'remove') AND entry IS NOT NULL AND changed_at IS NOT NULL")
    moments = known.groupBy("list_name", F.lower(F.trim("entry")).alias("entry"), "changed_at").agg(
        F.min(F.col("action") == "add").alias("active")
    )
    along = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    turns = moments.withColumn("before", F.coalesce(F.lag("active").over(along), F.lit(False)))
    turns = turns.where("active != before").withColumn("valid_to", F.lead("changed_at").over(along))
    return turns.where("active").select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def _by_entry(intervals: DataFrame) -> DataFrame:
    listed = F.struct("list_name", "entry", "valid_from", "valid_to")
    return intervals.groupBy("entry").agg(F.collect_list(listed).alias("listed"))


def _active(listed: Column, at: Column) -> Column:
    return F.filter(
        F.coalesce(listed, F.array().cast("array<struct<list_name:string,entry:string,valid_from:timestamp,valid_to:timestamp>>")),
        lambda x: (x["valid_from"] <= at) & (x["valid_to"].isNull() | (at < x["valid_to"])),
    )


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every row of ``page_id, url, fetched_at`` with ``host, blocked, lists, entry, listed_since``.

    ``lists`` names the lists that hold an active entry; ``entry`` is the longest of those entries and
    ``listed_since`` the start of its interval."""
    intervals = _by_entry(validity_intervals(changes))
    intervals = stored(intervals, "list-intervals")
    rows = captures.select(
        "page_id", "url", "fetched_at", url_host(captures["url"]).alias("host"), F.lower(url_page(captures["url"])).alias("page")
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    hosts = rows.select("host").where("host IS NOT NULL").distinct().select("host", F.explode(domains).alias("entry"))
    hosts = hosts.join(small_side(intervals), "entry").groupBy("host").agg(F.flatten(F.collect_list("listed")).alias("host_listed"))
    hosts = small_side(stored(hosts, "listed-hosts"))
    pages = small_side(stored(intervals.where(F.contains("entry", F.lit("/"))), "listed-pages"))
    pages = pages.select(F.rtrim("entry", F.lit("/")).alias("page"), F.col("listed").alias("page_listed"))

    found = rows.join(hosts, "host", "left").join(pages, "page", "left")
    active = F.concat(_active(F.col("host_listed"), F.col("fetched_at")), _active(F.col("page_listed"), F.col("fetched_at")))
    found = found.withColumn("active", active)
    longest = F.array_max(F.transform("active", lambda x: F.struct(F.length(x["entry"]).alias("n"), x["entry"].alias("entry"), x["valid_from"].alias("since"))))
    return found.select(
        "page_id",
        "url",
        "fetched_at",
        "host",
        (F.size("active") > 0).alias("blocked"),
        F.array_sort(F.array_distinct(F.transform("active", lambda x: x["list_name"]))).alias("lists"),
        longest["entry"].alias("entry"),
        longest["since"].alias("listed_since"),
    )
