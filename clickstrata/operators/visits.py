"""What visitors do over time and together: visits of a host, and sections that share visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstrata.functions.declared_types import parse_type
from clickstrata.operators.hits import LINES_SQL, section_hits
from clickstrata.session import checkpointed
from clickstrata.sources.log_table import line_field, typed_field

# Seconds without a request after which the next request starts a new visit.
VISIT_GAP = 1800

# Sections of all clusters together up to which their popularity is broadcast.
BROADCAST_SECTIONS = 1_000_000

# Field position (from 0) of the request time.
TIME_FIELD = 2


def timed_hits(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Hits with their section and request time ``ts`` (null if it does not parse)."""
    ts = F.expr(typed_field(line_field("line_text", TIME_FIELD), parse_type("timestamp")))
    return section_hits(lines, on_malformed=on_malformed, extra={"ts": ts})


def host_visits(hits: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Visits of each host, from hits with ``host, section, ts``: host, visit_no,
    started_at, ended_at, hits, sections, entry_section, exit_section.

    A hit more than ``gap`` seconds after the host's previous one starts a new
    visit; hits without a time are left out.  Time is cut into slots of ``gap``
    seconds.  No visit can break inside a slot, so only the slots of a host are
    put in order: their number follows the length of the log, not the host's
    hits, and a proxy host is counted by many tasks."""
    slot = F.floor(F.unix_seconds("ts") / gap)
    cells = hits.filter(F.col("ts").isNotNull()).groupBy("host", slot.alias("slot"), "section").agg(
        F.count(F.lit(1)).alias("hits"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    slots = cells.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("host").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    numbered = slots.select("host", "slot", F.coalesce(pause > gap, F.lit(True)).cast("long").alias("starts"))
    numbered = numbered.select("host", "slot", F.sum("starts").over(in_order).alias("visit_no"))
    per_section = cells.join(numbered, ["host", "slot"]).groupBy("host", "visit_no", "section").agg(
        F.sum("hits").alias("hits"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return per_section.groupBy("host", "visit_no").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("hits").alias("hits"),
        F.count(F.lit(1)).alias("sections"),
        _least_section(F.unix_seconds("first")).alias("entry_section"),
        _least_section(-F.unix_seconds("last")).alias("exit_section"),
    )


def section_moves(hits: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Moves from one section straight to another within a visit, from hits with ``host, section, ts``:
    from_section, to_section, moves, hosts, share (of all moves out of from_section).

    A host's hits are taken in order of time, those of the same second by section.  As in ``host_visits`` time is
    cut into slots of ``gap`` seconds: hits are put in order inside a slot, and of each slot only the first and the
    last hit meet those of the host's other slots, so a busy host is spread over many tasks."""
    slot = F.floor(F.unix_seconds("ts") / gap).alias("slot")
    seen = hits.filter(F.col("ts").isNotNull()).select("host", slot, "ts", "section").distinct()
    before = F.lag("section").over(Window.partitionBy("host", "slot").orderBy("ts", "section"))
    inside = seen.select("host", before.alias("from_section"), F.col("section").alias("to_section"))
    edge = F.struct("ts", "section")
    slots = seen.groupBy("host", "slot").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    slots = slots.withColumn("before", F.lag("last").over(Window.partitionBy("host").orderBy("slot")))
    same_visit = F.unix_seconds("first.ts") - F.unix_seconds("before.ts") <= gap
    between = slots.filter(same_visit).select(
        "host", F.col("before.section").alias("from_section"), F.col("first.section").alias("to_section")
    )
    moves = inside.unionByName(between).filter("from_section != to_section")
    by_host = moves.groupBy("from_section", "to_section", "host").agg(F.count(F.lit(1)).alias("moves"))
    pairs = by_host.groupBy("from_section", "to_section").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("hosts")
    )
    leaving = F.sum("moves").over(Window.partitionBy("from_section"))
    return pairs.withColumn("share", F.col("moves") / leaving)


def recommended_sections(visited: DataFrame, groups: DataFrame, n: int = 3) -> DataFrame:
    """host, rank, section, share: the ``n`` sections that most other hosts of a host's cluster visited and it did
    not, ties in code-point order; ``share`` is the part of the cluster's hosts that did.

    ``visited`` has host and section, once each; ``groups`` has host and cluster_id.  Each cluster keeps one list of
    its sections by popularity.  A host that visited ``v`` of them finds its own within the first ``v + n``."""
    members = visited.join(groups, "host")
    popular = checkpointed(members.groupBy("cluster_id", "section").agg(F.count(F.lit(1)).alias("visitors")))
    sizes = groups.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("visitors")).alias("order"), "section")))
    lists = popular.groupBy("cluster_id").agg(in_order["section"].alias("sections")).join(sizes, "cluster_id")
    small = popular.count() <= BROADCAST_SECTIONS

    def side(frame: DataFrame) -> DataFrame:
        return F.broadcast(frame) if small else frame

    own = members.groupBy("host", "cluster_id").agg(F.collect_list("section").alias("own"))
    nearest = F.slice("sections", F.lit(1), F.size("own") + n)
    offered = own.join(side(lists), "cluster_id").select(
        "host", "cluster_id", "members", F.posexplode(F.slice(F.array_except(nearest, "own"), 1, n)).alias("place", "section")
    )
    return offered.join(side(popular), ["cluster_id", "section"]).select(
        "host", (F.col("place") + 1).alias("rank"), "section", (F.col("visitors") / F.col("members")).alias("share")
    )


def _least_section(order: Column) -> Column:
    """The first section in code-point order among those with the smallest ``order``."""
    return F.min(F.struct(order.alias("order"), "section"))["section"]


def sections_visited_together(hits: DataFrame, threshold: int = 5) -> DataFrame:
    """Pairs of sections that more than ``threshold`` hosts visited both:
    section_a, section_b, hosts, overlap (shared hosts / hosts of either).

    Sections with too few hosts are left out first.  The ``threshold`` busiest
    hosts make no pairs: every pair in the result has another host too, so it is
    found without them, and what they add is read from the short list of busy
    hosts kept with each section.  A crawler that visits every section therefore
    costs one row per section, not one per pair."""
    visited = hits.select("host", "section").distinct()
    reach = visited.groupBy("section").agg(F.count(F.lit(1)).alias("reach")).filter(F.col("reach") > threshold)
    visited = visited.join(reach.select("section"), "section", "left_semi")
    busiest = (
        visited.groupBy("host").agg(F.count(F.lit(1)).alias("sections"))
        .orderBy(F.desc("sections"), "host").limit(threshold).select("host")
    )
    busy = visited.join(F.broadcast(busiest), "host").groupBy("section").agg(F.collect_list("host").alias("busy"))
    sections = reach.join(busy, "section", "left").withColumn("busy", F.coalesce("busy", F.array().cast("array<string>")))

    others = visited.join(F.broadcast(busiest), "host", "left_anti")
    lists = others.groupBy("host").agg(F.array_sort(F.collect_list("section")).alias("all"))
    firsts = lists.select("all", F.posexplode("all").alias("place", "section_a"))
    pairs = firsts.select("section_a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("section_b"))
    counted = pairs.groupBy("section_a", "section_b").agg(F.count(F.lit(1)).alias("others"))

    def side(name: str) -> DataFrame:
        return sections.select(
            F.col("section").alias(f"section_{name}"), F.col("reach").alias(f"reach_{name}"), F.col("busy").alias(f"busy_{name}")
        )

    shared = counted.join(side("a"), "section_a").join(side("b"), "section_b").withColumn(
        "hosts", F.col("others") + F.size(F.array_intersect("busy_a", "busy_b"))
    )
    return shared.filter(F.col("hosts") > threshold).select(
        "section_a", "section_b", "hosts",
        (F.col("hosts") / (F.col("reach_a") + F.col("reach_b") - F.col("hosts"))).alias("overlap"),
    )


# Reference SQL (DuckDB) for the jobs above.
HOST_VISITS_SQL = LINES_SQL + """
, timed AS (
    SELECT host, section, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS ts
    FROM (SELECT host, section, string_split(line_text, chr(9)) AS f FROM hits)
    WHERE regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
),
marked AS (
    SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM timed WHERE ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit_no FROM marked
),
edges AS (
    SELECT *, min(ts) OVER (PARTITION BY host, visit_no) AS started_at, max(ts) OVER (PARTITION BY host, visit_no) AS ended_at
    FROM numbered
)
SELECT host, visit_no::BIGINT AS visit_no, started_at, ended_at, count(*)::BIGINT AS hits,
       count(DISTINCT section)::BIGINT AS sections,
       min(section) FILTER (WHERE ts = started_at) AS entry_section,
       min(section) FILTER (WHERE ts = ended_at) AS exit_section
FROM edges GROUP BY host, visit_no, started_at, ended_at
"""

SECTION_MOVES_SQL = LINES_SQL + """
, timed AS (
    SELECT host, section, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS ts
    FROM (SELECT host, section, string_split(line_text, chr(9)) AS f FROM hits)
    WHERE regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
),
steps AS (
    SELECT host, lag(section) OVER w AS from_section, section AS to_section, ts - lag(ts) OVER w AS pause
    FROM timed WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY ts, section)
),
moves AS (
    SELECT from_section, to_section, count(*) AS moves, count(DISTINCT host) AS hosts
    FROM steps WHERE from_section <> to_section AND pause <= INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_section) AS share FROM moves
"""

SECTIONS_VISITED_TOGETHER_SQL = LINES_SQL + """
, visited AS (SELECT DISTINCT host, section FROM hits),
reach AS (SELECT section, count(*) AS n FROM visited GROUP BY section),
pairs AS (
    SELECT a.section AS section_a, b.section AS section_b, count(*) AS hosts
    FROM visited a JOIN visited b ON a.host = b.host AND a.section < b.section
    GROUP BY a.section, b.section HAVING count(*) > 5
)
SELECT section_a, section_b, hosts::BIGINT AS hosts, hosts / (ra.n + rb.n - hosts)::DOUBLE AS overlap
FROM pairs JOIN reach ra ON ra.section = section_a JOIN reach rb ON rb.section = section_b
"""
