"""Distinct visitors of any period from stored daily summaries, without the log.

Every merge adds one step (see ``sources.steps``): ``uploads/`` (upload_id) and ``days/`` (section, day, hosts),
where ``hosts`` is a HyperLogLog sketch of the section's visitors on that day.  Sketches of the same day from
several uploads, and of several days, unite to the sketch of all their visitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.operators.hits import LINES_SQL
from clickstrata.operators.visits import timed_hits
from clickstrata.sources.steps import Step, read_all

#: Registers of a sketch as a power of two: a standard error of 0.8%, so 5% is six standard errors.
SKETCH_BITS = 14
PERIODS = (1, 7, 28)


def merge_visitors(spark: SparkSession, lines: DataFrame, root: str, on_malformed: str = "fail") -> None:
    """Add the daily visitors of the uploads of ``lines`` that ``root`` does not hold yet.

    A hit counts on the UTC day of its request time, however late its upload; hits without a time are left out."""
    merged = read_all(spark, root, "uploads", "upload_id string")
    fresh = lines.join(merged, "upload_id", "left_anti")
    step = Step(spark, root)
    if step.stored(fresh.select("upload_id").distinct(), "uploads").isEmpty():
        step.discard()
        return
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int"))
    seen = timed_hits(fresh, on_malformed).filter(F.col("ts").isNotNull()).select("section", day.alias("day"), "host")
    # Distinct first: a crawler's repeated hits then reach the sketches once.
    daily = seen.distinct().groupBy("section", "day").agg(F.hll_sketch_agg("host", SKETCH_BITS).alias("hosts"))
    step.stored(daily, "days")
    step.commit()


def daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """section, day and the sketch of its visitors over all merged uploads."""
    days = read_all(spark, root, "days", "section string, day date, hosts binary")
    return days.groupBy("section", "day").agg(F.hll_union_agg("hosts").alias("hosts"))


def visitors_between(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """section, visitors: estimated distinct visitors from day ``first`` to day ``last``, both included."""
    days = read_all(spark, root, "days", "section string, day date, hosts binary")
    chosen = days.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.groupBy("section").agg(_estimate(F.hll_union_agg("hosts")).alias("visitors"))


def visitors_by_period(spark: SparkSession, root: str, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """section, day and ``visitors_<n>d``: estimated distinct visitors in the ``n`` days that end with the day.

    Each daily sketch is sent to the days whose periods include it, so the work follows the number of sketches
    times the longest period, not the log."""
    daily = daily_visitors(spark, root)
    spread = daily.select(
        "section", "hosts", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age"), "day"
    ).select("section", F.date_add("day", F.col("age")).alias("day"), "age", "hosts")
    united = spread.groupBy("section", "day").agg(
        F.min("age").alias("newest"),
        *[_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("hosts")))).alias(f"visitors_{n}d") for n in periods],
    )
    return united.filter("newest = 0").drop("newest")


def _estimate(sketch):
    return F.hll_sketch_estimate(sketch).cast("double")


# Reference SQL (DuckDB) for the exact numbers behind the estimates.
EXACT_VISITORS_BY_PERIOD_SQL = LINES_SQL + """
, timed AS (
    SELECT DISTINCT section, host, CAST(try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM (SELECT host, section, string_split(line_text, chr(9)) AS f FROM hits)
    WHERE regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
)
SELECT a.section, a.day, count(DISTINCT b.host) FILTER (WHERE b.day = a.day) AS visitors_1d,
       count(DISTINCT b.host) FILTER (WHERE b.day > a.day - 7) AS visitors_7d, count(DISTINCT b.host) AS visitors_28d
FROM (SELECT DISTINCT section, day FROM timed WHERE day IS NOT NULL) a
JOIN timed b ON a.section = b.section AND b.day BETWEEN a.day - 27 AND a.day
GROUP BY a.section, a.day
"""
