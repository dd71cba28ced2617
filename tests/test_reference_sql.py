"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from clickstrata import jobs
from clickstrata.operators import features, hits
from clickstrata.plans import  visitor_sketches


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(path, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return path, con


def test_popular_sections_are_in_name_order(spark, tables):
    path, _ = tables
    names = [r["section"] for r in jobs.popular_sections(spark, path).collect()]
    assert names == sorted(names)


def test_strict_parse_fails_on_the_shared_log(spark, tables):
    path, _ = tables
    with pytest.raises(Exception, match="malformed log line"):
        jobs.parse_hits_strict(spark, path).collect()


def test_estimates_are_within_five_percent(spark, tables):
    path, _ = tables
    exact = {r[0]: r[1] for r in jobs.section_distinct_hosts(spark, path).collect()}
    estimated = {r[0]: r[1] for r in jobs.approx_section_distinct_hosts(spark, path).collect()}
    assert set(exact) == set(estimated)
    assert all(abs(estimated[s] - exact[s]) <= 0.05 * exact[s] and estimated[s] >= 1 for s in exact)
    per_upload = {r[0]: r[1] for r in jobs.approx_distinct_hosts_by_upload(spark, path).collect()}
    hits = jobs.parse_hits(spark, path)
    exact_upload = {
        r[0]: r[1] for r in hits.selectExpr("upload_id", "host").distinct().groupBy("upload_id").count().collect()
    }
    assert set(per_upload) == set(exact_upload)
    assert all(abs(per_upload[u] - exact_upload[u]) <= 0.05 * exact_upload[u] for u in exact_upload)


def test_visitors_by_period_are_within_five_percent(spark, tables):
    path, con = tables
    exact = {r[:2]: r[2:] for r in con.execute(visitor_sketches.EXACT_VISITORS_BY_PERIOD_SQL).fetchall()}
    found = {(r[0], r[1]): r[2:] for r in map(tuple, jobs.section_visitors_by_period(spark, path).collect())}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for key in exact for a, b in zip(found[key], exact[key]))
