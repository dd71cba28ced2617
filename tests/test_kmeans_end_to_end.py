"""The k-means job against a brute-force run: vectors from the reference SQL,
seeds from MD5 order, Lloyd's passes in plain NumPy."""

import glob
import hashlib
import os

import duckdb
import numpy as np
import pytest

from clickstrata import jobs
from clickstrata.operators.features import HOST_VECTORS_SQL


def brute_force_kmeans(vectors: dict, k=10, tol=1e-6, max_iter=100):
    hosts = sorted(vectors)
    digest = {h: hashlib.md5(f"42:{h}".encode()).hexdigest() for h in hosts}
    best = {}
    for h in hosts:
        key = tuple(vectors[h])
        if key not in best or digest[h] < best[key][0]:
            best[key] = (digest[h], h)
    ranked = sorted(best.items(), key=lambda item: (item[1][0], item[0]))[:k]
    cents = np.array([list(key) for key, _ in ranked], dtype=float)
    points = np.array([vectors[h] for h in hosts], dtype=float)

    def distances(c):
        d = np.zeros((len(points), len(c)))
        for i in range(points.shape[1]):
            d += (points[:, i, None] - c[None, :, i]) ** 2
        return d

    for _ in range(max_iter):
        a = distances(cents).argmin(axis=1)
        new = cents.copy()
        for j in range(len(cents)):
            if (a == j).any():
                new[j] = points[a == j].sum(axis=0) / (a == j).sum()
        shift = ((cents - new) ** 2).sum()
        cents = new
        if shift <= tol:
            break
    a = distances(cents).argmin(axis=1)
    return cents, np.bincount(a, minlength=len(cents))


def check(spark, tables):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(tables, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    vectors = {h: v for h, v in con.execute(HOST_VECTORS_SQL).fetchall()}
    cents, sizes = brute_force_kmeans(vectors)
    got = sorted(jobs.kmeans(spark, tables).collect(), key=lambda r: r["cluster_id"])
    np.testing.assert_allclose(np.array([r["centroid"] for r in got]), cents, rtol=1e-9, atol=1e-9)
    assert [r["hosts"] for r in got] == list(sizes)


def test_kmeans_job_matches_brute_force(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(tables):
        pytest.skip("no sf0.001 tables")
    check(spark, tables)
