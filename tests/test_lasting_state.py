import hashlib
import random

import numpy as np
import pytest

from clickstrata.operators import kmeans as km
from conftest import line, log_frame
from test_kmeans import lloyd_reference

NAMES = ["table_9", "table_10", "table_11", "table_12"]


@pytest.fixture(scope="module")
def log():
    """Made-up visits (host, section) of four uploads; each upload brings new hosts and sections, the second
    one has no hit at all."""
    rng = random.Random(4)
    visits = {
        name: [(f"h{rng.randint(n, 8 + 4 * n)}", f"/s{rng.choice('zyxwvut'[: 3 + n])}") for _ in range(120)]
        for n, name in enumerate(NAMES)
    }
    return visits | {"table_10": []}


def frame(spark, log, names):
    parts = [log_frame(spark, [line(h, f"{s}/1") for h, s in log[n]] or ["no hit"], n) for n in names]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def rows(found):
    return sorted(tuple(r) for r in found.collect())


def plain_groups(log, start, k):
    """Groups of every upload with dense vectors over all hits so far."""
    seen, last, centroids, found = [], {}, None, []
    for upload in NAMES:
        seen += log[upload]
        sections = sorted({s for _, s in seen})
        hosts = sorted({h for h, _ in seen})
        vectors = np.array([[seen.count((h, s)) for s in sections] for h in hosts], float)
        if centroids is None:
            values = np.array([vectors[hosts.index(h)] for h in start])
        else:
            values = np.zeros((k, len(sections)))
            for n, section in enumerate(old):
                values[:, sections.index(section)] = centroids[:, n]
        centroids, _ = lloyd_reference(vectors, values)
        old = sections
        own = dict(zip(hosts, (((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1).tolist()))
        for cluster in range(1, k + 1):
            members = [h for h, c in own.items() if c == cluster]
            new = [h for h in members if h not in last]
            moved = [h for h in members if last.get(h, cluster) != cluster]
            found.append((upload, cluster, len(members), len(new), len(moved)))
        last = own
    return sorted(found)


def test_small_sets_take_no_job_for_each_pass(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(f"h{n}", [1, 2, 3], [float(rng.randint(1, 40)) for _ in range(3)]) for n in range(300)]
    points = spark.createDataFrame(rows, "host string, idx array<int>, val array<double>").persist()
    start = km.start_centroids(points, 3, 6)
    plain = km.lloyd(points, {None: start})
    assert plain.passes[None] > 5

    def refused(*_):
        raise AssertionError("a pass had a job of its own")

    with monkeypatch.context() as patched:
        patched.setattr(km, "cluster_statistics", refused)
        small = km.refine(points, start)
    monkeypatch.setattr(km, "WHOLE_GROUP_ENTRIES", 10)
    large = km.refine(points, start)
    for model in (small, large):
        assert np.array_equal(model.centroids[None], plain.centroids[None])
        assert (model.passes, model.converged) == (plain.passes, plain.converged)
