import numpy as np
import pytest
from pyspark.sql import functions as F
from clickstrata.operators import kmeans as km
from clickstrata.operators import reports, vector_kernels
from clickstrata.plans import other_inputs
from clickstrata.plans.clustering import cluster_points


def points_of(spark, vectors, key="host"):
    """Sparse points from {key: dense vector}."""
    rows = []
    for name, vec in vectors.items():
        idx = [i + 1 for i, x in enumerate(vec) if x != 0]
        rows.append((name, idx, [float(vec[i - 1]) for i in idx]))
    return spark.createDataFrame(rows, f"{key} string, idx array<int>, val array<double>")


TINY = {"a": [3, 1, 0], "b": [2, 1, 0], "c": [0, 2, 6], "d": [0, 2, 4]}


def test_passes_from_given_start(spark):
    init = {None: np.array([[3.0, 1.0, 0.0], [2.0, 1.0, 0.0]])}
    c = cluster_points(points_of(spark, TINY), 3, k=2, init=init)
    trace = c.model.trace[None]
    assert [round(p.shift, 9) for p in trace] == [round(40 / 3, 9), round(43 / 12, 9), 0.0]
    np.testing.assert_allclose(c.model.centroids[None], [[2.5, 1.0, 0.0], [0.0, 2.0, 5.0]])
    assert {r["host"]: r["cluster_id"] for r in c.assigned.collect()} == {"a": 1, "b": 1, "c": 2, "d": 2}
    sig1 = {r["cluster_id"]: r["signature"] for r in c.signatures(1).collect()}
    sig5 = {r["cluster_id"]: r["signature"] for r in c.signatures(5).collect()}
    assert sig1 == {1: "1", 2: "2_3"} and sig5 == {1: "", 2: "3"}


def test_ties_go_to_the_lowest_cluster(spark):
    init = {None: np.array([[0.0], [2.0]])}
    model = km.KMeansModel(centroids=init)
    got = model.assign(points_of(spark, {"p": [1]})).first()
    assert got["cluster_id"] == 1 and got["dist"] == 1.0


def test_empty_cluster_keeps_its_centroid(spark):
    init = {None: np.array([[0.0], [100.0]])}
    c = cluster_points(points_of(spark, {"x": [0], "y": [1]}), 1, k=2, init=init)
    np.testing.assert_allclose(c.model.centroids[None], [[0.5], [100.0]])
    assert sorted(tuple(r) for r in c.sizes().collect()) == [(1, 2), (2, 0)]


def test_k_shrinks_to_distinct_vectors(spark):
    c = cluster_points(points_of(spark, {"a": [1, 1], "b": [1, 1], "c": [1, 1]}), 2, k=2)
    assert c.k == 1
    assert [tuple(r) for r in c.sizes().collect()] == [(1, 3)]
    assert c.signatures(1).first()["signature"] == ""


def test_equal_signatures_stay_apart(spark):
    init = {None: np.array([[2.0], [20.0]])}
    c = cluster_points(points_of(spark, {"p": [2], "q": [3], "r": [20], "s": [21]}), 1, k=2, init=init)
    got = sorted(tuple(r) for r in c.sizes().join(c.signatures(1), "cluster_id").select("cluster_id", "hosts", "signature").collect())
    assert got == [(1, 2, "1"), (2, 2, "1")]


def test_signature_positions_sort_numerically(spark):
    vec = [0] * 10
    vec[1], vec[9] = 5, 7
    c = cluster_points(points_of(spark, {"h": vec}), 10, k=1)
    assert c.signatures(1).first()["signature"] == "2_10"


def test_no_points_is_a_clear_error(spark):
    empty = spark.createDataFrame([], "host string, idx array<int>, val array<double>")
    with pytest.raises(km.EmptyInput):
        cluster_points(empty, 3)


def test_seeding_uses_md5_order_and_skips_equal_vectors(spark):
    import hashlib

    vectors = {f"h{i}": [i % 3, 1] for i in range(9)}
    seeds = km.sample_centroids(points_of(spark, vectors), 2, k=5).collect()
    digest = {h: hashlib.md5(f"42:{h}".encode()).hexdigest() for h in vectors}
    best = {}
    for h, v in vectors.items():
        key = tuple(v)
        if key not in best or digest[h] < digest[best[key]]:
            best[key] = h
    expected = sorted(best.values(), key=lambda h: digest[h])
    assert [r["host"] for r in seeds] == expected
    assert [r["cluster_id"] for r in seeds] == [1, 2, 3]


def test_dense_order_key_orders_like_dense_vectors(spark):
    rng = np.random.default_rng(3)
    vecs = [[float(x) for x in rng.integers(-2, 3, 4)] for _ in range(60)]
    rows = [([i + 1 for i, x in enumerate(v) if x], [x for x in v if x], j) for j, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "idx array<int>, val array<double>, j int")
    ordered = [r["j"] for r in df.orderBy(km.dense_order_key(F.col("idx"), F.col("val"), 4), "j").collect()]
    expected = sorted(range(len(vecs)), key=lambda j: (vecs[j], j))
    assert ordered == expected


def lloyd_reference(points, init, tol=1e-6, max_iter=100):
    """Plain NumPy Lloyd's algorithm with left-to-right distances."""
    cents = init.copy()
    history = []
    for _ in range(max_iter):
        d = np.zeros((len(points), len(cents)))
        for i in range(points.shape[1]):
            d += (points[:, i, None] - cents[None, :, i]) ** 2
        a = d.argmin(axis=1)
        new = cents.copy()
        for j in range(len(cents)):
            if (a == j).any():
                new[j] = points[a == j].sum(axis=0) / (a == j).sum()
        shift = ((cents - new) ** 2).sum()
        history.append((d.min(axis=1).sum(), shift))
        cents = new
        if shift <= tol:
            break
    return cents, history


def test_matches_plain_numpy_lloyd(spark):
    rng = np.random.default_rng(11)
    data = rng.poisson(0.6, size=(150, 12)).astype(float)
    vectors = {f"h{i}": [float(x) for x in row] for i, row in enumerate(data)}
    points = points_of(spark, vectors)
    c = cluster_points(points, 12, k=5)
    seeds = km.sample_centroids(points, 12, k=5).collect()
    init = np.array([vectors[r["host"]] for r in seeds])
    cents, history = lloyd_reference(data, init)
    np.testing.assert_allclose(c.model.centroids[None], cents, rtol=1e-12, atol=1e-12)
    costs = [p.cost for p in c.model.trace[None]]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    np.testing.assert_allclose(costs, [h[0] for h in history], rtol=1e-9)


def test_sparse_distances_agree_with_exact(spark):
    rng = np.random.default_rng(5)
    data = rng.poisson(0.3, size=(200, 30)).astype(float)
    points = points_of(spark, {f"h{i}": [float(x) for x in r] for i, r in enumerate(data)})
    exact = cluster_points(points, 30, k=6)
    sparse = cluster_points(points, 30, k=6, distance="sparse")
    np.testing.assert_allclose(exact.model.centroids[None], sparse.model.centroids[None], rtol=1e-9, atol=1e-9)


def test_reports_label_and_name_sections(spark):
    sizes = spark.createDataFrame([(2, 5), (10, 1), (1, 0)], "cluster_id int, hosts bigint")
    assert [tuple(r) for r in reports.cluster_size_series(sizes).collect()] == [
        ("Cluster_1", 0), ("Cluster_2", 5), ("Cluster_10", 1)
    ]
    sigs = spark.createDataFrame([(1, [3, 1]), (2, [])], "cluster_id int, section_ids array<int>")
    vocab = spark.createDataFrame([(1, "/a"), (2, "/b"), (3, "/c")], "section_id int, section string")
    got = {r["cluster_id"]: r["sections"] for r in reports.cluster_sections(sigs, vocab).collect()}
    assert got == {1: "/a /c", 2: ""}


def test_grouped_runs_match_separate_runs_even_in_chunks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = []
    for g in ("u1", "u2", "u3"):
        for i in range(30):
            vec = [float(x) for x in rng.poisson(1.0, 4)]
            idx = [j + 1 for j, x in enumerate(vec) if x]
            rows.append((g, f"{g}h{i}", idx, [vec[j - 1] for j in idx]))
    points = spark.createDataFrame(rows, "upload_id string, host string, idx array<int>, val array<double>")
    together = km.grouped_kmeans(points, {"u1": 4, "u2": 4, "u3": 4}, "upload_id", k=3)
    monkeypatch.setattr(km, "MAX_CENTROID_VALUES", 12)
    chunked = km.grouped_kmeans(points, {"u1": 4, "u2": 4, "u3": 4}, "upload_id", k=3)
    for g in ("u1", "u2", "u3"):
        alone = cluster_points(points.filter(F.col("upload_id") == g).drop("upload_id"), 4, k=3)
        np.testing.assert_allclose(together.centroids[g], alone.model.centroids[None], rtol=1e-12)
        np.testing.assert_allclose(chunked.centroids[g], alone.model.centroids[None], rtol=1e-12)
        assert together.passes[g] == alone.model.passes[None] == chunked.passes[g]


def test_small_groups_need_no_job_for_each_pass(spark, monkeypatch):
    rng = np.random.default_rng(8)
    data = {g: rng.poisson(rng.gamma(0.4, 3.0, (n, 6))).astype(float) for g, n in (("u1", 300), ("u2", 90), ("u3", 1))}
    rows = [
        (g, f"h{i}", [j + 1 for j in range(6) if v[j]], [x for x in v.tolist() if x]) for g, d in data.items() for i, v in enumerate(d)
    ]
    points = spark.createDataFrame(rows, "upload_id string, host string, idx array<int>, val array<double>")
    widths = dict.fromkeys(data, 6)
    monkeypatch.setattr(km, "WHOLE_GROUP_ENTRIES", -1)
    spread = km.grouped_kmeans(points, widths, "upload_id", k=7)
    monkeypatch.undo()
    monkeypatch.setattr(km, "lloyd", None)
    whole = km.grouped_kmeans(points, widths, "upload_id", k=7)
    assert whole.passes == spread.passes and whole.converged == spread.converged and max(whole.passes.values()) > 5
    for g in data:
        np.testing.assert_array_equal(whole.centroids[g], spread.centroids[g])
        assert whole.final_shift[g] == spread.final_shift[g]


def test_distances_are_sparse_unless_asked(spark):
    points = points_of(spark, TINY)
    default = cluster_points(points, 3, k=2).model
    assert default.distance == "sparse"
    exact = cluster_points(points, 3, k=2, distance="exact").model
    np.testing.assert_allclose(default.centroids[None], exact.centroids[None])


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(8)
    data = rng.poisson(0.8, size=(120, 9))
    points = points_of(spark, {f"h{i}": [float(x) for x in r] for i, r in enumerate(data)})
    one = cluster_points(points.coalesce(1), 9, k=4)
    many = cluster_points(points.repartition(7), 9, k=4)
    np.testing.assert_array_equal(one.model.centroids[None], many.model.centroids[None])
    assert one.model.passes[None] == many.model.passes[None]
    assert sorted(tuple(r) for r in one.sizes().collect()) == sorted(tuple(r) for r in many.sizes().collect())


def test_sparse_distances_choose_like_exact_ones_for_busy_hosts():
    rng = np.random.default_rng(5)
    for hits in (2.4e6, 2.4e8, 2.4e11):
        for _ in range(200):
            host = np.floor(rng.dirichlet(np.ones(6)) * hits) + 1
            centroids = np.zeros((3, 40))
            centroids[:, 3:9] = host + rng.normal(0, 0.5, (3, 6))
            centroids[2, 20] = hits
            point = np.array([0, 6]), np.arange(3, 9), host
            exact, sparse = (vector_kernels._distances(*point, centroids, mode) for mode in ("exact", "sparse"))
            assert sparse.argmin() == exact.argmin()
            np.testing.assert_allclose(sparse, exact, rtol=1e-8)


def test_ties_between_whole_numbers_are_not_summed_in_full(monkeypatch):
    monkeypatch.setattr(vector_kernels, "_exact_pairs", None)  # calling it would be an error
    offsets, idx, val = np.array([0, 1, 2]), np.array([4, 0]), np.array([2.0, 1.0])
    centroids = np.eye(5)[:3]
    assert vector_kernels._distances(offsets, idx, val, centroids, "sparse").tolist() == [[5.0, 5.0, 5.0], [0.0, 2.0, 2.0]]


def test_built_in_kmeans_keeps_wide_vectors_sparse(spark):
    rows = [(str(i), [1 + i % 2 * 999_999], [1.0]) for i in range(400)]
    points = spark.createDataFrame(rows, "host string, idx array<int>, val array<double>")
    found = other_inputs.builtin_kmeans(points, 1_000_000, k=2).select("hosts").collect()
    assert [r["hosts"] for r in found] == [200, 200]
