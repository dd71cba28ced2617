import numpy as np

from clickstrata.llm import nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, rank string, queries string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", "x", "x") for i, v in rows], SCHEMA).repartition(3)


def exact(rows, every, k):
    """Plain inner products of every query with every other row."""
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    found = {}
    for q in (i for i in vectors if i % every == 0):
        scores = sorted((-(vectors[q] * v).sum(), i) for i, v in vectors.items() if i != q)
        found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def answers(result):
    found = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def recall(found, right):
    assert found.keys() == right.keys()
    shares = [len({i for i, _ in found[q]} & {i for i, _ in right[q]}) / len(right[q]) for q in right]
    return sum(shares) / len(shares)


def test_finds_nearly_all_neighbours_of_every_length(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 512)
    monkeypatch.setattr(nearest, "SLAB_CELLS", 1000 * 24)
    monkeypatch.setattr(nearest, "QUERY_CELLS", 60 * 24)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(size=(3000, 1))
    vectors[100:400] = vectors[100]  # equal vectors: ties
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    right, found = exact(rows, 20, 20), answers(nearest.nearest_neighbours(frame(spark, rows)))
    assert recall(found, right) > 0.95
    scores = {q: dict(pairs) for q, pairs in exact(rows, 20, len(rows)).items()}
    assert all(abs(s - scores[q][i]) < 1e-9 for q, pairs in found.items() for i, s in pairs)
    assert [i for i, _ in found[120]][:20] == [i for i, _ in right[120]]  # smallest ids first among ties


def test_odd_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0]), (20, [0.0, -2.0]), (3, [1.0, 1.0]), (4, [-1.0, 0.5])]
    odd = [(40, None), (60, [0.0, 0.0]), (80, [None, 1.0]), (100, [float("nan"), 1.0]), (None, [1.0, 1.0]),
           (120, [float("inf"), 1.0]), (140, []), (160, [1.0]), (3, [1.0, 1.0]), (20, [0.0, -2.0])]
    found = answers(nearest.nearest_neighbours(frame(spark, good + odd)))
    assert found == exact(good, 20, 20)
    assert nearest.nearest_neighbours(frame(spark, [])).count() == 0
    assert nearest.nearest_neighbours(frame(spark, good[:1])).count() == 0


def test_counts_are_exact():
    rng = np.random.default_rng(5)
    points, lines = rng.standard_normal((700, 6)), rng.standard_normal((6, nearest.PROJECTIONS))
    index = nearest.SortedProjections(points, lines)
    queries = rng.standard_normal((9, 6)) @ lines
    q, r = index.colliding(queries, np.full(9, 1.5))
    inside = (np.abs((points @ lines)[None] - queries[:, None]) <= 1.5).sum(axis=2) >= nearest.THRESHOLD
    found = np.zeros_like(inside)
    found[q, r] = True
    assert (found >= inside).all()  # windows end at marks, so a few more may collide
    assert found.mean() < 0.9
