import pytest

from clickstrata.operators import features as feat
from clickstrata.operators.hits import section_hits
from clickstrata.plans.featurize import featurize
from conftest import line, log_frame

# The tiny log: hits per host and URL.
TINY = {
    "a": {"/docs/a.html": 3, "/img/b.gif": 1},
    "b": {"/docs/a.html": 2, "/img/b.gif": 1},
    "c": {"/img/b.gif": 2, "/shop/c": 6},
    "d": {"/img/b.gif": 2, "/shop/c": 4},
}


def tiny_log(spark):
    texts = [line(h, u) for h, urls in TINY.items() for u, n in urls.items() for _ in range(n)]
    return log_frame(spark, texts)


def test_vocabulary_vectors_totals_and_popular(spark):
    f = featurize(tiny_log(spark))
    assert [tuple(r) for r in f.vocabulary.frame.orderBy("section_id").collect()] == [
        (1, "/docs"), (2, "/img"), (3, "/shop")
    ]
    vectors = {r["host"]: r["features"] for r in f.vectors().collect()}
    assert vectors == {"a": [3.0, 1.0, 0.0], "b": [2.0, 1.0, 0.0], "c": [0.0, 2.0, 6.0], "d": [0.0, 2.0, 4.0]}
    totals = {r["section"]: r["hits"] for r in f.totals().collect()}
    assert totals == {"/docs": 5, "/img": 6, "/shop": 10}
    popular = [tuple(r) for r in feat.popular_sections(f.totals(), 5).collect()]
    assert popular == [("/img", 6), ("/shop", 10)]


def test_sparse_points_match_dense_vectors(spark):
    f = featurize(tiny_log(spark))
    points = {r["host"]: (r["idx"], r["val"]) for r in f.points().collect()}
    assert points["c"] == ([2, 3], [2.0, 6.0])
    assert points["a"] == ([1, 2], [3.0, 1.0])


def test_vocabulary_orders_by_code_point(spark):
    urls = ["/b", "/B", "/a", "/_", "/Z", "/é"]
    f = featurize(log_frame(spark, [line("h", u) for u in urls]))
    got = [r["section"] for r in f.vocabulary.frame.orderBy("section_id").collect()]
    assert got == sorted({"/b", "/B", "/a", "/", "/Z"})


def test_vocabulary_guard_refuses_wide_vocabularies(spark):
    counts = feat.host_section_counts(section_hits(tiny_log(spark)))
    with pytest.raises(feat.VocabularyTooLarge, match="3 sections.*limit of 2"):
        feat.section_vocabulary(counts, limit=2)
    with pytest.raises(feat.VocabularyTooLarge):
        feat.vocabulary_report(counts, limit=2)
    assert tuple(feat.vocabulary_report(counts, limit=3).first()) == (3, 4, 21)


def test_distinct_hosts_and_host_totals(spark):
    hits = section_hits(tiny_log(spark))
    per_section = {r[0]: (r[1], r[2]) for r in feat.section_distinct_hosts(hits).collect()}
    assert per_section == {"/docs": (2, 5), "/img": (4, 6), "/shop": (2, 10)}
    per_host = {r[0]: (r[1], r[2]) for r in feat.host_hit_totals(hits).collect()}
    assert per_host == {"a": (4, 2), "b": (3, 2), "c": (8, 2), "d": (6, 2)}
    approx = {r[0]: r[1] for r in feat.approx_section_distinct_hosts(hits).collect()}
    assert approx == {"/docs": 2.0, "/img": 4.0, "/shop": 2.0}


def test_vectors_sum_to_the_number_of_hits(spark, data_dir):
    from clickstrata.sources.tables import read_table

    lines = read_table(spark, f"{data_dir}/sf0.001", "log_lines")
    f = featurize(lines, on_malformed="drop")
    total = sum(sum(r["features"]) for r in f.vectors().collect())
    assert total == section_hits(lines, on_malformed="drop").count()


def test_wide_vocabularies_are_numbered_across_the_cluster(spark, monkeypatch):
    letters = "abcdefghijklmnopqrstuvwxyz"
    urls = [f"/q{a}{b}" for a in letters for b in letters][:300] + ["/B", "/a", "/Z"]
    counts = feat.host_section_counts(section_hits(log_frame(spark, [line("h", u) for u in urls])))
    small = [tuple(r) for r in feat.section_vocabulary(counts).frame.orderBy("section_id").collect()]
    monkeypatch.setattr(feat, "BROADCAST_VOCABULARY_ROWS", 10)
    wide = [tuple(r) for r in feat.section_vocabulary(counts).frame.orderBy("section_id").collect()]
    assert wide == small
    assert [r[0] for r in wide] == list(range(1, len(urls) + 1))
    f = featurize(log_frame(spark, [line("h", u) for u in urls]))
    assert sum(f.vectors().first()["features"]) == len(urls)


def test_grouped_numbering_across_the_cluster(spark, monkeypatch):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [("u1", f"/q{a}{b}") for a in letters for b in letters[:10]] + [("u2", "/b"), ("u2", "/a")]
    sections = spark.createDataFrame(rows, "upload_id string, section string")
    got = feat.number_in_order(sections, "section", "section_id", "upload_id").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["upload_id"], []).append((r["section_id"], r["section"]))
    for g, items in by_group.items():
        items.sort()
        assert [i for i, _ in items] == list(range(1, len(items) + 1))
        assert [s for _, s in items] == sorted(s for _, s in items)
