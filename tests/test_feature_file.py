from pathlib import Path

from clickstrata.operators.features import dense_vectors
from clickstrata.sources import feature_file


def lines_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line_text string")


def test_write_then_read_returns_the_vectors(spark, scratch):
    vectors = spark.createDataFrame(
        [("a", [3.0, 1.0, 0.0]), ("b", [2.0, 1.0, 0.0]), ("bad#host", [1.0, 1.0, 1.0])],
        "host string, features array<double>",
    )
    rejected = feature_file.write_features(vectors, f"{scratch}/f")
    assert [r[0] for r in rejected.collect()] == ["bad#host"]
    text = sorted(r[0] for r in feature_file.read_feature_file(spark, f"{scratch}/f").collect())
    assert text == ["a#3,1,0", "b#2,1,0"]
    back = feature_file.read_features(
        feature_file.read_feature_file(spark, f"{scratch}/f").selectExpr("monotonically_increasing_id() AS line_id", "line_text")
    )
    assert {r["host"]: r["features"] for r in back.collect()} == {"a": [3.0, 1.0, 0.0], "b": [2.0, 1.0, 0.0]}


def test_reading_rules_and_reasons(spark):
    # Made-up feature lines, several deliberately unreadable.
    texts = [
        "a#1,2,3",
        "x#1,,2,3",
        "b# 4, 5 ,6",
        "c#1,2,3,",
        "no hash 1,2,3",
        "d#1#2,3",
        "e#1,x,3",
        "f#1,2",
        "g#",
        "h#7,8,9",
    ]
    classified = {r["line_id"]: (r["features"], r["reason"]) for r in feature_file.classify_feature_lines(lines_of(spark, texts)).collect()}
    assert classified[0] == ([1.0, 2.0, 3.0], None)
    assert classified[1] == ([1.0, 2.0, 3.0], None)
    assert classified[2] == ([4.0, 5.0, 6.0], None)
    assert classified[3] == ([1.0, 2.0, 3.0], None)
    assert classified[4][1] == "no_hash"
    assert classified[5][1] == "many_hash"
    assert classified[6][1] == "bad_number"
    assert classified[7][1] == "bad_width"
    assert classified[8][1] == "bad_width"
    assert classified[9] == ([7.0, 8.0, 9.0], None)


def test_width_ties_go_to_the_larger(spark):
    texts = ["a#1,2", "b#3,4", "c#1,2,3", "d#4,5,6"]
    accepted = feature_file.read_features(lines_of(spark, texts))
    assert sorted(r["host"] for r in accepted.collect()) == ["c", "d"]


def test_sparse_vectors_give_the_same_lines_as_dense_ones(spark, scratch):
    vectors = {"a": [0.0, 0.0, 12.0, 0.0], "b": [3.0, 0.0, 0.0, 1.0], "c": [0.0] * 4, "d#": [1.0] * 4}
    rows = [(h, [i + 1 for i, x in enumerate(v) if x], [x for x in v if x]) for h, v in vectors.items()]
    points = spark.createDataFrame(rows, "host string, idx array<int>, val array<double>")
    assert {r["host"]: r["features"] for r in dense_vectors(points, 4).collect()} == vectors
    rejected = feature_file.write_features(points, f"{scratch}/f", width=4)
    assert [r[0] for r in rejected.collect()] == ["d#"]
    text = sorted(r[0] for r in feature_file.read_feature_file(spark, f"{scratch}/f").collect())
    assert text == ["a#0,0,12,0", "b#3,0,0,1", "c#0,0,0,0"]


def test_zeros_take_next_to_no_space(spark, scratch):
    points = spark.createDataFrame([("a", [7], [2.0])], "host string, idx array<int>, val array<double>")
    feature_file.write_features(points, f"{scratch}/f", width=1_000_000)
    assert sum(p.stat().st_size for p in Path(f"{scratch}/f").iterdir()) < 20_000


def test_plain_lists_and_those_that_need_a_closer_look_read_alike(spark):
    texts = ["a#01,2", "b#1,,2", "c#1,2", "d#,1,2,", "e#1,2]"]  # made up, the last one unreadable
    got = {r["host"]: r["features"] for r in feature_file.read_features(lines_of(spark, texts)).collect()}
    assert got == {h: [1.0, 2.0] for h in "abcd"}
