import datetime as dt
import os

from pyspark.sql import functions as F

from clickstrata import storage
from clickstrata.plans import analysis
from clickstrata.plans.analysis import AnalysisOptions
from clickstrata.sources import runs
from conftest import line, log_frame


LENIENT = AnalysisOptions(on_malformed="drop")


def small_log(spark):
    hosts = {"a": ["/x/1"] * 3 + ["/y/1"], "b": ["/x/2"] * 2 + ["/y/2"], "c": ["/y/3"] * 2 + ["/z/1"] * 6}
    return log_frame(spark, [line(h, u) for h, urls in hosts.items() for u in urls] + ["broken"])


def test_run_labels_from_folder_names(spark):
    names = ["table_1487568933130", "table_1486915399378", "tmp_feature", "Table_1", "table_12a", "table_-1",
             "table_99999999999999999999", "table_1_x"]
    got = {r[0]: (r[1], r[2]) for r in runs.list_runs(spark.createDataFrame([(n,) for n in names], "folder_name string")).collect()}
    assert got == {
        "table_1487568933130": (dt.datetime(2017, 2, 20, 5, 35, 33, 130000), "20-02-2017 05:35"),
        "table_1486915399378": (dt.datetime(2017, 2, 12, 16, 3, 19, 378000), "12-02-2017 04:03"),
    }


def test_analysis_stores_a_complete_run(spark, scratch):
    report = analysis.analyze_log(spark, small_log(spark), scratch, "table_100", LENIENT)
    rows = report.collect()
    assert [r["label"] for r in rows] == [f"Cluster_{i}" for i in range(1, len(rows) + 1)]
    assert sum(r["hosts"] for r in rows) == 3
    assert runs.has_manifest(spark, scratch, "table_100")
    for part in ("data", "features", "members", *runs.SUMMARY_TABLES):
        assert storage.exists(spark, runs.run_path(scratch, "table_100", part))
    landed = [r[0] for r in runs.read_landed(spark, scratch, "table_100").collect()]
    assert len(landed) == 16 and "broken" in landed
    totals = {r[0]: r[1] for r in analysis.stored_section_report(spark, scratch, "table_100", 2).collect()}
    assert totals == {"/x": 5, "/y": 4, "/z": 6}
    assert [r[0] for r in runs.stored_runs(spark, scratch).collect()] == ["table_100"]
    one = analysis.read_members(spark, scratch, "table_100", 1)
    assert "PartitionFilters: [isnotnull(cluster_id" in one._jdf.queryExecution().executedPlan().toString()


def test_two_runs_stay_independent(spark, scratch):
    lines = small_log(spark)
    analysis.analyze_log(spark, lines, scratch, "table_1", LENIENT)
    analysis.analyze_log(spark, lines.filter(F.col("line_no") <= 4), scratch, "table_2", LENIENT)
    a = {(r[0], r[1]): r[2] for r in runs.load_summaries(spark, scratch, "table_1").collect()}
    b = {(r[0], r[1]): r[2] for r in runs.load_summaries(spark, scratch, "table_2").collect()}
    assert a[("section", "/z")] == 6 and ("section", "/z") not in b


def test_resume_replaces_a_partial_run(spark, scratch):
    lines = small_log(spark)
    runs.land_log(lines.filter(F.col("line_no") <= 2), runs.run_path(scratch, "table_5", "data"))
    assert not runs.has_manifest(spark, scratch, "table_5")
    resumed = analysis.resume_analysis(spark, lines, scratch, "table_5", LENIENT).collect()
    assert runs.read_landed(spark, scratch, "table_5").count() == 16
    again = analysis.resume_analysis(spark, lines, scratch, "table_5", LENIENT).collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in again]


def test_ingest_lands_each_upload_once(spark, scratch):
    rows = [("table_1", 2, "b"), ("table_1", 1, "a"), ("table_1", 1, "a"), ("table_2", 1, "c")]
    lines = spark.createDataFrame(rows, "upload_id string, line_no bigint, line_text string")
    got = {r[0]: r[1] for r in runs.ingest_uploads(spark, lines, scratch).collect()}
    assert got == {"table_1": 2, "table_2": 1}
    assert [r[0] for r in runs.read_landed(spark, scratch, "table_1").collect()] == ["a", "b"]
    more = spark.createDataFrame([("table_1", 3, "z"), ("table_3", 1, "d")], "upload_id string, line_no bigint, line_text string")
    runs.ingest_uploads(spark, more, scratch)
    assert runs.read_landed(spark, scratch, "table_1").count() == 2
    assert runs.read_landed(spark, scratch, "table_3").count() == 1


def test_strict_analysis_stops_without_a_manifest(spark, scratch):
    import pytest

    with pytest.raises(Exception, match="malformed log line"):
        analysis.analyze_log(spark, small_log(spark), scratch, "table_7")
    assert not runs.has_manifest(spark, scratch, "table_7")


def test_members_as_text(spark, scratch):
    members = spark.createDataFrame(
        [(1, "a", [3.0, 1.0, 0.0]), (2, "b", [0.5, 0.0001, 2.0])], "cluster_id int, host string, features array<double>"
    )
    analysis.write_members(members, f"{scratch}/m", text=True)
    got = {r[0] for r in spark.read.text(f"{scratch}/m/cluster_id=2").collect()}
    assert got == {"(b,[0.5,1.0E-4,2.0])"}


def test_analysis_of_a_raw_log_file(spark, scratch):
    from clickstrata.sources.log_lines import read_text_log

    texts = [line(h, u) for h, u in [("a", "/x/1"), ("a", "/x/2"), ("b", "/y/1"), ("b", "/y/1"), ("c", "/x/3")]]
    with open(f"{scratch}/log.tsv", "w") as out:
        out.write("\n".join(texts + ["c\t-\t1\tGET\t/z/1\r"]) + "\n")
    lines = read_text_log(spark, f"{scratch}/log.tsv", "table_42")
    assert lines.count() == 6 and lines.select("line_no").distinct().count() == 6
    report = analysis.analyze_log(spark, lines, scratch, "table_42").collect()
    assert sum(r["hosts"] for r in report) == 3
    assert "c\t-\t1\tGET\t/z/1\r" in {r[0] for r in runs.read_landed(spark, scratch, "table_42").collect()}


def test_stored_run_equals_the_in_memory_analysis(spark, data_dir):
    from clickstrata import jobs

    tables = f"{data_dir}/sf0.001"
    stored = [tuple(r) for r in jobs.analyze_log(spark, tables).collect()]
    in_memory = [tuple(r) for r in jobs.analyze_hosts(spark, tables).orderBy("cluster_id").collect()]
    assert stored == in_memory


def test_sparse_run_equals_the_exact_run(spark, data_dir):
    from clickstrata import jobs

    for sf in ("sf0.001", "sf0.01"):
        tables = f"{data_dir}/{sf}"
        exact = [tuple(r) for r in jobs.analyze_log(spark, tables).collect()]
        sparse = [tuple(r) for r in jobs.analyze_log_sparse(spark, tables).collect()]
        assert sparse == exact


ODD_IDS = ["my log", "a+b", "50%", "a/b", "_x", ".y", "", "é*~", "my%20log", "table_1"]


def test_copies_are_merged_in_the_landing_shuffle(spark, scratch):
    lines = log_frame(spark, ["a", "b"]).union(log_frame(spark, ["a", "b"]))
    text = runs._text_lines(lines)
    assert text.count() == 2
    assert text._jdf.queryExecution().executedPlan().toString().count("Exchange ") <= 1


def test_large_logs_are_landed_in_more_ranges(spark, scratch, monkeypatch):
    texts = [line(f"h{n}", f"/s{n}/1") for n in range(400)]
    monkeypatch.setattr(runs, "LANDED_BYTES", 1000)
    runs.land_log(log_frame(spark, texts), f"{scratch}/log")
    files = sorted(p for p in os.listdir(f"{scratch}/log") if p.endswith(".txt"))
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = [open(f"{scratch}/log/{name}").read().splitlines() for name in files]
    assert sum(parts, []) == texts
    assert max(sum(map(len, part)) for part in parts) < 3000


def test_landed_ranges_are_not_put_together(spark, scratch, monkeypatch):
    texts = [line(f"h{n}", f"/s{n}/1") for n in range(400)]
    size = sum(map(len, texts))
    monkeypatch.setattr(runs, "LANDED_BYTES", size // 6)  # more than a range for each core, fewer than shuffle partitions
    runs.land_log(log_frame(spark, texts), f"{scratch}/log")
    files = sorted(p for p in os.listdir(f"{scratch}/log") if p.endswith(".txt"))
    parts = [open(f"{scratch}/log/{name}").read().splitlines() for name in files]
    assert sum(parts, []) == texts
    assert max(sum(map(len, part)) for part in parts) < size // 3


def test_members_are_stored_without_their_zeros(spark, scratch):
    texts = [line(f"h{n}", f"/s{'a' * n}/1") for n in range(1, 41)]
    analysis.analyze_log(spark, log_frame(spark, texts), scratch, "table_1")
    stored = spark.read.parquet(f"{scratch}/table_1/members")
    assert [tuple(r) for r in stored.select("features.size", "features.values").distinct().collect()] == [(40, [1.0])]
    found = {r["host"]: r["features"] for r in analysis.read_members(spark, scratch, "table_1").collect()}
    assert found == {f"h{n}": [float(n == m) for m in range(1, 41)] for n in range(1, 41)}


def test_members_stored_as_arrays_are_still_read(spark, scratch):
    members = spark.createDataFrame([(1, "a", [0.0, 2.0])], "cluster_id int, host string, features array<double>")
    analysis.write_members(members, f"{scratch}/table_1/members")
    row = analysis.read_members(spark, scratch, "table_1", 1).first()
    assert (row["host"], row["features"]) == ("a", [0.0, 2.0])
