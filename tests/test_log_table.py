import datetime as dt

import pytest

from clickstrata.functions.declared_types import parse_type
from clickstrata.sources import log_table


def test_typed_reading_of_awkward_lines(spark):
    # Made-up lines with deliberately bad fields.
    texts = ['a\t"q\t1', "b\t\\N\tx", "c", "d\tlongvalue\t4\textra", "e\t\t5", "f\tv\t+7\r", ""]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line_text string")
    rows = log_table.read_typed(lines, ["h", "u", "n"], ["string", "string", "int"], keep=("line_id",)).collect()
    got = {r["line_id"]: (r["h"], r["u"], r["n"]) for r in rows}
    assert got == {
        0: ("a", '"q', 1), 1: ("b", None, None), 2: ("c", None, None), 3: ("d", "longvalue", 4),
        4: ("e", None, 5), 5: ("f", "v", None), 6: (None, None, None),
    }


def test_standard_declaration_times_and_numbers(spark):
    texts = [
        "h\t-\t2026-03-01 01:02:03\tGET\t/a\t200\t-",
        "h\t-\t[01/Mar/2026:01:02:03 +0000]\tGET\t/a\t99999999999\t12",
        "h\t-\t2026-02-30 01:02:03\tget\t/a\t-5\t9223372036854775808",
    ]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line_text string")
    rows = {r["line_id"]: r for r in log_table.read_typed(lines, keep=("line_id",)).collect()}
    assert rows[0]["ts"] == dt.datetime(2026, 3, 1, 1, 2, 3) and rows[0]["bytes"] is None
    assert rows[1]["ts"] is None and rows[1]["response"] is None and rows[1]["bytes"] == 12
    assert rows[2]["ts"] is None and rows[2]["response"] == -5 and rows[2]["bytes"] is None


def test_declaration_rules():
    ok = (["host", "url"], ["string", "varchar(20)"])
    assert log_table.declaration_problem(*ok) is None
    assert log_table.declaration_problem(["a", " "], ["int", "int"]) == "missing_name"
    assert log_table.declaration_problem(["Host", "host "], ["int", "int"]) == "duplicate_name"
    assert log_table.declaration_problem(["a", "b"], ["int", None]) == "missing_type"
    assert log_table.declaration_problem(["a", "b"], ["int", "strng"]) == "bad_type"
    assert log_table.declaration_problem(["select", "from"], ["map<string,array<int>>", "struct<a:int,b:decimal(10,2)>"]) is None


@pytest.mark.parametrize("text", ["varchar", "array<>", "map<int>", "struct<>", "char(0)", "int x", "interval"])
def test_bad_types(text):
    assert parse_type(text) is None


def test_nested_fields_use_hive_separators(spark):
    lines = spark.createDataFrame([("1\x022\x02x\t" + "a\x031\x02b\x032\t" + "5\x02z",)], "line_text string")
    row = log_table.read_typed(
        lines, ["xs", "m", "s"], ["array<int>", "map<string,int>", "struct<n:int,t:string>"]
    ).first()
    assert row["xs"] == [1, 2, None] and row["m"] == {"a": 1, "b": 2} and tuple(row["s"]) == (5, "z")


def test_create_and_drop_keep_the_files(spark, scratch):
    spark.createDataFrame([("a\tb\t1",), ("c\td\tx",)], "value string").write.text(f"{scratch}/data")
    table = log_table.create_log_table(spark, "landed_test", f"{scratch}/data", ["p", "q", "n"], ["string", "string", "int"])
    assert sorted(tuple(r) for r in table.collect()) == [("a", "b", 1), ("c", "d", None)]
    assert spark.newSession().table("landed_test").count() == 2
    log_table.drop_log_table(spark, "landed_test")
    assert not spark.catalog.tableExists("landed_test")
    assert spark.read.text(f"{scratch}/data").count() == 2
    with pytest.raises(log_table.InvalidDeclaration):
        log_table.create_log_table(spark, "bad_test", f"{scratch}/data", ["p", "P"], ["int", "int"])
    assert not spark.catalog.tableExists("bad_test")


def test_upload_declarations_are_validated_per_upload(spark):
    rows = [
        ("u1", 1, "host", "string"), ("u1", 2, "n", "INT "),
        ("u2", 1, "a", "int"), ("u2", 3, "b", "int"),
        ("u3", 1, "a", "int"), ("u3", 2, None, "int"),
        ("u4", 1, "a", "int"), ("u4", 2, "A", "int"),
        ("u5", 1, "a", "int"), ("u5", 2, "b", " "),
        ("u6", 1, "a", "struct<a:int>"), ("u6", 2, "b", "strng"),
    ]
    cols = spark.createDataFrame(rows, "upload_id string, field_no int, column_name string, column_type string")
    got = {r[0]: (r[1], r[2], r[3]) for r in log_table.validate_upload_columns(cols).collect()}
    assert got == {
        "u1": (2, True, None), "u2": (2, False, "gap"), "u3": (2, False, "missing_name"),
        "u4": (2, False, "duplicate_name"), "u5": (2, False, "missing_type"), "u6": (2, False, "bad_type"),
    }


def test_declared_names_are_used_verbatim(spark, scratch):
    spark.createDataFrame([("a\tb\t3",)], "value string").write.text(f"{scratch}/data")
    names = ["select", "my col", "we`ird;--"]
    table = log_table.create_log_table(spark, "odd_names", f"{scratch}/data", names, ["string", "STRING", " int "])
    assert table.columns == names
    assert tuple(table.first()) == ("a", "b", 3)
    log_table.drop_log_table(spark, "odd_names")


def test_every_upload_gets_the_table_it_declares(spark, scratch):
    # Made-up uploads: one good declaration, one refused, one missing, one without lines.
    lines = [("up_1", 1, "a\t5"), ("up_1", 1, "a\t5"), ("up_1", 2, ""), ("up_1", 3, "b\tx\tmore"), ("up_2", 1, "c"), ("up_3", 1, "d")]
    lines = spark.createDataFrame(lines, "upload_id string, line_no bigint, line_text string")
    columns = [("up_1", 2, "N", "int"), ("up_1", 1, " my host ", "string"), ("up_2", 1, "a", "strng"), ("up_9", 1, "a", "int")]
    columns = spark.createDataFrame(columns, "upload_id string, field_no int, column_name string, column_type string")
    expected = [("up_1", True, ["my host", "N"], 3), ("up_2", False, None, None), ("up_3", False, None, None)]
    for _ in range(2):
        found = log_table.register_upload_tables(spark, lines, columns, scratch)
        assert sorted(tuple(r) for r in found.collect()) == expected
    later = spark.newSession()
    rows = later.table("up_1").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([("a", 5), (None, None), ("b", None)], key=repr)
    assert not later.catalog.tableExists("up_2") and not later.catalog.tableExists("up_9")
    refused = spark.read.parquet(f"{scratch}/_refused_declarations").collect()
    assert [tuple(r) for r in refused] == [("up_2", "bad_type")]
    log_table.drop_log_table(spark, "up_1")


def test_bad_map_entries_make_the_map_null(spark):
    texts = ["1\x03a\x022\x03b", "x\x03a", "1\x03a\x021\x03b", "", "3"]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line_text string")
    rows = log_table.read_typed(lines, ["m"], ["map<int,string>"], keep=("line_id",)).collect()
    assert {r["line_id"]: r["m"] for r in rows} == {0: {1: "a", 2: "b"}, 1: None, 2: None, 3: None, 4: {3: None}}


def test_a_type_spark_cannot_hold_stops_no_other_upload(spark, scratch):
    lines = spark.createDataFrame(
        [("wide_1", 1, "5"), ("wide_2", 1, "5")], "upload_id string, line_no bigint, line_text string"
    )
    columns = [("wide_1", 1, "a", "decimal(50,2)"), ("wide_2", 1, "a", "decimal(38,2)")]
    columns = spark.createDataFrame(columns, "upload_id string, field_no int, column_name string, column_type string")
    found = log_table.register_upload_tables(spark, lines, columns, scratch)
    assert sorted(tuple(r) for r in found.collect()) == [("wide_1", False, None, None), ("wide_2", True, ["a"], 1)]
    refused = spark.read.parquet(f"{scratch}/_refused_declarations").collect()
    assert [tuple(r) for r in refused] == [("wide_1", "unsupported_type")]
    log_table.drop_log_table(spark, "wide_2")


def test_archive_grows_upload_by_upload(spark, scratch):
    from clickstrata.sources import archive

    ids = ["my log", "", "a/b", "50%", "a+b", "7"]
    rows = [(u, n, f"h\t-\t2026-03-0{n} 00:00:00\tGET\t/a\t{status}\t{n}") for u in ids for n, status in ((1, 200), (2, 404))]
    lines = spark.createDataFrame(rows + rows[:1], "upload_id string, line_no bigint, line_text string")

    def report(table):
        return {r["upload_id"]: (r["lines"], r["errors"], int(r["bytes"])) for r in archive.upload_traffic(table).collect()}

    for known in (ids[:2], ids, ids):
        part = lines.filter(lines.upload_id.isin(known))
        table = archive.archive_uploads(spark, part, "archive_test", f"{scratch}/archive")
        assert report(table) == {u: (2, 1, 3) for u in known}
    later = spark.newSession().table("archive_test")
    one = later.filter("upload_id = 'a/b'")
    assert one.count() == 2
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryFileIndex(1 paths)" in plan and "PartitionFilters: [CASE WHEN (folder" in plan
