import hashlib
import random

from clickstrata.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates


def test_groups_equal_brute_force(documents, odd_texts):
    rng = random.Random(3)
    same_start = "s" * 300  # same length and prefix, different ends
    texts = odd_texts + [same_start + "a", same_start + "b", same_start + "a", "A", "a ", "a"]
    rows = [(i, rng.choice(texts)) for i in range(120)]
    got = {r.doc_id: r for r in exact_duplicates(documents(rows, extra=True), every_digest=True).collect()}
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for doc_id, text in rows:
        group, row = groups[text or ""], got[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_digest_only_where_length_and_prefix_are_shared(documents):
    got = {r.doc_id: r.text_sha256 for r in exact_duplicates(documents([(1, "ab"), (2, "ab"), (3, "xyz")])).collect()}
    assert got[3] is None and got[1] == got[2] is not None


def test_one_row_of_each_text_stays(documents):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (2, "b"), (1, "b"), (None, "a"), (None, "c"), (None, "c"), (3, None), (4, "")]
    docs = documents(rows, extra=True)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "c"), (2, "a"), (2, "b"), (4, "")]


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0
    assert drop_exact_duplicates(documents([])).count() == 0


def test_only_surviving_groups_are_read_in_full(documents):
    start = "s" * 300
    texts = ["one", "three", "four4", "five5", start + "a", start + "b", start + "a", start + "long"]
    found = exact_duplicates(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id for r in found if r.text_sha256} == {4, 5, 6}
    assert {r.doc_id for r in found if not r.kept} == {4}


def test_same_result_without_broadcasts(spark, documents, monkeypatch):
    from clickstrata.llm import exact_duplicates as module

    monkeypatch.setattr(module, "small_side", lambda frame: frame)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(i, "same text") for i in range(20)] + [(20, "other one"), (21, None)]
        kept = module.drop_exact_duplicates(documents(rows))
        assert sorted(r.doc_id for r in kept.collect()) == [19, 20, 21]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
