import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_filter_and_pack(spark, documents, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(12)  # invented words; "blorg" stands in for an insult
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(300):
        text = [rng.choice(words) for _ in range(80)]
        toxic = i % 4 == 0
        if toxic:
            text[rng.randrange(80)] = "blorg"
        rows.append((i, " ".join(text), "ab"[i % 2]))
        labels.append((i, 1, int(toxic)))
    rows += [(300 + i, rows[4 * i + 1][1]) for i in range(30)]
    rows += [(None, None, None), (400, ""), (401, None), (1, rows[1][1], "b"), (402, "w1 " * 50_000)]
    documents(rows, extra=True).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, sizes = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        sizes.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name == "toxicity":
            assert sum("blorg" in (r.text or "") for r in docs.collect()) <= 5 and sizes[0] >= 255
        if name == "exact duplicates":
            texts = [r.text or "" for r in docs.collect()]
            assert len(texts) == len(set(texts))
    assert sizes[0] > sizes[1] >= sizes[2] > 200
    assert {"sequence_id", "offset"} <= set(docs.columns)


def test_empty_table(spark, documents, scratch):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
