import random

from pyspark.sql import functions as F

from clickstrata.llm import spot_signatures as spots


def plain_chains(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    chains, run = set(), []
    for word in words + ["the"]:
        if word in spots.ANCHORS:
            chains |= {" ".join(run[i : i + spots.CHAIN_WORDS]) for i in range(0, len(run), spots.CHAIN_WORDS)}
            run = []
        else:
            run.append(word)
    return chains


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_equal_brute_force(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(spots, "RANGE_ROWS", 7)  # many ranges, some of them empty
    rng = random.Random(8)
    words = "the of and house water green Über ñandú 42 run stone".split()
    texts = [t for t in odd_texts if t is None or "\x00" not in t]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) + "." for _ in range(60)]
    ids = rng.sample(range(0, 300), len(texts) - 1) + [900_000]
    rows = sorted(zip(ids, texts))
    got = {r.doc_id: r for r in spots.edited_fingerprints(documents(rows, extra=True)).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after, row = text or "", after or "", got[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_text) == (len(text), edited)
        own = plain_chains(text)
        assert len(row.fingerprint) == 16 * len(own)
        assert abs(row.near_edited - jaccard(own, plain_chains(edited))) < 1e-9
        assert abs(row.near_next - jaccard(own, plain_chains(after))) < 1e-9


def test_every_content_word_counts(documents):
    texts = ["the red house stands near water", "the red house stands near stone", "uno dos tres cuatro", "uno dos tres seis"]
    got = spots.edited_fingerprints(documents(list(enumerate(texts)))).collect()
    assert len({r.fingerprint for r in got}) == len(texts)


def test_a_far_off_id_does_not_gather_the_others(spark, monkeypatch):
    monkeypatch.setattr(spots, "RANGE_ROWS", 10)
    far = spark.range(2_000).selectExpr("if(id = 7, 1000000000000, id) AS doc_id", "'a b' AS text")
    ranges = []
    keep = spots.stored

    def stored(frame, name):
        if name == "id-ranges":
            ranges.append(frame.count())
        return keep(frame, name)

    monkeypatch.setattr(spots, "stored", stored)
    assert spots.with_next_text(far).count() == 2_000 and ranges[0] > 150


def test_missing_and_repeated_ids_and_small_tables(documents):
    rows = [(None, "the last one"), (1, "b"), (1, "b"), (2, None)]
    got = spots.edited_fingerprints(documents(rows)).collect()
    assert len(got) == 4 and len({r.fingerprint for r in got if r.doc_id == 1}) == 1
    alone = spots.edited_fingerprints(documents([(5, "house of stone")])).first()
    assert alone.near_next == 1.0 and spots.edited_fingerprints(documents([])).count() == 0


def test_pruned_pairs_are_not_compared(spark):
    pair = spark.range(1).select(F.array(*map(F.lit, range(2))).alias("a"), F.array(*map(F.lit, range(10))).alias("b"))
    a, b = F.col("a"), F.col("b")
    assert pair.select(spots.likeness(a, b), spots.likeness(a, b, 0.8)).first()[:] == (0.2, 0.0)
