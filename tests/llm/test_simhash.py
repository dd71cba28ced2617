import random

import numpy as np
import xxhash

from clickstrata.llm import simhash


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, radius=3):
    names = {i: i for i in prints}
    def root(i):
        while names[i] != i:
            i = names[i]
        return i
    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((root(i), root(j)))
                names[b] = a
    return {i: root(i) for i in ids}


def test_duplicates_equal_brute_force(documents, odd_texts):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Über", "ÑU", "THE"]
    texts = list(odd_texts)
    for _ in range(40):
        text = [rng.choice(words) for _ in range(rng.randint(1, 300))]
        for _ in range(rng.randint(1, 4)):
            texts.append(" ".join(text))
            text[rng.randrange(len(text))] = "edited"
    rows = list(enumerate(texts, 1))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(rows, extra=True)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fp & (2**64 - 1) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)


def test_links_across_blocks_of_a_crowded_band(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    rng = random.Random(7)
    prints, value = {}, 0
    for i in range(400):  # one long chain of near fingerprints, with strangers between
        value ^= 1 << rng.randrange(64) if i % 40 else rng.getrandbits(64)
        prints[value] = value
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fp bigint"))
    from clickstrata.llm.components import connected_components

    groups = {}
    for r in connected_components(links).collect():
        groups.setdefault(r.component, set()).add(r.node & (2**64 - 1))
    expected = {}
    for v, name in plain_components(prints).items():
        expected.setdefault(name, set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(500))
    rows = [(5, text), (3, text + " x"), (3, text + " x"), (9, "other words here"), (None, ""), (None, None), (7, " ")]
    docs = documents(rows, extra=True)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert simhash.drop_near_duplicates(documents([])).count() == 0
