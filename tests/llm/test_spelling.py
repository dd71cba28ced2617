import random
import re
import zlib
from collections import Counter

from clickstrata.llm import spelling


def one_edit(a, b):
    """Plain test for exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts, dominance=5):
    forms, near = {}, {}
    for word in counts:
        near[word] = [other for other in counts if one_edit(word, other)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= dominance * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        found[word] = (form, root, counts[word], len(near[word]), counts[form] if form else None)
    return found


def variants(frame, **options):
    found = spelling.spelling_variants(frame, **options).collect()
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}


def made_up_counts(size, letters="abcé", seed=1):
    """Made-up words with many near ones, runs of one letter included."""
    rng = random.Random(seed)
    counts = {"aaaaaa": 7, "aaaaaaa": 700, "aaaaaaaa": 7, "x" * 4000: 5, "x" * 3999: 50, "x" * 3998: 900}
    while len(counts) < size:
        word = "".join(rng.choices(letters, k=rng.randint(6, 11)))
        counts[word] = int(5 * 1.5 ** rng.randint(0, 20))
    return counts


def test_variants_equal_brute_force(spark):
    counts = made_up_counts(900)
    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert variants(frame) == plain_variants(counts)


def test_crowded_groups_are_compared_in_blocks(spark):
    counts = {w: n for w, n in made_up_counts(400, "ab").items() if len(w) < 100}
    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    units = spelling._units(frame, cells=40).groupBy(*spelling.UNIT).count()
    assert units.agg({"y": "max"}).first()["max(y)"] > 1
    assert variants(frame, cells=40) == plain_variants(counts)


def test_words_of_texts(documents, odd_texts):
    texts = odd_texts + ["Élan ÉLAN_straße straßeX façade×façade Façade, naïveté's", "abcdefg ABCDEFG abcdef"] * 3
    rows = list(enumerate(texts, 1))
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            number = zlib.crc32(f"{doc_id}:{word}".encode())
            if number % 3 == 0:
                word = word[: number % len(word)] + word[number % len(word) + 1 :]
            counts[word] += 1
    right = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}
    found = spelling.word_counts(documents(rows, extra=True), least_count=2, delete_every=3)
    assert {r.word: r.n for r in found.collect()} == right


def test_no_words(spark, documents):
    assert spelling.word_counts(documents([])).count() == 0
    frame = spark.createDataFrame([(None, 5), ("", 5), ("a", 9)], "word string, n bigint")
    assert variants(frame) == {}
