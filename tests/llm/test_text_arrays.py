import random
from collections import Counter

import numpy as np
import pyarrow as pa

from clickstrata.llm import text_arrays as ta


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    rng = random.Random(1)
    texts = [None, "", "  ", "x" * 300, "a b a", "é ñ é"]
    texts += [" ".join(rng.choice(["ab", "ba", "abc", "ünd", "c"]) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    names = {}
    for block in (7, 64, 1 << 20):
        monkeypatch.setattr(ta, "BLOCK_BYTES", block)
        hashes, first = ta.word_hashes(ta.Texts.of(pa.array(texts)), ta.BLANKS)
        assert len(first) == len(texts) + 1
        for i, text in enumerate(texts):
            words = (text or "").split()
            own = hashes[first[i] : first[i + 1]].tolist()
            assert len(own) == len(words)
            for word, value in zip(words, own):
                assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_gram_counts_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(2)
    texts = [None, "", "ab", "é"] + ["".join(rng.choice("abc ") for _ in range(rng.randint(0, 40))) for _ in range(50)]
    column = ta.Texts.of(pa.array(texts))
    for n in (1, 3, 4):
        table = np.append(np.random.default_rng(0).random((1 << 10, 2)), np.zeros((1, 2)), axis=0)
        sums, seen = [], {}
        for block in (5, 33, 1 << 20):
            monkeypatch.setattr(ta, "BLOCK_BYTES", block)
            sums.append(ta.gram_sums(column, n, 10, table))
            own = ta.counted([f for f, _, _ in ta.character_grams(column, n, 10)], 10)
            seen[block] = (own[0].tolist(), own[1].tolist())
        assert np.allclose(sums[0], sums[1]) and np.allclose(sums[0], sums[2])
        assert seen[5] == seen[33] == seen[1 << 20]
        grams = Counter(t.encode()[i : i + n] for t in texts if t for i in range(len(t.encode()) - n + 1))
        assert sum(seen[5][1]) == sum(grams.values())
