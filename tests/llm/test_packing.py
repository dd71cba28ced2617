import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickstrata.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_every_token_is_placed_once(documents, odd_texts, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    rng = random.Random(2)
    texts = odd_texts + ["a  b", "a \n b", " lead", "trail ", "it's 12 o'clock now", "l\n\nm  ", "don 't", "a<|endoftext|> b", "<|endoftext|>", "<|endoftext"]
    texts += [" ".join(rng.choice(["alpha", "Beta,", "γ", "42"]) for _ in range(rng.randint(1, 900))) for _ in range(80)]
    rows = list(enumerate(texts))
    got = packing.packed_documents(documents(rows, extra=True), tokenizer).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:]) and len(own) == -(-len(ids) // 1024)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) <= 1.05 * sum(r.length for r in got) / 1024 + 1


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_capacity_holds(score):
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 101, 2000))[::-1]
    capacity = packing.Capacity(100, 5, 10_000, (1.0, 0.3, 0.2), score)
    sequence, offset = packing.best_fit(lengths, capacity)
    tokens = np.bincount(sequence, lengths)
    assert tokens.max() <= 100 and np.bincount(sequence).max() <= 5
    assert np.bincount(sequence, lengths.astype(float) ** 2).max() <= 10_000
    assert len(tokens) <= 1.1 * max(lengths.sum() / 100, 2000 / 5)


def test_small_groups_and_empty_table(documents, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    got = packing.packed_documents(documents([(i % 9, "w " * (i * 13 % 700)) for i in range(99)]), tokenizer).collect()
    used = defaultdict(int)
    for r in got:
        used[r.sequence_id] += r.length
    assert len(got) >= 99 and max(used.values()) <= 1024
    assert packing.packed_documents(documents([]), tokenizer).count() == 0
    with pytest.raises(ValueError):
        packing.Capacity(tokens=1024, attention=10)
