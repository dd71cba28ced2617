import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from clickstrata.llm import pseudo_likelihood as pl
from clickstrata.llm.text_arrays import BLANKS, Texts, word_hashes


def test_order_and_rare_words_lower_the_score(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(pl, "STEP", 16)  # the corpus is small
    rng = random.Random(9)
    cycle = "one two three four five six seven eight".split()
    regular = [" ".join((cycle * 9)[k : k + 40]) for k in (rng.randint(0, 7) for _ in range(400))]
    mixed = [" ".join(rng.sample(t.split(), 40)) for t in regular[:40]]
    rows = list(enumerate(regular + mixed + ["unseen words " * 20] + odd_texts)) + [(0, regular[0])]
    docs = documents(rows, extra=True)
    got = pl.pseudo_likelihoods(docs).collect()
    assert len(got) == len(rows)
    mean = {r.doc_id: r.mean_log_likelihood for r in got}
    assert np.mean([mean[i] for i in range(400)]) > np.mean([mean[i] for i in range(400, 440)]) + 0.5
    for r in got:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", dict(rows)[r.doc_id] or ""))
        assert r.words == words and r.log_likelihood <= 0 and (r.mean_log_likelihood is None) == (words == 0)


def test_chances_of_all_cells_sum_to_one_and_blocks_do_not_matter(monkeypatch):
    rng = np.random.default_rng(3)
    cells = pl.OWN + pl.SHARED * 5 + 1
    model = pl.WindowModel.start(rng.integers(0, 50, cells).astype(float))
    model = model.with_parameters(rng.normal(0, 0.5, len(model.parameters())))
    line = np.full(16, model.outside)
    at = np.array([2, 3, 4, 5, 6, 7, 12, 13])  # texts of six, no and two words
    line[at] = rng.integers(0, cells - 1, len(at))
    total = np.zeros(len(at))
    for cell in range(cells - 1):
        for k, place in enumerate(at):
            changed = line.copy()
            changed[place] = cell
            total[k] += np.exp(model.log_chances(changed, at[k : k + 1])[0])
    outside = []
    for place in at:
        z = model._hidden(model._classes(line), np.array([place])) @ model.output + model.bias
        outside.append((np.exp(z[0, -1]) / np.exp(z).sum()))
    assert np.allclose(total + outside, 1, atol=1e-4)
    whole = model.log_chances(line, at)
    monkeypatch.setattr(pl, "BLOCK", 3)
    assert np.allclose(whole, model.log_chances(line, at), atol=1e-5)


def test_training_follows_the_gradient():
    rng = np.random.default_rng(5)
    model = pl.WindowModel.start(np.ones(pl.OWN + pl.SHARED * 4 + 1))
    model = model.with_parameters(rng.normal(0, 0.3, len(model.parameters())))
    line = rng.integers(0, model.outside, 40)
    at = np.arange(2, 38)
    step = model.parameters().astype(float) - model.trained(line, at, 1.0).parameters()
    for _ in range(20):  # the change of the loss in a random direction
        way = rng.normal(0, 1, len(step))
        there, back = (model.with_parameters(model.parameters() + sign * 1e-3 * way) for sign in (1, -1))
        slope = (back.log_chances(line, at).sum() - there.log_chances(line, at).sum()) / 2e-3
        assert np.isclose(slope / pl.STEP, step @ way, atol=5e-3)


def test_words_of_one_class_are_told_apart_by_their_neighbours(documents, monkeypatch):
    monkeypatch.setattr(pl, "STEP", 16)  # the corpus is small
    rng = random.Random(2)
    content = [f"{'noun' if i % 2 else 'verb'}{i}" for i in range(120)]  # equally frequent, so mostly in shared classes

    def text(swapped):
        words = [("to" if (i % 2 == 0) != swapped else "the", content[i]) for i in rng.choices(range(120), k=60)]
        return " ".join(f"{before} {word}" for before, word in words)

    rows = [(i, text(False)) for i in range(1500)] + [(i, text(True)) for i in range(1500, 1530)]
    mean = {r.doc_id: r.mean_log_likelihood for r in pl.pseudo_likelihoods(documents(rows)).collect()}
    assert np.mean([mean[i] for i in range(1500)]) > np.mean([mean[i] for i in range(1500, 1530)]) + 0.2


def test_neighbours_of_one_class_are_told_apart(monkeypatch):
    monkeypatch.setattr(pl, "STEP", 16)  # the line is short
    model = pl.WindowModel.start(np.ones(pl.OWN + pl.SHARED * 4 + 1))
    first = np.random.default_rng(6).integers(0, 2, 3000)
    line = np.full(2 * len(first) + 4, model.outside)
    line[2:-2:2], line[3:-2:2] = pl.OWN + first, first  # two parts of one class, each before a word of its own
    at = np.arange(3, len(line) - 2, 2)
    assert np.exp(model.trained(line, at, 1.0).log_chances(line, at)).mean() > 0.9


def test_every_distinct_word_has_its_exact_share(documents, monkeypatch):
    monkeypatch.setattr(pl, "BLOCK_ROWS", 50)
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.3)) % 200_000}" for _ in range(60_000)]
    docs = documents([(i, " ".join(words[i::300])) for i in range(300)])
    counts = pl.word_counts(pl.coded_documents(docs))
    expected = Counter(words)
    assert sorted(r.words for r in counts.collect()) == sorted(expected.values())
    cells, total = pl.word_cells(counts)
    rows = cells.collect()
    assert len(rows) == len(expected) and total.sum() == len(words)
    in_cell = np.bincount([r.cell for r in rows], np.exp([r.share for r in rows]), len(total))
    assert np.allclose(in_cell[total > 0], 1)
    seen = sorted(round(np.exp(r.share) * total[r.cell]) for r in rows)
    assert seen == sorted(expected.values())
    monkeypatch.setattr(pl, "COMMON_WORDS", 100)
    celled, _ = pl.celled_documents(docs)
    shares = {i: s for r in celled.collect() for i, s in zip(r.ids, r.shares)}
    of_word = {r.word: r.share for r in rows}
    for i in (0, 77, 299):
        hashes, _ = word_hashes(Texts.of(pa.array([" ".join(words[i::300])])), BLANKS)
        assert np.isclose(shares[i], sum(of_word[int(h)] for h in hashes.view(np.int64)))


def test_empty_table(documents):
    docs = documents([])
    assert pl.pseudo_likelihoods(docs).count() == 0


def test_block_without_words():
    kinds = pa.list_(pa.struct([("place", pa.int32()), ("cell", pa.int32()), ("share", pa.float64())]))
    columns = {"ids": pa.array([[1, 2]]), "sizes": pa.array([[0, 0]]), "codes": pa.array([b""]), "found": pa.array([None], kinds)}
    (celled,) = pl._cell_batches(iter([pa.RecordBatch.from_pydict(columns)]))
    (scored,) = pl._score_batches(iter([celled]), pl.WindowModel.start(np.zeros(pl.OWN + pl.SHARED * 2 + 1)))
    assert scored.to_pydict() == {"doc_id": [1, 2], "words": [0, 0], "log_likelihood": [0.0, 0.0]}
