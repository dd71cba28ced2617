import random
from collections import defaultdict

from clickstrata.llm import mixing
from clickstrata.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: float(most * sizes[s]) for s in over}
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


def test_targets_and_taken_words(documents):
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        source = rng.choice(["hot"] * 6 + ["a", "b", "Z", "é", None])
        rows.append((i, " ".join(["w"] * min(400, int(rng.paretovariate(1) * 5))), source))
    rows += [(5000, None, "empty"), (5001, "", "empty"), (5002, "one", "tiny")]
    got = mix_sources(documents(rows, extra=True)).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    assert sizes == {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in sizes}
    targets = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * (1 + r.target)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.02 * target + 400


def test_one_line_runs_through_all_blocks_of_a_source(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 5)
    monkeypatch.setattr(mixing, "STRETCH_BLOCKS", 3)
    rows = [(i, "w " * (1 + i % 40), "abc"[min(2, i % 7)]) for i in range(900)]
    count, copies, rate = defaultdict(int), defaultdict(int), {}
    for r in mix_sources(documents(rows)).collect():
        count[r.source] += 1
        copies[r.source] += r.copies
        rate[r.source] = r.target / r.source_size
        assert r.copies in (int(rate[r.source]), int(rate[r.source]) + 1)
    assert all(abs(copies[s] - count[s] * rate[s]) < 1 for s in count)  # true only if no stretch is counted twice


def test_same_mix_for_any_partitioning(documents):
    rows = [(i % 50, f"w {i % 7} " * (i % 9), "s" if i % 3 else "t") for i in range(300)]
    mix = lambda d: sorted((r.doc_id, r.text_hash, r.copies) for r in mix_sources(d).collect())
    assert mix(documents(rows)) == mix(documents(rows[::-1]).repartition(7))


def test_documents_come_as_often_as_taken(documents):
    rows = [(i, "word " * (1 + i % 5), "ab"[i % 2]) for i in range(200)]
    docs = documents(rows, extra=True)
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    found = defaultdict(int)
    for r in out.collect():
        found[r.doc_id] += 1
    assert found == {i: n for i, n in copies.items() if n}
    assert mixed_documents(documents([])).count() == 0
    assert mix_sources(documents([(1, None, None), (None, "", None)])).count() == 2
