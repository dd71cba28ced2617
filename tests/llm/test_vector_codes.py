import hashlib
import random

import numpy as np
import pytest

from clickstrata.llm.vector_codes import exact_products, vector_codes

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string, error string, of string"


def plain_codes(rows, parts, entries, rounds, scale):
    """The same codes with Python's unbounded integers."""
    whole = {i: [int(np.floor(scale * x)) for x in v] for i, v, _ in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[near(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    found = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return found, hashlib.sha256(numbers.encode()).hexdigest()


@pytest.mark.parametrize("size", [1.0, 100_000.0])
def test_codes_equal_plain_integers(spark, size):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, size / 8) for _ in range(16)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [(300 + i, rows[i][1], 3) for i in range(40)] + [(900, [0.0] * 16, 3)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [float("inf")] * 16, 1), (-4, [1.0], 1)]
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows + odd], SCHEMA).repartition(4)
    got = {r.vec_id: r for r in vector_codes(table).collect()}
    found, digest = plain_codes(rows, 8, 16, 6, 4096)
    assert got.keys() == found.keys()
    errors = {i: sum(d for d, _ in parts) for i, parts in found.items()}
    for i, _, label in rows:
        assert got[i].code == "".join(f"{e:02x}" for _, e in found[i])
        assert got[i].error == errors[i]
        assert got[i].label_error == sum(errors[j] for j, _, other in rows if other == label)
        assert got[i].codebooks_sha256 == digest


def test_products_are_exact_beyond_float_precision():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-(2**29), 2**29, (50, 8)), rng.integers(-(2**29), 2**29, (16, 8))
    assert (exact_products(a, b) == a @ b.T).all()


def test_few_rows_and_none(spark):
    rows = [(None, [0.5] * 8, None), (2, [0.25] * 8, 1), (2, [0.25] * 8, 1)]
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in vector_codes(table).collect()) == [
        (0, "02" * 8, 0), (2, "00" * 8, 0), (2, "00" * 8, 0)
    ]
    assert vector_codes(table.limit(0)).count() == 0
    with pytest.raises(Exception, match="too large"):
        vector_codes(spark.createDataFrame([(1, [1e300] * 8, 1, "x", "x", "x")], SCHEMA)).count()
