import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) rows; all texts are made up for the tests."""

    def build(rows, extra=False):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        frame = spark.createDataFrame(full, DOCUMENTS)
        if extra:  # columns whose names the operators use themselves
            for name in ("text_hash", "fp", "kept", "size", "target", "label", "group", "score", "copies", "_id", "key", "_hash",
                         "_copy", "_copies", "repeat"):
                frame = frame.selectExpr("*", f"'x' AS {name}")
        return frame.repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long, non-ASCII and repeated texts."""
    long_text = " ".join(f"word{i % 977} of" for i in range(60_000))
    return [None, "", " \t\n", "a", "the cat", long_text, "élan über ñandú", "x" * 5000, "the cat", "\x00   ok"]
