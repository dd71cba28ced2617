import pytest

from clickstrata import jobs
from clickstrata.operators.features import VocabularyTooLarge

from conftest import line, log_frame

SECTIONS = 10_050


def name(i):
    """A section of letters only, since section names end at the digit 0."""
    return "/" + "".join(chr(97 + i // 26**k % 26) for k in range(3))


@pytest.fixture(scope="module")
def wide_log(spark, tmp_path_factory):
    """A made-up log in which host h visits every eighth section, and host 0 the first one twice more."""
    folder = str(tmp_path_factory.mktemp("wide"))
    texts = [line(f"h{i % 8}", name(i)) for i in range(SECTIONS)] + [line("h0", name(0))] * 2
    frame = log_frame(spark, texts).selectExpr("*", "CAST(null AS timestamp) AS received_at")
    frame.write.parquet(f"{folder}/log_lines.parquet")
    return folder


def test_more_than_ten_thousand_sections(spark, wide_log):
    numbered = {r.section: r.section_id for r in jobs.section_vocabulary(spark, wide_log).collect()}
    assert numbered == {s: i for i, s in enumerate(sorted(map(name, range(SECTIONS))), 1)}
    vectors = {r.host: r for r in jobs.host_vectors(spark, wide_log).collect()}
    counts = list(vectors["h0"][1])
    assert len(counts) == SECTIONS and sum(counts) == len(range(0, SECTIONS, 8)) + 2
    assert counts[numbered[name(0)] - 1] == 3


def test_clusters_of_a_wide_log(spark, wide_log):
    report = jobs.analyze_log(spark, wide_log).collect()
    assert sum(r.hosts for r in report) == 8


def test_the_guard_still_refuses_it(spark, wide_log):
    with pytest.raises(VocabularyTooLarge):
        jobs.vocabulary_size_guard(spark, wide_log).count()
