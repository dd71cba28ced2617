from itertools import combinations

from clickstrata.operators import visits
from clickstrata.operators.hits import section_hits
from conftest import line, log_frame


def at(host, clock, url):
    return f"{host}\t-\t{clock}\tGET\t{url}\t200\t10"


def test_visits_break_after_more_than_half_an_hour(spark):
    texts = [
        at("a", "2026-03-01 10:00:00", "/b/1"),
        at("a", "2026-03-01 10:00:00", "/a/1"),
        at("a", "2026-03-01 10:30:00", "/c/1"),  # exactly 30 minutes: the same visit
        at(" a ", "2026-03-01 11:00:01", "/z/1"),  # one second more: a new one
        at("a", "2026-03-01 11:00:01", "/y/1"),
        at("a", "-", "/lost"),
        at("b", "2026-02-28 23:59:59", "/b/1"),
        at("b", "2026-03-01 00:00:00", "/b/2"),
    ]
    hits = visits.timed_hits(log_frame(spark, texts))
    rows = visits.host_visits(hits).orderBy("host", "visit_no").collect()
    assert [(r.host, r.visit_no, r.hits, r.sections, r.entry_section, r.exit_section) for r in rows] == [
        ("a", 1, 3, 3, "/a", "/c"),
        ("a", 2, 2, 2, "/y", "/y"),
        ("b", 1, 2, 1, "/b", "/b"),
    ]
    assert (rows[0].ended_at - rows[0].started_at).total_seconds() == 1800
    assert visits.host_visits(hits.limit(0)).collect() == []


def test_section_pairs_equal_brute_force(spark):
    # Two made-up crawlers visit everything; h0 to h8 visit some of six sections.
    names = ["/A", "/a", "/b", "/c", "/d", "/e"]
    seen = {f"h{i}": {names[(i * j) % 6] for j in range(1, 4)} for i in range(9)} | {"x": set(names), "y": set(names)}
    texts = [line(h, s) for h, sections in seen.items() for s in sections for _ in range(2)]
    hits = section_hits(log_frame(spark, texts))
    for threshold in (0, 1, 2, 5, 20):
        expected = {}
        for a, b in combinations(names, 2):
            both = sum(a in s and b in s for s in seen.values())
            if both > threshold:
                expected[a, b] = (both, both / sum(a in s or b in s for s in seen.values()))
        found = visits.sections_visited_together(hits, threshold).collect()
        assert {(r.section_a, r.section_b): (r.hosts, r.overlap) for r in found} == expected
        assert len(found) == len(expected)


def test_recommended_sections_by_brute_force(spark):
    import random

    rng = random.Random(6)
    # Made-up visits of 40 hosts in three clusters; one host has seen everything, one is alone.
    cluster = {f"h{i}": 1 + i % 2 for i in range(40)} | {"alone": 3}
    names = [f"/s{i}" for i in range(9)]
    seen = {h: set(rng.sample(names, rng.randint(1, 6))) for h in cluster} | {"h0": set(names)}
    visited = spark.createDataFrame([(h, s) for h, own in seen.items() for s in own], "host string, section string")
    groups = spark.createDataFrame(list(cluster.items()), "host string, cluster_id int")
    expected = set()
    for host, own in seen.items():
        mates = [h for h in cluster if cluster[h] == cluster[host]]
        counts = {s: sum(s in seen[h] for h in mates) for s in set(names) - own}
        ranked = sorted((s for s in counts if counts[s]), key=lambda s: (-counts[s], s))[:3]
        expected |= {(host, i + 1, s, counts[s] / len(mates)) for i, s in enumerate(ranked)}
    assert {tuple(r) for r in visits.recommended_sections(visited, groups).collect()} == expected
