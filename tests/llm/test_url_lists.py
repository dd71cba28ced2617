import random
from datetime import datetime, timedelta

from clickstrata.llm.url_lists import judged_captures

DAY = datetime(2025, 1, 1)
CAPTURES = "page_id bigint, url string, fetched_at timestamp"
CHANGES = "list_name string, entry string, changed_at timestamp, action string"


def test_each_capture_sees_the_list_of_its_day(spark):
    rng = random.Random(6)  # hosts and lists are made up for the test
    hosts = ["a.example", "x.a.example", "y.x.a.example", "b.example", "aa.example"]
    captures = [(i, f"HTTPS://u@{rng.choice(hosts)}:80/p{rng.randint(0, 2)}/?q#f", DAY + timedelta(rng.randint(0, 40))) for i in range(300)]
    entries = hosts + ["example", "b.example/p1", "A.example/p2/"]
    changes = [(rng.choice("LM"), rng.choice(entries), DAY + timedelta(rng.randint(0, 40)), rng.choice(["add", "remove"])) for _ in range(60)]
    changes += changes[:5] + [("L", None, DAY, "add"), ("L", "b.example", None, "add"), ("M", "b.example", DAY, "rename")]
    odd = [(900, None, DAY), (901, "not a url", DAY), (902, "//b.example", None), (1, captures[1][1], captures[1][2])]
    captures = spark.createDataFrame(captures + odd, CAPTURES).selectExpr("*", "'x' AS host", "'x' AS entry")
    rows = judged_captures(captures, spark.createDataFrame(changes, CHANGES)).collect()
    assert len(rows) == 304
    for row in rows:
        expected = set()
        if row.page_id < 900:
            host = row.url.split("@")[1].split(":")[0]
            page = host + "/" + row.url.split("/")[3]
            for name in "LM":
                for entry in {(e or "").lower() for _, e, _, _ in changes}:
                    past = [(t, a != "add") for n, e, t, a in changes if n == name and e and e.lower() == entry and t and a in ("add", "remove") and t <= row.fetched_at]
                    covers = host == entry or host.endswith("." + entry) or page == entry.rstrip("/")
                    if entry and covers and past and not max(past)[1]:
                        expected.add((name, entry))
        assert row.blocked == bool(expected) and row.lists == sorted({n for n, _ in expected})
        if expected:
            assert len(row.entry) == max(len(e) for _, e in expected)


def test_empty_tables(spark):
    none, no_list = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], CHANGES)
    assert judged_captures(none, no_list).count() == 0
    one = spark.createDataFrame([(1, "http://a.example/", DAY)], CAPTURES)
    assert [(r.blocked, r.lists) for r in judged_captures(one, no_list).collect()] == [(False, [])]
