"""Captures judged by dated lists, against a plain scan of all entries."""

import random
from datetime import datetime, timedelta

from marquee.llm.url_filters import judge_captures

START = datetime(2024, 1, 1)


def plain(url, at, entries):
    if url is None or at is None or "://" not in url:
        return False, None
    host, _, path = url.split("://")[1].split("?")[0].partition("/")
    host, steps = host.lower(), [s for s in path.lower().split("/") if s]
    names = host.split(".")
    patterns = [".".join(names[-n:]) for n in range(1, len(names) + 1)] + [f"{host}/" + "/".join(steps[:n]) for n in range(1, len(steps) + 1)]
    strength = {"block": 2, "allow": 1, "drop": 0}
    for pattern in reversed(patterns):
        past = [(t, strength[s]) for p, t, s in entries if p == pattern and t <= at]
        if past and max(past)[1]:
            return max(past)[1] == 2, pattern
    return False, None


def test_equals_a_scan_of_the_lists(spark):
    rng = random.Random(8)
    hosts = ["a.com", "www.a.com", "b.org", "x.y.b.org"]
    day = lambda: START + timedelta(days=rng.randrange(60))
    entries = [(rng.choice([*hosts, "com", "a.com/p", "www.a.com/p/q", "b.org/z"]), day(), rng.choice(["block", "allow", "drop"])) for _ in range(80)]
    rows = [(i, f"http://{rng.choice(hosts)}/{rng.choice(['', 'p', 'P/q/r?x=/z', 'z/', 'pq'])}", day(), "old") for i in range(300)]
    rows += [(900, None, START, "old"), (901, "http://a.com/", None, "old"), (902, "no url", START, "old"), rows[0]]
    lists = spark.createDataFrame([*entries, (None, START, "block")], "pattern string, listed_at timestamp, status string")
    got = judge_captures(spark.createDataFrame(rows, "id long, url string, fetched_at timestamp, pattern string"), lists).collect()
    expected = sorted((i, *plain(url, at, entries)) for i, url, at, _ in rows)
    assert sorted((r.id, r.blocked, r.pattern) for r in got) == expected
    assert any(r.blocked for r in got)
    empty = judge_captures(spark.createDataFrame(rows[:3], "id long, url string, fetched_at timestamp, pattern string"), lists.limit(0)).collect()
    assert [r.blocked for r in empty] == [False] * 3
