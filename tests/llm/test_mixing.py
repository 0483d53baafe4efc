"""The mix against plain water filling and apportionment."""

import random

import pytest

from marquee.llm.mixing import highest_quotients, mix, mixed_documents


def plain_targets(sizes, most=3):
    """Share by weight, cap, reshare the excess, until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        weights = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / weights for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_and_taken_words(spark):
    rng, rows = random.Random(3), []
    for source, n in [("a", 300), ("b", 5), ("c", 40), ("Z", 40), (None, 60), ("ä", 1)]:
        rows += [(len(rows) + i, source, " ".join(["w"] * rng.choice([0, 1, 30, 200])) or None, 0, "x") for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long, size string")
    got = mix(docs, shard_rows=100).collect()
    sizes = {}
    for _, source, text, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target, source_of = plain_targets(sizes), {r[0]: r[1] for r in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
    assert len(got) == len(rows)
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], rel=0.03, abs=10)
    assert sorted(map(tuple, mix(docs.repartition(5), shard_rows=100).collect())) == sorted(map(tuple, got))

    words = {}
    for r in mixed_documents(docs, shard_rows=100).collect():
        assert r.n_chars == len(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.doc_id: r.taken for r in got if r.taken}


def test_highest_quotients_win(spark):
    rng = random.Random(5)
    shards = {s: ([rng.choice([0.0, 1.0, 3.0, 90.0, 1000.0]) + rng.random() for _ in range(rng.randint(1, 9))], rng.randint(0, 60)) for s in range(40)}
    rows = [(s, i, w, n) for s, (weights, n) in shards.items() for i, w in enumerate(weights)]
    got = {(r.shard, r.number): r.won for r in highest_quotients(spark.createDataFrame(rows, "shard long, number int, weight double, blocks long")).collect()}
    for s, (weights, n) in shards.items():
        won = [0] * len(weights)
        for _ in range(n):
            best = max(range(len(weights)), key=lambda i: weights[i] / (2 * won[i] + 1))
            won[best] += 1
        assert [got[s, i] for i in range(len(weights))] == won


def test_tables_without_words(spark):
    schema = "doc_id long, source string, text string"
    assert mix(spark.createDataFrame([], schema)).count() == 0
    assert [r.taken for r in mix(spark.createDataFrame([(1, None, None), (1, "a", "")], schema)).collect()] == [0, 0]


def test_rare_source_gets_its_share_in_many_shards(spark):
    rows = [(i, "b" if i % 50 else "a", "w " * (300 if i % 50 else 8)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    rare = [r for r in mix(docs, shard_rows=50).collect() if r.doc_id % 50 == 0]
    assert sum(r.taken for r in rare) == pytest.approx(rare[0].target, rel=0.05)
