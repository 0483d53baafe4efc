"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from marquee.llm import ranked_search as rs

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    docs = [(i, split(t)) for i, t in docs if split(t)]
    n, total = len(docs), sum(len(w) for _, w in docs)
    holding = Counter(w for _, words in docs for w in set(words))
    out = []
    for item, text in set(queries):
        scores = []
        for i, words in docs:
            m = 25 + 75 * len(words) * n // total
            score = 0
            for w in split(text):
                df, tf = holding[w], words.count(w)
                if tf:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("postings, width", [(1 << 20, 48), (40, 1)])
def test_same_as_scoring_everything(spark, monkeypatch, postings, width):
    monkeypatch.setattr(rs, "_BLOCK_POSTINGS", postings)
    monkeypatch.setattr(rs, "_WIDTH", width)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "東京", "Ab", "ab"]
    text = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(rng.randrange(1, 40))) for i in range(300)]
    docs += [(300 + i, "W7-w9, w11!") for i in range(30)]  # ties
    docs += [(400, None), (401, ""), (402, "... --"), (None, "w3 w50"), (403, "w1 " * 3000)]
    queries = [(i, text(12)) for i in range(15)] + [(90, "w7 w9 w7"), (91, None), (92, ""), (93, "unknown"), (94, "w2"), (94, "w2")]
    got = rs.ranked_search(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), spark.createDataFrame(queries, "item_id bigint, text string"), k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, queries, 5)


def test_rounds_of_queries_give_the_same(spark):
    docs = spark.createDataFrame([(f"d{i}", f"a{i % 7} b{i % 5} c") for i in range(50)], "name string, body string")
    queries = spark.createDataFrame([(f"q{i}", f"a{i} b{i}") for i in range(6)], "q string, words string")
    names = dict(id_col="name", text_col="body", query_id_col="q", query_text_col="words")
    one, many = (rs.ranked_search(docs, queries, most_query_bytes=n, **names) for n in (1 << 20, 40))
    assert sorted(one.collect()) == sorted(many.collect()) and one.select("q").distinct().count() == 6


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert rs.ranked_search(docs, queries).isEmpty()
    assert rs.ranked_search(spark.createDataFrame([(1, "a", 2)], "doc_id bigint, text string, query int"), queries.limit(0)).isEmpty()


def test_long_text_is_read_in_pieces():
    text = (b"Ab, 1 " * 400_000)
    parts = list(rs.words(text))
    assert len(parts) > 1 and sum(map(len, parts)) == 800_000 and set(parts[1]) == {b"ab", b"1"}
