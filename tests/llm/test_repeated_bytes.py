"""Removed bytes against a brute-force count of all strings of the length."""

import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm import repeated_bytes
from marquee.llm.repeated_bytes import remove_repeated_bytes
from marquee.llm.suffixes import HashedBytes, sort_suffixes

LENGTH = 60


def brute_force(texts):
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - LENGTH + 1):
            if count[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        out.append((len(t), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_texts(rng):
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    some = lambda n: " ".join(word() for _ in range(n))
    passages = [some(rng.randint(10, 60)) for _ in range(5)]
    texts = [None, "", "short", "a" * 300, "ab" * 100, "x" * LENGTH, "x" * (LENGTH - 1)]
    for _ in range(60):
        text = " ".join(rng.choice([some(8), rng.choice(passages)]) for _ in range(rng.randint(1, 6)))
        texts.append(text)
        if rng.random() < 0.5:
            k = rng.randrange(len(text))
            texts.append(text[:k] + rng.choice(["", "#", "##"]) + text[k + 1:])
    return texts + [texts[9], texts[9]]


@pytest.mark.parametrize("crowd", [1000, 1])
def test_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "_CROWD", crowd)
    texts = made_texts(random.Random(crowd))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] , "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeated_bytes(docs, length=LENGTH).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "y" * 30 + "z" * 40), (1, "y" * 30 + "z" * 40), (None, None)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeated_bytes(docs, length=LENGTH).collect()) == [0, 0, 0]
    assert remove_repeated_bytes(docs.limit(0), length=LENGTH).count() == 0


def test_suffixes_sort_like_strings():
    rng = random.Random(2)
    data = bytes(rng.choice(b"ab") for _ in range(3000))
    starts, group = np.arange(0, 2900), np.array([rng.randrange(5) for _ in range(2900)])
    got, groups = sort_suffixes(HashedBytes(data), starts, group, 50)
    expected = sorted(zip(group.tolist(), starts.tolist()), key=lambda x: (x[0], data[x[1]:x[1] + 50], x[1]))
    assert list(zip(groups.tolist(), got.tolist())) == expected


def test_common_line_before_different_texts_gives_small_groups(spark, monkeypatch):
    rng, seen, compared = random.Random(7), [], repeated_bytes._compared
    monkeypatch.setattr(repeated_bytes, "_CROWD", 50)
    monkeypatch.setattr(repeated_bytes, "_compared", lambda slices, length: seen.append(slices) or compared(slices, length))
    line = "".join(rng.choice("abcdefgh") for _ in range(LENGTH - 10))
    texts = [line + "".join(rng.choice("abcdefgh") for _ in range(80)) for _ in range(400)]
    texts += [texts[0][:-9] + "#", "?" + texts[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeated_bytes(docs, length=LENGTH).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
    groups = seen[0].groupBy([c for c in ("key", "part", "around") if c in seen[0].columns]).count()
    assert max(r["count"] for r in groups.collect()) < 100
