"""The tagger against brute force, and on documents that the test makes up."""

import itertools
import random

import numpy as np
import pytest

from marquee.llm.toxicity import chain, tag, train, without_toxic


def test_probabilities_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2])
    scores, moves = rng.normal(size=lengths.sum()), rng.normal(size=(2, 2))
    begins = np.cumsum(lengths) - lengths
    marginal, moved = chain(scores, begins, lengths, moves)
    wanted, counted = np.zeros(len(scores)), np.zeros((2, 2))
    for begin, n in zip(begins, lengths):
        paths = list(itertools.product((0, 1), repeat=int(n)))
        weight = np.array([np.exp(sum(s * scores[begin + i] for i, s in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, w in zip(paths, weight / weight.sum()):
            wanted[begin:begin + n] += w * np.array(path)
            for a, b in zip(path, path[1:]):
                counted[a, b] += w
    assert marginal == pytest.approx(wanted) and moved == pytest.approx(counted)


def made_text(rng, toxic):
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(5, 150))]
    if toxic:  # "grolk" and "blarf..." stand for insults here
        for _ in range(rng.randint(2, 5)):
            words.insert(rng.randrange(len(words)), rng.choice(["Grolk!", "grolk", f"blarf{rng.randrange(50)}"]))
    return " ".join(words)


def test_finds_toxic_documents_and_words(spark):
    rng = random.Random(2)
    labels = [int(rng.random() < 0.15) for _ in range(900)]
    texts = [made_text(rng, x) for x in labels]
    tagger = train(texts[:600], labels[:600])
    rows = [(i, texts[i], "x") for i in range(600, 900)] + [(1000, None, "x"), (1001, "", "x"), (1002, " ", "x"), (600, texts[600], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = tag(docs, tagger).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= 0.3) == (r.doc_id < 900 and labels[r.doc_id] == 1) for r in found]
    assert sum(right) >= 0.98 * len(right)
    text = {i: t for i, t, _ in rows}
    marked = [text[r.doc_id][s.start:s.end].lower() for r in found for s in r.spans]
    assert marked and sum(w.startswith(("grolk", "blarf")) for w in marked) >= 0.95 * len(marked)
    kept = without_toxic(docs, tagger).collect()
    assert sorted(r.doc_id for r in kept) == sorted(r.doc_id for r in found if r.score < 0.3)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert len({r.score for r in tag(docs, train([], [])).collect()}) == 1
    assert tag(docs.limit(0), train(["a"], [1])).count() == 0
