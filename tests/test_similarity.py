"""Near-duplicate pairs against an exhaustive Python comparison of all pairs."""

import itertools

import regex

from marquee.plans import similarity
from marquee.plans.catalogue import current_apps
from marquee.plans.reviews import current_reviews
from marquee.sources.tables import Tables
from tests.util import data_root

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def _shingles(text, n):
    w = WORD.findall(text.lower())
    return {" ".join(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else None


def _exact_pairs(rows, n):
    sets = {i: _shingles(t, n) for i, t in rows if t is not None}
    sets = {i: s for i, s in sets.items() if s}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            out[(a, b)] = j
    return out


def _check(got, exact):
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert pair in exact and abs(exact[pair] - j) < 1e-12, pair
    high = [p for p, j in exact.items() if j >= 0.9]
    low = [p for p, j in exact.items() if j < 0.9]
    assert sum(p in got for p in high) >= 0.95 * len(high)
    assert sum(p in got for p in low) >= 0.80 * len(low)


def test_review_near_duplicates(spark):
    cur = current_reviews(Tables(spark, data_root("sf0.01")))
    got = {(a, b): j for a, b, j in similarity.review_near_duplicates(cur).collect()}
    exact = _exact_pairs(cur.select("review_id", "content").collect(), 3)
    assert exact
    _check(got, exact)


def test_app_description_near_duplicates(spark):
    cur = current_apps(Tables(spark, data_root("odd")))
    got = {(a, b): j for a, b, j in similarity.app_description_near_duplicates(cur).collect()}
    exact = _exact_pairs(cur.select("_ID", "Description").collect(), 5)
    assert exact
    _check(got, exact)
