"""Search against scoring every review in Python."""

import math
from collections import Counter

from marquee.plans import review_search as rs
from marquee.plans.reviews import current_reviews
from marquee.functions.text import words
from marquee.sources.tables import Tables
from pyspark.sql import functions as F
from tests.util import data_root


def test_answers_match_scoring_every_review(spark, tmp_path):
    current = current_reviews(Tables(spark, data_root("odd")))
    texts = {i: Counter(w) for i, w in current.where("content IS NOT NULL").select("review_id", words(F.col("content"))).collect()}
    n, mean = len(texts), sum(c.total() for c in texts.values()) / len(texts)
    common = [w for w, _ in sum(texts.values(), Counter()).most_common(40)]
    searches = [*rs.SEARCHES, " ".join(common[:3]), common[30].upper(), "nosuchwordatall", ""]
    rs.write_index(current, str(tmp_path / "index"))
    got = rs.search(spark, str(tmp_path / "index"), searches).collect()
    expected = []
    for search in searches:
        scores = Counter()
        for word in set(search.lower().split()):
            holding = [i for i, c in texts.items() if c[word]]
            for i in holding:
                f, k = texts[i][word], texts[i].total()
                scores[i] += math.log(1 + (n - len(holding) + 0.5) / (len(holding) + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * k / mean)
        best = sorted((-round(s, 9), i) for i, s in scores.items())[:20]
        expected += [(search, p, i, -s) for p, (s, i) in enumerate(best, 1)]
    assert sorted((r.search, r.position, r.review_id, round(r.score, 9)) for r in got) == sorted(expected)
    turned = rs.search(spark, str(tmp_path / "index"), ["LAGGY refundo"]).collect()
    assert [r.review_id for r in turned] == [r.review_id for r in got if r.search == "refundo laggy"]


def test_words_are_shuffled_and_sorted_once(spark):
    texts = spark.createDataFrame([("a", ["so", "so", "good"])], "review_id string, words array<string>")
    plan = rs.in_order(texts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_index_of_repeated_empty_and_missing_texts(spark, tmp_path):
    # made-up reviews: one twice, one id with two texts, one without words, one without text, one without id
    rows = [("a", "so so good"), ("a", "so so good"), ("b", "good"), ("b", "Not good"), ("c", "?!"), ("d", None), (None, "good")]
    rs.write_index(spark.createDataFrame(rows, "review_id string, content string"), str(tmp_path / "index"))
    rs.write_index(spark.createDataFrame([], "review_id string, content string"), str(tmp_path / "empty"))
    read = lambda table: {tuple(r) for r in spark.read.parquet(str(tmp_path / table)).collect()}
    assert read("index/totals") == {(6, 10)} and read("empty/totals") == {(0, 0)}
    assert read("index/postings") == {
        ("so", "a", 4, 3), ("good", "a", 2, 3), ("good", "b", 1, 1), ("good", "b", 1, 2), ("not", "b", 1, 2), ("good", None, 1, 1)}
