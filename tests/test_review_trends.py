import unicodedata

import pytest
import regex

from marquee.plans import review_trends
from marquee.plans.reviews import dedupe_reviews_job
from tests.util import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_trend_matches_duckdb_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(review_trends.review_score_trend_job(spark, root), review_trends.REVIEW_SCORE_TREND_SQL, root)


def test_scripts_of_texts(spark):
    texts = {"Great app!": "Latin", "да app": "Latin", "привет app": "Cyrillic", "你好": "Han", "你a": "Han", "": None, "🙂 42": None,
             None: None, "ひらがなカ": "Hiragana", "ªºª µ": "Latin", "߀ߊߋ": "Nko", "ꡀꡁ": "Phags_Pa"}
    texts["это app"] = "Cyrillic"  # three letters each: the first name wins
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select("text", review_trends.script_of(df.text, review_trends.unicode_scripts(spark)).alias("s")).collect()
    assert {r.text: r.s for r in got} == texts


def test_every_review_is_counted_once(spark):
    root = data_root("sf0.01")
    mix = review_trends.review_language_mix_job(spark, root).collect()
    texts = [r.content for r in dedupe_reviews_job(spark, root).select("content").collect()]
    assert sum(r.reviews for r in mix) == len(texts)
    plain = lambda t: not any(unicodedata.category(c)[0] == "L" and not regex.match(r"[\p{Common}\p{Inherited}]", c) for c in t or "")
    assert sum(r.reviews for r in mix if r.script is None) == sum(map(plain, texts))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_drops_match_duckdb_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(review_trends.review_score_drops_job(spark, root), review_trends.REVIEW_SCORE_DROPS_SQL, root)
