import pytest

from marquee.plans import reviews
from marquee.sources.tables import Tables
from tests.util import assert_same_rows, data_root, duck_rows

CASES = [
    ("dedupe_reviews", reviews.DEDUPE_REVIEWS_SQL),
    ("daily_review_stats", reviews.DAILY_REVIEW_STATS_SQL),
    ("review_reply_latency", reviews.REVIEW_REPLY_LATENCY_SQL),
    ("reviews_missing_report", reviews.REVIEWS_MISSING_REPORT_SQL),
    ("duplicate_review_texts", reviews.DUPLICATE_REVIEW_TEXTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, name, sql, scale):
    root = data_root(scale)
    df = getattr(reviews, name + "_job")(spark, root)
    assert_same_rows(df, sql, root)


def test_dedupe_has_one_row_per_review(spark):
    df = reviews.dedupe_reviews_job(spark, data_root("odd"))
    assert df.count() == df.select("review_id").distinct().count()


def test_dedupe_keeps_the_latest_row_with_nulls_and_repeats(spark, tmp_path):
    rows = [  # made up for this test; the user names tell which row stays
        ("a", "old", "x", 9, "2024-01-01"), ("a", "kept", None, None, "2024-01-02"),
        ("b", "no time", "x", 9, "soon"), ("b", "kept", "x", 0, "2024-01-01"),
        ("c", "no thumbs", "z", None, None), ("c", "kept", "a", 0, None),
        ("d", "no text", None, 1, None), ("d", "kept", "", 1, None),
        ("e", "first", "x", 1, None), ("e", "kept", "x", 1, None),
        (None, "kept", None, None, None), ("f", "kept", "x", 1, None), ("f", "kept", "x", 1, None),
    ]
    table = str(tmp_path / "app_review.parquet")
    spark.createDataFrame(rows, "review_id string, user_name string, content string, thumbs_up_count int, at string").coalesce(1).write.parquet(table)
    got = reviews.current_reviews(Tables(spark, str(tmp_path))).select("review_id", "user_name").collect()
    assert sorted(map(tuple, got), key=str) == sorted({(r[0], "kept") for r in rows}, key=str)


def test_word_frequency_against_python(spark):
    import collections

    import regex

    root = data_root("sf0.01")
    got = reviews.review_word_frequency_job(spark, root).collect()
    cur = reviews.dedupe_reviews_job(spark, root).select("score", "content").collect()
    counts = collections.defaultdict(collections.Counter)
    for score, content in cur:
        if score is None or content is None:
            continue
        counts[score].update(regex.findall(r"[\p{L}\p{M}\p{N}]+", content.lower()))
    expected = set()
    for score, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        expected |= {(score, w, n, i + 1) for i, (w, n) in enumerate(ranked)}
    assert {tuple(r) for r in got} == expected


def test_time_forms(spark):
    from pyspark.sql import functions as F

    from marquee.functions.time import parse_text_time

    rows = [("2021-03-04 05:06:07",), ("2021-03-04T05:06:07Z",), ("2021-03-04",), ("2021-02-30",),
            ("2021-3-4",), ("varies",), (None,), ("2021-03-04 05:06:07Z",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_text_time(F.col("s"))).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2021-03-04T05:06:07", "2021-03-04T05:06:07", "2021-03-04T00:00:00", None, None, None, None, None,
    ]


def test_scrub_rule(spark):
    from pyspark.sql import functions as F

    from marquee.functions.text import scrub

    rows = [("café #1!",), ("a_b\\c-d",), ('"hi":)',), ("ok❤️",), ("tab\there\n",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(scrub(F.col("s"))).collect()]
    assert got == ["café 1!", "a_b\\c-d", "hi", "ok", "tab\there\n"]
    twice = [r[0] for r in df.select(scrub(scrub(F.col("s")))).collect()]
    assert twice == got


def test_partitioned_export_replaces_only_touched_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    root = data_root("odd")
    current = reviews.dedupe_reviews_job(spark, root)
    target = str(tmp_path / "by_day")
    reviews.export_partitioned_reviews(current, target)
    back = reviews.read_partitioned_reviews(spark, target)
    expected = current.withColumn("day", F.to_date(reviews.review_time()))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    one_app = current.select("app_id").where("app_id IS NOT NULL").first()[0]
    subset = current.where(F.col("app_id") == one_app)
    reviews.export_partitioned_reviews(subset, target)
    again = reviews.read_partitioned_reviews(spark, target)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
