"""Streaming jobs fed in several micro-batches, with a restart between feeds."""

import os
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marquee.plans.reviews import dedupe_reviews, review_time
from marquee.streaming import feeds
from marquee.sources.generations import latest_generation
from marquee.sources.tables import Tables
from tests.util import assert_same_rows, data_root, norm_rows


def _feed_in_two_runs(spark, tmp_path, table, run):
    full = Tables(spark, data_root("odd"))[table]
    src = str(tmp_path / "src")
    full.repartition(4).write.parquet(src)
    files = sorted(p.name for p in (tmp_path / "src").iterdir() if p.name.endswith(".parquet"))
    feed = tmp_path / "feed"
    feed.mkdir()
    for name in files[:2]:
        (feed / name).write_bytes((tmp_path / "src" / name).read_bytes())
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    run(str(feed), target, checkpoint, full.schema)
    run(str(feed), target, checkpoint, full.schema)  # idle run
    for name in files[2:]:  # more data arrives; the query restarts from its checkpoint
        (feed / name).write_bytes((tmp_path / "src" / name).read_bytes())
    run(str(feed), target, checkpoint, full.schema)
    return full, target


def test_review_counts_stream(spark, tmp_path):
    def run(feed, target, cp, schema):
        feeds.review_counts_stream(spark, feed, target, cp, schema, files_per_batch=1)

    full, target = _feed_in_two_runs(spark, tmp_path, "app_review", run)
    got = norm_rows(feeds.review_counts(spark, target).collect())
    expected = norm_rows(full.groupBy("app_id", "score").count().collect())
    assert got == expected


def test_target_has_one_row_per_key_and_few_generations(spark, tmp_path):
    def run(feed, target, cp, schema):
        feeds.review_counts_stream(spark, feed, target, cp, schema, files_per_batch=1)

    _, target = _feed_in_two_runs(spark, tmp_path, "app_review", run)
    _, current = latest_generation(spark, target)
    stored = spark.read.parquet(current)
    assert stored.count() == stored.select("app_id", "score").distinct().count()
    assert len(list((tmp_path / "out").glob("generation-*"))) <= 4  # two runs, two each


def test_repeated_batch_changes_nothing(spark, tmp_path):
    target = str(tmp_path / "out")
    merge = feeds.latest_per_key(["k"], ["n"])
    first, second = (spark.createDataFrame(rows, "k string, n int") for rows in ([("a", 5), ("b", 1)], [("a", 4), (None, 2)]))
    feeds.merge_into(target, merge)(first, 0)
    for _ in range(2):  # the second time stands for a restart before the batch was recorded
        feeds.merge_into(target, merge)(second, 1)
    got = feeds.current_table(spark, target, "k string, n int").collect()
    assert {tuple(r) for r in got} == {("a", 4), ("b", 1), (None, 2)} and len(got) == 3


def test_empty_feed_gives_empty_tables(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    t = Tables(spark, data_root("odd"))
    jobs = [
        (feeds.review_counts_stream, feeds.review_counts, t.app_review.schema),
        (feeds.review_latest_stream, feeds.latest_reviews, t.app_review.schema),
        (feeds.payment_daily_revenue_stream, feeds.daily_revenue, t.payment.schema),
    ]
    for i, (run, read, schema) in enumerate(jobs):
        target = str(tmp_path / f"out{i}")
        run(spark, str(feed), target, str(tmp_path / f"cp{i}"), schema)
        assert read(spark, target).isEmpty()


def test_payment_daily_revenue_stream(spark, tmp_path):
    def run(feed, target, cp, schema):
        feeds.payment_daily_revenue_stream(spark, feed, target, cp, schema, files_per_batch=1)

    full, target = _feed_in_two_runs(spark, tmp_path, "payment", run)
    got = norm_rows(feeds.daily_revenue(spark, target).collect())
    expected = norm_rows(
        full.groupBy(F.to_date("payment_date")).agg(F.sum("amount"), F.count(F.lit(1))).collect()
    )
    assert got == expected


def test_files_of_any_age_are_read_once(spark, tmp_path):
    payments = Tables(spark, data_root("odd")).payment
    payments.repartition(2).write.parquet(str(tmp_path / "src"))
    first, second = sorted((tmp_path / "src").glob("*.parquet"))
    feed = tmp_path / "feed"
    feed.mkdir()
    target, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for source, age in ((first, 0), (second, 365)):
        (feed / source.name).write_bytes(source.read_bytes())
        os.utime(feed / source.name, (time.time() - age * 86400,) * 2)
        feeds.payment_daily_revenue_stream(spark, str(feed), target, cp, payments.schema)
    assert feeds.daily_revenue(spark, target).agg(F.sum("payments")).first()[0] == payments.count()


def test_review_latest_stream_equals_batch_dedupe(spark, tmp_path):
    def run(feed, target, cp, schema):
        feeds.review_latest_stream(spark, feed, target, cp, schema, files_per_batch=1)

    full, target = _feed_in_two_runs(spark, tmp_path, "app_review", run)
    got = feeds.latest_reviews(spark, target)
    assert got.count() == full.select("review_id").distinct().count()
    # Same rule as the batch job; rows equal in time, thumbs up and content but
    # different elsewhere may resolve differently by input order, so compare those keys.
    key_cols = ["review_id", "at", "thumbs_up_count", "content"]
    batch = dedupe_reviews(full, F.lit(0))
    assert norm_rows(got.select(*key_cols).collect()) == norm_rows(batch.select(*key_cols).collect())


def test_hourly_counts_and_late_reviews_add_up_for_any_batches(spark, tmp_path):
    full = Tables(spark, data_root("odd")).app_review
    times = full.select("app_id", review_time().alias("at")).where("at is not null")
    per_hour = {(r[0], r[1]): r[2] for r in times.groupBy("app_id", F.date_trunc("hour", "at").cast("timestamp_ntz")).count().collect()}
    late = []
    for parts in (1, 4):
        feed, target = str(tmp_path / f"feed{parts}"), str(tmp_path / f"out{parts}")
        full.repartition(parts).write.parquet(feed)
        for _ in range(2):  # the second run finds nothing new
            feeds.hourly_review_windows_stream(spark, feed, target, str(tmp_path / f"cp{parts}"), full.schema, files_per_batch=1)
        rows = feeds.hourly_reviews(spark, target).collect()
        got = {(r.app_id, r.window_start): r.reviews for r in rows}
        assert len(got) == len(rows) and all(r.window_end - r.window_start == timedelta(hours=1) for r in rows)
        missed = feeds.late_reviews(spark, target).collect()
        for r in missed:
            hour = (r.app_id, r.event_time.replace(minute=0, second=0, microsecond=0))
            got[hour] = got.get(hour, 0) + 1
        assert got == per_hour
        late.append(len(missed))
    assert late[0] == 0 < late[1]


def test_hourly_job_matches_duckdb_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(feeds.hourly_review_windows_stream_job(spark, root), feeds.HOURLY_REVIEWS_SQL, root)


def test_repeated_batch_of_hourly_counts_replaces_its_part(spark, tmp_path):
    rows = [("a", datetime(2024, 1, 1), 2, datetime(2024, 1, 1), 0, attempt) for attempt in (1, 2)]
    parts = "app_id string, window_start timestamp_ntz, reviews bigint, newest timestamp_ntz, batch bigint, attempt bigint"
    spark.createDataFrame(rows, parts).write.parquet(str(tmp_path / "out/counts"))
    assert [r.reviews for r in feeds.hourly_reviews(spark, str(tmp_path / "out")).collect()] == [2]
