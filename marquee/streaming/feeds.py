"""Streaming jobs over the review and payment feeds.

Every job reads its feed with Structured Streaming and keeps its progress in a checkpoint.
Each micro-batch is merged into a target table with one row per key, which is written as a
new generation and replaces the old one only when complete. A batch that is re-run after a
failure merges the same entries again and changes nothing, so restarting a query with the
same checkpoint neither loses nor double-counts rows. As a merge rewrites the target, feeds
with a large target should come in few, large batches.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.reviews import NUMERIC_REVIEW_COLUMNS, REVIEW_COLUMNS, TIME_SQL, review_time
from marquee.sources.generations import latest_generation, remove_generation, write_generation

BATCH = "_batch_id"

#: Spark's file source passes over files that are older than the newest one by more than this, a
#: week by default. Feeds deliver old files too, so each is read once whatever its age; a stream
#: then remembers the names of all files it has read.
ANY_AGE = {"maxFileAge": "36500d"}


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a
    glob that matches only that file (the source requires a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def merge_into(target: str, merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A sink that merges each micro-batch into the table ``target``.

    ``merge`` reduces the table's rows and the new ones, told apart by their batch number, to
    one row per key. Of the generations that a run writes, the last two stay, so that a reader
    of the one before can finish.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        _, current = latest_generation(spark, target)
        if current:
            rows = spark.read.parquet(current).unionByName(rows)
        written.append(write_generation(merge(rows), target))
        if len(written) > 2:
            remove_generation(spark, written.pop(0))

    return write


def current_table(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows of a merged table; none if no batch has come yet."""
    _, current = latest_generation(spark, target)
    return spark.read.schema(schema).parquet(current) if current else spark.createDataFrame([], schema)


def run_to_end(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
               mode: str = "update") -> None:
    """Processes everything available in the feed, then stops."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps the entry of the highest batch for every key."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("m")).select(*keys, "m.*")

    return merge


# ---------------------------------------------------------------------------
# running review counts


def review_counts_stream(spark: SparkSession, feed: str, target: str, checkpoint: str,
                         schema: T.StructType, files_per_batch: int | None = None) -> None:
    """Counts reviews per (app_id, score) over the feed; null scores form their own group."""
    counts = read_feed(spark, feed, schema, files_per_batch).groupBy("app_id", "score").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    run_to_end(counts, checkpoint, merge_into(target, latest_per_key(["app_id", "score"], ["reviews"])))


def review_counts(spark: SparkSession, target: str) -> DataFrame:
    return current_table(spark, target, "app_id string, score int, reviews bigint")


# ---------------------------------------------------------------------------
# daily revenue from payments


def payment_daily_revenue_stream(spark: SparkSession, feed: str, target: str, checkpoint: str,
                                 schema: T.StructType, files_per_batch: int | None = None) -> None:
    """Daily revenue and payment count; a late payment updates its own day, none is dropped."""
    daily = read_feed(spark, feed, schema, files_per_batch).groupBy(
        F.to_date("payment_date").alias("day")
    ).agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    run_to_end(daily, checkpoint, merge_into(target, latest_per_key(["day"], ["revenue", "payments"])))


def daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    return current_table(spark, target, "day date, revenue decimal(15,2), payments bigint")


# ---------------------------------------------------------------------------
# current row of every review


#: What decides between two rows of a review, the greater one staying; later input wins ties.
_RANK = ["_time", "thumbs_up_count", "content", BATCH, "_file", "_row"]


def _current_reviews(rows: DataFrame) -> DataFrame:
    """The row of each review that stays; every column is carried once."""
    rest = [c for c in REVIEW_COLUMNS if c not in ("review_id", *_RANK)]
    return rows.groupBy("review_id").agg(F.max(F.struct(*_RANK, *rest)).alias("m")).select("review_id", "m.*")


def review_latest_stream(spark: SparkSession, feed: str, target: str, checkpoint: str,
                         schema: T.StructType, files_per_batch: int | None = None) -> None:
    """Merges the feed into a table holding the current row of each review.

    Stored and new rows compete by the deduplication rule; rows of a later batch count as
    later input.
    """
    feed_rows = read_feed(spark, feed, schema, files_per_batch).select(
        *REVIEW_COLUMNS,
        review_time().alias("_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    run_to_end(feed_rows, checkpoint, merge_into(target, _current_reviews), mode="append")


def latest_reviews(spark: SparkSession, target: str) -> DataFrame:
    columns = [f"{c} {'int' if c in NUMERIC_REVIEW_COLUMNS else 'string'}" for c in REVIEW_COLUMNS]
    return current_table(spark, target, ", ".join(columns))


# ---------------------------------------------------------------------------
# hourly review windows, late rows apart

_HOURLY_PARTS = "app_id string, window_start timestamp_ntz, window_end timestamp_ntz, reviews bigint, newest timestamp_ntz, batch bigint, attempt bigint"
_LATE_PARTS = "review_id string, app_id string, event_time timestamp_ntz, batch bigint, attempt bigint"


def _parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the batches have added to a table, each by its last attempt; nothing before the first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows.join(rows.groupBy("batch").agg(F.max("attempt").alias("attempt")), ["batch", "attempt"], "left_semi")


def hourly_review_windows_stream(spark: SparkSession, feed: str, target: str, checkpoint: str,
                                 schema: T.StructType, lateness: str = "1 day",
                                 files_per_batch: int | None = None) -> None:
    """Hourly review counts per app; reviews that come too late are listed, not counted.

    An hour is closed once an earlier batch held a review written more than ``lateness`` after
    its end. Every review with a readable time is either counted or listed, however the feed is
    divided into batches. Each batch only adds its part to the tables below ``target``, so its
    work depends on its own rows and not on those before it.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = _parts(spark, f"{target}/counts", _HOURLY_PARTS).where(F.col("batch") < number)
        closed = before.agg((F.max("newest") - F.expr(f"INTERVAL {lateness}")).alias("closed")).first().closed
        late = F.coalesce(F.col("window.end") < F.lit(closed).cast("timestamp_ntz"), F.lit(False))
        part = [F.lit(number).cast("bigint").alias("batch"), F.lit(time.time_ns()).alias("attempt")]
        rows = batch.withColumn("window", F.window("event_time", "1 hour"))
        counts = rows.where(~late).groupBy("app_id", "window").agg(F.count(F.lit(1)).alias("reviews"), F.max("event_time").alias("newest"))
        if closed:
            rows.where(late).select("review_id", "app_id", "event_time", *part).write.mode("append").parquet(f"{target}/late")
        counts.select("app_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "reviews", "newest", *part).write.mode("append").parquet(f"{target}/counts")

    reviews = read_feed(spark, feed, schema, files_per_batch).select("review_id", "app_id", review_time().alias("event_time"))
    run_to_end(reviews.where("event_time IS NOT NULL"), checkpoint, write, mode="append")


HOURLY_REVIEWS_SQL = f"""
SELECT app_id, time_bucket(INTERVAL 1 HOUR, t) AS window_start, time_bucket(INTERVAL 1 HOUR, t) + INTERVAL 1 HOUR AS window_end, count(*) AS reviews
FROM (SELECT app_id, {TIME_SQL.format(c='"at"')} AS t FROM app_review) WHERE t IS NOT NULL GROUP BY ALL
"""


def hourly_reviews(spark: SparkSession, target: str) -> DataFrame:
    """Reviews counted per app and hour so far."""
    parts = _parts(spark, f"{target}/counts", _HOURLY_PARTS)
    return parts.groupBy("app_id", "window_start", "window_end").agg(F.sum("reviews").alias("reviews"))


def late_reviews(spark: SparkSession, target: str) -> DataFrame:
    """Reviews that came after their hour was closed."""
    return _parts(spark, f"{target}/late", _LATE_PARTS).select("review_id", "app_id", "event_time")


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def _feed_job(spark: SparkSession, root: str, table: str, name: str):
    from marquee.session import fresh_dir
    from marquee.sources.tables import Tables

    t = Tables(spark, root)
    work = fresh_dir(spark, name)
    return t.path(table), t[table].schema, f"{work}/table", f"{work}/_checkpoint"


def review_counts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    feed, schema, target, checkpoint = _feed_job(spark, root, "app_review", "review-counts")
    review_counts_stream(spark, feed, target, checkpoint, schema)
    return review_counts(spark, target)


def payment_stream_daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    feed, schema, target, checkpoint = _feed_job(spark, root, "payment", "daily-revenue")
    payment_daily_revenue_stream(spark, feed, target, checkpoint, schema)
    return daily_revenue(spark, target)


def review_latest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    feed, schema, target, checkpoint = _feed_job(spark, root, "app_review", "latest-reviews")
    review_latest_stream(spark, feed, target, checkpoint, schema)
    return latest_reviews(spark, target)


def hourly_review_windows_stream_job(spark: SparkSession, root: str) -> DataFrame:
    feed, schema, target, checkpoint = _feed_job(spark, root, "app_review", "hourly-windows")
    hourly_review_windows_stream(spark, feed, target, checkpoint, schema)
    return hourly_reviews(spark, target)
