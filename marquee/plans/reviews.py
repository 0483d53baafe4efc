"""Jobs over scraped app reviews: deduplication, activity, text statistics, data quality.

Reviews are scraped repeatedly, so the same review appears several times (exact
repeats, and edited versions with a later time). ``dedupe_reviews`` keeps one current
row per review: the first by (time, thumbs up, content, input position), greatest first.
Spark drops the other rows of a review map-side before the shuffle, so even a review id
repeated millions of times costs one row per map task. Only the columns that a job uses,
and those that decide, are read and shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import MISSING_TOKENS, normalized, words
from marquee.functions.time import parse_text_time
from marquee.operators.positions import parquet_input_order
from marquee.operators.ranking import rank_within
from marquee.session import fresh_dir, stored
from marquee.sources.tables import Tables

REVIEW_COLUMNS = [
    "review_id", "app_id", "user_name", "content", "score", "thumbs_up_count",
    "review_created_version", "at", "reply_content", "replied_at", "app_version",
]
NUMERIC_REVIEW_COLUMNS = {"score", "thumbs_up_count"}


def review_time(col: str = "at") -> Column:
    """Review time read from text: 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SSZ' or a date."""
    return parse_text_time(F.col(col), ("space", "iso", "date"))


def dedupe_reviews(reviews: DataFrame, input_order: Column) -> DataFrame:
    """One row per review_id: the latest version of each review.

    The kept row has the latest readable time (unreadable counts as earliest), then
    the most thumbs up, then the greatest content (nulls lowest), then the last input
    position given by ``input_order``. All columns are kept unchanged.
    """
    cols = [c for c in reviews.columns if c in REVIEW_COLUMNS] or REVIEW_COLUMNS
    latest_first = [c.desc() for c in (review_time(), F.col("thumbs_up_count"), F.col("content"), input_order)]
    return rank_within(reviews, ["review_id"], latest_first, 1, method="row").select(*cols)


def current_reviews(t: Tables) -> DataFrame:
    reviews = t.app_review
    return dedupe_reviews(reviews, parquet_input_order(reviews))


def daily_review_stats(current: DataFrame) -> DataFrame:
    """Per app and day: reviews, mean score and replied reviews."""
    return (
        current.select("app_id", "score", "reply_content", F.to_date(review_time()).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("app_id", "day")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("score").alias("avg_score"),
            F.count("reply_content").alias("replied"),
        )
    )


def review_reply_latency(current: DataFrame) -> DataFrame:
    """Per app: replied reviews, mean and longest seconds from review to reply."""
    latency = F.timestamp_diff("MICROSECOND", review_time("at"), review_time("replied_at"))
    rows = current.where(F.col("reply_content").isNotNull()).select("app_id", latency.alias("us"))
    return (
        rows.where(F.col("us").isNotNull())
        .groupBy("app_id")
        .agg(F.count(F.lit(1)).alias("replied"), F.avg("us").alias("avg_us"), F.max("us").alias("max_us"))
        .select(
            "app_id", "replied",
            (F.col("avg_us") / F.lit(1e6)).alias("avg_latency_seconds"),
            (F.col("max_us") / F.lit(1_000_000)).cast("bigint").alias("max_latency_seconds"),
        )
    )


def review_word_frequency(current: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent words in reviews of each score."""
    counts = (
        current.where(F.col("score").isNotNull() & F.col("content").isNotNull())
        .select("score", F.explode(words(F.col("content"))).alias("word"))
        .groupBy("score", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return rank_within(
        counts, ["score"], [F.col("occurrences").desc(), F.col("word")], top,
        name="word_rank", method="row",
    ).withColumn("word_rank", F.col("word_rank").cast("int"))


def reviews_missing_report(reviews: DataFrame) -> DataFrame:
    """Missing values per column of the review export, and the row count.

    Text columns count nulls and the missing-value tokens; numeric columns count nulls.
    One pass computes every column's count.
    """
    def missing(c: str) -> Column:
        if c in NUMERIC_REVIEW_COLUMNS:
            return F.count_if(F.col(c).isNull())
        return F.count_if(F.col(c).isNull() | F.col(c).isin(MISSING_TOKENS))

    wide = reviews.agg(F.count(F.lit(1)).alias("rows"), *[missing(c).alias(c) for c in REVIEW_COLUMNS])
    return wide.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"), F.col("rows").alias("rows"))
            for c in REVIEW_COLUMNS
        ]))
    )


def duplicate_review_texts(reviews: DataFrame, min_reviews: int = 3, min_length: int = 20) -> DataFrame:
    """Texts posted by at least ``min_reviews`` distinct reviews (spam campaigns)."""
    rows = reviews.where(F.col("content").isNotNull()).select(
        normalized(F.col("content")).alias("content_norm"), "review_id", "user_name", "app_id"
    )
    return (
        rows.where(F.length("content_norm") >= min_length)
        .groupBy("content_norm")
        .agg(
            F.countDistinct("review_id").alias("reviews"),
            F.countDistinct("user_name").alias("users"),
            F.countDistinct("app_id").alias("apps"),
        )
        .where(F.col("reviews") >= min_reviews)
    )


def export_partitioned_reviews(current: DataFrame, target: str, max_rows_per_file: int = 1_000_000) -> None:
    """Writes reviews partitioned by app_id and review day, replacing only touched partitions.

    Rows are shuffled by (app_id, day) so each partition folder is written by one task;
    a large app spreads over its days, and files are capped at ``max_rows_per_file``.
    """
    with_day = stored(current.withColumn("day", F.to_date(review_time())), "reviews-with-day")
    # the work is in the folders, not the bytes, so their number decides on the number of tasks
    folders = with_day.select("app_id", "day").distinct().count()
    tasks = max(current.sparkSession.sparkContext.defaultParallelism, folders // 200)
    (
        with_day.repartition(tasks, "app_id", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("app_id", "day")
        .parquet(target)
    )


def read_partitioned_reviews(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField(c, T.IntegerType() if c in NUMERIC_REVIEW_COLUMNS else T.StringType())
         for c in REVIEW_COLUMNS]
        + [T.StructField("day", T.DateType())]
    )
    return spark.read.schema(schema).parquet(target).select(*REVIEW_COLUMNS, "day")


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def dedupe_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return current_reviews(Tables(spark, root))


def daily_review_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_review_stats(current_reviews(Tables(spark, root)))


def review_reply_latency_job(spark: SparkSession, root: str) -> DataFrame:
    return review_reply_latency(current_reviews(Tables(spark, root)))


def review_word_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return review_word_frequency(current_reviews(Tables(spark, root)))


def reviews_missing_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews_missing_report(Tables(spark, root).app_review)


def duplicate_review_texts_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_review_texts(Tables(spark, root).app_review)


def reviews_partitioned_export_job(spark: SparkSession, root: str) -> DataFrame:
    target = fresh_dir(spark, "reviews-by-app-day")
    export_partitioned_reviews(current_reviews(Tables(spark, root)), target)
    return read_partitioned_reviews(spark, target)


# ---------------------------------------------------------------------------
# DuckDB statements of what each query returns, used by the tests.

TIME_SQL = """CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END"""

DEDUPE_REVIEWS_SQL = f"""
WITH src AS (SELECT *, row_number() OVER () AS pos FROM app_review),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {TIME_SQL.format(c='"at"')} DESC NULLS LAST,
    thumbs_up_count DESC NULLS LAST, content DESC NULLS LAST, pos DESC) AS rn
  FROM src)
SELECT review_id, app_id, user_name, content, score, thumbs_up_count, review_created_version,
  "at", reply_content, replied_at, app_version
FROM ranked WHERE rn = 1
"""

DAILY_REVIEW_STATS_SQL = f"""
WITH cur AS ({DEDUPE_REVIEWS_SQL}),
d AS (SELECT *, CAST({TIME_SQL.format(c='"at"')} AS DATE) AS day FROM cur)
SELECT app_id, day, count(*) AS reviews, avg(score) AS avg_score, count(reply_content) AS replied
FROM d WHERE day IS NOT NULL GROUP BY 1, 2
"""

REVIEW_REPLY_LATENCY_SQL = f"""
WITH cur AS ({DEDUPE_REVIEWS_SQL}),
d AS (SELECT app_id, date_diff('microsecond', {TIME_SQL.format(c='"at"')}, {TIME_SQL.format(c='replied_at')}) AS us
      FROM cur WHERE reply_content IS NOT NULL)
SELECT app_id, count(*) AS replied, avg(us) / 1e6 AS avg_latency_seconds,
  CAST(sign(max(us)) * (abs(max(us)) // 1000000) AS BIGINT) AS max_latency_seconds
FROM d WHERE us IS NOT NULL GROUP BY 1
"""

REVIEWS_MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL"
    + ("" if c in NUMERIC_REVIEW_COLUMNS else
       " OR \"{c}\" IN (".format(c=c) + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")")
    + ") AS missing, count(*) AS rows FROM app_review"
    for c in REVIEW_COLUMNS
)

DUPLICATE_REVIEW_TEXTS_SQL = """
WITH n AS (
  SELECT lower(regexp_replace(content, '^\\s+|\\s+$', '', 'g')) AS content_norm, review_id, user_name, app_id
  FROM app_review WHERE content IS NOT NULL)
SELECT content_norm, count(DISTINCT review_id) AS reviews, count(DISTINCT user_name) AS users,
  count(DISTINCT app_id) AS apps
FROM n WHERE length(content_norm) >= 20 GROUP BY 1 HAVING count(DISTINCT review_id) >= 3
"""
