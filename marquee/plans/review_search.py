"""Search in reviews: a stored index of their words, and ranked answers from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import words
from marquee.plans.reviews import current_reviews
from marquee.session import fresh_dir, stored
from marquee.sources.tables import Tables

SEARCHES = ("refundo laggy", "crashalot olzu tho")


def in_order(texts: DataFrame) -> DataFrame:
    """How often each of ``words`` comes in each review, sorted by word and review, each task with a range of words.

    Every place of a word is sent to where it is stored and counted there, in the order that the files
    need anyway, so words are shuffled and sorted once.
    """
    places = texts.select("review_id", F.size("words").alias("length"), F.explode("words").alias("word")).repartitionByRange("word", "review_id")
    same = Window.partitionBy("word", "review_id", "length").orderBy("length")
    numbered = places.withColumns({"n": F.row_number().over(same), "last": F.lead("length").over(same).isNull()})
    return numbered.where("last").select("word", "review_id", "n", "length").sortWithinPartitions("word", "review_id")


def write_index(reviews: DataFrame, path: str, rows_per_file: int = 5_000_000) -> None:
    """Writes the words of all reviews with content to ``path``.

    ``postings`` has a row for each word and review with its count and the review's length. Each of
    its files holds a range of words, so a search skips the others; a very common word spreads over
    several. ``totals`` has the number of reviews and of their words.
    """
    texts = stored(reviews.where("content IS NOT NULL").select("review_id", words(F.col("content")).alias("words")), "review-words")
    totals = texts.agg(F.count(F.lit(1)).alias("reviews"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words"))
    totals.write.parquet(f"{path}/totals")
    in_order(texts).write.option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, searches: Sequence[str] = SEARCHES, best: int = 20) -> DataFrame:
    """The ``best`` reviews for each search, from the index at ``path`` alone.

    A word counts the more the fewer reviews hold it, and the more often it comes in a short review
    (BM25 with k1 = 1.2 and b = 0.75). Case and word order don't matter.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]  # as many as the caller's searches have
    postings = spark.read.schema("word string, review_id string, n int, length int").parquet(f"{path}/postings")
    found = postings.where(F.col("word").isin(wanted))
    totals = spark.read.schema("reviews bigint, words bigint").parquet(f"{path}/totals")
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("holding")).crossJoin(F.broadcast(totals))  # one row
    rarity = rarity.select("word", F.log(1 + (F.col("reviews") - F.col("holding") + 0.5) / (F.col("holding") + 0.5)).alias("weight"), (F.col("words") / F.col("reviews")).alias("mean"))
    # a row for each word of the searches
    gain = F.col("weight") * 2.2 * F.col("n") / (F.col("n") + 0.3 + 0.9 * F.col("length") / F.col("mean"))
    scored = found.join(F.broadcast(rarity), "word").join(F.broadcast(asked), "word").groupBy("search", "review_id").agg(F.sum(gain).alias("score"))
    best_first = Window.partitionBy("search").orderBy(F.round("score", 9).desc(), "review_id")
    return scored.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= best).select("search", "position", "review_id", "score")


def review_search_job(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "review-index")
    write_index(current_reviews(Tables(spark, root)), path)
    return search(spark, path)
