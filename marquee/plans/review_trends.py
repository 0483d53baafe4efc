"""Jobs over current reviews: the script their texts are written in, and the trend of their scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.reviews import DEDUPE_REVIEWS_SQL, TIME_SQL, current_reviews, review_time
from marquee.sources.tables import Tables

_DAYS = 28


def unicode_scripts(spark: SparkSession) -> list[str]:
    """Long names of the Unicode scripts that the JVM knows, without those that mark no script."""
    found = [s.name() for s in spark._jvm.java.lang.Character.UnicodeScript.values()]
    return sorted(s.title() for s in found if s not in ("COMMON", "INHERITED", "UNKNOWN"))


def script_of(text: Column, scripts: list[str]) -> Column:
    """The script of most letters of ``text``; ties go to the first name, null if it has none.

    Most texts are all in one alphabet, so letters are counted script by script only where
    others than Latin ones remain.
    """
    letters = F.regexp_replace(text, r"[\P{L}\p{IsCommon}\p{IsInherited}]+", "")
    counts = F.array(*[
        F.struct((-F.length(F.regexp_replace(letters, rf"\P{{Is{name}}}+", ""))).alias("less"), F.lit(name).alias("name"))
        for name in scripts])
    most = F.array_min(counts)
    return (
        F.when(F.coalesce(letters, F.lit("")) == "", F.lit(None).cast("string"))
        .when(F.regexp_replace(letters, r"\p{IsLatin}+", "") == "", F.lit("Latin"))
        .otherwise(most["name"])
    )


def review_language_mix(current: DataFrame) -> DataFrame:
    """Reviews per app and script of their text."""
    script = script_of(F.col("content"), unicode_scripts(current.sparkSession))
    return current.select("app_id", script.alias("script")).groupBy("app_id", "script").agg(F.count(F.lit(1)).alias("reviews"))


def review_score_trend(current: DataFrame) -> DataFrame:
    """Per app and day with reviews: number and mean score of the last 28 days and of the 28 before.

    Scores are added up per day first, so the windows run over days and not over reviews.
    """
    daily = (
        current.select("app_id", "score", F.to_date(review_time()).alias("day"))
        .where("day IS NOT NULL AND score IS NOT NULL")
        .groupBy("app_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    )
    by_day = Window.partitionBy("app_id").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date")))
    recent, previous = by_day.rangeBetween(1 - _DAYS, 0), by_day.rangeBetween(1 - 2 * _DAYS, -_DAYS)
    return daily.select(
        "app_id", "day",
        F.sum("n").over(recent).alias("recent_reviews"),
        (F.sum("total").over(recent) / F.sum("n").over(recent)).alias("recent_score"),
        F.coalesce(F.sum("n").over(previous), F.lit(0)).cast("bigint").alias("previous_reviews"),
        (F.sum("total").over(previous) / F.sum("n").over(previous)).alias("previous_score"),
    )


def review_score_drops(current: DataFrame) -> DataFrame:
    """Per app, the day since which it is rated worse than before, if there is one.

    Every day splits an app's reviews into earlier and later ones. The split with the greatest
    ``strength`` is returned: the fall of the mean score, weighed by how many reviews stand on both
    sides, so that a few bad ones at the end don't outweigh a lasting change. Reviews are added up by
    day first; from there on, work grows with the days and not with the reviews.
    """
    days = (
        current.select("app_id", "score", F.to_date(review_time()).alias("day")).where("score IS NOT NULL AND day IS NOT NULL")
        .groupBy("app_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    )
    app = Window.partitionBy("app_id")
    earlier = app.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "app_id", "day", F.sum("n").over(earlier).alias("b"), F.sum("total").over(earlier).alias("b_total"),
        F.sum("n").over(app).alias("all_n"), F.sum("total").over(app).alias("all_total"))
    splits = splits.where("b IS NOT NULL").withColumn("a", F.col("all_n") - F.col("b"))
    splits = splits.withColumn("before", F.col("b_total") / F.col("b")).withColumn("after", (F.col("all_total") - F.col("b_total")) / F.col("a"))
    strength = (F.col("before") - F.col("after")) * F.sqrt(F.col("b") * F.col("a") / (F.col("b") + F.col("a")))
    best = F.max_by(F.struct("day", "b", "before", "a", "after", "strength"), F.struct(F.round("strength", 9), -F.unix_date("day")))
    found = splits.where("before > after").withColumn("strength", strength).groupBy("app_id").agg(best.alias("s"))
    return found.select("app_id", "s.day", F.col("s.b").alias("reviews_before"), F.col("s.before").alias("score_before"),
                        F.col("s.a").alias("reviews_after"), F.col("s.after").alias("score_after"), "s.strength")


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def review_language_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return review_language_mix(current_reviews(Tables(spark, root)))


def review_score_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return review_score_trend(current_reviews(Tables(spark, root)))


def review_score_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return review_score_drops(current_reviews(Tables(spark, root)))


REVIEW_SCORE_DROPS_SQL = f"""
WITH cur AS ({DEDUPE_REVIEWS_SQL}),
d AS (SELECT app_id, score, CAST({TIME_SQL.format(c='"at"')} AS DATE) AS day FROM cur WHERE score IS NOT NULL),
days AS (SELECT DISTINCT app_id, day FROM d WHERE day IS NOT NULL),
s AS (SELECT a.app_id, a.day, count(*) FILTER (WHERE d.day < a.day) AS b, avg(d.score) FILTER (WHERE d.day < a.day) AS before,
        count(*) FILTER (WHERE d.day >= a.day) AS a, avg(d.score) FILTER (WHERE d.day >= a.day) AS after
      FROM days a JOIN d ON d.app_id = a.app_id AND d.day IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, (before - after) * sqrt(b * a / (b + a)) AS strength FROM s WHERE before > after),
r AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY round(strength, 9) DESC, day) AS n FROM t)
SELECT app_id, day, b AS reviews_before, before AS score_before, a AS reviews_after, after AS score_after, strength
FROM r WHERE n = 1
"""

REVIEW_SCORE_TREND_SQL = f"""
WITH cur AS ({DEDUPE_REVIEWS_SQL}),
d AS (SELECT app_id, score, CAST({TIME_SQL.format(c='"at"')} AS DATE) AS day FROM cur WHERE score IS NOT NULL),
days AS (SELECT DISTINCT app_id, day FROM d WHERE day IS NOT NULL)
SELECT a.app_id, a.day, count(*) FILTER (WHERE d.day > a.day - 28) AS recent_reviews,
  avg(d.score) FILTER (WHERE d.day > a.day - 28) AS recent_score,
  count(*) FILTER (WHERE d.day <= a.day - 28) AS previous_reviews,
  avg(d.score) FILTER (WHERE d.day <= a.day - 28) AS previous_score
FROM days a JOIN d ON d.app_id = a.app_id AND d.day <= a.day AND d.day > a.day - 56
GROUP BY 1, 2
"""
