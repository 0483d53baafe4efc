"""Version-string jobs over the review table: parse, compare, rank.

All version work runs on distinct version strings (or distinct (app, version) pairs),
which are tiny next to the review table; the review rows themselves are only counted
per (app, version) with a partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.versions import version_parts, version_sort_key
from marquee.sources.tables import Tables


def normalize_versions(versions: DataFrame, col: str = "version") -> DataFrame:
    """Adds ``parts``, ``sort_key`` and ``is_valid`` to a table of version strings."""
    parsed = versions.withColumn("parts", version_parts(F.col(col)))
    return parsed.withColumn("sort_key", version_sort_key(F.col("parts"))).withColumn(
        "is_valid", F.col("parts").isNotNull()
    )


def versions_normalize(reviews: DataFrame) -> DataFrame:
    """Every distinct version string seen in reviews, parsed."""
    seen = (
        reviews.select(F.col("review_created_version").alias("version"))
        .unionAll(reviews.select(F.col("app_version").alias("version")))
        .where(F.col("version").isNotNull())
        .distinct()
    )
    return normalize_versions(seen).select("version", "parts", "sort_key", "is_valid")


def compare_versions(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Adds lt, le, gt, ge, eq and ne of ``left`` against ``right``; null if either is invalid."""
    lk = version_sort_key(version_parts(F.col(left)))
    rk = version_sort_key(version_parts(F.col(right)))
    keyed = pairs.withColumn("_lk", lk).withColumn("_rk", rk)
    return keyed.select(
        *pairs.columns,
        (F.col("_lk") < F.col("_rk")).alias("lt"),
        (F.col("_lk") <= F.col("_rk")).alias("le"),
        (F.col("_lk") > F.col("_rk")).alias("gt"),
        (F.col("_lk") >= F.col("_rk")).alias("ge"),
        (F.col("_lk") == F.col("_rk")).alias("eq"),
        (F.col("_lk") != F.col("_rk")).alias("ne"),
    )


def versions_compare(reviews: DataFrame) -> DataFrame:
    """The six comparisons for every distinct (created-with, current) version pair."""
    pairs = (
        reviews.select(
            F.col("review_created_version").alias("left_version"),
            F.col("app_version").alias("right_version"),
        )
        .where(F.col("left_version").isNotNull() & F.col("right_version").isNotNull())
        .distinct()
    )
    return compare_versions(pairs, "left_version", "right_version")


def app_versions(reviews: DataFrame) -> DataFrame:
    """Distinct valid (app_id, version, sort_key) of the apps' current versions."""
    distinct = (
        reviews.select("app_id", F.col("app_version").alias("version"))
        .where(F.col("version").isNotNull())
        .distinct()
    )
    keyed = distinct.withColumn("sort_key", version_sort_key(version_parts(F.col("version"))))
    return keyed.where(F.col("sort_key").isNotNull())


def versions_rank(reviews: DataFrame) -> DataFrame:
    """Dense rank of each app's valid versions from newest (1) to oldest."""
    ranked = app_versions(reviews).withColumn(
        "version_rank",
        F.dense_rank().over(Window.partitionBy("app_id").orderBy(F.col("sort_key").desc())),
    )
    return ranked.select("app_id", "version", F.col("version_rank").cast("int"))


def latest_versions(reviews: DataFrame) -> DataFrame:
    """Per app: newest valid version (smallest string among equals), its key and count."""
    versions = app_versions(reviews)
    # max of (key, reversed tie-break) is not expressible directly, so take the max key
    # first and then the smallest string holding it.
    best = versions.groupBy("app_id").agg(
        F.max("sort_key").alias("latest_key"), F.count(F.lit(1)).alias("versions")
    )
    latest = (
        versions.join(best, "app_id")
        .where(F.col("sort_key") == F.col("latest_key"))
        .groupBy("app_id", "latest_key", "versions")
        .agg(F.min("version").alias("latest_version"))
    )
    return latest


def latest_app_version(reviews: DataFrame) -> DataFrame:
    return latest_versions(reviews).select("app_id", "latest_version", "versions")


def reviews_on_outdated_version(reviews: DataFrame) -> DataFrame:
    """Per app: reviews, reviews written on an older valid version, and unknown versions."""
    per_version = reviews.groupBy("app_id", "review_created_version").agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = per_version.withColumn(
        "key", version_sort_key(version_parts(F.col("review_created_version")))
    )
    latest = latest_versions(reviews).select("app_id", "latest_key")
    return (
        keyed.join(latest, "app_id")
        .groupBy("app_id")
        .agg(
            F.sum("n").alias("reviews"),
            F.sum(F.when(F.col("key") < F.col("latest_key"), F.col("n")).otherwise(0)).alias("outdated"),
            F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("unknown"),
        )
        .select(
            "app_id", *[F.col(c).cast("bigint").alias(c) for c in ("reviews", "outdated", "unknown")]
        )
    )


def score_by_app_version(reviews: DataFrame) -> DataFrame:
    """Review count and mean score per valid app version (exact repeats once), with its rank."""
    stats = (
        reviews.distinct()
        .groupBy("app_id", "app_version")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))
    )
    ranks = versions_rank(reviews).withColumnRenamed("version", "app_version")
    return stats.join(ranks, ["app_id", "app_version"]).select(
        "app_id", "app_version", "reviews", "avg_score", "version_rank"
    )


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def versions_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return versions_normalize(Tables(spark, root).app_review)


def versions_compare_job(spark: SparkSession, root: str) -> DataFrame:
    return versions_compare(Tables(spark, root).app_review)


def versions_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return versions_rank(Tables(spark, root).app_review)


def latest_app_version_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_app_version(Tables(spark, root).app_review)


def reviews_on_outdated_version_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews_on_outdated_version(Tables(spark, root).app_review)


def score_by_app_version_job(spark: SparkSession, root: str) -> DataFrame:
    return score_by_app_version(Tables(spark, root).app_review)
