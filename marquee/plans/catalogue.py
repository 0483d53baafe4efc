"""App catalogue jobs: current rows per app, history, validation and catalogue analytics.

The catalogue export repeats apps (exact repeats and re-scrapes with more ratings and
a newer current-version date). ``master_rows`` keeps one current row per ``_ID`` with
one partially aggregated ``max`` over a struct, so repeats are combined before the
shuffle. Analytics run on those current rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.time import parse_text_time
from marquee.operators.positions import parquet_input_order, with_source_row
from marquee.operators.ranking import rank_within
from marquee.session import fresh_dir, stored
from marquee.sources.generations import latest_generation, write_generation
from marquee.sources.tables import Tables

# The export's 19 columns, in order.
APP_SCHEMA = T.StructType([
    T.StructField("_ID", T.StringType()),
    T.StructField("IOS_App_Id", T.DecimalType(38, 0)),
    T.StructField("Title", T.StringType()),
    T.StructField("Developer_Name", T.StringType()),
    T.StructField("Developer_IOS_Id", T.DoubleType()),
    T.StructField("IOS_Store_Url", T.StringType()),
    T.StructField("Seller_Official_Website", T.StringType()),
    T.StructField("Age_Rating", T.StringType()),
    T.StructField("Total_Average_Rating", T.DoubleType()),
    T.StructField("Total_Number_of_Ratings", T.DoubleType()),
    T.StructField("Average_Rating_For_Version", T.DoubleType()),
    T.StructField("Number_of_Ratings_For_Version", T.DecimalType(38, 0)),
    T.StructField("Original_Release_Date", T.StringType()),
    T.StructField("Current_Version_Release_Date", T.StringType()),
    T.StructField("Price_USD", T.DoubleType()),
    T.StructField("Primary_Genre", T.StringType()),
    T.StructField("All_Genres", T.StringType()),
    T.StructField("Languages", T.StringType()),
    T.StructField("Description", T.StringType()),
])
APP_COLUMNS = [f.name for f in APP_SCHEMA.fields]


def release_time(col: str) -> Column:
    """A catalogue date read as 'YYYY-MM-DDTHH:MM:SSZ' or 'YYYY-MM-DD' (midnight)."""
    return parse_text_time(F.col(col), ("iso", "date"))


def _recency(order: Column) -> Column:
    return F.struct(
        release_time("Current_Version_Release_Date").alias("t"),
        F.col("Total_Number_of_Ratings").alias("n"),
        order.alias("o"),
    )


def master_rows(apps: DataFrame, input_order: Column, master: DataFrame | None = None) -> DataFrame:
    """One current row per _ID.

    The kept row has the latest readable Current_Version_Release_Date (unreadable or
    null is earliest), then the most ratings (null lowest), then the last input
    position. Rows of an existing ``master`` count as earlier than all input rows, so
    _IDs absent from the input keep their master row and merging twice changes nothing.
    """
    rows = apps.select(
        "_ID", _recency(F.struct(F.lit(1).alias("src"), input_order.alias("pos"))).alias("k"),
        F.struct(*APP_COLUMNS).alias("row"),
    )
    if master is not None:
        earlier = F.struct(F.lit(0).alias("src"), F.struct(F.lit(None).cast("string").alias("file"),
                                                           F.lit(None).cast("bigint").alias("row")).alias("pos"))
        rows = master.select(
            "_ID", _recency(earlier).alias("k"), F.struct(*APP_COLUMNS).alias("row")
        ).unionByName(rows.select("_ID", "k", "row"), allowMissingColumns=False)
    best = rows.groupBy("_ID").agg(F.max(F.struct("k", "row")).alias("m"))
    return best.select("m.row.*")


def current_apps(t: Tables) -> DataFrame:
    apps = t.app_catalogue
    return master_rows(apps, parquet_input_order(apps))


def developer_portfolio(current: DataFrame) -> DataFrame:
    """Per developer id: apps, paid apps, ratings volume and ratings-weighted rating."""
    n, r = F.col("Total_Number_of_Ratings"), F.col("Total_Average_Rating")
    usable = n.isNotNull() & r.isNotNull() & (n > 0)
    return (
        current.where(F.col("Developer_IOS_Id").isNotNull())
        .groupBy(F.col("Developer_IOS_Id").cast("bigint").alias("developer_ios_id"))
        .agg(
            F.count(F.lit(1)).alias("apps"),
            F.count_if(F.col("Price_USD") > 0).alias("paid_apps"),
            F.sum(n).alias("total_ratings"),
            (F.sum(F.when(usable, r * n)) / F.sum(F.when(usable, n))).alias("weighted_rating"),
        )
    )


def genre_app_counts(current: DataFrame) -> DataFrame:
    """Apps listing each genre (texts between pairs of single quotes in All_Genres)."""
    genres = F.array_distinct(F.regexp_extract_all(F.col("All_Genres"), F.lit("'([^']*)'"), 1))
    return (
        current.where(F.col("All_Genres").isNotNull())
        .select("_ID", "Primary_Genre", F.explode(genres).alias("genre"))
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("apps"),
            F.count_if(F.col("Primary_Genre") == F.col("genre")).alias("primary"),
        )
    )


def language_coverage(current: DataFrame) -> DataFrame:
    """Apps available in each language code of the comma-separated Languages list."""
    codes = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("Languages"), ","),
                        lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", "")),
            lambda s: s != "",
        )
    )
    return (
        current.where(F.col("Languages").isNotNull())
        .select("_ID", F.explode(codes).alias("language"))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("apps"))
    )


def top_rated_apps_per_genre(current: DataFrame, min_ratings: float = 100, top: int = 10) -> DataFrame:
    """Best rated apps per primary genre (competition rank <= ``top``, ties kept)."""
    rows = current.where(
        (F.col("Total_Number_of_Ratings") >= min_ratings)
        & F.col("Total_Average_Rating").isNotNull()
        & F.col("Primary_Genre").isNotNull()
    ).select(
        F.col("Primary_Genre").alias("primary_genre"), "_ID", F.col("Title").alias("title"),
        F.col("Total_Average_Rating").alias("rating"), F.col("Total_Number_of_Ratings").alias("ratings"),
    )
    return rank_within(
        rows, ["primary_genre"], [F.col("rating").desc()], top, name="genre_rank", method="standard"
    ).withColumn("genre_rank", F.col("genre_rank").cast("int"))


def price_quantiles_by_genre(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Paid apps and approximate median and 90th percentile price per primary genre."""
    q = F.percentile_approx("Price_USD", [0.5, 0.9], accuracy)
    return (
        current.where((F.col("Price_USD") > 0) & F.col("Primary_Genre").isNotNull())
        .groupBy(F.col("Primary_Genre").alias("primary_genre"))
        .agg(F.count(F.lit(1)).alias("paid_apps"), q.alias("q"))
        .select("primary_genre", "paid_apps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def app_release_cadence(current: DataFrame) -> DataFrame:
    """Mean and longest days from first release to current version, per primary genre."""
    age_days = F.timestamp_diff(
        "MICROSECOND", release_time("Original_Release_Date"), release_time("Current_Version_Release_Date")
    ) / F.lit(86_400e6)
    return (
        current.where(F.col("Primary_Genre").isNotNull())
        .select(F.col("Primary_Genre").alias("primary_genre"), age_days.alias("age"))
        .where(F.col("age").isNotNull())
        .groupBy("primary_genre")
        .agg(F.count(F.lit(1)).alias("apps"), F.avg("age").alias("avg_age_days"),
             F.max("age").alias("max_age_days"))
    )


# ---------------------------------------------------------------------------
# history of every distinct version of each app


def app_catalogue_history(apps: DataFrame, input_order: Column) -> DataFrame:
    """Every distinct row of each _ID as a version with a validity period.

    Versions are ordered like ``master_rows`` (release time, ratings, first input
    position); the last one is current and equals the master row.
    """
    distinct = apps.groupBy(*APP_COLUMNS).agg(F.min(input_order).alias(HISTORY_ORDER))
    return history_versions(distinct).select(*HISTORY_COLUMNS)


HISTORY_ORDER = "_first"
HISTORY_COLUMNS = [
    "_ID", "version_no", "valid_from", "valid_to", "is_current",
    "Total_Average_Rating", "Total_Number_of_Ratings", "Current_Version_Release_Date", "Price_USD",
]


def merge_into_history(spark: SparkSession, apps: DataFrame, input_order: Column, history_path: str) -> DataFrame:
    """Merges catalogue rows into the history table at ``history_path``.

    The table has a row for every version of each _ID: all its columns, its number and
    validity period, and its first input position (stored rows count as earlier than any
    new input). A changed row for an _ID adds a version and closes the one that was
    current; _IDs without new rows keep their versions. The merged table becomes the
    current one only when completely written.
    Returns the history view (``app_catalogue_history`` columns).
    """
    loads, stored_rows = latest_generation(spark, history_path)
    order = F.struct(F.lit(loads + 1).alias("load"), input_order.alias("pos"))
    rows = apps.select(*APP_COLUMNS, order.alias(HISTORY_ORDER))
    if stored_rows:
        rows = spark.read.parquet(stored_rows).select(rows.columns).unionByName(rows)
    merged = rows.groupBy(*APP_COLUMNS).agg(F.min(HISTORY_ORDER).alias(HISTORY_ORDER))
    return spark.read.parquet(write_generation(history_versions(merged), history_path)).select(*HISTORY_COLUMNS)


def history_versions(distinct_rows: DataFrame) -> DataFrame:
    """Version numbers and validity periods over distinct rows carrying their first position."""
    w = Window.partitionBy("_ID").orderBy(
        release_time("Current_Version_Release_Date").asc_nulls_first(),
        F.col("Total_Number_of_Ratings").asc_nulls_first(),
        F.col(HISTORY_ORDER),
    )
    versioned = distinct_rows.select(
        "*",
        F.row_number().over(w).cast("int").alias("version_no"),
        release_time("Current_Version_Release_Date").alias("valid_from"),
    )
    w2 = Window.partitionBy("_ID").orderBy("version_no")
    return versioned.select(
        "*",
        F.lead("valid_from").over(w2).alias("valid_to"),
        F.lead("version_no").over(w2).isNull().alias("is_current"),
    )


def catalogue_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per _ID that differs between two exports with one row per _ID each.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names the columns with
    another value, in table order. Nulls are equal to each other, and so are NaNs.
    """
    side = lambda apps, name: apps.select(F.col("_ID").alias(f"{name}_id"), F.struct(*APP_COLUMNS[1:]).alias(name))
    both = side(earlier, "old").join(side(later, "new"), F.col("old_id") == F.col("new_id"), "full")
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in APP_COLUMNS[1:]]
    change = F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "removed").otherwise("changed")
    rows = both.select(F.coalesce("old_id", "new_id").alias("_ID"), change.alias("change"), F.array_compact(F.array(*differing)).alias("columns"))
    columns = F.when(F.col("change") == "changed", F.col("columns")).otherwise(F.array().cast("array<string>"))
    return rows.where("change != 'changed' OR size(columns) > 0").select("_ID", "change", columns.alias("changed_columns"))


# ---------------------------------------------------------------------------
# validation before loading


def quarantine_reason() -> Column:
    """The first failing check of a catalogue row, or null when the row is good."""
    bad_id = F.col("_ID").isNull() | ~F.col("_ID").rlike(r"\A[0-9a-f]{24}\z")
    bad_date = F.lit(False)
    for c in ("Original_Release_Date", "Current_Version_Release_Date"):
        bad_date = bad_date | (F.col(c).isNotNull() & release_time(c).isNull())
    bad_rating = F.lit(False)
    for c in ("Total_Average_Rating", "Average_Rating_For_Version"):
        bad_rating = bad_rating | F.coalesce((F.col(c) < 0) | (F.col(c) > 5), F.lit(False))
    bad_count = F.coalesce(F.col("Total_Number_of_Ratings") < 0, F.lit(False)) | F.coalesce(
        F.col("Number_of_Ratings_For_Version") < 0, F.lit(False)
    )
    bad_price = F.coalesce(F.col("Price_USD") < 0, F.lit(False))
    return (
        F.when(bad_id, "bad_id").when(bad_date, "bad_date").when(bad_rating, "bad_rating")
        .when(bad_count, "bad_count").when(bad_price, "bad_price")
    )


def validate_apps(apps_with_row: DataFrame) -> DataFrame:
    """Adds ``reason`` (null for good rows) to catalogue rows carrying ``source_row``."""
    return apps_with_row.withColumn("reason", quarantine_reason())


def app_load_quarantine(spark: SparkSession, apps: DataFrame, raw_path: str, quarantine_path: str) -> dict:
    """Appends good rows to raw and bad rows with their reason to quarantine.

    Rows are validated once and kept in the shared folder, so both tables come from the same
    verdicts. Returns loaded and quarantined counts.
    """
    checked = stored(validate_apps(with_source_row(apps)), "validated-apps")
    bad = checked.where(F.col("reason").isNotNull()).select("source_row", "_ID", "reason")
    bad.write.mode("append").parquet(quarantine_path)
    good = checked.where(F.col("reason").isNull()).select(*APP_COLUMNS)
    good.write.mode("append").option("maxRecordsPerFile", 16_000).parquet(raw_path)
    counts = checked.agg(F.count("reason").alias("quarantined"), F.count("*").alias("all")).first()
    return {"loaded": counts["all"] - counts["quarantined"], "quarantined": counts["quarantined"]}


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def developer_portfolio_job(spark: SparkSession, root: str) -> DataFrame:
    return developer_portfolio(current_apps(Tables(spark, root)))


def genre_app_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_app_counts(current_apps(Tables(spark, root)))


def language_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return language_coverage(current_apps(Tables(spark, root)))


def top_rated_apps_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_apps_per_genre(current_apps(Tables(spark, root)))


def price_quantiles_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return price_quantiles_by_genre(current_apps(Tables(spark, root)))


def app_release_cadence_job(spark: SparkSession, root: str) -> DataFrame:
    return app_release_cadence(current_apps(Tables(spark, root)))


def app_catalogue_history_job(spark: SparkSession, root: str) -> DataFrame:
    apps = Tables(spark, root).app_catalogue
    return merge_into_history(spark, apps, parquet_input_order(apps), fresh_dir(spark, "app-history"))


def app_load_quarantine_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the catalogue export into new raw and quarantine tables; returns the quarantine.

    The numbers of loaded and quarantined rows are logged.
    """
    work = fresh_dir(spark, "app-load")
    counts = app_load_quarantine(spark, Tables(spark, root).app_catalogue, f"{work}/raw", f"{work}/quarantine")
    logging.getLogger(__name__).info("loaded %(loaded)d rows, quarantined %(quarantined)d", counts)
    return spark.read.parquet(f"{work}/quarantine")


def merge_into_master(spark: SparkSession, apps: DataFrame, input_order: Column, master_path: str) -> DataFrame:
    """Merges catalogue rows into the Parquet master table at ``master_path``.

    New _IDs are inserted, changed ones replaced and the rest kept. The merged table becomes
    the current one only when completely written, and a master that can't be read stops the job.
    """
    _, current = latest_generation(spark, master_path)
    existing = spark.read.schema(APP_SCHEMA).parquet(current) if current else None
    merged = master_rows(apps, input_order, existing)
    return spark.read.schema(APP_SCHEMA).parquet(write_generation(merged, master_path))


def app_master_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    apps = Tables(spark, root).app_catalogue
    return merge_into_master(spark, apps, parquet_input_order(apps), fresh_dir(spark, "app-master"))


# ---------------------------------------------------------------------------
# DuckDB statements of what each query returns, used by the tests.

_RT = """CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END"""

APP_MASTER_UPSERT_SQL = f"""
WITH src AS (SELECT *, row_number() OVER () AS pos FROM app_catalogue),
r AS (SELECT *, row_number() OVER (PARTITION BY _ID ORDER BY {_RT.format(c="Current_Version_Release_Date")} DESC NULLS LAST,
        Total_Number_of_Ratings DESC NULLS LAST, pos DESC) AS rn FROM src)
SELECT {", ".join(APP_COLUMNS)} FROM r WHERE rn = 1
"""

DEVELOPER_PORTFOLIO_SQL = f"""
WITH m AS ({APP_MASTER_UPSERT_SQL}),
u AS (SELECT *, Total_Number_of_Ratings IS NOT NULL AND Total_Average_Rating IS NOT NULL
        AND Total_Number_of_Ratings > 0 AS ok FROM m WHERE Developer_IOS_Id IS NOT NULL)
SELECT CAST(Developer_IOS_Id AS BIGINT) AS developer_ios_id, count(*) AS apps,
  count(*) FILTER (WHERE Price_USD > 0) AS paid_apps, sum(Total_Number_of_Ratings) AS total_ratings,
  sum(CASE WHEN ok THEN Total_Average_Rating * Total_Number_of_Ratings END)
    / sum(CASE WHEN ok THEN Total_Number_of_Ratings END) AS weighted_rating
FROM u GROUP BY 1
"""

GENRE_APP_COUNTS_SQL = f"""
WITH m AS ({APP_MASTER_UPSERT_SQL}),
g AS (SELECT DISTINCT _ID, Primary_Genre, unnest(regexp_extract_all(All_Genres, '''([^'']*)''', 1)) AS genre
      FROM m WHERE All_Genres IS NOT NULL)
SELECT genre, count(*) AS apps, count(*) FILTER (WHERE Primary_Genre = genre) AS "primary" FROM g GROUP BY 1
"""

LANGUAGE_COVERAGE_SQL = f"""
WITH m AS ({APP_MASTER_UPSERT_SQL}),
l AS (SELECT DISTINCT _ID, trim(unnest(string_split(Languages, ','))) AS language
      FROM m WHERE Languages IS NOT NULL)
SELECT language, count(*) AS apps FROM l WHERE language <> '' GROUP BY 1
"""

TOP_RATED_APPS_PER_GENRE_SQL = f"""
WITH m AS ({APP_MASTER_UPSERT_SQL}),
r AS (SELECT Primary_Genre AS primary_genre, _ID, Title AS title, Total_Average_Rating AS rating,
        Total_Number_of_Ratings AS ratings,
        rank() OVER (PARTITION BY Primary_Genre ORDER BY Total_Average_Rating DESC) AS genre_rank
      FROM m WHERE Total_Number_of_Ratings >= 100 AND Total_Average_Rating IS NOT NULL
        AND Primary_Genre IS NOT NULL)
SELECT primary_genre, _ID, title, rating, ratings, CAST(genre_rank AS INTEGER) AS genre_rank
FROM r WHERE genre_rank <= 10
"""

APP_RELEASE_CADENCE_SQL = f"""
WITH m AS ({APP_MASTER_UPSERT_SQL}),
a AS (SELECT Primary_Genre AS primary_genre,
        date_diff('microsecond', {_RT.format(c="Original_Release_Date")}, {_RT.format(c="Current_Version_Release_Date")})
          / 86400e6 AS age
      FROM m WHERE Primary_Genre IS NOT NULL)
SELECT primary_genre, count(*) AS apps, avg(age) AS avg_age_days, max(age) AS max_age_days
FROM a WHERE age IS NOT NULL GROUP BY 1
"""

APP_LOAD_QUARANTINE_SQL = f"""
WITH src AS (SELECT *, row_number() OVER () - 1 AS source_row FROM app_catalogue),
c AS (SELECT source_row, _ID, CASE
  WHEN _ID IS NULL OR NOT regexp_full_match(_ID, '[0-9a-f]{{24}}') THEN 'bad_id'
  WHEN (Original_Release_Date IS NOT NULL AND {_RT.format(c="Original_Release_Date")} IS NULL)
    OR (Current_Version_Release_Date IS NOT NULL AND {_RT.format(c="Current_Version_Release_Date")} IS NULL) THEN 'bad_date'
  WHEN Total_Average_Rating < 0 OR Total_Average_Rating > 5
    OR Average_Rating_For_Version < 0 OR Average_Rating_For_Version > 5 THEN 'bad_rating'
  WHEN Total_Number_of_Ratings < 0 OR Number_of_Ratings_For_Version < 0 THEN 'bad_count'
  WHEN Price_USD < 0 THEN 'bad_price' END AS reason FROM src)
SELECT * FROM c WHERE reason IS NOT NULL
"""
