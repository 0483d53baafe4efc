"""Jobs for planning stock: a shared table of rentals, stock-outs and a demand forecast."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.sequences import with_running_sum
from marquee.session import fresh_dir, stored
from marquee.sources.generations import write_generation
from marquee.sources.tables import Tables

#: So many rentals of a month go into one file, about.
_ROWS_PER_FILE = 1_000_000
_WEEKS_AHEAD = 13
#: The forecast is the mean of this many last weeks, half a year, so that it follows slow change but not single weeks.
_WEEKS_LEARNED = 26


def rental_facts(t: Tables) -> DataFrame:
    """One row per rental with its film, categories, renter's city and money paid.

    Payments are summed per rental and category names gathered per film before the joins, so
    no join multiplies rows. Rentals without a match keep nulls, ``[]`` or 0.00. Each join may
    shuffle all rentals with what they have gathered so far, so the narrow city comes before the film.
    Money comes last: summing payments takes most memory, and a task gets fewer rentals the wider they are.
    """
    names = (
        t.film_category.join(t.category.select("category_id", "name"), "category_id")
        .groupBy("film_id").agg(F.sort_array(F.collect_list("name")).alias("names"))
    )
    films = t.film.select("film_id", "title", "rating").join(names, "film_id", "left")
    copies = t.inventory.select("inventory_id", "store_id", "film_id").join(films, "film_id", "left")
    renters = t.renter.select("customer_id", "city_id").join(t.city.select("city_id", "city"), "city_id", "left")
    paid = t.payment.where("rental_id IS NOT NULL").groupBy("rental_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    rows = t.rental.join(renters, "customer_id", "left").join(copies, "inventory_id", "left").join(paid, "rental_id", "left")
    return rows.select(
        "rental_id", F.to_date(F.date_trunc("month", "rental_date")).alias("rental_month"), "rental_date", "return_date",
        "customer_id", "city_id", "city", "inventory_id", "store_id", "film_id", "title", "rating",
        F.coalesce("names", F.array().cast("array<string>")).alias("category_names"),
        F.coalesce("amount", F.lit(0)).cast("decimal(15,2)").alias("paid"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("payments"),
    )


def write_rental_facts(t: Tables, table: str, rows_per_file: int = _ROWS_PER_FILE) -> DataFrame:
    """Writes ``rental_facts`` below ``table``, one folder per month, in place of an earlier copy; reads it back.

    A month is written by as many tasks as the fullest month needs for files of about ``rows_per_file`` rows.
    """
    facts = rental_facts(t)
    per_month = t.rental.groupBy(F.date_trunc("month", "rental_date")).count()
    files = -(-(per_month.agg(F.max("count")).first()[0] or 1) // rows_per_file)
    months = facts.repartition("rental_month", F.pmod(F.xxhash64("rental_id"), F.lit(files)))
    path = write_generation(months, table, ["rental_month"])
    return t.spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def film_stockouts(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per store and film: copies, and number and seconds of the periods with every copy out.

    Rentals become steps up and down in time. A running sum per copy tells when the copy is out,
    however its rentals overlap; those changes, added up per store and film, tell how many copies
    are out. A period begins where that number reaches the copies and ends where it leaves them,
    so its length needs no pairing: the ends' times less the starts'. Open rentals last until the
    latest time in ``rental``.
    """
    copies = inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    latest = rental.agg(F.max(F.greatest("rental_date", "return_date")).alias("latest"))
    out = (
        rental.select("inventory_id", "rental_date", "return_date").crossJoin(F.broadcast(latest))  # one row
        .withColumn("until", F.coalesce("return_date", "latest")).where("until > rental_date")
        .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
    )
    film = ["store_id", "film_id"]

    def steps(rows: DataFrame, key: list[str]) -> DataFrame:
        """Steps of one moment added up, with the running sum after each."""
        moments = rows.groupBy(*key, "at").agg(F.sum("step").alias("step")).where("step != 0")
        return with_running_sum(stored(moments, "moments"), key, ["at"], "step", "level")

    edges = F.explode(F.array(
        F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))))
    per_copy = steps(out.select(*film, "inventory_id", edges.alias("e")).select(*film, "inventory_id", "e.*"), [*film, "inventory_id"])
    before = F.col("level") - F.col("step")
    changes = per_copy.select(*film, "at", ((F.col("level") > 0).cast("int") - (before > 0).cast("int")).alias("step"))
    levels = steps(changes, film).join(copies, film)
    starts, ends = F.col("level") == F.col("copies"), before == F.col("copies")
    micros = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col("at")).cast("decimal(28,0)")
    found = levels.where(starts | ends).groupBy(*film).agg(
        F.count_if(starts).alias("n"), F.sum(F.when(ends, micros).otherwise(-micros)).alias("micros"))
    return copies.join(found, film, "left").select(
        *film, "copies", F.coalesce("n", F.lit(0)).cast("bigint").alias("stockouts"),
        F.coalesce(F.floor(F.col("micros") / 1_000_000), F.lit(0)).cast("bigint").alias("stockout_seconds"))


def _week(time: Column) -> Column:
    return F.to_date(F.date_trunc("week", time))


def weekly_rentals(t: Tables) -> DataFrame:
    """Rentals per store, category name and week; counted per copy and week before the joins."""
    per_copy = t.rental.groupBy("inventory_id", _week(F.col("rental_date")).alias("week")).agg(F.count(F.lit(1)).alias("n"))
    names = t.film_category.select("film_id", "category_id").join(t.category.select("category_id", F.col("name").alias("category_name")), "category_id")
    return (
        per_copy.join(t.inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
        .groupBy("store_id", "film_id", "week").agg(F.sum("n").alias("n"))
        .join(names, "film_id").groupBy("store_id", "category_name", "week").agg(F.sum("n").alias("rentals"))
    )


def demand_forecast(weekly: DataFrame, last_week) -> DataFrame:
    """Forecast and actual rentals of the 13 weeks before ``last_week``, which is incomplete.

    The forecast is the mean of the 26 weeks before those 13, times the growth of all rentals:
    how the later half of the 26 weeks compares with the earlier one, carried on to the held-out
    weeks. ``previous`` is the actual number 13 weeks earlier, to compare the forecast with.
    """
    first = F.date_sub(F.lit(last_week), 7 * _WEEKS_AHEAD)
    earlier = weekly.where(F.col("week") < first)
    recent = earlier.where(F.col("week") >= F.date_sub(first, 7 * _WEEKS_LEARNED))
    late = F.col("week") >= F.date_sub(first, 7 * _WEEKS_LEARNED // 2)
    growth = recent.agg((F.sum(F.when(late, F.col("rentals"))) / F.sum(F.when(~late, F.col("rentals")))).alias("ratio"))
    # from the middle of the 26 weeks to that of the 13 held out are one and a half halves
    factor = F.least(F.greatest(F.pow(F.coalesce("ratio", F.lit(1.0)), 1.5), F.lit(0.5)), F.lit(2.0))
    key = ["store_id", "category_name"]
    means = recent.groupBy(*key).agg((F.sum("rentals") / _WEEKS_LEARNED).alias("mean"))
    ahead = F.explode(F.sequence(first, F.date_sub(F.lit(last_week), 7), F.expr("interval 7 days"))).alias("week")
    wanted = earlier.select(*key).distinct().select(*key, ahead)
    before = weekly.select(*key, F.date_add("week", 7 * _WEEKS_AHEAD).alias("week"), F.col("rentals").alias("previous"))
    return (
        wanted.join(weekly, [*key, "week"], "left").join(before, [*key, "week"], "left").join(means, key, "left")
        .crossJoin(F.broadcast(growth))  # one row
        .select(*key, "week", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                F.coalesce(F.col("mean") * factor, F.lit(0.0)).alias("forecast"),
                F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous"))
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: squared errors of the forecast and of repeating the number 13 weeks earlier, and both totals."""
    squared = lambda c: F.sum(F.pow(F.col(c) - F.col("rentals"), 2))
    return forecast.agg(squared("forecast").alias("forecast_error"), squared("previous").alias("repeat_error"),
                        F.sum("forecast").alias("forecast_total"), F.sum("rentals").alias("rentals_total"))


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def rental_fact_table_job(spark: SparkSession, root: str) -> DataFrame:
    return write_rental_facts(Tables(spark, root), fresh_dir(spark, "rental-facts"))


def film_stockouts_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return film_stockouts(t.inventory, t.rental)


def rental_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """The forecast for the last 13 complete weeks; its errors go to the log."""
    t = Tables(spark, root)
    last_week = t.rental.agg(_week(F.max("rental_date"))).first()[0]
    forecast = stored(demand_forecast(stored(weekly_rentals(t), "weekly-rentals"), last_week), "demand-forecast")
    logging.getLogger(__name__).info("demand forecast: %s", forecast_errors(forecast).first().asDict())
    return forecast.drop("previous")


FILM_STOCKOUTS_BY_STORE_SQL = """
WITH span AS (SELECT greatest(max(rental_date), max(return_date)) AS latest FROM rental),
kept AS (
  SELECT i.store_id, i.film_id, r.inventory_id, r.rental_date AS a, coalesce(r.return_date, span.latest) AS b
  FROM rental r JOIN inventory i USING (inventory_id), span
  WHERE coalesce(r.return_date, span.latest) > r.rental_date),
moments AS (SELECT DISTINCT store_id, film_id, unnest([a, b]) AS a FROM kept),
pieces AS (SELECT *, lead(a) OVER (PARTITION BY store_id, film_id ORDER BY a) AS b FROM moments),
copies AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
full_pieces AS (
  SELECT p.store_id, p.film_id, p.a, p.b
  FROM pieces p JOIN kept k ON k.store_id = p.store_id AND k.film_id = p.film_id AND k.a <= p.a AND k.b >= p.b
  JOIN copies c ON c.store_id = p.store_id AND c.film_id = p.film_id
  GROUP BY p.store_id, p.film_id, p.a, p.b, c.copies HAVING count(DISTINCT k.inventory_id) = c.copies),
marked AS (
  SELECT *, a IS DISTINCT FROM lag(b) OVER (PARTITION BY store_id, film_id ORDER BY a) AS opens FROM full_pieces)
SELECT c.store_id, c.film_id, c.copies, count(*) FILTER (WHERE m.opens) AS stockouts,
  CAST(coalesce(sum(date_diff('microsecond', m.a, m.b)), 0) // 1000000 AS BIGINT) AS stockout_seconds
FROM copies c LEFT JOIN marked m USING (store_id, film_id) GROUP BY ALL
"""

RENTAL_FACT_TABLE_SQL = """
SELECT r.rental_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS rental_month, r.rental_date, r.return_date,
  r.customer_id, n.city_id, c.city, r.inventory_id, i.store_id, i.film_id, f.title, f.rating,
  coalesce((SELECT list(k.name ORDER BY k.name) FROM film_category fc JOIN category k USING (category_id)
            WHERE fc.film_id = f.film_id), []) AS category_names,
  CAST(coalesce(p.amount, 0) AS DECIMAL(15, 2)) AS paid, coalesce(p.n, 0) AS payments
FROM rental r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN renter n ON n.customer_id = r.customer_id LEFT JOIN city c ON c.city_id = n.city_id
LEFT JOIN (SELECT rental_id, sum(amount) AS amount, count(*) AS n FROM payment GROUP BY 1) p ON p.rental_id = r.rental_id
"""
