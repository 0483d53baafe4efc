"""Patterns in rentals: fees and the rentals behind them, categories taken together, time until return."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.asof import asof_join
from marquee.session import stored
from marquee.sources.tables import Tables


def fee_rental_attribution(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every payment without a rental, with the renter's latest rental at or before it.

    So late fees and refunds count for the film and store of that rental. If several rentals began
    at that moment, the greatest ``rental_id`` decides; a renter without an earlier rental leaves
    nulls. No fee is dropped, so the amounts still add up to all fees.
    """
    fees = payment.where("rental_id IS NULL").select("payment_id", "customer_id", "payment_date", "amount")
    found = asof_join(fees, rental, "customer_id", "payment_date", "rental_date", ["rental_id", "rental_date", "inventory_id"])
    copies = inventory.select("inventory_id", "film_id", "store_id")
    return found.join(copies, "inventory_id", "left").select(*fees.columns, "rental_id", "rental_date", "film_id", "store_id")


def categories_taken_together(t: Tables, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more category names that renters often take on one day.

    A basket holds the category names of all films that a renter took on a day, if they rented
    twice or more. Each set that ``least_share`` of all baskets contain is listed with their
    number, whatever its size. Sets grow from trees of common prefixes, so no pair of names is
    listed for each basket.
    """
    names = t.film_category.join(t.category.select("category_id", "name"), "category_id").groupBy("film_id").agg(F.collect_set("name").alias("names"))
    copies = t.inventory.select("inventory_id", "film_id").join(names, "film_id").select("inventory_id", "names")
    taken = t.rental.select("customer_id", "inventory_id", F.to_date("rental_date").alias("day")).join(copies, "inventory_id", "left")
    # a day's films are counted by category first, so a basket's list stays short
    rows = taken.groupBy("customer_id", "day", "names").agg(F.count(F.lit(1)).alias("n"))
    baskets = rows.groupBy("customer_id", "day").agg(
        F.sum("n").alias("rentals"), F.array_distinct(F.flatten(F.collect_list("names"))).alias("items"),
    ).where("rentals > 1").select("items")
    baskets = stored(baskets, "baskets")
    total = baskets.count()
    # the search rounds its limit up, so it looks a little lower and the exact limit comes after it
    sets = FPGrowth(minSupport=least_share * 0.999, itemsCol="items").fit(baskets).freqItemsets.where(F.size("items") > 1)
    return sets.where(F.col("freq") >= F.lit(least_share) * total - 1e-6).select(
        F.array_sort("items").alias("categories"), F.col("freq").alias("baskets"), (F.col("freq") / F.lit(total)).alias("share"))


def rental_return_curve(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Share of copies still out after each number of days, for each allowed rental time.

    Open rentals are counted as long as they are known to be out, until the latest time in
    ``rental``, and then leave the curve without counting as returned (the Kaplan-Meier estimate).
    Leaving them out instead would make returns look faster than they are. Rentals that were
    returned before they began are left out.
    """
    latest = rental.agg(F.max(F.greatest("rental_date", "return_date")).alias("latest"))
    until = F.coalesce("return_date", "latest")
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("rental_date"), until) / 86_400_000_000).cast("int")
    out = (
        rental.select("inventory_id", "rental_date", "return_date").crossJoin(F.broadcast(latest))  # one row
        .where("return_date IS NULL OR return_date >= rental_date")
        .groupBy("inventory_id", days.alias("days_out")).agg(F.count(F.lit(1)).alias("n"), F.count("return_date").alias("returned"))
    )
    films = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id")
    counts = out.join(films, "inventory_id").groupBy("rental_duration", "days_out").agg(F.sum("n").alias("n"), F.sum("returned").alias("returned"))
    # one row for each day from here on
    by_day = Window.partitionBy("rental_duration").orderBy("days_out")
    onwards = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = counts.withColumn("at_risk", F.sum("n").over(onwards)).where("returned > 0")
    return curve.select("rental_duration", "days_out", "at_risk", "returned",
                        F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day).alias("still_out"))


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def fee_rental_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fee_rental_attribution(t.payment, t.rental, t.inventory)


def categories_taken_together_job(spark: SparkSession, root: str) -> DataFrame:
    return categories_taken_together(Tables(spark, root))


def rental_return_curve_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rental_return_curve(t.rental, t.inventory, t.film)


# ---------------------------------------------------------------------------
# DuckDB statements of what each query returns, used by the tests.

FEE_RENTAL_ATTRIBUTION_SQL = """
WITH ranked AS (
  SELECT p.payment_id, p.customer_id, p.payment_date, p.amount, r.rental_id, r.rental_date, r.inventory_id,
    row_number() OVER (PARTITION BY p.payment_id ORDER BY r.rental_date DESC NULLS LAST, r.rental_id DESC) AS n
  FROM payment p LEFT JOIN rental r ON r.customer_id = p.customer_id AND r.rental_date <= p.payment_date
  WHERE p.rental_id IS NULL)
SELECT payment_id, customer_id, payment_date, amount, rental_id, rental_date, film_id, store_id
FROM ranked LEFT JOIN inventory USING (inventory_id) WHERE n = 1
"""

RENTAL_RETURN_CURVE_SQL = """
WITH latest AS (SELECT max(greatest(rental_date, return_date)) AS latest FROM rental),
o AS (
  SELECT rental_duration, return_date,
    CAST(date_diff('microsecond', rental_date, coalesce(return_date, latest)) // 86400000000 AS INTEGER) AS days_out
  FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id), latest
  WHERE return_date IS NULL OR return_date >= rental_date),
d AS (SELECT rental_duration, days_out, count(*) AS returned FROM o WHERE return_date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT d.rental_duration, d.days_out, count(*) AS at_risk, any_value(returned) AS returned
      FROM d JOIN o ON o.rental_duration = d.rental_duration AND o.days_out >= d.days_out GROUP BY 1, 2)
SELECT rental_duration, days_out, at_risk, returned,
  product(1 - returned / at_risk) OVER (PARTITION BY rental_duration ORDER BY days_out) AS still_out
FROM a
"""
