"""The seven rental-store reports and their variants.

Each report is a lazy DataFrame built from the store's tables. The plans avoid the
shapes that do not scale: there are no global windows (every "count per group" is a
``groupBy``), the big fact tables (payment, rental) are aggregated down to one row
per copy or per film before they meet the dimension tables, and top-k is a
per-partition top-k rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_values_with_ties
from marquee.sources.tables import Tables


# ---------------------------------------------------------------------------
# shared building blocks


def film_payment_totals(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Exact payment total and payment count per film_id.

    Payments reach a film through rental (rental_id) and inventory (inventory_id);
    payments with a null or unknown rental_id drop out. Amounts are summed per copy
    before the copy is resolved to its film, so the join with inventory sees one row
    per rented copy instead of one row per payment.
    """
    per_copy = (
        payment.select("rental_id", "amount")
        .join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )


def seconds(interval: str | F.Column) -> F.Column:
    """Whole seconds of a day-time interval, fractions dropped."""
    col = F.col(interval) if isinstance(interval, str) else interval
    return col.cast("bigint")


# ---------------------------------------------------------------------------
# report 1: films per category


def films_per_category(category: DataFrame, film_category: DataFrame) -> DataFrame:
    """Film assignments per category name; namesake ids add up, empty categories drop out."""
    return (
        film_category.select("category_id")
        .join(category.select("category_id", "name"), "category_id")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("amount"))
        .orderBy(F.col("amount").desc(), F.col("name"))
    )


def films_per_category_id(category: DataFrame, film_category: DataFrame) -> DataFrame:
    """Film assignments per category id, keeping namesake categories apart."""
    counts = film_category.groupBy("category_id").agg(F.count(F.lit(1)).alias("amount"))
    return (
        counts.join(category.select("category_id", "name"), "category_id")
        .select("category_id", "name", "amount")
        .orderBy(F.col("amount").desc(), F.col("category_id"))
    )


# ---------------------------------------------------------------------------
# report 2: actors with the most allowed rental days


def top_actors_by_rental_duration(
    actor: DataFrame, film_actor: DataFrame, film: DataFrame, k: int = 10
) -> DataFrame:
    """The k actor names with the largest sum of their films' allowed rental days.

    Namesake actors merge. Ties are broken by first and last name ascending.
    """
    per_actor = (
        film_actor.select("actor_id", "film_id")
        .join(film.select("film_id", "rental_duration"), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rental_duration").alias("total"))
    )
    return (
        per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .groupBy("first_name", "last_name")
        .agg(F.sum("total").alias("total_rental_duration"))
        .orderBy(F.col("total_rental_duration").desc(), "first_name", "last_name")
        .limit(k)
    )


# ---------------------------------------------------------------------------
# report 3: category with the highest revenue


def revenue_by_category(
    category: DataFrame,
    film_category: DataFrame,
    film: DataFrame,
    inventory: DataFrame,
    rental: DataFrame,
    payment: DataFrame,
) -> DataFrame:
    """Payment total, payment count and dense revenue rank for every category name.

    A film listed under two categories counts fully in each; namesake ids merge.
    """
    per_film = film_payment_totals(payment, rental, inventory).join(
        film.select("film_id"), "film_id"
    )
    totals = (
        per_film.join(film_category.select("film_id", "category_id"), "film_id")
        .join(category.select("category_id", "name"), "category_id")
        .groupBy("name")
        .agg(
            F.sum("revenue").cast("decimal(15,2)").alias("payment_amount"),
            F.sum("payments").alias("payments"),
        )
    )
    # One row per category name: the window below ranks a small, bounded table.
    return totals.withColumn(
        "revenue_rank",
        F.dense_rank().over(Window.orderBy(F.col("payment_amount").desc())),
    )


def top_revenue_category(
    category: DataFrame,
    film_category: DataFrame,
    film: DataFrame,
    inventory: DataFrame,
    rental: DataFrame,
    payment: DataFrame,
) -> DataFrame:
    """The category name with the greatest payment total; ties go to the smallest name."""
    return (
        revenue_by_category(category, film_category, film, inventory, rental, payment)
        .select("name", "payment_amount")
        .orderBy(F.col("payment_amount").desc(), F.col("name"))
        .limit(1)
    )


# ---------------------------------------------------------------------------
# report 4: films without a copy


def unstocked_films(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Title of every film with no inventory copy (one row per film, titles may repeat)."""
    return film.join(inventory.select("film_id"), "film_id", "left_anti").select("title")


# ---------------------------------------------------------------------------
# report 5: actors with the most films in one category


def _category_actor_counts(
    category: DataFrame,
    film_category: DataFrame,
    film: DataFrame,
    film_actor: DataFrame,
    category_name: str,
) -> DataFrame:
    films = (
        category.where(F.col("name") == category_name)
        .select("category_id")
        .join(film_category.select("category_id", "film_id"), "category_id")
        .join(film.select("film_id"), "film_id")
    )
    return (
        films.join(film_actor.select("film_id", "actor_id"), "film_id")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("quantity"))
    )


def top_children_actors(
    category: DataFrame,
    film_category: DataFrame,
    film: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    category_name: str = "Children",
    k: int = 3,
    by: str = "name",
) -> DataFrame:
    """Actors whose film count in one category is among the k largest distinct counts.

    ``by="name"`` merges namesake actors; ``by="id"`` keeps them apart (the output then
    may hold identical rows). The category name matches exactly, case included.
    """
    counts = _category_actor_counts(category, film_category, film, film_actor, category_name)
    named = counts.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    if by == "name":
        grouped = named.groupBy("first_name", "last_name").agg(F.sum("quantity").alias("quantity"))
    elif by == "id":
        grouped = named.select("first_name", "last_name", "quantity")
    else:
        raise ValueError(f"by must be 'name' or 'id', not {by!r}")
    return (
        top_k_values_with_ties(grouped, "quantity", k)
        .select("first_name", "last_name", "quantity")
        .orderBy(F.col("quantity").desc(), "first_name", "last_name")
    )


# ---------------------------------------------------------------------------
# report 6: active and inactive renters per city


def city_customer_activity(renter: DataFrame, city: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Active and inactive renter counts per city.

    With ``distinct_rows=False`` each city_id gives a row: active_quantity sums the
    flag and inactive_quantity counts flags equal to 0. With ``distinct_rows=True``
    inactive_quantity sums ``|active - 1|`` and identical (city, counts) rows collapse.
    """
    inactive = (
        F.sum(F.abs(F.col("active") - 1)) if distinct_rows else F.count_if(F.col("active") == 0)
    )
    per_city = renter.groupBy("city_id").agg(
        F.sum("active").alias("active_quantity"), inactive.alias("inactive_quantity")
    )
    out = per_city.join(city.select("city_id", "city"), "city_id").select(
        "city",
        F.col("active_quantity").cast("bigint").alias("active_quantity"),
        F.col("inactive_quantity").cast("bigint").alias("inactive_quantity"),
    )
    if distinct_rows:
        out = out.distinct()
    return out.orderBy(F.col("inactive_quantity").desc(), "city")


# ---------------------------------------------------------------------------
# report 7: category with the most completed rental time per city group


def returned_rental_time_by_film(
    rental: DataFrame, renter: DataFrame, city: DataFrame, inventory: DataFrame, film: DataFrame,
    city_flags: dict[str, F.Column],
) -> DataFrame:
    """Completed rental time per film for renters of flagged cities.

    ``city_flags`` maps a flag name to a predicate on ``city``; cities matching none
    are dropped before the rental table is joined. The result has one row per
    (film_id, flags) with the summed interval ``duration`` and the ``rentals`` count.
    """
    flags = list(city_flags)
    cities = city.select("city_id", *[pred.alias(name) for name, pred in city_flags.items()])
    if flags:
        cities = cities.where(F.greatest(*[F.col(f) for f in flags]))
    renters = renter.select("customer_id", "city_id").join(cities, "city_id").drop("city_id")
    per_copy = (
        rental.where(F.col("return_date").isNotNull())
        .select("customer_id", "inventory_id", (F.col("return_date") - F.col("rental_date")).alias("d"))
        .join(renters, "customer_id")
        .groupBy("inventory_id", *flags)
        .agg(F.sum("d").alias("d"), F.count(F.lit(1)).alias("n"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id")
        .groupBy("film_id", *flags)
        .agg(F.sum("d").alias("duration"), F.sum("n").alias("rentals"))
    )


def top_category_by_city_group(
    city: DataFrame,
    renter: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """Category with the most completed rental time, for two city groups.

    Group one: city names starting with 'A' or 'a'. Group two: names containing '-'.
    A city can be in both. Each group gives its top category (ties to the smallest
    name), group one first; an empty group gives no row. Durations are summed as
    intervals and reported in whole seconds.
    """
    flags = {
        "g1": F.col("city").startswith("A") | F.col("city").startswith("a"),
        "g2": F.col("city").contains("-"),
    }
    per_film = returned_rental_time_by_film(rental, renter, city, inventory, film, flags)
    per_name = (
        per_film.join(film_category.select("film_id", "category_id"), "film_id")
        .join(category.select("category_id", "name"), "category_id")
        .groupBy("name")
        .agg(
            F.sum(F.when(F.col("g1"), F.col("duration"))).alias("t1"),
            F.sum(F.when(F.col("g2"), F.col("duration"))).alias("t2"),
        )
    )
    # per_name holds one row per category name, so ranking it is cheap.
    long = per_name.select(
        "name", F.inline(F.array(
            F.struct(F.lit(1).alias("grp"), F.col("t1").alias("total")),
            F.struct(F.lit(2).alias("grp"), F.col("t2").alias("total")),
        ))
    ).where(F.col("total").isNotNull())
    best = long.withColumn(
        "rn", F.row_number().over(Window.partitionBy("grp").orderBy(F.col("total").desc(), "name"))
    ).where(F.col("rn") == 1)
    return best.orderBy("grp").select(
        F.col("name").alias("category_name"), seconds("total").alias("total_duration")
    )


# ---------------------------------------------------------------------------
# all seven reports in one run


def rental_reports(t: Tables) -> dict[str, DataFrame]:
    """All seven reports over one set of bound tables, keyed by report name."""
    return {
        "films_per_category": films_per_category(t.category, t.film_category),
        "top_actors_by_rental_duration": top_actors_by_rental_duration(t.actor, t.film_actor, t.film),
        "top_revenue_category": top_revenue_category(
            t.category, t.film_category, t.film, t.inventory, t.rental, t.payment
        ),
        "unstocked_films": unstocked_films(t.film, t.inventory),
        "top_children_actors": top_children_actors(
            t.category, t.film_category, t.film, t.film_actor, t.actor
        ),
        "city_customer_activity": city_customer_activity(t.renter, t.city),
        "top_category_by_city_group": top_category_by_city_group(
            t.city, t.renter, t.rental, t.inventory, t.film, t.film_category, t.category
        ),
    }


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def films_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return films_per_category(t.category, t.film_category)


def films_per_category_id_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return films_per_category_id(t.category, t.film_category)


def top_actors_by_rental_duration_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_actors_by_rental_duration(t.actor, t.film_actor, t.film)


def revenue_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_by_category(t.category, t.film_category, t.film, t.inventory, t.rental, t.payment)


def top_revenue_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_revenue_category(t.category, t.film_category, t.film, t.inventory, t.rental, t.payment)


def unstocked_films_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unstocked_films(t.film, t.inventory)


def top_children_actors_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_children_actors(t.category, t.film_category, t.film, t.film_actor, t.actor)


def top_children_actors_by_id_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_children_actors(t.category, t.film_category, t.film, t.film_actor, t.actor, by="id")


def city_customer_activity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_customer_activity(t.renter, t.city)


def city_customer_activity_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_customer_activity(t.renter, t.city, distinct_rows=True)


def top_category_by_city_group_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_category_by_city_group(
        t.city, t.renter, t.rental, t.inventory, t.film, t.film_category, t.category
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what each report returns, used by the tests.

FILMS_PER_CATEGORY_SQL = """
SELECT c.name, count(*) AS amount
FROM category c JOIN film_category fc ON c.category_id = fc.category_id
GROUP BY c.name
"""

FILMS_PER_CATEGORY_ID_SQL = """
SELECT c.category_id, c.name, count(*) AS amount
FROM category c JOIN film_category fc ON c.category_id = fc.category_id
GROUP BY c.category_id, c.name
"""

TOP_ACTORS_BY_RENTAL_DURATION_SQL = """
SELECT a.first_name, a.last_name, CAST(sum(f.rental_duration) AS BIGINT) AS total_rental_duration
FROM actor a JOIN film_actor fa USING (actor_id) JOIN film f USING (film_id)
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2
LIMIT 10
"""

REVENUE_BY_CATEGORY_SQL = """
WITH t AS (
  SELECT c.name, CAST(sum(p.amount) AS DECIMAL(15,2)) AS payment_amount, count(*) AS payments
  FROM category c JOIN film_category fc USING (category_id) JOIN film f USING (film_id)
  JOIN inventory i USING (film_id) JOIN rental r USING (inventory_id)
  JOIN payment p ON p.rental_id = r.rental_id
  GROUP BY c.name)
SELECT *, CAST(dense_rank() OVER (ORDER BY payment_amount DESC) AS INTEGER) AS revenue_rank FROM t
"""

TOP_REVENUE_CATEGORY_SQL = """
SELECT c.name, CAST(sum(p.amount) AS DECIMAL(15,2)) AS payment_amount
FROM category c JOIN film_category fc USING (category_id) JOIN film f USING (film_id)
JOIN inventory i USING (film_id) JOIN rental r USING (inventory_id)
JOIN payment p ON p.rental_id = r.rental_id
GROUP BY c.name ORDER BY 2 DESC, 1 LIMIT 1
"""

CITY_CUSTOMER_ACTIVITY_SQL = """
SELECT ci.city, CAST(sum(r.active) AS BIGINT) AS active_quantity,
       count(*) FILTER (WHERE r.active = 0) AS inactive_quantity
FROM renter r JOIN city ci USING (city_id)
GROUP BY ci.city_id, ci.city
"""

CITY_CUSTOMER_ACTIVITY_DISTINCT_SQL = """
SELECT DISTINCT ci.city, CAST(sum(r.active) AS BIGINT) AS active_quantity,
       CAST(sum(abs(r.active - 1)) AS BIGINT) AS inactive_quantity
FROM renter r JOIN city ci USING (city_id)
GROUP BY ci.city_id, ci.city
"""
