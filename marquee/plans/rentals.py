"""Analytics over the rental store: revenue, utilisation, behaviour and data checks.

Plans follow three rules so they hold at scale:

* Fact tables (rental, payment) are aggregated to the coarsest key the answer allows
  (per copy, per film, per month) before they meet dimension tables, since Spark does
  not push aggregates below joins by itself.
* Per-renter sequences (running totals, gaps, visits) use the operators in
  ``marquee.operators.sequences``, which cut them into pieces: one renter holds about a tenth of all rentals, and
  a plain per-renter window would sort all of them in one task.
* Global values (the last rental time) are scalar subqueries, not cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalized
from marquee.operators.ranking import rank_within
from marquee.operators.sequences import range_buckets, with_previous, with_running_sum
from marquee.plans.reports import film_payment_totals, returned_rental_time_by_film, seconds
from marquee.session import stored
from marquee.sources.tables import Tables

DAY_US = 86_400 * 1_000_000


def micros_between(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def whole_seconds(us: Column) -> Column:
    """Whole seconds of a microsecond count, truncated toward zero."""
    return (us / F.lit(1_000_000)).cast("bigint")


def month_start(ts: str) -> Column:
    return F.trunc(F.col(ts), "month")


# ---------------------------------------------------------------------------
# revenue


def film_revenue_top3_per_category(
    category: DataFrame, film_category: DataFrame, film: DataFrame, inventory: DataFrame,
    rental: DataFrame, payment: DataFrame, k: int = 3,
) -> DataFrame:
    """Per category name, the films whose revenue is among the k highest distinct revenues."""
    per_film = film_payment_totals(payment, rental, inventory)
    rows = (
        per_film.join(film.select("film_id", "title"), "film_id")
        .join(film_category.select("film_id", "category_id"), "film_id")
        .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
        # namesake ids merge; a film listed under both namesake ids appears once
        .groupBy("category_name", "film_id", "title")
        .agg(F.first("revenue").alias("revenue"))
    )
    return rank_within(
        rows, ["category_name"], [F.col("revenue").desc()], k, name="revenue_rank"
    ).select(
        "category_name", "film_id", "title",
        F.col("revenue").cast("decimal(15,2)").alias("revenue"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    )


def customer_lifetime_value(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals, total paid and first and last rental time of every renter."""
    rentals = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    paid = payment.groupBy("customer_id").agg(F.sum("amount").alias("total_paid"))
    return (
        renter.select("customer_id")
        .join(rentals, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce("total_paid", F.lit(0)).cast("decimal(15,2)").alias("total_paid"),
            "first_rental",
            "last_rental",
        )
    )


def monthly_revenue_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payment total and count per (store of the rented copy, calendar month)."""
    per_copy = (
        payment.select("rental_id", "amount", month_start("payment_date").alias("month"))
        .join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id", "month")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "month")
        .agg(
            F.sum("revenue").cast("decimal(15,2)").alias("revenue"),
            F.sum("payments").cast("bigint").alias("payments"),
        )
    )


def staff_revenue_by_month(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payment total and count per (staff member, store of the rented copy, calendar month).

    Payments whose rental or copy is missing are kept under a null store, so the rows add up
    to the whole payment table. Payments are joined by rental_id, which is unique in rental.
    """
    store = rental.select("rental_id", "inventory_id").join(inventory.select("inventory_id", "store_id"), "inventory_id")
    return (
        payment.select("rental_id", "staff_id", "amount", month_start("payment_date").alias("month"))
        .join(store.select("rental_id", "store_id"), "rental_id", "left")
        .groupBy("staff_id", "store_id", "month")
        .agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )


def film_rating_mix_by_city(rental: DataFrame, renter: DataFrame, city: DataFrame, inventory: DataFrame,
                            film: DataFrame) -> DataFrame:
    """Rentals per city and film rating, and their share of the city's rentals.

    Rentals are counted per renter and copy before they meet the other tables.
    """
    counts = rental.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_rating = (
        counts.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "rating"), "film_id")
        .join(renter.select("customer_id", "city_id"), "customer_id")
        .groupBy("city_id", "rating").agg(F.sum("n").alias("rentals"))
    )
    share = F.col("rentals") / F.sum("rentals").over(Window.partitionBy("city_id"))
    return per_rating.join(city.select("city_id", "city"), "city_id").select(
        "city_id", "city", "rating", "rentals", share.alias("share")
    )


def revenue_rollup_store_category_month(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """Revenue by store, category and month with subtotals and a grand total (ROLLUP).

    Copies get their film's categories before they meet the payments, so revenue per copy and month
    is added up straight to few rows per store, category and month.
    """
    per_copy = (
        payment.select("rental_id", "amount", month_start("payment_date").alias("month"))
        .join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id", "month")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    copies = inventory.select("inventory_id", "film_id", "store_id").join(
        film_category.select("film_id", "category_id"), "film_id"
    ).select("inventory_id", "store_id", "category_id")
    per_category = (
        per_copy.join(copies, "inventory_id")
        .groupBy("store_id", "category_id", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )
    rows = per_category.join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
    return rows.rollup("store_id", "category_name", "month").agg(
        F.sum("revenue").cast("decimal(15,2)").alias("revenue"),
        F.sum("payments").cast("bigint").alias("payments"),
    )


def actor_revenue(
    actor: DataFrame, film_actor: DataFrame, inventory: DataFrame, rental: DataFrame,
    payment: DataFrame,
) -> DataFrame:
    """Film count and attributed payment revenue of every actor."""
    per_film = film_payment_totals(payment, rental, inventory)
    links = film_actor.select("actor_id", "film_id")
    films = links.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
    revenue = links.join(per_film, "film_id").groupBy("actor_id").agg(
        F.sum("revenue").alias("revenue")
    )
    return (
        actor.select("actor_id", "first_name", "last_name")
        .join(films, "actor_id", "left")
        .join(revenue, "actor_id", "left")
        .select(
            "actor_id", "first_name", "last_name",
            F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(15,2)").alias("revenue"),
        )
    )


# ---------------------------------------------------------------------------
# rentals and copies


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals kept longer than the film's allowed days, with the excess seconds."""
    rows = (
        rental.where(F.col("return_date").isNotNull())
        .select("rental_id", "customer_id", "inventory_id",
                micros_between("rental_date", "return_date").alias("us"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "rental_duration"), "film_id")
    )
    excess = F.col("us") - F.col("rental_duration").cast("bigint") * F.lit(DAY_US)
    return rows.where(excess > 0).select(
        "rental_id", "customer_id", "film_id", "rental_duration",
        whole_seconds(excess).alias("late_seconds"),
    )


def open_rentals_by_customer(rental: DataFrame) -> DataFrame:
    """Renters with copies still out: how many and the oldest rental time."""
    return (
        rental.where(F.col("return_date").isNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("open_rentals"), F.min("rental_date").alias("oldest_open"))
    )


def inventory_utilization(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Rental count, total time out and last rental of every copy."""
    use = rental.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum(F.col("return_date") - F.col("rental_date")).alias("out"),
        F.max("rental_date").alias("last_rental"),
    )
    return inventory.select("inventory_id", "film_id", "store_id").join(use, "inventory_id", "left").select(
        "inventory_id", "film_id", "store_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce(seconds("out"), F.lit(0)).cast("bigint").alias("rented_seconds"),
        "last_rental",
    )


def repeat_film_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(renter, film) pairs rented two or more times, over any copy."""
    per_copy = rental.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("customer_id", "film_id")
        .agg(F.sum("n").cast("bigint").alias("rentals"))
        .where(F.col("rentals") >= 2)
    )


def late_entered_rentals(rental: DataFrame, days: int = 7) -> DataFrame:
    """Rentals whose last_update lies more than ``days`` after their last event."""
    event = F.coalesce(F.col("return_date"), F.col("rental_date"))
    delay = F.timestamp_diff("MICROSECOND", event, F.col("last_update"))
    return rental.where(delay > F.lit(days * DAY_US)).select(
        "rental_id", "rental_date", "last_update", whole_seconds(delay).alias("delay_seconds")
    )


def category_rental_time_by_city(
    city: DataFrame, renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
    film_category: DataFrame, category: DataFrame,
) -> DataFrame:
    """Completed rental count and time per (city, category name)."""
    per_copy = (
        rental.where(F.col("return_date").isNotNull())
        .select("customer_id", "inventory_id", (F.col("return_date") - F.col("rental_date")).alias("d"))
        .join(renter.select("customer_id", "city_id"), "customer_id")
        .groupBy("inventory_id", "city_id")
        .agg(F.sum("d").alias("d"), F.count(F.lit(1)).alias("n"))
    )
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id")
        .groupBy("film_id", "city_id")
        .agg(F.sum("d").alias("d"), F.sum("n").alias("n"))
    )
    per_name = (
        per_film.join(film_category.select("film_id", "category_id"), "film_id")
        .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
        .groupBy("city_id", "category_name")
        .agg(F.sum("d").alias("d"), F.sum("n").alias("rentals"))
    )
    return per_name.join(city.select("city_id", "city"), "city_id").select(
        "city_id", "city", "category_name",
        F.col("rentals").cast("bigint").alias("rentals"),
        seconds("d").alias("total_seconds"),
    )


def rental_duration_stats_by_category(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """Count, extremes and mean of completed rental durations per category name."""
    per_film = (
        rental.where(F.col("return_date").isNotNull())
        .select("inventory_id", micros_between("rental_date", "return_date").alias("us"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id")
        .groupBy("film_id")
        .agg(
            F.count(F.lit(1)).alias("n"), F.min("us").alias("lo"),
            F.max("us").alias("hi"), F.sum("us").alias("total"),
        )
    )
    per_name = (
        per_film.join(film_category.select("film_id", "category_id"), "film_id")
        .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
        .groupBy("category_name")
        .agg(
            F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
        )
    )
    return per_name.select(
        "category_name",
        F.col("n").cast("bigint").alias("rentals"),
        whole_seconds(F.col("lo")).alias("min_seconds"),
        whole_seconds(F.col("hi")).alias("max_seconds"),
        (F.col("total").cast("double") / F.col("n") / F.lit(1e6)).alias("avg_seconds"),
    )


# ---------------------------------------------------------------------------
# renters


def last_rental_time(rental: DataFrame) -> Column:
    """The greatest rental_date of the table, as a scalar subquery."""
    return rental.select(F.max("rental_date")).scalar()


def inactive_customers_renting(renter: DataFrame, rental: DataFrame, days: int = 30) -> DataFrame:
    """Renters flagged inactive who rented within the last ``days`` of the data."""
    cutoff = last_rental_time(rental) - F.make_dt_interval(F.lit(days))
    per_customer = rental.groupBy("customer_id").agg(
        F.count_if(F.col("rental_date") > cutoff).alias("recent_rentals"),
        F.max("rental_date").alias("last_rental"),
    )
    return (
        renter.where(F.col("active") == 0)
        .select("customer_id")
        .join(per_customer.where(F.col("recent_rentals") > 0), "customer_id")
        .select("customer_id", F.col("recent_rentals").cast("bigint"), "last_rental")
    )


def dormant_renters(renter: DataFrame, rental: DataFrame, days: int = 90) -> DataFrame:
    """Renters whose last rental is more than ``days`` before the end of the data, or none."""
    end = last_rental_time(rental)
    last = rental.groupBy("customer_id").agg(F.max("rental_date").alias("last_rental"))
    since_us = F.timestamp_diff("MICROSECOND", F.col("last_rental"), end)
    return (
        renter.select("customer_id", "active")
        .join(last, "customer_id", "left")
        .where(F.col("last_rental").isNull() | (since_us > F.lit(days * DAY_US)))
        .select(
            "customer_id", "last_rental",
            F.floor(since_us / F.lit(DAY_US)).cast("int").alias("days_since"),
            "active",
        )
    )


def monthly_cohort_retention(rental: DataFrame) -> DataFrame:
    """Distinct renters active in each month after their first rental month, per cohort."""
    active = rental.select("customer_id", month_start("rental_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = (F.year("month") * 12 + F.month("month")) - (
        F.year("cohort_month") * 12 + F.month("cohort_month")
    )
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_running_spend(payment: DataFrame) -> DataFrame:
    """Running total of each customer's payments in (payment_date, payment_id) order."""
    out = with_running_sum(
        payment.select("payment_id", "customer_id", "payment_date", "amount"),
        key=["customer_id"],
        order=["payment_date", "payment_id"],
        value="amount",
        name="running_total",
    )
    return out.withColumn("running_total", F.col("running_total").cast("decimal(15,2)"))


def _rentals_with_previous(rental: DataFrame, carry: list[str]) -> DataFrame:
    return with_previous(
        rental,
        key=["customer_id"],
        order=["rental_date", "rental_id"],
        carry=carry,
    )


def rental_gaps_per_customer(rental: DataFrame) -> DataFrame:
    """Mean and longest gap between consecutive rentals of renters with two or more."""
    seq = _rentals_with_previous(rental.select("customer_id", "rental_date", "rental_id"), [])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_rental_date"), F.col("rental_date"))
    return (
        seq.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.avg(gap).alias("avg_us"),
            F.max(gap).alias("max_us"),
        )
        .where(F.col("rentals") >= 2)
        .select(
            "customer_id", "rentals",
            (F.col("avg_us") / F.lit(1e6)).alias("avg_gap_seconds"),
            whole_seconds(F.col("max_us")).alias("max_gap_seconds"),
        )
    )


def rental_visits(rental: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Each renter's runs of rentals that start at most ``gap_seconds`` apart."""
    pieces = range_buckets(rental.select("customer_id", "rental_date", "rental_id"), ["customer_id"], "rental_date")
    seq = _rentals_with_previous(pieces, [])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_rental_date"), F.col("rental_date"))
    starts = seq.withColumn(
        "starts_visit",
        F.when(F.col("prev_rental_date").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0),
    )
    numbered = with_running_sum(
        starts, ["customer_id"], ["rental_date", "rental_id"], "starts_visit", "visit_no",
    )
    return numbered.groupBy("customer_id", "visit_no").agg(
        F.min("rental_date").alias("visit_start"),
        F.max("rental_date").alias("visit_end"),
        F.count(F.lit(1)).alias("rentals"),
    ).drop("visit_no")


def film_next_rental_pairs(rental: DataFrame, inventory: DataFrame, gap_seconds: int = 3600,
                           min_occurrences: int = 2) -> DataFrame:
    """Unordered film pairs rented back to back by one renter within ``gap_seconds``."""
    rows = rental.select("customer_id", "rental_date", "rental_id", "inventory_id").join(
        inventory.select("inventory_id", "film_id"), "inventory_id"
    )
    seq = _rentals_with_previous(stored(rows.drop("inventory_id"), "rented-films"), ["film_id"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_rental_date"), F.col("rental_date"))
    pairs = seq.where(
        F.col("prev_film_id").isNotNull()
        & (gap <= F.lit(gap_seconds * 1_000_000))
        & (F.col("prev_film_id") != F.col("film_id"))
    )
    return (
        pairs.groupBy(
            F.least("film_id", "prev_film_id").alias("film_a"),
            F.greatest("film_id", "prev_film_id").alias("film_b"),
        )
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= min_occurrences)
    )


# ---------------------------------------------------------------------------
# data checks


def payment_reconciliation(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Mismatches between rentals and payments, one row per finding.

    Payments with a null rental_id are classified without a join: in a join they
    would all land on one shuffle partition.
    """
    r = rental.select("rental_id", F.col("customer_id").alias("r_customer"))
    p = payment.select("payment_id", "rental_id", "customer_id")
    unpaid = r.join(p.select("rental_id").where(F.col("rental_id").isNotNull()), "rental_id", "left_anti").select(
        F.lit("unpaid_rental").alias("kind"), "rental_id",
        F.lit(None).cast("bigint").alias("payment_id"), F.col("r_customer").alias("customer_id"),
    )
    without = p.where(F.col("rental_id").isNull()).select(
        F.lit("payment_without_rental").alias("kind"), "rental_id", "payment_id", "customer_id"
    )
    matched = p.where(F.col("rental_id").isNotNull()).join(r, "rental_id", "left")
    kind = (
        F.when(F.col("r_customer").isNull(), F.lit("unknown_rental"))
        .when(~F.col("customer_id").eqNullSafe(F.col("r_customer")), F.lit("customer_mismatch"))
    )
    other = matched.select(kind.alias("kind"), "rental_id", "payment_id", "customer_id").where(
        F.col("kind").isNotNull()
    )
    return unpaid.unionByName(without).unionByName(other)


INTEGRITY_RELATIONS = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("renter", "city_id", "city", "city_id"),
]


def rental_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Referencing rows and orphans for each reference between the store's tables.

    Parent key columns are primary keys, so a left join against them never multiplies
    child rows; every relation is reported, also when it has no orphans.
    """
    parts = []
    for child, ccol, parent, pcol in INTEGRITY_RELATIONS:
        refs = tables[child].select(F.col(ccol).alias("k")).where(F.col("k").isNotNull())
        keys = tables[parent].select(F.col(pcol).alias("k"), F.lit(True).alias("found"))
        parts.append(
            refs.join(keys, "k", "left").agg(
                F.count(F.lit(1)).alias("referencing_rows"),
                F.count_if(F.col("found").isNull()).alias("orphan_rows"),
            ).select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "*")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def city_namesake_conflicts(city: DataFrame, renter: DataFrame) -> DataFrame:
    """City names that collide after trimming white space and lower-casing.

    One row per normalised name held by two or more city ids, with the number of raw
    spellings and of renters living in those cities.
    """
    renters = renter.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        city.select("city_id", "city", normalized(F.col("city")).alias("name_norm"))
        .join(renters, "city_id", "left")
        .groupBy("name_norm")
        .agg(
            F.countDistinct("city_id").alias("city_ids"),
            F.countDistinct("city").alias("variants"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("renters"),
        )
        .where(F.col("city_ids") >= 2)
    )


# ---------------------------------------------------------------------------
# approximate answers


def distinct_renters_per_film_approx(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Approximate distinct renters per film from mergeable HyperLogLog sketches.

    Sketches are built per copy (partial aggregation happens before the shuffle) and
    merged per film, so no per-film set of renters is ever materialised.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.hll_sketch_agg("customer_id", 14).alias("s"))
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.hll_union_agg("s").alias("s"))
        .select("film_id", F.hll_sketch_estimate("s").cast("double").alias("renters_estimate"))
    )


def rental_duration_percentiles_approx(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
    category: DataFrame, k: int = 2048,
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile rental duration per category name.

    KLL quantile sketches are built per film and merged per category name; their rank
    error at ``k=2048`` is far below the 1% allowed.
    """
    per_film = (
        rental.where(F.col("return_date").isNotNull())
        .select("inventory_id", whole_seconds(micros_between("rental_date", "return_date")).alias("s"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id")
        .groupBy("film_id")
        .agg(F.kll_sketch_agg_bigint("s", k).alias("sk"), F.count(F.lit(1)).alias("n"))
    )
    per_name = (
        per_film.join(film_category.select("film_id", "category_id"), "film_id")
        .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
        .groupBy("category_name")
        .agg(F.kll_merge_agg_bigint("sk", k).alias("sk"), F.sum("n").alias("rentals"))
    )
    def q(p: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("sk", F.lit(p)).cast("bigint")

    return per_name.select(
        "category_name", F.col("rentals").cast("bigint"),
        q(0.5).alias("p50_seconds"), q(0.9).alias("p90_seconds"), q(0.99).alias("p99_seconds"),
    )


def heavy_hitter_customers_approx(payment: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers with at least ``share`` of all payment rows.

    Counting per customer is a partially aggregated ``groupBy`` (one row per customer
    and map task before the shuffle), so the hot customer costs nothing extra; the
    counts are exact, which is within any error allowance.
    """
    total = payment.select(F.count(F.lit(1))).scalar()
    return (
        payment.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("payments_estimate"))
        .where(F.col("payments_estimate") >= total * F.lit(share))
    )


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def film_revenue_top3_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return film_revenue_top3_per_category(t.category, t.film_category, t.film, t.inventory, t.rental, t.payment)


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_lifetime_value(t.renter, t.rental, t.payment)


def monthly_revenue_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_revenue_by_store(t.payment, t.rental, t.inventory)


def staff_revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staff_revenue_by_month(t.payment, t.rental, t.inventory)


def film_rating_mix_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return film_rating_mix_by_city(t.rental, t.renter, t.city, t.inventory, t.film)


def revenue_rollup_store_category_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_rollup_store_category_month(t.payment, t.rental, t.inventory, t.film_category, t.category)


def actor_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return actor_revenue(t.actor, t.film_actor, t.inventory, t.rental, t.payment)


def overdue_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return overdue_rentals(t.rental, t.inventory, t.film)


def open_rentals_by_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return open_rentals_by_customer(Tables(spark, root).rental)


def inventory_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory_utilization(t.inventory, t.rental)


def repeat_film_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repeat_film_rentals(t.rental, t.inventory)


def late_entered_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_entered_rentals(Tables(spark, root).rental)


def category_rental_time_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_rental_time_by_city(t.city, t.renter, t.rental, t.inventory, t.film, t.film_category, t.category)


def rental_duration_stats_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rental_duration_stats_by_category(t.rental, t.inventory, t.film, t.film_category, t.category)


def inactive_customers_renting_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inactive_customers_renting(t.renter, t.rental)


def dormant_renters_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dormant_renters(t.renter, t.rental)


def monthly_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_cohort_retention(Tables(spark, root).rental)


def customer_running_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_running_spend(Tables(spark, root).payment)


def rental_gaps_per_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_gaps_per_customer(Tables(spark, root).rental)


def rental_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_visits(Tables(spark, root).rental)


def film_next_rental_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return film_next_rental_pairs(t.rental, t.inventory)


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_reconciliation(t.rental, t.payment)


def rental_integrity_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = {child for child, _, _, _ in INTEGRITY_RELATIONS} | {p for _, _, p, _ in INTEGRITY_RELATIONS}
    return rental_integrity_check({name: t[name] for name in names})


def city_namesake_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_namesake_conflicts(t.city, t.renter)


def distinct_renters_per_film_approx_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return distinct_renters_per_film_approx(t.rental, t.inventory)


def rental_duration_percentiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rental_duration_percentiles_approx(t.rental, t.inventory, t.film, t.film_category, t.category)


def heavy_hitter_customers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_customers_approx(Tables(spark, root).payment)


# ---------------------------------------------------------------------------
# DuckDB statements of what each query returns, used by the tests.

_US = "date_diff('microsecond', {a}, {b})"
_SECS = "CAST(sign({x}) * (abs({x}) // 1000000) AS BIGINT)"

FILM_REVENUE_TOP3_PER_CATEGORY_SQL = """
WITH fr AS (
  SELECT i.film_id, sum(p.amount) AS revenue
  FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i USING (inventory_id)
  GROUP BY i.film_id),
rows AS (
  SELECT DISTINCT c.name AS category_name, f.film_id, f.title, fr.revenue
  FROM fr JOIN film f USING (film_id) JOIN film_category fc USING (film_id)
  JOIN category c USING (category_id)),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY category_name ORDER BY revenue DESC) AS rk FROM rows)
SELECT category_name, film_id, title, CAST(revenue AS DECIMAL(15,2)) AS revenue,
       CAST(rk AS INTEGER) AS revenue_rank
FROM ranked WHERE rk <= 3
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT c.customer_id,
  (SELECT count(*) FROM rental r WHERE r.customer_id = c.customer_id) AS rentals,
  CAST(coalesce((SELECT sum(amount) FROM payment p WHERE p.customer_id = c.customer_id), 0)
       AS DECIMAL(15,2)) AS total_paid,
  (SELECT min(rental_date) FROM rental r WHERE r.customer_id = c.customer_id) AS first_rental,
  (SELECT max(rental_date) FROM rental r WHERE r.customer_id = c.customer_id) AS last_rental
FROM renter c
"""

MONTHLY_REVENUE_BY_STORE_SQL = """
SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
  CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i USING (inventory_id)
GROUP BY 1, 2
"""

REVENUE_ROLLUP_STORE_CATEGORY_MONTH_SQL = """
SELECT i.store_id, c.name AS category_name, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
  CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i USING (inventory_id)
JOIN film_category fc ON fc.film_id = i.film_id JOIN category c USING (category_id)
GROUP BY ROLLUP (1, 2, 3)
"""

ACTOR_REVENUE_SQL = """
WITH fr AS (
  SELECT i.film_id, sum(p.amount) AS revenue
  FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i USING (inventory_id)
  GROUP BY i.film_id)
SELECT a.actor_id, a.first_name, a.last_name,
  (SELECT count(*) FROM film_actor fa WHERE fa.actor_id = a.actor_id) AS films,
  CAST(coalesce((SELECT sum(fr.revenue) FROM film_actor fa JOIN fr USING (film_id)
                 WHERE fa.actor_id = a.actor_id), 0) AS DECIMAL(15,2)) AS revenue
FROM actor a
"""

OVERDUE_RENTALS_SQL = f"""
WITH x AS (
  SELECT r.rental_id, r.customer_id, f.film_id, f.rental_duration,
    {_US.format(a="r.rental_date", b="r.return_date")} - f.rental_duration * 86400000000 AS ex
  FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
  WHERE r.return_date IS NOT NULL)
SELECT rental_id, customer_id, film_id, rental_duration, {_SECS.format(x="ex")} AS late_seconds
FROM x WHERE ex > 0
"""

OPEN_RENTALS_BY_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS open_rentals, min(rental_date) AS oldest_open
FROM rental WHERE return_date IS NULL GROUP BY 1
"""

INVENTORY_UTILIZATION_SQL = f"""
SELECT i.inventory_id, i.film_id, i.store_id, count(r.rental_id) AS rentals,
  {_SECS.format(x="coalesce(sum(" + _US.format(a="r.rental_date", b="r.return_date") + "), 0)")} AS rented_seconds,
  max(r.rental_date) AS last_rental
FROM inventory i LEFT JOIN rental r USING (inventory_id)
GROUP BY 1, 2, 3
"""

REPEAT_FILM_RENTALS_SQL = """
SELECT r.customer_id, i.film_id, count(*) AS rentals
FROM rental r JOIN inventory i USING (inventory_id) GROUP BY 1, 2 HAVING count(*) >= 2
"""

LATE_ENTERED_RENTALS_SQL = f"""
WITH x AS (
  SELECT rental_id, rental_date, last_update,
    {_US.format(a="coalesce(return_date, rental_date)", b="last_update")} AS d FROM rental)
SELECT rental_id, rental_date, last_update, {_SECS.format(x="d")} AS delay_seconds
FROM x WHERE d > 7 * 86400000000
"""

CATEGORY_RENTAL_TIME_BY_CITY_SQL = f"""
WITH x AS (
  SELECT ci.city_id, ci.city, cat.name AS category_name, count(*) AS rentals,
    sum({_US.format(a="r.rental_date", b="r.return_date")}) AS us
  FROM city ci JOIN renter re USING (city_id) JOIN rental r USING (customer_id)
  JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
  JOIN film_category fc USING (film_id) JOIN category cat USING (category_id)
  WHERE r.return_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT city_id, city, category_name, rentals, {_SECS.format(x="us")} AS total_seconds FROM x
"""

RENTAL_DURATION_STATS_BY_CATEGORY_SQL = f"""
WITH x AS (
  SELECT cat.name AS category_name, {_US.format(a="r.rental_date", b="r.return_date")} AS us
  FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
  JOIN film_category fc USING (film_id) JOIN category cat USING (category_id)
  WHERE r.return_date IS NOT NULL)
SELECT category_name, count(*) AS rentals, {_SECS.format(x="min(us)")} AS min_seconds,
  {_SECS.format(x="max(us)")} AS max_seconds, avg(us) / 1e6 AS avg_seconds
FROM x GROUP BY 1
"""

INACTIVE_CUSTOMERS_RENTING_SQL = """
WITH t AS (SELECT max(rental_date) - INTERVAL 30 DAY AS cut FROM rental)
SELECT c.customer_id, count(*) FILTER (WHERE r.rental_date > (SELECT cut FROM t)) AS recent_rentals,
  max(r.rental_date) AS last_rental
FROM renter c JOIN rental r USING (customer_id)
WHERE c.active = 0
GROUP BY 1 HAVING count(*) FILTER (WHERE r.rental_date > (SELECT cut FROM t)) > 0
"""

DORMANT_RENTERS_SQL = """
WITH t AS (SELECT max(rental_date) AS te FROM rental),
l AS (SELECT customer_id, max(rental_date) AS last_rental FROM rental GROUP BY 1)
SELECT c.customer_id, l.last_rental,
  CAST(floor(date_diff('microsecond', l.last_rental, (SELECT te FROM t)) / 86400000000) AS INTEGER) AS days_since,
  c.active
FROM renter c LEFT JOIN l USING (customer_id)
WHERE l.last_rental IS NULL
   OR date_diff('microsecond', l.last_rental, (SELECT te FROM t)) > 90 * 86400000000
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS m FROM rental),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1)
SELECT cohort_month,
  CAST((year(m) * 12 + month(m)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS months_since,
  count(DISTINCT customer_id) AS customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_RUNNING_SPEND_SQL = """
SELECT payment_id, customer_id, payment_date, amount,
  CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(15,2)) AS running_total
FROM payment
"""

RENTAL_GAPS_PER_CUSTOMER_SQL = """
WITH g AS (
  SELECT customer_id, date_diff('microsecond',
    lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id), rental_date) AS us
  FROM rental)
SELECT customer_id, count(*) AS rentals, avg(us) / 1e6 AS avg_gap_seconds,
  CAST(max(us) // 1000000 AS BIGINT) AS max_gap_seconds
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

RENTAL_VISITS_SQL = """
WITH g AS (
  SELECT customer_id, rental_date, rental_id,
    CASE WHEN lag(rental_date) OVER w IS NULL
           OR date_diff('microsecond', lag(rental_date) OVER w, rental_date) > 3600000000
         THEN 1 ELSE 0 END AS s
  FROM rental WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)),
v AS (
  SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM g)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end, count(*) AS rentals
FROM v GROUP BY customer_id, visit_no
"""

FILM_NEXT_RENTAL_PAIRS_SQL = """
WITH x AS (
  SELECT r.customer_id, r.rental_date, i.film_id,
    lag(i.film_id) OVER w AS pf, lag(r.rental_date) OVER w AS pd
  FROM rental r JOIN inventory i USING (inventory_id)
  WINDOW w AS (PARTITION BY r.customer_id ORDER BY r.rental_date, r.rental_id))
SELECT least(film_id, pf) AS film_a, greatest(film_id, pf) AS film_b, count(*) AS occurrences
FROM x
WHERE pf IS NOT NULL AND pf <> film_id AND date_diff('microsecond', pd, rental_date) <= 3600000000
GROUP BY 1, 2 HAVING count(*) >= 2
"""

PAYMENT_RECONCILIATION_SQL = """
SELECT 'unpaid_rental' AS kind, r.rental_id, CAST(NULL AS BIGINT) AS payment_id, r.customer_id
FROM rental r WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
UNION ALL
SELECT 'payment_without_rental', rental_id, payment_id, customer_id FROM payment WHERE rental_id IS NULL
UNION ALL
SELECT 'unknown_rental', p.rental_id, p.payment_id, p.customer_id FROM payment p
WHERE p.rental_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
UNION ALL
SELECT 'customer_mismatch', p.rental_id, p.payment_id, p.customer_id
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
WHERE p.customer_id IS DISTINCT FROM r.customer_id
"""

RENTAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}->{p}.{pc}' AS relation, count(*) AS referencing_rows, "
    f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = {c}.{cc})) AS orphan_rows "
    f"FROM {c} WHERE {c}.{cc} IS NOT NULL"
    for c, cc, p, pc in INTEGRITY_RELATIONS
)

CITY_NAMESAKE_CONFLICTS_SQL = """
WITH c AS (SELECT city_id, city, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS name_norm FROM city),
r AS (SELECT city_id, count(*) AS n FROM renter GROUP BY 1)
SELECT name_norm, count(DISTINCT city_id) AS city_ids, count(DISTINCT city) AS variants,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS renters
FROM c LEFT JOIN r USING (city_id) GROUP BY 1 HAVING count(DISTINCT city_id) >= 2
"""
