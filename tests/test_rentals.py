import math

import pytest

from marquee.plans import rentals
from marquee.sources.tables import Tables
from tests.util import assert_same_rows, data_root, duck_rows, write_repeats_and_nulls

CASES = [
    ("film_revenue_top3_per_category", rentals.FILM_REVENUE_TOP3_PER_CATEGORY_SQL),
    ("customer_lifetime_value", rentals.CUSTOMER_LIFETIME_VALUE_SQL),
    ("monthly_revenue_by_store", rentals.MONTHLY_REVENUE_BY_STORE_SQL),
    ("revenue_rollup_store_category_month", rentals.REVENUE_ROLLUP_STORE_CATEGORY_MONTH_SQL),
    ("actor_revenue", rentals.ACTOR_REVENUE_SQL),
    ("overdue_rentals", rentals.OVERDUE_RENTALS_SQL),
    ("open_rentals_by_customer", rentals.OPEN_RENTALS_BY_CUSTOMER_SQL),
    ("inventory_utilization", rentals.INVENTORY_UTILIZATION_SQL),
    ("repeat_film_rentals", rentals.REPEAT_FILM_RENTALS_SQL),
    ("late_entered_rentals", rentals.LATE_ENTERED_RENTALS_SQL),
    ("category_rental_time_by_city", rentals.CATEGORY_RENTAL_TIME_BY_CITY_SQL),
    ("rental_duration_stats_by_category", rentals.RENTAL_DURATION_STATS_BY_CATEGORY_SQL),
    ("inactive_customers_renting", rentals.INACTIVE_CUSTOMERS_RENTING_SQL),
    ("dormant_renters", rentals.DORMANT_RENTERS_SQL),
    ("monthly_cohort_retention", rentals.MONTHLY_COHORT_RETENTION_SQL),
    ("customer_running_spend", rentals.CUSTOMER_RUNNING_SPEND_SQL),
    ("rental_gaps_per_customer", rentals.RENTAL_GAPS_PER_CUSTOMER_SQL),
    ("rental_visits", rentals.RENTAL_VISITS_SQL),
    ("film_next_rental_pairs", rentals.FILM_NEXT_RENTAL_PAIRS_SQL),
    ("payment_reconciliation", rentals.PAYMENT_RECONCILIATION_SQL),
    ("rental_integrity_check", rentals.RENTAL_INTEGRITY_CHECK_SQL),
    ("city_namesake_conflicts", rentals.CITY_NAMESAKE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, name, sql, scale):
    root = data_root(scale)
    df = getattr(rentals, name + "_job")(spark, root)
    assert_same_rows(df, sql, root)


def test_revenue_rollup_with_repeated_rows_and_missing_values(spark, tmp_path):
    write_repeats_and_nulls(data_root("odd"), str(tmp_path), ["film_category", "category"], ["payment", "rental", "inventory"])
    df = rentals.revenue_rollup_store_category_month_job(spark, str(tmp_path))
    assert_same_rows(df, rentals.REVENUE_ROLLUP_STORE_CATEGORY_MONTH_SQL, str(tmp_path))


def test_distinct_renters_within_error(spark):
    root = data_root("sf0.01")
    got = dict(rentals.distinct_renters_per_film_approx_job(spark, root).collect())
    _, exact = duck_rows(
        "SELECT i.film_id, count(DISTINCT r.customer_id) FROM rental r JOIN inventory i USING (inventory_id) GROUP BY 1",
        root,
    )
    assert len(got) == len(exact)
    errors = [abs(got[f] - n) / n for f, n in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_percentiles_within_rank_error(spark):
    root = data_root("sf0.01")
    got = {r[0]: r for r in rentals.rental_duration_percentiles_approx_job(spark, root).collect()}
    _, rows = duck_rows(
        """SELECT cat.name, date_diff('microsecond', r.rental_date, r.return_date) // 1000000
           FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
           JOIN film_category fc USING (film_id) JOIN category cat USING (category_id)
           WHERE r.return_date IS NOT NULL""",
        root,
    )
    groups = {}
    for name, s in rows:
        groups.setdefault(name, []).append(s)
    assert set(groups) == set(got)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        assert got[name][1] == n
        slack = math.ceil(0.01 * n)
        for q, est in zip([0.5, 0.9, 0.99], got[name][2:]):
            exact_rank = math.ceil(q * n)  # 1-based rank of the exact quantile
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (name, q, est)
            assert min(abs(r - exact_rank) for r in ranks) <= slack, (name, q)


def test_heavy_hitters(spark):
    root = data_root("sf0.01")
    got = dict(rentals.heavy_hitter_customers_approx_job(spark, root).collect())
    _, rows = duck_rows("SELECT customer_id, count(*), sum(count(*)) OVER () FROM payment GROUP BY 1", root)
    for cid, n, total in rows:
        if n >= 0.01 * total:
            assert cid in got and abs(got[cid] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert cid not in got


def test_sequences_split_hot_key(spark):
    """A key with most rows within one day is cut into small pieces, and the answer is that of one window."""
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    from marquee.operators.sequences import BUCKET, range_buckets, with_previous, with_running_sum

    start = datetime(2024, 1, 1)
    rows = [(None if i % 50 == 0 else 1 if i % 10 else 2, start + timedelta(minutes=i // 3) if i % 97 else None, i, i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, n int, v int")
    pieces = range_buckets(df, ["k"], "t", rows=100).groupBy("k", BUCKET).count()
    assert pieces.agg(F.max("count")).first()[0] < 250

    prev = {r.n: r.prev_n for r in with_previous(df, ["k"], ["t", "n"], ["v"], piece_rows=100).collect()}
    run = {r.n: r.s for r in with_running_sum(df, ["k"], ["t", "n"], "v", "s", piece_rows=100).collect()}
    for key in (1, 2, None):
        total, last = 0, None
        for _, t, n, v in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or start, r[2])):
            total += v
            assert (prev[n], run[n]) == (last, total)
            last = n


def test_staff_revenue_and_rating_mix_add_up(spark):
    root = data_root("odd")
    t = Tables(spark, root)
    rows = rentals.staff_revenue_by_month_job(spark, root).collect()
    amounts = [p.amount for p in t.payment.select("amount").collect()]
    assert sum(r.revenue for r in rows) == sum(amounts) and sum(r.payments for r in rows) == len(amounts)
    shares = {}
    for r in rentals.film_rating_mix_by_city_job(spark, root).collect():
        shares[r.city_id] = shares.get(r.city_id, 0) + r.share
    assert shares and all(abs(s - 1) < 1e-9 for s in shares.values())
