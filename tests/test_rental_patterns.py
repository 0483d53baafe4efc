"""Fees, baskets and return times against DuckDB statements and plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.operators.asof import asof_join
from marquee.plans import rental_patterns as rp
from marquee.sources.tables import Tables
from tests.util import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fees_match_duckdb_sql(spark, scale):
    root = data_root(scale)
    fees = rp.fee_rental_attribution_job(spark, root)
    assert_same_rows(fees, rp.FEE_RENTAL_ATTRIBUTION_SQL, root)
    total = Tables(spark, root).payment.where("rental_id IS NULL").agg(F.sum("amount")).first()[0]
    assert fees.agg(F.sum("amount")).first()[0] == total


@pytest.mark.parametrize("rows_per_piece", [1_000_000, 7])
def test_asof_join_of_a_busy_key(spark, rows_per_piece):
    rng = random.Random(rows_per_piece)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(200))
    left = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([day(), day(), None])) for i in range(150)]
    right = [(rng.choice([1, 1, 2, 3, None]), rng.choice([day(), day(), None]), rng.randrange(9)) for _ in range(150)]
    expected = []
    for i, key, at in left:
        earlier = [(t, v) for k, t, v in right if None not in (key, at, t) and k == key and t <= at]
        expected.append((i, key, at, max(earlier)[1] if earlier else None))
    got = asof_join(spark.createDataFrame(left, "i int, k int, at timestamp_ntz"), spark.createDataFrame(right, "k int, since timestamp_ntz, v int"),
                    "k", "at", "since", ["v"], rows_per_piece)
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_curve_matches_duckdb_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(rp.rental_return_curve_job(spark, root), rp.RENTAL_RETURN_CURVE_SQL, root)


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.01), ("odd", 0.05)])
def test_sets_of_categories_match_counting_all_subsets(spark, scale, least):
    t = Tables(spark, data_root(scale))
    names = defaultdict(set)
    rows = t.inventory.join(t.film_category, "film_id").join(t.category, "category_id").select("inventory_id", "name")
    for copy, name in rows.collect():
        names[copy].add(name)
    baskets = defaultdict(list)
    for renter, day, copy in t.rental.select("customer_id", F.to_date("rental_date"), "inventory_id").collect():
        baskets[renter, day].append(copy)
    baskets = [sorted(set().union(*(names[c] for c in copies))) for copies in baskets.values() if len(copies) > 1]
    count = Counter(s for b in baskets for size in range(2, 5) for s in combinations(b, size))
    expected = {s: n for s, n in count.items() if n * round(1 / least) >= len(baskets)}
    got = {tuple(r.categories): r for r in rp.categories_taken_together(t, least).collect()}
    assert {s: r.baskets for s, r in got.items() if len(s) < 5} == expected
    assert all(abs(r.share - r.baskets / len(baskets)) < 1e-12 for r in got.values())
