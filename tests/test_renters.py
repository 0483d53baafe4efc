"""Double registrations against comparing all pairs; erasure against its DuckDB statement."""

import random

import pytest

from marquee.plans import renters, reports
from marquee.sources.tables import Tables
from tests.util import assert_same_rows, data_root, norm_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute_force(rows):
    names = {r[0]: f"{r[1].strip().lower()} {r[2].strip().lower()}" for r in rows}
    person = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[3:] == b[3:] and a[4] is not None and edits(names[a[0]], names[b[0]]) <= 2]
    for _ in rows:
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
    linked = {x for link in links for x in link}
    return sorted((r, p) for r, p in person.items() if r in linked)


def test_doubles_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for n in range(160):  # names made up for the test, in two crowded postal codes
        first, last = "".join(rng.choices("abé", k=rng.randrange(1, 5))), "".join(rng.choices("xyz", k=rng.randrange(2, 16)))
        rows.append((f"r{n}", first, last, rng.choice([1, 2]), rng.choice(["07", "07", None])))
    rows += [("s1", " Ab", "LONG NAME " * 40, 1, "9"), ("s2", "ab ", "long nme " + "long name " * 38 + "long nam", 1, "9"), ("s3", "ab", "other", 1, "9"), ("s4", "AB", "other", 1, "9")]
    table = spark.createDataFrame(rows, "registration_id string, first_name string, last_name string, city_id int, postal_code string")
    assert sorted(map(tuple, renters.double_registrations(table).collect())) == brute_force(rows)
    assert sorted(map(tuple, renters.double_registrations(table, crowded=10).collect())) == brute_force(rows)
    assert renters.double_registrations(table.limit(0)).isEmpty()


def test_names_with_letters_left_out_are_never_broadcast(spark):
    names = spark.createDataFrame([(1, "07", "ann lee", "1"), (1, "07", "an lee", "1b")], "city_id int, postal_code string, name string, first string")
    pairs = renters.close_names(names, crowded=1)
    assert [tuple(r) for r in pairs.collect()] == [("1b", "1")]
    join = [line for line in pairs._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line][0]
    assert "SortMergeJoin" in join


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erasure_matches_duckdb_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(renters.renter_data_erasure_job(spark, root), renters.RENTER_DATA_ERASURE_SQL, root)


def test_erasure_changes_no_report_and_nothing_when_repeated(spark, tmp_path):
    t = Tables(spark, data_root("odd"))
    once = renters.erase_renter_data(t.renter, t.rental, str(tmp_path / "renters"))
    assert once.where("last_name IS NULL").count() > 0
    twice = renters.erase_renter_data(once, t.rental, str(tmp_path / "renters"))
    assert norm_rows(once.collect()) == norm_rows(twice.collect())
    before, after = (norm_rows(reports.city_customer_activity(r, t.city).collect()) for r in (t.renter, twice))
    assert before == after
