from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from marquee.plans import reports
from marquee.sources.tables import Tables
from tests.util import assert_same_rows, data_root

CASES = [
    ("films_per_category_job", reports.FILMS_PER_CATEGORY_SQL),
    ("films_per_category_id_job", reports.FILMS_PER_CATEGORY_ID_SQL),
    ("top_actors_by_rental_duration_job", reports.TOP_ACTORS_BY_RENTAL_DURATION_SQL),
    ("revenue_by_category_job", reports.REVENUE_BY_CATEGORY_SQL),
    ("top_revenue_category_job", reports.TOP_REVENUE_CATEGORY_SQL),
    ("city_customer_activity_job", reports.CITY_CUSTOMER_ACTIVITY_SQL),
    ("city_customer_activity_distinct_job", reports.CITY_CUSTOMER_ACTIVITY_DISTINCT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_duckdb_sql(spark, job, sql, scale):
    root = data_root(scale)
    df = getattr(reports, job)(spark, root)
    assert_same_rows(df, sql, root)


def test_reports_are_not_empty(spark):
    root = data_root("sf0.01")
    for name, df in reports.rental_reports(Tables(spark, root)).items():
        assert df.count() > 0, name


def test_report_plans_have_no_python_or_cartesian(spark):
    root = data_root("sf0.01")
    for name, df in reports.rental_reports(Tables(spark, root)).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan, name


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request):
    root = data_root(request.param)
    names = ["category", "film", "film_category", "film_actor", "actor", "inventory", "rental", "renter", "city"]
    return root, {n: pq.read_table(f"{root}/{n}.parquet").to_pylist() for n in names}


def categories_of_films(tables):
    films = {f["film_id"] for f in tables["film"]}
    name = {c["category_id"]: c["name"] for c in tables["category"]}
    out = defaultdict(list)
    for row in tables["film_category"]:
        if row["film_id"] in films and row["category_id"] in name:
            out[row["film_id"]].append(name[row["category_id"]])
    return out


def test_unstocked_films(spark, store):
    root, tables = store
    stocked = {i["film_id"] for i in tables["inventory"]}
    expected = Counter(f["title"] for f in tables["film"] if f["film_id"] not in stocked)
    assert Counter(r.title for r in reports.unstocked_films_job(spark, root).collect()) == expected


@pytest.mark.parametrize("by_id", [False, True])
def test_top_children_actors(spark, store, by_id):
    root, tables = store
    films, actors, count = categories_of_films(tables), {a["actor_id"]: a for a in tables["actor"]}, Counter()
    for row in tables["film_actor"]:
        if actor := actors.get(row["actor_id"]):
            key = (actor["actor_id"] if by_id else None, actor["first_name"], actor["last_name"])
            count[key] += films[row["film_id"]].count("Children")
    best = sorted({n for n in count.values() if n}, reverse=True)[:3]
    expected = Counter((*key[1:], n) for key, n in count.items() if n in best)
    job = reports.top_children_actors_by_id_job if by_id else reports.top_children_actors_job
    assert Counter(map(tuple, job(spark, root).collect())) == expected


def test_top_category_by_city_group(spark, store):
    root, tables = store
    films, film = categories_of_films(tables), {i["inventory_id"]: i["film_id"] for i in tables["inventory"]}
    city = {c["city_id"]: c["city"] for c in tables["city"]}
    home = {r["customer_id"]: city.get(r["city_id"]) for r in tables["renter"]}
    time = [defaultdict(timedelta), defaultdict(timedelta)]
    for r in tables["rental"]:
        name = home.get(r["customer_id"])
        if name is not None and r["return_date"] is not None:
            for category in films[film.get(r["inventory_id"])]:
                for group, inside in zip(time, (name[:1] in ("A", "a"), "-" in name)):
                    if inside:
                        group[category] += r["return_date"] - r["rental_date"]
    expected = []
    for group in time:
        if group:
            best = min(group, key=lambda c: (-group[c], c))
            expected.append((best, int(group[best].total_seconds())))
    assert [tuple(r) for r in reports.top_category_by_city_group_job(spark, root).collect()] == expected
