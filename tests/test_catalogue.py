import math

import pytest

from marquee.plans import catalogue
from tests.util import assert_same_rows, data_root, duck_rows

CASES = [
    ("app_master_upsert", catalogue.APP_MASTER_UPSERT_SQL),
    ("developer_portfolio", catalogue.DEVELOPER_PORTFOLIO_SQL),
    ("genre_app_counts", catalogue.GENRE_APP_COUNTS_SQL),
    ("language_coverage", catalogue.LANGUAGE_COVERAGE_SQL),
    ("top_rated_apps_per_genre", catalogue.TOP_RATED_APPS_PER_GENRE_SQL),
    ("app_release_cadence", catalogue.APP_RELEASE_CADENCE_SQL),
    ("app_load_quarantine_rows", catalogue.APP_LOAD_QUARANTINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, name, sql, scale):
    root = data_root(scale)
    df = getattr(catalogue, name + "_job")(spark, root)
    assert_same_rows(df, sql, root)


def test_price_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    got = {r.primary_genre: r for r in catalogue.price_quantiles_by_genre_job(spark, root).collect()}
    _, rows = duck_rows(f"WITH m AS ({catalogue.APP_MASTER_UPSERT_SQL}) SELECT Primary_Genre, Price_USD FROM m "
                        "WHERE Price_USD > 0 AND Primary_Genre IS NOT NULL", root)
    groups = {}
    for g, p in rows:
        groups.setdefault(g, []).append(p)
    assert set(groups) == set(got)
    for g, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[g].paid_apps == n
        for q, est in ((0.5, got[g].p50), (0.9, got[g].p90)):
            ranks = [i + 1 for i, v in enumerate(prices) if v == est]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= math.ceil(0.01 * n)


def test_master_merge_is_idempotent(spark, tmp_path):
    from marquee.operators.positions import parquet_input_order
    from marquee.sources.tables import Tables

    apps = Tables(spark, data_root("odd")).app_catalogue
    target = str(tmp_path / "master")
    first = sorted(map(tuple, catalogue.merge_into_master(spark, apps, parquet_input_order(apps), target).collect()), key=str)
    second = sorted(map(tuple, catalogue.merge_into_master(spark, apps, parquet_input_order(apps), target).collect()), key=str)
    assert first == second
    assert len(first) == apps.select("_ID").distinct().count()


def test_history_current_rows_equal_master(spark):
    root = data_root("odd")
    hist = catalogue.app_catalogue_history_job(spark, root)
    cur = hist.where("is_current").select("_ID", "Total_Number_of_Ratings", "Current_Version_Release_Date")
    master = catalogue.app_master_upsert_job(spark, root).select(
        "_ID", "Total_Number_of_Ratings", "Current_Version_Release_Date")
    assert sorted(map(tuple, cur.collect()), key=str) == sorted(map(tuple, master.collect()), key=str)
    assert hist.where("valid_to IS NULL AND NOT is_current AND valid_from IS NOT NULL").count() == 0


def test_history_merge_adds_versions_and_closes_current(spark, tmp_path):
    from pyspark.sql import functions as F

    from marquee.operators.positions import parquet_input_order
    from marquee.sources.tables import Tables

    apps = Tables(spark, data_root("odd")).app_catalogue
    order = parquet_input_order(apps)
    target = str(tmp_path / "history")
    full = sorted(map(tuple, catalogue.app_catalogue_history(apps, order).collect()), key=repr)
    # load in two parts: the merged history equals the history of everything
    first, second = apps.randomSplit([0.6, 0.4], seed=3)
    catalogue.merge_into_history(spark, first, parquet_input_order(first), target)
    merged = catalogue.merge_into_history(spark, second, parquet_input_order(second), target)
    assert merged.count() == len(full)
    assert merged.where("is_current").count() == apps.select("_ID").distinct().count()
    again = catalogue.merge_into_history(spark, apps, order, target)
    assert again.count() == len(full)
    assert again.where(F.col("valid_to").isNull() & ~F.col("is_current") & F.col("valid_from").isNotNull()).count() == 0


def test_changes_between_exports(spark):
    row = lambda i, **values: tuple({"_ID": i, "Title": "t", "Price_USD": float("nan")}.get(c) if c not in values else values[c] for c in catalogue.APP_COLUMNS)
    table = lambda *rows: spark.createDataFrame(rows, catalogue.APP_SCHEMA)
    old = table(row("a"), row("b"), row("c"), row("d", Title=None))
    new = table(row("a"), row("b", Title="T", Price_USD=1.0), row("d", Languages=""), row("e"))
    changes = lambda x, y: {r._ID: (r.change, r.changed_columns) for r in catalogue.catalogue_changes(x, y).collect()}
    assert changes(old, new) == {"b": ("changed", ["Title", "Price_USD"]), "c": ("removed", []), "d": ("changed", ["Title", "Languages"]), "e": ("added", [])}
    swapped = {"removed": "added", "added": "removed", "changed": "changed"}
    assert changes(new, old) == {i: (swapped[c], names) for i, (c, names) in changes(old, new).items()}
    assert changes(old, old) == {}
