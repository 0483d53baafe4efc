import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.plans import stock
from marquee.sources.tables import Tables
from tests.util import assert_same_rows, data_root, write_repeats_and_nulls


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stockouts_match_duckdb_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(stock.film_stockouts_by_store_job(spark, root), stock.FILM_STOCKOUTS_BY_STORE_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facts_match_duckdb_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(stock.rental_fact_table_job(spark, root), stock.RENTAL_FACT_TABLE_SQL, root)


def test_facts_keep_repeated_rentals_and_missing_values(spark, tmp_path):
    write_repeats_and_nulls(data_root("odd"), str(tmp_path), ["category", "film_category", "city"], ["rental", "inventory", "film", "renter", "payment"])
    assert_same_rows(stock.rental_fact_table_job(spark, str(tmp_path)), stock.RENTAL_FACT_TABLE_SQL, str(tmp_path))


def test_facts_get_the_city_before_the_film_and_money_last(spark):
    plan = stock.rental_facts(Tables(spark, data_root("odd")))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "rental_id" in joins[0] and "inventory_id" in joins[1] and "customer_id" in joins[2]


def test_facts_replace_the_earlier_copy(spark, tmp_path):
    t = Tables(spark, data_root("odd"))
    stock.write_rental_facts(t, str(tmp_path))
    assert stock.write_rental_facts(t, str(tmp_path)).count() == t.rental.count()


def test_stockout_goes_on_when_a_copy_is_rented_as_it_returns(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    copies = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1)], "inventory_id long, film_id long, store_id int")
    rentals = spark.createDataFrame(
        [(1, day(1), day(5)), (1, day(5), day(9)), (2, day(3), day(7)), (2, day(6), day(8)), (2, day(20), None), (1, day(30), day(30)), (9, day(1), day(2))],
        "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    rows = {tuple(r) for r in stock.film_stockouts(copies, rentals).collect()}
    assert rows == {(1, 7, 2, 1, 5 * 86400), (1, 8, 1, 0, 0)}


def test_forecast_beats_repeating_the_last_quarter(spark):
    t = Tables(spark, data_root("sf0.1"))
    last_week = t.rental.selectExpr("to_date(date_trunc('week', max(rental_date)))").first()[0]
    errors = stock.forecast_errors(stock.demand_forecast(stock.weekly_rentals(t), last_week)).first()
    assert errors.forecast_error <= 0.8 * errors.repeat_error
    assert abs(errors.forecast_total - errors.rentals_total) <= 0.4 * errors.rentals_total


def test_full_months_are_written_as_several_files(spark, tmp_path):
    t = Tables(spark, data_root("odd"))
    most = t.rental.groupBy(F.date_trunc("month", "rental_date")).count().agg(F.max("count")).first()[0]
    merge_small_tasks = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge_small_tasks, "false")
    try:
        for rows, least, files in ((most, 1, 1), (most // 6 + 1, 2, 6)):
            table = tmp_path / str(rows)
            assert stock.write_rental_facts(t, str(table), rows).count() == t.rental.count()
            written = max(len(list(month.glob("*.parquet"))) for month in table.glob("generation-*/rental_month=*"))
            assert least <= written <= files
    finally:
        spark.conf.unset(merge_small_tasks)
