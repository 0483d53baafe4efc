"""Plan shape: scans read only needed columns, filters reach the scan, no slow nodes."""

from marquee.plans import rentals, reports, reviews
from marquee.sources.tables import Tables
from tests.util import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_window_python_or_cartesian(spark):
    t = Tables(spark, data_root("sf0.01"))
    for name, df in reports.rental_reports(t).items():
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan, name
        assert "ArrowEvalPython" not in plan, name


def test_scan_prunes_columns_and_pushes_filters(spark):
    t = Tables(spark, data_root("sf0.01"))
    plan = _plan(rentals.open_rentals_by_customer(t.rental))
    assert "PushedFilters: [IsNull(return_date)]" in plan
    assert "ReadSchema: struct<rental_date:timestamp_ntz,customer_id:bigint,return_date:timestamp_ntz>" in plan


def test_children_filter_reaches_category_scan(spark):
    t = Tables(spark, data_root("sf0.01"))
    df = reports.top_children_actors(t.category, t.film_category, t.film, t.film_actor, t.actor)
    assert "EqualTo(name,Children)" in _plan(df)


def test_top_k_per_group_limits_before_shuffle(spark):
    t = Tables(spark, data_root("sf0.01"))
    df = reviews.review_word_frequency(reviews.current_reviews(t))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_revenue_rollup_does_not_shuffle_revenue_per_film(spark):
    plan = _plan(rentals.revenue_rollup_store_category_month_job(spark, data_root("sf0.01")))
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "month" in line]
    assert keys and not any("film_id" in line for line in keys)


def test_current_reviews_read_only_the_columns_in_use(spark):
    t = Tables(spark, data_root("sf0.01"))
    plan = _plan(reviews.current_reviews(t).select("review_id", "content"))
    assert "ReadSchema: struct<review_id:string,content:string,thumbs_up_count:int,at:string," in plan
    assert "reply_content" not in plan and "user_name" not in plan


def test_sequences_do_not_window_over_whole_renters(spark):
    t = Tables(spark, data_root("sf0.01"))
    plan = _plan(rentals.customer_running_spend(t.payment))
    # the row-level window is partitioned by renter and bucket, not by renter alone
    assert "_seq_bucket" in plan
