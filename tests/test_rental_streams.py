"""Rental streams fed in several micro-batches, with a restart between feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.sources.tables import Tables
from marquee.streaming import rentals
from marquee.streaming.feeds import read_feed
from tests.util import assert_same_rows, data_root


def feed_parts(df, tmp_path, name, parts=4):
    """Writes ``df`` in files of mixed order; returns the feed's folder and a way to add some of the files."""
    df.orderBy(F.hash(df.columns[0])).repartition(parts).write.parquet(str(tmp_path / f"{name}-src"))
    files = sorted((tmp_path / f"{name}-src").glob("*.parquet"))
    (tmp_path / name).mkdir()

    def add(begin, end):
        for path in files[begin:end]:
            (tmp_path / name / path.name).write_bytes(path.read_bytes())

    return str(tmp_path / name), add


def test_payments_match_rentals_in_any_order(spark, tmp_path):
    t = Tables(spark, data_root("odd"))
    (rental_feed, add_rentals), (payment_feed, add_payments) = (feed_parts(t[n], tmp_path, n) for n in ("rental", "payment"))
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    counts = []
    for rental_files, payment_files in (((0, 1), (0, 3)), ((0, 0), (0, 0)), ((1, 4), (3, 4))):
        add_rentals(*rental_files)
        add_payments(*payment_files)
        streams = [read_feed(spark, f, t[n].schema, files_per_batch=1) for f, n in ((rental_feed, "rental"), (payment_feed, "payment"))]
        rentals.match_payments_stream(*streams, target, checkpoint)
        counts.append(spark.read.parquet(target).count())
    assert 0 < counts[0] == counts[1] < counts[2]  # matches come before the feeds end, an idle run adds none
    assert_same_rows(rentals.rentals_with_payments(t.rental, t.payment.schema, target), rentals.RENTAL_PAYMENT_MATCH_SQL, data_root("odd"))
    so_far = rentals.rentals_with_payments(t.rental, t.payment.schema, target, ended=False).where("payment_id IS NULL")
    latest = t.rental.agg(F.max("rental_date")).first()[0]
    assert so_far.agg(F.max("rental_date")).first()[0] < latest - dt.timedelta(days=30)


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    t = Tables(spark, data_root("odd"))
    feed, add = feed_parts(t.rental, tmp_path, "rental")
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    for files in ((0, 2), (0, 0), (2, 4)):
        add(*files)
        events = rentals.rental_events(read_feed(spark, feed, t.rental.schema, files_per_batch=1), t.inventory, t.film)
        rentals.overdue_alerts_stream(events, target, checkpoint)
    assert_same_rows(rentals.overdue_alerts(spark, target), rentals.OVERDUE_ALERTS_SQL, data_root("odd"))


def test_alert_is_raised_without_the_return_and_withdrawn_by_a_late_one(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    schema = "rental_id long, at timestamp_ntz, customer_id long, film_id long, due_at timestamp_ntz"
    feed, target, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "cp"))
    alerts = []
    for rows in ([(1, day(1), 7, 70, day(4)), (2, day(2), 8, 80, day(9))],
                 [(3, day(5), 9, 90, day(8))],   # time goes on beyond the first one's due date
                 [(1, day(3), 7, 70, None)],     # it was back in time after all
                 [(2, day(12), 8, 80, None)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(feed)
        rentals.overdue_alerts_stream(read_feed(spark, feed, spark.createDataFrame([], schema).schema), target, checkpoint)
        alerts.append(sorted(r.rental_id for r in rentals.overdue_alerts(spark, target).collect()))
    assert alerts == [[], [1], [], [2, 3]]


@pytest.mark.parametrize("failing", [0, 1])
def test_repeated_batch_gives_the_same_alerts(spark, tmp_path, monkeypatch, failing):
    """A batch that was written but not recorded runs again."""
    day = lambda n: dt.datetime(2024, 1, n)
    schema = "rental_id long, at timestamp_ntz, customer_id long, film_id long, due_at timestamp_ntz"
    sinks = []
    monkeypatch.setattr(rentals, "run_to_end", lambda events, checkpoint, sink, mode: sinks.append(sink))
    rentals.overdue_alerts_stream(None, str(tmp_path / "out"), "")
    batches = [[(1, day(1), 7, 70, day(4)), (2, day(2), 8, 80, day(9))], [(1, day(6), 7, 70, None), (2, day(3), 8, 80, None)]]
    for number, rows in enumerate(batches):
        for _ in range(1 + (number == failing)):
            sinks[0](spark.createDataFrame(rows, schema), number)
    assert [r.rental_id for r in rentals.overdue_alerts(spark, str(tmp_path / "out")).collect()] == [1]
