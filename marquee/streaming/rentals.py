"""Streaming jobs over rentals: payments matched as they arrive, and alerts for copies not returned in time.

Neither job has a watermark, as a row counts however late it comes. Both are restarted with the
same folders and then go on where they stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import fresh_dir
from marquee.sources.generations import latest_generation, write_generation
from marquee.sources.tables import Tables
from marquee.streaming.feeds import read_feed, run_to_end

#: Stream state that lies on disk, so that it may outgrow an executor's memory.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# ---------------------------------------------------------------------------
# payments matched with their rentals

_MATCH_COLUMNS = ["rental_id", "customer_id", "rental_date", "payment_id", "payment_date", "amount"]


def match_payments_stream(rentals: DataFrame, payments: DataFrame, target: str, checkpoint: str, days: int = 30) -> None:
    """Joins two streams: every payment with its rental, if paid at most ``days`` after it began.

    A match is written to ``target`` as soon as both rows have arrived, whichever comes first. Rows
    wait for their partners in state on disk.
    """
    paid = payments.where("rental_id IS NOT NULL").select(F.col("rental_id").alias("paid_rental"), "payment_id", "payment_date", "amount")
    in_time = F.expr(f"payment_date >= rental_date AND payment_date <= rental_date + INTERVAL '{days}' DAY")
    matches = rentals.select("rental_id", "customer_id", "rental_date").join(paid, (F.col("rental_id") == F.col("paid_rental")) & in_time)
    with _settings(rentals.sparkSession, _STATE_ON_DISK):
        query = (
            matches.select(*_MATCH_COLUMNS).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target)
        )
        query.awaitTermination()


def rentals_with_payments(rental: DataFrame, payment_schema: T.StructType, target: str, days: int = 30, ended: bool = True) -> DataFrame:
    """The matches so far, and the rentals left unpaid with nulls for the payment.

    While the feeds go on (not ``ended``), a rental is only named as unpaid once ``days`` have
    passed since, by the latest rental.
    """
    spark = rental.sparkSession
    kinds = {f.name: f.dataType for f in [*payment_schema.fields, *rental.schema.fields]}
    schema = T.StructType([T.StructField(c, kinds[c]) for c in _MATCH_COLUMNS])
    matches = spark.read.schema(schema).parquet(target)
    open_ = rental.select(*_MATCH_COLUMNS[:3]).join(matches.select("rental_id"), "rental_id", "left_anti")
    if not ended:
        latest = rental.agg(F.max("rental_date").alias("latest"))
        open_ = open_.crossJoin(F.broadcast(latest)).where(f"rental_date + INTERVAL '{days}' DAY < latest").drop("latest")  # one row
    return matches.unionByName(open_, allowMissingColumns=True)


# ---------------------------------------------------------------------------
# alerts for copies that are not returned in time

_ALERT_SCHEMA = "rental_id bigint, customer_id bigint, film_id bigint, due_at timestamp_ntz, returned_at timestamp_ntz, settled boolean, latest timestamp_ntz"


def rental_events(rentals: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Starts and returns of rentals as events ``(rental_id, at, customer_id, film_id, due_at)``; returns have no ``due_at``."""
    films = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id")
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))
    started = F.struct(F.col("rental_date").alias("at"), due.alias("due_at"))
    returned = F.struct(F.col("return_date").alias("at"), F.lit(None).cast("timestamp_ntz").alias("due_at"))
    events = F.when(F.col("return_date").isNull(), F.array(started)).otherwise(F.array(started, returned))
    rows = rentals.join(films, "inventory_id", "left").withColumn("event", F.explode(events))
    return rows.select("rental_id", "event.at", "customer_id", "film_id", "event.due_at")


def overdue_alerts_stream(events: DataFrame, target: str, checkpoint: str) -> None:
    """Keeps the rentals that are out, and those that came back late, up to date below ``target``.

    A batch joins its events with the rentals that the batch before left open. A rental whose start
    and return are both known is settled: it leaves the open ones, and stays only if it was late. So
    a batch rewrites no more than what is open. Its table has its number, and a batch that is
    repeated after a failure starts again from the one before.
    """

    def merge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        known = batch.select("rental_id", "customer_id", "film_id", "due_at", F.when(F.col("due_at").isNull(), F.col("at")).alias("returned_at"), F.col("at").alias("latest"))
        _, before = latest_generation(spark, f"{target}/batch-{number - 1}")
        if before:
            open_ = spark.read.schema(_ALERT_SCHEMA).parquet(before).where("NOT settled")
            known = known.unionByName(open_.drop("settled"))
        # the row without a rental carries the latest time seen
        clock = known.agg(F.max("latest").alias("latest"))
        rentals = known.where("rental_id IS NOT NULL").groupBy("rental_id").agg(*[F.max(c).alias(c) for c in ("customer_id", "film_id", "due_at", "returned_at")])
        rentals = rentals.withColumn("settled", F.col("due_at").isNotNull() & F.col("returned_at").isNotNull())
        rows = rentals.where("NOT settled OR returned_at > due_at").unionByName(clock.withColumn("settled", F.lit(False)), allowMissingColumns=True)
        write_generation(rows, f"{target}/batch-{number}")

    run_to_end(events, checkpoint, merge, mode="append")


def overdue_alerts(spark: SparkSession, target: str) -> DataFrame:
    """One row per rental that wasn't back when it was due, as far as the feed has come."""
    tables = []
    while (current := latest_generation(spark, f"{target}/batch-{len(tables)}")[1]):
        tables.append(current)
    if not tables:
        return spark.createDataFrame([], _ALERT_SCHEMA).select("rental_id", "customer_id", "film_id", "due_at")
    read = spark.read.schema(_ALERT_SCHEMA)
    last = read.parquet(tables[-1]).where("NOT settled")
    clock = F.broadcast(last.agg(F.max("latest").alias("now")))  # one row
    out = last.drop("latest").where("due_at IS NOT NULL").unionByName(read.parquet(*tables).where("settled").drop("latest"))
    return out.crossJoin(clock).where("film_id IS NOT NULL AND due_at <= now").select("rental_id", "customer_id", "film_id", "due_at")


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def rental_payment_match_stream_job(spark: SparkSession, root: str) -> DataFrame:
    t, work = Tables(spark, root), fresh_dir(spark, "payment-matches")
    rental, payment = t.rental, t.payment
    match_payments_stream(read_feed(spark, t.path("rental"), rental.schema), read_feed(spark, t.path("payment"), payment.schema), f"{work}/table", f"{work}/_checkpoint")
    return rentals_with_payments(rental, payment.schema, f"{work}/table")


def overdue_alerts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    t, work = Tables(spark, root), fresh_dir(spark, "overdue-alerts")
    feed = read_feed(spark, t.path("rental"), t.rental.schema)
    overdue_alerts_stream(rental_events(feed, t.inventory, t.film), f"{work}/table", f"{work}/_checkpoint")
    return overdue_alerts(spark, f"{work}/table")


# ---------------------------------------------------------------------------
# DuckDB statements of what each query returns, used by the tests.

RENTAL_PAYMENT_MATCH_SQL = """
SELECT r.rental_id, r.customer_id, r.rental_date, p.payment_id, p.payment_date, p.amount
FROM rental r LEFT JOIN payment p ON p.rental_id = r.rental_id
  AND p.payment_date >= r.rental_date AND p.payment_date <= r.rental_date + INTERVAL 30 DAY
"""

OVERDUE_ALERTS_SQL = """
WITH latest AS (SELECT max(greatest(rental_date, return_date)) AS latest FROM rental),
d AS (SELECT rental_id, customer_id, film_id, return_date, rental_date + to_days(rental_duration) AS due_at
      FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id))
SELECT rental_id, customer_id, film_id, due_at FROM d, latest
WHERE (return_date IS NULL OR return_date > due_at) AND due_at <= latest
"""
