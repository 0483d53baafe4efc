"""Exact duplicates found by a streaming job that remembers every text it has seen.

Documents arrive as a stream of digests. Per digest, the stream's state keeps the number of
copies, the identifier of the copy that stays and a locator of its row. The state lives on
disk (RocksDB, saved to the shared checkpoint folder) and never expires, so later arrivals
are compared with everything before them. Where a digest was hit again, the complete texts
are compared as well, so that a collision of digests cannot merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from marquee.session import fresh_dir, stored
from marquee.streaming.feeds import ANY_AGE

#: State on disk; without preallocation, so that a store takes the space of its rows and not 4 MB at least.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Up to this many repeated digests are sent to every executor; more are joined by a shuffle.
_BROADCAST_KEYS = 500_000


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def remember(arrivals: str, schema, state: str) -> DataFrame:
    """Add the rows of the tables below ``arrivals`` to the state below ``state``; return what it holds.

    Rows have ``key``, ``chars``, ``id`` and ``row``. The result has one row per key: ``best``
    (its row with the most characters, then the smallest id) and ``copies``. A second call
    with the same folders reads only arrivals that are new, however old their files are. A batch that is repeated after a
    failure replaces its own output.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    before = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    for name, value in _STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        order = F.struct((-F.col("chars")).alias("less"), F.col("id").isNull().alias("no_id"), "id", "row")
        kept = spark.readStream.schema(schema).options(**ANY_AGE).parquet(arrivals).groupBy("key").agg(F.min(order).alias("best"), F.count("*").alias("copies"))
        write = lambda batch, number: batch.write.mode("overwrite").parquet(f"{state}/keys/batch={number}")
        query = kept.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    seen = spark.read.parquet(f"{state}/keys")
    return seen.groupBy("key").agg(F.max_by("best", "batch").alias("best"), F.max("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without ASCII white space. Of equal texts the
    row with the most characters stays, then the one with the smallest id (a null id last);
    of rows that are equal in both, exactly one. Null texts count as empty. ``digest``
    replaces SHA-256 as the key of the state. An empty table gives an empty result; other
    columns are ignored.
    """
    spark = docs.sparkSession
    text = normalised(F.col(text_col))
    sha = F.sha2(text, 256)
    key = digest(text) if digest else sha
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"), sha.alias("sha"), key.alias("key"))
    arrivals = fresh_dir(spark, "arrivals")
    rows.write.parquet(arrivals)
    rows = spark.read.schema(rows.schema).parquet(arrivals)
    if rows.isEmpty():
        groups = rows.select("key", F.struct("id", "row").alias("best"), F.lit(0).cast("long").alias("copies"))
    else:
        groups = stored(remember(arrivals, rows.schema, fresh_dir(spark, "seen-texts")), "seen-keys")

    hits = groups.where("copies > 1").select("key")
    if hits.count() <= _BROADCAST_KEYS:
        hits = F.broadcast(hits)
    texts = docs.select(key.alias("key"), text.alias("text")).join(hits, "key", "left_semi")
    collided = stored(texts.groupBy("key").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b").select("key"), "collided-keys")
    if collided.isEmpty():
        return _judged(rows, groups, ["key"], id_col)
    # SHA-256 tells apart what a weaker digest has merged
    apart = rows.join(collided, "key", "left_semi")
    order = F.struct((-F.col("chars")).alias("less"), F.col("id").isNull().alias("no_id"), "id", "row")
    regrouped = apart.groupBy("key", "sha").agg(F.min(order).alias("best"), F.count("*").alias("copies"))
    rest = _judged(rows.join(collided, "key", "left_anti"), groups, ["key"], id_col)
    return rest.unionByName(_judged(apart, regrouped, ["key", "sha"], id_col))


def _judged(rows: DataFrame, groups: DataFrame, on: list[str], id_col: str) -> DataFrame:
    return rows.join(groups, on).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def exact_duplicates_of_documents(spark, root: str) -> DataFrame:
    """Which of all ``documents`` are exact copies, and which copy stays."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
