"""Relational database tables over JDBC.

Reads split a table into key ranges so every executor reads a slice in parallel
(a plain JDBC read is a single partition, one connection for the whole table).
Writes append in batches through every partition's own connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Primary key of each rental-store table, used to split reads into ranges.
RENTAL_STORE_KEYS = {
    "category": "category_id",
    "city": "city_id",
    "film": "film_id",
    "film_category": "film_id",
    "actor": "actor_id",
    "film_actor": "actor_id",
    "inventory": "inventory_id",
    "renter": "customer_id",
    "rental": "rental_id",
    "payment": "payment_id",
}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int] | None:
    """Smallest and largest key of a table, computed by the database (one row back)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table(spark: SparkSession, url: str, table: str, key: str, properties: dict,
               partitions: int = 64) -> DataFrame:
    """Reads ``table`` in ``partitions`` parallel ranges of ``key``.

    Spark's range reads cover every value: the first range is open below and the last
    open above, so rows at the bounds (and rows with a null key) are read exactly once.
    """
    bounds = key_bounds(spark, url, table, key, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = bounds
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, min(partitions, hi - lo + 1)), properties=properties,
    )


def append_batched(df: DataFrame, url: str, table: str, properties: dict, batch_rows: int = 16_000) -> None:
    """Appends every row of ``df`` once to ``table`` in insert batches of ``batch_rows``."""
    df.write.option("batchsize", batch_rows).jdbc(url, table, mode="append", properties=properties)


class JdbcTables:
    """The rental-store tables bound from a database, read in parallel key ranges."""

    def __init__(self, spark: SparkSession, url: str, properties: dict, partitions: int = 64):
        self.spark, self.url, self.properties, self.partitions = spark, url, properties, partitions

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RENTAL_STORE_KEYS:
            raise AttributeError(name)
        return read_table(self.spark, self.url, name, RENTAL_STORE_KEYS[name], self.properties, self.partitions)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def extract_to_parquet(spark: SparkSession, url: str, table: str, key: str, properties: dict,
                       target: str, partitions: int = 64) -> DataFrame:
    """Copies a database table to a Parquet table at ``target`` (replacing it) and reads it back."""
    df = read_table(spark, url, table, key, properties, partitions)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
