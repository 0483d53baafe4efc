"""Access to the store's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily reads ``<root>/<name>.parquet`` for each table name used.

    Reads are lazy, so only the columns and row groups a query needs are scanned
    (Catalyst prunes columns and pushes filters into the Parquet reader).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
