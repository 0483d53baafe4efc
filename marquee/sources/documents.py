"""Document collections: one JSON document per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_documents(df: DataFrame, target: str) -> None:
    """Replaces the collection at ``target`` with one JSON document per row of ``df``.

    Null values are written as JSON nulls rather than left out, so every document has
    every field. Empty input leaves an empty collection.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(target)


def read_documents(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(target)
