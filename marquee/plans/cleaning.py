"""Review export cleaning: CSV in, cleaned documents out.

Steps, all in one Spark plan with a single write at the end:

1. read the review CSV (header, quoted multi-line fields, every column as text);
2. number the rows by input position (``source_row``) before anything is filtered;
3. turn missing-value tokens into nulls;
4. drop incomplete rows (or, in the fill variant, write '-' for every missing value);
5. scrub the review text, keeping letters, numbers, separators and a few marks;
6. sort by the time text, then source_row, and replace the document collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import is_missing, null_if_missing, scrub
from marquee.operators.positions import with_source_row
from marquee.plans.reviews import NUMERIC_REVIEW_COLUMNS, REVIEW_COLUMNS
from marquee.sources.csv import read_csv, write_csv
from marquee.sources.documents import read_documents, replace_documents

# The review export as text, in column order.
REVIEW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])

# Cleaned reviews, as written to documents and to the CSV hand-off.
CLEAN_REVIEW_SCHEMA = T.StructType(
    [T.StructField("source_row", T.LongType())]
    + [
        T.StructField(c, T.IntegerType() if c in NUMERIC_REVIEW_COLUMNS else T.StringType())
        for c in REVIEW_COLUMNS
    ]
)
FILLED_REVIEW_SCHEMA = T.StructType(
    [T.StructField("source_row", T.LongType())] + [T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS]
)


def read_review_export(spark: SparkSession, path: str) -> DataFrame:
    """The review CSV as text columns plus ``source_row`` (files in name order)."""
    return with_source_row(read_csv(spark, path, REVIEW_TEXT_SCHEMA))


def clean_reviews(export: DataFrame, nulls: str = "drop") -> DataFrame:
    """Cleaned, sorted review rows from ``read_review_export`` output.

    ``nulls="drop"`` drops every row with a missing value and types the numeric
    columns; ``nulls="fill"`` keeps every row and writes '-' for missing values, all
    columns as text. Anything but a whole number in a numeric column stops the job.
    """
    if nulls == "drop":
        present = export.where(~F.greatest(*[is_missing(F.col(c)) for c in REVIEW_COLUMNS]))
        typed = present.select(
            "source_row",
            *[
                F.col(c).cast("int").alias(c) if c in NUMERIC_REVIEW_COLUMNS else F.col(c)
                for c in REVIEW_COLUMNS
            ],
        )
    elif nulls == "fill":
        def filled(c: str):
            value = null_if_missing(F.col(c))
            if c in NUMERIC_REVIEW_COLUMNS:
                value = value.cast("int").cast("string")
            return F.coalesce(value, F.lit("-")).alias(c)

        typed = export.select("source_row", *[filled(c) for c in REVIEW_COLUMNS])
    else:
        raise ValueError(f"nulls must be 'drop' or 'fill', not {nulls!r}")
    return typed.withColumn("content", scrub(F.col("content"))).orderBy("at", "source_row")


def clean_reviews_to_documents(spark: SparkSession, csv_path: str, target: str, nulls: str = "drop") -> DataFrame:
    """Cleans the review CSV at ``csv_path`` and replaces the collection at ``target``.

    Returns the collection read back, in review-time order.
    """
    clean = clean_reviews(read_review_export(spark, csv_path), nulls)
    replace_documents(clean, target)
    schema = CLEAN_REVIEW_SCHEMA if nulls == "drop" else FILLED_REVIEW_SCHEMA
    return read_documents(spark, target, schema).orderBy("at", "source_row")


def export_reviews_csv(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Writes the cleaned reviews as a CSV hand-off and returns it read back."""
    clean = clean_reviews(read_review_export(spark, csv_path))
    write_csv(clean, target)
    return read_csv(spark, target, CLEAN_REVIEW_SCHEMA)
