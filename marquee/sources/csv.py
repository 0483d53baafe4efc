"""CSV exports: reading and writing so that a write followed by a read is the identity.

Options that matter for fidelity:

* ``multiLine`` -- quoted fields may hold newlines (such files cannot be split, so
  parallelism comes from having several files).
* ``escape='"'`` -- quotes inside fields are doubled as in RFC 4180; backslashes are
  ordinary characters.
* leading/trailing white space is kept on write (Spark trims it by default).
* ``nullValue`` is a marker that no written text equals, because a text that begins with a
  backslash gets a second one; so SQL NULL, '' and the marker's own text all survive a round
  trip. An empty string is written as ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import null_if_missing

# Written for SQL NULL; an unquoted empty field also reads as NULL.
NULL_MARKER = "\\N"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARKER}


def _on_texts(df: DataFrame, change) -> DataFrame:
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(df[c]).alias(c) if c in texts else df[c] for c in df.columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV files with a header and quoted multi-line fields using ``schema``."""
    rows = (
        spark.read.schema(schema)
        .options(**_COMMON, multiLine="true", emptyValue="", mode="FAILFAST")
        .csv(path)
    )
    return _on_texts(rows, lambda text: F.when(text.startswith("\\\\"), F.substr(text, F.lit(2))).otherwise(text))


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV files that other systems wrote, with ``schema``'s columns and types.

    Empty fields and missing-value tokens are null in every column. A value that doesn't fit its
    column's type stops the job, and so does a row with too few or too many fields. In files
    whose lines end in CR LF, line breaks inside fields are read as LF.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = (
        spark.read.schema(as_text)
        .options(header="true", quote='"', escape='"', multiLine="true", enforceSchema="false", mode="FAILFAST")
        .csv(path)
    )
    return rows.select(*[_typed(null_if_missing(F.col(f.name)), f).alias(f.name) for f in schema])


def _typed(text: Column, field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        return text
    value = text.try_cast(field.dataType)
    fits = value.isNotNull()
    if isinstance(field.dataType, T.DecimalType) and field.dataType.scale == 0:
        fits &= text.rlike(r"^\s*[+-]?\d+(\.0*)?\s*\z")  # a cast alone would round fractions
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} does not hold {field.dataType.simpleString()}: "), text))
    return F.when(text.isNull() | fits, value).otherwise(wrong.cast(field.dataType))


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV files with a header, replacing earlier output at ``path``."""
    (
        _on_texts(df, lambda text: F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text))
        .write.mode("overwrite")
        .options(
            **_COMMON,
            emptyValue='""',
            quoteAll="false",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )
