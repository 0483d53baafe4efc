"""Input positions of rows read from files.

Some rules need each row's place in the input ("files in name order, rows in file
order"): keeping the last of several equal rows, or reporting a source row number.
Positions must be taken right after the read, before any filter or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def parquet_input_order(df: DataFrame) -> Column:
    """A struct that sorts Parquet rows in input order: (file path, row index in file)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )


def with_source_row(df: DataFrame, name: str = "source_row") -> DataFrame:
    """Adds the 0-based position of each row across all input files.

    Works for any file source. Rows of one file split are numbered consecutively by
    ``monotonically_increasing_id`` within their task; a small table with one row per
    split (file path, split start, first id, row count) gives each split its offset
    from the running count of the splits before it. No step collects rows to one task
    or to the driver; only the per-split summary is ordered globally.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_pos_file"),
        F.col("_metadata.file_block_start").alias("_pos_block"),
        F.monotonically_increasing_id().alias("_pos_id"),
    )
    splits = tagged.groupBy("_pos_file", "_pos_block").agg(
        F.min("_pos_id").alias("_pos_first"), F.count(F.lit(1)).alias("_pos_rows")
    )
    before = Window.orderBy("_pos_file", "_pos_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_pos_file", "_pos_block", "_pos_first",
        F.coalesce(F.sum("_pos_rows").over(before), F.lit(0)).alias("_pos_offset"),
    )
    out = tagged.join(offsets, ["_pos_file", "_pos_block"])
    position = (F.col("_pos_offset") + F.col("_pos_id") - F.col("_pos_first")).cast("bigint")
    return out.select(position.alias(name), *[F.col(c) for c in df.columns])
