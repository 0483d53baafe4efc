"""Ordered per-key sequences that stay balanced when one key holds many rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task. When one renter holds a tenth (or a third) of all rentals, that task sorts a
tenth of the table alone. The operators here cut the sequence of each key into pieces of
a bounded number of rows and work on ``(key, piece)`` partitions instead; what crosses the
edge of a piece (the previous row, a running total) comes from a small summary per piece
that is ordered per key and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import stored

BUCKET = "_seq_bucket"
#: How many rows a piece of a sequence holds, about.
PIECE_ROWS = 1_000_000


def range_buckets(df: DataFrame, key: Sequence[str], time: str, rows: int = PIECE_ROWS) -> DataFrame:
    """``df``, stored, with a column ``BUCKET`` that cuts the sequence of a key every ``rows`` rows or so.

    The rows are dealt into ranges of key and time of nearly equal size, so the pieces of a key stay
    as small when it gets more rows. Rows with the same key and time stay together. ``df`` is read
    three times, so store it first if it takes more than a scan to make.
    """
    pieces = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows)
    dealt = df.repartitionByRange(pieces, *key, time)
    return stored(dealt.withColumn(BUCKET, F.spark_partition_id().cast("bigint")), "sequence-pieces")


def _cut(df: DataFrame, key: list[str], time: str, piece_rows: int) -> DataFrame:
    """``df`` cut into pieces; a struct names the piece, since null keys are equal within one."""
    pieces = df if BUCKET in df.columns else range_buckets(df, key, time, piece_rows)
    return pieces.withColumn("_seq_piece", F.struct(*key, BUCKET))


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Adds ``<prefix><c>`` for every column c of ``order`` and ``carry``: its value on
    the previous row of the same key in ``order`` (null on the key's first row).

    Rows that :func:`range_buckets` has cut already are taken as they are and keep their ``BUCKET``.
    """
    key, order = list(key), list(order)
    cols = list(dict.fromkeys(order + list(carry)))
    based = _cut(df, key, order[0], piece_rows)
    w = Window.partitionBy("_seq_piece").orderBy(*order)
    local = based.select(
        "*",
        F.row_number().over(w).alias("_seq_pos"),
        *[F.lag(c).over(w).alias(f"_seq_lag_{c}") for c in cols],
    )
    # The last row of every piece: a struct compares field by field, so the max of
    # (order..., carry...) is the row that sorts last.
    last = based.groupBy("_seq_piece").agg(F.max(F.struct(*cols)).alias("_seq_last"))
    sequence = Window.partitionBy(*[f"_seq_piece.{k}" for k in key]).orderBy(f"_seq_piece.{BUCKET}")
    before = last.select("_seq_piece", F.lag("_seq_last").over(sequence).alias("_seq_before"))
    joined = local.join(before, "_seq_piece", "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_seq_pos") == 1, F.col(f"_seq_before.{c}"))
            .otherwise(F.col(f"_seq_lag_{c}"))
            .alias(f"{prefix}{c}")
            for c in cols
        ],
    )
    return out


def with_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over this row and all earlier rows of its key.

    Rows that :func:`range_buckets` has cut already are taken as they are and keep their ``BUCKET``.
    """
    key, order = list(key), list(order)
    based = _cut(df, key, order[0], piece_rows)
    w = (
        Window.partitionBy("_seq_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = based.withColumn("_seq_local", F.sum(value).over(w))
    totals = based.groupBy("_seq_piece").agg(F.sum(value).alias("_seq_total"))
    sequence = Window.partitionBy(*[f"_seq_piece.{k}" for k in key]).orderBy(f"_seq_piece.{BUCKET}")
    before = sequence.rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("_seq_piece", F.sum("_seq_total").over(before).alias("_seq_offset"))
    joined = local.join(earlier, "_seq_piece", "left")
    total = F.col("_seq_local") + F.coalesce(F.col("_seq_offset"), F.lit(0).cast(joined.schema["_seq_local"].dataType))
    return joined.select(*[F.col(c) for c in df.columns], total.alias(name))
