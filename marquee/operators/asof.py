"""As-of joins: each row meets the latest row of another table at or before its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.sequences import BUCKET, PIECE_ROWS, range_buckets


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              values: Sequence[str], rows_per_piece: int = PIECE_ROWS) -> DataFrame:
    """``left`` with the ``values`` of the row of ``right`` that was the latest by then.

    That row has the same ``key`` and the greatest ``right_time`` at or before ``left_time``; of
    several, the one with the greatest ``values``, compared in their order. Without such a row, or
    with a null key or time, the values are null. Every row of ``left`` comes back once.

    Both tables are merged into one sequence of events per key and read in time order, so the work
    does not depend on how many rows of one key lie before another. Sequences are cut into pieces
    of about ``rows_per_piece`` rows; the last match of each piece is handed on to the next.
    """
    match = F.struct(F.col(right_time).alias("_time"), *values)
    kind = right.select(match.alias("m")).schema["m"].dataType
    events = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_row"),
                         F.lit(None).cast(kind).alias("_match"))
    rows = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    events = events.unionByName(rows.select(
        F.col(key).alias("_key"), F.col(right_time).alias("_at"),
        F.lit(None).cast(events.schema["_row"].dataType).alias("_row"), match.alias("_match")))
    events = range_buckets(events, ["_key"], "_at", rows_per_piece)

    # rows of one time are peers, so a match at the very time of a row counts
    so_far = Window.partitionBy("_key", BUCKET).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = events.groupBy("_key", BUCKET).agg(F.max("_match").alias("_last")).where("_key is not null").select(
        "_key", BUCKET, F.max("_last").over(earlier).alias("_before"))
    found = events.withColumn("_match", F.max("_match").over(so_far)).where("_row is not null")
    found = found.join(handed_on, ["_key", BUCKET], "left")
    best = F.when(F.col("_at").isNotNull() & F.col("_key").isNotNull(), F.coalesce("_match", "_before"))
    return found.withColumn("_best", best).select("_row.*", *[F.col(f"_best.{v}").alias(v) for v in values])
