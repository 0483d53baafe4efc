"""Tables that are replaced as a whole without a moment in which the old one is lost.

A table's folder holds one folder per generation. A generation counts once its write has
committed, which Spark marks with a ``_SUCCESS`` file; readers take the latest that counts. A
write that breaks off leaves the table as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _committed(spark: SparkSession, table: str) -> tuple[int, int]:
    """The latest committed generation and the latest begun one; 0 if there is none."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0, 0
    begun = [int(m[1]) for s in files.listStatus(folder) if (m := re.fullmatch(r"generation-(\d+)", s.getPath().getName()))]
    done = [n for n in begun if files.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/generation-{n}/_SUCCESS"))]
    return max(done, default=0), max(begun, default=0)


def latest_generation(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """Number and folder of the table's current generation, or ``(0, None)`` for a new table.

    Whether there is a table is asked of the file system, so a table that exists but can't be
    read fails where it is read.
    """
    done, _ = _committed(spark, table)
    return done, f"{table}/generation-{done}" if done else None


def next_generation(spark: SparkSession, table: str) -> str:
    """A new folder for the table's next generation, which counts once ``commit_generation`` marks it."""
    return f"{table}/generation-{_committed(spark, table)[1] + 1}"


def commit_generation(spark: SparkSession, path: str) -> None:
    """Make the generation in ``path`` the current one; for those that aren't a single Spark write."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def write_generation(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's next generation; it may read the current one. Returns its folder."""
    path = next_generation(df.sparkSession, table)
    df.write.parquet(path, partitionBy=partition_by)
    return path


def remove_generation(spark: SparkSession, path: str) -> None:
    """Delete a generation; only for folders that the caller's own run has written and replaced."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
