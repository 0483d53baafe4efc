"""Layered loading of the app catalogue: raw -> stage -> master.

Each layer is a Parquet folder. Raw receives batch appends; stage and master are
the sinks of Structured Streaming queries that read the previous layer as a file
stream. Each promotion keeps its own checkpoint, so a promotion takes exactly the
rows added to the previous layer since it last ran: an idle run adds nothing and a
run stopped at any step is completed by the next run without repeating rows.

Layout of one generation::

    raw/<batch id>/      one folder per appended export batch
    _incoming/           batches being written; a complete one moves to raw
    stage/               streaming sink (with its _spark_metadata log)
    master/              streaming sink
    _checkpoints/stage   offsets of the raw -> stage promotion
    _checkpoints/master  offsets of the stage -> master promotion

A full reload starts a new generation below the load's root rather than deleting files, so
the data and the stream positions are always reset together. It becomes the current one when
it is complete; later runs continue from the current generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalogue import APP_COLUMNS, APP_SCHEMA
from marquee.sources.csv import read_export
from marquee.sources.generations import commit_generation, latest_generation, next_generation
from marquee.streaming.feeds import ANY_AGE

RAW_BATCH_ROWS = 16_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


class LayeredStore:
    """The three layers and two promotions of one load generation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw"
        self.stage = f"{self.root}/stage"
        self.master = f"{self.root}/master"
        self.checkpoints = f"{self.root}/_checkpoints"
        for path in (self.raw, self.stage, self.master):
            make_dirs(spark, path)

    # -- raw ---------------------------------------------------------------

    def has_batch(self, batch_id: str) -> bool:
        return path_exists(self.spark, f"{self.raw}/{batch_id}")

    def append_raw(self, rows: DataFrame, batch_id: str | None = None) -> str:
        """Appends ``rows`` to raw as one batch, each row exactly once.

        Files hold at most 16,000 rows. The batch is written outside raw and moved there
        in one step, so an interrupted write leaves no rows in raw. A batch id that raw
        already has is skipped, so repeating a run adds nothing twice.
        """
        batch_id = batch_id or uuid.uuid4().hex
        if not self.has_batch(batch_id):
            conformed = rows.select(*[F.col(f.name).cast(f.dataType) for f in APP_SCHEMA.fields])
            incoming = f"{self.root}/_incoming/{uuid.uuid4().hex}"
            conformed.write.option("maxRecordsPerFile", RAW_BATCH_ROWS).parquet(incoming)
            fs, source = _fs(self.spark, incoming)
            if not fs.rename(source, _fs(self.spark, f"{self.raw}/{batch_id}")[1]):
                raise OSError(f"could not move batch {batch_id} to {self.raw}")
        return batch_id

    # -- promotions ----------------------------------------------------------

    def _promote(self, source_glob: str, target: str, name: str) -> None:
        stream = self.spark.readStream.schema(APP_SCHEMA).options(**ANY_AGE).parquet(source_glob)
        query = (
            stream.select(*APP_COLUMNS)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{self.checkpoints}/{name}")
            .trigger(availableNow=True)
            .start(target)
        )
        query.awaitTermination()

    def promote_stage(self) -> None:
        """Appends raw's rows not yet promoted to stage."""
        self._promote(f"{self.raw}/*", self.stage, "stage")

    def promote_master(self) -> None:
        """Appends stage's rows not yet promoted to master."""
        self._promote(self.stage, self.master, "master")

    # -- reads ---------------------------------------------------------------

    def layer(self, name: str) -> DataFrame:
        path = {"raw": f"{self.raw}/*", "stage": self.stage, "master": self.master}[name]
        return self.spark.read.schema(APP_SCHEMA).parquet(path)

    def run(self, batch: DataFrame | None = None, batch_id: str | None = None) -> DataFrame:
        """One load run: append ``batch`` to raw (if any), then promote twice."""
        if batch is not None:
            self.append_raw(batch, batch_id)
        self.promote_stage()
        self.promote_master()
        return self.layer("master")


def full_reload(spark: SparkSession, apps: DataFrame, root: str) -> LayeredStore:
    """A new generation below ``root`` receives all of ``apps`` and then becomes the current one."""
    store = LayeredStore(spark, next_generation(spark, root.rstrip("/")))
    store.run(apps, "full")
    commit_generation(spark, store.root)
    return store


def current_store(spark: SparkSession, root: str) -> LayeredStore:
    """The layers of the last complete full reload below ``root``."""
    _, path = latest_generation(spark, root.rstrip("/"))
    if path is None:
        raise ValueError(f"{root} has no complete load yet; start with a full reload")
    return LayeredStore(spark, path)


def layered_app_load(spark: SparkSession, apps: DataFrame, root: str) -> DataFrame:
    """Full reload of ``apps``; returns master, which holds exactly the input rows (repeats kept, no changes)."""
    return full_reload(spark, apps, root).layer("master")


def load_export(spark: SparkSession, csv_path: str, root: str, export_id: str, reset: bool = False) -> DataFrame:
    """Load one CSV export of the catalogue through raw and stage to master; returns master.

    With ``reset``, the layers start anew with this export only. Otherwise it is added to what
    the last full reload and later runs have loaded; an ``export_id`` loaded since then adds
    nothing.
    """
    rows = read_export(spark, csv_path, APP_SCHEMA)
    if reset:
        return full_reload(spark, rows, root).layer("master")
    return current_store(spark, root).run(rows, export_id)


def compare_multisets(layer: DataFrame, source: DataFrame) -> DataFrame:
    """One row: ``rows`` of ``layer`` and ``same_as_input``, true when both multisets match.

    Rows are grouped on all columns (grouping treats nulls as equal) with their count
    on each side; the sides match when every group has equal counts.
    """
    cols = source.columns
    tagged = layer.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        source.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    groups = tagged.groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    return groups.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("rows"),
        (F.count_if(F.col("l") != F.col("r")) == 0).alias("same_as_input"),
    )


def layer_consistency(store: LayeredStore, apps: DataFrame) -> DataFrame:
    """Row count and multiset equality with ``apps`` for raw, stage and master."""
    source = apps.select(*[F.col(f.name).cast(f.dataType) for f in APP_SCHEMA.fields])
    parts = [
        compare_multisets(store.layer(name), source).select(F.lit(name).alias("layer"), "rows", "same_as_input")
        for name in ("raw", "stage", "master")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def app_layer_consistency(spark: SparkSession, apps: DataFrame, root: str) -> DataFrame:
    """Runs a full layered load of ``apps`` below ``root`` and checks every layer."""
    return layer_consistency(full_reload(spark, apps, root), apps)


def incremental_app_load(spark: SparkSession, root: str, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Runs one load per (batch id, rows) into the store at ``root`` without reset.

    Batches already in raw are skipped and promotions resume from their checkpoints,
    so repeating a run, or a run with no new batch, adds nothing.
    """
    store = LayeredStore(spark, root)
    for batch_id, rows in batches:
        store.run(rows, batch_id)
    return store.run()


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def layered_app_load_job(spark: SparkSession, root: str) -> DataFrame:
    from marquee.session import fresh_dir
    from marquee.sources.tables import Tables

    return layered_app_load(spark, Tables(spark, root).app_catalogue, fresh_dir(spark, "layered-load"))


def app_layer_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    from marquee.session import fresh_dir
    from marquee.sources.tables import Tables

    return app_layer_consistency(spark, Tables(spark, root).app_catalogue, fresh_dir(spark, "layered-load"))
