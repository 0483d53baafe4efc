"""Near-duplicate vectors found by hashing them to cells of the E8 lattice.

In each of several tables, a random projection maps unit vectors to 8 dimensions, where each
falls into the cell of its nearest lattice point. Close vectors mostly share a cell, or have
each other's cell next to their own; so every vector also enters the nearest cell of the
lattice's other half. Vectors that meet are compared by their cosine in double precision.

Equal vectors enter once, with their number. A cell that many different vectors share is split
into blocks, and every two blocks meet in a task of their own. A pair that meets in several
cells counts in the first that both list, so that nothing but counts leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marquee.llm.grouped import whole_groups
from marquee.operators.components import connected_components
from marquee.session import stored

_BLOCK = 2048


def nearest_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of the E8 lattice, and that of its other half, both doubled to integers.

    E8 is D8 (whole numbers with an even sum) together with D8 shifted by one half.
    """
    found = []
    for shift in (0.0, 0.5):
        moved = points - shift
        whole = np.rint(moved)
        error = moved - whole
        worst = np.abs(error).argmax(axis=1)
        row = np.flatnonzero(whole.sum(axis=1) % 2 != 0)
        whole[row, worst[row]] += np.where(error[row, worst[row]] >= 0, 1, -1)
        found.append(whole + shift)
    near = [((points - f) ** 2).sum(axis=1) for f in found]
    first = (near[0] <= near[1])[:, None]
    return (2 * np.where(first, *found)).astype(np.int64), (2 * np.where(first, found[1], found[0])).astype(np.int64)


def cells(unit: np.ndarray, tables: int, scale: float, seed: int) -> np.ndarray:
    """The cells of unit vectors, two for each table, as hashes."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    mixers = rng.integers(1, 1 << 62, 9) * 2 + 1
    out = []
    for table in range(tables):
        directions = rng.standard_normal((unit.shape[1], 8)) / np.sqrt(8)
        points = scale * (unit @ directions) + rng.random(8)
        for cell in nearest_e8(points):
            hashed = (cell * mixers[:8]).sum(axis=1) + mixers[8:] * table
            out.append(hashed ^ (hashed >> 31))
    return np.stack(out, axis=1)


def _hashed(vectors: DataFrame, tables: int, scale: float, seed: int) -> DataFrame:
    """Adds the array ``cells`` to each of ``vectors(id, label, copies, embedding)``."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                values = part.column("embedding").flatten().to_numpy().astype(np.float64).reshape(len(part), size)
                values /= np.abs(values).max(axis=1, keepdims=True)
                found = cells(values / np.linalg.norm(values, axis=1, keepdims=True), tables, scale, seed)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(found), pa.list_(pa.int64()))], names=[*part.schema.names, "cells"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(per_batch, f"{fields}, cells array<bigint>")


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        if first[start] < 0:
            front, first[start] = np.array([start]), start
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (first < 0))
                first[front] = start
    return first


def _compared(rows: DataFrame, least: float) -> DataFrame:
    """Links found in each part of a cell: ``(id, links, reached)``."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["size", "label", "cell", "left", "right"]
        for table, group in whole_groups(batches, keys):
            bounds = np.flatnonzero(np.diff(group, prepend=-1, append=group[-1] + 1))
            ids, links, reached = [], [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    judged(table.slice(a, b - a), ids, links, reached)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (ids, links, reached)], names=["id", "links", "reached"])

    def judged(part: pa.Table, ids: list, links: list, reached: list) -> None:
        flat = lambda name: part[name].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        values = flat("embedding").astype(np.float64)
        values /= np.abs(values).max(axis=1, keepdims=True)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        linked = values @ values.T >= least
        block, (left, right) = part["block"].to_numpy(), (part[c][0].as_py() for c in ("left", "right"))
        if left != right:
            linked &= block[:, None] != block[None]
        np.fill_diagonal(linked, False)
        at = np.flatnonzero(linked.any(axis=1))
        if not len(at):
            return
        linked, own = linked[np.ix_(at, at)], part["id"].to_numpy()[at]
        order = np.argsort(own)
        linked, own, at = linked[np.ix_(order, order)], own[order], at[order]
        lists, cell = flat("cells")[at], part["cell"][0].as_py()
        # a pair counts here only if no earlier cell of the smaller id's list is also in the other's
        counted, open_pairs = np.zeros_like(linked), np.triu(linked)
        for k in range(lists.shape[1]):
            shared = np.zeros_like(linked)
            for j in range(lists.shape[1]):
                shared |= lists[:, k, None] == lists[None, :, j]
            shared &= open_pairs
            counted |= shared & (lists[:, k, None] == cell)
            open_pairs &= ~shared
        counted |= counted.T
        ids.append(own)
        links.append(counted @ part["copies"].to_numpy()[at])
        reached.append(own[_local_groups(linked)])

    return rows.mapInArrow(per_batch, "id bigint, links bigint, reached bigint")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93, tables: int = 10, scale: float = 2.2, seed: int = 11) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and length are linked when their cosine is at least ``least``;
    ``component_id`` is the smallest id reachable over links and ``kept`` tells whether it is
    the row's own. Rows whose label or vector is null, whose vector is empty, all zeros or
    holds null or non-finite components are linked with nothing. Of repeated ids each row
    counts. Ids and labels are integers; an empty table gives an empty result.

    More ``tables`` or a smaller ``scale``, which makes cells larger, find more of the links. With
    the given ones 98 of 100 pairs at a cosine of 0.93 meet, and closer ones more surely.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding"), F.col(label_col).cast("long").alias("label"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = usable & F.col("id").isNotNull()
    same = ["label", "embedding"]
    own = stored(rows.where(usable).groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "different-vectors")

    spread = _hashed(own, tables, scale, seed).withColumn("size", F.size("embedding"))
    spread = stored(spread.withColumn("cell", F.explode(F.array_distinct("cells"))), "vector-cells")
    place = ["size", "label", "cell"]
    blocks = spread.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / _BLOCK).cast("int"))
    spread = spread.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    keys = [*place, "left", "right"]
    spread = spread.select(*keys, "block", "id", "copies", "embedding", "cells")
    found = stored(_compared(spread.repartition(*keys).sortWithinPartitions(*keys), least), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "reached")
    own = own.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    own = own.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where(usable).join(own, same).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_embeddings(spark, root: str) -> DataFrame:
    """Links and groups among all ``embeddings`` of equal label with a cosine of 0.93 or more."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
