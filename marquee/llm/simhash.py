"""SimHash near-duplicates found by multi-index hashing.

A document's 64-bit fingerprint takes each bit from the majority of the hashes of its word
shingles, so similar texts get fingerprints that differ in few bits. Documents are linked
when their fingerprints differ in at most ``max_bits`` bits, and linked documents form groups.

With ``max_bits // 2 + 1`` segments, two such fingerprints differ in at most one bit in some
segment. Each distinct fingerprint is therefore stored once per segment and looked up with
the segment's value and its one-bit neighbours; the complete distance decides. Of two
neighbours only the one with a 0 in the differing bit looks the other up.

A segment value that very many fingerprints share would mean comparing all of them with each
other. Those fingerprints are instead linked through meeting points: values of the remaining
bits within reach of both. The rows for that grow with the number of fingerprints, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from marquee.operators.components import connected_components
from marquee.session import stored

_SEED = 42
_ROWS_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words than a
    shingle has is one shingle; a text without words (also null) has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) > words:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    else:
        shingles = [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, _SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _ROWS_AT_ONCE):
        part = hashes[start:start + _ROWS_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """One row ``(id, bits)`` per row of ``docs``; ``bits`` holds the fingerprint as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, bits bigint")


def _segments(max_bits: int) -> list[range]:
    n = max_bits // 2 + 1
    return [range(64 * i // n, 64 * (i + 1) // n) for i in range(n)]


def _mask(positions) -> int:
    """The signed long with ones at these bit positions."""
    value = sum(1 << i for i in positions)
    return value - (1 << 64) if value >> 63 else value


def _ball(rows: DataFrame, column: str, positions, radius: int) -> DataFrame:
    """Every row with ``column`` replaced by each value at most ``radius`` bits away in ``positions``."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_mask([i])) for i in positions])
    for _ in range(radius):
        rows = rows.withColumn("flip", F.explode(flips))
        rows = rows.withColumn(column, F.col(column).bitwiseXOR(F.col("flip"))).drop("flip").distinct()
    return rows


def fingerprint_links(distinct_bits: DataFrame, max_bits: int = 3, bucket_limit: int = 1000) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``bits`` at most ``max_bits`` apart.

    Segment values shared by up to ``bucket_limit`` fingerprints give every such pair; the
    others give enough of them to connect the same fingerprints.
    """
    table = None
    for number, positions in enumerate(_segments(max_bits)):
        part = distinct_bits.select(F.lit(number).alias("segment"), F.col("bits").bitwiseAND(F.lit(_mask(positions))).alias("value"), "bits")
        table = part if table is None else table.unionByName(part)
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_mask([i])) for i in p]) for p in _segments(max_bits)])
    probes = table.withColumn("flip", F.explode(flips[F.col("segment")]))
    probes = probes.where(F.col("value").bitwiseAND(F.col("flip")) == 0)
    probes = probes.select("segment", F.col("value").bitwiseOR(F.col("flip")).alias("value"), F.col("bits").alias("other"), (F.col("flip") == 0).alias("same"))
    if max_bits == 0:
        probes = probes.where("same")

    crowded = stored(table.groupBy("segment", "value").count().where(F.col("count") > bucket_limit).drop("count"), "crowded-segments")
    if crowded.isEmpty():
        return _verified(table, probes, max_bits)
    keys = ["segment", "value"]
    links = _verified(table.join(crowded, keys, "left_anti"), probes.join(crowded, keys, "left_anti"), max_bits)
    return links.unionByName(_met(table.join(crowded, keys, "left_semi"), probes.where("not same").join(crowded, keys, "left_semi"), max_bits))


def _verified(table: DataFrame, probes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of ``table`` and ``probes`` with one segment value that are near enough.

    Spark takes exploded rows for as few as there were before and would broadcast them, so
    a merge join is asked for.
    """
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits
    once = ~F.col("same") | (F.col("bits") < F.col("other"))
    found = table.alias("t").join(probes.alias("p").hint("merge"), (F.col("t.segment") == F.col("p.segment")) & (F.col("t.value") == F.col("p.value")) & near & once)
    return found.select(F.col("bits").alias("a"), F.col("other").alias("b"))


def _met(members: DataFrame, visitors: DataFrame, max_bits: int) -> DataFrame:
    """Links within crowded segment values, and to fingerprints one bit away in the segment.

    A point of the remaining bits is a centre if a member lies within ``max_bits // 2`` of it.
    Whatever lies within the rest of the allowed distance is near enough to every such
    member, so linking it to the smallest of them connects all.
    """
    near, links = max_bits // 2, None
    for number, positions in enumerate(_segments(max_bits)):
        others = [i for i in range(64) if i not in positions]
        rest = F.lit(_mask(others))
        own = members.where(F.col("segment") == number).withColumn("point", F.col("bits").bitwiseAND(rest))
        guests = visitors.where(F.col("segment") == number).select("segment", "value", F.col("other").alias("bits"), F.col("other").bitwiseAND(rest).alias("point"))
        centres = _ball(own, "point", others, near).groupBy("value", "point").agg(F.min("bits").alias("centre"))
        reach = _ball(own, "point", others, max_bits - near)
        if max_bits - near >= 1:
            reach = reach.unionByName(_ball(guests, "point", others, max_bits - near - 1))
        part = reach.join(centres.hint("merge"), ["value", "point"]).where("bits != centre").select(F.col("bits").alias("a"), F.col("centre").alias("b")).distinct()
        links = part if links is None else links.unionByName(part)
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3, bucket_limit: int = 1000) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own included. Null,
    empty and blank texts have fingerprint 0 and are linked like any others; repeated rows
    come back repeated; an empty table gives an empty result. Other columns are ignored.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    first = rows.groupBy("bits").agg(F.min("id").alias("first"))
    groups = stored(connected_components(fingerprint_links(first.select("bits"), max_bits, bucket_limit)), "fingerprint-groups")
    smallest = groups.join(first.hint("merge"), groups.node == first.bits).groupBy("component").agg(F.min("first").alias("reached"))
    reached = groups.join(smallest.hint("merge"), "component").select(F.col("node").alias("bits"), "reached")
    component = first.join(reached.hint("merge"), "bits", "left").select("bits", F.coalesce("reached", "first").alias("component_id"))
    # groups grow with the documents, so they are merged with them and never sent whole to every executor
    return rows.join(component.hint("merge"), "bits").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_of_documents(spark, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
