"""Remove every stretch of bytes that occurs more than once in the collection.

A stretch counts from ``length`` bytes on, so the question is which positions begin a string
of that length that also begins elsewhere. Sorting all suffixes of the collection would answer
it; only suffixes with a chance to match are sorted here:

1. Every string contains an anchor, its lowest-hashed piece of ``_PIECE`` bytes. Equal strings
   have equal anchors at the same place. Consecutive strings with one anchor form a zone.
2. Zones whose anchor occurs once cannot repeat. Zones that are equal as a whole repeat.
3. Of what is left, one copy of each different zone goes to the task of its anchor, which
   sorts the suffixes there (see :mod:`marquee.llm.suffixes`) and finds equal neighbours.

So only counts of zones are gathered for the whole collection, and copies of a text, however
many, are compared once. An anchor with very many different zones is split by the place of
the anchor in the string, as equal strings have it at the same place, and by the bytes around it
that all strings with about that place contain: a common line before ever different text gives
many small groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marquee.llm.grouped import whole_groups
from marquee.llm.suffixes import HashedBytes, repeated_starts, spread
from marquee.session import stored

_PIECE = 24
_PLACES = np.uint64((1 << 20) - 1)
_CHUNK = 1 << 17
_CROWD = 1000
_STEP = 8
_GROUP = ["key", "part", "around"]
_ZONE = "key bigint, zone bigint, first int, more int, ahead int"


def _zones(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Zones of texts that together have fewer than 2**20 bytes.

    Returns for each zone the text's number, its first start there, the number of further
    starts, how far ahead of the first start the anchor lies, and the hashes of anchor and zone.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = HashedBytes(b"".join(texts))
    if len(data.bytes) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    places = np.arange(len(data.bytes) - _PIECE + 1)
    pieces = spread(data.hash(places, _PIECE))
    lowest = (pieces & ~_PLACES) | places.astype(np.uint64)
    window, reach = length - _PIECE + 1, 1
    while 2 * reach <= window:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), 2 * reach
    if rest := window - reach:
        lowest = np.minimum(lowest[:-rest], lowest[rest:])
    anchor = (lowest & _PLACES).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[owner]
    change = (np.diff(anchor, prepend=-1) != 0) | (np.diff(inside, prepend=False)) | (np.diff(owner, prepend=-1) != 0)
    first = np.flatnonzero(change)
    more = np.diff(np.append(first, len(anchor))) - 1
    first, more = first[inside[first]], more[inside[first]]
    whole = spread(data.hash(first, more + length) + (anchor[first] - first).astype(np.uint64))
    owner = owner[first]
    return owner, first - (ends - sizes)[owner], more, anchor[first] - first, pieces[anchor[first]].view(np.int64), whole.view(np.int64)


def zones(texts: DataFrame, length: int) -> DataFrame:
    """All zones of ``texts(id, print, text)``."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, rows, begins, total = [], [], [], 0
            for row, text in enumerate(batch.column(2)):
                text = text.as_py()
                # parts of a long text overlap so that each start is in exactly one
                for begin in range(0, max(1, len(text) - length + 1), _CHUNK):
                    part = text[begin:begin + _CHUNK + length - 1]
                    if total + len(part) >= 2 * _CHUNK:
                        yield found(batch, parts, rows, begins)
                        parts, rows, begins, total = [], [], [], 0
                    parts.append(part)
                    rows.append(row)
                    begins.append(begin)
                    total += len(part)
            if parts:
                yield found(batch, parts, rows, begins)

    def found(batch, parts, rows, begins) -> pa.RecordBatch:
        owner, first, more, ahead, key, zone = _zones(parts, length)
        at = pa.array(np.array(rows, dtype=np.int64)[owner])
        first = first + np.array(begins, dtype=np.int64)[owner]
        small = lambda x: pa.array(x.astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(key), pa.array(zone), small(first), small(more), small(ahead)],
            names=["id", "print", "key", "zone", "first", "more", "ahead"])

    return texts.mapInArrow(per_batch, f"id {texts.schema['id'].dataType.simpleString()}, print bigint, {_ZONE}")


def _compared(slices: DataFrame, length: int) -> DataFrame:
    """Starts ``(id, print, first, last)`` that repeat among the different zones of an anchor.

    ``slices`` must hold the rows of a ``key``, ``part`` and ``around`` one after another.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in whole_groups(batches, _GROUP, least_bytes=1 << 20):
            yield from judged(rows, group)

    def judged(rows: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        pieces = rows["bytes"].to_pylist()
        more, ahead, first = (rows[c].to_numpy().astype(np.int64) for c in ("more", "ahead", "first"))
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(more)), more + 1)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
        data = HashedBytes(b"".join(pieces))
        again = repeated_starts(data, begins[owner] + step, group[owner] * 4096 + ahead[owner] - step, length)
        owner = np.searchsorted(begins, again, side="right") - 1
        wanted = rows["single"].to_numpy(zero_copy_only=False)[owner]
        again, owner = again[wanted], owner[wanted]
        fresh = np.flatnonzero((np.diff(again, prepend=-9) != 1) | (np.diff(owner, prepend=-1) != 0))
        last = np.append(fresh[1:], len(again))[:len(fresh)] - 1
        at, shift = owner[fresh], first[owner[fresh]] - begins[owner[fresh]]
        for part in pa.table({"id": rows["id"].take(pa.array(at)), "print": rows["print"].take(pa.array(at)), "first": pa.array((again[fresh] + shift).astype(np.int32)), "last": pa.array((again[last] + shift).astype(np.int32))}).to_batches():
            yield part

    return slices.mapInArrow(per_batch, f"id {slices.schema['id'].dataType.simpleString()}, print bigint, first int, last int")


def repeated_runs(texts: DataFrame, length: int = 200) -> DataFrame:
    """Runs ``(id, print, first, last)`` of positions whose next ``length`` bytes also begin elsewhere."""
    every = zones(texts, length)
    anchors = every.groupBy("key").agg(F.count("*").alias("n"), F.min("zone").alias("a"), F.max("zone").alias("b")).where("n > 1")
    anchors = stored(anchors.select("key", (F.col("a") != F.col("b")).alias("mixed")), "repeated-anchors")
    if anchors.count() <= 1_000_000:  # 16 bytes each
        anchors = F.broadcast(anchors)
    again = stored(every.join(anchors, "key"), "repeated-zones")
    whole = again.where("not mixed")

    mixed = again.where("mixed")
    one = [F.first(c).alias(c) for c in ("id", "print", "first", "more", "ahead")]
    kinds = stored(mixed.groupBy("key", "zone").agg(F.count("*").alias("n"), *one), "different-zones")
    equal = mixed.join(kinds.where("n > 1").select("key", "zone"), ["key", "zone"], "left_semi")

    crowd = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest")).where("fewest = 1")
    wanted = kinds.join(crowd, "key").withColumn("step", F.when(F.col("kinds") > _CROWD, _STEP).otherwise(4096))
    # split a zone where the anchor's place in the string passes a multiple of the step
    part = F.explode(F.sequence(F.floor((F.col("ahead") - F.col("more")) / F.col("step")), F.floor(F.col("ahead") / F.col("step")))).alias("part")
    wanted = wanted.select("*", part)
    skip = F.greatest(F.col("ahead") - F.col("step") * (F.col("part") + 1) + 1, F.lit(0))
    stop = F.least(F.col("ahead") - F.col("step") * F.col("part"), F.col("more"))
    wanted = wanted.withColumn("skip", skip.cast("int")).withColumn("stop", stop.cast("int"))
    item = F.struct("key", "part", (F.col("n") == 1).alias("single"), (F.col("first") + F.col("skip")).alias("first"), (F.col("stop") - F.col("skip")).alias("more"), (F.col("ahead") - F.col("skip")).alias("ahead"), (F.col("step") == _STEP).alias("crowded"))
    wanted = wanted.select("id", "print", item.alias("item")).groupBy("id", "print").agg(F.collect_list("item").alias("items"))
    found = wanted.alias("w").join(texts.alias("t"), F.col("w.id").eqNullSafe(F.col("t.id")) & (F.col("w.print") == F.col("t.print")))
    cut = F.transform("items", lambda z: z.withField("bytes", F.substring(F.col("text"), z["first"] + 1, z["more"] + length)))
    slices = found.select("t.id", "t.print", F.explode(cut).alias("item")).select("id", "print", "item.*")
    shared = F.substring(F.col("bytes"), (F.col("ahead") - _STEP * F.col("part") + 1).cast("int"), F.lit(length - _STEP + 1))
    slices = slices.withColumn("around", F.when(F.col("crowded"), F.xxhash64(shared)).otherwise(F.lit(0).cast("long"))).drop("crowded")
    compared = _compared(slices.repartition(*_GROUP).sortWithinPartitions(*_GROUP), length)

    runs = lambda zone: zone.select("id", "print", "first", (F.col("first") + F.col("more")).alias("last"))
    return runs(whole).unionByName(runs(equal)).unionByName(compared)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``kept`` and the removed ``spans``.

    Removed is each byte covered by a string of ``length`` bytes that also starts anywhere else,
    in the same text or another, overlaps included. ``kept`` holds the other bytes, which need
    not be valid UTF-8, and ``spans`` the first and the one after the last byte of each gap.
    Null texts count as empty, and repeated rows as copies; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("print"), text.cast("binary").alias("text"))
    runs = repeated_runs(texts, length).distinct().groupBy("id", "print").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            kept, spans = [], []
            for text, run in zip(batch.column(1), batch.column(2)):
                text, gaps = text.as_py(), []
                if run.is_valid:
                    first, last = (run.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                    order = np.argsort(first)
                    first, end = first[order], np.maximum.accumulate(last[order]) + length
                    fresh = np.flatnonzero(np.append(True, first[1:] > end[:-1]))
                    gaps = list(zip(first[fresh].tolist(), end[np.append(fresh[1:], len(first)) - 1].tolist()))
                edges = [0, *[e for gap in gaps for e in gap], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in gaps])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in kept], pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)], names=["id", "n_kept", "kept", "spans"])

    both = texts.alias("t").join(runs.hint("shuffle_hash").alias("r"), F.col("t.id").eqNullSafe(F.col("r.id")) & (F.col("t.print") == F.col("r.print")), "left")
    kind = texts.schema["id"].dataType.simpleString()
    done = both.select("t.id", "text", "runs").mapInArrow(per_batch, f"id {kind}, n_kept bigint, kept binary, spans array<struct<start:bigint,end:bigint>>")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return done.select(F.col("id").alias(id_col), (F.col("n_kept") + removed).alias("n_bytes"), "kept", "spans")


def repeated_bytes_of_documents(spark, root: str) -> DataFrame:
    """How much of each of all ``documents`` also stands elsewhere, in strings of 200 bytes."""
    done = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
