"""Align the tokens of two tokenizers and count which tokens stand for each other.

Every text is encoded by a byte-level vocabulary (A) and a SentencePiece model (B). Where tokens of
both end at the same byte, they are linked. How often two tokens are linked in the whole corpus
tells which tokens of B correspond to which of A.

1. Texts are encoded once; the ids are stored, two bytes each where the vocabularies allow it.
2. The distinct pairs of linked tokens get numbers from a minimal perfect hash. One token of a pair
   always ends with the other, so there are at most as many pairs as the vocabularies have bytes.
3. Every task's counts become a dense vector with a place for each pair. The vectors are summed in
   a tree.
4. Documents are aligned again, and the counts of their pairs looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.bpe import ByteBpe
from marquee.session import fresh_dir, stored

_FAN_IN = 16
_TOKENS = 1 << 21  # about so many are aligned at once


class PairHash:
    """A minimal perfect hash of distinct 64-bit keys, which it keeps to verify lookups.

    Each level hashes the keys that are left into a bitmap with twice as many places; keys alone at
    theirs stay there. A key's number is how many places are taken before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes, taken, left = [], [], keys
        while len(left):
            size = 2 * len(left)
            place = self._place(left, len(self.sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            self.sizes.append(size)
            taken.append(alone)
            left = left[~alone[place]]
        self.taken = np.concatenate(taken) if taken else np.zeros(0, dtype=bool)
        self.before = np.cumsum(self.taken, dtype=np.int32) - self.taken
        self.keys = np.zeros(len(keys), dtype=np.int64)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out, open_, begin = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = begin + self._place(keys[open_], level, size)
            hit = self.taken[place]
            out[open_[hit]] = self.before[place[hit]]
            open_, begin = open_[~hit], begin + size
        return out

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, from 0 without a gap; an unknown key is an error."""
        found = self._numbers(keys)
        if len(keys) and (found.min() < 0 or (self.keys[found] != keys).any()):
            raise KeyError("a pair that was not hashed")
        return found


class TwoTokenizers:
    """Encodes texts with both vocabularies and knows the bytes of their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        bpe = ByteBpe(byte_level_path)
        self.a, self.b = bpe.encoding, sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = bpe.pieces
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    @property
    def kind(self) -> str:
        """How ids are stored."""
        return "<u2" if max(len(self.a_bytes), len(self.b_bytes)) <= 1 << 16 else "<u4"

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of the text after a blank; none if the second tokenizer changes the text. The first never does."""
        b = self.b.encode(text, num_threads=1) if text else []
        if not b or b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return [], []
        return self.a.encode_ordinary(" " + text), b


@lru_cache(maxsize=1)
def _tokenizers(byte_level_path: str, piece_path: str) -> TwoTokenizers:
    """One pair of tokenizers for each Python worker, which keeps it from task to task."""
    return TwoTokenizers(byte_level_path, piece_path)


def encode_twice(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """``docs(id, text)`` as ``(id, a, b)``, the ids of both tokenizers as stored arrays."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*paths)
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            ids = [both.encode(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([np.array(x[n], dtype=both.kind).tobytes() for x in ids], pa.binary()) for n in (0, 1)]], names=["id", "a", "b"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(per_batch, f"id {kind}, a binary, b binary")


class Aligned:
    """Tokens of some documents, one after another, with the links between them."""

    def __init__(self, batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray], kind: str):
        self.ids, ends, self.counts = [], [], []
        for name, length in zip("ab", lengths):
            column = batch.column(name)
            ids = np.frombuffer(b"".join(column.to_pylist()), dtype=kind).astype(np.int64)
            self.ids.append(ids)
            self.counts.append(np.array([len(x.as_buffer()) for x in column], dtype=np.int64) // np.dtype(kind).itemsize)
            ends.append(np.cumsum(length[ids]))
        # both tokenizers cover the same bytes, so documents end together as well
        _, *self.links = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        self.pairs = self.ids[0][self.links[0]] << 32 | self.ids[1][self.links[1]]
        self.owner = np.searchsorted(np.cumsum(self.counts[0]), self.links[0], side="right")

    def groups(self, written: tuple[list[bytes], list[bytes]]) -> list[str]:
        """The groups of each document as ``a1,a2|b1;a3|b2``, from the ids ``written`` with each kind of end."""
        order, text = [], []
        for ids, links, names, side in zip(self.ids, self.links, written, (0, 1)):
            last = np.zeros(len(ids), dtype=np.int64)
            last[links] = 1
            order.append(2 * (np.cumsum(last) - last) + side)
            text.append(np.array(names, dtype=object)[2 * ids + last])
        in_order = np.concatenate(text)[np.argsort(np.concatenate(order), kind="stable")].tolist()
        ends = np.cumsum(self.counts[0] + self.counts[1]).tolist()
        return [b"".join(in_order[a:b])[:-1].decode() for a, b in zip([0, *ends], ends)]


def _aligned(batches: Iterator[pa.RecordBatch], lengths: tuple[np.ndarray, np.ndarray], kind: str) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Documents aligned in pieces of bounded size, or one by one where they are longer."""
    for batch in batches:
        sizes = np.cumsum([len(x.as_buffer()) for x in batch.column("a")]) // _TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, Aligned(part, lengths, kind)


def _tree_sum(parts: DataFrame, count: int, pairs: PairHash) -> np.ndarray:
    """The sum of ``parts(part, pairs, counts)``, numbered from 0, as a vector with a place for each pair."""

    def dense(rows: pa.Table) -> pa.Table:
        total = np.zeros(len(pairs.keys), dtype=np.int64)
        for part, keys, counts in zip(*[rows[c].to_pylist() for c in ("part", "pairs", "counts")]):
            counts = np.frombuffer(counts, dtype=np.int64)
            total[pairs.numbers(np.frombuffer(keys, dtype=np.int64)) if keys else slice(None)] += counts
        return pa.table({"part": pa.array([part // _FAN_IN], pa.int64()), "pairs": pa.array([b""], pa.binary()), "counts": pa.array([total.tobytes()], pa.binary())})

    while True:
        parts = parts.groupBy(F.expr(f"part div {_FAN_IN}")).applyInArrow(dense, "part bigint, pairs binary, counts binary")
        count = -(-count // _FAN_IN)
        if count <= 1:
            rows = parts.collect()
            return np.frombuffer(rows[0]["counts"], dtype=np.int64) if rows else np.zeros(0, dtype=np.int64)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the tokens that correspond and how common that is.

    ``n_a`` and ``n_b`` count the tokens. ``groups`` lists the ids between the bytes where tokens of
    both end, as ``a1,a2|b1;a3|b2``. ``n_links`` counts the pairs that end together; ``count_sum``
    adds up how often each of them is linked in all documents, and ``n_best`` counts those that no
    other partner of the same B token surpasses.

    Null and empty texts, and those that the SentencePiece model normalises, have no tokens and no
    groups. Repeated rows count and come back as often as they are there; other columns are
    ignored. Both files must be at their paths on every executor.
    """
    paths = (byte_level_path, piece_path)
    both = _tokenizers(*paths)
    kind, lengths = both.kind, tuple(np.array(list(map(len, x)), dtype=np.int64) for x in (both.a_bytes, both.b_bytes))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = fresh_dir(docs.sparkSession, "token-ids")
    encode_twice(texts, paths).write.option("compression", "zstd").parquet(path)
    encoded = docs.sparkSession.read.parquet(path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros((2, 0), dtype=np.int64)
        for _, aligned in _aligned(batches, lengths, kind):
            new, n = np.unique(aligned.pairs, return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(at, weights=np.concatenate([counts, n]), minlength=len(keys)).astype(np.int64)
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (keys, counts)], names=["pairs", "counts"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys.as_buffer(), dtype=np.int64))], names=["pair"])

    parts = stored(encoded.select("a", "b").mapInArrow(counted, "pairs binary, counts binary").withColumn("part", F.spark_partition_id().cast("long")), "pair-counts")
    distinct = parts.select("pairs").mapInArrow(listed, "pair bigint").distinct().toArrow()  # bounded by the vocabularies' bytes
    pairs = PairHash(np.sort(distinct["pair"].to_numpy()))
    count = _tree_sum(parts, (parts.agg(F.max("part")).first()[0] or 0) + 1, pairs)
    most = np.zeros(len(lengths[1]), dtype=np.int64)
    np.maximum.at(most, pairs.keys & 0xFFFFFFFF, count)
    best = count == most[pairs.keys & 0xFFFFFFFF]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = tuple([str(i).encode() + end for i in range(len(x)) for end in (b",", last)] for x, last in zip(lengths, (b"|", b";")))
        for batch, aligned in _aligned(batches, lengths, kind):
            number, rows = pairs.numbers(aligned.pairs), len(batch)
            total = np.zeros(rows, dtype=np.int64)
            np.add.at(total, aligned.owner, count[number])
            links = np.bincount(aligned.owner, minlength=rows)
            columns = [*aligned.counts, links, links, np.bincount(aligned.owner[best[number]], minlength=rows), total]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, pa.int64()) for c in columns], pa.array(aligned.groups(written), pa.string())], names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    id_kind = texts.schema["id"].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return encoded.mapInArrow(looked_up, f"id {id_kind}, {numbers}, groups string").withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of both vocabularies in ``TOKENIZER_DIR`` correspond in all ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
