"""Rank documents for given queries by the words they share, rare words counting most.

The words of the queries are indexed: every document that holds some keeps their numbers and
counts in a stored table. Searching goes block by block. A block has one posting list for each
word, in the order of the documents' ids, and over the lists lies a sparse table that tells where
any stretch of a list has its greatest impact. A search starts with all documents of the block as
one interval. It always takes the intervals with the highest bounds, splits each at the document
where one of the query's words has its greatest impact, and scores that document. The greatest
impacts of all words within what is left, added up, bound the score of any document there; once no
bound can reach the best documents found so far, the rest of the block is passed over.

Scores are whole numbers, so the same tables always give the same ranking.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from marquee.session import stored

#: ASCII letters, digits and all bytes beyond ASCII make words, with A-Z in lower case; the rest separates them.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_PIECE = 1 << 20
#: Postings that are searched as one block; the sparse table takes about 60 bytes for each.
_BLOCK_POSTINGS = 1 << 20
_WIDTH = 48  # intervals split at once


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in lists that each cover about a megabyte."""
    text, begin = text.translate(_FOLD), 0
    while begin < len(text):
        end = text.find(b" ", begin + _PIECE)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def index_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``docs(id, text)`` with any word, as ``(id, length, terms, counts)``.

    ``length`` counts all words; ``terms`` holds the numbers of those in ``numbers``.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            rows, lengths, terms, counts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                length, found = 0, Counter()
                for part in words(text.as_py() or b""):
                    length += len(part)
                    found.update(map(numbers.get, part))
                if length:
                    found.pop(None, None)
                    rows.append(row)
                    lengths.append(length)
                    terms.append(list(found))
                    counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["id", "length", "terms", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col("text").cast("binary")).mapInArrow(per_batch, f"id {kind}, length bigint, terms array<int>, counts array<int>")


class Block:
    """Posting lists of some documents, one after another, under a sparse table of greatest impacts."""

    def __init__(self, rows: pa.Table, documents: int, total_words: int):
        rows = rows.take(pc.sort_indices(rows["id"].combine_chunks(), null_placement="at_end")).combine_chunks()
        self.ids = [(i is None, i) for i in rows["id"].to_pylist()]
        terms, counts = (pc.list_flatten(rows[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(self.ids)), pc.list_value_length(rows["terms"]).to_numpy())
        length = np.array([25 + 75 * n * documents // total_words for n in rows["length"].to_pylist()], dtype=np.int64)
        place = terms * len(self.ids) + doc
        order = np.argsort(place)
        self.place, self.doc = place[order], doc[order]
        counts = counts[order]
        self.impact = np.append(1_000_000_000 * counts // (1000 * counts + 8 * length[self.doc]), 0)  # the last stands for none
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        self.best = [np.arange(len(order), dtype=np.int32)]
        for level in range(longest.bit_length() - 1):
            a, b = self.best[-1][:-1 << level], self.best[-1][1 << level:]
            self.best.append(np.where(self.impact[a] >= self.impact[b], a, b))

    def greatest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the stretches of postings from ``begin`` to ``end`` have their greatest impact; -1 if empty."""
        size, out = end - begin, np.full(begin.shape, -1, dtype=np.int64)
        levels = np.frexp(size.astype(np.float64))[1] - 1
        for level in np.unique(levels[size > 0]).tolist():
            at = (levels == level) & (size > 0)
            a, b = self.best[level][begin[at]], self.best[level][end[at] - (1 << level)]
            out[at] = np.where(self.impact[a] >= self.impact[b], a, b)
        return out

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """The ``k`` best of ``best`` and the block's documents, as sorted ``(-score, id)``."""
        base = terms[:, None] * len(self.ids)

        def opened(low: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
            """Intervals by first document and stretch of each posting list, with bounds and the documents to split at."""
            top = self.greatest(begin, end)
            gains = weights[:, None] * self.impact[top]
            strongest = top[gains.argmax(axis=0), np.arange(len(low))]
            return low, begin, end, gains.sum(axis=0), self.doc[strongest]

        waiting = opened(np.array([0]), np.searchsorted(self.place, base), np.searchsorted(self.place, base + len(self.ids)))
        while True:
            low, _, _, bound, _ = waiting
            # a document with the score of the last one listed goes before it only with a smaller id
            least, before = (-best[-1][0], bisect_left(self.ids, best[-1][1])) if len(best) == k else (0, 0)
            hopeful = np.flatnonzero((bound > least) | ((bound == least) & (low < before)))
            if not len(hopeful):
                return best
            if len(hopeful) > _WIDTH:
                hopeful = hopeful[np.argpartition(-bound[hopeful], _WIDTH)]
            later = [x[..., hopeful[_WIDTH:]] for x in waiting]
            low, begin, end, _, doc = (x[..., hopeful[:_WIDTH]] for x in waiting)
            at = np.searchsorted(self.place, base + doc)
            hit = self.place[np.minimum(at, len(self.place) - 1)] == base + doc
            scores = (weights[:, None] * np.where(hit, self.impact[at], 0)).sum(axis=0)
            best = sorted(best + [(-s, self.ids[d]) for s, d in zip(scores.tolist(), doc.tolist()) if s >= max(least, 1)])[:k]
            halves = opened(np.concatenate([low, doc + 1]), np.concatenate([begin, at + hit], axis=1), np.concatenate([at, end], axis=1))
            waiting = [np.concatenate(x, axis=-1) for x in zip(later, halves)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``_BLOCK_POSTINGS`` postings."""
    waiting, size = [], 0
    for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
        waiting.append(batch)
        size += pc.sum(pc.list_value_length(batch["terms"])).as_py() or 0
        if size >= _BLOCK_POSTINGS:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def _search_all(docs: DataFrame, some_queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of ``docs(id, text)`` for each of a bounded number of queries ``(id, text)``."""
    queries = some_queries.orderBy("id", "text").toArrow()
    asked = [Counter(w for part in words((t or "").encode()) for w in part) for t in queries["text"].to_pylist()]
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for q in asked for w in q))}
    index = stored(index_words(docs, numbers), "word-index")
    documents, total_words = index.agg(F.count("*"), F.sum("length")).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each word of the queries at most
    weight = {i: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for i, n in holding.items()}
    # enough parts for all cores, but none so small that its searches cost more than they save
    postings = sum(holding.values())
    parts = max(-(-postings // (4 * _BLOCK_POSTINGS)), min(docs.sparkSession.sparkContext.defaultParallelism, -(-postings // 100_000)), 1)
    # words that no document holds can't score
    plans = [[(numbers[w], n * weight[numbers[w]]) for w, n in q.items() if weight.get(numbers[w])] for q in asked]
    plans = [(number, *np.array(sorted(p), dtype=np.int64).T) for number, p in enumerate(plans) if p]
    query_ids = queries["id"].combine_chunks()

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = {number: [] for number, _, _ in plans}
        id_kind = None
        for rows in _blocks(batches):
            block, id_kind = Block(rows, documents, total_words), rows.schema.field("id").type
            for number, terms, weights in plans:
                best[number] = block.search(terms, weights, best[number], k)
        found = [(number, doc, -score) for number, top in best.items() for score, (_, doc) in top]
        if found:
            number, doc, score = zip(*found)
            number = pa.array(number, pa.int64())
            yield pa.RecordBatch.from_arrays([number, query_ids.take(number), pa.array(doc, id_kind), pa.array(score, pa.int64())], names=["number", "query", "id", "score"])

    kind, query_kind = (df.schema["id"].dataType.simpleString() for df in (docs, some_queries))
    found = index.where(F.size("terms") > 0).repartition(parts).mapInArrow(per_task, f"number bigint, query {query_kind}, id {kind}, score bigint")
    best_first = Window.partitionBy("number").orderBy(F.desc("score"), F.col("id").isNull(), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text", most_query_bytes: int = 16 << 20) -> DataFrame:
    """The ``k`` best documents for each query: query id, ``rank`` from 1, document id and ``score``.

    Every document is ranked by its whole text. Equal scores go by ascending id, null last. Null
    and empty texts, of documents and queries, hold no words: they are never found and find
    nothing. A query that comes twice with one id is answered once; repeated documents are ranked
    one by one. Other columns are ignored. Queries are sent to all tasks, at most about
    ``most_query_bytes`` of them at once; more are answered in several rounds over the documents.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).where("text is not null").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    rounds = max(1, -(-size // most_query_bytes))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(rounds))
    answers = [_search_all(texts, asked.where(part == n), k) for n in range(rounds)]
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found.select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def documents_for_benchmark(spark, root: str) -> DataFrame:
    """The ten documents of all ``documents`` that are closest in words to each ``benchmark`` item."""
    return ranked_search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
