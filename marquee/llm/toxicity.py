"""Toxic spans tagged by a linear-chain conditional random field, and document scores from them.

Labels say whether a document is toxic, not which words make it so. Words are therefore
labelled first: features (a word, or its first letters) that occur in toxic documents far more
often than chance allows mark their words there as toxic. The field learns from these labelled
words how much each feature counts and how toxic words follow each other. For a document, the
forward-backward pass gives every word its probability of being toxic; their sum, calibrated
on the labelled documents, is the document's score, and likely words become spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest
from itertools import pairwise
from sys import intern
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

_WORD = re.compile(r"\S+")
_EDGES = ".,;:!?\"'()[]{}<>«»„“”‘’…-_*#&%$"
#: Up to this many words' scores are remembered by a task.
_MEMORY_WORDS = 100_000
#: Documents are scored together up to this many bytes of text; a longer one is scored alone.
_PIECE_BYTES = 1 << 21
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])


def word_features(word: str) -> list[str]:
    """The word in lower case without punctuation around it, and its first 4 and 5 letters."""
    word = word.lower().strip(_EDGES) or word.lower()
    return [word, *[f"{word[:n]}*" for n in (4, 5) if len(word) > n]]


def _without_copies(documents: list[list[str]]) -> list[int]:
    """Positions of documents that share none of their 4 lowest shingle hashes with an earlier one.

    Whatever a copied document says occurs in all its copies, which is no evidence about words.
    """
    seen, own = set(), []
    for i, words in enumerate(documents):
        hashes = {crc32(" ".join(words[k:k + 5]).encode()) for k in range(max(1, len(words) - 4))}
        lowest = set(nsmallest(4, hashes))
        if seen.isdisjoint(lowest):
            own.append(i)
        seen |= lowest
    return own


def telling_features(words: list[list[str]], toxic: np.ndarray) -> dict[str, int]:
    """Features whose documents are toxic more often than chance allows, numbered.

    Twice the log-likelihood ratio must exceed twice the logarithm of the number of features,
    so that hardly any feature passes by luck however many there are (counted here in each clean
    document anew, which is never too few).
    """
    bad, clean, others = Counter(), Counter(), 0
    for document, label in zip(words, toxic):
        if label:
            bad.update({f for word in set(document) for f in word_features(word)})
    for document, label in zip(words, toxic):
        if not label:
            features = {f for word in set(document) for f in word_features(word)}
            clean.update(features & bad.keys())
            others += len(features)
    share, found = toxic.mean(), {}
    limit = 2 * np.log(max(2, len(bad) + others))
    for feature, n in bad.items():
        rate = n / (n + clean[feature])
        gain = n * np.log(rate / share) + (clean[feature] * np.log((1 - rate) / (1 - share)) if rate < 1 else 0)
        if rate > 0.5 and 2 * gain > limit:
            found[feature] = len(found)
    return found


def chain(scores: np.ndarray, begins: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: each position's probability of state 1.

    ``scores`` holds the log-odds of state 1 by position, ``moves[i, j]`` the log-weight of
    going from state i to j. Also returns the expected number of each move. Chains of one or
    more positions lie one after another; step t works on position t of all that are as long.
    """
    order = np.argsort(-lengths, kind="stable")
    first, length = begins[order], lengths[order]
    last = first + length - 1
    odds, weight = np.exp(np.clip(scores, -50, 50)), np.exp(moves)
    forward, backward = np.empty(len(scores)), np.full(len(scores), 0.5)
    state = odds[first] / (1 + odds[first])
    forward[first] = state
    longest = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(longest + 1), side="left")  # chains longer than t
    for t in range(1, longest):
        n = alive[t]
        at, p = first[:n] + t, state[:n]
        one = (p * weight[1, 1] + (1 - p) * weight[0, 1]) * odds[at]
        state = one / (one + p * weight[1, 0] + (1 - p) * weight[0, 0])
        forward[at] = state
    state = np.full(len(first), 0.5)
    for t in range(1, longest):
        n = alive[t]
        at, p = last[:n] - t + 1, state[:n]
        toxic = p * odds[at]
        one = weight[1, 1] * toxic + weight[1, 0] * (1 - p)
        state = one / (one + weight[0, 1] * toxic + weight[0, 0] * (1 - p))
        backward[at - 1] = state
    both = forward * backward
    marginal = both / (both + (1 - forward) * (1 - backward))
    inner = np.ones(len(scores), dtype=bool)
    inner[last] = False
    at = np.flatnonzero(inner)
    now = np.stack([1 - forward[at], forward[at]])
    after = np.stack([1 - backward[at + 1], backward[at + 1] * odds[at + 1]])
    pairs = now[:, None] * weight[:, :, None] * after[None]
    return marginal, (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


@dataclass
class ToxicSpanTagger:
    """The trained field: a weight for each feature, the bias, the moves and the calibration."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    calibration: tuple[float, float]

    def probabilities(self, documents: list[list[str]], known: dict[str, float]) -> np.ndarray:
        """Each word's probability of being toxic, all documents' words in a row."""
        lengths = np.array([len(d) for d in documents if d], dtype=np.int64)
        scores = np.empty(int(lengths.sum()))
        at = 0
        for words in documents:
            for word in set(words).difference(known):
                known[word] = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))
            scores[at:at + len(words)] = np.fromiter(map(known.__getitem__, words), dtype=float, count=len(words))
            at += len(words)
        return chain(scores, np.cumsum(lengths) - lengths, lengths, self.moves)[0]

    def expected_words(self, documents: list[list[str]], known: dict[str, float]) -> np.ndarray:
        """The expected number of toxic words of each document."""
        owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        return np.bincount(owner, self.probabilities(documents, known), minlength=len(documents))

    def score(self, expected: np.ndarray) -> np.ndarray:
        """Document scores from the expected numbers of toxic words."""
        slope, offset = self.calibration
        return 1 / (1 + np.exp(-(slope * np.log(expected + 1e-3) + offset)))


def train(texts: list[str | None], labels: list[int], steps: int = 40) -> ToxicSpanTagger:
    """Fit the tagger to whole labelled documents; without both labels it scores all alike."""
    documents = [[intern(w) for w in (t or "").split()] for t in texts]
    own = _without_copies(documents)
    documents, toxic = [documents[i] for i in own], np.array([labels[i] for i in own], dtype=float)
    neutral = ToxicSpanTagger({}, -12.0, np.zeros((2, 2)), (0.0, -5.0))
    if not 0 < toxic.sum() < len(toxic):
        return neutral
    features = telling_features(documents, toxic)
    if not features:
        return neutral

    known: dict[str, list[int]] = {}
    for word in {w for d in documents for w in d}:
        known[word] = [features[f] for f in word_features(word) if f in features]
    # toxic documents, and twice as many clean ones, first those whose words look toxic
    clean = sorted(np.flatnonzero(toxic == 0).tolist(), key=lambda i: not any(known[w] for w in documents[i]))
    chosen = [*np.flatnonzero(toxic).tolist(), *clean[:2 * int(toxic.sum())]]
    rows, columns, tags, lengths = [], [], [], []
    at = 0
    for words, label in ((documents[i], toxic[i]) for i in chosen):
        for i, word in enumerate(words):
            if found := known[word]:
                rows += [at + i] * len(found)
                columns += found
                if label:
                    tags.append(at + i)
        if words:
            lengths.append(len(words))
        at += len(words)
    rows, columns, lengths = np.array(rows), np.array(columns), np.array(lengths)
    begins = np.cumsum(lengths) - lengths
    truth = np.zeros(at)
    truth[tags] = 1
    inner = np.ones(at, dtype=bool)
    inner[begins + lengths - 1] = False
    here = np.flatnonzero(inner)
    seen = np.bincount((2 * truth[here] + truth[here + 1]).astype(int), minlength=4)

    # gradient ascent on the labels' likelihood, each step scaled by the gradients so far
    n = len(features)
    values = np.zeros(n + 5)
    values[n] = np.log((truth.sum() + 1) / at)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores = values[n] + np.bincount(rows, values[columns], minlength=at)
        marginal, moved = chain(scores, begins, lengths, values[n + 1:].reshape(2, 2))
        off = truth - marginal
        slope = np.concatenate([np.bincount(columns, off[rows], minlength=n), [off.sum()], seen - moved.ravel()]) - 0.05 * values
        slope[n + 1] = 0  # staying clean is what the other moves are measured against
        mean, square = 0.9 * mean + 0.1 * slope, 0.98 * square + 0.02 * slope**2
        values += 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.98**step)) + 1e-9)
    tagger = ToxicSpanTagger({f: float(values[i]) for f, i in features.items()}, float(values[n]), values[n + 1:].reshape(2, 2), (1.0, 0.0))
    scores: dict[str, float] = {}
    expected = np.concatenate([tagger.expected_words(documents[i:i + 800], scores) for i in range(0, len(documents), 800)])
    tagger.calibration = _calibrate(np.log(expected + 1e-3), toxic)
    return tagger


def _calibrate(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, by Newton steps."""
    inputs, fitted = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(fitted @ inputs, -30, 30)))
        bend = (inputs * (p * (1 - p) + 1e-9)) @ inputs.T + 0.1 * np.eye(2)
        fitted = fitted + np.linalg.solve(bend, inputs @ (labels - p) - 0.1 * fitted)
    return float(fitted[0]), float(fitted[1])


def train_on_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_documents: int = 4000) -> ToxicSpanTagger:
    """Train on the whole texts of at most ``most_documents`` labelled documents.

    The bound keeps what the driver learns from at one size; the documents are picked by a
    hash of their id, so each is as likely to be among them.
    """
    picked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    picked = picked.orderBy(F.xxhash64("id"), "id", "label").limit(most_documents)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    rows = texts.select("id", "text", "label").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return train(rows["text"].to_pylist(), rows["label"].to_pylist())


def _pieces(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in slices of about ``_PIECE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // _PIECE_BYTES
    starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def tag(docs: DataFrame, tagger: ToxicSpanTagger, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: id, ``score`` from 0 to 1, and the toxic ``spans``.

    Spans are the words with a probability of at least ``least``, with their first position
    and the one after their last, in characters. Null, empty and blank texts have no words
    and so get the lowest score. Repeated rows come back repeated; other columns are ignored.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for part in _pieces(batch, "text"):
                texts = [t or "" for t in part.column(1).to_pylist()]
                documents = [t.split() for t in texts]
                if len(known) > _MEMORY_WORDS:
                    known.clear()
                marginal, at, expected, spans = tagger.probabilities(documents, known), 0, np.zeros(len(texts)), []
                for i, words in enumerate(documents):
                    own = marginal[at:at + len(words)]
                    at += len(words)
                    expected[i] = own.sum()
                    likely = set(np.flatnonzero(own >= least).tolist())
                    spans.append([{"start": m.start(), "end": m.end(), "probability": float(own[k])} for k, m in enumerate(_WORD.finditer(texts[i])) if k in likely] if likely else [])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tagger.score(expected)), pa.array(spans, pa.list_(_SPAN))], names=["id", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    tagged = rows.mapInArrow(per_batch, f"id {kind}, score double, spans array<struct<start:bigint,end:bigint,probability:double>>")
    return tagged.withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, tagger: ToxicSpanTagger, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score is below ``least``, with all their columns."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for part in _pieces(batch, text_col):
                documents = [(t or "").split() for t in part.column(text_col).to_pylist()]
                if len(known) > _MEMORY_WORDS:
                    known.clear()
                yield part.filter(pa.array(tagger.score(tagger.expected_words(documents, known)) < least))

    return docs.mapInArrow(per_batch, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_of_documents(spark, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` outside the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    tagger = train_on_documents(docs, labels.where(~held_out(F.col("doc_id"))))
    return tag(docs, tagger).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")
