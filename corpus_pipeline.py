"""Prepare documents for training a language model, stage by stage.

Each stage takes the documents that the one before it kept: toxic documents go, then exact
copies, then near copies; what is left is mixed by source and encoded as tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm import bpe, exact_dedup, mixing, simhash, toxicity
from marquee.session import stored

#: Up to this many row keys are sent to every executor; more are joined by a shuffle.
_BROADCAST_ROWS = 1_000_000


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents, each as one value ``doc`` beside its ``text`` and a ``key`` in the order of the ids, null last.

    Ids may be null or repeated, so rows are told apart by a stored number.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    doc_id = F.col("doc.doc_id")
    return rows.select("doc", "row", F.col("doc.text").alias("text"), F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "row").alias("key"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The keyed documents whose key is not among ``dropped(key)``, as they were."""
    rows = stored(dropped.select("key.row"), "dropped-rows")
    return docs.join(F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows, "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3; the labels of a quarter are not learned from.

    Null and empty texts are scored like any others; repeated rows stay or go together.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    tagger = toxicity.train_on_documents(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.without_toxic(docs, tagger)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text: the one with the most white space, then the smallest id.

    Null and empty texts are equal. Of rows that are the same in everything, one stays.
    """
    docs = _keyed(docs)
    return _without(docs, exact_dedup.exact_duplicates(docs, id_col="key").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; a null id only if all are null."""
    docs = _keyed(docs)
    return _without(docs, simhash.near_duplicates(docs, id_col="key").where("key != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, repeated or cut so that each source supplies its share of words.

    A null source is one of its own; documents without words are not taken.
    """
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, and the text decoded from them; null texts have none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_documents(docs, path)
    return encoded.withColumn("n_tokens", F.floor(F.length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
