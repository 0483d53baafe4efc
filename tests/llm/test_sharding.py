"""Shards: every row once, nearly equal bytes, slots without gaps, equal texts together."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from marquee.llm import sharding

SCHEMA = "doc_id bigint, text string, source string, node int"


def dimensions():
    return {"source": sharding.text_position(F.col("source")), "length": F.log2(F.length("text") + 1)}


def check_rows(docs, got, shards):
    expected = Counter((d[0], len((d[1] or "").encode()) + 16, crc32((d[1] or "").encode())) for d in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("hot", [0, 2000])
def test_equal_bytes_and_copies_together(spark, hot):
    rng = random.Random(hot)
    docs = [(i, "x" * int(rng.paretovariate(1.2) * 20 % 4000) + str(i // 3), rng.choice(["a", "b", "b", "b", None]), 1) for i in range(6000)]
    docs += [(10_000 + i, "the same text again " * 20, f"s{i % 9}", 1) for i in range(hot)]  # more than a shard
    got = sharding.assign_shards(spark.createDataFrame(docs, SCHEMA), dimensions(), shards=11, piece_rows=100).collect()
    check_rows(docs, got, 11)
    size, shards_of = Counter(), defaultdict(set)
    for r in got:
        size[r.shard] += r.size
        shards_of[r.text_crc32].add(r.shard)
    mean = sum(size.values()) / 11
    assert all(abs(s - mean) < 0.05 * mean for s in size.values()), size
    assert sum(len(s) > 1 for s in shards_of.values()) == (1 if hot else 0)


def test_odd_rows(spark):
    docs = [(1, None, None, None), (1, "", "a", 3), (None, "ab", "b", 1), (None, "ab", "b", 1), (2, "long " * 100_000, "c", 1), (3, "é東", "", 2)]
    got = sharding.assign_shards(spark.createDataFrame(docs, SCHEMA), dimensions(), shards=4).collect()
    check_rows(docs, got, 4)
    long = next(r for r in got if r.doc_id == 2)
    assert sum(r.shard == long.shard for r in got) == 1
    empty = spark.createDataFrame([], SCHEMA)
    assert sharding.assign_shards(empty, dimensions(), shards=4).isEmpty()


def test_written_shards_hold_all_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 50), f"s{i % 3}", i) for i in range(300)] + [(5, "text 5 " * 5, "s2", 5)], SCHEMA)
    sharding.write_shards(docs, str(tmp_path / "shards"), dimensions(), target_bytes=10_000)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.drop("shard").collect()) == sorted(docs.collect())
    size = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0]
    assert back.select("shard").distinct().count() == -(-size // 10_000)


def test_text_positions_sort_like_texts(spark):
    texts = ["", "a", "ab", "b", "src1", "src10", "src2", "é"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(sharding.text_position(F.col("t"))).collect()
    assert [r[0] for r in got] == sorted(r[0] for r in got) and len(set(got)) == len(texts)
