"""Exact duplicates against a plain grouping of the texts."""

import hashlib
import os
import re
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.llm.exact_dedup import exact_duplicates, remember
from marquee.session import fresh_dir

ROWS = [(4, "a b", 1), (2, "ab", 1), (3, "a\n\tb", 1), (7, "b a", 1), (8, None, 1), (6, "", 1), (5, " ", None), (9, "ba", 1), (9, "b a", 1), (9, "b a", 1), (1, "long " * 5000, 1), (None, "z", 1), (0, "z", 1)]


def expected():
    groups, out = {}, []
    for i, text, _ in ROWS:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    for i, text, _ in ROWS:
        key = re.sub("[\x20\x09-\x0d]", "", text or "")
        out.append((i, min(groups[key])[3], len(groups[key]), hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("digest", [None, F.length])
def test_groups_also_when_digests_collide(spark, digest):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, row int")
    got = exact_duplicates(docs, digest=digest).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected()
    kept = [r for r in got if r.kept]
    assert len({r.text_sha256 for r in got}) == len(kept)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_state_remembers_earlier_arrivals(spark):
    arrivals, state = fresh_dir(spark, "arrivals"), fresh_dir(spark, "state")
    schema = "key string, chars int, id long, row long"
    spark.createDataFrame([("k", 5, 1, 0), ("l", 5, 2, 1)], schema).write.parquet(arrivals)
    remember(arrivals, spark.read.parquet(arrivals).schema, state)
    first = set(Path(arrivals).glob("*.parquet"))
    spark.createDataFrame([("k", 6, 3, 2)], schema).write.mode("append").parquet(arrivals)
    for file in set(Path(arrivals).glob("*.parquet")) - first:
        os.utime(file, (time.time() - 365 * 86400,) * 2)
    for _ in range(2):  # the second call finds nothing new
        found = remember(arrivals, spark.read.parquet(arrivals).schema, state)
        assert sorted((r.key, r.best.id, r.copies) for r in found.collect()) == [("k", 3, 2), ("l", 2, 1)]
