"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import pytest
import xxhash

from marquee.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from marquee.operators.components import connected_components


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum((2 * sum(h >> i & 1 for h in hashes) > len(hashes)) << i for i in range(64))


def groups(bits, most):
    """Smallest fingerprint reachable, by comparing every pair."""
    label = {b: b for b in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if bin(a ^ b).count("1") <= most and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_rules():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "a b c", "a  b\tc d", "É é x y z w", "word " * 500]
    texts += [" ".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 60))) for _ in range(50)]
    for text in texts:
        assert fingerprint(None if text is None else text.encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("limit, most", [(1000, 0), (1000, 3), (1000, 4), (1, 2), (1, 3)])
def test_links_connect_what_all_pairs_connect(spark, limit, most):
    rng = random.Random(most)
    bits = {rng.getrandbits(63) for _ in range(30)}
    for b in list(bits):
        for _ in range(3):
            for _ in range(rng.randint(1, 4)):
                b ^= 1 << rng.randrange(63)
            bits.add(b)
    bits = sorted(bits)
    links = fingerprint_links(spark.createDataFrame([(b,) for b in bits], "bits long"), most, limit)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {b: found.get(b, b) for b in bits} == groups(bits, most)


@pytest.mark.parametrize("limit", [1000, 1])
def test_looked_up_fingerprints_are_never_broadcast(spark, limit):
    bits = spark.createDataFrame([(1,), (3,), (1 << 40,)], "bits long")
    plan = fingerprint_links(bits, bucket_limit=limit)._jdf.queryExecution().sparkPlan().toString()
    inner = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
    assert inner and all("SortMergeJoin" in line for line in inner)


def test_groups_are_never_broadcast(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, "other words")], "doc_id long, text string")
    found = near_duplicates(docs)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base + " end", "x"), (9, base, None), (9, base, None), (7, None, "x"), (8, "  ", "x"), (1, "other words altogether here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect())
    bits = {f: slow_fingerprint(f) for _, f, _ in rows}
    label = groups(sorted(set(bits.values())), 3)
    expected = []
    for i, text, _ in rows:
        own = label[bits[text]]
        expected.append((i, f"{bits[text]:016x}", min(j for j, t, _ in rows if label[bits[t]] == own)))
    assert got == sorted(expected)
    assert near_duplicates(docs.limit(0)).count() == 0
