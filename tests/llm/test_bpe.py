"""Encoding against the tokenizers library, and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm.bpe import ByteBpe, digests, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "the", " ", "  ", "\n", "\n\n", "'s", "'ll", "'", "é", "日本", "🙂", "1", "23", "!", "...", "<|endoftext|>", "<|endo", "\t", " ", "\x85", "\x00", "ing", "\r\n", "don't", "_"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("leaf", [5, 50, 4096])
def test_joined_halves_equal_whole_texts(reference, leaf):
    bpe, rng = ByteBpe(PATH, leaf), random.Random(leaf)
    for _ in range(3000):
        some = rng.sample(PARTS, rng.randint(1, 12))
        text = "".join(rng.choice(some) for _ in range(rng.randint(0, 60)))
        ids = bpe.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)
        assert bpe.decode(ids) == text


def test_long_text_without_blanks(reference):
    rng = random.Random(0)
    for letters in ("a", "ab", "abcdefgh"):
        text = "".join(rng.choice(letters) for _ in range(30_000))
        assert ByteBpe(PATH, 1000).encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_documents_with_odd_rows(spark, reference):
    texts = [None, "", " ", "One two", "One two", "x" * 20_000]
    docs = spark.createDataFrame([(i // 2, t, b"other") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    got = sorted(tuple(r) for r in digests(encode_documents(docs, PATH)).collect())
    expected = []
    for i, text in enumerate(texts):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids, dtype="<u4")
        expected.append((i // 2, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(expected)
    assert digests(encode_documents(docs.limit(0), PATH)).count() == 0
