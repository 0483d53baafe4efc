"""Token alignment against a plain version that works text by text."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from marquee.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    """Groups and links of each text, from the two libraries themselves."""
    a = tokenizers.Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    out = []
    for text in texts:
        sides = [[], []]
        if text:
            for i in a.encode(" " + text, add_special_tokens=False).ids:
                sides[0].append((i, bytes(alphabet[c] for c in a.id_to_token(i))))
            for i in b.encode(text):
                piece = b.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
                sides = [[], []]
        ends = []
        for side in sides:
            at, own = 0, {}
            for i, piece in side:
                at += len(piece)
                own[at] = i
            ends.append(own)
        common = sorted(ends[0].keys() & ends[1].keys())
        groups, begin = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for e, i in own.items() if begin < e <= end) for own in ends))
            begin = end
        out.append((len(sides[0]), len(sides[1]), ";".join(groups), [(ends[0][e], ends[1][e]) for e in common]))
    return out


def test_same_as_plain_version(spark, monkeypatch):
    monkeypatch.setattr(ta, "_TOKENS", 500)
    monkeypatch.setattr(ta, "_FAN_IN", 2)
    rng = random.Random(5)
    parts = ["the ", "rental", " of", "\n", "  ", "é", "東京", "🎬", "x1", "<|endoftext|>", "</s>", "Zürich ", "\t", "don't", "ﬁ", "▁", "a" * 30]
    texts = ["".join(rng.choices(parts[:13] if i % 2 else parts, k=rng.randrange(1, 25))) for i in range(150)]
    texts += [None, "", " ", "same", "same", "same", "long text " * 3000, "\x00", "é"]
    expected = plain(texts)
    count = Counter(link for *_, links in expected for link in links)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = [(i, a, b, len(links), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), groups) for i, (a, b, groups, links) in enumerate(expected)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, pairs int").repartition(5)
    got = ta.align_tokens(docs, *PATHS)
    assert sorted(map(tuple, got.collect())) == want
    assert 0 < sum(not w[1] for w in want) < 80  # some texts are normalised, most are not


def test_empty_table(spark):
    assert ta.align_tokens(spark.createDataFrame([], "doc_id int, text string"), *PATHS).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 1 << 47, size))
    hashed = ta.PairHash(keys)
    assert sorted(hashed.numbers(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        hashed.numbers(np.array([1 << 50]))
