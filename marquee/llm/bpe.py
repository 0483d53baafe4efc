"""Byte-pair encoding and decoding of whole texts with a given tokenizer file.

Long text is encoded by tree concatenation: its halves are encoded independently, down to
leaves of bounded length, and then joined upwards. Near a join the tokens may be wrong, so a
window around it is encoded again and grows until its first and last token agree with the
tokens that both sides had there. Tokens beyond the window cannot differ then: a sequence of
tokens is the encoding of its text when every neighbouring pair is. So no step works on more
than a leaf or a window at once, even in text without a single blank.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

#: How byte-level tokenizers cut a text into words before merging bytes within each.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes and decodes with a byte-level BPE file in the ``tokenizers`` library's format.

    The file's vocabulary goes to ``tiktoken``, which gives the same ids several times faster.
    Truncation and padding that a file asks for are not applied.
    """

    def __init__(self, path: str, leaf_chars: int = 4096):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in merges]
        if settings["pre_tokenizer"] != _BYTE_LEVEL or settings["normalizer"] or merged != sorted(merged):
            raise ValueError(f"{path} is not a byte-level vocabulary with ids in the order of its merges")
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
        self.leaf_chars = leaf_chars
        self.encoding = tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
        pieces = {i: piece for piece, i in ranks.items()} | {i: text.encode() for text, i in special.items()}
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.longest_special = max(map(len, special), default=0)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; no special tokens are added, but those written in it are found."""
        leaves = max(1, -(-len(text) // self.leaf_chars))
        cuts = [len(text) * i // leaves for i in range(leaves + 1)]
        parts = [self._leaf(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            joined = [self._join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return parts[0]

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids, special tokens included."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = 8
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            # windows begin and end between characters
            while a > 0 and self._inside(left[a]):
                a -= 1
            while b < len(right) and self._inside(right[b]):
                b += 1
            text = b"".join(map(self.pieces.__getitem__, [*left[a:].tolist(), *right[:b].tolist()])).decode()
            window = self._leaf(text)
            # how white space is cut depends on all of it and what follows, so windows neither begin within it nor end there
            before = self.pieces[left[a - 1]].decode("utf-8", "ignore") if a else ""
            begun = a == 0 or (before and not before[-1].isspace() and self._agree(window[:2], left[a:a + 2]))
            ended = b == len(right) or (len(text) > 2 * self.longest_special and not text[-1].isspace() and self._agree(window[-2:], right[b - 2:b]))
            if begun and ended:
                return np.concatenate([left[:a], window, right[b:]])
            reach *= 2

    def _inside(self, token: int) -> bool:
        """Whether a token starts within a character."""
        return self.pieces[token][:1] >= b"\x80" and self.pieces[token][:1] < b"\xc0"

    @staticmethod
    def _agree(a: np.ndarray, b: np.ndarray) -> bool:
        return len(a) == len(b) and bool((a == b).all())


@lru_cache(maxsize=1)
def _encoder(path: str, leaf_chars: int) -> ByteBpe:
    """One encoder for each Python worker, which keeps it from task to task."""
    return ByteBpe(path, leaf_chars)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", leaf_chars: int = 4096) -> DataFrame:
    """One row per row of ``docs``: id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``.

    ``decoded`` is the text decoded from the ids again. Null texts count as empty and have no
    ids; repeated rows come back repeated; other columns are ignored. The tokenizer file must
    be at ``tokenizer_path`` on every executor.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(tokenizer_path, leaf_chars)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [bpe.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array([bpe.decode(i) for i in ids], pa.string())],
                    names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def digests(encoded: DataFrame) -> DataFrame:
    """The result of :func:`encode_documents` with token counts and SHA-256 digests for its contents."""
    others = [c for c in encoded.columns if c not in ("ids", "decoded")]
    return encoded.select(
        *others, F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark, root: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded with the file in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digests(encode_documents(spark.read.parquet(f"{root}/documents.parquet"), path))
