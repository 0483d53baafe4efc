"""Version strings as comparable values.

A version string is rewritten, split and cast entirely with built-in expressions, so
parsing stays inside whole-stage code generation:

1. Replace, in this order and case-sensitively, every ``alpha`` with ``0``, ``beta``
   with ``1``, ``rc`` with ``2``, ``sr`` with ``3``, ``a`` with ``.0`` and ``b`` with
   ``.1``.
2. Split at every ``-`` or ``.``.
3. Every piece must be one or more ASCII digits with a value that fits a signed 64-bit
   integer; otherwise the version is invalid (parts and key are null).

This order is not SemVer: ``1.0.0-rc.1`` is greater than ``1.0.0`` and
``1.0.0-alpha`` equals ``1.0.0``.

Two versions compare by padding the shorter part list with zeros and comparing
position by position. Dropping trailing zeros gives a ``sort_key`` whose natural
array order is exactly that comparison, so it can be used in ``orderBy``, windows
and joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token replacements applied before splitting, in this order.
TOKEN_REPLACEMENTS = [
    ("alpha", "0"),
    ("beta", "1"),
    ("rc", "2"),
    ("sr", "3"),
    ("a", ".0"),
    ("b", ".1"),
]


def version_pieces(version: Column) -> Column:
    """The text pieces of a version after the token replacements."""
    text = version
    for token, value in TOKEN_REPLACEMENTS:
        text = F.replace(text, F.lit(token), F.lit(value))
    return F.split(text, r"[-.]", -1)


def version_parts(version: Column) -> Column:
    """ARRAY<BIGINT> of the version's parts, or null when the version is invalid."""
    pieces = version_pieces(version)
    valid = F.forall(pieces, lambda p: p.rlike(r"\A[0-9]+\z") & p.try_cast("bigint").isNotNull())
    return F.when(valid, F.transform(pieces, lambda p: p.try_cast("bigint")))


def version_sort_key(parts: Column) -> Column:
    """The parts with trailing zeros removed; equal keys mean equal versions."""
    last_nonzero = F.array_max(
        F.transform(parts, lambda x, i: F.when(x != 0, i + 1).otherwise(F.lit(0)))
    )
    return F.when(parts.isNull(), F.lit(None)).when(
        last_nonzero > 0, F.slice(parts, F.lit(1), last_nonzero)
    ).otherwise(F.array().cast("array<bigint>"))


def version_key(version: Column) -> Column:
    """Sort key of a version string (null when invalid)."""
    return version_sort_key(version_parts(version))
