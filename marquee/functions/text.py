"""Text cleaning and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the review export uses for "missing" (the pandas CSV reader's
# default NA tokens), besides SQL NULL.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Characters removed from review text: everything except Unicode letters, numbers
# and separators, '_', the ASCII and information-separator control characters that
# count as white space (U+0009-U+000D, U+001C-U+001F, U+0085) and , . ! ? ' \ -
SCRUB_PATTERN = r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85,.!?'\\-]"

# A word is a maximal run of letters, marks and numbers.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def is_missing(value: Column) -> Column:
    """True when a text value is null or one of the missing-value tokens."""
    return value.isNull() | value.isin(MISSING_TOKENS)


def null_if_missing(value: Column) -> Column:
    return F.when(~is_missing(value), value)


def scrub(text: Column) -> Column:
    """Deletes every character outside the kept classes; nothing is trimmed."""
    return F.regexp_replace(text, SCRUB_PATTERN, "")


def words(text: Column) -> Column:
    """Lower-cased words of a text (full Unicode case mapping)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def normalized(text: Column) -> Column:
    """Text without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


# Words, plus every single symbol character (emoji and other pictographs) as its own token.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\p{Z}\s\p{P}]"


def tokens(text: Column) -> Column:
    """Lower-cased words and symbol characters of a text, for text models."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
