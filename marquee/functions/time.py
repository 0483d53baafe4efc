"""Timestamps kept as text in the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of a time, as regular expressions with six or three groups.
SPACE_FORM = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
ISO_UTC_FORM = r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)Z\z"
DATE_FORM = r"\A(\d{4})-(\d{2})-(\d{2})\z"


def _from_groups(text: Column, pattern: str, with_time: bool) -> Column:
    def g(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    hms = (g(4), g(5), g(6)) if with_time else (F.lit(0), F.lit(0), F.lit(0))
    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(g(1), g(2), g(3), hms[0], hms[1], hms[2].cast("decimal(8,6)")),
    )


def parse_text_time(text: Column, forms: tuple[str, ...] = ("space", "iso", "date")) -> Column:
    """TIMESTAMP_NTZ from text in one of ``forms``; null for other text or impossible dates.

    ``space`` is 'YYYY-MM-DD HH:MM:SS', ``iso`` is 'YYYY-MM-DDTHH:MM:SSZ' and ``date`` is
    'YYYY-MM-DD' read as midnight.
    """
    parsers = {
        "space": lambda: _from_groups(text, SPACE_FORM, True),
        "iso": lambda: _from_groups(text, ISO_UTC_FORM, True),
        "date": lambda: _from_groups(text, DATE_FORM, False),
    }
    return F.coalesce(*[parsers[f]() for f in forms])
