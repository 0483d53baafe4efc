"""Judge captured web pages by the url lists that held when they were fetched.

List entries carry a date: from then on their pattern is blocked, allowed or no longer listed,
until the pattern's next entry. So each entry holds for an interval. For each pattern that its url
falls under, an as-of join gives a capture the pattern's last entry before the fetch time, which
counts if its interval has not ended by then. Of several the most specific pattern decides.

A pattern is a domain (``example.com``, which includes its subdomains) or a host and the start
of a path in whole segments (``www.example.com/forum``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.operators.asof import asof_join
from marquee.session import stored


def list_intervals(entries: DataFrame) -> DataFrame:
    """``entries(pattern, listed_at, status)`` as ``(pattern, status, since, until)``.

    The status is ``block``, ``allow`` or anything else for a pattern that leaves the list. Of
    entries with one pattern and time, a block outweighs an allowance, and that a removal.
    The last interval of a pattern has no end.
    """
    strength = F.when(F.col("status") == "block", 2).when(F.col("status") == "allow", 1).otherwise(0)
    entries = entries.where("pattern is not null and listed_at is not null")
    entries = entries.groupBy(F.lower("pattern").alias("pattern"), F.col("listed_at").alias("since")).agg(F.max(strength).alias("strength"))
    following = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    status = F.when(F.col("strength") == 2, "block").otherwise("allow")
    return entries.withColumn("until", following).where("strength > 0").select("pattern", status.alias("status"), "since", "until")


def url_patterns(url: Column) -> Column:
    """All patterns that a url falls under, as an array from the most general to the most specific."""
    parts = lambda group: F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)", group)
    host = F.lower(parts(1))
    labels, steps = F.split(host, r"\."), F.filter(F.split(F.lower(parts(2)), "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    paths = F.transform(F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>")), lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, n), "/")))
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked``, and the ``pattern`` that decided, and ``listed_since``.

    A capture without url or time, or under no listed pattern, is not blocked and has no
    pattern. Each row is judged, repeated ones alike; columns of ``captures`` with the names of
    the new ones are replaced.
    """
    seen = captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("time")).where("url is not null and time is not null").distinct()
    seen = stored(seen.withColumn("number", F.monotonically_increasing_id()), "captures")
    candidates = seen.select("number", "time", F.posexplode(url_patterns(F.col("url"))).alias("rank", "under"))
    lists = stored(list_intervals(entries), "list-intervals")
    listed = candidates.join(lists.select(F.col("pattern").alias("under")).distinct(), "under", "left_semi")
    found = asof_join(listed, lists.withColumnRenamed("pattern", "under"), "under", "time", "since", ["since", "until", "status"])
    active = found.where("since is not null and (until is null or time < until)")
    best = active.groupBy("number").agg(F.max(F.struct("rank", "under", "status", "since")).alias("best"))
    verdicts = seen.join(best, "number").select("url", "time", "best")
    kept = captures.select(F.struct(*[c for c in captures.columns if c not in ("blocked", "pattern", "listed_since")]).alias("capture"), F.col(url_col).alias("url"), F.col(time_col).alias("time"))
    judged = kept.join(verdicts, ["url", "time"], "left")
    return judged.select("capture.*", F.coalesce(F.col("best.status") == "block", F.lit(False)).alias("blocked"), F.col("best.under").alias("pattern"), F.col("best.since").alias("listed_since"))
