"""Mix the documents of several sources so that each supplies its share of the words.

Every source has a target in words. The Sainte-Laguë method gives the words of the whole mix to
the sources with the highest quotients ``weight / (2 * words so far + 1)``. Documents are dealt
into shards by a seeded hash, and a source's words are spread over its shards by size, without a
loss by rounding. Its documents in a shard lie one after another in seeded order; its words are
taken from a seeded start onwards, round and round, so a source that must supply more than it has repeats all its
documents equally often (give or take one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.session import stored

_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words in a text, words ending at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """One row per source of ``sizes(source, size)``: ``source_size``, ``target`` and ``number``.

    Sources in the order of their names (null last) weigh 1, 2, 3, 1, 2, 3 and so on, and
    share the sum of all sizes by weight. A target stops at ``most_repeats`` times its
    source's size, and the others share the excess by weight until none is above. That is
    one level for all: sorted by the level at which they are full, the right level is the
    highest that any number of full sources leaves for the rest.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(by_name))
    sources = sources.withColumn("weight", (F.col("number") - 1) % 3 + 1).withColumn("most", most_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    filling = everything.orderBy(F.col("most") / F.col("weight"), "number")
    left = F.sum("source_size").over(everything) - F.sum("most").over(filling) + F.col("most")
    weights = F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    sources = sources.withColumn("level", left / weights).withColumn("level", F.max("level").over(everything))
    return sources.select("source", "source_size", "number", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def highest_quotients(cells: DataFrame) -> DataFrame:
    """``cells(shard, number, weight, blocks)`` with ``won``: how many of its shard's blocks each source gets.

    A source's share never strays further from its exact quota than the bounds below, so
    only the quotients between them are ranked, about three for each source.
    """
    shard = Window.partitionBy("shard")
    quota = F.when(F.sum("weight").over(shard) > 0, F.col("blocks") * F.col("weight") / F.sum("weight").over(shard)).otherwise(0.0)
    stray = F.count("*").over(shard) / (2 * F.greatest("blocks", F.lit(1)))
    cells = cells.withColumn("quota", quota).withColumn("stray", stray)
    cells = cells.withColumn("sure", F.greatest(F.floor(F.col("quota") * (1 - F.col("stray")) - 0.5), F.lit(0)).cast("long"))
    cells = cells.withColumn("most", F.ceil(F.col("quota") * (1 + F.col("stray")) + 0.5).cast("long"))
    cells = cells.withColumn("open", F.col("blocks") - F.sum("sure").over(shard))
    seats = cells.select("shard", "number", "open", "weight", F.explode(F.sequence("sure", "most")).alias("seat"))
    best_first = shard.orderBy(F.desc(F.col("weight") / (2 * F.col("seat") + 1)), "number", "seat")
    won = seats.withColumn("place", F.row_number().over(best_first)).where("place <= open and weight > 0").groupBy("shard", "number").agg(F.count("*").alias("more"))
    return cells.join(won, ["shard", "number"], "left").select("shard", "number", (F.col("sure") + F.coalesce("more", F.lit(0))).alias("won"))


def _spans(docs: DataFrame, seed: int, block_words: int, shard_rows: int, most_repeats: int) -> DataFrame:
    """For ``docs(_row, id, text, source)``, sizes, targets and what the mix takes: ``whole`` times all words, plus two runs of words."""
    unnamed = F.when(F.col("id").isNull(), F.xxhash64("text"))  # draws rows without an id by their text
    sizes = stored(docs.select("_row", unnamed.alias("unnamed"), "id", "source", word_count(F.col("text")).alias("size")), "sizes")
    rows, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, -(-rows // shard_rows))
    block = max(1, min(block_words, words // (1000 * shards)))
    targets = source_targets(sizes, most_repeats)
    sizes = sizes.withColumn("order", F.xxhash64(F.lit(seed), "id", "unnamed")).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "id", "unnamed"), F.lit(shards)))
    cells = sizes.groupBy("source", "shard").agg(F.sum("size").alias("cell_size")).alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).drop(F.col("c.source"))
    cells = stored(cells, "shard-sources")
    whole = targets.select(F.lit(0).alias("shard"), "number", F.col("target").alias("weight"))
    whole = whole.withColumn("blocks", F.round(F.sum("weight").over(Window.partitionBy("shard"))).cast("long"))
    cells = cells.join(highest_quotients(whole).select("number", "won"), "number")
    so_far = F.sum("cell_size").over(Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    upto = lambda size: F.floor(F.col("won") * (size / F.greatest("source_size", F.lit(1))))
    cells = cells.withColumn("so_far", so_far)
    supply = F.least(upto(F.col("so_far")) - upto(F.col("so_far") - F.col("cell_size")), most_repeats * F.col("cell_size"))
    some = F.greatest("cell_size", F.lit(1))
    cells = cells.withColumn("whole", F.floor(supply / some).cast("long")).withColumn("run", supply - F.col("whole") * F.col("cell_size"))
    cells = cells.withColumn("first", F.pmod(F.xxhash64(F.lit(seed + 2), "shard", "number"), F.ceil(some / block)) * block)

    place = Window.partitionBy("d.source", "d.shard").orderBy("order", "id", "size", "_row").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.alias("d").withColumn("end", F.sum("size").over(place)).withColumn("begin", F.col("end") - F.col("size"))
    placed = placed.alias("d").join(cells.alias("c"), (F.col("d.shard") == F.col("c.shard")) & F.col("d.source").eqNullSafe(F.col("c.source")))
    stop = F.col("first") + F.col("run")
    overlap = lambda low, high: F.greatest(F.least(high, F.col("end")) - F.greatest(low, F.col("begin")), F.lit(0))
    return placed.select(
        F.col("_row"), F.col("id"), F.col("size"), F.col("source_size"), F.col("target"), F.col("whole"),
        F.greatest(F.col("first") - F.col("begin"), F.lit(0)).alias("skip"), overlap(F.col("first"), F.least(stop, F.col("cell_size"))).alias("later"),
        overlap(F.lit(0), stop - F.col("cell_size")).alias("early"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17, block_words: int = 64, shard_rows: int = 1024, most_repeats: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, ``size`` in words, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes from the row, repeats included, and is at
    most ``most_repeats`` times its size. Null is a source of its own; null texts have size 0
    and nothing is taken from them. The same rows give the same mix. An empty table gives an
    empty result; other columns are ignored.
    """
    taken = F.col("whole") * F.col("size") + F.col("later") + F.col("early")
    docs = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    spans = _spans(docs, seed, block_words, shard_rows, most_repeats)
    return spans.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix: a row for each time that a document is taken.

    A document at the edge of its source's run is cut there; its words are then joined by
    single blanks. Ids may be null or repeated; a column ``n_chars`` is brought up to date.
    """
    settings = {"seed": 17, "block_words": 64, "shard_rows": 1024, "most_repeats": 3} | options
    kinds = {f.name: f.dataType for f in docs.schema}
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("doc")), "numbered")
    value = lambda name: F.col("doc").getField(name)
    rows = numbered.select("_row", value(id_col).alias("id"), value(text_col).alias("text"), value(source_col).alias("source"))
    spans = _spans(rows, **settings).where("whole * size + later + early > 0")
    spans = spans.select("_row", F.struct("size", "whole", "skip", "later", "early").alias("_mix"))
    rest = F.col("_mix.later") + F.col("_mix.early")
    copies = F.array_repeat(F.lit(True), F.col("_mix.whole").cast("int"))
    copies = F.when(rest > 0, F.concat(copies, F.array(rest == F.col("_mix.size")))).otherwise(copies)
    taken = numbered.join(spans, "_row").select("doc", "_mix", F.explode(copies).alias("_all"))
    words = F.filter(F.split(value(text_col), f"[{_SPACE}]+"), lambda w: w != "")
    cut = F.array_join(F.concat(F.slice(words, 1, F.col("_mix.early").cast("int")), F.slice(words, F.col("_mix.skip").cast("int") + 1, F.col("_mix.later").cast("int"))), " ")
    taken = taken.select("doc", F.when(F.col("_all"), value(text_col)).otherwise(cut).alias("_text"))
    new = {text_col: F.col("_text"), "n_chars": F.length("_text").cast(kinds.get("n_chars", "int"))}
    return taken.select(*[new.get(name, value(name)).alias(name) for name in kinds])


def mix_of_documents(spark, root: str) -> DataFrame:
    """What a mix of all ``documents`` takes from each of them."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"))
