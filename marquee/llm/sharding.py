"""Deal documents into shards of nearly equal bytes that each cover a region of their metadata.

The metadata of a document are the coordinates of a point. A k-d tree splits the points: each node
that stands for several shards is cut along the dimension in which its points are spread widest,
at the weighted median, so that both sides have the bytes of their shards. The medians of all nodes
of a level are found together: counts of bytes narrow down where a median lies, to a 4096th
of what is left at a time, so nothing is sorted and no node is one task's work.

Documents with the same text lie at one point and stay together. Where they are too many for that,
they lie in a row, which a median may cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marquee.session import stored

_STEPS = 1 << 10  # of each dimension
_TEXT_BITS, _ROW_BITS = 30, 20
#: What a median narrows down at a time.
_BINS = 1 << 12
_PER_DOCUMENT = 16


def text_position(text: Column) -> Column:
    """A number for a text that sorts like its first 6 bytes; null for null."""
    start = F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def _points(docs: DataFrame, dimensions: dict[str, Column], shards: int | None, target_bytes: int) -> tuple[DataFrame, int]:
    """``docs(row, id, text)`` as narrow rows with a place ``at<n>`` in each dimension, and the number of shards."""
    text = F.coalesce("text", F.lit(""))
    names = [f"at{n}" for n in range(len(dimensions))]
    rows = docs.select("row", "id", (F.octet_length(text) + _PER_DOCUMENT).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text"), *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values())])
    rows = stored(rows, "document-points")
    edges = [f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("size"), *edges).first()
    shards = shards or max(1, -(-total["size"] // target_bytes))
    # texts with a twentieth of a shard or a thousandth of all rows; there are at most 20 for each shard and 1,000 more
    large = rows.groupBy("text").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), *[F.min(n).alias(n) for n in names])
    large = F.broadcast(stored(large.where((F.col("n") > 1) & ((F.col("bytes") > total["size"] / (20 * shards)) | (F.col("n") > total["rows"] / 1000))).drop("bytes", "n"), "large-groups"))
    together = Window.partitionBy("text")
    rest = rows.join(large, "text", "left_anti").select("row", "id", "size", "text_crc32", "text", *[F.min(n).over(together).alias(n) for n in names], F.lit(0).cast("long").alias("part"))
    many = rows.drop(*names).join(large, "text").withColumn("part", F.pmod(F.xxhash64("id", "row"), F.lit(1 << _ROW_BITS)))
    rows = rest.unionByName(many)

    def place(name: str) -> Column:
        low, high = total[f"min_{name}"], total[f"max_{name}"]
        step = F.floor((F.col(name) - F.lit(low)) * (_STEPS - 2) / ((high - low) or 1)) if low is not None else F.lit(0)
        # the text and, for copies that may be parted, the row decide within a step
        tie = F.pmod("text", F.lit(1 << _TEXT_BITS)) * (1 << _ROW_BITS) + F.col("part")
        return F.coalesce(step + 1, F.lit(0)).cast("long") * (1 << _TEXT_BITS + _ROW_BITS) + tie

    return rows.select("row", "id", "size", "text_crc32", *[place(n).alias(n) for n in names]), shards


def _cuts(rows: DataFrame, nodes: dict[int, int], names: list[str], tolerance: float) -> list[tuple[int, int, int, int]]:
    """Where to cut the ``nodes`` with several shards: node, dimension, place, and the shards that its left side gets.

    Only sums for each node come to Spark's driver.
    """
    spark, found = rows.sparkSession, {}
    edges = rows.groupBy("node").agg(F.sum("size"), *[f(n) for n in names for f in (F.min, F.max)]).collect()
    for node, size, *edge in edges:
        if nodes[node] > 1:
            along = max(range(len(names)), key=lambda i: edge[2 * i + 1] - edge[2 * i])
            found[node] = {"size": size, "along": along, "low": edge[2 * along], "high": edge[2 * along + 1] + 1, "below": 0, "within": size}
    at = F.coalesce(*[F.when(F.col("along") == i, F.col(n)) for i, n in enumerate(names)])
    while open_ := {n: f for n, f in found.items() if f["within"] > tolerance and f["high"] - f["low"] > 1}:
        wanted = {n: f["size"] * (nodes[n] // 2) / nodes[n] - f["below"] for n, f in open_.items()}
        stretches = [(n, f["along"], f["low"], f["high"], -(-(f["high"] - f["low"]) // _BINS), wanted[n]) for n, f in open_.items()]
        table = F.broadcast(spark.createDataFrame(stretches, "node bigint, along int, low bigint, high bigint, width bigint, wanted double"))
        within = rows.join(table, "node").withColumn("at", at).where("at >= low and at < high")
        bins = within.groupBy("node", "wanted", F.expr("(at - low) div width").alias("bin")).agg(F.sum("size").alias("bytes"))
        bins = bins.withColumn("upto", F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")))
        width = {n: w for n, _, _, _, w, _ in stretches}
        for node, (number, upto, size) in bins.where("upto >= wanted").groupBy("node").agg(F.min(F.struct("bin", "upto", "bytes"))).collect():
            f = found[node]
            f["low"] += number * width[node]
            f["high"] = min(f["low"] + width[node], f["high"])
            f["below"] += upto - size
            f["within"] = size
    cuts = []
    for node, f in found.items():
        wanted, upto = f["size"] * (nodes[node] // 2) / nodes[node], f["below"] + f["within"]
        left, place = (upto, f["high"]) if upto - wanted < wanted - f["below"] else (f["below"], f["low"])
        # one document may outweigh a shard: then the sides get the shards that their bytes call for
        cuts.append((node, f["along"], place, min(max(round(nodes[node] * left / f["size"]), 1), nodes[node] - 1)))
    return cuts


def assign_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None, target_bytes: int = 1 << 30, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None, piece_rows: int = 1024) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot`` within it.

    ``dimensions`` names the metadata, each a numeric column (see :func:`text_position`); null
    comes first. Without a number of ``shards`` there are as many as ``target_bytes`` calls for.
    A size is the text's UTF-8 bytes plus 16; null texts count as empty. Slots count from 0 without
    a gap, in an order that mixes the documents. Repeated rows, and null or repeated ids, keep a
    row each. With ``row_col``, a column that numbers the rows is returned too, as ``row``.
    """
    row = F.col(row_col) if row_col else F.xxhash64(id_col, text_col)
    columns = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[c.alias(f"dimension{i}") for i, c in enumerate(dimensions.values())])
    rows, shards = _points(columns, {n: F.col(f"dimension{i}") for i, n in enumerate(dimensions)}, shards, target_bytes)
    names = [c for c in rows.columns if c.startswith("at")]
    rows = stored(rows.withColumn("node", F.lit(0).cast("long")), "document-nodes")
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    nodes = {0: shards}
    at = F.coalesce(*[F.when(F.col("along") == i, F.col(n)) for i, n in enumerate(names)])
    while count and (cuts := _cuts(rows, nodes, names, size / shards / 1000)):
        table = F.broadcast(docs.sparkSession.createDataFrame(cuts, "node bigint, along int, cut bigint, left int"))
        # a node is numbered by its first shard, so its left side keeps the number
        moved = F.when(at >= F.col("cut"), F.col("node") + F.col("left")).otherwise(F.col("node"))
        rows = stored(rows.join(table, "node", "left").withColumn("node", moved).select(rows.columns), "document-nodes")
        for node, _, _, left in cuts:
            nodes[node], nodes[node + left] = left, nodes[node] - left
    return _slots(rows, max(1, count // (shards * piece_rows)), id_col, bool(row_col))


def _slots(rows: DataFrame, pieces: int, id_col: str, with_row: bool) -> DataFrame:
    """Number the rows of each shard, piece by piece."""
    rows = rows.withColumn("order", F.xxhash64(F.lit(12), "id", "text_crc32", "row")).withColumn("piece", F.pmod("order", F.lit(pieces)))
    before = Window.partitionBy("node").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("node", "piece").count().select("node", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("node", "piece").orderBy("order", "id")) - 1
    numbered = rows.withColumn("place", place).join(offsets, ["node", "piece"])
    return numbered.select(*["row"] * with_row, F.col("id").alias(id_col), "size", "text_crc32", F.col("node").cast("int").alias("shard"), (F.col("offset") + F.col("place")).alias("slot"))


def write_shards(docs: DataFrame, path: str, dimensions: dict[str, Column], id_col: str = "doc_id", text_col: str = "text", file_rows: int = 1_000_000, **options) -> None:
    """Write ``docs`` with all columns below ``path``, a folder ``shard=<n>`` for each shard, in the order of the slots.

    A column of ``docs`` that is itself named ``shard`` is replaced.
    """
    columns = [F.col(c) for c in docs.columns if c != "shard"]
    row = {f"dimension{i}": c for i, c in enumerate(dimensions.values())} | {"key": F.monotonically_increasing_id(), "id": F.col(id_col), "text": F.col(text_col)}
    numbered = stored(docs.select(F.struct(*columns).alias("doc"), *[c.alias(n) for n, c in row.items()]), "numbered")
    places = assign_shards(numbered, {n: F.col(f"dimension{i}") for i, n in enumerate(dimensions)}, id_col="id", row_col="key", **options)
    placed = numbered.join(places.select(F.col("row").alias("key"), "shard", "slot"), "key").withColumn("file", F.floor(F.col("slot") / file_rows))
    sorted_ = placed.repartition("shard", "file").sortWithinPartitions("shard", "slot")
    sorted_.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def shards_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in 40 shards of nearly equal bytes, by source, language and length."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    dimensions = {"source": text_position(F.col("source")), "lang": text_position(F.col("lang")), "length": F.log2(F.length("text") + 1)}
    placed = assign_shards(docs, dimensions, shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
