"""Near-duplicate texts by MinHash locality-sensitive hashing.

Texts become sets of word n-grams ("shingles"). Comparing every pair of texts is
quadratic, so candidates come from MinHash banding instead: each text gets
``bands x rows`` min-hashes (built-in ``xxhash64`` seeded by the hash index, all inside
the JVM), and two texts become candidates when all hashes of some band agree. For
Jaccard similarity J the chance of that is ``1 - (1 - J**rows)**bands``; with 20 bands
of 5 rows it is 0.9996 at J = 0.8. Every candidate is then checked with its exact
Jaccard similarity, so no reported pair is below the threshold.

Texts with identical shingle sets (campaign posts, copied descriptions) are grouped
first: only one representative per set enters the banding, and members of a set pair
with each other at similarity 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import words
from marquee.plans.catalogue import current_apps
from marquee.plans.reviews import current_reviews
from marquee.session import stored
from marquee.sources.tables import Tables


def shingles(text: Column, n: int) -> Column:
    """Distinct n-word shingles of a text (null when it has fewer than n words).

    The n shifted word lists are zipped and each zipped entry joined with blanks; the
    lambda reads only its own entry, so the text is tokenised once per row rather than
    once per shingle.
    """
    w = words(text)
    count = F.size(w)
    shifted = [F.slice(w, j + 1, F.greatest(count - n + 1, F.lit(1))).alias(f"w{j}") for j in range(n)]
    grams = F.transform(F.arrays_zip(*shifted), lambda z: F.concat_ws(" ", *[z[f"w{j}"] for j in range(n)]))
    return F.when(count >= n, F.array_distinct(grams))


def minhash_band_keys(sets: DataFrame, id_col: str, bands: int, rows: int) -> DataFrame:
    """(id, band, key) rows: the hash of each band of every set's MinHash signature.

    Shingles are exploded to one row each and hashed once; the ``bands x rows`` hash
    functions are ``xxhash64(i, h)`` over that hash, and the signature is a grouped
    ``min`` per hash function. All of it is code-generated aggregation, combined
    map-side before the shuffle.
    """
    hashes = sets.select(id_col, F.explode("sh").alias("s")).select(id_col, F.xxhash64("s").alias("h"))
    signature = hashes.groupBy(id_col).agg(
        *[F.min(F.xxhash64(F.lit(i), F.col("h"))).alias(f"m{i}") for i in range(bands * rows)]
    )
    band_keys = F.array(*[
        F.struct(
            F.lit(b).alias("band"),
            F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + j}") for j in range(rows)]).alias("key"),
        )
        for b in range(bands)
    ])
    return signature.select(id_col, F.explode(band_keys).alias("bk")).select(
        id_col, F.col("bk.band").alias("band"), F.col("bk.key").alias("key")
    )


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, n: int, threshold: float = 0.8,
                         bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs (id_a < id_b) of texts whose n-gram shingle sets have Jaccard >= threshold."""
    sets = docs.select(F.col(id_col).alias("id"), shingles(F.col(text_col), n).alias("sh")).where(F.col("sh").isNotNull())
    # Equal sets are found by a digest, so that no shuffle has whole sets as its key. What
    # several steps need is stored, so that every text is tokenised once.
    sets = stored(sets.withColumn("digest", F.sha2(F.array_join(F.array_sort("sh"), "\n"), 256)), "shingles")
    # one representative (smallest id) per identical shingle set
    smallest = sets.groupBy("digest").agg(F.min("id").alias("rep"))
    members = sets.select("id", "digest").join(smallest, "digest").select("id", "rep")
    reps = stored(sets.join(smallest, ["digest"]).where("id = rep").select("rep", "sh"), "distinct-shingles")

    keys = minhash_band_keys(reps, "rep", bands, rows)
    candidates = (
        keys.alias("x").join(keys.alias("y"), ["band", "key"])
        .where(F.col("x.rep") < F.col("y.rep"))
        .select(F.col("x.rep").alias("r1"), F.col("y.rep").alias("r2"))
        .distinct()
    )
    scored = (
        candidates.join(reps.toDF("r1", "s1"), "r1")
        .join(reps.toDF("r2", "s2"), "r2")
        .select("r1", "r2", jaccard(F.col("s1"), F.col("s2")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    # expand representative pairs to their members, plus members of one identical set
    across = (
        scored.join(members.withColumnRenamed("rep", "r1").withColumnRenamed("id", "a"), "r1")
        .join(members.withColumnRenamed("rep", "r2").withColumnRenamed("id", "b"), "r2")
        .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "jaccard")
    )
    within = (
        members.alias("x").join(members.alias("y"), "rep")
        .where(F.col("x.id") < F.col("y.id"))
        .select(F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)


def review_near_duplicates(current: DataFrame) -> DataFrame:
    """Pairs of different reviews whose 3-word shingle sets have Jaccard >= 0.8."""
    pairs = near_duplicate_pairs(current, "review_id", "content", 3)
    return pairs.select(
        F.col("id_a").alias("review_id_a"), F.col("id_b").alias("review_id_b"), "jaccard"
    )


def app_description_near_duplicates(current: DataFrame) -> DataFrame:
    """Pairs of apps whose descriptions' 5-word shingle sets have Jaccard >= 0.8."""
    return near_duplicate_pairs(current, "_ID", "Description", 5)


def review_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return review_near_duplicates(current_reviews(Tables(spark, root)))


def app_description_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return app_description_near_duplicates(current_apps(Tables(spark, root)))
