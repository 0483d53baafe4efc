"""Jobs over renters as persons: double registrations and the erasure of personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalized
from marquee.operators.components import connected_components
from marquee.session import fresh_dir, stored
from marquee.sources.generations import write_generation
from marquee.sources.tables import Tables

PERSONAL_COLUMNS = ["first_name", "last_name", "email", "address", "district", "postal_code", "phone"]

#: Names are compared in full; only this much of them is looked up.
_LOOKED_UP = 16


def without_up_to_two(text: Column, chars: int = _LOOKED_UP) -> Column:
    """Hashes of the first ``chars`` characters of a text with none, one or two of them left out.

    Two texts at most two edits apart have such a hash in common: leaving out what was inserted,
    removed or replaced in either makes their beginnings equal.
    """
    start = F.substring(text, 1, chars)
    part = lambda begin, end: F.substring(start, begin, F.greatest(end - begin, F.lit(0)))
    places = lambda begin: F.sequence(begin, F.greatest(F.length(start), begin))
    # places count from 1; place 0 leaves out nothing
    pairs = F.transform(places(F.lit(0)), lambda i: F.transform(places(i), lambda j: F.xxhash64(F.concat(
        part(F.lit(1), i), part(i + 1, j), F.substring(start, F.greatest(i, j) + 1, F.lit(chars))))))
    return F.array_distinct(F.flatten(pairs))


def close_names(names: DataFrame, crowded: int = 100) -> DataFrame:
    """Pairs ``(first, other)`` of the ``names(city_id, postal_code, name, first)`` of one place at most two edits apart.

    In places of up to ``crowded`` names every pair is compared; elsewhere those whose beginnings
    agree but for two characters, so that a large place doesn't take the square of its names.
    """
    place = ["city_id", "postal_code"]
    full = stored(names.groupBy(*place).count().where(F.col("count") > crowded).select(*place), "crowded-places")
    keyed = names.join(full, place, "left_semi").withColumn("key", F.explode(without_up_to_two(F.col("name"))))
    rows = names.join(full, place, "left_anti").withColumn("key", F.lit(0).cast("long")).unionByName(keyed)
    other = rows.select(*place, "key", F.col("name").alias("other_name"), F.col("first").alias("other"))
    # Spark takes exploded rows for as few as there were before and would broadcast them
    pairs = rows.join(other.hint("merge"), [*place, "key"])
    return pairs.where((F.col("name") < F.col("other_name")) & (F.levenshtein("name", "other_name", 2) >= 0)).select("first", "other").distinct()


def double_registrations(registrations: DataFrame, crowded: int = 100) -> DataFrame:
    """Registrations of persons who have two or more, with the person's smallest ``registration_id``.

    Two registrations match if city and postal code are equal and the full names, without case and
    outer white space, are at most two edits apart; matches of matches are one person too. Equal
    names of one place are compared once; ``close_names`` says how different ones are.
    """
    place = ["city_id", "postal_code"]
    name = F.concat_ws(" ", normalized(F.col("first_name")), normalized(F.col("last_name")))
    rows = registrations.where("city_id IS NOT NULL AND postal_code IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL")
    names = rows.select("registration_id", *place, name.alias("name")).groupBy(*place, "name").agg(
        F.min("registration_id").alias("first"), F.count(F.lit(1)).alias("n"))
    names = stored(names, "distinct-names")
    persons = connected_components(close_names(names.drop("n"), crowded), "first", "other")
    found = names.join(persons, F.col("first") == F.col("node"), "left").where("n > 1 OR component IS NOT NULL")
    found = found.select(*place, "name", F.coalesce("component", "first").alias("person_id"))
    return rows.withColumn("name", name).join(found, [*place, "name"]).select("registration_id", "person_id")


def without_left_renters(renter: DataFrame, rental: DataFrame) -> DataFrame:
    """``renter`` with null personal data for renters who are inactive and have no copy out.

    Only columns that no report reads are emptied; ids, city, store and dates stay.
    """
    owing = rental.where("return_date IS NULL").select("customer_id").distinct().withColumn("_owing", F.lit(True))
    left = F.coalesce((F.col("active") == 0) & F.col("_owing").isNull(), F.lit(False))
    marked = renter.join(owing, "customer_id", "left")
    return marked.select(*[F.when(~left, F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in renter.columns])


def erase_renter_data(renter: DataFrame, rental: DataFrame, table: str) -> DataFrame:
    """Writes the renter table below ``table`` anew, without the data of renters who have left; reads it back.

    The new copy replaces the earlier one when it is complete, and none of its files holds an erased
    value. Earlier copies still do: whoever runs the job regularly has to delete them when no
    reader needs them any more.
    """
    path = write_generation(without_left_renters(renter, rental), table)
    return renter.sparkSession.read.schema(renter.schema).parquet(path)


def renter_data_erasure_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return erase_renter_data(t.renter, t.rental, fresh_dir(spark, "renters"))


RENTER_DATA_ERASURE_SQL = f"""
WITH r AS (SELECT *, active = 0 AND customer_id NOT IN (SELECT customer_id FROM rental WHERE return_date IS NULL) IS TRUE AS gone FROM renter)
SELECT customer_id, store_id, {", ".join(f"CASE WHEN gone IS NOT TRUE THEN {c} END AS {c}" for c in PERSONAL_COLUMNS[:3])}, address_id,
  {", ".join(f"CASE WHEN gone IS NOT TRUE THEN {c} END AS {c}" for c in PERSONAL_COLUMNS[3:5])}, city_id,
  {", ".join(f"CASE WHEN gone IS NOT TRUE THEN {c} END AS {c}" for c in PERSONAL_COLUMNS[5:])}, active, create_date
FROM r
"""
