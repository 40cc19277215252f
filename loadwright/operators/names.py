"""Matching misspelled names to a list of known ones.

Names within ``edits`` changed characters of each other are found without comparing all
pairs. A known name is cut into ``edits + 1`` chunks; so many edits can't touch all of them,
so one chunk stands unchanged in the other name, at most ``edits`` places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\r\n"


def plain_name(name: Column) -> Column:
    """A name in lower case, without white space around it."""
    return F.lower(F.btrim(name, F.lit(BLANKS)))


def chunk_start(length: Column, i: int, edits: int) -> Column:
    return F.floor(length * i / (edits + 1)).cast("int")


def chunk_key(name: Column, length: Column, i: int, shift: int, edits: int) -> Column:
    """Chunk ``i`` of a name of ``length`` characters, read ``shift`` places away from where it stands there."""
    start, end = chunk_start(length, i, edits), chunk_start(length, i + 1, edits)
    chunk = F.when(start + shift >= 0, F.substring(name, start + shift + 1, end - start))
    return F.when(F.char_length(chunk) == end - start, F.xxhash64(length.cast("int"), F.lit(i), chunk))


def nearest_names(names: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """For each distinct ``name`` the closest row of ``known`` (``id``, ``known_name``) within ``edits`` edits.

    Names are compared by ``plain_name``. Of several rows that are equally close, the one with
    the smallest id is taken. Names without a match are left out. Returns ``name``, ``id``,
    ``known_name`` and ``distance``.
    """
    plain = names.select(plain_name(F.col("name")).alias("plain")).where("plain is not null").distinct()
    first = F.min(F.struct("id", "known_name")).alias("first")
    listed = known.where("known_name is not null").groupBy(plain_name(F.col("known_name")).alias("listed")).agg(first)
    length = F.char_length("listed")
    chunks = listed.select("listed", "first", F.explode(F.array(*[chunk_key(F.col("listed"), length, i, 0, edits) for i in range(edits + 1)])).alias("key"))
    span = range(-edits, edits + 1)
    grams = [chunk_key(F.col("plain"), F.char_length("plain") + more, i, shift, edits) for more in span for i in range(edits + 1) for shift in span]
    grams = plain.select("plain", F.explode(F.array_distinct(F.array(*grams))).alias("key")).where("key is not null")
    distance = F.levenshtein("plain", "listed", edits)
    close = grams.join(chunks, "key").withColumn("distance", distance).where("distance >= 0")
    best = close.groupBy("plain").agg(F.min(F.struct("distance", "first")).alias("best"))
    found = names.select("name").distinct().withColumn("plain", plain_name(F.col("name"))).join(best, "plain")
    return found.select("name", "best.first.id", "best.first.known_name", "best.distance")


def staged_city_match(staged: DataFrame, sites: DataFrame) -> DataFrame:
    """Each city text of a staged batch with its number of rows and the site it was probably meant for."""
    cities = staged.where("city is not null").groupBy("city").agg(F.count(F.lit(1)).alias("staged_rows"))
    known = sites.select(F.col("site_id").alias("id"), F.col("city").alias("known_name"))
    match = nearest_names(cities.select(F.col("city").alias("name")), known)
    return cities.join(match, cities["city"] == match["name"], "left").select(
        cities["city"].alias("staged_city"), "staged_rows", F.col("id").alias("site_id"), F.col("known_name").alias("site_city"), "distance"
    )
