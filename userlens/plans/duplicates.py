"""Profiles with nearly equal names and places, which probably belong to one person.

No two profiles are compared unless they share a key.  Places at most one edit apart are
found by leaving out one character at a time.  Names are cut into one piece more than edits are
allowed, so that one piece at least stays whole; the longer name is searched for
it where the edits can have moved it to.  Equal texts are compared once, however many profiles hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlens.functions import normalize as N
from userlens.session import work_dir

# Names may differ by this many edits, and by one edit per so many characters of the longer name.
NAME_EDITS = 2
CHARACTERS_PER_EDIT = 5
PLACE_EDITS = 1


def _edits_allowed(length: Column) -> Column:
    return F.least(F.lit(NAME_EDITS), F.floor(length / F.lit(CHARACTERS_PER_EDIT)).cast("int"))


def _piece(length: Column, edits: Column, i: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of piece ``i`` of a text that is cut into ``edits`` + 1 pieces."""
    start, end = (F.floor(length * k / (edits + 1)).cast("int") for k in (i, i + 1))
    return start, end - start


def _key(place: str, length: str, start: Column) -> Column:
    return F.xxhash64(F.col(place), F.col(length), "_edits", "_i", F.substring(F.col("name"), start + 1, F.col("_size"))).alias("_key")


def near_places(places: DataFrame) -> DataFrame:
    """Pairs (place, other_place, place_distance) at most one edit apart, in both orders and with each place itself."""
    short = F.transform(F.sequence(F.lit(0), F.length("place")),
                        lambda i: F.xxhash64(F.when(i == 0, F.col("place")).otherwise(
                            F.concat(F.substring(F.col("place"), F.lit(1), i - 1), F.substring(F.col("place"), i + 1, F.length("place"))))))
    keyed = places.select("place", F.explode(F.array_distinct(short)).alias("_key"))
    other = keyed.withColumnRenamed("place", "other_place")
    return (keyed.join(other, "_key").withColumn("place_distance", F.levenshtein("place", "other_place", PLACE_EDITS))
            .filter("place_distance >= 0").select("place", "other_place", "place_distance").distinct())


def _name_pieces(texts: DataFrame) -> DataFrame:
    """The pieces under which longer names find a name: for every number of edits that a longer name may allow."""
    length = F.length("name")
    cut = (texts.withColumn("_length", length).withColumn("_edits", F.explode(F.sequence(F.lit(0), F.lit(NAME_EDITS))))
           .filter((F.col("_edits") >= _edits_allowed(length)) & (F.col("_edits") <= _edits_allowed(length + F.col("_edits"))))
           .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_edits")))))
    start, size = _piece(F.col("_length"), F.col("_edits"), F.col("_i"))
    return cut.withColumn("_size", size).select("id", _key("place", "_length", start))


def _name_searches(texts: DataFrame) -> DataFrame:
    """What a name searches for: the places in it where a piece of a name of the same or a shorter length can stand."""
    own, shorter, edits, i = F.length("name"), F.col("_shorter"), F.col("_edits"), F.col("_i")
    wanted = (texts.withColumn("_edits", _edits_allowed(own))
              .withColumn("_shorter", F.explode(F.sequence(own - edits, own))).withColumn("_i", F.explode(F.sequence(F.lit(0), edits))))
    start, size = _piece(shorter, edits, i)
    moved = start + own - shorter
    # At most i edits lie before piece i, and at most edits - i behind it.
    first = F.greatest(start - i, moved - (edits - i), F.lit(0))
    last = F.least(start + i, moved + (edits - i), own - size)
    return (wanted.withColumn("_size", size).withColumn("_first", first).withColumn("_last", last).filter("_first <= _last")
            .withColumn("_at", F.explode(F.sequence("_first", "_last"))).select("id", _key("other_place", "_shorter", F.col("_at"))))


def near_duplicate_profiles(normalized: DataFrame) -> DataFrame:
    """Pairs of users whose names and places nearly agree and whose e-mail addresses don't: all of them, each once.

    ``normalized`` holds normalized profiles.  Profiles without a name, city or postcode take no part.  Names and
    places are compared in lower case; an unknown e-mail address equals no other.
    """
    work_dir(normalized.sparkSession)
    city, postcode = (N.token(N.nfc_form(f"address.{f}")) for f in ("city", "postcode"))
    profiles = (normalized.select("user_id", F.lower("display_name").alias("name"), F.coalesce("email", F.lit("")).alias("email"),
                                  city.alias("city"), postcode.alias("postcode"))
                .filter("name is not null and city <> '' and postcode <> ''")
                .select("user_id", "name", F.concat_ws(" ", "city", "postcode").alias("place"), "email")).checkpoint()
    texts = profiles.groupBy("name", "place").agg(F.min("user_id").alias("id"))

    # Candidates are pairs of short ids; their texts are compared once each pair is known.
    searches = _name_searches(texts.join(near_places(texts.select("place").distinct()), "place"))
    found = (searches.withColumnRenamed("id", "a_id").join(_name_pieces(texts).withColumnRenamed("id", "b_id"), "_key")
             .select("a_id", "b_id").distinct())
    for s in ("a", "b"):
        found = found.join(texts.select(F.col("id").alias(f"{s}_id"), F.struct("name", "place").alias(s)), f"{s}_id")
    longer = F.greatest(F.length("a.name"), F.length("b.name"))
    near = (found.withColumn("name_distance", F.levenshtein(F.col("a.name"), F.col("b.name"), NAME_EDITS))
            .withColumn("place_distance", F.levenshtein(F.col("a.place"), F.col("b.place"), PLACE_EDITS))
            .filter(F.col("name_distance").between(0, _edits_allowed(longer)) & (F.col("place_distance") >= 0)))
    # Names of one length find each other twice, so the two sides are put in order.
    pairs = near.select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("two"),
                        "name_distance", "place_distance").distinct()

    # Addresses are compared before the users behind them are listed, so users who share one are never paired.
    emails = profiles.select("name", "place", "email").distinct()
    for one in ("one", "two"):
        pairs = pairs.join(emails.select(F.struct("name", "place").alias(one), F.col("email").alias(f"{one}_email")), one)
    pairs = pairs.filter((F.col("one_email") != F.col("two_email")) | (F.col("one_email") == ""))
    for one in ("one", "two"):
        users = profiles.select(F.struct("name", "place").alias(one), F.col("email").alias(f"{one}_email"), F.col("user_id").alias(f"{one}_user"))
        pairs = pairs.join(users, [one, f"{one}_email"])
    same_texts = F.col("one") == F.col("two")
    return (pairs.filter(~same_texts | (F.col("one_user") < F.col("two_user")))
            .select(F.least("one_user", "two_user").alias("user_id"), F.greatest("one_user", "two_user").alias("other_user_id"),
                    "name_distance", "place_distance"))
