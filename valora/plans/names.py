"""Names that were bought but are missing from their season's price list, with similar listed names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.plans.pricing import with_name_key

MOST_EDITS = 2
# Longest listed key that is found by its shortened forms, whose number grows with the square of the length.
SHORT_KEY = 16


def name_match_report(purchases: DataFrame, price_lists: DataFrame) -> DataFrame:
    """Bought (auction_season, role, name_key) without a price-list row, and the closest listed name keys.

    Names are never compared all with all.  Two keys within two edits become
    equal once each has lost at most two characters, so only keys that share
    such a shortened form are compared.  A long listed key has too many of
    them and is cut into three parts instead; two edits leave one of them
    whole, at most two places from where it was.
    """
    bought = with_name_key(purchases).groupBy("auction_season", "role", "name_key").agg(
        F.count(F.lit(1)).cast("long").alias("purchases"))
    listed = price_lists.select(F.col("season").alias("auction_season"), "role", "name_key")
    missing = bought.join(listed, ["auction_season", "role", "name_key"], "left_anti")

    theirs = listed.select("auction_season", F.col("name_key").alias("candidate")).distinct()
    theirs = theirs.select("*", F.explode(_listed_forms("candidate")).alias("form"))
    ours = missing.select("auction_season", "name_key").distinct().select("*", F.explode(_bought_forms("name_key")).alias("form"))
    pairs = ours.join(theirs, ["auction_season", "form"]).select("auction_season", "name_key", "candidate").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("name_key", "candidate", MOST_EDITS)).where("distance >= 0")
    per_distance = pairs.groupBy("auction_season", "name_key", "distance").agg(F.sort_array(F.collect_set("candidate")).alias("candidates"))
    closest = per_distance.groupBy("auction_season", "name_key").agg(F.min(F.struct("distance", "candidates")).alias("c"))
    return missing.join(closest, ["auction_season", "name_key"], "left").select(
        "auction_season", "role", "name_key", "purchases", F.col("c.distance").cast("int").alias("distance"),
        F.coalesce("c.candidates", F.array().cast("array<string>")).alias("candidates"))


def _hashes(forms: Column) -> Column:
    """Forms as numbers, which are quicker to join; the distance of every pair is checked afterwards."""
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def _listed_forms(name: str) -> Column:
    return F.when(F.length(name) <= SHORT_KEY, _hashes(_shortened(name))).otherwise(_hashes(_parts(name)))


def _bought_forms(name: str) -> Column:
    """What this key can share with a listed one within reach, short or long."""
    n, none = F.length(name), F.array().cast("array<bigint>")
    short = F.when(n <= SHORT_KEY + MOST_EDITS, _hashes(_shortened(name))).otherwise(none)
    return F.concat(short, F.when(n + MOST_EDITS > SHORT_KEY, _hashes(_probes(name))).otherwise(none))


def _shortened(name: str) -> Column:
    """The key, and all that is left of it without one or two of its characters."""
    text, places = F.col(name), F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))

    def without(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))

    def without_two(i: Column) -> Column:
        return F.transform(F.filter(places, lambda j: j > i), lambda j: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, j - i - 1), F.substring(text, j + 1, F.length(text))))

    return F.concat(F.array(text), F.transform(places, without), F.flatten(F.transform(places, without_two)))


def _cut(length: Column, part: Column) -> Column:
    return F.floor(length * part / (MOST_EDITS + 1)).cast("int")


def _part(length: Column, part: Column, text: Column) -> Column:
    return F.struct(length.cast("int").alias("length"), part.cast("int").alias("number"), text.alias("text"))


def _parts(name: str) -> Column:
    """The parts that a listed key is cut into."""
    n = F.length(name)
    return F.transform(F.sequence(F.lit(0), F.lit(MOST_EDITS)), lambda i: _part(
        n, i, F.substring(F.col(name), _cut(n, i) + 1, _cut(n, i + 1) - _cut(n, i))))


def _probes(name: str) -> Column:
    """Every part that a long listed key within reach of this one can share with it."""
    n, edits = F.length(name), F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))

    def of_length(length: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MOST_EDITS)), lambda i: F.transform(
            F.filter(edits, lambda e: (_cut(length, i) + e >= 0) & (_cut(length, i + 1) + e <= n)),
            lambda e: _part(length, i, F.substring(F.col(name), _cut(length, i) + e + 1, _cut(length, i + 1) - _cut(length, i))))))

    return F.array_distinct(F.flatten(F.transform(F.filter(F.transform(edits, lambda e: n + e), lambda m: m > SHORT_KEY), of_length)))
