"""Misspelt place names: which more frequent name each most likely stands for.

Names within two edits of each other are found without comparing all pairs.  Short
names meet by what is left of them after up to two deletions.  A long name is cut into three segments;
two edits leave one of them intact, at most two places further on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocorpus.functions.locations import normalise_name

MOST_EDITS = 2
SHORT = 12  # code points


def _without_one(text: Column) -> Column:
    """A text and all that deleting one code point makes of it."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def _segment(text: Column, length: Column, number: Column, shift: Column) -> Column:
    """A third of a text, numbered from 0, as a text of ``length`` code points is cut, moved by ``shift``; null beyond the ends."""
    start, end = F.floor(number * length / 3), F.floor((number + 1) * length / 3)
    inside = (start + shift >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.concat_ws("|", length, number, F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))))


def _keys(name: Column, probing: bool) -> Column:
    """What two names within two edits have in common: any of one's keys for listing with one of the other's for probing."""
    deletions = F.when(F.length(name) <= SHORT + MOST_EDITS, F.array_distinct(F.flatten(F.transform(_without_one(name), _without_one))))
    span = F.array(*map(F.lit, range(-MOST_EDITS, MOST_EDITS + 1))) if probing else F.array(F.lit(0))
    segments = F.flatten(F.transform(span, lambda longer: F.flatten(F.transform(F.array(*map(F.lit, range(3))), lambda number: F.transform(
        span, lambda shift: _segment(name, F.length(name) + longer, number, shift))))))
    segments = F.when(F.length(name) > SHORT, F.array_distinct(F.array_compact(segments)))
    none = F.array().cast("array<string>")
    return F.concat(F.transform(F.coalesce(deletions, none), lambda key: F.concat(F.lit("-"), key)), F.coalesce(segments, none))


def place_name_variants(places: DataFrame, list_col: str = "tweet_locations") -> DataFrame:
    """City names for which a name in more rows is one or two edits away, and the most frequent such name.

    Names are compared without regard to case and spacing.  Ties go to fewer edits, then to code-point order.
    """
    named = places.select(F.explode(F.array_distinct(F.transform(list_col, lambda place: normalise_name(place["city"])))).alias("name"))
    names = named.where("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("posts")).checkpoint()
    listed = names.select(F.col("name").alias("city"), F.col("posts").alias("city_posts"), F.explode(_keys(F.col("name"), False)).alias("key"))
    probing = names.select(F.col("name").alias("variant"), F.col("posts").alias("variant_posts"), F.explode(_keys(F.col("name"), True)).alias("key"))
    near = (probing.join(listed, "key").where("city_posts > variant_posts").drop("key").distinct()
            .withColumn("edits", F.levenshtein("variant", "city", MOST_EDITS)).where("edits > 0"))
    best = F.min_by(F.struct("city", "city_posts", "edits"), F.struct(-F.col("city_posts"), "edits", "city"))
    return near.groupBy("variant", "variant_posts").agg(best.alias("best")).select("variant", "variant_posts", "best.city", "best.city_posts", "best.edits")
