"""Corpus rows that corrected or incomplete locations would otherwise lose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocorpus.functions import locations as L
from geocorpus.functions.text import clean_text
from geocorpus.operators.corpus import drop_empty_text
from geocorpus.operators.dedup import dedup_keep_first
from geocorpus.operators.updates import latest_updates
from geocorpus.schemas import author_flag


def _with_clean_text(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Selected posts with each of their cleaned, non-empty texts as ``full_text``."""
    records = texts.select(F.col("id").alias("tweet_id"), "full_text")
    return drop_empty_text(selected.join(records, "tweet_id"), cleaned=clean_text("full_text"))


def corpus_changes(posts: DataFrame, updates: DataFrame, texts: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """The corpus before and after location updates, each row marked ``kept``, ``added`` or ``removed``.

    ``updates`` are scanned update lines; the last one of an id replaces the author's and the mentioned
    locations, nulls included, in every batch that holds the id.  The author flag is the one after the update.
    """
    before = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", L.author_in_country(country).alias("author_before"),
                                           L.mentions_country(country).alias("before")))
    latest = latest_updates(updates).select("tweet_id", L.author_in_country(country).alias("author_after"),
                                            L.mentions_country(country).alias("after"))
    author = F.coalesce("author_after", "author_before").alias(author_flag(label))
    both = before.join(latest, "tweet_id", "left").select("file_name", "tweet_id", author, "before", F.coalesce("after", "before").alias("after"))
    change = F.when(F.col("before") == F.col("after"), "kept").when(F.col("after") == 1, "added").otherwise("removed")
    selected = both.where("before = 1 or after = 1").withColumn("change", change)
    return _with_clean_text(selected, texts).select("file_name", "tweet_id", "full_text", author_flag(label), "change")


def states_of_country(deduped: DataFrame, country: str = "in") -> DataFrame:
    """States that mentioned locations most often place in ``country``; ties go to the first code."""
    places = deduped.select(F.explode("tweet_locations").alias("place")).select("place.state", "place.country_code")
    counts = places.where("state is not null and country_code is not null").groupBy("state", "country_code").count()
    home = counts.groupBy("state").agg(F.min(F.struct((-F.col("count")).alias("n"), "country_code"))["country_code"].alias("home"))
    return home.where(F.col("home") == country).select("state")


def uncoded_corpus(posts: DataFrame, texts: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """Corpus rows of posts that name a state of ``country`` without any country code.

    Such posts fail the country filter.  ``state`` is the first such state in the post's list.
    """
    deduped = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "user_location", "tweet_locations"))
    uncoded = (deduped.where(L.mentions_country(country) == 0)
               .select("file_name", "tweet_id", L.author_in_country(country).alias(author_flag(label)), F.posexplode("tweet_locations").alias("pos", "place"))
               .where("place.country_code is null and place.state is not null").withColumn("state", F.col("place.state")))
    found = (uncoded.join(states_of_country(deduped, country), "state").groupBy("file_name", "tweet_id", author_flag(label))
             .agg(F.min_by("state", "pos").alias("state")))
    return _with_clean_text(found, texts).select("file_name", "tweet_id", "full_text", author_flag(label), "state")
