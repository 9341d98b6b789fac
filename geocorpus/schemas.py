"""Schemas and column names shared by every step of the corpus job."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION_FIELDS = ("country_code", "state", "county", "city")

# One location: all four parts optional.
LOC = T.StructType([T.StructField(f, T.StringType(), True) for f in LOCATION_FIELDS])
LOC_LIST = T.ArrayType(LOC, containsNull=True)

# The single-location columns of a post and its list of mentioned places.
SINGLE_LOCATIONS = ("user_location", "geo", "place")
MENTIONS = "tweet_locations"
NESTED_LOCATIONS = SINGLE_LOCATIONS + (MENTIONS,)

# A post as scanned from a batch file; file_name and seq are added by the scan.
POSTS = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("tweet_id", T.LongType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("geo_source", T.StringType(), True),
    T.StructField("user_location", LOC, True),
    T.StructField("geo", LOC, True),
    T.StructField("place", LOC, True),
    T.StructField("tweet_locations", LOC_LIST, True),
])

# A looked-up text record.
TEXTS = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("created_at", T.StringType(), True),
    T.StructField("full_text", T.StringType(), True),
    T.StructField("lang", T.StringType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("screen_name", T.StringType(), True),
    T.StructField("retweet_count", T.LongType(), True),
    T.StructField("favorite_count", T.LongType(), True),
    T.StructField("in_reply_to_status_id", T.LongType(), True),
])

# The corpus: one cleaned text per kept post, with the author flag.
CORPUS = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("tweet_id", T.LongType(), True),
    T.StructField("full_text", T.StringType(), True),
    T.StructField("is_user_india_based", T.IntegerType(), True),
])

SUMMARY_COUNTS = (
    "total_tweets",
    "india_specific_tweets",
    "outside_india_tweets",
    "india_specific_tweets_with_full_text",
    "india_specific_tweets_without_full_text",
    "india_full_text_tweet_india_users",
    "india_full_text_tweet_outside_india_users",
)

SUMMARY = T.StructType([T.StructField("file_name", T.StringType(), True)]
                       + [T.StructField(c, T.LongType(), True) for c in SUMMARY_COUNTS])


def author_flag(label: str = "india") -> str:
    """Name of the flag telling whether the author is in the chosen country."""
    return f"is_user_{label}_based"


def mention_flag(label: str = "india") -> str:
    """Name of the flag telling whether a post mentions the chosen country."""
    return f"is_tweet_locations_inc_{label}"


def summary_names(label: str = "india") -> tuple[str, ...]:
    """The seven count columns of the batch summary for a country label."""
    return (
        "total_tweets",
        f"{label}_specific_tweets",
        f"outside_{label}_tweets",
        f"{label}_specific_tweets_with_full_text",
        f"{label}_specific_tweets_without_full_text",
        f"{label}_full_text_tweet_{label}_users",
        f"{label}_full_text_tweet_outside_{label}_users",
    )
