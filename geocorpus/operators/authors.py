"""Authors over time: their sessions of posting and where they last were when they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocorpus.functions.locations import mentions_country
from geocorpus.operators.dedup import dedup_keep_first
from geocorpus.schemas import LOCATION_FIELDS
from geocorpus.sources.jsonl import parse_created_at

PAUSE_SECONDS = 30 * 60


def author_sessions(posts: DataFrame, country: str = "in", pause: int = PAUSE_SECONDS) -> DataFrame:
    """Split each author's posts into sessions: a pause of ``pause`` seconds or more ends one.

    A post that sits in several batches counts once, as its first row by batch and line has it; posts without
    id, author or time are left out.  Posts are first summed up over stretches of half a pause,
    which no session boundary can divide, so even an automated account with most of all posts
    brings only one row per stretch to the window that joins them.
    """
    first = (posts.where(F.col("tweet_id").isNotNull())
             .select("tweet_id", "user_id", "created_at", mentions_country(country).alias("mentions"), F.struct("file_name", "seq").alias("place")))
    kept = dedup_keep_first(first, ("tweet_id",), "place").where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    stretch = F.floor(F.unix_micros("created_at") / (pause * 500_000))
    parts = kept.groupBy("user_id", stretch.alias("stretch")).agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("posts"), F.sum("mentions").alias("mentions"))
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    gap = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(by_time))
    numbered = parts.withColumn("starts", F.coalesce(gap >= pause * 1_000_000, F.lit(True)).cast("int")).withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("posts").alias("posts"), F.sum("mentions").alias("india_posts" if country == "in" else "country_posts")).drop("session")


def author_location_at_post(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """Give every text record its author's last known location at or before its time.

    An author is seen at a location by each deduplicated post whose profile location has a country code.  Records and
    sightings meet by author and day, so an author with a great many of them is spread over the days; the last
    sighting of earlier days is carried into each day on which the author has records.
    Records whose time can't be read, or whose author was not seen before, have null locations.
    """
    columns = ["file_name", "seq", "tweet_id", "user_id", "created_at", "user_location"]
    seen = dedup_keep_first(posts.select(*columns)).where(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.col("user_location.country_code").isNotNull())
    sighting = F.struct(F.date_trunc("second", "created_at").alias("at"), "file_name", "seq", "user_location")
    seen = seen.select("user_id", sighting.alias("sighting")).withColumn("day", F.to_date("sighting.at"))
    records = texts.select("id", "user_id", parse_created_at(F.col("created_at")).alias("posted_at")).withColumn("day", F.to_date("posted_at"))

    days = seen.groupBy("user_id", "day").agg(F.max("sighting").alias("sighting"), F.lit(0).alias("records")).unionByName(
        records.where(F.col("day").isNotNull()).groupBy("user_id", "day").agg(F.lit(None).cast(seen.schema["sighting"].dataType).alias("sighting"), F.lit(1).alias("records")))
    days = days.groupBy("user_id", "day").agg(F.max("sighting").alias("sighting"), F.max("records").alias("records"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("sighting", F.last("sighting", ignorenulls=True).over(earlier)).where((F.col("records") == 1) & F.col("sighting").isNotNull())

    events = (seen.unionByName(carried.select("user_id", "day", "sighting")).select("user_id", "day", "sighting", F.col("sighting.at").alias("at"), F.lit(0).alias("record"))
              .unionByName(records.select("user_id", "day", F.col("posted_at").alias("at"), "id", F.lit(1).alias("record")), allowMissingColumns=True))
    until = Window.partitionBy("user_id", "day").orderBy("at", "record", "sighting.file_name", "sighting.seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("sighting", F.last("sighting", ignorenulls=True).over(until)).where("record = 1")
    return found.select("id", "user_id", F.col("at").alias("posted_at"), *[F.col(f"sighting.user_location.{field}").alias(field) for field in LOCATION_FIELDS],
                        (F.unix_seconds("at") - F.unix_seconds("sighting.at")).alias("age_seconds"))
