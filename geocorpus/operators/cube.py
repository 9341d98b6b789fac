"""Posts and distinct authors by country, state and week, with all subtotals.

Each batch is counted once, from its own posts, and its counts are stored with a
sketch of their authors.  Sketches can be merged, so the cube over all batches
is built from the stored counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocorpus.operators.dedup import dedup_keep_first
from geocorpus.sinks.batches import new_batches, write_parquet

COUNTS = "country_code string, state string, posts bigint, authors binary, file_name string"


def batch_counts(posts: DataFrame) -> DataFrame:
    """Per batch and place, the deduplicated posts that mention it and a HyperLogLog sketch of their authors.

    Places are a country, a state in its country, and all places together (both null).  A post counts
    once for a place however often it names it.  Places without a country code are left out.
    """
    named = F.filter("tweet_locations", lambda place: place["country_code"].isNotNull())
    states = F.transform(named, lambda place: F.struct(place["country_code"].alias("country_code"), place["state"].alias("state")))
    countries = F.transform(named, lambda place: F.struct(place["country_code"].alias("country_code"), F.lit(None).cast("string").alias("state")))
    everywhere = F.transform(F.slice(named, 1, 1), lambda _: F.struct(F.lit(None).cast("string").alias("country_code"), F.lit(None).cast("string").alias("state")))
    kept = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "user_id", "tweet_locations"))
    placed = kept.select("file_name", "user_id", F.inline(F.array_distinct(F.concat(states, countries, everywhere))))
    return placed.groupBy("country_code", "state", "file_name").agg(
        F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg("user_id").alias("authors")).select("country_code", "state", "posts", "authors", "file_name")


def add_batches(posts: DataFrame, path: str) -> None:
    """Count the batches that the table at ``path`` does not hold yet; stored ones are neither read nor changed."""
    write_parquet(batch_counts(new_batches(posts, path)), path)


def location_cube(spark: SparkSession, path: str) -> DataFrame:
    """The cube over all stored batches: every place by week and over the whole period.

    Weeks start on Monday, by the date in the batch name.  A null place or week stands for all together.
    """
    week = F.to_date(F.date_trunc("week", F.to_date(F.right("file_name", F.lit(10)))))
    stored = spark.read.schema(COUNTS).parquet(path).withColumn("week_start", week)
    places = [F.col("country_code"), F.col("state")]
    cube = stored.groupingSets([[*places, F.col("week_start")], places], *places, F.col("week_start"))
    return cube.agg(F.sum("posts").alias("posts"), F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors_estimate"))
