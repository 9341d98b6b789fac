"""Apply the place-update batch to the post locations: one current row per post id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocorpus.schemas import NESTED_LOCATIONS


def base_locations(posts: DataFrame, batch_order: str = "file_name") -> DataFrame:
    """Per non-null id, the row of its earliest batch (daily names sort by date), smallest seq there."""
    w = Window.partitionBy("tweet_id").orderBy(F.col(batch_order).asc(), F.col("seq").asc())
    return (posts.where(F.col("tweet_id").isNotNull())
            .select("tweet_id", batch_order, "seq", "created_at", *NESTED_LOCATIONS)
            .withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select("tweet_id", "created_at", *NESTED_LOCATIONS))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per non-null id, the update line with the largest position."""
    w = Window.partitionBy("tweet_id").orderBy(F.col("seq").desc())
    return (updates.where(F.col("tweet_id").isNotNull())
            .select("tweet_id", "seq", "created_at", *NESTED_LOCATIONS)
            .withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select("tweet_id", "created_at", *NESTED_LOCATIONS))


def upsert_locations(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Updated locations replace base locations wholesale; new ids are inserted.

    Both sides hold one row per id, so the full outer join is one-to-one and
    needs no de-duplication afterwards.
    """
    b = base.select(F.col("tweet_id").alias("__bid"), F.col("created_at").alias("__bts"),
                    *[F.col(c).alias(f"__b_{c}") for c in NESTED_LOCATIONS])
    u = updates.select(F.col("tweet_id").alias("__uid"), F.col("created_at").alias("__uts"),
                       *[F.col(c).alias(f"__u_{c}") for c in NESTED_LOCATIONS])
    j = b.join(u, b["__bid"] == u["__uid"], "full")
    has_update = F.col("__uid").isNotNull()
    return j.select(
        F.coalesce("__bid", "__uid").alias("tweet_id"),
        F.when(F.col("__bid").isNotNull(), F.col("__bts")).otherwise(F.col("__uts")).alias("created_at"),
        *[F.when(has_update, F.col(f"__u_{c}")).otherwise(F.col(f"__b_{c}")).alias(c) for c in NESTED_LOCATIONS],
        F.when(has_update, F.lit("update")).otherwise(F.lit("batch")).alias("source"))


def apply_place_updates(posts: DataFrame, scanned_updates: DataFrame) -> DataFrame:
    """Current location per post id after applying the update lines."""
    return upsert_locations(base_locations(posts), latest_updates(scanned_updates))
