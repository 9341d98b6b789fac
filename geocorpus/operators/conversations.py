"""Whole conversations around a country: the texts of its reply threads in reading order.

In reading order a post stands before its replies, and each reply is followed at
once by everything below it.  A thread is walked without gathering it anywhere:
every post is entered once and, if it has replies, left once.  Each of these steps knows
the one before it, so the steps form a chain, and pointer jumping counts the posts before each step in
about ``log2(n)`` joins, however deep or wide the thread is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocorpus.functions.text import clean_text
from geocorpus.operators.corpus import selected_posts
from geocorpus.operators.threads import parents, reply_thread_roots

IDS_PER_SLICE = 3_600_000 << 22  # ids hold their time in milliseconds above 22 lower bits, so this is an hour


def thread_steps(posts: DataFrame, ids_per_slice: int = IDS_PER_SLICE) -> DataFrame:
    """The walk through each thread as ``step``, the step ``before`` it (null at the start) and ``n``, the posts it counts.

    ``posts`` has ``id``, ``parent`` (null for a thread's first post) and ``n``.  A step is a post's id
    and whether the post is being left.  Replies to one post are ordered within slices of their ids, so that a
    post with a great many replies is spread over many tasks.
    """
    answered = posts.where(F.col("parent").isNotNull()).select(F.col("parent").alias("id")).distinct().withColumn("answered", F.lit(True))
    posts = posts.join(answered, "id", "left").fillna(False, "answered")
    entered = F.struct("id", F.lit(False).alias("leaving"))
    replies = posts.where(F.col("parent").isNotNull()).select(
        "parent", F.floor(F.col("id") / ids_per_slice).alias("slice"), "id", "n", F.struct("id", F.col("answered").alias("leaving")).alias("end"))
    slices = replies.groupBy("parent", "slice").agg(F.max("end").alias("last"))
    earlier = slices.select("parent", "slice", F.lag("last").over(Window.partitionBy("parent").orderBy("slice")).alias("earlier"))
    sibling = F.lag("end").over(Window.partitionBy("parent", "slice").orderBy("id"))
    above = F.struct(F.col("parent").alias("id"), F.lit(False).alias("leaving"))
    first = posts.where(F.col("parent").isNull()).select(entered.alias("step"), F.lit(None).cast("struct<id: bigint, leaving: boolean>").alias("before"), "n")
    entering = (replies.withColumn("sibling", sibling).join(earlier, ["parent", "slice"])
                .select(entered.alias("step"), F.coalesce("sibling", "earlier", above).alias("before"), "n"))
    leaving = slices.groupBy("parent").agg(F.max("last").alias("before")).select(
        F.struct(F.col("parent").alias("id"), F.lit(True).alias("leaving")).alias("step"), "before", F.lit(0).alias("n"))
    return first.unionByName(entering).unionByName(leaving)


def reading_positions(posts: DataFrame, ids_per_slice: int = IDS_PER_SLICE) -> DataFrame:
    """``id`` and ``position``: how many posts with ``n`` = 1 the thread has up to and including this one.

    Each round doubles the distance that open steps look back.  Steps that have reached the
    start are stored once and only looked up afterwards.
    """
    state = thread_steps(posts, ids_per_slice).select("step", "before", F.col("n").cast("bigint").alias("n")).checkpoint()
    finished = []
    while True:
        finished.append(state.where(F.col("before").isNull()))
        open_steps = state.where(F.col("before").isNotNull())
        if open_steps.isEmpty():
            break
        known = reduce(DataFrame.unionByName, finished, open_steps).select(
            F.col("step").alias("before"), F.col("before").alias("further"), F.col("n").alias("more"))
        state = open_steps.join(known, "before").select("step", F.col("further").alias("before"), (F.col("n") + F.col("more")).alias("n")).checkpoint()
    return reduce(DataFrame.unionByName, finished).where(~F.col("step.leaving")).select("step.id", F.col("n").alias("position"))


def conversation_corpus(posts: DataFrame, texts: DataFrame, country: str = "in", label: str = "india") -> DataFrame:
    """Cleaned texts of all reply threads in which some post mentions the country, numbered in reading order.

    An id with several text records has the first of its non-empty cleaned texts by code point.  Ids without
    any are left out, while their replies stay.  Threads that run in a circle have no first post and are left out.
    """
    mentions = f"mentions_{label}"
    selected = selected_posts(posts.select("file_name", "seq", "tweet_id", "tweet_locations"), country).select(F.col("tweet_id").alias("id")).distinct()
    roots = reply_thread_roots(texts.select("id", "in_reply_to_status_id")).where(F.col("root_id").isNotNull())
    members = roots.select("id", "root_id", "depth").join(selected.withColumn(mentions, F.lit(True)), "id", "left").fillna(False, mentions).checkpoint()
    members = members.join(members.where(mentions).select("root_id").distinct(), "root_id", "left_semi")
    cleaned = F.explode(F.filter(F.array(clean_text(F.col("full_text"))), lambda text: text != ""))
    first_text = (texts.select("id", "full_text").join(members.select("id"), "id", "left_semi").select("id", cleaned.alias("full_text"))
                  .groupBy("id").agg(F.min("full_text").alias("full_text")))
    rows = (members.join(parents(texts).select("id", "parent"), "id").join(first_text, "id", "left")
            .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).checkpoint())
    positions = reading_positions(rows.select("id", "parent", F.col("full_text").isNotNull().cast("int").alias("n")))
    return rows.where(F.col("full_text").isNotNull()).join(positions, "id").select("root_id", "position", "id", "depth", mentions, "full_text")
