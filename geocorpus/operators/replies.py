"""The network of authors who reply to each other: influence, close circles and the densest part."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85
PRECISION = 1e-10  # of every score, relative
STEPS = 10  # between checkpoints


def reply_links(texts: DataFrame) -> DataFrame:
    """Who replies to whom, and how often: ``user_id``, ``to_user`` and ``replies``.

    A post is a distinct id; its author and the post it answers are the smallest that its records name.
    Replies to oneself and to posts without a record don't count.
    """
    posts = texts.groupBy("id").agg(F.min("user_id").alias("user_id"), F.min("in_reply_to_status_id").alias("parent"))
    answered = posts.select(F.col("id").alias("parent"), F.col("user_id").alias("to_user"))
    return posts.join(answered, "parent").where("user_id != to_user").groupBy("user_id", "to_user").agg(F.count(F.lit(1)).alias("replies"))


def passed_on(scores: DataFrame, shares: DataFrame) -> DataFrame:
    """What each author receives when all pass on their scores.  Scores are never broadcast, as this is repeated many times."""
    sent = scores.join(shares.hint("merge"), "user_id")
    return sent.groupBy(F.col("to_user").alias("user_id")).agg(F.sum(F.col("score") * F.col("share")).alias("score"))


def author_influence(links: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """Score authors by the replies they get, those from influential authors counting for more; scores sum to 1.

    An author passes ``damping`` of their score on to those they reply to, in proportion to the replies;
    the rest, and all of what authors who never reply have, is shared out evenly.  What is shared out evenly only scales
    the scores.  So each author starts with 1 and passes it on, then what arrived is passed on, until what is
    still on its way can't change any score by more than ``precision``.  Only authors who
    received something in the last step take part in the next.
    """
    links = links.checkpoint()
    sent = links.groupBy("user_id").agg(F.sum("replies").alias("sent"))
    shares = links.join(sent, "user_id").select("user_id", "to_user", (damping * F.col("replies") / F.col("sent")).alias("share")).checkpoint()
    received = links.groupBy(F.col("to_user").alias("user_id")).agg(F.sum("replies").alias("replies_received"))
    authors = links.select("user_id").union(links.select("to_user")).distinct().withColumn("score", F.lit(1.0)).checkpoint()
    moving, total = authors, authors
    while True:
        parts = [total]
        for _ in range(STEPS):
            moving = passed_on(moving, shares)
            parts.append(moving)
        moving = moving.checkpoint()
        parts[-1] = moving
        for part in parts[1:]:
            parts[0] = parts[0].unionByName(part)
        total = parts[0].groupBy("user_id").agg(F.sum("score").alias("score")).checkpoint()
        left = moving.agg(F.sum("score")).first()[0] or 0.0
        if left * damping / (1 - damping) <= precision:
            break
    whole = total.agg(F.sum("score")).first()[0] or 1.0
    return total.join(received, "user_id", "left").select("user_id", F.coalesce("replies_received", F.lit(0)).alias("replies_received"), (F.col("score") / whole).alias("score"))


def neighbours(links: DataFrame) -> DataFrame:
    """Pairs of authors of whom at least one replied to the other, in both directions (``a``, ``b``)."""
    pairs = links.select(F.least("user_id", "to_user").alias("a"), F.greatest("user_id", "to_user").alias("b")).distinct()
    return pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def reply_triangles(links: DataFrame) -> DataFrame:
    """Per author, how many pairs of their neighbours are neighbours too, and the share of all such pairs.

    Each pair of neighbours points from the author with fewer neighbours to the one with more.  Nobody has many outgoing
    pairs then (at most the square root of twice their number), so an author whom everyone answers is as cheap as others.
    """
    both = neighbours(links).checkpoint()
    degrees = both.groupBy("a").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()
    ranked = both.join(degrees, "a").join(degrees.select(F.col("a").alias("b"), F.col("neighbours").alias("others")), "b")
    outward = ranked.where(F.struct("neighbours", "a") < F.struct("others", "b")).select("a", "b", F.struct("others", "b").alias("rank")).checkpoint()
    second = outward.select("a", F.col("b").alias("c"), F.col("rank").alias("rank_c"))
    closing = outward.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triangles = outward.join(second, "a").where("rank < rank_c").select("a", "b", "c").join(closing, ["b", "c"])
    counts = triangles.select(F.explode(F.array("a", "b", "c")).alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("triangles"))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return degrees.join(counts, "a", "left").fillna(0, ["triangles"]).select(
        F.col("a").alias("user_id"), "triangles", F.when(F.col("neighbours") > 1, F.col("triangles") / F.nullif(pairs, F.lit(0.0))).alias("closeness"))


def reply_core(links: DataFrame) -> DataFrame:
    """Per author, the largest k for which they belong to a group whose members each have k neighbours within it.

    Everyone starts with their number of neighbours.  In each round that number falls to the largest h for which h neighbours
    still have h or more, until none changes; what remains is k.  Neighbours are counted by their numbers
    first, so an author with most of all neighbours brings few rows to the window.
    """
    both = neighbours(links).checkpoint()
    degrees = both.groupBy("a").agg(F.count(F.lit(1)).alias("neighbours"))
    core = degrees.select("a", "neighbours", F.col("neighbours").alias("core")).checkpoint()
    while True:
        values = both.join(core.select(F.col("a").alias("b"), F.col("core").alias("value")), "b").groupBy("a", "value").agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("value")))
        lower = values.select("a", F.least("value", at_least).alias("h")).groupBy("a").agg(F.max("h").alias("h"))
        now = core.join(lower, "a").select("a", "neighbours", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("fell")).checkpoint()
        core = now.drop("fell")
        if now.where("fell").isEmpty():
            return core.select(F.col("a").alias("user_id"), "neighbours", "core")
