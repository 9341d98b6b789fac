"""Connected components of a graph given as links between numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocorpus.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each linked row's component: ``id`` and ``component_id``.

    ``links`` has ``a`` and ``b``; rows without links do not appear.  Every round
    ties all larger neighbours of a row to its smallest one and then each row to
    the smallest row below it, which shrinks a component of n rows to a star in
    about log(n) rounds.  All steps are joins and sums on one row's number, so
    a component may hold most rows.  Rounds are checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(below, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.unionAll(below.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
