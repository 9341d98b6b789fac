"""Reply threads among text records: each record's thread root and depth.

Roots are found by pointer jumping: every id holds a pointer to an ancestor
and the hop count to it, and each round replaces the pointer with the
pointer's own pointer, doubling the distance covered.  A chain of length ``d``
is resolved in about ``log2(d)`` rounds of one distributed join each, instead
of ``d`` rounds of walking one hop at a time.  Each round's table is
checkpointed to the shared folder so lineage stays short and lost executors
only cost one round.  Chains that are still open after ``log2(n) + 2`` rounds
can only be cycles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parents(texts: DataFrame) -> DataFrame:
    """Per distinct id: its parent (smallest non-null reply target), whether the
    parent has a record, and the pointer used for the first round."""
    par = texts.groupBy("id").agg(F.min("in_reply_to_status_id").alias("parent"))
    known = par.select(F.col("id").alias("__pid"))
    j = par.join(known, par["parent"] == known["__pid"], "left")
    has_parent_row = F.col("__pid").isNotNull()
    return j.select("id", "parent", has_parent_row.alias("parent_known"))


def reply_thread_roots(texts: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Per distinct id: ``root_id``, ``depth`` (hops to the root), ``dangling_parent``.

    ``dangling_parent`` is true when the chain stops at a parent id that has
    no record.  Ids whose chain runs into a cycle get null root and depth.
    """
    edges = parents(texts)
    if checkpoint:
        edges = edges.checkpoint()
    n = edges.count()
    max_rounds = int(math.ceil(math.log2(n + 1))) + 2
    # ptr: current ancestor, hops: distance to it, done: ancestor is the root.
    state = edges.select(
        "id",
        F.when(F.col("parent_known"), F.col("parent")).otherwise(F.col("id")).alias("ptr"),
        F.when(F.col("parent_known"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("hops"),
        (~F.col("parent_known")).alias("done"))
    for _ in range(max_rounds):
        nxt = state.select(F.col("id").alias("__a"), F.col("ptr").alias("__aptr"),
                           F.col("hops").alias("__ahops"), F.col("done").alias("__adone"))
        # Only open rows look up their pointer; finished rows pass through.
        # A popular ancestor is a hot key on the open side only (one row on
        # the other), which AQE's skew-join handling splits.
        open_rows = state.where(~F.col("done"))
        j = open_rows.join(nxt, open_rows["ptr"] == nxt["__a"], "inner")
        stepped = j.select("id", F.col("__aptr").alias("ptr"), (F.col("hops") + F.col("__ahops")).alias("hops"),
                           F.col("__adone").alias("done"))
        state = state.where(F.col("done")).unionByName(stepped)
        if checkpoint:
            state = state.checkpoint()
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    root_info = edges.select(F.col("id").alias("__r"), (F.col("parent").isNotNull() & ~F.col("parent_known")).alias("__dangling"))
    out = state.join(root_info, state["ptr"] == root_info["__r"], "left")
    return out.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("__dangling")).otherwise(F.lit(False)).alias("dangling_parent"))


def thread_sizes(roots: DataFrame) -> DataFrame:
    """Per root: member ids (root included) and the deepest member's depth."""
    return roots.where(F.col("root_id").isNotNull()).groupBy("root_id").agg(
        F.count(F.lit(1)).alias("members"), F.max("depth").cast("int").alias("max_depth"))
