"""Mixing of sources to target weights, as a curriculum over the training run.

Every source has a share of the mix and a schedule: its weight as a function of
training time.  The schedule's integral says how many words the source has
delivered by any time.  A document that takes up the words from ``c`` to
``c + size`` of its source is placed at the time when the source must have
delivered their middle, so inverting the integral gives its position.  Sorting
all documents by position yields the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024
MOST_PASSES = 2


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_key(column: str) -> Column:
    """A source as a string that is never null, so that null joins like any other source."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def fill_targets(sizes: list[int], weights: list[float], total: float, most_passes: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most_passes`` times its size, the excess is shared anew."""
    targets, left, open_ = [0.0] * len(sizes), float(total), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most_passes * sizes[i]]
        for i in full or open_:
            targets[i] = float(most_passes * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def source_targets(sized: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """One row per source: its size, target and the slope of its schedule.

    Sources are ordered by code point, null last, and weigh ``cycle`` in turn.
    The list of sources is part of a mix's configuration, one row each, and is
    handled on the driver; documents never are.  A source's weight changes
    linearly over the run: the heaviest fade in, the lightest fade out.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    sizes, weights = [r.source_size for r in totals], [float(cycle[i % len(cycle)]) for i in range(len(totals))]
    targets = fill_targets(sizes, weights, share * sum(sizes))
    middle = (max(cycle) + min(cycle)) / 2
    spread = (max(cycle) - min(cycle)) or 1
    rows = [(r.source, r.source_size, t, (w - middle) / spread)
            for r, w, t in zip(totals, weights, targets, strict=True)]
    return sized.sparkSession.createDataFrame(rows, "_source string, source_size bigint, target double, slope double")


def schedule_time(part: Column, slope: Column) -> Column:
    """The time in [0, 1] by which a source has delivered ``part`` of its target.

    The weight at time t is ``1 + slope * (2t - 1)`` (with \\|slope\\| < 1), so the
    part delivered by t is ``(1 - slope) * t + slope * t**2``; this is its inverse.
    """
    start = 1 - slope
    return F.when(F.abs(slope) < 1e-9, part).otherwise(
        (F.sqrt(start * start + 4 * slope * part) - start) / (2 * slope))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """Add to every document its ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``positions`` has the training time of each pass that takes the document:
    none, one or two.  ``taken`` is the words these passes take.  Documents are
    taken whole, in an order fixed by their ids, until their source's target is
    met.  Each source is cut into slices by a hash of the id and the
    running totals of the slices are added up first, so that even a source with
    most of the documents is spread over many tasks.  Null texts have size 0 and
    are taken by no pass; rows with equal ids follow one another.  Input
    columns named like the added ones are replaced.
    """
    added = ["size", "source_size", "target", "taken", "positions"]
    sized = docs.drop(*added).withColumn("size", word_count())
    targets = (source_targets(sized.select("source", "size"), cycle, share)
               .select(source_key("_source").alias("__mix_key"), "source_size", "target", "slope"))
    order = F.xxhash64(F.lit(6), F.col("doc_id"))
    keyed = sized.withColumns({"__mix_key": source_key("source"), "__mix_order": order, "__mix_slice": F.pmod(order, F.lit(SLICES)).cast("int")})
    before = Window.partitionBy("__mix_key").orderBy("__mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (keyed.groupBy("__mix_key", "__mix_slice").agg(F.sum("size").alias("__mix_sum"))
              .select("__mix_key", "__mix_slice", F.coalesce(F.sum("__mix_sum").over(before), F.lit(0)).alias("__mix_base"))
              .join(F.broadcast(targets), "__mix_key"))
    within = (Window.partitionBy("__mix_key", "__mix_slice").orderBy("__mix_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("__mix_base") + F.col("__mix_sum") - F.col("size") / 2
    passes = F.array(*[middle + k * F.col("source_size") for k in range(MOST_PASSES)])
    taken = F.filter(passes, lambda at: (at < F.col("target")) & (F.col("size") > 0))
    return (keyed.withColumn("__mix_sum", F.sum("size").over(within)).join(slices, ["__mix_key", "__mix_slice"])
            .withColumn("positions", F.transform(taken, lambda at: schedule_time(at / F.col("target"), F.col("slope"))))
            .withColumn("taken", F.size("positions") * F.col("size"))
            .select(*[c for c in docs.columns if c.lower() not in added], *added))


def training_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per pass that takes a document, sorted over all partitions by training time."""
    return (mixed.select(*columns, F.explode("positions").alias("__mix_position"))
            .repartitionByRange(F.col("__mix_position"), F.col("doc_id")).sortWithinPartitions("__mix_position", "doc_id").select(*columns))
