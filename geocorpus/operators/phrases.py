"""Set phrases of the corpus: words that follow each other far more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_COUNT = 5
LEAST_STRENGTH = 10.83  # chi-squared with one degree of freedom, 0.1 % level


def likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How strongly a pair's count departs from chance, from its own and its words' counts (Dunning's G)."""
    def part(seen: Column, rows: Column, columns: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen * total / (rows * columns))).otherwise(0.0)

    return 2 * (part(both, first, second) + part(first - both, first, total - second)
                + part(second - both, total - first, second) + part(total - first - second + both, total - first, total - second))


def bound_pairs(pairs: DataFrame) -> DataFrame:
    """Of word pairs (``a``, ``b``, ``k`` times in this order) those that are bound, with their ``strength``.

    Rare pairs are dropped before the joins with their words' counts.  The number of all pairs is one value.
    """
    total = pairs.agg(F.sum("k")).first()[0] or 0
    first = pairs.groupBy("a").agg(F.sum("k").cast("double").alias("r"))
    second = pairs.groupBy("b").agg(F.sum("k").cast("double").alias("c"))
    all_pairs = F.lit(float(total))
    counted = pairs.where(F.col("k") >= LEAST_COUNT).join(first, "a").join(second, "b")
    return (counted.where(F.col("k") > F.col("r") * F.col("c") / all_pairs)
            .select("a", "b", likelihood_ratio(F.col("k").cast("double"), F.col("r"), F.col("c"), all_pairs).alias("strength"))
            .where(F.col("strength") >= LEAST_STRENGTH))


def corpus_phrases(corpus: DataFrame) -> DataFrame:
    """Longest runs of bound words in the corpus that occur at least five times.

    Equal texts are taken once with the number of their rows, which keeps mass-posted texts cheap.  Each
    place in a text looks up whether its pair is bound; a text's bound places then fall into runs.
    """
    words = F.split("full_text", " ")
    neighbours = F.arrays_zip(F.slice(words, F.lit(1), F.size(words) - 1).alias("a"), F.slice(words, F.lit(2), F.size(words) - 1).alias("b"))
    texts = (corpus.groupBy("full_text").agg(F.count(F.lit(1)).alias("copies"))
             .select(F.monotonically_increasing_id().alias("text"), "copies", neighbours.alias("pairs")).checkpoint())
    places = texts.select("text", "copies", F.posexplode("pairs").alias("place", "pair")).select("text", "copies", "place", "pair.a", "pair.b")
    pairs = places.groupBy("a", "b").agg(F.sum("copies").alias("k")).checkpoint()
    run = F.col("place") - F.row_number().over(Window.partitionBy("text").orderBy("place"))
    runs = places.join(bound_pairs(pairs), ["a", "b"]).withColumn("run", run).groupBy("text", "copies", "run").agg(
        F.array_sort(F.collect_list(F.struct("place", "a", "b"))).alias("pairs"), F.min("strength").alias("strength"))
    phrase = F.concat_ws(" ", F.col("pairs")[0]["a"], F.col("pairs.b"))
    in_text = runs.groupBy("text", "copies", phrase.alias("phrase"), (F.size("pairs") + 1).alias("terms")).agg(
        F.count(F.lit(1)).alias("times"), F.min("strength").alias("strength"))
    return in_text.groupBy("phrase", "terms").agg(
        F.sum(F.col("times") * F.col("copies")).alias("occurrences"), F.sum("copies").alias("rows"),
        F.min("strength").alias("strength")).where(F.col("occurrences") >= LEAST_COUNT)
