"""Bursts of corpus terms: the days on which a term was used far more than usual.

Every term has two states, calm and burst; a burst day expects twice the term's
usual share of corpus rows.  The likeliest sequence of states, with a price on
every start of a burst, is found by dynamic programming over the days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _advantages(gains: Column, price: float) -> Column:
    """For each day, how much better the best labelling is that ends in a burst than the best that ends calm."""
    def step(before: Column, gain: Column) -> Column:
        last = F.when(F.size(before) > 0, F.greatest(F.least(F.element_at(before, -1), F.lit(0.0)), F.lit(-price))).otherwise(-price)
        return F.concat(before, F.array(last + gain))

    return F.aggregate(gains, F.array().cast("array<double>"), step)


def _burst_days(advantages: Column, price: float) -> Column:
    """One flag per day, found from the last day back: a burst that goes on saves the price of another start."""
    def step(later: Column, advantage: Column) -> Column:
        goes_on = F.coalesce(F.try_element_at(later, F.lit(1)), F.lit(False))
        return F.concat(F.array(advantage > F.when(goes_on, -price).otherwise(0.0)), later)

    return F.aggregate(F.reverse(advantages), F.array().cast("array<boolean>"), step)


def term_bursts(corpus: DataFrame) -> DataFrame:
    """One row per term and unbroken run of burst days, with the run's first and last date, days and weight.

    Days are the batches with corpus rows; their totals, one value per calendar day, are handled on the
    driver.  A term in so few rows that even all of them on one day can't pay for the start of a burst
    is left out before its days are put together, which spares most of the vocabulary.
    """
    # A null term stands for the row itself, so one aggregate gives the terms' counts and the days' totals.
    terms = F.array_append(F.array_distinct(F.split("full_text", " ")), F.lit(None).cast("string"))
    counts = (corpus.select(F.to_date(F.right("file_name", F.lit(10))).alias("day"), F.explode(terms).alias("term"))
              .groupBy("term", "day").agg(F.count(F.lit(1)).alias("r")).checkpoint())
    totals = sorted((r.day, r.r) for r in counts.where("term IS NULL").collect())
    price, rows = math.log(max(len(totals), 1)), sum(n for _, n in totals)
    days = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(n).alias("n")) for day, n in totals]) if totals else F.array().cast("array<struct<day:date,n:bigint>>")

    usual = F.col("total") / F.lit(float(max(rows, 1)))
    used = (counts.where("term IS NOT NULL").groupBy("term").agg(F.sum("r").alias("total"), F.map_from_entries(F.collect_list(F.struct("day", "r"))).alias("by_day"))
            .where((F.col("total") * math.log(2) > price) & (2 * usual < 1)))
    without = F.ln((1 - 2 * usual) / (1 - usual))

    def gain(day: Column) -> Column:
        r = F.coalesce(F.try_element_at(F.col("by_day"), day["day"]), F.lit(0))
        return r * math.log(2) + (day["n"] - r) * F.col("without")

    scored = used.withColumn("without", without).select("term", F.transform(days, gain).alias("gains"))
    flagged = scored.withColumn("advantages", _advantages(F.col("gains"), price)).where(F.array_max("advantages") > 0)
    flagged = flagged.select("term", "gains", _burst_days(F.col("advantages"), price).alias("bursts"))
    numbered = flagged.select("term", F.posexplode(F.arrays_zip(days.alias("days"), "gains", "bursts")).alias("place", "at"))
    return _runs(numbered.where("at.bursts").select("term", "place", F.col("at.days.day").alias("day"), F.col("at.gains").alias("gain")))


def _runs(burst_days: DataFrame) -> DataFrame:
    """Join neighbouring burst days of a term."""
    run = F.col("place") - F.row_number().over(Window.partitionBy("term").orderBy("place"))
    return burst_days.withColumn("run", run).groupBy("term", "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("gain").alias("weight")).drop("run")
