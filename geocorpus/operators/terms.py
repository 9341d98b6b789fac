"""Term and hashtag counts over the corpus and the raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocorpus.functions.text import HASHTAG_PATTERN
from geocorpus.operators.profiles import rank_top


def corpus_term_rows(corpus: DataFrame) -> DataFrame:
    """Terms of each corpus row as ``file_name``, ``term``, ``n`` and ``r``.

    Every occurrence gives a row with ``n`` 1, every distinct term of a text one more
    with ``r`` 1, so that plain sums count occurrences and texts in time
    proportional to the text.  Terms are the pieces of the cleaned text split at single spaces
    (cleaned text has no double or edge spaces, so no piece is empty).
    """
    terms = F.split(F.col("full_text"), " ")

    def counted(items: F.Column, n: int) -> F.Column:
        return F.transform(items, lambda t: F.struct(t.alias("term"), F.lit(n).alias("n"), F.lit(1 - n).alias("r")))

    return corpus.select("file_name", F.inline(F.concat(counted(terms, 1), counted(F.array_distinct(terms), 0))))


def corpus_term_counts(corpus: DataFrame) -> DataFrame:
    """Per term: occurrences over the whole corpus and corpus rows containing it.

    A map-side partial aggregate per term, so a very common term costs no
    more shuffle than a rare one.
    """
    return corpus_term_rows(corpus).groupBy("term").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.sum("r").cast("bigint").alias("rows"))


def daily_top_terms(corpus: DataFrame, k: int = 10) -> DataFrame:
    """Per batch, the ``k`` most frequent terms (ties by term, code-point order).

    ``row_number() <= k`` lets Spark keep only each task's local top ``k`` per
    batch before the shuffle to the ranking window, so a huge batch sends
    ``k`` rows per task, not its whole vocabulary.
    """
    counts = corpus_term_rows(corpus).groupBy("file_name", "term").agg(F.sum("n").cast("bigint").alias("occurrences"))
    w = Window.partitionBy("file_name").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    ranked = counts.select("file_name", F.row_number().over(w).alias("rank"), "term", "occurrences")
    return ranked.where(F.col("rank") <= k)


def weekly_rising_terms(corpus: DataFrame, k: int = 20) -> DataFrame:
    """Per week, the ``k`` terms whose share of corpus rows rose most against the calendar week before.

    Weeks run from Monday, by the date in the batch name.  A week whose
    predecessor has no corpus rows is left out.  Within a week, rises differ only by their common
    denominator, so terms are ranked by whole numbers, ties by term.
    """
    week = F.to_date(F.date_trunc("week", F.to_date(F.right("file_name", F.lit(10)))))
    dated = corpus.withColumn("file_name", week)
    totals = dated.groupBy(F.col("file_name").alias("week_start")).agg(F.count(F.lit(1)).alias("total"))
    before = totals.select(F.date_add("week_start", 7).alias("week_start"), F.col("total").alias("total_before"))
    weeks = totals.join(before, "week_start")
    terms = corpus_term_rows(dated).groupBy(F.col("file_name").alias("week_start"), "term").agg(F.sum("r").alias("n"))
    earlier = terms.select(F.date_add("week_start", 7).alias("week_start"), "term", F.col("n").alias("n_before"))
    rise = F.col("n") * F.col("total_before") - F.col("n_before") * F.col("total")
    rising = (terms.join(earlier, ["week_start", "term"], "left").fillna(0, "n_before").join(weeks, "week_start")
              .withColumn("rise", rise).where("rise > 0"))
    order = Window.partitionBy("week_start").orderBy(F.desc("rise"), "term")
    return (rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("week_start", "rank", "term", (F.col("n") / F.col("total")).alias("share"),
                    (F.col("n_before") / F.col("total_before")).alias("previous_share"),
                    (F.col("rise") / (F.col("total") * F.col("total_before"))).alias("rise")))


def top_hashtags(joined: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hashtags used most in raw text of the joined rows, lower-cased."""
    tags = joined.select(F.explode(F.regexp_extract_all(F.col("full_text"), F.lit(f"({HASHTAG_PATTERN})"), 1)).alias("t"))
    counts = tags.groupBy(F.lower(F.col("t")).alias("tag")).agg(F.count(F.lit(1)).alias("occurrences"))
    return rank_top(counts, k, [F.col("occurrences").desc(), F.col("tag").asc()]).select("rank", "tag", "occurrences")
