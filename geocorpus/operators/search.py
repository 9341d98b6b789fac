"""Full-text search over the corpus: a stored inverted index and ranked retrieval (BM25).

The index has three tables: ``documents``, ``postings`` (a row per word and
document, with what the word adds to the document's score) and ``words`` (each
word's largest and tenth largest addition).  The last one allows a search to
skip the long posting lists of common words without changing its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocorpus.functions.text import HASHTAG_PATTERN

TOP = 10
SATURATION, LENGTH_SHARE = 1.2, 0.75  # BM25's k1 and b
WORD_BREAK = r"_+|(?<=\p{Ll})(?=\p{Lu})|(?<=\p{Nd})(?=\P{Nd})|(?<=\P{Nd})(?=\p{Nd})"
ROUNDING = 1e-5  # more than rounding to six decimals can move a score


def build_index(corpus: DataFrame, path: str) -> None:
    """Write the index of the distinct pairs of ``tweet_id`` and ``full_text`` to a new folder."""
    spark = corpus.sparkSession
    corpus.select("tweet_id", "full_text").distinct().withColumn("doc", F.monotonically_increasing_id()).write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents").withColumn("words", F.split("full_text", " "))
    total, mean = documents.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    uses = (documents.select("doc", "tweet_id", F.size("words").alias("length"), F.explode("words").alias("word"))
            .groupBy("word", "doc", "tweet_id", "length").agg(F.count(F.lit(1)).alias("f")))
    rarity = F.ln(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (mean or 1.0))
    known = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    uses.join(known, "word").select("word", "doc", "tweet_id", (rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + length)).alias("weight")).write.parquet(f"{path}/postings")
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("weight")))
    best = spark.read.parquet(f"{path}/postings").select("word", "weight", place.alias("place")).where(F.col("place") <= TOP)
    best.groupBy("word").agg(F.max("weight").alias("most"), F.coalesce(F.max(F.when(F.col("place") == TOP, F.col("weight"))), F.lit(0.0)).alias("tenth")).write.parquet(f"{path}/words")


def hashtag_search(tag: Column) -> Column:
    """The words that a hashtag is made of, lower-cased: ``#WashYourHands`` gives ``wash your hands``."""
    pieces = F.split(F.regexp_replace(tag, "^#", ""), WORD_BREAK)
    return F.lower(F.array_join(F.filter(pieces, lambda piece: piece != ""), " "))


def hashtag_searches(joined: DataFrame) -> DataFrame:
    """The distinct searches that the hashtags of raw texts stand for."""
    tags = joined.select(F.explode(F.array_distinct(F.regexp_extract_all("full_text", F.lit(f"({HASHTAG_PATTERN})"), 1))).alias("tag"))
    return tags.select(hashtag_search(F.col("tag")).alias("search")).where("search != ''").distinct()


def search_index(spark: SparkSession, path: str, searches: DataFrame) -> DataFrame:
    """The ten best documents for every search, from the stored index alone.

    Ten documents reach the tenth largest addition of any of a search's words.  Its most common words, as long as
    their largest additions together stay below that, can't bring a document among the best on their own;
    only the other words' posting lists are read for candidates.  Candidates are then scored by all words.
    """
    postings = spark.read.parquet(f"{path}/postings")
    terms = searches.select("search", F.explode(F.array_distinct(F.split("search", " "))).alias("word")).join(spark.read.parquet(f"{path}/words"), "word")
    rising = Window.partitionBy("search").orderBy("most", "word")
    reach = F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sought = terms.withColumns({"reach": reach, "bar": F.max("tenth").over(Window.partitionBy("search"))}).checkpoint()
    candidates = sought.where(F.col("reach") >= F.col("bar") - ROUNDING).join(postings, "word").select("search", "doc").distinct()
    score = F.round(F.sum("weight"), 6)
    scored = candidates.join(sought.select("search", "word"), "search").join(postings, ["word", "doc"]).groupBy("search", "doc", "tweet_id").agg(score.alias("score"))
    # Texts are only fetched for the best; those of one post can tie, so they are ranked once more with their texts.
    order = [F.desc("score"), F.col("tweet_id")]
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("search").orderBy(*order))).where(F.col("rank") <= TOP).drop("tweet_id")
    found = best.join(spark.read.parquet(f"{path}/documents"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(*order, "full_text")))
    return ranked.where(F.col("rank") <= TOP).select("search", "rank", "tweet_id", "full_text", "score")
