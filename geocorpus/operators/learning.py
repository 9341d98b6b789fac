"""Learned helpers: a text classifier for country mentions and a place-name
lookup that fills missing country codes.

Both are trained and applied as Spark jobs: ``pyspark.ml`` fits the classifier
with distributed gradient steps over hashed term features (fixed-size
vectors, no vocabulary pass), and the place lookup is a grouped majority vote
followed by an equi-join.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocorpus.functions import locations as L
from geocorpus.functions.text import clean_text
from geocorpus.operators.corpus import keep_nonempty
from geocorpus.operators.dedup import dedup_keep_first

# Feature size: 2^18 hashed term buckets.
NUM_FEATURES = 1 << 18


def labelled_texts(posts: DataFrame, texts: DataFrame, country: str = "in") -> DataFrame:
    """Cleaned text of every deduplicated post with a text record, labelled 1.0 if
    the post mentions ``country`` and 0.0 otherwise."""
    d = dedup_keep_first(posts.select("file_name", "seq", "tweet_id", "tweet_locations"))
    d = d.where(F.col("tweet_id").isNotNull()).select(
        "file_name", "tweet_id", L.mentions_country(country).cast("double").alias("label"))
    t = texts.select(F.col("id").alias("__id"), keep_nonempty(clean_text("full_text"), "text"))
    return d.join(t, d["tweet_id"] == t["__id"], "inner").select("file_name", "tweet_id", "text", "label")


def text_pipeline(reg: float = 0.01, max_iter: int = 30) -> Pipeline:
    """Tokens at spaces, hashed term counts, IDF weights, logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=" ", minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ])


def split_by_hash(df: DataFrame, test_share: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A train / held-out split that is stable across runs and partitionings."""
    h = F.abs(F.xxhash64(F.lit(seed), "file_name", "tweet_id", "text")) % F.lit(10_000)
    test = h < F.lit(int(test_share * 10_000))
    return df.where(~test), df.where(test)


def fit_country_classifier(train: DataFrame) -> PipelineModel:
    return text_pipeline().fit(train)


def held_out_accuracy(model: PipelineModel, test: DataFrame) -> float:
    """Share of held-out rows whose predicted label equals the location flag."""
    scored = model.transform(test)
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def score_texts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Probability that each text mentions the country, and the 0/1 prediction."""
    scored = model.transform(texts)
    return scored.select("id", "text", vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("predicted"))


def text_country_classifier(posts: DataFrame, texts: DataFrame, country: str = "in") -> DataFrame:
    """Train on all posts' location flags, then score text records that match no post.

    Returns one row per orphan text record with non-empty cleaned text:
    ``id``, cleaned ``text``, ``probability`` of mentioning the country and
    ``predicted`` (0/1).
    """
    # Fitting reads the texts many times; they are cleaned and joined to their posts once.
    model = fit_country_classifier(labelled_texts(posts, texts, country).checkpoint())
    ids = posts.where(F.col("tweet_id").isNotNull()).select(F.col("tweet_id").alias("__pid"))
    orphans = texts.join(ids, texts["id"] == ids["__pid"], "left_anti").select("id", keep_nonempty(clean_text("full_text"), "text"))
    return score_texts(model, orphans)


def mentioned_elements(posts: DataFrame) -> DataFrame:
    """Every element of every mentioned-location list, with its position."""
    e = posts.select("file_name", "seq", F.posexplode("tweet_locations").alias("pos", "e")).where(F.col("e").isNotNull())
    return e.select("file_name", "seq", "pos", F.col("e.country_code").alias("country_code"),
                    F.col("e.state").alias("state"), F.col("e.city").alias("city"),
                    L.normalise_name(F.col("e.state")).alias("state_key"),
                    L.normalise_name(F.col("e.city")).alias("city_key"))


def _majority(known: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the most frequent code (ties to the smallest), its votes and its share."""
    votes = known.groupBy(*keys, "country_code").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys)
    ranked = votes.select(*keys, "country_code", "n", F.sum("n").over(w).alias("total"),
                          F.row_number().over(w.orderBy(F.col("n").desc(), F.col("country_code").asc())).alias("r"))
    return ranked.where(F.col("r") == 1).select(*keys, F.col("country_code").alias("code"),
                                                (F.col("n") / F.col("total")).alias("confidence"))


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def infer_missing_country(posts: DataFrame) -> DataFrame:
    """Fill missing country codes of mentioned locations from their place names.

    Learned from elements where a code and names co-occur: the majority code
    per (state, city) pair is used first, else the majority per state, else
    per city.  Names are compared normalised (trimmed, single-spaced,
    lower-case).  One row per element with a null code and some name:
    ``file_name``, ``seq``, ``pos``, ``state``, ``city``, ``inferred_code``
    (null if no name was ever seen with a code), ``basis`` and
    ``confidence`` (share of the votes the chosen code got).
    """
    elems = mentioned_elements(posts)
    known = elems.where(F.col("country_code").isNotNull())
    by_pair = _majority(known.where(~_blank("state_key") & ~_blank("city_key")), ["state_key", "city_key"])
    by_state = _majority(known.where(~_blank("state_key")), ["state_key"])
    by_city = _majority(known.where(~_blank("city_key")), ["city_key"])
    missing = elems.where(F.col("country_code").isNull() & (~_blank("state_key") | ~_blank("city_key")))
    j = (missing
         .join(by_pair.select("state_key", "city_key", F.col("code").alias("c1"), F.col("confidence").alias("p1")),
               ["state_key", "city_key"], "left")
         .join(by_state.select("state_key", F.col("code").alias("c2"), F.col("confidence").alias("p2")), "state_key", "left")
         .join(by_city.select("city_key", F.col("code").alias("c3"), F.col("confidence").alias("p3")), "city_key", "left"))
    return j.select(
        "file_name", "seq", "pos", "state", "city",
        F.coalesce("c1", "c2", "c3").alias("inferred_code"),
        F.when(F.col("c1").isNotNull(), F.lit("state_city")).when(F.col("c2").isNotNull(), F.lit("state"))
        .when(F.col("c3").isNotNull(), F.lit("city")).alias("basis"),
        F.coalesce("p1", "p2", "p3").alias("confidence"))
