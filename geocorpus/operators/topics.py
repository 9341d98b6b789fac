"""What the corpus talks about: topics as weighted groups of terms, followed week by week.

Topics are learnt by online latent Dirichlet allocation.  Tasks infer the topics of many texts at once with numpy and
send one row of sums for each term; the driver holds the weights of all terms and updates them after each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS_KNOWN = 1 << 16  # the model on the driver holds a weight for each of these terms and topic
LEAST_ROWS = 5
MOST_SHARE = 0.3
TERMS_SHOWN = 10
STEP_SHARE = 0.2
SETTLED = 1e-3  # a text's topics are found once they change by less on average
MOST_ROUNDS = 1000
TEXTS_AT_ONCE = 1024  # few enough for their weights to stay in a processor's cache


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log gamma function, for positive ``x``."""
    y = x * (x + 5)  # six steps up, in pairs: x(x+5), (x+1)(x+4) and (x+2)(x+3) differ by constants
    below = (2 * x + 5) * (1 / y + 1 / (y + 4) + 1 / (y + 6))
    r = 1 / (x + 6)
    s = r * r
    return np.log(x + 6) - r / 2 - s * (1 / 12 - s * (1 / 120 - s / 252)) - below


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ``digamma``, for positive ``x``."""
    below = np.zeros_like(x)
    for _ in range(6):
        below += 1 / (x * x)
        x = x + 1
    s = 1 / (x * x)
    return 1 / x + s / 2 + s / x * (1 / 6 - s * (1 / 30 - s / 42)) + below


def expected_log(x: np.ndarray) -> np.ndarray:
    """Expected logarithms of shares that follow Dirichlet distributions, one for each row of ``x``."""
    values = digamma(np.concatenate([x, x.sum(axis=-1, keepdims=True)], axis=-1))
    return values[..., :-1] - values[..., -1:]


def infer_topics(counts: np.ndarray, chances: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How much of each topic texts hold: one row for each text.

    ``counts`` has a row for each text and ``chances``, for each of its terms, the topics' weights.
    """
    found = np.ones((len(counts), len(prior)))
    open_rows = np.arange(len(counts))
    now = found
    for _ in range(MOST_ROUNDS):
        part = np.exp(expected_log(now))
        fit = counts / (np.einsum("nlk,nk->nl", chances, part) + 1e-100)
        new = prior + part * np.einsum("nl,nlk->nk", fit, chances)
        moving = np.abs(new - now).mean(axis=1) > SETTLED
        now = new
        left = np.count_nonzero(moving)
        if left <= len(now) // 2:
            found[open_rows] = now
            if not left:
                return found
            open_rows, now, counts, chances = open_rows[moving], now[moving], counts[moving], chances[moving]
    found[open_rows] = now
    return found


def by_length(features: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts with about equally many distinct terms together: their row numbers, terms and term counts, filled up with zeros."""
    terms, counts = features.field("indices"), features.field("values")
    starts = terms.offsets.to_numpy().astype(np.int64)
    all_terms, all_counts = terms.values.to_numpy(), counts.values.to_numpy()
    lengths = np.diff(starts)
    width = 8
    while (lengths > width // 2).any() or width == 8:
        rows = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 8 else 0)))
        for first in range(0, len(rows), TEXTS_AT_ONCE):
            some = rows[first:first + TEXTS_AT_ONCE]
            there = np.arange(width) < lengths[some, None]
            places = np.where(there, starts[some, None] + np.arange(width), starts[some, None])
            yield some, all_terms[places], np.where(there, all_counts[places], 0)
        width *= 2


def step_sums(counted: DataFrame, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """One row for each term: how much of it each topic accounts for in the texts.

    Two rows follow: the sums of the texts' expected log shares and, in its first place, the number of texts.
    """
    chances = np.exp(expected_log(weights.T).T)
    size, topics = weights.shape

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 2, topics))
        for batch in batches:
            for rows, terms, counts in by_length(batch.column("features")):
                own = chances[terms]
                logs = expected_log(infer_topics(counts, own, prior))
                part = np.exp(logs)
                fit = counts / (np.einsum("nlk,nk->nl", own, part) + 1e-100)
                share = (fit[:, :, None] * part[:, None, :]).reshape(-1, topics)
                for topic in range(topics):
                    sums[:size, topic] += np.bincount(terms.ravel(), share[:, topic], size)
                sums[size] += logs.sum(axis=0)
                sums[size + 1, 0] += len(rows)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([pa.array(used, pa.int32()), *(pa.array(sums[used, topic]) for topic in range(topics))],
                              names=["term", *(f"t{topic}" for topic in range(topics))])

    names = [f"t{topic}" for topic in range(topics)]
    # Each task sends a row for each term, so there are no more tasks than can run at once.
    few = counted.select("features").coalesce(counted.sparkSession.sparkContext.defaultParallelism)
    parts = few.mapInArrow(infer, ", ".join(["term int", *(f"{name} double" for name in names)]))
    table = parts.groupBy("term").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    sums = np.zeros((size + 2, topics))
    sums[table["term"].to_numpy()] = np.stack([table[name].to_numpy() for name in names], axis=1)
    sums[:size] *= chances
    return sums


def learn_topics(counted: DataFrame, terms: int, topics: int, steps: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all terms in each topic, and how common each topic is in a text before it is read."""
    weights = np.random.default_rng(seed).gamma(100, 0.01, (terms, topics))
    prior = np.full(topics, 1 / topics)
    for step in range(1, steps + 1):
        sums = step_sums(counted.sample(STEP_SHARE, seed + step), weights, prior)
        texts = sums[terms + 1, 0]
        if not texts:
            continue
        pace = (1 + step) ** -0.51
        weights = (1 - pace) * weights + pace * (sums[:terms] / STEP_SHARE + 1 / topics)
        # A Newton step towards the prior that suits these texts best.
        slope = texts * (sums[terms] / texts - expected_log(prior))
        bend, shared = -texts * trigamma(prior), texts * trigamma(prior.sum())
        move = -(slope - (slope / bend).sum() / (1 / shared + (1 / bend).sum())) / bend
        if (prior + pace * move > 0).all():
            prior = prior + pace * move
    return weights, prior


def weekly_parts(counted: DataFrame, weights: np.ndarray, prior: np.ndarray) -> DataFrame:
    """Per week and topic ``number``: the sum of the topic's shares of all texts."""
    chances, topics = np.exp(expected_log(weights.T).T), weights.shape[1]
    names = [f"t{topic}" for topic in range(topics)]

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, terms, counts in by_length(batch.column("features")):
                found = infer_topics(counts, chances[terms], prior)
                found /= found.sum(axis=1, keepdims=True)
                yield pa.record_batch([batch.column("week_start").take(pa.array(rows)), *(pa.array(part) for part in found.T.copy())], names=["week_start", *names])

    shares = counted.mapInArrow(infer, ", ".join(["week_start date", *(f"{name} double" for name in names)]))
    weekly = shares.groupBy("week_start").agg(*(F.sum(name).alias(name) for name in names))
    return weekly.select("week_start", F.posexplode(F.array(*names)).alias("number", "part"))


def weekly_topics(corpus: DataFrame, topics: int = 10, steps: int = 40, seed: int = 1) -> DataFrame:
    """Per week and topic: the topic's ``share`` of the week's texts and its heaviest ``terms`` with their weights.

    Topics are learnt by latent Dirichlet allocation in ``steps`` steps, each on a random fifth of the texts, so that a
    text takes part about eight times; shares come from all texts.  Common English function words,
    terms of fewer than five texts and terms of more than three in ten texts tell no topics apart and are left out.
    Texts without any other term belong to no topic and don't count.  Weeks run from Monday, by the date in the
    batch name.  Topics are numbered from 1, the largest in the whole corpus first.
    """
    schema = "week_start date, topic int, share double, terms array<struct<term: string, weight: double>>"
    week = F.to_date(F.date_trunc("week", F.to_date(F.right("file_name", F.lit(10)))))
    words = corpus.select(week.alias("week_start"), F.split("full_text", " ").alias("words"))
    words = StopWordsRemover(inputCol="words", outputCol="terms").transform(words).select("week_start", "terms").checkpoint()
    common = words.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count().where(F.col("count") >= LEAST_ROWS)
    if common.where(F.col("count") <= MOST_SHARE * words.count()).isEmpty():
        return corpus.sparkSession.createDataFrame([], schema)
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=TERMS_KNOWN, minDF=LEAST_ROWS, maxDF=MOST_SHARE).fit(words)
    # Inference costs far more than reading, so texts are dealt evenly over the tasks, however few files they came from.
    tasks = max(corpus.sparkSession.sparkContext.defaultParallelism, words.rdd.getNumPartitions())
    counted = counter.transform(words).select("week_start", "features").repartition(tasks).checkpoint()
    weights, prior = learn_topics(counted, len(counter.vocabulary), topics, steps, seed)
    weekly = weekly_parts(counted, weights, prior).checkpoint()
    totals = weekly.groupBy("week_start").agg(F.sum("part").alias("total")).where("total > 0")
    sizes = {r.number: r.part for r in weekly.groupBy("number").agg(F.sum("part").alias("part")).collect()}
    described = []
    for number, column in enumerate((weights / weights.sum(axis=0)).T):
        heaviest = np.argsort(-column, kind="stable")[:TERMS_SHOWN]
        described.append((number, [(counter.vocabulary[t], float(column[t])) for t in heaviest]))
    described.sort(key=lambda topic: (-sizes[topic[0]], topic[0]))
    names = corpus.sparkSession.createDataFrame([(number, rank, terms) for rank, (number, terms) in enumerate(described, 1)],
                                                "number int, topic int, terms array<struct<term: string, weight: double>>")
    return (weekly.join(F.broadcast(names), "number").join(totals, "week_start")
            .select("week_start", "topic", (F.col("part") / F.col("total")).alias("share"), "terms"))
