"""The language model: vectors for rarer words, and scores where little or nothing is learnt."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geocorpus.llm import language_model as LM


def test_shares_of_a_class_add_up_in_every_context():
    random = np.random.default_rng(3)
    contexts = random.normal(size=(40, LM.RARE_WIDTH)).astype(np.float32)
    pairs = random.poisson(1.0, (40, 300))
    pairs[7, 11] += 60  # word 11 mostly follows context 7
    n, size = pairs.sum(axis=0), pairs.sum() + pairs.shape[1] + 1.0
    words, biases, log_sums = LM.fit_class(contexts, pairs.sum(axis=1).astype(np.float32), pairs.T @ contexts, n, size)
    lifts = np.exp(np.minimum(contexts @ words.T + biases, LM.MOST_LIFT) - log_sums[:, None])
    shares = (n + 1) / size
    assert lifts @ shares + (1 - shares.sum()) / np.exp(log_sums) == pytest.approx(np.ones(40), rel=1e-4)
    assert lifts[7, 11] == lifts[:, 11].max() and lifts[7, 11] > 2


def test_common_words_hold_the_most_frequent(spark, monkeypatch):
    monkeypatch.setattr(LM, "COMMON", 20)
    counts = spark.createDataFrame([(LM.END, 0, 1)] + [(k, k % 3, k // 2) for k in range(2, 60)], "word bigint, class int, n bigint")
    table = LM.common_words(counts)
    held = set(table.words.tolist()) - {LM.END}
    assert 10 < len(held) <= 20 and held == set(range(60 - len(held), 60))
    assert table.tokens == 1 + sum(k // 2 for k in range(2, 60)) and table.distinct == 59


def test_rarer_words_are_likelier_after_their_context(spark):
    """Made-up texts in which each name follows one of two titles; 4,100 other words are more frequent than any name."""
    names = [f"{'sir' if k % 2 else 'lady'} name{k % 40:02d}yx" for k in range(4000)]
    others = [" ".join(f"w{k}" for k in range(4100))] * 120
    odd = [(9001, None), (9002, ""), (9003, "lady name01yx"), (9004, "sir name01yx"), (9004, "sir name01yx"), (9005, "sir unheard"), (9006, "sir name01yx " * 3000)]
    docs = spark.createDataFrame([*enumerate(names + others), *odd], "doc_id bigint, text string")
    rows = LM.score_texts(docs, F.col("doc_id") < 9000).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(names) + len(others) + len(odd) and all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert scores[9004] > scores[9003] + 0.5 and scores[9004] > scores[9005]


def test_scores_stay_finite_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in LM.score_texts(docs, F.lit(False)).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for i, r in rows.items()} == {1: (4, 0, 0, 0.0), 2: (1, 0, 0, 0.0)}
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows.values())
