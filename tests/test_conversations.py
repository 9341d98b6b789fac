"""Conversations in reading order and weekly topics, against plain Python or texts whose topics are known."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from geocorpus.operators.conversations import reading_positions
from geocorpus.operators.topics import expected_log, infer_topics, weekly_topics
from geocorpus.plans import catalog


def walk(first: int, replies: dict[int, list[int]]) -> list[int]:
    """A thread's ids in reading order."""
    order, waiting = [], [first]
    while waiting:
        order.append(waiting.pop())
        waiting += sorted(replies[order[-1]], reverse=True)
    return order


@pytest.mark.parametrize("name", ["small", "odd"])
def test_conversations_are_whole_and_in_reading_order(spark, request, name):
    folder = request.getfixturevalue(name)
    cleaned, parent = defaultdict(set), {}
    for r in catalog.clean_text(spark, folder).select("id", "full_text").collect():
        cleaned[r.id].add(r.full_text or "")
    for r in spark.read.parquet(f"{folder}/tweet_texts.parquet").collect():
        known = [p for p in (parent.get(r.id), r.in_reply_to_status_id) if p is not None]
        parent[r.id] = min(known, default=None)
    replies = defaultdict(list)
    for i, p in parent.items():
        replies[p].append(i)
    selected = {r.tweet_id for r in catalog.filter_country_posts(spark, folder).join(
        catalog.dedup_keep_first(spark, folder).select("file_name", "seq"), ["file_name", "seq"], "left_semi").collect()}
    wanted = {}
    for first in (i for i, p in parent.items() if p not in parent):
        order = walk(first, replies)
        if selected & set(order):
            told = [i for i in order if cleaned[i] - {""}]
            wanted |= {i: (first, n, i in selected, min(cleaned[i] - {""})) for n, i in enumerate(told, 1)}
    rows = catalog.conversation_corpus(spark, folder).collect()
    assert len(rows) == len(wanted) > 0
    assert {r.id: (r.root_id, r.position, r.mentions_india, r.full_text) for r in rows} == wanted


def test_positions_in_deep_and_wide_threads(spark):
    random = np.random.default_rng(5)
    parent = {k: k - 1 for k in range(1, 150)} | {k: 0 for k in range(150, 400)} | {k: int(random.integers(0, k)) for k in range(400, 600)} | {0: None, 900: None}
    replies = defaultdict(list)
    for i, p in parent.items():
        replies[p].append(i)
    posts = spark.createDataFrame([(i, p, int(i % 7 > 0)) for i, p in parent.items()], "id bigint, parent bigint, n int")
    found = {r.id: r.position for r in reading_positions(posts, ids_per_slice=40).collect()}
    wanted = {}
    for first in (0, 900):
        counted = 0
        for i in walk(first, replies):
            counted += i % 7 > 0
            wanted[i] = counted
    assert found == wanted


def test_topics_follow_the_weeks(spark):
    random = np.random.default_rng(3)
    rows = []
    for week, day in enumerate(("2020-03-02", "2020-03-10", "2020-03-22")):
        for k in range(120):
            topic = 0 if k < (90, 60, 30)[week] else 1 + k % 3
            rows.append((f"geo_{day}", " ".join(["the", *(f"t{topic}x{w}" for w in random.integers(0, 15, 12))])))
    corpus = spark.createDataFrame([*rows, ("geo_2020-03-02", "the"), ("geo_2020-03-02", "once")], "file_name string, full_text string")
    found = weekly_topics(corpus, topics=4).collect()
    groups = {r.topic: {t.term.split("x")[0] for t in r.terms} for r in found}
    assert sorted(map(tuple, groups.values())) == [("t0",), ("t1",), ("t2",), ("t3",)]
    shares = {str(r.week_start): r.share for r in found if groups[r.topic] == {"t0"}}
    assert shares == {"2020-03-02": pytest.approx(0.75, abs=0.05), "2020-03-09": pytest.approx(0.5, abs=0.05), "2020-03-16": pytest.approx(0.25, abs=0.05)}
    assert weekly_topics(corpus.limit(0)).collect() == []


def test_topics_of_many_texts_are_inferred_at_once():
    random = np.random.default_rng(4)
    chances, prior = random.random((50, 6, 3)), np.array([0.2, 0.5, 0.3])
    counts = random.integers(0, 3, (50, 6)).astype(float)
    together = infer_topics(counts, chances, prior)
    for row, own, found in zip(counts, chances, together, strict=True):
        part = np.exp(expected_log(found))
        assert found == pytest.approx(prior + part * ((row / (own @ part)) @ own), abs=0.01)
        assert found.sum() == pytest.approx(prior.sum() + row.sum())
