"""The prefix tree of conversations gives every conversation back; all chat turns are made up here."""

from __future__ import annotations

import hashlib

import numpy as np

from geocorpus.llm.batches import stored
from geocorpus.llm.chat_tree import escaped, format_conversations, read_conversations, unescaped
from geocorpus.llm.queries import formatted_chats

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def made_up_chats() -> dict[int, list[tuple[str, str]]]:
    random = np.random.default_rng(8)
    chats = {0: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\/s><</s>>[\\\\INST]"), ("odd</s>", "é🙂 <")], 1: [("user", "")], 2: [("assistant", "x" * 60_000)]}
    for k in range(3, 120):
        chats[k] = [(("user", "assistant")[n % 2], f"{random.integers(0, 2)} said") for n in range(random.integers(1, 9))]
    return chats


def test_every_conversation_comes_back(spark):
    chats = made_up_chats()
    rows = [(k, n, role, text) for k, turns in chats.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 conv", "2 Place").repartition(5)
    tree = stored(format_conversations(turns), "chats")
    found = {r.conv_id: r for r in read_conversations(tree).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in found.items()} == chats
    assert {k: r.learnt for k, r in found.items()} == {k: [text for role, text in turns if role == "assistant"] for k, turns in chats.items()}

    branches = sorted((r for r in tree.collect() if r.text), key=lambda r: r.start)
    prefixes = {tuple(turns[:n + 1]) for turns in chats.values() for n in range(len(turns))}
    assert sum(r.text.count("[/INST]") for r in branches) == len(prefixes)  # shared turns are written once
    assert [r.start for r in branches] == np.cumsum([0] + [len(r.text) for r in branches])[:-1].tolist()
    for r in branches:
        assert r.position == sum(a.end - a.start for a in r.attends) and all(a.end <= r.start for a in r.attends)


def test_branches_follow_each_other_depth_first(spark):
    chats = {1: "abc", 2: "abd", 3: "ae", 4: "abcf", 5: "ab", 6: "g", 7: "abdh"}
    turns = spark.createDataFrame([(k, n, "user", c) for k, text in chats.items() for n, c in enumerate(text)], SCHEMA)
    rows = sorted((r for r in format_conversations(turns).collect() if r.text), key=lambda r: r.start)
    assert [r.conv_id for r in rows] == [1, 4, 2, 7, 3, 6]


def test_odd_turns_have_a_defined_result(spark):
    rows = [(1, None, "user", "b"), (1, 0, None, None), (1, 0, None, None), (None, 1, "user", "x"), (None, 0, "assistant", "y"), (2, 5, "assistant", None)]
    found = {r.conv_id: r for r in read_conversations(stored(format_conversations(spark.createDataFrame(rows, SCHEMA)), "chats")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "b"), ("", ""), ("", "")]
    assert [tuple(t) for t in found[None].turns] == [("assistant", "y"), ("user", "x")] and found[2].learnt == [""]
    empty = stored(format_conversations(spark.createDataFrame([], SCHEMA)), "chats")
    assert read_conversations(empty).count() == 0


def test_digests_of_a_conversation(spark):
    row = formatted_chats(spark.createDataFrame([(1, 0, "user", "hi</s>"), (1, 1, "assistant", "yes")], SCHEMA)).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, 3, hashlib.sha256(b"yes").hexdigest())
    assert row.turns_sha256 == hashlib.sha256(b"user\nhi</s>\nassistant\nyes\n").hexdigest()
    assert row.formatted_chars == len("[INST]user[/INST]hi<\\/s></s>[INST]assistant[/INST]yes</s>")


def test_escaping_is_reversible(spark):
    texts = ["</s>", "<\\/s>", "<\\\\/s>", "[INST][/INST]<s>", "plain < [ \\", "<<s>>"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escaped("text").alias("safe")).collect()
    assert all(unescaped(r.safe) == r.text and not any(mark in r.safe for mark in ("<s>", "</s>", "[INST]", "[/INST]")) for r in rows)
