"""Scoring, counting, packing, mixing and URL rules over small rows made up here."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geocorpus.llm.batches import text_hash_bucket, tokenizer_file
from geocorpus.llm.exact_dedup import dedup_texts
from geocorpus.llm.jaccard_join import jaccard_groups
from geocorpus.llm.language_model import score_texts
from geocorpus.llm.line_dedup import dedup_lines
from geocorpus.llm.mixing import fill_targets, mix_sources, schedule_time, training_order
from geocorpus.llm.near_vectors import near_vectors
from geocorpus.llm.packing import pack_documents
from geocorpus.llm.quality import fit_quality, score_quality
from geocorpus.llm.token_counts import count_tokens
from geocorpus.llm.url_rules import judge_urls

ODD = [None, "", " \t\n", "<|endoftext|>a <|startoftext|>", "ΑΣ ΣΑΣ İI", "é ́x a b", "x\x1cy\x85z", "it's WE'LL 'S 12345 !!!???",
       "​foo‍👩‍👧", "q" * 9000, "<|endof text|>", "word " * 5000, "a\x00b"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_token_counts_equal_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    wanted = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}
    assert {tuple(r) for r in count_tokens(documents(spark, ODD), path).collect()} == wanted


def test_packed_ids_give_back_every_document(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(documents(spark, ODD * 3).repartition(2), path, capacity=1000, open_sequences=3, with_ids=True).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length and r.start == 1000 * r.piece
        pieces[r.doc_id][r.piece] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(ODD * 3):
        ids = np.frombuffer(b"".join(pieces[i][k] for k in range(len(pieces[i]))), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist() and sum(n for _, n in places) <= 1000
    assert len(sequences) <= sum(r.length for r in rows) / 1000 + 3


def test_quality_is_learnt_from_labels(spark):
    random = np.random.default_rng(4)
    good = [" ".join(random.choice(["river", "stone", "walks", "under", "the", "old", "bridge"], 80)) for _ in range(150)]
    bad = [" ".join(random.choice(["$$$", "WIN!!", "click", "###", "now***"], 80)) for _ in range(150)]
    docs = documents(spark, good + bad + [None, "", "x" * 100_000])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(5, 1), (7, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels.where("doc_id % 3 > 0"))).collect()}
    assert sum((scores[i] >= 0.5) == (i < 150) for i in range(0, 300, 3)) >= 98 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 303


def test_language_model_scores(spark):
    random = np.random.default_rng(5)
    tongues = [[f"{t}{k}" for k in range(40)] for t in ("en", "fr")]
    texts = [" ".join(random.choice(tongues[k % 2], 60)) for k in range(200)] + [None, "", "unseen Words", "en1\ten1 EN1"]
    rows = {r.doc_id: r for r in score_texts(documents(spark, texts).repartition(2), text_hash_bucket("doc_id", 7) != 2).collect()}
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = {i: (t or "").lower().split() + [" end"] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert sum(rows[i].score for i in held if i < 200) > sum(rows[i].base_score for i in held if i < 200)


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (1 + k % 9), f"s{k % 4}" if k % 4 else None) for k in range(2000)] + [(9000, None, "s1"), (9001, "", "s2")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "'x' Size", "0 target")
    mixed = mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken", "positions").collect()
    assert len(mixed) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size) and all(0 <= p <= 1 for p in r.positions)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 9 and targets[s] <= 2 * sizes[s] for s in sizes)
    assert training_order(mix_sources(docs), ["doc_id"]).count() == sum(len(r.positions) for r in mixed)


def test_targets_and_schedule(spark):
    assert fill_targets([10, 100, 100], [5, 2, 1], 315) == [20, pytest.approx(590 / 3), pytest.approx(295 / 3)]
    for slope in (-0.5, 0.0, 0.5):
        times = spark.range(11).select(schedule_time(F.col("id") / 10, F.lit(slope)).alias("t")).collect()
        assert [(1 - slope) * r.t + slope * r.t**2 for r in times] == pytest.approx([k / 10 for k in range(11)])


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")], "rule string, verdict string")
    cases = {"http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"), "https://net/": ("net", "/", "net/", "block"),
             "http://x.net?y=/en/": ("x.net", "", None, "allow"), "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
             "http://www.example.com/de/1": ("www.example.com", "/de/1", "example.com/de/", "block"), "http://example.com/den": ("example.com", "/den", None, "allow"),
             "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"), "no scheme net/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*cases, *cases])], "page_id bigint, url string").selectExpr("*", "1 rule", "2 Host")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases) and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in found)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string, n int")
    path = tokenizer_file("word_bpe_49k.json")
    results = [dedup_texts(docs), jaccard_groups(docs), dedup_lines(docs), mix_sources(docs), count_tokens(docs, path), pack_documents(docs, path),
               score_texts(docs, F.lit(True)), score_quality(docs, fit_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))),
               near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")),
               judge_urls(docs.withColumn("url", F.col("text")), spark.createDataFrame([], "rule string, verdict string"))]
    assert [r.count() for r in results] == [0] * len(results)
