"""Deduplication operators against plain versions over small rows made up here."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from geocorpus.llm import jaccard_join
from geocorpus.llm import near_vectors as vectors_module
from geocorpus.llm.components import connected_components
from geocorpus.llm.exact_dedup import dedup_texts, rice_decode, rice_encode
from geocorpus.llm.hot_keys import likely_in
from geocorpus.llm.jaccard_join import from_short_names, jaccard_groups, meetings, short_names
from geocorpus.llm.line_dedup import dedup_lines
from geocorpus.llm.near_vectors import near_vectors

SPACE = re.compile("[\x20\x09-\x0d]+")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words with edited, spaced-out and exact copies, and odd texts."""
    random = np.random.default_rng(1)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts: list[str | None] = []
    for _ in range(40):
        words = list(random.choice(vocabulary, random.integers(3, 300)))
        texts.append(" ".join(words))
        for share in (0.01, 0.03, 0.05, 0.08):
            edited = [random.choice(vocabulary) if random.random() < share else w for w in words]
            texts.append("\n".join(edited).upper())
        texts.append("  ".join(words) + "\t")
    texts += [None, "", " \n", "one", "One", "one two three four", "é x", "same " * 50, "same " * 60, "x" * 50_000, " ".join(vocabulary * 3)]
    return list(enumerate(texts, 100))


def grouped(pairs, ids) -> dict:
    """Smallest id reachable over the pairs, by repeated passes."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_exact_copies_match_a_plain_grouping(spark):
    rows = made_up_texts()
    groups = defaultdict(list)
    for i, text in rows:
        digest = hashlib.sha256(SPACE.sub("", text or "").encode()).hexdigest()
        groups[digest].append((-len(text or ""), i))
    wanted = {(i, min(g)[1], len(g), i == min(g)[1], d) for d, g in groups.items() for _, i in g}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 digest", "2 owner").repartition(5)
    assert {tuple(r) for r in dedup_texts(docs).collect()} == wanted


def test_repeated_rows_are_counted_and_marked_alike(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, " a"), (None, "b")], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in dedup_texts(docs).collect())
    assert found == [(0, None, 1, True), (1, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]


@pytest.mark.parametrize("values", [[], [0], [0, 1, 2, 2**40 - 1], sorted(set(np.random.default_rng(2).integers(0, 2**40, 999).tolist()))])
def test_fingerprint_code_round_trip(values):
    assert rice_decode(rice_encode(np.array(values, np.int64))).tolist() == values


def test_jaccard_groups_match_all_pairs(spark):
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        words = SPACE.sub(" ", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")).split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) > 50
    group = grouped(links, sets)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 key", "2 size").repartition(3)
    found = jaccard_groups(docs).collect()
    assert {tuple(r)[:3] for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert {r.doc_id for r in found if r.kept} == set(group.values()) and len(found) == len(sets)


def test_ids_that_repeat_are_linked_by_each_text(spark):
    texts = {name: " ".join(f"{name}{k}" for k in range(60)) for name in "abc"}
    rows = [(1, texts["a"]), (1, texts["b"]), (2, texts["a"] + " x"), (3, texts["b"] + " x"), (7, texts["c"]), (7, texts["c"]), (7, texts["a"]), (None, texts["c"]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in jaccard_groups(docs).collect())
    assert found == [(0, 0, True), (0, 7, False), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False), (7, 1, False), (7, 7, True), (7, 7, True)]


def made_up_pages() -> list[tuple]:
    """Pages of shared and own lines, copies of whole pages, odd and very long texts."""
    random = np.random.default_rng(11)
    shared = [f"shared line {k}" for k in range(30)]
    rows = []
    for k in range(300):
        lines = [f"own {k} {n}" if random.random() < 0.6 else shared[int(random.integers(0, 30) * random.random())] + " " * int(random.integers(0, 2)) for n in range(random.integers(1, 12))]
        rows.append((k, "\n".join(lines), f"s{random.integers(0, 9)}"))
    rows += [(None, rows[5][1], "s1"), (None, rows[6][1], None), rows[7], rows[7], (8, "shared line 0\nother", "s2"), (400, None, "s1"), (401, "", None), (402, "\n \n", "s3")]
    return rows + [(403, "\n".join(["shared line 0", "x"] * 20_000), "s1"), (404, "shared line 0", "s1")]


def test_lines_on_many_sites_go_from_every_page(spark):
    rows = made_up_pages()
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" \t")].add(site)
    spread = {line for line, found in sites.items() if len(found) >= 5 and line}
    wanted = Counter()
    for i, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        kept = [line for line in lines if line.strip(" \t") not in spread]
        wanted[i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 line", "2 N_Lines", "3 page").repartition(4)
    found = dedup_lines(docs)
    assert len(spread) > 5 and found.columns == ["doc_id", "text", "source", "line", "page", "n_lines", "n_removed"]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_removed) for r in found.collect()) == wanted


def test_copied_pages_keep_lines_that_only_they_have(spark):
    page = "\n".join(f"A line of the copied page, number {n}." for n in range(8))
    rows = [(k, page.replace("number 3", f"number {k}") + "\nShare this page", f"s{k}") for k in range(20, 28)]
    rows += [(k, f"Share this page\nA long line of its own that makes up most of page {k}.", f"s{k}") for k in range(6)]
    rows += [(k, f"Page {k}.\n{page.splitlines()[0]}\n" + f"Much text that only page {k} has. " * 9, f"s{k}") for k in range(10, 16)]
    found = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), keep_copied_pages=True).collect()}
    assert all(found[k].text == f"A long line of its own that makes up most of page {k}." for k in range(6))
    assert all(found[k].n_removed == 2 and found[k].text.count("\n") == 6 for k in range(20, 28))  # all but the line that other pages quote


@pytest.mark.parametrize("shard_vectors", [30, 10_000])
def test_near_vectors_match_all_pairs(spark, shard_vectors):
    random = np.random.default_rng(3)
    centres = random.normal(size=(20, 16))
    vectors = [(centres[k % 20] + random.normal(size=16) * 0.12).tolist() for k in range(200)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(300, vectors[0], 0), (301, vectors[0], None), (302, None, 0), (303, [0.0] * 16, 0),
                                                             (304, [float("nan")] * 16, 0), (305, [1.0, None] * 8, 0), (306, [], 0), (307, [1.0, 2.0], 0)]
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and i not in (302, 303, 304, 305, 306, 307)}
    links = [(a, b) for a, b in combinations(good, 2) if good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.93]
    group = grouped(links, [r[0] for r in rows])
    wanted = {(i, sum(i in link for link in links), group[i], group[i] == i) for i, _, _ in rows}
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"), shard_vectors=shard_vectors)
    assert len(links) > 100 and {tuple(r) for r in found.collect()} == wanted


def test_a_shard_whose_widest_beam_misses_links_is_scanned(monkeypatch):
    class Misses(vectors_module.SmallWorld):
        """Finds nothing but the nearest vector."""

        def search(self, queries, beam):
            found, scores = super().search(queries, beam)
            scores[:, 1:] = -1
            return found, scores

    monkeypatch.setattr(vectors_module, "SmallWorld", Misses)
    vectors = np.random.default_rng(6).normal(size=(300, 8)) * 0.1 + 1
    shard = vectors_module.Shard(np.arange(300), np.ones(300, np.int64), vectors, 0.93)
    assert [len(x) for x in shard.links(shard.vectors)] == [len(x) for x in shard.scan(shard.vectors)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 130)}}


def test_rows_without_a_wanted_key_stay_behind(spark):
    rows = spark.range(-3000, 3000).selectExpr("xxhash64(id) row", "id")
    wanted = rows.where("id % 50 = 0")
    found = {r.id for r in likely_in(rows, wanted, "row").collect()}
    assert {k for k in range(-3000, 3000) if k % 50 == 0} <= found and len(found) < 130


def test_regions_with_the_same_documents_count_once():
    region, name = np.array([5, 5, 9, 9, 7, 3, 3, 3]), np.array([1, 2, 2, 1, 1, 4, 4, 2])
    together, met = meetings(region, name)
    groups = defaultdict(set)
    for r, n in zip(together.tolist(), met.tolist(), strict=True):
        groups[r].add(n)
    assert sorted(map(sorted, groups.values())) == [[1, 2], [2, 4]]
    keys = np.array([1, (1 << 63) - 1, 1 << 40])
    assert from_short_names(short_names(keys)).tolist() == [k % (1 << 48) for k in keys.tolist()]


def test_large_texts_reach_python_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_join_in_regions", lambda docs, *_: docs.select("text").mapInArrow(
        lambda batches: (pa.record_batch([pa.array([batch.nbytes])], names=["size"]) for batch in batches), "size bigint").collect())
    docs = spark.range(0, 30, 1, 1).selectExpr("id AS doc_id", "repeat('text ', 100000) AS text")
    sizes = [row.size for row in jaccard_join.jaccard_groups(docs)]
    assert sum(sizes) > 15_000_000 and max(sizes) < 6_000_000
