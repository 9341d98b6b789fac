"""Phrases, bursts, search and the location cube against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from geocorpus.functions.text import HASHTAG_PATTERN
from geocorpus.operators import bursts as BU
from geocorpus.operators import cube as CU
from geocorpus.operators import phrases as PH
from geocorpus.operators import search as SE
from geocorpus.plans import catalog


@pytest.fixture(params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def strengths(texts: list[list[str]]) -> dict:
    """Bound pairs of words and how strongly they are bound."""
    pairs = Counter(pair for words in texts for pair in zip(words, words[1:], strict=False))
    first, second, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), k in pairs.items():
        first[a] += k
        second[b] += k
    bound = {}
    for (a, b), k in pairs.items():
        r, c = first[a], second[b]
        cells = [(k, r * c), (r - k, r * (total - c)), (c - k, (total - r) * c), (total - r - c + k, (total - r) * (total - c))]
        g = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if k >= 5 and k * total > r * c and g >= 10.83:
            bound[a, b] = g
    return bound


def phrases_of(texts: list[list[str]]) -> dict:
    bound, times, rows, strength = strengths(texts), Counter(), Counter(), {}
    for words in texts:
        found, start = [], 0
        for end in range(1, len(words) + 1):
            if end == len(words) or (words[end - 1], words[end]) not in bound:
                if end - start > 1:
                    found.append(tuple(words[start:end]))
                start = end
        times.update(found)
        rows.update(set(found))
        strength.update({p: min(bound[pair] for pair in zip(p, p[1:], strict=False)) for p in found})
    return {" ".join(p): (len(p), n, rows[p], pytest.approx(strength[p], rel=1e-6)) for p, n in times.items() if n >= 5}


def test_phrases(spark, folder):
    texts = [r.full_text.split(" ") for r in catalog.corpus_rows(spark, folder).collect()]
    found = {r.phrase: tuple(r)[1:] for r in catalog.corpus_phrases(spark, folder).collect()}
    assert found and found == phrases_of(texts)


def test_phrases_of_repeated_and_short_texts(spark):
    texts = ["new delhi news new delhi", "new delhi"] * 4 + ["word"] * 30 + ["other words here", "stay new", "at delhi"]
    corpus = spark.createDataFrame([(t,) for t in texts], "full_text string")
    found = {r.phrase: tuple(r)[1:] for r in PH.corpus_phrases(corpus).collect()}
    assert found == phrases_of([t.split(" ") for t in texts])
    assert PH.corpus_phrases(corpus.limit(0)).count() == 0


def cheapest_bursts(r: list[int], n: list[int]) -> list[int]:
    """The cheapest labelling of all, found by trying every one."""
    p = sum(r) / sum(n)

    def cost(labels):
        day = sum(-(a * math.log(p * (1 + s)) + (b - a) * math.log(1 - p * (1 + s))) for a, b, s in zip(r, n, labels, strict=True))
        return day + math.log(len(n)) * sum(s > before for before, s in zip((0, *labels), labels, strict=False))

    return list(min(product((0, 1), repeat=len(n)), key=lambda labels: (round(cost(labels), 9), sum(labels))))


def test_bursts_are_the_cheapest_labelling(spark):
    days = [date(2020, 2, 1) + timedelta(days=2 * k) for k in range(9)]
    size = [40, 35, 50, 20, 60, 45, 30, 55, 25]
    uses = {"early": [20, 15, 1, 0, 0, 0, 0, 0, 0], "twice": [0, 0, 22, 9, 2, 1, 14, 25, 0], "late": [0, 1, 0, 2, 0, 0, 1, 0, 18],
            "gap": [1, 12, 16, 3, 20, 15, 1, 1, 0], "even": [8, 7, 10, 4, 12, 9, 6, 11, 5], "rare": [0, 0, 3, 0, 0, 0, 0, 0, 0]}
    rows = [(f"en_geo_{day}", " ".join(["all", *(t for t, r in uses.items() if k < r[d])])) for d, day in enumerate(days) for k in range(size[d])]
    wanted = {}
    for term, r in uses.items():
        labels = cheapest_bursts(r, size) + [0]
        start = None
        for d, burst in enumerate(labels):
            if burst and start is None:
                start = d
            if not burst and start is not None:
                wanted[term, days[start]] = (days[d - 1], d - start)
                start = None
    found = BU.term_bursts(spark.createDataFrame(rows, "file_name string, full_text string")).collect()
    assert len(wanted) > 3 and {(b.term, b.start_date): (b.end_date, b.days) for b in found} == wanted
    assert all(b.weight > math.log(len(days)) for b in found)


def test_bursts_of_the_corpus(spark, folder):
    """Each burst pays for its start, and no burst day at its edge costs more than it brings."""
    rows = catalog.corpus_rows(spark, folder).collect()
    total, uses = Counter(), defaultdict(Counter)
    for r in rows:
        day = date.fromisoformat(r.file_name[-10:])
        total[day] += 1
        for term in set(r.full_text.split(" ")):
            uses[term][day] += 1
    for b in catalog.term_bursts(spark, folder).collect():
        p = sum(uses[b.term].values()) / len(rows)
        gain = {d: uses[b.term][d] * math.log(2) + (n - uses[b.term][d]) * math.log((1 - 2 * p) / (1 - p)) for d, n in total.items()}
        days = [d for d in total if b.start_date <= d <= b.end_date]
        assert len(days) == b.days and b.weight == pytest.approx(sum(gain[d] for d in days)) and b.weight > math.log(len(total))
        assert gain[b.start_date] > 0 and gain[b.end_date] > 0
    assert BU.term_bursts(spark.createDataFrame([], "file_name string, full_text string")).count() == 0


def words_of_tag(tag: str) -> str:
    words = [""]
    for before, char in zip(" " + tag, tag, strict=False):
        if char == "_" or (before.islower() and char.isupper()) or (before != " " and before.isdecimal() != char.isdecimal()):
            words.append("")
        words[-1] += char.replace("_", "")
    return " ".join(w.lower() for w in words if w)


def test_search_finds_the_best_matches(spark, folder):
    documents = sorted({(r.tweet_id, r.full_text) for r in catalog.corpus_rows(spark, folder).collect()})
    words = [Counter(text.split(" ")) for _, text in documents]
    known, mean = Counter(w for uses in words for w in uses), sum(sum(uses.values()) for uses in words) / len(words)
    pattern = re.compile(HASHTAG_PATTERN.replace(r"\p{L}\p{M}\p{N}", r"\wऀ-ॣ"))
    raw = [r.full_text or "" for r in catalog.project_corpus(spark, folder).collect()]
    searches = {words_of_tag(tag[1:]) for text in raw for tag in pattern.findall(text)} - {""}
    wanted = {}
    for search in searches:
        scores = []
        for (tweet, text), uses in zip(documents, words, strict=True):
            length = 1.2 * (0.25 + 0.75 * sum(uses.values()) / mean)
            score = sum(math.log(1 + (len(words) - known[w] + 0.5) / (known[w] + 0.5)) * 2.2 * uses[w] / (uses[w] + length) for w in set(search.split(" ")) if w in uses)
            scores.append((-round(score, 6), tweet, text))
        wanted.update({(search, k): (tweet, text, pytest.approx(-s, abs=2e-6)) for k, (s, tweet, text) in enumerate(sorted(scores)[:10], 1) if s})
    assert wanted and {(r.search, r["rank"]): tuple(r)[2:] for r in catalog.corpus_search(spark, folder).collect()} == wanted


def test_hashtags_as_searches(spark):
    tags = {"#WashYourHands": "wash your hands", "#COVID19india": "covid 19 india", "#stay__home_": "stay home", "#___": "", "#भारत": "भारत"}
    rows = spark.createDataFrame([(t,) for t in tags], "tag string").select("tag", SE.hashtag_search(F.col("tag")).alias("search"))
    assert {r.tag: r.search for r in rows.collect()} == tags


def test_location_cube(spark, folder):
    posts, authors = Counter(), defaultdict(set)
    for r in catalog.dedup_keep_first(spark, folder).collect():
        day = date.fromisoformat(r.file_name[-10:])
        named = [p for p in r.tweet_locations or [] if p and p.country_code is not None]
        places = {(p.country_code, s) for p in named for s in (None, p.state)} | ({(None, None)} if named else set())
        for key in product(places, (None, day - timedelta(days=day.weekday()))):
            posts[key] += 1
            authors[key] |= {r.user_id} - {None}
    found = {((r.country_code, r.state), r.week_start): r for r in catalog.location_cube(spark, folder).collect()}
    assert posts and {key: r.posts for key, r in found.items()} == posts
    assert all(r.authors_estimate == pytest.approx(len(authors[key]), rel=0.1) for key, r in found.items())


def test_a_new_batch_is_added_from_its_own_posts(spark, medium, tmp_path):
    posts = spark.read.parquet(f"{medium}/geo_posts.parquet")
    late = posts.where("file_name = 'en_geo_2020-04-20'")
    path = str(tmp_path / "counts")
    CU.add_batches(posts.where("file_name < 'en_geo_2020-04-20'"), path)
    before = CU.location_cube(spark, path).where("country_code IS NULL AND week_start IS NULL").first().posts
    CU.add_batches(late, path)
    CU.add_batches(late, path)
    added = CU.batch_counts(late).where("country_code IS NULL").first().posts
    assert added and CU.location_cube(spark, path).where("country_code IS NULL AND week_start IS NULL").first().posts == before + added
