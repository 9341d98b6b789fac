"""Reports and rewrites over the stored tables, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from geocorpus.plans import catalog


@pytest.fixture(params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_author_countries_add_up_to_the_author_counts(spark, folder):
    rows = catalog.corpus_by_author_country(spark, folder).collect()
    local, others = Counter(), Counter()
    for r in rows:
        (local if r.author_country_code == "in" else others)[r.file_name] += r.corpus_rows
    wanted = catalog.count_by_author(spark, folder).collect()
    assert rows and all((local[r[0]], others[r[0]]) == (r[1], r[2]) for r in wanted)


def test_rising_terms(spark, folder):
    total, terms = Counter(), defaultdict(Counter)
    for r in catalog.corpus_rows(spark, folder).collect():
        day = date.fromisoformat(r.file_name[-10:])
        week = day - timedelta(days=day.weekday())
        total[week] += 1
        terms[week].update(set(r.full_text.split(" ")))
    wanted = {}
    for week in total:
        before = week - timedelta(days=7)
        if total[before]:
            rises = [(Fraction(terms[before][t], total[before]) - Fraction(n, total[week]), t) for t, n in terms[week].items()]
            wanted.update({(week, k): t for k, (rise, t) in enumerate(sorted(x for x in rises if x[0] < 0)[:20], 1)})
    found = catalog.weekly_rising_terms(spark, folder).collect()
    assert wanted and {(r.week_start, r["rank"]): r.term for r in found} == wanted
    assert all(r.rise == pytest.approx(r.share - r.previous_share) for r in found)


def test_summary_from_stored_counts(spark, folder):
    chunks = {r.chunk_id: r for r in spark.read.parquet(f"{folder}/merged_counts.parquet").collect()}
    posts = Counter()
    for r in chunks.values():
        posts[r.file_name] += r.posts
    texts = Counter(r.file_name for r in spark.read.parquet(f"{folder}/merged_checkpoint.parquet").collect() if r.full_text)
    corpus = Counter(r.file_name for r in catalog.resume_from_merged(spark, folder).collect() if r.is_user_india_based is not None)
    found = catalog.summary_from_stored_counts(spark, folder).collect()
    assert {r[0]: (r[1], r[4], r[6] + r[7]) for r in found} == {f: (n, texts[f], corpus[f]) for f, n in posts.items()}
    assert all(r[1] == r[2] + r[3] for r in found)


def test_deleted_posts_leave_the_stored_corpus(spark, folder):
    present = {r.id for r in spark.read.parquet(f"{folder}/tweet_texts.parquet").select("id").collect()}
    stored = Counter(tuple(r[c] for c in ("file_name", "tweet_id", "full_text")) for r in catalog.resume_from_merged(spark, folder).collect())
    found = Counter(tuple(r[c] for c in ("file_name", "tweet_id", "full_text")) for r in catalog.purge_deleted_posts(spark, folder).collect())
    assert found == Counter({row: n for row, n in stored.items() if row[1] in present})
